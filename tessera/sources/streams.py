"""Unbounded line sources.

Lines arrive as text files dropped into a folder (the default, replayable
from a checkpoint) or from a socket (for live feeds; not replayable, so a
restart can lose lines that were in flight).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text",
                host: str | None = None, port: int | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (value, received_at): one row per line, arrival time attached."""
    if fmt == "text":
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(path)
    elif fmt == "socket":
        df = spark.readStream.format("socket").option("host", host).option("port", port).load()
    else:
        raise ValueError(f"unknown line source format: {fmt}")
    return df.select("value", F.current_timestamp().alias("received_at"))
