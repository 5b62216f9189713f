"""Reading the service's tables.

Tables are Parquet, one folder or file per table.  Readers select only the
columns a job needs so the scan's ReadSchema stays narrow, and callers add
filters on the DataFrame so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


class MissingColumnError(ValueError):
    """Raised when an input table lacks a column a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> None:
    """Fail with an error naming every required column the table lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(
            f"{table} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` below ``base_dir``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        columns = list(columns)
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as an unbounded file stream.

    The schema is taken from the table once, so the stream never infers.  A
    table stored as a single file is addressed through a glob so the file
    source can list it; new files landing in a folder table become new
    micro-batches.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        # A glob over the last character matches the file itself (or the
        # folder's files) and keeps the file source's base path a folder.
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def empty_table(spark: SparkSession, path: str) -> None:
    """Free the space of a table that the caller wrote and nobody reads any more: an empty one replaces its files."""
    spark.range(0).write.mode("overwrite").parquet(path)


def texts_to_frame(spark: SparkSession, texts, column: str = "text") -> DataFrame:
    """A table with one string column ``column`` from a list of strings or a
    pandas frame / series (for ad-hoc texts; large inputs belong in files)."""
    from pyspark.sql import types as T
    try:
        import pandas as pd
    except ImportError:
        pd = None
    if pd is not None and isinstance(texts, pd.DataFrame):
        if column not in texts.columns:
            raise MissingColumnError(f"frame lacks required column(s): {column}")
        texts = texts[column]
    if pd is not None and isinstance(texts, pd.Series):
        texts = [None if v is None or (isinstance(v, float) and v != v) else str(v) for v in texts]
    schema = T.StructType([T.StructField(column, T.StringType())])
    return spark.createDataFrame([(t,) for t in texts], schema)
