"""Operators over the raw line stream table (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_on_spaces


def split_words(lines: DataFrame) -> DataFrame:
    """One row per space-separated token of each line, with its 0-based position."""
    return lines.select("line_id", F.posexplode(split_on_spaces("value")).alias("pos", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each exact token over all lines (case, punctuation and
    empty tokens kept).  Partial aggregation combines hot tokens map-side."""
    toks = lines.select(F.explode(split_on_spaces("value")).alias("word"))
    return toks.groupBy("word").agg(F.count("*").alias("count"))


def windowed_word_counts(lines: DataFrame, time_col: str = "received_at",
                         width: str = "5 seconds", text_col: str = "value") -> DataFrame:
    """Token counts per tumbling, epoch-aligned window of ``time_col``."""
    toks = lines.select(F.window(time_col, width).alias("w"),
                        F.explode(split_on_spaces(text_col)).alias("word"))
    return (toks.groupBy("w", "word").agg(F.count("*").alias("count"))
                .select(F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "word", "count"))
