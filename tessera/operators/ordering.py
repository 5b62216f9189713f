"""Ordering helpers that never put a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order_col: str, out_col: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... by ``order_col`` (ascending, unique) without a single-task sort.

    Split points of ``order_col`` (a number) are taken once.  They put each row
    into a bucket by a plain expression, so every later pass over the rows
    agrees on the buckets.  Rows are numbered inside their bucket and shifted
    by the counts of the buckets before it; there are as many buckets as
    ``partitions``, whatever the number of rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = sorted(set(df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []

    def place(low: int, high: int) -> Column:
        """Binary search for the first split point that is not below the value."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(order_col) <= splits[middle], place(low, middle)).otherwise(place(middle + 1, high))

    bucketed = df.withColumn("_bucket", place(0, len(splits)))
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    numbered = bucketed.withColumn("_rn", within).join(F.broadcast(offsets), "_bucket")
    return numbered.select((F.col("_off") + F.col("_rn")).cast("long").alias(out_col), *df.columns)
