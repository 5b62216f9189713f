"""Counts per time window that a stream publishes once the window is complete.

A window is complete when the stream has reached a window that begins at least
``delay`` after its end.  Until then its counts are kept in a small table that
each micro-batch writes anew.  Complete windows are appended to the published
counts.  A row that arrives later still, by any delay, is not dropped: the
counts that it changes are published again, and as counts only grow, the
largest one of a window is the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.runner import BATCH_COL, BatchLog


class WindowCounts:
    """The counts below ``path``; rows have window_start, window_end, other keys and the column ``value``."""

    def __init__(self, spark: SparkSession, path: str, value: str = "count", delay: str = "1 minute"):
        self.spark, self.value, self.delay = spark, value, delay
        self.open = BatchLog(spark, f"{path}/open")
        self.published = BatchLog(spark, f"{path}/published")

    def _keys(self, counts: DataFrame) -> list[str]:
        return [c for c in counts.columns if c not in (self.value, BATCH_COL)]

    def _reached(self, counts: DataFrame):
        """The start of the last window of ``counts``, less the delay; None without rows."""
        return counts.agg((F.max("window_start") - F.expr(f"interval {self.delay}")).alias("reached")).first()[0]

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add the counts of one micro-batch; adding a batch again replaces what it wrote."""
        keys, waiting = self._keys(counts), None
        if batch_id:
            waiting = self.spark.read.schema(counts.schema).parquet(self.open.batch_path(batch_id - 1))
        both = counts if waiting is None else waiting.unionByName(counts)
        summed = both.groupBy(*keys).agg(F.sum(self.value).alias(self.value)).persist()
        try:
            reached, before = self._reached(summed), waiting and self._reached(waiting)
            complete = F.lit(False) if reached is None else F.col("window_end") <= F.lit(reached)
            done = summed.where(complete)
            if before is not None:
                done = self._corrected(done, before, batch_id)
            self.published.write(done, batch_id)
            self.open.write(summed.where(~complete), batch_id)
        finally:
            summed.unpersist()

    def _corrected(self, done: DataFrame, before, batch_id: int) -> DataFrame:
        """``done`` with the published counts added where a window was complete already."""
        late = F.col("window_end") <= F.lit(before)
        first, last = done.where(late).agg(F.min("window_start"), F.max("window_start")).first()
        known = self.published.read(before=batch_id) if first is not None else None
        if known is None:
            return done
        keys = self._keys(done)
        # Only the files and row groups with windows in this range are read.
        known = known.where(F.col("window_start").between(first, last)).groupBy(*keys).agg(
            F.max(self.value).alias("_known"))
        same = [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in keys]
        total = (F.col(f"d.{self.value}") + F.coalesce("k._known", F.lit(0))).alias(self.value)
        return done.alias("d").join(known.alias("k"), same, "left").select(*[F.col(f"d.{c}") for c in keys], total)

    def complete(self) -> DataFrame:
        """The valid counts of all windows that are complete."""
        rows = self.published.read()
        return rows.groupBy(*self._keys(rows)).agg(F.max(self.value).alias(self.value))

    def at_end_of_input(self) -> DataFrame:
        """The counts of all windows: when no more input comes, the open ones are complete as well."""
        rows = self.open.read()
        last = rows.agg(F.max(F.col(BATCH_COL).cast("long"))).first()[0]
        complete = self.complete()
        if last is None:
            return complete
        waiting = rows.where(F.col(BATCH_COL) == last).select(complete.columns)
        both = complete.unionByName(waiting)
        return both.groupBy(*self._keys(both)).agg(F.sum(self.value).alias(self.value))
