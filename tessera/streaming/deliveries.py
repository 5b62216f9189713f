"""Posts of a feed that count once, and reports about them that are made once.

A post may be delivered again under another msg_id, late and in any order; its
delivery with the smallest msg_id counts.  The smallest of several smallest is
the smallest of all, so micro-batches only note their own first deliveries.
Copies and replayed batches then change nothing, and no streaming state grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.runner import BATCH_COL, BatchLog, run


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Of messages (msg_id, post_id and others) with the same post_id that with the smallest msg_id.

    A message without a post_id counts for itself.
    """
    lone = F.when(F.col("post_id").isNull(), F.col("msg_id")).alias("lone")
    others = [c for c in messages.columns if c != "post_id"]
    return (messages.groupBy("post_id", lone)
            .agg(F.min(F.struct("msg_id", *[c for c in others if c != "msg_id"])).alias("first"))
            .select("post_id", *[F.col(f"first.{c}").alias(c) for c in others]))


class PostLog:
    """First deliveries below ``path``, kept up to date by a stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path)

    def follow(self, feed: DataFrame, messages: Callable[[DataFrame, int], DataFrame], checkpoint: str) -> None:
        """Read a streamed feed on from where the checkpoint left off.

        ``messages`` takes each micro-batch and its id and returns the rows that
        count: msg_id, post_id and others that depend on nothing but the message.
        """
        run(lambda: feed.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: self.log.write(first_deliveries(messages(batch, batch_id)), batch_id))
            .trigger(availableNow=True).start())

    def posts(self) -> DataFrame:
        """Every post once."""
        return first_deliveries(self.log.read().drop(BATCH_COL))


class Reports:
    """Rows reported below ``path``: each once, again where it changes, and as withdrawn where it no longer holds.

    ``keys`` name a row.  Each call of ``publish`` writes only what differs
    from the reports before, so one that was cut short is completed by the next.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.log, self.keys = BatchLog(spark, path), keys

    def _latest(self) -> DataFrame | None:
        """The last report on each key; its columns are in the struct ``row``."""
        written = self.log.read()
        if written is None:
            return None
        return (written.groupBy(*self.keys)
                .agg(F.max_by(F.struct("row", "withdrawn"), F.col(BATCH_COL).cast("long")).alias("last"))
                .select(*self.keys, "last.*"))

    def publish(self, rows: DataFrame) -> DataFrame:
        """Report the difference between ``rows`` and the reports that hold; returns those that hold now."""
        now = rows.select(*self.keys, F.struct(*rows.columns).alias("row"))
        latest, number = self._latest(), 0
        if latest is None:
            changes = now.withColumn("withdrawn", F.lit(False))
        else:
            number = self.log.read().agg(F.max(F.col(BATCH_COL).cast("long"))).first()[0]
            number = 0 if number is None else number + 1
            known = latest.where("not withdrawn").select(*self.keys, F.col("row").alias("known"))
            changes = (now.join(known, self.keys, "full").where(~F.col("row").eqNullSafe(F.col("known")))
                       .select(*self.keys, F.coalesce("row", "known").alias("row"), F.col("row").isNull().alias("withdrawn")))
        self.log.write(changes, number)
        return self.valid()

    def valid(self) -> DataFrame:
        """The rows whose last report holds."""
        return self._latest().where("not withdrawn").select("row.*")
