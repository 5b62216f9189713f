"""A keyed table of current predictions, maintained by merging batches.

Each merge keeps, per (task, doc_id, model_name), the row with the largest
(scored_at, score_id).  Taking a maximum is idempotent and commutative, so
re-running a batch changes nothing and batch order does not matter.  Every
merge writes a new version folder (a table is never overwritten while it is
read); the current version is the highest one that was written whole.  The one
before stays for those who still read it; earlier ones of the same run are emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import empty_table

KEY = ["task", "doc_id", "model_name"]
VALUE = ["score_id", "scored_at", "prediction", "confidence"]


def newest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: the largest (scored_at, score_id)."""
    best = F.max(F.struct("scored_at", "score_id", "prediction", "confidence"))
    return (rows.groupBy(*KEY).agg(best.alias("b"))
                .select(*KEY, *[F.col(f"b.{c}").alias(c) for c in VALUE]))


class KeyedTable:
    """A versioned folder of parquet snapshots holding the current rows per key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._latest_version()
        self.written: list[str] = []

    def _latest_version(self) -> int:
        """The highest version that was written whole, so a restarted job continues from it."""
        from pyspark.errors import AnalysisException
        try:
            versions = self.spark.read.schema("version int").parquet(f"{self.path}/finished")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return versions.agg(F.max("version")).first()[0] or 0

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/v={self.version:06d}")

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of (KEY + VALUE) rows; returns the new current table."""
        incoming = batch.select(*KEY, *VALUE)
        cur = self.current()
        merged = newest_per_key(incoming if cur is None else cur.unionByName(incoming))
        self.version += 1
        out = f"{self.path}/v={self.version:06d}"
        merged.write.mode("overwrite").parquet(out)
        # A version counts once it is named here, so one that was left half-written is written again.
        finished = self.spark.range(1).select(F.lit(self.version).alias("version"))
        finished.write.mode("append").parquet(f"{self.path}/finished")
        self.written.append(out)
        if len(self.written) > 2:
            empty_table(self.spark, self.written.pop(0))
        return self.spark.read.parquet(out)
