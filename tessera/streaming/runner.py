"""Running streaming queries and writing their output exactly once.

``BatchLog`` is a ``foreachBatch`` sink: micro-batch N is written to the
folder ``batch_id=N`` with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the query's
checkpoint (which records committed offsets) every input row is reflected
once.  ``run`` drives a query over what is available (``availableNow``) or
until a stop condition set by the sink, then stops it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


class BatchLog:
    """A folder of per-batch parquet outputs; reading it gives every batch's rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_path(self, batch_id) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}"

    def write(self, df: DataFrame, batch_id) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self, schema=None, before: int | None = None) -> DataFrame | None:
        """All batches (or those with a smaller numeric id), or None before the first."""
        from pyspark.errors import AnalysisException
        from pyspark.sql import functions as F
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.option("basePath", self.path).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
                return None
            raise
        if before is not None:
            df = df.where(F.col(BATCH_COL).cast("long") < before)
        return df


def run(start: Callable[[], StreamingQuery], stop_when: threading.Event | None = None,
        poll_seconds: float = 0.5, timeout_seconds: float | None = None) -> StreamingQuery:
    """Start a query and wait until it ends, or until ``stop_when`` is set."""
    q = start()
    waited = 0.0
    while q.isActive:
        if stop_when is not None and stop_when.is_set():
            q.stop()
            break
        q.awaitTermination(poll_seconds)
        waited += poll_seconds
        if timeout_seconds is not None and waited > timeout_seconds:
            q.stop()
            raise TimeoutError("streaming query did not finish in time")
    if q.exception() is not None:
        raise q.exception()
    return q
