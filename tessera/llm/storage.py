"""Intermediate tables of corpus jobs, written to the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tessera.session import job_dir


noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """The paths of the tables that ``stored`` writes within the block, in that order."""
    paths: list[str] = []
    before = noted.set(paths)
    try:
        yield paths
    finally:
        noted.reset(before)


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The table replaces the plan that made it, so later stages neither compute
    it again nor depend on shuffle files of executors that may be lost.
    ``options`` are those of Spark's Parquet writer.
    """
    path = job_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    if (paths := noted.get()) is not None:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
