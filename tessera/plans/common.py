"""Shared plumbing for jobs: reading inputs and writing job tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_dir
from tessera.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, name, columns)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table (lineage ends at the files)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine(spark: SparkSession, job: str, rejected: DataFrame) -> str:
    """Write rejected rows with their reason below the job's folder; returns the path."""
    path = f"{job_dir(spark, job)}/quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return path
