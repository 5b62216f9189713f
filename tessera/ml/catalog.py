"""The model catalog: which saved model serves each task and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scores import stored_threshold


class UnknownModelError(LookupError):
    """A model name or a (task, language) the catalog does not serve."""


def resolve_named_models(catalog: DataFrame) -> DataFrame:
    """One row per (task, lang): the latest saved model, ties to the first name."""
    w = Window.partitionBy("task", "lang").orderBy(F.desc("saved_at"), F.asc("model_name"))
    best = catalog.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select("task", "lang", "model_name", "labels",
                       stored_threshold("threshold").alias("threshold"), "threshold_label")


def lookup_model(catalog: DataFrame, name: str | None = None, task: str | None = None,
                 lang: str = "en") -> dict:
    """The catalog row of a model, by name or by (task, lang); an error names what is missing.

    The catalog is a handful of rows, so the single resolved row is fetched.
    """
    if name is not None:
        rows = catalog.where(F.col("model_name") == name).limit(2).collect()
        if not rows:
            raise UnknownModelError(f"model {name!r} is not in the catalog")
        row = rows[0].asDict()
    else:
        rows = (resolve_named_models(catalog)
                .where((F.col("task") == task) & (F.col("lang") == lang)).limit(1).collect())
        if not rows:
            raise UnknownModelError(f"no model serves task {task!r} in language {lang!r}")
        name = rows[0]["model_name"]
        row = catalog.where(F.col("model_name") == name).limit(1).collect()[0].asDict()
    if row.get("threshold") is not None:
        row["threshold"] = round(float(row["threshold"]), 6)
    return row
