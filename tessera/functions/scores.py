"""Column expressions over stored scorings (aligned label and probability arrays)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(labels: Column | str = "labels", probs: Column | str = "probs") -> Column:
    """A scoring is usable when both arrays are non-null, non-empty and of equal length."""
    lab = F.col(labels) if isinstance(labels, str) else labels
    pro = F.col(probs) if isinstance(probs, str) else probs
    return (lab.isNotNull() & pro.isNotNull() & (F.size(lab) > 0)
            & (F.size(lab) == F.size(pro)))


def top_class(labels: Column | str = "labels", probs: Column | str = "probs") -> Column:
    """The (label, prob) pair with the highest prob; ties go to the label first
    in code-point order.  Null elements never win.  A single pass over the
    pairs with ``aggregate``; no sort, no explode.
    """
    lab = F.col(labels) if isinstance(labels, str) else labels
    pro = F.col(probs) if isinstance(probs, str) else probs
    pairs = F.arrays_zip(lab.alias("label"), pro.alias("prob"))
    start = F.struct(F.lit(None).cast("string").alias("label"),
                     F.lit(None).cast("double").alias("prob"))

    def better(acc: Column, x: Column) -> Column:
        wins = (x["prob"].isNotNull() & x["label"].isNotNull()
                & (acc["prob"].isNull()
                   | (x["prob"] > acc["prob"])
                   | ((x["prob"] == acc["prob"]) & (x["label"] < acc["label"]))))
        return F.when(wins, F.struct(x["label"].alias("label"), x["prob"].cast("double").alias("prob"))
                      ).otherwise(acc)

    return F.aggregate(pairs, start, better)


def stored_threshold(c: Column | str) -> Column:
    """A threshold as intended: stored as float32 (0.6000000238418579), meant as 0.6."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("float").cast("double"), 6)


def thresholded(prediction: Column, confidence: Column, threshold: Column,
                fallback: Column) -> Column:
    """Replace a prediction whose confidence is below the threshold with the
    fallback label; exactly the threshold keeps its label; no threshold, no change."""
    return (F.when(threshold.isNotNull() & confidence.isNotNull() & (confidence < threshold),
                   fallback)
             .otherwise(prediction))


def first_label(labels: Column | str) -> Column:
    """The first label of a per-sentence label array; null for an empty or null array."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.get(col, 0)


def scores_map(labels: Column | str = "labels", probs: Column | str = "probs") -> Column:
    """Per-class scores as a map from label to probability."""
    lab = F.col(labels) if isinstance(labels, str) else labels
    pro = F.col(probs) if isinstance(probs, str) else probs
    return F.map_from_arrays(lab, pro)
