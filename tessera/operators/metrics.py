"""Evaluation metrics from (truth, prediction) pairs.

Every metric starts from one aggregation, ``groupBy(truth, prediction)``,
whose result has at most K x K rows for K labels; everything after that
works on that tiny table.  Truth and prediction are separate, named
arguments and are never interchangeable: precision divides by predictions,
recall by truths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(pairs: DataFrame, truth: str = "truth",
                     prediction: str = "prediction") -> DataFrame:
    """(truth, prediction, pairs) for every pair that occurs."""
    return (pairs.groupBy(F.col(truth).alias("truth"), F.col(prediction).alias("prediction"))
                 .agg(F.count("*").alias("pairs")))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def report_from_confusion(confusion: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support; an undefined ratio is 0."""
    c = confusion
    as_truth = c.select(F.col("truth").alias("label"), F.col("pairs").alias("support"),
                        F.lit(0).cast("long").alias("predicted"),
                        F.when(F.col("truth") == F.col("prediction"), F.col("pairs"))
                         .otherwise(0).alias("correct"))
    as_pred = c.select(F.col("prediction").alias("label"), F.lit(0).cast("long").alias("support"),
                       F.col("pairs").alias("predicted"), F.lit(0).cast("long").alias("correct"))
    per = (as_truth.unionByName(as_pred).groupBy("label")
                   .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"),
                        F.sum("correct").alias("correct")))
    p = _ratio(F.col("correct"), F.col("predicted"))
    r = _ratio(F.col("correct"), F.col("support"))
    out = per.select("label", p.alias("precision"), r.alias("recall"), "support", "correct")
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("label", "precision", "recall", f1.alias("f1"),
                      F.col("support").cast("long").alias("support"),
                      F.col("correct").cast("long").alias("correct"))


def classification_report(pairs: DataFrame, truth: str = "truth",
                          prediction: str = "prediction") -> DataFrame:
    """One row per label seen as truth or prediction."""
    rep = report_from_confusion(confusion_counts(pairs, truth, prediction))
    return rep.select("label", "precision", "recall", "f1", "support")


def classification_summary(pairs: DataFrame, abstain_label: str | None = None,
                           truth: str = "truth", prediction: str = "prediction") -> DataFrame:
    """Accuracy, coverage, macro and support-weighted averages in one row.

    ``pairs`` are all evaluated pairs; when ``abstain_label`` is given, pairs
    predicted as it are dropped before the report and coverage counts them.
    """
    conf = confusion_counts(pairs, truth, prediction)
    abstained = F.lit(False) if abstain_label is None else (F.col("prediction") == abstain_label)
    skipped = conf.where(abstained).agg(F.sum("pairs").alias("skipped"))
    rep = report_from_confusion(conf.where(~abstained)).withColumn("skipped", F.lit(0).cast("long"))
    skipped_row = skipped.select(
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.lit(None).cast("double").alias("f1"),
        F.lit(0).cast("long").alias("support"), F.lit(0).cast("long").alias("correct"),
        F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"))
    rows = rep.unionByName(skipped_row)
    is_label = F.col("label").isNotNull()
    s = rows.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("long").alias("covered"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("long").alias("skipped"),
        F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("correct"),
        F.coalesce(F.avg(F.when(is_label, F.col("precision"))), F.lit(0.0)).alias("macro_precision"),
        F.coalesce(F.avg(F.when(is_label, F.col("recall"))), F.lit(0.0)).alias("macro_recall"),
        F.coalesce(F.avg(F.when(is_label, F.col("f1"))), F.lit(0.0)).alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    cov = F.col("covered")
    evaluated = (F.col("covered") + F.col("skipped")).alias("evaluated")
    return s.select(
        evaluated, "covered",
        _ratio(cov, F.col("covered") + F.col("skipped")).alias("coverage"),
        _ratio(F.col("correct"), cov).alias("accuracy"),
        "macro_precision", "macro_recall", "macro_f1",
        _ratio(F.coalesce("wp", F.lit(0.0)), cov).alias("weighted_precision"),
        _ratio(F.coalesce("wr", F.lit(0.0)), cov).alias("weighted_recall"),
        _ratio(F.coalesce("wf", F.lit(0.0)), cov).alias("weighted_f1"))


def report_with_coverage(pairs: DataFrame, abstain_label: str,
                         truth: str = "truth", prediction: str = "prediction") -> DataFrame:
    """The report after dropping abstentions, with coverage (kept / all pairs) on every row.

    Works on the K x K confusion table: abstentions become one extra row, and
    coverage is a ratio of two sums over that small table.
    """
    from pyspark.sql import Window
    conf = confusion_counts(pairs, truth, prediction)
    abstained = F.col("prediction") == abstain_label
    rep = report_from_confusion(conf.where(~abstained)).withColumn("skipped", F.lit(0).cast("long"))
    skipped = conf.where(abstained).agg(F.sum("pairs").alias("skipped")).select(
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.lit(None).cast("double").alias("f1"),
        F.lit(0).cast("long").alias("support"), F.lit(0).cast("long").alias("correct"),
        F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"))
    rows = rep.unionByName(skipped)
    everything = Window.partitionBy(F.lit(1))
    kept = F.sum("support").over(everything)
    total = F.sum(F.col("support") + F.col("skipped")).over(everything)
    return (rows.select("*", _ratio(kept, total).alias("coverage"))
                .where(F.col("label").isNotNull())
                .select("label", "precision", "recall", "f1", "support", "coverage"))
