"""Operators over stored scorings (``model_scores``) and the model catalog.

A scoring row holds aligned ``labels`` and ``probs`` arrays.  The top class
is found in one pass over the arrays (no explode), thresholds come from the
catalog through a small, size-checked broadcast join, and "latest per
document" is a single hash-partitioned aggregation on the document key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scores import stored_threshold, thresholded, top_class, usable
from tessera.functions.time import utc_day


def select_predictions(scores: DataFrame) -> DataFrame:
    """Top label and its probability per score row; null when unusable."""
    top = F.when(usable(), top_class())
    return scores.select("score_id", "task", "doc_id", "model_name",
                         top["label"].alias("prediction"), top["prob"].alias("confidence"))


def class_scores_long(scores: DataFrame) -> DataFrame:
    """One row per (score_id, class) of every usable scoring."""
    ok = scores.where(usable())
    return ok.select("score_id", F.inline(F.arrays_zip(F.col("labels").alias("label"),
                                                       F.col("probs").alias("prob"))))


def catalog_thresholds(catalog: DataFrame) -> DataFrame:
    """model_name with its intended threshold and fallback label."""
    return (catalog.select(
        "model_name", stored_threshold("threshold").alias("_threshold"),
        F.col("threshold_label").alias("_fallback")))


def apply_threshold(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """raw_prediction, confidence and the thresholded prediction per score row."""
    top = F.when(usable(), top_class())
    base = scores.select("score_id", "task", "doc_id", "model_name", "scored_at",
                         usable().alias("usable"),
                         top["label"].alias("raw_prediction"), top["prob"].alias("confidence"))
    joined = base.join(catalog_thresholds(catalog), "model_name", "left")
    pred = thresholded(F.col("raw_prediction"), F.col("confidence"),
                       F.col("_threshold"), F.col("_fallback"))
    return joined.select("score_id", "task", "doc_id", "model_name", "scored_at", "usable",
                         "raw_prediction", "confidence", pred.alias("prediction"),
                         F.col("_fallback").alias("threshold_label"))


def drop_neutral(thresholded_scores: DataFrame) -> DataFrame:
    """Rows whose prediction is neither null nor the model's fallback label."""
    t = thresholded_scores
    keep = F.col("prediction").isNotNull() & (
        F.col("threshold_label").isNull() | (F.col("prediction") != F.col("threshold_label")))
    return t.where(keep).select("score_id", "doc_id", "model_name", "prediction", "confidence")


def latest_model_scores(scores: DataFrame, catalog: DataFrame,
                        model_names: list[str] | None = None) -> DataFrame:
    """The latest usable scoring of each (task, doc_id, model_name).

    Latest means largest scored_at, then largest score_id.  A single
    aggregation keyed by the document (max over an ordered struct) keeps the
    winner, with partial aggregation before the shuffle.
    """
    if model_names is not None:
        scores = scores.where(F.col("model_name").isin(*model_names))
    t = apply_threshold(scores.where(usable()), catalog)
    best = F.max(F.struct("scored_at", "score_id", "prediction", "confidence", "raw_prediction"))
    return (t.groupBy("task", "doc_id", "model_name").agg(best.alias("b"))
             .select("task", "doc_id", "model_name", F.col("b.score_id").alias("score_id"),
                     F.col("b.scored_at").alias("scored_at"),
                     F.col("b.prediction").alias("prediction"),
                     F.col("b.confidence").alias("confidence"),
                     F.col("b.raw_prediction").alias("raw_prediction")))


def validate_model_scores(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """(score_id, reason) for every scoring that cannot be used; first reason wins."""
    cat = (catalog.select(
        "model_name", F.array_sort(F.array_distinct("labels")).alias("_cat_labels")))
    j = scores.join(cat, "model_name", "left")
    labels_set = F.array_sort(F.array_distinct("labels"))
    total = F.aggregate("probs", F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    reason = (F.when(F.col("labels").isNull(), "null_labels")
               .when(F.col("probs").isNull(), "null_probs")
               .when((F.size("labels") != F.size("probs")) | (F.size("labels") == 0), "length_mismatch")
               .when(F.col("_cat_labels").isNull(), "unknown_model")
               .when(labels_set != F.col("_cat_labels"), "label_set_mismatch")
               .when(F.coalesce(F.abs(total - 1.0) > 0.01, F.lit(True)), "bad_sum"))
    return j.select("score_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def prediction_label_counts(latest: DataFrame) -> DataFrame:
    """Current predictions per model and label, ranked most frequent first."""
    counts = latest.groupBy("model_name", "prediction").agg(F.count("*").alias("count"))
    w = Window.partitionBy("model_name").orderBy(F.desc("count"), F.asc_nulls_last("prediction"))
    return counts.select("model_name", "prediction", "count", F.row_number().over(w).alias("rank"))


def prediction_label_shares(latest: DataFrame) -> DataFrame:
    """Each predicted label's count and percentage (one decimal) of a model's predictions."""
    from tessera.operators.corpus import percent_1dp
    counts = latest.groupBy("model_name", "prediction").agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy("model_name"))
    return counts.select("model_name", "prediction", "count",
                         percent_1dp(F.col("count"), total).alias("share_pct"))


def top_confident_predictions(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most confident documents per task and raw top label.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so each group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy("task", "raw_prediction").orderBy(F.desc("confidence"), F.asc("doc_id"))
    ranked = latest.select("task", F.col("raw_prediction").alias("prediction"), "doc_id",
                           "confidence", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("task", "prediction", "rank", "doc_id", "confidence")


def score_drift_by_day(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily share of each thresholded prediction per model, rescorings included."""
    t = apply_threshold(scores.where(usable()), catalog)
    counts = (t.groupBy("model_name", utc_day(F.col("scored_at")).alias("day"), "prediction")
               .agg(F.count("*").alias("count")))
    total = F.sum("count").over(Window.partitionBy("model_name", "day"))
    return counts.select("model_name", "day", "prediction", "count",
                         (F.col("count") / total).alias("share"))


def approx_confidence_quantiles(latest: DataFrame,
                                qs: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Quantiles of current top-class confidence per model (rank error ~1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per model, so no group is
    gathered into one task; every estimate is one of the model's values.
    """
    qarr = F.array(*[F.lit(q) for q in qs])
    est = (latest.groupBy("model_name")
                 .agg(F.percentile_approx("confidence", qarr, accuracy).alias("v")))
    return est.select("model_name",
                      F.inline(F.arrays_zip(qarr.alias("q"), F.col("v").alias("confidence"))))


def unscored_documents(expected: DataFrame, scores: DataFrame) -> DataFrame:
    """Expected (task, doc_id, model_name) with no usable scoring, with failed attempts."""
    per_doc = (scores.groupBy("task", "doc_id", "model_name")
                     .agg(F.max(usable().cast("int")).alias("_any_usable"),
                          F.sum((~usable()).cast("long")).alias("_failed")))
    j = expected.join(per_doc, ["task", "doc_id", "model_name"], "left")
    return (j.where(F.coalesce(F.col("_any_usable"), F.lit(0)) == 0)
             .select("task", "doc_id", "model_name",
                     F.coalesce("_failed", F.lit(0)).cast("long").alias("failed_attempts")))


def threshold_sweep(pairs: DataFrame, start: float = 0.50, stop: float = 0.95,
                    step: float = 0.05) -> DataFrame:
    """Coverage and accuracy at each abstention threshold, in one aggregation pass.

    ``pairs`` holds (truth, raw_prediction, confidence).  All thresholds are
    evaluated by conditional sums in a single scan, then unpivoted.
    """
    n = int(round((stop - start) / step)) + 1
    ts = [round(start + i * step, 10) for i in range(n)]
    correct = F.col("truth") == F.col("raw_prediction")
    aggs = [F.count("*").alias("evaluated")]
    for i, t in enumerate(ts):
        aggs.append(F.count(F.when(F.col("confidence") >= t, 1)).alias(f"c{i}"))
        aggs.append(F.count(F.when((F.col("confidence") >= t) & correct, 1)).alias(f"k{i}"))
    row = pairs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"c{i}").alias("covered"),
                              F.col(f"k{i}").alias("correct")) for i, t in enumerate(ts)])
    long = row.select("evaluated", F.inline(rows))
    return long.select(
        "threshold", "evaluated", "covered",
        F.when(F.col("evaluated") > 0, F.col("covered") / F.col("evaluated"))
         .otherwise(F.lit(0.0)).alias("coverage"),
        F.when(F.col("covered") > 0, F.col("correct") / F.col("covered")).alias("accuracy"))


def explode_predictions(df: DataFrame, class_col: str = "class", document_col: str = "document",
                        keep: list[str] | None = None) -> DataFrame:
    """One row per (class annotation, document annotation) pair, paired by position.

    Both columns are arrays of annotation structs with a ``result`` field;
    the output has ``prediction`` and ``text`` columns.
    """
    keep = keep or []
    zipped = F.arrays_zip(F.col(f"{class_col}.result").alias("prediction"),
                          F.col(f"{document_col}.result").alias("text"))
    return df.select(*keep, F.inline(zipped))


def nested_predictions(scored: DataFrame) -> DataFrame:
    """Adds ``class``: one annotation struct (result, scores) per document of the
    row, aligned by position with ``document`` (a text is one document)."""
    ann = F.struct(F.col("prediction").alias("result"), F.col("scores").alias("scores"))
    return scored.withColumn("class", F.when(F.col("prediction").isNotNull(), F.array(ann)))


TOTAL_COLUMNS = ["task", "model_name", "prediction", "day"]


def prediction_totals(thresholded_scores: DataFrame) -> DataFrame:
    """Scorings and distinct documents for every subset of task, model, label and day.

    ``level`` names the columns of the subset, so a null prediction is told
    from a subtotal.  Scorings of one document are added up before they are
    spread over the 16 levels.
    """
    once = (thresholded_scores.where("usable").withColumn("day", utc_day(F.col("scored_at")))
            .groupBy("doc_id", *TOTAL_COLUMNS).agg(F.count("*").alias("n"))
            .withColumn("document", F.struct("task", "doc_id")))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in TOTAL_COLUMNS])
    totals = once.cube(*TOTAL_COLUMNS).agg(names.alias("level"), F.sum("n").alias("scorings"),
                                           F.countDistinct("document").alias("documents"))
    # Without any scorings the grand total would still be a row.
    return (totals.where("scorings > 0").withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))
            .select("level", *TOTAL_COLUMNS, "scorings", "documents"))
