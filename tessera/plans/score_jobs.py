"""Jobs over stored scorings (``model_scores``) and the model catalog."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_blank, normalise_label
from tessera.functions.time import utc_day
from tessera.ml.catalog import lookup_model, resolve_named_models
from tessera.operators import metrics as M
from tessera.operators import scores as SC
from tessera.operators.corpus import FAKE_NEWS_LABELS, SENTIMENT_LABELS
from tessera.operators.upsert import KeyedTable
from tessera.plans.common import quarantine, table
from tessera.session import job_dir
from tessera.sources.csv import read_csv_folder, write_csv_folder

SCORE_COLUMNS = ["score_id", "task", "doc_id", "model_name", "labels", "probs", "scored_at"]
# The deployed v1 model of each task, whose held-out scorings are evaluated.
V1_MODELS = {"sentiment": "sentiment_use_v1", "news": "news_use_v1", "fake_news": "fakenews_use_v1"}


def _scores(spark, base_dir, model_names: list[str] | None = None) -> DataFrame:
    s = table(spark, base_dir, "model_scores", SCORE_COLUMNS)
    if model_names is not None:
        s = s.where(F.col("model_name").isin(*model_names))
    return s


def _catalog(spark, base_dir) -> DataFrame:
    return table(spark, base_dir, "model_catalog")


def _latest(spark, base_dir, model_names: list[str] | None = None) -> DataFrame:
    return SC.latest_model_scores(_scores(spark, base_dir, model_names), _catalog(spark, base_dir))


def select_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top label and confidence of every stored scoring."""
    return SC.select_predictions(_scores(spark, base_dir))


def class_scores_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per class of every usable scoring."""
    return SC.class_scores_long(_scores(spark, base_dir))


def apply_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thresholded prediction of every scoring (neutral below 0.6 for sentiment models)."""
    t = SC.apply_threshold(_scores(spark, base_dir), _catalog(spark, base_dir))
    return t.select("score_id", "task", "doc_id", "model_name", "raw_prediction", "confidence",
                    "prediction")


def prediction_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of all usable scorings by task, model, label and day, with every subtotal."""
    return SC.prediction_totals(SC.apply_threshold(_scores(spark, base_dir), _catalog(spark, base_dir)))


def drop_neutral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorings left after removing abstentions and failures."""
    return SC.drop_neutral(SC.apply_threshold(_scores(spark, base_dir), _catalog(spark, base_dir)))


def latest_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest usable scoring per document and model."""
    return _latest(spark, base_dir).drop("raw_prediction")


def upsert_latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the scorings day by day into a keyed table of current predictions."""
    scores = _scores(spark, base_dir)
    catalog = _catalog(spark, base_dir)
    target = KeyedTable(spark, f"{job_dir(spark, 'upsert_latest_scores')}/current")
    days = [r["day"] for r in scores.select(utc_day(F.col("scored_at")).alias("day"))
                                   .distinct().orderBy("day").collect()]
    current = None
    for day in days:
        start = (day - dt.date(1970, 1, 1)).days * 86_400
        batch = scores.where((F.col("scored_at") >= F.timestamp_seconds(F.lit(start)))
                             & (F.col("scored_at") < F.timestamp_seconds(F.lit(start + 86_400))))
        current = target.merge(SC.latest_model_scores(batch, catalog))
    if current is None:
        return SC.latest_model_scores(scores, catalog).drop("raw_prediction")
    return current.select("task", "doc_id", "model_name", "score_id", "scored_at",
                          "prediction", "confidence")


def validate_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorings that cannot be used, with the first reason; written to quarantine."""
    bad = SC.validate_model_scores(_scores(spark, base_dir), _catalog(spark, base_dir))
    path = quarantine(spark, "validate_model_scores", bad)
    return spark.read.parquet(path)


def prediction_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current predictions per model and label, ranked."""
    return SC.prediction_label_counts(_latest(spark, base_dir))


def prediction_label_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each predicted label's share of a model's current predictions."""
    return SC.prediction_label_shares(_latest(spark, base_dir))


def top_confident_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most confident documents per task and raw top label of the v1 models."""
    return SC.top_confident_predictions(_latest(spark, base_dir, list(V1_MODELS.values())))


def score_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of each predicted label per model."""
    return SC.score_drift_by_day(_scores(spark, base_dir), _catalog(spark, base_dir))


def approx_confidence_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of current confidence per model."""
    return SC.approx_confidence_quantiles(_latest(spark, base_dir))


def expected_scorings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that should have a current score, with their text and their task's v1 model."""
    parts = [("sentiment", "review_corpus", "review_id", "text", True),
             ("news", "news_corpus", "article_id", "description", True),
             ("fake_news", "fake_news_articles", "article_id", "text", False)]
    frames = []
    for task, name, id_col, text_col, has_split in parts:
        docs = table(spark, base_dir, name, [id_col, text_col] + ["split"] * has_split)
        if has_split:
            docs = docs.where(F.col("split") == "test")
        frames.append(docs.select(F.lit(task).alias("task"), F.col(id_col).alias("doc_id"),
                                  F.lit(V1_MODELS[task]).alias("model_name"), F.col(text_col).alias("text")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def unscored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that should have a current score from their task's v1 model but have none."""
    expected = expected_scorings(spark, base_dir).drop("text")
    return SC.unscored_documents(expected, _scores(spark, base_dir, list(V1_MODELS.values())))


def resolve_named_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model serving each task and language: latest save, ties to the first name."""
    return resolve_named_models(_catalog(spark, base_dir))


# --- evaluation pairs -------------------------------------------------------

def sentiment_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, truth, prediction, raw_prediction, confidence) for held-out reviews."""
    latest = _latest(spark, base_dir, [V1_MODELS["sentiment"]])
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "label"])
    truth = normalise_label("label")
    r = reviews.select(F.col("review_id").alias("doc_id"), truth.alias("truth")).where(
        F.col("truth").isin(*SENTIMENT_LABELS))
    return latest.join(r, "doc_id").select("doc_id", "truth", "prediction", "raw_prediction",
                                           "confidence")


def news_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    name = V1_MODELS["news"]
    labels = lookup_model(_catalog(spark, base_dir), name=name)["labels"]
    latest = _latest(spark, base_dir, [name])
    news = table(spark, base_dir, "news_corpus", ["article_id", "category"])
    n = news.select(F.col("article_id").alias("doc_id"), normalise_label("category").alias("truth")
                    ).where(F.col("truth").isin(*labels))
    return latest.join(n, "doc_id").select("doc_id", "truth", F.col("raw_prediction").alias("prediction"))


def fake_news_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = _latest(spark, base_dir, [V1_MODELS["fake_news"]])
    arts = table(spark, base_dir, "fake_news_articles", ["article_id", "label"])
    a = arts.select(F.col("article_id").alias("doc_id"), normalise_label("label").alias("truth")
                    ).where(F.col("truth").isin(*FAKE_NEWS_LABELS))
    return latest.join(a, "doc_id").select("doc_id", "truth", F.col("raw_prediction").alias("prediction"))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-label quality of the sentiment model on held-out reviews, neutral dropped."""
    pairs = sentiment_pairs(spark, base_dir).where(F.col("prediction") != "neutral")
    return M.classification_report(pairs)


def classification_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, coverage and averaged quality of the sentiment model."""
    return M.classification_summary(sentiment_pairs(spark, base_dir), abstain_label="neutral")


def news_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-topic quality of the news model on held-out snippets."""
    return M.classification_report(news_pairs(spark, base_dir))


def fake_news_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class quality of the fake-news model on labelled articles."""
    return M.classification_report(fake_news_pairs(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """(task, truth, prediction) pair counts for the three v1 models."""
    parts = [
        M.confusion_counts(sentiment_pairs(spark, base_dir)).withColumn("task", F.lit("sentiment")),
        M.confusion_counts(news_pairs(spark, base_dir)).withColumn("task", F.lit("news")),
        M.confusion_counts(fake_news_pairs(spark, base_dir)).withColumn("task", F.lit("fake_news")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("task", "truth", "prediction", "pairs")


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and accuracy of the sentiment model at thresholds 0.50 to 0.95."""
    return SC.threshold_sweep(sentiment_pairs(spark, base_dir))


def preview_tail(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last five current sentiment predictions by review id, with text and label."""
    latest = _latest(spark, base_dir, [V1_MODELS["sentiment"]]).select(
        F.col("doc_id").alias("review_id"), "prediction")
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "label", "text"])
    last = reviews.select("review_id").join(latest, "review_id").orderBy(F.desc("review_id")).limit(n)
    return (reviews.join(F.broadcast(last), "review_id").orderBy(F.desc("review_id"))
            .select("review_id", "label", "text", "prediction"))


def export_scored_reviews_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with their current sentiment label, exported as header CSV and read back.

    The read-back is checked against what was written with an order-free
    checksum (row count and sum of row hashes), computed by one aggregation
    on each side; a mismatch is an error.
    """
    latest = _latest(spark, base_dir, [V1_MODELS["sentiment"]]).select(
        F.col("doc_id").alias("review_id"), "prediction")
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "text"])
    rows = (reviews.join(latest, "review_id").select("review_id", "text", "prediction")
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        path = f"{job_dir(spark, 'export_scored_reviews_csv')}/csv"
        write_csv_folder(rows, path)
        back = read_csv_folder(spark, path).select(
            F.col("review_id").cast("long").alias("review_id"), "text", "prediction")
        return _checked_roundtrip(rows, back)
    finally:
        rows.unpersist()


def _checksum(df: DataFrame) -> tuple:
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count("*").alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).collect()[0]
    return r["n"], r["s"]


def _checked_roundtrip(written: DataFrame, back: DataFrame) -> DataFrame:
    a, b = _checksum(written), _checksum(back)
    if a != b:
        raise ValueError(f"CSV read-back differs from the rows written: {a} != {b}")
    return back


def request_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per task value: requests, null, empty and blank texts, distinct texts."""
    r = table(spark, base_dir, "score_requests", ["task", "text"])
    t = F.col("text")
    return r.groupBy("task").agg(
        F.count("*").alias("requests"),
        F.count(F.when(t.isNull(), 1)).alias("null_text"),
        F.count(F.when(t == "", 1)).alias("empty_text"),
        F.count(F.when(is_blank(t), 1)).alias("blank_text"),
        F.countDistinct(t).alias("distinct_texts"))


def sentiment_model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the current predictions of the two sentiment models agree, per document.

    Documents with a current (thresholded) prediction from both
    sentiment_use_v1 and sentiment_use_v2 are paired on doc_id; one row per
    (v1 prediction, v2 prediction) with the number of documents.
    """
    latest = _latest(spark, base_dir, ["sentiment_use_v1", "sentiment_use_v2"])
    v1 = latest.where(F.col("model_name") == "sentiment_use_v1").select(
        "doc_id", F.col("prediction").alias("v1_prediction"))
    v2 = latest.where(F.col("model_name") == "sentiment_use_v2").select(
        "doc_id", F.col("prediction").alias("v2_prediction"))
    return (v1.join(v2, "doc_id").groupBy("v1_prediction", "v2_prediction")
              .agg(F.count("*").alias("documents")))


def request_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring demand per task value and UTC hour: requests, scorable ones, distinct texts.

    Scorable means a non-null, non-empty text (what request scoring accepts);
    the hourly series sizes the scoring service.
    """
    from tessera.functions.time import utc_hour
    r = table(spark, base_dir, "score_requests", ["task", "text", "requested_at"])
    t = F.col("text")
    return (r.groupBy("task", utc_hour(F.col("requested_at")).alias("hour_start"))
             .agg(F.count("*").alias("requests"),
                  F.count(F.when(t.isNotNull() & (t != ""), 1)).alias("scorable"),
                  F.countDistinct(t).alias("distinct_texts")))
