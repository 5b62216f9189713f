"""Jobs that train, persist, load and apply the text classifiers.

Models are stored by catalog name in the model store (below the session's
shared folder unless ``tessera.model.store`` is set).  The ``train_*`` jobs
train and overwrite them.  Scoring jobs only load them, fail naming a missing
one, and apply them as a narrow, shuffle-free transformation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_post_text, has_text, split_sentences, strip_ws
from tessera.ml import stages as S
from tessera.ml.catalog import UnknownModelError, lookup_model
from tessera.ml.classifier import (ModelSpec, bind, load_classifier, save_classifier, score, score_by_all,
                                   score_by_key, train_classifier)
from tessera.ml.encoder import EncoderSpec
from tessera.operators import corpus as C
from tessera.operators import metrics as M
from tessera.operators import posts as P
from tessera.plans.common import quarantine, table, write_parquet
from tessera.plans.corpus_jobs import valid_fake_news
from tessera.session import job_dir, model_store
from tessera.sources.csv import read_csv_folder, write_csv_folder
from tessera.sources.tables import require_columns

# Where each task's training text and labels live.
TASK_TEXT = {"sentiment": ("review_corpus", "review_id", "text"),
             "news": ("news_corpus", "article_id", "description"),
             "fake_news": ("fake_news_articles", "article_id", "text")}
KNOWN_TASKS = list(TASK_TEXT)


@dataclass
class Trained:
    path: str
    spec: ModelSpec
    loss_history: list[float]
    test: DataFrame
    truth_col: str


def held_out_fifth(text_col: str) -> F.Column:
    """True for about a fifth of rows, decided by the text alone (copies stay together)."""
    bucket = F.conv(F.substring(F.md5(F.col(text_col)), 1, 8), 16, 10).cast("long")
    return F.pmod(bucket, F.lit(5)) == 0


def catalog_spec(catalog_row: dict, encoder: EncoderSpec | None = None) -> ModelSpec:
    enc = encoder or EncoderSpec(width=int(catalog_row.get("width") or 512))
    return ModelSpec(model_name=catalog_row["model_name"], task=catalog_row["task"],
                     labels=list(catalog_row["labels"]),
                     threshold=catalog_row.get("threshold"),
                     threshold_label=catalog_row.get("threshold_label"),
                     encoder=enc)


def train_split(spark: SparkSession, base_dir: str, task: str, job: str):
    """(train, test, text_col, truth_col) with invalid rows set aside."""
    if task == "sentiment":
        kept, rejected = C.validate_corpus(table(spark, base_dir, "review_corpus"), C.REVIEWS)
        quarantine(spark, job, rejected)
        return kept.where(F.col("split") == "train"), kept.where(F.col("split") == "test"), "text", "label"
    if task == "news":
        kept, rejected = C.validate_corpus(table(spark, base_dir, "news_corpus"), C.NEWS)
        quarantine(spark, job, rejected)
        return (kept.where(F.col("split") == "train"), kept.where(F.col("split") == "test"),
                "description", "category")
    if task == "fake_news":
        arts = table(spark, base_dir, "fake_news_articles")
        require_columns(arts, ["text", "label"], "fake_news_articles")
        labelled = valid_fake_news(arts)
        hold = held_out_fifth("text")
        return labelled.where(~hold), labelled.where(hold), "text", "label"
    raise UnknownModelError(f"unknown task {task!r}")


def train_named(spark: SparkSession, base_dir: str, model_name: str | None = None,
                task: str | None = None, lang: str = "en") -> Trained:
    """Train the catalog model (by name, or the one serving task and lang) and save it."""
    catalog = table(spark, base_dir, "model_catalog")
    row = lookup_model(catalog, name=model_name, task=task, lang=lang)
    name = row["model_name"]
    train, test, text_col, label_col = train_split(spark, base_dir, row["task"], f"train_{name}")
    spec = catalog_spec(row)
    path = f"{model_store(spark, base_dir)}/{name}"
    trained = train_classifier(train, text_col, label_col, spec)
    save_classifier(trained.model, path)
    return Trained(path, spec, trained.loss_history, test, label_col)


def load_named(spark: SparkSession, base_dir: str, model_name: str | None = None,
               task: str | None = None, lang: str = "en") -> tuple[PipelineModel, dict]:
    """Resolve a model in the catalog and load it from the store; it is never trained or downloaded here."""
    row = lookup_model(table(spark, base_dir, "model_catalog"), name=model_name, task=task, lang=lang)
    path = f"{model_store(spark, base_dir)}/{row['model_name']}"
    try:
        spark.read.text(f"{path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise UnknownModelError(f"model {row['model_name']!r} is not in the store at {path}") from error
    return load_classifier(path, catalog_spec(row).encoder.fingerprint), row


def _report(test_scored: DataFrame, truth_col: str, prediction_col: str) -> DataFrame:
    return M.classification_report(test_scored.select(F.col(truth_col).alias("truth"),
                                                      F.col(prediction_col).alias("prediction")))


def train_news_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the news-topic model, save it, and report per-topic held-out quality."""
    t = train_named(spark, base_dir, task="news")
    model = load_classifier(t.path, t.spec.encoder.fingerprint)
    scored = score(t.test, model, "description")
    rep = _report(scored, t.truth_col, "raw_prediction")
    return write_parquet(rep, f"{job_dir(spark, 'train_news_classifier')}/report")


def train_sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the sentiment model (neutral below 0.6), save it, report on confident rows."""
    t = train_named(spark, base_dir, task="sentiment")
    model = load_classifier(t.path, t.spec.encoder.fingerprint)
    scored = score(t.test, model, "text").select(F.col(t.truth_col).alias("truth"), "prediction")
    out = M.report_with_coverage(scored, abstain_label=t.spec.threshold_label)
    return write_parquet(out, f"{job_dir(spark, 'train_sentiment_classifier')}/report")


def train_fake_news_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train fakenews_use_v1 on labelled articles, save it, report held-out quality."""
    t = train_named(spark, base_dir, model_name="fakenews_use_v1")
    model = load_classifier(t.path, t.spec.encoder.fingerprint)
    scored = score(t.test, model, "text")
    rep = _report(scored, t.truth_col, "raw_prediction")
    return write_parquet(rep, f"{job_dir(spark, 'train_fake_news_classifier')}/report")


def training_loss_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss per training iteration of each task's classifier."""
    rows = []
    for task in KNOWN_TASKS:
        t = train_named(spark, base_dir, task=task)
        rows += [(t.spec.model_name, t.spec.task, i, float(v)) for i, v in enumerate(t.loss_history)]
    return spark.createDataFrame(rows, "model_name string, task string, iteration int, loss double")


def scored_folder(spark, job: str, scored: DataFrame, csv: bool) -> DataFrame:
    path = f"{job_dir(spark, job)}/scored"
    if not csv:
        return write_parquet(scored, path)
    write_csv_folder(scored, path)
    back = read_csv_folder(spark, path)
    types = dict(scored.dtypes)
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in scored.columns])


def score_table(df: DataFrame, model: PipelineModel, id_col: str, text_col: str,
                skip: str = "blank") -> DataFrame:
    """Score every row of an uploaded table; fails naming a missing text column."""
    require_columns(df, [id_col, text_col], "uploaded table")
    out = score(df, model, text_col, skip)
    return out.select(id_col, text_col, "prediction", "confidence")


def score_review_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review scored with the saved sentiment model; written as header CSV."""
    model, _ = load_named(spark, base_dir, task="sentiment")
    reviews = table(spark, base_dir, "review_corpus")
    scored = score_table(reviews, model, "review_id", "text")
    return scored_folder(spark, "score_review_table", scored, csv=True)


def score_news_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every news snippet with its best topic; written as header CSV."""
    model, _ = load_named(spark, base_dir, task="news")
    news = table(spark, base_dir, "news_corpus")
    scored = score_table(news, model, "article_id", "description")
    return scored_folder(spark, "score_news_table", scored, csv=True)


def score_fake_news_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article labelled fake or real by the catalog's fakenews_use_v1."""
    model, row = load_named(spark, base_dir, model_name="fakenews_use_v1")
    if row["task"] != "fake_news" or row["lang"] != "en":
        raise UnknownModelError("fakenews_use_v1 does not serve fake_news in en")
    arts = table(spark, base_dir, "fake_news_articles", ["article_id", "text"])
    scored = score_table(arts, model, "article_id", "text").select("article_id", "prediction", "confidence")
    return scored_folder(spark, "score_fake_news_table", scored, csv=False)


def score_requests_with(requests: DataFrame, models: dict[str, PipelineModel]) -> tuple[DataFrame, DataFrame]:
    """(scored, rejected) for a table of requests.

    Requests whose task is not exactly a known task are rejected; null or
    empty texts are skipped; blank texts are scored.  Each task's rows are
    scored by that task's model.
    """
    known = F.col("task").isin(*models)
    rejected = requests.where(~known | F.col("task").isNull()).select(
        "request_id", "task", F.lit("unknown_task").alias("reason"))
    todo = requests.where(known & F.col("text").isNotNull() & (F.col("text") != ""))
    scored = score_by_key(todo, models, "task", "text", skip="empty")
    return scored.select("request_id", "task", "prediction", "confidence"), rejected


def task_models(spark: SparkSession, base_dir: str) -> dict[str, PipelineModel]:
    """Each task's model for lang en (latest save), loaded once."""
    return {task: load_named(spark, base_dir, task=task)[0] for task in KNOWN_TASKS}


def score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ad-hoc request scored by its task's model; unknown tasks recorded."""
    reqs = table(spark, base_dir, "score_requests", ["request_id", "task", "text"])
    scored, rejected = score_requests_with(reqs, task_models(spark, base_dir))
    quarantine(spark, "score_requests", rejected)
    return scored


def model_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-memory and saved-then-reloaded sentiment models, side by side on held-out reviews."""
    catalog = table(spark, base_dir, "model_catalog")
    row = lookup_model(catalog, task="sentiment", lang="en")
    train, test, text_col, _ = train_split(spark, base_dir, "sentiment", "model_roundtrip_check")
    spec = catalog_spec(row)
    tm = train_classifier(train, text_col, "label", spec)
    path = f"{job_dir(spark, 'model_roundtrip_check')}/model"
    save_classifier(tm.model, path)
    loaded = load_classifier(path, spec.encoder.fingerprint)
    first = score(test.select("review_id", "text"), tm.model, "text").select(
        "review_id", "text", F.col("prediction").alias("prediction_saved"),
        F.col("confidence").alias("confidence_saved"))
    both = score(first, loaded, "text").select(
        "review_id", "prediction_saved", F.col("prediction").alias("prediction_loaded"),
        "confidence_saved", F.col("confidence").alias("confidence_loaded"))
    return both


def predict_per_sentence(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sentiment label per sentence of each review."""
    model, _ = load_named(spark, base_dir, task="sentiment")
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "text"]).where(has_text("text"))
    sentences = reviews.select("review_id", F.posexplode(split_sentences("text")).alias(
        "sentence_index", "sentence")).where(has_text("sentence"))
    out = score(sentences, model, "sentence")
    return out.select("review_id", "sentence_index", "sentence", "prediction", "confidence")


def label_article_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sentence of an article as fake or real, by position, beside the label of the first one."""
    model, _ = load_named(spark, base_dir, model_name="fakenews_use_v1")
    articles = table(spark, base_dir, "fake_news_articles", ["article_id", "text"]).where(has_text("text"))
    sentences = articles.select("article_id", F.posexplode(split_sentences(strip_ws("text"))).alias(
        "pos", "document"))
    labelled = score(sentences, model, "document").select("article_id", "pos", "document",
                                                          F.col("raw_prediction").alias("label"))
    first = F.max(F.when(F.col("pos") == 0, F.col("label"))).over(Window.partitionBy("article_id"))
    return labelled.withColumn("first_label", first)


def label_feed_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment, news topic and fake or real for every original English post, written to a table."""
    models = task_models(spark, base_dir)
    feed = table(spark, base_dir, "post_messages", ["msg_id", "payload", "received_at"])
    posts = P.original_en_messages(feed, ["post_id", "screen_name", "post_text"]).select(
        "msg_id", "post_id", "screen_name", clean_post_text("post_text").alias("clean_text"))
    labels = {"sentiment": "sentiment", "topic": "news", "veracity": "fake_news"}
    labelled = score_by_all(posts, {label: models[task] for label, task in labels.items()}, "clean_text")
    return write_parquet(labelled, f"{job_dir(spark, 'label_feed_posts')}/posts")


def embed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review as the fixed-width vector the sentiment classifier sees."""
    model, _ = load_named(spark, base_dir, task="sentiment")
    encoder = PipelineModel(stages=[s for s in bind(model, "text").stages
                                    if not isinstance(s, S.ScoreDecoder)][:-1])
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "text"])
    vecs = encoder.transform(reviews)
    return vecs.select("review_id", vector_to_array(F.col(S.FEATURES), "float32").alias("embedding"))


def score_upload_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each task's uploaded table and count rows per predicted label."""
    models = task_models(spark, base_dir)
    parts = []
    for task, (name, id_col, text_col) in TASK_TEXT.items():
        df = table(spark, base_dir, name, [id_col, text_col])
        s = score(df, models[task], text_col).select(
            F.lit(task).alias("task"), F.col(id_col).alias("doc_id"), "prediction", "confidence")
        parts.append(s)
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2])
    written = write_parquet(scored, f"{job_dir(spark, 'score_upload_label_counts')}/scored")
    return (written.where(F.col("prediction").isNotNull())
                   .groupBy("task", "prediction").agg(F.count("*").alias("rows")))


def phrase_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted sentiment of tracked original English posts, counted per phrase."""
    model, _ = load_named(spark, base_dir, task="sentiment")
    feed = table(spark, base_dir, "post_messages", ["msg_id", "payload", "received_at"])
    phrases = P.one_per_text(table(spark, base_dir, "tracked_phrases", ["phrase_id", "phrase", "active"]))
    posts = P.match_phrases(P.original_en_messages(feed, ["post_text"]), phrases, carry=["post_text"])
    cleaned = posts.select("phrase", clean_post_text("post_text").alias("clean_text"))
    return (score(cleaned, model, "clean_text", skip="empty")
            .groupBy("phrase", "prediction").agg(F.count("*").alias("posts")))
