"""Scoring jobs over the tables: request scoring in batch and as a stream, table scoring laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import model_jobs
from tessera.sources.tables import read_table
from tessera.streaming import jobs as streams


@pytest.fixture(scope="module", autouse=True)
def saved_models(spark, sf0001):
    for task in model_jobs.KNOWN_TASKS:
        model_jobs.train_named(spark, sf0001, task=task)
    model_jobs.train_named(spark, sf0001, model_name="fakenews_use_v1")


def test_stream_and_batch_request_scoring_agree(spark, sf0001):
    batch = model_jobs.score_requests(spark, sf0001)
    streamed = streams.stream_score_requests(spark, sf0001)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
    reqs = read_table(spark, sf0001, "score_requests")
    expected = reqs.where(F.col("task").isin("sentiment", "news", "fake_news")
                          & F.col("text").isNotNull() & (F.col("text") != "")).count()
    assert batch.count() == expected
    allowed = {"sentiment": {"negative", "positive", "neutral"},
               "news": {"politics", "business", "sport", "science", "culture", "health"},
               "fake_news": {"fake", "real"}}
    for r in batch.select("task", "prediction").distinct().collect():
        assert r["prediction"] in allowed[r["task"]]


def test_review_table_scoring_laws(spark, sf0001):
    out = model_jobs.score_review_table(spark, sf0001)
    n = read_table(spark, sf0001, "review_corpus").count()
    assert out.count() == n
    bad = out.where(F.col("prediction").isNotNull()
                    & ((F.col("confidence") < 0.5) | (F.col("confidence") > 1)
                       | ((F.col("prediction") == "neutral") != (F.col("confidence") < 0.6))))
    assert bad.count() == 0
    per_text = out.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.countDistinct("prediction").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0


def test_upload_label_counts_sum_to_scored_rows(spark, sf0001):
    counts = {(r["task"], r["prediction"]): r["rows"]
              for r in model_jobs.score_upload_label_counts(spark, sf0001).collect()}
    from tessera.functions.text import has_text
    reviews = read_table(spark, sf0001, "review_corpus").where(has_text("text")).count()
    assert sum(v for (t, _), v in counts.items() if t == "sentiment") == reviews


def test_missing_model_and_unknown_lookups_are_named(spark, sf0001, tmp_dir):
    from tessera.ml.catalog import UnknownModelError, lookup_model
    catalog = read_table(spark, sf0001, "model_catalog")
    assert lookup_model(catalog, name="fakenews_use_v1")["task"] == "fake_news"
    assert lookup_model(catalog, task="sentiment", lang="en")["model_name"] == "sentiment_use_v2"
    assert lookup_model(catalog, task="sentiment", lang="en")["threshold"] == 0.6
    with pytest.raises(UnknownModelError, match="no_such_model"):
        lookup_model(catalog, name="no_such_model")
    with pytest.raises(UnknownModelError, match="'de'"):
        lookup_model(catalog, task="news", lang="de")
    previous = spark.conf.get("tessera.model.store", None)
    spark.conf.set("tessera.model.store", f"{tmp_dir}/empty_store")
    try:
        with pytest.raises(UnknownModelError, match="fakenews_use_v1"):
            model_jobs.load_named(spark, sf0001, model_name="fakenews_use_v1")
    finally:
        if previous is None:
            spark.conf.unset("tessera.model.store")
        else:
            spark.conf.set("tessera.model.store", previous)


def test_single_pass_scoring_equals_per_task_scoring(spark, sf0001):
    from tessera.ml.classifier import score, score_by_key
    models = model_jobs.task_models(spark, sf0001)
    reqs = read_table(spark, sf0001, "score_requests", ["request_id", "task", "text"]).where(
        F.col("task").isin(*models) & F.col("text").isNotNull())
    one = score_by_key(reqs, models, "task", "text", skip="empty").select(
        "request_id", "prediction", "confidence", "raw_prediction")
    parts = [score(reqs.where(F.col("task") == t), m, "text", skip="empty").select(
        "request_id", "prediction", "confidence", "raw_prediction") for t, m in models.items()]
    each = parts[0].unionByName(parts[1]).unionByName(parts[2])
    joined = one.alias("a").join(each.alias("b"), "request_id")
    assert joined.count() == reqs.count()
    diff = joined.where(~F.col("a.prediction").eqNullSafe(F.col("b.prediction"))
                        | (F.abs(F.col("a.confidence") - F.col("b.confidence")) > 1e-12))
    assert diff.count() == 0


def test_sentence_predictions_and_embeddings(spark, sf0001):
    from tessera.functions.text import has_text
    sent = model_jobs.predict_per_sentence(spark, sf0001)
    assert sent.where(~has_text("sentence")).count() == 0
    labels = {r["prediction"] for r in sent.select("prediction").distinct().collect()}
    assert labels <= {"negative", "positive", "neutral"}
    reviews = read_table(spark, sf0001, "review_corpus").where(has_text("text"))
    assert sent.select("review_id").distinct().count() == reviews.count()
    joined = sent.join(reviews.select("review_id", "text"), "review_id")
    assert joined.where(~F.expr("instr(text, sentence) > 0")).count() == 0
    emb = model_jobs.embed_text(spark, sf0001)
    norms = emb.select(F.size("embedding").alias("w"),
                       F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("n2"))
    assert norms.where(F.col("w") != 512).count() == 0
    assert norms.where((F.abs(F.col("n2") - 1) > 1e-4) & (F.col("n2") != 0)).count() == 0


def test_tracked_posts_and_articles_are_labelled_once(spark, sf0001):
    from tessera.plans import feed_jobs
    posts = model_jobs.label_feed_posts(spark, sf0001)
    kept = feed_jobs.filter_original_posts(spark, sf0001)
    assert posts.count() == kept.count() == posts.select("msg_id").distinct().count()
    blank = ~F.col("clean_text").rlike(r"[^\p{IsWhite_Space}]")
    assert posts.where(blank != F.col("sentiment").isNull()).count() == 0
    assert posts.where(F.col("topic").isNull() != F.col("veracity").isNull()).count() == 0
    sentences = model_jobs.label_article_sentences(spark, sf0001)
    per_article = sentences.groupBy("article_id").agg(F.max("pos").alias("last"), F.count("*").alias("n"))
    assert per_article.where("last + 1 != n").count() == 0
    assert sentences.where("pos = 0 and label != first_label or label not in ('fake', 'real')").count() == 0
    tracked = model_jobs.phrase_sentiment_counts(spark, sf0001).groupBy("phrase").agg(F.sum("posts").alias("posts"))
    counts = feed_jobs.tracked_phrase_counts(spark, sf0001).where("posts > 0").select("phrase", "posts")
    assert {tuple(r) for r in tracked.collect()} == {tuple(r) for r in counts.collect()}


def test_author_language_shares_sum_to_one(spark, sf0001):
    from tessera.plans import feed_jobs
    mix = feed_jobs.author_language_mix(spark, sf0001)
    totals = mix.groupBy("screen_name").agg(F.sum("messages").alias("posts"), F.sum("share").alias("share"))
    assert totals.where(F.abs(F.col("share") - 1) > 1e-9).count() == 0
    top = feed_jobs.posts_per_user(spark, sf0001).select("screen_name", "posts")
    assert top.exceptAll(totals.select("screen_name", "posts")).count() == 0
