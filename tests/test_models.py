"""Training, persistence and scoring laws of the text classifiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.ml.classifier import (FingerprintMismatch, ModelSpec, load_classifier, save_classifier,
                                   score, score_by_all, train_classifier)
from tessera.ml.encoder import EncoderSpec
from tessera.ml.stages import TOKENS
from tessera.operators.corpus import REVIEWS, validate_corpus
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def reviews(spark, sf001):
    kept, _ = validate_corpus(read_table(spark, sf001, "review_corpus"), REVIEWS)
    return kept


@pytest.fixture(scope="module")
def sentiment(reviews):
    spec = ModelSpec("sentiment_test", "sentiment", ["negative", "positive"],
                     threshold=0.6000000238418579, threshold_label="neutral")
    return train_classifier(reviews.where("split = 'train'"), "text", "label", spec)


def test_beats_majority_and_laws_hold(sentiment, reviews):
    test = reviews.where("split = 'test'")
    out = score(test, sentiment.model, "text")
    n = test.count()
    assert out.count() == n
    acc = out.agg(F.avg((F.col("raw_prediction") == F.col("label")).cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert acc > majority
    bad = out.where((F.col("confidence") < 0.5) | (F.col("confidence") > 1)
                    | ((F.col("prediction") == "neutral") != (F.col("confidence") < 0.6)))
    assert bad.count() == 0
    sums = out.select(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_blank_text_gets_no_prediction(spark, sentiment):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " \t\n"), (4, "superb")], "id long, text string")
    got = {r["id"]: r["prediction"] for r in score(df, sentiment.model, "text").collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is not None
    empty_rule = {r["id"]: r["prediction"] for r in score(df, sentiment.model, "text", skip="empty").collect()}
    assert empty_rule[3] is not None and empty_rule[2] is None


def test_equal_texts_equal_predictions(spark, sentiment):
    df = spark.createDataFrame([(i, "a warm and moving film") for i in range(20)], "id long, text string")
    assert score(df.repartition(4), sentiment.model, "text").select("prediction", "confidence").distinct().count() == 1


def test_save_load_round_trip(spark, sentiment, reviews, tmp_dir):
    path = f"{tmp_dir}/model"
    save_classifier(sentiment.model, path)
    loaded = load_classifier(path, sentiment.spec.encoder.fingerprint)
    test = reviews.where("split = 'test'").select("review_id", "text")
    a = score(test, sentiment.model, "text").select("review_id", F.col("confidence").alias("a"), F.col("prediction").alias("pa"))
    b = score(test, loaded, "text").select("review_id", F.col("confidence").alias("b"), F.col("prediction").alias("pb"))
    diff = a.join(b, "review_id").where((F.abs(F.col("a") - F.col("b")) > 1e-9) | (F.col("pa") != F.col("pb")))
    assert diff.count() == 0
    with pytest.raises(FingerprintMismatch):
        load_classifier(path, EncoderSpec(width=1024).fingerprint)


def test_missing_text_column_is_named(spark, sentiment):
    df = spark.createDataFrame([(1, "x")], "id long, body string")
    with pytest.raises(Exception, match="text"):
        score(df, sentiment.model, "text").collect()


def test_every_backend_beats_majority(spark, reviews):
    train = reviews.where("split = 'train'")
    test = reviews.where("split = 'test'")
    n = test.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / n
    for backend, iters in (("naive_bayes", 1), ("mlp", 100)):
        spec = ModelSpec("m", "sentiment", ["negative", "positive"], backend=backend, max_iter=iters)
        tm = train_classifier(train, "text", "label", spec)
        out = score(test, tm.model, "text")
        assert out.where(F.col("prediction").isNull()).count() == 0
        acc = out.agg(F.avg((F.col("raw_prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > majority, (backend, acc, majority)


def test_training_reads_the_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("a warm film", "good"), ("a dull film", "bad")] * 20
    texts = spark.createDataFrame(rows, "text string, label string").mapInArrow(count, "text string, label string")
    trained = train_classifier(texts, "text", "label", ModelSpec("once", "sentiment", ["good", "bad"], max_iter=3))
    assert read.value == len(rows)
    got = score(spark.createDataFrame(rows[:2], "text string, label string"), trained.model, "text").collect()
    assert [row.prediction for row in got] == ["good", "bad"]


def test_several_models_tokenise_once(spark, sentiment, reviews):
    strict = sentiment.model.copy()
    strict.stages[-1]._set(threshold=0.9)
    posts = reviews.select("review_id", "text").unionAll(spark.createDataFrame([(-1, None), (-2, " ")], "id long, text string"))
    out = score_by_all(posts, {"usual": sentiment.model, "strict": strict}, "text")
    assert out._jdf.queryExecution().analyzed().toString().count(f"AS {TOKENS}") == 1
    for name, model in (("usual", sentiment.model), ("strict", strict)):
        alone = score(posts, model, "text").select("review_id", F.col("prediction").alias(name))
        assert out.select("review_id", name).exceptAll(alone).isEmpty() and out.count() == alone.count()


def test_training_steps_run_no_more_tasks_with_more_shuffle_partitions(spark):
    rows = [(f"{word} thing {i}", label) for i in range(40) for word, label in (("good", "pos"), ("bad", "neg"))]
    context, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    partitions = 4 * context.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    context.setJobGroup("training-steps", "")
    try:
        trained = train_classifier(spark.createDataFrame(rows, "text string, label string"), "text", "label",
                                   ModelSpec("m", "t", ["pos", "neg"]))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tracker = context.statusTracker()
    stages = {i for job in tracker.getJobIdsForGroup("training-steps") for i in tracker.getJobInfo(job).stageIds}
    wide = [i for i in stages if (info := tracker.getStageInfo(i)) and info.numTasks >= partitions]
    assert len(trained.loss_history) > 5
    assert 0 < len(wide) <= 5
