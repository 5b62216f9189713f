"""Retraining, scoring what is missing, and models on outside sentence vectors."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.ml.batch_encoder import encode_texts, hashed_word_encoder
from tessera.ml.catalog import UnknownModelError
from tessera.ml.classifier import FingerprintMismatch, load_classifier
from tessera.ml.vectors import VectorSpec, score_vectors
from tessera.plans import deployment_jobs, model_jobs
from tessera.plans.score_jobs import V1_MODELS, unscored_documents
from tessera.session import model_store
from tessera.sources.csv import write_csv_folder
from tessera.sources.tables import read_table


@pytest.fixture
def store(spark, tmp_dir):
    """An empty model store for one test."""
    spark.conf.set("tessera.model.store", f"{tmp_dir}/models")
    yield
    spark.conf.unset("tessera.model.store")


def test_model_on_sentence_vectors(spark, sf001, store):
    got = deployment_jobs.train_on_sentence_vectors(spark, sf001).cache()
    assert got.where("confidence not between 0.5 and 1 or (prediction = 'neutral') != (confidence < 0.6)").count() == 0
    sure = got.where("prediction != 'neutral'")
    largest = sure.groupBy("label").count().agg(F.max("count")).first()[0]
    assert sure.where("prediction = label").count() > largest
    path = f"{model_store(spark, sf001)}/sentiment_on_sentence_vectors"
    model = load_classifier(path, "sentence_encoder_512/width=512")
    for encoder, width in (("sentence_encoder_256", 256), ("sentence_encoder_512", 3), ("another", 512)):
        other = spark.createDataFrame([(encoder, [0.5] * width)], "encoder string, vector array<float>")
        with pytest.raises(Exception, match=f"sentence_encoder_512 with width 512, but got {encoder} with width {width}"):
            score_vectors(other, model).collect()


def test_model_on_vectors_of_a_users_encoder(spark, sf001, store):
    got = deployment_jobs.train_with_own_encoder(spark, sf001).collect()
    encode = hashed_word_encoder()
    reviews = {r.review_id: r.text for r in read_table(spark, sf001, "review_corpus", ["review_id", "text"]).collect()}
    for row in got[:200]:  # texts encoded together are those encoded one by one
        assert row.vector == pytest.approx(encode([reviews[row.review_id]])[0].tolist(), abs=1e-6)
    sure = [row for row in got if row.prediction != "neutral"]
    assert sum(row.prediction == row.label for row in sure) > max(Counter(row.label for row in sure).values())
    with pytest.raises(FingerprintMismatch, match="hashed_words/width=512.*another/width=8"):
        load_classifier(f"{model_store(spark, sf001)}/sentiment_on_hashed_words", "another/width=8")


def test_encoder_gets_batches_and_its_width_is_checked(spark):
    texts = spark.createDataFrame([("a",), (None,), ("",), ("b c",)], "text string").coalesce(1)
    sizes = encode_texts(texts, lambda: lambda batch: [[len(t), len(batch)] for t in batch], VectorSpec("sizes", 2), batch=2)
    assert [row.vector for row in sizes.collect()] == [[1, 2], None, [0, 2], [3, 1]]
    assert {row.encoder for row in sizes.collect()} == {"sizes"}
    with pytest.raises(Exception, match="encoder sizes should give width 3"):
        encode_texts(texts, lambda: lambda batch: [[0, 1]] * len(batch), VectorSpec("sizes", 3)).collect()


def test_only_a_better_model_is_promoted(spark, sf001, store):
    for row in deployment_jobs.retrain_and_promote(spark, sf001).collect():
        assert row.evaluated > 0 and row.promoted == (row.new_accuracy > row.deployed_accuracy)
        if row.promoted:
            model_jobs.load_named(spark, sf001, model_name=row.model_name)
        else:
            with pytest.raises(UnknownModelError):
                model_jobs.load_named(spark, sf001, model_name=row.model_name)


def test_backlog_and_uploads(spark, sf001, store, tmp_dir):
    with pytest.raises(UnknownModelError, match="sentiment_use_v1"):
        deployment_jobs.score_backlog(spark, sf001)
    for name in V1_MODELS.values():
        model_jobs.train_named(spark, sf001, model_name=name)
    first = deployment_jobs.score_backlog(spark, sf001, f"{tmp_dir}/scores").collect()
    again = deployment_jobs.score_backlog(spark, sf001, f"{tmp_dir}/scores").collect()
    assert not any(r.newly_scored for r in again)
    assert sorted(map(repr, (r[:5] for r in first))) == sorted(map(repr, (r[:5] for r in again)))
    missing = {(r.task, r.doc_id) for r in unscored_documents(spark, sf001).collect()}
    assert missing and missing == {(r.task, r.doc_id) for r in first if r.newly_scored or r.prediction is None}

    model_jobs.train_named(spark, sf001, task="sentiment")
    reviews = read_table(spark, sf001, "review_corpus", ["text", "review_id", "split"])
    write_csv_folder(reviews, f"{tmp_dir}/upload")
    got = deployment_jobs.score_uploaded_csv(spark, {"sentiment": f"{tmp_dir}/upload"}, sf001).collect()
    assert {(r.doc_id, r.text) for r in got} == {(r.review_id, r.text) for r in reviews.collect()}
    assert all((r.prediction is None) == (not (r.text or "").strip()) for r in got)
    write_csv_folder(reviews.drop("text"), f"{tmp_dir}/bad")
    with pytest.raises(ValueError, match="text"):
        deployment_jobs.score_uploaded_csv(spark, {"sentiment": f"{tmp_dir}/bad"}, sf001)


def test_training_rounds_are_chosen_without_test_rows(spark, sf001, store):
    got = deployment_jobs.choose_training_rounds(spark, sf001).collect()
    assert [(row.task, row.rounds) for row in got] == [(t, n) for t in ("sentiment", "news") for n in (5, 30)]
    for task in ("sentiment", "news"):
        train, test, _, label = model_jobs.train_split(spark, sf001, task, "test")
        short, long = [row for row in got if row.task == task]
        assert short.validation_rows == long.validation_rows == train.count()
        assert (short.chosen, long.chosen) == ((True, False) if short.validation_accuracy >= long.validation_accuracy
                                               else (False, True))
        chosen, other = (short, long) if short.chosen else (long, short)
        counts = [row["count"] for row in test.groupBy(label).count().collect()]
        assert other.test_accuracy is None and chosen.test_accuracy > max(counts) / sum(counts)
        load_classifier(f"{model_store(spark, sf001)}/{V1_MODELS[task]}_chosen_rounds")


def test_equal_texts_are_never_judged_by_their_own_model(spark, store):
    # Each text has a label that no other text tells of, so only a model that saw the text gets it right.
    rows = [(f"word{i}", "ab"[i % 2]) for i in range(20) for _ in range(3)]
    spec = deployment_jobs.ModelSpec("m", "t", ["a", "b"], max_iter=5)
    found = deployment_jobs.validation_hits(spark.createDataFrame(rows, "text string, truth string"), [spec], 3).collect()
    # Every fold's unknown words get one and the same label.
    assert [row["rows"] for row in found] == [60] and found[0]["hits"] < 60
