"""Training and scoring jobs over the test tables: what holds for their results whatever the model learnt."""

from __future__ import annotations

import pytest

from tessera.plans import model_jobs, score_jobs
from tessera.sources.tables import read_table

TOPICS = {"politics", "business", "sport", "science", "culture", "health"}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A model store for this module."""
    spark.conf.set("tessera.model.store", str(tmp_path_factory.mktemp("models")))
    yield
    spark.conf.unset("tessera.model.store")


def label_of(value):
    return (value or "").strip().lower()


def test_class_scores_list_every_class(spark, sf001):
    want = [(row.score_id, label, prob) for row in read_table(spark, sf001, "model_scores").collect()
            if row.labels is not None and row.probs is not None and len(row.labels) == len(row.probs)
            for label, prob in zip(row.labels, row.probs)]
    assert sorted(map(tuple, score_jobs.class_scores_long(spark, sf001).collect())) == sorted(want)


def test_news_model_report_and_scores(spark, sf001, store):
    report = model_jobs.train_news_classifier(spark, sf001).collect()
    news = read_table(spark, sf001, "news_corpus").collect()
    truths = [label_of(row.category) for row in news if row.split == "test" and (row.description or "").strip()]
    truths = [label for label in truths if label in TOPICS]
    assert {row.label: row.support for row in report if row.support} == {x: truths.count(x) for x in set(truths)}
    assert all(0 <= x <= 1 for row in report for x in (row.precision, row.recall, row.f1))
    assert sum(row.recall * row.support for row in report) > max(map(truths.count, TOPICS))

    scored = {row.article_id: row for row in model_jobs.score_news_table(spark, sf001).collect()}
    assert set(scored) == {row.article_id for row in news}
    by_text = {}
    for row in news:
        got = scored[row.article_id]
        assert (got.prediction is None) == (not (row.description or "").strip())
        assert got.prediction is None or got.prediction in TOPICS and 1 / 6 - 1e-9 <= got.confidence <= 1
        assert by_text.setdefault(row.description, got.prediction) == got.prediction


def test_fake_news_model_report_and_scores(spark, sf001, store):
    report = model_jobs.train_fake_news_classifier(spark, sf001).collect()
    assert {row.label for row in report} <= {"fake", "real"}
    assert sum(row.recall * row.support for row in report) > max(row.support for row in report)
    articles = {row.article_id: row.text for row in read_table(spark, sf001, "fake_news_articles").collect()}
    scored = model_jobs.score_fake_news_table(spark, sf001).collect()
    assert len(scored) == len(articles)
    for row in scored:
        assert (row.prediction is None) == (not (articles[row.article_id] or "").strip())
        assert row.prediction is None or row.prediction in ("fake", "real") and 0.5 <= row.confidence <= 1


def test_reloaded_model_predicts_the_same(spark, sf001, store):
    rows = model_jobs.model_roundtrip_check(spark, sf001).collect()
    valid = [row for row in read_table(spark, sf001, "review_corpus").collect() if row.split == "test"
             and (row.text or "").strip() and label_of(row.label) in ("negative", "positive")]
    assert {row.review_id for row in rows} == {row.review_id for row in valid} and len(rows) == len(valid)
    assert all(row.prediction_saved == row.prediction_loaded for row in rows)
    assert all(abs(row.confidence_saved - row.confidence_loaded) <= 1e-9 for row in rows)


def test_loss_falls_in_training(spark, sf001, store):
    losses = {}
    for row in model_jobs.training_loss_history(spark, sf001).orderBy("iteration").collect():
        losses.setdefault(row.task, []).append(row.loss)
    assert set(losses) == {"sentiment", "news", "fake_news"}
    assert all(len(values) > 1 and values[-1] < values[0] for values in losses.values())
