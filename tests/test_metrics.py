"""Thresholds and evaluation reports on hand-made scorings."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import metrics as M
from tessera.operators import scores as SC
from tessera.operators.corpus import percent_1dp

CATALOG = ("model_name string, task string, lang string, labels array<string>, threshold double, "
           "threshold_label string")


def _catalog(spark):
    return spark.createDataFrame(
        [("s", "sentiment", "en", ["negative", "positive"], 0.6000000238418579, "neutral"),
         ("n", "news", "en", ["a", "b"], None, None)], CATALOG)


def test_threshold_edges(spark):
    scores = spark.createDataFrame(
        [(1, "sentiment", 1, "s", ["positive", "negative"], [0.9, 0.1]),
         (2, "sentiment", 2, "s", ["positive", "negative"], [0.6, 0.4]),
         (3, "sentiment", 3, "s", ["positive", "negative"], [0.59, 0.41]),
         (4, "sentiment", 4, "s", ["negative", "positive"], [0.8, 0.2]),
         (5, "news", 5, "n", ["b", "a"], [0.5, 0.5]),
         (6, "news", 6, "n", None, [1.0]),
         (7, "news", 7, "x", ["b"], [0.3])],
        "score_id long, task string, doc_id long, model_name string, labels array<string>, probs array<double>"
    ).withColumn("scored_at", F.current_timestamp())
    got = {r["score_id"]: r["prediction"] for r in SC.apply_threshold(scores, _catalog(spark)).collect()}
    assert got == {1: "positive", 2: "positive", 3: "neutral", 4: "negative", 5: "a", 6: None, 7: "b"}


PAIRS = ([("positive", "positive")] * 3 + [("positive", "negative")] + [("negative", "negative")]
         + [("negative", "positive")] * 2 + [("negative", "neutral")])


def test_report_is_not_symmetric(spark):
    pairs = spark.createDataFrame(PAIRS, "truth string, prediction string")
    rep = {r["label"]: r for r in M.classification_report(pairs.where("prediction <> 'neutral'")).collect()}
    assert round(rep["negative"]["precision"], 6) == 0.5
    assert round(rep["negative"]["recall"], 6) == 0.333333
    assert round(rep["negative"]["f1"], 6) == 0.4 and rep["negative"]["support"] == 3
    assert round(rep["positive"]["precision"], 6) == 0.6
    assert round(rep["positive"]["recall"], 6) == 0.75 and rep["positive"]["support"] == 4
    swapped = pairs.select(F.col("prediction").alias("truth"), F.col("truth").alias("prediction"))
    other = {r["label"]: r for r in M.classification_report(swapped.where("truth <> 'neutral'")).collect()}
    assert other["negative"]["support"] != 3


def test_summary_fixture(spark):
    pairs = spark.createDataFrame(PAIRS, "truth string, prediction string")
    s = M.classification_summary(pairs, abstain_label="neutral").first()
    assert (s["evaluated"], s["covered"]) == (8, 7)
    assert round(s["coverage"], 6) == 0.875 and round(s["accuracy"], 6) == 0.571429
    assert [round(s[k], 6) for k in ("macro_precision", "macro_recall", "macro_f1")] == [0.55, 0.541667, 0.533333]
    assert [round(s[k], 6) for k in ("weighted_precision", "weighted_recall", "weighted_f1")] == [
        0.557143, 0.571429, 0.552381]
    cov = {r["label"]: r["coverage"] for r in M.report_with_coverage(pairs, "neutral").collect()}
    assert cov == {"negative": 0.875, "positive": 0.875}


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 40), (0, 5)], "a long, b long")
    got = [r["p"] for r in df.select(percent_1dp(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [12.5, 33.3, 66.7, 2.5, 0.0]


def test_threshold_sweep_monotone(spark):
    pairs = spark.createDataFrame(
        [("positive", "positive", 0.55), ("negative", "positive", 0.7), ("negative", "negative", 0.95)],
        "truth string, raw_prediction string, confidence double")
    rows = sorted(SC.threshold_sweep(pairs).collect(), key=lambda r: r["threshold"])
    assert [r["covered"] for r in rows] == [3, 3, 2, 2, 2, 1, 1, 1, 1, 1]
    assert rows[0]["accuracy"] == 2 / 3 and rows[-1]["accuracy"] == 1.0


def test_validation_reasons_and_missing_column(spark):
    import pytest as _pytest
    from tessera.operators.corpus import REVIEWS, validate_corpus
    from tessera.sources.tables import MissingColumnError
    # Made-up review rows for the test.
    df = spark.createDataFrame(
        [(1, "good", " Positive\n", "train"), (2, "  \t", "negative", "train"), (3, None, "bogus", "test"),
         (4, "bad", "neg", "test"), (5, "bad", None, "test")],
        "review_id long, text string, label string, split string")
    kept, rejected = validate_corpus(df, REVIEWS)
    assert [(r["review_id"], r["label"]) for r in kept.collect()] == [(1, "positive")]
    assert {r["review_id"]: r["reason"] for r in rejected.collect()} == {
        2: "no_text", 3: "no_text", 4: "bad_label", 5: "bad_label"}
    with _pytest.raises(MissingColumnError, match="label"):
        validate_corpus(df.drop("label"), REVIEWS)


def test_global_row_number_spans_partitions(spark):
    from tessera.operators.ordering import global_row_number
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5000).alias("k"))
    rows = global_row_number(df, "k", partitions=9).collect()
    assert sorted((r["seq"], r["k"]) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_global_row_number_survives_a_write(spark, tmp_dir):
    from tessera.operators.ordering import global_row_number
    df = spark.range(0, 300_000, 1, 13).select((F.col("id") * 7 % 300_000).alias("k"), F.repeat(F.lit("x"), 50).alias("text"))
    global_row_number(df, "k", partitions=16).write.parquet(f"{tmp_dir}/numbered")
    wrong = spark.read.parquet(f"{tmp_dir}/numbered").agg(
        F.count("*"), F.sum((F.col("seq") != F.col("k") + 1).cast("int"))).first()
    assert tuple(wrong) == (300_000, 0)


def test_words_are_cut_before_lower_casing(spark):
    from tessera.functions.text import words
    got = spark.createDataFrame([("\u0130stanbul, NOW",)], "t string").select(words("t")).first()[0]
    assert got == ["i\u0307stanbul", "now"]


def test_equal_phrases_count_a_post_once(spark):
    from tessera.operators.posts import match_phrases, one_per_text
    phrases = spark.createDataFrame([(1, "big news", True), (2, "big news", True), (3, "old", False)],
                                    "phrase_id long, phrase string, active boolean")
    posts = spark.createDataFrame([(7, "News: BIG and old")], "msg_id long, post_text string")
    assert [tuple(r) for r in match_phrases(posts, one_per_text(phrases)).collect()] == [(7, 1, "big news")]
