"""Property tests: Spark expressions against plain-Python versions on generated input."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.scores import thresholded, top_class
from tessera.functions.text import clean_post_text, words
from tessera.operators import metrics as M

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Characters that exercise every cleaning rule.
ALPHABET = list("@_-?=.:/ #aZé9hpst\n\r") + ["http://", "https://", "\U0001F600", "\U0001F1E6",
                                              "❤", "️", "☀", "²", "́"]
texts = st.lists(st.lists(st.sampled_from(ALPHABET), max_size=14).map("".join), min_size=1, max_size=60)

EMOJI = re.compile("[\U0001F1E0-\U0001F1FF\U0001F300-\U0001F64F\U0001F680-\U0001FAFF✂-➰]")


def python_clean(t: str) -> str:
    t = re.sub(r"@\w*", "", t)
    t = re.sub(r"https?://[A-Za-z0-9./]*", "", t)
    t = t.replace("\n", "")
    return EMOJI.sub("", t)


@SETTINGS
@given(texts)
def test_cleaning_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_post_text("t").alias("c")).collect()}
    assert [got[i] for i in range(len(batch))] == [python_clean(t) for t in batch]


@SETTINGS
@given(texts)
def test_words_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", words("t").alias("w")).collect()}
    want = [re.findall(r"[^\W_]+", t.lower()) for t in batch]
    assert [got[i] for i in range(len(batch))] == want


scorings = st.lists(
    st.integers(min_value=1, max_value=4).flatmap(lambda k: st.tuples(
        st.lists(st.sampled_from(["a", "b", "B", "é", "neutral"]), min_size=k, max_size=k, unique=True),
        st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.4, 0.5, 0.6, 0.75]), min_size=k, max_size=k))),
    min_size=1, max_size=40)


@SETTINGS
@given(scorings)
def test_top_class_ties_to_first_label(spark, rows):
    df = spark.createDataFrame([(i, l, p) for i, (l, p) in enumerate(rows)],
                               "i int, labels array<string>, probs array<double>")
    got = {r["i"]: (r["t"]["label"], r["t"]["prob"]) for r in df.select("i", top_class().alias("t")).collect()}
    for i, (labels, probs) in enumerate(rows):
        best = max(probs)
        assert got[i] == (min(l for l, p in zip(labels, probs) if p == best), best)


@SETTINGS
@given(st.lists(st.floats(min_value=0.5, max_value=1.0), min_size=1, max_size=50),
       st.floats(min_value=0.5, max_value=0.9), st.floats(min_value=0.0, max_value=0.1))
def test_raising_threshold_never_reduces_abstentions(spark, confs, t, step):
    df = spark.createDataFrame([(c,) for c in confs], "c double")

    def abstained(th):
        pred = thresholded(F.lit("positive"), F.col("c"), F.lit(th), F.lit("neutral"))
        return df.where(pred == "neutral").count()
    assert abstained(t) <= abstained(t + step)
    assert abstained(t) == sum(1 for c in confs if c < t)


labels = st.sampled_from(["negative", "positive", "neutral"])


@SETTINGS
@given(st.lists(st.tuples(labels, labels), min_size=1, max_size=60))
def test_report_laws(spark, pairs):
    df = spark.createDataFrame(pairs, "truth string, prediction string")
    rep = M.classification_report(df).collect()
    assert sum(r["support"] for r in rep) == len(pairs)
    for r in rep:
        for k in ("precision", "recall", "f1"):
            assert 0.0 <= r[k] <= 1.0
    s = M.classification_summary(df, abstain_label="neutral").first()
    kept = [p for p in pairs if p[1] != "neutral"]
    assert s["evaluated"] == len(pairs) and s["covered"] == len(kept)
    acc = sum(1 for t, p in kept if t == p) / len(kept) if kept else 0.0
    assert abs(s["accuracy"] - acc) < 1e-12
