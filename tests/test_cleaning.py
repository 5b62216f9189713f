"""Post cleaning, tokens and payload parsing on hand-made rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import clean_post_text, split_on_spaces, words
from tessera.operators import posts as P

CLEANING = [
    ("hi @bob_1 there", "hi  there"),
    ("@josé ok", " ok"),
    ("a@b.com", "a.com"),
    ("#tag @", "#tag "),
    ("x https://t.co/Ab1 y", "x  y"),
    ("http://a.com/x-y?q=1", "-y?q=1"),
    ("http://a.com/@u/p", ""),
    ("@a\nb", "b"),
    ("one\ntwo", "onetwo"),
    ("a\r\nb", "a\rb"),
    ("go \U0001F600\U0001F680!", "go !"),
    ("❤️", "️"),
    ("☀ sun", "☀ sun"),
    ("", ""),
    (None, None),
]


def test_clean_post_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", clean_post_text("t").alias("c")).collect()}
    for i, (_, want) in enumerate(CLEANING):
        assert got[i] == want, CLEANING[i]


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("a A",)], "v string")
    got = [r["w"] for r in df.select(split_on_spaces("v").alias("w")).collect()]
    assert got == [["a", "", "b", ""], [""], ["a", "A"]]


def test_words_are_lowercased_letter_digit_runs(spark):
    df = spark.createDataFrame([("PX90 px9, Q3-results Ünï",)], "t string")
    assert df.select(words("t").alias("w")).first()["w"] == ["px90", "px9", "q3", "results", "ünï"]


def _msg(i, payload):
    return (i, payload, None)


@pytest.fixture
def feed(spark):
    # Made-up feed messages for the test, covering each kind of message.
    base = {"created_at": "Mon Mar 02 00:00:01 +0000 2026", "id": 1, "text": "hello rail strike",
            "lang": "en", "user": {"screen_name": "ann"}}
    rows = [
        (1, json.dumps(base)),
        (2, json.dumps({**base, "id": 2, "extended_tweet": {"full_text": "the whole text"}})),
        (3, json.dumps({**base, "id": 3, "retweeted_status": {"id": 9}})),
        (4, json.dumps({**base, "id": 4, "retweeted_status": None})),
        (5, json.dumps({**base, "id": 5, "lang": "fr"})),
        (6, json.dumps({**base, "id": 6, "lang": "EN"})),
        (7, '{"created_at": "Mon Mar 02'),
        (8, None),
        (9, json.dumps({k: v for k, v in base.items() if k != "user"})),
        (10, json.dumps({**base, "id": 10, "extended_tweet": None})),
        (1, json.dumps(base)),
    ]
    return spark.createDataFrame([(i, p) for i, p in rows], "msg_id long, payload string").withColumn(
        "received_at", F.lit("2026-03-02 00:00:02").cast("timestamp"))


def test_filter_original_posts(feed):
    got = {r["msg_id"]: r["post_text"] for r in P.filter_original_posts(feed).collect()}
    assert got == {1: "hello rail strike", 2: "the whole text", 10: "hello rail strike"}


def test_audit_accounts_for_every_message(feed):
    got = {r["reason"]: r["messages"] for r in P.post_filter_audit(feed).collect()}
    assert got == {"kept": 3, "retweet": 2, "not_en": 2, "malformed": 1, "null_payload": 1,
                   "missing_field": 1}


def test_parse_flags_and_decodes(spark):
    # Made-up payload with JSON escapes for the test.
    raw = '{"id": 5, "text": "caf\\u00e9 \\ud83d\\ude00", "lang": "en", "user": {"screen_name": null}}'
    df = spark.createDataFrame([(1, raw)], "msg_id long, payload string").withColumn(
        "received_at", F.current_timestamp())
    r = P.parse_posts(df).first()
    assert r["text"] == "café \U0001F600" and r["screen_name"] is None and r["error"] is None
    assert r["has_retweet_key"] is False


def test_phrase_match_whole_words_any_order(spark):
    posts = spark.createDataFrame(
        [(1, "Strike on the RAIL today"), (2, "PX90 launch"), (3, "px9!"), (4, "rail only")],
        "msg_id long, post_text string")
    phrases = spark.createDataFrame(
        [(1, "rail strike", True), (2, "PX9", True), (3, "on today", False)],
        "phrase_id long, phrase string, active boolean")
    got = sorted((r["msg_id"], r["phrase_id"]) for r in P.match_phrases(posts, phrases).collect())
    assert got == [(1, 1), (3, 2)]
