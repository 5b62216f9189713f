"""Sessions, bursts, hourly sentiment, day summaries and learnt sentence ends."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import duck_for
from tessera.operators.day_summaries import DaySummaries
from tessera.operators.sentences import cut_sentences, words_with_stop
from tessera.plans import model_jobs, summary_jobs
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import activity_jobs as A
from tessera.streaming.deliveries import Reports

T0 = dt.datetime(2026, 3, 2)
FEED = "msg_id long, msg_key string, payload string, received_at timestamp"


def land(spark, folder, posts):
    """Add made-up posts (msg_id, post id, author, minute) to the feed as one more file."""
    rows = []
    for msg_id, post_id, name, minute in posts:
        created = (T0 + dt.timedelta(minutes=minute)).strftime("%a %b %d %H:%M:%S +0000 %Y")
        post = {"created_at": created, "id": post_id, "text": "the rail strike", "lang": "en",
                "user": {"screen_name": name}}
        rows.append((msg_id, name, json.dumps(post), T0))
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/post_messages.parquet")


def minutes(rows):
    return sorted((r.screen_name, (r.first_post_at - T0).total_seconds() / 60,
                   (r.last_post_at - T0).total_seconds() / 60, r.posts) for r in rows)


def test_late_posts_join_sessions_after_a_restart(spark, tmp_dir):
    def follow():
        feed = stream_table(spark, tmp_dir, "post_messages", 1)
        return minutes(A.run_author_sessions(spark, feed, f"{tmp_dir}/out", f"{tmp_dir}/ck").collect())

    land(spark, tmp_dir, [(10, 1, "ann", 0), (11, 2, "ann", 60), (12, 3, "Ann", 0), (13, None, "ann", 1435)])
    assert follow() == [("Ann", 0, 0, 1), ("ann", 0, 0, 1), ("ann", 60, 60, 1), ("ann", 1435, 1435, 1)]
    # Exactly 30 minutes join; so does midnight; post 3 was first delivered with another author.
    land(spark, tmp_dir, [(14, 4, "ann", 30), (15, 2, "ann", 60), (16, None, "ann", 1445), (9, 3, "bob", 5),
                          (14, 4, "ann", 30)])
    assert follow() == [("ann", 0, 60, 3), ("ann", 1435, 1445, 2), ("bob", 5, 5, 1)]
    assert follow() == [("ann", 0, 60, 3), ("ann", 1435, 1445, 2), ("bob", 5, 5, 1)]


def test_bursts_are_reported_once_and_withdrawn(spark, tmp_dir):
    phrases = spark.createDataFrame([(1, "rail strike", True)], "phrase_id long, phrase string, active boolean")

    def follow():
        feed = stream_table(spark, tmp_dir, "post_messages", 1)
        held = A.run_phrase_bursts(spark, feed, phrases, f"{tmp_dir}/out", f"{tmp_dir}/ck").collect()
        log = Reports(spark, f"{tmp_dir}/out/bursts", ["phrase_id", "hour_start"]).log.read()
        return sorted(((r.hour_start - T0).total_seconds() / 3600, r.posts, r.usual) for r in held), log.count()

    land(spark, tmp_dir, [(1, 1, "a", 0), (2, 2, "a", 30 * 60), (3, 3, "a", 31 * 60), (4, 4, "a", 60 * 60)])
    assert follow() == ([(30, 1, 0.0), (60, 1, 0.0)], 2)
    assert follow() == ([(30, 1, 0.0), (60, 1, 0.0)], 2)
    # Twelve late posts in the day before undo the burst of hour 60 and make one of hour 50.
    land(spark, tmp_dir, [(10 + i, 10 + i, "b", 50 * 60 + i) for i in range(12)])
    assert follow() == ([(30, 1, 0.0), (50, 12, 2 / 24)], 4)


def test_hourly_phrase_sentiment(spark, sf0001, tmp_path):
    spark.conf.set("tessera.model.store", str(tmp_path))
    try:
        model_jobs.train_named(spark, sf0001, task="sentiment")
        model, _ = model_jobs.load_named(spark, sf0001, task="sentiment")
        phrases = read_table(spark, sf0001, "tracked_phrases")

        def follow(**options):
            feed = stream_table(spark, sf0001, "post_messages")
            rows = A.run_phrase_sentiment(spark, feed, phrases, model, f"{tmp_path}/out", f"{tmp_path}/ck", **options)
            return {(r.phrase_id, r.hour_start): r for r in rows.collect()}

        complete, everything = follow(), follow(all_hours=True)
    finally:
        spark.conf.unset("tessera.model.store")
    last = max(hour for _, hour in everything)
    assert complete and all(everything[key] == row for key, row in complete.items())
    assert {key for key in everything if key not in complete} <= {key for key in everything if key[1] == last}
    assert all(r.negative + r.neutral + r.positive <= r.posts for r in everything.values())


def test_ranges_of_days_stay_within_their_error(spark, sf001):
    got = summary_jobs.day_range_estimates(spark, sf001).collect()
    con = duck_for(sf001)
    scored = con.execute("""SELECT model_name, CAST(timezone('UTC', scored_at) AS DATE), list_max(probs) FROM model_scores
                            WHERE len(labels) = len(probs) AND len(probs) > 0""").fetchall()
    posted = con.execute("""
        SELECT DISTINCT CAST(timezone('UTC', try_strptime(p ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS day,
               p ->> '$.user.screen_name'
        FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS p FROM post_messages)
        WHERE json_type(p, '$.user') = 'OBJECT' AND p ->> '$.lang' IS NOT NULL AND day IS NOT NULL
          AND coalesce(p ->> '$.extended_tweet.full_text', p ->> '$.text') IS NOT NULL""").fetchall()
    days = sorted({day for _, day, _ in scored} | {day for day, _ in posted})
    want = {(a, b, None) for a in days for b in days if a <= b}
    want |= {(a, b, m) for a, b, _ in want for m, day, _ in scored if a <= day <= b}
    assert len(got) == len(want) and {(r.from_day, r.to_day, r.model_name) for r in got} == want
    for r in got:
        if r.model_name is None:
            exact = len({name for day, name in posted if r.from_day <= day <= r.to_day and name is not None})
            assert abs(r.estimate - exact) <= 0.05 * exact
        else:
            values = [x for m, day, x in scored if m == r.model_name and r.from_day <= day <= r.to_day]
            assert r.estimate in values
            assert sum(x < r.estimate for x in values) <= 0.51 * len(values)
            assert sum(x <= r.estimate for x in values) >= 0.49 * len(values)


def test_a_day_that_runs_again_is_replaced(spark, tmp_dir):
    def day(number, *names):
        rows = spark.createDataFrame([(dt.date(2026, 3, number), x) for x in names], "day date, name string")
        return rows.groupBy("day").agg(F.hll_sketch_agg("name").alias("sketch")).selectExpr(
            "day", "'authors' measure", "'' model_name", "sketch")

    stored = DaySummaries(spark, f"{tmp_dir}/days")
    assert stored.ranges().count() == 0
    for summary in (day(1, "a", "b"), day(2, "b", "c", "d"), day(1, "b", None)):
        stored.store(summary)
    assert sorted((r.from_day.day, r.to_day.day, r.estimate) for r in stored.ranges().collect()) == [
        (1, 1, 1), (1, 2, 3), (2, 2, 3)]


def test_sentences_are_not_cut_after_words_that_keep_their_stop(spark):
    texts = ["We met Dr. Smith today. He was (as Dr. Jones says) well! The end"] * 3 + [
        "Ask dr. No. The end. Of it.", "  ", None, "", "One. Two?  Three", "Ends with Dr."]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    keep = words_with_stop(rows)
    assert [tuple(r) for r in keep.collect()] == [("dr", 7, 7)]
    got = {}
    for r in cut_sentences(rows, keep, "id").orderBy("id", "sentence_no").collect():
        got.setdefault(r.id, []).append(r.sentence)
    first = ["We met Dr. Smith today.", "He was (as Dr. Jones says) well!", "The end"]
    assert got == {0: first, 1: first, 2: first, 3: ["Ask dr. No.", "The end.", "Of it."],
                   7: ["One.", "Two?", "Three"], 8: ["Ends with Dr."]}
