"""Streaming jobs: per-window counts, the capped post stream and restarts."""

from __future__ import annotations

import datetime as dt
import json


from tessera.operators import lines as L
from tessera.sources.tables import read_table
from tessera.streaming import jobs as S
from tessera.streaming.runner import BatchLog

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _lines_table(spark, folder, rows):
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp, value string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/text_lines.parquet")


def test_window_counts_restart_each_window(spark, tmp_dir):
    rows = [(1, T0, "a  b "), (2, T0 + dt.timedelta(seconds=6), "a A"),
            (3, T0 + dt.timedelta(seconds=1), ""), (4, T0 + dt.timedelta(seconds=12), "late"),
            (5, T0 + dt.timedelta(seconds=3), "a")]
    _lines_table(spark, tmp_dir, rows)
    got = {(r["window_start"], r["word"]): r["count"]
           for r in S.stream_word_counts(spark, tmp_dir).collect()}
    assert got == {(T0, "a"): 2, (T0, "b"): 1, (T0, ""): 3,
                   (T0 + dt.timedelta(seconds=5), "a"): 1, (T0 + dt.timedelta(seconds=5), "A"): 1,
                   (T0 + dt.timedelta(seconds=10), "late"): 1}


def test_stream_equals_batch_word_counts(spark, sf0001):
    streamed = S.stream_word_counts(spark, sf0001)
    batch = L.windowed_word_counts(read_table(spark, sf0001, "text_lines"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _feed_table(spark, folder, n_ok, n_rt):
    # Made-up posts for the test: n_ok eligible ones interleaved with retweets.
    rows = []
    for i in range(n_ok + n_rt):
        post = {"created_at": "Mon Mar 02 00:00:01 +0000 2026", "id": 10_000 + i,
                "text": f"post {i} about the Rail Strike @someone", "lang": "en",
                "user": {"screen_name": f"u{i % 7}"}}
        if i % 4 == 3 and n_rt:
            post["retweeted_status"] = {"id": 1}
        rows.append((i + 1, f"u{i % 7}", json.dumps(post), T0 + dt.timedelta(seconds=i)))
    df = spark.createDataFrame(rows, "msg_id long, msg_key string, payload string, received_at timestamp")
    df.repartition(4).write.mode("overwrite").parquet(f"{folder}/post_messages.parquet")
    phrases = spark.createDataFrame([(1, "rail strike", True)], "phrase_id long, phrase string, active boolean")
    phrases.write.mode("overwrite").parquet(f"{folder}/tracked_phrases.parquet")


def test_capped_stream_numbers_first_posts(spark, tmp_dir):
    _feed_table(spark, tmp_dir, 600, 200)
    out = S.stream_clean_posts(spark, tmp_dir)
    rows = out.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, 501))
    assert all(r["msg_id"] % 4 != 0 for r in rows)
    assert rows[0]["clean_text"] == "post 0 about the Rail Strike "


def test_capped_stream_resumes_without_duplicates(spark, tmp_dir):
    _feed_table(spark, tmp_dir, 30, 0)
    phrases = read_table(spark, tmp_dir, "tracked_phrases")
    from tessera.sources.tables import stream_table
    out, rej, ck = f"{tmp_dir}/o", f"{tmp_dir}/r", f"{tmp_dir}/ck"
    S.run_capped_posts(spark, stream_table(spark, tmp_dir, "post_messages", max_files_per_trigger=1),
                       phrases, out, rej, ck, cap=20)
    first = S.capped_posts(spark, out).count()
    S.run_capped_posts(spark, stream_table(spark, tmp_dir, "post_messages", max_files_per_trigger=1),
                       phrases, out, rej, ck, cap=20)
    again = S.capped_posts(spark, out)
    assert first == 20 and again.count() == 20
    assert again.select("seq").distinct().count() == 20
    assert sorted(r["seq"] for r in again.collect()) == list(range(1, 21))


def test_line_ingest_restart_adds_nothing(spark, tmp_dir):
    _lines_table(spark, tmp_dir, [(i, T0, f"w{i}") for i in range(10)])
    from tessera.sources.tables import stream_table
    out, ck = f"{tmp_dir}/lines", f"{tmp_dir}/ck"
    S.run_line_ingest(spark, stream_table(spark, tmp_dir, "text_lines"), out, ck)
    S.run_line_ingest(spark, stream_table(spark, tmp_dir, "text_lines"), out, ck)
    assert spark.read.parquet(out).count() == 10


def test_post_dedup_counts_late_redeliveries(spark, tmp_dir):
    # Made-up deliveries for the test: post 7 lands as msg 1, is copied, and is re-delivered later.
    def msg(mid, post_id, second):
        payload = json.dumps({"id": post_id, "text": "t", "lang": "en", "user": {"screen_name": "a"}})
        return (mid, "a", payload, T0 + dt.timedelta(seconds=second))
    files = [[msg(1, 7, 1), msg(2, 8, 2)], [msg(1, 7, 1), msg(3, 9, 3)], [msg(5, 7, 500), msg(6, 8, 501)]]
    path = f"{tmp_dir}/post_messages.parquet"
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "msg_id long, msg_key string, payload string, received_at timestamp")
        df.coalesce(1).write.mode("append").parquet(path)
    got = {r["post_id"]: (r["msg_id"], r["deliveries"])
           for r in S.stream_post_dedup(spark, tmp_dir, max_files_per_trigger=1).collect()}
    assert got == {7: (1, 2), 8: (2, 2), 9: (3, 1)}


def test_batch_word_counts_restart_each_batch(spark, tmp_dir):
    path = f"{tmp_dir}/text_lines.parquet"
    for i, value in enumerate(["a  b ", "a A"]):
        df = spark.createDataFrame([(i, T0, value)], "line_id long, received_at timestamp, value string")
        df.coalesce(1).write.mode("append").parquet(path)
    rows = S.stream_batch_word_counts(spark, tmp_dir, max_files_per_trigger=1).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch"], {})[r["word"]] = r["count"]
    assert sorted(by_batch.values(), key=len) == [{"a": 1, "A": 1}, {"a": 1, "b": 1, "": 2}]


def test_multi_batch_windows_with_late_lines_equal_batch(spark, tmp_dir):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        t = T0 + dt.timedelta(seconds=i * 0.7 + rnd.uniform(-20, 20))
        rows.append((i, t, " ".join(rnd.choice(["a", "b", "C", "", "d!"]) for _ in range(rnd.randint(1, 5)))))
    path = f"{tmp_dir}/text_lines.parquet"
    for start in range(0, 400, 50):
        chunk = spark.createDataFrame(rows[start:start + 50], "line_id long, received_at timestamp, value string")
        chunk.coalesce(1).write.mode("append").parquet(path)
    streamed = S.stream_word_counts(spark, tmp_dir, max_files_per_trigger=1)
    batch = L.windowed_word_counts(read_table(spark, tmp_dir, "text_lines"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_multi_batch_phrase_windows_count_hours_late_posts(spark, tmp_dir):
    # Made-up posts for the test: some created hours before they arrive.
    rows = []
    for i in range(120):
        created = T0 + dt.timedelta(minutes=i * 3)
        if i % 10 == 9:
            created -= dt.timedelta(hours=5)
        post = {"created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": 500 + i,
                "text": "the rail strike" if i % 2 else "a night market", "lang": "en",
                "user": {"screen_name": "u"}}
        rows.append((i + 1, "u", json.dumps(post), T0 + dt.timedelta(minutes=i * 3, seconds=2)))
    path = f"{tmp_dir}/post_messages.parquet"
    for start in range(0, 120, 30):
        chunk = spark.createDataFrame(rows[start:start + 30],
                                      "msg_id long, msg_key string, payload string, received_at timestamp")
        chunk.coalesce(1).write.mode("append").parquet(path)
    spark.createDataFrame([(1, "rail strike", True), (2, "night market", True)],
                          "phrase_id long, phrase string, active boolean").write.parquet(
        f"{tmp_dir}/tracked_phrases.parquet")
    full = S.stream_phrase_window_counts(spark, tmp_dir, max_files_per_trigger=1)
    all_total = {}
    for r in full.collect():
        all_total[r["phrase"]] = all_total.get(r["phrase"], 0) + r["posts"]
    assert all_total == {"rail strike": 60, "night market": 60}
    assert full.groupBy("window_start", "phrase").count().where("count > 1").count() == 0


def test_text_file_line_source(spark, tmp_dir):
    from tessera.sources.streams import line_stream
    import os
    folder = f"{tmp_dir}/incoming"
    os.makedirs(folder)
    with open(f"{folder}/part-1.txt", "w", encoding="utf-8") as f:
        f.write("a  b \n\nok_com\n")
    lines = line_stream(spark, folder, fmt="text")
    S.run_batch_word_counts(spark, lines, f"{tmp_dir}/out", f"{tmp_dir}/ck", available_now=True)
    got = {r["word"]: r["count"] for r in BatchLog(spark, f"{tmp_dir}/out").read().collect()}
    assert got == {"a": 1, "b": 1, "": 3, "ok_com": 1}


def test_capped_stream_sets_aside_bad_messages(spark, tmp_dir):
    # Made-up messages for the test: one good, one cut off, one null, one without a user.
    good = json.dumps({"id": 1, "text": "rail strike now", "lang": "en", "user": {"screen_name": "a"}})
    no_user = json.dumps({"id": 2, "text": "rail strike", "lang": "en"})
    rows = [(1, "a", good, T0), (2, "a", good[:20], T0), (3, "a", None, T0), (4, "a", no_user, T0)]
    spark.createDataFrame(rows, "msg_id long, msg_key string, payload string, received_at timestamp") \
        .write.parquet(f"{tmp_dir}/post_messages.parquet")
    spark.createDataFrame([(1, "rail strike", True)], "phrase_id long, phrase string, active boolean") \
        .write.parquet(f"{tmp_dir}/tracked_phrases.parquet")
    from tessera.sources.tables import stream_table
    S.run_capped_posts(spark, stream_table(spark, tmp_dir, "post_messages"),
                       read_table(spark, tmp_dir, "tracked_phrases"),
                       f"{tmp_dir}/o", f"{tmp_dir}/r", f"{tmp_dir}/ck", cap=10)
    rejects = {r["msg_id"]: r["reason"] for r in BatchLog(spark, f"{tmp_dir}/r").read().collect()}
    assert rejects == {2: "malformed", 3: "null_payload", 4: "missing_field"}
    assert [r["msg_id"] for r in BatchLog(spark, f"{tmp_dir}/o").read().collect()] == [1]


def test_archive_restart_adds_nothing(spark, tmp_dir):
    from tessera.sources.tables import stream_table
    _feed_table(spark, tmp_dir, 40, 0)
    out, ck = f"{tmp_dir}/archive", f"{tmp_dir}/ck"
    for _ in range(2):
        S.run_archive(spark, stream_table(spark, tmp_dir, "post_messages"), out, ck)
    back = S.read_archive(spark, out)
    assert back.count() == 40 and back.select("msg_id").distinct().count() == 40


def _backwards(spark, folder, table, rows, schema, files=4):
    """Write ``rows`` as several files, the latest rows in the file that is read first."""
    size = -(-len(rows) // files)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    for chunk in reversed(chunks):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


FEED = "msg_id long, msg_key string, payload string, received_at timestamp"


def _days_of_posts(n):
    # Made-up posts for the test, three hours apart.
    rows = []
    for i in range(n):
        at = T0 + dt.timedelta(hours=3 * i)
        post = {"created_at": at.strftime("%a %b %d %H:%M:%S +0000 %Y"), "id": i, "text": f"rail strike {i}",
                "lang": "en", "user": {"screen_name": "u"}}
        rows.append((i + 1, "u", json.dumps(post), at))
    return rows


def test_streams_keep_rows_that_arrive_days_late(spark, tmp_dir):
    posts = _days_of_posts(40)
    _backwards(spark, tmp_dir, "post_messages", posts + posts[:3], FEED)
    _backwards(spark, tmp_dir, "text_lines", [(i, row[3], "a b") for i, row in enumerate(posts)],
               "line_id long, received_at timestamp, value string")
    spark.createDataFrame([(1, "Strike rail", True), (2, "Strike rail", True)],
                          "phrase_id long, phrase string, active boolean").write.parquet(f"{tmp_dir}/tracked_phrases.parquet")
    assert S.stream_word_counts(spark, tmp_dir, max_files_per_trigger=1).agg({"count": "sum"}).first()[0] == 80
    assert S.archive_posts(spark, tmp_dir, max_files_per_trigger=1).count() == 40
    assert S.stream_post_word_counts(spark, tmp_dir, max_files_per_trigger=1).agg({"count": "sum"}).first()[0] == 120
    phrases = S.stream_phrase_window_counts(spark, tmp_dir, max_files_per_trigger=1)
    assert phrases.agg({"posts": "sum"}).first()[0] == 40


def test_capped_stream_follows_ids_over_batches_and_a_restart(spark, tmp_dir):
    from tessera.sources.tables import stream_table
    posts = _days_of_posts(40)
    phrases = spark.createDataFrame([(1, "rail strike", True)], "phrase_id long, phrase string, active boolean")

    def resume():
        S.run_capped_posts(spark, stream_table(spark, tmp_dir, "post_messages", 1), phrases,
                           f"{tmp_dir}/o", f"{tmp_dir}/r", f"{tmp_dir}/ck", cap=15)
        return [(r["seq"], r["msg_id"]) for r in S.capped_posts(spark, f"{tmp_dir}/o").orderBy("seq").collect()]

    _backwards(spark, tmp_dir, "post_messages", posts[30:], FEED, files=2)
    assert resume() == [(i + 1, i + 31) for i in range(10)]
    _backwards(spark, tmp_dir, "post_messages", posts[:30], FEED, files=3)
    assert resume() == [(i + 1, i + 1) for i in range(15)]


def test_windows_are_published_when_complete_and_corrected_after_a_restart(spark, tmp_dir):
    from tessera.sources.tables import stream_table
    from tessera.streaming.windows import WindowCounts

    def lines(*rows):
        spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), text) for i, (s, text) in enumerate(rows)],
                              "line_id long, received_at timestamp, value string").coalesce(1).write.mode(
                                  "append").parquet(f"{tmp_dir}/text_lines.parquet")
        S.run_word_counts(spark, stream_table(spark, tmp_dir, "text_lines"), f"{tmp_dir}/out", f"{tmp_dir}/ck")
        counts = WindowCounts(spark, f"{tmp_dir}/out")
        return [{((r.window_start - T0.replace(tzinfo=None)).total_seconds(), r.word): r["count"] for r in part.collect()}
                for part in (counts.complete(), counts.at_end_of_input())]

    done, every = lines((0, "a a b"), (7, "a"))
    assert done == {} and every == {(0, "a"): 2, (0, "b"): 1, (5, "a"): 1}
    done, every = lines((66, "z"), (1, "a"))
    assert done == {(0, "a"): 3, (0, "b"): 1} and every == {**done, (5, "a"): 1, (65, "z"): 1}
    done, every = lines((2, "b c"))
    assert done == {(0, "a"): 3, (0, "b"): 2, (0, "c"): 1} and every == {**done, (5, "a"): 1, (65, "z"): 1}
    assert spark.read.parquet(f"{tmp_dir}/out/published").where("word = 'a'").count() == 1
