"""Structured Streaming jobs over the line stream, the post feed and requests.

Each job reads its table as a file stream with an explicit schema, keeps a
checkpoint, and writes through an exactly-once sink: Spark's file sink, or a
``BatchLog`` whose per-batch folders are overwritten on replay.  The
``(spark, base_dir)`` entry points run the stream over what is available and
return the written output as a batch DataFrame; the ``run_*`` functions take
explicit source, output and checkpoint paths so a deployment can resume a
stream across restarts.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.posts import parse_payload
from tessera.functions.text import clean_post_text
from tessera.operators import lines as L
from tessera.operators import posts as P
from tessera.ml.classifier import score
from tessera.session import job_dir
from tessera.sources.tables import read_table, stream_table
from tessera.streaming.runner import BATCH_COL, BatchLog, run
from tessera.streaming.windows import WindowCounts

# Micro-batch interval of the live line stream.
LINE_TRIGGER = "5 seconds"
# Timestamps in archived JSON keep microseconds and an explicit offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The post stream stops once this many eligible posts have been written.
POST_CAP = 500


def _checkpoint(root: str) -> str:
    return f"{root}/checkpoint"


# --- raw line stream ---------------------------------------------------------

def run_line_ingest(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str):
    """Write every streamed line unchanged to a parquet table, exactly once."""
    return run(lambda: lines.select("line_id", "received_at", "value").writeStream
               .format("parquet").option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start(out))


def read_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the raw line stream into a table exactly once."""
    root = job_dir(spark, "read_line_stream")
    run_line_ingest(spark, stream_table(spark, base_dir, "text_lines"), f"{root}/lines", _checkpoint(root))
    return spark.read.parquet(f"{root}/lines")


def run_window_counts(spark: SparkSession, stream: DataFrame, count: Callable[[DataFrame], DataFrame],
                      out: str, checkpoint: str, value: str = "count", delay: str = "1 minute") -> None:
    """Publish the counts of each window once it is complete, and again where a late row changes them."""
    windows = WindowCounts(spark, out, value, delay)
    run(lambda: stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: windows.add(count(batch), batch_id))
        .trigger(availableNow=True).start())


def run_word_counts(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Count words of a line stream in 5-second windows of arrival time."""
    run_window_counts(spark, lines.select("received_at", "value"), L.windowed_word_counts, out, checkpoint)


def stream_word_counts(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Words of the line stream per 5-second window of arrival time; counts restart each window."""
    root = job_dir(spark, "stream_word_counts")
    run_word_counts(spark, stream_table(spark, base_dir, "text_lines", max_files_per_trigger),
                    f"{root}/counts", _checkpoint(root))
    return WindowCounts(spark, f"{root}/counts").at_end_of_input()


def run_batch_word_counts(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                          trigger: str | None = LINE_TRIGGER, available_now: bool = False) -> None:
    """Count words of each micro-batch on its own (counts restart every batch).

    With a processing-time trigger of 5 seconds this is the classic
    per-interval word count of a live line stream; each batch's counts are
    written under its batch id, so a replayed batch replaces its own rows.
    """
    log = BatchLog(spark, out)

    def count(batch: DataFrame, batch_id: int) -> None:
        log.write(L.word_counts(batch).select(F.lit(batch_id).cast("long").alias("batch"), "word", "count"),
                  batch_id)

    writer = lines.select("value").writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    run(lambda: writer.start())


def stream_batch_word_counts(spark: SparkSession, base_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts of each micro-batch of the line table read as a stream."""
    root = job_dir(spark, "stream_batch_word_counts")
    run_batch_word_counts(spark, stream_table(spark, base_dir, "text_lines", max_files_per_trigger),
                          f"{root}/counts", _checkpoint(root), available_now=True)
    return BatchLog(spark, f"{root}/counts").read().drop(BATCH_COL)


def stream_preview(spark: SparkSession, base_dir: str, rows: int = 10) -> DataFrame:
    """Up to ten word counts of each micro-batch, shown while the stream runs."""
    root = job_dir(spark, "stream_preview")
    log = BatchLog(spark, f"{root}/preview")

    def show(batch: DataFrame, batch_id: int) -> None:
        counts = L.word_counts(batch)
        top = counts.orderBy(F.desc("count"), F.asc("word")).limit(rows)
        rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
        preview = top.select(F.lit(batch_id).cast("long").alias("batch"), rank.alias("rank"), "word", "count")
        log.write(preview, batch_id)
        spark.read.parquet(log.batch_path(batch_id)).orderBy("rank").show(rows, truncate=False)

    lines = stream_table(spark, base_dir, "text_lines")
    run(lambda: lines.writeStream.option("checkpointLocation", _checkpoint(root))
        .foreachBatch(show).trigger(availableNow=True).start())
    return log.read().drop(BATCH_COL)


# --- post feed -----------------------------------------------------------------

ARCHIVE_SCHEMA = "msg_id bigint, msg_key string, received_at timestamp, payload string"


def run_archive(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> None:
    """Archive every message with a payload once, as JSON lines (Spark's exactly-once file sink).

    The msg_ids seen are kept in the checkpoint for good, so a copy is
    recognised and a new message archived however late it comes.
    """
    unique = (feed.where(F.col("payload").isNotNull())
                  .select("msg_id", "msg_key", "received_at", "payload").dropDuplicates(["msg_id"]))
    run(lambda: unique.writeStream.format("json").option("checkpointLocation", checkpoint)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .trigger(availableNow=True).start(out))


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).option("timestampFormat", JSON_TIME_FORMAT).json(out)


def archive_posts(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every fetched message with a payload, archived once as JSON lines."""
    root = job_dir(spark, "archive_posts")
    run_archive(spark, stream_table(spark, base_dir, "post_messages", max_files_per_trigger), f"{root}/archive",
                _checkpoint(root))
    return read_archive(spark, f"{root}/archive")


def _original_en_stream(feed: DataFrame, time_col: str) -> DataFrame:
    """Original English posts of a streamed feed, each msg_id once, whenever its copies arrive."""
    return (parse_payload(feed.select("msg_id", "received_at", "payload"))
            .where(F.col("original_en") & F.col(time_col).isNotNull())
            .select("msg_id", time_col, "post_text").dropDuplicates(["msg_id"]))


def run_phrase_window_counts(spark: SparkSession, feed: DataFrame, phrases: DataFrame, out: str,
                             checkpoint: str) -> None:
    """Count tracked original English posts per phrase in 5-minute windows of creation time."""
    listed = P.one_per_text(phrases)

    def count(batch: DataFrame) -> DataFrame:
        return (P.match_phrases(batch, listed, carry=["created_at"])
                .groupBy(F.window("created_at", "5 minutes").alias("w"), "phrase").agg(F.count("*").alias("posts"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "phrase", "posts"))

    run_window_counts(spark, _original_en_stream(feed, "created_at"), count, out, checkpoint, "posts")


def stream_phrase_window_counts(spark: SparkSession, base_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Tracked original English posts per phrase in 5-minute windows of creation time."""
    root = job_dir(spark, "stream_phrase_window_counts")
    run_phrase_window_counts(spark, stream_table(spark, base_dir, "post_messages", max_files_per_trigger),
                             read_table(spark, base_dir, "tracked_phrases", ["phrase_id", "phrase", "active"]),
                             f"{root}/counts", _checkpoint(root))
    return WindowCounts(spark, f"{root}/counts", "posts").at_end_of_input()


def run_post_word_counts(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> None:
    """Count words of cleaned original English posts in 5-second windows of arrival time."""
    posts = _original_en_stream(feed, "received_at").select("received_at", clean_post_text("post_text").alias("value"))
    run_window_counts(spark, posts, L.windowed_word_counts, out, checkpoint)


def stream_post_word_counts(spark: SparkSession, base_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Words of cleaned original English posts per 5-second window of arrival time."""
    root = job_dir(spark, "stream_post_word_counts")
    run_post_word_counts(spark, stream_table(spark, base_dir, "post_messages", max_files_per_trigger),
                         f"{root}/counts", _checkpoint(root))
    return WindowCounts(spark, f"{root}/counts").at_end_of_input()


def run_post_dedup(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """First delivery and delivery count per post id, however late a re-delivery comes.

    A streaming aggregation keyed by post id keeps, in the state store, the
    smallest (msg_id, received_at) delivery and the set of msg_ids seen (a
    landed copy repeats a msg_id, so the set counts deliveries once).  No
    watermark bounds this state, so a re-delivery of any age still counts;
    each micro-batch only touches the post ids it carries.  Changes go to
    ``out``/updates under their batch id.  At the end of a run the current
    table is written to ``out``/first_deliveries, under the last batch id.
    """
    updates = BatchLog(spark, f"{out}/updates")
    parsed = (parse_payload(feed.select("msg_id", "received_at", "payload"))
              .where(F.col("error").isNull() & F.col("post_id").isNotNull()))
    agg = (parsed.groupBy("post_id")
                 .agg(F.min(F.struct("msg_id", "received_at")).alias("f"),
                      F.collect_set("msg_id").alias("ids"))
                 .select("post_id", F.col("f.msg_id").alias("msg_id"),
                         F.col("f.received_at").alias("received_at"),
                         F.size("ids").cast("long").alias("deliveries")))
    run(lambda: agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: updates.write(df, bid)).trigger(availableNow=True).start())
    written = updates.read()
    last = written.agg(F.max(F.col(BATCH_COL).cast("long"))).first()[0]
    tables = BatchLog(spark, f"{out}/first_deliveries")
    tables.write(current_first_deliveries(written), last or 0)
    return spark.read.parquet(tables.batch_path(last or 0))


def stream_post_dedup(spark: SparkSession, base_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The first delivery of each post id of the feed, and how often it was delivered."""
    root = job_dir(spark, "stream_post_dedup")
    feed = stream_table(spark, base_dir, "post_messages", max_files_per_trigger)
    return run_post_dedup(spark, feed, root, _checkpoint(root))


def current_first_deliveries(updates: DataFrame) -> DataFrame:
    """The latest state per post id from a log of cumulative updates.

    Updates only ever lower the first delivery and raise the count, so the
    minimum and maximum over a post's updates are its current values.
    """
    return (updates.groupBy("post_id")
                   .agg(F.min(F.struct("msg_id", "received_at")).alias("f"),
                        F.max("deliveries").alias("deliveries"))
                   .select("post_id", F.col("f.msg_id").alias("msg_id"),
                           F.col("f.received_at").alias("received_at"), "deliveries"))


POST_COLUMNS = ["msg_id", "post_id", "screen_name", "clean_text"]


def run_capped_posts(spark: SparkSession, feed: DataFrame, phrases: DataFrame, out: str,
                     rejects: str, checkpoint: str, cap: int = POST_CAP,
                     model: PipelineModel | None = None, in_order: bool = False) -> None:
    """Keep the first ``cap`` tracked original English posts by msg_id, numbered and cleaned.

    Each micro-batch merges its posts with those kept before, numbers them
    anew and writes the table (at most ``cap`` rows) under its batch id;
    ``capped_posts`` reads the latest.  Messages may thus arrive in any order,
    and a restart resumes from the checkpoint without duplicates or gaps.
    Once the table is full, only messages before its last one are looked at.
    If the feed lands ``in_order`` of msg_id, none can follow and the query
    stops.  Malformed or incomplete messages go to ``rejects`` with their
    reason.  With a model, posts are scored as well.
    """
    log = BatchLog(spark, out)
    rejected = BatchLog(spark, rejects)
    done = threading.Event()

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(log.batch_path(batch_id - 1)) if batch_id else None
        if before is not None:
            count, last = before.agg(F.count("*"), F.max("msg_id")).first()
            if count >= cap:
                if in_order:
                    log.write(before, batch_id)
                    done.set()
                    return
                batch = batch.where(F.col("msg_id") < last)
        parsed = P.parsed_messages(batch, ["error", "valid", "original_en", "post_id",
                                           "screen_name", "post_text"]).persist()
        rejected.write(parsed.where(~F.col("valid")).select(
            "msg_id", F.coalesce("error", F.lit("missing_field")).alias("reason")), batch_id)
        carry = ["post_id", "screen_name", "post_text"]
        posts = (P.match_phrases(parsed.where("original_en"), phrases, carry=carry)
                 .select("msg_id", "post_id", "screen_name", clean_post_text("post_text").alias("clean_text")))
        if before is not None:
            posts = posts.unionAll(before.select(POST_COLUMNS))
        first = posts.distinct().orderBy("msg_id").limit(cap)
        rows = first.select(F.row_number().over(Window.orderBy("msg_id")).cast("long").alias("seq"), *POST_COLUMNS)
        if model is not None:
            rows = score(rows, model, "clean_text", skip="empty").select(
                "seq", *POST_COLUMNS, "prediction", "confidence")
        log.write(rows, batch_id)
        parsed.unpersist()
        if in_order and spark.read.parquet(log.batch_path(batch_id)).count() >= cap:
            done.set()

    run(lambda: feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle).trigger(availableNow=True).start(), stop_when=done)


def capped_posts(spark: SparkSession, out: str) -> DataFrame | None:
    """The table last written by ``run_capped_posts``, or None."""
    written = BatchLog(spark, out).read()
    last = None if written is None else written.agg(F.max(F.col(BATCH_COL).cast("long"))).first()[0]
    return None if last is None else spark.read.parquet(BatchLog(spark, out).batch_path(last))


def stream_clean_posts(spark: SparkSession, base_dir: str, cap: int = POST_CAP,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The capped, numbered, cleaned stream of tracked original English posts."""
    root = job_dir(spark, "stream_clean_posts")
    phrases = read_table(spark, base_dir, "tracked_phrases", ["phrase_id", "phrase", "active"])
    run_capped_posts(spark, stream_table(spark, base_dir, "post_messages", max_files_per_trigger), phrases,
                     f"{root}/posts", f"{root}/rejects", _checkpoint(root), cap)
    return capped_posts(spark, f"{root}/posts")


def stream_sentiment(spark: SparkSession, base_dir: str, cap: int = POST_CAP) -> DataFrame:
    """The capped post stream scored with the saved sentiment model (loaded once)."""
    from tessera.plans.model_jobs import load_named
    model, _ = load_named(spark, base_dir, task="sentiment")
    root = job_dir(spark, "stream_sentiment")
    phrases = read_table(spark, base_dir, "tracked_phrases", ["phrase_id", "phrase", "active"])
    run_capped_posts(spark, stream_table(spark, base_dir, "post_messages"), phrases,
                     f"{root}/posts", f"{root}/rejects", _checkpoint(root), cap, model=model)
    return capped_posts(spark, f"{root}/posts").select("seq", "msg_id", "clean_text", "prediction", "confidence")


# --- score requests --------------------------------------------------------------

def run_score_requests(spark: SparkSession, requests: DataFrame, models: dict[str, PipelineModel],
                       out: str, rejects: str, checkpoint: str) -> None:
    """Score streamed requests by their task's model; unknown tasks go to ``rejects``."""
    from tessera.plans.model_jobs import score_requests_with
    scored_log, rejected_log = BatchLog(spark, out), BatchLog(spark, rejects)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored, rejected = score_requests_with(batch.select("request_id", "task", "text"), models)
        scored_log.write(scored, batch_id)
        rejected_log.write(rejected, batch_id)

    run(lambda: requests.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle).trigger(availableNow=True).start())


def stream_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests scored as they arrive; the same rows as the batch scoring."""
    from tessera.plans.model_jobs import task_models
    root = job_dir(spark, "stream_score_requests")
    run_score_requests(spark, stream_table(spark, base_dir, "score_requests"), task_models(spark, base_dir),
                       f"{root}/scored", f"{root}/rejected", _checkpoint(root))
    return BatchLog(spark, f"{root}/scored").read().drop(BATCH_COL)
