"""Streaming jobs that follow who posts when, and how much and how well phrases are spoken of."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.posts import parse_payload
from tessera.functions.text import clean_post_text
from tessera.functions.time import utc_hour
from tessera.ml.classifier import score
from tessera.operators.activity import author_sessions, phrase_bursts, phrase_hours
from tessera.operators.posts import match_phrases
from tessera.plans.common import write_parquet
from tessera.plans.model_jobs import load_named
from tessera.session import job_dir
from tessera.sources.tables import read_table, stream_table
from tessera.streaming.deliveries import PostLog, Reports
from tessera.streaming.runner import BatchLog

PHRASE_COLUMNS = ["phrase_id", "phrase", "active"]


def run_author_sessions(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Follow the feed and return the sessions of all authors so far.

    A late post lengthens a session or joins two.  Every call reads on where
    the one before stopped.
    """
    def messages(batch: DataFrame, batch_id: int) -> DataFrame:
        return (parse_payload(batch.select("msg_id", "payload"))
                .where(F.col("valid") & F.col("created_at").isNotNull() & F.col("screen_name").isNotNull())
                .select("msg_id", "post_id", "screen_name", "created_at"))

    log = PostLog(spark, f"{out}/posts")
    log.follow(feed, messages, checkpoint)
    return author_sessions(log.posts())


def stream_author_sessions(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of activity of each author: posts with gaps of at most 30 minutes."""
    root = job_dir(spark, "stream_author_sessions")
    feed = stream_table(spark, base_dir, "post_messages", max_files_per_trigger)
    return run_author_sessions(spark, feed, root, f"{root}/checkpoint")


def _dated_originals(parsed: DataFrame) -> DataFrame:
    """Original English posts with a readable time of creation."""
    return (parsed.where(F.col("original_en") & F.col("created_at").isNotNull())
            .select("msg_id", "post_id", "created_at", "post_text"))


def run_phrase_bursts(spark: SparkSession, feed: DataFrame, phrases: DataFrame, out: str,
                      checkpoint: str) -> DataFrame:
    """Follow the feed, report each new burst of a phrase once, and return the reports that hold.

    Where late posts change the numbers of a burst it is reported again; where
    they undo it, its report is withdrawn.
    """
    log = PostLog(spark, f"{out}/posts")
    log.follow(feed, lambda batch, _: _dated_originals(parse_payload(batch.select("msg_id", "payload"))), checkpoint)
    hours = write_parquet(phrase_hours(log.posts(), phrases), job_dir(spark, "phrase-hours"))
    return Reports(spark, f"{out}/bursts", ["phrase_id", "hour_start"]).publish(phrase_bursts(hours))


def stream_phrase_bursts(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hours in which a tracked phrase suddenly gets far more posts than in the day before."""
    root = job_dir(spark, "stream_phrase_bursts")
    return run_phrase_bursts(spark, stream_table(spark, base_dir, "post_messages", max_files_per_trigger),
                             read_table(spark, base_dir, "tracked_phrases", PHRASE_COLUMNS), root, f"{root}/checkpoint")


def run_phrase_sentiment(spark: SparkSession, feed: DataFrame, phrases: DataFrame, model: PipelineModel, out: str,
                         checkpoint: str, all_hours: bool = False) -> DataFrame:
    """Follow the feed and publish the sentiment towards each phrase by hour; returns the valid rows.

    An hour is published once a post of a later hour has come, and again when
    a late post changes it; with ``all_hours`` also those that still run.
    Posts are scored when they arrive.  Malformed and incomplete messages go
    to ``out``/rejects with their reason.
    """
    rejects = BatchLog(spark, f"{out}/rejects")

    def messages(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_payload(batch.select("msg_id", "payload"))
        rejects.write(parsed.where(~F.col("valid"))
                      .select("msg_id", F.coalesce("error", F.lit("missing_field")).alias("reason")), batch_id)
        posts = _dated_originals(parsed).withColumn("clean_text", clean_post_text("post_text"))
        return score(posts, model, "clean_text").select("msg_id", "post_id", "created_at", "post_text", "prediction")

    log = PostLog(spark, f"{out}/posts")
    log.follow(feed, messages, checkpoint)
    posts = log.posts()
    labels = [F.count_if(F.col("prediction") == label).alias(label) for label in ("negative", "neutral", "positive")]
    hours = (match_phrases(posts, phrases, carry=["created_at", "prediction"])
             .groupBy("phrase_id", "phrase", utc_hour(F.col("created_at")).alias("hour_start"))
             .agg(F.count("*").alias("posts"), *labels))
    if not all_hours:
        latest = posts.agg(F.max(F.unix_seconds("created_at"))).first()[0] or 0
        hours = hours.where(F.unix_seconds("hour_start") < latest // 3600 * 3600)
    return Reports(spark, f"{out}/hours", ["phrase_id", "hour_start"]).publish(hours)


def live_phrase_sentiment(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts and their sentiment towards each tracked phrase by hour, late and repeated posts included."""
    model, _ = load_named(spark, base_dir, task="sentiment")
    root = job_dir(spark, "live_phrase_sentiment")
    return run_phrase_sentiment(spark, stream_table(spark, base_dir, "post_messages", max_files_per_trigger),
                                read_table(spark, base_dir, "tracked_phrases", PHRASE_COLUMNS), model, root,
                                f"{root}/checkpoint", all_hours=True)
