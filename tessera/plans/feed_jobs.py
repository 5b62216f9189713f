"""Batch jobs over the post feed and the raw line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import lines as L
from tessera.operators import posts as P
from tessera.plans.common import quarantine, table, write_parquet
from tessera.session import job_dir

FEED_COLUMNS = ["msg_id", "payload", "received_at"]


def _feed(spark, base_dir) -> DataFrame:
    return table(spark, base_dir, "post_messages", FEED_COLUMNS)


def _phrases(spark, base_dir) -> DataFrame:
    return table(spark, base_dir, "tracked_phrases", ["phrase_id", "phrase", "active"])


def parse_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed post fields per distinct message; null and malformed payloads set aside."""
    parsed = write_parquet(P.parse_posts(_feed(spark, base_dir)),
                           f"{job_dir(spark, 'parse_posts')}/parsed")
    quarantine(spark, "parse_posts", P.flagged_messages(parsed))
    return parsed


def extract_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author handle and full text of every message with a user object."""
    return P.extract_post_text(_feed(spark, base_dir))


def filter_original_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts that are not retweets."""
    return P.filter_original_posts(_feed(spark, base_dir))


def track_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """(message, phrase) pairs where the post holds every word of an active phrase."""
    return P.track_keywords(_feed(spark, base_dir), _phrases(spark, base_dir))


def clean_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid post text with mentions, URLs, line feeds and emoji removed."""
    return P.clean_posts(_feed(spark, base_dir))


def clean_tracked_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tracked original English post, cleaned and numbered; written to a table."""
    out = P.clean_tracked_posts(_feed(spark, base_dir), _phrases(spark, base_dir))
    return write_parquet(out, f"{job_dir(spark, 'clean_tracked_posts')}/posts")


def dedup_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id with its first delivery and delivery count."""
    return P.dedup_posts(_feed(spark, base_dir))


def post_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per drop reason, or kept."""
    return P.post_filter_audit(_feed(spark, base_dir))


def tracked_phrase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching original English posts and distinct authors per active phrase."""
    return P.tracked_phrase_counts(_feed(spark, base_dir), _phrases(spark, base_dir))


def posts_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most active authors by valid messages."""
    return P.posts_per_user(_feed(spark, base_dir))


def author_language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's messages by exact lang value, to spot mislabelled languages."""
    return P.author_language_mix(_feed(spark, base_dir))


def post_volume_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly valid, original English and late messages."""
    return P.post_volume_by_hour(_feed(spark, base_dir))


def late_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that arrived more than five minutes after creation."""
    return P.late_posts(_feed(spark, base_dir))


def post_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token counts over all cleaned original English posts."""
    return P.post_word_counts(_feed(spark, base_dir))


def approx_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per day."""
    return P.approx_distinct_authors(_feed(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent words of cleaned original English posts."""
    return P.top_words(_feed(spark, base_dir), 100)


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token counts over the line table."""
    return L.word_counts(table(spark, base_dir, "text_lines", ["value"]))


def split_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of each line with its position."""
    return L.split_words(table(spark, base_dir, "text_lines", ["line_id", "value"]))
