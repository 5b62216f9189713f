"""When people post: sessions of authors and bursts of phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_day, utc_hour
from tessera.operators.posts import match_phrases


def author_sessions(posts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(screen_name, first_post_at, last_post_at, posts) of each author's sessions.

    A post at most ``gap_seconds`` after the one before belongs to the same
    session.  Posts are first joined within each day, so that an account with
    a large share of all posts is spread over tasks; few spans are then left
    to join over midnight.
    """
    moments = (posts.where(F.col("screen_name").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("screen_name", F.col("created_at").alias("first_post_at")).agg(F.count("*").alias("posts"))
               .withColumn("last_post_at", F.col("first_post_at"))
               .withColumn("day", utc_day(F.col("first_post_at"))))
    return _join_spans(_join_spans(moments, ["screen_name", "day"], gap_seconds), ["screen_name"], gap_seconds)


def _join_spans(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Spans of time (that don't overlap) with the same keys, joined where the gap allows."""
    order = Window.partitionBy(*keys).orderBy("first_post_at")
    gap = F.unix_micros("first_post_at") - F.unix_micros(F.lag("last_post_at").over(order))
    starts = F.when(gap <= gap_seconds * 1_000_000, 0).otherwise(1)
    return (spans.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order))
            .groupBy(*keys, "session")
            .agg(F.min("first_post_at").alias("first_post_at"), F.max("last_post_at").alias("last_post_at"),
                 F.sum("posts").alias("posts")).drop("session"))


def phrase_hours(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase_id, phrase, hour_start, posts): posts that match each active phrase, by UTC hour."""
    return (match_phrases(posts, phrases, carry=["created_at"])
            .groupBy("phrase_id", "phrase", utc_hour(F.col("created_at")).alias("hour_start"))
            .agg(F.count("*").alias("posts")))


def phrase_bursts(hours: DataFrame, usual_hours: int = 24, deviations: float = 3.0) -> DataFrame:
    """(phrase_id, phrase, hour_start, posts, usual) of the first hour of every burst in ``hours``.

    ``usual`` is the mean number of posts in the ``usual_hours`` before.  An
    hour belongs to a burst if it has more than that and ``deviations`` times
    its square root (the standard deviation of random arrivals).  The first
    ``usual_hours`` of the whole table can't be judged.
    """
    counted = hours.withColumn("hour", F.floor(F.unix_seconds("hour_start") / 3600))
    begin = counted.agg(F.min("hour")).first()[0] or 0
    phrase = Window.partitionBy("phrase_id").orderBy("hour")
    before = F.coalesce(F.sum("posts").over(phrase.rangeBetween(-usual_hours, -1)), F.lit(0))
    high = (counted.withColumn("usual", before / F.lit(float(usual_hours)))
            .where((F.col("posts") > F.col("usual") + deviations * F.sqrt("usual"))
                   & (F.col("hour") >= begin + usual_hours)))
    return (high.withColumn("previous", F.lag("hour").over(phrase))
            .where(F.col("previous").isNull() | (F.col("previous") < F.col("hour") - 1))
            .select("phrase_id", "phrase", "hour_start", "posts", "usual"))
