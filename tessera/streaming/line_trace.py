"""Tracing lines back to the posts they came from, to find posts that were lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.posts import parse_payload
from tessera.functions.text import strip_ws
from tessera.streaming.runner import BatchLog, run

TRACE = "msg_id long, sent_at timestamp, lines int, line_no int, line_id long, arrived_at timestamp"


def post_lines(messages: DataFrame) -> DataFrame:
    """(msg_id, received_at, lines, line_no, line): the lines in which each original English post is passed on.

    ``messages`` has columns msg_id, payload and received_at.  Blank lines don't
    count, nor does white space around a line; ``lines`` is a post's number of lines.
    """
    lines = F.filter(F.transform(F.split("post_text", r"\r\n|\r|\n"), strip_ws), lambda line: line != "")
    posts = (parse_payload(messages.select("msg_id", "received_at", "payload"))
             .where(F.col("original_en") & F.col("received_at").isNotNull())
             .select("msg_id", "received_at", lines.alias("all_lines")))
    return posts.select("msg_id", "received_at", F.size("all_lines").alias("lines"),
                        F.posexplode("all_lines").alias("line_no", "line"))


def run_line_trace(spark: SparkSession, feed: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                   within: str = "10 minutes", lateness: str = "5 minutes") -> DataFrame:
    """Follow the post feed and the line stream, and say of each post how many of its lines arrived and were lost.

    A line arrived if an equal one (line_id, received_at, value) was received at
    most ``within`` after the post; one line can account for several equal
    posts.  It is lost once both streams are more than that and ``lateness``
    beyond the post, which is also as long as anything is remembered.  Until
    then it counts as neither, so the last posts may have fewer lines arrived
    and lost than ``lines``.  Rows that come later than ``lateness`` after newer
    ones may be missed.  Every call reads on where the one before stopped.
    """
    sent = (post_lines(feed.withWatermark("received_at", lateness))
            .withColumnRenamed("received_at", "sent_at"))
    arrived = (lines.withWatermark("received_at", lateness)
               .select("line_id", F.col("received_at").alias("arrived_at"), strip_ws("value").alias("value"))
               .where("value != ''"))
    in_time = F.expr(f"value = line and arrived_at between sent_at and sent_at + interval {within}")
    traced = (sent.join(arrived, in_time, "left_outer")
              .select("msg_id", "sent_at", "lines", "line_no", "line_id", "arrived_at"))
    log = BatchLog(spark, f"{out}/traced")
    run(lambda: (traced.writeStream.foreachBatch(log.write).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start()))
    found = log.read(TRACE)
    if found is None:
        found = spark.createDataFrame([], TRACE)
    # A message delivered twice, or a line that several equal ones account for, is one line still.
    each = (found.groupBy("msg_id", "line_no")
            .agg(F.min("sent_at").alias("sent_at"), F.max("lines").alias("lines"), F.min("arrived_at").alias("arrived_at")))
    return each.groupBy("msg_id").agg(
        F.min("sent_at").alias("sent_at"), F.max("lines").alias("lines"),
        F.count("arrived_at").alias("arrived"), F.count_if(F.col("arrived_at").isNull()).alias("lost"))
