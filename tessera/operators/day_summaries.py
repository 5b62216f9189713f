"""Summaries of single days that answer questions about any range of days.

A day is summed up by sketches: one of its authors (HyperLogLog) and one of
each model's confidences (KLL).  Sketches of several days merge into that of
all of them, in which an author who posts every day still counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scores import top_class, usable
from tessera.functions.time import utc_day
from tessera.operators.posts import valid_messages

AUTHORS, MEDIAN = "authors", "median_confidence"
# 2 ** 14 registers estimate a count within 1 % as a rule.
REGISTERS_LOG2 = 14
# With this size the rank of an estimated median is off by about 0.3 %.
KLL_SIZE = 1000


def summarise_authors(raw: DataFrame) -> DataFrame:
    """One summary (day, measure, model_name, sketch) of the authors of each day with a valid message."""
    valid = valid_messages(raw, ["created_at", "screen_name"]).where(F.col("created_at").isNotNull())
    return (valid.groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.hll_sketch_agg("screen_name", REGISTERS_LOG2).alias("sketch"))
            .select("day", F.lit(AUTHORS).alias("measure"), F.lit("").alias("model_name"), "sketch"))


def summarise_confidences(scores: DataFrame) -> DataFrame:
    """One summary (day, measure, model_name, sketch) of each model's confidences on each day with usable scorings."""
    top = scores.where(usable()).select("model_name", utc_day(F.col("scored_at")).alias("day"),
                                        top_class()["prob"].alias("prob"))
    return (top.where(F.col("prob").isNotNull()).groupBy("day", "model_name")
            .agg(F.kll_sketch_agg_double("prob", F.lit(KLL_SIZE)).alias("sketch"))
            .select("day", F.lit(MEDIAN).alias("measure"), "model_name", "sketch"))


class DaySummaries:
    """Stored summaries below ``path``, a folder for each measure and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def store(self, summaries: DataFrame) -> None:
        """Add summaries; those of a measure and day that is there already are replaced."""
        (summaries.repartition("measure", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("measure", "day").parquet(self.path))

    def read(self) -> DataFrame:
        schema = "model_name string, sketch binary, measure string, day date"
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def ranges(self) -> DataFrame:
        """(from_day, to_day, measure, model_name, estimate) of every range between two stored days."""
        summaries = self.read()
        # One row holds the list of days; it grows with the calendar, not with the data.
        days = [row["day"] for row in summaries.select("day").distinct().orderBy("day").collect()]
        if not days:
            return summaries.selectExpr("day from_day", "day to_day", "measure", "model_name", "0D estimate")
        all_days = F.array(*map(F.lit, days))
        series = (summaries.select("measure", "model_name")
                  .unionAll(self.spark.range(1).select(F.lit(AUTHORS), F.lit(""))).distinct())
        dense = (series.select("*", F.explode(all_days).alias("day"))
                 .join(summaries, ["measure", "model_name", "day"], "left"))
        spread = dense.select("*", F.explode(F.filter(all_days, lambda d: d <= F.col("day"))).alias("from_day"))
        # The sketch of a range is that of the range one day shorter, merged with the last day's.
        growing = (Window.partitionBy("measure", "model_name", "from_day").orderBy("day")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        known = F.count("sketch").over(growing)
        authors = (spread.where(F.col("measure") == AUTHORS)
                   .select("*", known.alias("known"), F.hll_union_agg("sketch").over(growing).alias("merged"))
                   .withColumn("estimate", F.when(F.col("known") == 0, 0.0)
                               .otherwise(F.hll_sketch_estimate("merged").cast("double"))))
        medians = (spread.where(F.col("measure") == MEDIAN)
                   .select("*", known.alias("known"), F.kll_merge_agg_double("sketch").over(growing).alias("merged"))
                   .where("known > 0")
                   .withColumn("estimate", F.kll_sketch_get_quantile_double("merged", F.lit(0.5))))
        name = F.when(F.col("measure") != AUTHORS, F.col("model_name")).alias("model_name")
        return authors.unionByName(medians).select("from_day", F.col("day").alias("to_day"), "measure", name, "estimate")
