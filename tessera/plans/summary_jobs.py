"""Jobs that first learn or store something about the whole corpus and then answer from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.day_summaries import DaySummaries, summarise_authors, summarise_confidences
from tessera.operators.sentences import cut_sentences, words_with_stop
from tessera.plans.common import table, write_parquet
from tessera.session import job_dir


def day_range_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct authors and each model's median confidence over every range of days, from stored days."""
    summaries = DaySummaries(spark, f"{job_dir(spark, 'day_range_estimates')}/days")
    summaries.store(summarise_authors(table(spark, base_dir, "post_messages", ["msg_id", "payload", "received_at"])))
    summaries.store(summarise_confidences(table(spark, base_dir, "model_scores",
                                                ["model_name", "labels", "probs", "scored_at"])))
    return summaries.ranges()


def learned_sentence_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences of every article, not cut after words that keep their full stop in articles, news and reviews."""
    articles = table(spark, base_dir, "fake_news_articles", ["article_id", "text"])
    corpus = (articles.select("text")
              .unionAll(table(spark, base_dir, "news_corpus", ["description"]).select(F.col("description").alias("text")))
              .unionAll(table(spark, base_dir, "review_corpus", ["text"])))
    keep_stop = write_parquet(words_with_stop(corpus), f"{job_dir(spark, 'learned_sentence_ends')}/words")
    return cut_sentences(articles, keep_stop, "article_id")
