"""Jobs over the labelled corpora (reviews, news snippets, fake-news articles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import has_text, normalise_label
from tessera.operators import corpus as C
from tessera.plans.common import table
from tessera.session import job_dir


def _validated(spark: SparkSession, job: str, df: DataFrame, spec: C.CorpusSpec) -> tuple[DataFrame, DataFrame]:
    """Tag every row once and write one table partitioned by status; returns
    (kept, quarantine) read from it, so the corpus is scanned a single time."""
    path = f"{job_dir(spark, job)}/validated"
    tagged = C.tag_corpus(df, spec).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("quarantine")))
    tagged.write.mode("overwrite").partitionBy("status").parquet(path)
    written = spark.read.parquet(path)
    kept = written.where(F.col("status") == "kept").drop("status", "reason")
    rejected = written.where(F.col("status") == "quarantine").drop("status")
    return kept, rejected


def validate_review_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with text and a known sentiment label (normalised); the rest is quarantined."""
    kept, _ = _validated(spark, "validate_review_corpus", table(spark, base_dir, "review_corpus"), C.REVIEWS)
    return kept.select("review_id", "text", "label", "split")


def validate_news_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snippets with a description and a known topic (normalised); the rest is quarantined."""
    kept, _ = _validated(spark, "validate_news_corpus", table(spark, base_dir, "news_corpus"), C.NEWS)
    return kept.select("article_id", "category", "description", "split")


def corpus_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per corpus and split (fake-news articles have no split)."""
    return C.corpus_row_counts({
        "review_corpus": (table(spark, base_dir, "review_corpus", ["split"]), "split"),
        "news_corpus": (table(spark, base_dir, "news_corpus", ["split"]), "split"),
        "fake_news_articles": (table(spark, base_dir, "fake_news_articles", ["article_id"]), None),
    })


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw label value in each corpus and split, ranked."""
    return C.label_counts({
        "review_corpus": (table(spark, base_dir, "review_corpus", ["split", "label"]), "split", "label"),
        "news_corpus": (table(spark, base_dir, "news_corpus", ["split", "category"]), "split", "category"),
        "fake_news_articles": (table(spark, base_dir, "fake_news_articles", ["label"]), None, "label"),
    })


def valid_fake_news(articles: DataFrame) -> DataFrame:
    """Articles with non-blank text and a label that normalises to fake or real."""
    norm = normalise_label("label")
    return (articles.where(has_text("text") & norm.isin(*C.FAKE_NEWS_LABELS))
                    .withColumn("label", norm))


def label_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each normalised label's share of a corpus's valid rows, to one decimal."""
    reviews, _ = C.validate_corpus(table(spark, base_dir, "review_corpus", ["text", "label"]), C.REVIEWS)
    news, _ = C.validate_corpus(table(spark, base_dir, "news_corpus", ["description", "category"]), C.NEWS)
    fake = valid_fake_news(table(spark, base_dir, "fake_news_articles", ["text", "label"]))
    return C.label_shares({
        "review_corpus": (reviews.select("label"), "label"),
        "news_corpus": (news.select("category"), "category"),
        "fake_news_articles": (fake.select("label"), "label"),
    })


def assemble_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review text as one whole-text document annotation."""
    return C.assemble_documents(table(spark, base_dir, "review_corpus", ["review_id", "text"]))


def preview_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 20 reviews by id with text cut to 50 characters."""
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "text", "label", "split"])
    return C.preview_head(reviews, "review_id", "text", n=20, width=50, keep=["label", "split"])


def conflicting_review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid review texts that occur more than once with different labels.

    Such copies teach a classifier both answers for one input; they are worth
    fixing or dropping before training.  Grouping by the exact text
    aggregates map-side, so a text repeated very often is combined before the
    shuffle.
    """
    kept, _ = C.validate_corpus(table(spark, base_dir, "review_corpus", ["review_id", "text", "label"]),
                                C.REVIEWS)
    return (kept.groupBy("text")
                .agg(F.count("*").alias("rows"),
                     F.count(F.when(F.col("label") == "negative", 1)).alias("negative"),
                     F.count(F.when(F.col("label") == "positive", 1)).alias("positive"),
                     F.min("review_id").alias("first_review_id"))
                .where((F.col("negative") > 0) & (F.col("positive") > 0))
                .select("first_review_id", "text", "rows", "negative", "positive"))
