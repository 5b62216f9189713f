"""Operators over the labelled corpora: validation, counts, shares, previews.

Label sets are parameters; the defaults are the service's own tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import has_text, normalise_label, preview_cell, utf16_length
from tessera.sources.tables import require_columns

# Sentiment classes of the review corpus.
SENTIMENT_LABELS = ["negative", "positive"]
# Topics of the news corpus.
NEWS_TOPICS = ["politics", "business", "sport", "science", "culture", "health"]
# Classes of the fake-news task.
FAKE_NEWS_LABELS = ["fake", "real"]


@dataclass(frozen=True)
class CorpusSpec:
    """Where a labelled corpus keeps its id, text, label and split."""
    name: str
    id_col: str
    text_col: str
    label_col: str
    labels: tuple[str, ...]
    split_col: str | None = "split"


REVIEWS = CorpusSpec("review_corpus", "review_id", "text", "label", tuple(SENTIMENT_LABELS))
NEWS = CorpusSpec("news_corpus", "article_id", "description", "category", tuple(NEWS_TOPICS))
FAKE_NEWS = CorpusSpec("fake_news_articles", "article_id", "text", "label",
                       tuple(FAKE_NEWS_LABELS), split_col=None)


def tag_corpus(df: DataFrame, spec: CorpusSpec) -> DataFrame:
    """Every row with ``reason`` (null when kept) and, for kept rows, the normalised label.

    A row is kept when its text has a non-white-space character and its
    label, trimmed and lower-cased, is one of ``spec.labels``; otherwise the
    reason is 'no_text' (checked first) or 'bad_label'.  Fails naming a
    missing text or label column.
    """
    require_columns(df, [spec.text_col, spec.label_col], spec.name)
    norm = normalise_label(spec.label_col)
    reason = (F.when(~has_text(spec.text_col), F.lit("no_text"))
               .when(~F.coalesce(norm.isin(*spec.labels), F.lit(False)), F.lit("bad_label")))
    return (df.withColumn("reason", reason)
              .withColumn(spec.label_col,
                          F.when(F.col("reason").isNull(), norm).otherwise(F.col(spec.label_col))))


def validate_corpus(df: DataFrame, spec: CorpusSpec) -> tuple[DataFrame, DataFrame]:
    """Split a corpus into (kept, quarantined); quarantined rows keep their raw
    columns and carry a reason."""
    tagged = tag_corpus(df, spec)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return kept, quarantine


def corpus_row_counts(corpora: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Rows per corpus and split value; a corpus without splits has split null."""
    parts = []
    for name, (df, split_col) in corpora.items():
        split = F.col(split_col) if split_col else F.lit(None).cast("string")
        parts.append(df.groupBy(split.alias("split"))
                       .agg(F.count("*").alias("rows"))
                       .select(F.lit(name).alias("corpus"), "split", "rows"))
    return _union(parts)


def label_counts(corpora: dict[str, tuple[DataFrame, str | None, str]]) -> DataFrame:
    """Rows per corpus, split and raw label value, ranked most frequent first
    (ties to the code-point-first value, null last)."""
    parts = []
    for name, (df, split_col, label_col) in corpora.items():
        split = F.col(split_col) if split_col else F.lit(None).cast("string")
        parts.append(df.groupBy(split.alias("split"), F.col(label_col).alias("label"))
                       .agg(F.count("*").alias("count"))
                       .select(F.lit(name).alias("corpus"), "split", "label", "count"))
    counts = _union(parts)
    w = Window.partitionBy("corpus", "split").orderBy(F.desc("count"), F.asc_nulls_last("label"))
    return counts.select("corpus", "split", "label", "count", F.row_number().over(w).alias("rank"))


def percent_1dp(part: F.Column, whole: F.Column) -> F.Column:
    """100 * part / whole rounded half up to one decimal, exactly.

    Integer arithmetic: tenths = floor((2000 * part + whole) / (2 * whole)),
    so no floating-point rounding can move a value across a .x5 boundary.
    """
    a = F.lit(2000) * part.cast("long") + whole.cast("long")
    b = F.lit(2) * whole.cast("long")
    tenths = ((a - F.pmod(a, b)) / b)
    return F.when(whole > 0, tenths / F.lit(10.0))


def label_shares(valid: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Each normalised label's count and percentage of a corpus's valid rows."""
    parts = []
    for name, (df, label_col) in valid.items():
        parts.append(df.groupBy(F.col(label_col).alias("label"))
                       .agg(F.count("*").alias("count"))
                       .select(F.lit(name).alias("corpus"), "label", "count"))
    counts = _union(parts)
    total = F.sum("count").over(Window.partitionBy("corpus"))
    return counts.select("corpus", "label", "count", percent_1dp(F.col("count"), total).alias("share_pct"))


def assemble_documents(df: DataFrame, text_col: str = "text", id_col: str = "review_id") -> DataFrame:
    """Wrap each text as one document annotation (begin 0, end = UTF-16 length - 1).

    The text is kept unchanged; a null text gives a null document.
    """
    t = F.col(text_col)
    doc = F.array(F.struct(F.lit(0).alias("begin"), (utf16_length(t) - 1).alias("end"),
                           t.alias("result")))
    return df.select(id_col, F.when(t.isNotNull(), doc).alias("document"))


def preview_head(df: DataFrame, order_col: str, text_col: str, n: int = 20, width: int = 50,
                 keep: list[str] | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, text cut to ``width`` code points."""
    keep = keep or []
    best = df.orderBy(F.asc(order_col)).limit(n)
    return best.select(order_col, preview_cell(text_col, width).alias(f"{text_col}_preview"), *keep)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
