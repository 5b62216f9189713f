"""The corpus pipeline: raw documents to clean, deduplicated token ids.

Each stage takes (spark, docs, base_dir) and works on what the stage before
kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import find_items
from tessera.llm.language_id import UNKNOWN, fit_network, predict_language
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.sentence_pieces import piece_report, read_model
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.storage import noted_tables, stored
from tessera.sources.tables import empty_table, read_table

NO_ID = 2 ** 63 - 1  # documents without an id come after all others


def keyed(docs: DataFrame) -> DataFrame:
    """(text_hash, place, text, row) of every document; row holds all its columns, whatever their names.

    text_hash names a text whatever its id, as ids may be null or stand for
    several texts; place is the id.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(F.xxhash64("text").alias("text_hash"), place.alias("place"), "text",
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def without(docs: DataFrame, texts: DataFrame, stage: str) -> DataFrame:
    """``docs`` without the rows whose text is one of ``texts`` (text_hash)."""
    return keyed(docs).join(stored(texts.distinct(), stage), "text_hash", "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that look like no language of the corpus (score under 0.35).

    If no document has a language label, only those without a letter are dropped.
    """
    network = fit_network(docs.select("text", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(keyed(docs), network, id_col="text_hash")
    unknown = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < 0.35))
    return without(docs, unknown.select(F.col("doc_id").alias("text_hash")), "unknown-language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, or any if none has an id."""
    rows = keyed(docs)
    groups = near_duplicate_groups(rows, words=4, radius=4, id_col="text_hash")
    groups = groups.select(F.col("doc_id").alias("text_hash"), "component_id").distinct()
    first = rows.groupBy("text_hash").agg(F.min("place").alias("place")).join(groups, "text_hash")
    kept = first.groupBy("component_id").agg(F.min(F.struct("place", "text_hash")).alias("row")).select("row.*")
    # Rows equal in id and text are all found by the join; one of them stays.
    return (rows.join(stored(kept, "group-firsts"), ["place", "text_hash"], "left_semi")
            .dropDuplicates(["place", "text_hash"]).select("row.*"))


def strip_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take strings of 200 bytes out of all texts but the first that holds them; drop documents of nothing else.

    The first is that with the smallest id; texts without an id come last.
    Characters that a cut leaves incomplete go too, and null texts become empty.
    """
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.regexp_replace(whole, "\ufffd", "")).otherwise(whole)
    changed = {"text": text, "n_chars": F.when(cut, F.length(text)).otherwise(F.col("row.n_chars"))}
    # The text travels once, beside the other columns.
    others = F.struct(*[F.col(f"row.`{c}`") for c in docs.columns if c != "text"]).alias("row")
    kept = (remove_repeats(keyed(docs).select("place", "text", others), length=200, id_col="place", keep_first=True)
            .where("n_removed = 0 or n_removed < n_bytes"))
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    leaks = find_items(keyed(docs).drop("row"), read_table(spark, base_dir, "benchmark", ["item_id", "text"]),
                       id_col="text_hash")
    return without(docs, leaks.select("text_hash"), "benchmark-leaks")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return piece_report(docs, read_model())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", strip_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored.

    Once it is, the tables that the stage worked with are emptied, so the
    corpus is on disk twice at most besides what the current stage needs.
    """
    docs, before = read_table(spark, base_dir, "documents"), []
    for name, stage in STAGES:
        with noted_tables() as made:
            docs = stored(stage(spark, docs, base_dir), f"pipeline-{name}")
        for path in [*before, *made[:-1]]:
            empty_table(spark, path)
        before = made[-1:]
    return docs
