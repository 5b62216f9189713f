"""Finding benchmark items inside long documents.

An item is found in a document that holds at least a given share of its
shingles (runs of five words).  Items are short and documents long, so the
share of the item counts, not the similarity of both.

Items are partitioned by size.  All items of a partition are searched by the
same number of MinHash values: their shingles with the smallest hashes, so many
that a document with the wanted share holds one of them for certain.
Candidates are then checked with all shingles as text.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

SHINGLE = 5


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; null gives none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingle_hashes(rows: DataFrame, key: str, text: Column, lengths: list[int]) -> DataFrame:
    """(key, hash) of every run of as many words as one of ``lengths``, for every row.

    Shorter texts have no runs and so give no rows; a filter on the number of
    words would make Spark split every text twice.
    """
    hashed = rows.select(key, F.transform(words(text), lambda word: F.xxhash64(word)).alias("words"))
    runs = [F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(0), F.size("words") - n), partial(run_hash, n)))
            for n in lengths]
    every = F.concat(*[F.coalesce(found, F.array().cast("array<bigint>")) for found in runs])
    return hashed.select(key, F.explode(every).alias("hash"))


def run_hash(length: int, at: Column) -> Column:
    return F.xxhash64(*[F.col("words")[at + i] for i in range(length)])


def with_shingles(rows: DataFrame, key: str, text: str, name: str, lengths: list[int]) -> DataFrame:
    """(key, name): the distinct runs of as many words as one of ``lengths`` in each text, as an array of strings."""
    runs = [F.when(F.size("words") >= n, F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), partial(run_text, n)))
            for n in lengths]
    every = F.concat(*[F.coalesce(found, F.array().cast("array<string>")) for found in runs])
    return (rows.select(key, words(F.col(text)).alias("words")).where(F.size("words") >= min(lengths))
            .select(key, F.array_distinct(every).alias(name)))


def run_text(length: int, at: Column) -> Column:
    return F.array_join(F.slice("words", at, length), " ")


def minhash_index(items: DataFrame, length: int, containment: float) -> DataFrame:
    """(item, hash): the smallest hashes of each item's shingles of ``length`` words, as many as its size partition needs.

    Partitions end at powers of two.  A document that lacks less than the share
    1 - containment of u shingles holds one of any floor((1 - containment) u) + 1.
    """
    hashes = F.array_sort(F.collect_set("hash"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    values = F.floor(largest * (1 - containment) + 1e-9) + 1
    return (shingle_hashes(items, "item", F.col("item_text"), [length]).groupBy("item").agg(hashes.alias("hashes"))
            .select("item", F.explode(F.slice("hashes", F.lit(1), values.cast("int"))).alias("hash")))


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, containment) of each document that holds at least that share of an item's shingles.

    An item of fewer words than a shingle is one shingle of them all.  Null and
    empty texts are never found, nor are rows without an id.  Repeated rows are
    reported once.
    """
    length = F.least(F.size(words(F.col("item_text"))), F.lit(SHINGLE))
    items = stored(items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("item_text"))
                   .where("item is not null").withColumn("length", length).where("length > 0"), "items")
    # Five lengths at most; documents are cut only into runs as long as some item needs.
    lengths = sorted(row["length"] for row in items.select("length").distinct().collect()) or [SHINGLE]
    docs = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text")).where("doc is not null")
    parts = [(n, items.where(F.col("length") == n)) for n in lengths]
    index = stored(reduce(DataFrame.unionByName, [minhash_index(part, n, containment) for n, part in parts]), "item-index")
    # The index is a small stored table, which Spark broadcasts while its size allows that.
    hits = stored(shingle_hashes(docs, "doc", F.col("text"), lengths).join(index, "hash").select("doc", "item").distinct(),
                  "item-candidates")
    texts = with_shingles(docs.join(hits.select("doc").distinct(), "doc"), "doc", "text", "held", lengths)
    wanted = reduce(DataFrame.unionByName, [with_shingles(part, "item", "item_text", "wanted", [n]) for n, part in parts])
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    return (hits.join(wanted, "item").join(texts, "doc").select("doc", "item", share.alias("containment"))
            .where(F.col("containment") >= containment).groupBy("doc", "item").agg(F.max("containment"))
            .toDF(id_col, item_col, "containment"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return find_items(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                      read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
