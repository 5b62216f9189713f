"""Sharding a mixture of sources so that every shard holds the same mixture.

Rows of each source are shuffled by a seeded hash and ranked; a row's place in
the whole is its fractional rank, (rank - 1/2) / rows of its source.  Sorted by
that, every source is spread evenly over the order, so a cut into equal
consecutive pieces gives each shard its share of each source.

Both rankings are distributed: rows fall into many small buckets that follow
the sort order, buckets are counted, and a row's rank is the count of earlier
buckets plus its row number within its own.  A source with a third of all rows
is thus spread over as many tasks as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

BUCKET_ROWS = 10_000


def numbered(df: DataFrame, group: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the row's number from 0 within ``group`` by ``bucket`` and
    ``order``, and ``name``_total, the rows of the group."""
    counts = df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_{c}") for c in (*group, bucket)],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(whole).alias(f"{name}_total"))
    same = F.lit(True)
    for c in (*group, bucket):
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*group, bucket).orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(within) - 1).join(offsets, same)
            .withColumn(name, F.col("_before") + F.col("_row"))
            .drop("_row", "_before", *[f"_{c}" for c in (*group, bucket)]))


def interleave_shards(rows: DataFrame, shards: int, source: str | Column, seed: int = 0) -> DataFrame:
    """Give each row a ``shard`` (0 to shards - 1) and a ``slot`` (from 0, without gaps).

    Shard sizes differ by one row at most, and each holds its share of every
    ``source``.  A null source counts as a source.  Equal rows are
    interchangeable, so repeated rows get different slots.  The order depends
    only on the rows and the seed.  Input columns are returned unchanged; none
    may be named shard or slot.  ``rows`` is read several times and should be a
    narrow stored table.
    """
    names = rows.columns
    taken = {"shard", "slot"} & {c.lower() for c in names}
    if taken:
        raise ValueError(f"input already has column(s): {', '.join(sorted(taken))}")
    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names])
    source = F.col(f"`{source}`") if isinstance(source, str) else source
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_in"), source.alias("source"),
                        key.alias("key"), F.xxhash64(F.lit(seed + 1), key).alias("tie"))
    keyed = keyed.withColumn("part", F.shiftright(F.shiftrightunsigned("key", 33) * buckets, 31))
    ranked = numbered(keyed, ["source"], "part", ["key", "tie"], "rank")
    place = (F.col("rank") + 0.5) / F.col("rank_total")
    placed = ranked.select("_in", "source", "key", "tie", place.alias("place"),
                           F.floor(place * buckets).alias("part"), F.lit(0).alias("all"))
    cut = numbered(placed, ["all"], "part", ["place", "source", "key", "tie"], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (cut.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first)
            .select("_in.*", "shard", "slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard all documents eight ways by source; shard sizes in rows are equal."""
    text = F.col("text")
    narrow = stored(read_table(spark, base_dir, "documents", ["doc_id", "text", "source"]).select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")), "document-shards")
    return interleave_shards(narrow, 8, "source", seed=17).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
