"""Near-duplicate documents by SimHash fingerprints.

Every pair of distinct fingerprints within the radius is found exactly.
Fingerprints are sorted into tiles by the number of set bits in each third of
the fingerprint.  Two fingerprints that differ in r bits have tiles whose
counts differ by r at most in sum, so only such tile pairs are compared, with
exclusive-or and bit counts on whole tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

BITS = (21, 21, 22)
TILE = 1024
BLOCK = 128
SLICE = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in more than half of their hashes.

    A-Z are lower-cased and words are parted by ASCII white space.  A text with
    fewer words than a shingle has one shingle of them all; without words the
    fingerprint is 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(parts)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), SLICE):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[at:at + SLICE], ends[at:at + SLICE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs within ``radius`` connect, one for each fingerprint at most.

    All pairs are compared; a group of linked fingerprints is returned as links
    of its members to one of them, so dense groups don't give a row per pair.
    """
    nodes = np.concatenate([left, right])
    label = np.arange(len(nodes))
    for at in range(0, len(left), BLOCK):
        near = np.bitwise_count(left[at:at + BLOCK, None] ^ right) <= radius
        if not near.any():
            continue
        a, b = np.nonzero(near)
        a, b = a + at, b + len(left)
        while (label[a] != label[b]).any():
            of_a, of_b = label[a], label[b]
            low = np.minimum(of_a, of_b)
            np.minimum.at(label, of_a, low)
            np.minimum.at(label, of_b, low)
            label = label[label]
    while (label[label] != label).any():
        label = label[label]
    moved = nodes != nodes[label]
    return nodes[moved], nodes[label[moved]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits, directly or by steps.

    ``prints`` has one column, fingerprint, of distinct values.
    """
    counts, low = [], 0
    for width in BITS:
        counts.append(F.bit_count(F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)))
        low += width
    cells = prints.select("fingerprint", *[c.alias(f"c{i}") for i, c in enumerate(counts)])
    keys = [f"c{i}" for i in range(len(BITS))]
    # At most 22 x 22 x 23 cells, whatever the number of documents.
    sizes = F.broadcast(cells.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")))
    tiles = stored(cells.join(sizes, keys).groupBy(*keys, F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
                   .agg(F.collect_list("fingerprint").alias("prints")), "fingerprint-tiles")
    steps = [s for s in product(range(-radius, radius + 1), repeat=len(BITS))
             if sum(map(abs, s)) <= radius and s >= (0,) * len(BITS)]
    moves = F.explode(F.array(*[F.struct(*[F.lit(x).alias(f"s{i}") for i, x in enumerate(s)]) for s in steps]))
    left = tiles.select("*", moves.alias("step")).select(
        *[(F.col(f"c{i}") + F.col(f"step.s{i}")).alias(f"c{i}") for i in range(len(BITS))],
        (F.greatest(*[F.abs(F.col(f"step.s{i}")) for i in range(len(BITS))]) == 0).alias("same"),
        F.col("tile").alias("left_tile"), F.col("prints").alias("left"))
    pairs = left.join(tiles.withColumnRenamed("prints", "right"), keys).where("not same or left_tile <= tile")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [links_between(np.asarray(a.values).view(np.uint64), np.asarray(b.values).view(np.uint64), radius)
                     for a, b in zip(batch.column(0), batch.column(1))]
            ends = [np.concatenate(x).view(np.int64) for x in zip(*found)] if found else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ends], ["a", "b"])

    return pairs.select("left", "right").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Fingerprints within ``radius`` bits are linked; component_id is the
    smallest id of the documents reachable over links.  Null and empty texts
    have fingerprint 0 and are linked like any other; a null id is returned,
    but is nobody's component_id unless its group has no other.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(prints.select("fingerprint"), radius))
    root = F.coalesce("component", "fingerprint").alias("root")
    roots = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", root)
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(roots.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def group_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents", ["doc_id", "text"]), words=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
