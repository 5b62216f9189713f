"""Approximate nearest neighbours by a forest of random-projection trees.

Each inner node of a tree halves the vectors by their place along a random
direction.  A query descends all trees through one priority queue that always
opens the branch whose border is nearest, whichever tree it is in.  All vectors
in the leaves it reaches are then ranked by their exact cosine.

The borders are fitted on a bounded sample; every vector is put into a leaf of
every tree.  Leaves are matched with the queries that reach them by a shuffle,
so neither side is held whole anywhere.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table


QUERIES_AT_ONCE = 1000
PAIRS_AT_ONCE = 1 << 14
BLOCK_ROWS = 1 << 16


class Forest(NamedTuple):
    """Trees of equal depth; node i has the children 2i + 1 and 2i + 2, leaves follow the inner nodes."""
    directions: np.ndarray  # (trees, inner nodes, width)
    borders: np.ndarray  # (trees, inner nodes)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree: (trees, vectors)."""
        nodes = np.zeros((len(self.borders), len(vectors)), np.int64)
        for _ in range((self.borders.shape[1] + 1).bit_length() - 1):
            for tree, at in enumerate(nodes):
                place = np.einsum("ij,ij->i", self.directions[tree, at], vectors)
                nodes[tree] = 2 * at + 1 + (place > self.borders[tree, at])
        return nodes

    def search(self, vector: np.ndarray, probes: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs whose borders are nearest to ``vector``, from all trees together."""
        inner = self.borders.shape[1]
        place = self.directions @ vector - self.borders
        waiting, found = [(0.0, tree, 0) for tree in range(len(place))], []
        while waiting and len(found) < probes:
            gap, tree, node = heapq.heappop(waiting)
            while node < inner:
                beyond = float(place[tree, node])
                heapq.heappush(waiting, (max(gap, abs(beyond)), tree, 2 * node + 1 + (beyond <= 0)))
                node = 2 * node + 1 + (beyond > 0)
            found.append((tree, node))
        return found


def grow(sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
    """Fit the borders: each node's is the median of the sample vectors that reach it."""
    random = np.random.default_rng(seed)
    inner = 2 ** depth - 1
    directions = random.normal(size=(trees, inner, sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    borders = np.zeros((trees, inner), np.float32)
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(inner):
            own = members.pop(node)
            place = sample[own] @ directions[tree, node]
            borders[tree, node] = np.median(place) if len(own) else 0
            right = place > borders[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return Forest(directions, borders)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec, vector) with the vectors that have a direction: no nulls, no infinities, not all zero."""
    vector = F.col(f"`{vector_col}`")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec"), vector.alias("vector")).where(
        F.col("vec").isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def unit(column: pa.Array) -> np.ndarray:
    """Vectors as rows of length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def best_in_leaf(asked: pa.Array, held: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``held`` and cosines of the ``k`` nearest vectors of each query, ties to the earlier place.

    Single precision picks all that may be among them, double precision scores those.
    """
    near = unit(asked) @ unit(held).T
    k = min(k, len(held))
    a, b = (np.asarray(x.flatten(), np.float64).reshape(len(x), -1) for x in (asked, held))
    # Both the k-th best and a better vector may be off by the rounding error of a sum of so many products.
    error = (a.shape[1] + 4) * 2.0 ** -24
    least = np.partition(near, len(held) - k, axis=1)[:, len(held) - k].astype(np.float64) - 2 * error
    row, place = np.nonzero(near >= least[:, None])
    norms = (b * b).sum(1)[place] * (a * a).sum(1)[row]
    products = [(a[row[at:at + PAIRS_AT_ONCE]] * b[place[at:at + PAIRS_AT_ONCE]]).sum(1)
                for at in range(0, len(row), PAIRS_AT_ONCE)]
    scores = np.concatenate(products) / np.sqrt(norms)
    order = np.lexsort((place, -scores, row))
    best = order[np.searchsorted(row, np.arange(len(a)))[:, None] + np.arange(k)]
    return place[best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, trees: int = 12, leaf_rows: int = 256, leaves: int = 64,
            share: float = 1.0, sample: int = 20_000, seed: int = 0, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, by cosine.

    ``queries`` are rows of ``vectors``; a query is not its own neighbour, but
    an equal vector with another id is.  Ties go to the smaller id.  Vectors
    that are null, all zero or hold null or non-finite numbers take no part.
    Nor do those of another length than most.  A query opens as many leaves as
    ``share`` of one tree's, spread over all trees; vectors without clusters
    need a large share.  A tree has at most ``leaves`` leaves, so how many a
    query opens doesn't grow with the table.  A leaf of more than ``BLOCK_ROWS``
    vectors is dealt out to several tasks.
    ``sample`` bounds the vectors on which the trees are fitted.
    """
    # Of equal vectors the k + 1 smallest ids are enough to answer any query.
    copies = Window.partitionBy("vector").orderBy("vec")
    sizes = usable(vectors, id_col, vector_col).groupBy(F.size("vector").alias("width")).count()
    width = (sizes.orderBy(F.desc("count"), "width").first() or [0])[0]
    same = F.size("vector") == width
    rows = stored(usable(vectors, id_col, vector_col).where(same).distinct().withColumn("copy", F.row_number().over(copies))
                  .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = usable(queries, id_col, vector_col).where(same).distinct()
    apart = stored(asked.groupBy("vector").agg(F.min("vec").alias("query")), "query-vectors")
    total = rows.count()
    chosen = rows.orderBy(F.xxhash64("vec")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    depth = math.ceil(math.log2(min(max(1, total / leaf_rows), leaves)))
    blocks = math.ceil(total / 2 ** depth / BLOCK_ROWS) or 1
    probes = max(trees, math.ceil(share * 2 ** depth))
    forest = grow(unit(chosen), trees, depth, seed) if total else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = forest.leaves(unit(batch.column(1)))
                order = np.tile(np.arange(len(batch)), len(leaves))
                tree = np.repeat(np.arange(len(leaves), dtype=np.int32), len(batch))
                yield pa.RecordBatch.from_arrays([pa.array(tree), pa.array(leaves.ravel()), *batch.take(order).columns],
                                                 ["tree", "leaf", *batch.schema.names])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = [(row, *leaf) for row, vector in enumerate(unit(batch.column(1)))
                         for leaf in forest.search(vector, probes)]
                row, tree, leaf = map(np.array, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(leaf, pa.int64()),
                                                  *batch.take(row).columns], ["tree", "leaf", *batch.schema.names])

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query": pa.array([], pa.int64()), "vec": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        right = right.sort_by("vec")
        held, parts = right["vector"].combine_chunks(), []
        for at in range(0, len(left), QUERIES_AT_ONCE):
            part = left.slice(at, QUERIES_AT_ONCE)
            places, scores = best_in_leaf(part["vector"].combine_chunks(), held, k + 1)
            parts.append(pa.table({"query": np.repeat(part["query"].to_numpy(), places.shape[1]),
                                   "vec": right["vec"].to_numpy()[places.ravel()], "score": scores.ravel()}))
        return pa.concat_tables(parts)

    placed = (rows.mapInArrow(place, "tree int, leaf long, vec long, vector array<float>")
              .withColumn("block", F.pmod(F.xxhash64("vec"), F.lit(blocks)).cast("int")))
    reached = (apart.select("query", "vector").mapInArrow(reach, "tree int, leaf long, query long, vector array<float>")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    found = (reached.groupBy("tree", "leaf", "block").cogroup(placed.groupBy("tree", "leaf", "block"))
             .applyInArrow(rank, "query long, vec long, score double").distinct())
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    answers = (asked.join(apart, "vector").select(F.col("vec").alias("query_id"), "query").join(found, "query")
               .where("vec != query_id"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec").alias("vec_id"), "score"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
