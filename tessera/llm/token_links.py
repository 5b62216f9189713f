"""Alignment of two tokenizers: which tokens of one cover the same text as those of the other.

A token is a row of a sparse matrix that has a one for each byte it covers.  The
product of the first tokenizer's matrix with the second's transposed says how
many bytes each two tokens share.  Where a token of both ends at the same byte,
the text can be cut; what lies between two cuts is a group.  The product of the
matrices of tokens and groups links all tokens of a group with each other.

Neither tokenizer joins text across a space behind a word, so a text is cut
there, and each different piece is aligned once for all documents read together.
Such a set of documents makes one row of the intermediate table, a sheet: its
pairs of linked ids, and how often each document has each pair.  Counts over the
whole corpus are added up from the sheets and joined back to them, so a pair
that is in every document comes once from each sheet.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import parts
from tessera.llm.byte_pairs import WHITE_SPACE, read_ranks, worker_vocabulary
from tessera.llm.sentence_pieces import MARKER, read_model
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

TERMS = 1 << 20
SHEET_BYTES = 1 << 21
# Sheets are large rows: the writer looks at its memory after each instead of after a hundred.
LARGE_ROWS = {"compression": "zstd", "parquet.block.size.row.check.min": "1", "parquet.page.size.row.check.min": "1",
              "parquet.block.size": str(16 << 20)}
DOCUMENT = "struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups:string>"
SHEET = (f"sheet long, documents array<{DOCUMENT}>, pairs array<struct<pair:long,documents:long>>, "
         "starts binary, columns binary, times binary")
# A space that follows a word begins a new piece; one within white space doesn't.
PIECES = re.compile(rf" +[^ ]*(?:(?<=[{''.join(map(chr, WHITE_SPACE))}]) +[^ ]*)*")


class Sparse(NamedTuple):
    """A sparse matrix: row i has the columns and values from starts[i] to starts[i + 1]."""
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def ones(starts: np.ndarray, columns: np.ndarray) -> Sparse:
    return Sparse(starts, columns, np.ones(len(columns), np.int32))


def cumulated(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def multiply(a: Sparse, b: Sparse) -> Sparse:
    """The product a · b by rows: for each entry of a row of a, that row of b is added, times the entry.

    Works through as many rows at once as give about ``TERMS`` terms.
    """
    terms = np.diff(b.starts)[a.columns]
    before = cumulated(terms)[a.starts]
    found, first, rows = [], 0, len(a.starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(before, before[first] + TERMS, "right")) - 1)
        own = slice(a.starts[first], a.starts[last])
        sizes = terms[own]
        source = np.arange(sizes.sum()) + np.repeat(b.starts[a.columns[own]] - np.cumsum(sizes) + sizes, sizes)
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first:last + 1])), sizes)
        key = row << 32 | b.columns[source]
        value = np.repeat(a.values[own], sizes) * b.values[source]
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        found.append((key[new], np.add.reduceat(value[order], new) if len(new) else value))
        first = last
    key, values = map(np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0, np.int32)), *found))
    return Sparse(np.searchsorted(key >> 32, np.arange(rows + 1)), key & 0xFFFFFFFF, values)


def groups_of(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, for tokens of two tokenizers (sizes in bytes) that cover the same text."""
    starts = cumulated(sizes_a)
    covered = ones(starts, np.arange(starts[-1]))
    covering = ones(np.arange(starts[-1] + 1), np.repeat(np.arange(len(sizes_b)), sizes_b))
    overlaps = multiply(covered, covering)
    # Overlaps come in the order of the text: where neither token goes on, both have ended.
    cut = (np.diff(overlaps.rows(), prepend=-1) != 0) & (np.diff(overlaps.columns, prepend=-1) != 0)
    group = np.cumsum(cut) - 1
    return group[overlaps.starts[:-1]], group[np.flatnonzero(np.diff(overlaps.columns, prepend=-1))]


class Aligner:
    """Both tokenizers, from the content of a rank file and of a SentencePiece model."""

    def __init__(self, ranks: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first = worker_vocabulary(ranks)
        self.second = SentencePieceProcessor(model_proto=model)
        ids = range(self.second.get_piece_size())
        self.texts = [bytes([int(self.second.id_to_piece(i)[1:-1], 16)]) if self.second.is_byte(i) else
                      self.second.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        if any(b" " in text.lstrip(b" ") for text in self.texts):
            raise ValueError("the model has pieces that go on after a space behind a word")
        self.sizes = np.fromiter(map(len, self.texts), np.int64)
        self.space = [self.second.piece_to_id(MARKER)]

    def encode_second(self, pieces: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the model itself puts before a text."""
        found = self.second.encode([piece[1:] for piece in pieces], num_threads=1)
        return [ids if piece != " " else self.space for piece, ids in zip(pieces, found)]

    def sheet(self, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        numbers: dict[str, int] = {}
        found = [[numbers.setdefault(piece, len(numbers)) for piece in PIECES.findall(" " + text)] if text else []
                 for text in texts]
        pieces = list(numbers)
        second = self.encode_second(pieces)
        # The second tokenizer may not give the text back: a document with such a piece has no tokens.
        right = [b"".join(map(self.texts.__getitem__, ids)) == piece.encode() for piece, ids in zip(pieces, second)]
        place = np.cumsum(right) - 1
        found = [place[own] if all(map(right.__getitem__, own)) else place[:0] for own in found]
        pieces = [piece for piece, fine in zip(pieces, right) if fine]
        second = [ids for ids, fine in zip(second, right) if fine]

        ids_a, count_a = self.first.encode(pieces)
        ids_b, count_b = np.array(list(chain(*second)), np.int64), np.array(list(map(len, second)), np.int64)
        group_a, group_b = groups_of(self.first.sizes[ids_a], self.sizes[ids_b])
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
        in_b = np.searchsorted(group_b, np.arange(n_groups + 1))
        links = multiply(ones(np.arange(len(ids_a) + 1), group_a), ones(in_b, np.arange(len(ids_b))))
        pairs, slot = np.unique(ids_a[links.rows()].astype(np.int64) << 32 | ids_b[links.columns], return_inverse=True)
        token_of, link_of = cumulated(count_a), links.starts[cumulated(count_a)]
        first_group = np.append(group_a, n_groups)[token_of]

        documents = ones(cumulated(np.array(list(map(len, found)), np.int64)),
                         np.concatenate([np.zeros(0, np.int64), *found]))
        counts = multiply(documents, ones(link_of, slot))
        facts = np.stack([count_a, count_b, np.diff(first_group), np.diff(link_of)])
        sums = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(facts[:, documents.columns], 1)], 1)
        totals = sums[:, documents.starts[1:]] - sums[:, documents.starts[:-1]]
        in_a = np.searchsorted(group_a, np.arange(n_groups + 1))
        written = self.written(ids_a, ids_b, in_a, in_b, first_group)
        rows = pa.StructArray.from_arrays(
            [pa.array(doc_ids, pa.int64()), *map(pa.array, totals),
             pa.array(["".join(map(written.__getitem__, own.tolist()))[:-1] for own in found], pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
        linked = pa.StructArray.from_arrays(
            [pa.array(pairs), pa.array(np.bincount(counts.columns, minlength=len(pairs)))], ["pair", "documents"])
        return pa.RecordBatch.from_pydict({
            "sheet": [uuid.uuid4().int >> 65],
            "documents": pa.ListArray.from_arrays([0, len(rows)], rows),
            "pairs": pa.ListArray.from_arrays([0, len(linked)], linked),
            "starts": [counts.starts.astype(np.int32).tobytes()], "columns": [counts.columns.astype(np.int32).tobytes()],
            "times": [counts.values.astype(np.int32).tobytes()]})

    @staticmethod
    def written(ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray,
                first_group: np.ndarray) -> list[str]:
        """The groups of each piece, as in ``1,2|3;4|5,6;``."""
        sizes = np.stack([np.diff(in_a), np.diff(in_b)], 1).ravel()
        ends = np.cumsum(sizes)
        side = np.repeat(np.arange(len(sizes)) % 2, sizes)
        ids = np.zeros(len(side), np.int64)
        ids[side == 0], ids[side == 1] = ids_a, ids_b
        signs = np.full(len(side), ",")
        signs[ends[::2] - 1], signs[ends[1::2] - 1] = "|", ";"
        tokens = [f"{i}{sign}" for i, sign in zip(ids.tolist(), signs.tolist())]
        cuts = np.append(0, ends[1::2])[first_group].tolist()
        return ["".join(tokens[i:j]) for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def worker_aligner(ranks: bytes, model: bytes) -> Aligner:
    """The tokenizers of this worker process, kept from task to task."""
    return Aligner(ranks, model)


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the tokens of every text and store the result, a table of sheets.

    ``aligned_documents``, ``pair_counts`` and ``link_sums`` read it.  Both
    tokenizers encode a space and the text, without special tokens.  Texts that
    are null or empty, or that the second one doesn't give back byte by byte,
    have no tokens.  Null and repeated ids and repeated rows are kept apart;
    other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(ranks, model)
        for part in parts(batches, size=SHEET_BYTES):
            yield aligner.sheet(part.column(1).to_pylist(), part.column(0).to_pylist())

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.col(f"`{id_col}`").cast("long").alias("id"))
    return stored(texts.mapInArrow(run, SHEET), "token-sheets", **LARGE_ROWS)


def aligned_documents(sheets: DataFrame) -> DataFrame:
    """(sheet, place, doc_id, n_a, n_b, n_groups, n_links, groups) of every document.

    ``groups`` lists the ids of both tokenizers by group, as in ``1,2|3;4|5,6``.
    """
    return sheets.select("sheet", F.posexplode("documents").alias("place", "row")).select("sheet", "place", "row.*")


def pair_counts(sheets: DataFrame) -> DataFrame:
    """(pair, a, b, documents): in how many documents a token a of the first tokenizer is linked with b of the second."""
    rows = sheets.select(F.explode("pairs").alias("row")).select("row.*")
    return rows.groupBy("pair").agg(F.sum("documents").alias("documents")).select(
        "pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "documents")


def link_sums(sheets: DataFrame) -> DataFrame:
    """(sheet, place, n_best, count_sum) of every document, over all its links.

    A link's count is that of its pair in ``pair_counts``; it is among the best
    if no other pair with the same token of the first tokenizer has more.
    """
    counts = stored(pair_counts(sheets), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    scored = counts.join(most, "a").select("pair", F.col("documents").alias("count"),
                                           (F.col("documents") == F.col("most")).alias("best"))
    slots = (sheets.select("sheet", F.posexplode("pairs").alias("slot", "row"))
             .select("sheet", "slot", F.col("row.pair").alias("pair")).join(scored, "pair")
             .groupBy("sheet").agg(F.collect_list(F.struct("slot", "count", "best")).alias("slots")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sheet, starts, columns, times, slots in zip(*batch.columns):
                starts, columns, times = (np.frombuffer(x.as_buffer(), np.int32) for x in (starts, columns, times))
                facts = np.zeros((2, len(slots.values) if slots.is_valid else 0), np.int64)
                if facts.size:
                    slot, count, best = (slots.values.field(i) for i in range(3))
                    facts[:, slot.to_numpy()] = best.cast(pa.int64()).to_numpy(), count.to_numpy()
                sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(facts[:, columns] * times, 1)], 1)
                n_best, count_sum = sums[:, starts[1:]] - sums[:, starts[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(sheet, len(n_best)), pa.array(np.arange(len(n_best), dtype=np.int32)),
                     pa.array(n_best), pa.array(count_sum)], ["sheet", "place", "n_best", "count_sum"])

    return (sheets.select("sheet", "starts", "columns", "times").join(slots, "sheet", "left")
            .select("sheet", "starts", "columns", "times", "slots")
            .mapInArrow(run, "sheet long, place int, n_best long, count_sum long"))


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer match in every document."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    sheets = align_tokens(docs, read_ranks("byte_bpe_50k.tiktoken"), read_model())
    aligned = aligned_documents(sheets)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return (aligned.select("sheet", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
            .join(link_sums(sheets), ["sheet", "place"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
