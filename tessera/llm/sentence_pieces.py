"""SentencePiece encoding and decoding with unigram scores.

Encoding finds the best-scoring split of a text into pieces (Viterbi) over a
double-array trie.  Characters that no piece covers become their UTF-8 bytes.
White space is part of the text: a space is written as the marker U+2581, and
one marker is put before the text and taken away again on decoding.

No piece spans the end of a word, so the best split of a text is the best
splits of its words, and a worker solves each distinct word once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import Remembered, parts
from tessera.sources.tables import read_table

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
LONG_WORD = 1 << 12


def build_trie(words: dict[bytes, int]) -> tuple[list[int], list[int], list[int]]:
    """Double-array trie of ``words``: byte b leads from node s to t = base[s] + b
    if check[t] is s; leaf[t] is the value of the word that ends there, or -1."""
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for word, value in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][byte]
        values[node] = value
    base, check, leaf = [0], [0], [-1]
    waiting, free, last = [(0, 0)], 256, 256
    while waiting:
        node, slot = waiting.pop()
        keys = sorted(children[node])
        if not keys:
            continue
        while free < len(check) and check[free] >= 0:
            free += 1
        # Single children fill the gaps; larger groups are placed after the last such group.
        start = (free if len(keys) == 1 else last) - keys[0]
        while any(start + k < len(check) and check[start + k] >= 0 for k in keys):
            start += 1
        if len(keys) > 1:
            last = start + keys[0]
        missing = start + 256 - len(check)
        if missing > 0:  # every byte can be looked up from every node
            base += [0] * missing
            check += [-1] * missing
            leaf += [-1] * missing
        base[slot] = start
        for k in keys:
            check[start + k], leaf[start + k] = slot, values[children[node][k]]
            waiting.append((children[node][k], start + k))
    return base, check, leaf


class PieceModel:
    """The vocabulary of a SentencePiece model file with byte fallback.

    Only pieces and scores are taken from the file.  Within the model a space
    stands for the marker.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.texts = [source.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        self.scores = [source.get_score(i) for i in ids]
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(source.is_byte, self.byte_ids)):
            raise ValueError("the model has no piece for each byte")
        words = {self.texts[i]: i for i in ids
                 if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))}
        for i in ids:
            if source.is_control(i) or source.is_unknown(i):
                self.texts[i] = b""
        for byte, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([byte])
        self.texts.append(b"")  # at -1, which stands for a null id
        self.unknown = min(self.scores[i] for i in words.values()) - UNKNOWN_PENALTY
        self.base, self.check, self.leaf = build_trie(words)
        # Spaces begin a piece and line feeds occur in none, so splits are independent between these chunks.
        joined = any(b" " in word.lstrip(b" ") or b"\n" in word for word in words)
        self.chunks = rb"(?s).+" if joined else rb" *[^ \n]+| +|\n"

    def split(self, text: bytes) -> list[int]:
        """Ids of the best-scoring split; of equally good ones, that with the longer last piece."""
        base, check, leaf, scores, unknown = self.base, self.check, self.leaf, self.scores, self.unknown
        end = len(text)
        best, came, last = [float("-inf")] * (end + 1), [0] * (end + 1), [-1] * (end + 1)
        if end > LONG_WORD:  # lists are faster, arrays smaller
            best, came, last = array("d", best), array("i", came), array("i", last)
        best[0] = 0.0
        i = 0
        while i < end:
            first, here = text[i], best[i]
            after = i + (1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            node, covered = 0, False
            for j in range(i, end):
                step = base[node] + text[j]
                if check[step] != node:
                    break
                node = step
                if (piece := leaf[node]) >= 0:
                    covered |= j + 1 == after
                    if here + scores[piece] > best[j + 1]:
                        best[j + 1], came[j + 1], last[j + 1] = here + scores[piece], i, piece
            if not covered and here + unknown > best[after]:
                best[after], came[after], last[after] = here + unknown, i, -1
            i = after
        ids: list[int] = []
        while end:
            start, piece = came[end], last[end]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:end])]
            end = start
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


class SplitWords(Remembered):
    """Splits of words as bytes of 32-bit ids."""

    def __init__(self, model: PieceModel):
        super().__init__(lambda word: np.array(model.split(word), "<i4").tobytes(), limit=64 << 20)
        self.model, self.find = model, re.compile(model.chunks).findall

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, self.find(b" " + text))) if text else b""


@lru_cache(maxsize=1)
def worker_words(model: bytes) -> SplitWords:
    """The splits that this worker process has solved, kept from task to task."""
    return SplitWords(PieceModel(model))


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", out_col: str = "piece_ids") -> DataFrame:
    """Add ``out_col``, the piece ids of each text, in place of ``text_col``.

    ``model`` is the content of a SentencePiece model file.  Null texts give
    null and empty ones an empty array.  Other columns are kept; one named
    like ``out_col`` is an error.
    """
    others = [c for c in docs.columns if c != text_col]
    return _converted(docs, others, text_col, out_col, "array<int>", "binary", model, _encode_batch)


def decode_pieces(rows: DataFrame, model: bytes, ids_col: str = "piece_ids", out_col: str = "text") -> DataFrame:
    """Add ``out_col``, the text of each array of piece ids, in place of ``ids_col``.

    Null gives null; a null id within an array stands for no text.
    """
    others = [c for c in rows.columns if c != ids_col]
    return _converted(rows, others, ids_col, out_col, "string", "array<int>", model, _decode_batch)


def _converted(df: DataFrame, others: list[str], source: str, out: str, kind: str, cast: str,
             model: bytes, convert) -> DataFrame:
    """Replace column ``source`` by ``out``, converted batch by batch."""
    if out.lower() in map(str.lower, others):
        raise ValueError(f"input already has a column {out}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(model)
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([convert(part.column(0), words), *part.columns[1:]],
                                             [out, *part.schema.names[1:]])

    kept = [F.col(f"`{c}`") for c in others]
    schema = df.select(F.lit(None).cast(kind).alias(out), *kept).schema
    return df.select(F.col(f"`{source}`").cast(cast).alias("_value"), *kept).mapInArrow(run, schema)


def _encode_batch(texts: pa.Array, words: SplitWords) -> pa.ListArray:
    ids = [None if text is None else words.encode(text) for text in texts.to_pylist()]
    ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)], dtype=np.int32)
    offsets = pa.array(ends, mask=np.array([x is None for x in ids] + [False]))
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(filter(None, ids)), "<i4")))


def _decode_batch(arrays: pa.Array, words: SplitWords) -> pa.Array:
    ends = arrays.offsets.to_pylist()
    ids = arrays.values.slice(ends[0], ends[-1] - ends[0]).fill_null(-1).to_numpy().tolist()
    parts = zip(arrays.is_valid().to_pylist(), ends, ends[1:])
    return pa.array([words.model.decode(ids[a - ends[0]:b - ends[0]]) if valid else None for valid, a, b in parts],
                    pa.string())


def read_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default that in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to the text."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return piece_report(docs, read_model())


def piece_report(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, piece_ids, n_pieces, and whether the decoded ids equal the text (null for null texts).

    A batch is encoded and decoded by the same worker, so only one process for each task holds the model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(model)
        for part in parts(batches):
            ids = _encode_batch(part.column(0), words)
            same = pc.equal(_decode_batch(ids, words).cast(pa.binary()), part.column(0))
            yield pa.RecordBatch.from_arrays([part.column(1), ids, same], ["doc_id", "piece_ids", "decodes_to_text"])

    schema = docs.select("doc_id", F.lit(None).cast("array<int>").alias("piece_ids"),
                         F.lit(None).cast("boolean").alias("decodes_to_text")).schema
    found = docs.select(F.col("text").cast("binary"), "doc_id").mapInArrow(run, schema)
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decodes_to_text")
