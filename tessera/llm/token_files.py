"""Token-id files: documents tokenised and stored as compressed bit planes.

A file holds the ids of a run of documents in ascending document order, cut
into blocks of a fixed number of ids.  A block is transposed into bit planes
(plane 0 holds the lowest bit of every id) and each plane is compressed with
zstandard on its own: the high planes of token ids are almost constant and
shrink to a few bytes.  Block layout::

    uint32 number of ids, uint32 number of planes, uint32 size of each plane, planes

The file ends with its index, so a reader can fetch any block or document::

    zstandard-compressed int64 table (documents, 3): id, id is null, end position in the file
    int64 table (blocks, 2): byte offset of the block, position of its first id
    uint64 documents, uint64 blocks, uint64 size of the compressed table, 8 bytes of magic

Planes hold 32-bit unsigned ids in little-endian order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.tables import read_table

MAGIC = b"TOKPLAN1"
FOOTER = struct.Struct("<QQQ8s")
BLOCK_IDS = 1 << 16
WORDS_KEPT = 400_000
YIELD_BYTES = 8 << 20


class WordIds(dict):
    """Token ids of words, as little-endian bytes, computed on first use.

    The tokenizer ignores case, never joins text across white space and parts
    letters from other signs.  So the ids of a text are those of its words one
    after the other, and a run of ASCII letters goes straight to the model.
    The table is emptied when it holds ``WORDS_KEPT`` entries, which bounds a
    worker's memory.
    """

    letters = re.compile(rb"[A-Za-z]++(?![\x80-\xff])")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        run = self.letters.match(word)
        if run and run.end() < len(word):
            ids = self[word[:run.end()]] + self[word[run.end():]]
        elif run:
            ids = np.array([token.id for token in self.model.tokenize(word.decode().lower())], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def text(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def worker_words(tokenizer: str) -> WordIds:
    """The word ids that this worker process knows, kept from task to task."""
    return WordIds(tokenizer)


def pack_block(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """One block: the ids' bit planes, each compressed."""
    width = int(ids.max(initial=0)).bit_length()
    planes = [compressor.compress(np.packbits((ids >> np.uint32(bit)).astype(np.uint8) & 1))
              for bit in range(width)]
    return struct.pack(f"<{2 + width}I", len(ids), width, *map(len, planes)) + b"".join(planes)


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    n, width = struct.unpack_from("<2I", data)
    sizes = struct.unpack_from(f"<{width}I", data, 8)
    ids, at, decompressor = np.zeros(n, "<u4"), 8 + 4 * width, zstandard.ZstdDecompressor()
    for bit, size in enumerate(sizes):
        plane = np.frombuffer(decompressor.decompress(data[at:at + size]), np.uint8)
        ids |= np.unpackbits(plane, count=n).astype("<u4") << np.uint32(bit)
        at += size
    return ids


def write_file(out, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (document id, ids as bytes) pairs to ``out``; return counts of documents and ids."""
    compressor, waiting, size = zstandard.ZstdCompressor(level=3), [], 0
    rows, blocks, position, offset = [], [], 0, 0

    def flush(whole: bool) -> None:
        nonlocal waiting, size, offset
        data = b"".join(waiting)
        cut = len(data) if whole else len(data) - len(data) % (4 * BLOCK_IDS)
        for at in range(0, cut, 4 * BLOCK_IDS):
            ids = np.frombuffer(data[at:min(at + 4 * BLOCK_IDS, cut)], "<u4")
            blocks.append((offset, blocks[-1][1] + BLOCK_IDS if blocks else 0))
            offset += out.write(pack_block(ids, compressor))
        waiting, size = [data[cut:]], len(data) - cut

    for doc_id, ids in documents:
        waiting.append(ids)
        size += len(ids)
        position += len(ids) // 4
        rows.append((doc_id or 0, doc_id is None, position))
        if size >= 4 * BLOCK_IDS:
            flush(whole=False)
    flush(whole=True)
    table = compressor.compress(np.array(rows, "<i8").tobytes())
    out.write(table + np.array(blocks, "<i8").tobytes() + FOOTER.pack(len(rows), len(blocks), len(table), MAGIC))
    return len(rows), position


def read_file(source) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, position of its first id in the file, ids as bytes) of every document."""
    end = source.size() - FOOTER.size
    n_rows, n_blocks, table_size, magic = FOOTER.unpack(source.read_at(FOOTER.size, end))
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    index = end - 16 * n_blocks
    blocks = np.frombuffer(source.read_at(16 * n_blocks, index), "<i8").reshape(-1, 2)
    table = zstandard.ZstdDecompressor().decompress(source.read_at(table_size, index - table_size))
    stops = [*blocks[1:, 0].tolist(), index - table_size]
    ready, at, block, start = b"", 0, 0, 0
    for doc_id, is_null, stop in np.frombuffer(table, "<i8").reshape(n_rows, 3).tolist():
        size, parts = 4 * (stop - start), []
        while len(ready) - at < size:
            parts.append(ready[at:])
            size -= len(parts[-1])
            offset = int(blocks[block, 0])
            ready, at = unpack_block(source.read_at(stops[block] - offset, offset)).tobytes(), 0
            block += 1
        parts.append(ready[at:at + size])
        at += size
        yield None if is_null else doc_id, start, b"".join(parts)
        start = stop


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a path or a URI."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` and store the ids below ``path`` in ascending id order.

    ``tokenizer`` is the content of a tokenizers JSON file as ``WordIds``
    describes it.  Each text's ids are followed by ``end_id``; a null or
    empty text has only that.  A null document id sorts first and is kept;
    repeated ids and rows are all stored.  Other columns are not read.

    Each task writes one file under a name of its own, and the index table
    lists the files of the attempts that succeeded, so a repeated task leaves
    at most an unlisted file.  Returns the index: part, file, documents, ids.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(tokenizer)
        documents = ((doc_id, words.text(text) + end) for batch in batches
                     for doc_id, text in zip(batch.column(0).to_pylist(), (text.as_py() for text in batch.column(1))))
        first = next(documents, None)
        if first is None:
            return
        system, folder = open_folder(path)
        name = f"{uuid.uuid4().hex}.ids"
        with system.open_output_stream(f"{folder}/{name}") as out:
            counts = write_file(out, (row for rows in ([first], documents) for row in rows))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name],
            "documents": [counts[0]], "ids": [counts[1]]})

    system, folder = open_folder(path)
    system.create_dir(folder, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    index = f"{path}/index.parquet"
    ordered.mapInArrow(write, "part int, file string, documents long, ids long").write.parquet(index)
    return docs.sparkSession.read.parquet(index)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored below ``path``: doc_id, start, ids.

    ``start`` counts the ids of all documents before this one, over all files;
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        for batch in batches:
            for name, before in zip(*(batch.column(i).to_pylist() for i in range(2))):
                rows, size = [], 0
                with system.open_input_file(f"{folder}/{name}") as source:
                    for doc_id, start, ids in read_file(source):
                        rows.append((doc_id, before + start, ids))
                        size += len(ids)
                        if size >= YIELD_BYTES:
                            yield to_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["doc_id", "start", "ids"])

    # One row per file: the running total over them is a small single task.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{path}/index.parquet").select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return (files.repartition(spark.sparkContext.defaultParallelism * 4, "file")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the tokens of every document and digest what the files give back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = job_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents", ["doc_id", "text"]), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
