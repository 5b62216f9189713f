"""Byte-level BPE encoding and decoding, without regular expressions.

A text is first cut into words by these rules, tried in this order at each place::

    's 't 're 've 'm 'll 'd        (lower case)
    letters, digits or other signs, each with one space before them or none
    white space, but for its last character if something else follows

Every character gets a class that also tells what little of the text behind it
matters.  A machine with eight states reads the classes; a class is a function
from state to state.  As functions can be joined in any order, blocks of the
text are read side by side, then the results of the blocks are joined by
doubling.  Where the machine begins a word, the text is cut.

Within a word the adjacent pair of tokens with the lowest rank is merged until
no pair is a token.  Workers remember the ids of short words.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import Remembered, parts
from tessera.sources.tables import read_table

END_MARK = "\ud800"  # no text from a table holds a surrogate
END, LETTER, DIGIT, SIGN, LAST_SPACE, LAST_BLANK, BLANK, SHORT, LONG = range(9)
FRESH, LETTERS, DIGITS, SIGNS, JOINING, BLANKS, ONE_MORE, TWO_MORE = range(8)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ROWS = 256
WINDOW = 1 << 18
MERGE_BYTES = 256
NONE = 1 << 32


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether a word begins with it."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (SHORT, LONG) and state not in (SIGNS, JOINING):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    run = {LETTER: LETTERS, DIGIT: DIGITS, SIGN: SIGNS, SHORT: SIGNS, LONG: SIGNS, BLANK: BLANKS}.get(kind)
    if run is None:
        return (JOINING if kind == LAST_SPACE else FRESH), True
    return run, state != run and (state != JOINING or run == BLANKS)


@cache
def machine() -> tuple[np.ndarray, ...]:
    """All functions from state to state that texts can make, as numbers.

    Returns the function of each class, the function of any two after one
    another, the state that each makes of each, and where words begin.
    """
    moves = [tuple(step(state, kind)[0] for state in range(8)) for kind in range(9)]
    known = {tuple(range(8)): 0}
    waiting = list(known)
    while waiting:
        first = waiting.pop()
        for move in moves:
            if (both := tuple(move[state] for state in first)) not in known:
                known[both] = len(known)
                waiting.append(both)
    joined = np.array([[known[tuple(b[state] for state in a)] for b in known] for a in known], np.uint8)
    begins = np.array([[step(state, kind)[1] for kind in range(9)] for state in range(8)])
    return np.array([known[move] for move in moves], np.uint8), joined, np.array(list(known), np.uint8), begins


@cache
def classes() -> np.ndarray:
    """Class of every code point, without regard to what follows."""
    kinds = {"L": LETTER, "N": DIGIT}
    out = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], SIGN) for i in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = BLANK
    out[ord(END_MARK)] = END
    return out


def word_starts(codes: np.ndarray, state: int, ahead: int) -> tuple[np.ndarray, int]:
    """Places in ``codes`` where a word or the end of a text is, and the state after them.

    ``state`` is that before the first; the last ``ahead`` code points only serve to look ahead.
    """
    kinds = classes()[codes]
    after = np.append(kinds[1:], END)
    last = (kinds == BLANK) & (after != BLANK) & (after != END)
    marks = np.flatnonzero(codes == ord("'"))
    kinds[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_BLANK)
    padded = np.append(codes, [0, 0])
    one, two = padded[marks + 1], padded[marks + 2]
    kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
    kinds[marks[np.isin(one.astype(np.int64) << 32 | two, pairs)]] = LONG
    kinds = kinds[:len(codes) - ahead]

    moves, joined, result, begins = machine()
    columns = -(-len(kinds) // ROWS)
    grid = np.zeros(columns * ROWS, np.uint8)  # the last block is filled up with ends of texts
    grid[:len(kinds)] = kinds
    steps = moves[np.ascontiguousarray(grid.reshape(columns, ROWS).T)]
    before = np.zeros_like(steps)  # function of all characters of the block before this one
    for row in range(1, ROWS):
        before[row] = joined[before[row - 1], steps[row - 1]]
    whole = joined[before[-1], steps[-1]]
    shift = 1
    while shift < columns:
        whole[shift:] = joined[whole[:-shift], whole[shift:]]
        shift *= 2
    first = np.append(np.uint8(state), result[whole[:-1], state])
    states = result[before, first].T.ravel()[:len(kinds)]
    end = step(int(states[-1]), int(kinds[-1]))[0]
    return np.flatnonzero(begins[states, kinds]), end


def words(texts: list[str]) -> Iterator[list[bytes]]:
    """The words of all ``texts`` in lists of bounded size; an empty one ends each text."""
    text = "".join([part for text in texts for part in (text, END_MARK)])
    state, open_word = FRESH, []
    for at in range(0, len(text), WINDOW):
        part = text[at:at + WINDOW + 2]
        ahead = max(0, len(part) - WINDOW)
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, state = word_starts(codes, state, ahead)
        codes = codes[:len(codes) - ahead]
        sizes = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
        sizes[codes == ord(END_MARK)] = 0
        places = np.cumsum(sizes) - sizes
        data = part[:WINDOW].replace(END_MARK, "").encode()
        if not len(starts):
            open_word.append(data)
            continue
        cuts = places[starts].tolist()
        found = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
        if at:
            open_word.append(data[:cuts[0]])
            found.insert(0, b"".join(open_word))
        open_word = [found.pop()]
        yield found
    if texts:
        yield [b""]


class Vocabulary:
    """Tokens by rank, from the content of a rank file: a base64 token and its rank on each line."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if not all(bytes([b]) in self.ranks for b in range(256)):
            raise ValueError("the vocabulary has no token for each byte")
        self.tokens = [b""] * (max(self.ranks.values()) + 2)  # the last stands for ids that are none
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.words = Remembered(lambda word: array("i", self.split(word) if word else [-1]).tobytes())

    def merge(self, word: bytes) -> list[int]:
        """Merge the pair of lowest rank, the leftmost of equal ones, until no pair is a token."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        tokens = [word[i:i + 1] for i in range(len(word))]
        joined = [ranks.get(a + b, NONE) for a, b in zip(tokens, tokens[1:])]  # rank of each token with the next
        while (least := min(joined, default=NONE)) < NONE:
            i = joined.index(least)
            del joined[i]
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
            if i:
                joined[i - 1] = ranks.get(tokens[i - 1] + tokens[i], NONE)
            if i < len(joined):
                joined[i] = ranks.get(tokens[i] + tokens[i + 1], NONE)
        return [ranks[token] for token in tokens]

    def split(self, word: bytes) -> list[int]:
        """Ids of a word of any length, merged in windows of bounded size.

        Tokens side by side are right for the whole word if each two of them
        are right on their own, so a window is joined to the ids before it
        where that holds, or else some of those are taken back.
        """
        if len(word) <= MERGE_BYTES:
            return self.merge(word)
        ids: list[int] = []
        at, size, reached = 0, MERGE_BYTES, 0
        while at < len(word):
            found = self.merge(word[at:at + size])
            if ids and self.merge(self.tokens[ids[-1]] + self.tokens[found[0]]) != [ids[-1], found[0]]:
                at -= len(self.tokens[ids.pop()])
                size *= 2
                continue
            if at + size < len(word):
                found = found[:max(1, len(found) // 2)]  # what follows can change the last ones
            ids += found
            at += sum(len(self.tokens[i]) for i in found)
            size, reached = (MERGE_BYTES, at) if at > reached else (size, reached)
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        flat = [np.frombuffer(b"".join(map(self.words.__getitem__, found)), np.int32) for found in words(texts)]
        ids = np.concatenate(flat) if flat else np.zeros(0, np.int32)
        ends = np.flatnonzero(ids < 0)
        return ids[ids >= 0], np.diff(ends, prepend=-1) - 1

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of ``ids``, each put where it ends by ``ends``."""
        out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
        for at in range(0, len(ids), WINDOW):
            sizes = self.sizes[ids[at:at + WINDOW]]
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            target = np.repeat(ends[at:at + WINDOW] - sizes, sizes) + inside
            out[target] = self.bytes[np.repeat(self.starts[ids[at:at + WINDOW]], sizes) + inside]
        return out.tobytes()


@lru_cache(maxsize=2)
def worker_vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary and the words that this worker process knows, kept from task to task."""
    return Vocabulary(ranks)


def encode_tokens(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``token_ids`` and ``token_ends``, the byte of the text at which each token ends.

    ``ranks`` is the content of a rank file.  Null texts give null and empty
    ones empty arrays; signs of special tokens are ordinary text.  Other columns
    are kept; one named like an added one is an error.
    """
    others = _others(docs, text_col, "token_ids", "token_ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(ranks)
        for part in parts(batches):
            texts = part.column(0).to_pylist()
            ids, counts = vocabulary.encode([text or "" for text in texts])
            stops = np.append(0, np.cumsum(counts))
            sums = np.append(0, np.cumsum(vocabulary.sizes[ids]))
            ends = sums[1:] - np.repeat(sums[stops[:-1]], counts)
            offsets = pa.array(stops.astype(np.int32), mask=np.array([text is None for text in texts] + [False]))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (ids, ends)]
            yield pa.RecordBatch.from_arrays([*lists, *part.columns[1:]], ["token_ids", "token_ends", *others])

    added = [F.lit(None).cast("array<int>").alias(name) for name in ("token_ids", "token_ends")]
    schema = docs.select(*added, *_columns(others)).schema
    return docs.select(F.col(f"`{text_col}`").cast("string").alias("_text"), *_renamed(others)).mapInArrow(run, schema)


def decode_tokens(rows: DataFrame, ranks: bytes, ids_col: str = "token_ids", ends_col: str | None = "token_ends",
                  out_col: str = "text_bytes") -> DataFrame:
    """Replace ``ids_col`` and ``ends_col`` by ``out_col``, the bytes of the text.

    Without ``ends_col`` the tokens follow one another.  Null gives null; an id
    that is null or not in the vocabulary stands for no text.
    """
    dropped = [ids_col, *[ends_col] * bool(ends_col)]
    others = _others(rows.drop(*dropped), None, out_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(ranks)
        none = len(vocabulary.tokens) - 1
        for batch in batches:
            out = []
            for i in range(len(batch)):
                if not batch.column(0)[i].is_valid:
                    out.append(None)
                    continue
                ids = batch.column(0)[i].values.fill_null(none).to_numpy()
                ids = np.where((ids >= 0) & (ids < none), ids, none)
                ends = batch.column(1)[i].values.to_numpy() if ends_col else np.cumsum(vocabulary.sizes[ids])
                out.append(vocabulary.decode(ids, ends))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), *batch.columns[len(dropped):]],
                                             [out_col, *others])

    schema = rows.select(F.lit(None).cast("binary").alias(out_col), *_columns(others)).schema
    ids = [F.col(f"`{c}`").cast("array<int>").alias(f"_{i}") for i, c in enumerate(dropped)]
    return rows.select(*ids, *_renamed(others)).mapInArrow(run, schema)


def _others(df: DataFrame, replaced: str | None, *added: str) -> list[str]:
    others = [c for c in df.columns if c != replaced]
    if taken := {c.lower() for c in others} & {c.lower() for c in added}:
        raise ValueError(f"input already has column(s): {', '.join(sorted(taken))}")
    return others


def _columns(names: list[str]) -> list:
    return [F.col(f"`{c}`") for c in names]


def _renamed(names: list[str]) -> list:
    """The columns under plain names: Spark's Arrow functions can't read a name with a dot."""
    return [column.alias(f"_other{i}") for i, column in enumerate(_columns(names))]


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """The content of a rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenise_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to; null texts count as empty."""
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    encoded = encode_tokens(docs.withColumn("text", F.coalesce("text", F.lit(""))), ranks)
    counted = encoded.withColumns({
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256)})
    return decode_tokens(counted, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text_bytes", 256).alias("decoded_sha256"))
