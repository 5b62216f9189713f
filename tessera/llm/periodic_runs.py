"""Text that repeats itself in place: the runs of words with a period.

A run is a stretch of words that equals itself when moved by its period, at
least three periods long and as long as it can be.  Three steps find all runs
of many documents together:

1. Re-Pair makes a grammar of the word numbers.  Pairs of neighbours that occur
   more than once become one symbol, the more frequent of two that overlap
   first; pairs all over the text are replaced at once.  When no pair repeats,
   the rest is joined the same way until a document is one symbol.
2. Every run crosses the boundary of the smallest symbol that holds it.  Runs
   at that boundary are computed once for each symbol, however often it occurs.
3. They are moved to all places of the symbol.  A run that goes on beyond the
   symbol is found whole in a larger one, and its parts are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bounded import parts
from tessera.llm.repeated_text import Hashes

PERIODS = 3
BLOCK = 1 << 20
PAIRS_AT_ONCE = 1 << 20
MIXER = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = re.compile(rb"[ \t-\r]")


class Symbols(NamedTuple):
    """Places of grammar symbols: name, first word, first word of the right half, and number of words."""
    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    size: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers spread over 64 bits."""
    out = (numbers.astype(np.uint64) + np.uint64(1)) * MIXER
    out = (out ^ (out >> np.uint64(31))) * MIXER
    return out ^ (out >> np.uint64(29))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def grammar(words: np.ndarray, closing: np.ndarray, least: int) -> Symbols:
    """All places of symbols of at least ``least`` words; ``closing`` marks the last word of each document."""
    names, closing = words.astype(np.int64), closing.copy()
    start, size = np.arange(len(words)), np.ones(len(words), np.int64)
    unused, found, twice = int(names.max(initial=0)) + 1, [], True
    while not closing.all():
        inside = np.flatnonzero(~closing[:-1])
        kinds, kind, count = np.unique(names[inside] << 32 | names[inside + 1], return_inverse=True, return_counts=True)
        # More frequent pairs first, by powers of two; a mixed number decides among the others.
        rank = np.frexp(count)[1].astype(np.uint64) << np.uint64(57) | mixed(kinds) >> np.uint64(7)
        if twice:
            rank[count == 1] = 0
            twice = bool((count > 1).any())
            if not twice:
                continue
        key = np.zeros(len(names), np.uint64)
        key[inside] = rank[kind]
        # Equal neighbouring keys belong to a stretch of one repeated symbol, of which every other pair is replaced.
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        top = np.concatenate([[0], key[first], [0]]).astype(np.uint64)
        highest = (top[1:-1] > top[:-2]) & (top[1:-1] > top[2:])
        lengths = np.diff(np.append(first, len(key)))[highest]
        chosen = ranges(first[highest], (lengths + 1) // 2)
        origin = np.repeat(first[highest], (lengths + 1) // 2)
        chosen = 2 * chosen - origin
        place = np.zeros(len(names), np.int64)
        place[inside] = kind
        names[chosen] = unused + place[chosen]
        unused += len(kinds)
        size[chosen] += size[chosen + 1]
        large = chosen[size[chosen] >= least]
        found.append((names[large], start[large], start[large + 1], size[large]))
        closing[chosen] = closing[chosen + 1]
        kept = np.ones(len(names), bool)
        kept[chosen + 1] = False
        names, start, size, closing = names[kept], start[kept], size[kept], closing[kept]
    return Symbols(*(np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 4, *found)))


def runs_at_boundaries(words: np.ndarray, symbols: Symbols, least: int) -> tuple[np.ndarray, Runs]:
    """Runs within each of ``symbols`` that touch its boundary, and the row of the symbol of each.

    A run of at least ``least`` words agrees with itself on two thirds of
    them, so at one of three places by the boundary a third of ``least`` words
    recur one period on.
    """
    width = least // PERIODS
    grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        grams = grams * MIXER + mixed(words[i:i + len(grams)])
    grams ^= grams >> np.uint64(32)
    hashes = Hashes(grams)
    low, middle, high = symbols.start, symbols.middle, symbols.start + symbols.size
    longest = symbols.size // PERIODS
    total, found, at = np.append(0, np.cumsum(longest)), [], 0
    while at < len(longest):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, "right")) - 1)
        row = np.repeat(np.arange(at, stop), longest[at:stop])
        period = ranges(np.ones(stop - at, np.int64), longest[at:stop])
        for back, moved in ((0, False), (width, False), (width, True)):
            first = middle[row] - back - (period if moved else 0)
            fits = np.flatnonzero((first >= low[row]) & (first + period + width <= high[row]))
            same = fits[grams[first[fits]] == grams[first[fits] + period[fits]]]
            found.append((row[same], first[same], period[same]))
        at = stop
    if not found:
        return np.zeros(0, np.int64), Runs(*(np.zeros(0, np.int64),) * 3)
    row, first, period = map(np.concatenate, zip(*found))
    ahead = agreement(hashes, first, period, high[row] - width + 1 - period - first, 1)
    behind = agreement(hashes, first, period, first - low[row], -1)
    start, end = first - behind, first + ahead + width - 1 + period
    long = end - start >= np.maximum(least, PERIODS * period)
    row, start, end, period = (x[long] for x in (row, start, end, period))
    # A run also agrees with itself after two periods: the smallest is the one that counts.
    order = np.lexsort((period, end, start, row))
    row, start, end, period = (x[order] for x in (row, start, end, period))
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return row[new], Runs(start[new], end[new], period[new])


def agreement(hashes: Hashes, first: np.ndarray, period: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How far the text agrees with itself one period on, ahead of ``first`` or behind it, up to ``most``."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        size = (low + high + 1) // 2
        start = first if way > 0 else first - size
        same = hashes.at(start, size) == hashes.at(start + period, size)
        low, high = np.where(same, size, low), np.where(same, high, size - 1)
    return low


def periodic_runs(words: np.ndarray, sizes: np.ndarray, least: int = 24) -> Runs:
    """All runs of documents whose word numbers stand one after the other, by start and period."""
    closing = np.zeros(len(words), bool)
    ends = np.cumsum(sizes)
    closing[ends[sizes > 0] - 1] = True
    places = grammar(words, closing, least)
    order = np.argsort(places.name, kind="stable")
    places = Symbols(*(x[order] for x in places))
    first = np.flatnonzero(np.diff(places.name, prepend=-1))
    count = np.diff(np.append(first, len(order)))
    row, inside = runs_at_boundaries(words, Symbols(*(x[first] for x in places)), least)
    moved = places.start[ranges(first[row], count[row])] - np.repeat(places.start[first[row]], count[row])
    start, end, period = (np.repeat(x, count[row]) for x in inside)
    start, end = start + moved, end + moved
    # Of stretches with one period the longest hold the others.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + (len(words) + 1) * np.cumsum(np.diff(period, prepend=0) != 0)
    whole = reach > np.concatenate([[0], np.maximum.accumulate(reach)[:-1]]) if len(reach) else np.zeros(0, bool)
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    order = np.lexsort((period[new], start[new]))
    return Runs(start[new][order], end[new][order], period[new][order])


class WordNumbers(dict):
    """Numbers of words in order of their first occurrence."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, text: bytes) -> np.ndarray:
        found, at = [np.zeros(0, np.int32)], 0
        while at < len(text):
            space = WHITE_SPACE.search(text, at + BLOCK)
            stop = space.start() if space else len(text)
            found.append(np.array(list(map(self.__getitem__, text[at:stop].split())), np.int32))
            at = stop
        return np.concatenate(found)


def find_runs(docs: DataFrame, text_col: str = "text", least: int = 24) -> DataFrame:
    """Replace ``text_col`` by ``n_words``, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space.  ``runs`` lists all runs of
    at least ``least`` words and three periods as (start, length, period) in
    words, by start and period; starts count from 0.  ``collapsed`` is the text
    with one period left of each run, its words joined by single spaces.  Null
    texts count as empty.  Other columns and repeated rows are kept; a column
    named like an added one is an error.
    """
    added = ["n_words", "runs", "collapsed"]
    others = [c for c in docs.columns if c != text_col]
    if taken := {c.lower() for c in others} & set(added):
        raise ValueError(f"input already has column(s): {', '.join(sorted(taken))}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            numbers = WordNumbers()
            found = [numbers.of(text.as_py() or b"") for text in part.column(0)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            words, ends = np.concatenate(found), np.cumsum(sizes)
            runs = periodic_runs(words, sizes, least)
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, runs.start + runs.period, 1)
            np.add.at(gone, runs.end, -1)
            kept = np.cumsum(gone)[:-1] == 0
            known = list(numbers)
            texts = [b" ".join(map(known.__getitem__, own[kept[end - len(own):end]].tolist()))
                     for own, end in zip(found, ends.tolist())]
            owner = np.searchsorted(ends, runs.start, "right")
            offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            fields = {"start": runs.start - (ends - sizes)[owner], "length": runs.end - runs.start,
                      "period": runs.period}
            rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields.values()], list(fields))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), rows),
                 pa.array(texts, pa.binary()).cast(pa.string()), *part.columns[1:]], [*added, *others])

    kinds = "long", "array<struct<start:long,length:long,period:long>>", "string"
    schema = docs.select(*[F.lit(None).cast(kind).alias(name) for name, kind in zip(added, kinds)],
                         *[F.col(f"`{c}`") for c in others]).schema
    return docs.select(F.col(f"`{text_col}`").cast("binary").alias("_text"),
                       *[F.col(f"`{c}`").alias(f"_other{i}") for i, c in enumerate(others)]).mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """The runs of every document (doc_id, text): how many, that with the most periods, and digests.

    Of runs with equally many periods the first counts, then that with the smaller period.
    """
    found = find_runs(docs.select("doc_id", "text"))
    ratio = "transform(runs, r -> struct(r.length / r.period, -r.start, -r.period, r.length as length))"
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    best = found.withColumn("best", F.expr(f"array_max({ratio})"))
    return best.selectExpr(
        "doc_id", "cast(size(runs) as long) n_runs", "-best.col2 start", "best.length length", "-best.col3 period",
        "1000 * best.length div -best.col3 exponent_milli", f"sha2({lines}, 256) runs_sha256",
        "sha2(collapsed, 256) collapsed_sha256")
