"""Removing text that occurs more than once, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in the same document or another.  Three steps find all of them:

1. Every window of ``length`` bytes is represented by the smallest hash among
   its short substrings.  Equal windows have equal representatives, and long
   runs of neighbouring windows share one, so a document has few runs.
2. Runs whose representative occurs once in all documents hold no repeat.  Of
   the others, runs of equal text are repeats as they stand, found by counting.
   One run of each different text is brought together by representative.
3. Within such a group the suffixes are sorted.  A scan of the sorted suffixes
   and their common prefixes with a stack yields the tree of common-prefix
   intervals; those that occur after different bytes are maximal repeats, and
   are returned with all their occurrences.  Where the first occurrence is to
   stay, neighbours in the suffix array show which windows occur earlier.

A line that very many documents hold beside different text would make a group
too large for one task.  The windows of such crowded groups are counted one by
one instead, which spreads over all tasks.  The count tells where each window
occurs first and whether it does again; what a run holds beside those windows
is repeated, so occurrences need not be looked up and leave as whole stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import parts
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

GRAM = 32
PIECE = 1 << 19
GROUP_BYTES = 1 << 19
TEXT_BYTES = 1 << 19
TABLE_BITS = 16  # one table of powers serves all texts but the longest
CROWDED = 2000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIXED = -1


@cache
def powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** bits powers of ``base`` modulo 2 ** 64."""
    out = np.ones(1 << bits, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


class Hashes:
    """Hash of any substring of ``data`` from two running sums."""

    def __init__(self, data: np.ndarray):
        bits = max(len(data).bit_length(), TABLE_BITS)
        self.inverse = powers(INVERSE, bits)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, bits)[:len(data)], out=self.sums[1:])

    def at(self, start: np.ndarray, length) -> np.ndarray:
        mixed = (self.sums[start + length] - self.sums[start]) * self.inverse[start]
        return mixed ^ (mixed >> np.uint64(29))


def runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Representative, hash of the whole run, first and last + 1 window of each run of windows of ``text``."""
    found = [(np.zeros(0, np.int64),) * 4]
    for at in range(0, max(len(text) - length + 1, 0), PIECE):
        data = np.frombuffer(text, np.uint8, count=min(len(text) - at, PIECE + length - 1), offset=at)
        width, windows = length - GRAM + 1, len(data) - length + 1
        hashes = Hashes(data)
        count = len(data) - GRAM + 1
        grams = (hashes.sums[GRAM:] - hashes.sums[:-GRAM]) * hashes.inverse[:count]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # Smallest hash first, then leftmost place: 40 bits of hash over 24 bits of place.
        ranked = np.full(-(-count // width) * width, np.iinfo(np.uint64).max)
        ranked[:count] = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(count, dtype=np.uint64)
        blocks = ranked.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        place = (least[first] & np.uint64(0xFFFFFF)).astype(np.int64)
        stop = np.append(first[1:], windows)
        whole = hashes.at(first, stop - first + length - 1)
        found.append((grams[place].view(np.int64), whole.view(np.int64), first + at, stop + at))
    return tuple(map(np.concatenate, zip(*found)))


def repeats(segments: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Maximal repeats of at least ``length`` bytes in ``segments``.

    Returns segment, place, hash and size of each occurrence.  An occurrence
    is listed once, with the longest maximal repeat that starts there; a repeat
    also occurs wherever a longer one starts that it begins.  A segment's first
    suffix counts as following a byte of its own.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    data = np.frombuffer(b"".join(segments), np.uint8)
    offsets = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(segments)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offsets[owner] + place
    hashes = Hashes(data)
    prefix = hashes.at(start, length)
    before = np.where(place == 0, 256 + owner, data[start - 1])
    # Suffixes that share no prefix of the length, or follow the same byte as all that do, start no maximal repeat.
    order = np.argsort(prefix, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(prefix[order]) != 0]))
    differs = np.minimum.reduceat(before[order], heads) != np.maximum.reduceat(before[order], heads)
    chosen = order[np.repeat(differs, np.diff(np.append(heads, len(order))))]
    if not len(chosen):
        return (np.zeros(0, np.int64),) * 4
    whole, ends = data.tobytes(), (offsets + sizes)[owner[chosen]].tolist()
    suffixes = [whole[a:b] for a, b in zip(start[chosen].tolist(), ends)]
    array = chosen[sorted(range(len(chosen)), key=suffixes.__getitem__)]
    common = common_prefixes(hashes, start[array], (offsets + sizes)[owner[array]] - start[array], length)
    size = interval_repeats(common, before[array].tolist())
    array, size = array[size > 0], size[size > 0]
    return owner[array], place[array], hashes.at(start[array], size).view(np.int64), size


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix of ``data`` among all, sorted by their first ``length`` bytes; equal ones share a rank.

    Prefix doubling: the order by twice as many bytes follows from the ranks of
    a suffix and of the one that starts where its sorted bytes end.
    """
    ranks, values, depth = data.astype(np.uint64), 256, 1
    while depth < length:
        if values ** 2 > 1 << 64:
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
            values = len(ranks)
        step = min(depth, length - depth)
        ranks = ranks[:-step] * np.uint64(values) + ranks[step:]
        values, depth = values ** 2, depth + step
    return np.unique(ranks, return_inverse=True)[1]


def occurrences(segments: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows of ``segments`` that occur more than once, in the order of the segments.

    Neighbours in the suffix array whose common prefix has ``length`` bytes are
    occurrences of one window; the first of them in the segments is the earliest.
    Returns segment, place and size in bytes of each stretch, and whether its windows also occur earlier.
    """
    windows = np.fromiter(map(len, segments), np.int64, len(segments)) - length + 1
    owner = np.repeat(np.arange(len(segments)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.arange(len(owner)) + owner * (length - 1)
    ranks = suffix_ranks(np.frombuffer(b"".join(segments), np.uint8), length)[start]
    array = np.argsort(ranks, kind="stable")
    common = np.diff(ranks[array]) == 0
    later, again = np.zeros(len(array), bool), np.zeros(len(array), bool)
    later[array[1:]] = common
    again[array[:-1]] = common
    kind = np.where(later, 2, again)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(kind) != 0) | (np.diff(owner) != 0)]))
    size = np.diff(np.append(first, len(array))) + length - 1
    chosen = kind[first] > 0
    first = first[chosen]
    return owner[first], place[first], size[chosen], later[first]


def only_later(spans: list[dict], size: int, length: int) -> list[tuple[int, int]]:
    """Start and stop of the bytes of a text that lie in windows which occur earlier, and in no first occurrence."""
    def cover(chosen: list[tuple[int, int]]) -> np.ndarray:
        steps = np.zeros(size + 1, np.int32)
        for start, stop in chosen:
            steps[start] += 1
            steps[stop] -= 1
        return np.cumsum(steps)[:size] > 0

    def stretches(there: np.ndarray) -> list[tuple[int, int]]:
        return np.flatnonzero(np.diff(there, prepend=False, append=False)).reshape(-1, 2).tolist()

    def windows(later: bool) -> np.ndarray:
        return cover([(x["start"], x["start"] + x["size"] - length + 1) for x in spans if x["later"] == later])

    later = windows(True)
    gone, kept = (cover([(a, b + length - 1) for a, b in stretches(x)]) for x in (later, windows(False) & ~later))
    return stretches(gone & ~kept)


def common_prefixes(hashes: Hashes, start: np.ndarray, left: np.ndarray, length: int) -> list[int]:
    """Length of the common prefix of each suffix and the one before it, 0 if under ``length``."""
    a, b = start[:-1], start[1:]
    high = np.minimum(left[:-1], left[1:])
    low = np.where(hashes.at(a, length) == hashes.at(b, length), length, 0)
    high = np.where(low, high, 0)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.at(a, middle) == hashes.at(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return [0, *low.tolist()]


def interval_repeats(common: list[int], before: list[int]) -> np.ndarray:
    """Scan the common-prefix intervals with a stack.

    For each suffix: the length of the longest interval around it whose
    suffixes follow different bytes, or 0.
    """
    size = np.zeros(len(before), np.int64)
    stack: list[list] = [[0, MIXED, []]]  # length, the byte that all follow, suffixes without a repeat
    for i, byte in enumerate(before):
        following = common[i + 1] if i + 1 < len(common) else 0
        if following > stack[-1][0]:
            stack.append([following, byte, [i]])
            continue
        top = stack[-1]
        top[2].append(i)
        top[1] = top[1] if top[1] == byte else MIXED
        while following < stack[-1][0]:
            depth, byte, waiting = stack.pop()
            if byte == MIXED:
                size[waiting] = depth
                waiting = []
            if following > stack[-1][0]:
                stack.append([following, byte, waiting])
            else:
                stack[-1][1] = stack[-1][1] if stack[-1][1] == byte else MIXED
                stack[-1][2] += waiting
    return size


def repeated_spans(docs: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """(doc, text_hash, start, size) of stretches of windows that occur more than once; together they hold all of them.

    With ``keep_first`` there is ``later`` too: whether the windows of the
    span also occur at a smaller (doc, text_hash, start).  Where spans differ
    on a window, it does.

    ``docs`` has columns doc, text_hash and bytes; rows equal in the first two
    have equal bytes.  Others are read along with them, so that a caller that
    joins the same table by the same columns shares the shuffle of the texts.
    """
    own = "doc long, text_hash long"

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 2, TEXT_BYTES):
            found = [runs(text.as_py(), length) for text in part.column(2)]
            row = np.repeat(np.arange(len(part)), [len(x[0]) for x in found])
            key, whole, first, stop = map(np.concatenate, zip(*found))
            yield with_owner(part, row, key=pa.array(key), whole=pa.array(whole),
                             first=pa.array(first.astype(np.int32)), stop=pa.array(stop.astype(np.int32)))

    all_runs = (docs.select("doc", "text_hash", "bytes").where(F.length("bytes") >= length)
                .mapInArrow(find_runs, f"{own}, key long, whole long, first int, stop int"))
    # Counts are stored before they are joined: Spark splits a skewed join only if it reads both sides from a shuffle.
    shared = stored(all_runs.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    shared_runs = stored(all_runs.join(shared, "key"), "shared-runs")
    texts = stored(shared_runs.groupBy("key", "whole")
                   .agg(F.count("*").alias("n"), F.min(F.struct("doc", "text_hash", "first", "stop")).alias("run")),
                   "run-texts")
    several = texts.where("n > 1").select("key", "whole", *["run"] * keep_first)
    equal = (shared_runs.join(several, ["key", "whole"])
             .selectExpr("doc", "text_hash", "cast(first as long) start",
                         f"cast(stop - first + {length - 1} as long) size",
                         *["struct(doc, text_hash, first, stop) != run later"] * keep_first))
    different = stored(texts.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"), "different-texts")
    compared = stored(texts.join(different, "key").select("key", "run.*", "texts"), "compared-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 2, TEXT_BYTES):
            lists = part.column("runs")
            row = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
            key, first, stop = (lists.flatten().field(i) for i in range(3))
            texts = [text.as_py() for text in part.column("bytes")]
            pieces = [texts[i][a:b + length - 1] for i, a, b in zip(row, first.to_pylist(), stop.to_pylist())]
            yield with_owner(part, row, key=key, first=first, piece=pa.array(pieces, pa.binary()))

    def with_texts(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("key", "first", "stop")).alias("runs"))
        return docs.join(wanted, ["doc", "text_hash"])

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; small groups share a suffix array."""
        current, pieces, size = None, {}, 0
        for batch in batches:
            for doc, text_hash, key, first, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current and size >= GROUP_BYTES:
                    yield shared_suffixes(pieces)
                    pieces, size = {}, 0
                current = key
                if piece not in pieces:
                    pieces[piece] = (doc, text_hash, first)
                    size += len(piece)
        if pieces:
            yield shared_suffixes(pieces)

    def shared_suffixes(pieces: dict[bytes, tuple[int, int, int]]) -> pa.RecordBatch:
        if keep_first:
            pieces = dict(sorted(pieces.items(), key=itemgetter(1)))
            segment, place, size, later = occurrences(list(pieces), length)
            doc, text_hash, first = np.array(list(pieces.values()), np.int64).T[:, segment]
            return pa.RecordBatch.from_arrays([*map(pa.array, (doc, text_hash, first + place, size, later))],
                                              ["doc", "text_hash", "start", "size", "later"])
        segment, place, _, size = repeats(list(pieces), length)
        doc, text_hash, first = np.array(list(pieces.values()), np.int64).T[:, segment]
        return pa.RecordBatch.from_arrays([*map(pa.array, (doc, text_hash, first + place, size))],
                                          ["doc", "text_hash", "start", "size"])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cuts and hashes in one go, as each step of its own would keep a second Python worker for every task."""
        for batch in cut(batches):
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                pieces = [np.frombuffer(piece.as_py(), np.uint8) for piece in part.column("piece")]
                places = [np.arange(len(piece) - length + 1) for piece in pieces]
                row = np.repeat(np.arange(len(part)), [len(x) for x in places])
                window = np.concatenate([Hashes(piece).at(x, length) for piece, x in zip(pieces, places)])
                first = part.column("first").to_numpy()[row]
                yield with_owner(part, row, key=part.column("key").take(pa.array(row)), first=pa.array(first),
                                 start=pa.array(first + np.concatenate(places)), window=pa.array(window.view(np.int64)))

    spans = (with_texts(compared.where(f"texts <= {CROWDED}"))
             .mapInArrow(cut, f"{own}, key long, first int, piece binary").repartition("key").sortWithinPartitions("key")
             .mapInArrow(find_repeats, f"{own}, start long, size long{', later boolean' * keep_first}"))
    crowded = compared.where(f"texts > {CROWDED}")
    windows = with_texts(crowded).mapInArrow(hash_windows, f"{own}, key long, first int, start long, window long")
    return equal.unionAll(spans).unionAll(repeated_stretches(crowded, windows, length, keep_first))


def repeated_stretches(runs: DataFrame, windows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The spans of ``repeated_spans`` in ``runs`` (doc, text_hash, first, stop), found by counting their ``windows``.

    Every window is named by where it occurs first.  The stretches of a run
    between windows that occur there alone are repeats; with ``keep_first``, so
    are those between first occurrences, which are added one by one.
    """
    named = (windows.groupBy("key", "window")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc", "text_hash", "start", "first")).alias("least"))
             .where("true" if keep_first else "n = 1"))
    marks = (named.groupBy("least.doc", "least.text_hash", "least.first")
             .agg(F.array_sort(F.collect_list(F.struct("least.start", (F.col("n") > 1).alias("again")))).alias("marks")))
    starts = F.coalesce(F.col("marks.start"), F.array().cast("array<bigint>"))

    def span(start: Column, size: Column, later: bool) -> Column:
        return F.struct(start.alias("start"), size.cast("long").alias("size"), *[F.lit(later).alias("later")] * keep_first)

    between = F.zip_with(F.concat(F.array(F.col("first").cast("long") - 1), starts),
                         F.concat(starts, F.array(F.col("stop").cast("long"))),
                         lambda a, b: span(a + 1, b - a + (length - 2), True))
    found = F.filter(between, lambda x: x["size"] >= length)
    if keep_first:
        firsts = F.transform(F.filter("marks", lambda x: x["again"]), lambda x: span(x["start"], F.lit(length), False))
        found = F.concat(found, F.coalesce(firsts, F.slice(found, 1, 0)))
    return (runs.join(marks, ["doc", "text_hash", "first"], "left")
            .select("doc", "text_hash", F.inline(found)))


def with_owner(part: pa.RecordBatch, row: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
    """``columns`` beside the doc and text_hash of the rows they come from."""
    owner = part.select(["doc", "text_hash"]).take(pa.array(row, pa.int64()))
    return pa.RecordBatch.from_arrays([*owner.columns, *columns.values()], ["doc", "text_hash", *columns])


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                   keep_first: bool = False) -> DataFrame:
    """Replace ``text_col`` by ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    All occurrences of a repeated string are removed, the first included.  Null
    texts count as empty.  Repeated rows and ids are each judged by their own
    text; a repeated row repeats its text.  Other columns are kept; none may be
    named like an added one.

    With ``keep_first`` every string of ``length`` bytes stays whole where it
    occurs first, by id and place, so no text is lost altogether.  Rows equal
    in id and text then stay or go together.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c != text_col]
    taken = {c.lower() for c in others} & {*added, "doc", "text_hash", "bytes", "spans"}
    if taken:
        raise ValueError(f"input already has column(s): {', '.join(sorted(taken))}")
    text = F.coalesce(F.col(f"`{text_col}`").cast("binary"), F.lit(b""))
    keyed = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-1)).alias("doc"),
                        F.xxhash64(text).alias("text_hash"), text.alias("bytes"), *[F.col(f"`{c}`") for c in others])
    spans = (repeated_spans(keyed, length, keep_first).groupBy("doc", "text_hash")
             .agg(F.collect_set(F.struct("start", "size", *["later"] * keep_first)).alias("spans")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 2):
            out = []
            for text, found in zip(batch.column("bytes"), batch.column("spans").to_pylist()):
                text, pieces, end, removed, count = text.as_py(), [], 0, 0, 0
                gone = (only_later(found, len(text), length) if found and keep_first else
                        sorted((x["start"], x["start"] + x["size"]) for x in found or ()))
                for start, stop in gone:
                    if start > end or not count:
                        pieces.append(text[end:start])
                        end, count = start, count + 1
                    removed += max(stop - end, 0)
                    end = max(end, stop)
                out.append((b"".join([*pieces, text[end:]]), len(text), removed, count))
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.int64()
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else ((),) * 4, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.select(others).columns, *columns], [*others, *added])

    schema = docs.select(*[F.col(f"`{c}`") for c in others], F.lit(b"").alias("kept"),
                         *[F.lit(0).cast("long").alias(c) for c in added[1:]]).schema
    return keyed.join(spans, ["doc", "text_hash"], "left").mapInArrow(keep, schema)


def strip_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    kept = remove_repeats(read_table(spark, base_dir, "documents", ["doc_id", "text"]), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
