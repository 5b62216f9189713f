"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are simple measures of the
line and of both its neighbours, and how often good and bad lines follow each
other.  The forward-backward algorithm gives each line's probability of being
good; a document's quality is their mean, weighted by line length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bounded import parts
from tessera.llm.training_sample import labelled_sample
from tessera.sources.tables import read_table

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SIGNS = b"!#$%&*+/<=>@[\\]^_`{|}~"
MEASURES = 7
GROUP = 256
BLOCK = 1 << 14
CELLS = 1 << 16


def measures(line: bytes) -> tuple[float, ...]:
    """Length, shares of capitals, digits and odd signs, repeated words, word length, and whether it is blank."""
    words = line.split()
    size = len(line)
    if not words:
        return 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0
    return (math.log(size) / 5, (size - len(line.translate(None, UPPER))) / size,
            (size - len(line.translate(None, DIGITS))) / size, 4 * (size - len(line.translate(None, SIGNS))) / size,
            1 - len(set(words)) / len(words), min(size / len(words), 40) / 10, 0.0)


def features(lines: list[bytes]) -> np.ndarray:
    """Features of each line: its own measures, those of both neighbours, and a constant."""
    own = np.array([measures(line) for line in lines], np.float32)
    around = np.zeros((len(lines) + 2, MEASURES), np.float32)
    around[1:-1] = own
    return np.concatenate([own, around[:-2], around[2:], np.ones((len(lines), 1), np.float32)], 1)


def evidence(text: bytes | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of each line of a text by itself, and line lengths plus 1; long texts are read in blocks of lines."""
    lines = (text or b"").split(b"\n")
    scores = []
    for at in range(0, len(lines), BLOCK):
        first = max(at - 1, 0)
        scores.append((features(lines[first:at + BLOCK + 1]) @ weights)[at - first:at - first + BLOCK])
    return np.concatenate(scores), np.fromiter(map(len, lines), np.float64, len(lines)) + 1


def marginals(score: np.ndarray, sizes: np.ndarray, moves: np.ndarray,
              steps: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability that each line is good, and with ``steps`` each document's expected number of each kind of step.

    ``score`` (documents, lines) is the evidence for good lines, ``sizes`` the
    documents' line counts and ``moves`` (2, 2) the scores of a line's label
    given that before.  Documents are run side by side.
    """
    n, longest = score.shape
    there = np.arange(longest) < sizes[:, None]
    emit = np.ones((n, longest, 2))
    emit[..., 1] = np.exp(np.clip(np.where(there, score, 0), -30, 30))
    move = np.exp(moves)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, longest):
        now = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        now = (behind[:, t + 1] * emit[:, t + 1]) @ move.T
        behind[:, t] = np.where(there[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
    both = ahead * behind
    good = both[..., 1] / both.sum(2)
    if not steps:
        return good, None
    pairs = ahead[:, :-1, :, None] * move * (emit * behind)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return good, (pairs * there[:, 1:, None, None]).sum(1)


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Arrays of different lengths side by side, and their lengths."""
    sizes = np.array([len(x) for x in rows])
    out = np.zeros((len(rows), sizes.max(), *rows[0].shape[1:]), np.float32)
    for i, x in enumerate(rows):
        out[i, :len(x)] = x
    return out, sizes


def train(documents: list[np.ndarray], good: list[bool], passes: int = 60, rate: float = 0.1,
          shrink: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of the label steps, by gradient ascent on the likelihood.

    All lines of a document carry its label.  A document counts once, however
    long it is, and good and bad documents weigh the same in total.
    """
    share = min(max(np.mean(good), 0.01), 0.99)
    order = sorted(range(len(documents)), key=lambda i: len(documents[i]))
    groups = [(*padded([documents[i] for i in order[at:at + GROUP]]),
               np.array([good[i] for i in order[at:at + GROUP]], float)) for at in range(0, len(order), GROUP)]
    weights, moves = np.zeros(documents[0].shape[1]), np.zeros((2, 2))
    seen = np.full(len(weights) + 4, 1e-6)
    for _ in range(passes):
        for x, sizes, label in groups:
            chance, steps = marginals(x @ weights, sizes, moves)
            there = np.arange(x.shape[1]) < sizes[:, None]
            weight = np.where(label, 0.5 / share, 0.5 / (1 - share)) / sizes
            each = (label[:, None] - chance) * there * weight[:, None]
            kept = np.zeros((len(x), 2, 2))
            kept[:, 0, 0], kept[:, 1, 1] = (sizes - 1) * (1 - label), (sizes - 1) * label
            slope = np.concatenate([np.einsum("nt,ntf->f", each, x) / len(x),
                                    np.einsum("nij,n->ij", kept - steps, weight).ravel() / len(x)])
            slope -= shrink * np.concatenate([weights, moves.ravel()])
            seen += slope * slope
            change = rate * slope / np.sqrt(seen)
            weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return weights, moves


def fit_quality(docs: DataFrame, sample: int = 4000, lines: int = 1000,
                labels: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """Train on at most ``sample`` different texts of ``docs``, shared among good and bad.

    ``docs`` has the columns text and good, or text only if ``labels``
    (text_hash, good) has the labels.  Of a text with more than ``lines``
    lines the first ones are learnt from.  Rows with a null label or text are
    left out; without any others the result is None.
    """
    named = docs.where("text is not null") if labels else docs.where("text is not null and good is not null")
    chosen = labelled_sample(named, "good", sample, labels and labels.where("good is not null"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py().split(b"\n", lines)[:lines]).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["lines", "good"])

    rows = chosen.select(F.col("text").cast("binary"), "good").mapInArrow(run, "lines binary, good boolean").collect()
    if not rows:
        return None
    return train([np.frombuffer(row.lines, np.float32).reshape(-1, 3 * MEASURES + 1) for row in rows],
                 [row.good for row in rows])


def side_by_side(sizes: list[int]) -> Iterator[list[int]]:
    """Groups of documents of similar length: ``CELLS`` lines at most, padding included, or one longer document."""
    own: list[int] = []
    for i in sorted(range(len(sizes)), key=sizes.__getitem__):
        if own and (len(own) + 1) * sizes[i] > CELLS:
            yield own
            own = []
        own.append(i)
    if own:
        yield own


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row, from all of its lines; null texts count as empty.

    Without a model every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, column=1):
            scores = np.full(len(part), 0.5)
            if model:
                found = [evidence(text.as_py(), model[0]) for text in part.column(1)]
                for own in side_by_side([len(x) for x, _ in found]):
                    good, _ = marginals(*padded([found[i][0] for i in own]), model[1], steps=False)
                    for i, chance in zip(own, good):
                        size = found[i][1]
                        scores[i] = chance[:len(size)] @ size / size.sum()
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.clip(scores, 0, 1))], ["doc_id", "score"])

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("binary")).mapInArrow(
        run, "doc_id long, score double")


def rate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled documents is held out of training."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).where(~held_out)
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).where("text is not null")
    labelled = named.join(labels, "doc_id").select("text_hash", (F.col("quality") == 1).alias("good"))
    return score_quality(docs, fit_quality(docs, labels=labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
