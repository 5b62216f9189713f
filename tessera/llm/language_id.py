"""Language identification with a small convolutional network over bytes.

A window of text is compared with filters two, three and four bytes wide; each
filter keeps its best match (max pooling) and a softmax layer turns the matches
into language probabilities.  A text's probabilities are the mean over all its
windows.  The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.training_sample import labelled_sample
from tessera.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH_WINDOWS = 256
UNKNOWN = "und"


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # one table (width, 256, FILTERS) for each width
    bias: np.ndarray
    output: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window (a row of bytes)."""
        best = np.concatenate([matches(table, windows).max(1) for table in self.filters], 1)
        return softmax(np.maximum(best + self.bias, 0) @ self.output)


def matches(table: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Match of each filter at each position: (windows, positions, filters)."""
    last = windows.shape[1] - len(table) + 1
    total = table[0].take(windows[:, :last], axis=0)
    for i in range(1, len(table)):
        total += table[i].take(windows[:, i:last + i], axis=0)
    return total


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def cut(text: bytes) -> np.ndarray:
    """The whole text as windows, the last filled up with zero bytes."""
    padded = np.zeros((max(len(text), 1) + WINDOW - 1) // WINDOW * WINDOW, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(-1, WINDOW)


def train(texts: list[bytes], labels: list[str], passes: int = 12, rate: float = 0.05, seed: int = 0) -> Network:
    """Fit a network by stochastic gradient descent with per-weight step sizes (Adagrad).

    Each text is one window.  Languages weigh equally, however many texts they have.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    filters = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
    output = random.normal(0, 0.1, (len(bias), len(languages))).astype(np.float32)
    windows = np.concatenate([cut(text[:WINDOW]) for text in texts])
    truth = np.searchsorted(languages, labels)
    weight = (len(truth) / np.bincount(truth) / len(languages))[truth]
    memory = [np.full_like(x, 1e-3) for x in (*filters, bias, output)]

    def step(values: np.ndarray, seen: np.ndarray, slope: np.ndarray) -> None:
        seen += slope * slope
        values -= rate * slope / np.sqrt(seen)

    for _ in range(passes):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            x = windows[rows]
            found = [matches(table, x) for table in filters]
            where = [match.argmax(1) for match in found]
            best = np.concatenate([np.take_along_axis(m, w[:, None], 1)[:, 0] for m, w in zip(found, where)], 1)
            hidden = np.maximum(best + bias, 0)
            error = softmax(hidden @ output)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            back = (error @ output.T) * (hidden > 0)
            for k, (table, at_best) in enumerate(zip(filters, where)):
                slope = np.zeros_like(table)
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    np.add.at(slope[i], (np.take_along_axis(x, at_best + i, 1), np.arange(FILTERS)), own)
                step(table, memory[k], slope)
            step(bias, memory[-2], back.sum(0))
            step(output, memory[-1], hidden.T @ error)
    return Network(languages, filters, bias, output)


def training_windows(docs: DataFrame, sample: int, windows: int = 4) -> tuple[list[bytes], list[str]]:
    """Up to ``windows`` pieces from each of at most ``sample`` different labelled texts, shared among the languages.

    ``docs`` has columns text and lang; nulls and texts without a letter are left out.
    """
    chosen = labelled_sample(docs.where(r"lang is not null and text rlike '\\p{L}'"), "lang", sample)
    place = F.pmod(F.xxhash64("text", "piece"), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    pieces = (chosen.select("*", F.explode(F.sequence(F.lit(1), F.lit(windows))).alias("piece"))
              .select(F.col("text").substr(place.cast("int"), F.lit(WINDOW)).cast("binary").alias("text"), "lang"))
    rows = pieces.distinct().collect()
    rows.sort()
    return [bytes(row.text) for row in rows], [row.lang for row in rows]


def predict_language(docs: DataFrame, network: Network | None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from all of its text.

    ``score`` is the mean probability of the predicted language.  Null texts,
    texts without a letter and, without a network, all texts are ``und`` with
    score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() if network else None for text in batch.column(1)]
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            for row, text in enumerate(texts):
                if text is not None:
                    windows = cut(text)
                    share = sum(network.probabilities(windows[at:at + BATCH_WINDOWS]).sum(0, np.float64)
                                for at in range(0, len(windows), BATCH_WINDOWS)) / len(windows)
                    best = int(share.argmax())
                    languages[row], scores[row] = network.languages[best], min(float(share[best]), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.when(text.rlike(r"\p{L}"), text).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def fit_network(docs: DataFrame, sample: int = 4000) -> Network | None:
    """A network for the languages of ``docs`` (text, lang), or None if nothing is labelled."""
    texts, labels = training_windows(docs, sample)
    return train(texts, labels) if texts else None


def identify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = fit_network(docs.where(~held_out).select("text", "lang"))
    return predict_language(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
