"""Running a user's own text encoder inside a job.

An encoder is any Python object that turns a list of texts into one vector
each.  The job gets a function that loads it, so a large model is read by the
workers and not sent with every task; a worker loads it once and keeps it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml.vectors import VectorSpec

Encoder = Callable[[list[str]], Sequence[Sequence[float]]]
LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")

_loaded: dict[str, Encoder] = {}


def encode_texts(df: DataFrame, load: Callable[[], Encoder], spec: VectorSpec, text_col: str = "text",
                 batch: int = 256) -> DataFrame:
    """Add ``encoder``, the encoder's name, and ``vector``, each text's vector; null texts get null.

    ``load()`` returns the encoder, which gets at most ``batch`` texts at once.
    A vector of another width than ``spec`` says is an error that names both.
    """
    key = hashlib.sha256(cloudpickle.dumps((spec.fingerprint, load))).hexdigest()

    def vectors(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = load()
        encode = _loaded[key]
        for texts in series:
            out = pd.Series([None] * len(texts), dtype=object)
            given = np.flatnonzero(texts.notna())
            for at in range(0, len(given), batch):
                rows = given[at:at + batch]
                found = [np.asarray(vector, np.float32) for vector in encode(texts.iloc[rows].tolist())]
                if len(found) != len(rows):
                    raise ValueError(f"encoder {spec.name} gave {len(found)} vectors for {len(rows)} texts")
                for row, vector in zip(rows, found):
                    if vector.shape != (spec.width,):
                        raise ValueError(f"encoder {spec.name} should give width {spec.width}, but gave {vector.shape}")
                    out.iat[row] = vector
            yield out

    encoded = F.pandas_udf(vectors, "array<float>", F.PandasUDFType.SCALAR_ITER)
    return df.withColumn("encoder", F.lit(spec.name)).withColumn("vector", encoded(F.col(text_col)))


def hashed_word_encoder(width: int = 512) -> Encoder:
    """A small encoder without a model file: counts of words by their MD5 modulo ``width``, scaled to length 1.

    Words are runs of letters and digits; their case matters.
    """
    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), width))
        for row, text in zip(out, texts):
            for word, count in Counter(LETTERS_AND_DIGITS.findall(text)).items():
                row[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % width] += count
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    return encode
