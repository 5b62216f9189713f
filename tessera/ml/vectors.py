"""Classifiers on sentence vectors that an outside encoder has made.

The vectors come as a column, beside one with the encoder's name.  An encoder
that runs as a Python function on batches can add both with a pandas UDF.  A
model keeps the name and width of the vectors it learnt from, and fails on others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml import stages as S


@dataclass(frozen=True)
class VectorSpec:
    """Vectors of one outside encoder."""
    name: str
    width: int

    @property
    def fingerprint(self) -> str:
        return f"{self.name}/width={self.width}"

    def usable(self, encoder_col: str = "encoder", vector_col: str = "vector") -> F.Column:
        """True for vectors of this encoder and width that hold only finite numbers."""
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return F.coalesce((F.col(encoder_col) == self.name) & (F.size(vector_col) == self.width) & finite, F.lit(False))


class VectorInput(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Hands a vector column to the classifier; a vector of another encoder or width is an error."""

    inputCol = Param(Params._dummy(), "inputCol", "vector column", typeConverter=TypeConverters.toString)
    encoderCol = Param(Params._dummy(), "encoderCol", "column with the encoder's name",
                       typeConverter=TypeConverters.toString)
    encoder = Param(Params._dummy(), "encoder", "name of the encoder", typeConverter=TypeConverters.toString)
    width = Param(Params._dummy(), "width", "numbers in a vector", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="vector", encoderCol="encoder", encoder=None, width=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})
        self._setDefault(inputCol="vector", encoderCol="encoder")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoder, vector = F.col(self.getOrDefault("encoderCol")), F.col(self.getOrDefault("inputCol"))
        name, width = self.getOrDefault("encoder"), self.getOrDefault("width")
        found = F.format_string("the model needs vectors of %s with width %d, but got %s with width %d",
                                F.lit(name), F.lit(width), encoder, F.size(vector))
        checked = F.when(encoder.eqNullSafe(F.lit(name)) & (F.size(vector) == width), vector.cast("array<double>"))
        return (dataset.withColumn(S.HAS_TEXT, F.lit(True))
                .withColumn(S.FEATURES, array_to_vector(F.coalesce(checked, F.raise_error(found).cast("array<double>")))))


def score_vectors(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Append raw_prediction, confidence, prediction, probs and scores to every row."""
    if not isinstance(model.stages[0], VectorInput):
        raise ValueError("the model was fitted on text, not on vectors")
    return model.transform(df)
