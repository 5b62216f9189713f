"""Python pipeline stages that persist with the fitted MLlib stages.

``TextInput`` binds a table's text column to the model's internal input,
and ``ScoreDecoder`` turns the classifier's probability vector into a label,
a confidence and aligned class scores, applying the abstention threshold.
Their state lives in JSON-serialisable Params, so a whole fitted pipeline
saves and loads with ``PipelineModel.save`` / ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scores import thresholded, top_class
from tessera.functions.text import has_text

# Internal column names used between stages.
TEXT = "_tx_text"
TOKENS = "_tx_tokens"
TF = "_tx_tf"
TFIDF = "_tx_tfidf"
FEATURES = "_tx_features"
RAW = "_tx_raw"
PROBABILITY = "_tx_probability"
PRED_INDEX = "_tx_pred_index"
HAS_TEXT = "_tx_has_text"
INTERNAL = [TEXT, TOKENS, TF, TFIDF, FEATURES, RAW, PROBABILITY, PRED_INDEX, HAS_TEXT]


class TextInput(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Copies the bound text column into the model's input and marks rows to score.

    ``skip`` decides which rows get no prediction: 'blank' (null or only
    white space) or 'empty' (null or the empty string).
    """

    inputCol = Param(Params._dummy(), "inputCol", "text column to score",
                     typeConverter=TypeConverters.toString)
    skip = Param(Params._dummy(), "skip", "'blank' or 'empty'",
                 typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "text", skip: str = "blank"):
        super().__init__()
        self._setDefault(inputCol="text", skip="blank")
        self._set(**self._input_kwargs)

    def setInputCol(self, value: str) -> "TextInput":
        return self._set(inputCol=value)

    def setSkip(self, value: str) -> "TextInput":
        return self._set(skip=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getOrDefault(self.inputCol)
        if col not in dataset.columns:
            raise ValueError(f"input lacks required text column: {col}")
        c = F.col(col)
        if self.getOrDefault(self.skip) == "empty":
            scorable = c.isNotNull() & (c != "")
        else:
            scorable = has_text(c)
        return (dataset.withColumn(HAS_TEXT, scorable)
                       .withColumn(TEXT, F.coalesce(c, F.lit(""))))


class ScoreDecoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Decodes class probabilities into prediction, confidence and scores.

    labels         class names in index order (code-point order)
    threshold      minimum winning probability, or unset
    thresholdLabel label given below the threshold
    fingerprint    identity of the text encoder the classifier was fitted on
    """

    labels = Param(Params._dummy(), "labels", "class names by index",
                   typeConverter=TypeConverters.toListString)
    threshold = Param(Params._dummy(), "threshold", "abstention threshold",
                      typeConverter=TypeConverters.toFloat)
    thresholdLabel = Param(Params._dummy(), "thresholdLabel", "label below the threshold",
                           typeConverter=TypeConverters.toString)
    fingerprint = Param(Params._dummy(), "fingerprint", "encoder fingerprint",
                        typeConverter=TypeConverters.toString)
    modelName = Param(Params._dummy(), "modelName", "catalog name of the model",
                      typeConverter=TypeConverters.toString)
    task = Param(Params._dummy(), "task", "task the model serves",
                 typeConverter=TypeConverters.toString)
    lossHistory = Param(Params._dummy(), "lossHistory", "training loss per iteration",
                        typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, labels=None, threshold=None, thresholdLabel=None, fingerprint=None,
                 modelName=None, task=None, lossHistory=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def get(self, name: str, default=None):
        p = self.getParam(name)
        return self.getOrDefault(p) if self.isDefined(p) else default

    def decode(self, probability: str = PROBABILITY, scorable: str = HAS_TEXT) -> dict:
        """Column expressions for raw_prediction, confidence, prediction, probs and scores."""
        labels = self.get("labels")
        probs = vector_to_array(F.col(probability))
        top = top_class(F.array(*[F.lit(x) for x in labels]), probs)
        ok = F.col(scorable)
        raw = F.when(ok, top["label"])
        conf = F.when(ok, top["prob"])
        t = self.get("threshold")
        fallback = self.get("thresholdLabel")
        if t is not None and fallback is not None:
            pred = thresholded(raw, conf, F.lit(round(float(t), 6)), F.lit(fallback))
        else:
            pred = raw
        return {"raw_prediction": raw, "confidence": conf, "prediction": pred,
                "probs": F.when(ok, probs),
                "scores": F.when(ok, F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), probs))}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.decode()
        return dataset.select(*[c for c in dataset.columns if c not in INTERNAL],
                              *[e.alias(name) for name, e in cols.items()])
