"""Training, persisting, loading and applying text classifiers.

A classifier is one ``PipelineModel``: ``TextInput`` -> encoder stages ->
an MLlib classifier -> ``ScoreDecoder``.  Training is distributed MLlib
(logistic regression by default; a multilayer perceptron and naive Bayes
are the alternatives).  Class indices follow the code-point order of the
class names, which makes "ties go to the first label" the natural argmax.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import takewhile

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml import stages as S
from tessera.ml.encoder import EncoderSpec, encoder_stages
from tessera.ml.vectors import VectorInput, VectorSpec

LABEL_INDEX = "_tx_label"


class FingerprintMismatch(ValueError):
    """A saved model was fitted on a different text encoder."""


@dataclass
class ModelSpec:
    """What to train and how the trained model decides."""
    model_name: str
    task: str
    labels: list[str]
    threshold: float | None = None
    threshold_label: str | None = None
    backend: str = "logreg"
    max_iter: int = 40
    tol: float = 1e-5
    reg_param: float = 0.001
    encoder: EncoderSpec | VectorSpec = field(default_factory=EncoderSpec)

    @property
    def class_order(self) -> list[str]:
        # Code-point order; Python's str ordering is code-point ordering.
        return sorted(set(self.labels))


@dataclass
class TrainedModel:
    model: PipelineModel
    spec: ModelSpec
    loss_history: list[float]


def _classifier(spec: ModelSpec, k: int):
    common = dict(featuresCol=S.FEATURES, labelCol=LABEL_INDEX, predictionCol=S.PRED_INDEX,
                  probabilityCol=S.PROBABILITY, rawPredictionCol=S.RAW)
    if spec.backend == "logreg":
        return LogisticRegression(maxIter=spec.max_iter, regParam=spec.reg_param, tol=spec.tol,
                                  family="multinomial", standardization=False, **common)
    if spec.backend == "mlp":
        return MultilayerPerceptronClassifier(layers=[spec.encoder.width, 64, k],
                                              maxIter=spec.max_iter, seed=7, **common)
    if spec.backend == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial", **common)
    raise ValueError(f"unknown classifier backend: {spec.backend}")


def train_classifier(train: DataFrame, text_col: str, label_col: str,
                     spec: ModelSpec) -> TrainedModel:
    """Fit a classifier on rows whose ``label_col`` is one of ``spec.labels``.

    If the spec's encoder is a ``VectorSpec``, ``text_col`` holds its vectors and
    column ``encoder`` its name.
    """
    return train_variants(train, text_col, label_col, [spec])[0]


def train_variants(train: DataFrame, text_col: str, label_col: str,
                   specs: list[ModelSpec]) -> list[TrainedModel]:
    """Fit a classifier for each spec on the same rows, which are encoded once.

    The specs have the same labels and encoder; they differ in how they train.
    """
    spec = specs[0]
    order = spec.class_order
    k = len(order)
    idx = (F.array_position(F.array(*[F.lit(x) for x in order]), F.col(label_col)) - 1)
    if isinstance(spec.encoder, VectorSpec):
        inputs = ["encoder", text_col]
        stages = [VectorInput(inputCol=text_col, encoder=spec.encoder.name, width=spec.encoder.width)]
    else:
        inputs = [text_col]
        stages = [S.TextInput(inputCol=text_col)] + encoder_stages(spec.encoder)
    labelled = (train.where(F.col(label_col).isin(*order))
                     .select(*inputs,
                             idx.cast("double").alias(LABEL_INDEX,
                                                       metadata={"ml_attr": {"type": "nominal",
                                                                             "vals": order}})))
    # What the stages without a fit make is persisted, so the text is tokenised
    # a single time for the encoder's fit and the classifier's iterations.
    ready = list(takewhile(lambda stage: isinstance(stage, Transformer), stages))
    # A table stored as one row group would else be encoded by a single task.
    source = labelled.repartition(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hashed = PipelineModel(ready).transform(source)
    hashed = (hashed.select(S.FEATURES if S.FEATURES in hashed.columns else S.TF, LABEL_INDEX)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rest = Pipeline(stages=stages[len(ready):]).fit(hashed)
        # Each step of the training sends a result for every partition to the driver, so there are no more than cores.
        cores = train.sparkSession.sparkContext.defaultParallelism
        features = rest.transform(hashed).select(S.FEATURES, LABEL_INDEX).coalesce(cores)
        fitted = [_classifier(variant, k).fit(features) for variant in specs]
    finally:
        hashed.unpersist()
    encoder_model = PipelineModel([*ready, *rest.stages])
    return [_assemble(encoder_model, clf, variant) for clf, variant in zip(fitted, specs)]


def _assemble(encoder_model: PipelineModel, clf, spec: ModelSpec) -> TrainedModel:
    """The whole classifier: fitted encoder, fitted ``clf`` and the decoder of its scores."""
    history: list[float] = []
    if spec.backend in ("logreg", "mlp") and getattr(clf, "hasSummary", False):
        summary = clf.summary() if callable(clf.summary) else clf.summary
        history = list(summary.objectiveHistory)
    decoder = S.ScoreDecoder(labels=spec.class_order, fingerprint=spec.encoder.fingerprint,
                             modelName=spec.model_name, task=spec.task,
                             lossHistory=[float(v) for v in history])
    if spec.threshold is not None and spec.threshold_label is not None:
        decoder._set(threshold=float(spec.threshold), thresholdLabel=spec.threshold_label)
    return TrainedModel(PipelineModel(stages=[*encoder_model.stages, clf, decoder]), spec, history)


def decoder_of(model: PipelineModel) -> S.ScoreDecoder:
    last = model.stages[-1]
    if not isinstance(last, S.ScoreDecoder):
        raise ValueError("not a tessera classifier: its last stage is not a ScoreDecoder")
    return last


def save_classifier(model: PipelineModel, path: str) -> None:
    """Save the whole fitted pipeline (encoder, classifier, labels, threshold), overwriting."""
    model.write().overwrite().save(path)


def load_classifier(path: str, expected_fingerprint: str | None = None) -> PipelineModel:
    """Load a saved classifier; refuse one fitted on a different encoder."""
    model = PipelineModel.load(path)
    found = decoder_of(model).get("fingerprint")
    if expected_fingerprint is not None and found != expected_fingerprint:
        raise FingerprintMismatch(
            f"model at {path} was fitted on encoder {found!r}, expected {expected_fingerprint!r}")
    return model


def bind(model: PipelineModel, text_col: str, skip: str = "blank") -> PipelineModel:
    """A copy of ``model`` reading ``text_col``; ``skip`` is 'blank' or 'empty'."""
    first = model.stages[0]
    if not isinstance(first, S.TextInput):
        raise ValueError("not a tessera classifier: its first stage is not a TextInput")
    bound = S.TextInput(inputCol=text_col, skip=skip)
    return PipelineModel(stages=[bound] + list(model.stages[1:]))


def score(df: DataFrame, model: PipelineModel, text_col: str, skip: str = "blank") -> DataFrame:
    """Append raw_prediction, confidence, prediction and probs to every row.

    Rows without text (per ``skip``) keep a null prediction.  Scoring is a
    narrow, shuffle-free transformation; the model's weights travel to the
    tasks inside the plan.
    """
    return bind(model, text_col, skip).transform(df)


def _shared_prefix(models: list[PipelineModel]) -> int | None:
    """How many leading encoder stages (after TextInput) all models share, if the
    tokenizer and hashing stages are configured identically; else None."""
    from pyspark.ml.feature import HashingTF, RegexTokenizer

    def key(m: PipelineModel):
        tok, tf = m.stages[1], m.stages[2]
        if not (isinstance(tok, RegexTokenizer) and isinstance(tf, HashingTF)):
            return None
        return (tok.getPattern(), tok.getGaps(), tok.getToLowercase(), tok.getMinTokenLength(),
                tf.getNumFeatures(), tf.getBinary())
    keys = {key(m) for m in models}
    return 3 if len(keys) == 1 and None not in keys else None


def score_by_all(df: DataFrame, models: dict[str, PipelineModel], text_col: str,
                 skip: str = "blank") -> DataFrame:
    """Append each model's prediction for every row, in a column named by its key in ``models``.

    Rows are tokenised and hashed once if all models share those stages.
    """
    if _shared_prefix(list(models.values())) is None:
        for name, model in models.items():
            df = score(df, model, text_col, skip).select(*df.columns, F.col("prediction").alias(name))
        return df
    cur = _apply_all(df, models, text_col, skip)
    return cur.select(*df.columns, *[F.col(f"_m{i}_prediction").alias(name) for i, name in enumerate(models)])


def _apply_all(df: DataFrame, models: dict[str, PipelineModel], text_col: str, skip: str) -> DataFrame:
    """Append the outputs of all models, which share their tokenizer and hashing stages, as _m0_prediction and so on."""
    first = next(iter(models.values()))
    cur = PipelineModel(stages=[S.TextInput(inputCol=text_col, skip=skip), *first.stages[1:3]]).transform(df)
    for i, model in enumerate(models.values()):
        applied = PipelineModel(stages=model.stages[3:-1]).transform(cur)
        cur = applied.select(*cur.columns, *[e.alias(f"_m{i}_{k}") for k, e in decoder_of(model).decode().items()])
    return cur


def score_by_key(df: DataFrame, models: dict[str, PipelineModel], key_col: str, text_col: str,
                 skip: str = "blank") -> DataFrame:
    """Score each row with the model named by its ``key_col`` value, in one pass.

    Rows are tokenised and hashed once (all models share those stages); each
    model then applies only its own IDF weights, normaliser, classifier and
    decoder, and the row's key picks the result.  Rows whose key has no
    model get null predictions.  Appends raw_prediction, confidence,
    prediction, probs and scores.
    """
    names = list(models)
    if _shared_prefix([models[n] for n in names]) is None:
        parts = [score(df.where(F.col(key_col) == n), models[n], text_col, skip) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    outputs = ["raw_prediction", "confidence", "prediction", "probs", "scores"]
    cur = _apply_all(df, models, text_col, skip)
    key = F.col(key_col)
    picked = []
    for k in outputs:
        expr = None
        for i, n in enumerate(names):
            branch = F.col(f"_m{i}_{k}")
            expr = F.when(key == n, branch) if expr is None else expr.when(key == n, branch)
        picked.append(expr.alias(k))
    return cur.select(*df.columns, *picked)
