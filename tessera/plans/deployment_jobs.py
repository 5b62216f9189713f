"""Jobs that keep deployed models and their stored scorings up to date."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import has_text, normalise_label
from tessera.ml.batch_encoder import Encoder, encode_texts, hashed_word_encoder
from tessera.ml.catalog import lookup_model
from tessera.ml.classifier import (ModelSpec, decoder_of, load_classifier, save_classifier, score, score_by_key,
                                   train_classifier, train_variants)
from tessera.ml.vectors import VectorSpec, score_vectors
from tessera.operators import scores as SC
from tessera.operators.corpus import SENTIMENT_LABELS
from tessera.plans import model_jobs as M
from tessera.plans.common import quarantine, table, write_parquet
from tessera.plans.score_jobs import SCORE_COLUMNS, V1_MODELS, expected_scorings
from tessera.session import job_dir, model_store
from tessera.sources.csv import read_text_csv
from tessera.sources.tables import require_columns

SENTENCE_VECTORS = VectorSpec("sentence_encoder_512", 512)


def train_on_sentence_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the sentiment model on an outside encoder's vectors, save it, and label the held-out reviews.

    Reviews without a usable vector are set aside.
    """
    reviews = table(spark, base_dir, "review_corpus", ["review_id", "label", "split"])
    reviews = reviews.withColumn("label", normalise_label("label")).where(F.col("label").isin(SENTIMENT_LABELS))
    vectors = table(spark, base_dir, "review_vectors", ["review_id", "encoder", "vector"])
    usable = vectors.where(SENTENCE_VECTORS.usable())
    quarantine(spark, "train_on_sentence_vectors",
               reviews.join(usable, "review_id", "left_anti").withColumn("reason", F.lit("no_usable_vector")))
    examples = reviews.join(usable, "review_id")
    spec = ModelSpec("sentiment_on_sentence_vectors", "sentiment", SENTIMENT_LABELS, threshold=0.6,
                     threshold_label="neutral", encoder=SENTENCE_VECTORS)
    path = f"{model_store(spark, base_dir)}/{spec.model_name}"
    save_classifier(train_classifier(examples.where("split = 'train'"), "vector", "label", spec).model, path)
    model = load_classifier(path, SENTENCE_VECTORS.fingerprint)
    return (score_vectors(examples.where("split = 'test'"), model)
            .select("review_id", "label", "prediction", "confidence"))


def train_with_own_encoder(spark: SparkSession, base_dir: str, load: Callable[[], Encoder] = hashed_word_encoder,
                           encoder: VectorSpec = VectorSpec("hashed_words", 512)) -> DataFrame:
    """Encode the reviews with the encoder that ``load`` gives, train the sentiment model on the vectors, save and
    reload it, and label the held-out reviews.

    The vectors are stored once, so training doesn't encode again.
    """
    train, test, text_col, label_col = M.train_split(spark, base_dir, "sentiment", "train_with_own_encoder")
    columns = ["review_id", text_col, F.col(label_col).alias("label")]
    both = (train.select(*columns, F.lit(False).alias("held_out"))
            .unionByName(test.select(*columns, F.lit(True).alias("held_out"))))
    examples = write_parquet(encode_texts(both, load, encoder, text_col).drop(text_col),
                             f"{job_dir(spark, 'train_with_own_encoder')}/vectors")
    spec = ModelSpec(f"sentiment_on_{encoder.name}", "sentiment", SENTIMENT_LABELS, threshold=0.6,
                     threshold_label="neutral", encoder=encoder)
    path = f"{model_store(spark, base_dir)}/{spec.model_name}"
    save_classifier(train_classifier(examples.where("not held_out"), "vector", "label", spec).model, path)
    return (score_vectors(examples.where("held_out"), load_classifier(path, encoder.fingerprint))
            .select("review_id", "label", "vector", "prediction", "confidence"))


def retrain_and_promote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain the sentiment and news models; each replaces the deployed one only if it is more accurate.

    Both are judged by their top labels on the held-out rows that the deployed model has scored.
    """
    catalog = table(spark, base_dir, "model_catalog")
    rows = []
    for task in ("sentiment", "news"):
        name, id_col = V1_MODELS[task], M.TASK_TEXT[task][1]
        train, test, text_col, label_col = M.train_split(spark, base_dir, task, "retrain_and_promote")
        model = train_classifier(train, text_col, label_col, M.catalog_spec(lookup_model(catalog, name=name))).model
        scores = table(spark, base_dir, "model_scores", SCORE_COLUMNS)
        deployed = (SC.latest_model_scores(scores, catalog, [name]).where(F.col("task") == task)
                    .select(F.col("doc_id").alias(id_col), F.col("raw_prediction").alias("deployed")))
        judged = score(test.select(id_col, text_col, F.col(label_col).alias("truth")).join(deployed, id_col),
                       model, text_col)
        n, old, new = judged.agg(F.count("*"), *[F.avg(F.coalesce(F.col(c) == F.col("truth"), F.lit(False)).cast("int"))
                                                 for c in ("deployed", "raw_prediction")]).first()
        promoted = n > 0 and new > old
        if promoted:
            save_classifier(model, f"{model_store(spark, base_dir)}/{name}")
        rows.append((task, name, n, old, new, promoted))
    return spark.createDataFrame(rows, "task string, model_name string, evaluated long, deployed_accuracy double, "
                                       "new_accuracy double, promoted boolean")


def validation_hits(examples: DataFrame, specs: list[ModelSpec], folds: int) -> DataFrame:
    """(variant, rows, hits): how many examples each spec gets right when trained on the other folds.

    ``examples`` has columns text and truth.  Equal texts are in the same fold,
    so no model is judged by a text that it was trained on.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    judged = []
    for own in range(folds):
        for variant, trained in enumerate(train_variants(examples.where(fold != own), "text", "truth", specs)):
            hit = F.coalesce(F.col("raw_prediction") == F.col("truth"), F.lit(False))
            judged.append(score(examples.where(fold == own), trained.model, "text")
                          .select(F.lit(variant).alias("variant"), hit.alias("hit")))
    return reduce(DataFrame.unionByName, judged).groupBy("variant").agg(F.count("*").alias("rows"),
                                                                        F.count_if("hit").alias("hits"))


def choose_training_rounds(spark: SparkSession, base_dir: str, rounds: tuple[int, ...] = (5, 30),
                           folds: int = 3) -> DataFrame:
    """Find by cross-validation how long the sentiment and news models should train, and save one trained so.

    On a tie the shorter training wins.  Held-out rows only judge the final
    model, which is saved beside the deployed one and doesn't replace it.
    """
    catalog = table(spark, base_dir, "model_catalog")
    results = []
    for task in ("sentiment", "news"):
        train, test, text_col, label_col = M.train_split(spark, base_dir, task, "choose_training_rounds")
        columns = [F.col(text_col).alias("text"), F.col(label_col).alias("truth")]
        examples = write_parquet(train.select(columns), f"{job_dir(spark, 'choose_training_rounds')}/{task}")
        spec = M.catalog_spec(lookup_model(catalog, name=V1_MODELS[task]))
        spec = replace(spec, model_name=f"{spec.model_name}_chosen_rounds")
        specs = [replace(spec, max_iter=n) for n in sorted(rounds)]
        found = {row["variant"]: row for row in validation_hits(examples, specs, folds).collect()}
        best = max(found, key=lambda variant: (found[variant]["hits"], -variant))
        path = f"{model_store(spark, base_dir)}/{spec.model_name}"
        save_classifier(train_classifier(examples, "text", "truth", specs[best]).model, path)
        scored = score(test.select(columns), load_classifier(path, spec.encoder.fingerprint), "text")
        right = F.coalesce(F.col("raw_prediction") == F.col("truth"), F.lit(False))
        accuracy = scored.agg(F.avg(right.cast("int"))).first()[0]
        results += [(task, specs[variant].max_iter, row["rows"], row["hits"] / row["rows"], variant == best,
                     accuracy if variant == best else None) for variant, row in sorted(found.items())]
    return spark.createDataFrame(results, "task string, rounds int, validation_rows long, validation_accuracy double, "
                                          "chosen boolean, test_accuracy double")


def score_backlog(spark: SparkSession, base_dir: str, new_scores: str | None = None) -> DataFrame:
    """A current prediction for every document that should have one; those without are scored now.

    New scorings are added to the folder ``new_scores`` in the form of
    model_scores, one subfolder for each run.  Those of earlier runs count as
    stored, so a rerun scores only what is still missing.
    """
    new_scores = new_scores or job_dir(spark, "score_backlog")
    catalog = table(spark, base_dir, "model_catalog")
    models = {task: M.load_named(spark, base_dir, model_name=name)[0] for task, name in V1_MODELS.items()}
    stored = table(spark, base_dir, "model_scores", SCORE_COLUMNS)
    try:
        stored = stored.unionByName(spark.read.schema(stored.schema).parquet(new_scores).select(SCORE_COLUMNS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    key = ["task", "doc_id", "model_name"]
    current = SC.latest_model_scores(stored, catalog, list(V1_MODELS.values()))
    expected = expected_scorings(spark, base_dir)
    missing = expected.where(has_text("text")).join(current, key, "left_anti")
    labels = F.create_map(*[x for task, model in models.items()
                            for x in (F.lit(task), F.array(*map(F.lit, decoder_of(model).get("labels"))))])
    # The id follows from the document and model, so a task that runs twice gives the same scoring.
    scored = score_by_key(missing, models, "task", "text").select(
        F.shiftrightunsigned(F.xxhash64(*key), 1).alias("score_id"), *key, labels[F.col("task")].alias("labels"),
        "probs", F.current_timestamp().alias("scored_at"))
    run = f"{new_scores}/run={uuid.uuid4().hex}"
    scored.select(SCORE_COLUMNS).write.parquet(run)
    added = SC.latest_model_scores(spark.read.schema(stored.schema).parquet(run), catalog)
    known = (current.withColumn("newly_scored", F.lit(False))
             .unionByName(added.withColumn("newly_scored", F.lit(True))))
    return (expected.drop("text").join(known, key, "left")
            .select(*key, "prediction", "confidence", F.coalesce("newly_scored", F.lit(False)).alias("newly_scored")))


def score_uploaded_csv(spark: SparkSession, uploads: dict[str, str], base_dir: str) -> DataFrame:
    """Score uploaded header CSV files, given by task, with each task's saved model.

    Each task's texts and labels are written as CSV; the result is what those files hold.
    """
    parts = []
    for task, path in uploads.items():
        _, id_col, text_col = M.TASK_TEXT[task]
        upload = read_text_csv(spark, path, text_col)
        require_columns(upload, [id_col], path)
        model, _ = M.load_named(spark, base_dir, task=task)
        scored = M.score_table(upload, model, id_col, text_col).select(
            F.lit(task).alias("task"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
            "prediction", "confidence")
        parts.append(M.scored_folder(spark, f"score_uploaded_csv-{task}", scored, csv=True))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
