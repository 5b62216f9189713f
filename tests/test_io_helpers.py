"""Upload, export and annotation helpers."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.scores import first_label
from tessera.operators.corpus import assemble_documents
from tessera.operators.scores import explode_predictions, nested_predictions
from tessera.sources.csv import read_csv_folder, read_text_csv, write_csv_folder, write_predictions_csv
from tessera.sources.tables import MissingColumnError, texts_to_frame


def test_texts_to_frame_from_list_and_pandas(spark):
    assert [r["text"] for r in texts_to_frame(spark, ["a", None, ""]).collect()] == ["a", None, ""]
    pdf = pd.DataFrame({"description": ["x", "y"], "other": [1, 2]})
    df = texts_to_frame(spark, pdf, "description")
    assert df.columns == ["description"] and df.count() == 2


def test_read_text_csv_names_missing_column(spark, tmp_dir):
    write_csv_folder(spark.createDataFrame([("1", "hello")], "id string, body string"), f"{tmp_dir}/up")
    with pytest.raises(MissingColumnError, match="description"):
        read_text_csv(spark, f"{tmp_dir}/up", "description")
    assert read_text_csv(spark, f"{tmp_dir}/up", "body").count() == 1


def test_nested_export_reads_back_as_json(spark, tmp_dir):
    df = spark.createDataFrame([(1, "good", 0.9, {"negative": 0.1, "positive": 0.9})],
                               "id long, prediction string, confidence double, scores map<string,double>")
    write_predictions_csv(nested_predictions(df), f"{tmp_dir}/out")
    back = read_csv_folder(spark, f"{tmp_dir}/out").first()
    assert back["scores"] == '{"negative":0.1,"positive":0.9}'
    assert back["class"].startswith('[{"result":"good"')


def test_first_label_and_explode(spark):
    df = spark.createDataFrame([(1, "Fine text")], "review_id long, text string")
    docs = assemble_documents(df)
    assert docs.first()["document"][0]["end"] == 8
    with_class = docs.withColumn("class", F.array(F.struct(F.lit("positive").alias("result"))))
    assert with_class.select(first_label("class.result")).first()[0] == "positive"
    assert with_class.select(first_label(F.array().cast("array<string>"))).first()[0] is None
    rows = explode_predictions(with_class, keep=["review_id"]).collect()
    assert [(r["review_id"], r["prediction"], r["text"]) for r in rows] == [(1, "positive", "Fine text")]
