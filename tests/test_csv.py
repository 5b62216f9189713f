"""Header CSV folders keep every value and fail on a missing column."""

from __future__ import annotations

import pytest

from tessera.sources.csv import read_csv_folder, read_labeled_csv, write_csv_folder
from tessera.sources.tables import MissingColumnError

ROWS = [("1", 'a,b "q"\nline2\r\nx', "positive"), ("2", None, "negative"), ("3", "", "x"),
        ("4", "  outer  ", "é ünï"), ("5", "<br />tail\n", None), ("6", '""', " ")]


def test_round_trip_is_lossless(spark, tmp_dir):
    df = spark.createDataFrame(ROWS, "review_id string, text string, label string")
    write_csv_folder(df.repartition(3), f"{tmp_dir}/csv")
    back = read_labeled_csv(spark, f"{tmp_dir}/csv", expected_rows=len(ROWS))
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)


def test_missing_text_column_is_named(spark, tmp_dir):
    df = spark.createDataFrame([("1", "x")], "review_id string, body string")
    write_csv_folder(df, f"{tmp_dir}/csv")
    with pytest.raises(MissingColumnError, match="text"):
        read_labeled_csv(spark, f"{tmp_dir}/csv")


def test_row_count_mismatch_fails(spark, tmp_dir):
    df = spark.createDataFrame([("1", "x", "positive")], "review_id string, text string, label string")
    write_csv_folder(df, f"{tmp_dir}/csv")
    with pytest.raises(ValueError, match="rows"):
        read_labeled_csv(spark, f"{tmp_dir}/csv", expected_rows=2)
    assert read_csv_folder(spark, f"{tmp_dir}/csv").count() == 1
