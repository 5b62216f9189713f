"""Merging scorings into the keyed table is idempotent and order-free."""

from __future__ import annotations

import datetime as dt
import random


from tessera.operators.upsert import KeyedTable, newest_per_key

SCHEMA = ("task string, doc_id long, model_name string, score_id long, scored_at timestamp, "
          "prediction string, confidence double")


def _rows():
    t = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(60):
        rows.append(("sentiment", i % 10, "m", 100 + i, t + dt.timedelta(hours=i % 5),
                     "positive" if i % 3 else "negative", 0.5 + (i % 5) / 10))
    rows.append(("sentiment", 1, "m", 999, t + dt.timedelta(hours=4), "neutral", 0.55))
    return rows


def test_any_order_and_repeats_give_the_latest(spark, tmp_dir):
    rows = _rows()
    all_rows = spark.createDataFrame(rows, SCHEMA)
    want = sorted(tuple(r) for r in newest_per_key(all_rows).collect())
    batches = [rows[i::4] for i in range(4)]
    for seed in (1, 2):
        random.Random(seed).shuffle(batches)
        table = KeyedTable(spark, f"{tmp_dir}/t{seed}")
        for b in batches + [batches[0]]:
            current = table.merge(spark.createDataFrame(b, SCHEMA))
        got = sorted(tuple(r) for r in current.select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect())
        assert got == want
    one = [r for r in want if r[1] == 1][0]
    assert one[3] == 999


def test_reopened_table_continues_from_last_version(spark, tmp_dir):
    rows = _rows()
    first = KeyedTable(spark, f"{tmp_dir}/t")
    first.merge(spark.createDataFrame(rows[:30], SCHEMA))
    again = KeyedTable(spark, f"{tmp_dir}/t")
    assert again.version == 1
    current = again.merge(spark.createDataFrame(rows[30:], SCHEMA))
    want = newest_per_key(spark.createDataFrame(rows, SCHEMA))
    assert current.exceptAll(want.select(*current.columns)).count() == 0
    assert again.version == 2


def test_half_written_version_is_ignored(spark, tmp_dir):
    rows = _rows()[:1]
    table = KeyedTable(spark, f"{tmp_dir}/t")
    want = table.merge(spark.createDataFrame(rows, SCHEMA)).collect()
    spark.createDataFrame(rows * 3, SCHEMA).write.parquet(f"{tmp_dir}/t/v={table.version + 1:06d}")
    again = KeyedTable(spark, f"{tmp_dir}/t")
    assert again.version == table.version and again.current().collect() == want


def test_space_of_old_versions_is_freed(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/t")
    for row in _rows()[:4]:
        table.merge(spark.createDataFrame([row], SCHEMA))
    assert [spark.read.parquet(f"{tmp_dir}/t/v={i:06d}").count() for i in (1, 2, 3, 4)] == [0, 0, 3, 4]
    assert KeyedTable(spark, f"{tmp_dir}/t").current().count() == 4
