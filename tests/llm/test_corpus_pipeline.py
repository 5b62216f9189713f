"""Stages of the corpus pipeline on small rows; all texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tessera.llm.storage import noted_tables, stored
from tessera.sources.tables import empty_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    make = random.Random(seed)
    return " ".join("".join(make.choices("abcdefgh", k=make.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], SCHEMA)


def test_one_copy_of_repeated_text_stays(spark):
    shared = prose(1)
    rows = [(7, f"{shared} {prose(2, 9)}"), (3, f"{prose(3, 9)} {shared}"), (None, shared), (9, shared), (5, prose(4))]
    out = {r.doc_id: r.text for r in corpus_pipeline.strip_repeated_text(spark, table(spark, rows), "").collect()}
    assert out == {3: rows[1][1], 5: rows[4][1], 7: f" {prose(2, 9)}"}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = (prose(seed) for seed in range(10, 14))
    rows = [(1, a), (1, a), (4, a), (None, a), (4, b), (None, c), (None, c), (8, d), (None, d), (8, None), (9, "")]
    docs = table(spark, rows)
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    want = Counter([(1, a), (4, b), (None, c), (8, d), (8, None)])
    assert once.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in once.collect()) == want
    stripped = corpus_pipeline.strip_repeated_text(spark, once, "").collect()
    assert Counter((r.doc_id, r.text or None) for r in stripped) == want


def test_leaks_are_dropped_by_text(spark, tmp_path):
    item = prose(20, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{prose(21)} {item}"), (1, prose(22)), (None, item), (None, prose(23)), (2, None)]
    out = corpus_pipeline.drop_benchmark_leaks(spark, table(spark, rows), str(tmp_path)).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter([rows[1], rows[3], rows[4]])


def test_documents_stay_if_no_language_is_labelled(spark):
    rows = [(1, prose(30)), (2, "12 !?"), (3, None), (None, prose(31))]
    out = corpus_pipeline.keep_known_languages(spark, table(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter([rows[0], rows[3]])


def test_whole_pipeline_over_odd_rows(spark, tmp_path, monkeypatch):
    from tessera.llm.sentence_pieces import decode_pieces, read_model

    rows = [(i, prose(100 + i), "en" if i % 2 else None, "web", None, 7, -i) for i in range(30)]
    item = prose(200, 40)
    rows += [(40, rows[3][1], "en", None, 1, 0, 0), (41, f"{prose(50)} {item}", "en", "web", 1, 0, 0),
             (None, None, None, None, None, None, None), (42, "", "en", "web", 0, 0, 0), (43, "?!", "en", "web", 2, 0, 0)]
    schema = f"{SCHEMA}, text_hash int, place int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    with noted_tables() as made:
        stored(spark.range(3), "other")
    with monkeypatch.context() as patch:
        written = []
        patch.setattr(corpus_pipeline, "empty_table", lambda spark, path: (written.append(path), empty_table(spark, path)))
        out = corpus_pipeline.run(spark, str(tmp_path))
    assert spark.read.parquet(*made).count() == 3 and len(written) == len(set(written)) > 4
    assert all(spark.read.parquet(path).isEmpty() for path in written)
    texts = decode_pieces(out.select("doc_id", "piece_ids"), read_model()).collect()
    assert {row.doc_id: row.text for row in texts} == {row[0]: row[1] for row in rows[:30]}
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.where("doc_id between 0 and 29 and (text_hash != 7 or place != -doc_id)").isEmpty()


def test_whole_pipeline_over_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
