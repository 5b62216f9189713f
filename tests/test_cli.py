"""The command line lists and runs jobs."""

from __future__ import annotations

from tessera.__main__ import jobs, main


def test_lists_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "classification_report" in out and "stream_clean_posts" in out
    assert "train_named" not in jobs() and len(jobs()) >= 70


def test_runs_a_job(spark, sf0001, tmp_dir, capsys):
    main(["run", "word_counts", sf0001, "--show", "3", "--out", f"{tmp_dir}/wc"])
    assert "word" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_dir}/wc").count() > 0
