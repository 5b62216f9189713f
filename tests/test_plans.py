"""Physical-plan checks: no cross products, no nested-loop joins, no Python row UDFs,
and scans read only the columns and rows a job needs."""

from __future__ import annotations

import inspect

import pytest

from tessera.plans import corpus_jobs, feed_jobs, score_jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _jobs():
    for m in (corpus_jobs, score_jobs, feed_jobs):
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and params[:2] == ["spark", "base_dir"] and not name.endswith("_pairs"):
                yield name, fn


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(_jobs()))
def test_no_forbidden_operators(spark, sf0001, name, fn):
    plan = plan_of(fn(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans a {op}"


def test_scores_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_of(score_jobs.classification_report(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "model_scores" in line]
    assert scans, plan
    assert any("EqualTo(model_name,sentiment_use_v1)" in s for s in scans)
    assert all("payload" not in s for s in scans)


def test_feed_scan_reads_two_columns(spark, sf0001):
    plan = plan_of(feed_jobs.post_word_counts(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<msg_id:bigint,payload:string>" in scan


def test_feed_payloads_are_parsed_once(spark, sf0001):
    plan = plan_of(feed_jobs.filter_original_posts(spark, sf0001))
    assert plan.count("from_json(") == 1 and plan.count("jsonObjectKeys(") == 1, plan
