"""Every job with expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import data_root, diff, duck_for, duck_rows, spark_rows
from tessera.oracles import oracle_queries
from tessera.plans import corpus_jobs, feed_jobs, model_jobs, score_jobs
from tessera.streaming import activity_jobs
from tessera.streaming import jobs as stream_jobs

MODULES = [corpus_jobs, score_jobs, feed_jobs, model_jobs, stream_jobs, activity_jobs]


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    return None


CASES = [n for n in sorted(oracle_queries()) if job(n) is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, name, scale):
    if not (data_root() / scale).exists():
        pytest.skip(f"no {scale} tables")
    base = str(data_root() / scale)
    got_cols, got = spark_rows(job(name)(spark, base))
    want_cols, want = duck_rows(duck_for(base), oracle_queries()[name])
    assert got_cols == want_cols
    assert got == want, diff(got, want)
