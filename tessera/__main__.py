"""Command line: list the jobs or run one over a folder of tables.

    python -m tessera list
    python -m tessera run classification_report /data/tables --show 20
    python -m tessera run score_review_table /data/tables --out /data/out/scored --master local[8]

Jobs are the functions of ``tessera.plans`` and ``tessera.streaming``
that take ``(spark, base_dir)``.
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import corpus_jobs, deployment_jobs, feed_jobs, model_jobs, score_jobs, summary_jobs
from tessera.streaming import activity_jobs
from tessera.streaming import jobs as stream_jobs

MODULES = [corpus_jobs, score_jobs, feed_jobs, model_jobs, deployment_jobs, summary_jobs,
           stream_jobs, activity_jobs]


def jobs() -> dict:
    """Job name -> function, for every public ``(spark, base_dir)`` function."""
    found = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == m.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"] and not name.endswith("_pairs")
                    and name not in ("train_named", "load_named", "task_models", "train_split")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="also write the result as parquet here")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m tessera list'")
    from tessera.session import build_session
    spark = build_session(args.master)
    result = table[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
