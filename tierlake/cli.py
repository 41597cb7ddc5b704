"""Command line: run one of the ready-made jobs and save or show its result.

    python -m tierlake list
    python -m tierlake run daily_tier_totals /data/shop --out /data/reports/daily
    python -m tierlake run key_filter /data/shop --show 20

Jobs that write datasets of their own (offloads, archives, compaction,
streams) write below ``--work`` or, when it is not given, the folder the
session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans import joins, kv, landing, lifecycle, reads, reports, retention, tiers
from tierlake.session import build_session
from tierlake.streaming import jobs as streams

_MODULES = (reads, reports, retention, joins, landing, lifecycle, tiers, kv, streams)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job ``name(spark, data_dir) -> DataFrame`` of the plan modules."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and fn.__annotations__.get("return") in ("DataFrame", DataFrame):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result here (Parquet, a new path)")
    run.add_argument("--show", type=int, default=0, help="print up to this many rows")
    run.add_argument("--work", help="shared folder for the job's own files (checkpoints, outputs)")
    run.add_argument("--master", help="Spark master; default: from the environment")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(f"tierlake {args.job}", master=args.master)
    if args.work:
        spark.sparkContext.setCheckpointDir(args.work)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
