"""Command line: run one job over a folder of raw tables.

    spark-submit -m terracarbon list
    spark-submit -m terracarbon run landscape_inventory --root s3a://bucket/tables --show 20
    python -m terracarbon run carbon_rasters --root /data/tables --write /data/out/rasters

Jobs are the ``run_<name>`` functions of ``terracarbon.jobs``.  The Spark
session comes from the launcher's configuration; a job's published tables
go below ``terracarbon.output.dir`` or ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = ("inventory", "baseline", "maps", "reports", "survey", "estimates")


def available() -> dict[str, Callable]:
    """Every job by name, found as ``run_<name>`` in the job modules."""
    jobs: dict[str, Callable] = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"terracarbon.jobs.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name[len("run_"):]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="terracarbon", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding one Parquet table per raw table")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--write", help="also write the result as Parquet to this new folder (must not exist)")
    args = parser.parse_args(argv)

    jobs = available()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; run 'list' to see the jobs")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"terracarbon-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
