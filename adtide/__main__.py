"""Command line: run one job over a folder of tables.

    python -m adtide list
    python -m adtide location_kpi_report /data/adlog --show 20
    python -m adtide device_user_profiles /data/adlog --output /data/out/profiles

The session comes from ``SparkSession.builder`` (configure it with
``spark-submit`` options or ``SPARK_*`` settings as usual).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from adtide.plans import activity, geo, identity, ingest, models, profiles, reports, streaming, tagging

JOB_MODULES = [reports, ingest, tagging, geo, identity, profiles, activity, streaming, models]


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtide", description="Run an ad-log job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"adtide-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
