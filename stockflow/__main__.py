"""Run one named job from the command line.

    python -m stockflow JOB TABLES_DIR [--output PATH] [--format parquet|csv|json] [--show N]

Without ``--output`` the first rows are printed.  ``python -m stockflow --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stockflow import jobs


def available_jobs() -> dict:
    """Every public job function of ``stockflow.jobs`` by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list:
        for name, fn in sorted(names.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in names or not args.tables_dir:
        parser.error("give a job name (see --list) and the tables folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stockflow-{args.job}").getOrCreate()
    result = names[args.job](spark, args.tables_dir)
    if args.output:
        result.write.format(args.format).mode("errorifexists").save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
