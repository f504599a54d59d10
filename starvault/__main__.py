"""Run one job over a folder of the store's tables.

    python -m starvault job_star_refresh /data/store
    python -m starvault mart_sales_by_customer /data/store --out /data/marts/by_customer

Without ``--out`` the first rows of the result are shown; with it the result is written
as Parquet. ``python -m starvault --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starvault.queries import bronze, star, streams, tables, vault


def jobs() -> dict:
    found = {}
    for module in (star, vault, bronze, tables, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "root"] and optional_rest:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starvault", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:34s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starvault-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
