"""Run one job over a folder of Parquet tables and print or save its result.

    python -m quarry pricing_summary /data/tables
    python -m quarry revenue_rollup /data/tables --out /data/reports/revenue_rollup
    python -m quarry --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    catalogue = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(catalogue.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in catalogue or not args.folder:
        parser.error("give a job from --list and a folder")
    from quarry.session import build_session

    spark = build_session()
    result = catalogue[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
