"""Run one report from the command line.

    python -m encore REPORT FOLDER [--out PATH] [--show N] [--master URL]

REPORT is a function name in encore.plans.reports (see `--list`); FOLDER
holds the store tables as <table>.parquet. With --out the result is written
as Parquet, otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from encore.plans import reports
from encore.session import build_session


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    )


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    p.add_argument("report", nargs="?")
    p.add_argument("folder", nargs="?")
    p.add_argument("--out", help="write the result as Parquet to this path")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--master", default=None, help="Spark master; default: the environment's")
    p.add_argument("--list", action="store_true", help="list the reports")
    args = p.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(available()))
        return 0
    if args.report not in available() or not args.folder:
        p.error(f"unknown report {args.report!r} or missing folder")
    spark = build_session(args.master) if args.master else build_session()
    df = getattr(reports, args.report)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
