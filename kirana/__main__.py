"""Command line: run one report or job over a folder of shop tables.

    python -m kirana --list
    python -m kirana <name> <tables folder> [--show N] [--out FOLDER]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kirana import entrypoints
from kirana.session import build_session


def available() -> dict:
    return {name[len("run_"):]: fn for name, fn in vars(entrypoints).items()
            if name.startswith("run_") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kirana", description=__doc__)
    parser.add_argument("name", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="new folder for the result, or for all outputs of a job, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the available reports and jobs")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.name:
        print("\n".join(sorted(jobs)))
        return 0
    if args.name not in jobs or not args.tables:
        parser.error(f"unknown name {args.name!r} or missing tables folder")
    spark = build_session()
    job = jobs[args.name]
    if args.out and "out" in inspect.signature(job).parameters:
        df = job(spark, args.tables, args.out)
    else:
        df = job(spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
