"""Command line: run one analysis on a store folder and show or save the result.

    python -m tillroll <analysis> <data_dir> [--show N] [--out folder] [--master local[*]]
    python -m tillroll --list
"""

from __future__ import annotations

import argparse

from tillroll.plans import jobs
from tillroll.session import build_session
from tillroll.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a store analysis on Spark.")
    parser.add_argument("analysis", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the analyses")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.list or not args.analysis:
        print("\n".join(jobs.names()))
        return
    spark = build_session(args.master)
    result = getattr(jobs, args.analysis)(spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
