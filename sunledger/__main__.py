"""Run one job and write its result: ``python -m sunledger run <job> --data <dir> --out <path>``.

``python -m sunledger list`` prints the job names.  Under ``spark-submit``
the session takes the cluster's settings; locally pass ``--master local[8]``.
"""

from __future__ import annotations

import argparse
import sys

from sunledger.jobs import catalogue
from sunledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the named job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="sunledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m sunledger list'")
    spark = build_session(master=args.master, app_name=f"sunledger-{args.job}")
    result = jobs[args.job](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("compression", "gzip").csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
