"""Command line: ``python -m supplyspark JOB SOURCE_DIR [--rows N]``.

Runs one job on a folder of raw extracts and prints its result. ``--list``
prints the job names.
"""

from __future__ import annotations

import argparse

from supplyspark.jobs import JOBS
from supplyspark.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m supplyspark", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding raw_<table>.parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    spark = local_session()
    JOBS[args.job](spark, args.source_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
