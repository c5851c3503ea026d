"""Run one job from the command line.

    python -m adtally hourly_metrics --root /data/tables --out /data/out/hourly_metrics
    python -m adtally --list

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse

from adtally.catalog import JOBS
from adtally.session import builder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adtally", description="Run one adtally job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--root", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}")
    if not args.root:
        parser.error("--root is required")
    spark = builder(app=f"adtally-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
