"""Command line: list the jobs, or run one over a folder of input tables.

    python -m sonicat list
    python -m sonicat run top_artist_cities /data/catalogue --show 20
    python -m sonicat run flat_catalogue_build /data/catalogue --master yarn
    python -m sonicat run shared_urls /data/catalogue --out /warehouse/shared_urls
"""

from __future__ import annotations

import argparse

from sonicat.jobs import all_jobs
from sonicat.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sonicat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source", help="folder holding <table>.parquet inputs")
    run.add_argument("--master", help="Spark master (default: the one spark-submit names, else this machine)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m sonicat list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    status = main()
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        active.stop()
    raise SystemExit(status)
