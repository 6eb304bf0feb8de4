"""Command line: run one job over a folder of raw tables and keep its result.

    python -m cohortlens cohort_retention /data/raw /data/reports --as-of 2024-06-30
    python -m cohortlens publish_reports /data/raw /data/published --as-of 2024-05-31 --as-of 2024-06-30
    python -m cohortlens stream_app_events_to_table /data/raw /data/tables/events
    python -m cohortlens anonymised_export /data/raw /data/shared --key-file /secrets/export-key

The output folder is a ``TableStore``: a report is kept per reporting date, and a new run replaces
that date alone. Jobs that maintain tables resume in the folder. ``anonymised_export`` writes plain
Parquet tables. Run with ``spark-submit`` on a cluster, or plain ``python`` for a local session.
``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.session import prepare_session
from cohortlens.sources.store import Change, TableStore


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder that keeps the result")
    parser.add_argument("--as-of", dest="as_of", action="append", default=[],
                        help="reporting date (YYYY-MM-DD); publish_reports takes several")
    parser.add_argument("--key-file", dest="key_file", help="file with the secret key of pseudonyms")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    known = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not (args.base_dir and args.output):
        parser.error("give a known job, the input folder and the output folder")

    fn = known[args.job]
    takes = inspect.signature(fn).parameters
    given = {}
    if args.as_of and "as_of_dates" in takes:
        given["as_of_dates"] = args.as_of
    elif args.as_of:
        if len(args.as_of) > 1 or "as_of" not in takes:
            parser.error(f"{args.job} takes {'one' if 'as_of' in takes else 'no'} reporting date")
        given["as_of"] = args.as_of[0]
    if args.key_file:
        if "key" not in takes:
            parser.error(f"{args.job} takes no key")
        given["key"] = Path(args.key_file).read_text().strip()

    spark = prepare_session(SparkSession.builder.appName(f"cohortlens-{args.job}").getOrCreate())
    if "state" in takes:
        fn(spark, args.base_dir, state=args.output, **given)
        return 0
    slot = str(given.get("as_of", takes["as_of"].default)) if "as_of" in takes else "all"
    TableStore(spark, args.output).commit(
        Change(args.job, fn(spark, args.base_dir, **given), F.lit(slot), replace=True, slots=[slot]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
