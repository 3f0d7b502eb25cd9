"""Run one job from the command line.

    python -m ledgerlens JOB SOURCE_DIR [--source parquet|csv|stored] [--show N | --output FOLDER]
    python -m ledgerlens dashboard_refresh [--start-date D] [--end-date D] [--city C]... [--branch B]...
                         [--type T]... [--status S]... [--channel C]... [--show N | --output FOLDER]
    python -m ledgerlens --list

``dashboard_refresh`` computes the whole dashboard page for one selection of the clean tables of
the last load; a filter that is given several times allows each of its values. Any other JOB is one of ``ledgerlens.plans`` (a function of spark and the landing folder).
The result is shown (first N rows) or written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from .operators.filters import FilterSpec
from .plans import cleaning_jobs, clustering, correction_jobs, csv_jobs, dashboard_jobs, forecasts, incremental, reports, saved_views, storage_jobs, streaming_jobs, synthetic_jobs
from .session import build_session
from .sources.extracts import SOURCE_FORMAT_KEY, SOURCE_FORMATS

JOB_MODULES = (cleaning_jobs, reports, saved_views, storage_jobs, incremental, streaming_jobs, clustering,
               correction_jobs, csv_jobs, forecasts, synthetic_jobs)
#: The job that takes a selection instead of a source folder.
DASHBOARD = "dashboard_refresh"
#: Command-line filters that may be repeated, and the fields they fill.
LIST_FILTERS = {"city": "cities", "branch": "branches", "type": "txn_types", "status": "statuses", "channel": "channels"}


def available_jobs() -> dict:
    """Public functions defined in the job modules that take (spark, source_dir) first
    and return a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "source_dir"] and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run one ledgerlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--source", choices=SOURCE_FORMATS, default="parquet",
                        help="format of the raw extracts, or 'stored' for the clean tables of the last load")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    for name in ("start", "end"):
        parser.add_argument(f"--{name}-date", type=dt.date.fromisoformat, help=f"{name} of the selection, yyyy-MM-dd")
    for name, field in LIST_FILTERS.items():
        parser.add_argument(f"--{name}", dest=field, action="append", help=f"{name} in the selection; may be repeated")
    return parser


def selection(args: argparse.Namespace) -> FilterSpec:
    """The dashboard selection that the arguments describe."""
    return FilterSpec(args.start_date, args.end_date, **{f: tuple(getattr(args, f) or ()) for f in LIST_FILTERS.values()})


def main(argv: list[str] | None = None) -> int:
    parser = argument_parser()
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*jobs, DASHBOARD])))
        return 0
    if args.job != DASHBOARD and (args.job not in jobs or not args.source_dir):
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    spark = build_session()
    spark.conf.set(SOURCE_FORMAT_KEY, args.source)
    result = dashboard_jobs.dashboard_refresh(spark, selection(args)) if args.job == DASHBOARD else jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
