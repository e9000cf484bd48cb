"""Command line for the pipeline jobs.

Examples::

    python -m tarmac run-year --root /data/tables --lake /data/lake/2012 --year 2012
    spark-submit --py-files tarmac.zip tarmac/__main__.py backfill --root hdfs:///tables --lake hdfs:///lake --first 2009 --last 2018
    python -m tarmac ingest-csv --raw hdfs:///landing/raw --lake hdfs:///lake/stream

``--root`` is the folder holding the input tables (``flights.parquet``,
``flight_csv_lines.parquet``, ``departure_anomalies.parquet``, ...);
``--lake`` is where the run's zones (stage, analytics, warehouse,
reports, quarantine, state) are written.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from tarmac.plans import jobs
from tarmac.session import build_session
from tarmac.streaming import daily, ingest, updates


def _time(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _year_of(text: str) -> int:
    return dt.date.fromisoformat(text).year


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    def job(name: str, help_text: str, year: bool = False, run_time: bool = False) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--root", required=True, help="folder with the input tables")
        s.add_argument("--lake", required=True, help="folder for the run's zones")
        if year:
            chosen = s.add_mutually_exclusive_group(required=True)
            chosen.add_argument("--year", type=int)
            chosen.add_argument("--run-date", dest="year", type=_year_of, help="ISO date of the run; selects its year")
        if run_time:
            s.add_argument("--run-time", type=_time, default=None, help="ISO time stamped on scored rows (default now)")
        return s

    job("raw-to-stage", "parse one year of raw CSV into the stage table", year=True).add_argument("--raw-files")
    job("stage-to-analytics", "daily mean delays of one year", year=True)
    job("detect-anomalies", "score one year, upsert it and write reports", year=True, run_time=True)
    job("run-year", "raw CSV to warehouse and reports for one year", year=True, run_time=True).add_argument(
        "--raw-files"
    )
    b = job("backfill", "score a range of years in one job", run_time=True)
    b.add_argument("--first", type=int, default=jobs.FIRST_YEAR)
    b.add_argument("--last", type=int, default=jobs.LAST_YEAR)
    r = job("resume-analytics", "build (or resume) daily means for a range of years")
    r.add_argument("--first", type=int, default=jobs.FIRST_YEAR)
    r.add_argument("--last", type=int, default=jobs.LAST_YEAR)
    late = job("refresh-late-years", "rebuild years with raw files newer than the last run")
    late.add_argument("--last-run", type=_time, required=True)
    late.add_argument("--raw-files")
    due = job("catch-up", "do all yearly runs that are due and not finished")
    due.add_argument("--now", type=_time, default=None, help="ISO time that decides which runs are due (default now)")
    due.add_argument("--raw-files")
    job("apply-updates", "stream pending update batches into the warehouse")
    job("daily-stream", "stream stage files into per-day means")
    c = sub.add_parser("ingest-csv", help="stream CSV files landing under year=YYYY folders into stage")
    c.add_argument("--raw", required=True)
    c.add_argument("--lake", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    args = _parser().parse_args(argv)
    spark = build_session("tarmac-" + args.command, master=args.master)
    if args.command == "ingest-csv":
        ingest.run_csv_ingest_stream(spark, args.raw, args.lake)
        print(f"stage rows: {ingest.stage_table(spark, args.lake).count()}")
        return 0
    paths = jobs.LakePaths.under(args.lake)
    now = getattr(args, "run_time", None) or dt.datetime.now(dt.timezone.utc)
    if args.command == "raw-to-stage":
        out = jobs.raw_to_stage(spark, args.root, args.year, paths, raw_files=args.raw_files)
    elif args.command == "stage-to-analytics":
        out = jobs.stage_to_analytics(spark, args.root, args.year, paths)
    elif args.command == "detect-anomalies":
        out = jobs.detect_anomalies(spark, args.root, args.year, now, paths)
    elif args.command == "run-year":
        out = jobs.run_year(spark, args.root, args.year, now, paths, raw_files=args.raw_files)
    elif args.command == "backfill":
        out = jobs.backfill_years(spark, args.root, args.first, args.last, now, paths)
    elif args.command == "resume-analytics":
        out = jobs.resume_analytics_backfill(spark, args.root, args.first, args.last, paths)
    elif args.command == "refresh-late-years":
        out = jobs.refresh_late_years(spark, args.root, args.last_run, paths, raw_files=args.raw_files)
    elif args.command == "catch-up":
        out = jobs.catch_up_yearly_runs(spark, args.root, args.now or now, paths=paths, raw_files=args.raw_files)
    elif args.command == "apply-updates":
        out = updates.apply_update_stream(spark, args.root, paths.warehouse, paths.state)
    else:
        out = daily.daily_delay_stream(spark, args.root, paths.state)
    print(f"{args.command}: {out.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
