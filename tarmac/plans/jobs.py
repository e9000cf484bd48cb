"""The yearly pipeline as Spark jobs: raw CSV to stage, stage to daily means,
daily means to scored warehouse rows and reports, and the multi-year and
maintenance jobs around them.

Zones are handed over as partitioned Parquet folders named by
``LakePaths``. Every write is a dynamic partition overwrite, so a rerun
replaces only what it produces and leaves other years alone.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.flights import is_misfiled
from tarmac.operators import warehouse
from tarmac.operators.aggregates import daily_mean, year_daily_mean
from tarmac.operators.partitions import (
    current_version,
    new_version_path,
    path_exists,
    read_partition,
    replace_whole,
    write_partitions,
    written_once,
)
from tarmac.plans.raw import DEFAULT_LAST_RUN, late_years_in_files, years_to_rerun_of
from tarmac.plans.scoring import DEFAULT_SEED, score_daily
from tarmac.plans.warehouse import DEFAULT_YEAR, annual_reports_of
from tarmac.schemas import DAILY_PARTITIONS, DAILY_SCHEMA, STAGE_SCHEMA, WAREHOUSE_COLUMNS
from tarmac.session import checkpoint_root, run_folder
from tarmac.sources import catalog, raw_csv
from tarmac.sources.raw_files import read_raw_lines
from tarmac.sources.tables import anomalies, csv_lines, flights

log = logging.getLogger(__name__)

# Run time stamped on scored rows when none is given.
DEFAULT_RUN_TIME = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
FIRST_YEAR, LAST_YEAR = 2009, 2018

STAGE_TABLE = "lake_stage.flights"
ANALYTICS_TABLE = "lake_analytics.daily_delay"
WAREHOUSE_TABLE = "dw.airports_departure_anomalies"


@dataclass(frozen=True)
class LakePaths:
    """Folders of the zones one pipeline run reads and writes."""

    stage: str
    analytics: str
    warehouse: str
    reports: str
    quarantine: str
    state: str

    @classmethod
    def under(cls, base: str) -> "LakePaths":
        b = base.rstrip("/")
        return cls(
            stage=f"{b}/stage",
            analytics=f"{b}/analytics",
            warehouse=f"{b}/warehouse",
            reports=f"{b}/reports",
            quarantine=f"{b}/quarantine",
            state=f"{b}/state",
        )


def default_paths(spark: SparkSession, label: str) -> LakePaths:
    return LakePaths.under(run_folder(spark, label))


def _register(
    spark: SparkSession, name: str, path: str, schema, partition_cols: list[str], written: DataFrame
) -> None:
    """Declare the table over ``path``, or add the partitions ``written`` holds."""
    db = name.split(".")[0]
    catalog.ensure_database(spark, db, f"{checkpoint_root(spark)}/catalog/{db}.db")
    if not catalog.ensure_table(spark, name, path, schema, partition_cols):
        catalog.add_partitions(spark, name, written, partition_cols)
        spark.catalog.refreshTable(name)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily-delay table at ``path`` in table column order (no rows if absent)."""
    path = current_version(spark, path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(path).select(*DAILY_SCHEMA.names)


# --- raw to stage ---------------------------------------------------------------------


def stage_folder(spark: SparkSession, paths: LakePaths) -> str:
    """The folder of the stage table, which a repair moves to a new one."""
    return current_version(spark, paths.stage)


def load_raw_lines(spark: SparkSession, lines: DataFrame, paths: LakePaths, years: list[int] | None = None) -> None:
    """Parse raw lines, replace the stage rows of their years, quarantine the rest.

    Lines are parsed once, into a table that feeds both. ``years`` are those to
    replace; one without loadable lines ends up empty. Without it, they are the
    lines' own.

    The stage write is not repartitioned by year: a year of flights is far
    too large for one task, so every task writes its own files into the
    year folders it holds.
    """
    if years is None:
        years = [row[0] for row in lines.select(F.col("year").cast("int")).distinct().collect()]
    stage = stage_folder(spark, paths)
    with written_once(raw_csv.judged_lines(raw_csv.with_headers(lines)), "judged-lines") as judged:
        replace_whole(raw_csv.loadable(judged), stage, "year", years)
        replace_whole(raw_csv.rejected(judged), paths.quarantine, "year", years)
    _register(spark, STAGE_TABLE, stage, STAGE_SCHEMA, ["year"], spark.createDataFrame([(y,) for y in years], "year int"))


def read_stage(spark: SparkSession, paths: LakePaths) -> DataFrame:
    stage = stage_folder(spark, paths)
    if not path_exists(spark, stage):
        return spark.createDataFrame([], STAGE_SCHEMA)
    return spark.read.schema(STAGE_SCHEMA).parquet(stage)


def stage_flights(spark: SparkSession, root: str, paths: LakePaths) -> DataFrame:
    """The flights that yearly jobs read: the repaired stage table of the lake, or
    ``flights`` in ``root`` while there is none."""
    if stage_folder(spark, paths) == paths.stage:
        return flights(spark, root)
    return read_stage(spark, paths)


def raw_lines(spark: SparkSession, root: str, year: int, raw_files: str | None = None) -> DataFrame:
    """One year of the raw zone as lines: from CSV files under ``raw_files``
    when given (only that year's folder is read), else from the
    ``flight_csv_lines`` table in ``root``."""
    if raw_files:
        return read_raw_lines(spark, raw_files, years=[year])
    return csv_lines(spark, root).where(F.col("year") == F.lit(year))


def raw_to_stage(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    paths: LakePaths | None = None,
    raw_files: str | None = None,
) -> DataFrame:
    """Convert one year of raw CSV lines into typed stage rows.

    Reads only the year's lines (with CSV files, only the year's folder),
    binds fields by header name, drops the junk column, quarantines
    rejected lines, writes the year's stage partition (replacing only it)
    and registers the stage table.
    """
    paths = paths or default_paths(spark, "raw-to-stage")
    lines = raw_lines(spark, root, year, raw_files)
    load_raw_lines(spark, lines, paths, [year])
    return read_partition(spark, stage_folder(spark, paths), {"year": year}, STAGE_SCHEMA).select(*STAGE_SCHEMA.names)


# --- stage to analytics ----------------------------------------------------------------


def write_daily(
    spark: SparkSession, daily: DataFrame, paths: LakePaths, register: bool = True, years: list[int] | None = None
) -> DataFrame:
    """Write daily means partitioned by year, month and date, one file per day.

    A day holds one row per airport, so hash-partitioning by the partition
    columns gives each folder a single small file, written in parallel.
    The means (one row per airport-day, far smaller than the flights) are
    checkpointed first so that registering the written days does not
    recompute them. ``years`` are replaced whole: a corrected file can take
    days away. Without it, only the days present are replaced. Returns the rows
    written.
    """
    checkpoint_root(spark)
    daily = daily.select(*DAILY_SCHEMA.names).checkpoint(eager=True)
    table = current_version(spark, paths.analytics)
    if years is None:
        write_partitions(daily, table, DAILY_PARTITIONS, one_file_per_partition=True, dynamic=True)
    for year in years or []:
        rows = daily.where(F.col("flight_year") == year).drop("flight_year")
        folder = f"{table}/flight_year={year}"
        write_partitions(rows, folder, DAILY_PARTITIONS[1:], one_file_per_partition=True, dynamic=False)
    if register:
        _publish_daily(spark, ANALYTICS_TABLE, table, daily)
    return daily


def _publish_daily(spark: SparkSession, name: str, path: str, written: DataFrame) -> None:
    """Register the partitions ``written`` holds and let ``name`` read ``path``.

    Each version of the table has its own catalog entry. ``name`` is a view of
    the current one, so a single statement switches all readers.
    """
    version = f"{name}_{path.rstrip('/').rsplit('/', 1)[-1].replace('-', '_')}"
    _register(spark, version, path, DAILY_SCHEMA, DAILY_PARTITIONS, written)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")


def read_daily_year(spark: SparkSession, paths: LakePaths, year: int) -> DataFrame:
    """One year of the daily-delay table, read by its folder."""
    return read_partition(spark, current_version(spark, paths.analytics), {"flight_year": year}, DAILY_SCHEMA)


def write_daily_year(spark: SparkSession, stage: DataFrame, year: int, paths: LakePaths) -> DataFrame:
    """Write one year's daily means and read back exactly the days written.

    Days that an earlier run wrote and this one has no flights for stay stored,
    but are no part of the result.
    """
    written = write_daily(spark, year_daily_mean(stage, year), paths)
    days = written.select("flight_date").distinct()
    return read_daily_year(spark, paths, year).join(days, "flight_date", "left_semi").select(*DAILY_SCHEMA.names)


def stage_to_analytics(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, paths: LakePaths | None = None
) -> DataFrame:
    """One year's mean departure delay per airport and day, written by date.

    Reads the year's stage folder only; rows dated in another year are left
    out so no other year's partitions change, and only the days present are
    replaced. Returns the written rows.
    """
    paths = paths or default_paths(spark, "stage-to-analytics")
    return write_daily_year(spark, stage_flights(spark, root, paths), year, paths)


def read_analytics_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Build the daily-delay table for every year, then read one year's folder back."""
    paths = default_paths(spark, "analytics")
    fl = flights(spark, root)
    write_daily(spark, daily_mean(fl.where(F.year("fl_date") == F.col("year"))), paths)
    return read_daily_year(spark, paths, year)


def discover_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily-delay table, register its partitions, list them.

    Each listed partition is a date with its year and month and the number
    of airports it holds, read through the catalog table.
    """
    paths = default_paths(spark, "analytics")
    write_daily(spark, daily_mean(flights(spark, root)), paths)
    table = spark.table(ANALYTICS_TABLE)
    return table.groupBy(*DAILY_PARTITIONS).agg(F.count_distinct("origin_airport").alias("airports"))


def compact_table(spark: SparkSession, path: str, name: str = ANALYTICS_TABLE) -> str:
    """Rewrite a date-partitioned table with one file per partition.

    The compacted copy goes to a new folder, which later jobs then read and
    write. Readers see either the old or the new version whole, never a
    partition half rewritten. Returns the new folder.
    """
    target = new_version_path(spark, path)
    rows = read_daily_table(spark, path)
    write_partitions(rows, target, DAILY_PARTITIONS, one_file_per_partition=True, dynamic=False)
    _publish_daily(spark, name, target, read_daily_table(spark, target))
    return target


def compact_analytics_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily-delay table, then compact it into a new version.

    Tables grown by reruns and late files collect several files per day;
    compaction rewrites whatever layout it finds into one file per day and
    switches the catalog table to the new version.
    """
    paths = default_paths(spark, "analytics")
    write_daily(spark, daily_mean(flights(spark, root)), paths, register=False)
    target = compact_table(spark, paths.analytics)
    return read_daily_table(spark, target)


def _finished_years(spark: SparkSession, paths: LakePaths) -> set[int]:
    marker = f"{paths.state}/finished_years"
    if not path_exists(spark, marker):
        return set()
    return {r[0] for r in spark.read.parquet(marker).select("year").distinct().collect()}


def analytics_backfill(spark: SparkSession, root: str, first: int, last: int, paths: LakePaths) -> None:
    """Write years ``first..last`` of the daily-delay table, resumably.

    Each finished year is recorded; a restart skips recorded years and
    rewrites any other year whole (a dynamic overwrite replaces every day
    it writes, so a partial earlier attempt is replaced, never appended to).
    """
    done = _finished_years(spark, paths)
    fl = stage_flights(spark, root, paths)
    for year in range(first, last + 1):
        if year in done:
            continue
        write_daily(spark, year_daily_mean(fl, year), paths, years=[year])
        stamp = spark.createDataFrame([(year, dt.datetime.now(dt.timezone.utc))], "year int, finished_at timestamp")
        stamp.write.mode("append").parquet(f"{paths.state}/finished_years")


def resume_analytics_backfill(
    spark: SparkSession,
    root: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    paths: LakePaths | None = None,
) -> DataFrame:
    """Run (or resume) a multi-year daily-delay build and return its rows."""
    paths = paths or default_paths(spark, "backfill")
    analytics_backfill(spark, root, first, last, paths)
    return read_daily_table(spark, paths.analytics).where(F.col("flight_year").between(first, last))


def refresh_late_years(
    spark: SparkSession,
    root: str,
    last_run: dt.datetime = DEFAULT_LAST_RUN,
    paths: LakePaths | None = None,
    raw_files: str | None = None,
) -> DataFrame:
    """Rebuild stage and daily means of every year with files newer than ``last_run``.

    All such years are rebuilt in one pass from all their files, early and
    late; other years are not read or written. With ``raw_files`` the late
    years come from the file listing and only their folders are read.
    Records ``last_run`` for the next run and returns the rebuilt daily
    means.
    """
    paths = paths or default_paths(spark, "refresh")
    if raw_files:
        years = late_years_in_files(spark, raw_files, last_run)
        late_years = spark.createDataFrame([(y,) for y in years], "year int")
        lines = read_raw_lines(spark, raw_files, years=years) if years else None
    else:
        lines = csv_lines(spark, root)
        late_years = years_to_rerun_of(lines, last_run).select("year").checkpoint(eager=True)
        lines = lines.join(late_years, "year", "left_semi")
    if lines is not None:
        load_raw_lines(spark, lines, paths)
    stage = read_stage(spark, paths).join(late_years, "year", "left_semi")
    daily = daily_mean(stage.where(F.year("fl_date") == F.col("year")))
    write_daily(spark, daily, paths, years=[row[0] for row in late_years.collect()])
    spark.createDataFrame([(last_run,)], "last_run timestamp").write.mode("overwrite").parquet(
        f"{paths.state}/last_run"
    )
    refreshed = late_years.select(F.col("year").alias("flight_year"))
    return read_daily_table(spark, paths.analytics).join(refreshed, "flight_year", "left_semi")


def repair_stage_table(spark: SparkSession, root: str, paths: LakePaths | None = None) -> DataFrame:
    """Move misfiled flights to their date's year and keep repeated rows once.

    The repaired table goes to a new folder, so the flights stay readable and
    an interrupted repair loses none. Yearly jobs of this lake and the catalog
    table then read it. ``state``/repairs records, per year, the rows that moved
    in and the copies that were dropped.
    """
    paths = paths or default_paths(spark, "repair")
    before_it = stage_folder(spark, paths)
    stored = flights(spark, root)
    if before_it != paths.stage:
        stored = spark.read.schema(stored.schema).parquet(before_it)
    moved = stored.withColumn("moved", is_misfiled()).withColumn(
        "year", F.coalesce(F.year("fl_date"), F.col("year")).cast("int")
    )
    target = new_version_path(spark, paths.stage)
    write_partitions(moved.select(stored.columns).distinct(), target, ["year"], dynamic=False)
    repaired = spark.read.schema(stored.schema).parquet(target).select(stored.columns)

    before = moved.groupBy("year").agg(F.count_if("moved").alias("moved_in"), F.count(F.lit(1)).alias("rows"))
    after = repaired.groupBy("year").agg(F.count(F.lit(1)).alias("kept"))
    record = before.join(after, "year").select("year", "moved_in", (F.col("rows") - F.col("kept")).alias("dropped"))
    record.write.mode("overwrite").parquet(f"{paths.state}/repairs")
    _register(spark, STAGE_TABLE, target, STAGE_SCHEMA, ["year"], repaired)
    return repaired


# --- scoring, load and reports -------------------------------------------------------------


def score_and_load(
    spark: SparkSession,
    daily: DataFrame,
    run_time: dt.datetime,
    paths: LakePaths,
    current: DataFrame,
    seed: int = DEFAULT_SEED,
    report_years: list[int] | None = None,
) -> DataFrame:
    """Score daily means per airport-year, upsert them and write their reports.

    The scored rows are checkpointed once and feed the key check, the
    upsert and the reports without being recomputed. ``current`` seeds the
    warehouse table when it does not exist yet. Returns the scored rows.
    """
    checkpoint_root(spark)
    obs = Observation("scored")
    scored = (
        score_daily(daily, ["flight_year", "origin_airport"], seed)
        .withColumn("date_time_dag_run", F.lit(run_time).cast("timestamp"))
        .select(*WAREHOUSE_COLUMNS)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .checkpoint(eager=True)
    )
    log.info("scored rows schema: %s", scored.schema.simpleString())
    log.info("scored rows: %s", obs.get.get("rows"))
    log.info("first scored rows: %s", scored.orderBy(*WAREHOUSE_COLUMNS[:1], "flight_date").take(10))
    warehouse.ensure_table(spark, paths.warehouse, seed=current)
    warehouse.load_batch(spark, paths.warehouse, scored)
    years = scored.select(F.year("flight_date").alias(warehouse.PARTITION))
    _register(spark, WAREHOUSE_TABLE, paths.warehouse, warehouse.STORED_SCHEMA, [warehouse.PARTITION], years)
    if report_years:
        annual_reports_of(scored, report_years, paths.reports)
    return scored


def detect_anomalies(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    paths: LakePaths | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score one year's airport-days, upsert them and write per-airport reports.

    The year's daily means are built as ``stage_to_analytics`` writes them
    and read back by folder, then scored with one forest per airport.
    """
    paths = paths or default_paths(spark, "detect")
    daily = stage_to_analytics(spark, root, year, paths)
    return score_and_load(spark, daily, run_time, paths, anomalies(spark, root), seed, [year])


def run_year(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    paths: LakePaths | None = None,
    seed: int = DEFAULT_SEED,
    raw_files: str | None = None,
) -> DataFrame:
    """Take one year from raw CSV lines to the warehouse table and reports.

    Each step reads what the previous one wrote; an exception stops the
    run before later zones are touched. Returns the warehouse table.
    """
    paths = paths or default_paths(spark, "run-year")
    load_raw_lines(spark, raw_lines(spark, root, year, raw_files), paths, [year])
    daily = write_daily_year(spark, read_stage(spark, paths), year, paths)
    score_and_load(spark, daily, run_time, paths, anomalies(spark, root), seed, [year])
    return warehouse.read_table(spark, paths.warehouse)


def backfill_years(
    spark: SparkSession,
    root: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    paths: LakePaths | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every year from ``first`` to ``last`` in one job and upsert all of it.

    Equivalent to the single-year runs in turn: models stay per airport and
    year, and the years' keys are disjoint, so one upsert of all scored rows
    equals the yearly upserts applied one after another.
    """
    paths = paths or default_paths(spark, "backfill")
    fl = stage_flights(spark, root, paths).where(F.col("year").between(first, last))
    written = write_daily(spark, daily_mean(fl.where(F.year("fl_date") == F.col("year"))), paths)
    daily = read_daily_table(spark, paths.analytics).where(F.col("flight_year").between(first, last))
    daily = daily.join(written.select("flight_date").distinct(), "flight_date", "left_semi")
    years = list(range(first, last + 1))
    score_and_load(spark, daily, run_time, paths, anomalies(spark, root), seed, years)
    return warehouse.read_table(spark, paths.warehouse)


RUN_LOG = (
    "run_date date, flight_year int, stage_rows bigint, scored_days bigint, reports bigint, warehouse_rows bigint"
)


def finished_runs(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """The log of yearly runs that finished in all zones, with what each of them wrote."""
    folder = f"{paths.state}/finished_runs"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], RUN_LOG)
    return spark.read.schema(RUN_LOG).parquet(folder)


def catch_up_yearly_runs(
    spark: SparkSession,
    root: str,
    now: dt.datetime = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc),
    finished: list[dt.date] | None = None,
    paths: LakePaths | None = None,
    seed: int = DEFAULT_SEED,
    raw_files: str | None = None,
) -> DataFrame:
    """Do all yearly runs that are due at ``now`` and not finished, oldest first.

    A run is dated 1 January of the year it processes and is due when that year has
    ended. ``finished`` are run dates to leave out besides those in the lake's
    log. A run is logged after its last zone is written. Each of its steps
    replaces what an earlier attempt left and stamps rows with the time the run was
    due, so a chain that stopped anywhere ends up like one that never did.

    Returns the log entries of the runs done in this call.
    """
    paths = paths or default_paths(spark, "catch-up")
    done = {row.run_date for row in finished_runs(spark, paths).select("run_date").collect()} | set(finished or [])
    dates = []
    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        run_date, due = dt.date(year, 1, 1), dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
        if due > now or run_date in done:
            continue
        table = run_year(spark, root, year, due, paths, seed, raw_files)
        stage = read_stage(spark, paths)
        daily = year_daily_mean(stage, year)
        scored, reports = daily.agg(F.count(F.lit(1)), F.count_distinct("origin_airport")).first()
        staged = stage.where(F.col("year") == year).count()
        entry = spark.createDataFrame([(run_date, year, staged, scored, reports, table.count())], RUN_LOG)
        entry.coalesce(1).write.mode("append").parquet(f"{paths.state}/finished_runs")
        dates.append(run_date)
    return finished_runs(spark, paths).where(F.col("run_date").isin(dates))


# --- the same results stated in SQL ----------------------------------------------------------

REPAIR_STAGE_TABLE_SQL = """
SELECT DISTINCT * REPLACE (CAST(coalesce(year(fl_date), year) AS INTEGER) AS year) FROM flights
"""

STAGE_TO_ANALYTICS_SQL = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, CAST(month(fl_date) AS INTEGER) AS flight_month,
       fl_date AS flight_date, origin AS origin_airport, avg(dep_delay) AS avg_dep_delay_time
FROM flights
WHERE year = {DEFAULT_YEAR} AND year(fl_date) = {DEFAULT_YEAR}
  AND cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY fl_date, origin
"""

READ_ANALYTICS_YEAR_SQL = STAGE_TO_ANALYTICS_SQL

DISCOVER_PARTITIONS_SQL = """
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, CAST(month(fl_date) AS INTEGER) AS flight_month,
       fl_date AS flight_date, count(DISTINCT origin) AS airports
FROM flights
WHERE cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY fl_date
"""

COMPACT_ANALYTICS_PARTITIONS_SQL = """
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, CAST(month(fl_date) AS INTEGER) AS flight_month,
       fl_date AS flight_date, origin AS origin_airport, avg(dep_delay) AS avg_dep_delay_time
FROM flights
WHERE cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY fl_date, origin
"""

RESUME_ANALYTICS_BACKFILL_SQL = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS flight_year, CAST(month(fl_date) AS INTEGER) AS flight_month,
       fl_date AS flight_date, origin AS origin_airport, avg(dep_delay) AS avg_dep_delay_time
FROM flights
WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND year(fl_date) = year
  AND cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY fl_date, origin
"""
