"""Queries and jobs over the warehouse table of scored airport-days."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import report_store, reports, warehouse
from tarmac.operators.aggregates import daily_mean
from tarmac.operators.partitions import path_exists, write_partitions
from tarmac.operators.upsert import KeyCheckError, batch_key_report, latest_per_key
from tarmac.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_KEY
from tarmac.session import run_folder
from tarmac.sources.tables import anomalies, flights, updates

log = logging.getLogger(__name__)

DEFAULT_YEAR = 2012

ANOMALY_COLUMNS_SQL = ", ".join(WAREHOUSE_COLUMNS)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _is_yes() -> F.Column:
    return F.col("outlier") == F.lit("yes")

MONTHLY_ANOMALY_COUNTS_SQL = """
SELECT flight_year, flight_month, origin_airport, count(*) AS scored_rows,
       count(*) FILTER (WHERE outlier = 'yes') AS outlier_rows,
       CAST(count(*) FILTER (WHERE outlier = 'yes') AS DOUBLE) / count(*) AS outlier_share
FROM departure_anomalies GROUP BY 1, 2, 3
"""


def monthly_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored and outlier rows per airport and month."""
    return (
        anomalies(spark, root)
        .groupBy("flight_year", "flight_month", "origin_airport")
        .agg(F.count(F.lit(1)).alias("scored_rows"), _count_if(_is_yes()).alias("outlier_rows"))
        .withColumn("outlier_share", F.col("outlier_rows") / F.col("scored_rows"))
    )


AIRPORT_YEAR_SUMMARY_SQL = """
SELECT flight_year, origin_airport, count(DISTINCT flight_date) AS days,
       avg(avg_dep_delay_time) AS mean_delay, min(avg_dep_delay_time) AS min_delay,
       max(avg_dep_delay_time) AS max_delay,
       count(DISTINCT flight_date) FILTER (WHERE outlier = 'yes') AS outlier_days
FROM departure_anomalies GROUP BY 1, 2
"""


def airport_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per airport-year: days scored, delay level and range, unusual days.

    Two aggregation levels (per day, then per airport-year) replace two
    distinct counts, so the plan has one aggregate per level and no expand.
    """
    d = F.col("avg_dep_delay_time")
    per_day = (
        anomalies(spark, root)
        .groupBy("flight_year", "origin_airport", "flight_date")
        .agg(
            F.sum(d).alias("s"),
            F.count(d).alias("n"),
            F.min(d).alias("lo"),
            F.max(d).alias("hi"),
            F.max(F.when(_is_yes(), 1).otherwise(0)).alias("yes"),
        )
    )
    return per_day.groupBy("flight_year", "origin_airport").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(F.sum("n") > 0, F.sum("s") / F.sum("n")).alias("mean_delay"),
        F.min("lo").alias("min_delay"),
        F.max("hi").alias("max_delay"),
        F.sum("yes").cast("bigint").alias("outlier_days"),
    )


ANOMALY_SCORE_HISTOGRAM_SQL = """
SELECT flight_year, CAST(floor(score * 20) AS BIGINT) AS bucket, count(*) AS rows,
       count(*) FILTER (WHERE outlier = 'yes') AS outlier_rows
FROM departure_anomalies WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
"""


def anomaly_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse scores per year in buckets of width 0.05."""
    from tarmac.functions.labels import score_bucket

    a = anomalies(spark, root).where(F.col("score").isNotNull() & ~F.isnan("score"))
    return a.groupBy("flight_year", score_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), _count_if(_is_yes()).alias("outlier_rows")
    )


SCORED_ROW_COUNTS_SQL = """
SELECT flight_year, count(*) AS rows, count(DISTINCT (flight_date, origin_airport)) AS distinct_keys,
       count(*) FILTER (WHERE outlier = 'yes') AS outlier_rows, count(DISTINCT date_time_dag_run) AS runs
FROM departure_anomalies GROUP BY 1
"""


def scored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys, outliers and distinct runs per year."""
    per_key = (
        anomalies(spark, root)
        .groupBy("flight_year", "flight_date", "origin_airport", "date_time_dag_run")
        .agg(F.count(F.lit(1)).alias("c"), _count_if(_is_yes()).alias("y"))
    )
    keys = per_key.groupBy("flight_year").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count_distinct("flight_date", "origin_airport").alias("distinct_keys"),
        F.sum("y").cast("bigint").alias("outlier_rows"),
        F.count_distinct("date_time_dag_run").alias("runs"),
    )
    return keys


WAREHOUSE_QUALITY_SQL = """
WITH k AS (
  SELECT flight_date, origin_airport, count(*) AS key_rows FROM departure_anomalies GROUP BY 1, 2
), d AS (
  SELECT flight_year, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM departure_anomalies) GROUP BY 1
)
SELECT a.flight_year, count(*) AS rows,
       count(*) FILTER (WHERE k.key_rows > 1) AS repeated_key_rows,
       CAST(count(*) - any_value(d.distinct_rows) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE a.avg_dep_delay_time IS NULL) AS null_delay,
       count(*) FILTER (WHERE CASE WHEN a.score IS NULL THEN a.outlier IS DISTINCT FROM 'no'
                             ELSE (coalesce(a.outlier, '') = 'yes') <> (a.score < 0) END) AS label_mismatch,
       count(*) FILTER (WHERE a.flight_year IS DISTINCT FROM CAST(year(a.flight_date) AS INTEGER)
                           OR a.flight_month IS DISTINCT FROM CAST(month(a.flight_date) AS INTEGER)) AS date_mismatch
FROM departure_anomalies a
JOIN k ON k.flight_date = a.flight_date AND k.origin_airport = a.origin_airport
JOIN d ON d.flight_year IS NOT DISTINCT FROM a.flight_year
GROUP BY a.flight_year
"""


def warehouse_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per year, rows breaking the table's rules: repeats, gaps, bad labels or dates.

    Rows are counted per full row and per key with grouped counts (combined
    map-side), so a key copied by many runs never gathers in one task.
    """
    a = anomalies(spark, root)
    full = a.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_key = a.groupBy(*WAREHOUSE_KEY).agg(F.count(F.lit(1)).alias("key_rows"))
    full = full.join(per_key, WAREHOUSE_KEY)
    # The label is "yes" exactly for scores below zero, and "no" without a score.
    is_yes = F.col("outlier").eqNullSafe("yes")
    label_bad = F.when(F.col("score").isNull(), ~F.col("outlier").eqNullSafe("no")).otherwise(is_yes != (F.col("score") < 0))
    date_bad = ~F.col("flight_year").eqNullSafe(F.year("flight_date")) | ~F.col("flight_month").eqNullSafe(
        F.month("flight_date")
    )
    c = F.col("c")

    def weighted(cond) -> F.Column:
        return F.sum(F.when(cond, c).otherwise(F.lit(0))).cast("bigint")

    return full.groupBy("flight_year").agg(
        F.sum(c).cast("bigint").alias("rows"),
        weighted(F.col("key_rows") > 1).alias("repeated_key_rows"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        weighted(F.col("avg_dep_delay_time").isNull()).alias("null_delay"),
        weighted(label_bad).alias("label_mismatch"),
        weighted(date_bad).alias("date_mismatch"),
    )


WAREHOUSE_LATEST_PER_KEY_SQL = f"""
SELECT {ANOMALY_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_date, origin_airport
      ORDER BY date_time_dag_run DESC NULLS LAST, avg_dep_delay_time DESC NULLS LAST,
               score DESC NULLS LAST) AS rn
  FROM departure_anomalies
) WHERE rn = 1
"""


def warehouse_latest_per_key(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Repair the warehouse to one row per airport-day, keeping the latest row.

    The table at ``warehouse_dir`` is rewritten in place. Without one, a table
    is created from the repaired scored days.
    """
    path = warehouse_dir or run_folder(spark, "warehouse")
    if path_exists(spark, f"{path}/_SUCCESS"):
        warehouse.rewrite_touched(spark, path, latest_per_key(warehouse.read_table(spark, path)))
    else:
        warehouse.ensure_table(spark, path, seed=latest_per_key(anomalies(spark, root)))
    return warehouse.read_table(spark, path)


PREVIEW_SCORED_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flight_date NULLS FIRST, origin_airport NULLS FIRST,
          date_time_dag_run NULLS FIRST, avg_dep_delay_time NULLS FIRST, score NULLS FIRST,
          outlier NULLS FIRST) AS INTEGER) AS rank, {ANOMALY_COLUMNS_SQL}
FROM departure_anomalies WHERE flight_year = {DEFAULT_YEAR}
ORDER BY rank LIMIT 10
"""


def preview_scored_days(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, n: int = 10) -> DataFrame:
    """The first ``n`` warehouse rows of a year in a fixed order, numbered from 1.

    ``orderBy().limit()`` is a top-k per task followed by a merge of at most
    ``n`` rows per task; the ranking then runs over those ``n`` rows only.
    """
    order = ["flight_date", "origin_airport", "date_time_dag_run", "avg_dep_delay_time", "score", "outlier"]
    cols = [F.col(c).asc_nulls_first() for c in order]
    top = anomalies(spark, root).where(F.col("flight_year") == F.lit(year)).orderBy(*cols).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*cols)).cast("int"))
    return ranked.select("rank", *WAREHOUSE_COLUMNS)


BATCH_KEY_CHECKS_SQL = """
WITH k AS (
  SELECT batch_id, flight_date, origin_airport, count(*) AS c FROM anomaly_updates GROUP BY 1, 2, 3
)
SELECT batch_id, CAST(sum(c) AS BIGINT) AS rows,
       CAST(coalesce(sum(c) FILTER (WHERE flight_date IS NULL OR origin_airport IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(coalesce(sum(c) FILTER (WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL AND c > 1), 0) AS BIGINT)
         AS repeated_key_rows,
       coalesce(sum(c) FILTER (WHERE flight_date IS NULL OR origin_airport IS NULL), 0) = 0
       AND coalesce(sum(c) FILTER (WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL AND c > 1), 0) = 0
         AS loadable
FROM k GROUP BY batch_id
"""


def batch_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming batch: rows, null keys, repeated-key rows, loadable."""
    return batch_key_report(updates(spark, root), ["batch_id"], WAREHOUSE_KEY)


UPSERT_SCORED_DAYS_SQL = f"""
WITH b AS (
  SELECT {ANOMALY_COLUMNS_SQL} FROM anomaly_updates
  WHERE batch_id = (SELECT min(batch_id) FROM anomaly_updates)
), bad AS (
  SELECT (SELECT count(*) FROM b WHERE flight_date IS NULL OR origin_airport IS NULL) > 0
      OR (SELECT count(*) FROM (SELECT flight_date, origin_airport FROM b GROUP BY 1, 2 HAVING count(*) > 1)) > 0
      AS rejected
)
SELECT {ANOMALY_COLUMNS_SQL} FROM departure_anomalies a
WHERE (SELECT rejected FROM bad)
   OR NOT EXISTS (SELECT 1 FROM b WHERE b.flight_date = a.flight_date AND b.origin_airport = a.origin_airport)
UNION ALL
SELECT {ANOMALY_COLUMNS_SQL} FROM b WHERE NOT (SELECT rejected FROM bad)
"""


def upsert_scored_days(
    spark: SparkSession, root: str, batch_id: int | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one batch into the warehouse table by ``(flight_date, origin_airport)``.

    The warehouse table is created from the current scored days if missing.
    A batch with a null or repeated key is rejected before anything is
    written. Only the partitions holding batch keys are rewritten. Without
    ``batch_id`` the earliest batch is loaded.
    """
    path = warehouse_dir or run_folder(spark, "warehouse")
    warehouse.ensure_table(spark, path, seed=anomalies(spark, root))
    upd = updates(spark, root)
    if batch_id is None:
        batch_id = upd.agg(F.min("batch_id")).first()[0]
    batch = upd.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
    try:
        warehouse.load_batch(spark, path, batch)
    except KeyCheckError as err:
        log.warning("batch %s not loaded: %s", batch_id, err)
    return warehouse.read_table(spark, path)


RECONCILE_WAREHOUSE_WITH_LAKE_SQL = """
WITH lake AS (
  SELECT fl_date AS flight_date, origin AS origin_airport, avg(dep_delay) AS lake_delay
  FROM flights WHERE cancelled = 0 AND fl_date IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL
  GROUP BY 1, 2
), wh AS (
  SELECT flight_date, origin_airport, count(*) AS warehouse_rows,
         CASE WHEN count(*) = 1 THEN max(avg_dep_delay_time) END AS warehouse_delay
  FROM departure_anomalies GROUP BY 1, 2
)
SELECT coalesce(wh.flight_date, lake.flight_date) AS flight_date,
       coalesce(wh.origin_airport, lake.origin_airport) AS origin_airport,
       coalesce(wh.warehouse_rows, 0) AS warehouse_rows, wh.warehouse_delay, lake.lake_delay,
       CASE WHEN wh.warehouse_rows IS NULL THEN 'missing_in_warehouse'
            WHEN lake.flight_date IS NULL THEN 'missing_in_lake'
            WHEN wh.warehouse_rows >= 2 THEN 'duplicate'
            WHEN (wh.warehouse_delay IS NULL AND lake.lake_delay IS NULL)
              OR (isnan(wh.warehouse_delay) AND isnan(lake.lake_delay))
              OR abs(wh.warehouse_delay - lake.lake_delay) <= 1e-6 THEN 'match'
            ELSE 'mismatch' END AS status
FROM wh FULL OUTER JOIN lake
  ON wh.flight_date = lake.flight_date AND wh.origin_airport = lake.origin_airport
"""


def reconcile_warehouse_with_lake(spark: SparkSession, root: str, tolerance: float = 1e-6) -> DataFrame:
    """Classify every airport-day key by comparing warehouse and lake means."""
    d = F.col("avg_dep_delay_time")
    wh = (
        anomalies(spark, root)
        .groupBy(*WAREHOUSE_KEY)
        .agg(F.count(F.lit(1)).alias("warehouse_rows"), F.max(d).alias("__any"))
        .withColumn("warehouse_delay", F.when(F.col("warehouse_rows") == 1, F.col("__any")))
        .drop("__any")
    )
    lake = (
        daily_mean(flights(spark, root))
        .select(*WAREHOUSE_KEY, d.alias("lake_delay"))
        .withColumn("__in_lake", F.lit(True))
    )
    j = wh.join(lake, WAREHOUSE_KEY, "full_outer")
    w, l_ = F.col("warehouse_delay"), F.col("lake_delay")
    close = (w.isNull() & l_.isNull()) | (F.isnan(w) & F.isnan(l_)) | (F.abs(w - l_) <= F.lit(tolerance))
    status = (
        F.when(F.col("warehouse_rows").isNull(), F.lit("missing_in_warehouse"))
        .when(F.col("__in_lake").isNull(), F.lit("missing_in_lake"))
        .when(F.col("warehouse_rows") >= 2, F.lit("duplicate"))
        .when(F.coalesce(close, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        *WAREHOUSE_KEY,
        F.coalesce(F.col("warehouse_rows"), F.lit(0)).cast("bigint").alias("warehouse_rows"),
        "warehouse_delay",
        "lake_delay",
        status.alias("status"),
    )


# --- reports -----------------------------------------------------------------------------

REPORT_SERIES_SQL = """
SELECT flight_year, origin_airport,
       list({'flight_date': flight_date, 'avg_dep_delay_time': avg_dep_delay_time, 'outlier': outlier,
             'colour': CASE WHEN outlier = 'yes' THEN 'red' ELSE 'blue' END}
            ORDER BY flight_date, avg_dep_delay_time, outlier NULLS FIRST) AS points,
       count(*) FILTER (WHERE outlier IS DISTINCT FROM 'yes') AS n_blue,
       count(*) FILTER (WHERE outlier = 'yes') AS n_red
FROM departure_anomalies WHERE avg_dep_delay_time IS NOT NULL GROUP BY 1, 2
"""


def report_series(spark: SparkSession, root: str) -> DataFrame:
    """Each airport-year's plotted points in date order, with colour counts."""
    s = reports.series(anomalies(spark, root).where(F.col("avg_dep_delay_time").isNotNull()))
    return s.select("flight_year", "origin_airport", "points", "n_blue", "n_red")


def report_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each airport-year's points rendered as a titled, labelled SVG scatter chart."""
    s = reports.series(anomalies(spark, root))
    return reports.documents(s).select(
        "flight_year", "origin_airport", "title", "report_key", "n_blue", "n_red", "document"
    )


ANNUAL_REPORTS_SQL = f"""
SELECT flight_year, origin_airport,
       format('{{}} anual report for airport {{}}', flight_year, origin_airport) AS title,
       format('us_flights_reports/{{}}/{{}}/anual_report', flight_year, origin_airport) AS report_key,
       count(avg_dep_delay_time) AS n_points,
       count(*) FILTER (WHERE avg_dep_delay_time IS NOT NULL AND outlier = 'yes') AS n_outliers,
       min(flight_date) FILTER (WHERE avg_dep_delay_time IS NOT NULL) AS first_date,
       max(flight_date) FILTER (WHERE avg_dep_delay_time IS NOT NULL) AS last_date
FROM departure_anomalies WHERE flight_year = {DEFAULT_YEAR} GROUP BY 1, 2
"""


def write_reports(docs: DataFrame, reports_dir: str) -> None:
    """Store each document under its ``report_key``; only the years present are replaced."""
    write_partitions(docs.select("report_key", "document", "flight_year"), reports_dir, ["flight_year"], dynamic=True)


def read_report(spark: SparkSession, reports_dir: str, report_key: str) -> DataFrame:
    """The stored document with this key. The key names the year, so only
    that year's reports are read."""
    stored = spark.read.schema("report_key string, document string, flight_year int").parquet(reports_dir)
    year = int(report_key.split("/")[1])
    return stored.where((F.col("flight_year") == year) & (F.col("report_key") == report_key))


def annual_documents(scored: DataFrame) -> DataFrame:
    """One report per airport and year of scored rows."""
    return reports.documents(reports.series(scored)).select(
        "flight_year",
        "origin_airport",
        "title",
        "report_key",
        (F.col("n_blue") + F.col("n_red")).alias("n_points"),
        F.col("n_red").alias("n_outliers"),
        "first_date",
        "last_date",
        "document",
    )


def annual_reports_of(scored: DataFrame, year: int | list[int], reports_dir: str | None) -> DataFrame:
    """Reports of one or more years from scored rows; written when ``reports_dir`` is set."""
    years = [year] if isinstance(year, int) else list(year)
    docs = annual_documents(scored.where(F.col("flight_year").isin(years)))
    if reports_dir:
        write_reports(docs, reports_dir)
    return docs


def annual_reports(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, reports_dir: str | None = None
) -> DataFrame:
    """One scatter report per airport for a year, stored per year and airport."""
    out = reports_dir or run_folder(spark, "reports")
    return annual_reports_of(anomalies(spark, root), year, out)


def load_and_refresh_reports(spark: SparkSession, table_dir: str, store: str, batches: DataFrame) -> int:
    """Load update batches and rebuild only the reports that they change.

    Those are the airport-years of all rows that a loadable batch brings or
    replaces. They are noted before the load, so a run that stops at any point is
    completed by the next. Returns the number of the store's new revision.
    """
    report = batch_key_report(batches, ["batch_id"], WAREHOUSE_KEY)
    brought = batches.join(report.where("loadable").select("batch_id"), "batch_id", "left_semi")
    replaced = warehouse.read_table(spark, table_dir).join(brought, WAREHOUSE_KEY, "left_semi")
    changed = brought.select(*report_store.REPORT).union(replaced.select(*report_store.REPORT))
    report_store.note_changes(spark, store, changed.where("flight_year IS NOT NULL"))
    warehouse.apply_batches(spark, table_dir, batches)
    return report_store.refresh_reports(spark, store, warehouse.read_table(spark, table_dir), annual_documents)


def refresh_reports_after_load(
    spark: SparkSession, root: str, table_dir: str | None = None, store: str | None = None
) -> DataFrame:
    """Load all pending batches and bring the stored airport reports up to date.

    A new store first gets the reports of all years. Returns the store as read back;
    ``rewritten`` marks the reports that this load changed.
    """
    table_dir = table_dir or run_folder(spark, "warehouse")
    store = store or run_folder(spark, "report-store")
    warehouse.ensure_table(spark, table_dir, seed=anomalies(spark, root))
    if not report_store.last_revision(spark, store):
        table = warehouse.read_table(spark, table_dir)
        report_store.note_changes(spark, store, table.where("flight_year IS NOT NULL"))
        report_store.refresh_reports(spark, store, table, annual_documents)
    revision = load_and_refresh_reports(spark, table_dir, store, updates(spark, root))
    return report_store.read_reports(spark, store).select(
        "report_key",
        "flight_year",
        "origin_airport",
        "n_points",
        "n_outliers",
        (F.col("revision") == revision).alias("rewritten"),
        "document",
    )


OUTLIER_DAY_STREAKS_SQL = """
WITH d AS (
  SELECT DISTINCT origin_airport, flight_date FROM departure_anomalies WHERE outlier = 'yes'
), i AS (
  SELECT origin_airport, flight_date,
         flight_date - CAST(row_number() OVER (PARTITION BY origin_airport ORDER BY flight_date) AS INTEGER) AS island
  FROM d
)
SELECT origin_airport, min(flight_date) AS streak_start, max(flight_date) AS streak_end, count(*) AS days
FROM i GROUP BY origin_airport, island HAVING count(*) >= 2
"""


def outlier_day_streaks(spark: SparkSession, root: str, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive outlier days per airport.

    Distinct outlier days first (repeated warehouse rows collapse map-side),
    then gaps and islands over each airport's outlier days, a set bounded
    by the calendar.
    """
    days = anomalies(spark, root).where(_is_yes()).select("origin_airport", "flight_date").distinct()
    w = Window.partitionBy("origin_airport").orderBy("flight_date")
    islands = days.withColumn("island", F.unix_date("flight_date") - F.row_number().over(w))
    return (
        islands.groupBy("origin_airport", "island")
        .agg(
            F.min("flight_date").alias("streak_start"),
            F.max("flight_date").alias("streak_end"),
            F.count(F.lit(1)).alias("days"),
        )
        .where(F.col("days") >= min_days)
        .drop("island")
    )


SCORING_RUN_DRIFT_SQL = """
WITH s AS (
  SELECT flight_date, origin_airport, date_time_dag_run, avg_dep_delay_time, score, outlier
  FROM departure_anomalies
  UNION ALL
  SELECT flight_date, origin_airport, date_time_dag_run, avg_dep_delay_time, score, outlier
  FROM anomaly_updates
), r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_date, origin_airport, date_time_dag_run
        ORDER BY avg_dep_delay_time DESC NULLS LAST, score DESC NULLS LAST, outlier DESC NULLS LAST) AS rn
    FROM s
    WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL AND date_time_dag_run IS NOT NULL
  ) WHERE rn = 1
), k AS (
  SELECT *, row_number() OVER (PARTITION BY flight_date, origin_airport ORDER BY date_time_dag_run DESC) AS age,
         count(*) OVER (PARTITION BY flight_date, origin_airport) AS runs
  FROM r
)
SELECT l.flight_date, l.origin_airport, l.runs,
       p.date_time_dag_run AS previous_run, l.date_time_dag_run AS latest_run,
       p.score AS previous_score, l.score AS latest_score, l.score - p.score AS score_change,
       p.outlier AS previous_outlier, l.outlier AS latest_outlier,
       p.outlier IS DISTINCT FROM l.outlier AS label_changed,
       l.avg_dep_delay_time - p.avg_dep_delay_time AS delay_change
FROM k l JOIN k p ON l.flight_date = p.flight_date AND l.origin_airport = p.origin_airport
WHERE l.age = 1 AND p.age = 2
"""


def scoring_run_drift(spark: SparkSession, root: str) -> DataFrame:
    """How an airport-day's score and label moved between its last two scoring runs.

    A run is one ``date_time_dag_run``; the warehouse rows and the batches
    still waiting to load are both outputs of scoring runs, so both count.
    Copies of a key within one run (a batch sent twice, a repeated row)
    are one run; if they disagree, the row with the largest mean delay,
    then score, then label stands for the run. Keys scored in only one run,
    rows without a key and rows without a run time are left out.

    Everything is aggregation with a map-side partial step: copies
    collapse per (key, run) before the first shuffle, the latest run and
    the run count per key come from one ``max`` over a struct led by the
    run time, and the previous run is the ``max`` over the key's older runs.
    No key's rows are gathered in one place; Spark runs a struct ``max`` as
    a sort aggregate whose per-partition sorts spill to disk.
    """
    run = "date_time_dag_run"
    values = ["avg_dep_delay_time", "score", "outlier"]
    cols = [*WAREHOUSE_KEY, run, *values]
    scored = anomalies(spark, root).select(*cols).unionByName(updates(spark, root).select(*cols))
    known = scored.where(
        F.col("flight_date").isNotNull() & F.col("origin_airport").isNotNull() & F.col(run).isNotNull()
    )
    per_run = known.groupBy(*WAREHOUSE_KEY, run).agg(F.max(F.struct(*values)).alias("v"))
    runs = per_run.select(*WAREHOUSE_KEY, F.struct(F.col(run), *[F.col(f"v.{c}") for c in values]).alias("r"))
    latest = (
        runs.groupBy(*WAREHOUSE_KEY)
        .agg(F.max("r").alias("latest"), F.count(F.lit(1)).alias("runs"))
        .where(F.col("runs") >= 2)
    )
    older = runs.join(latest, WAREHOUSE_KEY).where(F.col(f"r.{run}") < F.col(f"latest.{run}"))
    pairs = older.groupBy(*WAREHOUSE_KEY).agg(
        F.max("r").alias("p"), F.max("latest").alias("l"), F.max("runs").alias("runs")
    )
    return pairs.select(
        *WAREHOUSE_KEY,
        "runs",
        F.col(f"p.{run}").alias("previous_run"),
        F.col(f"l.{run}").alias("latest_run"),
        F.col("p.score").alias("previous_score"),
        F.col("l.score").alias("latest_score"),
        (F.col("l.score") - F.col("p.score")).alias("score_change"),
        F.col("p.outlier").alias("previous_outlier"),
        F.col("l.outlier").alias("latest_outlier"),
        (~F.col("p.outlier").eqNullSafe(F.col("l.outlier"))).alias("label_changed"),
        (F.col("l.avg_dep_delay_time") - F.col("p.avg_dep_delay_time")).alias("delay_change"),
    )


SIMULTANEOUS_OUTLIER_DAYS_SQL = """
WITH d AS (
  SELECT flight_date, outlier FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_date, origin_airport
        ORDER BY date_time_dag_run DESC NULLS LAST, avg_dep_delay_time DESC NULLS LAST,
                 score DESC NULLS LAST, flight_year DESC NULLS LAST, flight_month DESC NULLS LAST,
                 outlier DESC NULLS LAST) AS rn
    FROM departure_anomalies
    WHERE flight_date IS NOT NULL AND origin_airport IS NOT NULL
  ) WHERE rn = 1
)
SELECT flight_date, count(*) AS scored_airports,
       count(*) FILTER (WHERE outlier = 'yes') AS outlier_airports,
       CAST(count(*) FILTER (WHERE outlier = 'yes') AS DOUBLE) / count(*) AS outlier_share
FROM d GROUP BY flight_date
"""


def simultaneous_outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many airports were scored and how many labelled outliers at once.

    Each airport-day counts once, with the label of its latest warehouse row,
    so a repeated or rescored key neither inflates the day nor mixes labels.
    Many outlier airports on one day point to a network-wide cause such as a
    weather system; one or two point to local trouble.

    Both steps are aggregates with a map-side partial step: the latest row
    per key first (a sort aggregate over a struct; copies of a key collapse
    before the shuffle), then a hash count per day over at most one row per
    airport-day.
    """
    keyed = anomalies(spark, root).where(
        F.col("flight_date").isNotNull() & F.col("origin_airport").isNotNull()
    )
    latest = latest_per_key(keyed).select("flight_date", "outlier")
    return (
        latest.groupBy("flight_date")
        .agg(F.count(F.lit(1)).alias("scored_airports"), _count_if(_is_yes()).alias("outlier_airports"))
        .withColumn("outlier_share", F.col("outlier_airports") / F.col("scored_airports"))
    )
