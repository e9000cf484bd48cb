"""Stored reports that follow their table without being written anew each time.

The store is a folder of revisions. Each is written whole and holds only the reports
that changed; a report without a document was removed. The newest revision of a
``report_key`` counts, so a change never touches other reports, and a revision that was
not finished counts for nothing.

Before a load, the reports that it will change are noted. If the load or the
reports fail half-way, the next refresh still knows what to rebuild.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.partitions import current_version, new_version_path, path_exists

REPORT = ["flight_year", "origin_airport"]
STORED = (
    "report_key string, flight_year int, origin_airport string, n_points bigint, n_outliers bigint, "
    "document string, revision int"
)


def _revision(path: str) -> int:
    return int(path.rsplit("-v", 1)[1])


def _revisions(spark: SparkSession, store: str) -> list[str]:
    """Folders of all finished revisions."""
    newest = current_version(spark, f"{store}/reports")
    if newest == f"{store}/reports":
        return []
    folders = [f"{store}/reports-v{number}" for number in range(1, _revision(newest) + 1)]
    return [folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")]


def last_revision(spark: SparkSession, store: str) -> int:
    """The number of the newest finished revision; 0 for an empty store."""
    return max(map(_revision, _revisions(spark, store)), default=0)


def read_reports(spark: SparkSession, store: str, report_key: str | None = None) -> DataFrame:
    """All reports as they now stand, or the one with ``report_key``."""
    folders = _revisions(spark, store)
    if not folders:
        return spark.createDataFrame([], STORED)
    stored = spark.read.schema(STORED).parquet(*folders)
    if report_key is not None:
        stored = stored.where(F.col("report_key") == report_key)
    # Documents stay out of the search for the newest revision.
    newest = stored.groupBy("report_key").agg(F.max("revision").alias("revision"))
    return stored.join(newest, ["report_key", "revision"]).where("document IS NOT NULL").select(*stored.columns)


def note_changes(spark: SparkSession, store: str, changes: DataFrame) -> None:
    """Note the airport-years whose reports a load is about to change."""
    changes.select(*REPORT).distinct().write.parquet(new_version_path(spark, f"{store}/changes"))


def noted_changes(spark: SparkSession, store: str) -> DataFrame:
    """Airport-years noted since the newest revision that has dealt with any."""
    done, folders = 0, []
    if path_exists(spark, f"{store}/done"):
        done = spark.read.parquet(f"{store}/done").agg(F.max("changes")).first()[0]
    newest = current_version(spark, f"{store}/changes")
    last = _revision(newest) if newest != f"{store}/changes" else 0
    for number in range(done + 1, last + 1):
        if path_exists(spark, f"{store}/changes-v{number}/_SUCCESS"):
            folders.append(f"{store}/changes-v{number}")
    schema = "flight_year int, origin_airport string"
    found = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return found.distinct()


def refresh_reports(
    spark: SparkSession, store: str, table: DataFrame, documents: Callable[[DataFrame], DataFrame]
) -> int:
    """Rebuild the reports of all noted airport-years from ``table``.

    ``documents`` makes reports of rows, with the columns of the store. Reports
    without any row left are removed. Returns the number of the new revision.
    """
    newest = current_version(spark, f"{store}/changes")
    changes = noted_changes(spark, store)
    rebuilt = documents(table.join(changes, REPORT, "left_semi"))
    gone = read_reports(spark, store).join(changes, REPORT, "left_semi")
    gone = gone.join(rebuilt.select("report_key"), "report_key", "left_anti").withColumn("document", F.lit(None))
    folder = new_version_path(spark, f"{store}/reports")
    columns = [c.split()[0] for c in STORED.split(", ")][:-1]
    revision = rebuilt.select(columns).union(gone.select(columns))
    revision.withColumn("revision", F.lit(_revision(folder))).write.parquet(folder)
    if newest != f"{store}/changes":
        spark.createDataFrame([(_revision(newest),)], "changes int").write.mode("append").parquet(f"{store}/done")
    return _revision(folder)
