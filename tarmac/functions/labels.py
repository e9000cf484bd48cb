"""Labels, colours and names used by scoring and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Point colours of a report: normal days blue, unusual days red.
OUTLIER_COLOURS = {"no": "blue", "yes": "red"}

# Report title and storage key; the spelling "anual" is kept because
# existing report consumers look documents up by these exact names.
REPORT_TITLE = "%d anual report for airport %s"
REPORT_KEY = "us_flights_reports/%d/%s/anual_report"


def outlier_label(score: str | Column = "score") -> Column:
    """'yes' for a negative score, else 'no' (also for a null score)."""
    col = F.col(score) if isinstance(score, str) else score
    return F.when(col < F.lit(0.0), F.lit("yes")).otherwise(F.lit("no"))


def colour_of(outlier: str = "outlier") -> Column:
    """'red' for outlier 'yes', 'blue' for anything else."""
    return F.when(F.col(outlier) == F.lit("yes"), F.lit(OUTLIER_COLOURS["yes"])).otherwise(
        F.lit(OUTLIER_COLOURS["no"])
    )


def report_title(year: str = "flight_year", airport: str = "origin_airport") -> Column:
    return F.format_string(REPORT_TITLE, F.col(year), F.col(airport))


def report_key(year: str = "flight_year", airport: str = "origin_airport") -> Column:
    return F.format_string(REPORT_KEY, F.col(year), F.col(airport))


def score_bucket(score: str = "score", width_inverse: int = 20) -> Column:
    """Histogram bucket ``floor(score * 20)``: bucket b holds [b/20, (b+1)/20)."""
    return F.floor(F.col(score) * F.lit(width_inverse)).cast("bigint")
