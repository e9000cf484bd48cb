"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tarmac.functions.flights import (
    date_month,
    date_year,
    departure_hour,
    is_cancelled,
    is_finite,
    is_valid_flight,
    is_misfiled,
)
from tarmac.functions.labels import (
    colour_of,
    outlier_label,
    report_key,
    report_title,
    score_bucket,
)

__all__ = [
    "colour_of",
    "date_month",
    "date_year",
    "departure_hour",
    "is_cancelled",
    "is_finite",
    "is_misfiled",
    "is_valid_flight",
    "outlier_label",
    "report_key",
    "report_title",
    "score_bucket",
]
