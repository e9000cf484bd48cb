"""Rules about single flight records, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_flight(
    cancelled: str = "cancelled",
    fl_date: str = "fl_date",
    origin: str = "origin",
    dep_delay: str = "dep_delay",
) -> Column:
    """A flight that counts towards delay means.

    It was not cancelled (``cancelled = 0``; a null flag is not 0) and has a
    date, an origin and a departure delay. NaN delays pass: they make the
    mean NaN, as the delay job always did.
    """
    return (
        (F.col(cancelled) == F.lit(0.0))
        & F.col(fl_date).isNotNull()
        & F.col(origin).isNotNull()
        & F.col(dep_delay).isNotNull()
    )


def is_cancelled(cancelled: str = "cancelled") -> Column:
    """True when the cancelled flag is 1; null flags count as not cancelled."""
    return F.coalesce(F.col(cancelled) == F.lit(1.0), F.lit(False))


def is_finite(c: str | Column) -> Column:
    """Non-null, not NaN and not infinite."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def date_year(c: str = "fl_date") -> Column:
    return F.year(F.col(c)).cast("int")


def date_month(c: str = "fl_date") -> Column:
    return F.month(F.col(c)).cast("int")


def is_misfiled(fl_date: str = "fl_date", year: str = "year") -> Column:
    """The row's date lies in another calendar year than its year folder."""
    return F.col(fl_date).isNotNull() & (F.year(F.col(fl_date)) != F.col(year))


def departure_hour(crs_dep_time: str = "crs_dep_time") -> Column:
    """Planned departure hour 0-23 from an hhmm time; 2400 is hour 0."""
    return F.pmod(F.floor(F.col(crs_dep_time) / F.lit(100)), F.lit(24)).cast("int")
