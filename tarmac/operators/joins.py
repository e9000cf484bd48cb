"""Join helpers: size-checked broadcasts and full-row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scored airport-days are bounded by calendar days times airports (about
# 1.5 million rows for ten years of US airports); up to this many rows a
# side is broadcast instead of shuffling the flights it joins.
BROADCAST_MAX_ROWS = 4_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is a cheap job over the small side; beyond the bound the
    frame is returned unmarked and the join stays a shuffle join (where
    adaptive execution splits skewed keys).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def null_mask(columns: list[str]) -> Column:
    """One character per column, '1' when it is null, so rows differing only
    in which columns are null never share a fingerprint."""
    return F.concat(*[F.when(F.col(f"`{c}`").isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])


def row_fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """A 128-bit fingerprint of a full row as two 64-bit hashes.

    Two ``xxhash64`` chains with different starting values (the second is
    prefixed by a constant) plus the null mask. Grouping by the fingerprint
    shuffles 16 bytes per row instead of every column; for 10^12 distinct
    rows the chance of any collision is below 10^-14.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    mask = null_mask(columns)
    first = F.xxhash64(mask, *cols)
    second = F.xxhash64(F.lit("fingerprint"), mask, *reversed(cols))
    return first, second
