"""Extraction windows of the incremental batch load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ts_lit

LOOKBACK_DAYS = 30  # default start of a window when there is no mark and no argument


def audit_window(lo: dt.datetime, hi: dt.datetime) -> Column:
    """Row created or updated inside [lo, hi], both ends inclusive."""
    return F.col("FechaActualiza").between(ts_lit(lo), ts_lit(hi)) | F.col("FechaCrea").between(ts_lit(lo), ts_lit(hi))


def event_window(lo: dt.datetime, hi: dt.datetime, col: str = "FechaHora") -> Column:
    """A match whose own start lies inside [lo, hi]."""
    return F.col(col).between(ts_lit(lo), ts_lit(hi))


def filter_audit_window(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Rows changed in the window; with no window (first run) every row qualifies."""
    if lo is None or hi is None:
        return df
    return df.where(audit_window(lo, hi))


def filter_matches(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Matches changed in the window or starting in it."""
    if lo is None or hi is None:
        return df
    return df.where(audit_window(lo, hi) | event_window(lo, hi))


def date_bounds(
    desde: dt.datetime | None,
    hasta: dt.datetime | None,
    last_mark: dt.datetime | None,
    as_of: dt.datetime,
    use_mark: bool = True,
) -> tuple[dt.datetime, dt.datetime]:
    """Window of a run: explicit start, else the saved mark, else as_of minus 30 days; end explicit, else as_of."""
    lo = desde if desde is not None else (last_mark if (use_mark and last_mark is not None) else as_of - dt.timedelta(days=LOOKBACK_DAYS))
    hi = hasta if hasta is not None else as_of
    return lo, hi
