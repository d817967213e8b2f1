"""Batch extraction high-water mark kept in the control_etl table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.schemas import CONTROL_ETL
from courtside.sources.warehouse import Warehouse


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _marks(wh: Warehouse, proceso: str) -> list:
    """The process's mark rows (one per run: a small control table)."""
    if not wh.has("control_etl"):
        return []
    return wh.read("control_etl").where(F.col("proceso") == proceso).select("last_run_ts", "created_at").collect()


def ensure_mark(wh: Warehouse, proceso: str) -> None:
    """Seed an empty mark for the process if it has none."""
    if not _marks(wh, proceso):
        wh.append("control_etl", wh.spark.createDataFrame([(proceso, None, "seed", _now())], CONTROL_ETL))


def last_mark(wh: Warehouse, proceso: str) -> dt.datetime | None:
    """The newest saved mark of the process (None when only the seed exists)."""
    rows = _marks(wh, proceso)
    if not rows:
        return None
    newest = max(rows, key=lambda r: (r["created_at"], r["last_run_ts"] or dt.datetime.min))
    return newest["last_run_ts"]


def advance_mark(
    wh: Warehouse, proceso: str, old: dt.datetime | None, window_lo: dt.datetime | None,
    window_hi: dt.datetime | None, as_of: dt.datetime, note: str = "",
) -> dt.datetime | None:
    """Move the mark to the window end capped at as_of, never backwards.

    A window that starts after the old mark leaves a gap, so it does not move
    the mark.  A first (full) run sets the mark to as_of.
    """
    if old is None:
        new = as_of
    else:
        if window_lo is not None and window_lo > old:
            return old
        hi = as_of if window_hi is None else min(window_hi, as_of)
        new = max(old, hi)
    if new != old:
        wh.append("control_etl", wh.spark.createDataFrame([(proceso, new, note, _now())], CONTROL_ETL))
    return new
