"""A run of several steps, each logged in a table when it ends."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ts_lit
from courtside.schemas import RUN_LOG
from courtside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MESSAGE_MAX = 800


def run_steps(wh: Warehouse, steps: dict[str, Callable[[], int]], first: int = 1) -> DataFrame:
    """Run the named steps in order, from number `first` on, and return their rows of the run log `corridas` in `wh`.

    A step returns the number of rows it reports. A step that raises is logged as ERROR with its message and no number.
    It ends the run, since each step builds on the one before; mend the cause and start again from that step.
    """
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for number, (name, step) in enumerate(steps.items(), 1):
        if number < first:
            continue
        rows, error = None, None
        try:
            rows = int(step())
        except Exception as e:
            error = f"{type(e).__name__}: {e}"[:MESSAGE_MAX]
            log.exception("step %s failed", name)
        wh.append("corridas", wh.spark.createDataFrame([(start, number, name, "ERROR" if error else "OK", rows, error)], RUN_LOG))
        if error:
            break
    return wh.read("corridas").where(F.col("inicio") == ts_lit(start))
