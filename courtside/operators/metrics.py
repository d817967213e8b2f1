"""Replication metrics: positions, summaries, lag and lag alerts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ts_lit
from courtside.operators import cdc as C

FACT_TABLES = {"Anotacion": "anotacion", "Falta": "falta"}
LAG_TARGET_SECONDS = 60.0
LAG_ALERT_SECONDS = 300.0


def seconds_between(a, b):
    """b - a in seconds with fractions, on zone-less timestamps (no session-zone shifts)."""
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(1_000_000.0)


def side_by_side(*parts: DataFrame) -> DataFrame:
    """Figures that each have one row per table_name, as columns of one row per table (NULL where a part lacks the table).

    Grouping takes one shuffle of a few rows. A join would send a lookup table through the driver for every part.
    """
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return rows.groupBy("table_name").agg(*[F.max(c).alias(c) for c in rows.columns if c != "table_name"])


def last_positions(control: DataFrame) -> DataFrame:
    """Saved position per table; positions only move forward, so the greatest is the newest."""
    return control.groupBy("table_name").agg(F.max("last_lsn").alias("last_lsn"))


def table_totals(metrics: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows read and applied per table over all batches, and its failed batches.

    `summary` is `replication_summary`'s: a record that waits in one batch and loads in a later one counts as
    applied, so the totals do not depend on how the feed was cut.
    """
    errors = metrics.groupBy("table_name").agg(F.count_if(F.col("status") == "ERROR").cast("bigint").alias("errors"))
    return summary.select("table_name", "rows_read", "rows_applied").join(errors, "table_name")


def record_outcomes(fact_anotacion: DataFrame, fact_falta: DataFrame, pending: DataFrame, rejected: DataFrame) -> DataFrame:
    """Final outcome per record: rejected, else parked, else loaded."""
    held = (
        rejected.select("fact", "id", F.lit(2).alias("_o"))
        .unionByName(pending.select("fact", "id", F.lit(1).alias("_o")))
        .unionByName(fact_anotacion.select(F.lit("anotacion").alias("fact"), F.col("sk_anotacion").alias("id"), F.lit(0).alias("_o")))
        .unionByName(fact_falta.select(F.lit("falta").alias("fact"), F.col("sk_falta").alias("id"), F.lit(0).alias("_o")))
    )
    return held.groupBy("fact", "id").agg(F.max("_o").alias("_o")).select(
        "fact", "id", F.element_at(F.array(F.lit("loaded"), F.lit("parked"), F.lit("rejected")), F.col("_o") + 1).alias("outcome")
    )


def replication_summary(metrics: DataFrame, change_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per feed table: rows read (repeats included); distinct upserts applied, parked and rejected.

    Dimension and period changes are all applied; a fact change counts under
    its record's final outcome.
    """
    reads = metrics.groupBy("table_name").agg(F.sum("rows_read").cast("bigint").alias("rows_read"))
    ups = C.filter_ops(change_log).select(
        "table_name", F.coalesce(F.col("anotacion.id"), F.col("falta.id")).alias("id"),
        F.when(F.col("table_name") == "Anotacion", "anotacion").when(F.col("table_name") == "Falta", "falta").alias("fact"),
    )
    j = ups.join(outcomes, ["fact", "id"], "left")
    is_fact = F.col("fact").isNotNull()
    counts = j.groupBy("table_name").agg(
        F.count_if(~is_fact | (F.col("outcome") == "loaded")).cast("bigint").alias("rows_applied"),
        F.count_if(is_fact & (F.col("outcome") == "parked")).cast("bigint").alias("rows_parked"),
        F.count_if(is_fact & (F.col("outcome") == "rejected")).cast("bigint").alias("rows_rejected"),
    )
    out = side_by_side(reads, counts).where("rows_read IS NOT NULL")  # tables without metrics are left out
    return out.select(
        "table_name", "rows_read",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_applied", "rows_parked", "rows_rejected")],
    )


def replication_lag(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per table, commit time of its greatest position and max(as_of - it, 0) seconds (NULL stays NULL)."""
    per = feed.groupBy("table_name").agg(F.max_by("commit_ts", "lsn").alias("newest_commit_ts"))
    lag = seconds_between(F.col("newest_commit_ts"), ts_lit(as_of))
    return per.select(
        "table_name", "newest_commit_ts",
        F.when(lag.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(lag, F.lit(0.0))).alias("lag_seconds"),
    )


def lag_history(feed: DataFrame, first_hour: dt.datetime, last_hour: dt.datetime) -> DataFrame:
    """Hourly lag readings per table: at each whole hour h, h minus the newest commit at or before h.

    Each commit is assigned to the first whole hour at or after it; a running
    maximum over the hours (one window per table, a few hundred rows each)
    gives the newest commit at or before every hour.  Hours before a table's
    first change give no reading.
    """
    lo, hi = ts_lit(first_hour), ts_lit(last_hour)
    trunc = F.date_trunc("hour", F.col("commit_ts")).cast("timestamp_ntz")
    hour = F.when(trunc == F.col("commit_ts"), trunc).otherwise(trunc + F.expr("INTERVAL 1 HOUR"))
    per_hour = (
        feed.select("table_name", "commit_ts", F.greatest(hour, lo).alias("h"))
        .where(F.col("h") <= hi)
        .groupBy("table_name", "h").agg(F.max("commit_ts").alias("newest"))
    )
    first = per_hour.groupBy("table_name").agg(F.min("h").alias("h0"))
    grid = first.select("table_name", F.explode(F.sequence("h0", hi, F.expr("INTERVAL 1 HOUR"))).alias("h"))
    from pyspark.sql import Window

    w = Window.partitionBy("table_name").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    readings = grid.join(per_hour, ["table_name", "h"], "left").withColumn("newest", F.max("newest").over(w))
    return readings.select("table_name", "h", seconds_between(F.col("newest"), F.col("h")).alias("lag_seconds"))


def lag_alerts(history: DataFrame) -> DataFrame:
    """Readings, average and maximum lag per table against the 60 s target and 300 s alert."""
    return history.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg("lag_seconds").alias("avg_lag_seconds"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    ).select(
        "*", (F.col("avg_lag_seconds") < LAG_TARGET_SECONDS).alias("meets_target"), (F.col("max_lag_seconds") > LAG_ALERT_SECONDS).alias("alert"),
    )
