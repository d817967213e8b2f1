"""Fact loading: key resolution, disposition, upserts,
fact deletes and parked records.

Every record ends in exactly one place: the fact table (loaded), the pending
table (parked until its match or team exists) or the rejected table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import event_month, time_key, ts_lit

FACT_TABLE = {"anotacion": "fact_anotacion", "falta": "fact_falta"}
FACT_ID = {"anotacion": "sk_anotacion", "falta": "sk_falta"}
FACT_MEASURE = {"anotacion": "puntos", "falta": "cantidad"}


def outcome_of(resolved: DataFrame) -> DataFrame:
    """First applicable rule sets outcome and reason."""
    rule = (
        F.when(~F.col("match_found"), F.struct(F.lit("parked").alias("outcome"), F.lit("match_unknown").alias("reason")))
        .when(F.col("ambiguous"), F.struct(F.lit("rejected").alias("outcome"), F.lit("ambiguous_period").alias("reason")))
        .when(F.col("sk_equipo").isNull(), F.struct(F.lit("parked").alias("outcome"), F.lit("team_unknown").alias("reason")))
        .when(F.col("measure").isNull(), F.struct(F.lit("rejected").alias("outcome"), F.lit("measure_null").alias("reason")))
        .otherwise(F.struct(F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("reason")))
    )
    return resolved.withColumn("_o", rule).withColumn("outcome", F.col("_o.outcome")).withColumn("reason", F.col("_o.reason")).drop("_o")


def fact_rows(resolved: DataFrame, fact: str) -> DataFrame:
    """Loaded records shaped as the fact table."""
    fid, measure = FACT_ID[fact], FACT_MEASURE[fact]
    kind = "tipo_tiro" if fact == "anotacion" else "tipo_falta"
    return resolved.where((F.col("outcome") == "loaded") & (F.col("fact") == fact)).select(
        F.col("id").alias(fid),
        "sk_partido",
        time_key(F.col("ts_evento")).alias("sk_tiempo"),
        "sk_equipo",
        "sk_jugador",
        F.col("id_partido").alias("nk_partido_id"),
        "nk_equipo_id",
        "nk_jugador_id",
        "cuarto",
        F.col("measure").alias(measure),
        F.lit(None).cast("string").alias(kind),
        "ts_evento",
        "_lsn",
        "_seq",
        event_month(F.col("ts_evento")).alias("mes_evento"),
    )


RAW_COLS = ["fact", "id", "id_partido", "id_jugador", "id_cuarto", "measure", "FechaCrea", "FechaActualiza", "_lsn", "_seq"]


def held_rows(resolved: DataFrame, outcome: str, at: dt.datetime | Column) -> DataFrame:
    """Parked or rejected records with their raw values and reason."""
    stamp = at if isinstance(at, Column) else ts_lit(at)
    col = "parked_at" if outcome == "parked" else "rejected_at"
    return resolved.where(F.col("outcome") == outcome).select(*RAW_COLS, "reason", stamp.alias(col))


def disposition(resolved: DataFrame) -> DataFrame:
    return resolved.select("fact", "id", "outcome", "reason")


def replace_held(old: DataFrame, resolved: DataFrame, outcome: str, at: dt.datetime | Column) -> DataFrame:
    """New content of the pending or rejected table after `resolved` records were processed.

    Every resolved record leaves its previous entry; those with this outcome
    come back with their reason.  A record that was already held keeps the
    time it was first set aside, so a retry or a replay changes nothing.
    """
    col = "parked_at" if outcome == "parked" else "rejected_at"
    ids = resolved.select("fact", "id").distinct()
    kept = old.join(ids, ["fact", "id"], "left_anti")
    new = held_rows(resolved, outcome, at)
    first = old.select("fact", "id", F.col(col).alias("_first"))
    new = new.join(first, ["fact", "id"], "left").withColumn(col, F.coalesce(F.col("_first"), F.col(col))).drop("_first")
    return kept.unionByName(new)
