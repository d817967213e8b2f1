"""Histories from snapshot and change feed: what a source row looked like, and from when to when.

A key's states are its snapshot row, then its inserts, after-images and deletes in log order; of several changes in one
transaction only the last counts. States that are equal in the columns of interest make one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators import cdc as C
from courtside.schemas import OP_AFTER, OP_DELETE, OP_INSERT

AUDIT = ("FechaCrea", "FechaActualiza")


def turning_points(snapshot: DataFrame, changes: DataFrame, table: str, compared: list[str]) -> DataFrame:
    """The states of each key that differ from the state before in `compared` or in being deleted.

    Returns the source columns, `since` (commit time of the change; NULL for a snapshot row), `until` (that of the next
    turning point), `deleted`, and `before`: the state before, NULL if there was none. A key's states are few, so one
    window per key is safe.
    """
    key = C.TABLE_KEY[table]
    fields = snapshot.columns
    feed = C.images(changes, table).where(F.col("operation").isin(OP_DELETE, OP_INSERT, OP_AFTER) & F.col(key).isNotNull())
    feed = C.last_per_key(feed, [key, "lsn"], F.col("seq"))
    states = (
        snapshot.select(*fields, F.lit(C.BEFORE_ALL).alias("lsn"), F.lit(None).cast("timestamp_ntz").alias("since"), F.lit(False).alias("deleted"))
        .unionByName(feed.select(*fields, "lsn", F.col("commit_ts").alias("since"), (F.col("operation") == OP_DELETE).alias("deleted")))
        .withColumn("state", F.when(F.col("deleted"), F.struct(F.lit(True).alias("deleted"), *[F.lit(None).cast(snapshot.schema[c].dataType).alias(c) for c in compared])).otherwise(F.struct(F.lit(False).alias("deleted"), *compared)))
    )
    order = Window.partitionBy(key).orderBy("lsn")
    points = states.withColumn("before", F.lag("state").over(order)).where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return points.withColumn("until", F.lead("since").over(order)).drop("state")


def player_teams(jugadores: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per player and unbroken time with one team; a NULL team is one too, and a delete ends a stay."""
    points = turning_points(jugadores, changes, "Jugadores", ["id_Equipo"]).where(~F.col("deleted"))
    return points.select(F.col("id_Jugador").alias("id_jugador"), F.col("id_Equipo").alias("id_equipo"), F.col("since").alias("desde"), F.col("until").alias("hasta"))


def dimension_versions(snapshot: DataFrame, changes: DataFrame, table: str, start: Column) -> DataFrame:
    """Every version of a table's rows: all source columns, version (from 1), vigente_desde (`start` for a snapshot row),
    vigente_hasta, and cambios: the columns that differ from the version before, unless a delete came between."""
    key = C.TABLE_KEY[table]
    compared = [c for c in snapshot.columns if c not in (key, *AUDIT)]
    points = turning_points(snapshot, changes, table, compared).where(~F.col("deleted"))
    names = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared])
    return points.select(
        *snapshot.columns,
        F.row_number().over(Window.partitionBy(key).orderBy("lsn")).alias("version"),
        F.coalesce("since", start).alias("vigente_desde"),
        F.col("until").alias("vigente_hasta"),
        F.when(~F.col("before.deleted"), names).alias("cambios"),
    )
