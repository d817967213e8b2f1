"""Surrogate keys and natural-to-surrogate lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_max(df: DataFrame, sk: str) -> int:
    """Largest surrogate key in a dimension (0 when empty); a single scalar aggregate."""
    v = df.agg(F.max(sk)).first()[0]
    return int(v or 0)


def assign_surrogate_keys(new_keys: DataFrame, key: str, sk: str, start_after: int, buckets: int = 64) -> DataFrame:
    """Give distinct new natural keys distinct surrogate keys above `start_after`, without a global sort.

    Keys are hashed into `buckets` buckets and ranked within their bucket (one
    shuffle, buckets ranked in parallel).  The r-th key of bucket b gets
    start_after + (r - 1) * buckets + b + 1: distinct, positive and above
    every existing key, the same for the same input, and dense up to the
    spread between bucket sizes.
    """
    b = new_keys.select(key).distinct().withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    ranked = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    return ranked.select(
        key, (F.lit(start_after) + (F.col("_rn") - 1) * F.lit(buckets) + F.col("_b") + 1).cast("bigint").alias(sk)
    )


def key_lookups(dim_equipo: DataFrame, dim_jugador: DataFrame, dim_partido: DataFrame) -> DataFrame:
    """(dimension, nk, sk) pairs of the team, player and match dimensions."""
    return (
        dim_equipo.select(F.lit("equipo").alias("dimension"), F.col("nk_equipo_id").alias("nk"), F.col("sk_equipo").alias("sk"))
        .unionByName(dim_jugador.select(F.lit("jugador").alias("dimension"), F.col("nk_jugador_id").alias("nk"), F.col("sk_jugador").alias("sk")))
        .unionByName(dim_partido.select(F.lit("partido").alias("dimension"), F.col("nk_partido_id").alias("nk"), F.col("sk_partido").alias("sk")))
    )
