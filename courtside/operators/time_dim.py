"""Sparse time dimension: one row per distinct second seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import time_key, trunc_second


def time_rows(seconds: DataFrame, col: str = "ts") -> DataFrame:
    """Calendar attributes of each distinct second of `col` (NULLs dropped, fractions truncated)."""
    s = seconds.select(trunc_second(F.col(col)).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    return s.select(
        time_key(F.col("ts")).alias("sk_tiempo"),
        F.to_date("ts").alias("fecha"),
        F.year("ts").alias("anio"),
        F.month("ts").alias("mes"),
        F.dayofmonth("ts").alias("dia"),
        F.quarter("ts").alias("trimestre"),
        F.hour("ts").alias("hora"),
        F.minute("ts").alias("minuto"),
        F.second("ts").alias("segundo"),
        F.date_format("ts", "MMM").alias("nombre_mes"),
        F.date_format("ts", "EEE").alias("nombre_dia"),
    )


def new_time_rows(candidates: Column | DataFrame, existing: DataFrame, col: str = "ts") -> DataFrame:
    """Seconds of `candidates` not yet in the dimension."""
    rows = time_rows(candidates, col)
    return rows.join(existing.select("sk_tiempo"), "sk_tiempo", "left_anti")
