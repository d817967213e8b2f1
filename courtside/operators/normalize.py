"""Row shaping: normalizers, numeric coercion, schema conformance,
audit stamping and UTC normalization."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import name_or_empty, ts_lit


def normalize_teams(teams: DataFrame) -> DataFrame:
    """Team extract -> dimension attributes: missing name '', empty code NULL, active."""
    return teams.select(
        F.col("id_equipo").alias("nk_equipo_id"),
        name_or_empty(F.col("nombre")).alias("nombre"),
        F.col("ciudad"),
        F.nullif(F.col("codigo"), F.lit("")).alias("codigo"),
        F.lit(True).alias("activo"),
    )


def normalize_players(players: DataFrame) -> DataFrame:
    """Player extract -> dimension attributes: missing name ''; 0 is a valid shirt number."""
    return players.select(
        F.col("id_jugador").alias("nk_jugador_id"),
        name_or_empty(F.col("nombre")).alias("nombre"),
        "apellido",
        F.col("numero").cast("int").alias("numero"),
        "posicion",
        F.col("edad").cast("int").alias("edad"),
        F.col("estatura_cm").cast("int").alias("estatura_cm"),
        "nacionalidad",
        F.col("equipo_nombre").alias("equipo_actual"),
    )


def normalize_matches(matches: DataFrame) -> DataFrame:
    """Match extract -> dimension attributes."""
    return matches.select(
        F.col("id_partido").alias("nk_partido_id"),
        "fecha_hora",
        F.col("local_nombre").alias("equipo_local"),
        F.col("visita_nombre").alias("equipo_visita"),
        "localidad",
        "torneo",
        "temporada",
        "id_local",
        "id_visitante",
    )


def to_int(c: Column) -> Column:
    """Number-like value -> INT, unparseable -> NULL; through a decimal so large keys keep their digits.

    Fractions are truncated toward zero.
    """
    d = F.col(c) if isinstance(c, str) else c
    return d.cast("string").try_cast("decimal(38,6)").try_cast("bigint")


def coerce_numeric(records: DataFrame, measure: str) -> DataFrame:
    """Fact keys, period and measure as integers; unparseable values become NULL."""
    out = records
    for c in ("id", "id_partido", "id_jugador", "id_cuarto"):
        out = out.withColumn(c, to_int(F.col(c)).cast("bigint"))
    return out.withColumn(measure, to_int(F.col(measure)).try_cast("int"))


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape rows to a typed table.  Omitted columns take their default (else NULL);
    a column that is present keeps its values, explicit NULLs included."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def warehouse_defaults(as_of: dt.datetime) -> dict[str, Column]:
    """Defaults of the warehouse DDL: active true, quantity 1, valid-from and event time now."""
    now = ts_lit(as_of)
    return {"activo": F.lit(True), "cantidad": F.lit(1), "vigente_desde": now, "ts_evento": now}


def stamp_audit_columns(df: DataFrame, key: str, updated_keys: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Move FechaActualiza of updated keys to as_of; add missing audit columns stamped as_of."""
    now = ts_lit(as_of)
    out = df
    for c in ("FechaCrea", "FechaActualiza"):
        if c not in out.columns:
            out = out.withColumn(c, now)
    hits = updated_keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    out = out.join(hits, out[key] == hits["_k"], "left")
    return out.withColumn("FechaActualiza", F.when(F.col("_hit"), now).otherwise(F.col("FechaActualiza"))).drop("_k", "_hit")


def normalize_utc(c: Column, source_tz: str) -> Column:
    """A zone-less local time in `source_tz` expressed as zone-less UTC (fractions kept)."""
    return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), c).cast("timestamp_ntz")
