"""Read the source tables with their declared schemas and validate them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import SOURCE_KEYS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found, declared, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_source(spark: SparkSession, base: str, name: str, validate: bool = True) -> DataFrame:
    """Read one source table with its declared schema, never an inferred one.

    The file footer's schema is compared first (a metadata read), so a missing
    column or a changed type fails the run instead of silently reading NULLs.
    """
    path = table_path(base, name)
    declared = SOURCE_SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class SourceTables:
    """The seven source tables of one snapshot."""

    localidades: DataFrame
    equipos: DataFrame
    jugadores: DataFrame
    partidos: DataFrame
    cuartos: DataFrame
    anotaciones: DataFrame
    faltas: DataFrame

    def map(self, fn) -> "SourceTables":
        return SourceTables(**{k: fn(k, v) for k, v in self.__dict__.items()})


def read_sources(spark: SparkSession, base: str, validate: bool = True) -> SourceTables:
    return SourceTables(**{n: read_source(spark, base, n, validate) for n in SOURCE_SCHEMAS})


def snapshot_profile(src: SourceTables) -> DataFrame:
    """Per table: rows, NULL keys, duplicate keys, NULL and backwards audit stamps.

    Each table is profiled in one grouped pass on its key: the per-key partial
    counts are combined map-side, then summed into one row.
    """
    out = None
    for name in SOURCE_SCHEMAS:
        df = getattr(src, name)
        keys = list(SOURCE_KEYS[name])
        null_key_cols = ["id_partido", "id_cuarto"] if name == "cuartos" else keys
        null_key = F.lit(False)
        for k in null_key_cols:
            null_key = null_key | F.col(k).isNull()
        # groupBy treats NULL as one value, as the duplicate rule requires
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(null_key).alias("nk"),
            F.count_if(F.col("FechaCrea").isNull() | F.col("FechaActualiza").isNull()).alias("na"),
            F.count_if(F.col("FechaActualiza") < F.col("FechaCrea")).alias("nb"),
        )
        part = per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("nk"), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_keys"),
            F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("null_audit"),
            F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("audit_backwards"),
        )
        out = part if out is None else out.unionByName(part)
    return out
