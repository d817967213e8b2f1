"""Comparing tables row by row: two warehouses with each other, and a warehouse with its source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import cdc as C
from courtside.operators.reconcile import RECONCILED
from courtside.sources.snapshot import SourceTables
from courtside.sources.warehouse import Warehouse

# Natural key of each table. All other columns are compared, but for surrogate keys and marks of the run.
NATURAL_KEYS = {
    "dim_equipo": ["nk_equipo_id"], "dim_jugador": ["nk_jugador_id"], "dim_partido": ["nk_partido_id"],
    "dim_localidad": ["nk_localidad_id", "nombre"], "dim_tiempo": ["sk_tiempo"],
    "fact_anotacion": ["sk_anotacion"], "fact_falta": ["sk_falta"], "pending_facts": ["fact", "id"], "rejected_facts": ["fact", "id"],
}
RUN_MARKS = {"vigente_desde", "parked_at", "rejected_at", "_lsn", "_seq"}
SURROGATES = {"sk_equipo", "sk_jugador", "sk_partido", "sk_localidad"}


def differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows (of `left`), only_left, only_right, and different: pairs that differ in any other column, null-safely."""
    values = [c for c in left.columns if c not in keys]
    a = left.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)], F.struct(F.lit(1), *values).alias("a"))
    b = right.select(*[F.col(c).alias(f"r{i}") for i, c in enumerate(keys)], F.struct(F.lit(1), *values).alias("b"))
    both = a.join(b, [F.col(f"k{i}").eqNullSafe(F.col(f"r{i}")) for i in range(len(keys))], "full_outer")
    return both.agg(
        F.count("a").alias("rows"), F.count_if(F.col("b").isNull()).alias("only_left"), F.count_if(F.col("a").isNull()).alias("only_right"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull() & ~F.col("a").eqNullSafe(F.col("b"))).alias("different"),
    )


def _used_seconds(wh: Warehouse) -> DataFrame:
    used = wh.read("fact_anotacion").select("sk_tiempo").union(wh.read("fact_falta").select("sk_tiempo")).distinct()
    return wh.read("dim_tiempo").join(used, "sk_tiempo", "left_semi")


def compare_warehouses(left: Warehouse, right: Warehouse) -> DataFrame:
    """`differences` per table, by natural keys; of the time dimension only seconds that a fact uses.

    Warehouses that started from the same state still share the folders that neither has rewritten. Their rows are the
    same files on both sides, so they are counted, and only the other folders' rows are joined.
    """
    parts = []
    for table, keys in NATURAL_KEYS.items():
        shared = left.shared_parts(right, table)
        if table == "dim_tiempo":
            a, b = _used_seconds(left), _used_seconds(right)
        else:
            a, b = (w.read(table, set(w.parts(table)) - shared) for w in (left, right))
        columns = [c for c in a.columns if c in keys or c not in RUN_MARKS | SURROGATES]
        found = differences(a.select(*columns), b.select(*columns), keys)
        if shared:
            same = left.read(table, shared).agg(F.count("*").alias("rows"), *(F.lit(0).alias(c) for c in found.columns[1:]))
            found = found.unionByName(same).agg(*(F.sum(c).alias(c) for c in found.columns))
        parts.append(found.select(F.lit(table).alias("target"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _sides(src: SourceTables, changes: DataFrame, wh: Warehouse) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per label the current source rows and the warehouse rows, both as nk and the columns to compare."""
    feed = {"equipos": "Equipos", "jugadores": "Jugadores", "partidos": "Partidos", "anotaciones": "Anotacion", "faltas": "Falta"}
    now = {name: C.current_rows(getattr(src, name), changes, table).where(~F.col("borrado")) for name, table in feed.items()}
    names = now["equipos"].select("id_Equipo", "Nombre")

    def named(rows: DataFrame, key: str, out: str) -> DataFrame:
        return rows.join(names.select(F.col("id_Equipo").alias(key), F.col("Nombre").alias(out)), key, "left")

    source = {
        "equipos": now["equipos"].select(F.col("id_Equipo").alias("nk"), F.col("Nombre").alias("nombre")),
        "jugadores": named(now["jugadores"].withColumnRenamed("Nombre", "_nombre"), "id_Equipo", "equipo_actual").select(
            F.col("id_Jugador").alias("nk"), F.col("_nombre").alias("nombre"), F.col("Apellido").alias("apellido"), F.col("Numero_jugador").alias("numero"),
            "edad", F.col("altura").alias("estatura_cm"), "nacionalidad", "equipo_actual",
        ),
        "partidos": named(named(now["partidos"], "id_Local", "equipo_local"), "id_Visitante", "equipo_visita").select(
            F.col("id_Partido").alias("nk"), F.col("FechaHora").alias("fecha_hora"), "equipo_local", "equipo_visita"
        ),
        "anotaciones": now["anotaciones"].select(F.col("id").alias("nk"), F.col("total_anotaciones").alias("puntos")),
        "faltas": now["faltas"].select(F.col("id").alias("nk"), F.col("total_falta").alias("cantidad")),
    }
    return {
        label: (source[name], wh.read(target).select(F.col(NATURAL_KEYS[target][0]).alias("nk"), *source[name].columns[1:]))
        for label, name, target in RECONCILED
    }


def value_findings(src: SourceTables, changes: DataFrame, wh: Warehouse) -> DataFrame:
    """What differs between the current source and the warehouse: label, nk, issue and col.

    issue is 'missing' (no warehouse row), 'extra' (no source row) or 'different', then one row per column. A missing
    text equals an empty one. Copied team names are compared with the team's present name.
    """
    parts = []
    for label, (source, target) in _sides(src, changes, wh).items():
        columns = source.columns[1:]
        both = source.alias("s").join(target.alias("t"), F.col("s.nk") == F.col("t.nk"), "full_outer")

        def value(side: str, c: str):
            return F.coalesce(F.col(f"{side}.{c}"), F.lit("")) if source.schema[c].dataType.typeName() == "string" else F.col(f"{side}.{c}")

        unequal = F.array_compact(F.array(*[F.when(~value("s", c).eqNullSafe(value("t", c)), F.lit(c)) for c in columns]))
        issue = (
            F.when(F.col("t.nk").isNull(), F.array(F.struct(F.lit("missing").alias("issue"), F.lit(None).cast("string").alias("col"))))
            .when(F.col("s.nk").isNull(), F.array(F.struct(F.lit("extra").alias("issue"), F.lit(None).cast("string").alias("col"))))
            .otherwise(F.transform(unequal, lambda c: F.struct(F.lit("different").alias("issue"), c.alias("col"))))
        )
        parts.append(both.select(F.lit(label).alias("label"), F.coalesce("s.nk", "t.nk").alias("nk"), F.explode(issue).alias("i")).select("label", "nk", "i.issue", "i.col"))
    return reduce(DataFrame.unionByName, parts)
