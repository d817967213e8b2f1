"""Data-quality rules and checks: NOT NULL and length rules, unique and foreign keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ts_lit

# The warehouse's column rules per target table: (column, rule, maximum length or None).
COLUMN_RULES: dict[str, list[tuple[str, str, int | None]]] = {
    "dim_equipo": [("nombre", "not_null", None), ("nombre", "max_length_120", 120), ("ciudad", "max_length_120", 120)],
    "dim_jugador": [
        ("nombre", "not_null", None),
        ("nombre", "max_length_120", 120),
        ("apellido", "max_length_120", 120),
        ("equipo_actual", "max_length_120", 120),
        ("nacionalidad", "max_length_80", 80),
    ],
    "dim_partido": [
        ("fecha_hora", "not_null", None),
        ("equipo_local", "max_length_120", 120),
        ("equipo_visita", "max_length_120", 120),
        ("localidad", "max_length_120", 120),
        ("torneo", "max_length_120", 120),
        ("temporada", "max_length_20", 20),
    ],
    "fact_anotacion": [("puntos", "not_null", None)],
    "fact_falta": [("cantidad", "not_null", None)],
}


def rule_broken(col: str, limit: int | None) -> Column:
    if limit is None:
        return F.col(col).isNull()
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def split_by_rules(df: DataFrame, target: str, key: str, found_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(rows keeping every rule, quarantine rows: one per broken rule of a set-aside row)."""
    rules = COLUMN_RULES[target]
    broken = F.filter(
        F.array(
            *[
                F.when(rule_broken(c, n), F.struct(F.lit(c).alias("col"), F.lit(r).alias("rule"), F.col(c).cast("string").alias("value")))
                for c, r, n in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    flagged = df.withColumn("_broken", broken)
    good = flagged.where(F.size("_broken") == 0).drop("_broken")
    bad = flagged.where(F.size("_broken") > 0).select(
        F.lit(target).alias("target"),
        F.col(key).alias("nk"),
        F.explode("_broken").alias("b"),
    ).select("target", "nk", "b.col", "b.rule", "b.value", ts_lit(found_at).alias("found_at"))
    return good, bad


def rule_counts(quarantine: DataFrame) -> DataFrame:
    """One row per column rule with its violations among the quarantine rows, zeros included."""
    rules = [(target, c, r) for target, listed in COLUMN_RULES.items() for c, r, _ in listed]
    every = quarantine.sparkSession.createDataFrame(rules, "target string, col string, rule string")
    found = quarantine.groupBy("target", "col", "rule").agg(F.count("*").alias("violations"))
    return every.join(found, ["target", "col", "rule"], "left").withColumn("violations", F.coalesce("violations", F.lit(0)).cast("bigint"))


def next_quarantine(old: DataFrame, checked: DataFrame, broken: DataFrame) -> DataFrame:
    """The quarantine after rows with the keys `checked` (target, nk) were tested and `broken` was found.

    Rows that pass now leave it. A rule that was already broken keeps the time it was first found.
    """
    rule = ["target", "nk", "col", "rule"]
    first = old.groupBy(*rule).agg(F.min("found_at").alias("_first"))
    now = broken.join(first, rule, "left").withColumn("found_at", F.least("found_at", "_first")).drop("_first")
    tested = (old["target"] == checked["target"]) & old["nk"].eqNullSafe(checked["nk"])
    return old.join(checked, tested, "left_anti").unionByName(now)


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row: (table_name, key_value, rows)."""
    kv = F.concat_ws(":", *[F.col(k).cast("string") for k in keys]) if len(keys) > 1 else F.col(keys[0]).cast("string")
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), kv.alias("key_value"), F.col("rows").cast("bigint"))
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Non-NULL references with no parent row: (relation, missing_id, rows).

    The child is grouped on the reference first, so the anti join sees one
    row per referenced value rather than one per referencing row.
    """
    refs = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("missing_id")).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(pk).alias("missing_id")).distinct()
    return refs.join(keys, "missing_id", "left_anti").select(
        F.lit(relation).alias("relation"), F.col("missing_id").cast("bigint"), F.col("rows").cast("bigint")
    )


REGULAR_PERIODS = (1, 2, 3, 4)


def unscored_periods(partidos: DataFrame, cuartos: DataFrame, anotaciones: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Periods of matches that started before `as_of` for which no scoring record counts, and why."""
    played = partidos.where(F.col("FechaHora") < ts_lit(as_of)).select(F.col("id_Partido").alias("id_partido"), F.col("FechaHora").alias("fecha_hora"))
    held = cuartos.select("id_partido", "nro_cuarto").distinct().withColumn("held", F.lit(True))
    regular = played.select("id_partido", F.explode(F.array(*map(F.lit, REGULAR_PERIODS))).alias("nro_cuarto"), F.lit(False).alias("held"))
    periods = regular.unionByName(held).groupBy("id_partido", "nro_cuarto").agg(F.max("held").alias("held"))
    scored = anotaciones.where("total_anotaciones IS NOT NULL").select("id_partido", "id_cuarto").distinct().join(cuartos, ["id_partido", "id_cuarto"]).select("id_partido", "nro_cuarto")
    return periods.join(scored, ["id_partido", "nro_cuarto"], "left_anti").join(played, "id_partido").select(
        "id_partido", "nro_cuarto", "fecha_hora", F.when(F.col("held"), "sin_puntos").otherwise("sin_cuarto").alias("motivo")
    )


def schedule_conflicts(partidos: DataFrame, minutes: int = 120) -> DataFrame:
    """Pairs of matches that start less than `minutes` apart and share a venue or a team.

    Matches meet by shared id and time slot, a slot being `minutes` long: the later match of a pair lies in the
    earlier one's slot or in the next.
    """
    start = F.timestamp_diff("MICROSECOND", ts_lit("2000-01-01 00:00:00"), F.col("FechaHora"))
    needs = F.array(*[F.struct(F.lit(kind).alias("tipo"), F.col(c).alias("id")) for kind, c in (("localidad", "id_Localidad"), ("equipo", "id_Local"), ("equipo", "id_Visitante"))])
    uses = partidos.where("FechaHora IS NOT NULL").select(F.col("id_Partido").alias("m"), start.alias("at"), F.explode(needs).alias("n"))
    uses = uses.select("m", "at", "n.*").where("id IS NOT NULL").distinct()
    span = minutes * 60_000_000
    slot = F.floor(F.col("at") / span)
    early = uses.select("tipo", "id", F.explode(F.array(slot, slot + 1)).alias("slot"), F.col("m").alias("a"), F.col("at").alias("a_at"))
    late = uses.select("tipo", "id", slot.alias("slot"), F.col("m").alias("b"), F.col("at").alias("b_at"))
    apart = F.col("b_at") - F.col("a_at")
    pairs = early.join(late, ["tipo", "id", "slot"]).where((apart < span) & ((apart > 0) | ((apart == 0) & (F.col("a") < F.col("b")))))
    return pairs.select("tipo", "id", F.least("a", "b").alias("partido_1"), F.greatest("a", "b").alias("partido_2"), F.floor(apart / 60_000_000).cast("int").alias("minutos"))
