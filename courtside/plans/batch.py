"""Batch load: full, incremental (watermark) and explicit-range runs.

One lazy plan per target table; rows never pass through the driver.  Order
of writes: dimensions, time dimension, facts with their pending and rejected
records, and the high-water mark last, so a failed run leaves the old mark and
a rerun repeats the same window.  Every write is a merge by natural key (facts
by source id), so a rerun changes nothing.

After the first load, players and matches are merged in the blocks of ids that
the window touches, and records are resolved against the matches that they name.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import id_block, id_blocks, parse_bound, ts_lit
from courtside.functions.concurrency import run_all_or_raise
from courtside.operators import extract as X
from courtside.operators import facts as FX
from courtside.operators import normalize as N
from courtside.operators.keys import current_max
from courtside.operators.merge import scd1_merge
from courtside.operators.quality import next_quarantine, split_by_rules
from courtside.operators.time_dim import new_time_rows
from courtside.operators.windows import date_bounds, filter_audit_window, filter_matches
from courtside.plans import control
from courtside.plans.fact_store import stored_facts, upsert_facts
from courtside.sources.snapshot import SourceTables
from courtside.sources.warehouse import Warehouse
from courtside.workspace import settled

log = logging.getLogger(__name__)

BATCH_TARGETS = [
    "dim_equipo", "dim_jugador", "dim_partido", "dim_tiempo",
    "fact_anotacion", "fact_falta", "pending_facts", "rejected_facts",
]


@dataclass
class LoadResult:
    window: tuple[dt.datetime | None, dt.datetime | None]
    old_mark: dt.datetime | None
    new_mark: dt.datetime | None
    extracted: dict[str, int] = field(default_factory=dict)


def buckets_of(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "64"))


def current(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(table)


def period_rows_from_source(cuartos: DataFrame) -> DataFrame:
    """Current period rows of a snapshot: one per (match, period id, team), latest update's number."""
    return cuartos.groupBy("id_partido", "id_cuarto", "id_equipo").agg(
        F.max_by("nro_cuarto", X._latest_order()).alias("nro_cuarto"),
        F.max("FechaActualiza").alias("FechaActualiza"),
    ).select("*", F.lit(None).cast("binary").alias("_lsn"), F.lit(None).cast("bigint").alias("_seq"))


def batch_load(
    spark: SparkSession,
    src: SourceTables,
    wh: Warehouse,
    as_of: dt.datetime,
    desde: str | dt.datetime | None = None,
    hasta: str | dt.datetime | None = None,
    proceso: str = "etl_batch",
) -> LoadResult:
    """Run one batch load into `wh` and advance its mark."""
    nb = buckets_of(spark)
    wh.begin()
    control.ensure_mark(wh, proceso)
    old = control.last_mark(wh, proceso)
    if old is None:
        lo = hi = None  # first run: full load, any explicit range is ignored
    else:
        lo, hi = date_bounds(parse_bound(desde), parse_bound(hasta), old, as_of)
    now = ts_lit(as_of)

    # -- extracts ------------------------------------------------------------
    teams_x = X.extract_teams(filter_audit_window(src.equipos, lo, hi), src.localidades)
    players_x = X.extract_players(filter_audit_window(src.jugadores, lo, hi), src.equipos)
    matches_x = X.extract_matches(filter_matches(src.partidos, lo, hi), src.equipos, src.localidades)
    # one job counts the rows of the three extracts and finds the blocks of ids that they touch
    extracts = (("teams", teams_x, "id_equipo"), ("players", players_x, "id_jugador"), ("matches", matches_x, "id_partido"))
    counted = reduce(DataFrame.unionByName, (
        rows.agg(F.lit(name).alias("k"), F.count(F.lit(1)).alias("n"), F.collect_set(id_block(F.col(key))).alias("blocks")) for name, rows, key in extracts
    )).collect()
    extracted = {r["k"]: int(r["n"]) for r in counted}
    blocks = {r["k"]: None if old is None else r["blocks"] for r in counted}

    # -- dimensions ----------------------------------------------------------
    shaped = {
        "dim_equipo": (N.normalize_teams(teams_x), "nk_equipo_id"),
        "dim_jugador": (N.normalize_players(players_x), "nk_jugador_id"),
        "dim_partido": (N.normalize_matches(matches_x), "nk_partido_id"),
    }
    split = {target: split_by_rules(rows, target, key, as_of) for target, (rows, key) in shaped.items()}
    team_u, player_u, match_u = (good for good, _ in split.values())

    dim_e = scd1_merge(
        current(wh, "dim_equipo"), team_u, "nk_equipo_id", "sk_equipo",
        ["nombre", "ciudad", "codigo", "activo"], ["nombre", "ciudad", "codigo"], as_of, buckets=nb,
        start_after=None if wh.has("dim_equipo") else 0,
    )
    dim_j = scd1_merge(
        wh.read("dim_jugador", blocks["players"]), player_u, "nk_jugador_id", "sk_jugador",
        ["nombre", "apellido", "numero", "posicion", "edad", "estatura_cm", "nacionalidad", "equipo_actual"],
        ["nombre", "apellido", "numero", "posicion", "equipo_actual"], as_of, buckets=nb,
        start_after=current_max(current(wh, "dim_jugador"), "sk_jugador"),
    )
    dim_p = scd1_merge(
        wh.read("dim_partido", blocks["matches"]), match_u, "nk_partido_id", "sk_partido",
        ["fecha_hora", "equipo_local", "equipo_visita", "localidad", "torneo", "temporada", "id_local", "id_visitante"],
        [], as_of, buckets=nb, start_after=current_max(current(wh, "dim_partido"), "sk_partido"),
    )
    # time dimension: every match start seen, only new seconds
    starts = filter_matches(src.partidos, lo, hi).select(F.col("FechaHora").alias("ts"))
    new_seconds = new_time_rows(starts, current(wh, "dim_tiempo"))
    checked = reduce(DataFrame.unionByName, (rows.select(F.lit(target).alias("target"), F.col(key).alias("nk")) for target, (rows, key) in shaped.items()))
    broken = reduce(DataFrame.unionByName, (bad for _, bad in split.values()))
    # the dimensions and the rows set aside do not read each other: written side by side, all before any fact
    run_all_or_raise({
        "dim_equipo": lambda: wh.write("dim_equipo", dim_e),
        "dim_jugador": lambda: wh.write("dim_jugador", dim_j, blocks["players"]),
        "dim_partido": lambda: wh.write("dim_partido", dim_p, blocks["matches"]),
        "periodos": lambda: wh.write("periodos", period_rows_from_source(src.cuartos)),
        "dim_tiempo": lambda: wh.append("dim_tiempo", new_seconds),
        "quarantine": lambda: wh.write("quarantine", next_quarantine(current(wh, "quarantine"), checked, broken)),
    })

    # -- facts: scoring and foul records resolved in one pass ----------------
    none_pos = [F.lit(None).cast("binary").alias("_lsn"), F.lit(None).cast("bigint").alias("_seq"), F.lit(False).alias("_retry")]
    raw = (
        X.raw_scores(filter_audit_window(src.anotaciones, lo, hi)).select("*", *none_pos)
        .unionByName(X.raw_fouls(filter_audit_window(src.faltas, lo, hi)).select("*", *none_pos))
    )
    pending = current(wh, "pending_facts")
    retry = pending.select(*FX.RAW_COLS, F.lit(True).alias("_retry")).join(raw.select("fact", "id"), ["fact", "id"], "left_anti")
    extracted.update(load_fact_records(wh, raw.unionByName(retry), src, as_of, few=old is not None))

    wh.commit()  # the load's tables become visible together, before the mark moves

    new = control.advance_mark(wh, proceso, old, lo, hi, as_of, note=str(extracted))
    log.info("batch load %s..%s extracted %s; mark %s -> %s", lo, hi, extracted, old, new)
    return LoadResult((lo, hi), old, new, extracted)


def batch_match_context(wh: Warehouse, src: SourceTables, named: DataFrame | None = None) -> DataFrame:
    """Source matches with their period map, flagged by presence in the match dimension.

    With `named` (id_partido, each once), only those matches.
    """
    partidos, cuartos, blocks = src.partidos, src.cuartos, None
    if named is not None:
        (blocks,) = id_blocks(named, "id_partido")
        partidos = partidos.join(named.withColumnRenamed("id_partido", "id_Partido"), "id_Partido", "left_semi")
        cuartos = cuartos.join(named, "id_partido", "left_semi")
    dim = wh.read("dim_partido", blocks).select(
        F.col("nk_partido_id").alias("id_partido"), "sk_partido", F.col("id_local").alias("_dl"), F.col("fecha_hora").alias("_df")
    )
    m = partidos.select(
        F.col("id_Partido").alias("id_partido"), F.col("id_Local").alias("id_local"), F.col("FechaHora").alias("fecha_hora")
    ).join(dim, "id_partido", "left")
    m = m.select(
        "id_partido", "sk_partido",
        F.when(F.col("sk_partido").isNotNull(), F.col("_dl")).otherwise(F.col("id_local")).alias("id_local"),
        F.when(F.col("sk_partido").isNotNull(), F.col("_df")).otherwise(F.col("fecha_hora")).alias("fecha_hora"),
    )
    return X.match_context(m, X.period_summary(cuartos))


def resolve_from_source(wh: Warehouse, raw: DataFrame, src: SourceTables, few: bool) -> DataFrame:
    """Raw records with the keys, period, event time and outcome that the source tables and dimensions give them.

    If they are `few` among all records, only the matches that they name are prepared; the result is the same.
    """
    named = raw.select("id_partido").distinct().checkpoint() if few else None
    r = X.resolve_records(raw, batch_match_context(wh, src, named), "left")
    r = r.withColumn("_in_source", F.col("match_found"))
    r = r.withColumn("match_found", F.col("sk_partido").isNotNull())
    teams = wh.read("dim_equipo").select(F.col("nk_equipo_id").alias("_tk"), "sk_equipo")
    r = FX.outcome_of(r.join(teams, r["nk_equipo_id"] == teams["_tk"], "left").drop("_tk", "id_local", "fecha_hora"))
    # only records that are set aside keep their audit stamps, half of a record's bytes
    r = r.withColumns({c: F.when(F.col("outcome") != "loaded", F.col(c)) for c in ("FechaCrea", "FechaActualiza")})
    players = wh.read("dim_jugador").select("nk_jugador_id", "sk_jugador")
    return r.join(players, r["id_jugador"] == players["nk_jugador_id"], "left")


def correct_facts(wh: Warehouse, images: DataFrame, src: SourceTables, fact: str) -> None:
    """Replace stored facts by their source records' corrected images, one raw record with a position each.

    Of a record's images the last one that loads replaces the whole fact: match, team, player, period, measure and event
    time, so the fact can move to another month. Without such an image the fact stays. No fact is added.
    """
    stored = images.join(stored_facts(wh, fact, images).select(F.col(FX.FACT_ID[fact]).alias("id")), "id", "left_semi")
    loads = resolve_from_source(wh, stored, src, few=True).where("outcome = 'loaded'")
    last = loads.groupBy("fact", "id").agg(F.max_by(F.struct(*[c for c in loads.columns if c not in ("fact", "id")]), F.struct("_lsn", "_seq")).alias("_x"))
    wh.begin()
    upsert_facts(wh, fact, FX.fact_rows(last.select("fact", "id", "_x.*").checkpoint(), fact))
    wh.commit()


def load_fact_records(wh: Warehouse, raw: DataFrame, src: SourceTables, as_of: dt.datetime, few: bool) -> dict[str, int]:
    """Resolve records, upsert loaded ones by source id, park or reject the rest.

    Returns, per fact, the number of window records that are in the extract
    (an existing match, not ambiguous).  The resolved records are stored
    once as Parquet: every output reads the columns that it needs instead of
    recomputing the joins or decoding whole rows.
    """
    resolved = settled(resolve_from_source(wh, raw, src, few).withColumn("_in_source", F.col("_in_source") & ~F.col("_retry")))

    counts = {row["fact"]: row["n"] for row in resolved.where(F.col("_in_source") & ~F.col("ambiguous")).groupBy("fact").agg(F.count(F.lit(1)).alias("n")).collect()}
    apply_resolved(wh, resolved, as_of)
    return {"scores": int(counts.get("anotacion", 0)), "fouls": int(counts.get("falta", 0))}


def apply_resolved(wh: Warehouse, resolved: DataFrame, at: dt.datetime) -> None:
    """Write the outcome of resolved records: facts by source id, pending and rejected rows.

    A loaded record replaces its stored fact.  A parked or rejected version of
    a record that is already loaded leaves the stored fact as it is.  Every
    record resolved here leaves its previous pending or rejected entry.
    """
    tasks = {table: (lambda f=fact: upsert_facts(wh, f, FX.fact_rows(resolved, f))) for fact, table in FX.FACT_TABLE.items()}
    for outcome, held_table in (("parked", "pending_facts"), ("rejected", "rejected_facts")):
        tasks[held_table] = (lambda o=outcome, t=held_table: wh.write(t, FX.replace_held(wh.read(t), resolved, o, at)))
    run_all_or_raise(tasks)


def load_counts(wh: Warehouse, targets: list[str] = BATCH_TARGETS) -> DataFrame:
    """(target, rows) after a run; counts come from Parquet metadata."""
    parts = [wh.read(t).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(t).alias("target"), "rows") for t in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
