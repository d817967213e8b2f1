"""Runnable jobs, one per report, check or pipeline step.

Each job takes a SparkSession and the folder holding the source tables
(`<name>.parquet` per table) and returns a DataFrame.  Jobs that work "over the
warehouse" first build it with a full batch load into a fresh folder under the
session's checkpoint directory; within one session that warehouse is built
once per source folder and reused by the reports.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.concurrency import run_all_or_raise
from courtside.operators import extract as X
from courtside.operators import facts as FX
from courtside.operators import keys as K
from courtside.operators import quality as Q
from courtside.operators import reports as R
from courtside.operators import normalize as N
from courtside.operators.reconcile import mismatch_total, reconcile_counts
from courtside.operators.windows import event_window, filter_audit_window
from courtside.plans.batch import batch_load, correct_facts, load_counts
from courtside.sources.snapshot import SourceTables, read_sources, snapshot_profile
from courtside.sources.warehouse import Warehouse
from courtside.workspace import new_location
from courtside.session import configure
from courtside.operators import cdc as C
from courtside.operators import metrics as MX
from courtside.plans import refresh as RF
from courtside.plans.replicate import Base, apply_changes, fact_deletes, fact_images, team_upserts, zeroed_facts
from courtside.schemas import FEED_TABLES
from courtside.sources.changes import lsn_bounds, read_changes, read_range
from courtside.sources.snapshot import table_path
from courtside.operators.mapping import CATALOG, apply_mapping as map_rows
from courtside.operators.merge import scd1_merge
from courtside.schemas import DIM_EQUIPO

SNAPSHOT_AS_OF = dt.datetime(2025, 1, 1)  # the source snapshot's time
FEED_END = dt.datetime(2025, 2, 1)  # end of the change feed's month

_BUILT: dict[tuple, str] = {}


def sources(spark: SparkSession, sf_dir: str) -> SourceTables:
    configure(spark)  # UTC session clock, adaptive execution
    return read_sources(spark, sf_dir)


def full_load_warehouse(spark: SparkSession, sf_dir: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> Warehouse:
    """The warehouse after a first (full) batch load of `sf_dir`; built once per session."""
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), as_of, "full")
    if key not in _BUILT:
        wh = Warehouse(spark, new_location(spark, "warehouse"))
        batch_load(spark, sources(spark, sf_dir), wh, as_of)
        _BUILT[key] = wh.root
    return Warehouse(spark, _BUILT[key])


# -- scans and extracts ------------------------------------------------------------

def load_source_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of the seven source tables read with their declared schemas."""
    return snapshot_profile(sources(spark, sf_dir))


def extract_teams(spark, sf_dir):
    s = sources(spark, sf_dir)
    return X.extract_teams(s.equipos, s.localidades)


def extract_players(spark, sf_dir):
    s = sources(spark, sf_dir)
    return X.extract_players(s.jugadores, s.equipos)


def extract_matches(spark, sf_dir):
    s = sources(spark, sf_dir)
    return X.extract_matches(s.partidos, s.equipos, s.localidades).drop("id_local", "id_visitante")


def extract_scores(spark, sf_dir):
    s = sources(spark, sf_dir)
    return X.extract_scores(s.anotaciones, s.partidos, s.cuartos)


def extract_fouls(spark, sf_dir):
    s = sources(spark, sf_dir)
    return X.extract_fouls(s.faltas, s.partidos, s.cuartos)


WINDOW = (dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 31))


def filter_audit_window_job(spark, sf_dir, lo: dt.datetime = WINDOW[0], hi: dt.datetime = WINDOW[1]):
    """(table_name, id) of team, player, scoring and foul rows created or updated in [lo, hi]."""
    s = sources(spark, sf_dir)
    parts = [
        ("equipos", s.equipos, "id_Equipo"), ("jugadores", s.jugadores, "id_Jugador"),
        ("anotaciones", s.anotaciones, "id"), ("faltas", s.faltas, "id"),
    ]
    out = None
    for name, df, key in parts:
        p = filter_audit_window(df, lo, hi).select(F.lit(name).alias("table_name"), F.col(key).alias("id"))
        out = p if out is None else out.unionByName(p)
    return out


def filter_event_window_job(spark, sf_dir, lo: dt.datetime = WINDOW[0], hi: dt.datetime = WINDOW[1]):
    """Matches whose own start lies in [lo, hi]."""
    s = sources(spark, sf_dir)
    return s.partidos.where(event_window(lo, hi)).select(F.col("id_Partido").alias("id_partido"), F.col("FechaHora").alias("fecha_hora"))


def normalize_utc(spark, sf_dir, source_tz: str = "America/Guatemala"):
    s = sources(spark, sf_dir)
    return s.partidos.select(F.col("id_Partido").alias("id_partido"), N.normalize_utc(F.col("FechaHora"), source_tz).alias("fecha_hora_utc"))


# -- full load and dimensions ----------------------------------------------------------

def batch_full_load(spark, sf_dir):
    """Row count of each warehouse table after a first full load."""
    return load_counts(full_load_warehouse(spark, sf_dir))


def _dim(spark, sf_dir, table, cols):
    return full_load_warehouse(spark, sf_dir).read(table).select(*cols)


def build_dim_equipo(spark, sf_dir):
    return _dim(spark, sf_dir, "dim_equipo", ["sk_equipo", "nk_equipo_id", "nombre", "ciudad", "codigo", "activo", "vigente_desde", "vigente_hasta"])


def build_dim_jugador(spark, sf_dir):
    return _dim(spark, sf_dir, "dim_jugador", [
        "sk_jugador", "nk_jugador_id", "nombre", "apellido", "numero", "posicion", "edad", "estatura_cm",
        "nacionalidad", "equipo_actual", "vigente_desde", "vigente_hasta",
    ])


def build_dim_partido(spark, sf_dir):
    return _dim(spark, sf_dir, "dim_partido", [
        "sk_partido", "nk_partido_id", "fecha_hora", "equipo_local", "equipo_visita", "localidad", "torneo",
        "temporada", "vigente_desde", "vigente_hasta",
    ])


def build_dim_tiempo(spark, sf_dir):
    return full_load_warehouse(spark, sf_dir).read("dim_tiempo")


FACT_OUT = ["nk_partido_id", "nk_equipo_id", "nk_jugador_id", "sk_tiempo", "cuarto"]


def build_fact_anotacion(spark, sf_dir):
    f = full_load_warehouse(spark, sf_dir).read("fact_anotacion")
    return f.select("sk_anotacion", *FACT_OUT, "puntos", "tipo_tiro", "ts_evento")


def build_fact_falta(spark, sf_dir):
    f = full_load_warehouse(spark, sf_dir).read("fact_falta")
    return f.select("sk_falta", *FACT_OUT, "cantidad", "tipo_falta", "ts_evento")


def fact_disposition(spark, sf_dir):
    """Outcome of every scoring and foul record of the full load."""
    wh = full_load_warehouse(spark, sf_dir)
    loaded = (
        wh.read("fact_anotacion").select(F.lit("anotacion").alias("fact"), F.col("sk_anotacion").alias("id"))
        .unionByName(wh.read("fact_falta").select(F.lit("falta").alias("fact"), F.col("sk_falta").alias("id")))
        .select("fact", "id", F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("reason"))
    )
    parked = wh.read("pending_facts").select("fact", "id", F.lit("parked").alias("outcome"), "reason")
    rejected = wh.read("rejected_facts").select("fact", "id", F.lit("rejected").alias("outcome"), "reason")
    return loaded.unionByName(parked).unionByName(rejected)


def key_lookups(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return K.key_lookups(wh.read("dim_equipo"), wh.read("dim_jugador"), wh.read("dim_partido"))


# -- reports over the full-load warehouse --------------------------------------------------

def match_history(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.match_history(wh.read("dim_partido"), wh.read("fact_anotacion"), wh.read("dim_equipo"))


def check_match_totals(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.check_match_totals(wh.read("dim_partido"), wh.read("fact_anotacion"), wh.read("dim_equipo"))


def players_by_team(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.players_by_team(wh.read("dim_jugador"), wh.read("dim_equipo"))


def check_players_per_team(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.check_players_per_team(wh.read("dim_jugador"), wh.read("dim_equipo"))


def check_time_rows(spark, sf_dir):
    return R.check_time_rows(full_load_warehouse(spark, sf_dir).read("dim_tiempo"))


def match_roster(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.match_roster(wh.read("dim_partido"), wh.read("fact_anotacion"), wh.read("fact_falta"), wh.read("dim_jugador"), wh.read("dim_equipo"))


def top_scorers(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.top_scorers(wh.read("dim_partido"), wh.read("fact_anotacion"), wh.read("dim_jugador"))


def team_fouls_30d(spark, sf_dir, as_of: dt.date = dt.date(2025, 1, 1)):
    """Foul rows per team name from as_of - 30 days on; only the fact months from the cutoff are read."""
    wh = full_load_warehouse(spark, sf_dir)
    first_month = (as_of - dt.timedelta(days=30)).strftime("%Y-%m")
    return R.team_fouls_30d(wh.read_since("fact_falta", first_month), wh.read("dim_tiempo"), wh.read("dim_equipo"), as_of)


# -- checks --------------------------------------------------------------------------

def _source_frames(s: SourceTables) -> dict[str, DataFrame]:
    return {k: v for k, v in s.__dict__.items()}


def _warehouse_frames(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in ("dim_equipo", "dim_jugador", "dim_partido", "fact_anotacion", "fact_falta")}


def reconcile_counts_job(spark, sf_dir):
    return reconcile_counts(_source_frames(sources(spark, sf_dir)), _warehouse_frames(full_load_warehouse(spark, sf_dir)))


def reconcile_mismatch_total(spark, sf_dir):
    return mismatch_total(reconcile_counts_job(spark, sf_dir))


def check_unique_keys(spark, sf_dir):
    s = sources(spark, sf_dir)
    parts = [
        Q.duplicate_keys(s.localidades, "localidades", ["id_Localidad"]),
        Q.duplicate_keys(s.equipos, "equipos", ["id_Equipo"]),
        Q.duplicate_keys(s.jugadores, "jugadores", ["id_Jugador"]),
        Q.duplicate_keys(s.partidos, "partidos", ["id_Partido"]),
        Q.duplicate_keys(s.anotaciones, "anotaciones", ["id"]),
        Q.duplicate_keys(s.faltas, "faltas", ["id"]),
        Q.duplicate_keys(s.cuartos, "cuartos", ["id_partido", "id_cuarto"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark, sf_dir):
    s = sources(spark, sf_dir)
    rel = [
        (s.equipos, "id_Localidad", s.localidades, "id_Localidad", "equipos.id_Localidad"),
        (s.partidos, "id_Localidad", s.localidades, "id_Localidad", "partidos.id_Localidad"),
        (s.jugadores, "id_Equipo", s.equipos, "id_Equipo", "jugadores.id_Equipo"),
        (s.partidos, "id_Local", s.equipos, "id_Equipo", "partidos.id_Local"),
        (s.partidos, "id_Visitante", s.equipos, "id_Equipo", "partidos.id_Visitante"),
        (s.cuartos, "id_equipo", s.equipos, "id_Equipo", "cuartos.id_equipo"),
        (s.cuartos, "id_partido", s.partidos, "id_Partido", "cuartos.id_partido"),
        (s.anotaciones, "id_partido", s.partidos, "id_Partido", "anotaciones.id_partido"),
        (s.faltas, "id_partido", s.partidos, "id_Partido", "faltas.id_partido"),
        (s.anotaciones, "id_jugador", s.jugadores, "id_Jugador", "anotaciones.id_jugador"),
        (s.faltas, "id_jugador", s.jugadores, "id_Jugador", "faltas.id_jugador"),
    ]
    out = None
    for child, fk, parent, pk, name in rel:
        p = Q.orphans(child, fk, parent, pk, name)
        out = p if out is None else out.unionByName(p)
    return out


def check_column_rules(spark, sf_dir):
    """Violations per rule on the rows each full-load build would write; the violating rows go to a quarantine table."""
    s = sources(spark, sf_dir)
    teams = N.normalize_teams(X.extract_teams(s.equipos, s.localidades))
    players = N.normalize_players(X.extract_players(s.jugadores, s.equipos))
    matches = N.normalize_matches(X.extract_matches(s.partidos, s.equipos, s.localidades))
    scores = X.extract_scores(s.anotaciones, s.partidos, s.cuartos)
    fouls = X.extract_fouls(s.faltas, s.partidos, s.cuartos)
    checked = (
        (teams, "dim_equipo", "nk_equipo_id"), (players, "dim_jugador", "nk_jugador_id"), (matches, "dim_partido", "nk_partido_id"),
        (scores, "fact_anotacion", "id"), (fouls, "fact_falta", "id"),
    )
    broken = [Q.split_by_rules(rows, target, key, SNAPSHOT_AS_OF)[1] for rows, target, key in checked]
    wh = Warehouse(spark, new_location(spark, "column-rules"))
    wh.write("quarantine", reduce(DataFrame.unionByName, broken))
    return Q.rule_counts(wh.read("quarantine"))


# -- change feed ------------------------------------------------------------------------



def feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    configure(spark)
    return read_changes(spark, table_path(sf_dir, "cambios_cdc"))


def replayed_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Full load, then the whole change feed applied as one batch."""
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), "replay")
    if key not in _BUILT:
        wh = full_load_warehouse(spark, sf_dir).fork(new_location(spark, "replay"))
        apply_changes(spark, wh, Base(sources(spark, sf_dir), SNAPSHOT_AS_OF), feed(spark, sf_dir), 0)
        _BUILT[key] = wh.root
    return Warehouse(spark, _BUILT[key])


def streamed_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Full load, then the change feed replicated by the streaming job until caught up."""
    from courtside.streaming.replication import start_replication

    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), "stream")
    if key not in _BUILT:
        wh = full_load_warehouse(spark, sf_dir).fork(new_location(spark, "stream"))
        q = start_replication(
            spark, table_path(sf_dir, "cambios_cdc"), wh.root, Base(sources(spark, sf_dir), SNAPSHOT_AS_OF),
            new_location(spark, "stream-checkpoint"), once=True,
        )
        q.awaitTermination()
        _BUILT[key] = wh.root
    return Warehouse(spark, _BUILT[key])


def replicated_rows(wh: Warehouse) -> DataFrame:
    """Per feed table: rows read, applied, parked and rejected by replication into `wh`."""
    outcomes = MX.record_outcomes(wh.read("fact_anotacion"), wh.read("fact_falta"), wh.read("pending_facts"), wh.read("rejected_facts"))
    return MX.replication_summary(wh.read("metrics_replication"), wh.read("change_log"), outcomes)


def cdc_replicate(spark, sf_dir):
    """Per feed table: rows read, applied, parked and rejected after the replication stream."""
    return replicated_rows(streamed_warehouse(spark, sf_dir))


def cdc_batch_replay(spark, sf_dir):
    return replicated_rows(replayed_warehouse(spark, sf_dir))


def cdc_batch_metrics(spark, sf_dir):
    m = replayed_warehouse(spark, sf_dir).read("metrics_replication").where(F.col("batch_id") == 0)
    return m.select("table_name", "from_lsn", "to_lsn", "rows_read", "rows_applied", "status", "message")


def cdc_table_totals(spark, sf_dir):
    wh = streamed_warehouse(spark, sf_dir)
    return MX.table_totals(wh.read("metrics_replication"), replicated_rows(wh))


def cdc_checkpoints(spark, sf_dir):
    return MX.last_positions(streamed_warehouse(spark, sf_dir).read("control_replication"))


def cdc_read_range(spark, sf_dir, table: str = "Jugadores",
                   lo: dt.datetime = dt.datetime(2025, 1, 10), hi: dt.datetime = dt.datetime(2025, 1, 20)):
    """Changes of one table between the last positions committed before `lo` and before `hi`."""
    f = feed(spark, sf_dir)
    t = f.where(F.col("table_name") == table)
    b = t.agg(
        F.max(F.when(F.col("commit_ts") < F.lit(lo), F.col("lsn"))).alias("a"),
        F.max(F.when(F.col("commit_ts") < F.lit(hi), F.col("lsn"))).alias("b"),
    ).first()
    key = C.TABLE_KEY[table]
    col = FEED_TABLES[table][0]
    return read_range(f, table, b["a"], b["b"]).select("lsn", "seq", "operation", "commit_ts", F.col(f"{col}.{key}").alias(key.lower()))


def cdc_lsn_bounds(spark, sf_dir):
    return lsn_bounds(feed(spark, sf_dir))


def cdc_filter_ops(spark, sf_dir):
    return C.filter_ops(feed(spark, sf_dir)).groupBy("table_name", "operation").agg(F.count(F.lit(1)).cast("bigint").alias("changes"))


def cdc_dedupe_replays(spark, sf_dir):
    f = feed(spark, sf_dir)
    rows = f.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    changes = C.dedupe(f).groupBy("table_name").agg(F.count(F.lit(1)).alias("changes"))
    return rows.join(changes, "table_name").select(
        "table_name", F.col("rows").cast("bigint"), F.col("changes").cast("bigint"), (F.col("rows") - F.col("changes")).cast("bigint").alias("redelivered")
    )


def cdc_net_changes(spark, sf_dir):
    f = C.dedupe(feed(spark, sf_dir))
    out = None
    for t in ("Equipos", "Jugadores", "Partidos", "Anotacion", "Falta"):
        n = C.net_changes(f, t).select(F.lit(t).alias("table_name"), F.col(C.TABLE_KEY[t]).alias("nk"), "lsn", "seq")
        out = n if out is None else out.unionByName(n)
    return out


def cdc_map_columns(spark, sf_dir):
    return C.map_score_payload(C.dedupe(feed(spark, sf_dir)))


def _feed_history(f: DataFrame, table: str) -> DataFrame:
    return C.filter_ops(C.images(f, table))


def cdc_enrich_players(spark, sf_dir):
    """Each distinct player change with its team's name as of the change."""
    s = sources(spark, sf_dir)
    f = C.dedupe(feed(spark, sf_dir))
    base = Base(s, SNAPSHOT_AS_OF)
    ch = _feed_history(f, "Jugadores")
    out = C.asof_value(ch, ["lsn", "seq"], "id_Equipo", "lsn", _feed_history(f, "Equipos"), "id_Equipo", F.col("Nombre"), "equipo_nombre",
                       base.team_names, "nk_equipo_id", F.col("nombre"))
    return out.select("lsn", "seq", F.col("id_Jugador").alias("id_jugador"), F.col("id_Equipo").alias("id_equipo"), "equipo_nombre")


def cdc_enrich_matches(spark, sf_dir):
    s = sources(spark, sf_dir)
    f = C.dedupe(feed(spark, sf_dir))
    ch = _feed_history(f, "Partidos")
    teams, venues = _feed_history(f, "Equipos"), _feed_history(f, "Localidades")
    rk = ["lsn", "seq"]
    tn = s.equipos.select("id_Equipo", "Nombre")
    out = C.asof_value(ch, rk, "id_Local", "lsn", teams, "id_Equipo", F.col("Nombre"), "local_nombre", tn, "id_Equipo", F.col("Nombre"))
    out = C.asof_value(out, rk, "id_Visitante", "lsn", teams, "id_Equipo", F.col("Nombre"), "visita_nombre", tn, "id_Equipo", F.col("Nombre"))
    out = C.asof_value(out, rk, "id_Localidad", "lsn", venues, "id_Localidad", F.col("Nombre"), "localidad",
                       s.localidades.select("id_Localidad", "Nombre"), "id_Localidad", F.col("Nombre"))
    return out.select("lsn", "seq", F.col("id_Partido").alias("id_partido"), "local_nombre", "visita_nombre", "localidad")


def stage_latest(spark, sf_dir):
    """Team staging table: the latest row per team from snapshot and feed.  The player staging
    table is written beside it, with each player's team name taken from the staged teams."""
    s = sources(spark, sf_dir)
    f = feed(spark, sf_dir)
    teams = C.stage_latest(s.equipos, f, "Equipos", {"Nombre": "nombre", "Ciudad": "ciudad"}, "nk_equipo_id")
    players = C.stage_latest(
        s.jugadores, f, "Jugadores",
        {"Nombre": "nombre", "Apellido": "apellido", "Numero_jugador": "numero", "edad": "edad", "altura": "estatura_cm",
         "nacionalidad": "nacionalidad", "id_Equipo": "_team"},
        "nk_jugador_id",
    )
    names = teams.select(F.col("nk_equipo_id").alias("_team"), F.col("nombre").alias("equipo_actual"))
    players = players.join(names, "_team", "left").withColumn("posicion", F.lit(None).cast("string")).drop("_team")
    wh = Warehouse(spark, new_location(spark, "staging"))
    wh.begin()
    wh.write("stg_equipos", teams)
    wh.write("stg_jugadores", players)
    wh.commit()
    return wh.read("stg_equipos")


def cdc_current_periods(spark, sf_dir):
    s = sources(spark, sf_dir)
    return C.current_periods(s.cuartos, feed(spark, sf_dir)).select("id_partido", "id_cuarto", "id_equipo", "nro_cuarto")


def cdc_upsert_teams(spark, sf_dir):
    """Team dimension after the feed's inserts and updates (deletes are the next step, soft_delete_dimension)."""
    nb = int(spark.conf.get("spark.sql.shuffle.partitions", "64"))
    merged = team_upserts(full_load_warehouse(spark, sf_dir).read("dim_equipo"), C.dedupe(feed(spark, sf_dir)), nb)
    return merged.select("nk_equipo_id", "nombre", "ciudad", "codigo", "activo")


def soft_delete_dimension(spark, sf_dir):
    f = C.dedupe(feed(spark, sf_dir))
    deleted = C.images(f, "Equipos").where(F.col("operation") == 1).select(F.col("id_Equipo").alias("nk_equipo_id")).distinct()
    return replayed_warehouse(spark, sf_dir).read("dim_equipo").join(deleted, "nk_equipo_id", "left_semi").select("nk_equipo_id", "activo")


def active_teams(spark, sf_dir):
    return R.active_teams(replayed_warehouse(spark, sf_dir).read("dim_equipo"))


def cdc_upsert_players(spark, sf_dir):
    return replayed_warehouse(spark, sf_dir).read("dim_jugador").select(
        "nk_jugador_id", "nombre", "apellido", "numero", "posicion", "edad", "estatura_cm", "nacionalidad", "equipo_actual"
    )


def cdc_upsert_matches(spark, sf_dir):
    return replayed_warehouse(spark, sf_dir).read("dim_partido").select(
        "nk_partido_id", "fecha_hora", "equipo_local", "equipo_visita", "localidad", "torneo", "temporada"
    )


def build_dim_localidad(spark, sf_dir):
    return replayed_warehouse(spark, sf_dir).read("dim_localidad")


def cdc_apply_facts(spark, sf_dir):
    """Scoring facts loaded from the feed's changes at the end of the replay."""
    f = C.dedupe(feed(spark, sf_dir))
    ids = C.filter_ops(C.images(f, "Anotacion")).select(F.col("id").alias("sk_anotacion")).distinct()
    fa = replayed_warehouse(spark, sf_dir).read("fact_anotacion").join(ids, "sk_anotacion", "left_semi")
    return fa.select("sk_anotacion", "nk_partido_id", "nk_equipo_id", "cuarto", "puntos", "ts_evento")


def retry_late_facts(spark, sf_dir):
    """Outcome after the whole feed of every record parked by the full load."""
    parked = full_load_warehouse(spark, sf_dir).read("pending_facts").select("fact", "id")
    wh = replayed_warehouse(spark, sf_dir)
    loaded = [
        wh.read(table).join(parked.where(F.col("fact") == fact).select(F.col("id").alias(FX.FACT_ID[fact])), FX.FACT_ID[fact], "left_semi")
        for fact, table in FX.FACT_TABLE.items()
    ]
    outcomes = MX.record_outcomes(*loaded, wh.read("pending_facts"), wh.read("rejected_facts"))
    reasons = wh.read("pending_facts").select("fact", "id", "reason").unionByName(wh.read("rejected_facts").select("fact", "id", "reason"))
    out = parked.join(outcomes, ["fact", "id"], "left").join(reasons, ["fact", "id"], "left")
    return out.select("fact", "id", "outcome", F.when(F.col("outcome") == "loaded", F.lit(None)).otherwise(F.col("reason")).alias("reason"))


def upsert_facts(spark, sf_dir):
    """Points of every stored scoring fact that the feed corrects, after its record's last image that loads replaced it."""
    images = fact_images(C.dedupe(feed(spark, sf_dir)).where("table_name = 'Anotacion' AND operation = 4"))
    wh = full_load_warehouse(spark, sf_dir).fork(new_location(spark, "corrections"))
    correct_facts(wh, images, sources(spark, sf_dir), "anotacion")
    return wh.read("fact_anotacion").join(images.select(F.col("id").alias("sk_anotacion")), "sk_anotacion", "left_semi").select("sk_anotacion", "puntos")


def apply_fact_deletes(spark, sf_dir):
    """Zero policy for source deletes of records: (fact, id, measure 0) for each deleted stored fact."""
    wh = full_load_warehouse(spark, sf_dir)
    dels = fact_deletes(C.dedupe(feed(spark, sf_dir)))
    out = None
    for fact, table, fid, measure in (("anotacion", "fact_anotacion", "sk_anotacion", "puntos"), ("falta", "fact_falta", "sk_falta", "cantidad")):
        hit = wh.read(table).join(dels.where(F.col("fact") == fact).select(F.col("id").alias(fid)), fid, "left_semi")
        z = zeroed_facts(hit, fact, dels).select(F.lit(fact).alias("fact"), F.col(fid).alias("id"), F.col(measure).cast("int").alias("measure"))
        out = z if out is None else out.unionByName(z)
    return out


def replication_lag(spark, sf_dir, as_of: dt.datetime = FEED_END):
    return MX.replication_lag(feed(spark, sf_dir), as_of)


def lag_alerts(spark, sf_dir, first: dt.datetime = dt.datetime(2025, 1, 1, 1), last: dt.datetime = FEED_END):
    return MX.lag_alerts(MX.lag_history(feed(spark, sf_dir), first, last))


def stale_report_keys(spark, sf_dir):
    return RF.stale_report_keys(feed(spark, sf_dir))


def refresh_reports(spark, sf_dir):
    """Stored match history after the feed, refreshed only for the matches that changed."""
    full = full_load_warehouse(spark, sf_dir)
    stored = Warehouse(spark, new_location(spark, "reports"))
    stored.begin()
    RF.build_reports(full, stored)
    stored.commit()
    stored.begin()
    RF.refresh_after_changes(replayed_warehouse(spark, sf_dir), stored, C.dedupe(feed(spark, sf_dir)))
    stored.commit()
    return stored.read("report_match_history").select(*R.MATCH_COLS, "puntos_local", "puntos_visita")


def daily_reconciliation(spark, sf_dir):
    """Current source keys (snapshot plus feed, minus keys last deleted) against the replicated warehouse."""
    return reconcile_current(sources(spark, sf_dir), C.dedupe(feed(spark, sf_dir)), streamed_warehouse(spark, sf_dir))


def reconcile_current(s: SourceTables, f: DataFrame, wh: Warehouse) -> DataFrame:
    from courtside.operators.reconcile import RECONCILED

    feed_table = {"equipos": "Equipos", "jugadores": "Jugadores", "partidos": "Partidos", "anotaciones": "Anotacion", "faltas": "Falta"}
    src_key = {"equipos": "id_Equipo", "jugadores": "id_Jugador", "partidos": "id_Partido", "anotaciones": "id", "faltas": "id"}
    out = None
    for label, src_name, target in RECONCILED:
        t, k = feed_table[src_name], src_key[src_name]
        snap = getattr(s, src_name).select(F.col(k).alias("k"))
        ins = C.filter_ops(C.images(f, t)).select(F.col(k).alias("k"))
        last = C.last_change_any(f, t).where(F.col("is_delete")).select(F.col(k).alias("k"))
        keys = snap.unionByName(ins).distinct().join(last, "k", "left_anti")
        sc = keys.agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
        tc = wh.read(target).agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"))
        row = sc.select(F.lit(label).alias("label"), "source_rows").join(tc.select(F.lit(label).alias("label"), "target_rows"), "label")
        out = row if out is None else out.unionByName(row)
    matched = out.withColumn("matched", F.col("source_rows") == F.col("target_rows"))
    return _with_total(matched)


def _with_total(matched: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    # five rows: the window over all of them is tiny
    return matched.withColumn("mismatches_total", F.sum(F.when(~F.col("matched"), 1).otherwise(0)).over(Window.partitionBy()).cast("int"))


# -- batch merges, keys and row shaping --------------------------------------------------

MERGE_AS_OF = dt.datetime(2025, 2, 1)


def _last_images(spark, sf_dir, table):
    return C.net_changes(C.dedupe(feed(spark, sf_dir)), table)


def _merged(spark, sf_dir, table, merged):
    """Write a merged dimension as a new snapshot of a fork of the full-load warehouse."""
    wh = full_load_warehouse(spark, sf_dir).fork(new_location(spark, "merge"))
    wh.write(table, merged)
    return wh.read(table)


def upsert_teams(spark, sf_dir):
    """Batch type-1 merge of the feed's latest team images into the full-load team dimension."""
    s = sources(spark, sf_dir)
    img = _last_images(spark, sf_dir, "Equipos")
    upd = N.normalize_teams(X.extract_teams(img, s.localidades))
    dim = full_load_warehouse(spark, sf_dir).read("dim_equipo")
    merged = scd1_merge(dim, upd, "nk_equipo_id", "sk_equipo", ["nombre", "ciudad", "codigo", "activo"], ["nombre", "ciudad", "codigo"], MERGE_AS_OF)
    return _merged(spark, sf_dir, "dim_equipo", merged).select("nk_equipo_id", "nombre", "ciudad", "codigo", "activo", "vigente_desde")


def upsert_players(spark, sf_dir):
    s = sources(spark, sf_dir)
    img = _last_images(spark, sf_dir, "Jugadores")
    upd = N.normalize_players(X.extract_players(img, s.equipos))
    dim = full_load_warehouse(spark, sf_dir).read("dim_jugador")
    merged = scd1_merge(
        dim, upd, "nk_jugador_id", "sk_jugador",
        ["nombre", "apellido", "numero", "posicion", "edad", "estatura_cm", "nacionalidad", "equipo_actual"],
        ["nombre", "apellido", "numero", "posicion", "equipo_actual"], MERGE_AS_OF,
    )
    return _merged(spark, sf_dir, "dim_jugador", merged).select(
        "nk_jugador_id", "nombre", "apellido", "numero", "edad", "estatura_cm", "nacionalidad", "equipo_actual", "vigente_desde"
    )


def upsert_matches(spark, sf_dir):
    s = sources(spark, sf_dir)
    img = _last_images(spark, sf_dir, "Partidos")
    upd = N.normalize_matches(X.extract_matches(img, s.equipos, s.localidades))
    dim = full_load_warehouse(spark, sf_dir).read("dim_partido")
    merged = scd1_merge(
        dim, upd, "nk_partido_id", "sk_partido",
        ["fecha_hora", "equipo_local", "equipo_visita", "localidad", "torneo", "temporada", "id_local", "id_visitante"], [], MERGE_AS_OF,
    )
    return _merged(spark, sf_dir, "dim_partido", merged).select(
        "nk_partido_id", "fecha_hora", "equipo_local", "equipo_visita", "localidad", "torneo", "temporada", "vigente_desde"
    )


def assign_surrogate_keys(spark, sf_dir):
    """Round 1 numbers every snapshot player; round 2 only the feed's players that round 1 lacks."""
    s = sources(spark, sf_dir)
    nb = int(spark.conf.get("spark.sql.shuffle.partitions", "64"))
    r1 = K.assign_surrogate_keys(s.jugadores.select(F.col("id_Jugador").alias("nk_jugador_id")), "nk_jugador_id", "sk_jugador", 0, nb)
    r1 = r1.checkpoint()
    top = K.current_max(r1, "sk_jugador")
    feed_ids = C.filter_ops(C.images(C.dedupe(feed(spark, sf_dir)), "Jugadores")).select(F.col("id_Jugador").alias("nk_jugador_id"))
    new = feed_ids.join(r1, "nk_jugador_id", "left_anti")
    r2 = K.assign_surrogate_keys(new, "nk_jugador_id", "sk_jugador", top, nb)
    return r1.withColumn("round", F.lit(1)).unionByName(r2.withColumn("round", F.lit(2)))


def stamp_audit_columns(spark, sf_dir, as_of: dt.datetime = MERGE_AS_OF):
    s = sources(spark, sf_dir)
    updated = C.images(C.dedupe(feed(spark, sf_dir)), "Equipos").where(F.col("operation") == 4).select("id_Equipo")
    out = N.stamp_audit_columns(s.equipos, "id_Equipo", updated, as_of)
    return out.select(F.col("id_Equipo").alias("id_equipo"), F.col("FechaCrea").alias("fecha_crea"), F.col("FechaActualiza").alias("fecha_actualiza"))


def coerce_numeric(spark, sf_dir):
    """Scoring and foul records with keys, period and measure coerced to integers."""
    s = sources(spark, sf_dir)
    raw = X.raw_scores(s.anotaciones).unionByName(X.raw_fouls(s.faltas))
    return N.coerce_numeric(raw, "measure").select("fact", "id", "id_partido", "id_jugador", "id_cuarto", "measure")


def conform_schema(spark, sf_dir, as_of: dt.datetime = SNAPSHOT_AS_OF):
    """Team extract shaped as the team dimension, defaults filling only omitted columns."""
    s = sources(spark, sf_dir)
    teams = N.normalize_teams(X.extract_teams(s.equipos, s.localidades)).drop("activo")
    return N.conform(teams, DIM_EQUIPO, N.warehouse_defaults(as_of)).drop("_lsn", "_seq")


def apply_mapping(spark, sf_dir, table: str = "Equipos"):
    """Latest images of one feed table mapped to target rows by the mapping catalog."""
    s = sources(spark, sf_dir)
    rows = _last_images(spark, sf_dir, table)
    return map_rows(rows, CATALOG[table], {"equipos": s.equipos, "localidades": s.localidades})


# -- incremental and range runs -----------------------------------------------------------

INCREMENTAL_MARK = dt.datetime(2024, 12, 1)
RANGE_MARK = dt.datetime(2024, 12, 15)


def _created_before(src: SourceTables, t: dt.datetime) -> SourceTables:
    return src.map(lambda name, df: df.where(F.col("FechaCrea") < F.lit(t)))


def _incremental(spark, sf_dir):
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), "incremental")
    if key not in _BUILT:
        src = sources(spark, sf_dir)
        wh = Warehouse(spark, new_location(spark, "incremental"))
        batch_load(spark, _created_before(src, INCREMENTAL_MARK), wh, INCREMENTAL_MARK)
        batch_load(spark, src, wh, SNAPSHOT_AS_OF)
        _BUILT[key] = wh.root
    return Warehouse(spark, _BUILT[key])


def batch_incremental_load(spark, sf_dir):
    """Row counts after a watermark run on top of a warehouse loaded up to the mark."""
    return load_counts(_incremental(spark, sf_dir))


def advance_high_water_mark(spark, sf_dir):
    """The mark history of the incremental scenario: seed, first load, watermark run."""
    return _incremental(spark, sf_dir).read("control_etl").select("proceso", "last_run_ts", "note", "created_at")


def batch_range_load(spark, sf_dir, desde: str = "2024-12-01", hasta: str = "2024-12-31"):
    """Extract counts of a backfill over [desde, hasta] on a warehouse whose mark is 2024-12-15."""
    src = sources(spark, sf_dir)
    wh = Warehouse(spark, new_location(spark, "range"))
    batch_load(spark, _created_before(src, RANGE_MARK), wh, RANGE_MARK)
    res = batch_load(spark, src, wh, SNAPSHOT_AS_OF, desde=desde, hasta=hasta)
    rows = [(k, int(res.extracted[k])) for k in ("teams", "players", "matches", "scores", "fouls")]
    return spark.createDataFrame(rows, "source string, extracted bigint")


def quarantined_rows(spark, sf_dir):
    """Dimension rows the full load set aside, one row per broken column rule."""
    return full_load_warehouse(spark, sf_dir).read("quarantine").select("target", "nk", "col", "rule", "value")


def split_window_load(spark, sf_dir, middle: dt.datetime = dt.datetime(2024, 12, 15)):
    """Rows per target after two consecutive watermark runs, the first up to `middle`, and after one run over both windows."""
    src = sources(spark, sf_dir)
    start = Warehouse(spark, new_location(spark, "windows"))
    batch_load(spark, _created_before(src, INCREMENTAL_MARK), start, INCREMENTAL_MARK)
    loaded = {"rows_split": start.fork(new_location(spark, "windows")), "rows_whole": start.fork(new_location(spark, "windows"))}

    def load(name: str, *ends: dt.datetime) -> None:
        for end in ends:
            batch_load(spark, src, loaded[name], end)

    # the two ways have a warehouse each, so they run side by side
    run_all_or_raise({"rows_split": lambda: load("rows_split", middle, SNAPSHOT_AS_OF), "rows_whole": lambda: load("rows_whole", SNAPSHOT_AS_OF)})
    split, whole = (load_counts(wh).withColumnRenamed("rows", name) for name, wh in loaded.items())
    return split.join(whole, "target")


def season_standings(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.season_standings(wh.read("dim_partido"), wh.read("fact_anotacion"), wh.read("dim_equipo"))


def match_box_score(spark, sf_dir):
    wh = full_load_warehouse(spark, sf_dir)
    return R.match_box_score(wh.read("fact_anotacion"), wh.read("fact_falta"), wh.read("dim_jugador"))


def unscored_periods(spark, sf_dir, as_of: dt.datetime = SNAPSHOT_AS_OF):
    s = sources(spark, sf_dir)
    return Q.unscored_periods(s.partidos, s.cuartos, s.anotaciones, as_of)


def schedule_conflicts(spark, sf_dir):
    matches = C.current_rows(sources(spark, sf_dir).partidos, feed(spark, sf_dir), "Partidos").where(~F.col("borrado"))
    return Q.schedule_conflicts(matches)
