"""Change-data-capture replication.

`apply_changes` applies one batch of the change feed to a warehouse.  It is
the body of the streaming job's foreachBatch and, called once on the whole
feed, the batch replay.  Per batch:

1. drop redelivered changes and changes already in the change log;
2. apply venues, teams, players, matches and periods in that order, each as a
   positional type-1 merge (a change older than a row's stored position is
   ignored, so order of delivery and replays do not matter);
3. resolve scoring and foul changes, parked ones included, as of their log
   position (or, for a record that arrived before its match, as of the match's
   first insert), load them as upserts by source id and park or reject the
   rest; retry what stays parked against the current state;
4. append the change log, the per-table positions and metrics.

A table whose step fails keeps its position, and its changes are tried again
with the next batch.

The change log is split by table and block of ids, players, matches and periods
by block of ids.  A batch reads only the log folders of the keys that it names
and rewrites only the blocks that it changes, so its work does not grow with
the whole log.

All writes of a batch become visible in one manifest commit, written last:
a batch that dies half way leaves no trace and is simply run again, and a
batch that is delivered again after its commit finds all its changes in the
change log and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import traceback
from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import id_block, id_blocks, name_or_empty, newer_than
from courtside.functions.concurrency import run_all, run_all_or_raise
from courtside.operators import cdc as C
from courtside.operators import extract as X
from courtside.operators import facts as FX
from courtside.operators import normalize as N
from courtside.operators.keys import current_max
from courtside.operators.merge import insert_new_venues, scd1_merge, soft_delete
from courtside.operators.metrics import side_by_side
from courtside.operators.quality import split_by_rules
from courtside.operators.time_dim import new_time_rows
from courtside.plans.fact_store import stored_facts, upsert_facts
from courtside.schemas import APPLY_ORDER, CHANGE_SCHEMA, METRICS_REPLICATION
from courtside.sources.snapshot import SourceTables
from courtside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AT = ("_at", "_at_seq")  # an image's position in the log; records of the snapshot come before all changes
FACT_OF_TABLE = {"Anotacion": "anotacion", "Falta": "falta"}
MESSAGE_MAX = 800


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Base:
    """What the warehouse held before replication started: the dimensions a
    full load of the source snapshot builds, and the snapshot's own names.

    As-of lookups fall back to these when no change at or below a position
    exists.
    """

    def __init__(self, src: SourceTables, at: dt.datetime):
        teams, _ = split_by_rules(N.normalize_teams(X.extract_teams(src.equipos, src.localidades)), "dim_equipo", "nk_equipo_id", at)
        matches, _ = split_by_rules(N.normalize_matches(X.extract_matches(src.partidos, src.equipos, src.localidades)), "dim_partido", "nk_partido_id", at)
        # dimension-sized and read by every batch: materialized once, in the checkpoint folder
        self.team_names = teams.select("nk_equipo_id", "nombre").checkpoint()
        players, _ = split_by_rules(N.normalize_players(X.extract_players(src.jugadores, src.equipos)), "dim_jugador", "nk_jugador_id", at)
        self.player_ids = players.select("nk_jugador_id").checkpoint()
        self.matches = matches.select(
            F.col("nk_partido_id").alias("id_Partido"),
            F.struct(F.col("id_local").alias("id_Local"), F.col("fecha_hora").alias("FechaHora")).alias("m"),
        ).checkpoint()
        self.source_team_names = src.equipos.select("id_Equipo", "Nombre")
        self.source_venue_names = src.localidades.select("id_Localidad", "Nombre")
        self.cuartos = src.cuartos
        self.localidades = src.localidades


# -- dimension steps ---------------------------------------------------------------------

def _log_of(wh: Warehouse, table: str, blocks: Iterable[str] | None = None) -> DataFrame:
    """The logged changes of one table, this batch's included; `blocks` limits them to some blocks of keys."""
    folders = {f for f in wh.folders("change_log") if f.startswith(f"{table}-")}
    return wh.read_folders("change_log", folders if blocks is None else folders & {f"{table}-{b}" for b in blocks})


def _history(wh: Warehouse, table: str, blocks: Iterable[str] | None = None) -> DataFrame:
    """Distinct inserts and after-images of one table applied so far (this batch included)."""
    return C.filter_ops(C.images(_log_of(wh, table, blocks), table))


def apply_venues(wh: Warehouse, base: Base, chg: DataFrame, nb: int) -> None:
    im = C.filter_ops(C.images(chg, "Localidades"))
    if wh.has("dim_localidad"):
        target = wh.read("dim_localidad")
        cand = im
    else:
        target = wh.spark.createDataFrame([], wh.read("dim_localidad").schema)
        cand = base.localidades.select("id_Localidad", "Nombre").unionByName(im.select("id_Localidad", "Nombre"))
    cand = cand.where(F.col("Nombre").isNotNull() & (F.char_length("Nombre") <= 120))
    wh.write("dim_localidad", insert_new_venues(target, cand, nb))


def team_upserts(dim_equipo: DataFrame, chg: DataFrame, nb: int) -> DataFrame:
    """The last insert or after-image per team overwrites name and city and marks it active;
    code and validity start are kept, new teams get a fresh key."""
    net = C.net_changes(chg, "Equipos")
    upd = net.select(
        F.col("id_Equipo").alias("nk_equipo_id"), name_or_empty(F.col("Nombre")).alias("nombre"), F.col("Ciudad").alias("ciudad"),
        F.lit(True).alias("activo"), F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"), F.col("commit_ts").alias("_as_of"),
    )
    return scd1_merge(
        dim_equipo, upd, "nk_equipo_id", "sk_equipo", ["nombre", "ciudad", "activo"], [], F.col("_as_of"),
        {"codigo": F.lit(None), "activo": F.lit(True)}, positional=True, buckets=nb,
    )


def apply_teams(wh: Warehouse, base: Base, chg: DataFrame, nb: int) -> None:
    """Team upserts, then deletes: a team whose last change is a delete becomes inactive."""
    merged = team_upserts(wh.read("dim_equipo"), chg, nb)
    touched = C.images(chg, "Equipos").select("id_Equipo").distinct()
    last = C.last_change_any(_log_of(wh, "Equipos"), "Equipos").join(touched, "id_Equipo", "left_semi")
    merged = soft_delete(merged, "nk_equipo_id", last.withColumnRenamed("id_Equipo", "nk_equipo_id"))
    wh.write("dim_equipo", merged)


def enrich_players(wh: Warehouse, base: Base, player_changes: DataFrame) -> DataFrame:
    """The team name as of each player change (latest team image at or below it, else the loaded name)."""
    return C.asof_value(
        player_changes, ["lsn", "seq"], "id_Equipo", "lsn", _history(wh, "Equipos"), "id_Equipo", F.col("Nombre"), "equipo_nombre",
        base.team_names, "nk_equipo_id", F.col("nombre"),
    )


def apply_players(wh: Warehouse, base: Base, chg: DataFrame, nb: int) -> None:
    net = enrich_players(wh, base, C.net_changes(chg, "Jugadores"))
    upd = net.select(
        F.col("id_Jugador").alias("nk_jugador_id"), name_or_empty(F.col("Nombre")).alias("nombre"), F.col("Apellido").alias("apellido"),
        F.col("Numero_jugador").alias("numero"), "edad", F.col("altura").alias("estatura_cm"), "nacionalidad",
        F.col("equipo_nombre").alias("equipo_actual"),
        F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"), F.col("commit_ts").alias("_as_of"),
    )
    (blocks,) = id_blocks(C.images(chg, "Jugadores"), "id_Jugador")
    merged = scd1_merge(
        wh.read("dim_jugador", blocks), upd, "nk_jugador_id", "sk_jugador",
        ["nombre", "apellido", "numero", "edad", "estatura_cm", "nacionalidad", "equipo_actual"], [], F.col("_as_of"),
        positional=True, buckets=nb, start_after=current_max(wh.read("dim_jugador"), "sk_jugador"),
    )
    wh.write("dim_jugador", merged, blocks)


def enrich_matches(wh: Warehouse, base: Base, match_changes: DataFrame) -> DataFrame:
    """Home, away and venue names as of each match change."""
    teams = _history(wh, "Equipos")
    venues = _history(wh, "Localidades")
    rk = ["lsn", "seq"]
    out = C.asof_value(match_changes, rk, "id_Local", "lsn", teams, "id_Equipo", F.col("Nombre"), "local_nombre",
                       base.source_team_names, "id_Equipo", F.col("Nombre"))
    out = C.asof_value(out, rk, "id_Visitante", "lsn", teams, "id_Equipo", F.col("Nombre"), "visita_nombre",
                       base.source_team_names, "id_Equipo", F.col("Nombre"))
    return C.asof_value(out, rk, "id_Localidad", "lsn", venues, "id_Localidad", F.col("Nombre"), "localidad",
                        base.source_venue_names, "id_Localidad", F.col("Nombre"))


def apply_matches(wh: Warehouse, base: Base, chg: DataFrame, nb: int) -> None:
    net = enrich_matches(wh, base, C.net_changes(chg, "Partidos"))
    upd = net.select(
        F.col("id_Partido").alias("nk_partido_id"), F.col("FechaHora").alias("fecha_hora"),
        F.col("local_nombre").alias("equipo_local"), F.col("visita_nombre").alias("equipo_visita"), "localidad",
        F.col("id_Local").alias("id_local"), F.col("id_Visitante").alias("id_visitante"),
        F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"), F.col("commit_ts").alias("_as_of"),
    )
    (blocks,) = id_blocks(C.images(chg, "Partidos"), "id_Partido")
    merged = scd1_merge(
        wh.read("dim_partido", blocks), upd, "nk_partido_id", "sk_partido",
        ["fecha_hora", "equipo_local", "equipo_visita", "localidad", "id_local", "id_visitante"], [], F.col("_as_of"),
        positional=True, buckets=nb, start_after=current_max(wh.read("dim_partido"), "sk_partido"),
    )
    wh.write("dim_partido", merged, blocks)
    wh.append("dim_tiempo", new_time_rows(net.select(F.col("FechaHora").alias("ts")), wh.read("dim_tiempo")))


def apply_periods(wh: Warehouse, base: Base, chg: DataFrame, nb: int) -> None:
    k = ["id_partido", "id_cuarto", "id_equipo"]
    im = C.filter_ops(C.images(chg, "Cuartos"))
    last = C.last_per_key(im.select(*k, "nro_cuarto", "FechaActualiza", "lsn", "seq"), k)
    u = last.select(*[F.col(c).alias(f"_u_{c}") for c in k], F.col("nro_cuarto").alias("_u_nro"),
                    F.col("FechaActualiza").alias("_u_fa"), F.col("lsn").alias("_u_lsn"), F.col("seq").alias("_u_seq"))
    (blocks,) = id_blocks(im, "id_partido")
    cur = wh.read("periodos", blocks).withColumn("_stored", F.lit(True))
    on = F.lit(True)
    for c in k:
        on = on & cur[c].eqNullSafe(u[f"_u_{c}"])
    j = cur.join(u, on, "full_outer")  # one pass for stored and new periods; neither side is sent to the driver
    hit = F.col("_u_lsn").isNotNull() & newer_than(F.col("_u_lsn"), F.col("_u_seq"), F.col("_lsn"), F.col("_seq"))
    merged = j.select(
        *[F.when(F.col("_stored"), F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c) for c in k],
        F.when(hit, F.col("_u_nro")).otherwise(F.col("nro_cuarto")).alias("nro_cuarto"),
        F.when(hit, F.col("_u_fa")).otherwise(F.col("FechaActualiza")).alias("FechaActualiza"),
        F.when(hit, F.col("_u_lsn")).otherwise(F.col("_lsn")).alias("_lsn"),
        F.when(hit, F.col("_u_seq")).otherwise(F.col("_seq")).alias("_seq"),
    )
    wh.write("periodos", merged, blocks)


# -- facts ---------------------------------------------------------------------------

def match_contexts(wh: Warehouse, base: Base, matches: list[str]) -> DataFrame:
    """One row per match in these blocks of ids, all that its records need: surrogate key, loaded state, later images and period rows."""
    images = _history(wh, "Partidos", matches)
    periods = base.cuartos.select("*", F.lit(C.BEFORE_ALL).alias("lsn"), F.lit(-1).cast("bigint").alias("seq"))
    fields = ["id_partido", "id_cuarto", "id_equipo", "nro_cuarto", "FechaActualiza", "lsn", "seq"]
    periods = periods.select(*fields).unionByName(_history(wh, "Cuartos", matches).select(*fields))
    parts = (
        wh.read("dim_partido", matches).select(F.col("nk_partido_id").alias("_mk"), "sk_partido"),
        base.matches.select(F.col("id_Partido").alias("_mk"), F.col("m").alias("_loaded")),
        images.select(F.col("id_Partido").alias("_mk"), F.struct("lsn", "seq", F.struct("id_Local", "FechaHora").alias("m")).alias("_image")),
        # in log order, then by update time and number
        periods.select(F.col("id_partido").alias("_mk"), F.struct("lsn", "seq", "FechaActualiza", "nro_cuarto", "id_equipo", "id_cuarto").alias("_period")),
    )
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts).where(id_block(F.col("_mk")).isin(matches))
    return rows.groupBy("_mk").agg(
        F.max("sk_partido").alias("sk_partido"), F.max("_loaded").alias("_loaded"),
        F.collect_list("_image").alias("_images"), F.collect_list("_period").alias("_periods"),
    )


def state_at(r: Column) -> Column:
    """What a record's match and period say at log position `r`: the match's latest image at or below it, else its loaded
    state, and the period rows of the snapshot and of the images at or below it."""
    image = F.array_max(F.filter("_images", lambda i: i["lsn"] <= r))
    match = F.when(image.isNotNull(), image["m"]).otherwise(F.col("_loaded"))
    periods = F.filter("_periods", lambda p: (p["id_cuarto"] == F.col("id_cuarto")) & (p["lsn"] <= r))
    period = F.array_max(periods)
    return F.struct(
        r.alias("r"),
        (match.isNotNull() & F.col("sk_partido").isNotNull()).alias("match_found"),
        F.coalesce(F.size(F.array_distinct(F.transform(periods, lambda p: p["id_equipo"]))) > 1, F.lit(False)).alias("ambiguous"),
        F.coalesce(period["id_equipo"], match["id_Local"]).alias("nk_equipo_id"),
        period["nro_cuarto"].cast("int").alias("cuarto"),
        match["FechaHora"].alias("ts_evento"),
    )


def resolve_asof(wh: Warehouse, base: Base, recs: DataFrame, matches: list[str], players: list[str]) -> DataFrame:
    """Resolve raw records, each at its own position in the log, and those that would be parked there by the current state.

    A record's position is its image's, or its match's first insert when that
    is later.  A player counts when loaded or inserted at or below it.  The
    record's team must exist by now: a record that waits for it keeps the match
    and period of its own position.  Adds the resolved columns and
    outcome/reason as the batch load does.  `matches` and `players` are the
    blocks of ids that the records name.

    Records meet their match once, with its whole history in one row, and their player once.
    """
    r = recs.join(match_contexts(wh, base, matches), F.col("id_partido") == F.col("_mk"), "left")
    first = F.array_min("_images")["lsn"]
    own = F.when(F.col("_loaded").isNotNull() | first.isNull(), F.col(AT[0])).otherwise(F.greatest(F.col(AT[0]), first))
    r = r.withColumn("_own", own).select(*recs.columns, "sk_partido", state_at(F.col("_own")).alias("_then"), state_at(F.lit(C.AFTER_ALL)).alias("_now"))
    teams = wh.read("dim_equipo")
    for state in ("_then", "_now"):
        keys = teams.select(F.col("nk_equipo_id").alias(f"{state}_nk"), F.col("sk_equipo").alias(f"{state}_sk"))
        r = r.join(keys, F.col(f"{state}.nk_equipo_id") == F.col(f"{state}_nk"), "left")
    parked = ~F.col("_then.match_found") | (~F.col("_then.ambiguous") & F.col("_then_sk").isNull())
    r = r.select(
        *recs.columns, "sk_partido", F.when(parked, F.col("_now_sk")).otherwise(F.col("_then_sk")).alias("sk_equipo"),
        F.when(parked, F.col("_now")).otherwise(F.col("_then")).alias("_s"),
    ).select(*recs.columns, "sk_partido", "sk_equipo", "_s.*")
    # a player counts when loaded, or first inserted at or below the position
    late = _history(wh, "Jugadores", players).join(base.player_ids, F.col("id_Jugador") == F.col("nk_jugador_id"), "left_anti")
    late = late.groupBy(F.col("id_Jugador").alias("_late")).agg(F.min("lsn").alias("_since"))
    known = wh.read("dim_jugador", players).select(F.col("nk_jugador_id").alias("_pk"), F.col("sk_jugador").alias("_psk"))
    known = known.join(late, F.col("_pk") == F.col("_late"), "left").drop("_late")
    r = r.join(known, (F.col("id_jugador") == F.col("_pk")) & (F.col("_since").isNull() | (F.col("_since") <= F.col("r"))), "left")
    return FX.outcome_of(r.withColumnRenamed("_pk", "nk_jugador_id").withColumnRenamed("_psk", "sk_jugador").drop("r"))


def fact_images(chg: DataFrame) -> DataFrame:
    """Every insert and after-image of a scoring or foul record, as a raw record with its position."""
    parts = []
    for table, fact in FACT_OF_TABLE.items():
        measure = "total_anotaciones" if fact == "anotacion" else "total_falta"
        parts.append(C.filter_ops(C.images(chg, table)).select(
            F.lit(fact).alias("fact"), "id", "id_partido", "id_jugador", "id_cuarto", F.col(measure).alias("measure"),
            "FechaCrea", "FechaActualiza", F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"),
        ))
    return parts[0].unionByName(parts[1])


def images_to_resolve(wh: Warehouse, chg: DataFrame) -> DataFrame:
    """All images, old and new, of the records that this batch changes or that are still parked.

    A record's fact is its last image that loads, which need not be the newest one, and an image may
    have waited for its match. So a touched record is resolved anew from all its images, and the
    outcome does not depend on the batches that they came in.
    """
    new = fact_images(chg)
    pending = wh.read("pending_facts").select(*FX.RAW_COLS)
    touched = new.select("fact", "id").unionByName(pending.select("fact", "id")).distinct()
    # the log takes this batch's fact changes only after they are applied
    table = F.when(F.col("fact") == "anotacion", "Anotacion").otherwise("Falta")
    folders = [r[0] for r in touched.select(C.log_folder(table, F.col("id"))).distinct().collect()]
    logged = fact_images(wh.read_folders("change_log", folders)).join(touched, ["fact", "id"], "left_semi")
    snapshot = pending.where("_lsn IS NULL")
    images = new.unionByName(logged).unionByName(snapshot)
    images = images.withColumn(AT[0], F.coalesce("_lsn", F.lit(C.BEFORE_ALL))).withColumn(AT[1], F.coalesce("_seq", F.lit(-1)))
    return images.dropDuplicates(["fact", "id", *AT])


def apply_facts(wh: Warehouse, base: Base, chg: DataFrame, at: dt.datetime, delete_policy: str = "ignore") -> DataFrame:
    """Load this batch's fact changes and retry parked records; returns each record's newest image, resolved."""
    recs = images_to_resolve(wh, chg).checkpoint()
    matches, players = id_blocks(recs, "id_partido", "id_jugador")
    images = resolve_asof(wh, base, recs, matches, players)
    row = F.struct(*[c for c in images.columns if c not in ("fact", "id", *AT)])
    position = F.struct(*AT)
    records = images.groupBy("fact", "id").agg(
        F.max_by(row, position).alias("_last"),
        F.max_by(row, F.when(F.col("outcome") == "loaded", position)).alias("_loads"),
    ).checkpoint()
    last = records.select("fact", "id", "_last.*")
    loads = records.where("_loads IS NOT NULL").select("fact", "id", "_loads.*")
    _write_outcomes(wh, last, loads, at)
    if delete_policy == "zero":
        apply_fact_deletes(wh, chg, loads)
    return last


def _write_outcomes(wh: Warehouse, last: DataFrame, loads: DataFrame, at: dt.datetime) -> None:
    """Add new seconds to the time dimension, then upsert the facts that load and rewrite the pending
    and rejected tables by each record's newest image, side by side."""
    tasks = {}
    for fact, table in FX.FACT_TABLE.items():
        tasks[table] = (lambda f=fact: upsert_facts(wh, f, FX.fact_rows(loads, f)))
    for outcome, held_table in (("parked", "pending_facts"), ("rejected", "rejected_facts")):
        tasks[held_table] = (lambda o=outcome, t=held_table: wh.write(t, FX.replace_held(wh.read(t), last, o, F.lit(at).cast("timestamp_ntz"))))
    # each new event second goes into the time dimension before the facts that use it
    secs = loads.select(F.col("ts_evento").alias("ts"))
    wh.append("dim_tiempo", new_time_rows(secs, wh.read("dim_tiempo")))
    run_all_or_raise(tasks)


def fact_deletes(chg: DataFrame) -> DataFrame:
    """(fact, id, _lsn, _seq) of the last delete per record in the changes."""
    parts = []
    for table, fact in FACT_OF_TABLE.items():
        d = C.images(chg, table).where(F.col("operation") == 1).select(F.lit(fact).alias("fact"), "id", F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"))
        parts.append(d)
    return parts[0].unionByName(parts[1]).groupBy("fact", "id").agg(F.max(F.struct("_lsn", "_seq")).alias("_d")).select("fact", "id", "_d._lsn", "_d._seq")


def zeroed_facts(facts: DataFrame, fact: str, deletes: DataFrame) -> DataFrame:
    """Zero policy: a deleted record's fact row stays with its measure 0."""
    fid, measure = FX.FACT_ID[fact], FX.FACT_MEASURE[fact]
    d = deletes.where(F.col("fact") == fact).select(F.col("id").alias("_did"), F.lit(True).alias("_del"))
    j = facts.join(d, facts[fid] == d["_did"], "left")
    return j.select(*[F.when(F.col("_del"), F.lit(0)).otherwise(F.col(c)).alias(c) if c == measure else F.col(c) for c in facts.columns])


def apply_fact_deletes(wh: Warehouse, chg: DataFrame, resolved: DataFrame) -> None:
    """Zero the facts whose last change is a delete, among the records that this batch deletes or loads."""
    fields = CHANGE_SCHEMA.fieldNames()
    for source, fact in FACT_OF_TABLE.items():
        loaded = resolved.where((F.col("fact") == fact) & (F.col("outcome") == "loaded")).select("id")
        touched = C.images(chg, source).where(F.col("operation") == 1).select("id").union(loaded).distinct()
        (blocks,) = id_blocks(touched, "id")
        seen = _log_of(wh, source, blocks).select(*fields).unionByName(chg.select(*fields))
        dels = C.last_change_any(seen, source).join(touched, "id", "left_semi").where("is_delete").select(F.lit(fact).alias("fact"), "id")
        upsert_facts(wh, fact, zeroed_facts(stored_facts(wh, fact, dels), fact, dels))


# -- one batch -------------------------------------------------------------------------

STEPS = {
    "Localidades": apply_venues,
    "Equipos": apply_teams,
    "Jugadores": apply_players,
    "Partidos": apply_matches,
    "Cuartos": apply_periods,
}


def _error_text(e: BaseException) -> str:
    return f"{type(e).__name__}: {e}\n" + "".join(traceback.format_exception(e))


def apply_changes(
    spark: SparkSession, wh: Warehouse, base: Base, batch: DataFrame, batch_id: int,
    delete_policy: str = "ignore", fail_tables: frozenset[str] = frozenset(),
) -> DataFrame:
    """Apply one batch of the change feed; returns this batch's metrics rows.

    `fail_tables` makes the named tables fail on purpose (to exercise the
    per-table error path); a failed table's changes are kept aside and tried
    again with the next batch, while the other tables continue.
    """
    nb = int(spark.conf.get("spark.sql.shuffle.partitions", "64"))
    run_at = _now()
    wh.begin()
    change_key = ["lsn", "seq", "operation"]
    incoming = batch.select(*CHANGE_SCHEMA.fieldNames())
    # changes set aside when their table failed are due again, whether or not they were logged then
    due = wh.read("deferred_changes").select(*CHANGE_SCHEMA.fieldNames()) if wh.has("deferred_changes") else incoming.limit(0)
    delivered = incoming.unionByName(due)
    # a handful of tables and few folders of each, whatever the size of the batch
    counts = delivered.groupBy("table_name", C.folder_of_change().alias("folder")).count().collect()
    rows_read: Counter[str] = Counter()
    for r in counts:
        rows_read[r["table_name"]] += r["count"]
    chg = C.dedupe(delivered).withColumn("logged", F.lit(False))
    if wh.has("change_log"):
        # copies of a change have the same key, so they can only lie in its own folder
        logged = wh.read_folders("change_log", [r["folder"] for r in counts]).select(*change_key).distinct()
        again = C.dedupe(due).join(logged, change_key, "left_semi").withColumn("logged", F.lit(True))
        chg = chg.join(logged, change_key, "left_anti").unionByName(again)
    chg = chg.checkpoint()
    tables_present = [r["table_name"] for r in chg.groupBy("table_name").count().collect()]
    if not tables_present and wh.has("metrics_replication"):
        known = wh.read("metrics_replication").where(F.col("batch_id") == batch_id)
        if not known.isEmpty():  # delivered again after its commit
            wh.commit()
            return known

    failed: dict[str, str] = {}
    for t in APPLY_ORDER:
        if t in fail_tables:
            failed[t] = f"{t}: failed on request"
    new_chg = chg.where(~F.col("logged")).drop("logged")
    chg = chg.drop("logged")
    ok_chg = chg.where(~F.col("table_name").isin(*failed)) if failed else chg
    to_log = new_chg.where(~F.col("table_name").isin(*failed)) if failed else new_chg
    to_log = to_log.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    is_fact = F.col("table_name").isin(*FACT_OF_TABLE)
    wh.append("change_log", to_log.where(~is_fact), C.folder_of_change())

    # the dimension steps read the change log and the snapshot, not each other's output,
    # so they run side by side; facts wait for all of them
    steps = {}
    for t in APPLY_ORDER[:5]:
        if t in failed or (t not in tables_present and not (t == "Localidades" and not wh.has("dim_localidad"))):
            continue
        steps[t] = (lambda t=t: STEPS[t](wh, base, ok_chg.where(F.col("table_name") == t), nb))
    for t, e in run_all(steps).items():  # one table failing must not stop the others
        failed[t] = _error_text(e)
        log.error("replication of %s failed in batch %s: %s", t, batch_id, e)
    resolved = None
    # parked records wait for a match, a team or a period row; without such changes (or new
    # fact changes) no record can change its outcome, so the fact pass is skipped
    can_release = {"Partidos", "Equipos", "Cuartos", *FACT_OF_TABLE}
    if any(t in tables_present and t not in failed for t in can_release):
        fact_chg = ok_chg.where(~F.col("table_name").isin(*failed)) if failed else ok_chg
        try:
            with wh.all_or_nothing():
                resolved = apply_facts(wh, base, fact_chg, run_at, delete_policy)
                if any(t in tables_present and t not in failed for t in FACT_OF_TABLE):
                    wh.append("change_log", to_log.where(is_fact), C.folder_of_change())
        except Exception as e:  # scores and fouls are resolved together, so both wait for the next batch
            resolved = None
            failed |= {t: _error_text(e) for t in FACT_OF_TABLE if t not in failed}
            log.error("replication of facts failed in batch %s: %s", batch_id, e)

    if failed:
        wh.write("deferred_changes", chg.where(F.col("table_name").isin(*failed)))
    elif wh.has("deferred_changes"):
        wh.write("deferred_changes", spark.createDataFrame([], CHANGE_SCHEMA))

    metrics = batch_metrics(spark, ok_chg, resolved, rows_read, failed, batch_id, run_at)
    wh.append("metrics_replication", metrics)
    done = ok_chg.where(~F.col("table_name").isin(*failed)) if failed else ok_chg
    positions = (
        done.groupBy("table_name").agg(F.max("lsn").alias("last_lsn"), F.count(F.lit(1)).alias("processed"))
        .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "table_name", "last_lsn",
                F.lit(run_at).cast("timestamp_ntz").alias("last_run_ts"), "processed", F.lit("ok").alias("note"))
    )
    wh.append("control_replication", positions)
    wh.commit()
    return wh.read("metrics_replication").where(F.col("batch_id") == batch_id)


def batch_metrics(spark, chg, resolved, rows_read, failed, batch_id, run_at) -> DataFrame:
    """One row per table of the batch: positions, rows read, applied, parked, rejected, status."""
    # rows read count every delivered row, repeats included (known per batch, a handful of tables)
    reads = spark.createDataFrame(list(rows_read.items()), "table_name string, _read bigint")
    per = chg.groupBy("table_name").agg(
        F.min("lsn").alias("from_lsn"), F.max("lsn").alias("to_lsn"), F.count_if(F.col("operation").isin(*C.UPSERT_OPS)).alias("_n"),
    )
    if resolved is not None:
        # each fact change counts under its record's outcome in this batch
        rec = resolved.select(
            F.when(F.col("fact") == "anotacion", "Anotacion").otherwise("Falta").alias("table_name"), "id", "outcome"
        )
        fchg = C.filter_ops(chg).where(F.col("table_name").isin(*FACT_OF_TABLE)).select(
            "table_name", F.coalesce(F.col("anotacion.id"), F.col("falta.id")).alias("id")
        )
        oc = fchg.join(rec, ["table_name", "id"], "left").groupBy("table_name").agg(
            F.count_if(F.col("outcome") == "loaded").alias("_ld"),
            F.count_if(F.col("outcome") == "parked").alias("_pk"),
            F.count_if(F.col("outcome") == "rejected").alias("_rj"),
        )
    else:
        oc = spark.createDataFrame([], "table_name string, _ld bigint, _pk bigint, _rj bigint")
    m = side_by_side(reads, per, oc).where(F.col("table_name") != "")
    is_fact = F.col("table_name").isin(*FACT_OF_TABLE)
    rows = m.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(run_at).cast("timestamp_ntz").alias("run_at"), "table_name",
        "from_lsn", "to_lsn", F.coalesce("_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.when(is_fact, F.col("_ld")).otherwise(F.col("_n")), F.lit(0)).cast("bigint").alias("rows_applied"),
        F.coalesce(F.when(is_fact, F.col("_pk")), F.lit(0)).cast("bigint").alias("rows_parked"),
        F.coalesce(F.when(is_fact, F.col("_rj")), F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.lit("OK").alias("status"), F.lit("applied").alias("message"),
    )
    if failed:
        err = spark.createDataFrame([(k, v[:MESSAGE_MAX]) for k, v in failed.items()], "table_name string, _err string")
        rows = _error_rows(rows, err)
    return rows.select(*METRICS_REPLICATION.fieldNames())


def _error_rows(rows: DataFrame, err: DataFrame) -> DataFrame:
    j = rows.join(err, "table_name", "left")
    bad = F.col("_err").isNotNull()
    out = []
    for c in rows.columns:
        if c in ("rows_applied", "rows_parked", "rows_rejected", "rows_read"):
            out.append(F.when(bad, F.lit(0).cast("bigint")).otherwise(F.col(c)).alias(c))
        elif c in ("from_lsn", "to_lsn"):
            out.append(F.when(bad, F.lit(None).cast("binary")).otherwise(F.col(c)).alias(c))
        elif c == "status":
            out.append(F.when(bad, F.lit("ERROR")).otherwise(F.col(c)).alias(c))
        elif c == "message":
            out.append(F.when(bad, F.substring(F.col("_err"), 1, MESSAGE_MAX)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
