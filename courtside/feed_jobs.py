"""Runnable jobs over the change feed that go beyond replication: resuming, comparing, histories and live scores.

Like those in `courtside.jobs`, each takes a SparkSession and the folder holding the source tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import jobs
from courtside.functions.columns import ts_lit
from courtside.functions.concurrency import run_all_or_raise
from courtside.operators import cdc as C
from courtside.operators import normalize as N
from courtside.operators.compare import compare_warehouses, value_findings
from courtside.operators.history import dimension_versions, player_teams
from courtside.operators.mapping import CATALOG, apply_mapping
from courtside.plans import current, refresh, renames, scoreboard
from courtside.plans.batch import batch_load, load_counts
from courtside.plans.fact_store import PLACES
from courtside.plans.nightly import run_steps
from courtside.plans.replicate import Base, apply_changes
from courtside.schemas import FEED_TABLES, WAREHOUSE_SCHEMAS
from courtside.sources.changes import read_ranges, unread_ranges
from courtside.sources.snapshot import SourceTables, table_path
from courtside.sources.warehouse import Warehouse
from courtside.streaming.replication import replicate_in_parts, start_feed_stream, start_replication
from courtside.workspace import new_location

CUTS = [dt.datetime(2025, 1, day) for day in (7, 13, 19, 25)]
STOP = dt.datetime(2025, 1, 16)


def between(feed: DataFrame, low: dt.datetime | None, high: dt.datetime | None) -> DataFrame:
    """Changes committed from `low` on and before `high`."""
    out = feed if low is None else feed.where(F.col("commit_ts") >= ts_lit(low))
    return out if high is None else out.where(F.col("commit_ts") < ts_lit(high))


def stream_equals_replay(spark: SparkSession, folder: str, cuts: list[dt.datetime] = CUTS) -> DataFrame:
    """Rows that differ, per table, between a warehouse replicated in micro-batches cut at `cuts` and one that got the
    whole feed at once. All differences should be 0."""
    feed = jobs.feed(spark, folder)
    streamed = jobs.full_load_warehouse(spark, folder).fork(new_location(spark, "cut"))
    parts = [between(feed, low, high) for low, high in zip([None, *cuts], [*cuts, None])]
    base = Base(jobs.sources(spark, folder), jobs.SNAPSHOT_AS_OF)
    replicate_in_parts(spark, parts, new_location(spark, "arriving"), streamed.root, base, new_location(spark, "stream-checkpoint"))
    found = compare_warehouses(Warehouse(spark, streamed.root), jobs.replayed_warehouse(spark, folder))
    return found.select("target", "rows", F.col("only_left").alias("only_stream"), F.col("only_right").alias("only_replay"), "different")


def resume(spark: SparkSession, root: str, base: Base, feed: DataFrame) -> DataFrame:
    """Replicate what the warehouse at `root` has not read yet, by its saved positions; returns the ranges read."""
    wh = Warehouse(spark, root)
    ranges = unread_ranges(feed, wh.read("control_replication")).checkpoint()
    last = wh.read("metrics_replication").agg(F.max("batch_id")).first()[0]
    apply_changes(spark, wh, base, read_ranges(feed, ranges), 0 if last is None else last + 1)
    return ranges


def resume_replication(spark: SparkSession, folder: str, stop: dt.datetime = STOP) -> DataFrame:
    """Rows read per table by a session that stops at `stop`, and by one that goes on from the positions it saved."""
    feed = jobs.feed(spark, folder)
    base = Base(jobs.sources(spark, folder), jobs.SNAPSHOT_AS_OF)
    wh = jobs.full_load_warehouse(spark, folder).fork(new_location(spark, "resumed"))
    resume(spark, wh.root, base, between(feed, None, stop))
    ranges = resume(spark, wh.root, base, feed)
    read = Warehouse(spark, wh.root).read("metrics_replication").groupBy("table_name").agg(
        *(F.coalesce(F.sum(F.when(F.col("batch_id") == i, F.col("rows_read"))), F.lit(0)).alias(name) for i, name in enumerate(("rows_first", "rows_second")))
    )
    return ranges.join(read, "table_name").select("table_name", "saved_lsn", "to_lsn", "rows_first", "rows_second")


def live_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every match that the feed's scoring changes name, kept by a stream."""
    wh = Warehouse(spark, new_location(spark, "scoreboard"))
    scoreboard.start_board(wh, jobs.sources(spark, folder))
    start_feed_stream(
        spark, table_path(folder, "cambios_cdc"), lambda batch, _: scoreboard.update_board(Warehouse(spark, wh.root), batch),
        new_location(spark, "scoreboard-checkpoint"), once=True,
    ).awaitTermination()
    return scoreboard.read_board(Warehouse(spark, wh.root))


def current_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Position and state of the latest image of every source key, from tables that a stream keeps current."""
    wh = Warehouse(spark, new_location(spark, "current"))
    wh.begin()
    current.store_snapshot(wh, jobs.sources(spark, folder), list(FEED_TABLES))
    wh.commit()

    def each_batch(batch: DataFrame, _: int) -> None:
        stored = Warehouse(spark, wh.root)
        stored.begin()
        current.update(stored, batch, list(FEED_TABLES))
        stored.commit()

    start_feed_stream(spark, table_path(folder, "cambios_cdc"), each_batch, new_location(spark, "current-checkpoint"), once=True).awaitTermination()
    return current.stored_keys(Warehouse(spark, wh.root))


def reconcile_values(spark: SparkSession, folder: str) -> DataFrame:
    """Keys missing or left over in the replicated warehouse, and values that differ from the current source.

    The findings and their number per label are written to tables of their own.
    """
    found = value_findings(jobs.sources(spark, folder), jobs.feed(spark, folder), jobs.streamed_warehouse(spark, folder))
    wh = Warehouse(spark, new_location(spark, "findings"))
    wh.write("diferencias", found)
    wh.write("diferencias_total", wh.read("diferencias").groupBy("label").agg(F.count("*").alias("findings")))
    return wh.read("diferencias")


def stage_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every insert and after-image of the feed as a target row, staged by the mapping catalog; returns scores and fouls."""
    src = jobs.sources(spark, folder)
    changes = C.filter_ops(C.dedupe(jobs.feed(spark, folder)))
    periods = C.current_periods(src.cuartos, changes).groupBy("id_partido", "id_cuarto").agg(F.min("nro_cuarto").alias("nro_cuarto"), F.max("nro_cuarto").alias("high"), F.count_if(F.col("nro_cuarto").isNull()).alias("open"))
    lookups = {
        name: C.current_rows(getattr(src, name), changes, table)
        for name, table in (("localidades", "Localidades"), ("equipos", "Equipos"), ("partidos", "Partidos"))
    } | {"cuartos": periods.where("nro_cuarto = high AND open = 0")}
    wh = Warehouse(spark, new_location(spark, "staged"))

    def stage(table: str) -> None:
        target = f"cambios_{FEED_TABLES[table][0]}"
        rows = apply_mapping(C.images(changes, table), CATALOG[table], lookups, keep=("lsn", "seq"))
        wh.write(target, N.conform(rows, WAREHOUSE_SCHEMAS[target], N.warehouse_defaults(jobs.FEED_END)))

    wh.begin()
    run_all_or_raise({table: (lambda t=table: stage(t)) for table in CATALOG})
    wh.commit()
    return reduce(DataFrame.unionByName, (
        wh.read(f"cambios_{fact}").select(
            F.lit(fact).alias("fact"), "lsn", "seq", F.col(f"sk_{fact}").alias("id"), "nk_partido_id", "nk_jugador_id", "cuarto",
            F.col(measure).alias("medida"), F.col(kind).alias("tipo"), "ts_evento",
        )
        for fact, measure, kind in (("anotacion", "puntos", "tipo_tiro"), ("falta", "cantidad", "tipo_falta"))
    ))


def player_team_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which team each player belonged to, and from when to when."""
    return player_teams(jobs.sources(spark, folder).jugadores, jobs.feed(spark, folder))


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of teams, players and matches with its validity. A table per dimension keeps all source columns."""
    src, feed = jobs.sources(spark, folder), jobs.feed(spark, folder)
    root, parts = new_location(spark, "history"), []
    for table in ("Equipos", "Jugadores", "Partidos"):
        path = f"{root}/{table}"
        dimension_versions(getattr(src, FEED_TABLES[table][1]), feed, table, ts_lit(jobs.SNAPSHOT_AS_OF)).write.parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(table).alias("table_name"), F.col(C.TABLE_KEY[table]).alias("nk"), "version", "vigente_desde", "vigente_hasta", "cambios"))
    return reduce(DataFrame.unionByName, parts)


def reload_renamed(wh: Warehouse, loaded_names: DataFrame, src: SourceTables, changes: DataFrame) -> DataFrame:
    """Renew the team names that matches and players copied; returns the matches of renamed teams."""
    players = C.current_rows(src.jugadores, C.filter_ops(changes), "Jugadores")
    team_of = players.select(F.col("id_Jugador").alias("nk_jugador_id"), F.col("id_Equipo").alias("nk_equipo_id"))
    return renames.reload_renamed(wh, renames.renamed_teams(loaded_names, changes), team_of)


def reload_renamed_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Matches that carried an old team name, with present names and points; stored reports follow."""
    feed = jobs.feed(spark, folder)
    loaded = jobs.full_load_warehouse(spark, folder)
    wh = jobs.streamed_warehouse(spark, folder).fork(new_location(spark, "renamed"))
    stored = Warehouse(spark, new_location(spark, "reports"))
    stored.begin()
    refresh.build_reports(wh, stored)
    stored.commit()
    matches = reload_renamed(wh, loaded.read("dim_equipo"), jobs.sources(spark, folder), feed)
    stored.begin()
    refresh.refresh_matches(wh, stored, matches)
    stored.commit()
    history = stored.read("report_match_history").join(matches, "nk_partido_id", "left_semi")
    return history.select("nk_partido_id", "equipo_local", "equipo_visita", "puntos_local", "puntos_visita")


def fact_months(spark: SparkSession, folder: str) -> DataFrame:
    """The event month in which each score and foul is stored after replication."""
    wh = jobs.streamed_warehouse(spark, folder)
    return reduce(DataFrame.unionByName, (wh.read(places).select(F.lit(fact).alias("fact"), "id", "mes") for fact, places in PLACES.items()))


def run_night(spark: SparkSession, folder: str, root: str, first: int = 1) -> DataFrame:
    """Load, replicate, renew team names, rebuild the stored reports and reconcile, under the folder `root`.

    Returns the night's rows of the run log. `first` is the number of the step to start with, to go on after a failure.
    All reports are rebuilt, because a load can change any match.
    """
    src, feed = jobs.sources(spark, folder), jobs.feed(spark, folder)
    base = Base(src, jobs.SNAPSHOT_AS_OF)
    reports, results = Warehouse(spark, f"{root}/reports"), Warehouse(spark, f"{root}/runs")

    def stored() -> Warehouse:
        return Warehouse(spark, f"{root}/warehouse")

    def load() -> int:
        wh = stored()
        batch_load(spark, src, wh, jobs.SNAPSHOT_AS_OF)
        return load_counts(wh).agg(F.sum("rows")).first()[0]

    def replicate() -> int:
        start_replication(spark, table_path(folder, "cambios_cdc"), f"{root}/warehouse", base, f"{root}/stream", once=True).awaitTermination()
        return jobs.replicated_rows(stored()).agg(F.coalesce(F.sum("rows_applied"), F.lit(0))).first()[0]

    def reload() -> int:
        wh = stored()
        return reload_renamed(wh, base.team_names, src, wh.read("change_log")).count()

    def rebuild() -> int:
        reports.begin()
        refresh.build_reports(stored(), reports)
        reports.commit()
        return reports.read("report_match_history").count()

    def reconcile() -> int:
        results.write("conciliacion", jobs.reconcile_current(src, C.dedupe(feed), stored()))
        return results.read("conciliacion").first()["mismatches_total"]

    return run_steps(results, {"load": load, "replicate": replicate, "reload": reload, "refresh": rebuild, "reconcile": reconcile}, first)


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """The log of a first night, from no warehouse to the reconciled one: rows that each step reports."""
    return run_night(spark, folder, new_location(spark, "night")).select("orden", "paso", "estado", "filas")
