"""Resuming, reconciling, renaming and live scores on the hand-sized scoreboard, one scenario each."""

import datetime as dt

import pytest

from golden import T0, change, write_feed, write_sources
from courtside.feed_jobs import resume, run_night
from courtside.operators.compare import compare_warehouses, value_findings
from courtside.operators.history import dimension_versions, player_teams
from courtside.functions.columns import ts_lit
from courtside.plans import renames, scoreboard
from courtside.plans.batch import batch_load, correct_facts
from courtside.plans.fact_store import stored_facts
from courtside.plans.nightly import run_steps
from courtside.plans.replicate import Base, apply_changes, fact_images
from courtside.schemas import CHANGE_SCHEMA
from courtside.sources.snapshot import read_sources
from courtside.sources.warehouse import Warehouse
from courtside.workspace import new_location

AS_OF = dt.datetime(2025, 10, 31)
C1, C2 = dt.datetime(2025, 11, 1, 10), dt.datetime(2025, 11, 2, 10)


@pytest.fixture(scope="module")
def start(spark):
    src = read_sources(spark, write_sources(spark))
    wh = Warehouse(spark, new_location(spark, "golden-feed"))
    batch_load(spark, src, wh, AS_OF)
    return src, wh


def score(lsn, points, match=100, op=4, record=1, period=1):
    return change(lsn, 1, op, "Anotacion", (record, match, 1, period, points, T0, C1), C1)


def fact(wh, record=1):
    return [(r.nk_partido_id, r.puntos, r.mes_evento) for r in wh.read("fact_anotacion").where(f"sk_anotacion = {record}").collect()]


def test_a_good_correction_outlives_a_rejected_one(spark, start):
    """3 points, then a NULL: the fact keeps 3, whether the changes come in one batch or in two."""
    src, wh = start
    base, good, bad = Base(src, AS_OF), score(1, 3), score(2, None)
    ends = []
    for batches in ([[good, bad]], [[good], [bad]], [[bad], [good]]):
        root = wh.fork(new_location(spark, "corrected")).root
        for i, rows in enumerate(batches):
            apply_changes(spark, Warehouse(spark, root), base, spark.createDataFrame(rows, CHANGE_SCHEMA), i)
        ends.append(Warehouse(spark, root))
        assert fact(ends[-1]) == [(100, 3, "2025-10")]
        assert ends[-1].read("rejected_facts").where("fact = 'anotacion' AND id = 1").count() == 1
    assert {(r.only_left, r.only_right, r.different) for r in compare_warehouses(ends[0], ends[1]).collect()} == {(0, 0, 0)}


def test_a_correction_moves_the_fact_to_another_month(spark, start):
    """Record 1 moves to a September match; NULL points and an unknown match leave it there."""
    src, wh = start
    w = wh.fork(new_location(spark, "moved"))
    rows = spark.createDataFrame([score(1, 1, match=102), score(2, None), score(3, 2, match=777)], CHANGE_SCHEMA)
    correct_facts(w, fact_images(rows), src, "anotacion")
    assert fact(w) == [(102, 1, "2025-09")] and w.read("fact_anotacion").count() == wh.read("fact_anotacion").count()


def places(wh, table="anotacion"):
    kept = [(r.id, str(r.mes)) for r in wh.read(f"meses_{table}").collect()]
    stored = [(r[0], f"{r.mes_evento}-01") for r in wh.read(f"fact_{table}").select(f"sk_{table}", "mes_evento").collect()]
    assert sorted(kept) == sorted(stored)
    return dict(kept)


def test_places_follow_corrected_new_and_deleted_facts(spark, start):
    """A moved record keeps one row, a new record far from the others gets one, and a deleted record keeps its own."""
    src, wh = start
    before, far = places(wh), 5 << 20
    assert places(wh, "falta") == {1: "2025-10-01", 2: "2025-10-01", 3: "2025-09-01"}
    w = wh.fork(new_location(spark, "places"))
    old = w.paths("meses_falta")
    rows = [score(1, 1, match=102), score(2, 2, op=2, record=far), score(3, 3, op=1, record=2)]
    apply_changes(spark, w, Base(src, AS_OF), spark.createDataFrame(rows, CHANGE_SCHEMA), 0, delete_policy="zero")
    assert places(w) == before | {1: "2025-09-01", far: "2025-10-01"} and w.paths("meses_falta") == old
    assert fact(w, 2) == [(100, 0, "2025-10")]
    found = stored_facts(w, "anotacion", spark.createDataFrame([(1,), (far,), (77,)], "id long"))
    assert sorted(r.sk_anotacion for r in found.collect()) == [1, far]


def test_a_batch_reads_and_rewrites_only_its_own_blocks(spark, start, monkeypatch):
    """A match, its period, player and score far from the stored ids leave the others' files alone and their log unread."""
    src, wh = start
    far, base = 5 << 20, Base(src, AS_OF)
    near = [
        change(1, 1, 4, "Jugadores", (1, "Ana", "Gil", 9, 25, 180, "GT", 20, T0, C1), C1),
        change(2, 1, 4, "Partidos", (100, C1, 10, 20, 1, None, None, T0, C1), C1), score(3, 3),
    ]
    distant = [
        change(4, 1, 2, "Partidos", (far, C2, 20, 10, 1, None, None, C1, C1), C1), change(5, 1, 2, "Cuartos", (far, 1, 10, 2, C1, C1), C1),
        change(6, 1, 2, "Jugadores", (far, "Eva", "Paz", 4, 22, 175, "GT", 10, C1, C1), C1),
        change(7, 1, 2, "Anotacion", (far, far, far, 1, 2, C1, C1), C1),
    ]
    wh = wh.fork(new_location(spark, "blocks"))
    wh.write("pending_facts", wh.read("pending_facts").limit(0))  # parked records are tried again with every batch
    cut, whole = (wh.fork(new_location(spark, name)) for name in ("blocks-cut", "blocks-whole"))
    apply_changes(spark, cut, base, spark.createDataFrame(near, CHANGE_SCHEMA), 0)
    split = ("dim_jugador", "dim_partido", "periodos", "meses_anotacion")
    before, read = {t: set(cut.paths(t)) for t in split}, set()
    with monkeypatch.context() as m:
        folders = Warehouse.read_folders
        m.setattr(Warehouse, "read_folders", lambda self, table, names: (read.update(names), folders(self, table, names))[1])
        apply_changes(spark, cut, base, spark.createDataFrame(distant, CHANGE_SCHEMA), 1)
    assert read and all(name.endswith("-0005") for name in read)
    assert all(before[t] < set(cut.paths(t)) for t in split)
    # everything in one batch, repeats included, ends in the same tables
    apply_changes(spark, whole, base, spark.createDataFrame(distant + near + near, CHANGE_SCHEMA), 0)
    apply_changes(spark, cut, base, spark.createDataFrame(near + distant, CHANGE_SCHEMA), 2)
    assert cut.read("change_log").count() == len(near + distant)
    found = compare_warehouses(cut, whole).collect()
    assert {(r.only_left, r.only_right, r.different) for r in found} == {(0, 0, 0)}
    assert cut.read("fact_anotacion").where(f"sk_anotacion = {far} AND nk_partido_id = {far} AND puntos = 2").count() == 1


def test_a_night_can_be_repeated_and_stops_at_a_failure(spark):
    folder, root = write_sources(spark), new_location(spark, "golden-night")
    write_feed(spark, [change(1, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1), score(2, 3)], folder)
    log = {r.paso: (r.orden, r.estado, r.filas) for r in run_night(spark, folder, root).collect()}
    assert set(log) == {"load", "replicate", "reload", "refresh", "reconcile"}
    assert (log["replicate"], log["reload"], log["refresh"]) == ((2, "OK", 2), (3, "OK", 2), (4, "OK", 3))
    first = Warehouse(spark, f"{root}/warehouse").fork(new_location(spark, "first-night"))
    reports = Warehouse(spark, f"{root}/reports").fork(new_location(spark, "first-reports"))
    assert {r.paso: (r.orden, r.estado, r.filas) for r in run_night(spark, folder, root, first=2).collect()} == {k: v for k, v in log.items() if k != "load"}
    assert {(r.only_left, r.only_right, r.different) for r in compare_warehouses(first, Warehouse(spark, f"{root}/warehouse")).collect()} == {(0, 0, 0)}
    for table in reports.tables():
        again = Warehouse(spark, f"{root}/reports").read(table)
        assert sorted(map(str, again.collect())) == sorted(map(str, reports.read(table).collect()))

    runs = Warehouse(spark, new_location(spark, "failed-night"))
    failed = run_steps(runs, {"one": lambda: 1, "two": lambda: 1 // 0, "three": lambda: 3}).orderBy("orden").collect()
    assert [(r.orden, r.paso, r.estado, r.filas) for r in failed] == [(1, "one", "OK", 1), (2, "two", "ERROR", None)]


def test_a_later_session_reads_only_what_is_new(spark, start):
    src, wh = start
    root, base = wh.fork(new_location(spark, "sessions")).root, Base(src, AS_OF)
    first = [score(1, 3), score(1, 3)]
    feed = spark.createDataFrame([*first, score(5, 1), change(6, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1)], CHANGE_SCHEMA)
    resume(spark, root, base, spark.createDataFrame(first, CHANGE_SCHEMA))
    ranges = {r.table_name: (r.saved_lsn and r.saved_lsn[-1], r.to_lsn[-1]) for r in resume(spark, root, base, feed).collect()}
    assert ranges == {"Anotacion": (1, 5), "Equipos": (None, 6)}
    resume(spark, root, base, feed)
    read = {(r.batch_id, r.table_name): r.rows_read for r in Warehouse(spark, root).read("metrics_replication").collect()}
    assert read == {(0, "Anotacion"): 2, (1, "Anotacion"): 1, (1, "Equipos"): 1}
    assert fact(Warehouse(spark, root)) == [(100, 1, "2025-10")]


def test_findings_and_renewed_names(spark, start):
    """A rename leaves the old name in matches and players until they are renewed; a second renewal changes nothing."""
    src, wh = start
    feed = spark.createDataFrame([change(1, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1), change(2, 1, 1, "Anotacion", (2, 100, 1, 1, 3, T0, C1), C1)], CHANGE_SCHEMA)
    w = wh.fork(new_location(spark, "findings"))
    apply_changes(spark, w, Base(src, AS_OF), feed, 0)
    found = {tuple(r) for r in value_findings(src, feed, w).collect()}
    stale = {("Partidos", 100, "different", "equipo_local"), ("Partidos", 102, "different", "equipo_visita"), ("Jugadores", 1, "different", "equipo_actual")}
    assert stale | {("Anotacion", 2, "extra", None), ("Anotacion", 6, "missing", None), ("Jugadores", 4, "missing", None)} <= found
    team_of = src.jugadores.selectExpr("id_Jugador AS nk_jugador_id", "id_Equipo AS nk_equipo_id")
    for _ in range(2):
        matches = renames.reload_renamed(w, renames.renamed_teams(wh.read("dim_equipo"), feed), team_of)
        assert sorted(r[0] for r in matches.collect()) == [100, 102]
        assert {tuple(r) for r in value_findings(src, feed, w).collect()} == found - stale
        assert w.read("dim_partido").count() == 3


def test_scores_follow_late_matches_periods_and_deletes(spark, start):
    src, _ = start
    wh = Warehouse(spark, new_location(spark, "board"))
    scoreboard.start_board(wh, src)

    def board(*rows):
        scoreboard.update_board(Warehouse(spark, wh.root), spark.createDataFrame(list(rows), CHANGE_SCHEMA))
        return {r.id_partido: (r.puntos_local, r.puntos_visita) for r in scoreboard.read_board(Warehouse(spark, wh.root)).collect()}

    late = score(1, 2, match=500, op=2, record=50)
    assert board(late) == {}
    assert board(change(2, 1, 2, "Partidos", (500, C2, 10, 20, 1, None, None, C1, C1), C1)) == {500: (2, 0)}
    assert board(change(3, 1, 2, "Cuartos", (500, 1, 20, 1, C1, C1), C1), late) == {500: (0, 2)}
    assert board(score(4, 2, match=500, op=1, record=50)) == {500: (0, 0)}
    assert board(score(5, 3, match=100, record=50)) == {500: (0, 0), 100: (9, 5)}


def test_stays_and_versions(spark, start):
    """Player 1 moves away, is deleted and comes back; only the move and the return begin stays."""
    src, _ = start

    def player(lsn, op, team, shirt=0):
        return change(lsn, 1, op, "Jugadores", (1, "Ana", "Diaz", shirt, None, None, None, team, T0, C1), C1 + dt.timedelta(hours=lsn))

    feed = spark.createDataFrame([player(1, 4, 10, 8), player(2, 4, 20, 8), player(3, 1, 20, 8), player(4, 2, 20, 8), player(4, 2, 20, 8)], CHANGE_SCHEMA)
    hour = [C1 + dt.timedelta(hours=h) for h in range(5)]
    stays = [tuple(r)[1:] for r in player_teams(src.jugadores, feed).where("id_jugador = 1").orderBy("desde").collect()]
    assert stays == [(10, None, hour[2]), (20, hour[2], hour[3]), (20, hour[4], None)]
    versions = dimension_versions(src.jugadores, feed, "Jugadores", ts_lit(AS_OF)).where("id_Jugador = 1").orderBy("version")
    assert [(r.version, r.vigente_desde, r.vigente_hasta, r.cambios) for r in versions.collect()] == [
        (1, AS_OF, hour[1], None), (2, hour[1], hour[2], "Numero_jugador"), (3, hour[2], hour[3], "id_Equipo"), (4, hour[4], None, None),
    ]
