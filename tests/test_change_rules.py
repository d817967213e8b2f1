"""The conflict rules of replication, one change scenario each, on the hand-sized scoreboard."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import T0, T1, change, write_feed, write_sources
from courtside.operators import metrics as MX
from courtside.operators.normalize import normalize_utc
from courtside.plans.batch import batch_load
from courtside.plans.replicate import Base, apply_changes
from courtside.schemas import CHANGE_SCHEMA
from courtside.sources.changes import read_changes
from courtside.sources.snapshot import read_sources
from courtside.sources.warehouse import Warehouse
from courtside.workspace import new_location

AS_OF = dt.datetime(2025, 10, 31)
C1 = dt.datetime(2025, 11, 1, 10)


@pytest.fixture(scope="module")
def start(spark):
    folder = write_sources(spark)
    src = read_sources(spark, folder)
    wh = Warehouse(spark, new_location(spark, "golden-cdc"))
    batch_load(spark, src, wh, AS_OF)
    return folder, src, wh


def run(spark, start, changes, policy="ignore", twice=False):
    folder, src, wh = start
    w = wh.fork(new_location(spark, "scenario"))
    feed = read_changes(spark, write_feed(spark, changes, folder))
    base = Base(src, AS_OF)
    apply_changes(spark, w, base, feed, 0, delete_policy=policy)
    if twice:
        apply_changes(spark, Warehouse(spark, w.root), base, feed, 1, delete_policy=policy)
    return Warehouse(spark, w.root)


def team(w, nk):
    return w.read("dim_equipo").where(F.col("nk_equipo_id") == nk).first()


def test_reschedule_keeps_fact_keys_and_time(spark, start):
    _, _, wh = start
    old = sorted((r.sk_anotacion, r.sk_partido, r.ts_evento) for r in wh.read("fact_anotacion").collect())
    w = run(spark, start, [change(1, 1, 4, "Partidos", (100, dt.datetime(2025, 10, 5, 18), 10, 20, 1, None, None, T0, C1), C1)])
    assert w.read("dim_partido").where("nk_partido_id = 100").first().fecha_hora == dt.datetime(2025, 10, 5, 18)
    assert sorted((r.sk_anotacion, r.sk_partido, r.ts_evento) for r in w.read("fact_anotacion").collect()) == old


def test_later_insert_revives(spark, start):
    w = run(spark, start, [
        change(1, 1, 1, "Equipos", (30, "Bears", None, None, T0, T1), C1),
        change(2, 1, 2, "Equipos", (30, "Bears", None, None, T0, C1), C1),
    ])
    assert team(w, 30).activo is True


def test_redelivered_batch_changes_nothing(spark, start):
    changes = [
        change(1, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1),
        change(2, 1, 4, "Anotacion", (1, 100, 1, 1, 3, T0, C1), C1),
    ]
    once, twice = run(spark, start, changes), run(spark, start, changes, twice=True)
    for t in ("dim_equipo", "fact_anotacion", "pending_facts", "rejected_facts"):
        assert sorted(map(tuple, once.read(t).drop("_lsn", "_seq").collect())) == sorted(map(tuple, twice.read(t).drop("_lsn", "_seq").collect()))
    assert twice.read("change_log").count() == 2


def test_out_of_order_older_change_is_ignored(spark, start):
    w = run(spark, start, [
        change(5, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1),
        change(3, 1, 4, "Equipos", (10, "Falcons", None, 1, T0, C1), C1),
    ])
    assert team(w, 10).nombre == "Hawks"


def test_local_time_to_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 1, 18, 30, 15, 250000),)], "t timestamp_ntz")
    assert df.select(normalize_utc(F.col("t"), "America/Guatemala")).first()[0] == dt.datetime(2025, 10, 2, 0, 30, 15, 250000)


def test_failed_table_logs_error_and_is_retried_next_batch(spark, start):
    folder, src, wh = start
    w = wh.fork(new_location(spark, "failure"))
    feed = read_changes(spark, write_feed(spark, [
        change(1, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1),
        change(2, 1, 4, "Jugadores", (1, "Ana", "Diaz", 0, None, None, None, 20, T0, C1), C1),
    ], folder))
    base = Base(src, AS_OF)
    apply_changes(spark, w, base, feed, 0, fail_tables=frozenset({"Equipos"}))
    w = Warehouse(spark, w.root)
    m = {r.table_name: r for r in w.read("metrics_replication").where("batch_id = 0").collect()}
    assert m["Equipos"].status == "ERROR" and m["Equipos"].rows_applied == 0 and m["Equipos"].from_lsn is None
    assert len(m["Equipos"].message) <= 800
    assert m["Jugadores"].status == "OK" and m["Jugadores"].rows_applied == 1
    assert team(w, 10).nombre == "Owls"  # not applied yet
    # the next batch (nothing new arrives) applies the kept-aside team change
    apply_changes(spark, w, base, feed.limit(0), 1)
    w = Warehouse(spark, w.root)
    assert team(w, 10).nombre == "Hawks"


def in_batches(spark, start, batches, policy="ignore"):
    """The warehouse after each list of changes is applied as a batch of its own."""
    folder, src, wh = start
    root = wh.fork(new_location(spark, "batches")).root
    base = Base(src, AS_OF)
    for number, changes in enumerate(batches):
        feed = spark.createDataFrame(changes, CHANGE_SCHEMA)
        apply_changes(spark, Warehouse(spark, root), base, feed, number, delete_policy=policy)
    return Warehouse(spark, root)


def outcome(w):
    """Every business value that a cut of the feed could change, and the totals."""
    tables = {
        "dim_equipo": ["nk_equipo_id", "nombre", "ciudad", "activo"],
        "dim_partido": ["nk_partido_id", "fecha_hora", "equipo_local"],
        "fact_anotacion": ["sk_anotacion", "nk_partido_id", "nk_equipo_id", "puntos", "ts_evento"],
        "pending_facts": ["fact", "id"],
        "rejected_facts": ["fact", "id"],
    }
    held = MX.record_outcomes(w.read("fact_anotacion"), w.read("fact_falta"), w.read("pending_facts"), w.read("rejected_facts"))
    metrics = w.read("metrics_replication")
    totals = MX.table_totals(metrics, MX.replication_summary(metrics, w.read("change_log"), held))
    return {t: sorted(map(tuple, w.read(t).select(*c).collect()), key=repr) for t, c in tables.items()} | {"totals": sorted(map(tuple, totals.collect()))}


def test_results_do_not_depend_on_the_cut(spark, start):
    late = dt.datetime(2025, 11, 2, 18)
    score = change(1, 1, 2, "Anotacion", (50, 500, 1, 1, 2, C1, C1), C1)
    match = change(2, 1, 2, "Partidos", (500, late, 10, 20, 1, None, None, C1, C1), C1)
    moved = change(3, 1, 4, "Partidos", (500, late + dt.timedelta(days=37), 10, 20, 1, None, None, C1, C1), C1)
    rename = change(4, 1, 4, "Equipos", (30, "Wolves", "East", None, T0, C1), C1)
    delete = change(5, 1, 1, "Equipos", (30, "Wolves", "East", None, T0, C1), C1)
    whole = outcome(in_batches(spark, start, [[score, match, moved, rename, delete]]))
    assert (50, 500, 10, 2, late) in whole["fact_anotacion"]
    assert (30, "Wolves", "East", False) in whole["dim_equipo"]
    assert ("Anotacion", 1, 1, 0) in whole["totals"]
    # the record waits for its match, and the delete arrives before the older rename
    assert outcome(in_batches(spark, start, [[score, delete], [match, moved, rename]])) == whole
    assert outcome(in_batches(spark, start, [[delete], [score], [rename, match, moved]])) == whole


def test_a_failing_fact_pass_waits_and_loses_nothing(spark, start, monkeypatch):
    from courtside.plans import replicate

    folder, src, wh = start
    w = wh.fork(new_location(spark, "facts-fail"))
    base = Base(src, AS_OF)
    feed = spark.createDataFrame([
        change(1, 1, 4, "Equipos", (10, "Hawks", None, 1, T0, C1), C1),
        change(2, 1, 4, "Anotacion", (1, 100, 1, 1, 3, T0, C1), C1),
    ], CHANGE_SCHEMA)
    write = replicate.upsert_facts

    def broken(wh, fact, rows):
        write(wh, fact, rows)
        raise OSError("disk is full")

    with monkeypatch.context() as m:
        m.setattr(replicate, "upsert_facts", broken)
        status = {r.table_name: r.status for r in apply_changes(spark, w, base, feed, 0).collect()}
    assert status == {"Equipos": "OK", "Anotacion": "ERROR"}
    w = Warehouse(spark, w.root)
    assert team(w, 10).nombre == "Hawks" and w.read("fact_anotacion").where("sk_anotacion = 1").first().puntos == 2
    assert w.read("control_replication").where("table_name = 'Anotacion'").count() == 0
    apply_changes(spark, w, base, feed.limit(0), 1)
    w = Warehouse(spark, w.root)
    assert w.read("fact_anotacion").where("sk_anotacion = 1").first().puntos == 3
    assert w.read("change_log").where("table_name = 'Anotacion'").count() == 1
