"""Replication invariants: the stream equals the one-batch replay, and any cut of the feed
into batches (in log order) gives the same warehouse and counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators import metrics as MX
from courtside.plans.replicate import Base, apply_changes
from courtside.sources.warehouse import Warehouse
from courtside.workspace import new_location

BUSINESS = {
    "dim_equipo": ["nk_equipo_id", "nombre", "ciudad", "codigo", "activo"],
    "dim_jugador": ["nk_jugador_id", "nombre", "apellido", "numero", "posicion", "edad", "estatura_cm", "nacionalidad", "equipo_actual"],
    "dim_partido": ["nk_partido_id", "fecha_hora", "equipo_local", "equipo_visita", "localidad", "torneo", "temporada"],
    "dim_localidad": ["nk_localidad_id", "nombre"],
    "fact_anotacion": ["sk_anotacion", "nk_partido_id", "nk_equipo_id", "nk_jugador_id", "sk_tiempo", "cuarto", "puntos", "ts_evento"],
    "fact_falta": ["sk_falta", "nk_partido_id", "nk_equipo_id", "nk_jugador_id", "sk_tiempo", "cuarto", "cantidad", "ts_evento"],
    "pending_facts": ["fact", "id", "reason"],
    "rejected_facts": ["fact", "id", "reason"],
    "dim_tiempo": ["sk_tiempo"],
}


def state(w: Warehouse):
    """Business columns of every table."""
    return {t: sorted(map(tuple, w.read(t).select(*c).collect()), key=repr) for t, c in BUSINESS.items()}


def summary(w: Warehouse):
    outcomes = MX.record_outcomes(w.read("fact_anotacion"), w.read("fact_falta"), w.read("pending_facts"), w.read("rejected_facts"))
    return sorted(map(tuple, MX.replication_summary(w.read("metrics_replication"), w.read("change_log"), outcomes).collect()))


@pytest.fixture(scope="module")
def replayed(spark, sf0001):
    return jobs.replayed_warehouse(spark, sf0001)


def test_stream_equals_replay(spark, sf0001, replayed):
    streamed = jobs.streamed_warehouse(spark, sf0001)
    assert state(streamed) == state(replayed)
    assert summary(streamed) == summary(replayed)


def test_cut_feed_equals_one_batch(spark, sf0001, replayed):
    src = jobs.sources(spark, sf0001)
    feed = jobs.feed(spark, sf0001)
    w = jobs.full_load_warehouse(spark, sf0001).fork(new_location(spark, "cut"))
    base = Base(src, jobs.SNAPSHOT_AS_OF)
    cuts = [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 20), dt.datetime(2025, 3, 1)]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        part = feed.where((F.col("commit_ts") >= F.lit(lo)) & (F.col("commit_ts") < F.lit(hi)))
        apply_changes(spark, Warehouse(spark, w.root), base, part, i)
    w = Warehouse(spark, w.root)
    assert state(w) == state(replayed)
    got = {r[0]: r[2:] for r in summary(w)}
    want = {r[0]: r[2:] for r in summary(replayed)}
    assert got == want


def test_every_change_is_accounted_for(spark, sf0001, replayed):
    """Per fact table, applied + parked + rejected = distinct inserts and after-images."""
    from courtside.operators import cdc as C

    f = C.filter_ops(C.dedupe(jobs.feed(spark, sf0001)))
    distinct = {r[0]: r[1] for r in f.groupBy("table_name").count().collect()}
    for t, read, applied, parked, rejected in summary(replayed):
        assert applied + parked + rejected == distinct.get(t, 0)


def test_replaying_the_feed_again_changes_nothing(spark, sf0001, replayed):
    w = replayed.fork(new_location(spark, "again"))
    apply_changes(spark, w, Base(jobs.sources(spark, sf0001), jobs.SNAPSHOT_AS_OF), jobs.feed(spark, sf0001), 1)
    assert state(Warehouse(spark, w.root)) == state(replayed)


def test_a_failing_step_loses_nothing(spark, sf0001, replayed, monkeypatch):
    """A team step that raises is applied by the next batch; other tables go on, and its position stays."""
    from courtside.plans import replicate

    w = jobs.full_load_warehouse(spark, sf0001).fork(new_location(spark, "failing"))
    base = Base(jobs.sources(spark, sf0001), jobs.SNAPSHOT_AS_OF)
    feed = jobs.feed(spark, sf0001)

    def broken(*_):
        raise ValueError("teams are out")

    with monkeypatch.context() as m:
        m.setitem(replicate.STEPS, "Equipos", broken)
        metrics = {r["table_name"]: r for r in apply_changes(spark, w, base, feed, 0).collect()}
    assert metrics["Equipos"]["status"] == "ERROR" and metrics["Equipos"]["message"].startswith("ValueError: teams are out")
    assert metrics["Jugadores"]["status"] == "OK"
    w = Warehouse(spark, w.root)
    assert w.read("control_replication").where("table_name = 'Equipos'").count() == 0
    apply_changes(spark, w, base, feed.limit(0), 1)
    w = Warehouse(spark, w.root)
    assert state(w)["dim_equipo"] == state(replayed)["dim_equipo"]
    assert w.read("control_replication").where("table_name = 'Equipos'").count() == 1


def test_a_batch_delivered_again_changes_no_table(spark, sf0001, replayed):
    w = replayed.fork(new_location(spark, "delivered"))
    batch_id = w.read("metrics_replication").agg(F.max("batch_id")).first()[0]
    before = sorted(map(tuple, w.read("metrics_replication").collect()), key=repr)
    apply_changes(spark, w, Base(jobs.sources(spark, sf0001), jobs.SNAPSHOT_AS_OF), jobs.feed(spark, sf0001), batch_id)
    assert sorted(map(tuple, Warehouse(spark, w.root).read("metrics_replication").collect()), key=repr) == before
