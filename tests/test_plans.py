"""Plan checks: filters reach the Parquet scan, no Python UDFs, no cartesian products."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators import compare
from courtside.operators.extract import raw_scores
from courtside.operators.metrics import record_outcomes, replication_summary
from courtside.plans.batch import batch_load, resolve_from_source
from courtside.plans.replicate import Base, apply_periods, batch_metrics, resolve_asof
from courtside.schemas import CHANGE_SCHEMA
from courtside.session import configure
from courtside.sources.warehouse import Warehouse
from courtside.workspace import new_location


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["match_history", "match_roster", "top_scorers", "team_fouls_30d", "check_match_totals", "extract_scores", "check_foreign_keys"])
def test_no_python_or_cartesian(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, (name, bad)


def test_event_window_filter_is_pushed_to_the_scan(spark, sf0001):
    p = plan(jobs.filter_event_window_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(FechaHora), GreaterThanOrEqual(FechaHora" in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(jobs.filter_event_window_job(spark, sf0001))
    assert "ReadSchema: struct<id_Partido:bigint,FechaHora:timestamp_ntz>" in p


def test_sorted_reports(spark, sf0001):
    mh = [r.fecha_hora for r in jobs.match_history(spark, sf0001).collect()]
    assert mh == sorted(mh, reverse=True)
    ts = jobs.top_scorers(spark, sf0001).collect()
    keys = [((r.temporada is None, r.temporada or ""), -r.total_puntos) for r in ts]
    assert keys == sorted(keys)


def test_full_load_stores_its_records_as_parquet(spark, sf0001, monkeypatch):
    def refuse(*_):
        raise AssertionError("every output would decode whole rows of a checkpoint")

    src, wh = jobs.sources(spark, sf0001), Warehouse(spark, new_location(spark, "plans"))
    monkeypatch.setattr(type(src.faltas), "checkpoint", refuse)
    batch_load(spark, src, wh, jobs.SNAPSHOT_AS_OF)
    assert wh.read("fact_falta").count() > 0


def test_joins_with_a_missing_table_are_planned_away(spark):
    missing = Warehouse(spark, new_location(spark, "plans")).read("pending_facts")
    joined = spark.range(10).join(missing, "id", "left_anti")
    assert "Join" not in plan(joined) and joined.count() == 10


def test_period_merge_sends_no_table_to_the_driver(spark, monkeypatch):
    wh, day, written = Warehouse(spark, new_location(spark, "plans")), dt.datetime(2025, 1, 1), {}
    wh.write("periodos", spark.createDataFrame([(1, 1, 7, 1, day, None, None), (1, 2, None, 2, day, None, None)], wh.read("periodos").schema))

    def change(seq, *period):
        row = dict.fromkeys(CHANGE_SCHEMA.fieldNames()) | {"lsn": b"\x01", "seq": seq, "operation": 2, "table_name": "Cuartos", "commit_ts": day}
        return row | {"cuarto": dict(zip(("id_partido", "id_cuarto", "id_equipo", "nro_cuarto", "FechaCrea", "FechaActualiza"), (*period, day, day)))}

    changes = spark.createDataFrame([change(1, 1, 2, None, 4), change(2, 1, 3, 7, 3)], CHANGE_SCHEMA)
    monkeypatch.setattr(wh, "write", lambda table, rows, parts: written.update({table: rows}))
    apply_periods(wh, None, changes, 8)
    assert "Broadcast" not in plan(written["periodos"])
    rows = written["periodos"].select("id_partido", "id_cuarto", "id_equipo", "nro_cuarto", "_seq").collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, 1, 7, 1, None), (1, 2, None, 4, 1), (1, 3, 7, 3, 2)]


def test_stored_tables_are_estimated_by_their_size_in_memory(spark, sf0001):
    rows = jobs.sources(configure(spark), sf0001).anotaciones
    estimate = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert estimate >= rows.count() * 40


def test_late_facts_are_looked_up_among_the_parked_records_only(spark, sf0001):
    assert plan(jobs.retry_late_facts(spark, sf0001)).count("LeftSemi") >= 2


def test_time_keys_and_months_need_no_text_formatting(spark):
    from courtside.functions.columns import event_month, time_key

    stamps = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 5, 9, 999999),), (None,)], "t timestamp_ntz").select(time_key(F.col("t")), event_month(F.col("t")))
    assert "date_format" not in plan(stamps).lower() and "dateformat" not in plan(stamps).lower()
    assert [tuple(r) for r in stamps.collect()] == [(20240229230509, "2024-02"), (None, None)]


def test_facts_that_load_drop_their_audit_stamps_before_they_are_stored(spark, sf0001):
    src, wh = jobs.sources(spark, sf0001), jobs.full_load_warehouse(spark, sf0001)
    none = [F.lit(None).cast(t).alias(c) for c, t in (("_lsn", "binary"), ("_seq", "bigint"))]
    raw = raw_scores(src.anotaciones).select("*", *none)
    raw = raw.unionByName(raw.limit(1).withColumns({"id": F.lit(-1).cast("bigint"), "id_partido": F.lit(-1).cast("bigint")}))
    stamps = resolve_from_source(wh, raw, src, few=False).groupBy("outcome").agg(F.count("FechaCrea").alias("n")).collect()
    found = {r.outcome: r.n for r in stamps}
    assert found["loaded"] == 0 and found["parked"] >= 1


def test_changed_records_meet_their_match_once(spark, sf0001):
    src, wh = jobs.sources(spark, sf0001), jobs.full_load_warehouse(spark, sf0001)
    recs = raw_scores(src.anotaciones).select("*", *[F.lit(v).cast(t).alias(c) for c, v, t in (
        ("_lsn", None, "binary"), ("_seq", None, "bigint"), ("_at", b"", "binary"), ("_at_seq", -1, "bigint"))])
    resolved = resolve_asof(wh, Base(src, jobs.SNAPSHOT_AS_OF), recs, wh.parts("dim_partido"), wh.parts("dim_jugador"))
    joins = [line for line in resolved._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert len(joins) <= 5  # match, team then and now, player and their first insert
    assert resolved.where("outcome = 'loaded'").count() == wh.read("fact_anotacion").count()


def test_folders_that_two_warehouses_share_are_counted_not_joined(spark, sf0001, monkeypatch):
    left = jobs.full_load_warehouse(spark, sf0001)
    right = left.fork(new_location(spark, "plans"))
    month = right.parts("fact_falta")[0]
    lost = right.read("fact_falta", [month]).count()
    right.write("fact_falta", right.read("fact_falta", [month]).limit(0), [month])
    joined, real = {}, compare.differences

    def differences(a, b, keys):
        joined[keys[0]] = a.count(), b.count()
        return real(a, b, keys)

    monkeypatch.setattr(compare, "differences", differences)
    found = {r.target: tuple(r)[1:] for r in compare.compare_warehouses(left, right).collect()}
    assert joined["sk_anotacion"] == (0, 0) and joined["sk_falta"] == (lost, 0)
    assert found["fact_anotacion"] == (left.read("fact_anotacion").count(), 0, 0, 0)
    assert found["fact_falta"] == (left.read("fact_falta").count(), lost, 0, 0)


def test_both_ways_of_loading_a_window_run_side_by_side(spark, sf0001, monkeypatch):
    loads, both = [], threading.Barrier(2, timeout=60)

    def load(spark, src, wh, as_of):
        loads.append((wh.root, as_of))
        if as_of in (middle, jobs.SNAPSHOT_AS_OF) and sum(root == wh.root for root, _ in loads) == 1:
            both.wait()  # raises unless the other way has begun too

    middle = dt.datetime(2024, 12, 15)
    monkeypatch.setattr(jobs, "batch_load", load)
    jobs.split_window_load(spark, sf0001, middle)
    ways = [[as_of for root, as_of in loads if root == r] for r in {root for root, _ in loads}]
    assert sorted(ways) == [[jobs.INCREMENTAL_MARK], [middle, jobs.SNAPSHOT_AS_OF], [jobs.SNAPSHOT_AS_OF]]


def test_a_warehouse_opens_without_a_join(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("a join would send a lookup table through the driver each time a warehouse is opened")

    wh, day = Warehouse(spark, new_location(spark, "plans")), dt.datetime(2025, 1, 1)
    matches = wh.read("periodos").schema
    far = 5 << 20  # in another block of ids
    wh.write("periodos", spark.createDataFrame([(1, 1, 7, 1, day, None, None), (far, 1, 7, 1, day, None, None)], matches))
    wh.append("control_etl", spark.createDataFrame([("a", day, "", day)], wh.read("control_etl").schema))
    wh.append("control_etl", spark.createDataFrame([("b", day, "", day)], wh.read("control_etl").schema))
    wh.write("periodos", spark.createDataFrame([(1, 2, 7, 2, day, None, None)], matches))  # replaces both blocks
    monkeypatch.setattr(type(spark.range(1)), "join", refuse)
    again = Warehouse(spark, wh.root)
    assert again.parts("periodos") == ["0000"] and again.paths("periodos") == wh.paths("periodos")
    assert again.read("control_etl").count() == 2 and again._version == wh._version


def test_table_figures_are_put_side_by_side_without_a_lookup(spark):
    def joins(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    day = dt.datetime(2025, 1, 1)
    ids = {"id": 5, "id_partido": 1}

    def change(seq, operation, table, image):
        row = dict.fromkeys(CHANGE_SCHEMA.fieldNames()) | {"lsn": b"\x01", "seq": seq, "operation": operation, "table_name": table, "commit_ts": day}
        return row | {image: dict.fromkeys(CHANGE_SCHEMA[image].dataType.fieldNames()) | (ids if image == "falta" else {})}

    changes = spark.createDataFrame([change(1, 2, "Falta", "falta"), change(2, 4, "Equipos", "equipo"), change(3, 1, "Equipos", "equipo")], CHANGE_SCHEMA)
    resolved = spark.createDataFrame([("falta", 5, "parked")], "fact string, id bigint, outcome string")
    metrics = batch_metrics(spark, changes, resolved, {"Falta": 2, "Equipos": 2, "Cuartos": 1}, {}, 3, day)
    assert joins(metrics) == 1  # each fact change with its record's outcome
    columns = ("table_name", "rows_read", "rows_applied", "rows_parked", "rows_rejected")
    assert sorted(tuple(r) for r in metrics.select(*columns).collect()) == [("Cuartos", 1, 0, 0, 0), ("Equipos", 2, 1, 0, 0), ("Falta", 2, 0, 1, 0)]
    assert joins(batch_metrics(spark, changes, None, {"Falta": 2}, {}, 3, day)) == 0
    held = Warehouse(spark, new_location(spark, "plans"))
    outcomes = record_outcomes(*(held.read(t) for t in ("fact_anotacion", "fact_falta", "pending_facts", "rejected_facts")))
    log = changes.withColumn("batch_id", F.lit(3))
    summary = replication_summary(metrics, log, outcomes.unionByName(resolved))
    assert joins(summary) == 1
    assert sorted(tuple(r) for r in summary.collect()) == [("Cuartos", 1, 0, 0, 0), ("Equipos", 2, 1, 0, 0), ("Falta", 2, 0, 1, 0)]
