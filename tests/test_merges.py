"""Laws of the type-1 merges, surrogate keys and lookups."""

import datetime as dt

from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators.keys import assign_surrogate_keys
from courtside.operators.merge import insert_new_venues, scd1_merge
from courtside.schemas import DIM_EQUIPO, DIM_LOCALIDAD

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def test_surrogate_keys_are_distinct_positive_and_above_existing(spark):
    keys = spark.range(0, 1000).select(F.col("id").alias("k"))
    out = assign_surrogate_keys(keys, "k", "sk", 500, buckets=7).collect()
    sks = [r.sk for r in out]
    assert len(out) == 1000 and len(set(sks)) == 1000 and min(sks) > 500
    again = assign_surrogate_keys(keys, "k", "sk", 500, buckets=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_assign_surrogate_keys_rounds(spark, sf0001):
    rows = jobs.assign_surrogate_keys(spark, sf0001).collect()
    r1 = [r.sk_jugador for r in rows if r["round"] == 1]
    r2 = [r.sk_jugador for r in rows if r["round"] == 2]
    assert len({r.nk_jugador_id for r in rows}) == len(rows)
    assert len(set(r1 + r2)) == len(rows) and min(r1) > 0
    assert not r2 or min(r2) > max(r1)


def _dim(spark, rows):
    full = [(sk, nk, nombre, ciudad, None, True, T0, None, None, None) for sk, nk, nombre, ciudad in rows]
    return spark.createDataFrame(full, DIM_EQUIPO)


def test_scd1_validity_moves_only_on_tracked_change(spark):
    dim = _dim(spark, [(1, 10, "Owls", "North"), (2, 20, "Foxes", "South"), (3, 30, "Bears", None)])
    upd = spark.createDataFrame(
        [(10, "Owls", "North", None, True), (20, "Foxes", "East", None, True), (40, "Hawks", None, None, True)],
        "nk_equipo_id bigint, nombre string, ciudad string, codigo string, activo boolean",
    )
    out = {r.nk_equipo_id: r for r in scd1_merge(dim, upd, "nk_equipo_id", "sk_equipo", ["nombre", "ciudad", "codigo", "activo"], ["nombre", "ciudad", "codigo"], T1).collect()}
    assert out[10].vigente_desde == T0 and out[10].sk_equipo == 1
    assert out[20].vigente_desde == T1 and out[20].ciudad == "East" and out[20].sk_equipo == 2
    assert out[30].vigente_desde == T0
    assert out[40].vigente_desde == T1 and out[40].sk_equipo > 3


def test_null_overwrites(spark):
    dim = _dim(spark, [(1, 10, "Owls", "North")])
    upd = spark.createDataFrame([(10, "Owls", None)], "nk_equipo_id bigint, nombre string, ciudad string")
    out = scd1_merge(dim, upd, "nk_equipo_id", "sk_equipo", ["nombre", "ciudad"], ["nombre", "ciudad"], T1).first()
    assert out.ciudad is None and out.vigente_desde == T1


def test_renamed_venue_keeps_old_row(spark):
    target = spark.createDataFrame([(1, 5, "Arena", None, None)], DIM_LOCALIDAD)
    cand = spark.createDataFrame([(5, "Arena"), (5, "Arena Nueva"), (6, "Domo"), (5, "Arena Nueva")], "id_Localidad bigint, Nombre string")
    out = insert_new_venues(target, cand).collect()
    assert sorted((r.nk_localidad_id, r.nombre) for r in out) == [(5, "Arena"), (5, "Arena Nueva"), (6, "Domo")]
    assert len({r.sk_localidad for r in out}) == 3


def test_key_lookups_equal_stored_keys(spark, sf0001):
    wh = jobs.full_load_warehouse(spark, sf0001)
    lk = {(r.dimension, r.nk): r.sk for r in jobs.key_lookups(spark, sf0001).collect()}
    for r in wh.read("dim_equipo").collect():
        assert lk[("equipo", r.nk_equipo_id)] == r.sk_equipo


def test_batch_upserts_keep_surrogate_keys(spark, sf0001):
    before = {r.nk_equipo_id: r.sk_equipo for r in jobs.full_load_warehouse(spark, sf0001).read("dim_equipo").collect()}
    after = jobs.upsert_teams(spark, sf0001).collect()
    assert {r.nk_equipo_id for r in after} >= set(before)
    assert all(r.vigente_desde in (jobs.SNAPSHOT_AS_OF, jobs.MERGE_AS_OF) for r in after)


def test_every_record_has_one_outcome(spark, sf0001):
    d = jobs.fact_disposition(spark, sf0001)
    assert d.count() == d.select("fact", "id").distinct().count()
    src = jobs.sources(spark, sf0001)
    assert d.count() == src.anotaciones.count() + src.faltas.count()


def test_schema_mismatch_fails_the_read(spark, tmp_path):
    import pytest as _pytest

    from courtside.sources.snapshot import SchemaMismatch, read_source

    folder = str(tmp_path)
    # a made-up venues table whose key has the wrong type
    spark.createDataFrame([("1", "Arena", T0, T0)], "id_Localidad string, Nombre string, FechaCrea timestamp_ntz, FechaActualiza timestamp_ntz") \
        .write.parquet(f"{folder}/localidades.parquet")
    with _pytest.raises(SchemaMismatch):
        read_source(spark, folder, "localidades")


def test_fact_buckets_split_months(spark, sf0001):
    from courtside.plans.batch import batch_load, load_counts
    from courtside.sources.warehouse import BUCKETS_CONF, Warehouse
    from courtside.workspace import new_location

    spark.conf.set(BUCKETS_CONF, "4")
    try:
        wh = Warehouse(spark, new_location(spark, "buckets"))
        batch_load(spark, jobs.sources(spark, sf0001), wh, jobs.SNAPSHOT_AS_OF)
    finally:
        spark.conf.set(BUCKETS_CONF, "1")
    reopened = Warehouse(spark, wh.root)
    assert reopened.buckets == 4 and any("_b" in p for p in reopened.parts("fact_anotacion"))
    plain = jobs.full_load_warehouse(spark, sf0001)
    assert sorted(map(tuple, load_counts(reopened).collect())) == sorted(map(tuple, load_counts(plain).collect()))
    cols = ["sk_anotacion", "nk_partido_id", "nk_equipo_id", "puntos"]
    assert sorted(map(tuple, reopened.read("fact_anotacion").select(*cols).collect())) == sorted(map(tuple, plain.read("fact_anotacion").select(*cols).collect()))
