"""Full batch load of the hand-sized scoreboard, checked value by value."""

import datetime as dt

import pytest

from golden import ROWS, T0, T1, write_sources
from courtside.plans.batch import batch_load, load_counts
from courtside.sources.snapshot import read_sources
from courtside.sources.warehouse import Warehouse
from courtside.workspace import new_location

AS_OF = dt.datetime(2025, 10, 31)


@pytest.fixture(scope="module")
def loaded(spark):
    folder = write_sources(spark)
    src = read_sources(spark, folder)
    wh = Warehouse(spark, new_location(spark, "golden"))
    batch_load(spark, src, wh, AS_OF)
    return src, wh


def test_rerun_changes_nothing(spark, loaded):
    src, wh = loaded
    before = sorted(tuple(r) for r in load_counts(wh).collect())
    dims = sorted(tuple(r) for r in wh.read("dim_equipo").collect())
    batch_load(spark, src, wh, AS_OF)
    wh2 = Warehouse(spark, wh.root)
    assert sorted(tuple(r) for r in load_counts(wh2).collect()) == before
    assert sorted(tuple(r) for r in wh2.read("dim_equipo").collect()) == dims


def test_a_rerun_keeps_one_quarantine_row_and_a_mended_row_leaves(spark):
    """The team's name of 121 letters is made up for the test."""
    rows = dict(ROWS, equipos=[*ROWS["equipos"], (40, "x" * 121, None, None, T0, T1)])
    wh = Warehouse(spark, new_location(spark, "quarantine"))
    for _ in range(2):
        batch_load(spark, read_sources(spark, write_sources(spark, rows)), wh, AS_OF, desde=T0, hasta=AS_OF)
        assert [(r.target, r.nk, r.rule) for r in wh.read("quarantine").collect()] == [("dim_equipo", 40, "max_length_120")]
    rows["equipos"] = [*ROWS["equipos"], (40, "Lynx", None, None, T0, T1)]
    batch_load(spark, read_sources(spark, write_sources(spark, rows)), wh, AS_OF, desde=T0, hasta=AS_OF)
    assert wh.read("quarantine").isEmpty()


def test_a_later_load_rewrites_only_the_blocks_of_its_window(spark):
    """A match and a player with far-off ids arrive after the first load, with a score; a stored match gets a late score."""
    far, mark, day = 5 << 20, dt.datetime(2025, 10, 31), dt.datetime(2025, 11, 2)
    wh = Warehouse(spark, new_location(spark, "golden-window"))
    batch_load(spark, read_sources(spark, write_sources(spark)), wh, mark)
    split = ("dim_jugador", "dim_partido")
    before = {t: set(wh.paths(t)) for t in split}
    added = {
        "jugadores": (far, "Eva", "Paz", 4, None, None, None, 10, day, day), "partidos": (far, day, 20, 10, 1, None, None, day, day),
        "cuartos": (far, 1, 10, 2, day, day), "anotaciones": (far, far, far, 1, 3, day, day), "faltas": (far, 102, 1, 1, 1, day, day),
    }
    later = {name: [*rows, added[name]] if name in added else rows for name, rows in ROWS.items()}
    batch_load(spark, read_sources(spark, write_sources(spark, later)), wh, day + dt.timedelta(days=1))
    assert all(before[t] < set(wh.paths(t)) for t in split)
    keys = [r.sk_partido for r in wh.read("dim_partido").collect()]
    assert len(keys) == len(set(keys)) == 4
    score = wh.read("fact_anotacion").where(f"sk_anotacion = {far}").first()
    assert (score.nk_partido_id, score.nk_equipo_id, score.nk_jugador_id, score.cuarto, score.puntos) == (far, 10, far, 2, 3)
    foul = wh.read("fact_falta").where(f"sk_falta = {far}").first()
    assert (foul.nk_partido_id, foul.nk_equipo_id, foul.cuarto, foul.mes_evento) == (102, 10, 1, "2025-09")
