"""A hand-sized scoreboard: three teams, four players, three matches, six scores, three fouls.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from courtside.schemas import CHANGE_SCHEMA, SOURCE_SCHEMAS

T0 = dt.datetime(2025, 9, 1)
T1 = dt.datetime(2025, 9, 2)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ROWS = {
    "localidades": [(1, "North", T0, T1), (2, "South", T0, T1)],
    "equipos": [(10, "Owls", None, 1, T0, T1), (20, "Foxes", None, 2, T0, T1), (30, "Bears", None, None, T0, T1)],
    "jugadores": [
        (1, "Ana", "Diaz", 0, None, None, None, 10, T0, T1),
        (2, "Bo", "Eck", 7, None, None, None, 20, T0, T1),
        (3, "Cy", None, 9, None, None, None, 20, T0, T1),
        (4, "Di", "Gil", 5, None, None, None, None, T0, T1),
    ],
    "partidos": [
        (100, ts("2025-10-01 18:30:15"), 10, 20, 1, None, None, T0, T1),
        (101, ts("2025-10-20 20:00:00"), 20, 30, 9, None, None, T0, T1),
        (102, ts("2025-09-30 19:00:00"), 30, 10, 2, None, None, T0, T1),
    ],
    "cuartos": [(100, 1, 10, 1, T0, T1), (100, 2, 20, 1, T0, T1), (102, 1, 10, 1, T0, T1)],
    "anotaciones": [
        (1, 100, 1, 1, 2, T0, T1), (2, 100, 1, 1, 3, T0, T1), (3, 100, 2, 2, 2, T0, T1),
        (4, 100, 2, 9, 1, T0, T1), (5, 100, 99, 2, 3, T0, T1), (6, 999, 1, 1, 2, T0, T1),
    ],
    "faltas": [(1, 100, 3, 2, 2, T0, T1), (2, 100, 1, 1, 1, T0, T1), (3, 102, 1, 1, 1, T0, T1)],
}
# anotaciones/faltas columns: id, id_partido, id_jugador, id_cuarto, measure, audit


def write_sources(spark, rows=None, folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="run-golden-", dir="/tmp")
    for name, data in (rows or ROWS).items():
        spark.createDataFrame(data, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


_IMAGE_FOR = {"Localidades": 5, "Equipos": 6, "Jugadores": 7, "Partidos": 8, "Cuartos": 9, "Anotacion": 10, "Falta": 11}


def change(lsn: int, seq: int, op: int, table: str, image: tuple, commit: dt.datetime) -> tuple:
    """One feed row; `image` is the source row of `table` (made up for the tests)."""
    row = [lsn.to_bytes(10, "big"), seq, op, table, commit] + [None] * 7
    row[_IMAGE_FOR[table]] = image
    return tuple(row)


def write_feed(spark, changes: list[tuple], folder: str) -> str:
    path = f"{folder}/cambios_cdc.parquet"
    spark.createDataFrame(changes, CHANGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return path
