"""Stored tables of current source rows, kept up to date by each batch's own changes.

Each table is split into folders by a hash of its key. A batch reads and rewrites only the folders of the keys that it
changes, and never the change log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.concurrency import run_all_or_raise
from courtside.operators import cdc as C
from courtside.schemas import FEED_TABLES
from courtside.sources.snapshot import SourceTables
from courtside.sources.warehouse import Warehouse

FOLDERS = 16
PERIODS = "Cuartos"
PERIOD_KEY = ["id_partido", "id_cuarto", "id_equipo"]


def folder_of(key: str, folders: int = FOLDERS) -> Column:
    return F.lpad(F.pmod(F.xxhash64(key), F.lit(folders)).cast("string"), 4, "0")


def table_of(table: str) -> str:
    return f"actual_{FEED_TABLES[table][0]}"


def _newest(rows: DataFrame, table: str) -> DataFrame:
    """One row per key: the change latest in the log; of several snapshot rows of a period, the last updated."""
    keys = PERIOD_KEY if table == PERIODS else [C.TABLE_KEY[table]]
    place = [F.coalesce("lsn", F.lit(C.BEFORE_ALL)), F.coalesce("seq", F.lit(-1))]
    order = F.struct(*place, "FechaActualiza", "nro_cuarto") if table == PERIODS else F.struct(*place)
    return C.last_per_key(rows, keys, order)


def _hashed(table: str) -> str:
    return "id_partido" if table == PERIODS else C.TABLE_KEY[table]


def store_snapshot(wh: Warehouse, src: SourceTables, tables: list[str], folders: int = FOLDERS) -> None:
    """Start the stored tables from the source snapshot."""
    def write(table: str) -> None:
        rows = getattr(src, FEED_TABLES[table][1]).where(F.col(_hashed(table)).isNotNull())
        rows = rows.select("*", F.lit(None).cast("binary").alias("lsn"), F.lit(None).cast("long").alias("seq"), F.lit(False).alias("borrado"), folder_of(_hashed(table), folders).alias("cubo"))
        wh.write(table_of(table), (_newest(rows, table) if table == PERIODS else rows).repartition("cubo"))

    run_all_or_raise({t: (lambda t=t: write(t)) for t in tables})


def update(wh: Warehouse, changes: DataFrame, tables: list[str], folders: int = FOLDERS) -> None:
    """Replace each changed key's row by its latest image; a delete keeps the row and marks it.

    An older or repeated change has no effect. A deleted period keeps its last image unmarked, since the
    records booked to it remain.
    """
    def merge(table: str) -> None:
        ops = C.UPSERT_OPS if table == PERIODS else (*C.UPSERT_OPS, C.OP_DELETE)
        new = C.images(changes, table).where(F.col("operation").isin(*ops) & F.col(_hashed(table)).isNotNull())
        new = new.select("*", (F.col("operation") == C.OP_DELETE).alias("borrado"), folder_of(_hashed(table), folders).alias("cubo")).drop("operation", "commit_ts")
        touched = [r[0] for r in new.select("cubo").distinct().collect()]  # at most `folders`
        if touched:
            wh.write(table_of(table), _newest(wh.read(table_of(table), touched).unionByName(new), table).repartition("cubo"), parts=touched)

    run_all_or_raise({t: (lambda t=t: merge(t)) for t in tables})


def stored_keys(wh: Warehouse) -> DataFrame:
    """(table_name, nk, lsn, seq, FechaActualiza, borrado) of every stored row but the periods'."""
    parts = [
        wh.read(table_of(t)).select(F.lit(t).alias("table_name"), F.col(key).alias("nk"), "lsn", "seq", "FechaActualiza", "borrado")
        for t, key in C.TABLE_KEY.items()
    ]
    return reduce(DataFrame.unionByName, parts)
