"""Stored facts by source record: found, added and replaced month by month.

Beside each fact table, a second table names the month and folder that hold each record. A correction looks its records
up there, then reads and rewrites only their months. That table is split by blocks of ids, because new records have
neighbouring ids: a batch of them rewrites few of its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import id_block
from courtside.operators.facts import FACT_ID, FACT_TABLE
from courtside.sources.warehouse import Warehouse

PLACES = {"anotacion": "meses_anotacion", "falta": "meses_falta"}


def _places_of(wh: Warehouse, fact: str, rows: DataFrame) -> DataFrame:
    record = F.col(FACT_ID[fact])
    return rows.select(
        record.alias("id"), F.to_date(F.concat("mes_evento", F.lit("-01"))).alias("mes"), wh.part_key(FACT_TABLE[fact]).alias("parte"),
        id_block(record).alias("cubo"),
    )


def _stored_places(wh: Warehouse, fact: str, ids: DataFrame) -> DataFrame:
    """The place of each record of `ids` (id) that has a stored fact."""
    table = FACT_TABLE[fact]
    if wh.has(table) and not wh.has(PLACES[fact]):  # facts stored before their places were
        wh.write(PLACES[fact], _places_of(wh, fact, wh.read(table)).hint("rebalance", "cubo"))
    if not wh.has(PLACES[fact]):
        return wh.read(PLACES[fact])
    folders = [r[0] for r in ids.select(id_block(F.col("id"))).distinct().collect()]  # few, whatever the number of ids
    return wh.read(PLACES[fact], folders).join(ids.select("id"), "id", "left_semi")


def stored_facts(wh: Warehouse, fact: str, ids: DataFrame) -> DataFrame:
    """The stored facts of the records in `ids` (id), read from their own months only."""
    months = [r[0] for r in _stored_places(wh, fact, ids).select("parte").distinct().collect()]
    return wh.read(FACT_TABLE[fact], months).join(ids.select(F.col("id").alias(FACT_ID[fact])), FACT_ID[fact], "left_semi")


def upsert_facts(wh: Warehouse, fact: str, rows: DataFrame) -> None:
    """Add `rows`, one per record, to the fact table in place of the same records' older rows.

    Only months that gain, lose or change a row are rewritten. Without rows nothing is written. Call it between the
    warehouse's begin() and commit(), so that facts and their places change together.
    """
    table, fid, places = FACT_TABLE[fact], FACT_ID[fact], PLACES[fact]
    new = _places_of(wh, fact, rows)
    before = _stored_places(wh, fact, new).select("id", F.col("parte").alias("left"))
    moved = F.when(~F.col("parte").eqNullSafe(F.col("left")), F.col("cubo"))
    touched = F.array(*[F.struct(F.lit(t).alias("table"), c.alias("part")) for t, c in ((table, F.col("parte")), (table, F.col("left")), (places, moved))])
    parts: dict[str, list[str]] = {table: [], places: []}
    # months and folders are few, whatever the number of rows
    for name, part in new.join(before, "id", "left").select(F.explode(touched).alias("t")).select("t.*").where("part IS NOT NULL").distinct().collect():
        parts[name].append(part)
    if parts[table]:
        kept = wh.read(table, parts[table]).join(rows.select(fid), fid, "left_anti")
        wh.write(table, kept.unionByName(rows), parts=parts[table])
    if parts[places]:
        changed = new.where(F.col("cubo").isin(parts[places]))
        kept = wh.read(places, parts[places]).join(changed.select("id"), "id", "left_anti")
        wh.write(places, kept.unionByName(changed).hint("rebalance", "cubo"), parts=parts[places])
