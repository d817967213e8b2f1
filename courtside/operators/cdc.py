"""Change-feed operators: op filters, replay dedupe, net changes,
column mapping, as-of enrichment, staging and current periods.

Log order is (lsn, seq) with lsn compared as unsigned bytes (Spark's binary
order).  "Last change per key" is a max_by aggregation, which combines
map-side, rather than a window that would hold each key's rows in one task.
As-of lookups ("the latest image at or below this position") are equi-joins on
the key followed by a max_by over the candidates at or below the position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import id_block
from courtside.schemas import FEED_TABLES, OP_AFTER, OP_DELETE, OP_INSERT, SOURCE_SCHEMAS

UPSERT_OPS = (OP_INSERT, OP_AFTER)
TABLE_KEY = {
    "Localidades": "id_Localidad",
    "Equipos": "id_Equipo",
    "Jugadores": "id_Jugador",
    "Partidos": "id_Partido",
    "Anotacion": "id",
    "Falta": "id",
}
# Past every 10-byte log position: the "current state" position.
AFTER_ALL = bytes([0xFF] * 11)
BEFORE_ALL = bytes()


def filter_ops(feed: DataFrame, ops=UPSERT_OPS) -> DataFrame:
    """Inserts and update after-images only (deletes and before-images are not upserts)."""
    return feed.where(F.col("operation").isin(*ops))


def dedupe(feed: DataFrame) -> DataFrame:
    """Rows equal in (lsn, seq, operation) are one change delivered more than once."""
    return feed.dropDuplicates(["lsn", "seq", "operation"])


def log_folder(table: Column, key: Column) -> Column:
    """The folder of the change log that holds the changes of one table to a block of keys."""
    return F.concat(table, F.lit("-"), id_block(key))


def folder_of_change() -> Column:
    """The log folder of a change, by its own key; periods lie with their match."""
    keys = [F.when(F.col("table_name") == t, F.col(f"{image}.{TABLE_KEY.get(t, 'id_partido')}")) for t, (image, _) in FEED_TABLES.items()]
    return log_folder(F.col("table_name"), F.coalesce(*keys))


def images(feed: DataFrame, table: str) -> DataFrame:
    """Envelope plus the flattened row image of one table's changes."""
    img = FEED_TABLES[table][0]
    fields = SOURCE_SCHEMAS[FEED_TABLES[table][1]].fieldNames()
    return feed.where(F.col("table_name") == table).select(
        "lsn", "seq", "operation", "commit_ts", *[F.col(f"{img}.{f}").alias(f) for f in fields]
    )


def last_per_key(df: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """The row with the greatest (lsn, seq) per key, as one partial-aggregating max_by."""
    order = order if order is not None else F.struct("lsn", "seq")
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(*keys, "_r.*")


def net_changes(changes: DataFrame, table: str) -> DataFrame:
    """Last insert or after-image per source key in log order."""
    key = TABLE_KEY[table]
    return last_per_key(filter_ops(images(changes, table)), [key])


def last_change_any(changes: DataFrame, table: str) -> DataFrame:
    """Last change per key among deletes, inserts and after-images, with is_delete."""
    key = TABLE_KEY[table]
    im = images(changes, table).where(F.col("operation").isin(OP_DELETE, OP_INSERT, OP_AFTER))
    last = last_per_key(im.select(key, "lsn", "seq", "operation"), [key])
    return last.select(key, (F.col("operation") == OP_DELETE).alias("is_delete"), F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"))


def current_rows(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """The latest row per source key: that of its last insert, after-image or delete in log order, else the snapshot's.

    Adds lsn and seq (NULL for a snapshot row) and borrado (true if the last change is a delete).
    Changes without a key are ignored; redelivered ones do no harm.
    """
    key = TABLE_KEY[table]
    fields = snapshot.columns
    start = snapshot.select(*fields, F.lit(BEFORE_ALL).alias("lsn"), F.lit(-1).cast("bigint").alias("seq"), F.lit(False).alias("borrado"))
    last = images(changes, table).where(F.col("operation").isin(OP_DELETE, OP_INSERT, OP_AFTER) & F.col(key).isNotNull())
    last = last.select(*fields, "lsn", "seq", (F.col("operation") == OP_DELETE).alias("borrado"))
    known = F.col("seq") >= 0
    return last_per_key(start.unionByName(last), [key]).select(
        *fields, F.when(known, F.col("lsn")).alias("lsn"), F.when(known, F.col("seq")).alias("seq"), "borrado"
    )


def map_score_payload(changes: DataFrame, table: str = "Anotacion") -> DataFrame:
    """Fact change images -> the standard payload; zero stays zero, NULL stays NULL."""
    measure = "total_anotaciones" if table == "Anotacion" else "total_falta"
    return filter_ops(images(changes, table)).select(
        "lsn", "seq", "id",
        F.col("id_partido").alias("nk_partido_id"),
        F.col("id_jugador").alias("nk_jugador_id"),
        "id_cuarto",
        F.col(measure).alias("puntos" if table == "Anotacion" else "cantidad"),
    )


def asof_value(
    left: DataFrame, row_keys: list[str], key: str, pos: str, history: DataFrame, hkey: str, value: Column, out: str,
    fallback: DataFrame | None = None, fkey: str | None = None, fvalue: Column | None = None,
) -> DataFrame:
    """For each left row, `value` of the latest history row of the same key with lsn <= left[pos].

    `row_keys` identify left rows; `history` needs (hkey, lsn, seq, ...).  When
    no history row qualifies, the fallback table's value is used (NULL when
    absent).  Adds column `out`.  Each left row meets only the history rows
    of its own key, and a hot key's rows are split by adaptive skew handling.
    """
    h = history.select(F.col(hkey).alias("_hk"), F.col("lsn").alias("_hl"), F.col("seq").alias("_hs"), value.alias("_hv"))
    probe = left.select(*row_keys, F.col(key).alias("_k"), F.col(pos).alias("_p"))
    cand = probe.join(h, (F.col("_k") == F.col("_hk")) & (F.col("_hl") <= F.col("_p")), "inner")
    best = cand.groupBy(*row_keys).agg(F.max_by(F.struct(F.col("_hv").alias("v")), F.struct("_hl", "_hs")).alias("_best"))
    res = left.join(best, row_keys, "left")
    if fallback is not None:
        fb = fallback.select(F.col(fkey).alias("_fk"), fvalue.alias("_fv"))
        res = res.join(fb, res[key] == fb["_fk"], "left")
        v = F.when(F.col("_best").isNotNull(), F.col("_best.v")).otherwise(F.col("_fv"))
        return res.withColumn(out, v).drop("_best", "_fk", "_fv")
    return res.withColumn(out, F.col("_best.v")).drop("_best")


def stage_latest(snapshot: DataFrame, changes: DataFrame, table: str, cols: dict[str, str], key_out: str) -> DataFrame:
    """One latest row per key from snapshot and feed: greatest FechaActualiza, then a
    feed image over a snapshot row, then greater (lsn, seq)."""
    key = TABLE_KEY[table]
    snap = snapshot.select(
        key, *[F.col(c) for c in cols], "FechaActualiza",
        F.lit(0).alias("_src"), F.lit(BEFORE_ALL).alias("lsn"), F.lit(-1).cast("bigint").alias("seq"),
    )
    feed = filter_ops(images(dedupe(changes), table)).select(key, *[F.col(c) for c in cols], "FechaActualiza", F.lit(1).alias("_src"), "lsn", "seq")
    both = snap.unionByName(feed)
    last = last_per_key(both, [key], F.struct("FechaActualiza", "_src", "lsn", "seq"))
    return last.select(F.col(key).alias(key_out), *[F.col(c).alias(a) for c, a in cols.items()], F.col("FechaActualiza").alias("updated_at"))


def current_periods(cuartos: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per (match, period id, team) from snapshot and feed; feed images by (lsn, seq)
    beat snapshot rows, and among snapshot rows the latest update wins."""
    k = ["id_partido", "id_cuarto", "id_equipo"]
    snap = cuartos.select(*k, "nro_cuarto", "FechaActualiza", F.lit(BEFORE_ALL).alias("lsn"), F.lit(-1).cast("bigint").alias("seq"))
    feed = filter_ops(images(dedupe(changes), "Cuartos")).select(*k, "nro_cuarto", "FechaActualiza", "lsn", "seq")
    last = last_per_key(snap.unionByName(feed), k, F.struct("lsn", "seq", "FechaActualiza", "nro_cuarto"))
    return last.select(*k, "nro_cuarto", "FechaActualiza", F.col("lsn").alias("_lsn"), F.col("seq").alias("_seq"))
