"""Type-1 dimension merge by joins: Parquet tables have no MERGE.

`scd1_merge` computes the next state of a dimension from its current rows and
one update row per natural key.  Surrogate keys of existing rows never change;
new keys get fresh ones above the current maximum.  With `positional=True`
(change-feed path) an update applies only when its feed position is newer than
the one stored on the row, so a redelivered or out-of-order change has no
effect and merges are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import newer_than, ts_lit
from courtside.operators.keys import assign_surrogate_keys, current_max


def scd1_merge(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    sk: str,
    update_cols: list[str],
    tracked_cols: list[str],
    as_of: dt.datetime | Column,
    insert_defaults: dict[str, Column] | None = None,
    positional: bool = False,
    buckets: int = 64,
    start_after: int | None = None,
) -> DataFrame:
    """Next state of `target`; columns are `target`'s, in order.

    - keys only in `target`: unchanged;
    - keys in both: `update_cols` overwritten (NULL included); vigente_desde
      becomes as_of when a `tracked_cols` value differs null-safely;
    - keys only in `updates`: inserted with a new surrogate key, vigente_desde
      as_of, `insert_defaults` for the other columns.
    """
    insert_defaults = insert_defaults or {}
    now = as_of if isinstance(as_of, Column) else ts_lit(as_of)
    cols = target.columns
    carry = [c for c in ("_lsn", "_seq") if c in updates.columns]
    u = updates.select(
        F.col(key).alias("_uk"),
        *[F.col(c).alias(f"_u_{c}") for c in update_cols + carry],
        (now if "_as_of" not in updates.columns else F.col("_as_of")).alias("_u_now"),
    )
    j = target.join(u, target[key] == u["_uk"], "left")
    hit = F.col("_uk").isNotNull()
    if positional and carry:
        hit = hit & newer_than(F.col("_u__lsn"), F.col("_u__seq"), F.col("_lsn"), F.col("_seq"))
    changed = F.lit(False)
    for c in tracked_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_u_{c}"))
    out_cols = []
    for c in cols:
        if c in update_cols or c in carry:
            out_cols.append(F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "vigente_desde":
            out_cols.append(F.when(hit & changed, F.col("_u_now")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    existing = j.select(*out_cols)

    fresh = u.join(target.select(F.col(key).alias("_uk")), "_uk", "left_anti")
    start = current_max(target, sk) if start_after is None else start_after
    keys = assign_surrogate_keys(fresh.select(F.col("_uk").alias(key)), key, sk, start, buckets)
    fresh = fresh.join(keys.withColumnRenamed(key, "_uk"), "_uk")
    new_cols = []
    for c in cols:
        if c == key:
            new_cols.append(F.col("_uk").alias(c))
        elif c == sk:
            new_cols.append(F.col(sk))
        elif c in update_cols or c in carry:
            new_cols.append(F.col(f"_u_{c}").alias(c))
        elif c == "vigente_desde":
            new_cols.append(F.col("_u_now").alias(c))
        elif c in insert_defaults:
            new_cols.append(insert_defaults[c].cast(target.schema[c].dataType).alias(c))
        else:
            new_cols.append(F.lit(None).cast(target.schema[c].dataType).alias(c))
    inserted = fresh.select(*new_cols)
    return existing.unionByName(inserted)


def insert_new_venues(target: DataFrame, candidates: DataFrame, buckets: int = 64) -> DataFrame:
    """Venue dimension: add each (id, name) pair not yet present; a rename adds a second row."""
    pairs = candidates.select(F.col("id_Localidad").alias("nk_localidad_id"), F.col("Nombre").alias("nombre")).distinct()
    new = pairs.join(target.select("nk_localidad_id", "nombre"), ["nk_localidad_id", "nombre"], "left_anti")
    tagged = new.withColumn("_pair", F.concat_ws("\u0001", F.col("nk_localidad_id").cast("string"), F.col("nombre")))
    keys = assign_surrogate_keys(tagged.select("_pair"), "_pair", "sk_localidad", current_max(target, "sk_localidad"), buckets)
    added = tagged.join(keys, "_pair").select(
        "sk_localidad", "nk_localidad_id", "nombre", F.lit(None).cast("string").alias("ciudad"), F.lit(None).cast("string").alias("pais")
    )
    return target.unionByName(added)


def soft_delete(target: DataFrame, key: str, last_change: DataFrame) -> DataFrame:
    """Keys whose last change in log order is a delete become inactive; rows are kept.

    `last_change` has (key, is_delete, _lsn, _seq) for keys whose last change
    is known; a later insert or update revives a key (activo true).  The row's
    position stays that of its attributes, so an older rename that arrives
    after the delete still applies.
    """
    lc = last_change.select(F.col(key).alias("_k"), F.col("is_delete").alias("_del"), F.col("_lsn").alias("_dl"), F.col("_seq").alias("_ds"))
    j = target.join(lc, target[key] == lc["_k"], "left")
    apply = F.col("_k").isNotNull() & F.col("_del") & newer_than(F.col("_dl"), F.col("_ds"), F.col("_lsn"), F.col("_seq"))
    out = []
    for c in target.columns:
        if c == "activo":
            out.append(F.when(apply, F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
