"""Small column helpers used across operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_MAX = 120
EMPTY_LSN = bytes()
BLOCK_BITS = 20  # a block is about a million ids
BLOCK_FOLDERS = 256


def ts_lit(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        return F.to_timestamp_ntz(F.lit(value))
    return F.lit(value).cast("timestamp_ntz")


def parse_bound(value: str | dt.datetime | dt.date | None) -> dt.datetime | None:
    """Window bound from an argument: ISO text or a date; a date-only value is midnight."""
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = value.strip().replace("T", " ")
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def trunc_second(c: Column) -> Column:
    """Drop the fraction of a second (never round), keeping a zone-less timestamp."""
    return F.date_trunc("second", c).cast("timestamp_ntz")


def time_key(c: Column) -> Column:
    """sk_tiempo: the number yyyyMMddHHmmss of a timestamp truncated to the second."""
    # arithmetic on the fields costs a fraction of formatting a text for every fact and parsing it
    day = (F.year(c).cast("bigint") * 100 + F.month(c)) * 100 + F.dayofmonth(c)
    return ((day * 100 + F.hour(c)) * 100 + F.minute(c)) * 100 + F.second(c)


def event_month(c: Column) -> Column:
    """Partition value of a fact: its event month as yyyy-MM."""
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(c).cast("string"), 2, "0"))


def id_block(key: Column) -> Column:
    """Folder of a block of ids. New rows have neighbouring ids, so a batch of them touches few folders."""
    block = F.shiftright(F.coalesce(key, F.lit(0)).cast("bigint"), BLOCK_BITS)
    return F.lpad(F.pmod(block, F.lit(BLOCK_FOLDERS)).cast("string"), 4, "0")


def id_blocks(rows: DataFrame, *keys: str) -> list[list[str]]:
    """The blocks that each key column names: at most BLOCK_FOLDERS, whatever the number of rows."""
    return list(rows.agg(*[F.collect_set(id_block(F.col(k))).alias(k) for k in keys]).first())


def name_or_empty(c: Column) -> Column:
    """Missing or empty names become ''."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(""))


def too_long(c: Column, n: int = NAME_MAX) -> Column:
    """True when a text is longer than n Unicode characters (spaces count)."""
    return F.coalesce(F.char_length(c) > n, F.lit(False))


def position(lsn: str = "lsn", seq: str = "seq") -> Column:
    """Log order of a change: lsn as unsigned bytes, then seq."""
    return F.struct(F.col(lsn).alias("lsn"), F.col(seq).alias("seq"))


def newer_than(lsn: Column, seq: Column, old_lsn: Column, old_seq: Column) -> Column:
    """A change position is strictly after a stored one (a NULL stored position is oldest)."""
    return old_lsn.isNull() | (lsn > old_lsn) | ((lsn == old_lsn) & (seq > F.coalesce(old_seq, F.lit(-1))))
