"""The change feed: batch and streaming reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schemas import CHANGE_SCHEMA
from courtside.sources.snapshot import check_schema


def read_changes(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """The change feed as a batch DataFrame with the declared envelope and row images."""
    if validate:
        check_schema(spark.read.parquet(path).schema, CHANGE_SCHEMA, "cambios_cdc")
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: a directory as is; a single file as a one-file glob."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and not os.path.isdir(p):
        return p[:-1] + "[" + p[-1] + "]"
    return p


def stream_changes(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream: new files in the feed folder become micro-batches."""
    r = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(stream_source_path(path))


def read_range(feed: DataFrame, table: str, from_lsn: bytes | None, to_lsn: bytes | None) -> DataFrame:
    """Changes of one table with from_lsn < lsn <= to_lsn; a first read (no from) includes the lowest position."""
    out = feed.where(F.col("table_name") == table)
    if from_lsn is not None:
        out = out.where(F.col("lsn") > F.lit(bytearray(from_lsn)))
    if to_lsn is not None:
        out = out.where(F.col("lsn") <= F.lit(bytearray(to_lsn)))
    return out


def lsn_bounds(feed: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """(table_name, min_lsn, max_lsn, min_commit_ts, max_commit_ts); a saved position replaces the minimum."""
    b = feed.groupBy("table_name").agg(
        F.min("lsn").alias("min_lsn"),
        F.max("lsn").alias("max_lsn"),
        F.min_by("commit_ts", "lsn").alias("min_commit_ts"),
        F.max_by("commit_ts", "lsn").alias("max_commit_ts"),
    )
    if saved is None:
        return b
    s = saved.groupBy("table_name").agg(F.max("last_lsn").alias("_saved"))
    return b.join(s, "table_name", "left").select(
        "table_name", F.coalesce("_saved", "min_lsn").alias("min_lsn"), "max_lsn", "min_commit_ts", "max_commit_ts"
    )


def unread_ranges(feed: DataFrame, saved: DataFrame) -> DataFrame:
    """What a session has still to read: (table_name, saved_lsn, to_lsn) for each table of the feed.

    `saved` holds the positions (table_name, last_lsn) that earlier sessions reached; a table without
    one has saved_lsn NULL and is read from its start.
    """
    newest = feed.groupBy("table_name").agg(F.max("lsn").alias("to_lsn"))
    reached = saved.groupBy("table_name").agg(F.max("last_lsn").alias("saved_lsn"))
    return newest.join(reached, "table_name", "left").select("table_name", "saved_lsn", "to_lsn")


def read_ranges(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """The feed's rows inside their table's range: above saved_lsn, up to to_lsn."""
    # one row per source table
    inside = feed.join(F.broadcast(ranges), "table_name").where((F.col("saved_lsn").isNull() | (F.col("lsn") > F.col("saved_lsn"))) & (F.col("lsn") <= F.col("to_lsn")))
    return inside.select(*feed.columns)
