"""Warehouse store: versioned Parquet snapshots named by a manifest.

Parquet has no MERGE, so every change to a warehouse table computes the new
state with joins and writes it to a fresh directory; the path a plan reads is
never overwritten.  A small append-only manifest names, per table and
partition, the directory that holds its current rows.  A write is visible once
its manifest row is appended, which happens after the data files are
committed, so a job that dies mid-write leaves the previous snapshot in force.

Partitioned tables (the facts, by event month) can be rewritten one partition
at a time: only the months a change touches get new directories, and a month
left empty gets a tombstone row.  Players, matches and periods are split the
same way by blocks of their ids.  A log is appended to, and may be split into
folders too, so that a reader opens only those that can hold its keys.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import id_block
from courtside.schemas import BLOCK_KEY, PARTITION_COLUMN, WAREHOUSE_SCHEMAS

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("part", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("full_write", T.BooleanType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("written_at", T.TimestampNTZType(), True),
    ]
)


PART_DIR = "part_key"  # folder-level partition key of a partitioned table
BUCKETS_CONF = "spark.courtside.factBuckets"
CONF_TABLE, BUCKETS_KEY = "_conf", "factBuckets"
SORT_KEY = {"fact_anotacion": "sk_anotacion", "fact_falta": "sk_falta"}  # manifest rows that record warehouse settings


def fact_buckets(spark: SparkSession) -> int:
    """Sub-partitions per event month of the fact tables (1: one folder per month).

    On large warehouses a month holds terabytes; hashing the match id into N
    buckets per month means a correction rewrites one bucket of its month, not
    the whole month.
    """
    return max(1, int(spark.conf.get(BUCKETS_CONF, "1")))


def part_key_column(table: str, n: int):
    """Column holding the partition folder key of a row of `table` with n buckets per month."""
    if table in BLOCK_KEY:
        return id_block(F.col(BLOCK_KEY[table]))
    pcol = PARTITION_COLUMN[table]
    if n == 1 or pcol == "cubo":
        return F.col(pcol)
    bucket = F.lpad(F.pmod(F.xxhash64(F.col("nk_partido_id")), F.lit(n)).cast("string"), 4, "0")
    return F.concat(F.col(pcol), F.lit("_b"), bucket)


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


class Warehouse:
    """A set of warehouse tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self._parts: dict[str, dict[str, str | None]] = {}
        self._version = 0
        self._uncommitted: list[tuple] | None = None
        # independent tables of one load are written from several threads at once
        self._lock = threading.RLock()
        self._load_manifest()
        conf = self._parts.get(CONF_TABLE, {})
        self.buckets = int(conf[BUCKETS_KEY]) if BUCKETS_KEY in conf else fact_buckets(spark)

    def part_key(self, table: str):
        """Partition-key column of a partitioned table (fixed for the warehouse's lifetime)."""
        return part_key_column(table, self.buckets)

    # -- manifest -----------------------------------------------------------
    def _load_manifest(self) -> None:
        if not _fs_exists(self.spark, self.manifest_path):
            return
        m = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        # The manifest holds one row per table, partition and write: metadata,
        # not data, so its newest row per partition is small enough to keep on the driver.
        newest = m.groupBy("table_name", "part").agg(
            F.max_by("path", "version").alias("path"), F.max("version").alias("version"), F.max(F.when(F.col("full_write"), F.col("version"))).alias("full"),
        ).collect()
        last_full: dict[str, int] = {}
        for r in newest:
            last_full[r["table_name"]] = max(last_full.get(r["table_name"], 0), r["full"] or 0)
            self._version = max(self._version, r["version"])
        for r in newest:
            if r["version"] >= last_full[r["table_name"]]:  # else a later full write left the partition out
                self._parts.setdefault(r["table_name"], {})[r["part"]] = r["path"]

    def begin(self) -> None:
        """Start a unit of work: its writes become visible together at commit()."""
        if self._uncommitted is None:
            self._uncommitted = []

    def commit(self) -> None:
        rows, self._uncommitted = self._uncommitted, None
        if rows:
            self._write_manifest(rows)

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Between begin() and commit(): forget every write of the block if it raises."""
        with self._lock:
            parts, written = {t: dict(p) for t, p in self._parts.items()}, len(self._uncommitted)
        try:
            yield
        except BaseException:
            with self._lock:
                self._parts = parts
                del self._uncommitted[written:]
            raise

    def _append_manifest(self, rows: list[tuple]) -> None:
        with self._lock:
            if self._uncommitted is not None:
                self._uncommitted.extend(rows)
                return
        self._write_manifest(rows)

    def _write_manifest(self, rows: list[tuple]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        df = self.spark.createDataFrame([(*r, now) for r in rows], MANIFEST_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.manifest_path)

    # -- reads --------------------------------------------------------------
    def has(self, table: str) -> bool:
        return table in self._parts

    def tables(self) -> list[str]:
        return sorted(t for t in self._parts if t != CONF_TABLE)

    def paths(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        with self._lock:
            live = dict(self._parts.get(table, {}))
        keep = None if parts is None or live.get("") else set(parts)  # "": written before the table was split
        return [p for k, p in sorted(live.items()) if p is not None and (keep is None or k in keep)]

    def parts(self, table: str) -> list[str]:
        return sorted(k for k, p in self._parts.get(table, {}).items() if p is not None)

    def shared_parts(self, other: "Warehouse", table: str) -> set[str]:
        """The partitions of a partitioned table whose rows are the same files in both warehouses."""
        if table not in PARTITION_COLUMN and table not in BLOCK_KEY:
            return set()
        theirs = other._parts.get(table, {})
        return {k for k in self.parts(table) if k and self._parts[table][k] == theirs.get(k)}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Current rows of a table; `parts` limits a partitioned table to some partitions."""
        schema = WAREHOUSE_SCHEMAS[table]
        paths = self.paths(table, parts)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it cost nothing
        # partition values are also stored inside the files, so every partition
        # folder reads on its own, whichever warehouse version wrote it
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        """The rows of a log that were appended to these folders, or before the log had any."""
        keep = set(folders)
        return self.read(table, [k for k in self.parts(table) if "/" not in k or k.split("/")[0] in keep])

    def folders(self, table: str) -> set[str]:
        """The folders of a log."""
        return {k.split("/")[0] for k in self.parts(table) if "/" in k}

    def read_since(self, table: str, first_part: str) -> DataFrame:
        """A partitioned table limited to partitions whose key is >= first_part (folder pruning);
        keys start with the event month, so a month prefix selects that month onwards."""
        return self.read(table, [k for k in self.parts(table) if k >= first_part])

    # -- writes -------------------------------------------------------------
    def _new_dir(self, table: str) -> tuple[int, str]:
        with self._lock:
            self._version += 1
            version = self._version
        token = uuid.uuid4().hex[:8]
        return version, f"{self.root}/{table}/v={version:08d}-{token}"

    def write(self, table: str, df: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Write the table's new state.

        Without `parts` the table is replaced whole.  With `parts` (partitioned
        tables only) `df` holds the new rows of exactly those partitions, and
        every other partition keeps its current files.
        """
        schema = WAREHOUSE_SCHEMAS[table]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        version, path = self._new_dir(table)
        if table not in PARTITION_COLUMN and table not in BLOCK_KEY:
            df.write.mode("errorifexists").parquet(path)
            new = {"": path}
            full = True
        else:
            with self._lock:
                if BUCKETS_KEY not in self._parts.get(CONF_TABLE, {}):
                    self._append_manifest([(CONF_TABLE, BUCKETS_KEY, version, False, str(self.buckets))])
                    self._parts.setdefault(CONF_TABLE, {})[BUCKETS_KEY] = str(self.buckets)
            # rows sorted by key inside each partition, so row-group statistics on the id are tight
            sort_key = SORT_KEY.get(table)
            out = df.withColumn(PART_DIR, self.part_key(table))
            if sort_key:
                out = out.sortWithinPartitions(PART_DIR, sort_key)
            if table in BLOCK_KEY:
                out = out.hint("rebalance", PART_DIR)
            new = self._write_split(table, out, path)
            full = parts is None or self._parts.get(table, {}).get("") is not None
            targets = set(self._parts.get(table, {})) if full else set(parts)
            for k in targets - set(new):
                new[k] = None  # tombstone: the partition is now empty
        with self._lock:
            self._append_manifest([(table, k, version, full, p) for k, p in sorted(new.items())])
            if full:
                self._parts[table] = {k: p for k, p in new.items() if p is not None}
            else:
                self._parts.setdefault(table, {}).update(new)

    def _write_split(self, table: str, df: DataFrame, path: str) -> dict[str, str]:
        """Write rows into a folder per value of PART_DIR; returns the folders by value."""
        df.write.mode("errorifexists").partitionBy(PART_DIR).parquet(path)
        new = {}
        for f in self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(path).inputFiles():
            seg = [s for s in f.split("/") if s.startswith(PART_DIR + "=")]
            if seg:
                new[seg[-1].split("=", 1)[1]] = f"{path}/{seg[-1]}"
        return new

    def append(self, table: str, df: DataFrame, folder: Column | None = None) -> None:
        """Append rows to a log table; with `folder`, each row goes into the folder of that name."""
        schema = WAREHOUSE_SCHEMAS[table]
        version, path = self._new_dir(table)
        columns = [F.col(f.name).cast(f.dataType) for f in schema.fields]
        key = f"{version:08d}"
        if folder is None:
            df.select(*columns).write.mode("errorifexists").parquet(path)
            new = {key: path}
        else:
            split = df.select(*columns, folder.alias(PART_DIR)).hint("rebalance", PART_DIR)
            new = {f"{name}/{key}": p for name, p in self._write_split(table, split, path).items()}
        with self._lock:
            self._append_manifest([(table, k, version, False, p) for k, p in sorted(new.items())])
            self._parts.setdefault(table, {}).update(new)

    def fork(self, root: str) -> "Warehouse":
        """A new warehouse that starts from this one's current state.

        Only the manifest is copied: data directories are never overwritten,
        so both warehouses can share them and diverge with their own writes.
        """
        child = Warehouse(self.spark, root)
        rows = [(t, k, self._version, True, p) for t, parts in sorted(self._parts.items()) for k, p in sorted(parts.items())]
        if rows:
            child._write_manifest(rows)
        child._parts = {t: dict(parts) for t, parts in self._parts.items()}
        child._version = self._version
        child.buckets = self.buckets
        return child
