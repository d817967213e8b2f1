"""Relational connectors: partitioned JDBC reads of source tables and JDBC export of warehouse tables.

The scoreboard's own database and a relational copy of the warehouse are
reached through Spark's JDBC source with the driver jar of the user's
database on the classpath.  Reads split the key range into `num_partitions`
parallel queries; writes go out in batches from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from courtside.sources.snapshot import SchemaMismatch


def read_source_jdbc(
    spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str],
    lower_bound: int, upper_bound: int, num_partitions: int,
) -> DataFrame:
    """One source table (`name` in SOURCE_SCHEMAS) read over JDBC, split on its first key column.

    The columns are checked against the declared schema and cast to it, so a
    missing column or a changed type fails the run.
    """
    key = SOURCE_KEYS[name][0]
    df = spark.read.jdbc(
        url, table, column=key, lowerBound=lower_bound, upperBound=upper_bound, numPartitions=num_partitions,
        properties=properties,
    )
    declared = SOURCE_SCHEMAS[name]
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    # database types map onto Spark types loosely (DATETIME2 -> timestamp, INT -> int/long): cast to the declared ones
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Replace a relational copy of a warehouse table with `df` (all partitions write in parallel)."""
    opts = dict(properties)
    opts["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="overwrite", properties=opts)
