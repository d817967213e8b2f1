"""Where jobs keep their warehouses and intermediate rows: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (spark.checkpoint.dir), which every executor can reach."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one warehouse or stream checkpoint."""
    return f"{shared_root(spark)}/courtside/{name}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and written as Parquet under the session's checkpoint folder (spark.checkpoint.dir).

    Any executor can read them again, so losing one costs no more than its running tasks.
    """
    folder = new_location(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
