"""Exactly-once sinks for micro-batches, and readers of what they wrote.

``foreachBatch`` may run a batch again after a failure.  These sinks make each
batch's output idempotent: a batch writes only into partitions tagged with its
own id, in dynamic-overwrite mode, so a rerun replaces its earlier attempt.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


@contextlib.contextmanager
def _dynamic_overwrite(spark: SparkSession):
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``path``, replacing an earlier attempt of it."""
    spark = df.sparkSession
    parts = [*(partition_by or []), BATCH_COL]
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
    with _dynamic_overwrite(spark):
        out.write.mode("overwrite").partitionBy(*parts).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``write_batch`` (without the batch tag)."""
    r = spark.read.schema(schema) if schema else spark.read
    return r.parquet(path).drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str, key: list[str], deleted_col: str | None = None,
                schema: str | None = None) -> DataFrame:
    """Current state of a changelog written batch by batch: per ``key`` the row of
    the latest batch, without rows marked deleted."""
    r = spark.read.schema(schema) if schema else spark.read
    t = r.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.col(BATCH_COL).desc())
    t = t.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", BATCH_COL)
    if deleted_col:
        t = t.filter(~F.col(deleted_col)).drop(deleted_col)
    return t
