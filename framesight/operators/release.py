"""Release frames to outsiders with every face blackened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framesight.functions import cascade as C
from framesight.operators import decode as D
from framesight.operators import detect as X

RELEASED = ["topic", "partition", "offset", "camera_id", "frame_ts", "rows", "cols", "type", "face_count", "redacted"]
SCHEMA = ("topic STRING, partition INT, offset BIGINT, camera_id STRING, frame_ts TIMESTAMP, rows INT, cols INT, type INT, "
          "face_count INT, redacted BINARY, problem STRING")


def redact_frames(messages: DataFrame, model: C.Cascade, settings: X.DetectorSettings = X.DEFAULT) -> DataFrame:
    """One row per record with its ``outcome``: released, held or quarantined.

    Only a frame that was searched without an error is released.  Held frames (the search failed) and
    quarantined records (no valid frame) have a ``problem`` and no pixels.
    """
    records = D.check_records(messages)
    found = X.redaction_udf(messages.sparkSession, model, settings)(*[F.col(c) for c in ("pixels", "rows", "cols", "type")])
    rows = records.select(*RELEASED[:8], "reason", found.alias("found"))
    released = F.col("reason").isNull() & F.col("found.error").isNull() & F.col("found.redacted").isNotNull()
    outcome = F.when(F.col("reason").isNotNull(), "quarantined").when(released, "released").otherwise("held")
    return rows.select(*RELEASED[:8], "found.face_count", "found.redacted",
                       F.coalesce("reason", "found.error").alias("problem"), outcome.alias("outcome"))


def write_release(redacted: DataFrame, path: str) -> None:
    """Write a table for each outcome: the folders ``outcome=released``, ``=held`` and ``=quarantined``.

    One job writes all three, so every record is in exactly one of them, and the search runs once.
    """
    redacted.write.partitionBy("outcome").parquet(path)


def read_release(spark: SparkSession, path: str, outcome: str = "released") -> DataFrame:
    """One of the tables; released frames come without the column ``problem``, the others without pixels."""
    rows = spark.read.schema(f"{SCHEMA}, outcome STRING").parquet(path).filter(F.col("outcome") == outcome)
    return rows.select(*RELEASED) if outcome == "released" else rows.drop("face_count", "redacted", "outcome")
