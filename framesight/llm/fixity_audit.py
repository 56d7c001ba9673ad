"""Compare two replicas of a web archive by Merkle trees and locate what differs.

Records are hashed one by one.  A leaf hashes the records of one range of offsets in order, each
node above hashes FANOUT neighbours, up to one root for each archive file.  Only below roots that
differ are more nodes compared, level by level, down to single records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framesight.session import materialize

RANGE_BYTES = 1 << 20
FANOUT = 16


def record_digest(payload: Column) -> Column:
    """SHA-256 of a record's bytes; a null payload counts as empty."""
    return F.sha2(F.coalesce(payload.cast("binary"), F.lit(b"")), 256)


def _combine(*parts: str) -> Column:
    """Hash the members of a group in order.  The group is bounded by RANGE_BYTES or FANOUT."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*parts))),
                                           lambda r: F.concat_ws(":", *[r[p].cast("string") for p in parts])), ","), 256)


def tree_levels(records: DataFrame, height: int) -> list[DataFrame]:
    """Nodes (archive, node, hash) of every level, leaves first."""
    leaf = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    levels = [materialize(records.groupBy("archive", leaf).agg(_combine("offset", "length", "digest").alias("hash")))]
    for _ in range(height):
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / FANOUT).alias("up")).agg(_combine("node", "hash").alias("hash"))
                      .withColumnRenamed("up", "node"))
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose values differ or that one side lacks."""
    return (left.withColumnRenamed(value, "l").join(right.withColumnRenamed(value, "r"), keys, "full")
            .filter(~F.col("l").eqNullSafe(F.col("r"))))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: archive, offset, status, expected and found digests.

    Both sides have columns archive, offset, length and digest.  ``status`` is "altered", "missing"
    (not in the replica) or "unexpected" (only there).  Identical replicas give no rows.  Records
    without an archive or offset can't be located and are ignored; a record listed twice counts once.
    """
    columns = ["archive", "offset", "length", "digest"]
    sides = [side.select(*columns).filter("archive is not null and offset is not null").distinct() for side in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // RANGE_BYTES
    height = 0
    while last:
        last, height = last // FANOUT, height + 1
    left, right = (tree_levels(side, height) for side in sides)
    wrong = None
    for a, b in zip(reversed(left), reversed(right)):
        if wrong is not None:
            below = wrong.select("archive", F.col("node").alias("up"))
            a, b = (side.withColumn("up", F.floor(F.col("node") / FANOUT)).join(below, ["archive", "up"], "left_semi").drop("up") for side in (a, b))
        wrong = materialize(_differing(a, b, ["archive", "node"], "hash").select("archive", "node"))
    found = [side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(wrong, ["archive", "node"], "left_semi")
             .groupBy("archive", "offset").agg(F.array_join(F.array_sort(F.collect_set("digest")), ",").alias("digest")) for side in sides]
    status = F.when(F.col("r").isNull(), "missing").when(F.col("l").isNull(), "unexpected").otherwise("altered")
    return (_differing(*found, ["archive", "offset"], "digest")
            .select("archive", "offset", status.alias("status"), F.col("l").alias("expected"), F.col("r").alias("found")))
