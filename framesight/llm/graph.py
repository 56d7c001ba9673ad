"""Connected components and bounded membership filters over distributed ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.session import materialize

FILTER_BITS = 1 << 24


def bit_field(ids: DataFrame, column: str):
    """Broadcast FILTER_BITS bits in which the bit of every id is set: 2 MB, however many ids there are.

    Use ``may_hold`` to drop most rows of other ids early; an exact join decides afterwards.
    """
    slot = F.col(column).bitwiseAND(FILTER_BITS - 1)
    words = (ids.select((slot / 64).cast("bigint").alias("word"), F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())  # at most FILTER_BITS / 64 rows
    field = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words:
        field[word] = bits
    return ids.sparkSession.sparkContext.broadcast(field.view(np.uint8))


def may_hold(field: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of ``ids`` (unsigned 64 bit) may be in the set that ``bit_field`` was made of."""
    slot = ids & np.uint64(FILTER_BITS - 1)
    return field[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, root.

    ``links`` has columns a and b.  In every round each node hands the smallest of its neighbours
    to the others, so paths halve and stars stay linear in size, whatever a hub's degree.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    before = None
    while True:
        # Larger neighbours of a node move to the smallest node next to it ...
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        edges = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # ... then so do the smaller ones, and the node itself.
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").filter("a != b").distinct())
        edges = materialize(edges)
        # Unchanged sums of all edges mean that every node hangs on its root.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
