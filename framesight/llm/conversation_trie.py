"""Prefix trie of conversations with totals over every subtree.

Conversations that begin with the same turns share nodes; a node is named by its smallest member
and its depth.  Subtree totals are rolled up by centroid decomposition, whose number of rounds grows
with the logarithm of the trie's size and not with its depth.  Each round removes from every component
the deepest node that still has half of the component beneath it.  What hangs below that node is
totalled, and the total is added to the node and to all nodes between it and the component's top.
Components of few nodes end in one task each, by the same steps.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesight.session import materialize, ship_package

BLOCK = 1024
SUMS = ("leaves", "saved")


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, counted from 1, and ``block`` to rows of (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (null first), then role and text.  A long conversation is cut into
    blocks of neighbouring turn numbers, so it is never sorted in one task.
    """
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).cast("bigint"))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (_with_earlier(turns, F.count("*"), F.sum, F.lit(0))
            .withColumn("place", F.col("earlier") + F.row_number().over(inside)).drop("earlier"))


def _with_earlier(turns: DataFrame, total: Column, join: callable, none: Column) -> DataFrame:
    """Add ``earlier``: an aggregate over all blocks of the conversation before the row's own."""
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (turns.groupBy("conv_id", "block").agg(total.alias("total"))
              .select("conv_id", "block", F.coalesce(join("total").over(before), none).alias("earlier")))
    return turns.join(blocks, ["conv_id", "block"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, up, chars) for every turn: ``key`` names the conversation up to there.

    The two halves of a key join the hashes of all turns so far, each taken with its place; ``up`` is
    the key without the last turn.
    """
    turns = number_turns(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                                      *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]))
    turns = turns.select("conv_id", "block", F.col("place").alias("depth"), F.char_length("text").cast("bigint").alias("chars"),
                         *[F.xxhash64(F.lit(k), "place", "role", "text").alias(f"h{k}") for k in (0, 1)])
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    for k in (0, 1):
        turns = (_with_earlier(turns, F.bit_xor(f"h{k}"), F.bit_xor, F.lit(0))
                 .withColumn(f"k{k}", F.col("earlier").bitwiseXOR(F.bit_xor(f"h{k}").over(so_far))).drop("earlier"))
    up = [F.col(f"k{k}").bitwiseXOR(F.col(f"h{k}")).alias(f"k{k}") for k in (0, 1)]
    return turns.select("conv_id", "depth", F.struct("k0", "k1").alias("key"), F.struct(*up).alias("up"), "chars")


def _digest_ends(ends: DataFrame) -> DataFrame:
    """(top, depth, ends_sha256) from rows (top, depth, conv_id): SHA-256 of the sorted ids, comma-joined.

    Ids are joined in blocks first; then one task hashes the blocks of a node as they come.
    """
    blocks = (ends.withColumn("block", F.floor(F.col("conv_id") / BLOCK)).groupBy("top", "depth", "block")
              .agg(F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids")))

    def digest(batches):
        name, state = None, None
        for batch in batches:
            done = []
            for top, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("top", "depth", "ids"))):
                if name == (top, depth):
                    state.update(b",")
                else:
                    if name:
                        done.append((*name, state.hexdigest()))
                    name, state = (top, depth), hashlib.sha256()
                state.update(ids.encode())
            yield _batch(done)
        if name:
            yield _batch([(*name, state.hexdigest())])

    def _batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                           pa.array([r[2] for r in rows], pa.string())], ["top", "depth", "ends_sha256"])

    return (blocks.repartition("top", "depth").sortWithinPartitions("top", "depth", "block").select("top", "depth", "ids")
            .mapInArrow(digest, "top bigint, depth bigint, ends_sha256 string"))


def roll_up(parents: list[int], values: np.ndarray) -> np.ndarray:
    """Subtree totals of one tree by centroid decomposition.

    ``parents`` holds each node's parent by position, -1 at the top; parents come before their children.
    """
    totals = np.zeros_like(values)
    parts = [list(range(len(parents)))]
    while parts:
        part = parts.pop()
        size = dict.fromkeys(part, 1)
        for node in reversed(part):
            if 2 * size[node] >= len(part):
                break  # children come first here, so this is the centroid
            size[parents[node]] += size[node]
        below, rest = {node: None}, []  # for each node beneath the centroid, the centroid's child above it
        for other in part:
            up = parents[other]
            if up == node:
                below[other] = other
            elif up in below:
                below[other] = below[up]
            elif other != node:
                rest.append(other)
        total = values[list(below)].sum(0)
        inside = set(rest)
        up = parents[node]
        totals[node] += total
        while up in inside:
            totals[up] += total
            up = parents[up]
        pieces: dict[int, list[int]] = {}
        for other, child in below.items():
            if child is not None:
                pieces.setdefault(child, []).append(other)
        parts.extend(pieces.values())
        if rest:
            parts.append(rest)
    return totals


def _roll_up_small(nodes: DataFrame) -> DataFrame:
    """Totals (top, depth, leaves, saved) of components (part) that fit into a task each."""
    def finish(batches):
        held = []

        def emit(rows):
            part = np.array([p["part"][k] for p in rows for k in ("top", "depth")]).reshape(-1, 2)
            cuts = [0, *(np.flatnonzero((part[1:] != part[:-1]).any(1)) + 1).tolist(), len(rows)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                some = rows[start:end]
                place = {(r["top"], r["depth"]): k for k, r in enumerate(some)}
                totals = roll_up([place.get((r["parent"], r["depth"] - 1), -1) for r in some], np.array([[r[c] for c in SUMS] for r in some]))
                yield pa.RecordBatch.from_arrays([pa.array([r["top"] for r in some]), pa.array([r["depth"] for r in some]),
                                                  *(pa.array(totals[:, k]) for k in range(len(SUMS)))], ["top", "depth", *SUMS])

        for batch in batches:
            held += batch.to_pylist()
            last = next((k for k in range(len(held) - 1, 0, -1) if held[k]["part"] != held[k - 1]["part"]), 0)
            if last:
                yield from emit(held[:last])
                held = held[last:]
        if held:
            yield from emit(held)

    # By its fields: Spark would leave out a repartition by the key of the last join, and that join may split keys.
    return (nodes.repartition("part.top", "part.depth").sortWithinPartitions("part", "depth").select("part", "top", "depth", "parent", *SUMS)
            .mapInArrow(finish, "top bigint, depth bigint, leaves bigint, saved bigint"))


def subtree_totals(paths: DataFrame, most_nodes: int = 20_000) -> DataFrame:
    """(top, depth, leaves, saved) summed over the subtree of every node.

    ``paths`` has a row for every conversation and depth, from 0 to ``until``: conv_id, depth, until, top
    (with depth, the node's name), parent (top of the node above), and leaves and saved, which count
    only where conv_id is the top.  Components above ``most_nodes`` are split over all tasks.
    """
    rows = materialize(paths.withColumn("part", F.struct(F.lit(0).cast("bigint").alias("top"), F.lit(0).cast("bigint").alias("depth"))))
    node, own = F.struct("top", "depth"), F.col("top") == F.col("conv_id")
    found = []
    while True:
        rows = rows.join(rows.groupBy("part").agg(F.count_if(own).alias("nodes")), "part")
        found.append(_roll_up_small(rows.filter((F.col("nodes") <= most_nodes) & own)))
        rows = materialize(rows.filter(F.col("nodes") > most_nodes).drop("nodes"))
        if rows.isEmpty():
            break
        # A node's size is what the paths through it still have to go, so it is known without a rollup.
        sizes = rows.groupBy("part", node.alias("centre")).agg(F.sum(F.col("until") - F.col("depth") + 1).alias("size"))
        centres = (sizes.join(sizes.groupBy("part").agg(F.max("size").alias("whole")), "part").filter(2 * F.col("size") >= F.col("whole"))
                   .groupBy("part").agg(F.max_by("centre", "centre.depth").alias("centre")))
        rows = rows.join(centres, "part")
        cuts = (rows.groupBy("conv_id", "part").agg(F.max(F.when(node == F.col("centre"), F.col("depth"))).alias("cut"),
                                                    F.max(F.when(F.col("depth") == F.col("centre.depth") + 1, F.col("top"))).alias("next"))
                .filter("cut is not null"))
        rows = materialize(rows.join(cuts, ["conv_id", "part"], "left"))
        totals = materialize(rows.filter((F.col("depth") >= F.col("cut")) & own).groupBy("part", "centre").agg(*[F.sum(c).alias(c) for c in SUMS]))
        found.append(totals.select("centre.*", *SUMS))
        found.append(rows.filter((F.col("conv_id") == F.col("centre.top")) & (F.col("depth") < F.col("cut"))).select("part", "top", "depth")
                     .join(totals.drop("centre"), "part").select("top", "depth", *SUMS))
        below, above = F.col("depth") > F.col("cut"), F.col("depth") < F.col("cut")
        rows = materialize(rows.filter("cut is null or depth != cut")
                           .withColumn("part", F.when(below, F.struct(F.col("next").alias("top"), (F.col("cut") + 1).alias("depth"))).otherwise(F.col("part")))
                           .withColumn("until", F.when(above, F.col("cut") - 1).otherwise(F.col("until"))).drop("centre", "cut", "next"))
    return reduce(DataFrame.unionByName, found).groupBy("top", "depth").agg(*[F.sum(c).alias(c) for c in SUMS])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_nodes: int = 20_000) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (smallest member), depth, parent_conv_id (that of the node above; null for the
    root, which has no text), n_convs (members), n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (over the subtree, each node's members but one times the characters of
    its last text) and ends_sha256 (of the ids of the members that end there).

    ``conversations`` (conv_id) adds some that have no turns; they end at the root.  A null role or text
    is empty.  Turns of equal number are ordered by role and text, and repeated rows are turns of
    their own.  Rows without a conv_id and other columns are ignored.  No conversations give no rows.
    """
    ship_package(turns.sparkSession)
    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", "role", "text").filter("conv_id is not null")
    prefixes = materialize(_prefixes(turns))
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("until"))
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("bigint"), F.lit(0).cast("bigint").alias("until")).filter("conv_id is not null")
        lengths = lengths.union(others).groupBy("conv_id").agg(F.max("until").alias("until"))
    lengths = materialize(lengths)
    first, members = lengths.agg(F.min("conv_id"), F.count("*")).first()
    root = F.lit(first).cast("bigint")

    nodes = materialize(prefixes.groupBy("depth", "key").agg(F.min("conv_id").alias("top"), F.count("*").alias("n_convs"),
                                                             F.first("up").alias("up"), F.first("chars").alias("chars")))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up").alias("key")).agg(F.count("*").alias("n_children"))
    # Every first turn hangs on the root, which is known without a join.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up"), F.col("top").alias("parent"))
    upper = nodes.filter("depth = 1").withColumn("parent", root)
    nodes = upper.unionByName(nodes.filter("depth > 1").join(parents, ["depth", "up"])).join(children.filter("depth > 0"), ["depth", "key"], "left")
    nodes = nodes.select("depth", "key", "top", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    top_children = children.filter("depth = 0").agg(F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"))
    nodes = materialize(nodes)
    top = materialize(top_children.filter(F.lit(members > 0)).select(F.lit(0).cast("bigint").alias("depth"), root.alias("top"), F.lit(None).cast("bigint").alias("parent"),
                                                                     F.lit(members).cast("bigint").alias("n_convs"), "n_children", F.lit(0).cast("bigint").alias("saved")))
    leaf = (F.col("n_children") == 0).cast("bigint").alias("leaves")
    columns = ["conv_id", "depth", "top", "parent", leaf, "saved"]
    paths = (prefixes.select("conv_id", "depth", "key").join(nodes, ["depth", "key"]).select(*columns)
             .union(lengths.select("conv_id").crossJoin(F.broadcast(top)).select(*columns))  # one row: the root
             .join(lengths, "conv_id"))
    paths = materialize(paths)
    ends = _digest_ends(paths.filter("depth = until").select("top", "depth", "conv_id"))
    return (nodes.drop("key").unionByName(top).join(subtree_totals(paths, most_nodes).withColumnRenamed("saved", "saved_tokens"), ["top", "depth"])
            .join(ends, ["top", "depth"], "left")
            .select(F.col("top").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
