"""Similarity join of documents on their word n-grams, filtered by several global token orders.

A document is the set of its distinct word shingles.  Order k of the tokens puts those of class k
first, and a set's prefix under it is exactly those tokens.  Two sets as similar as asked for
differ in at most ``d`` tokens, and each of these spoils the prefix of one order, so of
``d + SPARE`` orders at least ``SPARE`` have equal prefixes.  Only pairs that agree under that
many orders are verified.  In a set of at most SMALL tokens some prefixes would be empty, so small
sets use the classic prefixes of two random orders instead: similar sets share a token among the
first few of each, whatever they differ in.

Pairs are tested on sketches first, and only those that may be similar on their whole sets.  A token
flips one of SKETCH_BITS bits, so two sketches differ in at most as many bits as their sets in tokens,
and no similar pair is dropped.

Equal sets are one node, so copies never multiply.  Sets that share a prefix with up to
GROUP_PAIRS others are all paired.  In larger groups, as thousands of near copies make, the sets
are put in order by their next prefixes; each is paired with the first of those that share the next
one too and with its NEIGHBOURS following ones.  That links most of such a group with few pairs.
Then every two of its sets that are still in different components are compared, so none is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framesight.llm.barrier import unused_name
from framesight.llm.graph import bit_field, connected_components, may_hold
from framesight.llm.text_kernels import Texts, mix, shingles, text_chunks, words
from framesight.session import materialize, ship_package

SPARE = 3
GROUP_PAIRS = 12
NEIGHBOURS = 4
SMALL = 20
FEW_ORDERS = 16
SKETCH_BITS = 4096
BLOCK = 2048
_SMALL_ORDERS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every document, sorted, end to end, and their offsets.

    A document of fewer words has its whole word sequence as its only shingle; one without
    words has none.
    """
    found = words(texts, lower=True)
    at, hashes = shingles(found.hash, found.offsets, size)
    first = np.searchsorted(at, found.offsets)
    sets = []
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if a < b:
            sets.append(np.unique(hashes[a:b]))
        else:
            whole = found.hash[found.offsets[i]:found.offsets[i + 1]]
            sets.append(shingles(whole, np.array([0, len(whole)]), len(whole))[1] if len(whole) else whole)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def set_ids(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets; 0 for the empty set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    sizes = np.diff(offsets)
    return np.where(sizes > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


class Orders:
    """The token orders for a similarity of ``percent`` or more, by size of the sets."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        bounds = [1]
        while bounds[-1] < largest:
            bounds.append(bounds[-1] * 100 // percent + 1)
        self.bounds = np.array(bounds)
        self.percent = percent
        top = self.bounds[1:] - 1
        self.count = (100 - percent) * 2 * top // (100 + percent) + SPARE

    def prefixes(self, sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, key) of every prefix that isn't empty.

        Similar sets lie in the same size class or in neighbouring ones, so a set takes part in
        its own class and the next.  A key's upper 48 bits name the prefix; its last bit is set if
        its class has so few orders that sharing one is enough, the bits between come from the
        prefix under the next order.
        """
        small_owners, small_keys = self._small_prefixes(sets, offsets)
        owners, keys = [small_owners], [small_keys]
        sizes = np.diff(offsets)
        larger = sizes > SMALL
        sets, sizes, whose = sets[np.repeat(larger, sizes)], sizes[larger], np.flatnonzero(larger)
        own = np.maximum(np.searchsorted(self.bounds, sizes, "right") - 1, 0)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        scrambled = mix(sets + np.uint64(0x9E3779B97F4A7C15))
        for step in (0, 1):
            level = own + step
            n = self.count[level]
            first = np.concatenate(([0], np.cumsum(np.where(sizes > 0, n, 0))))
            order = ((scrambled >> np.uint64(32)) * n[doc].astype(np.uint64)) >> np.uint64(32)
            prefix = np.zeros(first[-1], np.uint64)
            np.add.at(prefix, first[doc] + order.astype(np.int64), scrambled)
            full = np.flatnonzero(prefix)
            if not len(full):
                continue
            owner = np.searchsorted(first, full, "right") - 1
            k = (full - first[owner]).astype(np.uint64)
            key = mix(prefix[full] + k * np.uint64(0xD1B54A32D192ED03) + level[owner].astype(np.uint64))
            ends = np.append(owner[1:] != owner[:-1], True)
            starts = np.append(True, ends[:-1])
            following = np.roll(key, -1)
            following[ends] = key[starts]
            few = (n[owner] <= FEW_ORDERS).astype(np.uint64)
            keys.append(key & np.uint64(0xFFFFFFFFFFFF0000) | following >> np.uint64(48) & np.uint64(0xFFFE) | few)
            owners.append(whose[owner])
        return np.concatenate(owners), np.concatenate(keys)

    def _small_prefixes(self, sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, key) for sets of at most SMALL tokens and for those that may be similar to one.

        Sharing one key is enough.  A key joins a token from the prefix under each of two orders.
        """
        owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        sizes = np.diff(offsets)
        for i in np.flatnonzero((sizes > 0) & (sizes * self.percent <= SMALL * 100)):
            tokens = sets[offsets[i]:offsets[i + 1]]
            n = len(tokens) - -(-self.percent * len(tokens) // 100) + 1
            one, two = (np.sort(mix(tokens ^ salt))[:n] for salt in _SMALL_ORDERS)
            keys.append(mix(one[:, None] + two * np.uint64(3)).ravel() | np.uint64(1))
            owners.append(np.full(n * n, i))
        return np.concatenate(owners), np.concatenate(keys)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """SKETCH_BITS bits, each set if an odd number of tokens falls on it."""
    odd = np.bincount((mix(tokens) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool))


def _pairs(group: np.ndarray, key: np.ndarray, node: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate pairs of groups (rows sorted by key), each with the orders it counts for."""
    left, right, weight = [], [], []
    for gap in range(1, min(GROUP_PAIRS, len(group))):
        i = np.flatnonzero((group[gap:] == group[:-gap]) & (~large[gap:] | (gap <= NEIGHBOURS)))
        left.append(i)
        right.append(i + gap)
        weight.append(np.where(key[i] & 1 == 1, SPARE, 1))
    finer = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    head = np.repeat(finer, np.diff(np.append(finer, len(key))))
    i = np.flatnonzero(large & (head != np.arange(len(key))))
    left.append(head[i])
    right.append(i)
    weight.append(np.where(key[i] & 1 == 1, SPARE, 1))
    left, right, weight = map(np.concatenate, (left, right, weight))
    a, b = node[left], node[right]
    return np.minimum(a, b), np.maximum(a, b), weight


def _candidates(batches):
    """Pairs from a stream of (key, node) sorted by both; a group may span any number of batches.

    Each member of a large group is also returned, as a row of the group, the node and 0 orders.
    """
    held_key, held_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    most = 1 << 20
    divided = None  # the group whose first rows are already gone

    def emit(key, node):
        fresh = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
        key, node = key[fresh], node[fresh]
        group = key >> 16
        sizes = np.diff(np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)))
        large = np.repeat(sizes > GROUP_PAIRS, sizes)
        if divided is not None:
            large |= group == divided
        if large.any():
            yield pa.RecordBatch.from_arrays([pa.array(group[large]), pa.array(node[large]), pa.array(np.zeros(large.sum(), np.int64))], ["a", "b", "orders"])
        a, b, weight = _pairs(group, key, node, large)
        if len(a):
            order = np.lexsort((b, a))
            a, b, weight = a[order], b[order], weight[order]
            first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(np.add.reduceat(weight, first))],
                                             ["a", "b", "orders"])

    for batch in batches:
        held_key = np.concatenate((held_key, batch.column(0).to_numpy()))
        held_node = np.concatenate((held_node, batch.column(1).to_numpy()))
        if len(held_key) < most // 4:
            continue
        group = held_key >> 16
        cut = int(np.searchsorted(group, group[-1]))
        if cut == 0 and len(held_key) > most:
            cut = len(held_key) - GROUP_PAIRS  # one huge group: go on from its last rows
        if cut:
            yield from emit(held_key[:cut], held_node[:cut])
            divided = group[cut - 1] if group[cut - 1] == group[cut] else None
            held_key, held_node = held_key[cut:], held_node[cut:]
    if len(held_key):
        yield from emit(held_key, held_node)


def _compare_blocks(percent: int):
    """Pairs of different components whose sketches allow a similarity of ``percent``.

    Takes rows (group, low, high, block, root, node, n, sketch) sorted by the first three: the blocks ``low``
    and ``high`` of a group, or one block if they are equal.
    """
    def within(rows):
        low, high, block, root, node, n = (rows.column(c).to_numpy() for c in ("low", "high", "block", "root", "node", "n"))
        bits = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
        one = low[0] == high[0]
        for i in range(len(node)):
            if one:
                others = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
            elif block[i] == low[0]:
                others = np.flatnonzero((root != root[i]) & (block == high[0]))
            else:
                continue
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
            near = others[apart * (100 + percent) <= (100 - percent) * (n[others] + n[i])]
            if len(near):
                yield np.minimum(node[i], node[near]), np.maximum(node[i], node[near])

    def compare(batches):
        held = []

        def emit():
            found = list(within(pa.Table.from_batches(held)))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = np.stack([batch.column(c).to_numpy() for c in ("group", "low", "high")], 1)
            starts = np.append(np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]).any(1))), len(cell))
            for start, end in zip(starts[:-1], starts[1:]):
                if held and tuple(cell[start]) != last:
                    yield from emit()
                    held.clear()
                held.append(batch.slice(start, end - start))
                last = tuple(cell[start])
        if held:
            yield from emit()

    return compare


def _sketches(sets: DataFrame) -> DataFrame:
    """node, n (tokens) and sketch of every set."""
    def draw(batches):
        for batch in batches:
            tokens = [np.frombuffer(t.as_buffer(), np.uint64) for t in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([len(t) for t in tokens], pa.int64()),
                                              pa.array([sketch(t).tobytes() for t in tokens], pa.binary())], ["node", "n", "sketch"])

    return sets.mapInArrow(draw, "node bigint, n bigint, sketch binary")


def _may_be_similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches allow a similarity of ``percent``."""
    def compare(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("left", "right"))
            apart = np.bitwise_count(left ^ right).sum(1, dtype=np.int64)
            near = apart * (100 + percent) <= (100 - percent) * batch.column("n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(near))

    one, other = (sketches.select(F.col("node").alias(k), F.col("n").alias(f"n{k}"), F.col("sketch").alias(side)) for k, side in (("a", "left"), ("b", "right")))
    return (pairs.join(one, "a").join(other, "b").select("a", "b", (F.col("na") + F.col("nb")).alias("n"), "left", "right")
            .mapInArrow(compare, "a bigint, b bigint"))


def _pairs_between_components(crowded: DataFrame, sketches: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in the groups of ``crowded`` (group, node) that may link two components.

    Large groups are dealt into blocks, and every two blocks are compared in a place of their own.
    """
    members = crowded.distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    divided = (members.groupBy("group").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
               .filter("least != most").select("group", F.ceil(F.col("size") / BLOCK).cast("bigint").alias("blocks")))
    placed = (members.join(divided, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .join(sketches, "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "root", "node", "n", "sketch"))
    return (placed.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
            .mapInArrow(_compare_blocks(percent), "a bigint, b bigint").distinct())


def join_similar(docs: DataFrame, words_per_shingle: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (size of the set) and component_id (smallest doc_id reachable over
    links, itself included).  A null text or one without words has an empty set and is linked with nothing.  Rows with equal doc_id
    are each returned.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    orders = Orders(percent)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def name(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                sets, offsets = shingle_sets(texts, words_per_shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(offsets) - 1), pa.array(set_ids(sets, offsets).view(np.int64)),
                     pa.array(np.diff(offsets))], ["doc_id", "node", "n_shingles"])

    def distinct_sets(batches):
        """Every set once for each task, however often its text is repeated."""
        seen = set()
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                sets, offsets = shingle_sets(texts, words_per_shingle)
                nodes = set_ids(sets, offsets)
                fresh = np.array([n != 0 and n not in seen and not seen.add(n) for n in nodes.tolist()], bool)
                yield sets[np.repeat(fresh, np.diff(offsets))], np.concatenate(([0], np.cumsum(np.diff(offsets)[fresh]))), nodes[fresh]

    def prefixes(batches):
        for sets, offsets, nodes in distinct_sets(batches):
            owner, keys = orders.prefixes(sets, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes[owner].view(np.int64))], ["key", "node"])

    met = materialize(docs.select("text").mapInArrow(prefixes, "key bigint, node bigint")
                      .repartition(F.expr("shiftright(key, 16)")).sortWithinPartitions("key", "node")
                      .mapInArrow(_candidates, "a bigint, b bigint, orders bigint"))
    pairs = materialize(met.filter("orders > 0").groupBy("a", "b").agg(F.sum("orders").alias("orders"))
                        .filter(F.col("orders") >= SPARE).select("a", "b"))
    crowded = met.filter("orders = 0").select(F.col("a").alias("group"), F.col("b").alias("node"))
    wanted = bit_field(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(crowded.select("node")), "node")

    def whole_sets(batches):
        for sets, offsets, nodes in distinct_sets(batches):
            for i in np.flatnonzero(may_hold(wanted.value, nodes)):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[i:i + 1].view(np.int64)), pa.array([sets[offsets[i]:offsets[i + 1]].tobytes()], pa.binary())],
                                                 ["node", "tokens"])

    def verify(batches):
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    sets = materialize(docs.select("text").mapInArrow(whole_sets, "node bigint, tokens binary")
                       .groupBy("node").agg(F.first("tokens").alias("tokens")))

    def verified(pairs):
        return materialize(pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("left")), "a")
                           .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("right")), "b")
                           .select("a", "b", "left", "right").mapInArrow(verify, "a bigint, b bigint"))

    sketches = materialize(_sketches(sets))
    components = materialize(connected_components(verified(materialize(_may_be_similar(pairs, sketches, percent)))))
    if not crowded.isEmpty():
        more = verified(_pairs_between_components(crowded, sketches, components, percent))
        if not more.isEmpty():
            components = connected_components(components.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    named = materialize(docs.mapInArrow(name, "doc_id bigint, node bigint, n_shingles bigint"))
    nodes = (named.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_doc"))
             .join(components, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    roots = nodes.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (named.join(nodes.join(roots, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 4, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group of similar documents."""
    groups = join_similar(docs, words_per_shingle, percent)
    surplus = groups.filter("component_id != doc_id").select(F.col("doc_id").alias(unused_name(docs, "surplus_id"))).distinct()
    return docs.join(surplus, docs["doc_id"] == surplus[surplus.columns[0]], "left_anti")
