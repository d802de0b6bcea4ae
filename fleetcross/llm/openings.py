"""How conversations share their openings: a trie of all first turns.

Each distinct sequence of first turns is a node. A digest names it, made so
that the digest of a longer sequence follows from that of a shorter one; the
nodes are the distinct digests, and the parent's digest is known without a
look-up.

Sums over subtrees are taken shard by shard. A shard holds whole subtrees of
bounded size as flat arrays: a minimal perfect hash gives each digest its
slot, the digest stored there confirms it, and the arrays of slots are summed
through the slots of the parents, deepest nodes first. The few nodes above
the shards, whose subtrees are too large for one task, are summed by joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.llm.tables import stored
from fleetcross.llm.textblocks import _mixed

SHARD_TURNS = 100_000  # turns below the top of a subtree that one shard takes whole
NODE = ["a", "b"]  # the two halves of a digest
PARENT = ["up_a", "up_b"]


def in_order(turns: DataFrame, **columns: Column) -> DataFrame:
    """Number ``turns(conv_id, turn, role, text)`` from 1 in each conversation: ``conv_id, number, position, length`` and ``columns``.

    Turns are ordered by turn, null first, then by role and text; a null role
    or text counts as empty, and rows without a conversation are left out.
    ``columns`` may use role, text and ``no_text``, whether the text was null.
    ``number`` rises over all conversations, and ``length`` counts the turns of
    one. A long conversation is spread over several blocks of numbers.
    """
    texts = {x: F.coalesce(x, F.lit("")) for x in ("role", "text")}
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("text").isNull().alias("no_text"), *(x.alias(name) for name, x in texts.items()))
    order = ["conv_id", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select("conv_id", F.monotonically_increasing_id().alias("number"), *(x.alias(name) for name, x in columns.items())), "turns")
    rows = rows.withColumn("block", _block())
    blocks, whole = rows.groupBy("conv_id", "block").agg(F.min("number").alias("first"), F.count("*").alias("n")), Window.partitionBy("conv_id")
    before = F.coalesce(F.sum("n").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("conv_id", "block", (before - F.col("first") + 1).alias("shift"), F.sum("n").over(whole).alias("length"))
    return rows.join(blocks, ["conv_id", "block"]).select("conv_id", "number", (F.col("number") + F.col("shift")).alias("position"), "length", *columns)


def _block() -> Column:
    """The partition that a turn was numbered in."""
    return F.shiftright("number", 33)


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns: ``conv_id, depth, length, chars``, the digest and that of the parent."""
    hashes = {name: F.xxhash64(F.lit(seed), "role", "text") for seed, name in enumerate(("x", "y"))}
    rows = in_order(turns, **hashes, chars=F.length("text").cast("long"))
    rows = rows.withColumns({x: F.xxhash64("position", x) for x in hashes} | {"block": _block()})
    # Digests are the turns' hashes combined by exclusive or; each block starts from those before it.
    blocks = rows.groupBy("conv_id", "block").agg(*(F.bit_xor(x).alias(x) for x in hashes))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(x).over(before), F.lit(0).cast("long")).alias(f"{x}0") for x in hashes))
    within = Window.partitionBy("conv_id", "block").orderBy("position")
    rows = rows.withColumns({name: F.bit_xor(x).over(within) for name, x in zip(NODE, hashes, strict=True)}).join(blocks, ["conv_id", "block"])
    digests = [F.col(name).bitwiseXOR(F.col(f"{x}0")) for name, x in zip(NODE, hashes, strict=True)]
    parents = [digest.bitwiseXOR(F.col(x)).alias(name) for digest, x, name in zip(digests, hashes, PARENT, strict=True)]
    rows = rows.select("conv_id", F.col("position").alias("depth"), "length", "chars", *(x.alias(name) for x, name in zip(digests, NODE, strict=True)), *parents)
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("length"))
    every = every.union(rows.where("depth = 1").select("conv_id", "length")).groupBy("conv_id").agg(F.max("length").alias("length"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = every.select("conv_id", zero.alias("depth"), "length", zero.alias("chars"), *(zero.alias(x) for x in NODE), *(none.alias(x) for x in PARENT))
    return stored(root.union(rows), "prefixes")


class SlotTable:
    """A minimal perfect hash: each of n distinct digests has a slot of its own below n.

    Each level hashes the digests that are left into twice as many cells;
    those alone in their cell get the next slots.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        self.slots, rest, used = np.empty(len(a), np.int64), np.arange(len(a)), 0
        while len(rest):
            cells = self._cells(a[rest], b[rest], len(self.levels), 2 * len(rest))
            alone = np.bincount(cells, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            self.slots[rest] = self.levels[-1][cells]
            used, rest = used + int(alone.sum()), rest[~alone[cells]]
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.a[self.slots], self.b[self.slots] = a, b

    @staticmethod
    def _cells(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (_mixed(_mixed(a.view(np.uint64) + np.uint64(level)) + b.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that the table does not hold."""
        found = np.full(len(a), -1)
        for level, slots in enumerate(self.levels):
            slot = slots[self._cells(a, b, level, len(slots))]
            found = np.where((slot >= 0) & (self.a[slot] == a) & (self.b[slot] == b), slot, found)
        return found


def _sum_subtrees(shard: pa.Table) -> pa.Table:
    """Children, leaves and savings of all nodes of a shard; a null parent_conv_id tells that the parent is elsewhere."""
    columns = {x: shard.column(x).to_numpy() for x in ("conv_id", "depth", "n_convs", "chars", *NODE)}
    table = SlotTable(columns["a"], columns["b"])
    parent_a, parent_b = (pc.fill_null(shard.column(x), 0).to_numpy() for x in PARENT)
    flat = {x: np.empty_like(column) for x, column in columns.items()}
    up = np.empty(len(table.slots), np.int64)
    up[table.slots] = np.where(columns["depth"] > 0, table.find(parent_a, parent_b), -1)
    for x, column in columns.items():
        flat[x][table.slots] = column
    children = np.bincount(up[up >= 0], minlength=len(up))
    leaves, saved = (children == 0).astype(np.int64), (flat["n_convs"] - 1) * flat["chars"]
    by_depth = np.argsort(-flat["depth"], kind="stable")
    for rows in np.split(by_depth, np.flatnonzero(np.diff(flat["depth"][by_depth])) + 1):
        rows = rows[up[rows] >= 0]
        np.add.at(leaves, up[rows], leaves[rows])
        np.add.at(saved, up[rows], saved[rows])
    parent = pa.array(flat["conv_id"][up], mask=up < 0)
    row_of = pa.array(np.argsort(table.slots))
    ups = [shard.column(x).take(row_of) for x in PARENT]
    return pa.table([*(pa.array(flat[x]) for x in ("conv_id", "depth", *NODE)), *ups, parent, *map(pa.array, (flat["n_convs"], children, leaves, saved))], names=_SUMS)


_SUMS = ["conv_id", "depth", *NODE, *PARENT, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _shards(rows: DataFrame, nodes: DataFrame, above: DataFrame, limit: int) -> DataFrame:
    """``nodes`` that are not ``above``, with their shard: that of the highest such node over them.

    The way to a node leads through conversations: below the nodes above that
    a conversation goes through comes the top of its shard.
    """
    passed = rows.join(above.select(*NODE), NODE).groupBy("conv_id").agg(F.max("depth").alias("passed"))
    tops = rows.join(passed, "conv_id", "left").where(F.col("depth") == F.coalesce(F.col("passed") + 1, F.lit(0)))
    shards = max(1, rows.count() // limit)
    tops = tops.select("conv_id", F.pmod(F.xxhash64(*NODE), F.lit(shards)).alias("shard"))
    return nodes.where(F.col("below") <= limit).join(tops, "conv_id")


def _sum_above(above: DataFrame, found: DataFrame) -> DataFrame:
    """Children, leaves and savings of the nodes over the shards.

    Each round adds the sums of the nodes that a node sees furthest below it,
    and doubles how far that is.
    """
    below = found.where("parent_conv_id is null").select(*PARENT, F.lit(1).alias("n"), "n_leaves", "saved_tokens")
    below = below.union(above.select(*PARENT, F.lit(1).alias("n"), F.lit(0), F.lit(0))).groupBy(*PARENT)
    below = below.agg(F.sum("n").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("s")).toDF(*NODE, "n_children", "n_leaves", "s")
    rows = above.join(below, NODE).withColumn("saved_tokens", F.col("s") + (F.col("n_convs") - 1) * F.col("chars"))
    rows = stored(rows.select("conv_id", "depth", *NODE, *PARENT, *(F.col(x).alias(f"far_{x}") for x in PARENT), "n_convs", "n_children", "n_leaves", "saved_tokens"), "sums_above")
    far = [f"far_{x}" for x in PARENT]
    while not (seeing := rows.where("far_up_a is not null")).isEmpty():
        more = seeing.groupBy(*far).agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).toDF(*NODE, "leaves", "saved")
        further = rows.select(*(F.col(x).alias(y) for x, y in zip((*NODE, *far), (*far, "next_a", "next_b"), strict=True)))
        rows = rows.join(more, NODE, "left").join(further, far, "left")
        rows = rows.withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)), "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
            "far_up_a": F.col("next_a"), "far_up_b": F.col("next_b"),
        })
        rows = stored(rows.drop("leaves", "saved", "next_a", "next_b"), "sums_above")
    return rows.withColumn("parent_conv_id", F.lit(None).cast("long")).select(_SUMS)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the ids of each node; rows come ordered by node and id, and one id at a time is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, conv_id in zip(*(batch.column(x).to_pylist() for x in (*NODE, "conv_id")), strict=True):
            if key == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(b"%d" % conv_id)
        yield _hashes(done)
    if node:
        yield _hashes([(*node, digest.hexdigest())])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], [*NODE, "ends_sha256"])


def shared_openings(turns: DataFrame, conversations: DataFrame, limit: int = SHARD_TURNS) -> DataFrame:
    """The trie of ``turns(conv_id, turn, role, text)``: a row for each distinct sequence of first turns.

    ``conversations(conv_id)`` may name conversations without any turn; the
    root, the empty sequence, has them too. Returns ``conv_id`` (the smallest
    that starts this way), ``depth`` (turns), ``parent_conv_id`` (that of the
    parent; null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (childless nodes in the subtree, itself included), ``saved_tokens`` (code
    points that need not be stored again: over the subtree, the last text
    times all conversations but one) and ``ends_sha256`` (hash of the ids of
    the conversations that end here, ascending, joined by commas).

    Turns are ordered by turn, null first, then by role and text, so repeated
    rows are turns of their own. A null role or text is empty. Rows without a
    conversation are left out. Without conversations there is no node.
    """
    rows = prefixes(turns, conversations)
    first = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"), *(F.first(x).alias(x) for x in PARENT)]
    nodes = stored(rows.groupBy("depth", *NODE).agg(*first, F.sum(F.col("length") - F.col("depth")).alias("below")), "nodes")
    above = stored(nodes.where(F.col("below") > limit), "nodes_above")
    schema = ", ".join(f"{x} long" for x in _SUMS)
    found = stored(_shards(rows, nodes, above, limit).groupBy("shard").applyInArrow(_sum_subtrees, schema), "sums")
    found = found.union(_sum_above(above, found))
    parents = above.select(F.col("conv_id").alias("parent"), *(F.col(x).alias(y) for x, y in zip(NODE, PARENT, strict=True)))
    ends = rows.where("depth = length").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    ends = ends.mapInArrow(_hash_ends, "a long, b long, ends_sha256 string")
    found = found.join(parents, PARENT, "left").join(ends, NODE, "left")
    return found.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
