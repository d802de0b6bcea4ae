"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors at the median of a random direction, again and
again. Vectors near a split go to both sides, so close pairs are rarely torn
apart, and a pair has to be torn apart in every tree to be missed. Vectors
are compared only within leaves, in double precision.

Trees grow in rounds. In each round, every leaf with more than a fixed number
of vectors is split by a tree that is fitted on some of its own vectors, so
leaves stay small however many vectors there are. Only a cluster too tight to
split stays whole; it is compared block by block.

A cluster of very close vectors is as large in the result as it is in the
input, so its pairs are counted but never listed: a pair counts in the first
leaf where both stand, and a leaf returns counts and the links that join its
clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.components import connected_components
from fleetcross.llm.tables import stored

TREES = 8
LEAF = 400  # vectors that a leaf holds at most, unless they are too close to split
FITTED = 10_000  # vectors of a leaf that its tree is fitted on; every vector is placed and compared
LEAST = 8  # of them in a new leaf; leaves that are still too large are split in the next round
SPILL = 0.15  # half the width of the overlap, in standard deviations of a random direction
LEVELS = 24  # directions of a tree in one round
BLOCK = 1024  # vectors that are compared with each other or with another block at once
SHARD_ROWS = 20_000
SEED = 5
_TREE = 64  # a leaf is a hash whose last digit in this base is the tree


@lru_cache(maxsize=256)
def directions(grown: int, tree: int, size: int) -> np.ndarray:
    """The random directions of a tree in one round of growth, one for each level."""
    found = np.random.default_rng([SEED, grown, tree, size]).normal(size=(LEVELS, size))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def grow(at: np.ndarray, margin: float, least: int) -> np.ndarray:
    """A tree over vectors with places ``at`` on each direction, as rows (level, split, left, right); a child below 0 is the leaf of that number."""
    nodes: list = []
    leaves = 0

    def build(rows: np.ndarray, level: int) -> int:
        nonlocal leaves
        for k in range(level, min(level + 3, LEVELS) if len(rows) > least else level):
            split = float(np.median(at[rows, k]))
            left, right = rows[at[rows, k] <= split + margin], rows[at[rows, k] >= split - margin]
            if max(len(left), len(right)) < 0.8 * len(rows):  # else these are one tight cluster
                place = len(nodes)
                nodes.append(None)
                nodes[place] = (k, split, build(left, k + 1), build(right, k + 1))
                return place
        leaves += 1
        return -leaves

    build(np.arange(len(at)), 0)
    return np.array(nodes, float).reshape(-1, 4)


def leaves_of(at: np.ndarray, nodes: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(vector, leaf) for each leaf of one tree that a vector stands in."""
    rows, node = np.arange(len(at)), np.zeros(len(at), np.int64)
    found = []
    while len(rows):
        level, split, left, right = nodes[node].T
        place = at[rows, level.astype(np.int64)]
        low, high = place <= split + margin, place >= split - margin
        rows, node = np.concatenate([rows[low], rows[high]]), np.concatenate([left[low], right[high]]).astype(np.int64)
        done = node < 0
        found.append((rows[done], -node[done]))
        rows, node = rows[~done], node[~done]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def unit_vectors(raw: list[bytes], size: int) -> np.ndarray:
    """Vectors of one size as rows of unit length, in double precision."""
    kind = np.float32 if len(raw[0]) == 4 * size else np.float64
    vectors = np.frombuffer(b"".join(raw), kind).reshape(-1, size).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _child(leaf: int, number: np.ndarray) -> np.ndarray:
    """The names of the leaves that a leaf is split into."""
    mixed = (np.uint64(leaf & (1 << 64) - 1) ^ number.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ mixed >> np.uint64(32)) // np.uint64(_TREE) * np.uint64(_TREE) + np.uint64(leaf % _TREE)).view(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of their own precision, each in the root of every tree."""
    for batch in batches:
        column = batch.column("vector")
        ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        sizes = np.diff(ends)
        leaves = [_child(0, np.array([size]))[0] // _TREE * _TREE + np.arange(TREES) for size in sizes.tolist()]
        vectors = pa.array([values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copies"), pa.array(sizes, pa.int32()), vectors, pa.array(leaves, pa.list_(pa.int64()))], ["id", "copies", "size", "vector", "leaves"]
        )


_PLACED = "id long, copies long, size int, vector binary, leaves array<long>"


def _fit(key: tuple, rows: pa.Table, grown: int) -> pa.Table:
    """The tree that splits one leaf; none if it is one tight cluster."""
    leaf, size = key[0].as_py(), rows.column("size")[0].as_py()
    at = unit_vectors(rows.column("vector").to_pylist(), size) @ directions(grown, leaf % _TREE, size).T
    nodes = grow(at, SPILL / np.sqrt(size), max(LEAST, int(LEAF * rows.column("rate")[0].as_py() / 2)))
    return pa.table({"leaf": pa.array([leaf], pa.int64()), "nodes": pa.array([nodes.tobytes()], pa.binary())})


def _place(batches: Iterator[pa.RecordBatch], forest: dict[int, np.ndarray], grown: int) -> Iterator[pa.RecordBatch]:
    """Move each vector from the leaves that are split to their new leaves."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, raw, column = batch.column("size").to_numpy(), batch.column("vector").to_pylist(), batch.column("leaves")
        leaves = column.flatten().to_numpy()
        rows = np.repeat(np.arange(len(sizes)), np.diff(column.offsets.to_numpy()))
        order = np.argsort(leaves, kind="stable")
        found = []
        for own in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
            leaf = int(leaves[own[0]])
            if leaf not in forest:
                # A root that no tree splits holds all its pairs: one such leaf is enough.
                if grown or leaf % _TREE == 0:
                    found.append((rows[own], leaves[own]))
                continue
            size = int(sizes[rows[own[0]]])
            at = unit_vectors([raw[i] for i in rows[own]], size) @ directions(grown, leaf % _TREE, size).T
            which, number = leaves_of(at, forest[leaf], SPILL / np.sqrt(size))
            found.append((rows[own][which], _child(leaf, number)))
        rows, leaves = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((leaves, rows))
        ends = np.searchsorted(rows[order], np.arange(len(sizes) + 1))
        placed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaves[order]))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "copies", "size", "vector")), placed], ["id", "copies", "size", "vector", "leaves"])


def plant(vectors: DataFrame) -> DataFrame:
    """Each of ``vectors(id, copies, vector)`` with the leaves that it stands in.

    A round reads the sizes of leaves and the trees that split them, which
    hold numbers only for each split, not a direction.
    """
    placed, tried, grown = stored(vectors.mapInArrow(_pack, _PLACED), "vectors_placed"), set(), 0
    while True:
        each = placed.select("id", "size", "vector", F.explode("leaves").alias("leaf"))
        large = each.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > LEAF).collect()
        large = [(r["leaf"], min(1.0, FITTED / r["n"])) for r in large if r["leaf"] not in tried]
        if not large and grown:
            return placed
        rates = placed.sparkSession.createDataFrame(large, "leaf long, rate double")
        chance = F.pmod(F.xxhash64("id", "leaf"), F.lit(1 << 30)) / float(1 << 30)
        some = each.join(F.broadcast(rates), "leaf").where(chance < F.col("rate"))
        forest = {r["leaf"]: np.frombuffer(r["nodes"]).reshape(-1, 4) for r in some.groupBy("leaf").applyInArrow(lambda k, t: _fit(k, t, grown), "leaf long, nodes binary").collect()}
        tried |= {leaf for leaf, _ in large}
        forest = {leaf: nodes for leaf, nodes in forest.items() if len(nodes)}
        placed = stored(placed.mapInArrow(lambda b: _place(b, forest, grown), _PLACED), "vectors_placed")
        grown += 1


def _near_pairs(a: np.ndarray, b: np.ndarray, earlier: tuple[np.ndarray, np.ndarray], same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with a cosine of ``threshold`` or more that share no leaf of ``earlier``."""
    near = a @ b.T >= threshold
    i, j = np.nonzero(np.triu(near, 1) if same else near)
    # Close vectors mostly share the first of their earlier leaves, so few pairs go through all of them.
    for column in earlier[0].T:
        own = column[i]
        met = (own >= 0) & (earlier[1][j] == own[:, None]).any(1) if len(i) else np.zeros(0, bool)
        i, j = i[~met], j[~met]
    return i, j


def _compare(shard: pa.Table, threshold: float) -> pa.Table:
    """Link counts of the vectors in each leaf, or across two blocks of it, and links that join them.

    Rows ``u = v`` hold a count in ``n``; other rows are links.
    """
    keys = [shard.column(c).to_numpy() for c in ("leaf", "low", "high", "block")]
    order = np.lexsort(keys[::-1])
    keys = [x[order] for x in keys]
    new = np.zeros(len(order), bool)
    for key in keys[:-1]:
        new[1:] |= key[1:] != key[:-1]
    ids, copies, sizes = (shard.column(c).to_numpy()[order] for c in ("id", "copies", "size"))
    raw, before = shard.column("vector").combine_chunks(), shard.column("earlier").combine_chunks()
    found = [np.zeros((0, 3), np.int64)]
    for start, end in zip(*(lambda x: (x[:-1], x[1:]))([0, *np.flatnonzero(new), len(order)]), strict=True):
        if end - start < 2:
            continue
        rows = pa.array(order[start:end])
        vectors, lists = unit_vectors(raw.take(rows).to_pylist(), int(sizes[start])), before.take(rows)
        many = np.diff(lists.offsets.to_numpy())
        # Names of leaves as small numbers; -1 fills the rows up.
        earlier = np.full((end - start, max(1, many.max())), -1, np.int32)
        earlier[np.arange(earlier.shape[1]) < many[:, None]] = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        same = keys[1][start] == keys[2][start]
        middle = 0 if same else int(np.searchsorted(keys[3][start:end], keys[2][start]))
        first = slice(0, None if same else middle)
        i, j = _near_pairs(vectors[first], vectors[middle:], (earlier[first], earlier[middle:]), same, threshold)
        if not len(i):
            continue
        j = j + middle
        n = np.bincount(i, copies[start:end][j], end - start) + np.bincount(j, copies[start:end][i], end - start)
        names, last = np.arange(end - start), None
        while last is None or (names != last).any():
            last = names.copy()
            np.minimum.at(names, i, last[j])
            np.minimum.at(names, j, names[i])
            names = names[names]
        own, counted, joined = ids[start:end], np.flatnonzero(n), np.flatnonzero(names != np.arange(end - start))
        found.append(np.stack([own[counted], own[counted], n[counted].astype(np.int64)], 1))
        found.append(np.stack([own[joined], own[names[joined]], np.zeros(len(joined), np.int64)], 1))
    u, v, amount = np.concatenate(found).T
    return pa.table({"u": u, "v": v, "n": amount})


def near_vectors(rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link the vectors of ``rows(vec_id, embedding)`` with a cosine of ``threshold`` or more.

    Returns ``vec_id, n_links, component_id, kept`` for each row: the number
    of other vectors linked directly, the smallest vec_id reachable by links,
    and whether that is the row's own. Vectors that are null, empty, all zero
    or hold a null or non-finite component are linked with nothing, and
    vectors are compared with others of their length. Repeated rows are
    linked with each other and share their vec_id. A null vec_id stays null.
    """
    ids, vector = F.col("vec_id").cast("long"), F.col("embedding")
    if "float" not in rows.schema["embedding"].dataType.simpleString():
        vector = vector.cast("array<double>")
    usable = F.exists(vector, lambda x: x != 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(ids.alias("id"), F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    # Equal vectors are placed once, however often they occur.
    whole = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    whole = stored(whole.select(F.col("least").alias("id"), "copies", "vector").where("id is not null"), "vectors")
    result = rows.join(whole.select("vector", F.col("id").alias("least"), "copies"), "vector", "left").select("id", "least", "copies")

    placed = plant(whole).select("*", F.explode("leaves").alias("leaf"))
    full = placed.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("leaf", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(full, "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Leaves that come before this one; a pair that shares one of them is counted there.
    earlier = F.filter("leaves", lambda x: x < F.col("leaf")).alias("earlier")
    placed = placed.select("id", "copies", "size", "vector", earlier, "block", "leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    shards = max(1, whole.count() * TREES * 2 // SHARD_ROWS)
    shard = F.pmod(F.xxhash64("leaf", "low", "high"), F.lit(shards))
    found = stored(placed.groupBy(shard.alias("shard")).applyInArrow(lambda t: _compare(t, threshold), "u long, v long, n long"), "vector_links")

    counts = found.where("u = v").groupBy(F.col("u").alias("least")).agg(F.sum("n").alias("n"))
    named = connected_components(found.where("u != v").select("u", "v")).withColumnRenamed("node", "least")
    result = result.join(counts.join(named, "least", "full"), "least", "left")
    component = F.coalesce("component", "least", "id")
    links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("n", F.lit(0))
    return result.select(F.col("id").alias("vec_id"), links.cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
