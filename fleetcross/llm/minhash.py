"""Near-duplicate documents by MinHash banding with exact confirmation.

Documents are compared by their sets of word shingles. Universal hash minima
make a signature for each set; documents whose signatures agree in all rows of
a band meet as candidates, the signature screens them, and the full sets
decide. Equal sets are combined first, so a text that occurs a million times
is compared once.

Candidates are confirmed in two passes, so that large groups of near copies
do not have to be listed as pairs. First each document is compared with the
first document of its bands. Then only bands that still hold several
components are searched fully, in blocks of bounded size, and a task returns
no more links than join what was separate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.llm.components import connected_components
from fleetcross.llm.tables import stored
from fleetcross.llm.textblocks import FOLDED_BYTE_VALUES, _mixed, shingle_hashes, slices, span_hashes, text_bytes, word_spans

BANDS, ROWS = 24, 4  # a pair of similarity 0.8 shares no band once in 300,000
BLOCK = 1024  # documents of a band that one task compares with each other or with another block
BROADCAST_IDS = 2_000_000  # 16 MB of ids
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Minima of the universal hash functions over each non-empty run of ``hashes`` that starts at ``first``."""
    keys, out = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((len(first), len(_FACTORS)), np.uint32)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[:, k] = np.minimum.reduceat(keys * factor + shift, first)
    return out


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; the last five bits are the band's number."""
    keys = np.zeros((len(signature), BANDS), np.uint64)
    for row in range(ROWS):
        keys = _mixed(keys + signature[:, row::ROWS])
    return (keys & ~np.uint64(31) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    hashes, begin = shingle_hashes(span_hashes(data, starts, ends, FOLDED_BYTE_VALUES), first, words)
    return [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)]


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        sets = _sets(batch, words)
        sizes = np.array([len(x) for x in sets], np.int64)
        full = sizes > 0
        first, sums, keys = np.cumsum(sizes) - sizes, np.zeros((2, len(sets)), np.uint64), [None] * len(sets)
        if full.any():
            hashes = np.concatenate(sets)
            sums[0, full] = np.add.reduceat(_mixed(hashes), first[full])
            sums[1, full] = np.add.reduceat(_mixed(~hashes), first[full])
            for i, row in zip(np.flatnonzero(full), _band_keys(signatures(hashes, first[full])), strict=True):
                keys[i] = row
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _with_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        sets = pa.array([x.tobytes() for x in _sets(batch, words)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])


def _confirmed(group: pa.Table, percent: int) -> pa.Table:
    """Links of one group that join different components, checked on the full sets.

    With rows of two sides, only pairs across are compared. A pair that also
    shares an earlier band is left to that band.
    """
    group = group.combine_chunks()
    ids, sides, names = (group.column(c).to_numpy() for c in ("id", "side", "component"))
    order = np.argsort(sides, kind="stable")
    ids, sides, names = ids[order], sides[order], names[order]
    raw = group.column("shingles").to_pylist()
    sets = [np.frombuffer(raw[i], np.uint64) for i in order]
    sizes = np.array([len(x) for x in sets])
    begin, every = np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(sets)
    signed = signatures(every, begin[:-1])
    distinct, every = np.unique(every, return_inverse=True)
    share, n = percent / 100, signed.shape[1]
    least = n * share - 5 * np.sqrt(n * share * (1 - share))
    earlier = int(group.column("band")[0].as_py()) * ROWS
    _, names = np.unique(names, return_inverse=True)
    across = np.searchsorted(sides, sides[0], "right")
    present, links = np.zeros(len(distinct), bool), []
    for i in range(across if across < len(ids) else len(ids) - 1):
        start = max(i + 1, across if across < len(ids) else 0)
        near = (sizes[start:] * 100 >= percent * sizes[i]) & (sizes[i] * 100 >= percent * sizes[start:]) & (names[start:] != names[i])
        others = start + np.flatnonzero(near)
        others = others[(signed[others] == signed[i]).sum(1) >= least]
        if earlier and len(others):
            met = (signed[others, :earlier] == signed[i, :earlier]).reshape(len(others), -1, ROWS)
            others = others[~met.all(2).any(1)]
        if not len(others):
            continue
        present[every[begin[i] : begin[i + 1]]] = True
        shared = np.array([np.count_nonzero(present[every[begin[j] : begin[j + 1]]]) for j in others])
        present[every[begin[i] : begin[i + 1]]] = False
        for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
            if names[j] != names[i]:
                links.append((ids[i], ids[j]))
                names[names == names[j]] = names[i]
    u, v = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"u": u, "v": v})


def _links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links within ``groups(id, component, band, side, *keys)``."""
    keys = [c for c in groups.columns if c not in ("id", "component", "band", "side")]
    return groups.join(sets, "id").groupBy(*keys).applyInArrow(lambda t: _confirmed(t, percent), "u long, v long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer than ``words`` words is one shingle; a null, empty or blank text has
    none and is linked with nothing. Returns ``doc_id, n_shingles,
    component_id, kept`` for each row of ``docs``: component_id is the
    smallest doc_id reachable by links, and kept marks the document that has
    it. Rows that share a doc_id count as one document. A row without doc_id
    gets the component of an equal set, or null and kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = stored(
        texts.mapInArrow(lambda b: _sign(b, words), "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "signatures",
    )
    same = ["n_shingles", "set_a", "set_b"]
    first = stored(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands")), "distinct_sets")

    members = first.where("id is not null").select("id", F.explode("bands").alias("key"))
    least = members.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(least, "key"), "candidates")
    wanted = members.select("id").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    sets = stored(texts.join(wanted, "id").mapInArrow(lambda b: _with_sets(b, words), "id long, shingles binary").where("length(shingles) > 0").dropDuplicates(["id"]), "shingles")

    pairs = members.where("id != hub").groupBy("id", "hub").agg(F.max("n").alias("n"))
    pairs = pairs.withColumn("part", F.pmod(F.hash("id"), F.ceil(F.col("n") / BLOCK).cast("int")))
    near = pairs.select("id", F.col("id").alias("component"), F.lit(0).alias("band"), F.lit(1).alias("side"), "hub", "part")
    hubs = pairs.select("hub", "part").distinct().select(F.col("hub").alias("id"), F.col("hub").alias("component"), F.lit(0).alias("band"), F.lit(0).alias("side"), "hub", "part")
    links = stored(_links(hubs.union(near), sets, percent), "hub_links")

    named = connected_components(links)
    members = members.select("id", "key").join(named.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = members.join(mixed.select("key", blocks.alias("blocks")), "key").withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = members.select("id", "component", F.col("key").bitwiseAND(31).cast("int").alias("band"), F.col("block").alias("side"), "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = links.union(stored(_links(groups, sets, percent), "band_links"))

    named = connected_components(links)
    chosen = first.join(named.withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    alone = signed.where("n_shingles = 0").select(F.col("id").alias("doc_id"), "n_shingles", F.col("id").alias("component_id"))
    found = signed.where("n_shingles > 0").join(chosen, same).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
    return alone.union(found).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
