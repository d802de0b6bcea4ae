"""Batches of similar length with the least padding.

A batch is padded to the upper bound of its length bucket. The bounds come
from the histogram of all lengths by dynamic programming, which finds the
cheapest of all choices; batches of a bucket then hold as many texts as the
token budget allows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetcross.llm.tables import broadcast_up_to, stored
from fleetcross.llm.tokens import token_counts

BUCKETS = 32
BUDGET = 1 << 20
MOST_OFFSETS = 4_000_000  # rows of 24 bytes that are broadcast; with more, rows are joined by shuffling
STEPS = 6  # lengths are binned to 2**STEPS steps in each power of two, so a padded text grows by under 2 %


def binned(lengths: np.ndarray) -> np.ndarray:
    """The smallest bin bound that holds each length; lengths up to ``2**(STEPS + 1)`` are their own bound."""
    step = np.int64(1) << np.maximum(0, np.frexp(np.maximum(lengths, 1))[1].astype(np.int64) - 1 - STEPS)
    return -(-lengths // step) * step


def best_bounds(bounds: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The ``buckets`` upper bounds, out of ascending ``bounds``, that pad ``counts`` texts least."""
    texts = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # Padding of a bucket is its bound times its texts, less their own lengths, which no choice changes.
    cost, choices = np.full(len(bounds) + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, len(bounds))):
        best, came = np.full(len(cost), np.inf), np.zeros(len(cost), int)
        best[0] = 0
        for j in range(1, len(cost)):
            paid = cost[:j] + bounds[j - 1] * (texts[j] - texts[:j])
            came[j] = int(np.argmin(paid))
            best[j] = paid[came[j]]
        cost = best
        choices.append(came)
    chosen, j = [], len(bounds)
    for came in reversed(choices):
        if j:
            chosen.append(int(bounds[j - 1]))
            j = came[j]
    return chosen[::-1]


_NUMBERS = [StructField(name, LongType()) for name in ("length", "bound", "part", "number")]


def _number(batches: Iterator[pa.RecordBatch], more: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows of (doc, length) with ``more`` added to each length, its bound, the partition, and how many rows with that bound come before in it."""
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        lengths = batch.column(1).to_numpy() + more
        bounds, which, counts = np.unique(binned(lengths), return_inverse=True, return_counts=True)
        order, number = np.argsort(which, kind="stable"), np.empty(len(which), np.int64)
        before = np.array([seen[x] for x in bounds.tolist()], np.int64)
        number[order] = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - before, counts)
        seen.update(dict(zip(bounds.tolist(), counts.tolist(), strict=True)))
        columns = [lengths, bounds[which], np.full(len(which), part), number]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc", *(x.name for x in _NUMBERS)])


def _offsets(counts: DataFrame) -> DataFrame:
    """``part, bound, before``: how many rows of a padded length come before those of ``counts(part, bound, padded_length, n)``."""
    here = Window.partitionBy("part", "padded_length")
    inside = F.sum("n").over(here.orderBy("bound").rowsBetween(Window.unboundedPreceding, -1))
    parts = counts.groupBy("padded_length", "part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("padded_length", "part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    counts = counts.select("part", "bound", "padded_length", F.coalesce(inside, F.lit(0)).alias("inside"))
    return counts.join(parts, ["padded_length", "part"]).select("part", "bound", (F.col("earlier") + F.col("inside")).alias("before"))


def pack_by_length(docs: DataFrame, length: Column, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc`` with ``length, padded_length, batch, place``.

    Rows of one (padded_length, batch) are a batch: padded, they take at most
    ``budget`` tokens, unless a single text is longer; such a text is a batch
    of its own. A null length counts as 0 and 0 is padded to 0. Repeated rows
    and rows of equal length get places of their own. The histogram that
    reaches the driver has at most 64 bins for each power of two.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(length, F.lit(0)).cast("long").alias("length"))
    return _packed(rows.mapInArrow(_number, StructType([rows.schema["doc"], *_NUMBERS])), buckets, budget)


def pack_by_tokens(docs: DataFrame, tokenizer: str, columns: list[str] | None = None, ends: int = 1, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """Like ``pack_by_length`` with the tokens of ``text`` and ``ends`` end tokens as the length; ``doc`` holds ``columns``, all by default."""
    return _packed(token_counts(docs, tokenizer, columns, lambda batches: _number(batches, ends), _NUMBERS), buckets, budget)


def _packed(rows: DataFrame, buckets: int, budget: int) -> DataFrame:
    """Batches of numbered ``rows``.

    They are stored once; a table of how many rows of each bound a partition
    holds then gives each row its place.
    """
    rows = stored(rows, "lengths")
    counts = stored(rows.groupBy("part", "bound").agg(F.count("*").alias("n")), "length_counts")
    histogram = sorted(counts.groupBy("bound").agg(F.sum("n")).collect())
    bounds = best_bounds(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets) if histogram else [0]
    padded = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        padded = F.when(F.col("bound") <= bound, F.lit(bound)).otherwise(padded)
    padded = padded.cast("long").alias("padded_length")
    offsets = stored(_offsets(counts.select("part", "bound", padded, "n")), "length_offsets")
    rows = rows.join(broadcast_up_to(MOST_OFFSETS, offsets), ["part", "bound"])
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    rows = rows.select("doc", "length", padded, (F.col("number") + F.col("before")).alias("number"))
    return rows.select("doc", "length", "padded_length", F.floor(F.col("number") / room).alias("batch"), (F.col("number") % room).alias("place"))
