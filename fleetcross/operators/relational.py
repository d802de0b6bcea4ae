"""Relational building blocks with the registers' NULL rules.

* ``left_join_null_safe``: left outer equi-join where NULL keys match NULL.
* ``grouped_strict_sum``: per-group total that is unknown when any input is.
* ``share_of_group``: a value over its cell's total, via a window.
* ``pivot_single`` / ``unpivot_columns``: long to wide and back, declared values.
* ``global_positions``: 1-based positions in a total order, computed without
  funnelling the rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions import vocab
from fleetcross.functions.columns import fuel_class, ratio, strict_sum

CELL = ("year", "state")


def computed(df: DataFrame) -> DataFrame:
    """The same rows, with every column worked out once before filters that follow.

    Spark moves a filter on a derived column below its definition and works the
    column out again for each mention; it leaves a filter on generated rows in place.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` where equal values or two NULLs match; right keys dropped."""
    prefix = "__r_"
    renamed = right.select(
        *[F.col(c).alias(prefix + c) if c in keys else F.col(c) for c in right.columns]
    )
    cond = [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[prefix + k for k in keys])


def grouped_strict_sum(lines: DataFrame) -> DataFrame:
    """Vehicles and lines per (year, state, raw fuel label); one NULL count voids the total."""
    return lines.groupBy("year", "state", "fuel").agg(
        strict_sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def cell_share(value: str, keys: Sequence[str] = CELL) -> Column:
    """Value over the strict sum of the value across its group (NULL on a 0 sum)."""
    w = Window.partitionBy(*keys)
    x = F.col(value)
    total = F.when(F.count(x).over(w) == F.count(F.lit(1)).over(w), F.sum(x).over(w))
    return ratio(x, total)


def share_of_group(fuel_totals: DataFrame) -> DataFrame:
    """Each fuel class's share of its cell's registered vehicles.

    The window runs over fuel totals, at most six rows per cell, so no cell
    can be a hot partition however large the registers grow.
    """
    return fuel_totals.select("year", "state", "fuel", "qty", cell_share("qty").alias("share"))


def pivot_single(fuel_totals: DataFrame) -> DataFrame:
    """One row per cell with one column per fuel class (NULL when the class is absent)."""
    classes = list(vocab.FUEL_CLASSES)
    wide = fuel_totals.groupBy("year", "state").pivot("fuel", classes).agg(F.first("qty"))
    return wide.select(
        "year", "state",
        *[F.col(f"`{c}`").cast("double").alias(vocab.FUEL_CLASS_COLUMN[c]) for c in classes],
    )


def unpivot_columns(
    wide: DataFrame, ids: Sequence[str], values: Sequence[str], name: str, value: str
) -> DataFrame:
    """Wide to long, one row per value column; NULL values are kept."""
    return wide.unpivot(list(ids), list(values), name, value)


def recode_categories(lines: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw fuel label with its fuel class (or NULL)."""
    labels = lines.where(F.col("fuel").isNotNull()).select("fuel").distinct()
    return labels.select("fuel", fuel_class("fuel").alias("fuel_class"))


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def global_positions(
    df: DataFrame, outer: Sequence[str], inner: Sequence[str], name: str = "pos"
) -> DataFrame:
    """Add 1-based positions in the order (outer..., inner...), ascending, NULL last.

    The order is split into groups of equal ``outer`` keys. Rows are numbered
    inside their group by a window partitioned on the group, which also gives
    each row its group's size. Sizes add up within each value of the first
    ``outer`` key, and one row per such value (a year) gives where it starts,
    so neither the rows nor the groups meet in one task. ``outer`` should be a
    key whose groups are bounded (a workbook, a cell). Both uses of the numbered rows
    sit above the same shuffle, which Spark reuses instead of recomputing
    the input. The offsets, one row per group, are broadcast, so that the rows are not shuffled again.
    """
    outer, inner = list(outer), list(inner)
    group = Window.partitionBy(*outer)
    within = group.orderBy(*[_asc(c) for c in inner])
    numbered = df.withColumns(
        {"__local": F.row_number().over(within), "__n": F.count(F.lit(1)).over(group)}
    )
    first = outer[0]
    groups = numbered.where(F.col("__local") == 1)
    earlier = (Window.unboundedPreceding, -1)
    totals = groups.groupBy(first).agg(F.sum("__n").alias("__total"))
    starts = totals.select(first, F.sum("__total").over(Window.orderBy(_asc(first)).rowsBetween(*earlier)).alias("__start"))
    inside = Window.partitionBy(first).orderBy(*[_asc(c) for c in outer]).rowsBetween(*earlier)
    offsets = left_join_null_safe(groups.select(*outer, F.sum("__n").over(inside).alias("__before")), starts, [first])
    offsets = offsets.select(*outer, (F.coalesce("__start", F.lit(0)) + F.coalesce("__before", F.lit(0))).alias("__offset"))
    joined = left_join_null_safe(numbered, F.broadcast(offsets), outer)
    return joined.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        "__local", "__n", "__offset"
    )
