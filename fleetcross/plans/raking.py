"""Raking a type-by-fuel table to both registers' margins.

For every cell with a car row, the 20 allowed (type, fuel class) pairs start
at 1 and are balanced by iterative proportional fitting: each sweep scales
every type's pairs to the type's corrected count, then every class's pairs
to the class's fuel total (rescaled so both margins sum to the same number of
vehicles). It stops at the first sweep after which every type and class sum
is within a relative tolerance of its margin, or after a sweep limit.

The margins are assembled with Spark (one wide row per cell). The sweeps are
arithmetic on 20 numbers per cell with a data-dependent stopping point, which
built-in column functions cannot express, so they run in ``mapInPandas``:
each task rakes its own cells, all of a batch at once with numpy, and cells
never need to meet, so there is no shuffle for this step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcross.functions import vocab
from fleetcross.operators.relational import left_join_null_safe, pivot_single

CELL = ["year", "state"]
PAIRS = vocab.TYPE_FUEL_PAIRS
TYPES = list(vocab.MODELLED_TYPES)
CLASSES = list(vocab.FUEL_CLASSES)
# Membership of each pair in its type (20 x 10) and in its class (20 x 6).
TYPE_OF_PAIR = np.array([[1.0 if t == pt else 0.0 for t in TYPES] for pt, _ in PAIRS])
CLASS_OF_PAIR = np.array([[1.0 if c == pc else 0.0 for c in CLASSES] for _, pc in PAIRS])

OUTPUT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("fuel", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
])


def _t(t: str) -> str:
    return f"m_{vocab.type_label(t)}"


def _c(c: str) -> str:
    return f"k_{vocab.FUEL_CLASS_COLUMN[c]}"


def cell_margins(corrected: DataFrame, fuel_totals: DataFrame) -> DataFrame:
    """Per cell with a car row: ten type margins and six rescaled class margins.

    An absent type or class is 0. Cells with an unknown type count, or whose
    type or class margins sum to 0, are left out.
    """
    vt = F.col("vehicle_type")
    aggs = [(F.count(F.when(vt == vocab.AUTOMOVEL, F.lit(1))) > 0).alias("__has_car"),
            F.count(F.when(vt.isin(TYPES) & F.col("qty").isNull(), F.lit(1))).alias("__unknown")]
    aggs += [F.coalesce(F.max(F.when(vt == t, F.col("qty"))), F.lit(0.0)).alias(_t(t)) for t in TYPES]
    types = corrected.groupBy(*CELL).agg(*aggs).where(F.col("__has_car") & (F.col("__unknown") == 0))
    wide = left_join_null_safe(types, pivot_single(fuel_totals), CELL)
    type_sum = sum((F.col(_t(t)) for t in TYPES), F.lit(0.0))
    class_sum = sum(
        (F.coalesce(F.col(vocab.FUEL_CLASS_COLUMN[c]), F.lit(0.0)) for c in CLASSES), F.lit(0.0)
    )
    with_sums = wide.withColumns({"__type_sum": type_sum, "__class_sum": class_sum})
    scale = F.col("__type_sum") / F.col("__class_sum")
    return with_sums.where((F.col("__type_sum") != 0) & (F.col("__class_sum") != 0)).select(
        *CELL,
        *[_t(t) for t in TYPES],
        *[(F.coalesce(F.col(vocab.FUEL_CLASS_COLUMN[c]), F.lit(0.0)) * scale).alias(_c(c))
          for c in CLASSES],
    )


def _scale_to(x: np.ndarray, membership: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Scale each group's entries so the group sums to its margin (a zero sum stays 0)."""
    sums = x @ membership
    with np.errstate(divide="ignore", invalid="ignore"):
        factor = np.where(sums != 0, margins / sums, 1.0)
    return x * (factor @ membership.T)


def _within(x: np.ndarray, membership: np.ndarray, margins: np.ndarray, tol: float) -> np.ndarray:
    return (np.abs(x @ membership - margins) <= tol * np.abs(margins)).all(axis=1)


def rake(type_margins: np.ndarray, class_margins: np.ndarray, max_sweeps: int, tol: float):
    """IPF for many cells at once; returns (pairs per cell, converged per cell)."""
    x = np.ones((type_margins.shape[0], len(PAIRS)))
    done = np.zeros(type_margins.shape[0], dtype=bool)
    for _ in range(max_sweeps):
        active = ~done
        if not active.any():
            break
        xa = _scale_to(x[active], TYPE_OF_PAIR, type_margins[active])
        xa = _scale_to(xa, CLASS_OF_PAIR, class_margins[active])
        x[active] = xa
        ok = _within(xa, TYPE_OF_PAIR, type_margins[active], tol) & _within(
            xa, CLASS_OF_PAIR, class_margins[active], tol
        )
        done[np.flatnonzero(active)[ok]] = True
    return x, done


def _rake_batches(max_sweeps: int, tol: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            tm = b[[_t(t) for t in TYPES]].to_numpy(dtype=float)
            cm = b[[_c(c) for c in CLASSES]].to_numpy(dtype=float)
            x, done = rake(tm, cm, max_sweeps, tol)
            n = len(b)
            yield pd.DataFrame({
                "year": np.repeat(b["year"].to_numpy(), len(PAIRS)),
                "state": np.repeat(b["state"].to_numpy(), len(PAIRS)),
                "vehicle_type": np.tile([p[0] for p in PAIRS], n),
                "fuel": np.tile([p[1] for p in PAIRS], n),
                "qty": x.reshape(-1),
                "converged": np.repeat(done, len(PAIRS)),
            })

    return run


def rake_fleet_to_margins(
    corrected: DataFrame, fuel_totals: DataFrame, max_sweeps: int = 1000, tol: float = 1e-9
) -> DataFrame:
    """Raked (type, fuel) counts per cell, with whether the sweeps converged."""
    margins = cell_margins(corrected, fuel_totals)
    return margins.mapInPandas(_rake_batches(max_sweeps, tol), OUTPUT)
