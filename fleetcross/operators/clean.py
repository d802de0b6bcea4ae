"""Cleaning of the ingested registers.

``classify_fuel_totals`` turns fuel lines into totals per (year, state, fuel
class); ``drop_unknown_states`` removes placeholder states from type counts.
Both keep a NULL state, as excluding a label must not exclude rows that have
no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.functions.columns import fuel_class, known_state, strict_sum
from fleetcross.operators.relational import computed


def filter_exclusion(lines: DataFrame) -> DataFrame:
    """Fuel lines without those whose state is a placeholder label (NULL kept)."""
    return lines.where(known_state("state"))


def classify_fuel_totals(lines: DataFrame) -> DataFrame:
    """Vehicles per (year, state, fuel class), without rows holding any NULL.

    Lines with no year, no state or no class can only form groups that the
    final NULL drop removes, so they are filtered before the shuffle; a group
    with an unreadable count still sums to NULL and is dropped afterwards.
    """
    classified = computed(lines.select("year", "state", fuel_class("fuel").alias("fuel"), "qty"))
    kept = classified.where(
        F.col("year").isNotNull()
        & F.col("state").isNotNull()
        & F.col("fuel").isNotNull()
        & known_state("state")
    )
    totals = kept.groupBy("year", "state", "fuel").agg(strict_sum("qty").alias("qty"))
    return totals.where(F.col("qty").isNotNull())


def drop_unknown_states(type_counts: DataFrame) -> DataFrame:
    """Type counts without placeholder states; NULL states stay."""
    return type_counts.where(known_state("state"))
