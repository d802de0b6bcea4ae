"""Reconciling the type register with the fuel register.

The yearly factor is the fuel register's national total over the type
register's; type counts are scaled by it and rounded half to even. The factor
table has one row per year, a size fixed by the calendar rather than by the
data, so it is broadcast to every type count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.functions.columns import ratio, round_half_even, strict_sum
from fleetcross.operators.relational import left_join_null_safe


def yearly_correction_factor(fuel_totals: DataFrame, type_counts: DataFrame) -> DataFrame:
    """factor = national fuel total / national type total, per year of the fuel totals."""
    fuel_year = fuel_totals.groupBy("year").agg(strict_sum("qty").alias("fuel_total"))
    type_year = type_counts.groupBy("year").agg(strict_sum("qty").alias("type_total"))
    joined = left_join_null_safe(fuel_year, type_year, ["year"])
    return joined.select("year", ratio("fuel_total", "type_total").alias("factor"))


def join_year_lookup(type_counts: DataFrame, factor: DataFrame) -> DataFrame:
    """Every type count with its year's factor (NULL when the year has none)."""
    return left_join_null_safe(type_counts, F.broadcast(factor), ["year"]).select(
        "year", "state", "vehicle_type", "qty", "factor"
    )


def rescale_type_counts(type_counts: DataFrame, factor: DataFrame) -> DataFrame:
    """Corrected counts C = round_half_even(qty * factor)."""
    j = join_year_lookup(type_counts, factor)
    return j.select(
        "year", "state", "vehicle_type",
        round_half_even(F.col("qty") * F.col("factor")).alias("qty"),
    )


def rounding_report(type_counts: DataFrame, factor: DataFrame) -> DataFrame:
    """Each scaled type count before and after rounding half to even."""
    j = join_year_lookup(type_counts, factor)
    scaled = F.col("qty") * F.col("factor")
    return j.select(
        "year", "state", "vehicle_type",
        scaled.alias("scaled"),
        round_half_even(scaled).alias("rounded"),
    )
