"""Reports over the registers and the fleet estimate.

All inputs are the small per-cell tables (fuel totals, type counts, factor,
fleet) except the municipality reports, which read fuel lines. Those group by
(year, state, municipality) first, with partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions import vocab
from fleetcross.functions.columns import fuel_class, known_state, ratio, strict_sum, strict_sum_if
from fleetcross.operators.relational import left_join_null_safe

CELL = ["year", "state"]


def _cell_sides(fuel_totals: DataFrame, type_counts: DataFrame) -> DataFrame:
    """One row per cell in either table with each side's presence and strict total."""
    fuel = fuel_totals.select(*CELL, F.lit("F").alias("side"), "qty")
    types = type_counts.select(*CELL, F.lit("T").alias("side"), "qty")
    side = F.col("side")
    return fuel.unionByName(types).groupBy(*CELL).agg(
        (F.count(F.when(side == "F", F.lit(1))) > 0).alias("has_fuel"),
        (F.count(F.when(side == "T", F.lit(1))) > 0).alias("has_type"),
        strict_sum_if(side == "F", F.col("qty")).alias("fuel_vehicles"),
        strict_sum_if(side == "T", F.col("qty")).alias("type_vehicles"),
    )


def register_reconciliation_by_state(
    fuel_totals: DataFrame, type_counts: DataFrame, factor: DataFrame
) -> DataFrame:
    """Per cell: both registers' vehicles, their ratio and the year's national factor."""
    cells = _cell_sides(fuel_totals, type_counts)
    with_factor = left_join_null_safe(cells, F.broadcast(factor), ["year"])
    return with_factor.select(
        *CELL,
        "fuel_vehicles",
        "type_vehicles",
        ratio("fuel_vehicles", "type_vehicles").alias("ratio"),
        F.col("factor").alias("national_factor"),
    )


def register_gap_report(fuel_totals: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Cells present in exactly one register, with that side's vehicles."""
    cells = _cell_sides(fuel_totals, type_counts)
    one_side = cells.where(F.col("has_fuel") != F.col("has_type"))
    return one_side.select(
        *CELL,
        F.when(F.col("has_fuel"), F.lit("fuel_only")).otherwise(F.lit("type_only")).alias("side"),
        F.when(F.col("has_fuel"), F.col("fuel_vehicles"))
        .otherwise(F.col("type_vehicles"))
        .alias("vehicles"),
    )


def year_void_report(
    fuel_totals: DataFrame, type_counts: DataFrame, factor: DataFrame
) -> DataFrame:
    """Per year: the totals behind the factor and why the year's estimate is void."""
    fuel = fuel_totals.select("year", F.lit("F").alias("side"), "qty")
    types = type_counts.select("year", F.lit("T").alias("side"), "qty")
    side = F.col("side")
    years = fuel.unionByName(types).groupBy("year").agg(
        strict_sum_if(side == "F", F.col("qty")).alias("fuel_total"),
        strict_sum_if(side == "T", F.col("qty")).alias("type_total"),
        F.count(F.when((side == "T") & F.col("qty").isNull(), F.lit(1))).alias("null_type_counts"),
        (F.count(F.when(side == "F", F.lit(1))) > 0).alias("has_fuel"),
        (F.count(F.when(side == "T", F.lit(1))) > 0).alias("has_type"),
    )
    j = left_join_null_safe(years, F.broadcast(factor), ["year"])
    reason = (
        F.when(~F.col("has_fuel"), F.lit("no_fuel"))
        .when(F.col("null_type_counts") > 0, F.lit("null_type_count"))
        .when(~F.col("has_type"), F.lit("no_types"))
        .when(F.col("type_total") == 0, F.lit("zero_types"))
    )
    return j.select(
        "year", "fuel_total", "type_total", "null_type_counts", "factor", reason.alias("reason")
    )


def fleet_balance_check(fleet: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per fleet (cell, type): allocated fuels against the corrected count, and the gap."""
    allocated = fleet.groupBy("year", "state", "vehicle_type").agg(
        strict_sum("qty").alias("allocated")
    )
    corr = corrected.select(
        "year",
        "state",
        F.lower(F.regexp_replace("vehicle_type", " ", "")).alias("vehicle_type"),
        F.col("qty").alias("corrected"),
    )
    j = left_join_null_safe(allocated, corr, ["year", "state", "vehicle_type"])
    gap = F.col("allocated") - F.col("corrected")
    return j.select(
        "year", "state", "vehicle_type", "allocated", "corrected",
        gap.alias("gap"), (gap == 0).alias("balanced"),
    )


def electric_share_of_fleet(fleet: DataFrame, corrected: DataFrame) -> DataFrame:
    """Electric vehicles of each light type over its corrected count; unknown where either is, or none are counted."""
    electric = fleet.where(F.col("fuel") == "eletrico").select(*CELL, "vehicle_type", F.col("qty").alias("electric"))
    counts = corrected.select(*CELL, F.lower("vehicle_type").alias("vehicle_type"), F.col("qty").alias("corrected"))
    j = left_join_null_safe(electric, counts, [*CELL, "vehicle_type"])
    return j.select(*CELL, "vehicle_type", "electric", "corrected", ratio(F.col("electric"), F.col("corrected")).alias("share"))


def negative_allocation_report(fleet: DataFrame, fuel_wide: DataFrame) -> DataFrame:
    """Every negative fleet count with its cell's fuel totals."""
    negative = fleet.where(F.col("qty") < 0)
    j = left_join_null_safe(negative, fuel_wide, CELL)
    return j.select(
        "year", "state", "vehicle_type", "fuel", "qty",
        "diesel", "flex", "alcool", "gnv", "eletrico",
    )


def fuel_mix_by_municipality(lines: DataFrame) -> DataFrame:
    """Vehicles per (year, state, municipality, fuel class); NULL keys are groups."""
    kept = lines.where(known_state("state")).select(
        "year", "state", "municipality", fuel_class("fuel").alias("fuel"), "qty"
    )
    return kept.groupBy("year", "state", "municipality", "fuel").agg(strict_sum("qty").alias("qty"))


def type_mix_by_municipality(type_lines: DataFrame) -> DataFrame:
    """Vehicles per (year, state, municipality, vehicle type) from municipality-level workbooks.

    The type-side twin of ``fuel_mix_by_municipality``: placeholder states are
    dropped, NULL keys are groups, one unreadable count voids its group, and
    every vehicle type is kept, modelled or not.
    """
    kept = type_lines.where(known_state("state"))
    return kept.groupBy("year", "state", "municipality", "vehicle_type").agg(
        strict_sum("qty").alias("qty")
    )


def municipal_fleet(mix: DataFrame) -> DataFrame:
    """Vehicles per (year, state, municipality) over classified fuels, NULL counts skipped."""
    kept = mix.where(
        F.col("fuel").isNotNull()
        & F.col("year").isNotNull()
        & F.col("state").isNotNull()
        & F.col("municipality").isNotNull()
    )
    return kept.groupBy("year", "state", "municipality").agg(F.sum("qty").alias("vehicles"))


def top_municipalities_by_fleet(mix: DataFrame, k: int = 10) -> DataFrame:
    """The k municipalities with most vehicles in each (year, state)."""
    fleet = municipal_fleet(mix)
    # Spark keeps only the first k rows of each group before the shuffle.
    order = Window.partitionBy("year", "state").orderBy(F.col("vehicles").desc_nulls_last(), "municipality")
    ranked = fleet.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", "state", F.col("rank").cast("int"), "municipality", "vehicles")


def approx_municipal_fleet_quantiles(mix: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of municipality fleet per (year, state).

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    partial sketches combine across tasks; its rank error is at most n/accuracy.
    """
    fleet = municipal_fleet(mix)
    q = F.percentile_approx("vehicles", [0.5, 0.9], accuracy)
    return fleet.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("year", "state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_municipalities(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct municipality names per (year, state)."""
    kept = lines.where(
        F.col("year").isNotNull() & F.col("state").isNotNull() & F.col("municipality").isNotNull()
    )
    return kept.groupBy("year", "state").agg(
        F.approx_count_distinct("municipality", rsd).cast("double").alias("estimate")
    )


def municipality_count_by_state(fuel_lines: DataFrame, type_lines: DataFrame) -> DataFrame:
    """Exact distinct municipality names per (register, year, state)."""
    both = fuel_lines.select(
        F.lit("combustivel").alias("register"), "year", "state", "municipality"
    ).unionByName(
        type_lines.select(F.lit("tipo").alias("register"), "year", "state", "municipality")
    )
    named = both.where(F.col("municipality").isNotNull())
    # Deduplicate first: one shuffle spread over the names, then a count per group.
    distinct = named.distinct()
    return distinct.groupBy("register", "year", "state").agg(
        F.count(F.lit(1)).alias("municipalities")
    )


def electric_fleet_growth(fuel_totals: DataFrame) -> DataFrame:
    """Electric vehicles per (state, year) with the change from the previous year present."""
    electric = fuel_totals.where(F.col("fuel") == vocab.ELETRICO).select(
        "state", "year", F.col("qty").alias("electric")
    )
    w = Window.partitionBy("state").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.lag("electric").over(w)
    return electric.select(
        "state", "year", "electric",
        prev_year.alias("prev_year"), prev.alias("prev_electric"),
        (F.col("electric") - prev).alias("change"),
    )


def type_register_year_over_year(type_counts: DataFrame) -> DataFrame:
    """Type counts against the previous year present for the same state and type."""
    rows = type_counts.where(F.col("year").isNotNull())
    w = Window.partitionBy("state", "vehicle_type").orderBy("year")
    prev = F.lag("qty").over(w)
    growth = ratio(F.col("qty"), prev) - F.lit(1.0)
    return rows.select(
        "year", "state", "vehicle_type", "qty", prev.alias("prev_qty"), growth.alias("growth")
    )


def state_fleet_ranking(fleet: DataFrame) -> DataFrame:
    """States of each year ranked by estimated vehicles, with their share of the year."""
    cells = fleet.where(F.col("year").isNotNull() & F.col("state").isNotNull())
    per_state = cells.groupBy("year", "state").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("vehicles"),
        F.count(F.when(F.col("qty").isNull(), F.lit(1))).alias("missing"),
    )
    by_year = Window.partitionBy("year")
    ranked = Window.partitionBy("year").orderBy(F.col("vehicles").desc())
    return per_state.select(
        "year", "state", "vehicles", "missing",
        F.rank().over(ranked).cast("int").alias("rank"),
        ratio(F.col("vehicles"), F.sum("vehicles").over(by_year)).alias("share"),
    )


def fleet_national_rollup(fleet: DataFrame) -> DataFrame:
    """Detail rows with state, type-and-fuel and year subtotals, in one grouping-sets pass."""
    dims = ["year", "state", "vehicle_type", "fuel"]
    sets = [
        ["year", "state", "vehicle_type", "fuel"],
        ["year", "state"],
        ["year", "vehicle_type", "fuel"],
        ["year"],
    ]
    agg = fleet.groupingSets(sets, *dims).agg(
        strict_sum("qty").alias("qty"),
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("known"),
        F.grouping_id(*dims).alias("__gid"),
    )
    gid = F.col("__gid")
    # grouping_id bits, most significant first: year, state, vehicle_type, fuel.
    level = (
        F.when(gid == 0, F.lit("detail"))
        .when(gid == 3, F.lit("state"))
        .when(gid == 4, F.lit("type_fuel"))
        .when(gid == 7, F.lit("year"))
    )
    return agg.select(level.alias("level"), *dims, "qty", "known")
