"""Step-by-step allocation of fuels to vehicle types.

Each operator takes long tables (corrected counts C, non-electric counts R,
fuel totals) and returns the step's own table, so that every step can be run
and checked alone. The arithmetic lives in ``fleetcross.functions.formulas``
and is shared with the fused estimate in ``fleetcross.plans.fleet``.

After the register sums, every table here has at most 16 rows per cell, so
the per-cell groupings and windows below never meet a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions import formulas, vocab
from fleetcross.functions.columns import ratio
from fleetcross.operators.relational import left_join_null_safe, pivot_single

CELL = ["year", "state"]
TYPE_KEY = ["year", "state", "vehicle_type"]


def light_vehicle_shares(corrected: DataFrame) -> DataFrame:
    """Each light type's share of its cell's corrected light fleet."""
    light = corrected.where(F.col("vehicle_type").isin(list(vocab.LIGHT_TYPES)))
    w = Window.partitionBy(*CELL)
    x = F.col("qty")
    total = F.when(F.count(x).over(w) == F.count(F.lit(1)).over(w), F.sum(x).over(w))
    return light.select(*TYPE_KEY, ratio(x, total).alias("share"))


def electric_totals(fuel_totals: DataFrame) -> DataFrame:
    """The cell's electric and hybrid vehicles, one row per cell that has them."""
    return fuel_totals.where(F.col("fuel") == vocab.ELETRICO).select(
        *CELL, F.col("qty").alias("electric")
    )


def join_composite_key(
    corrected: DataFrame, shares: DataFrame, fuel_totals: DataFrame
) -> DataFrame:
    """Every corrected count with its light share and its cell's electric total."""
    with_share = left_join_null_safe(corrected, shares, TYPE_KEY)
    return left_join_null_safe(with_share, electric_totals(fuel_totals), CELL).select(
        *TYPE_KEY, "qty", "share", "electric"
    )


def deduct_electric(
    corrected: DataFrame, shares: DataFrame, fuel_totals: DataFrame
) -> DataFrame:
    """Non-electric counts R: light types lose their share of the cell's electric total."""
    j = join_composite_key(corrected, shares, fuel_totals)
    electric = F.coalesce(F.col("electric"), F.lit(0.0))
    return j.select(
        *TYPE_KEY,
        formulas.deduct_electric(F.col("qty"), F.col("share"), electric).alias("qty"),
    )


def _cell_values(
    non_electric: DataFrame, corrected: DataFrame | None, types: Sequence[str]
) -> DataFrame:
    """One row per cell having any of ``types``: presence, R and C per type."""
    rows = non_electric.where(F.col("vehicle_type").isin(list(types)))
    if corrected is not None:
        rows = left_join_null_safe(
            rows, corrected.withColumnRenamed("qty", "c"), TYPE_KEY
        )
    aggs = []
    for t in types:
        k = vocab.type_label(t)
        is_t = F.col("vehicle_type") == t
        aggs.append((F.count(F.when(is_t, F.lit(1))) > 0).alias(f"has_{k}"))
        aggs.append(F.max(F.when(is_t, F.col("qty"))).alias(f"r_{k}"))
        if corrected is not None:
            aggs.append(F.max(F.when(is_t, F.col("c"))).alias(f"c_{k}"))
    return rows.groupBy(*CELL).agg(*aggs)


def _with_fuels(cells: DataFrame, fuel_totals: DataFrame) -> DataFrame:
    return left_join_null_safe(cells, pivot_single(fuel_totals), CELL)


def _r(t: str) -> F.Column:
    return F.col(f"r_{vocab.type_label(t)}")


def _c(t: str) -> F.Column:
    return F.col(f"c_{vocab.type_label(t)}")


def _has(t: str) -> F.Column:
    return F.col(f"has_{vocab.type_label(t)}")


def _car_utility_sum() -> F.Column:
    return formulas.present_sum(
        [(_has(vocab.AUTOMOVEL), _r(vocab.AUTOMOVEL)), (_has(vocab.UTILITARIO), _r(vocab.UTILITARIO))]
    )


def allocate_utility(
    non_electric: DataFrame, corrected: DataFrame, fuel_totals: DataFrame
) -> DataFrame:
    """Utility vehicles split into flex, gasoline and electric, per cell with a utility row."""
    cells = _cell_values(non_electric, corrected, [vocab.AUTOMOVEL, vocab.UTILITARIO])
    cells = _with_fuels(cells.where(_has(vocab.UTILITARIO)), fuel_totals)
    layers = [{"__car_utility": _car_utility_sum()}] + formulas.utility_split(
        _r(vocab.UTILITARIO), F.col("__car_utility"), F.col("flex"), _c(vocab.UTILITARIO)
    )
    return formulas.apply_layers(cells, layers).select(
        *CELL, "utilitario_flex", "utilitario_gasolina", "utilitario_eletrico"
    )


def _car_cells(non_electric: DataFrame, corrected: DataFrame | None, fuel_totals: DataFrame):
    cells = _cell_values(non_electric, corrected, [vocab.AUTOMOVEL, vocab.UTILITARIO])
    return _with_fuels(cells.where(_has(vocab.AUTOMOVEL)), fuel_totals)


def allocate_cars(
    non_electric: DataFrame, corrected: DataFrame, fuel_totals: DataFrame
) -> DataFrame:
    """Cars split into flex, gasoline, ethanol, CNG and electric, per cell with a car row."""
    cells = _car_cells(non_electric, corrected, fuel_totals)
    layers = [{"__car_utility": _car_utility_sum()}] + formulas.car_split(
        _r(vocab.AUTOMOVEL), F.col("__car_utility"), F.col("alcool"), F.col("gnv"),
        F.col("flex"), _c(vocab.AUTOMOVEL),
    )
    return formulas.apply_layers(cells, layers).select(*CELL, *vocab.FLEET_COLUMNS[:5])


def strict_conditional(non_electric: DataFrame, fuel_totals: DataFrame) -> DataFrame:
    """Per cell with a car row, whether car flex hits its cap (NULL when unknown)."""
    cells = _car_cells(non_electric, None, fuel_totals)
    layers = [{"__car_utility": _car_utility_sum()}] + formulas.car_flex_capped(
        _r(vocab.AUTOMOVEL), F.col("__car_utility"), F.col("alcool"), F.col("gnv"), F.col("flex")
    )
    return formulas.apply_layers(cells, layers).select(
        *CELL, F.col("__car_capped").alias("capped")
    )


def join_fan_out(non_electric: DataFrame, fuel_totals: DataFrame) -> DataFrame:
    """Each car count paired with every ethanol, CNG, flex and gasoline total of its cell."""
    cars = non_electric.where(F.col("vehicle_type") == vocab.AUTOMOVEL).select(
        *CELL, F.col("qty").alias("car_qty")
    )
    fuels = fuel_totals.where(
        F.col("fuel").isin([vocab.ALCOOL, vocab.GNV, vocab.FLEX, vocab.GASOLINA])
    ).select(*CELL, "fuel", F.col("qty").alias("fuel_qty"))
    return left_join_null_safe(cars, fuels, CELL).select(*CELL, "car_qty", "fuel", "fuel_qty")


def pivot_multi(non_electric: DataFrame) -> DataFrame:
    """Per cell with a pickup or van: both counts and their shares of the pair, side by side."""
    rows = non_electric.where(F.col("vehicle_type").isin(list(vocab.PICKUP_TYPES)))
    w = Window.partitionBy(*CELL)
    x = F.col("qty")
    total = F.when(F.count(x).over(w) == F.count(F.lit(1)).over(w), F.sum(x).over(w))
    with_share = rows.withColumn("share", ratio(x, total))
    wide = (
        with_share.groupBy(*CELL)
        .pivot("vehicle_type", list(vocab.PICKUP_TYPES))
        .agg(F.first("qty").alias("qty"), F.first("share").alias("share"))
    )
    # Spark names pivoted measures CATEGORY_measure; the table uses measure_category.
    out = [*CELL]
    for measure in ("qty", "share"):
        for t in vocab.PICKUP_TYPES:
            out.append(F.col(f"`{t}_{measure}`").alias(f"{measure}_{vocab.type_label(t)}"))
    return wide.select(*out)


def allocate_light_trucks(
    non_electric: DataFrame, corrected: DataFrame, fuel_totals: DataFrame
) -> DataFrame:
    """Pickups and vans split into diesel (the spare diesel, pro rata), gasoline, electric."""
    types = [*vocab.PICKUP_TYPES, *vocab.HEAVY_DIESEL_TYPES]
    cells = _cell_values(non_electric, corrected, types)
    pickups = _has(vocab.CAMINHONETE) | _has(vocab.CAMIONETA)
    cells = _with_fuels(cells.where(pickups), fuel_totals)
    prepare = [{
        "__spare": formulas.spare_diesel(
            F.col("diesel"), [_r(t) for t in vocab.HEAVY_DIESEL_TYPES]
        ),
        "__pair_sum": formulas.present_sum([(_has(t), _r(t)) for t in vocab.PICKUP_TYPES]),
    }]
    split = formulas.merge_layers(*[
        formulas.pickup_split(
            vocab.type_label(t), F.col("__spare"), _r(t), F.col("__pair_sum"), _c(t)
        )
        for t in vocab.PICKUP_TYPES
    ])
    return formulas.apply_layers(cells, prepare + split).select(*CELL, *vocab.FLEET_COLUMNS[8:14])


def assign_single_fuel(corrected: DataFrame) -> DataFrame:
    """Trucks, tractor units, buses (diesel) and two-wheelers (gasoline), one column per type."""
    types = list(vocab.SINGLE_FUEL_TYPES)
    wide = corrected.where(F.col("vehicle_type").isin(types)).groupBy(*CELL).pivot(
        "vehicle_type", types
    ).agg(F.first("qty"))
    return wide.select(
        *CELL,
        *[
            F.col(f"`{t}`").cast("double").alias(f"{vocab.type_label(t)}_{fuel}")
            for t, fuel in vocab.SINGLE_FUEL_TYPES.items()
        ],
    )


def assemble_fleet(
    cars: DataFrame, utility: DataFrame, light_trucks: DataFrame, single: DataFrame
) -> DataFrame:
    """Cells of the car split, joined to the other splits, as 20 long rows each."""
    wide = left_join_null_safe(cars, utility, CELL)
    wide = left_join_null_safe(wide, light_trucks, CELL)
    wide = left_join_null_safe(wide, single, CELL)
    return long_fleet(wide)


def long_fleet(wide: DataFrame) -> DataFrame:
    """The 20 TYPE_FUEL columns of a wide fleet table as (vehicle_type, fuel, qty) rows."""
    long = wide.unpivot(CELL, list(vocab.FLEET_COLUMNS), "type_fuel", "qty")
    return long.select(
        "year",
        "state",
        F.split_part("type_fuel", F.lit("_"), F.lit(1)).alias("vehicle_type"),
        F.split_part("type_fuel", F.lit("_"), F.lit(2)).alias("fuel"),
        F.col("qty").cast("double").alias("qty"),
    )
