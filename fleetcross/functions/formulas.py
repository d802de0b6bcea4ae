"""The allocation formulas, each written once as layers of Column expressions.

Every formula takes the cell's quantities as Columns (column references) and
returns a list of layers: dictionaries of new columns, where a later layer
may refer to the columns an earlier one adds. ``apply_layers`` adds them with
one ``withColumns`` per layer. Naming intermediates this way keeps each one
computed once per row: Catalyst does not inline a costly column into several
places, whereas writing a branch as one nested expression would copy its
inputs at every level.

The same layers serve the step-by-step operators (one wide row per cell built
from long tables) and the fused estimate (the wide row built straight from
the registers). Floating-point order follows the rules: a share is divided
first and multiplied after.

An absent row and a row with a NULL count differ: a sum over "the cell's rows
of these types" skips absent types but is NULL when a present one is NULL.
Callers pass a presence flag with each value for that reason. Intermediate
columns start with '__'; callers select the outputs they need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcross.functions.columns import no_negative_zero, ratio, round_half_even, strict_if

Layers = list[dict[str, Column]]


def apply_layers(df: DataFrame, layers: Layers) -> DataFrame:
    for layer in layers:
        df = df.withColumns(layer)
    return df


def present_sum(items: Sequence[tuple[Column, Column]]) -> Column:
    """Sum of the values whose flag is true; NULL if none is or one of them is NULL.

    Flags and values should be column references: each appears twice.
    """
    any_present = reduce(lambda a, b: a | b, [h for h, _ in items])
    any_null = reduce(lambda a, b: a | b, [h & v.isNull() for h, v in items])
    total = reduce(lambda a, b: a + b, [F.when(h, v).otherwise(F.lit(0.0)) for h, v in items])
    return F.when(any_present & ~any_null, total)


def deduct_electric(c: Column, share: Column, electric: Column) -> Column:
    """Count left after the type's share of the cell's electric vehicles.

    ``electric`` is the cell's electric total with an absent row read as 0.
    A type without a share keeps its count. ``share`` should be a column
    reference.
    """
    return F.when(share.isNull(), c).otherwise(round_half_even(c - share * electric))


def utility_split(ru: Column, s: Column, flex: Column, cu: Column) -> Layers:
    """Utility vehicles into flex (pro rata with cars, capped at Ru), gasoline, electric."""
    u = F.col("__u_demand")
    u_flex = F.col("utilitario_flex")
    return [
        {"__u_demand": ratio(ru, s) * flex},
        {"utilitario_flex": no_negative_zero(strict_if(u > ru, ru, round_half_even(u)))},
        {
            "utilitario_gasolina": no_negative_zero(ru - u_flex),
            "utilitario_eletrico": no_negative_zero(cu - ru),
        },
    ]


def car_flex_capped(q: Column, s: Column, a: Column, g: Column, flex: Column) -> Layers:
    """Whether car flex hits its cap, three-valued: a true side wins over NULL."""
    demand = F.col("__car_demand")
    return [
        {"__car_demand": ratio(q, s) * flex},
        {"__car_capped": (demand > q) | (a + g + demand > q)},
    ]


def car_split(
    q: Column, s: Column, a: Column, g: Column, flex: Column, ca: Column
) -> Layers:
    """Cars take all ethanol and CNG, flex pro rata (capped), gasoline as the floored rest."""
    demand, capped = F.col("__car_demand"), F.col("__car_capped")
    car_flex, rest = F.col("automovel_flex"), F.col("__car_rest")
    return car_flex_capped(q, s, a, g, flex) + [
        {"automovel_flex": no_negative_zero(strict_if(capped, q - a - g, round_half_even(demand)))},
        {"__car_rest": q - a - car_flex - g},
        {
            "automovel_gasolina": no_negative_zero(strict_if(rest < 0, F.lit(0.0), rest)),
            "automovel_alcool": no_negative_zero(a),
            "automovel_gnv": no_negative_zero(g),
            "automovel_eletrico": no_negative_zero(ca - q),
        },
    ]


def spare_diesel(diesel: Column, heavy: Sequence[Column]) -> Column:
    """Diesel vehicles left after trucks, tractor units, minibuses and buses."""
    return reduce(lambda acc, r: acc - r, heavy, diesel)


def pickup_split(label: str, spare: Column, r: Column, pair_sum: Column, c: Column) -> Layers:
    """A pickup or van type's share of the spare diesel; the rest is gasoline."""
    diesel = F.col(f"{label}_diesel")
    return [
        {f"{label}_diesel": round_half_even(spare * ratio(r, pair_sum))},
        {
            f"{label}_gasolina": no_negative_zero(r - diesel),
            f"{label}_eletrico": no_negative_zero(c - r),
        },
    ]


def merge_layers(*groups: Layers) -> Layers:
    """Run independent layer lists side by side, level by level."""
    depth = max(len(g) for g in groups)
    merged: Layers = []
    for i in range(depth):
        level: dict[str, Column] = {}
        for g in groups:
            if i < len(g):
                level.update(g[i])
        merged.append(level)
    return merged
