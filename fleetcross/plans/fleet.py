"""The fleet estimate as one plan.

From both registers to vehicles per (year, state, vehicle_type, fuel):

1. Each register's lines are projected to (year, state, kind, label, qty),
   filtered to what can reach the estimate, and stacked. One aggregation by
   cell turns them into one wide row per cell: a strict total per fuel class
   and, per vehicle type, a presence flag and a strict total. Partial
   aggregation runs before the only large shuffle, so a state holding a third
   of all lines sends one row per task, not its lines.
2. The yearly factor links the states of a year. It is a window over the
   year's cells; after step 1 a year has a few dozen cells, so the window
   moves kilobytes.
3. The allocation formulas (``fleetcross.functions.formulas``) run on the wide
   row, and the 20 result columns are unpivoted for cells with a car row.

The step-by-step operators in ``fleetcross.operators`` give the same rows;
this plan exists so that each register is scanned once and the 19 joins of
the staged form never run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions import formulas, vocab
from fleetcross.functions.columns import (
    fuel_class,
    known_state,
    ratio,
    round_half_even,
    strict_sum_if,
)
from fleetcross.operators.allocate import long_fleet
from fleetcross.operators.ingest import ingest_fuel_register
from fleetcross.operators.relational import computed
from fleetcross.sources.sheets import TYPE_CELLS, conform_type_table

FUEL, TYPE = "F", "T"


def fuel_register_lines(fuel_rows: DataFrame, *keep: str) -> DataFrame:
    """Fuel lines that can reach the estimate: those with a year, a known state and a modelled label.

    Lines of one workbook with the same state and label are already summed.
    ``keep`` names further columns to keep, such as ``source_file``.
    """
    return computed(ingest_fuel_register(fuel_rows, summed=True).select(
        *keep, "year", "state", F.lit(FUEL).alias("kind"), fuel_class("fuel").alias("label"), "qty"
    )).where(
        F.col("year").isNotNull()
        & F.col("state").isNotNull()
        & F.col("label").isNotNull()
        & known_state("state")
    )


def type_register_lines(conformed: DataFrame, *keep: str) -> DataFrame:
    """Type lines that can reach the estimate: a modelled type, and no placeholder state (a NULL state is kept)."""
    return computed(conformed.select(
        *keep, "year", "state", F.lit(TYPE).alias("kind"), F.col("vehicle_type").alias("label"), "qty"
    )).where(F.col("label").isin(list(vocab.MODELLED_TYPES)) & known_state("state"))


def register_lines(
    fuel_rows: DataFrame, type_rows: DataFrame, type_cells: tuple[str | None, ...] | None = None
) -> DataFrame:
    """Lines of both registers that can reach the estimate, as (year, state, kind, label, qty), summed within each workbook."""
    cells = type_cells if type_cells is not None else TYPE_CELLS
    types = type_register_lines(conform_type_table(type_rows, strict=True, cells=cells, summed=True))
    return fuel_register_lines(fuel_rows).unionByName(types)


def _fuel(c: str) -> str:
    return f"fuel_{vocab.FUEL_CLASS_COLUMN[c]}"


def _key(t: str) -> str:
    return vocab.type_label(t)


def cell_table(lines: DataFrame) -> DataFrame:
    """One row per cell: fuel class totals and, per type, presence and count."""
    kind, label, qty = F.col("kind"), F.col("label"), F.col("qty")
    aggs: list[Column] = []
    for c in vocab.FUEL_CLASSES:
        aggs.append(strict_sum_if((kind == FUEL) & (label == c), qty).alias(_fuel(c)))
    for t in vocab.MODELLED_TYPES:
        is_t = (kind == TYPE) & (label == t)
        aggs.append((F.count(F.when(is_t, F.lit(1))) > 0).alias(f"has_{_key(t)}"))
        aggs.append(strict_sum_if(is_t, qty).alias(f"n_{_key(t)}"))
    return lines.groupBy("year", "state").agg(*aggs)


def _has(t: str) -> Column:
    return F.col(f"has_{_key(t)}")


def with_factor(cells: DataFrame) -> DataFrame:
    """Add the year's correction factor to every cell.

    fuel total: sum of the year's class totals; type total: strict sum of the
    year's type counts over every state with type rows. The factor is NULL
    when the year has no fuel totals, a NULL type count, no type rows, or a
    zero type total.
    """
    fuel_cell = F.aggregate(
        F.array(*[F.col(_fuel(c)) for c in vocab.FUEL_CLASSES]),
        F.lit(None).cast("double"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x),
    )
    type_cell = formulas.present_sum(
        [(_has(t), F.col(f"n_{_key(t)}")) for t in vocab.MODELLED_TYPES]
    )
    any_type = F.greatest(*[_has(t) for t in vocab.MODELLED_TYPES])
    year = Window.partitionBy("year")
    typed_cells = F.count(F.when(F.col("__any_type"), F.lit(1))).over(year)
    known_cells = F.count(F.when(F.col("__any_type"), F.col("__type_cell"))).over(year)
    type_total = F.when(
        (typed_cells > 0) & (typed_cells == known_cells), F.sum("__type_cell").over(year)
    )
    fuel_total = F.sum("__fuel_cell").over(year)
    return (
        cells.withColumns(
            {"__fuel_cell": fuel_cell, "__type_cell": type_cell, "__any_type": any_type}
        )
        .withColumn("factor", ratio(fuel_total, type_total))
        .drop("__fuel_cell", "__type_cell", "__any_type")
    )


def allocate_wide(cells: DataFrame) -> DataFrame:
    """The 20 TYPE_FUEL columns for every cell with a car row."""
    has = {t: _has(t) for t in vocab.MODELLED_TYPES}
    c = {t: F.col(f"c_{_key(t)}") for t in vocab.MODELLED_TYPES}
    share = {t: F.col(f"__share_{_key(t)}") for t in vocab.LIGHT_TYPES}
    r = {t: F.col(f"r_{_key(t)}") for t in vocab.LIGHT_TYPES}
    r.update({t: c[t] for t in vocab.MODELLED_TYPES if t not in vocab.LIGHT_TYPES})
    fuel = {cls: F.col(_fuel(cls)) for cls in vocab.FUEL_CLASSES}
    electric = F.coalesce(fuel[vocab.ELETRICO], F.lit(0.0))
    prepare: formulas.Layers = [
        {f"c_{_key(t)}": round_half_even(F.col(f"n_{_key(t)}") * F.col("factor"))
         for t in vocab.MODELLED_TYPES},
        {"__light_sum": formulas.present_sum([(has[t], c[t]) for t in vocab.LIGHT_TYPES])},
        {f"__share_{_key(t)}": ratio(c[t], F.col("__light_sum")) for t in vocab.LIGHT_TYPES},
        {f"r_{_key(t)}": formulas.deduct_electric(c[t], share[t], electric)
         for t in vocab.LIGHT_TYPES},
        {
            "__car_utility": formulas.present_sum([
                (has[vocab.AUTOMOVEL], r[vocab.AUTOMOVEL]),
                (has[vocab.UTILITARIO], r[vocab.UTILITARIO]),
            ]),
            "__pair_sum": formulas.present_sum([(has[t], r[t]) for t in vocab.PICKUP_TYPES]),
            "__spare": formulas.spare_diesel(
                fuel[vocab.DIESEL], [r[t] for t in vocab.HEAVY_DIESEL_TYPES]
            ),
        },
    ]
    car_utility, pair_sum, spare = F.col("__car_utility"), F.col("__pair_sum"), F.col("__spare")
    split = formulas.merge_layers(
        formulas.car_split(
            r[vocab.AUTOMOVEL], car_utility, fuel[vocab.ALCOOL], fuel[vocab.GNV],
            fuel[vocab.FLEX], c[vocab.AUTOMOVEL],
        ),
        formulas.utility_split(r[vocab.UTILITARIO], car_utility, fuel[vocab.FLEX], c[vocab.UTILITARIO]),
        *[formulas.pickup_split(_key(t), spare, r[t], pair_sum, c[t]) for t in vocab.PICKUP_TYPES],
        [{f"{_key(t)}_{f}": c[t] for t, f in vocab.SINGLE_FUEL_TYPES.items()}],
    )
    wide = formulas.apply_layers(cells.where(has[vocab.AUTOMOVEL]), prepare + split)
    return wide.select("year", "state", *vocab.FLEET_COLUMNS)


def fleet_by_type_and_fuel(
    fuel_rows: DataFrame, type_rows: DataFrame, type_cells: tuple[str | None, ...] | None = None
) -> DataFrame:
    """Vehicles per (year, state, vehicle_type, fuel), 20 rows per cell with a car row.

    ``type_cells`` (from ``sources.sheets.role_cells``) lets the type scan skip
    cells that hold no role in any workbook.
    """
    cells = with_factor(cell_table(register_lines(fuel_rows, type_rows, type_cells)))
    return long_fleet(allocate_wide(cells))


def fleet_from_tables(fuel_totals: DataFrame, type_counts: DataFrame) -> DataFrame:
    """The estimate from staged tables: fuel totals and type counts without placeholder states."""
    lines = fuel_totals.select(
        "year", "state", F.lit(FUEL).alias("kind"), F.col("fuel").alias("label"), "qty"
    ).unionByName(
        type_counts.select(
            "year", "state", F.lit(TYPE).alias("kind"), F.col("vehicle_type").alias("label"), "qty"
        )
    )
    return long_fleet(allocate_wide(with_factor(cell_table(lines))))


PARTIAL_KEYS = ["kind", "year", "state", "label"]


def line_partials(lines: DataFrame, keys: list[str] = PARTIAL_KEYS) -> DataFrame:
    """Mergeable partial sums of register lines: line count, readable counts, their sum."""
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("qty").alias("known"), F.sum("qty").alias("total")
    )


def totals_from_partials(partials: DataFrame, keys: list[str] = PARTIAL_KEYS) -> DataFrame:
    """Strict totals from partial sums: unknown when any line of the group was unreadable."""
    summed = partials.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("known").alias("known"), F.sum("total").alias("total")
    )
    return summed.select(*keys, F.when(F.col("n") == F.col("known"), F.col("total")).alias("qty"))


def fleet_from_totals(totals: DataFrame) -> DataFrame:
    """The estimate from register totals (kind, year, state, label, qty).

    NULL fuel totals are dropped first, as absent classes; the cell table's
    strict sums then see one row per group, which equals the totals.
    """
    lines = totals.where((F.col("kind") == TYPE) | F.col("qty").isNotNull())
    return long_fleet(allocate_wide(with_factor(cell_table(lines))))
