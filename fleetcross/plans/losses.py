"""Where registered vehicles are lost on their way into the estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions import vocab
from fleetcross.functions.columns import fuel_class, known_state
from fleetcross.operators.reconcile import yearly_correction_factor
from fleetcross.operators.relational import left_join_null_safe
from fleetcross.plans.fleet import FUEL, TYPE, line_partials
from fleetcross.session import materialize


def estimate_loss_report(fuel_lines: DataFrame, type_lines: DataFrame) -> DataFrame:
    """Lines and vehicles of each register and year by what becomes of them.

    Every line has one outcome, the first that applies. Fuel register:
    ``placeholder_state``, ``no_year``, ``no_state``, ``unmodelled`` (a label
    without a fuel class), ``void_group`` (an unreadable count in its year,
    state and class), ``counted``. Type register: ``placeholder_state``,
    ``unmodelled``, ``void_year`` (no correction factor), ``no_cars`` (its year
    and state have no cars, so no estimate), ``counted``.

    The outcome is the same for all lines of a (year, state, label), so lines
    are summed by these first and the rest works on a few rows per cell.
    """
    kind = F.col("vehicle_type")
    fuels = fuel_lines.select(F.lit(FUEL).alias("kind"), "year", "state", fuel_class("fuel").alias("label"), "qty")
    types = type_lines.select(F.lit(TYPE).alias("kind"), "year", "state", F.when(kind.isin(list(vocab.MODELLED_TYPES)), kind).alias("label"), "qty")
    groups = materialize(line_partials(fuels.unionByName(types)))

    readable = F.when(F.col("n") == F.col("known"), F.col("total"))
    usable = groups.where(known_state("state") & F.col("label").isNotNull()).select("kind", "year", "state", "label", readable.alias("qty"))
    factor = yearly_correction_factor(usable.where(F.col("kind") == FUEL).dropna(), usable.where(F.col("kind") == TYPE))

    fuel_outcome = (
        F.when(~known_state("state"), "placeholder_state")
        .when(F.col("year").isNull(), "no_year")
        .when(F.col("state").isNull(), "no_state")
        .when(F.col("label").isNull(), "unmodelled")
        .when(F.col("known") < F.col("n"), "void_group")
        .otherwise("counted")
    )
    cell = Window.partitionBy("year", "state")  # at most eleven rows
    type_outcome = (
        F.when(~known_state("state"), "placeholder_state")
        .when(F.col("label").isNull(), "unmodelled")
        .when(F.col("factor").isNull(), "void_year")
        .when(F.count_if(F.col("label") == vocab.AUTOMOVEL).over(cell) == 0, "no_cars")
        .otherwise("counted")
    )
    typed = left_join_null_safe(groups.where(F.col("kind") == TYPE), factor, ["year"])
    columns = ["year", "outcome", "n", "total"]
    fates = groups.where(F.col("kind") == FUEL).withColumn("outcome", fuel_outcome).select(F.lit("combustivel").alias("register"), *columns)
    fates = fates.unionByName(typed.withColumn("outcome", type_outcome).select(F.lit("tipo").alias("register"), *columns))
    return fates.groupBy("register", "year", "outcome").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("vehicles")
    )
