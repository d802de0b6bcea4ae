"""Jobs that follow single municipalities: gaps in their series, and what the estimate makes of them.

A series is what one register says about one label (a raw fuel or a vehicle
type) in one municipality over the years. Series are short, one value for
each year, so windows over them stay small however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions import vocab
from fleetcross.functions.columns import fuel_class, known_state, no_negative_zero, ratio, round_half_even, strict_sum
from fleetcross.operators.allocate import long_fleet
from fleetcross.operators.relational import computed, left_join_null_safe
from fleetcross.plans.fleet import FUEL, TYPE, allocate_wide, cell_table, with_factor
from fleetcross.session import materialize, run_dir

SERIES = ["register", "state", "municipality", "label"]


def _modelled(lines: DataFrame) -> DataFrame:
    """Lines of both registers (``union_by_name``) with a modelled label and no placeholder state: the series, year and qty."""
    fuel, kind = F.when(fuel_class("fuel").isNotNull(), F.col("fuel")), F.col("vehicle_type")
    label = F.when(F.col("register") == "combustivel", fuel).otherwise(F.when(kind.isin(list(vocab.MODELLED_TYPES)), kind))
    labelled = computed(lines.select("register", "state", "municipality", label.alias("label"), "year", "qty"))
    return labelled.where(known_state("state") & F.col("label").isNotNull())


def _by_series(lines: DataFrame) -> DataFrame:
    """Lines with each series in one place, so that sums by year and windows over them share one shuffle.

    A series has about one line a year, so summing before the shuffle would save nothing.
    """
    return lines.repartition(*SERIES)


def filled_values(lines: DataFrame) -> DataFrame:
    """Each series' value in each year that has lines, unknown ones taken from its other years.

    Between two known years a value is interpolated and rounded half to even;
    outside them it is the nearest known one, and 0 where nothing is known.
    Columns: those of ``SERIES``, year, qty, filled (whether it was unknown).
    Lines without a year are summed but never filled.
    """
    return _filled(_by_series(_modelled(lines)).groupBy(*SERIES, "year").agg(strict_sum("qty").alias("qty")), SERIES)


def _filled(values: DataFrame, keys: list[str]) -> DataFrame:
    """The values of ``filled_values`` from one for each series, named by ``keys``, and year."""
    # Lines without a year stand apart, so that they are nobody's neighbours.
    series = Window.partitionBy(*keys, F.col("year").isNull()).orderBy("year")
    known = F.when(F.col("qty").isNotNull(), F.struct("year", "qty"))
    values = values.withColumns({
        "before": F.last(known, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first(known, ignorenulls=True).over(series.rowsBetween(1, Window.unboundedFollowing)),
    })
    since, until = F.col("year") - F.col("before.year"), F.col("after.year") - F.col("year")
    between = round_half_even((F.col("before.qty") * until + F.col("after.qty") * since) / (since + until))
    unknown = F.col("qty").isNull() & F.col("year").isNotNull()
    value = F.when(unknown, F.coalesce(between, "before.qty", "after.qty", F.lit(0.0))).otherwise(F.col("qty"))
    return values.select(*SERIES, "year", value.alias("qty"), unknown.alias("filled"))


def _series_with_gaps(lines: DataFrame) -> DataFrame:
    """Every series with an unreadable count in some year.

    Stored without packing: from the size on disk Spark then tells whether the
    table is small enough to be broadcast.
    """
    spark = lines.sparkSession
    found = _modelled(lines.where(F.col("qty").isNull() & F.col("year").isNotNull())).select(*SERIES).distinct()
    path = run_dir(spark, "series_with_gaps")
    found.write.options(**{"compression": "none", "parquet.enable.dictionary": "false"}).parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def values_by_need(lines: DataFrame) -> DataFrame:
    """Each year's values of the series that have gaps, and sums over municipalities of all others.

    Few series have an unreadable count, so few lines are left to shuffle.
    Columns: has_gaps (NULL for sums), those of ``SERIES``, year, qty.
    """
    gaps = _series_with_gaps(lines).withColumn("has_gaps", F.lit(True))
    marked = left_join_null_safe(_modelled(lines), gaps, SERIES)
    town = F.when(F.col("has_gaps"), F.col("municipality")).alias("municipality")
    return marked.groupBy("has_gaps", "register", "state", town, "label", "year").agg(strict_sum("qty").alias("qty"))


def fleet_with_gaps_filled(lines: DataFrame) -> DataFrame:
    """The fleet estimate from filled values, and how many values of its year were filled.

    One unreadable count makes a whole year's estimate unknown; here it is
    replaced by what the same municipality reports in other years. Only series
    with such a count are followed through the years (``values_by_need``).
    """
    is_fuel = F.col("register") == "combustivel"
    label = F.when(is_fuel, fuel_class("label")).otherwise(F.col("label"))
    # At most 16 rows for each year and state.
    totals = materialize(
        _filled(values_by_need(lines), ["has_gaps", *SERIES])
        .groupBy("year", "state", F.when(is_fuel, FUEL).otherwise(TYPE).alias("kind"), label.alias("label"))
        .agg(strict_sum("qty").alias("qty"), F.count_if("filled").alias("filled"))
    )
    usable = (F.col("kind") == TYPE) | (F.col("year").isNotNull() & F.col("state").isNotNull())
    fleet = long_fleet(allocate_wide(with_factor(cell_table(totals.where(usable)))))
    filled = totals.groupBy("year").agg(F.sum("filled").alias("filled"))  # one row for each year
    return left_join_null_safe(fleet, filled, ["year"]).withColumn("filled", F.coalesce("filled", F.lit(0)).cast("long"))


def _fleet_type(vehicle_type: str) -> Column:
    """A register's vehicle type as the fleet table spells it; NULL for types that are not modelled."""
    pairs = [x for t in vocab.MODELLED_TYPES for x in (F.lit(t), F.lit(vocab.type_label(t)))]
    return F.element_at(F.create_map(*pairs), F.col(vehicle_type))


def fleet_by_municipality(fleet: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each state's estimate among its municipalities by their registered vehicles of the type.

    A municipality has a row where the type register has a line for it; years
    whose workbooks name no municipality have one row without. An unreadable
    count makes the split of its state and type unknown.
    """
    group = ["year", "state", "vehicle_type"]
    types = lines.where(F.col("register") == "tipo").withColumn("vehicle_type", _fleet_type("vehicle_type")).where("vehicle_type is not null")
    weights = types.groupBy(*group, "municipality").agg(strict_sum("qty").alias("weight"))
    # One row for each municipality of a state.
    all_of = Window.partitionBy(*group)
    total = F.when(F.count("weight").over(all_of) == F.count(F.lit(1)).over(all_of), F.sum("weight").over(all_of))
    joined = left_join_null_safe(fleet, weights.withColumn("total", total), group, "inner")
    qty = no_negative_zero(ratio(F.col("qty") * F.col("weight"), "total"))
    return joined.select("year", "state", "municipality", "vehicle_type", "fuel", qty.alias("qty"))


def municipal_series_gaps(lines: DataFrame) -> DataFrame:
    """Runs of years that a register covers and a series does not, though it has values before and after them."""
    lines = _modelled(lines).dropna(subset=["year", "state", "municipality", "qty"])
    values = _by_series(lines).groupBy(*SERIES, "year").agg(F.sum("qty").alias("qty"))
    # One row for each register and year.
    register = Window.partitionBy("register").orderBy("year")
    years = lines.select("register", "year").distinct().select("register", "year", F.row_number().over(register).alias("number"), *(
        f(F.col("year"), 1).over(register).alias(name) for f, name in ((F.lead, "next_year"), (F.lag, "last_year"))
    ))
    series = Window.partitionBy(*SERIES).orderBy("year")
    rows = values.join(F.broadcast(years), ["register", "year"])
    rows = rows.withColumns({f"before_{x}": F.lag(x).over(series) for x in ("number", "next_year", "qty")}).where("number - before_number > 1")
    return rows.select(
        *SERIES, F.col("before_next_year").alias("from_year"), F.col("last_year").alias("to_year"), (F.col("number") - F.col("before_number") - 1).cast("long").alias("years"),
        F.col("before_qty").alias("vehicles_before"), F.col("qty").alias("vehicles_after"),
    )
