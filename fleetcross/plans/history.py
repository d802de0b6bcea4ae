"""The estimate over time: what it said at the end of each year, and where its series lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.functions.columns import no_negative_zero
from fleetcross.plans import fleet as fleet_plan
from fleetcross.plans.fleet import FUEL, PARTIAL_KEYS, TYPE
from fleetcross.session import materialize
from fleetcross.sources.sheets import conform_type_table
from fleetcross.sources.tables import FUEL_REGISTER, TYPE_REGISTER

SERIES = ["state", "vehicle_type", "fuel"]


def utc_year(instant: str) -> Column:
    """The calendar year of an instant in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(instant) / 86400).cast("int")
    return F.year(F.date_from_unix_date(day))


def _known_since(files: DataFrame) -> DataFrame:
    """One row for each workbook: the year of its earliest delivery."""
    kind = F.when(F.col("register") == FUEL_REGISTER, FUEL).when(F.col("register") == TYPE_REGISTER, TYPE)
    workbooks = files.select(kind.alias("kind"), "source_file", utc_year("delivered_at").alias("since"))
    return workbooks.dropna().groupBy("kind", "source_file").agg(F.min("since").alias("since"))


def fleet_estimate_vintages(fuel_rows: DataFrame, type_rows: DataFrame, files: DataFrame, type_cells: tuple[str | None, ...]) -> DataFrame:
    """The estimate at the end of each year with deliveries, from the workbooks delivered by then.

    Each register is read once. Its lines are summed by workbook before they
    meet the deliveries, then by the year in which they became known; a
    vintage merges the sums known by its end. ``prev_qty`` is the same row's
    value one vintage earlier and ``revision`` the change since. Workbooks
    without a delivery never count, and repeated deliveries change nothing.
    """
    types = conform_type_table(type_rows, strict=True, cells=type_cells, summed=True)
    lines = fleet_plan.fuel_register_lines(fuel_rows, "source_file").unionByName(fleet_plan.type_register_lines(types, "source_file"))
    by_workbook = fleet_plan.line_partials(lines, ["source_file", *PARTIAL_KEYS])
    dated = by_workbook.join(_known_since(files), ["kind", "source_file"])
    known = materialize(dated.groupBy("since", *PARTIAL_KEYS).agg(*(F.sum(c).alias(c) for c in ("n", "known", "total"))))

    # One number for each calendar year with deliveries.
    vintages = sorted(r.as_of for r in files.select(utc_year("delivered_at").alias("as_of")).dropna().distinct().collect())
    later = F.filter(F.array(*map(F.lit, vintages)).cast("array<int>"), lambda as_of: as_of >= F.col("since"))
    merged = fleet_plan.totals_from_partials(known.withColumn("as_of", F.explode(later)), ["as_of", *PARTIAL_KEYS])
    # Years never interact in the estimate, so a year of a vintage can stand in for a year.
    totals = merged.withColumn("year", F.struct("as_of", "year")).drop("as_of")
    fleet = fleet_plan.fleet_from_totals(totals).select("year.as_of", "year.year", *SERIES, "qty")

    # Rows never vanish as workbooks arrive, so the row before is that of the vintage before.
    before = F.lag("qty").over(Window.partitionBy("year", *SERIES).orderBy("as_of"))
    return fleet.withColumn("prev_qty", before).withColumn("revision", no_negative_zero(F.col("qty") - F.col("prev_qty")))


def fleet_projection(fleet: DataFrame, years: int = 5) -> DataFrame:
    """Each series of the estimate carried on by its own straight line for some years past the last one.

    The line is the least-squares fit to the years with a known value; years
    without one are left out. With fewer than two there is no line and the
    value is NULL. Values are neither rounded nor kept from going below 0.
    """
    fleet = fleet.where(F.col("year").isNotNull())
    year = F.when(F.col("qty").isNotNull(), F.col("year"))
    lines = fleet.groupBy(*SERIES).agg(
        F.count("qty").alias("points"), F.avg(year).alias("mid_year"), F.avg("qty").alias("mid_qty"), F.regr_slope("qty", "year").alias("slope")
    )
    last = fleet.agg(F.max("year")).scalar()
    ahead = lines.withColumn("year", F.explode(F.sequence(last + 1, last + years)))
    value = F.when(F.col("points") >= 2, no_negative_zero(F.col("mid_qty") + F.col("slope") * (F.col("year") - F.col("mid_year"))))
    return ahead.select("year", *SERIES, value.alias("qty"), "points")
