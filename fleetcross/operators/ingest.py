"""Ingest of both registers from their decoded worksheets.

The fuel register is read by position and kept at line grain (municipality,
raw label); the type register is read by each workbook's own header and
summed per year, state and type. Both are map-only up to the type sum, which
is a partial aggregation followed by one shuffle of at most one row per
(task, year, state, type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.functions import vocab
from fleetcross.functions.columns import (
    cell,
    parse_decimal,
    strict_sum,
    year_from_path,
)
from fleetcross.operators.relational import computed
from fleetcross.sources import sheets


def ingest_fuel_register(fuel_rows: DataFrame, summed: bool = False) -> DataFrame:
    """Raw fuel table: one line per sheet row after the first, tagged with its year.

    With ``summed``, for totals by state or label, the lines of a workbook that
    are alike in both come as one (``sheets.positional_sums``), without
    municipality and row number.
    """
    if summed:
        sums = sheets.positional_sums(fuel_rows)
        return sums.select(year_from_path("source_file").alias("year"), "state", "fuel", "qty", "source_file")
    scanned = sheets.with_year(sheets.positional_scan(fuel_rows), fuel_rows.where(F.col("row_no") == 1))
    return scanned.select(
        "year",
        "state", "municipality", "fuel", "qty", "source_file", "row_no",
    )


def ingest_type_register(
    type_rows: DataFrame, strict: bool = True, cells: tuple[str | None, ...] = sheets.TYPE_CELLS
) -> DataFrame:
    """Type counts per (year, state, vehicle_type) for the ten modelled types.

    A group holding an unreadable count has a NULL total. NULL keys form
    their own groups. The type filter runs before the sum; it only removes
    whole groups, so the totals are the same as filtering afterwards.
    """
    conformed = sheets.conformed_sums(sheets.resolved_rows(type_rows, strict=strict), cells, by=("year",))
    return (
        computed(conformed.select("year", "state", "vehicle_type", "qty")).where(F.col("vehicle_type").isin(list(vocab.MODELLED_TYPES)))
        .groupBy("year", "state", "vehicle_type")
        .agg(strict_sum("qty").alias("qty"))
    )


def tag_year_from_path(*tables: DataFrame) -> DataFrame:
    """Each distinct ``source_file`` of the given tables with the year in its file name."""
    names = None
    for t in tables:
        s = t.select("source_file")
        names = s if names is None else names.unionByName(s)
    return names.distinct().select("source_file", year_from_path("source_file").alias("year"))


def lenient_numeric_cast(fuel_rows: DataFrame, type_rows: DataFrame) -> DataFrame:
    """Each distinct raw count text of both registers read as a number, else NULL."""
    fuel_texts = fuel_rows.where(F.col("row_no") >= 2).select(F.col("col4").alias("text"))
    resolved = sheets.resolved_rows(type_rows, strict=False)
    type_texts = resolved.select(
        sheets.pick_position("qty_col", sheets.TYPE_CELLS).alias("text")
    )
    texts = fuel_texts.unionByName(type_texts).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_decimal("text").alias("value"))


def union_by_name(fuel_rows: DataFrame, type_rows: DataFrame) -> DataFrame:
    """Lines of both registers stacked by column name, absent columns NULL."""
    fuel = ingest_fuel_register(fuel_rows).withColumn("register", F.lit("combustivel"))
    resolved = sheets.resolved_rows(type_rows, strict=False)
    types = resolved.select(
        F.lit("tipo").alias("register"),
        "source_file",
        "row_no",
        "year",
        cell(sheets.pick_position("state_col", sheets.TYPE_CELLS)).alias("state"),
        cell(sheets.pick_position("municipality_col", sheets.TYPE_CELLS)).alias("municipality"),
        cell(sheets.pick_position("type_col", sheets.TYPE_CELLS)).alias("vehicle_type"),
        parse_decimal(sheets.pick_position("qty_col", sheets.TYPE_CELLS)).alias("qty"),
    )
    stacked = fuel.unionByName(types, allowMissingColumns=True)
    return stacked.select(
        "register", "source_file", "row_no", "year", "state", "municipality",
        "vehicle_type", "fuel", "qty",
    )


def type_municipality_lines(type_rows: DataFrame) -> DataFrame:
    """Type data rows with their municipality, for workbooks that have such a column.

    Columns: source_file, row_no, year, state, municipality, vehicle_type, qty.
    """
    resolved = sheets.resolved_rows(type_rows, strict=False)
    return resolved.where(F.col("municipality_like_col").isNotNull()).select(
        "source_file",
        "row_no",
        "year",
        cell(sheets.pick_position("state_col", sheets.TYPE_CELLS)).alias("state"),
        cell(sheets.pick_position("municipality_like_col", sheets.TYPE_CELLS)).alias(
            "municipality"
        ),
        cell(sheets.pick_position("type_col", sheets.TYPE_CELLS)).alias("vehicle_type"),
        parse_decimal(sheets.pick_position("qty_col", sheets.TYPE_CELLS)).alias("qty"),
    )
