"""Streaming jobs over the register tables and the delivery log.

Each batch merges its own sums into the table that the batch before left, and
writes the result to a folder named by the batch id. A batch replayed after a
restart starts from the same earlier table and replaces its own folder, so each
row counts exactly once. These tables have one row per group (year, state and
label, or workbook), however many lines have arrived.

* Type rows need their workbook's header, which may arrive after the data. Rows
  without one are stored as waiting. Each batch joins its new rows to all known
  headers, and the rows that wait to the headers that just arrived.
* The fleet stream then recomputes every year that the batch touched (a year's
  factor ties its states together) and overwrites those year partitions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcross.functions.columns import year_from_path
from fleetcross.plans import fleet as fleet_plan
from fleetcross.plans.quality import late_deliveries
from fleetcross.sources import sheets, sinks
from fleetcross.sources.tables import SCHEMAS

FUEL, TYPE = fleet_plan.FUEL, fleet_plan.TYPE

# ``changed_in`` is the last batch that added to the group.
SUMS = "kind string, year int, state string, label string, n long, known long, total double, changed_in long"
HEADERS = (
    "source_file string, state_col int, type_col int, qty_col int, municipality_col int, "
    "municipality_like_col int, ok boolean"
)
TYPE_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["type_sheet_rows"])
FIRST_DELIVERIES = "register string, source_file string, first struct<delivered_at:timestamp,file_id:bigint>, deliveries long"


def table_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a register table's files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything that has arrived to ``write``, batch by batch."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


# Tables with a folder for each batch -----------------------------------------------------

def _batch_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch_id={batch_id}")


def _start_table(spark: SparkSession, folder: str, schema: str) -> None:
    """Give the first batch an empty table to start from."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(_batch_path(folder, -1))


def _earlier_rows(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What all batches before ``batch_id`` wrote."""
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    return rows.where(F.col("batch_id") < batch_id).drop("batch_id")


def _latest(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The table as the last batch left it, or the last one before batch ``before``."""
    files = spark.read.schema(schema).parquet(folder).inputFiles()
    ids = {int(re.search(r"batch_id=(-?\d+)/", f)[1]) for f in files}
    return spark.read.schema(schema).parquet(_batch_path(folder, max(i for i in ids if before is None or i < before)))


def _merge_sums(lines: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Add the register lines of a batch to the sums so far; returns the stored result."""
    spark = lines.sparkSession
    new = fleet_plan.line_partials(lines).withColumn("changed_in", F.lit(batch_id).cast("long"))
    merged = _latest(spark, folder, SUMS, batch_id).unionByName(new).groupBy(*fleet_plan.PARTIAL_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("n", "known", "total")], F.max("changed_in").alias("changed_in")
    )
    merged.write.mode("overwrite").parquet(_batch_path(folder, batch_id))
    return spark.read.schema(SUMS).parquet(_batch_path(folder, batch_id))


# Fuel totals -------------------------------------------------------------------------------

def fuel_totals_stream(
    spark: SparkSession, fuel_path: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep fuel-class totals per (year, state) current from a stream of fuel sheet rows."""
    sums = os.path.join(out_dir, "sums")
    _start_table(spark, sums, SUMS)

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_sums(fleet_plan.fuel_register_lines(batch), sums, batch_id)

    _run(table_stream(spark, fuel_path, "fuel_sheet_rows", files_per_batch), write, checkpoint)


def read_fuel_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals; a group with an unreadable count has none."""
    totals = fleet_plan.totals_from_partials(_latest(spark, os.path.join(out_dir, "sums"), SUMS))
    return totals.select("year", "state", F.col("label").alias("fuel"), "qty").where(F.col("qty").isNotNull())


# Type counts -------------------------------------------------------------------------------

def _start_waiting(spark: SparkSession, out_dir: str) -> None:
    _start_table(spark, os.path.join(out_dir, "headers"), HEADERS)
    _start_table(spark, os.path.join(out_dir, "waiting"), TYPE_ROWS)


def _readable_type_lines(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Type lines whose header is known since this batch: its own, and earlier ones that waited.

    A workbook whose header does not resolve stops the batch with an error
    that names it, as the batch ingest does.
    """
    spark = batch.sparkSession
    headers, waiting = os.path.join(out_dir, "headers"), os.path.join(out_dir, "waiting")
    known = _earlier_rows(spark, headers, HEADERS, batch_id)
    arrived = sheets.header_map(batch).dropDuplicates(["source_file"]).join(known, "source_file", "left_anti")
    arrived.write.mode("overwrite").parquet(_batch_path(headers, batch_id))
    arrived = spark.read.schema(HEADERS).parquet(_batch_path(headers, batch_id))
    known = known.unionByName(arrived)
    data = batch.where(F.col("row_no") >= 2)
    data.join(known, "source_file", "left_anti").write.mode("overwrite").parquet(_batch_path(waiting, batch_id))
    freed = _earlier_rows(spark, waiting, TYPE_ROWS, batch_id).join(arrived, "source_file", "left_semi")
    rows = data.join(known, "source_file", "left_semi").unionByName(freed)
    return fleet_plan.type_register_lines(sheets.conformed_sums(sheets.with_roles(rows, known)))


def type_counts_stream(
    spark: SparkSession, type_path: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep type counts current from a stream of type sheet rows."""
    sums = os.path.join(out_dir, "sums")
    _start_table(spark, sums, SUMS)
    _start_waiting(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_sums(_readable_type_lines(batch, out_dir, batch_id), sums, batch_id)

    _run(table_stream(spark, type_path, "type_sheet_rows", files_per_batch), write, checkpoint)


def read_type_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current type counts."""
    totals = fleet_plan.totals_from_partials(_latest(spark, os.path.join(out_dir, "sums"), SUMS))
    return totals.select("year", "state", F.col("label").alias("vehicle_type"), "qty")


# Fleet ---------------------------------------------------------------------------------------

def fleet_stream(
    spark: SparkSession, fuel_path: str, type_path: str, out_dir: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep the fleet table current as rows of both registers arrive."""
    sums = os.path.join(out_dir, "sums")
    _start_table(spark, sums, SUMS)
    _start_waiting(spark, out_dir)
    fuels = table_stream(spark, fuel_path, "fuel_sheet_rows", files_per_batch).withColumn("kind", F.lit(FUEL))
    types = table_stream(spark, type_path, "type_sheet_rows", files_per_batch).withColumn("kind", F.lit(TYPE))

    def write(batch: DataFrame, batch_id: int) -> None:
        fuel_lines = fleet_plan.fuel_register_lines(batch.where(F.col("kind") == FUEL))
        type_rows = batch.where(F.col("kind") == TYPE).drop("kind")
        lines = fuel_lines.unionByName(_readable_type_lines(type_rows, out_dir, batch_id))
        last_change = F.max("changed_in").over(Window.partitionBy("year"))
        touched = _merge_sums(lines, sums, batch_id).withColumn("last_change", last_change).where(F.col("last_change") == batch_id)
        fleet = fleet_plan.fleet_from_totals(fleet_plan.totals_from_partials(touched))
        (
            fleet.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year")
            .parquet(os.path.join(out_dir, "fleet"))
        )

    _run(fuels.unionByName(types, allowMissingColumns=True), write, checkpoint)


def read_fleet(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_partitioned(spark, os.path.join(out_dir, "fleet"), sinks.FLEET_SCHEMA)


# Deliveries ---------------------------------------------------------------------------------

def first_deliveries_stream(spark: SparkSession, files_path: str, out_dir: str, checkpoint: str) -> None:
    """Keep the first delivery of each workbook name current from the delivery log."""
    first = os.path.join(out_dir, "first")
    _start_table(spark, first, FIRST_DELIVERIES)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(
            "register", "source_file", F.struct("delivered_at", "file_id").alias("first"), F.lit(1).cast("long").alias("deliveries")
        )
        merged = _latest(batch.sparkSession, first, FIRST_DELIVERIES, batch_id).unionByName(new)
        merged = merged.groupBy("register", "source_file").agg(F.min("first").alias("first"), F.sum("deliveries").alias("deliveries"))
        merged.write.mode("overwrite").parquet(_batch_path(first, batch_id))

    _run(table_stream(spark, files_path, "workbook_files"), write, checkpoint)


def read_first_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    return _latest(spark, os.path.join(out_dir, "first"), FIRST_DELIVERIES).select(
        "register", "source_file",
        F.col("first.file_id").alias("file_id"),
        F.col("first.delivered_at").alias("delivered_at"),
        year_from_path("source_file").alias("year"),
        (F.col("deliveries") - 1).alias("redeliveries"),
    )


def land_deliveries_stream(spark: SparkSession, files_path: str, out_dir: str, checkpoint: str) -> None:
    """Land the delivery log as it streams in, one folder per batch."""
    files = table_stream(spark, files_path, "workbook_files")
    landed = os.path.join(out_dir, "deliveries")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(landed, batch_id))

    _run(files, write, checkpoint)


def read_late_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late deliveries over everything landed so far, whatever order it arrived in."""
    landed = spark.read.schema(SCHEMAS["workbook_files"]).parquet(os.path.join(out_dir, "deliveries"))
    return late_deliveries(landed)
