"""Incremental ingest and fleet refresh as workbooks are delivered.

State lives in two tables under a folder on shared storage:

* the ledger: one row per ingested workbook name (register, source_file,
  year tag, the delivery that brought it), appended by each run;
* the output table, partitioned by year.

A run takes the next deliveries in (delivered_at, file_id) order whose names
are not in the ledger, keeping the first delivery of each name (a later
delivery of an ingested name changes nothing). It reads only those
workbooks' rows and stores their mergeable partial sums (lines, readable
counts, sum) per (year, state, label), partitioned by year. Years never
interact in the estimate, so the run then recomputes every touched year from
the stored partials of all its workbooks and overwrites just those year
partitions. Only then are the new names appended to the ledger.

Recomputing a year from its partials, rather than adding to the output, is
what makes the job safe to stop anywhere and to rerun. Each run has an id, names
its partials folder by it and writes it into its ledger rows; only folders of
recorded runs, and the run's own, are read. What a run left that died before its
ledger append is never counted, whichever deliveries the next run takes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcross.functions import vocab
from fleetcross.functions.columns import year_from_path
from fleetcross.plans import fleet as fleet_plan
from fleetcross.sources import sinks
from fleetcross.sources.sheets import conform_type_table, role_cells
from fleetcross.sources.tables import FUEL_REGISTER, TYPE_REGISTER

LEDGER_SCHEMA = T.StructType([
    T.StructField("register", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("run", T.StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "ledger")
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def next_deliveries(
    files: DataFrame, registers: list[str], ledger: DataFrame, limit: int | None
) -> DataFrame:
    """The next workbook names to ingest, each with its first delivery, in delivery order."""
    first = (
        files.where(F.col("register").isin(registers))
        .groupBy("register", "source_file")
        .agg(F.min(F.struct("delivered_at", "file_id")).alias("__first"))
        .select(
            "register", "source_file", year_from_path("source_file").alias("year"),
            F.col("__first.file_id").alias("file_id"),
            F.col("__first.delivered_at").alias("delivered_at"),
        )
    )
    pending = first.join(ledger.select("register", "source_file"), ["register", "source_file"], "left_anti")
    ordered = pending.orderBy("delivered_at", "file_id")
    return ordered.limit(limit) if limit else ordered


def _append_ledger(taken: DataFrame, state_dir: str) -> None:
    taken.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(
        os.path.join(state_dir, "ledger")
    )


def _overwrite_years(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def _rows_of(rows: DataFrame, names: DataFrame, register: str) -> DataFrame:
    wanted = names.where(F.col("register") == register).select("source_file").distinct()
    return rows.join(wanted, "source_file", "left_semi")


def _year_filter(years: list) -> F.Column:
    known = [y for y in years if y is not None]
    cond = F.col("year").isin(known)
    return cond | F.col("year").isNull() if len(known) < len(years) else cond


def _store_partials(
    spark: SparkSession, taken: DataFrame, partials: DataFrame, ledger: DataFrame, state_dir: str
) -> DataFrame:
    """Write this run's partial sums and read back those of every touched year.

    Only runs that the ledger records, and this one, are read. Partials are
    partitioned by run and year, so only the touched years are opened.
    """
    run = taken.first().run
    root = os.path.join(state_dir, "partials")
    partials.write.mode("overwrite").partitionBy("year").parquet(os.path.join(root, f"run={run}"))
    # The touched years are a handful of values bounded by the calendar.
    years = [r.year for r in taken.select("year").distinct().collect()]
    schema = T.StructType([*PARTIAL_SCHEMA.fields, T.StructField("run", T.StringType())])
    stored = spark.read.schema(schema).parquet(root).where(_year_filter(years))
    recorded = ledger.select("run").union(taken.select("run")).distinct()
    return stored.join(recorded, "run", "left_semi").drop("run")


PARTIAL_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("known", T.LongType()),
    T.StructField("total", T.DoubleType()),
])


def type_ingest_run(
    spark: SparkSession,
    files: DataFrame,
    type_rows: DataFrame,
    state_dir: str,
    limit: int | None = None,
) -> int:
    """One run of the incremental type ingest; returns how many workbooks it added.

    Only the rows of the run's new workbooks are read; each touched year is
    then recomputed from the stored partial sums of all its workbooks.
    """
    ledger = read_ledger(spark, state_dir)
    taken = _freeze(spark, next_deliveries(files, [TYPE_REGISTER], ledger, limit), state_dir)
    n = taken.count()
    if n == 0:
        return 0
    new_rows = _rows_of(type_rows, taken, TYPE_REGISTER)
    lines = conform_type_table(new_rows, cells=role_cells(new_rows)).where(
        F.col("vehicle_type").isin(list(vocab.MODELLED_TYPES))
    ).select(
        F.lit(fleet_plan.TYPE).alias("kind"), "year", "state",
        F.col("vehicle_type").alias("label"), "qty",
    )
    touched = _store_partials(spark, taken, fleet_plan.line_partials(lines), ledger, state_dir)
    counts = fleet_plan.totals_from_partials(touched).select(
        "year", "state", F.col("label").alias("vehicle_type"), "qty"
    )
    _overwrite_years(counts, os.path.join(state_dir, "type_counts"))
    _append_ledger(taken, state_dir)
    return n


def fleet_refresh_run(
    spark: SparkSession,
    files: DataFrame,
    fuel_rows: DataFrame,
    type_rows: DataFrame,
    state_dir: str,
    limit: int | None = None,
) -> int:
    """One run of the incremental fleet refresh; returns how many workbooks it added."""
    ledger = read_ledger(spark, state_dir)
    taken = _freeze(
        spark, next_deliveries(files, [FUEL_REGISTER, TYPE_REGISTER], ledger, limit), state_dir
    )
    n = taken.count()
    if n == 0:
        return 0
    lines = fleet_plan.register_lines(
        _rows_of(fuel_rows, taken, FUEL_REGISTER), _rows_of(type_rows, taken, TYPE_REGISTER)
    )
    touched = _store_partials(spark, taken, fleet_plan.line_partials(lines), ledger, state_dir)
    fleet = fleet_plan.fleet_from_totals(fleet_plan.totals_from_partials(touched))
    _overwrite_years(fleet, os.path.join(state_dir, "fleet"))
    _append_ledger(taken, state_dir)
    return n


def _freeze(spark: SparkSession, taken: DataFrame, state_dir: str) -> DataFrame:
    """Write this run's chosen deliveries once, so every step of the run sees the same set.

    The choice depends on the ledger, which the run itself appends to; a
    written copy cuts that dependency (and the lineage) on shared storage.
    """
    run = uuid.uuid4().hex
    path = os.path.join(state_dir, "runs", run)
    taken.withColumn("run", F.lit(run)).select(*LEDGER_SCHEMA.fieldNames()).write.parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def run_until_current(run, *args, limit: int | None = None) -> int:
    """Repeat runs until no delivery is pending; returns the number of runs that did work."""
    runs = 0
    while run(*args, limit=limit) > 0:
        runs += 1
    return runs


def read_type_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return sinks.read_partitioned(
        spark, os.path.join(state_dir, "type_counts"), sinks.TYPE_COUNTS_SCHEMA
    )


def read_fleet(spark: SparkSession, state_dir: str) -> DataFrame:
    return sinks.read_partitioned(spark, os.path.join(state_dir, "fleet"), sinks.FLEET_SCHEMA)
