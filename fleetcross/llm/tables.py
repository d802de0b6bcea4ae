"""Helpers for large tables: stored intermediates, checked broadcasts, running totals without hot groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcross.session import run_dir

ROWS_PER_CELL = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and Spark knows its size when it plans joins. Python functions in
    ``df`` get batches of about ``BATCH_BYTES``: those of long texts would
    otherwise take up to 64 MB, several times over, in Spark and in each worker.
    """
    spark = df.sparkSession
    path, before = run_dir(spark, name), spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def named(columns: list[str]) -> list[Column]:
    """The columns of these names, whatever characters a name holds."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in columns]


def free_names(wanted: list[str], taken: list[str]) -> list[str]:
    """``wanted`` names, each with as many underscores after it as it takes to differ from those ``taken``."""
    used, free = {name.lower() for name in taken}, []
    for name in wanted:
        while name.lower() in used:
            name += "_"
        free.append(name)
        used.add(name.lower())
    return free


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``id, doc``: each row of ``docs`` as a struct with an id that no other row has.

    That is its doc_id if all rows have one of their own; otherwise rows get
    new ids and are stored with them, so that every later step sees the same.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("doc"))
    every, distinct = rows.agg(F.count("*"), F.count_distinct("id")).first()
    return rows if every == distinct else stored(rows.withColumn("id", F.monotonically_increasing_id()), "row_ids")


def broadcast_up_to(rows: int, df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; larger tables are joined by shuffling."""
    return F.broadcast(df) if df.count() <= rows else df


def with_running_total(rows: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that come before in ``order``.

    ``key`` and ``order`` must not be null; ``order`` is a hash, spread evenly
    over its range. Its range is cut into cells, so a key with a third of all
    rows is spread over many tasks: each sums one cell and starts from the
    total of the cells before.
    """
    cells = max(1, rows.count() // ROWS_PER_CELL)
    rows = rows.withColumn("cell", F.pmod(F.shiftright(order, 20), F.lit(cells)))
    sums = rows.groupBy(key, "cell").agg(F.sum(value).alias("inside"))
    before = Window.partitionBy(key).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "cell", F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(key, "cell").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(sums, [key, "cell"]).withColumn(name, total.cast("long")).drop("cell", "start")
