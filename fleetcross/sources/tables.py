"""Reading the register tables.

Each register arrives as the decoded worksheets of its workbooks: one row per
sheet row, every cell as text. ``read_table`` reads one such table from a
folder of Parquet files; callers pass the folder, nothing here names one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FUEL_SHEET_ROWS = "fuel_sheet_rows"
TYPE_SHEET_ROWS = "type_sheet_rows"
WORKBOOK_FILES = "workbook_files"

# Declared schemas, so that a scan never infers and a stream can be started.
SCHEMAS: dict[str, T.StructType] = {
    FUEL_SHEET_ROWS: T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.IntegerType())]
        + [T.StructField(f"col{i}", T.StringType()) for i in range(1, 5)]
    ),
    TYPE_SHEET_ROWS: T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.IntegerType())]
        + [T.StructField(f"col{i}", T.StringType()) for i in range(1, 6)]
    ),
    WORKBOOK_FILES: T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("register", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
}

FUEL_REGISTER = "frota-combustivel"
TYPE_REGISTER = "frota-tipo"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """A pattern matching a table in ``folder``, as one file or a folder of part files."""
    return os.path.join(folder, f"{name}.parquet*")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One register table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def fuel_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FUEL_SHEET_ROWS)


def type_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TYPE_SHEET_ROWS)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORKBOOK_FILES)
