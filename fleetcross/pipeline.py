"""Run the whole estimate from the register tables to stored tables and CSV.

    python -m fleetcross.pipeline INPUT_FOLDER OUTPUT_FOLDER

INPUT_FOLDER holds ``fuel_sheet_rows``, ``type_sheet_rows`` (and optionally
``workbook_files``) as Parquet. OUTPUT_FOLDER receives:

* ``fuel_lines/``   the raw fuel table, partitioned by year;
* ``fuel_lines_csv/`` the same as CSV parts, in year order;
* ``type_counts/``  type counts per year, state and type, partitioned by year;
* ``type_counts_csv/`` one CSV file of the type counts, in key order;
* ``quarantine_fuel/``, ``quarantine_type/`` data lines that cannot
  contribute to the estimate, with the reasons;
* ``fleet/``        the fleet estimate, partitioned by year;
* ``fleet_csv/``    one CSV file of the fleet estimate, in key order.

Name a new folder for each run: results of an earlier run are never replaced,
and a write over them fails. The estimate is computed from the stored tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fleetcross.operators import clean, ingest
from fleetcross.plans import fleet as fleet_plan
from fleetcross.plans import quality
from fleetcross.session import SESSION_CONF
from fleetcross.sources import sinks, tables


def run(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    fuel_rows = tables.fuel_rows(spark, input_folder)
    type_rows = tables.type_rows(spark, input_folder)

    lines = sinks.store_lines(ingest.ingest_fuel_register(fuel_rows), output_folder)
    counts = sinks.store_table(ingest.ingest_type_register(type_rows), output_folder, "type_counts", ["vehicle_type"])
    sinks.store_quarantine(quality.quarantine_bad_fuel_rows(lines), f"{output_folder}/quarantine_fuel")
    sinks.store_quarantine(quality.quarantine_bad_type_rows(type_rows), f"{output_folder}/quarantine_type")

    fleet = fleet_plan.fleet_from_tables(clean.classify_fuel_totals(lines), clean.drop_unknown_states(counts))
    sinks.store_table(fleet, output_folder, "fleet", ["vehicle_type", "fuel"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("fleetcross-pipeline")
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    run(builder.getOrCreate(), args.input_folder, args.output_folder)


if __name__ == "__main__":
    main()
