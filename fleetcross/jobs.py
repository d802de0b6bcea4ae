"""Every job as a function of (spark, folder).

``folder`` holds the register tables (``fuel_sheet_rows``, ``type_sheet_rows``,
``workbook_files``) as Parquet. Most functions return a lazy DataFrame. Those
that use a cleaned table several times store it first, so they run jobs when
called; ingest, the fleet, exports, quarantine, staging, incremental runs and
streams write under the session's
shared folder and return what they read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetcross.functions import vocab
from fleetcross.operators import allocate, clean, ingest, reconcile, relational
from fleetcross.plans import fleet as fleet_plan
from fleetcross.plans import history, incremental, losses, municipal, quality, raking, reports, spellings
from fleetcross.plans.stages import Stages
from fleetcross.session import run_dir, state_dir
from fleetcross.streaming import jobs as streams
from fleetcross.sources import sheets, sinks, tables


def _stages(spark: SparkSession, folder: str) -> Stages:
    return Stages.read(spark, folder)


# Ingest and scans -----------------------------------------------------------

def ingest_fuel_register(spark: SparkSession, folder: str) -> DataFrame:
    lines = ingest.ingest_fuel_register(tables.fuel_rows(spark, folder))
    return sinks.store_lines(lines, run_dir(spark, "fuel_register"), compression="gzip")


def ingest_type_register(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.type_rows(spark, folder)
    counts = ingest.ingest_type_register(rows, cells=sheets.role_cells(rows))
    return sinks.store_table(counts, run_dir(spark, "type_register"), "type_counts", ["vehicle_type"])


def scan_workbooks_positional(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.positional_scan(tables.fuel_rows(spark, folder))


def scan_workbooks_header(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.header_scan(tables.type_rows(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.header_cells(tables.type_rows(spark, folder))


def header_resolution_report(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.header_resolution_report(tables.type_rows(spark, folder))


def conform_type_table(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.conform_type_table(tables.type_rows(spark, folder), strict=False)


def tag_year_from_path(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.tag_year_from_path(
        tables.workbook_files(spark, folder),
        tables.fuel_rows(spark, folder),
        tables.type_rows(spark, folder),
    )


def lenient_numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.lenient_numeric_cast(tables.fuel_rows(spark, folder), tables.type_rows(spark, folder))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.union_by_name(tables.fuel_rows(spark, folder), tables.type_rows(spark, folder))


def unify_register_spellings(spark: SparkSession, folder: str) -> DataFrame:
    unified = spellings.unify_register_spellings(union_by_name(spark, folder))
    path = os.path.join(run_dir(spark, "unified_registers"), "lines")
    sinks.write_partitioned(unified, path)
    return sinks.read_partitioned(spark, path, unified.schema)


# Cleaning and relational steps ---------------------------------------------------

def classify_fuel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).fuel_totals


def drop_unknown_states(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).type_counts


def filter_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    lines = _stages(spark, folder).fuel_lines
    return clean.filter_exclusion(lines).select(
        "source_file", "row_no", "year", "state", "municipality", "fuel", "qty"
    )


def grouped_strict_sum(spark: SparkSession, folder: str) -> DataFrame:
    return relational.grouped_strict_sum(_stages(spark, folder).fuel_lines)


def recode_categories(spark: SparkSession, folder: str) -> DataFrame:
    return relational.recode_categories(_stages(spark, folder).fuel_lines)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    lines = _stages(spark, folder).fuel_lines.select("year", "source_file", "row_no")
    # Lines of one workbook share its year, so a workbook is a block of the order.
    positioned = relational.global_positions(lines, ["year", "source_file"], ["row_no"])
    return positioned.select("pos", "year", "source_file", "row_no")


def share_of_group(spark: SparkSession, folder: str) -> DataFrame:
    return relational.share_of_group(_stages(spark, folder).fuel_totals)


def pivot_single(spark: SparkSession, folder: str) -> DataFrame:
    return relational.pivot_single(_stages(spark, folder).fuel_totals)


def unpivot_columns(spark: SparkSession, folder: str) -> DataFrame:
    wide = relational.pivot_single(_stages(spark, folder).fuel_totals)
    cols = [vocab.FUEL_CLASS_COLUMN[c] for c in vocab.FUEL_CLASSES]
    return relational.unpivot_columns(wide, ["year", "state"], cols, "fuel", "qty")


# Reconciliation and allocation ----------------------------------------------------

def yearly_correction_factor(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).factor


def join_year_lookup(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reconcile.join_year_lookup(s.type_counts, s.factor)


def rescale_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).corrected


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reconcile.rounding_report(s.type_counts, s.factor)


def light_vehicle_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).shares


def join_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return allocate.join_composite_key(s.corrected, s.shares, s.fuel_totals)


def deduct_electric(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).non_electric


def join_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return allocate.join_fan_out(s.non_electric, s.fuel_totals)


def pivot_multi(spark: SparkSession, folder: str) -> DataFrame:
    return allocate.pivot_multi(_stages(spark, folder).non_electric)


def strict_conditional(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return allocate.strict_conditional(s.non_electric, s.fuel_totals)


def allocate_utility(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).utility


def allocate_cars(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).cars


def allocate_light_trucks(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).light_trucks


def assign_single_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).single_fuel


def assemble_fleet(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder).fleet


def _fleet(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.type_rows(spark, folder)
    return fleet_plan.fleet_by_type_and_fuel(
        tables.fuel_rows(spark, folder), rows, sheets.role_cells(rows)
    )


def fleet_by_type_and_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.store_table(_fleet(spark, folder), run_dir(spark, "fleet"), "fleet", ["vehicle_type", "fuel"])


# Sinks ---------------------------------------------------------------------------

def export_fleet_csv(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.csv_lines(
        fleet_by_type_and_fuel(spark, folder),
        ["year", "state", "vehicle_type", "fuel", "qty"],
        outer=["year", "state"],
        inner=["vehicle_type", "fuel"],
    )


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.csv_lines(
        ingest_type_register(spark, folder), ["year", "state", "vehicle_type", "qty"],
        outer=["year", "state"], inner=["vehicle_type"],
    )


def export_fuel_register_csv(spark: SparkSession, folder: str) -> DataFrame:
    lines = sinks.csv_lines(
        _stages(spark, folder).fuel_lines, ["state", "municipality", "fuel", "qty", "year"],
        outer=["year", "source_file"], inner=["row_no"],
    )
    return sinks.store_csv_lines(lines, run_dir(spark, "fuel_register_csv"), compression="gzip")


def staging_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return sinks.staging_roundtrip(
        spark, s.raw_type_counts, s.fuel_totals, run_dir(spark, "staging")
    )


# Reports -------------------------------------------------------------------------

def register_reconciliation_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.register_reconciliation_by_state(s.fuel_totals, s.type_counts, s.factor)


def register_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.register_gap_report(s.fuel_totals, s.type_counts)


def year_void_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.year_void_report(s.fuel_totals, s.type_counts, s.factor)


def _estimate(s: Stages) -> DataFrame:
    """The fleet estimate from the cleaned tables of ``s``, so that the registers are read once."""
    return fleet_plan.fleet_from_tables(s.fuel_totals, s.type_counts)


def electric_share_of_fleet(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.electric_share_of_fleet(_estimate(s), s.corrected)


def fleet_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.fleet_balance_check(_estimate(s), s.corrected)


def negative_allocation_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.negative_allocation_report(
        _estimate(s), relational.pivot_single(s.fuel_totals)
    )


def fuel_mix_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fuel_mix_by_municipality(_stages(spark, folder).fuel_lines)


def type_mix_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.type_mix_by_municipality(
        ingest.type_municipality_lines(tables.type_rows(spark, folder))
    )


def fleet_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    estimate = fleet_by_type_and_fuel(spark, folder)
    return municipal.fleet_by_municipality(estimate, union_by_name(spark, folder))


def municipal_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return municipal.municipal_series_gaps(union_by_name(spark, folder))


def fleet_with_gaps_filled(spark: SparkSession, folder: str) -> DataFrame:
    return municipal.fleet_with_gaps_filled(union_by_name(spark, folder))


def estimate_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return losses.estimate_loss_report(_stages(spark, folder).fuel_lines, conform_type_table(spark, folder))


def fleet_estimate_vintages(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.type_rows(spark, folder)
    return history.fleet_estimate_vintages(
        tables.fuel_rows(spark, folder), rows, tables.workbook_files(spark, folder), sheets.role_cells(rows)
    )


def fleet_projection(spark: SparkSession, folder: str) -> DataFrame:
    return history.fleet_projection(fleet_by_type_and_fuel(spark, folder))


def top_municipalities_by_fleet(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_municipalities_by_fleet(fuel_mix_by_municipality(spark, folder))


def approx_municipal_fleet_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_municipal_fleet_quantiles(fuel_mix_by_municipality(spark, folder))


def approx_distinct_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_municipalities(_stages(spark, folder).fuel_lines)


def municipality_count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return reports.municipality_count_by_state(
        s.fuel_lines, ingest.type_municipality_lines(s.type_rows)
    )


def electric_fleet_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.electric_fleet_growth(_stages(spark, folder).fuel_totals)


def type_register_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.type_register_year_over_year(_stages(spark, folder).type_counts)


def state_fleet_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_fleet_ranking(_fleet(spark, folder))


def fleet_national_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fleet_national_rollup(_fleet(spark, folder))


# Data quality ----------------------------------------------------------------------

def quarantine_bad_fuel_rows(spark: SparkSession, folder: str) -> DataFrame:
    bad = quality.quarantine_bad_fuel_rows(_stages(spark, folder).fuel_lines)
    return sinks.store_quarantine(bad, run_dir(spark, "quarantine_fuel"))


def quarantine_bad_type_rows(spark: SparkSession, folder: str) -> DataFrame:
    bad = quality.quarantine_bad_type_rows(tables.type_rows(spark, folder))
    return sinks.store_quarantine(bad, run_dir(spark, "quarantine_type"))


def duplicate_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_sheet_lines(tables.fuel_rows(spark, folder), tables.type_rows(spark, folder))


def fuel_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fuel_label_profile(_stages(spark, folder).fuel_lines)


def workbook_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.workbook_delivery_audit(
        tables.workbook_files(spark, folder),
        tables.fuel_rows(spark, folder),
        tables.type_rows(spark, folder),
    )


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    out = state_dir(spark, "late_deliveries", folder)
    streams.land_deliveries_stream(
        spark, tables.stream_path(folder, tables.WORKBOOK_FILES), out, os.path.join(out, "checkpoint")
    )
    return streams.read_late_deliveries(spark, out)


# Incremental runs ------------------------------------------------------------------

def incremental_register_ingest(spark: SparkSession, folder: str) -> DataFrame:
    state = state_dir(spark, "incremental_register_ingest", folder)
    incremental.run_until_current(
        incremental.type_ingest_run,
        spark, tables.workbook_files(spark, folder), tables.type_rows(spark, folder), state,
    )
    return incremental.read_type_counts(spark, state)


def incremental_fleet_refresh(spark: SparkSession, folder: str) -> DataFrame:
    state = state_dir(spark, "incremental_fleet_refresh", folder)
    incremental.run_until_current(
        incremental.fleet_refresh_run,
        spark, tables.workbook_files(spark, folder), tables.fuel_rows(spark, folder),
        tables.type_rows(spark, folder), state,
    )
    return incremental.read_fleet(spark, state)


# Streams ---------------------------------------------------------------------------------

def stream_fuel_totals(spark: SparkSession, folder: str) -> DataFrame:
    out = state_dir(spark, "stream_fuel_totals", folder)
    streams.fuel_totals_stream(
        spark, tables.stream_path(folder, tables.FUEL_SHEET_ROWS), out, os.path.join(out, "checkpoint")
    )
    return streams.read_fuel_totals(spark, out)


def stream_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = state_dir(spark, "stream_type_counts", folder)
    streams.type_counts_stream(
        spark, tables.stream_path(folder, tables.TYPE_SHEET_ROWS), out, os.path.join(out, "checkpoint")
    )
    return streams.read_type_counts(spark, out)


def stream_fleet_estimate(spark: SparkSession, folder: str) -> DataFrame:
    out = state_dir(spark, "stream_fleet_estimate", folder)
    streams.fleet_stream(
        spark,
        tables.stream_path(folder, tables.FUEL_SHEET_ROWS),
        tables.stream_path(folder, tables.TYPE_SHEET_ROWS),
        out,
        os.path.join(out, "checkpoint"),
    )
    return streams.read_fleet(spark, out)


def stream_first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    out = state_dir(spark, "stream_first_deliveries", folder)
    streams.first_deliveries_stream(
        spark, tables.stream_path(folder, tables.WORKBOOK_FILES), out, os.path.join(out, "checkpoint")
    )
    return streams.read_first_deliveries(spark, out)


# Raking ------------------------------------------------------------------------------

def rake_fleet_to_margins(spark: SparkSession, folder: str) -> DataFrame:
    s = _stages(spark, folder)
    return raking.rake_fleet_to_margins(s.corrected, s.fuel_totals)
