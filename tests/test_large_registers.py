"""What keeps jobs over large registers cheap: cells are read once, and lines are shuffled once."""

from __future__ import annotations

import re

from fleetcross.operators import clean, ingest
from fleetcross.plans import fleet, municipal
from fleetcross.sources import sheets
from fleetcross.sources.tables import SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def registers(spark):
    return [spark.createDataFrame([], SCHEMAS[name]) for name in ("fuel_sheet_rows", "type_sheet_rows")]


def test_filters_do_not_read_cells_again(spark):
    text = plan(clean.classify_fuel_totals(ingest.ingest_fuel_register(registers(spark)[0])))
    # Trimmed text and the year in a name are derived once; a filter on them adds no copy.
    assert text.count("regexp_extract(") <= 4
    assert text.count("trim(") <= 8


def test_a_series_is_shuffled_once(spark):
    text = plan(municipal.municipal_series_gaps(ingest.union_by_name(*registers(spark))))
    assert len(re.findall(r"hashpartitioning\([^)]*municipality", text)) == 1


def test_a_row_finds_its_header_once(spark):
    text = plan(sheets.header_scan(registers(spark)[1]))
    assert text.index("Generate") < text.index("Join")  # plans are printed from the last step to the first


def test_alike_rows_are_summed_before_their_cells_are_trimmed(spark):
    fuel, types = registers(spark)
    totals = clean.classify_fuel_totals(ingest.ingest_fuel_register(fuel, summed=True))
    for df in (totals, ingest.ingest_type_register(types), fleet.fleet_by_type_and_fuel(fuel, types)):
        # What a sum works out from its own result is not printed.
        assert "EndsWith(" not in plan(df)
    assert "EndsWith(" in plan(ingest.ingest_fuel_register(fuel))


def test_sums_of_alike_rows_keep_unreadable_counts(spark):
    name = "fuel_2010.xlsx"
    rows = [(name, 1, "UF", "M", "C", "Q")] + [
        (name, i, state, "A", label, qty)
        for i, (state, label, qty) in enumerate([("SP", "DIESEL", "1"), (" SP", "DIESEL", "2"), ("SP", "DIESEL", "3"), ("RJ", "DIESEL", "4"), ("RJ", "DIESEL ", "?")], 2)
    ]
    lines = ingest.ingest_fuel_register(spark.createDataFrame(rows, SCHEMAS["fuel_sheet_rows"]), summed=True)
    assert sorted((r.year, r.state, r.qty or 0) for r in lines.collect()) == [(2010, "RJ", 0), (2010, "RJ", 4.0), (2010, "SP", 2.0), (2010, "SP", 4.0)]
    assert [tuple(r) for r in clean.classify_fuel_totals(lines).collect()] == [(2010, "SP", "Diesel", 6.0)]
