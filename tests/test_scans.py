"""Worksheet scans: header naming, role resolution, and workbooks whose header
does not resolve."""

from __future__ import annotations

import pytest
from conftest import fuel_rows, type_rows

from fleetcross import jobs
from fleetcross.operators.ingest import ingest_type_register
from fleetcross.sources import sheets

GOOD = "frota-tipo/frota_tipo_2016_lote000_01.xlsx"
TWO_TYPES = "frota-tipo/frota_tipo_2017_lote000_01.xlsx"
NO_COUNT = "frota-tipo/frota_tipo_2018_lote000_01.xlsx"


@pytest.fixture(scope="module")
def rows(spark):
    return type_rows(spark, {
        GOOD: (("UF ", "Município", "Tipo Veículo", "Qtd. Veículos"), [("SP", "A", "AUTOMOVEL", "3")]),
        TWO_TYPES: (("UF", "TIPO", "Tipo Veículo", "QTD"), [("SP", "AUTOMOVEL", "AUTOMOVEL", "4")]),
        NO_COUNT: (("UF", "TIPO", "Total"), [("SP", "AUTOMOVEL", "5")]),
    })


def test_header_scan_width_and_empty_header(spark):
    rows = type_rows(spark, {
        "frota-tipo/frota_tipo_2020_a.xlsx": (
            ("UF", None, "Qtd", None, None), [("SP", "x", "5", "y", "z"), (" ", None, "7", None, None)]
        ),
    })
    got = sorted(tuple(r) for r in sheets.header_scan(rows).collect())
    assert got == sorted([
        ("frota-tipo/frota_tipo_2020_a.xlsx", 2, "uf", "SP"),
        ("frota-tipo/frota_tipo_2020_a.xlsx", 2, "x2", "x"),
        ("frota-tipo/frota_tipo_2020_a.xlsx", 2, "qtd", "5"),
        ("frota-tipo/frota_tipo_2020_a.xlsx", 3, "uf", None),
        ("frota-tipo/frota_tipo_2020_a.xlsx", 3, "qtd", "7"),
    ])


def test_repeated_header_names_get_suffixes(spark):
    rows = type_rows(spark, {"f_2020.xlsx": (("UF", "uf", "Tipo", "TIPO", "Qtd"), [])})
    names = [r.name for r in sheets.header_cells(rows).orderBy("position").collect()]
    assert names == ["uf", "uf_2", "tipo", "tipo_2", "qtd"]
    report = sheets.header_resolution_report(rows).first()
    # 'uf' matches once exactly; 'tipo' and 'tipo_2' both start with 'tipo'.
    assert (report.state_col, report.type_col, report.qty_col, report.ok) == (1, None, 5, False)


def test_resolution_report(spark, rows):
    got = {r.source_file: (r.state_col, r.type_col, r.qty_col, r.ok)
           for r in sheets.header_resolution_report(rows).collect()}
    assert got == {
        GOOD: (1, 3, 4, True),
        TWO_TYPES: (1, None, 4, False),
        NO_COUNT: (1, 2, None, False),
    }


def test_strict_ingest_names_the_workbook(spark, rows):
    with pytest.raises(Exception, match="frota_tipo_201[78]"):
        ingest_type_register(rows).collect()


def test_columns_of_a_scan_have_names_of_their_own(spark):
    rows = type_rows(spark, {"frota-tipo/2015.xlsx": (("X2", None, "UF", None, "x4"), [("a", "b", "SP", "c", "d")]), "frota-tipo/2016.xlsx": ((), [("a",)])})
    found = {r.column: r.value for r in sheets.header_scan(rows).collect()}
    assert found == {"x2": "a", "x2_2": "b", "uf": "SP", "x4": "c", "x4_2": "d"}


def test_lines_of_an_unresolved_workbook_stay(spark, tmp_path):
    rows = type_rows(spark, {"frota-tipo/2015.xlsx": (("UF", "QTD"), [("SP", 4)]), "frota-tipo/2016.xlsx": ((), [("RJ", 5)])})
    rows.write.parquet(f"{tmp_path}/type_sheet_rows.parquet")
    found = sorted(((r.year, r.state, r.vehicle_type, r.qty) for r in jobs.conform_type_table(spark, str(tmp_path)).collect()), key=str)
    assert found == [(2015, "SP", None, 4.0), (2016, None, None, None)]


def joins(spark, df) -> str:
    """The plan of ``df`` where Spark takes every table for too large to broadcast by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_headers_of_a_large_register_reach_its_rows_without_a_shuffle(spark, rows):
    for df in (sheets.header_scan(rows), sheets.resolved_rows(rows, strict=False)):
        plan = joins(spark, df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    years = {(r.source_file, r.year) for r in sheets.resolved_rows(rows.where("source_file != 'x'"), strict=False).collect()}
    assert years == {(GOOD, 2016), (TWO_TYPES, 2017), (NO_COUNT, 2018)}


def test_type_rows_are_summed_over_the_workbooks_of_a_year(spark):
    files = {f"tipo_2020_{k:02}.xlsx": (("UF", "TIPO", "QTD"), [("SP", "AUTOMOVEL", k)] * 3) for k in (1, 2)}
    sums = sheets.conformed_sums(sheets.resolved_rows(type_rows(spark, files)), by=("year",))
    assert [tuple(r) for r in sums.collect()] == [(2020, "SP", "AUTOMOVEL", 9.0)]
