"""The estimate over time, and plain decimals in CSV text. All workbooks and counts are made up for the tests."""

from __future__ import annotations

import datetime

from compare import diff
from conftest import fuel_rows, type_rows
from pyspark.sql import functions as F

from fleetcross import jobs
from fleetcross.plans import history
from fleetcross.plans.fleet import fleet_by_type_and_fuel
from fleetcross.sources import tables
from fleetcross.sources.sheets import TYPE_CELLS

FLEET = "year int, state string, vehicle_type string, fuel string, qty double"


def test_each_vintage_is_the_estimate_over_its_workbooks(spark, sample):
    fuels, types, files = (tables.read_table(spark, sample, name) for name in (tables.FUEL_SHEET_ROWS, tables.TYPE_SHEET_ROWS, tables.WORKBOOK_FILES))
    rows = [tuple(r) for r in jobs.fleet_estimate_vintages(spark, sample).collect()]
    years = sorted({r[0].year for r in files.select("delivered_at").collect()})
    assert {r[0] for r in rows} <= set(years)
    previous: dict = {}
    for as_of in (years[0], years[len(years) // 2], years[-2], years[-1]):
        known = files.where(F.year("delivered_at") <= as_of)
        only = [t.join(known.where(F.col("register") == register), "source_file", "left_semi") for t, register in ((fuels, tables.FUEL_REGISTER), (types, tables.TYPE_REGISTER))]
        want = [tuple(r) for r in fleet_by_type_and_fuel(*only).collect()]
        own = [r for r in rows if r[0] == as_of]
        assert diff([r[1:6] for r in own], want) == []
        if as_of == years[-1]:
            assert all(r[6] == previous.get(r[1:5]) for r in own)
            assert all(r[7] == (None if None in r[5:7] else r[5] - r[6]) for r in own)
        previous = {r[1:5]: r[5] for r in own}


def test_undelivered_workbooks_never_count(spark):
    towns = [("SP", "A", "GASOLINA", 10), ("SP", "A", "ALCOOL/GASOLINA", 30)]
    fuels = fuel_rows(spark, {"frota-combustivel/f_2020.xlsx": towns, "frota-combustivel/late_2020.xlsx": towns, "frota-combustivel/lost_2020.xlsx": towns})
    types = type_rows(spark, {"frota-tipo/t_2020.xlsx": (("UF", "TIPO", "QTDE"), [("SP", "MOTONETA", 10), ("SP", "AUTOMOVEL", 10)])})
    instants = [
        ("frota-combustivel", "frota-combustivel/f_2020.xlsx", "2021-01-05T00:00:00"), ("frota-tipo", "frota-tipo/t_2020.xlsx", "2020-12-31T23:59:59"),
        ("frota-combustivel", "frota-combustivel/late_2020.xlsx", "2023-05-01T00:00:00"), ("frota-combustivel", "frota-combustivel/f_2020.xlsx", "2024-05-01T00:00:00"),
        ("frota-tipo", "frota-combustivel/lost_2020.xlsx", "2021-05-01T00:00:00"),
    ]
    deliveries = [(i, name, register, datetime.datetime.fromisoformat(f"{at}+00:00"), 1, "s", None) for i, (register, name, at) in enumerate(instants)]
    files = spark.createDataFrame(deliveries, tables.SCHEMAS[tables.WORKBOOK_FILES])
    found = history.fleet_estimate_vintages(fuels, types, files, TYPE_CELLS).where("vehicle_type = 'motoneta'").collect()
    assert sorted((r.as_of, r.qty, r.prev_qty, r.revision) for r in found if r.as_of > 2020) == [(2021, 20.0, None, None), (2023, 40.0, 20.0, 20.0), (2024, 40.0, 40.0, 0.0)]
    assert [(r.qty, r.prev_qty) for r in found if r.as_of == 2020] == [(None, None)]


def test_projection_continues_lines(spark):
    rows = [(2010 + i, "SP", "onibus", "diesel", 100.0 - 30 * i) for i in (0, 1, 4)] + [(2012, "SP", "onibus", "diesel", None)]
    rows += [(2016, None, "onibus", "diesel", 5.0), (2016, "RJ", "onibus", "diesel", None), (None, "MG", "onibus", "diesel", 1.0)]
    found = history.fleet_projection(spark.createDataFrame(rows, FLEET)).collect()
    assert sorted((r.year, round(r.qty, 6), r.points) for r in found if r.state == "SP") == [(y, 100.0 - 30 * (y - 2010), 3) for y in range(2017, 2022)]
    assert {(r.state, r.qty, r.points) for r in found if r.state != "SP"} == {(None, None, 1), ("RJ", None, 0)}
    assert history.fleet_projection(spark.createDataFrame([], FLEET)).count() == 0
