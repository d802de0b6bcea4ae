"""Series of municipalities: unreadable counts filled from other years. All counts are made up for the tests."""

from __future__ import annotations

from compare import diff

from fleetcross import jobs
from fleetcross.plans import municipal

LINES = "register string, year int, state string, municipality string, vehicle_type string, fuel string, qty double"


def test_values_are_filled_from_the_series(spark):
    def series(town, values):
        return [("tipo", year, "SP", town, "ONIBUS", None, qty) for year, qty in values]

    rows = series("A", [(2010, 10.0), (2011, None), (2013, 15.0), (2014, None), (None, None)])
    rows += series("B", [(2010, None), (2011, None), (2012, 4.0), (2013, None), (2014, 9.0), (2014, None)])
    rows += series(None, [(2010, None)]) + [("tipo", 2010, "Sem Informação", "C", "ONIBUS", None, None), ("tipo", 2010, "SP", "A", "REBOQUE", None, None)]
    rows += [("combustivel", 2011, "SP", "A", None, "ALCOOL", 1.0), ("combustivel", 2012, "SP", "A", None, "ALCOOL", None), ("combustivel", 2013, "SP", "A", None, "ALCOOL", 2.0)]
    found = municipal.filled_values(spark.createDataFrame(rows, LINES)).collect()
    got = {(r.register, r.municipality, r.year): (r.qty, r.filled) for r in found}
    assert got == {
        ("tipo", "A", 2010): (10.0, False), ("tipo", "A", 2011): (12.0, True), ("tipo", "A", 2013): (15.0, False), ("tipo", "A", 2014): (15.0, True),
        ("tipo", "A", None): (None, False), ("tipo", "B", 2010): (4.0, True), ("tipo", "B", 2011): (4.0, True), ("tipo", "B", 2012): (4.0, False),
        ("tipo", "B", 2013): (4.0, True), ("tipo", "B", 2014): (4.0, True), ("tipo", None, 2010): (0.0, True),
        ("combustivel", "A", 2011): (1.0, False), ("combustivel", "A", 2012): (2.0, True), ("combustivel", "A", 2013): (2.0, False),
    }


def test_years_without_gaps_keep_their_estimate(spark, sample):
    rows = jobs.fleet_with_gaps_filled(spark, sample).collect()
    plain = [tuple(r) for r in jobs.fleet_by_type_and_fuel(spark, sample).collect()]
    whole = {r.year for r in rows if not r.filled}
    assert whole and diff([tuple(r)[:5] for r in rows if r.year in whole], [r for r in plain if r[0] in whole]) == []
    assert len(rows) == len(plain) and all(r.qty is not None for r in rows if r.filled and r.fuel == "diesel" and r.vehicle_type == "onibus")


def test_only_series_with_gaps_are_followed(spark):
    def series(register, town, kind, fuel, values):
        return [(register, year, "SP", town, kind, fuel, qty) for year, qty in zip((2010, 2011, 2012), values)]

    def lines(unread):
        rows = series("tipo", None, "AUTOMOVEL", None, (10.0, unread, 20.0))
        for town in ("A", "B"):
            rows += series("tipo", town, "AUTOMOVEL", None, (100.0, 200.0, 300.0))
            rows += series("combustivel", town, None, "GASOLINA", (105.0, 210.0, 305.0))
        return spark.createDataFrame(rows, LINES)

    values = municipal.values_by_need(lines(None)).where("register = 'tipo'").collect()
    assert {(r.has_gaps, r.year): r.qty for r in values} == {
        (True, 2010): 10.0, (True, 2011): None, (True, 2012): 20.0, (None, 2010): 200.0, (None, 2011): 400.0, (None, 2012): 600.0,
    }
    assert len(values) == 6
    # 15 lies between the neighbouring years of the lines without a municipality, which no town's values join.
    got, want = (municipal.fleet_with_gaps_filled(lines(x)).collect() for x in (None, 15.0))
    assert diff([tuple(r)[:5] for r in got], [tuple(r)[:5] for r in want]) == []
    assert {r.year: r.filled for r in got} == {2010: 0, 2011: 1, 2012: 0}
