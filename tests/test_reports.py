"""Jobs without an SQL statement, checked against brute force in pandas,
exact round trips, or their stated accuracy, on the sample and odd tables."""

from __future__ import annotations

import csv
import io
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from compare import diff, duck
from pyspark.sql import functions as F

from fleetcross import duckdb_sql, jobs
from fleetcross.functions import vocab
from fleetcross.functions.columns import year_from_path
from fleetcross.plans import raking
from fleetcross.plans.fleet import fleet_by_type_and_fuel
from fleetcross.plans.stages import Stages


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def test_fused_equals_staged(spark, folder):
    s = Stages.read(spark, folder)
    fused = [tuple(r) for r in jobs.fleet_by_type_and_fuel(spark, folder).collect()]
    assert diff(fused, [tuple(r) for r in s.fleet.collect()]) == []


def test_fleet_has_twenty_rows_per_cell_and_balances(spark, folder):
    fleet = _pdf(jobs.fleet_by_type_and_fuel(spark, folder))
    sizes = fleet.groupby(["year", "state"], dropna=False).size()
    assert (sizes == 20).all()
    check = _pdf(jobs.fleet_balance_check(spark, folder))
    # Every type balances except cars whose gasoline rest was floored at zero.
    unbalanced = check[check["balanced"].eq(False) & (check["vehicle_type"] != "automovel")]
    assert unbalanced.empty


def test_top_municipalities_brute_force(spark, folder):
    got = _pdf(jobs.top_municipalities_by_fleet(spark, folder))
    mix = _pdf(jobs.fuel_mix_by_municipality(spark, folder))
    mix = mix[mix["fuel"].notna() & mix["year"].notna() & mix["state"].notna()
              & mix["municipality"].notna()]
    per = mix.groupby(["year", "state", "municipality"])["qty"].sum(min_count=1).reset_index()
    per = per.rename(columns={"qty": "vehicles"})
    per["__null"] = per["vehicles"].isna()
    per = per.sort_values(["year", "state", "__null", "vehicles", "municipality"],
                          ascending=[True, True, True, False, True], kind="mergesort")
    per["rank"] = per.groupby(["year", "state"]).cumcount() + 1
    want = per[per["rank"] <= 10][["year", "state", "rank", "municipality", "vehicles"]]
    assert diff([tuple(r) for r in got.itertuples(index=False)],
                [tuple(r) for r in want.itertuples(index=False)]) == []


def test_sort_rows_positions(spark, folder):
    got = _pdf(jobs.sort_rows(spark, folder))
    assert sorted(got["pos"]) == list(range(1, len(got) + 1))
    lines = got.copy()
    lines["__null"] = lines["year"].isna()
    want = lines.sort_values(["__null", "year", "source_file", "row_no"]).reset_index(drop=True)
    ordered = got.sort_values("pos").reset_index(drop=True)
    assert ordered[["source_file", "row_no"]].equals(want[["source_file", "row_no"]])


def test_export_csv_round_trip(spark, sample):
    lines = _pdf(jobs.export_fleet_csv(spark, sample)).sort_values("line_no")
    assert list(lines["line_no"]) == list(range(len(lines)))
    assert lines.iloc[0]["text"] == "year,state,vehicle_type,fuel,qty"
    text = "\n".join(lines["text"]) + "\n"
    parsed = list(csv.reader(io.StringIO(text)))
    fleet = [tuple(r) for r in jobs.fleet_by_type_and_fuel(spark, sample).collect()]
    assert len(parsed) - 1 == len(fleet)
    back = [
        (None if y == "NA" else int(y), None if s == "NA" else s, t, f,
         None if q == "NA" else float(q))
        for y, s, t, f, q in parsed[1:]
    ]
    assert diff(back, fleet) == []
    for q in (r[4] for r in parsed[1:]):
        assert q == "NA" or "." not in q and "E" not in q and q != "-0"


def test_staging_round_trip_is_exact(spark, folder):
    s = Stages.read(spark, folder)
    back = [tuple(r) for r in jobs.staging_roundtrip(spark, folder).collect()]
    written = [("tipo", *r) for r in s.raw_type_counts.collect()]
    written += [("combustivel", *r) for r in s.fuel_totals.collect()]
    assert diff(back, [tuple(r) for r in written]) == []


def test_approx_distinct_within_five_percent(spark, folder):
    got = {(r.year, r.state): r.estimate for r in jobs.approx_distinct_municipalities(spark, folder).collect()}
    con = duck(folder)
    exact = dict(((y, s), n) for y, s, n in con.execute(duckdb_sql._with("fuel_lines") + """
        SELECT year, state, count(DISTINCT municipality) FROM fuel_lines
        WHERE year IS NOT NULL AND state IS NOT NULL AND municipality IS NOT NULL GROUP BY ALL
    """).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_approx_quantiles_rank_error(spark, folder):
    got = _pdf(jobs.approx_municipal_fleet_quantiles(spark, folder))
    mix = _pdf(jobs.fuel_mix_by_municipality(spark, folder))
    mix = mix[mix["fuel"].notna() & mix["year"].notna() & mix["state"].notna()
              & mix["municipality"].notna()]
    per = mix.groupby(["year", "state", "municipality"])["qty"].sum(min_count=1).reset_index()
    for r in got.itertuples(index=False):
        values = np.sort(per[(per["year"] == r.year) & (per["state"] == r.state)]["qty"].dropna())
        assert r.n == len(per[(per["year"] == r.year) & (per["state"] == r.state)])
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            if len(values) == 0:
                continue
            exact_rank = math.ceil(q * len(values))
            ranks = np.flatnonzero(values == v) + 1
            slack = max(1, 0.01 * len(values))
            assert ranks.size and min(abs(ranks - exact_rank)) <= slack, (r, q, v)


def _rake_one(tm, cm, max_sweeps=1000, tol=1e-9):
    """Plain per-cell loop over the pairs, sweep by sweep."""
    x = [1.0] * len(vocab.TYPE_FUEL_PAIRS)
    types, classes = list(vocab.MODELLED_TYPES), list(vocab.FUEL_CLASSES)
    for _ in range(max_sweeps):
        for groups, margins, pos in ((types, tm, 0), (classes, cm, 1)):
            for g, m in zip(groups, margins):
                idx = [i for i, p in enumerate(vocab.TYPE_FUEL_PAIRS) if p[pos] == g]
                s = sum(x[i] for i in idx)
                if s != 0:
                    for i in idx:
                        x[i] *= m / s
        ok = True
        for groups, margins, pos in ((types, tm, 0), (classes, cm, 1)):
            for g, m in zip(groups, margins):
                s = sum(x[i] for i, p in enumerate(vocab.TYPE_FUEL_PAIRS) if p[pos] == g)
                ok &= abs(s - m) <= tol * abs(m)
        if ok:
            return x, True
    return x, False


def test_raking_matches_a_plain_loop(spark, sample):
    s = Stages.read(spark, sample)
    margins = _pdf(raking.cell_margins(s.corrected, s.fuel_totals)).head(12)
    got = _pdf(jobs.rake_fleet_to_margins(spark, sample))
    for cell in margins.itertuples(index=False):
        tm = [getattr(cell, f"m_{vocab.type_label(t)}") for t in vocab.MODELLED_TYPES]
        cm = [getattr(cell, f"k_{vocab.FUEL_CLASS_COLUMN[c]}") for c in vocab.FUEL_CLASSES]
        x, converged = _rake_one(tm, cm)
        rows = got[(got["year"] == cell.year) & (got["state"] == cell.state)]
        by_pair = {(r.vehicle_type, r.fuel): (r.qty, r.converged) for r in rows.itertuples()}
        for (t, f), v in zip(vocab.TYPE_FUEL_PAIRS, x):
            qty, conv = by_pair[(t, f)]
            assert conv == converged
            assert math.isclose(qty, v, rel_tol=1e-9, abs_tol=1e-6)


def test_years_are_independent(spark, sample):
    s = Stages.read(spark, sample)
    full = [tuple(r) for r in jobs.fleet_by_type_and_fuel(spark, sample).collect()]
    year = sorted({r[0] for r in full if r[0] is not None})[len({r[0] for r in full}) // 2]
    only = [rows.where(year_from_path("source_file") == year) for rows in (s.fuel_rows, s.type_rows)]
    alone = [tuple(r) for r in fleet_by_type_and_fuel(*only).collect()]
    assert alone and diff(alone, [r for r in full if r[0] == year]) == []


def test_row_order_and_partitioning_do_not_matter(spark, sample):
    s = Stages.read(spark, sample)
    shuffled = [rows.repartition(5).orderBy(F.rand(7)) for rows in (s.fuel_rows, s.type_rows)]
    want = [tuple(r) for r in fleet_by_type_and_fuel(s.fuel_rows, s.type_rows).collect()]
    assert diff([tuple(r) for r in fleet_by_type_and_fuel(*shuffled).collect()], want) == []


def test_electric_share_follows_the_electric_total(spark, sample):
    """The share of every light type is the cell's electric total over its light vehicles, up to rounding."""
    electric = {(r.year, r.state): r.qty for r in jobs.classify_fuel_totals(spark, sample).where("fuel = 'Elétrico'").collect()}
    rows = jobs.electric_share_of_fleet(spark, sample).collect()
    light = {}
    for r in rows:
        light.setdefault((r.year, r.state), []).append(r.corrected)
    assert rows and all(len(x) == 4 for x in light.values())
    for r in rows:
        own = light[r.year, r.state]
        if r.share is not None and None not in own:
            assert abs(r.share - electric.get((r.year, r.state), 0) / sum(own)) <= 0.5 / r.corrected + 1e-9
