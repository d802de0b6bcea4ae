"""A small worked case that exercises every branch of the estimate.

The registers below are invented. Each cell tests one rule: the plain path
(2020 AA), both flex caps and too little diesel (BB), a missing CNG class and
a missing electric class (CC), ethanol and CNG beyond the cars and spare
diesel beyond the light trucks (DD), a cell without cars that still counts in
the factor (EE), ties in the scaled counts (2021 AA) and a year without fuel
data (2022 AA).
"""

from __future__ import annotations

import pytest
from conftest import fuel_rows, type_rows

from fleetcross.functions import vocab
from fleetcross.plans.fleet import fleet_by_type_and_fuel
from fleetcross.plans.stages import Stages

TYPES = ["AUTOMOVEL", "UTILITARIO", "CAMINHONETE", "CAMIONETA", "CAMINHAO",
         "CAMINHAO TRATOR", "MICROONIBUS", "ONIBUS", "MOTOCICLETA", "MOTONETA"]
FULL = [600, 100, 200, 100, 40, 10, 10, 20, 300, 50]
TYPE_REGISTER = {
    (2020, "AA"): FULL,
    (2020, "BB"): FULL,
    (2020, "CC"): FULL,
    (2020, "DD"): FULL,
    (2020, "EE"): [None] + FULL[1:],
    (2021, "AA"): [403, 67, 135, 65, 27, 7, 5, 13, 201, 33],
    (2022, "AA"): FULL,
}
LABELS = ["ALCOOL", "GAS NATURAL VEICULAR", "ALCOOL/GASOLINA", "DIESEL",
          "ELETRICO/FONTE EXTERNA", "GASOLINA"]
FUEL_REGISTER = {
    (2020, "AA"): [30, 20, 350, 170, 10, 870],
    (2020, "BB"): [30, 20, 800, 50, 10, 500],
    (2020, "CC"): [30, None, 350, 170, None, 800],
    (2020, "DD"): [500, 150, 70, 480, 10, 300],
    (2020, "EE"): [30, 20, 100, 170, 10, 500],
    (2021, "AA"): [30, 20, 350, 170, 10, 854],
}

PAIRS = [
    ("automovel", "flex"), ("automovel", "gasolina"), ("automovel", "alcool"),
    ("automovel", "gnv"), ("automovel", "eletrico"), ("utilitario", "flex"),
    ("utilitario", "gasolina"), ("utilitario", "eletrico"), ("caminhonete", "diesel"),
    ("caminhonete", "gasolina"), ("caminhonete", "eletrico"), ("camioneta", "diesel"),
    ("camioneta", "gasolina"), ("camioneta", "eletrico"), ("caminhao", "diesel"),
    ("caminhaotrator", "diesel"), ("microonibus", "diesel"), ("onibus", "diesel"),
    ("motocicleta", "gasolina"), ("motoneta", "gasolina"),
]
N = None
# Expected counts per pair for 2020 AA, BB, CC, DD, 2021 AA and 2022 AA.
EXPECTED = [
    [300, 544, N, -56, 300, N], [244, 0, N, 0, 248, N], [30, 30, 30, 500, 30, N],
    [20, 20, N, 150, 20, N], [6, 6, 0, 6, 6, N], [50, 99, 50, 10, 50, N],
    [49, 0, 50, 89, 49, N], [1, 1, 0, 1, 1, N], [60, -20, 60, 267, 62, N],
    [138, 218, 140, -69, 138, N], [2, 2, 0, 2, 2, N], [30, -10, 30, 133, 30, N],
    [69, 109, 70, -34, 67, N], [1, 1, 0, 1, 1, N], [40, 40, 40, 40, 40, N],
    [10, 10, 10, 10, 10, N], [10, 10, 10, 10, 8, N], [20, 20, 20, 20, 20, N],
    [300, 300, 300, 300, 302, N], [50, 50, 50, 50, 50, N],
]
CELLS = [(2020, "AA"), (2020, "BB"), (2020, "CC"), (2020, "DD"), (2021, "AA"), (2022, "AA")]


def _registers(spark, extra_fuel=(), extra_type=()):
    fuel_files: dict[str, list] = {}
    for (year, state), counts in FUEL_REGISTER.items():
        lines = fuel_files.setdefault(f"frota-combustivel/frota_combustivel_{year}_lote000_01.xlsx", [])
        for label, qty in zip(LABELS, counts):
            if qty is not None:
                lines.append((state, "TOWN 1", label, qty))
    for year, line in extra_fuel:
        fuel_files.setdefault(f"frota-combustivel/frota_combustivel_{year}_lote000_01.xlsx", []).append(line)
    type_files: dict[str, tuple] = {}
    for (year, state), counts in TYPE_REGISTER.items():
        _, lines = type_files.setdefault(
            f"frota-tipo/frota_tipo_{year}_lote000_01.xlsx", (("UF", "TIPO", "QTDE"), [])
        )
        for vtype, qty in zip(TYPES, counts):
            if qty is not None:
                lines.append((state, vtype, qty))
    for year, line in extra_type:
        type_files[f"frota-tipo/frota_tipo_{year}_lote000_01.xlsx"][1].append(line)
    return fuel_rows(spark, fuel_files), type_rows(spark, type_files)


def _expected():
    out = {}
    for (vt, fu), values in zip(PAIRS, EXPECTED):
        for (year, state), v in zip(CELLS, values):
            out[(year, state, vt, fu)] = None if v is None else float(v)
    return out


def _as_dict(df):
    return {(r.year, r.state, r.vehicle_type, r.fuel): r.qty for r in df.collect()}


@pytest.fixture(scope="module")
def golden(spark):
    return _registers(spark)


def test_fused_estimate_matches_worked_case(golden):
    fuel, types = golden
    got = _as_dict(fleet_by_type_and_fuel(fuel, types))
    assert got == _expected()


def test_staged_estimate_matches_worked_case(golden):
    fuel, types = golden
    got = _as_dict(Stages(fuel, types).fleet)
    assert got == _expected()


def test_factor_of_each_year(golden):
    fuel, types = golden
    factor = {r.year: r.factor for r in Stages(fuel, types).factor.collect()}
    assert factor == {2020: 1.0, 2021: 1.5}


def test_noise_rows_change_nothing(spark):
    placeholders = list(vocab.PLACEHOLDER_STATES)
    extra_fuel = [(2020, (p, "TOWN 1", "DIESEL", 99)) for p in placeholders]
    extra_fuel += [
        (2020, ("AA", "TOWN 1", "GASOGENIO", 7)),
        (2020, (None, "TOWN 1", "DIESEL", 7)),
        (2020, ("CC", "TOWN 2", "GAS NATURAL VEICULAR", 5)),
        (2020, ("CC", "TOWN 3", "GAS NATURAL VEICULAR", None)),
    ]
    extra_type = [(2020, (p, "AUTOMOVEL", 99)) for p in placeholders]
    extra_type += [(2020, ("AA", "REBOQUE", 40))]
    fuel, types = _registers(spark, extra_fuel, extra_type)
    assert _as_dict(fleet_by_type_and_fuel(fuel, types)) == _expected()
    assert _as_dict(Stages(fuel, types).fleet) == _expected()


def test_unreadable_count_voids_the_year(spark):
    fuel, types = _registers(spark, extra_type=[(2021, ("AA", "MOTONETA", None))])
    got = _as_dict(fleet_by_type_and_fuel(fuel, types))
    for (year, state, vt, fu), qty in got.items():
        if year != 2021:
            continue
        if (vt, fu) == ("automovel", "alcool"):
            assert qty == 30
        elif (vt, fu) == ("automovel", "gnv"):
            assert qty == 20
        else:
            assert qty is None, (vt, fu, qty)
    assert got == _as_dict(Stages(fuel, types).fleet)
