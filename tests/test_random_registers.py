"""Random small registers: the fused estimate and the step-by-step jobs agree
with the DuckDB statement of the rules, whatever rows are absent, unreadable,
repeated or placed under a placeholder or missing state."""

from __future__ import annotations

import os
import tempfile

from compare import diff, duck
from conftest import fuel_rows, type_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetcross import duckdb_sql
from fleetcross.functions import vocab
from fleetcross.plans.fleet import fleet_by_type_and_fuel
from fleetcross.plans.stages import Stages

STATES = ["AA", "BB", None, "Sem Informação"]
YEARS = [2019, 2020]
COUNT = st.one_of(st.integers(0, 400), st.sampled_from([None, "-", "12.5", " 7 "]))


@st.composite
def registers(draw):
    fuel, types = {}, {}
    for year in YEARS:
        fuel_lines = []
        for state in STATES:
            for label in draw(st.lists(st.sampled_from(vocab.MODELLED_FUEL_LABELS + ("GASOGENIO",)),
                                       max_size=8)):
                fuel_lines.append((state, "TOWN", label, draw(COUNT)))
        fuel[f"frota-combustivel/frota_combustivel_{year}_lote000_01.xlsx"] = fuel_lines
        type_lines = []
        for state in STATES:
            for vtype in draw(st.lists(st.sampled_from(vocab.MODELLED_TYPES + ("REBOQUE",)),
                                       max_size=12)):
                type_lines.append((state, vtype, draw(COUNT)))
        types[f"frota-tipo/frota_tipo_{year}_lote000_01.xlsx"] = (("UF", "TIPO", "QTDE"), type_lines)
    return fuel, types


def _rows(df):
    return [tuple(r) for r in df.collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(registers())
def test_estimate_matches_sql_on_random_registers(spark, regs):
    fuel_files, type_files = regs
    fuel, types = fuel_rows(spark, fuel_files), type_rows(spark, type_files)
    folder = tempfile.mkdtemp(prefix="run-")
    fuel.coalesce(1).write.parquet(os.path.join(folder, "fuel_sheet_rows.parquet"))
    types.coalesce(1).write.parquet(os.path.join(folder, "type_sheet_rows.parquet"))
    spark.createDataFrame([], "file_id bigint, source_file string, register string, "
                          "delivered_at timestamp, byte_size bigint, sheet_name string, "
                          "note string").write.parquet(os.path.join(folder, "workbook_files.parquet"))
    con = duck(folder)
    want = con.execute(duckdb_sql.FLEET_BY_TYPE_AND_FUEL_SQL).fetchall()
    assert diff(_rows(fleet_by_type_and_fuel(fuel, types)), want) == []
    assert diff(_rows(Stages(fuel, types).fleet), want) == []
