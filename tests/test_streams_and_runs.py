"""Streams and incremental runs give the batch result however input is split.

Inputs are small invented registers written as several Parquet files, so a
stream sees them in several batches, with a type workbook's header arriving
after its data rows.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from compare import diff
from conftest import fuel_rows, type_rows

from pyspark.sql import functions as F

from fleetcross import jobs
from fleetcross.operators.ingest import ingest_type_register
from fleetcross.plans import fleet as fleet_plan
from fleetcross.plans import incremental
from fleetcross.plans.fleet import fleet_by_type_and_fuel
from fleetcross.plans.stages import Stages
from fleetcross.sources.sheets import conform_type_table
from fleetcross.sources.tables import SCHEMAS
from fleetcross.streaming import jobs as streams

FUEL_FILE = "frota-combustivel/frota_combustivel_2020_lote000_01.xlsx"
TYPE_FILE_A = "frota-tipo/frota_tipo_2020_lote000_01.xlsx"
TYPE_FILE_B = "frota-tipo/frota_tipo_2020_lote000_02.xlsx"


@pytest.fixture(scope="module")
def registers(spark):
    fuel = fuel_rows(spark, {FUEL_FILE: [
        ("AA", "TOWN 1", "ALCOOL/GASOLINA", 350), ("AA", "TOWN 1", "GASOLINA", 870),
        ("AA", "TOWN 2", "DIESEL", 170), ("AA", "TOWN 2", "ALCOOL", 30),
        ("BB", "TOWN 3", "ELETRICO/FONTE EXTERNA", 10), ("BB", "TOWN 3", "ALCOOL/GASOLINA", 800),
        ("BB", "TOWN 3", "GAS NATURAL VEICULAR", "N/D"), (" BB ", "TOWN 4", "DIESEL", "50.0"),
    ]})
    header = ("Tipo Veículo", "Uf", "Qtd. Veículos", "Município", "Observação")
    types = type_rows(spark, {
        TYPE_FILE_A: (header, [
            ("AUTOMOVEL", "AA", 600, "TOWN 1", None), ("UTILITARIO", "AA", 100, "TOWN 1", None),
            ("CAMINHONETE", "AA", 200, "TOWN 2", None), ("ONIBUS", "AA", "20", "TOWN 2", None),
        ]),
        TYPE_FILE_B: (header, [
            ("AUTOMOVEL", "BB", 600, "TOWN 3", "nota"), ("MOTOCICLETA", "BB", 300, "TOWN 3", None),
            ("CAMIONETA", "BB", "1e2", "TOWN 4", None), ("AUTOMOVEL", None, 5, "TOWN 5", None),
        ]),
    })
    return fuel, types


def _write_in_pieces(df, folder: str, pieces: list) -> str:
    """Write the rows selected by each predicate as its own file, in order."""
    os.makedirs(folder, exist_ok=True)
    for i, pred in enumerate(pieces):
        df.where(pred).coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}.parquet"))
    return os.path.join(folder, "part*.parquet")


def _stream_inputs(spark, registers):
    fuel, types = registers
    base = tempfile.mkdtemp(prefix="run-")
    # Type data rows first, their headers last; fuel in two pieces.
    type_glob = _write_in_pieces(types, os.path.join(base, "types"), [
        (types.source_file == TYPE_FILE_A) & (types.row_no >= 2),
        (types.source_file == TYPE_FILE_B) & (types.row_no <= 3),
        types.row_no == 1,
        (types.source_file == TYPE_FILE_B) & (types.row_no > 3),
    ])
    fuel_glob = _write_in_pieces(fuel, os.path.join(base, "fuel"), [
        fuel.row_no <= 4, fuel.row_no > 4,
    ])
    return base, fuel_glob, type_glob


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_type_stream_holds_rows_until_header(spark, registers):
    base, _, type_glob = _stream_inputs(spark, registers)
    out = os.path.join(base, "out")
    streams.type_counts_stream(spark, type_glob, out, os.path.join(out, "ck"), files_per_batch=1)
    want = Stages(*registers).type_counts
    assert diff(_rows(streams.read_type_counts(spark, out)), _rows(want)) == []


def test_fleet_stream_equals_batch_and_survives_restart(spark, registers):
    base, fuel_glob, type_glob = _stream_inputs(spark, registers)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    streams.fleet_stream(spark, fuel_glob, type_glob, out, ck, files_per_batch=1)
    # A restart with nothing new changes nothing.
    streams.fleet_stream(spark, fuel_glob, type_glob, out, ck, files_per_batch=1)
    want = fleet_by_type_and_fuel(*registers)
    assert diff(_rows(streams.read_fleet(spark, out)), _rows(want)) == []


def test_fuel_stream_equals_batch(spark, registers):
    base, fuel_glob, _ = _stream_inputs(spark, registers)
    out = os.path.join(base, "out")
    streams.fuel_totals_stream(spark, fuel_glob, out, os.path.join(out, "ck"), files_per_batch=1)
    want = Stages(*registers).fuel_totals
    assert diff(_rows(streams.read_fuel_totals(spark, out)), _rows(want)) == []


def test_replayed_batch_changes_nothing(spark, registers):
    base, _, type_glob = _stream_inputs(spark, registers)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    streams.type_counts_stream(spark, type_glob, out, ck, files_per_batch=1)
    # Without the mark that the last batch is done, the next run plays it again.
    last = max((x for x in os.listdir(os.path.join(ck, "commits")) if x.isdigit()), key=int)
    done = [last, f".{last}.crc"]
    shutil.copytree(ck, ck + "2", ignore=lambda folder, _: done if folder.endswith("commits") else [])
    streams.type_counts_stream(spark, type_glob, out, ck + "2", files_per_batch=1)
    assert diff(_rows(streams.read_type_counts(spark, out)), _rows(Stages(*registers).type_counts)) == []


def test_registered_stream_goes_on_where_it_stopped(spark, registers):
    _, types = registers
    folder = tempfile.mkdtemp(prefix="run-")
    table = os.path.join(folder, "type_sheet_rows.parquet")
    spark.conf.set("spark.fleetcross.state.dir", tempfile.mkdtemp(prefix="run-"))
    try:
        types.where(types.source_file == TYPE_FILE_A).coalesce(1).write.parquet(table)
        first = _rows(jobs.stream_type_counts(spark, folder))
        types.where(types.source_file == TYPE_FILE_B).coalesce(1).write.mode("append").parquet(table)
        second = _rows(jobs.stream_type_counts(spark, folder))
    finally:
        spark.conf.unset("spark.fleetcross.state.dir")
    assert 0 < len(first) < len(second)
    assert diff(second, _rows(Stages(*registers).type_counts)) == []


def _deliveries(spark):
    import datetime as dt

    t = dt.datetime(2021, 2, 1)
    rows = [
        (1, TYPE_FILE_B, "frota-tipo", t + dt.timedelta(days=3)),
        (2, TYPE_FILE_A, "frota-tipo", t),
        (3, TYPE_FILE_A, "frota-tipo", t + dt.timedelta(days=9)),
        (4, FUEL_FILE, "frota-combustivel", t + dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(
        [(i, f, r, d, 100, "Planilha1", None) for i, f, r, d in rows], SCHEMAS["workbook_files"]
    )


@pytest.mark.parametrize("limit", [1, 2, None])
def test_incremental_runs_do_not_depend_on_run_size(spark, registers, limit):
    fuel, types = registers
    files = _deliveries(spark)
    state = tempfile.mkdtemp(prefix="run-")
    incremental.run_until_current(
        incremental.fleet_refresh_run, spark, files, fuel, types, state, limit=limit
    )
    # Rerunning once everything is handled changes nothing.
    assert incremental.fleet_refresh_run(spark, files, fuel, types, state, limit=limit) == 0
    got = incremental.read_fleet(spark, state)
    assert diff(_rows(got), _rows(fleet_by_type_and_fuel(fuel, types))) == []


@pytest.mark.parametrize("limit", [None, 1])
def test_incremental_ingest_recovers_from_a_lost_ledger_append(spark, registers, limit):
    _, types = registers
    files = _deliveries(spark)
    state = tempfile.mkdtemp(prefix="run-")
    # A first attempt stores the partial sums of two workbooks, then stops
    # before recording them in the ledger.
    ledger = incremental.read_ledger(spark, state)
    taken = incremental._freeze(
        spark, incremental.next_deliveries(files, ["frota-tipo"], ledger, 2), state
    )
    lines = conform_type_table(types.join(taken.select("source_file"), "source_file", "left_semi"))
    partials = fleet_plan.line_partials(
        lines.select(F.lit("T").alias("kind"), "year", "state",
                     F.col("vehicle_type").alias("label"), "qty")
    )
    incremental._store_partials(spark, taken, partials, ledger, state)
    # Before the restart, a delivery arrives that comes first of all.
    late = files.agg(F.min("delivered_at").alias("at")).select(F.col("at") - F.expr("INTERVAL 1 DAY")).first()[0]
    name = "frota-tipo/frota_tipo_2020_lote000_03.xlsx"
    files = files.union(spark.createDataFrame([(99, name, "frota-tipo", late, 1, "s", None)], files.schema))
    types = types.union(type_rows(spark, {name: (("UF", "TIPO", "QTD"), [("AA", "ONIBUS", 1000)])}))
    incremental.run_until_current(incremental.type_ingest_run, spark, files, types, state, limit=limit)
    want = ingest_type_register(types)
    assert diff(_rows(incremental.read_type_counts(spark, state)), _rows(want)) == []
