"""Shared fixtures: one local Spark session, sample folders, and helpers that
build sheet-row tables from small Python lists."""

from __future__ import annotations

import os

import pytest

from fleetcross.session import local_session
from fleetcross.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="fleetcross-tests")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def fuel_rows(spark, files: dict[str, list[tuple]]):
    """Fuel sheet rows: per file, a header row then (state, municipality, label, count) rows."""
    rows = []
    for path, lines in files.items():
        rows.append((path, 1, "UF", "Município", "Combustível", "Qtd"))
        for i, (state, town, label, qty) in enumerate(lines, start=2):
            rows.append((path, i, state, town, label, None if qty is None else str(qty)))
    return spark.createDataFrame(rows, SCHEMAS["fuel_sheet_rows"])


def type_rows(spark, files: dict[str, tuple[tuple, list[tuple]]]):
    """Type sheet rows: per file, a header tuple and data tuples of up to five cells."""
    def pad(cells: tuple) -> tuple:
        return tuple(cells) + (None,) * (5 - len(cells))

    rows = []
    for path, (header, lines) in files.items():
        rows.append((path, 1) + pad(header))
        for i, line in enumerate(lines, start=2):
            rows.append((path, i) + pad(tuple(None if v is None else str(v) for v in line)))
    return spark.createDataFrame(rows, SCHEMAS["type_sheet_rows"])
