"""The whole estimate from registers to stored tables and CSV files."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

import pytest

from fleetcross import pipeline


def text_rows(folder: Path) -> list[list[str]]:
    """Rows of all parts in order, without the headers of later parts."""
    rows: list[list[str]] = []
    for part in sorted(folder.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as lines:
            own = list(csv.reader(lines))
        rows += own[1:] if rows else own
    return rows


def test_run_stores_tables_and_matching_csv(spark, sample, tmp_path):
    pipeline.run(spark, sample, str(tmp_path))
    for name in ("fuel_lines", "type_counts", "fleet"):
        stored, exported = spark.read.parquet(str(tmp_path / name)), text_rows(tmp_path / f"{name}_csv")
        assert len(exported) == stored.count() + 1 > 1
        years = [row[exported[0].index("year")] for row in exported[1:]]
        assert years == sorted(years)  # NA sorts last, as digits come before letters
        assert not any(row[exported[0].index("qty")].endswith(".0") for row in exported[1:])
    assert len(list((tmp_path / "fleet_csv").glob("part-*"))) == 1
    for name in ("quarantine_fuel", "quarantine_type"):
        assert spark.read.parquet(str(tmp_path / name)).where("size(reasons) = 0").count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        pipeline.run(spark, sample, str(tmp_path))
