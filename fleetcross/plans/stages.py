"""The estimate's intermediate tables, built step by step from the registers.

``Stages`` wires the operators of ``fleetcross.operators`` in the order the
estimate applies them. The cleaned fuel totals and type counts, at most 16
rows per (year, state), are written once to the shared checkpoint folder when
first used, so the raw registers are scanned once however many later steps
read them; every other attribute is a lazy DataFrame. Reports that need
several intermediate tables take them from here, so each is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetcross.operators import allocate, clean, ingest, reconcile
from fleetcross.session import materialize
from fleetcross.sources import sheets, tables


@dataclass
class Stages:
    fuel_rows: DataFrame
    type_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Stages:
        return cls(tables.fuel_rows(spark, folder), tables.type_rows(spark, folder))

    @cached_property
    def fuel_lines(self) -> DataFrame:
        return ingest.ingest_fuel_register(self.fuel_rows)

    @cached_property
    def fuel_totals(self) -> DataFrame:
        return materialize(clean.classify_fuel_totals(ingest.ingest_fuel_register(self.fuel_rows, summed=True)))

    @cached_property
    def raw_type_counts(self) -> DataFrame:
        # A small header-row job finds the cells that hold a role in some
        # workbook, so the main scan leaves the others (remarks) unread.
        rows = self.type_rows
        return ingest.ingest_type_register(rows, cells=sheets.role_cells(rows))

    @cached_property
    def raw_type_counts_stored(self) -> DataFrame:
        return materialize(self.raw_type_counts)

    @cached_property
    def type_counts(self) -> DataFrame:
        return clean.drop_unknown_states(self.raw_type_counts_stored)

    @cached_property
    def factor(self) -> DataFrame:
        return reconcile.yearly_correction_factor(self.fuel_totals, self.type_counts)

    @cached_property
    def corrected(self) -> DataFrame:
        return reconcile.rescale_type_counts(self.type_counts, self.factor)

    @cached_property
    def shares(self) -> DataFrame:
        return allocate.light_vehicle_shares(self.corrected)

    @cached_property
    def non_electric(self) -> DataFrame:
        return allocate.deduct_electric(self.corrected, self.shares, self.fuel_totals)

    @cached_property
    def utility(self) -> DataFrame:
        return allocate.allocate_utility(self.non_electric, self.corrected, self.fuel_totals)

    @cached_property
    def cars(self) -> DataFrame:
        return allocate.allocate_cars(self.non_electric, self.corrected, self.fuel_totals)

    @cached_property
    def light_trucks(self) -> DataFrame:
        return allocate.allocate_light_trucks(self.non_electric, self.corrected, self.fuel_totals)

    @cached_property
    def single_fuel(self) -> DataFrame:
        return allocate.assign_single_fuel(self.corrected)

    @cached_property
    def fleet(self) -> DataFrame:
        return allocate.assemble_fleet(self.cars, self.utility, self.light_trucks, self.single_fuel)
