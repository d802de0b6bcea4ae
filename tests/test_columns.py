"""Edge cases of the column rules: rounding, number reading, year tags, header
names, exclusion with NULL, strict sums and three-valued branches."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcross.functions.columns import (
    cell,
    known_state,
    normalize_name,
    parse_decimal,
    round_half_even,
    strict_if,
    strict_sum,
    year_from_path,
)
from fleetcross.sources.sheets import header_names


def _values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_half_even_ties_and_no_negative_zero(spark):
    got = _values(spark, [0.5, 1.5, 2.5, -2.5, -0.2, 604.5, 7.5, None], "double", round_half_even)
    assert got == [0.0, 2.0, 2.0, -2.0, 0.0, 604.0, 8.0, None]
    assert math.copysign(1.0, got[4]) == 1.0


def test_parse_decimal_is_lenient_only_for_numbers(spark):
    texts = [" 12 ", "1e3", "1,234", "x", "350.0", "1.35e3", "-", "N/D", "", "  ", "7\t",
             "+5", "-2.5", ".5", "0x1A", "12d", None]
    got = _values(spark, texts, "string", parse_decimal)
    assert got == [12.0, 1000.0, None, None, 350.0, 1350.0, None, None, None, None, 7.0,
                   5.0, -2.5, 0.5, None, None, None]


def test_cell_trims_and_blanks_to_null(spark):
    got = _values(spark, [" SP ", "\tRJ\n", "", "   ", None, "Não se Aplica"], "string", cell)
    assert got == ["SP", "RJ", None, None, None, "Não se Aplica"]


def test_year_from_file_name_only(spark):
    paths = [
        "frota-tipo/frota_tipo_2019_lote001_02.xlsx",
        "frota-combustivel/frota_combustivel_122013_x.xlsx",
        "frota-tipo/fleet.xlsx",
        "data/2018/frota_tipo_lote01.xlsx",
        "fleet_2019.xlsx",
    ]
    assert _values(spark, paths, "string", year_from_path) == [2019, 1220, None, None, 2019]


def test_header_names(spark):
    df = spark.createDataFrame(
        [("UF ", 1), ("Tipo Veículo", 2), ("Qtd. Veículos", 3), ("Município", 4),
         ("Observação", 5), ("  ", 6), ("Tipo Veículo", 7)],
        "h string, p int",
    )
    got = [r[0] for r in df.select(normalize_name("h", "p")).collect()]
    assert got == ["uf", "tipo_veiculo", "qtd_veiculos", "municipio", "observacao", "x6",
                   "tipo_veiculo"]


def test_header_names_decomposed_accents(spark):
    # Decomposed form: 'e' followed by a combining acute accent.
    df = spark.createDataFrame([("Tipo Veículo", 1)], "h string, p int")
    assert df.select(normalize_name("h", "p")).first()[0] == "tipo_veiculo"


def test_exclusion_keeps_null_and_near_misses(spark):
    states = ["AA", None, "Sem Informação", "NÃ£o se Aplica", "sem informação",
              "Sem Informação", " Não Identificado"]
    df = spark.createDataFrame([(s,) for s in states], "state string")
    kept = [r[0] for r in df.where(known_state("state")).collect()]
    assert kept == ["AA", None, "sem informação", "Sem Informação", " Não Identificado"]


def test_strict_sum_and_null_group(spark):
    df = spark.createDataFrame(
        [("a", 5.0), ("a", None), ("b", 1.0), ("b", 2.0), (None, 3.0), (None, 4.0)],
        "k string, x double",
    )
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("x").alias("s")).collect()}
    assert got == {"a": None, "b": 3.0, None: 7.0}


def test_strict_if_null_condition(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(strict_if(F.col("x") > 0, F.lit("a"), F.lit("b"))).collect()]
    assert got == ["a", "b", None]


def test_header_names_are_unique_and_ascii(spark):
    row = spark.createDataFrame([("A", "A", "A 2", "Š", "Ação")], "a string, b string, c string, d string, e string")
    names = row.select(header_names(("a", "b", "c", "d", "e")).alias("n")).first().n
    assert [x.name for x in names] == ["a", "a_2", "a_2_2", "s", "acao"]
