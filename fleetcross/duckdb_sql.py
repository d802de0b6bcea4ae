"""The jobs' results stated in plain SQL for DuckDB, as an independent check.

Each constant is one complete query over the register tables registered as
views under their own names (``fuel_sheet_rows``, ``type_sheet_rows``,
``workbook_files``). The SQL follows the estimate's rules step by step over
long tables, the way the rules are written, not the way the Spark plans are
built, so that a slip in either shows up as a difference.

Shared steps are common table expressions; ``_with`` assembles the ones a
query needs, in dependency order.
"""

from __future__ import annotations

# White space trimmed from cells: blank, tab, line feed, carriage return,
# vertical tab, form feed.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_NUM = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _cell(c: str) -> str:
    return f"NULLIF(trim({c}, {_WS}), '')"


def _num(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _year(path: str) -> str:
    return (
        "TRY_CAST(NULLIF(regexp_extract(regexp_extract("
        f"{path}, '[^/]*$', 0), '[0-9]{{4}}', 0), '') AS INTEGER)"
    )


def _fix0(x: str) -> str:
    return f"(CASE WHEN ({x}) = 0 THEN 0.0 ELSE ({x}) END)"


def _eq(a: str, b: str, keys: tuple[str, ...] = ("year", "state")) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


_PLACEHOLDERS = (
    "'Não Identificado', 'Não se Aplica', 'Sem Informação', "
    "'NÃ£o Identificado', 'NÃ£o se Aplica', 'Sem InformaÃ§Ã£o'"
)
_MODELLED = (
    "'AUTOMOVEL', 'UTILITARIO', 'CAMINHONETE', 'CAMIONETA', 'CAMINHAO', "
    "'CAMINHAO TRATOR', 'MICROONIBUS', 'ONIBUS', 'MOTOCICLETA', 'MOTONETA'"
)
_FUEL_CLASS = """CASE
    WHEN fuel IN ('ALCOOL', 'ALCOOL/GAS NATURAL COMBUSTIVEL') THEN 'Álcool'
    WHEN fuel IN ('ALCOOL/GAS NATURAL VEICULAR', 'DIESEL/GAS NATURAL VEICULAR',
                  'GAS NATURAL VEICULAR', 'GASOLINA/ALCOOL/GAS NATURAL',
                  'GASOLINA/GAS NATURAL VEICULAR') THEN 'GNV'
    WHEN fuel IN ('ALCOOL/GASOLINA') THEN 'Flex'
    WHEN fuel IN ('DIESEL', 'DIESEL/GAS NATURAL COMBUSTIVEL') THEN 'Diesel'
    WHEN fuel IN ('ELETRICO/FONTE EXTERNA', 'ELETRICO/FONTE INTERNA',
                  'GASOLINA/ALCOOL/ELETRICO', 'GASOLINA/ELETRICO') THEN 'Elétrico'
    WHEN fuel IN ('GASOL/GAS NATURAL COMBUSTIVEL', 'GASOLINA') THEN 'Gasolina'
  END"""

_STRICT = "CASE WHEN count(qty) = count(*) THEN sum(qty) END"

_CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "fuel_lines": ((), f"""
  SELECT {_year('source_file')} AS year, {_cell('col1')} AS state,
         {_cell('col2')} AS municipality, {_cell('col3')} AS fuel, {_num('col4')} AS qty,
         source_file, row_no
  FROM fuel_sheet_rows WHERE row_no >= 2"""),
    "fuel_totals": (("fuel_lines",), f"""
  SELECT * FROM (
    SELECT year, state, {_FUEL_CLASS} AS fuel, {_STRICT} AS qty
    FROM fuel_lines
    WHERE state IS NULL OR state NOT IN ({_PLACEHOLDERS})
    GROUP BY ALL)
  WHERE year IS NOT NULL AND state IS NOT NULL AND fuel IS NOT NULL AND qty IS NOT NULL"""),
    "header_cells": ((), """
  SELECT source_file, position, header, CASE WHEN n = 1 THEN base ELSE base || '_' || n END AS name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, base ORDER BY position) AS n
    FROM (
      SELECT source_file, position, header,
             coalesce(NULLIF(regexp_replace(regexp_replace(lower(strip_accents(header)),
                      '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'x' || position) AS base
      FROM (
        SELECT source_file, 1 AS position, col1 AS header FROM type_sheet_rows WHERE row_no = 1
        UNION ALL SELECT source_file, 2, col2 FROM type_sheet_rows WHERE row_no = 1
        UNION ALL SELECT source_file, 3, col3 FROM type_sheet_rows WHERE row_no = 1
        UNION ALL SELECT source_file, 4, col4 FROM type_sheet_rows WHERE row_no = 1
        UNION ALL SELECT source_file, 5, col5 FROM type_sheet_rows WHERE row_no = 1)
      WHERE header IS NOT NULL))"""),
    "header_map": (("header_cells",), """
  SELECT source_file,
    CASE WHEN count(*) FILTER (WHERE name = 'uf') = 1
         THEN min(position) FILTER (WHERE name = 'uf') END AS state_col,
    CASE WHEN count(*) FILTER (WHERE starts_with(name, 'tipo')) = 1
         THEN min(position) FILTER (WHERE starts_with(name, 'tipo')) END AS type_col,
    CASE WHEN count(*) FILTER (WHERE starts_with(name, 'qtd')) = 1
         THEN min(position) FILTER (WHERE starts_with(name, 'qtd')) END AS qty_col,
    CASE WHEN count(*) FILTER (WHERE name = 'municipio') = 1
         THEN min(position) FILTER (WHERE name = 'municipio') END AS municipality_col,
    CASE WHEN count(*) FILTER (WHERE starts_with(name, 'municipio')) = 1
         THEN min(position) FILTER (WHERE starts_with(name, 'municipio')) END AS municipality_like_col
  FROM header_cells GROUP BY source_file"""),
    "type_data": (("header_map",), """
  SELECT r.*, m.state_col, m.type_col, m.qty_col, m.municipality_col, m.municipality_like_col,
         m.state_col IS NOT NULL AND m.type_col IS NOT NULL AND m.qty_col IS NOT NULL AS ok
  FROM type_sheet_rows r LEFT JOIN header_map m ON r.source_file = m.source_file
  WHERE r.row_no >= 2"""),
    "type_conformed": (("header_map",), f"""
  SELECT r.source_file, r.row_no, {_year('r.source_file')} AS year,
    {_cell("CASE m.state_col WHEN 1 THEN col1 WHEN 2 THEN col2 WHEN 3 THEN col3 WHEN 4 THEN col4 WHEN 5 THEN col5 END")} AS state,
    {_cell("CASE m.type_col WHEN 1 THEN col1 WHEN 2 THEN col2 WHEN 3 THEN col3 WHEN 4 THEN col4 WHEN 5 THEN col5 END")} AS vehicle_type,
    {_num("CASE m.qty_col WHEN 1 THEN col1 WHEN 2 THEN col2 WHEN 3 THEN col3 WHEN 4 THEN col4 WHEN 5 THEN col5 END")} AS qty
  FROM type_sheet_rows r LEFT JOIN header_map m ON r.source_file = m.source_file
  WHERE r.row_no >= 2"""),
    "type_counts_raw": (("type_conformed",), f"""
  SELECT year, state, vehicle_type, {_STRICT} AS qty
  FROM type_conformed WHERE vehicle_type IN ({_MODELLED})
  GROUP BY year, state, vehicle_type"""),
    "type_counts": (("type_counts_raw",), f"""
  SELECT * FROM type_counts_raw WHERE state IS NULL OR state NOT IN ({_PLACEHOLDERS})"""),
    "factor": (("fuel_totals", "type_counts"), f"""
  SELECT f.year, CAST(f.fuel_total AS DOUBLE) / NULLIF(t.type_total, 0) AS factor
  FROM (SELECT year, sum(qty) AS fuel_total FROM fuel_totals GROUP BY year) f
  LEFT JOIN (SELECT year, {_STRICT} AS type_total FROM type_counts GROUP BY year) t
    ON f.year IS NOT DISTINCT FROM t.year"""),
    "corrected": (("type_counts", "factor"), f"""
  SELECT c.year, c.state, c.vehicle_type, {_fix0('round_even(c.qty * f.factor, 0)')} AS qty
  FROM type_counts c LEFT JOIN factor f ON c.year IS NOT DISTINCT FROM f.year"""),
    "shares": (("corrected",), """
  SELECT year, state, vehicle_type,
         qty / NULLIF(CASE WHEN count(qty) OVER w = count(*) OVER w THEN sum(qty) OVER w END, 0)
           AS share
  FROM corrected
  WHERE vehicle_type IN ('AUTOMOVEL', 'UTILITARIO', 'CAMINHONETE', 'CAMIONETA')
  WINDOW w AS (PARTITION BY year, state)"""),
    "non_electric": (("corrected", "shares", "fuel_totals"), f"""
  SELECT c.year, c.state, c.vehicle_type,
    CASE WHEN s.share IS NULL THEN c.qty
         ELSE {_fix0('round_even(c.qty - s.share * coalesce(e.qty, 0), 0)')} END AS qty
  FROM corrected c
  LEFT JOIN shares s ON {_eq('c', 's', ('year', 'state', 'vehicle_type'))}
  LEFT JOIN (SELECT * FROM fuel_totals WHERE fuel = 'Elétrico') e ON {_eq('c', 'e')}"""),
    "fuel_wide": (("fuel_totals",), """
  SELECT year, state,
    max(qty) FILTER (WHERE fuel = 'Álcool') AS alcool,
    max(qty) FILTER (WHERE fuel = 'GNV') AS gnv,
    max(qty) FILTER (WHERE fuel = 'Flex') AS flex,
    max(qty) FILTER (WHERE fuel = 'Diesel') AS diesel,
    max(qty) FILTER (WHERE fuel = 'Elétrico') AS eletrico,
    max(qty) FILTER (WHERE fuel = 'Gasolina') AS gasolina
  FROM fuel_totals GROUP BY year, state"""),
    "car_utility_sum": (("non_electric",), f"""
  SELECT year, state, {_STRICT} AS s FROM non_electric
  WHERE vehicle_type IN ('AUTOMOVEL', 'UTILITARIO') GROUP BY year, state"""),
    "utility": (("non_electric", "corrected", "car_utility_sum", "fuel_wide"), f"""
  SELECT year, state,
    {_fix0('u_flex')} AS utilitario_flex, {_fix0('ru - u_flex')} AS utilitario_gasolina,
    {_fix0('cu - ru')} AS utilitario_eletrico
  FROM (
    SELECT *, CASE WHEN u > ru THEN ru WHEN u <= ru THEN round_even(u, 0) END AS u_flex
    FROM (
      SELECT r.year, r.state, r.qty AS ru, c.qty AS cu, (r.qty / NULLIF(s.s, 0)) * w.flex AS u
      FROM non_electric r
      LEFT JOIN corrected c ON {_eq('r', 'c', ('year', 'state', 'vehicle_type'))}
      LEFT JOIN car_utility_sum s ON {_eq('r', 's')}
      LEFT JOIN fuel_wide w ON {_eq('r', 'w')}
      WHERE r.vehicle_type = 'UTILITARIO'))"""),
    "cars": (("non_electric", "corrected", "car_utility_sum", "fuel_wide"), f"""
  SELECT year, state,
    {_fix0('car_flex')} AS automovel_flex,
    {_fix0('CASE WHEN q - a - car_flex - g < 0 THEN 0.0 WHEN q - a - car_flex - g >= 0 THEN q - a - car_flex - g END')} AS automovel_gasolina,
    {_fix0('a')} AS automovel_alcool, {_fix0('g')} AS automovel_gnv,
    {_fix0('ca - q')} AS automovel_eletrico, capped
  FROM (
    SELECT *,
      CASE WHEN (dem > q) OR (a + g + dem > q) THEN q - a - g
           WHEN NOT ((dem > q) OR (a + g + dem > q)) THEN round_even(dem, 0) END AS car_flex,
      (dem > q) OR (a + g + dem > q) AS capped
    FROM (
      SELECT r.year, r.state, r.qty AS q, c.qty AS ca, w.alcool AS a, w.gnv AS g,
             (r.qty / NULLIF(s.s, 0)) * w.flex AS dem
      FROM non_electric r
      LEFT JOIN corrected c ON {_eq('r', 'c', ('year', 'state', 'vehicle_type'))}
      LEFT JOIN car_utility_sum s ON {_eq('r', 's')}
      LEFT JOIN fuel_wide w ON {_eq('r', 'w')}
      WHERE r.vehicle_type = 'AUTOMOVEL'))"""),
    "light_trucks": (("non_electric", "corrected", "fuel_wide"), f"""
  SELECT year, state,
    {_fix0('round_even(d * (r1 / NULLIF(ps, 0)), 0)')} AS caminhonete_diesel,
    {_fix0('r1 - round_even(d * (r1 / NULLIF(ps, 0)), 0)')} AS caminhonete_gasolina,
    {_fix0('c1 - r1')} AS caminhonete_eletrico,
    {_fix0('round_even(d * (r2 / NULLIF(ps, 0)), 0)')} AS camioneta_diesel,
    {_fix0('r2 - round_even(d * (r2 / NULLIF(ps, 0)), 0)')} AS camioneta_gasolina,
    {_fix0('c2 - r2')} AS camioneta_eletrico
  FROM (
    SELECT p.year, p.state, p.r1, p.r2, p.c1, p.c2, p.ps,
      w.diesel - h.caminhao - h.trator - h.micro - h.onibus AS d
    FROM (
      SELECT r.year, r.state,
        max(r.qty) FILTER (WHERE r.vehicle_type = 'CAMINHONETE') AS r1,
        max(r.qty) FILTER (WHERE r.vehicle_type = 'CAMIONETA') AS r2,
        max(c.qty) FILTER (WHERE r.vehicle_type = 'CAMINHONETE') AS c1,
        max(c.qty) FILTER (WHERE r.vehicle_type = 'CAMIONETA') AS c2,
        CASE WHEN count(r.qty) = count(*) THEN sum(r.qty) END AS ps
      FROM non_electric r
      LEFT JOIN corrected c ON {_eq('r', 'c', ('year', 'state', 'vehicle_type'))}
      WHERE r.vehicle_type IN ('CAMINHONETE', 'CAMIONETA')
      GROUP BY r.year, r.state) p
    LEFT JOIN fuel_wide w ON {_eq('p', 'w')}
    LEFT JOIN (
      SELECT year, state,
        max(qty) FILTER (WHERE vehicle_type = 'CAMINHAO') AS caminhao,
        max(qty) FILTER (WHERE vehicle_type = 'CAMINHAO TRATOR') AS trator,
        max(qty) FILTER (WHERE vehicle_type = 'MICROONIBUS') AS micro,
        max(qty) FILTER (WHERE vehicle_type = 'ONIBUS') AS onibus
      FROM non_electric GROUP BY year, state) h ON {_eq('p', 'h')})"""),
    "single_fuel": (("corrected",), """
  SELECT year, state,
    max(qty) FILTER (WHERE vehicle_type = 'CAMINHAO') AS caminhao_diesel,
    max(qty) FILTER (WHERE vehicle_type = 'CAMINHAO TRATOR') AS caminhaotrator_diesel,
    max(qty) FILTER (WHERE vehicle_type = 'MICROONIBUS') AS microonibus_diesel,
    max(qty) FILTER (WHERE vehicle_type = 'ONIBUS') AS onibus_diesel,
    max(qty) FILTER (WHERE vehicle_type = 'MOTOCICLETA') AS motocicleta_gasolina,
    max(qty) FILTER (WHERE vehicle_type = 'MOTONETA') AS motoneta_gasolina
  FROM corrected
  WHERE vehicle_type IN ('CAMINHAO', 'CAMINHAO TRATOR', 'MICROONIBUS', 'ONIBUS',
                         'MOTOCICLETA', 'MOTONETA')
  GROUP BY year, state"""),
    "fleet": (("cars", "utility", "light_trucks", "single_fuel"), f"""
  SELECT year, state, split_part(type_fuel, '_', 1) AS vehicle_type,
         split_part(type_fuel, '_', 2) AS fuel, CAST(qty AS DOUBLE) AS qty
  FROM (
    SELECT a.year, a.state, a.automovel_flex, a.automovel_gasolina, a.automovel_alcool,
      a.automovel_gnv, a.automovel_eletrico, u.utilitario_flex, u.utilitario_gasolina,
      u.utilitario_eletrico, t.caminhonete_diesel, t.caminhonete_gasolina,
      t.caminhonete_eletrico, t.camioneta_diesel, t.camioneta_gasolina, t.camioneta_eletrico,
      s.caminhao_diesel, s.caminhaotrator_diesel, s.microonibus_diesel, s.onibus_diesel,
      s.motocicleta_gasolina, s.motoneta_gasolina
    FROM cars a
    LEFT JOIN utility u ON {_eq('a', 'u')}
    LEFT JOIN light_trucks t ON {_eq('a', 't')}
    LEFT JOIN single_fuel s ON {_eq('a', 's')})
  UNPIVOT INCLUDE NULLS (qty FOR type_fuel IN (
    automovel_flex, automovel_gasolina, automovel_alcool, automovel_gnv, automovel_eletrico,
    utilitario_flex, utilitario_gasolina, utilitario_eletrico,
    caminhonete_diesel, caminhonete_gasolina, caminhonete_eletrico,
    camioneta_diesel, camioneta_gasolina, camioneta_eletrico,
    caminhao_diesel, caminhaotrator_diesel, microonibus_diesel, onibus_diesel,
    motocicleta_gasolina, motoneta_gasolina))"""),
}


def _with(*names: str) -> str:
    """WITH clause holding the named steps and everything they depend on."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _CTES[n][0]:
            visit(dep)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n][1]}\n)" for n in order) + "\n"


INGEST_FUEL_REGISTER_SQL = _with("fuel_lines") + """
SELECT year, state, municipality, fuel, qty, source_file, row_no FROM fuel_lines"""

SCAN_WORKBOOKS_POSITIONAL_SQL = _with("fuel_lines") + """
SELECT source_file, row_no, state, municipality, fuel, qty FROM fuel_lines"""

CLASSIFY_FUEL_TOTALS_SQL = _with("fuel_totals") + "SELECT * FROM fuel_totals"

NORMALIZE_HEADERS_SQL = _with("header_cells") + "SELECT * FROM header_cells"

CONFORM_TYPE_TABLE_SQL = _with("type_conformed") + "SELECT * FROM type_conformed"

INGEST_TYPE_REGISTER_SQL = _with("type_counts_raw") + "SELECT * FROM type_counts_raw"

DROP_UNKNOWN_STATES_SQL = _with("type_counts") + "SELECT * FROM type_counts"

YEARLY_CORRECTION_FACTOR_SQL = _with("factor") + "SELECT * FROM factor"

RESCALE_TYPE_COUNTS_SQL = _with("corrected") + "SELECT * FROM corrected"

LIGHT_VEHICLE_SHARES_SQL = _with("shares") + "SELECT * FROM shares"

DEDUCT_ELECTRIC_SQL = _with("non_electric") + "SELECT * FROM non_electric"

ALLOCATE_UTILITY_SQL = _with("utility") + "SELECT * FROM utility"

ALLOCATE_CARS_SQL = _with("cars") + """
SELECT year, state, automovel_flex, automovel_gasolina, automovel_alcool, automovel_gnv,
       automovel_eletrico FROM cars"""

STRICT_CONDITIONAL_SQL = _with("cars") + "SELECT year, state, capped FROM cars"

ALLOCATE_LIGHT_TRUCKS_SQL = _with("light_trucks") + "SELECT * FROM light_trucks"

ASSIGN_SINGLE_FUEL_SQL = _with("single_fuel") + "SELECT * FROM single_fuel"

FLEET_BY_TYPE_AND_FUEL_SQL = _with("fleet") + "SELECT * FROM fleet"

PIVOT_SINGLE_SQL = _with("fuel_wide") + "SELECT * FROM fuel_wide"

GROUPED_STRICT_SUM_SQL = _with("fuel_lines") + f"""
SELECT year, state, fuel, {_STRICT} AS qty, count(*) AS lines
FROM fuel_lines GROUP BY year, state, fuel"""

FILTER_EXCLUSION_SQL = _with("fuel_lines") + f"""
SELECT source_file, row_no, year, state, municipality, fuel, qty FROM fuel_lines
WHERE state IS NULL OR state NOT IN ({_PLACEHOLDERS})"""

RECODE_CATEGORIES_SQL = _with("fuel_lines") + f"""
SELECT fuel, {_FUEL_CLASS} AS fuel_class
FROM (SELECT DISTINCT fuel FROM fuel_lines WHERE fuel IS NOT NULL)"""

SHARE_OF_GROUP_SQL = _with("fuel_totals") + """
SELECT year, state, fuel, qty, qty / NULLIF(sum(qty) OVER (PARTITION BY year, state), 0) AS share
FROM fuel_totals"""

JOIN_YEAR_LOOKUP_SQL = _with("type_counts", "factor") + """
SELECT c.year, c.state, c.vehicle_type, c.qty, f.factor
FROM type_counts c LEFT JOIN factor f ON c.year IS NOT DISTINCT FROM f.year"""

ROUND_HALF_EVEN_SQL = _with("type_counts", "factor") + f"""
SELECT c.year, c.state, c.vehicle_type, c.qty * f.factor AS scaled,
       {_fix0('round_even(c.qty * f.factor, 0)')} AS rounded
FROM type_counts c LEFT JOIN factor f ON c.year IS NOT DISTINCT FROM f.year"""

TAG_YEAR_FROM_PATH_SQL = f"""
SELECT source_file, {_year('source_file')} AS year FROM (
  SELECT source_file FROM workbook_files UNION
  SELECT source_file FROM fuel_sheet_rows UNION
  SELECT source_file FROM type_sheet_rows)"""

REGISTER_RECONCILIATION_BY_STATE_SQL = _with("fuel_totals", "type_counts", "factor") + f"""
SELECT c.year, c.state, f.v AS fuel_vehicles, t.v AS type_vehicles,
       f.v / NULLIF(t.v, 0) AS ratio, x.factor AS national_factor
FROM (SELECT DISTINCT year, state FROM fuel_totals
      UNION SELECT DISTINCT year, state FROM type_counts) c
LEFT JOIN (SELECT year, state, sum(qty) AS v FROM fuel_totals GROUP BY ALL) f ON {_eq('c', 'f')}
LEFT JOIN (SELECT year, state, {_STRICT} AS v FROM type_counts GROUP BY ALL) t ON {_eq('c', 't')}
LEFT JOIN factor x ON c.year IS NOT DISTINCT FROM x.year"""

FUEL_MIX_BY_MUNICIPALITY_SQL = _with("fuel_lines") + f"""
SELECT year, state, municipality, {_FUEL_CLASS} AS fuel, {_STRICT} AS qty
FROM fuel_lines WHERE state IS NULL OR state NOT IN ({_PLACEHOLDERS})
GROUP BY ALL"""

ELECTRIC_FLEET_GROWTH_SQL = _with("fuel_totals") + """
SELECT state, year, qty AS electric,
  lag(year) OVER w AS prev_year, lag(qty) OVER w AS prev_electric, qty - lag(qty) OVER w AS change
FROM fuel_totals WHERE fuel = 'Elétrico'
WINDOW w AS (PARTITION BY state ORDER BY year)"""

TYPE_REGISTER_YEAR_OVER_YEAR_SQL = _with("type_counts") + """
SELECT year, state, vehicle_type, qty, lag(qty) OVER w AS prev_qty,
       qty / NULLIF(lag(qty) OVER w, 0) - 1 AS growth
FROM type_counts WHERE year IS NOT NULL
WINDOW w AS (PARTITION BY state, vehicle_type ORDER BY year)"""

PIVOT_MULTI_SQL = _with("non_electric") + """
SELECT year, state,
  max(qty) FILTER (WHERE vehicle_type = 'CAMINHONETE') AS qty_caminhonete,
  max(qty) FILTER (WHERE vehicle_type = 'CAMIONETA') AS qty_camioneta,
  max(qty) FILTER (WHERE vehicle_type = 'CAMINHONETE') / NULLIF(CASE WHEN count(qty) = count(*) THEN sum(qty) END, 0) AS share_caminhonete,
  max(qty) FILTER (WHERE vehicle_type = 'CAMIONETA') / NULLIF(CASE WHEN count(qty) = count(*) THEN sum(qty) END, 0) AS share_camioneta
FROM non_electric WHERE vehicle_type IN ('CAMINHONETE', 'CAMIONETA')
GROUP BY year, state"""

JOIN_FAN_OUT_SQL = _with("non_electric", "fuel_totals") + f"""
SELECT r.year, r.state, r.qty AS car_qty, f.fuel, f.qty AS fuel_qty
FROM non_electric r
LEFT JOIN (SELECT * FROM fuel_totals WHERE fuel IN ('Álcool', 'GNV', 'Flex', 'Gasolina')) f
  ON {_eq('r', 'f')}
WHERE r.vehicle_type = 'AUTOMOVEL'"""

WORKBOOK_DELIVERY_AUDIT_SQL = f"""
SELECT d.register, d.source_file, {_year('d.source_file')} AS year, d.deliveries,
       d.first_delivered_at, d.last_delivered_at, coalesce(n.data_rows, 0) AS data_rows
FROM (SELECT register, source_file, count(*) AS deliveries,
             min(timezone('UTC', delivered_at)) AS first_delivered_at,
             max(timezone('UTC', delivered_at)) AS last_delivered_at
      FROM workbook_files GROUP BY ALL) d
LEFT JOIN (
  SELECT 'frota-combustivel' AS register, source_file, count(*) AS data_rows
  FROM fuel_sheet_rows WHERE row_no >= 2 GROUP BY source_file
  UNION ALL
  SELECT 'frota-tipo', source_file, count(*) FROM type_sheet_rows WHERE row_no >= 2
  GROUP BY source_file) n
ON d.register = n.register AND d.source_file = n.source_file"""

LATE_DELIVERIES_SQL = f"""
SELECT d.file_id, d.register, d.source_file, d.year, timezone('UTC', d.delivered_at) AS delivered_at,
       max(e.year) AS newest_year
FROM (SELECT *, {_year('source_file')} AS year FROM workbook_files) d
JOIN (SELECT *, {_year('source_file')} AS year FROM workbook_files) e
  ON d.register = e.register AND e.delivered_at < d.delivered_at AND e.year > d.year
WHERE d.year IS NOT NULL
GROUP BY d.file_id, d.register, d.source_file, d.year, d.delivered_at"""



def _pick(pos: str) -> str:
    return (f"CASE {pos} WHEN 1 THEN col1 WHEN 2 THEN col2 WHEN 3 THEN col3 "
            "WHEN 4 THEN col4 WHEN 5 THEN col5 END")


_MODELLED_LABELS = (
    "'ALCOOL', 'ALCOOL/GAS NATURAL COMBUSTIVEL', 'ALCOOL/GAS NATURAL VEICULAR', "
    "'DIESEL/GAS NATURAL VEICULAR', 'GAS NATURAL VEICULAR', 'GASOLINA/ALCOOL/GAS NATURAL', "
    "'GASOLINA/GAS NATURAL VEICULAR', 'ALCOOL/GASOLINA', 'DIESEL', 'DIESEL/GAS NATURAL COMBUSTIVEL', "
    "'ELETRICO/FONTE EXTERNA', 'ELETRICO/FONTE INTERNA', 'GASOLINA/ALCOOL/ELETRICO', "
    "'GASOLINA/ELETRICO', 'GASOL/GAS NATURAL COMBUSTIVEL', 'GASOLINA'"
)

REGISTER_GAP_REPORT_SQL = _with("fuel_totals", "type_counts") + f"""
SELECT year, state,
       CASE WHEN bool_or(side = 'F') THEN 'fuel_only' ELSE 'type_only' END AS side,
       {_STRICT} AS vehicles
FROM (SELECT year, state, 'F' AS side, qty FROM fuel_totals
      UNION ALL SELECT year, state, 'T', qty FROM type_counts)
GROUP BY year, state
HAVING bool_or(side = 'F') <> bool_or(side = 'T')"""

YEAR_VOID_REPORT_SQL = _with("fuel_totals", "type_counts", "factor") + """
SELECT y.year, y.fuel_total, y.type_total, y.null_type_counts, f.factor,
  CASE WHEN NOT y.has_fuel THEN 'no_fuel'
       WHEN y.null_type_counts > 0 THEN 'null_type_count'
       WHEN NOT y.has_type THEN 'no_types'
       WHEN y.type_total = 0 THEN 'zero_types' END AS reason
FROM (
  SELECT year,
    sum(qty) FILTER (WHERE side = 'F') AS fuel_total,
    CASE WHEN count(*) FILTER (WHERE side = 'T') > 0
          AND count(qty) FILTER (WHERE side = 'T') = count(*) FILTER (WHERE side = 'T')
         THEN sum(qty) FILTER (WHERE side = 'T') END AS type_total,
    count(*) FILTER (WHERE side = 'T' AND qty IS NULL) AS null_type_counts,
    bool_or(side = 'F') AS has_fuel, bool_or(side = 'T') AS has_type
  FROM (SELECT year, 'F' AS side, qty FROM fuel_totals
        UNION ALL SELECT year, 'T', qty FROM type_counts)
  GROUP BY year) y
LEFT JOIN factor f ON y.year IS NOT DISTINCT FROM f.year"""

QUARANTINE_BAD_FUEL_ROWS_SQL = _with("fuel_lines") + f"""
SELECT source_file, row_no, reasons FROM (
  SELECT source_file, row_no, list_filter([
    CASE WHEN year IS NULL THEN 'no_year' END,
    CASE WHEN state IS NULL THEN 'no_state' END,
    CASE WHEN state IN ({_PLACEHOLDERS}) THEN 'placeholder_state' END,
    CASE WHEN fuel IS NULL OR fuel NOT IN ({_MODELLED_LABELS}) THEN 'unknown_fuel' END,
    CASE WHEN qty IS NULL THEN 'bad_count' END], lambda x: x IS NOT NULL) AS reasons
  FROM fuel_lines)
WHERE len(reasons) > 0"""

QUARANTINE_BAD_TYPE_ROWS_SQL = _with("type_data") + f"""
SELECT source_file, row_no, reasons FROM (
  SELECT source_file, row_no, list_filter([
    CASE WHEN NOT coalesce(ok, false) THEN 'no_header' END,
    CASE WHEN {_year('source_file')} IS NULL THEN 'no_year' END,
    CASE WHEN {_cell(_pick('state_col'))} IS NULL THEN 'no_state' END,
    CASE WHEN {_cell(_pick('state_col'))} IN ({_PLACEHOLDERS}) THEN 'placeholder_state' END,
    CASE WHEN {_cell(_pick('type_col'))} IS NULL
           OR {_cell(_pick('type_col'))} NOT IN ({_MODELLED}) THEN 'unmodelled_type' END,
    CASE WHEN {_num(_pick('qty_col'))} IS NULL THEN 'bad_count' END], lambda x: x IS NOT NULL) AS reasons
  FROM type_data)
WHERE len(reasons) > 0"""

FUEL_LABEL_PROFILE_SQL = _with("fuel_lines") + f"""
SELECT fuel, count(*) AS lines, count(DISTINCT source_file) AS workbooks,
       count(DISTINCT year) AS years, coalesce(sum(qty), 0) AS vehicles,
       count(*) FILTER (WHERE qty IS NULL) AS bad_counts, {_FUEL_CLASS} AS fuel_class
FROM fuel_lines GROUP BY fuel"""

DUPLICATE_SHEET_LINES_SQL = f"""
SELECT 'combustivel' AS register, source_file, min(row_no) AS first_row, count(*) AS copies
FROM fuel_sheet_rows WHERE row_no >= 2
GROUP BY source_file, trim(col1, {_WS}), trim(col2, {_WS}), trim(col3, {_WS}), trim(col4, {_WS})
HAVING count(*) >= 2
UNION ALL
SELECT 'tipo', source_file, min(row_no), count(*)
FROM type_sheet_rows WHERE row_no >= 2
GROUP BY source_file, trim(col1, {_WS}), trim(col2, {_WS}), trim(col3, {_WS}), trim(col4, {_WS}),
         trim(col5, {_WS})
HAVING count(*) >= 2"""

HEADER_RESOLUTION_REPORT_SQL = _with("header_map") + """
SELECT f.source_file, m.state_col, m.type_col, m.qty_col,
       coalesce(m.state_col IS NOT NULL AND m.type_col IS NOT NULL AND m.qty_col IS NOT NULL, false) AS ok
FROM (SELECT DISTINCT source_file FROM type_sheet_rows) f
LEFT JOIN header_map m ON f.source_file = m.source_file"""

JOIN_COMPOSITE_KEY_SQL = _with("corrected", "shares", "fuel_totals") + f"""
SELECT c.year, c.state, c.vehicle_type, c.qty, s.share, e.qty AS electric
FROM corrected c
LEFT JOIN shares s ON {_eq('c', 's', ('year', 'state', 'vehicle_type'))}
LEFT JOIN (SELECT * FROM fuel_totals WHERE fuel = 'Elétrico') e ON {_eq('c', 'e')}"""

UNPIVOT_COLUMNS_SQL = _with("fuel_wide") + """
SELECT year, state, fuel, qty FROM fuel_wide
UNPIVOT INCLUDE NULLS (qty FOR fuel IN (alcool, gnv, flex, diesel, eletrico, gasolina))"""

MUNICIPALITY_COUNT_BY_STATE_SQL = _with("fuel_lines", "type_data") + f"""
SELECT register, year, state, count(DISTINCT municipality) AS municipalities
FROM (
  SELECT 'combustivel' AS register, year, state, municipality FROM fuel_lines
  UNION ALL
  SELECT 'tipo', {_year('source_file')}, {_cell(_pick('state_col'))},
         {_cell(_pick('municipality_like_col'))}
  FROM type_data WHERE municipality_like_col IS NOT NULL)
WHERE municipality IS NOT NULL
GROUP BY register, year, state"""

UNION_BY_NAME_SQL = _with("fuel_lines", "type_data") + f"""
SELECT 'combustivel' AS register, source_file, row_no, year, state, municipality,
       NULL::VARCHAR AS vehicle_type, fuel, qty
FROM fuel_lines
UNION ALL
SELECT 'tipo', source_file, row_no, {_year('source_file')}, {_cell(_pick('state_col'))},
       {_cell(_pick('municipality_col'))}, {_cell(_pick('type_col'))}, NULL, {_num(_pick('qty_col'))}
FROM type_data"""

TYPE_MIX_BY_MUNICIPALITY_SQL = _with("type_data") + f"""
SELECT year, state, municipality, vehicle_type, {_STRICT} AS qty FROM (
  SELECT {_year('source_file')} AS year, {_cell(_pick('state_col'))} AS state,
         {_cell(_pick('municipality_like_col'))} AS municipality,
         {_cell(_pick('type_col'))} AS vehicle_type, {_num(_pick('qty_col'))} AS qty
  FROM type_data WHERE municipality_like_col IS NOT NULL)
WHERE state IS NULL OR state NOT IN ({_PLACEHOLDERS})
GROUP BY ALL"""

_TYPE_LINES = f"""
  SELECT {_year('source_file')} AS year, {_cell(_pick('state_col'))} AS state, {_cell(_pick('municipality_col'))} AS municipality,
         {_cell(_pick('type_col'))} AS vehicle_type, {_num(_pick('qty_col'))} AS qty
  FROM type_data"""

FLEET_BY_MUNICIPALITY_SQL = _with("fleet", "type_data") + f"""
, weights AS (
  SELECT year, state, municipality, lower(replace(vehicle_type, ' ', '')) AS vehicle_type, {_STRICT} AS weight
  FROM ({_TYPE_LINES}) WHERE vehicle_type IN ({_MODELLED}) GROUP BY ALL)
, totals AS (
  SELECT *, CASE WHEN count(weight) OVER g = count(*) OVER g THEN sum(weight) OVER g END AS total
  FROM weights WINDOW g AS (PARTITION BY year, state, vehicle_type))
SELECT f.year, f.state, w.municipality, f.vehicle_type, f.fuel, f.qty * w.weight / NULLIF(w.total, 0) + 0.0 AS qty
FROM fleet f JOIN totals w ON {_eq('f', 'w', ('year', 'state', 'vehicle_type'))}"""

MUNICIPAL_SERIES_GAPS_SQL = _with("fuel_lines", "type_data") + f"""
, lines AS (
  SELECT 'combustivel' AS register, year, state, municipality, fuel AS label, qty FROM fuel_lines WHERE {_FUEL_CLASS} IS NOT NULL
  UNION ALL SELECT 'tipo', year, state, municipality, vehicle_type, qty FROM ({_TYPE_LINES}) WHERE vehicle_type IN ({_MODELLED}))
, known AS (
  SELECT * FROM lines WHERE year IS NOT NULL AND state IS NOT NULL AND municipality IS NOT NULL AND qty IS NOT NULL AND state NOT IN ({_PLACEHOLDERS}))
, series AS (SELECT register, state, municipality, label, year, sum(qty) AS qty FROM known GROUP BY ALL)
, steps AS (
  SELECT *, lag(year) OVER s AS last_year, lag(qty) OVER s AS last_qty FROM series
  WINDOW s AS (PARTITION BY register, state, municipality, label ORDER BY year))
SELECT s.register, s.state, s.municipality, s.label, min(y.year) AS from_year, max(y.year) AS to_year, count(*) AS years,
       any_value(s.last_qty) AS vehicles_before, any_value(s.qty) AS vehicles_after
FROM steps s JOIN (SELECT DISTINCT register, year FROM known) y ON s.register = y.register AND y.year > s.last_year AND y.year < s.year
GROUP BY s.register, s.state, s.municipality, s.label, s.year"""

LENIENT_NUMERIC_CAST_SQL = _with("type_data") + f"""
SELECT text, {_num('text')} AS value FROM (
  SELECT col4 AS text FROM fuel_sheet_rows WHERE row_no >= 2
  UNION SELECT {_pick('qty_col')} FROM type_data)
WHERE text IS NOT NULL"""

SCAN_WORKBOOKS_HEADER_SQL = _with("header_cells") + f"""
SELECT d.source_file, d.row_no, coalesce(h.name, 'x' || d.position) AS "column",
       {_cell('d.raw')} AS value
FROM (
  SELECT source_file, row_no, 1 AS position, col1 AS raw FROM type_sheet_rows WHERE row_no >= 2
  UNION ALL SELECT source_file, row_no, 2, col2 FROM type_sheet_rows WHERE row_no >= 2
  UNION ALL SELECT source_file, row_no, 3, col3 FROM type_sheet_rows WHERE row_no >= 2
  UNION ALL SELECT source_file, row_no, 4, col4 FROM type_sheet_rows WHERE row_no >= 2
  UNION ALL SELECT source_file, row_no, 5, col5 FROM type_sheet_rows WHERE row_no >= 2) d
JOIN (SELECT source_file, max(position) AS width FROM header_cells GROUP BY source_file) w
  ON d.source_file = w.source_file AND d.position <= w.width
LEFT JOIN header_cells h ON d.source_file = h.source_file AND d.position = h.position
WHERE d.raw IS NOT NULL"""

SORT_ROWS_SQL = _with("fuel_lines") + """
SELECT row_number() OVER (ORDER BY year ASC NULLS LAST, source_file, row_no) AS pos,
       year, source_file, row_no
FROM fuel_lines"""

TOP_MUNICIPALITIES_BY_FLEET_SQL = _with("fuel_lines") + f"""
SELECT year, state, rank, municipality, vehicles FROM (
  SELECT year, state, municipality, vehicles,
    CAST(row_number() OVER (PARTITION BY year, state
                            ORDER BY vehicles DESC NULLS LAST, municipality) AS INTEGER) AS rank
  FROM (
    SELECT year, state, municipality, sum(qty) AS vehicles FROM (
      SELECT year, state, municipality, {_FUEL_CLASS} AS fuel, {_STRICT} AS qty
      FROM fuel_lines WHERE state IS NULL OR state NOT IN ({_PLACEHOLDERS})
      GROUP BY ALL)
    WHERE fuel IS NOT NULL AND year IS NOT NULL AND state IS NOT NULL AND municipality IS NOT NULL
    GROUP BY year, state, municipality))
WHERE rank <= 10"""

STATE_FLEET_RANKING_SQL = _with("fleet") + """
SELECT year, state, vehicles, missing,
  CAST(rank() OVER (PARTITION BY year ORDER BY vehicles DESC) AS INTEGER) AS rank,
  vehicles / NULLIF(sum(vehicles) OVER (PARTITION BY year), 0) AS share
FROM (
  SELECT year, state, coalesce(sum(qty), 0) AS vehicles,
         count(*) FILTER (WHERE qty IS NULL) AS missing
  FROM fleet WHERE year IS NOT NULL AND state IS NOT NULL GROUP BY year, state)"""

FLEET_NATIONAL_ROLLUP_SQL = _with("fleet") + f"""
SELECT CASE grouping(year, state, vehicle_type, fuel)
         WHEN 0 THEN 'detail' WHEN 3 THEN 'state' WHEN 4 THEN 'type_fuel' WHEN 7 THEN 'year'
       END AS level,
       year, state, vehicle_type, fuel, {_STRICT} AS qty, coalesce(sum(qty), 0) AS known
FROM fleet
GROUP BY GROUPING SETS ((year, state, vehicle_type, fuel), (year, state),
                        (year, vehicle_type, fuel), (year))"""

NEGATIVE_ALLOCATION_REPORT_SQL = _with("fleet", "fuel_wide") + f"""
SELECT f.year, f.state, f.vehicle_type, f.fuel, f.qty,
       w.diesel, w.flex, w.alcool, w.gnv, w.eletrico
FROM fleet f LEFT JOIN fuel_wide w ON {_eq('f', 'w')}
WHERE f.qty < 0"""

FLEET_BALANCE_CHECK_SQL = _with("fleet", "corrected") + f"""
SELECT a.year, a.state, a.vehicle_type, a.allocated, c.qty AS corrected,
       a.allocated - c.qty AS gap, a.allocated - c.qty = 0 AS balanced
FROM (SELECT year, state, vehicle_type, {_STRICT} AS allocated FROM fleet
      GROUP BY year, state, vehicle_type) a
LEFT JOIN (SELECT year, state, lower(replace(vehicle_type, ' ', '')) AS vehicle_type, qty
           FROM corrected) c
  ON {_eq('a', 'c', ('year', 'state', 'vehicle_type'))}"""

STAGING_ROUNDTRIP_SQL = _with("type_counts_raw", "fuel_totals") + """
SELECT 'tipo' AS register, year, state, vehicle_type AS label, qty FROM type_counts_raw
UNION ALL
SELECT 'combustivel', year, state, fuel, qty FROM fuel_totals"""

STREAM_FIRST_DELIVERIES_SQL = f"""
SELECT register, source_file, arg_min(file_id, (delivered_at, file_id)) AS file_id,
       timezone('UTC', min(delivered_at)) AS delivered_at, {_year('source_file')} AS year,
       count(*) - 1 AS redeliveries
FROM workbook_files GROUP BY register, source_file"""


def _csv_text(value: str, kind: str) -> str:
    if kind == "double":
        text = (f"CASE WHEN {value} = floor({value}) THEN CAST(CAST({value} AS BIGINT) AS VARCHAR) "
                f"ELSE CAST({value} AS VARCHAR) END")
    elif kind == "string":
        text = (f"CASE WHEN regexp_matches({value}, '[,\"\\r\\n]') "
                f"THEN '\"' || replace({value}, '\"', '\"\"') || '\"' ELSE {value} END")
    else:
        text = f"CAST({value} AS VARCHAR)"
    return f"coalesce({text}, 'NA')"


EXPORT_FLEET_CSV_SQL = _with("fleet") + f"""
SELECT 0::BIGINT AS line_no, 'year,state,vehicle_type,fuel,qty' AS text
UNION ALL
SELECT row_number() OVER (ORDER BY year NULLS LAST, state NULLS LAST, vehicle_type, fuel),
       concat_ws(',', {_csv_text('year', 'int')}, {_csv_text('state', 'string')},
                 {_csv_text('vehicle_type', 'string')}, {_csv_text('fuel', 'string')},
                 {_csv_text('qty', 'double')})
FROM fleet"""

SINK_CSV_SQL = _with("type_counts_raw") + f"""
SELECT 0::BIGINT AS line_no, 'year,state,vehicle_type,qty' AS text
UNION ALL
SELECT row_number() OVER (ORDER BY year NULLS LAST, state NULLS LAST, vehicle_type NULLS LAST),
       concat_ws(',', {_csv_text('year', 'int')}, {_csv_text('state', 'string')},
                 {_csv_text('vehicle_type', 'string')}, {_csv_text('qty', 'double')})
FROM type_counts_raw"""


EXPORT_FUEL_REGISTER_CSV_SQL = _with("fuel_lines") + f"""
SELECT 0::BIGINT AS line_no, 'state,municipality,fuel,qty,year' AS text
UNION ALL
SELECT row_number() OVER (ORDER BY year NULLS LAST, source_file, row_no),
       concat_ws(',', {_csv_text('state', 'string')}, {_csv_text('municipality', 'string')},
                 {_csv_text('fuel', 'string')}, {_csv_text('qty', 'double')}, {_csv_text('year', 'int')})
FROM fuel_lines"""

ESTIMATE_LOSS_REPORT_SQL = _with("fuel_lines", "type_conformed", "factor") + f"""
, fuel_fates AS (
  SELECT year, qty, CASE
    WHEN state IN ({_PLACEHOLDERS}) THEN 'placeholder_state'
    WHEN year IS NULL THEN 'no_year'
    WHEN state IS NULL THEN 'no_state'
    WHEN class IS NULL THEN 'unmodelled'
    WHEN count(*) OVER g > count(qty) OVER g THEN 'void_group'
    ELSE 'counted' END AS outcome
  FROM (SELECT *, {_FUEL_CLASS} AS class FROM fuel_lines)
  WINDOW g AS (PARTITION BY year, state, class)),
type_fates AS (
  SELECT t.year, t.qty, CASE
    WHEN t.state IN ({_PLACEHOLDERS}) THEN 'placeholder_state'
    WHEN t.vehicle_type IS NULL OR t.vehicle_type NOT IN ({_MODELLED}) THEN 'unmodelled'
    WHEN f.factor IS NULL THEN 'void_year'
    WHEN NOT EXISTS (SELECT 1 FROM type_counts c WHERE c.vehicle_type = 'AUTOMOVEL'
                     AND {_eq('c', 't')}) THEN 'no_cars'
    ELSE 'counted' END AS outcome
  FROM type_conformed t LEFT JOIN factor f ON f.year = t.year)
SELECT register, year, outcome, count(*) AS lines, coalesce(sum(qty), 0) AS vehicles FROM (
  SELECT 'combustivel' AS register, * FROM fuel_fates
  UNION ALL SELECT 'tipo', * FROM type_fates)
GROUP BY ALL"""

FLEET_PROJECTION_SQL = _with("fleet") + """
SELECT CAST(l.last + a.ahead AS INTEGER) AS year, s.state, s.vehicle_type, s.fuel,
       CASE WHEN s.points >= 2 THEN s.start + s.slope * (l.last + a.ahead) END AS qty, s.points
FROM (SELECT state, vehicle_type, fuel, count(qty) AS points,
             regr_slope(qty, year) AS slope, regr_intercept(qty, year) AS start
      FROM fleet WHERE year IS NOT NULL GROUP BY ALL) s,
     (SELECT max(year) AS last FROM fleet) l, range(1, 6) a(ahead)"""


# Query name -> SQL, for the queries whose result plain SQL states exactly.
QUERIES: dict[str, str] = {
    "ingest_fuel_register": INGEST_FUEL_REGISTER_SQL,
    "scan_workbooks_positional": SCAN_WORKBOOKS_POSITIONAL_SQL,
    "classify_fuel_totals": CLASSIFY_FUEL_TOTALS_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "conform_type_table": CONFORM_TYPE_TABLE_SQL,
    "ingest_type_register": INGEST_TYPE_REGISTER_SQL,
    "drop_unknown_states": DROP_UNKNOWN_STATES_SQL,
    "yearly_correction_factor": YEARLY_CORRECTION_FACTOR_SQL,
    "rescale_type_counts": RESCALE_TYPE_COUNTS_SQL,
    "light_vehicle_shares": LIGHT_VEHICLE_SHARES_SQL,
    "deduct_electric": DEDUCT_ELECTRIC_SQL,
    "allocate_utility": ALLOCATE_UTILITY_SQL,
    "allocate_cars": ALLOCATE_CARS_SQL,
    "strict_conditional": STRICT_CONDITIONAL_SQL,
    "allocate_light_trucks": ALLOCATE_LIGHT_TRUCKS_SQL,
    "assign_single_fuel": ASSIGN_SINGLE_FUEL_SQL,
    "assemble_fleet": FLEET_BY_TYPE_AND_FUEL_SQL,
    "fleet_by_type_and_fuel": FLEET_BY_TYPE_AND_FUEL_SQL,
    "pivot_single": PIVOT_SINGLE_SQL,
    "grouped_strict_sum": GROUPED_STRICT_SUM_SQL,
    "filter_exclusion": FILTER_EXCLUSION_SQL,
    "recode_categories": RECODE_CATEGORIES_SQL,
    "share_of_group": SHARE_OF_GROUP_SQL,
    "join_year_lookup": JOIN_YEAR_LOOKUP_SQL,
    "round_half_even": ROUND_HALF_EVEN_SQL,
    "tag_year_from_path": TAG_YEAR_FROM_PATH_SQL,
    "register_reconciliation_by_state": REGISTER_RECONCILIATION_BY_STATE_SQL,
    "fuel_mix_by_municipality": FUEL_MIX_BY_MUNICIPALITY_SQL,
    "electric_fleet_growth": ELECTRIC_FLEET_GROWTH_SQL,
    "type_register_year_over_year": TYPE_REGISTER_YEAR_OVER_YEAR_SQL,
    "pivot_multi": PIVOT_MULTI_SQL,
    "join_fan_out": JOIN_FAN_OUT_SQL,
    "workbook_delivery_audit": WORKBOOK_DELIVERY_AUDIT_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "register_gap_report": REGISTER_GAP_REPORT_SQL,
    "year_void_report": YEAR_VOID_REPORT_SQL,
    "quarantine_bad_fuel_rows": QUARANTINE_BAD_FUEL_ROWS_SQL,
    "quarantine_bad_type_rows": QUARANTINE_BAD_TYPE_ROWS_SQL,
    "fuel_label_profile": FUEL_LABEL_PROFILE_SQL,
    "duplicate_sheet_lines": DUPLICATE_SHEET_LINES_SQL,
    "header_resolution_report": HEADER_RESOLUTION_REPORT_SQL,
    "join_composite_key": JOIN_COMPOSITE_KEY_SQL,
    "unpivot_columns": UNPIVOT_COLUMNS_SQL,
    "municipality_count_by_state": MUNICIPALITY_COUNT_BY_STATE_SQL,
    "union_by_name": UNION_BY_NAME_SQL,
    "type_mix_by_municipality": TYPE_MIX_BY_MUNICIPALITY_SQL,
    "fleet_by_municipality": FLEET_BY_MUNICIPALITY_SQL,
    "municipal_series_gaps": MUNICIPAL_SERIES_GAPS_SQL,
    "lenient_numeric_cast": LENIENT_NUMERIC_CAST_SQL,
    "scan_workbooks_header": SCAN_WORKBOOKS_HEADER_SQL,
    "sort_rows": SORT_ROWS_SQL,
    "top_municipalities_by_fleet": TOP_MUNICIPALITIES_BY_FLEET_SQL,
    "state_fleet_ranking": STATE_FLEET_RANKING_SQL,
    "fleet_national_rollup": FLEET_NATIONAL_ROLLUP_SQL,
    "negative_allocation_report": NEGATIVE_ALLOCATION_REPORT_SQL,
    "fleet_balance_check": FLEET_BALANCE_CHECK_SQL,
    "staging_roundtrip": STAGING_ROUNDTRIP_SQL,
    "export_fleet_csv": EXPORT_FLEET_CSV_SQL,
    "sink_csv": SINK_CSV_SQL,
    "export_fuel_register_csv": EXPORT_FUEL_REGISTER_CSV_SQL,
    "estimate_loss_report": ESTIMATE_LOSS_REPORT_SQL,
    "fleet_projection": FLEET_PROJECTION_SQL,
    "stream_first_deliveries": STREAM_FIRST_DELIVERIES_SQL,
    # Streams and incremental runs end with the batch result over every workbook
    # (every workbook in the registers has a delivery).
    "stream_fuel_totals": CLASSIFY_FUEL_TOTALS_SQL,
    "stream_type_counts": DROP_UNKNOWN_STATES_SQL,
    "stream_fleet_estimate": FLEET_BY_TYPE_AND_FUEL_SQL,
    "incremental_register_ingest": INGEST_TYPE_REGISTER_SQL,
    "incremental_fleet_refresh": FLEET_BY_TYPE_AND_FUEL_SQL,
}
