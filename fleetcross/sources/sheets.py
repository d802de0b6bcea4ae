"""Scans of decoded worksheets.

Fuel workbooks have a fixed layout: row 1 is skipped and the four cells are
state, municipality, fuel label and count, by position.

Type workbooks name their columns in row 1, and the layout changes between
releases. Each file's header row is normalised to snake-case names and the
three roles are found by name: the state is 'uf', the type starts with 'tipo'
and the count starts with 'qtd'. The header map has one short row per workbook,
where the register has thousands, so it is broadcast to the data rows. Spark
would judge it by the size of the register it is read from, and shuffle every
data row of a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcross.functions.columns import (
    cell,
    normalize_name,
    parse_decimal,
    pick_position,
    strict_sum,
    year_from_path,
)

TYPE_CELLS = ("col1", "col2", "col3", "col4", "col5")
FUEL_CELLS = ("col1", "col2", "col3", "col4")


def positional_scan(fuel_rows: DataFrame) -> DataFrame:
    """Fuel sheet rows after the first, with four cells named and typed by position."""
    return fuel_rows.where(F.col("row_no") >= 2).select(
        "source_file",
        "row_no",
        cell("col1").alias("state"),
        cell("col2").alias("municipality"),
        cell("col3").alias("fuel"),
        parse_decimal("col4").alias("qty"),
    )


def positional_sums(fuel_rows: DataFrame) -> DataFrame:
    """The counts of ``positional_scan`` summed for each workbook, state and fuel label.

    A workbook repeats its few states and labels for every municipality. Rows
    are summed by the text as it stands, so that only one row for each text is
    trimmed; texts that are then equal have a row each. One unreadable count
    makes a sum NULL, so strict sums of these sums are those of the rows.
    """
    sums = fuel_rows.where(F.col("row_no") >= 2).groupBy("source_file", "col1", "col3").agg(
        strict_sum(parse_decimal("col4")).alias("qty")
    )
    return sums.select("source_file", cell("col1").alias("state"), cell("col3").alias("fuel"), "qty")


def with_year(data: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Data rows with the year in their workbook's name.

    It is read once for each workbook in ``first_rows``, and from a row's own
    ``source_file`` only where that gives none.
    """
    years = first_rows.select(F.col("source_file").alias("h_source_file")).distinct().withColumn("h_year", year_from_path("h_source_file"))
    joined = data.join(F.broadcast(years), F.col("source_file") == F.col("h_source_file"), "left")
    return joined.withColumn("year", F.coalesce("h_year", year_from_path("source_file"))).drop("h_source_file", "h_year")


def header_names(header_row_cells: list[str] | tuple[str, ...] = TYPE_CELLS, blanks: bool = False) -> F.Column:
    """Normalised names of a header row's cells, computed inside the row.

    An array of (position, header, name) for the non-NULL cells, in position
    order; with ``blanks`` also for the NULL cells before the last of them,
    which are named 'x' and their position. A name already used by an earlier cell of the row gets the first free
    of '_2', '_3' and so on.
    Everything happens within one row, so a header needs no grouping and the
    same expression serves batch scans and streams.
    """
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(c).alias("header"))
        for i, c in enumerate(header_row_cells, start=1)
    ])
    present = F.filter(cells, lambda c: c["header"].isNotNull())
    if blanks:
        width = F.coalesce(F.array_max(F.transform(present, lambda c: c["position"])), F.lit(0))
        present = F.slice(cells, F.lit(1), width)
    based = F.transform(
        present,
        lambda c: F.struct(
            c["position"].alias("position"),
            c["header"].alias("header"),
            normalize_name(F.coalesce(c["header"], F.lit("")), c["position"]).alias("base"),
        ),
    )

    def named(used, c):
        taken = F.transform(used, lambda d: d["name"])
        free = F.transform(
            F.sequence(F.lit(2), F.size(used) + 2), lambda k: F.concat(c["base"], F.lit("_"), k.cast("string"))
        )
        name = F.when(F.array_contains(taken, c["base"]), F.filter(free, lambda x: ~F.array_contains(taken, x))[0])
        return F.concat(used, F.array(F.struct(
            c["position"].alias("position"), c["header"].alias("header"), F.coalesce(name, c["base"]).alias("name")
        )))

    none = F.array().cast("array<struct<position:int,header:string,name:string>>")
    return F.aggregate(based, none, named)


def _only_position(names: F.Column, cond) -> F.Column:
    """The position whose name meets ``cond`` when exactly one does, else NULL."""
    hits = F.filter(names, lambda c: cond(c["name"]))
    return F.when(F.size(hits) == 1, hits[0]["position"])


def header_roles(names: F.Column) -> dict[str, F.Column]:
    """Role positions from a header row's names: state, type, count, municipality."""
    roles = {
        "state_col": _only_position(names, lambda n: n == "uf"),
        "type_col": _only_position(names, lambda n: n.startswith("tipo")),
        "qty_col": _only_position(names, lambda n: n.startswith("qtd")),
        "municipality_col": _only_position(names, lambda n: n == "municipio"),
        "municipality_like_col": _only_position(names, lambda n: n.startswith("municipio")),
    }
    return roles


def header_cells(type_rows: DataFrame) -> DataFrame:
    """Every non-NULL header cell of each type workbook with its normalised name.

    Columns: source_file, position, header, name.
    """
    header = type_rows.where(F.col("row_no") == 1)
    return header.select("source_file", F.inline(header_names()))


def header_map(type_rows: DataFrame) -> DataFrame:
    """One row per type workbook with a header: positions of each role.

    Columns: source_file, state_col, type_col, qty_col, municipality_col
    (named exactly 'municipio'), municipality_like_col (name starting with
    'municipio'), ok. Computed row by row from each workbook's row 1.
    """
    header = type_rows.where(F.col("row_no") == 1).select(
        "source_file", header_names().alias("__names")
    )
    roles = header_roles(F.col("__names"))
    return header.select("source_file", *[v.alias(k) for k, v in roles.items()]).withColumn(
        "ok",
        F.col("state_col").isNotNull() & F.col("type_col").isNotNull() & F.col("qty_col").isNotNull(),
    )


def header_resolution_report(type_rows: DataFrame) -> DataFrame:
    """Per type workbook, where state, type and count sit and whether all resolve."""
    files = type_rows.select("source_file").distinct()
    hm = header_map(type_rows)
    return files.join(hm, "source_file", "left").select(
        "source_file",
        "state_col",
        "type_col",
        "qty_col",
        F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
    )


def header_scan(type_rows: DataFrame) -> DataFrame:
    """Type sheet data cells named by their file's normalised header, one row per cell.

    Columns: source_file, row_no, column, value. The header's width is its
    last non-empty cell; data cells beyond it and NULL cells are dropped, and
    a cell under an empty header cell is named 'x' and its position, unless
    an earlier column has that name.
    """
    headers = type_rows.where(F.col("row_no") == 1).select(
        F.col("source_file").alias("h_source_file"), header_names(blanks=True).alias("names")
    ).select("h_source_file", *[F.get("names", F.lit(i))["name"].alias(f"name_{c}") for i, c in enumerate(TYPE_CELLS)])
    # Joined before a row becomes its cells, so that its workbook is looked up once.
    data = type_rows.where(F.col("row_no") >= 2)
    joined = data.join(F.broadcast(headers), F.col("source_file") == F.col("h_source_file"), "inner")
    cells = joined.select("source_file", "row_no", F.inline(F.array(*[
        F.struct(F.col(f"name_{c}").alias("column"), F.col(c).alias("raw")) for c in TYPE_CELLS
    ])))
    return cells.where(F.col("column").isNotNull() & F.col("raw").isNotNull()).select(
        "source_file", "row_no", "column", cell("raw").alias("value")
    )


def resolved_rows(type_rows: DataFrame, strict: bool = True) -> DataFrame:
    """Type data rows with the role positions of their workbook attached.

    With ``strict`` a data row whose workbook header does not resolve fails
    the job with an error naming the workbook.
    """
    return with_roles(type_rows.where(F.col("row_no") >= 2), header_map(type_rows), strict)


def with_roles(data: DataFrame, headers: DataFrame, strict: bool = True) -> DataFrame:
    """Data rows with their year and the role positions that ``headers`` (a ``header_map``) gives their workbook.

    The year is read from the file name once for each header, and from a
    row's own ``source_file`` only where that gives none.
    """
    hm = headers.withColumnRenamed("source_file", "h_source_file").withColumn("h_year", year_from_path("h_source_file"))
    joined = data.join(F.broadcast(hm), F.col("source_file") == F.col("h_source_file"), "left")
    joined = joined.withColumn("year", F.coalesce("h_year", year_from_path("source_file"))).drop("h_source_file", "h_year")
    if strict:
        # A filter, not a column, so that column pruning cannot drop the check.
        joined = joined.where(
            F.when(F.coalesce(F.col("ok"), F.lit(False)), F.lit(True)).otherwise(
                F.raise_error(F.concat(
                    F.lit("type workbook header does not resolve state, type and count: "),
                    F.col("source_file"),
                )).cast("boolean")
            )
        )
    return joined


def role_cells(type_rows: DataFrame) -> tuple[str | None, ...]:
    """The cells that hold state, type or count in at least one workbook.

    Unused positions come back as ``None``. This runs a small job over the
    header rows only (``row_no = 1`` is pushed into the scan) and brings at
    most five integers to the driver. Passing the result to
    ``conform_type_table`` keeps cells that never hold a role, such as a long
    remarks column, out of the main scan.
    """
    hm = header_map(type_rows)
    used = (
        hm.select(F.explode(F.array("state_col", "type_col", "qty_col")).alias("p"))
        .where(F.col("p").isNotNull())
        .distinct()
        .collect()
    )
    positions = {r.p for r in used}
    return tuple(c if i in positions else None for i, c in enumerate(TYPE_CELLS, start=1))


def conform_type_table(
    type_rows: DataFrame, strict: bool = True, cells: tuple[str | None, ...] = TYPE_CELLS, summed: bool = False
) -> DataFrame:
    """Every type data row with year, state, vehicle_type and a numeric qty.

    With ``strict`` a workbook whose header does not resolve stops the job;
    otherwise what its header does not name is NULL.

    Columns: source_file, row_no, year, state, vehicle_type, qty. ``cells``
    may mark positions that hold no role in any workbook as ``None`` (see
    ``role_cells``) so their column is not read. With ``summed`` the rows are
    those of ``conformed_sums``.
    """
    resolved = resolved_rows(type_rows, strict=strict)
    return conformed_sums(resolved, cells) if summed else conformed(resolved, cells)


def conformed(resolved: DataFrame, cells: tuple[str | None, ...] = TYPE_CELLS) -> DataFrame:
    """The columns of ``conform_type_table`` from rows that have their role positions."""
    return resolved.select(
        "source_file",
        "row_no",
        "year",
        cell(pick_position("state_col", cells)).alias("state"),
        cell(pick_position("type_col", cells)).alias("vehicle_type"),
        parse_decimal(pick_position("qty_col", cells)).alias("qty"),
    )


def conformed_sums(resolved: DataFrame, cells: tuple[str | None, ...] = TYPE_CELLS, by: tuple[str, ...] = ("source_file", "year")) -> DataFrame:
    """The counts of ``conformed`` summed for each workbook, state and type, by the rules of ``positional_sums``.

    Columns: source_file, year, state, vehicle_type, qty. With ``year`` alone
    in ``by``, all workbooks of a year are summed and none is named.
    """
    texts = resolved.select(
        *by,
        pick_position("state_col", cells).alias("state"),
        pick_position("type_col", cells).alias("vehicle_type"),
        pick_position("qty_col", cells).alias("qty"),
    )
    sums = texts.groupBy(*by, "state", "vehicle_type").agg(strict_sum(parse_decimal("qty")).alias("qty"))
    return sums.select(*by, cell("state").alias("state"), cell("vehicle_type").alias("vehicle_type"), "qty")
