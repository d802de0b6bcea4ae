"""Column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
the JVM and whole-stage code generation; none needs a Python UDF.

NULL semantics follow the registers' processing rules rather than SQL's
defaults where the two differ:

* a sum is unknown when any of its inputs is unknown (``strict_sum``);
* excluding a set of labels keeps rows with no label (``not_in_keep_null``);
* a branch on an unknown condition is unknown (``strict_if``);
* rounding goes half to even and never yields negative zero (``round_half_even``);
* division never raises and gives NULL on a zero divisor (``ratio``).
"""

from __future__ import annotations

import unicodedata

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcross.functions import vocab

# White space trimmed from both ends of a sheet cell: blank, tab, line feed,
# carriage return, vertical tab and form feed.
_WHITE_SPACE = " \t\n\r\u000b\u000c"

# A decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accented Latin letters (U+00C0 to U+024F) and their ASCII letters, position by
# position: the first character of the decomposed form, and strokes that have none.
_LETTERS = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x250)}
_LETTERS = {k: v for k, v in _LETTERS.items() if v.isascii()} | dict(zip("ØøĐđŁłı", "OoDdLli", strict=True))
_ACCENTED, _ASCII = "".join(_LETTERS), "".join(_LETTERS.values())


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell(c: str | Column) -> Column:
    """A sheet cell as text: trimmed of white space, empty text as NULL.

    Trimming copies a text even if it has nothing to trim, so only those are
    trimmed that begin below the first visible character or end in white space.
    """
    text = col(c)
    loose = text < "!"
    for space in _WHITE_SPACE:
        loose |= text.endswith(space)
    return F.when(loose, F.nullif(F.btrim(text, F.lit(_WHITE_SPACE)), F.lit(""))).otherwise(text)


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text read as a decimal number; anything else is NULL.

    The pattern check comes first so that thousands separators, words,
    hexadecimal and blanks give NULL rather than an error or a guess. A text
    that a whole number is written back as needs no pattern.
    """
    text = col(c)
    whole = text.try_cast("bigint")
    t = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.when(whole.cast("string") == text, whole.cast("double")).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def file_name(path: str | Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(col(path), "/", -1)


def year_from_path(path: str | Column) -> Column:
    """First run of four consecutive ASCII digits in the file name, as int.

    Digits in folder names never count; a name without such a run gives NULL.
    """
    return F.regexp_substr(file_name(path), F.lit("[0-9]{4}")).try_cast("int")


def normalize_name(header: str | Column, position: str | Column) -> Column:
    """Header text as an ASCII snake-case name.

    Accents are transliterated (precomposed letters by table, decomposed ones
    by dropping their combining marks), the text is lower-cased, every run of
    other characters becomes '_', and leading and trailing '_' are removed. An
    empty result is named 'x' followed by the column position.
    """
    h = F.translate(col(header), _ACCENTED, _ASCII)
    h = F.regexp_replace(h, r"\p{M}+", "")
    h = F.regexp_replace(F.lower(h), "[^a-z0-9]+", "_")
    h = F.regexp_replace(h, "^_+|_+$", "")
    return F.when(h == "", F.concat(F.lit("x"), col(position).cast("string"))).otherwise(h)


def no_negative_zero(c: Column) -> Column:
    """The value with -0.0 written as 0.0 (IEEE: -0.0 + 0.0 is +0.0)."""
    return c + F.lit(0.0)


def round_half_even(c: str | Column) -> Column:
    """Round a double to a whole number, ties to even, never negative zero."""
    return no_negative_zero(F.rint(col(c)))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as a double; NULL if either is NULL or b is 0."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def strict_sum(c: str | Column) -> Column:
    """Aggregate sum that is NULL when any input in the group is NULL.

    Both counts and the sum are partial-aggregation friendly, so a hot group
    is pre-combined on the map side before any shuffle.
    """
    x = col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def strict_sum_if(cond: Column, c: str | Column) -> Column:
    """Strict sum over the rows meeting ``cond``; NULL when no row meets it."""
    x = col(c)
    n_rows = F.count(F.when(cond, F.lit(1)))
    n_known = F.count(F.when(cond, x))
    return F.when((n_rows > 0) & (n_rows == n_known), F.sum(F.when(cond, x)))


def not_in_keep_null(c: str | Column, values: Iterable[str]) -> Column:
    """True unless the value is one of ``values``; NULL values are kept."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def known_state(state: str | Column) -> Column:
    """Predicate keeping every state except the placeholder labels (NULL kept)."""
    return not_in_keep_null(state, vocab.PLACEHOLDER_STATES)


def fuel_class(label: str | Column) -> Column:
    """Exact mapping of a raw fuel label to its fuel class, NULL when unmapped."""
    label = col(label)
    expr = None
    for cls, labels in vocab.FUEL_CLASS_LABELS.items():
        cond = label.isin(list(labels))
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr


def strict_if(cond: Column, then: Column, otherwise: Column) -> Column:
    """if_else with three-valued logic: an unknown condition gives NULL."""
    return F.when(cond, then).when(~cond, otherwise)


def pick_position(position: str | Column, cells: Sequence[str | None]) -> Column:
    """The cell at a 1-based position among ``cells``; NULL when out of range.

    A ``None`` entry stands for a cell known to be unused; leaving it out of
    the expression lets the scan skip that column.
    """
    pos = col(position)
    expr = None
    for i, c in enumerate(cells, start=1):
        value = F.lit(None).cast("string") if c is None else F.col(c)
        expr = F.when(pos == i, value) if expr is None else expr.when(pos == i, value)
    return expr
