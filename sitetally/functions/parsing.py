"""Parse dates and numbers from strings. Invalid values become null instead of raising an error.

Spark's casts are too permissive for exports (they accept a bare number as a date, for example), so
each cell is validated against a regex before casting. The simplest pattern is always tried first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _full_cell_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire cell, allowing surrounding whitespace."""
    return rf"(?s)\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


_PLAIN_DATE = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_YEAR_FIRST = _full_cell_pattern(
    r"(?!0000)([0-9]{4}-[0-9]{2})(?:(-[0-9]{2})(?:[ T].*+)?)?"
)
_MONTH_FIRST = _full_cell_pattern(r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})")

_PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
_PLAIN_DECIMAL = r"\A[+-]?[0-9]++\.?[0-9]*\z"
# Capture groups: (1) full number, (2) integer part, (3) exponent.
_NUMBER = _full_cell_pattern(
    r"([+-]?(?=\.?[0-9])([0-9]*+)\.?[0-9]*+(?:[eE]([+-]?[0-9]+))?)"
)
_ZERO = _full_cell_pattern(r"[+-]?(?=\.?0)0*+\.?0*+(?:[eE][+-]?[0-9]+)?")
# Casting a value such as 1e-999999999 would expand all of its zeros before rounding it to 0.
_TINY = _full_cell_pattern(
    r"[+-]?(?=\.?[0-9])[0-9]{0,999}+(?:\.[0-9]*+)?[eE]-0*+[0-9]{5,}"
)


def parse_date(cell: Column) -> Column:
    """Parse a date like `2024-03-05` (any time is ignored), `2024-03` or month-first `3/5/2024`."""
    return (
        F.when(cell.rlike(_PLAIN_DATE), cell)
        .when(cell.rlike(_YEAR_FIRST), F.regexp_replace(cell, _YEAR_FIRST, "$1$2"))
        .when(
            cell.rlike(_MONTH_FIRST), F.regexp_replace(cell, _MONTH_FIRST, "$3-$1-$2")
        )
        .try_cast("date")
    )


def parse_money(cell: Column) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero to whole paise."""
    return (
        F.when(cell.rlike(_PLAIN_DECIMAL), cell)
        .when(cell.rlike(f"{_ZERO}|{_TINY}"), "0")
        .when(cell.rlike(_NUMBER), F.regexp_extract(cell, _NUMBER, 1))
        .try_cast("decimal(18,2)")
    )


def parse_integer(cell: Column, integer_type: str = "bigint") -> Column:
    """Parse an integer that fits `integer_type`: `30.0` and `3e1` give 30, `30.5` gives null."""
    number, int_part, exponent = (
        F.regexp_extract(cell, _NUMBER, group) for group in (1, 2, 3)
    )
    # The value is an integer if no nonzero digit follows the point once the exponent is applied.
    significant_digits = F.replace(
        F.regexp_extract(cell, "[0-9.]*[1-9]", 0), F.lit(".")
    )
    point_position = F.length(int_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return (
        F.when(cell.rlike(_PLAIN_INTEGER), cell)
        .when(cell.rlike(_ZERO), "0")
        .when(
            cell.rlike(_NUMBER) & (F.length(significant_digits) <= point_position),
            number,
        )
        .try_cast("decimal(19,0)")
        .try_cast(integer_type)
    )
