"""Calendar month arithmetic relative to a reporting date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_offset(date_col: Column | str, base_date: date) -> Column:
    """Return the number of calendar months since `base_date`, negative for earlier months."""
    return (
        F.year(date_col) * 12
        + F.month(date_col)
        - (base_date.year * 12 + base_date.month)
    )


def month_from_offset(offset: Column, base_date: date) -> Column:
    """Return the first day of the month `offset` months after `base_date`."""
    return F.add_months(F.lit(base_date.replace(day=1)), offset)
