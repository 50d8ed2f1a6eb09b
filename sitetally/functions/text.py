"""String cleaning: missing values, whitespace trimming and normalized match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets, databases and DataFrame libraries use for missing values.
MISSING_MARKERS = (
    "",
    "\\N",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(cell: Column) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    # Use a single literal, which Spark splits at planning time, to avoid one JVM call per marker.
    markers = F.split(F.lit("\t".join(MISSING_MARKERS)), "\t")
    return F.when(~F.array_contains(markers, cell), cell)


def strip(cell: Column) -> Column:
    """Trim leading and trailing whitespace."""
    # Trimming a character set is slow and most values don't need it, so check for that first.
    return F.when(cell.rlike(r"\A[!-~]*+\z"), cell).otherwise(
        F.btrim(cell, F.lit(WHITE_SPACE))
    )


def invoice_number_key(number: Column | str) -> Column:
    """Normalize an invoice number to uppercase ASCII letters and digits for matching."""
    # Java's Alnum is ASCII-only and ten times faster than the equivalent three-range class.
    return F.upper(F.regexp_replace(number, r"\P{Alnum}", ""))


def vendor_name_key(name: Column | str) -> Column:
    """Normalize a vendor name by lowercasing it and removing whitespace, periods and commas."""
    return F.translate(F.lower(name), WHITE_SPACE + ".,", "")
