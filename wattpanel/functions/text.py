"""Normalization of names and free text. All functions preserve nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    lower,
    nullif,
    replace,
    trim,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value placeholders written by spreadsheets and statistics tools.
MISSING_TOKENS = (
    "",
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


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def clean_text(text: Column | str) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that `trim` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def clean_name(name: Column | str) -> Column:
    """Trim and uppercase a place name for comparison."""
    return upper(clean_text(name))


def clean_cell(cell: Column | str) -> Column:
    """Cast a spreadsheet cell to string and trim spaces; blank cells become null."""
    return nullif(trim(as_column(cell).cast("string")), lit(""))


def missing_to_null(field: Column | str) -> Column:
    """Replace values that exactly match one of `MISSING_TOKENS` with null."""
    field = as_column(field)
    return when(~field.isin(*MISSING_TOKENS), field)


def fold_name(name: Column | str) -> Column:
    """Lowercase a column header and remove its spaces: `Plant Name` becomes `plantname`."""
    return replace(lower(name), lit(" "))
