"""Parsing of numbers and IDs from strings. Invalid values become null and never fail a job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, nanvl, replace, translate, when

from wattpanel.functions.text import WHITE_SPACE, as_column

# Stricter than Spark's cast, which also accepts `1d`, `nan` and hexadecimal floats.
_DECIMAL = r"[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"(?U)\A\s*+{_DECIMAL}\s*+\z"
_ZERO = rf"(?U)\A\s*+(?=[-+0.]*+(?![0-9])){_DECIMAL}\s*+\z"
# At most 19 significant digits, the maximum for a 64-bit integer.
_SHORT_NUMBER = (
    rf"(?U)\A\s*+(?=[-+0.]*+(?:[0-9]\.?){{1,19}}+[0.]*+(?![0-9])){_DECIMAL}\s*+\z"
)
_PLAIN_ID = r"\A[1-9][0-9]{0,17}\z"


def finite(number: Column | str) -> Column:
    """Replace NaN and infinities with null so they do not propagate into sums and maxima."""
    # The remainder is NaN unless the number is finite, and evaluates a costly argument only once.
    return nanvl(as_column(number) % math.inf, lit(None))


def parse_number(text: Column | str, ignore: str = ",") -> Column:
    """Parse a finite decimal number after removing the thousands separator `ignore`."""
    text = as_column(text)
    is_valid = replace(text, lit(ignore)).rlike(_NUMBER)
    number = translate(text, ignore + WHITE_SPACE, "").cast("double")
    # Fast path: most reported measures are a plain zero, which can skip the regex.
    return when(text == "0", 0.0).when(is_valid, finite(number))


def normalize_id(raw: Column | str) -> Column:
    """Normalize an ID to an integer string: `12`, `12.0`, ` 012 ` and `1.2e1` all become `12`.

    Return null for anything that is not a 64-bit integer. Values of magnitude 1 or more with at
    most 19 significant digits cast to decimal without rounding, so long IDs keep every digit and
    fractions are still detected.
    """
    raw = as_column(raw).cast("string")
    trimmed = btrim(raw, lit(WHITE_SPACE))
    decimal_value = trimmed.try_cast("decimal(38,19)")
    is_integer = (
        raw.rlike(_SHORT_NUMBER)
        & (F.abs(trimmed.try_cast("double")) >= 1)
        & (decimal_value % 1 == 0)
    )
    return (
        when(raw.rlike(_PLAIN_ID), raw)
        .when(is_integer, decimal_value.try_cast("bigint").cast("string"))
        .when(raw.rlike(_ZERO), "0")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as `data_type`, or return null. Accepts spreadsheet and DataFrame export
    formats, such as `2010.0` for an integer and `1,234.5` for a double."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return normalize_id(replace(text, lit(","))).try_cast(data_type)
    return parse_number(text) if data_type == "double" else text.try_cast(data_type)


def value_kind(text: Column | str) -> Column:
    """Infer the narrowest type of a field: `missing` (null), `integer`, `decimal` or `text`."""
    text = as_column(text)
    is_integer = (
        text.rlike(r"\A *[+-]?[0-9]+ *\z") & text.try_cast("bigint").isNotNull()
    )
    is_decimal = (
        text.rlike(rf"\A *{_DECIMAL} *\z") & finite(text.try_cast("double")).isNotNull()
    )
    kind = (
        when(text.isNull(), "missing")
        .when(is_integer, "integer")
        .when(is_decimal, "decimal")
    )
    return kind.otherwise("text")


def has_leading_zero(text: Column | str) -> Column:
    """Check whether an integer string has a leading zero that a numeric cast would lose."""
    return as_column(text).rlike(r"\A *[+-]?0[0-9]")


def narrowest_type(n_integer: Column, n_decimal: Column, n_text: Column) -> Column:
    """Infer a column's type from its per-type value counts; an empty column is `double`."""
    return (
        when(n_text > 0, "string")
        .when((n_integer > 0) & (n_decimal == 0), "bigint")
        .otherwise("double")
    )
