"""Formatting of geographic codes, in which leading zeros are significant."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    rint,
    substring,
    trim,
    when,
)
from pyspark.sql.types import NumericType

from wattpanel.functions.text import as_column, clean_text

COUNTY_CODE_WIDTH = 5
STATE_CODE_WIDTH = 2


def zero_pad(code: Column | str, width: int = COUNTY_CODE_WIDTH) -> Column:
    """Trim a string code and left-pad it with zeros. Unlike `lpad`, this never truncates."""
    code = clean_text(code)
    return lpad(code, greatest(length(code), lit(width)), "0")


def keep_last_digits(code: Column | str, width: int = COUNTY_CODE_WIDTH) -> Column:
    """Trim spaces, pad with zeros and keep the last `width` characters."""
    return substring(concat(lit("0" * width), trim(code)), -width, width)


def format_code(number: Column | str, width: int = COUNTY_CODE_WIDTH) -> Column:
    """Round a numeric code half to even and zero-pad it. Return null if negative or not finite."""
    number = as_column(number).cast("double")
    formatted = format_string(f"%0{width}.0f", F.abs(rint(number)))
    return when((number >= 0) & (number < math.inf), formatted)


def standardize_code(
    df: DataFrame, column: str, width: int = COUNTY_CODE_WIDTH
) -> Column:
    """Convert a numeric or string `column` of `df` to a fixed-width code."""
    is_numeric = isinstance(df.schema[column].dataType, NumericType)
    return format_code(column, width) if is_numeric else keep_last_digits(column, width)


def compose_code(*parts: Column | str) -> Column:
    """Concatenate code parts without padding. An empty part yields null, not a partial code."""
    return concat(*[nullif(as_column(part), lit("")) for part in parts])


def extract_state_code(county_code: Column | str) -> Column:
    """Return the state prefix of a county code."""
    return substring(county_code, 1, STATE_CODE_WIDTH)
