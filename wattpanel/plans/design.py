"""Study design constants and column helpers: energy sources, outcomes and treatment timing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, element_at, posexplode_outer, transform

from wattpanel.functions.numbers import parse_number
from wattpanel.functions.treatment import post_flag

# The first year of the shale treatment period, and the last pre-treatment year.
CUTOFF_YEAR = 2010
BASE_YEAR = CUTOFF_YEAR - 1

# Energy source names, keyed by the source code used in the filings.
SOURCE_NAMES = {
    1: "coal",
    2: "oil",
    3: "natural gas",
    4: "wind",
    5: "solar",
    6: "hydro",
    7: "biomass",
    8: "nuclear",
    9: "other fossil",
    10: "other non-fossil",
    11: "other gas",
    12: "other",
}
COAL, GAS, WIND, SOLAR = 1, 3, 4, 5

CAPACITY_SOURCES = {
    "cap_coal": COAL,
    "cap_ng": GAS,
    "cap_wind": WIND,
    "cap_solar": SOLAR,
}
OUTCOMES = ("cap_coal", "cap_ng", "cap_re")
SCORE_SUM = "shale_valscorew_sum"
SCORE_MAX = "shale_valscorem_max"


def capacity_column(source: int) -> str:
    """Return the name of the capacity column for an energy source."""
    return f"capacity_source_{source}"


def megawatts(source: int) -> Column:
    """Parse the reported capacity of an energy source as a number."""
    return parse_number(capacity_column(source))


def raw_capacity_array(sources: Iterable[int] = SOURCE_NAMES) -> Column:
    """Return the unparsed capacities of `sources` as an array (default: all, in code order)."""
    return array(*map(capacity_column, sources))


def megawatts_array(sources: Iterable[int] = SOURCE_NAMES) -> Column:
    """Parse `raw_capacity_array` into a numeric array.

    Uses `transform` because inlining twelve parsers generates code too large to JIT-compile.
    """
    return transform(
        raw_capacity_array(sources), lambda raw_value: parse_number(raw_value)
    )


def get_source_value(array_col: str, source: int) -> Column:
    """Return the element of `array_col` for an energy source."""
    return element_at(array_col, source)


def explode_by_source(
    df: DataFrame, array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode `array_col` into one row per `source_code`, with the element in `output_col`."""
    # A non-outer explode would make Spark evaluate `array_col` again to filter out empty arrays.
    exploded = df.select(
        "*", posexplode_outer(array_col).alias("source_code", output_col)
    )
    return exploded.withColumn("source_code", col("source_code") + 1)


def with_treatment(df: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Add the `post` and `shale_post` columns, derived from `year` and `shale_index`."""
    post = post_flag("year", cutoff)
    return df.withColumns({"post": post, "shale_post": col("shale_index") * post})
