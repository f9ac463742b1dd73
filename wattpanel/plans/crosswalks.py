"""Build state and county code lookup tables from the code workbook's sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattpanel.functions.codes import compose_code
from wattpanel.functions.text import clean_cell, clean_name
from wattpanel.operators.columns import require_columns
from wattpanel.operators.joins import lookup_join, require_unique
from wattpanel.operators.rows import drop_blank_rows, drop_sentinel_rows, skip_rows
from wattpanel.registry import job
from wattpanel.session import run_concurrently
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

# Layout of the two sheets: column mappings, sentinel codes for the national total rows, and the
# number of title rows above the data.
STATE_COLUMNS = {
    "cell_b": "govs_state_code",
    "cell_c": "state_name",
    "cell_d": "fips_state_code",
}
COUNTY_COLUMNS = {
    "cell_b": "govs_id",
    "cell_c": "govs_state_code",
    "cell_d": "govs_county_code",
    "cell_e": "county_name",
    "cell_f": "fips_state_code",
    "cell_g": "fips_county_2002",
    "cell_h": "fips_county_2007",
}
STATE_TOTAL, COUNTY_TOTAL = "00", "00000"
TITLE_ROWS = 4

STATE_KEY = ("govs_state_code", "fips_state_code")


def clean_state_sheet(sheet: DataFrame) -> DataFrame:
    """Return state codes and names, dropping blank, total and title rows."""
    return _clean_sheet(sheet, STATE_COLUMNS, list(STATE_COLUMNS.values()), STATE_TOTAL)


def clean_county_sheet(sheet: DataFrame) -> DataFrame:
    """Return county codes, names and five-digit 2007 FIPS codes. Id-only rows count as blank."""
    content_cols = [name for name in COUNTY_COLUMNS.values() if name != "govs_id"]
    return _clean_sheet(sheet, COUNTY_COLUMNS, content_cols, COUNTY_TOTAL).withColumn(
        "fips_state_county_2007", compose_code("fips_state_code", "fips_county_2007")
    )


class CountyLookup:
    """County codes keyed by normalized state and county name. Raises on duplicate state keys."""

    def __init__(self, states: DataFrame, counties: DataFrame):
        self.states = require_unique(states, STATE_KEY, "the state crosswalk")
        self.counties = counties
        self.entries = lookup_join(
            counties, states, STATE_KEY, fixed_inputs=[states]
        ).select(
            clean_name("state_name").alias("state_clean"),
            clean_name("county_name").alias("county_clean"),
            col("fips_state_code").alias("fips_state"),
            col("fips_county_2007").alias("fips_county"),
            col("fips_state_county_2007").alias("fips_state_county_5digit"),
        )

    @classmethod
    def from_sheets(cls, tables: Tables) -> CountyLookup:
        states, counties = run_concurrently(
            tables.spark,
            lambda: clean_state_sheet(tables.state_sheet),
            lambda: clean_county_sheet(tables.county_sheet),
        )
        return cls(states, counties)


@job
def state_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the state code and name lookup, and write it as a table and as CSV."""
    states = clean_state_sheet(Tables(spark, data_dir).state_sheet)
    return Outputs(spark, out_dir).publish("state_crosswalk", states)


@job
def county_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the county lookup with five-digit FIPS codes, and write it as a table and as CSV."""
    counties = clean_county_sheet(Tables(spark, data_dir).county_sheet)
    return Outputs(spark, out_dir).publish("county_crosswalk", counties)


def _clean_sheet(
    sheet: DataFrame,
    column_map: Mapping[str, str],
    content_cols: Sequence[str],
    total_code: str,
) -> DataFrame:
    """Return the data rows of a sheet whose total row has `total_code` in the first column.

    Blank and total rows are dropped first so that they are not counted as title rows.
    """
    require_columns(sheet, ["row_no", *column_map], "the sheet")
    df = sheet.select(
        *[clean_cell(cell).alias(name) for cell, name in column_map.items()], "row_no"
    )
    df = drop_sentinel_rows(
        drop_blank_rows(df, content_cols), df.columns[0], total_code
    )
    return skip_rows(df, TITLE_ROWS, "row_no").drop("row_no")
