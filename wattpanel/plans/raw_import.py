"""Conversion of raw agency and vendor files into the Parquet input tables used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size

from wattpanel.filesystem import SharedPath
from wattpanel.functions.numbers import parse_as
from wattpanel.operators.columns import column, rename
from wattpanel.operators.small import create_summary_df
from wattpanel.plans.crosswalks import COUNTY_COLUMNS, STATE_COLUMNS
from wattpanel.plans.design import SOURCE_NAMES, capacity_column
from wattpanel.plans.intake import decoded_county_code
from wattpanel.registry import job
from wattpanel.scratch import ScratchTable
from wattpanel.session import run_concurrently
from wattpanel.sources.csv import column_types, scan_csv
from wattpanel.sources.dta import decode_dta, require_decoded
from wattpanel.sources.files import read_binary_files, read_text_files
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.sheets import cells_to_columns, parse_sheet_rows

# IDs, names and capacities remain strings until the jobs clean them; unlisted types are inferred.
_KNOWN_TYPES = {
    **dict.fromkeys(
        ("facilid", "utilid", "plant_code", "utility_id", "unit_id"), "string"
    ),
    **dict.fromkeys(("plant_name", "utility_name", "county", "state"), "string"),
    **dict.fromkeys(map(capacity_column, SOURCE_NAMES), "string"),
    **dict.fromkeys(("year", "month", "source_code", "online_year"), "int"),
    **dict.fromkeys(("longitude", "latitude", "net_mwh", "fuel_mmbtu"), "double"),
    "filed_at": "timestamp_ntz",
}


class ImportResult(NamedTuple):
    """An imported table, with counts of unparseable values and quarantined records."""

    table: DataFrame
    n_lost_values: int = 0
    n_quarantined: int = 0


def import_table(out: Outputs, name: str, path: str) -> ImportResult:
    """Import a CSV table with snake_case column names: `Plant Code` becomes `plant_code`.

    Records whose field count differs from the header's go to `NAME_quarantined`. Values that cannot
    be cast to their column's type become null, and the report counts them by column.
    """
    scan = scan_csv(out.spark, path)
    raw_df = rename(scan.rows, lambda header: "_".join(header.lower().split()))
    dtypes = column_types(
        raw_df, {c: dtype for c, dtype in _KNOWN_TYPES.items() if c in raw_df.columns}
    )
    typed_cols = [parse_as(column(c), dtype).alias(c) for c, dtype in dtypes.items()]
    not_null_flags = {
        c: f"_given_{i}" for i, c in enumerate(dtypes) if dtypes[c] != "string"
    }
    df = raw_df.select(
        *typed_cols,
        *[column(c).isNotNull().alias(flag) for c, flag in not_null_flags.items()],
    )
    cast_failures = {
        f"lost_{c}": count_if(column(c).isNull() & col(flag))
        for c, flag in not_null_flags.items()
    }
    stored = out.table(name, df, list(not_null_flags.values()), **cast_failures)
    out.table(f"{name}_quarantined", scan.ragged)
    return ImportResult(
        stored, sum(out.figures(name).values()), out.size(f"{name}_quarantined")
    )


def import_sheet(out: Outputs, name: str, path: str, width: int) -> ImportResult:
    """Import a sheet's CSV export as `row_no` and at least `width` cell columns."""
    rows = ScratchTable(
        parse_sheet_rows(read_text_files(out.spark, path)), width=F.max(size("cells"))
    )
    wide_df = cells_to_columns(rows.frame, max(rows.metrics["width"] or 0, width))
    return ImportResult(out.table(name, wide_df.drop("file_name")))


def import_scores(out: Outputs, name: str, path: str) -> ImportResult:
    """Import county codes, shale plays and scores from `.dta` files.

    If `play` has value labels, the underlying code is kept rather than the label.
    """
    variables = {
        "fips": "mixed",
        "play": "string",
        "valScoreW": "double",
        "valScoreM": "double",
    }
    scores = _read_dta(out.spark, path, variables, optional=["play"])
    columns = [
        col(variable).alias(variable.lower()) for variable in list(variables)[1:]
    ]
    return ImportResult(
        out.table(name, scores.select(decoded_county_code().alias("fips"), *columns))
    )


def import_adjacency(out: Outputs, name: str, path: str) -> ImportResult:
    """Import pairs of adjacent counties from `.dta` files."""
    variables = dict.fromkeys(("county_fips", "neighbor_fips"), "double")
    return ImportResult(
        out.table(name, _read_dta(out.spark, path, variables).select(*variables))
    )


@job
def import_raw_files(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the study's raw CSV, sheet and `.dta` inputs into its Parquet input tables.

    `raw_dir` must contain `plant_capacity.csv`, `plant_generation.csv`, `plant_locations.csv`,
    `state_sheet.csv`, `county_sheet.csv`, `shale_scores.dta` and, for the spatial jobs only,
    `county_adjacency.dta`. Each may be a file or a folder of files. `out_dir` can then be used as
    the `data_dir` of the other jobs. The returned summary includes counts of unparseable values
    and quarantined records.
    """
    out = Outputs(spark, out_dir)
    importers = {
        "plant_capacity.csv": import_table,
        "plant_generation.csv": import_table,
        "plant_locations.csv": import_table,
        "state_sheet.csv": partial(import_sheet, width=1 + len(STATE_COLUMNS)),
        "county_sheet.csv": partial(import_sheet, width=1 + len(COUNTY_COLUMNS)),
        "shale_scores.dta": import_scores,
    }
    if SharedPath(spark, f"{raw_dir}/county_adjacency.dta").exists():
        importers["county_adjacency.dta"] = import_adjacency

    def import_source(source: str) -> tuple:
        name = source.partition(".")[0]
        stored, *error_counts = importers[source](out, name, f"{raw_dir}/{source}")
        return (
            name,
            out.size(name),
            *error_counts,
            ", ".join(map(" ".join, stored.dtypes)),
        )

    return create_summary_df(
        spark,
        run_concurrently(
            spark, *[partial(import_source, source) for source in importers]
        ),
        "table_name string, n_rows bigint, n_lost_values bigint, n_quarantined bigint,"
        " columns string",
    )


def _read_dta(
    spark: SparkSession,
    path: str,
    variables: dict[str, str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read the `.dta` files at `path`, failing the import if any cannot be decoded."""
    files = read_binary_files(spark, path).where(col("file_name").endswith(".dta"))
    return require_decoded(decode_dta(files, variables, optional))
