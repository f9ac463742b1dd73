"""Ingestion of incoming files: CSV capacity corrections and `.dta` shale play assessments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from wattpanel.functions.codes import format_code, zero_pad
from wattpanel.functions.numbers import normalize_id, parse_number
from wattpanel.functions.text import clean_text
from wattpanel.operators.joins import find_unmatched
from wattpanel.operators.rows import drop_missing, greatest_per_key
from wattpanel.plans.design import CAPACITY_SOURCES
from wattpanel.plans.filings import current_capacity
from wattpanel.registry import job
from wattpanel.scratch import ScratchTable, materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.deliveries import (
    check_headers,
    explode_records,
    extract_named_fields,
    parse_files,
    profile_columns,
)
from wattpanel.sources.dta import decode_dta
from wattpanel.sources.files import read_binary_files, read_text_files
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.sheets import parse_sheet_rows
from wattpanel.sources.tables import Tables
from wattpanel.sources.versioned import VersionedTable

_CAPACITY_FIELDS = {
    name: f"capacitysource{source}" for name, source in CAPACITY_SOURCES.items()
}
REQUIRED_FIELDS = ("facilid", "utilid", "year", *_CAPACITY_FIELDS.values())
SCORE_VARIABLES = {
    "fips": "mixed",
    "play": "int",
    "valScoreW": "double",
    "valScoreM": "double",
}
CURRENT_CAPACITY_SCHEMA = (
    "facilid string, year int, cap_coal double, cap_ng double, cap_wind double, cap_solar double,"
    " valid_from timestamp_ntz, file_name string, action string"
)


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse capacity files into chunks, each with a `status` and, if that is `ok`, `records`."""
    return parse_files(check_headers(files, REQUIRED_FIELDS))


def accepted_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return typed records whose field count matches the header, with file-level `extra_cols`."""
    return extract_named_fields(parsed, [*REQUIRED_FIELDS, "plantname", "zip"]).select(
        "file_name",
        normalize_id("facilid").alias("facilid"),
        "utilid",
        normalize_id("year").try_cast("int").alias("year"),
        col("plantname").alias("plant_name"),
        "zip",
        *[
            parse_number(source).alias(name)
            for name, source in _CAPACITY_FIELDS.items()
        ],
        *extra_cols,
    )


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return malformed records whose field count differs from the header's."""
    return (
        explode_records(parsed)
        .where("NOT fits")
        .select("file_name", "record_no", "fields")
    )


def rejected_files(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return files that were rejected entirely, with the rejection reason and `extra_cols`."""
    rejected = parsed.where("status != 'ok'")
    return rejected.selectExpr(
        "file_name", "status AS reason", "first_missing", *extra_cols
    )


def decoded_county_code() -> Column:
    """Return the zero-padded county code from a decoded string or numeric `fips` variable."""
    from_text = when(clean_text("fips_text") != "", zero_pad("fips_text"))
    return coalesce(from_text, format_code("fips_number"))


def latest_capacities(rows: DataFrame) -> DataFrame:
    """Deduplicate existing and incoming rows, keeping the latest per plant and year.

    Incoming rows have the action `inserted`. All rows are ordered by timestamp, then by file name,
    so an incoming row takes precedence over a filing with the same timestamp. This makes the merge
    idempotent and independent of the order in which files are applied.
    """
    latest = greatest_per_key(
        rows,
        ["facilid", "year"],
        ["valid_from", "file_name", *CAPACITY_SOURCES],
        bool_or(col("action") != "inserted").alias("was_filed"),
    )
    action = (
        when(col("file_name").isNull(), "kept")
        .when(col("was_filed"), "updated")
        .otherwise("inserted")
    )
    return latest.withColumn("action", action).select(*rows.columns)


@job
def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming file's normalized header for duplicate and missing required columns."""
    checked = check_headers(Tables(spark, data_dir).capacity_files, REQUIRED_FIELDS)
    return checked.select("file_name", "folded_names", "first_missing", "status")


@job
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema from a full scan of incoming files, and report what determined each type."""
    return profile_columns(parse_deliveries(Tables(spark, data_dir).capacity_files))


@job
def read_capacity_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of capacity CSVs into one typed table, quarantining bad records and files."""
    out = Outputs(spark, out_dir)
    parsed = ScratchTable(
        parse_deliveries(read_text_files(spark, folder)).drop("csv_text")
    )
    count = F.count("*")
    accepted, *_ = run_concurrently(
        spark,
        lambda: out.table(
            "capacity_records", accepted_records(parsed.frame), n_rows=count
        ),
        lambda: out.table(
            "quarantined_records", quarantined_records(parsed.frame), n_rows=count
        ),
        lambda: out.table("rejected_files", rejected_files(parsed.frame), n_rows=count),
    )
    parsed.discard()
    return accepted


@job
def read_sheet_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of spreadsheet CSV exports as string cells, preserving row numbers."""
    return parse_sheet_rows(read_text_files(spark, folder))


@job
def read_score_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of `.dta` score files into one table, and list those that cannot be read."""
    decoded = materialize(decode_dta(read_binary_files(spark, folder), SCORE_VARIABLES))
    failures = decoded.where("error IS NOT NULL").select("file_name", "error")
    Outputs(spark, out_dir).table("unreadable_files", failures, n_rows=F.count("*"))
    return decoded.where("error IS NULL").select(
        "file_name",
        "row_no",
        decoded_county_code().alias("fips_5"),
        *[col(name).alias(name.lower()) for name in ("play", "valScoreW", "valScoreM")],
    )


@job
def upsert_capacity_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming corrections and new years into the current capacity table.

    The first run initializes the table from the latest filings. `action` records whether an
    initial row was `kept` or `updated`, or a new row was `inserted` from an incoming file. Each
    applied file is logged by name and received timestamp, so later runs process only new files.
    """
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    path = out.path("current_capacity")
    file_key = ["file_name", "received_at"]
    target = VersionedTable(spark, path, CURRENT_CAPACITY_SCHEMA, latest_capacities)
    if not target.exists():
        initial_cols = {
            **{name: col(f"mw_{source}") for name, source in CAPACITY_SOURCES.items()},
            "valid_from": col("filed_at"),
            "file_name": lit(None).cast("string"),
            "action": lit("kept"),
        }
        target.write(current_capacity(tables.capacity).withColumns(initial_cols))

    files = tables.capacity_files
    applied_log = VersionedTable(
        spark, f"{path}/_applied", files.select(*file_key).schema
    )
    new_files = ScratchTable(
        find_unmatched(files, applied_log.read(), file_key), size=F.count("*")
    )
    if new_files.metrics["size"]:
        changes = accepted_records(parse_deliveries(new_files.frame), "received_at")
        metadata_cols = {"valid_from": col("received_at"), "action": lit("inserted")}
        target.upsert(
            drop_missing(changes, ["facilid", "year"]).withColumns(metadata_cols)
        )
        # Update the log last. If the job fails between the two writes, the next run reapplies the
        # files, which is safe because the upsert is idempotent.
        applied_log.upsert(new_files.frame)
    new_files.discard()
    return target.read()
