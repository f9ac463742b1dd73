"""Read and write CSV in the dialect used by spreadsheets and statistics tools."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    count_if,
    explode,
    format_string,
    get,
    posexplode,
    size,
    transform,
)

from wattpanel.functions.csv_text import split_fields
from wattpanel.functions.numbers import narrowest_type, parse_as, value_kind
from wattpanel.functions.text import missing_to_null
from wattpanel.operators.columns import column, rename, require_columns
from wattpanel.operators.small import collect_summary
from wattpanel.sources.csv_records import read_records

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable, so keep files small. Each one also fits in a spreadsheet uncompressed.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    quote_all: bool = False,
    compress: bool = False,
) -> None:
    """Overwrite the directory `path` with CSV files, each with a header (`.csv.gz` if `compress`).

    With `order_by`, rows are globally sorted when the files are read in name order.
    """
    output_df = df.orderBy(*order_by) if order_by else df
    writer = output_df.write.mode("overwrite").options(
        **_DIALECT, **(_GZIP if compress else {})
    )
    writer.csv(path, quoteAll=quote_all, emptyValue="", lineSep="\n")


class CsvScan(NamedTuple):
    """Valid `rows` as string columns, and raw `ragged` records with the wrong field count."""

    rows: DataFrame
    ragged: DataFrame


def scan_csv(spark: SparkSession, path: str, strict: bool = False) -> CsvScan:
    """Read a file, or a directory of files with a common header. Missing-value tokens become null.

    Large files are split across tasks. Records are never padded or truncated: those with the wrong
    field count are returned separately with their `file`, `line_no` and `fields`, or raise an
    error if `strict` is set.
    """
    records, first_records = read_records(spark, path)
    headers = first_records.select(split_fields(col("record"))).distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"The files in {path} do not have one header in common")
    names = [name or f"_c{i}" for i, name in enumerate(headers[0][0])]

    # Using a generator (explode) stops Spark from re-splitting the record for each field reference.
    def select_fields(fields: Column) -> DataFrame:
        data_rows = records.where("line_no > 1 AND record != ''")
        return data_rows.select(
            "file", "line_no", explode(array(fields)).alias("fields")
        )

    raw_fields = split_fields(col("record"))
    # Checking for missing-value tokens per column would generate too much code for the JIT.
    parsed = select_fields(transform(raw_fields, missing_to_null))
    is_valid = size("fields") == len(names)
    error_message = format_string(
        "Line %d of %s does not fit the header", "line_no", "file"
    )
    valid_df = parsed.where(
        assert_true(is_valid, error_message).isNull() if strict else is_valid
    )
    rows = valid_df.select(*[get("fields", i) for i in range(len(names))])
    return CsvScan(rows.toDF(*names), select_fields(raw_fields).where(~is_valid))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of a strict `scan_csv` as strings, without trimming or casting."""
    return scan_csv(spark, path, strict=True).rows


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str | int, str] | None = None,
    fold_names: bool | Callable[[str], str] = False,
    others: str | None = None,
) -> DataFrame:
    """Read CSV files with a common header and cast their columns with `assign_types`.

    If `fold_names` is True, column names are first lowercased and stripped of spaces. If it is a
    callable, it is used to normalize the names instead.
    """
    df = read_csv_as_text(spark, path)
    if fold_names:
        df = rename(df, fold_names if callable(fold_names) else _normalize_header)
    return assign_types(df, types or {}, others)


def assign_types(
    df: DataFrame, types: Mapping[str | int, str], others: str | None = None
) -> DataFrame:
    """Cast each column of an all-string DataFrame to its target type.

    `types` sets explicit types by column name or 1-based position; unparseable values become null.
    The remaining columns use `others` if given. Otherwise, an extra pass infers the narrowest type
    that holds all of each column's values.
    """
    dtypes = column_types(df, types, others)
    return df.select(
        *[parse_as(column(name), dtype).alias(name) for name, dtype in dtypes.items()]
    )


def column_types(
    df: DataFrame, types: Mapping[str | int, str], others: str | None = None
) -> dict[str, str]:
    """Resolve the target type that `assign_types` uses for each column."""
    explicit = {
        df.columns[k - 1] if isinstance(k, int) else k: dtype
        for k, dtype in types.items()
    }
    require_columns(df, explicit)
    resolved = {name.lower(): dtype for name, dtype in explicit.items()}
    untyped_cols = [name for name in df.columns if name.lower() not in resolved]
    if untyped_cols and not others:
        resolved |= _infer_types(df.select(*map(column, untyped_cols)))
    return {name: resolved.get(name.lower(), others) for name in df.columns}


def _normalize_header(name: str) -> str:
    return name.lower().replace(" ", "")


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of each string column, keyed by lowercase column name."""
    fields = df.select(posexplode(array(*map(column, df.columns))))
    kinds = fields.select("pos", value_kind("col").alias("kind"))
    counts = [count_if(col("kind") == kind) for kind in ("integer", "decimal", "text")]
    inferred = dict(collect_summary(kinds.groupBy("pos").agg(narrowest_type(*counts))))
    return {
        name.lower(): inferred.get(i, "double") for i, name in enumerate(df.columns)
    }
