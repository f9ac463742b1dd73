"""Validate delivered CSV files with differing headers and extract their fields by name.

The input has one row per file, with its `file_name` and full `csv_text`. Only record splitting has
to process a whole file at once; the more expensive field parsing is distributed in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wattpanel.functions.csv_text import first_record, split_fields, split_records
from wattpanel.functions.numbers import has_leading_zero, narrowest_type, value_kind
from wattpanel.functions.text import fold_name, missing_to_null

RECORDS_PER_PART = 2_000
_VALUE_TYPES = ("missing", "integer", "decimal", "text")


def check_headers(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate headers, adding `folded_names`, the `first_missing` required column and a `status`.

    The status is `empty`, `name_clash`, `missing_column` or `ok`, whichever applies first.
    """
    header = col("_header")
    names = col("folded_names")
    normalized = when(
        header != "", transform(split_fields(header), fold_name)
    ).otherwise(array())
    status = (
        when(header == "", "empty")
        .when(size(array_distinct(names)) < size(names), "name_clash")
        .when(col("first_missing").isNotNull(), "missing_column")
        .otherwise("ok")
    )
    return (
        files.withColumn("_header", first_record("csv_text"))
        .withColumn("folded_names", normalized)
        .withColumn("first_missing", get(array_except(lit(list(required)), names), 0))
        .withColumn("status", status)
        .drop("_header")
    )


def parse_files(validated: DataFrame) -> DataFrame:
    """Return one row per file chunk, with its `records` (arrays of fields) and their `offset`.

    The header and empty lines are skipped. Every file has a chunk at offset 0. If the file's status
    is not `ok`, that chunk has no records and retains `csv_text`, which is otherwise null.
    """
    is_valid = col("status") == "ok"
    lines = when(is_valid, array_remove(split_records("csv_text"), "")).otherwise(
        array()
    )
    max_offset = greatest(size("_lines") - 2, lit(0))

    def build_chunk(offset: Column) -> Column:
        records = F.slice("_lines", offset + 2, RECORDS_PER_PART)
        return struct(offset.alias("offset"), records.alias("records"))

    chunks = transform(sequence(lit(0), max_offset, lit(RECORDS_PER_PART)), build_chunk)
    return (
        validated.withColumns(
            {"_lines": lines, "csv_text": when(~is_valid, col("csv_text"))}
        )
        .select(*validated.columns, inline(chunks))
        .repartition("file_name", "offset")
        .withColumn("records", transform("records", split_fields))
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per record with its `record_no`, `fields` and whether it `fits` the header."""
    # A non-outer explode would make Spark split the fields again to check for an empty chunk.
    return (
        parsed.select("*", posexplode_outer("records").alias("position", "fields"))
        .where("fields IS NOT NULL")
        .withColumn("record_no", col("offset") + col("position") + 1)
        .withColumn("fits", fits_header(col("fields")))
        .drop("csv_text", "records", "first_missing", "status", "offset", "position")
    )


def fits_header(fields: Column) -> Column:
    """Check whether a record's field count matches its file's header."""
    return size(fields) == size("folded_names")


def extract_named_fields(parsed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return records with a valid field count, adding a column for each of the normalized `names`.

    A value is null if it is a missing-value token or if its file lacks the column.
    """

    def get_field_index(name: Column) -> Column:
        return array_position("folded_names", name).cast("int") - 1

    indexed = parsed.withColumn(
        "_positions", transform(lit(list(names)), get_field_index)
    )
    values = transform(
        "_positions", lambda index: missing_to_null(get("fields", index))
    )
    records = explode_records(indexed).where("fits").withColumn("_values", values)
    columns = {name: col("_values")[i] for i, name in enumerate(names)}
    return records.withColumns(columns).drop("_positions", "_values")


def profile_columns(parsed: DataFrame) -> DataFrame:
    """Count values by kind and infer the narrowest type for each normalized column name."""
    # Add a null placeholder record for the header so that files without records are counted too.
    header = array_repeat(lit(None), (col("offset") == 0).cast("int"))
    records = concat(header, F.filter("records", fits_header))
    value, kind = col("value"), col("kind")
    values = (
        parsed.where("status = 'ok'")
        .select("folded_names", explode(records).alias("fields"))
        .select("fields", posexplode("folded_names").alias("position", "column_name"))
        .withColumn("value", missing_to_null(get("fields", "position")))
        .withColumn("kind", when(col("fields").isNotNull(), value_kind(value)))
    )
    column_stats = values.groupBy("column_name").agg(
        count_if(kind.isNull()).alias("n_files"),
        *[count_if(kind == name).alias(f"n_{name}") for name in _VALUE_TYPES],
        count_if((kind == "integer") & has_leading_zero(value)).alias("n_leading_zero"),
    )
    counts = [col(f"n_{name}") for name in ("integer", "decimal", "text")]
    return column_stats.withColumn("inferred_type", narrowest_type(*counts))
