"""Parse CSV exports of workbook sheets into string cells, preserving row numbers."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, get, posexplode

from wattpanel.functions.csv_text import split_fields, split_records
from wattpanel.sources.deliveries import RECORDS_PER_PART


def parse_sheet_rows(files_df: DataFrame) -> DataFrame:
    """Parse each record after the header into `file_name`, `row_no` and untrimmed `cells`."""
    exploded_records = posexplode(split_records("csv_text")).alias("row_no", "record")
    records_df = files_df.select("file_name", exploded_records).where("row_no > 0")
    records_df = records_df.repartition(
        "file_name", floor(col("row_no") / RECORDS_PER_PART)
    )
    cells = split_fields(col("record")).alias("cells")
    return records_df.select("file_name", col("row_no").cast("bigint"), cells)


def cells_to_columns(df: DataFrame, width: int) -> DataFrame:
    """Expand the first `width` items of `cells` into `cell_a` to `cell_z`, `cell_aa` and so on."""
    columns = {f"cell_{column_letters(i)}": get("cells", i) for i in range(width)}
    return df.withColumns(columns).drop("cells")


def column_letters(index: int) -> str:
    """Convert a zero-based column index to lowercase spreadsheet column letters."""
    quotient, remainder = divmod(index, len(ascii_lowercase))
    return (column_letters(quotient - 1) if quotient else "") + ascii_lowercase[
        remainder
    ]
