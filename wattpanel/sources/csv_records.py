"""Read CSV files of any size in parallel, with support for multiline fields.

Spark's built-in reader can split a file or handle quoted line breaks, but not both. This reader
splits files into lines by byte range. Record boundaries depend only on the few lines that open or
close a quoted field, so only those are sorted, and only the lines between them are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from wattpanel.functions.csv_text import closes_quoted_field, opens_quoted_field
from wattpanel.operators.joins import lookup_join
from wattpanel.operators.small import create_summary_df
from wattpanel.scratch import ScratchTable


class CsvRecords(NamedTuple):
    """Raw records and headers read from a CSV file or directory.

    Attributes:
        records: The `file`, starting `line_no` and text of every `record`, including empty
            records.
        headers: The first `record` of each file. May contain duplicates.
    """

    records: DataFrame
    headers: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Split files into records, skipping the header scan if all files start with the same line."""
    line = col("value")
    has_quote = col("value").contains('"')
    lines_table = ScratchTable(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            make_valid_utf8(line).alias("record"),
            (has_quote & opens_quoted_field(line)).alias("opens"),
            (has_quote & closes_quoted_field(line)).alias("closes"),
        ),
        spanning=count_if("opens"),
        first_line=min_by("record", expr("IF(block = 0, id, NULL)")),
    )
    first_line = lines_table.metrics["first_line"]
    lines, is_common_header = _number_lines(lines_table.frame, first_line)
    records = (
        _merge_multiline_records(lines) if lines_table.metrics["spanning"] else lines
    )
    text = col("record")
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    if is_common_header:
        headers = create_summary_df(spark, [(first_line,)], "record string")
    else:
        headers = records.where("line_no = 1")
    record = without_cr.alias("record")
    return CsvRecords(records.select("file", "line_no", record), headers.select(record))


def _number_lines(lines: DataFrame, header: str | None) -> tuple[DataFrame, bool]:
    """Assign line numbers and check whether `header` is the first record of every file.

    IDs are consecutive within a block, so per-block row counts convert them to line numbers. The
    header check runs in the same pass as the counts.
    """
    is_header = col("record").eqNullSafe(header) & ~col("opens")
    blocks = lines.groupBy("file", "block").agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        count("*").alias("n"),
        min_by(is_header, "id").alias("headed"),
    )
    offset = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - col("last")
    blocks_table = ScratchTable(
        blocks.withColumn("shift", offset),
        all_headed=bool_and(expr("IF(first + shift = 1, headed, NULL)")),
    )
    offsets = blocks_table.frame.select("file", "block", "shift")
    joined = lookup_join(
        lines, offsets, ["file", "block"], fixed_inputs=[blocks_table.frame]
    )
    numbered = joined.selectExpr(
        "file", "id + shift AS line_no", "record", "opens", "closes"
    )
    return numbered, bool(blocks_table.metrics["all_headed"])


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into a single record.

    A line that only opens or only closes a field sets the in-quotes state; one that could do either
    toggles it. The lines of an unterminated field remain separate records.
    """
    window = Window.partitionBy("file").orderBy("line_no")
    toggle_count = count_if(expr("opens AND closes")).over(window)
    base_state = last(expr("IF(opens != closes, int(opens) - flips, NULL)"), True).over(
        window
    )
    was_in_quotes = lag("inside", default=False).over(window)
    start_line = last(expr("IF(was_inside, NULL, line_no)"), True).over(window)
    line_groups = (
        lines.where("opens OR closes")
        .withColumn("flips", toggle_count)
        .withColumn("inside", (coalesce(base_state, lit(0)) + col("flips")) % 2 == 1)
        .withColumn("was_inside", was_in_quotes)
        .withColumn("first", start_line)
        .where("was_inside AND NOT inside")
        .select("file", "first", explode(sequence("first", "line_no")).alias("line_no"))
    )
    tagged = lookup_join(
        lines.drop("opens", "closes"), line_groups, ["file", "line_no"], aggregated=True
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "record")))["record"]
    multiline_groups = tagged.where("first IS NOT NULL").groupBy("file", "first")
    single_line_records = tagged.where("first IS NULL").select(
        "file", "line_no", "record"
    )
    return single_line_records.union(
        multiline_groups.agg(array_join(sorted_lines, "\n"))
    )
