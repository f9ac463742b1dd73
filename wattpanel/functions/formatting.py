"""Formatting of statistics for reports and tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, concat, lit, try_divide, when

from wattpanel.functions.text import as_column

# Significance stars and their p-value thresholds (exclusive upper bounds).
STAR_LEVELS = (("***", 0.01), ("**", 0.05), ("*", 0.1))


def stars(pval: Column | str) -> Column:
    """Return the significance stars for a p-value, or an empty string if none apply."""
    marks = [when(as_column(pval) < level, mark) for mark, level in STAR_LEVELS]
    return coalesce(*marks, lit(""))


def format_percent(count: Column | str, total: Column | str, digits: int = 1) -> Column:
    """Format a ratio of counts as e.g. `93.0%`. Decimal types keep half-to-even rounding exact."""
    percent = try_divide(
        (as_column(count) * 100).cast("decimal(19,0)"),
        as_column(total).cast("decimal(17,0)"),
    )
    return concat(bround(percent, digits).cast("string"), lit("%"))
