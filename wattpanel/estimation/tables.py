"""Formatting of tidy estimates as summary and publication tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    posexplode,
    when,
)

from wattpanel.functions.formatting import STAR_LEVELS, stars
from wattpanel.operators.small import collect_summary, create_summary_df

# Footnotes for a published table.
_NOTES = (
    "Robust standard errors in parentheses",
    ", ".join(f"{mark} p<{level}" for mark, level in STAR_LEVELS),
)


def term_summary(
    estimates: DataFrame, term: str, digits: int | None = None
) -> DataFrame:
    """Return one row per outcome with the statistics for `term`, or nulls if it has none.

    If `digits` is given, values are rounded half to even.
    """

    def get_statistic(name: str) -> Column:
        value = F.max(when(col("term") == term, col(name)))
        return value if digits is None else bround(value, digits)

    return estimates.groupBy(col("outcome").alias("dep_var")).agg(
        get_statistic("coef").alias(f"coef_{term}"),
        *[get_statistic(name).alias(name) for name in ("se", "t", "pval")],
    )


def results_table(
    estimates: DataFrame,
    titles: Mapping[str, str],
    terms: Sequence[str],
    digits: int = 3,
) -> DataFrame:
    """Build a text regression table with `line_no`, `label` and a column per outcome in `titles`.

    Each of `terms` shows its coefficient with significance stars above its standard error. Missing
    or undefined values are rendered as empty strings.
    """

    def get_term_value(term: str, text: Column) -> Column:
        return F.max(when(col("term") == term, text))

    def parenthesize(text: Column) -> Column:
        return concat(lit("("), text, lit(")"))

    blank_line = ("", lit(""))
    coef_with_stars = concat(format_number("coef", digits), stars("pval"))
    lines = [("", parenthesize(col("number"))), ("VARIABLES", col("title")), blank_line]
    for term in terms:
        lines.append(
            (
                "Constant" if term == "constant" else term,
                get_term_value(term, coef_with_stars),
            )
        )
        lines.append(
            ("", get_term_value(term, parenthesize(format_number("se", digits))))
        )
    lines += [
        blank_line,
        ("Observations", format_number(F.max("n_obs"), 0)),
        ("R-squared", format_number(F.max("r2"), digits)),
        *[(note, lit("")) for note in _NOTES],
    ]

    headers = [
        (outcome, str(i), title) for i, (outcome, title) in enumerate(titles.items(), 1)
    ]
    models = create_summary_df(
        estimates.sparkSession, headers, "outcome string, number string, title string"
    )
    labels = lit([label for label, _ in lines])
    return (
        models.join(estimates, "outcome", "left")
        .groupBy("outcome", "number", "title")
        .agg(array(*[cell for _, cell in lines]).alias("cells"))
        .select("outcome", posexplode("cells"))
        .groupBy((col("pos") + 1).alias("line_no"), labels[col("pos")].alias("label"))
        .pivot("outcome", list(titles))
        .agg(coalesce(F.max("col"), lit("")))
    )


def format_table_as_tsv(table: DataFrame) -> str:
    """Render the output of `results_table` as tab-separated lines."""
    return "".join(
        "\t".join(cells) + "\n" for _, *cells in sorted(collect_summary(table))
    )
