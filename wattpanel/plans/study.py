"""Main difference-in-differences study of the effect of shale potential on capacity from 2010.

The model is `capacity = slope * shale_index * post + county effect + year effect`, with standard
errors clustered by county. It is fitted to the county panel and to plant filings (the main result).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattpanel.estimation.cells import Cells, collapse_to_cells
from wattpanel.estimation.ols import ABSORB, DUMMY, Regression, two_way_regression
from wattpanel.estimation.tables import results_table, format_table_as_tsv, term_summary
from wattpanel.operators.small import collect_summary
from wattpanel.plans.design import OUTCOMES
from wattpanel.plans.panels import (
    load_analysis_rows,
    load_panel,
    store_analysis_rows,
    store_panel,
)
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

TREATMENT = "shale_post"
# The last two terms are included for completeness; the county and year fixed effects absorb them.
TERMS = (TREATMENT, "shale_index", "post")

SLOPE_COLUMNS = ("coef", "se", "pval", "n_obs", "n_clusters")
UNTESTED_COLUMNS = ("outcome", "coef", "se", "n_obs", "n_clusters")

# Column headers for the published results table.
TABLE_TITLES = {
    "cap_coal": "Coal capacity",
    "cap_ng": "Gas capacity",
    "cap_re": "Renewable capacity",
}


def county_year_cells(rows: DataFrame, outcomes: Sequence[str] = OUTCOMES) -> Cells:
    """Aggregate each outcome's sample into county-year cells."""
    return collapse_to_cells(rows, outcomes, "fips_5", "year", fixed=TERMS)


def plant_cells(spark: SparkSession, data_dir: str) -> Cells:
    """Build the cells for the main regression, before singletons are dropped."""
    return county_year_cells(load_analysis_rows(Tables(spark, data_dir)))


def treatment_regression(cells: Cells) -> Regression:
    """Fit the main specification, excluding the terms that the fixed effects always absorb."""
    return two_way_regression(cells, [TREATMENT], ABSORB)


def materialize_model_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize only the model columns and `extra_cols`, for jobs that read them twice."""
    return materialize(rows.select(*extra_cols, "fips_5", "year", *OUTCOMES, *TERMS))


def unpivot_outcomes(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per analysis row and `outcome`, using the estimators' column names."""
    renamed = rows.withColumnsRenamed({"fips_5": "unit", "year": "period"})
    id_cols = [name for name in renamed.columns if name not in OUTCOMES]
    return renamed.unpivot(id_cols, list(OUTCOMES), "outcome", "y")


def estimate_on_plants(rows: DataFrame) -> DataFrame:
    """Return estimates for all terms of the main regressions, including the constant."""
    return two_way_regression(county_year_cells(rows), TERMS, ABSORB).estimates(
        constant=True
    )


def estimate_on_counties(out: Outputs, panel: DataFrame) -> DataFrame:
    """Return the treatment statistics for the county panel and report a rounded summary."""
    estimates = two_way_regression(county_year_cells(panel), TERMS, DUMMY).estimates()
    rounded = sorted(collect_summary(term_summary(estimates, TREATMENT, digits=4)))
    out.report("county_did_study", summary=[row.asDict() for row in rounded])
    return term_summary(estimates, TREATMENT)


def store_results_table(out: Outputs, estimates: DataFrame) -> DataFrame:
    """Format `estimates` as the published results table, write it as TSV and return it."""
    table = results_table(estimates, TABLE_TITLES, [TREATMENT, "constant"])
    out.text("published_results_table.txt", format_table_as_tsv(table))
    return table.toDF("line_no", "label", "coal", "gas", "renewable")


@job
def county_did_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the shale effect on the county panel, counting fixed effects as dummy variables."""
    out = Outputs(spark, out_dir)
    return estimate_on_counties(
        out, store_panel(out, load_panel(Tables(spark, data_dir)))
    )


@job
def plant_did_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main regression on plant filings and write its input table."""
    return estimate_on_plants(
        store_analysis_rows(Outputs(spark, out_dir), Tables(spark, data_dir))
    )


@job
def published_results_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the results of the three main regressions side by side in one TSV file."""
    estimates = estimate_on_plants(load_analysis_rows(Tables(spark, data_dir)))
    return store_results_table(Outputs(spark, out_dir), estimates)
