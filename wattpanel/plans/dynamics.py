"""Shale effect dynamics: event study, pre-trend test, cutoff sensitivity and filing vintages."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wattpanel.estimation.absorb import absorb
from wattpanel.estimation.cells import Cells, collapse_to_cells
from wattpanel.estimation.ols import ABSORB, Regression, two_way_regression
from wattpanel.estimation.singletons import without_singletons
from wattpanel.functions.distributions import f_upper_tail
from wattpanel.operators.small import collect_summary
from wattpanel.plans.design import BASE_YEAR, CUTOFF_YEAR, OUTCOMES
from wattpanel.plans.panels import load_analysis_rows
from wattpanel.plans.study import (
    SLOPE_COLUMNS,
    TREATMENT,
    plant_cells,
    treatment_regression,
)
from wattpanel.registry import job
from wattpanel.session import run_concurrently
from wattpanel.sources.tables import Tables

# Standard errors at or below this threshold are floating-point noise and give no valid p-value.
_MIN_SE = 1e-9


def yearly_regression(cells: Cells) -> tuple[Regression, dict[str, int]]:
    """Fit a regression on `shale_index`-by-year interactions, omitting the base year.

    Returns the regression and a mapping from term name to year.
    """
    cells = without_singletons(cells)
    term_years = {
        f"year_{i}": year for i, year in enumerate(cells.periods) if year != BASE_YEAR
    }
    terms = {
        term: expr(f"IF(period = {year}, shale_index, 0)")
        for term, year in term_years.items()
    }
    return (
        two_way_regression(cells.with_columns(**terms), list(terms), ABSORB),
        term_years,
    )


@job
def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shale effect for each year relative to the last pre-treatment year."""
    regression, term_years = yearly_regression(plant_cells(spark, data_dir))
    periods = regression.cells.periods
    sample_sizes = [
        (*model_key, term, year, moments.period_sizes[periods.index(year)])
        for model_key, moments in regression.moments.items()
        for term, year in term_years.items()
    ]
    return (
        regression.cells.model_table(
            sample_sizes, "term string, year int, n_obs bigint"
        )
        .where("n_obs > 0")
        .join(regression.estimates().drop("n_obs"), ["outcome", "term"])
        .withColumn("pval", when(col("se") > _MIN_SE, col("pval")))
        .select("outcome", "year", "coef", "se", "pval", "n_obs")
    )


@job
def event_study_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly effects' county-clustered covariance, for joint tests and error bands."""
    regression, term_years = yearly_regression(plant_cells(spark, data_dir))
    rows = []
    for model_key, fit in regression.fits.items():
        cov = ABSORB.covariance(fit)
        for (i, a), (j, b) in combinations_with_replacement(enumerate(fit.kept), 2):
            rows.append(
                (
                    *model_key,
                    term_years[a],
                    term_years[b],
                    None if cov is None else cov[i, j],
                )
            )
    return regression.cells.model_table(
        rows, "year_a int, year_b int, covariance double"
    )


@job
def pretrend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for parallel pre-trends with a joint F-test of the pre-treatment coefficients."""
    regression, term_years = yearly_regression(plant_cells(spark, data_dir))
    rows = []
    for model_key, fit in regression.fits.items():
        pre_terms = [term for term in fit.kept if term_years[term] < BASE_YEAR]
        rows.append(
            (
                *model_key,
                len(pre_terms),
                fit.n_clusters,
                ABSORB.joint_test(fit, pre_terms),
            )
        )
    f_tests = regression.cells.model_table(
        rows, "n_terms int, n_clusters bigint, f_stat double"
    )
    pval = f_upper_tail(col("f_stat"), col("n_terms"), col("n_clusters") - 1)
    return f_tests.withColumn("pval", pval)


@job
def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the main regression per cutoff year on the full and pre-treatment (placebo) samples.

    All cutoffs in a scope share a sample, so their regressors are demeaned together.
    """
    scoped_cells = plant_cells(spark, data_dir).for_each("scope", ["all", "placebo"])
    samples = without_singletons(
        scoped_cells.where(f"scope = 'all' OR period < {CUTOFF_YEAR}")
    )
    terms = {
        f"from_{period_idx}": expr(f"IF(period >= {year}, shale_index, 0)")
        for period_idx, year in enumerate(samples.periods)
    }
    absorbed = absorb(samples.with_columns(**terms), [*terms, "y"])
    cutoffs = [
        (*model_key, f"from_{period_idx}", samples.periods[period_idx])
        for model_key, moments in absorbed.moments.items()
        for period_idx in np.flatnonzero(moments.period_sizes)[1:]
    ]
    estimates = Regression(
        absorbed.one_at_a_time(list(terms), "variant", "x"), ["x"]
    ).estimates()
    return (
        samples.model_table(cutoffs, "variant string, cutoff int")
        .join(estimates, ["outcome", "scope", "variant"])
        .select("scope", "outcome", "cutoff", *SLOPE_COLUMNS)
    )


@job
def did_by_filing_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the main regression on the filings available as of the end of each year.

    Filings are aggregated to cells by filing year, and each vintage sums the cells up to its year.
    """
    analysis_df = load_analysis_rows(Tables(spark, data_dir)).withColumn(
        "filed", F.year("filed_at")
    )
    cells, filing_years = run_concurrently(
        spark,
        lambda: collapse_to_cells(
            analysis_df, OUTCOMES, "fips_5", "year", fixed=[TREATMENT, "filed"]
        ),
        lambda: collect_summary(analysis_df.select("filed").dropna().distinct()),
    )
    vintage_cells = cells.for_each(
        "vintage", sorted(row.filed for row in filing_years), "int"
    )
    regression = treatment_regression(vintage_cells.where("filed <= vintage"))
    return regression.estimates().select("vintage", "outcome", *SLOPE_COLUMNS)
