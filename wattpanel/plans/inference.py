"""Inference for the main estimates using alternative clustering levels and resampling."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, percentile, when

from wattpanel.estimation.jackknife import leave_one_unit_out_slopes
from wattpanel.estimation.records import (
    cluster_score_sums,
    multiway_cluster_se,
    record_residuals,
)
from wattpanel.estimation.resampling import bootstrap_slopes, permutation_slopes
from wattpanel.functions.codes import extract_state_code
from wattpanel.functions.numbers import normalize_id
from wattpanel.operators.small import collect_summary
from wattpanel.plans.panels import load_analysis_rows
from wattpanel.plans.study import (
    TERMS,
    TREATMENT,
    county_year_cells,
    unpivot_outcomes,
    plant_cells,
    materialize_model_columns,
    treatment_regression,
)
from wattpanel.registry import job
from wattpanel.sources.tables import Tables

N_DRAWS = 999

_GROUPINGS = {
    "row": [],
    "plant": ["facilid"],
    "county": ["unit"],
    "state": ["state"],
    "owner": ["owner"],
    "pair": ["unit", "owner"],
}
# Each clustering is a signed sum of groupings. Two-way clustering subtracts the intersection
# (Cameron, Gelbach and Miller, 2011).
_CLUSTERINGS = {
    **{name: {name: 1} for name in ("row", "plant", "county", "state", "owner")},
    "county_owner": {"county": 1, "owner": 1, "pair": -1},
}
_COUNTY_NESTING_CLUSTERINGS = ("county", "state", "county_owner")
# Relative tolerance for tied slopes, since floating-point sums depend on summation order.
_TIE_TOLERANCE = 1e-9


@job
def standard_error_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main regression's standard errors across six clustering schemes."""
    df = materialize_model_columns(
        load_analysis_rows(Tables(spark, data_dir)), "facilid", "utilid"
    )
    regression = treatment_regression(county_year_cells(df))
    df = df.withColumns(
        {"owner": normalize_id("utilid"), "state": extract_state_code("fips_5")}
    )
    residuals = record_residuals(unpivot_outcomes(df), regression, TERMS)
    scores = residuals.withColumn("score", col(f"{TREATMENT}_within") * col("residual"))
    score_sums = defaultdict(lambda: (0, 0.0))
    for row in collect_summary(cluster_score_sums(scores, ["outcome"], _GROUPINGS)):
        score_sums[row.outcome, row.clustering] = row.n_clusters, row.squares

    results = []
    for model, fit in regression.fits.items():
        for clustering, signs in _CLUSTERINGS.items():
            components = [
                (sign, *score_sums[(*model, grouping)])
                for grouping, sign in signs.items()
            ]
            n_clusters = min(count for _, count, _ in components)
            k = fit.n_periods + (
                1 if clustering in _COUNTY_NESTING_CLUSTERINGS else fit.n_units
            )
            coef = se = None
            if fit.kept:
                coef = fit.coef[0]
                within_ss = regression.variation_within(model, TREATMENT)
                se = multiway_cluster_se(components, within_ss, fit.n_obs, k)
            results.append((*model, clustering, coef, se, n_clusters))
    schema = "clustering string, coef double, se double, n_clusters bigint"
    return regression.cells.model_table(results, schema)


@job
def cluster_bootstrap(
    spark: SparkSession, data_dir: str, n_draws: int = N_DRAWS, seed: int = 0
) -> DataFrame:
    """Compute 95% confidence intervals for the main effects with a county cluster bootstrap."""
    regression = treatment_regression(plant_cells(spark, data_dir))
    levels = {"ci_low": 0.025, "boot_median": 0.5, "ci_high": 0.975}
    quantiles = [
        percentile("slope", level).alias(name) for name, level in levels.items()
    ]
    intervals = (
        bootstrap_slopes(regression, n_draws, seed).groupBy("outcome").agg(*quantiles)
    )
    return (
        regression.estimates()
        .select("outcome", "coef", "n_clusters", lit(n_draws).alias("n_draws"))
        .join(intervals, "outcome", "left")
    )


@job
def exposure_permutation_test(
    spark: SparkSession, data_dir: str, n_draws: int = N_DRAWS, seed: int = 0
) -> DataFrame:
    """Compute p-values for the main effects by permuting shale potential across counties."""
    regression = treatment_regression(plant_cells(spark, data_dir))
    slopes = [
        (*m, regression.slopes.get(m, {}).get(TREATMENT))
        for m in regression.cells.models
    ]
    draws = permutation_slopes(regression, "shale_index", "post", n_draws, seed)
    n_extreme = count_if(F.abs("slope") >= F.abs("coef") * (1 - _TIE_TOLERANCE))
    pval = when(col("coef").isNotNull(), (1 + n_extreme) / (1 + n_draws))
    return (
        regression.cells.model_table(slopes, "coef double")
        .join(draws, "outcome", "left")
        .groupBy("outcome", "coef")
        .agg(lit(n_draws).alias("n_draws"), pval.alias("pval"))
    )


@job
def county_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each county's leave-one-out influence on the main effects.

    `shift_in_se` is the coefficient change in standard errors; a magnitude near 1 indicates that
    a single county drives the result.
    """
    regression = treatment_regression(plant_cells(spark, data_dir))
    return (
        leave_one_unit_out_slopes(regression)
        .join(regression.estimates(), "outcome")
        .selectExpr(
            "outcome",
            "unit AS fips_5",
            "slope AS coef_without",
            "slope - coef AS coef_change",
            "try_divide(slope - coef, se) AS shift_in_se",
        )
    )
