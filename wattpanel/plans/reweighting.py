"""Reweight control counties to match shale counties in the pre-treatment period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    lit,
    log1p,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wattpanel.estimation.cells import collapse_to_cells
from wattpanel.estimation.logistic import fit_logistic
from wattpanel.estimation.ols import CLUSTERS_ONLY, two_way_regression
from wattpanel.estimation.synthetic import fit_synthetic_controls
from wattpanel.functions.vectors import vector_sum
from wattpanel.operators.joins import lookup_join
from wattpanel.plans.design import CUTOFF_YEAR, OUTCOMES
from wattpanel.plans.panels import balance_panel, load_panel
from wattpanel.plans.study import TREATMENT, UNTESTED_COLUMNS
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.sources.tables import Tables


def compute_county_weights(panel: DataFrame) -> DataFrame:
    """Estimate each county's propensity score and `weight` from its pre-treatment capacities.

    Exposed counties get a weight of 1; control counties are weighted by their odds of exposure.
    """
    counties = materialize(
        panel.where("shale_index IS NOT NULL AND post = 0")
        .groupBy("fips_5")
        .agg(
            (F.max("shale_index") > 0).alias("exposed"),
            *[log1p(greatest(avg(name), lit(0.0))).alias(name) for name in OUTCOMES],
        )
    )
    propensity = fit_logistic(counties, "exposed", OUTCOMES)
    if propensity is None:
        propensity = weight = lit(None).cast("double")
    else:
        weight = when(col("exposed"), 1.0).otherwise(
            try_divide(propensity, 1 - propensity)
        )
    return counties.select(
        "fips_5", "exposed", propensity.alias("propensity"), weight.alias("weight")
    )


@job
def propensity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's propensity score for shale exposure and the resulting weight."""
    return compute_county_weights(load_panel(Tables(spark, data_dir)))


@job
def propensity_weighted_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shale effect on the county panel using propensity score weights."""
    panel = materialize(load_panel(Tables(spark, data_dir)))
    weighted = lookup_join(panel, compute_county_weights(panel), ["fips_5"])
    cells = collapse_to_cells(
        weighted, OUTCOMES, "fips_5", "year", [TREATMENT, "weight"]
    )
    cells = cells.with_columns(w=col("w") * col("weight"))
    regression = two_way_regression(cells, [TREATMENT], CLUSTERS_ONLY)
    return regression.estimates().select(*UNTESTED_COLUMNS)


@job
def synthetic_controls(
    spark: SparkSession, data_dir: str, outcome: str = "cap_ng"
) -> DataFrame:
    """Fit a synthetic control for each shale county and compare post-treatment outcomes.

    Each control is a weighted combination of non-shale counties, fitted before the cutoff year.
    """
    panel, years = balance_panel(load_panel(Tables(spark, data_dir)))
    n_pre = sum(year < CUTOFF_YEAR for year in years)
    n_post = len(years) - n_pre
    series = sort_array(collect_list(struct("year", outcome)))[outcome].alias("path")
    series_df = panel.groupBy(col("fips_5").alias("unit"), "shale_index").agg(series)
    series_df = materialize(series_df.where(lit(n_pre > 0 and n_post > 0)))
    exposed = series_df.where("shale_index > 0")
    donors = series_df.where("shale_index = 0")

    gaps = zip_with("path", "blend", lambda actual, synthetic: actual - synthetic)
    squared_gaps = transform(gaps, lambda gap: gap * gap)
    return fit_synthetic_controls(exposed, donors, n_pre).select(
        col("unit").alias("fips_5"),
        "donors",
        "weights",
        sqrt(_slice_mean(squared_gaps, 0, n_pre)).alias("pre_rmse"),
        _slice_mean(col("path"), n_pre, n_post).alias("post_mean"),
        _slice_mean(gaps, n_pre, n_post).alias("post_gap"),
    )


def _slice_mean(values: Column, offset: int, length: int) -> Column:
    return try_divide(vector_sum(F.slice(values, offset + 1, length)), lit(length))
