"""Heterogeneous effects of shale across the capacity distribution and plant characteristics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    split,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from wattpanel.estimation.heterogeneity import calibration, cross_fitted_effects
from wattpanel.estimation.ols import two_way_regression
from wattpanel.estimation.quantile import quantile_effects
from wattpanel.functions.numbers import normalize_id
from wattpanel.operators.aggregates import total
from wattpanel.operators.joins import lookup_join
from wattpanel.plans.descriptives import with_exposure_group
from wattpanel.plans.design import CUTOFF_YEAR, OUTCOMES, megawatts_array
from wattpanel.plans.enrichment import online_years
from wattpanel.plans.panels import PANEL_KEY, load_analysis_rows
from wattpanel.plans.study import (
    SLOPE_COLUMNS,
    TERMS,
    TREATMENT,
    county_year_cells,
    unpivot_outcomes,
    plant_cells,
    materialize_model_columns,
    treatment_regression,
)
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

QUANTILES = (0.5, 0.75, 0.9, 0.95)
_SHARES = {"coal_share": "cap_coal", "gas_share": "cap_ng", "renewable_share": "cap_re"}


def build_plant_profiles(tables: Tables) -> DataFrame:
    """Return each plant's pre-treatment covariates and pre-to-post change in mean outcomes.

    A plant listed in several counties is assigned to the one with the lowest FIPS code.
    """

    def period_mean(value: Column, post: int = 0) -> Column:
        return avg(when(col("post") == post, value))

    def clip_at_zero(value: Column | str) -> Column:
        return greatest(value, lit(0.0))

    total_mw = aggregate(
        megawatts_array(), lit(0.0), lambda acc, mw: acc + clip_at_zero(mw)
    )
    df = load_analysis_rows(tables).dropna(subset=[TREATMENT])
    df = df.withColumns({"size": total_mw, "owner": normalize_id("utilid")})
    size_mw = period_mean(col("size"))
    plants = materialize(
        df.groupBy("facilid")
        .agg(
            F.min(struct("fips_5", "shale_index")).alias("county"),
            F.expr(
                "max(struct(year, owner)) FILTER (WHERE post = 0 AND owner IS NOT NULL) latest"
            ),
            size_mw.alias("size_mw"),
            *[
                try_divide(period_mean(clip_at_zero(y)), size_mw).alias(name)
                for name, y in _SHARES.items()
            ],
            *[
                (period_mean(col(y), post=1) - period_mean(col(y))).alias(y)
                for y in OUTCOMES
            ],
        )
        .where("size_mw IS NOT NULL")
        .select("facilid", "county.*", "latest.owner", "size_mw", *_SHARES, *OUTCOMES)
    )
    owner_plant_counts = plants.groupBy("owner").agg(count("*").alias("owner_plants"))
    return (
        lookup_join(plants, owner_plant_counts, ["owner"])
        .fillna({"owner_plants": 1, **dict.fromkeys(_SHARES, 0.0)})
        .join(online_years(tables.locations), "facilid", "left")
        .withColumn("age", CUTOFF_YEAR - col("online_year"))
    )


@job
def quantile_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how shale potential shifted the median and upper quantiles of plant capacity.

    The `all` sample includes every filing. For any given source, most plants have no capacity, so
    some quantiles are fixed at 0. The `positive` sample includes only filings with positive
    capacity for that source; it describes active plants but excludes those that retired the source.
    `coef` is in megawatts per unit of the shale index, with county and year fixed effects and
    standard errors clustered by county.
    """
    df = load_analysis_rows(Tables(spark, data_dir)).select(
        *PANEL_KEY, TREATMENT, *OUTCOMES
    )
    samples = explode(F.expr("IF(y > 0, array('all', 'positive'), array('all'))"))
    long_df = unpivot_outcomes(df.dropna(subset=[TREATMENT])).where("y IS NOT NULL")
    keys = ["sample", "outcome"]
    effects = quantile_effects(
        long_df.withColumn("sample", samples), TREATMENT, QUANTILES, keys
    )
    return effects.selectExpr(
        *keys, "quantile", "quantile_value AS quantile_mw", *SLOPE_COLUMNS
    )


@job
def dose_response_did(
    spark: SparkSession, data_dir: str, n_groups: int = 4
) -> DataFrame:
    """Estimate a separate effect for each quantile group of shale potential, relative to no shale.

    Groups are quartiles by default. This checks the main regression's assumption that the effect
    is linear in the shale index.
    """
    cells = plant_cells(spark, data_dir)
    cells = cells.transform(
        lambda df: materialize(with_exposure_group(df, "unit", n_groups))
    )
    terms = {
        f"group_{group}": F.expr(f"IF(exposure_group = {group}, post, 0)")
        for group in range(1, n_groups + 1)
    }
    estimates = two_way_regression(cells.with_columns(**terms), list(terms)).estimates()
    group = substring_index("term", "_", -1).cast("int")
    return estimates.select("outcome", group.alias("exposure_group"), *SLOPE_COLUMNS)


@job
def entry_exit_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the county-level effect by continuing, entering and exiting plants.

    A plant is labeled `stayed` if it filed in both the pre- and post-periods, `entered` if only in
    the post-period, and `left` if only in the pre-period. For each outcome, the three coefficients
    sum to the county study's coefficient.
    """
    # As in the panel, treat null wind or solar capacity as zero so the other value still counts.
    renewable_mw = zeroifnull("cap_wind") + zeroifnull("cap_solar")
    df = load_analysis_rows(Tables(spark, data_dir)).withColumn("cap_re", renewable_mw)
    df = materialize_model_columns(df, "facilid")
    margin = when(F.min("post") == 1, "entered").when(F.max("post") == 0, "left")
    plant_margins = df.groupBy("facilid").agg(
        margin.otherwise("stayed").alias("margin")
    )
    margin_sums = {
        f"{outcome}:{name}": total(when(col("margin") == name, col(outcome)))
        for outcome in OUTCOMES
        for name in ("stayed", "entered", "left")
    }
    panel = (
        lookup_join(df, plant_margins, ["facilid"])
        .groupBy(*PANEL_KEY, *TERMS)
        .agg(*[expr.alias(name) for name, expr in margin_sums.items()])
    )
    estimates = treatment_regression(
        county_year_cells(panel, list(margin_sums))
    ).estimates()
    parts = split("outcome", ":")
    return estimates.select(
        parts[0].alias("outcome"), parts[1].alias("margin"), *SLOPE_COLUMNS
    )


@job
def effect_heterogeneity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each plant's shale effect from its age, size, fuel mix and owner's fleet size.

    `effect` is the pre-to-post change in mean capacity, in megawatts per unit of the shale index,
    cross-fitted on plants in other counties. The report contains calibration metrics.
    """
    features = {
        "decades": F.expr("least(greatest(age, 0), 100) / 10"),
        "age_unknown": F.expr("double(age IS NULL)"),
        "log_size": log1p("size_mw"),
        "log_fleet": log("owner_plants"),
        **{
            f"log_{y}": log1p(col(share) * col("size_mw"))
            for share, y in _SHARES.items()
        },
    }
    profile_cols = [
        "facilid",
        "fips_5",
        "shale_index",
        "age",
        "size_mw",
        *_SHARES,
        "owner_plants",
    ]
    examples = materialize(
        build_plant_profiles(Tables(spark, data_dir))
        .unpivot(profile_cols, list(OUTCOMES), "outcome", "change")
        .where("change IS NOT NULL")
        .withColumns({"cluster": col("fips_5"), "dose": col("shale_index"), **features})
    )
    predictions = cross_fitted_effects(examples, [*features, *_SHARES])
    Outputs(spark, out_dir).report(
        "effect_heterogeneity", calibration=calibration(predictions)
    )
    return predictions.selectExpr(
        "outcome", *profile_cols, "change AS change_mw", "effect"
    )
