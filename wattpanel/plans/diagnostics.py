"""Diagnostics for the main regression: samples, residuals, collinearity and fixed effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from wattpanel.estimation.absorb import absorb
from wattpanel.estimation.cells import collapse_to_cells
from wattpanel.estimation.collinear import check_collinearity
from wattpanel.estimation.effects import fixed_effects
from wattpanel.estimation.records import record_residuals
from wattpanel.estimation.singletons import find_singletons, without_singletons
from wattpanel.operators.aggregates import total
from wattpanel.operators.joins import lookup_join
from wattpanel.operators.small import create_summary_df
from wattpanel.plans.design import OUTCOMES
from wattpanel.plans.enrichment import COUNTY_CODE
from wattpanel.plans.filings import cast_ids_to_string, plant_owner_years
from wattpanel.plans.panels import (
    build_analysis_rows,
    load_capacity_with_exposure,
    load_analysis_rows,
)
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
from wattpanel.scratch import materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.tables import Tables


@job
def estimation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each regression's sample size and the number of filings dropped at each step."""
    scored = load_capacity_with_exposure(Tables(spark, data_dir))
    analysis_df, (n_input, n_coded) = run_concurrently(
        spark,
        lambda: materialize_model_columns(build_analysis_rows(scored), "facilid"),
        scored.agg(count("*"), count(COUNTY_CODE)).first,
    )
    cell_keys = ["outcome", "unit", "period"]
    sample_cells = (
        without_singletons(county_year_cells(analysis_df))
        .frame.select(*cell_keys)
        .distinct()
    )
    complete_cases = unpivot_outcomes(analysis_df).dropna(subset=["y", TREATMENT])
    distinct_metrics = {
        "n_counties": "unit",
        "n_years": "period",
        "n_plants": "facilid",
    }
    level_cols = [
        col(column).cast("string").alias(name)
        for name, column in distinct_metrics.items()
    ]
    kind = col("kind")
    is_year_metric = col("kind") == "n_years"
    sample_sizes = (
        lookup_join(complete_cases, sample_cells, cell_keys, indicator="used")
        .unpivot(["outcome", "used"], level_cols, "kind", "level")
        .groupBy("outcome", "kind", "level")
        .agg(count("*").alias("n"), count_if("used").alias("n_used"))
        .groupBy("outcome")
        .agg(
            total(when(is_year_metric, col("n"))).alias("n_complete"),
            total(when(is_year_metric, col("n_used"))).alias("n_obs"),
            *[
                count_if((kind == name) & (col("n_used") > 0)).alias(name)
                for name in distinct_metrics
            ],
        )
    )
    input_counts = [(outcome, n_input, n_coded) for outcome in OUTCOMES]
    return (
        create_summary_df(
            spark, input_counts, "outcome string, n_input bigint, n_coded bigint"
        )
        .join(sample_sizes, "outcome", "left")
        .fillna(0)
        .selectExpr(
            "outcome",
            "n_input",
            "n_input - n_coded AS n_no_county",
            "n_coded - n_complete AS n_missing",
            "n_complete - n_obs AS n_singletons",
            "n_obs",
            *distinct_metrics,
        )
    )


@job
def drop_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag singleton filings, which plant and owner-by-year fixed effects would fit perfectly."""
    keys = ["facilid", "utilid", "year"]
    filings = plant_owner_years(Tables(spark, data_dir).capacity).where(
        "year IS NOT NULL"
    )
    counts = materialize(filings.groupBy(*keys).agg(count("*").alias("n_rows")))
    singletons = find_singletons(counts, [["facilid"], ["utilid", "year"]], "n_rows")
    return cast_ids_to_string(counts.join(singletons, keys, "left")).selectExpr(
        *keys, "n_rows", "pass_no IS NULL AS kept", "pass_no AS dropped_in_round"
    )


@job
def absorb_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial out county and year fixed effects from each sample record's outcome and treatment."""
    analysis_df = materialize_model_columns(
        load_analysis_rows(Tables(spark, data_dir)), "facilid"
    )
    regression = treatment_regression(county_year_cells(analysis_df))
    return record_residuals(
        unpivot_outcomes(analysis_df), regression, TERMS
    ).selectExpr(
        "outcome",
        "facilid",
        "unit AS fips_5",
        "period AS year",
        "y",
        "y_within",
        f"{TREATMENT}_within AS x_within",
        "residual",
    )


@job
def collinear_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidate regressors that are collinear with the fixed effects or earlier regressors."""
    renewable_cols = ["cap_wind", "cap_solar"]
    analysis_df = load_analysis_rows(Tables(spark, data_dir))
    cells = collapse_to_cells(
        analysis_df, ["cap_re"], "fips_5", "year", fixed=TERMS, varying=renewable_cols
    )
    absorbed = absorb(without_singletons(cells), [*TERMS, *renewable_cols, "y"])
    terms = [*TERMS, *renewable_cols, "cap_re"]
    results = check_collinearity(absorbed.moments.get(("cap_re",)), range(len(terms)))
    return create_summary_df(
        spark,
        [
            (term, term_no, status, status != "kept", share_left)
            for term_no, (term, (status, share_left)) in enumerate(
                zip(terms, results), 1
            )
        ],
        "term string, term_no int, status string, omitted boolean, share_left double",
    )


@job
def fixed_effect_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the main regressions' county and year fixed effects, for maps and trend plots."""
    return fixed_effects(treatment_regression(plant_cells(spark, data_dir))).selectExpr(
        "outcome",
        "IF(effect_type = 'unit', 'county', 'year') AS effect_type",
        "level AS effect_level",
        "effect",
        "n_obs",
    )
