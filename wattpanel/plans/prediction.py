"""Simple predictive models, each trained on earlier years and evaluated on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    last,
    lead,
    lit,
    when,
)

from wattpanel.estimation.logistic import area_under_roc, fit_logistic
from wattpanel.functions.numbers import finite
from wattpanel.operators.joins import lookup_join
from wattpanel.plans.design import COAL, CUTOFF_YEAR, GAS
from wattpanel.plans.enrichment import online_years, plant_shale_index
from wattpanel.plans.filings import (
    GENERATION_KEY,
    capacity_by_source,
    current_capacity,
    current_generation,
)
from wattpanel.registry import job
from wattpanel.scratch import ScratchTable, materialize
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

# Prior weight, in average filings, for shrinking a unit's factor towards its source's average.
_PRIOR_FILINGS = 0.25
_UNIT_KEY = ["facilid", "unit_id", "source_code"]
_SEASON_KEY = ["source_code", "month", "rated"]
_FILING_TYPE_KEY = ["source_code", "annual"]


def with_capacity_months(filings: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add `exposure` (megawatt-months) and `rated` (capacity is known) to generation filings.

    A source's capacity is split evenly across its reporting units. Years without a valid capacity
    are forward-filled, then back-filled. Units with no known capacity default to 1 MW.
    """
    keys = ["facilid", "source_code", "year"]
    unit_counts = filings.groupBy(*keys).agg(count_distinct("unit_id").alias("n_units"))
    running_window = Window.partitionBy("facilid", "source_code").orderBy("year")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_mw = coalesce(
        last("capacity_mw", ignorenulls=True).over(running_window),
        first("capacity_mw", ignorenulls=True).over(full_window),
    )
    unit_mw = unit_counts.join(capacity, keys, "full").withColumn(
        "mw", filled_mw / col("n_units")
    )
    exposure = expr("coalesce(mw, 1) * IF(month = 0, 12, 1)")
    joined = lookup_join(
        filings, unit_mw.where("mw > 0").select(*keys, "mw"), keys, indicator="rated"
    )
    return joined.withColumn("exposure", exposure).drop("mw")


@job
def impute_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: int = 2017,
) -> DataFrame:
    """Predict missing and test-period generation values from capacity, source and season.

    The prediction is the product of capacity, the source's monthly rate and a unit-specific factor.
    The report compares test error against a baseline: the mean by source and filing type (annual
    or monthly).
    """
    tables = Tables(spark, data_dir)
    mwh = col("net_mwh")
    is_train = (col("year") < test_from) & mwh.isNotNull()
    filings = ScratchTable(
        current_generation(tables.generation).select(*GENERATION_KEY, mwh),
        mean=avg(when(is_train, mwh)),
    )
    df = materialize(
        with_capacity_months(filings.frame, capacity_by_source(tables.capacity))
    )
    filings.discard()

    df = df.withColumn("annual", col("month") == 0)
    means = (
        df.where(is_train).groupBy(*_FILING_TYPE_KEY).agg(avg(mwh).alias("kind_mean"))
    )
    rates = (
        df.where(is_train)
        .groupBy(*_SEASON_KEY)
        .agg((F.sum(mwh) / F.sum("exposure")).alias("rate"))
    )
    df = lookup_join(df, materialize(rates), _SEASON_KEY)
    df = df.withColumn("typical", col("exposure") * col("rate"))
    prior = _PRIOR_FILINGS * avg("typical")
    factor = ((F.sum(mwh) + prior) / (F.sum("typical") + prior)).alias("factor")
    factors = df.where(is_train & (col("typical") > 0)).groupBy(*_UNIT_KEY).agg(factor)

    baseline = coalesce("kind_mean", lit(filings.metrics["mean"]).cast("double"))
    predicted = coalesce(finite(expr("typical * coalesce(factor, 1)")), baseline)
    predictions = lookup_join(
        lookup_join(df.where(~is_train), factors, _UNIT_KEY), means, _FILING_TYPE_KEY
    ).select(
        *GENERATION_KEY,
        when(mwh.isNull(), "missing").otherwise("test").alias("row_role"),
        mwh,
        predicted.alias("predicted_mwh"),
        baseline.alias("baseline_mwh"),
    )
    return Outputs(spark, out_dir).table(
        "imputed_generation",
        predictions,
        without=["baseline_mwh"],
        n_test_rows=count(mwh),
        model_mean_absolute_error=avg(F.abs(mwh - col("predicted_mwh"))),
        baseline_mean_absolute_error=avg(F.abs(mwh - col("baseline_mwh"))),
    )


def build_coal_cut_examples(tables: Tables) -> DataFrame:
    """Build point-in-time features and the `was_cut` label for each coal plant and year.

    A year is included only if the plant also filed in the following year.
    """
    plant_window = Window.partitionBy("facilid").orderBy("year")
    year = col("year").cast("bigint")
    coal_mw = col(f"mw_{COAL}")
    next_year_mw = when(
        lead(year).over(plant_window) == year + 1, lead(coal_mw).over(plant_window)
    )
    return (
        current_capacity(tables.capacity)
        .select(
            "facilid",
            "year",
            coal_mw.alias("coal_mw"),
            (next_year_mw < coal_mw).alias("was_cut"),
            col(f"mw_{GAS}").alias("gas_mw"),
            F.max(coal_mw).over(plant_window).alias("peak_mw"),
        )
        .where("coal_mw > 0 AND was_cut IS NOT NULL")
        .join(online_years(tables.locations), "facilid", "left")
        .join(plant_shale_index(tables), "facilid", "left")
    )


@job
def coal_cut_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: int = 2015,
) -> DataFrame:
    """Estimate each coal plant's `risk` of reducing capacity or closing in the following year."""
    treated_sql = f"double(year >= {CUTOFF_YEAR - 1})"
    features = {
        "decades": "least(greatest(year - online_year, 0), 100) / 10",
        "age_unknown": "double(online_year IS NULL)",
        "log_size": "log1p(coal_mw)",
        "has_gas": "IF(gas_mw > 0, 1D, 0D)",
        "cut_before": "double(coal_mw < peak_mw)",
        "treated": treated_sql,
        "shale_treated": f"coalesce(shale_index, 0) * {treated_sql}",
    }
    examples = build_coal_cut_examples(Tables(spark, data_dir))
    is_train = col("year") < test_from
    scratch = ScratchTable(
        examples.withColumns({name: expr(sql) for name, sql in features.items()}),
        smoothed_rate=(count_if(is_train & col("was_cut")) + 0.5)
        / (count_if(is_train) + 1),
    )
    risk = fit_logistic(scratch.frame.where(is_train), "was_cut", list(features))
    risk = lit(scratch.metrics["smoothed_rate"]) if risk is None else risk
    forecast = scratch.frame.where(~is_train).select(
        "facilid", "year", "coal_mw", "was_cut", risk.alias("risk")
    )
    auc = area_under_roc(forecast, "was_cut", "risk")
    Outputs(spark, out_dir).report("coal_cut_forecast", area_under_roc=auc)
    return forecast
