"""Descriptive statistics and time series for the power plant fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wattpanel.functions.codes import extract_state_code
from wattpanel.operators.aggregates import total
from wattpanel.operators.joins import lookup_join
from wattpanel.operators.ranking import exact_quantiles, running_totals
from wattpanel.plans.design import (
    COAL,
    GAS,
    OUTCOMES,
    SOURCE_NAMES,
    megawatts_array,
    explode_by_source,
)
from wattpanel.plans.enrichment import (
    attach_exposure,
    clean_filings,
    build_exposure_register,
    plant_shale_index,
)
from wattpanel.plans.filings import current_capacity
from wattpanel.plans.panels import load_analysis_rows, load_panel
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.sources.tables import Tables

# An increase in gas capacity within this many years of coal retirement counts as a fuel switch.
SWITCH_YEARS = 2


def with_exposure_group(
    materialized_df: DataFrame, county_col: str, n_groups: int
) -> DataFrame:
    """Add `exposure_group`: 0 without shale, else the county's 1-based quantile bucket.

    Counties with the same shale index are assigned to the same bucket.
    """
    level = when(col("shale_index") > 0, F.round("shale_index", 9))
    df = materialized_df.withColumn("level", level)
    exposed = df.where("level IS NOT NULL")
    level_counts = exposed.groupBy("level").agg(count_distinct(county_col).alias("n"))
    group_lookup = running_totals(level_counts, [], ["level"], "n").selectExpr(
        "level", f"int(ceil({n_groups:d} * running / overall)) AS exposure_group"
    )
    joined = lookup_join(df, group_lookup, ["level"])
    return joined.fillna({"exposure_group": 0}).drop("level")


@job
def fuel_mix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's yearly capacity and share at county, state and national level."""
    tables = Tables(spark, data_dir)
    filings = clean_filings(tables.capacity).withColumn("megawatts", megawatts_array())
    plant_capacity = (
        explode_by_source(filings, "megawatts", "mw")
        .where("mw > 0 AND year IS NOT NULL")
        .groupBy("facilid", "year", "source_code")
        .agg(F.sum("mw").alias("mw"))
    )
    # Count only a plant's first register row per area, so tasks need not track distinct plant ids.
    listings = build_exposure_register(tables).dropna(subset=["plant_code", "fips_5"])
    plant_window = Window.partitionBy("plant_code").orderBy("fips_5")
    register = listings.withColumn("previous", lag("fips_5").over(plant_window))
    areas = {
        "county": (col("fips_5"), col("previous")),
        "state": (extract_state_code("fips_5"), extract_state_code("previous")),
        "nation": (lit("all"), when(col("previous").isNotNull(), "all")),
    }
    area_structs = array(
        *[
            struct(lit(level), area.alias("area"), ~area.eqNullSafe(previous_area))
            for level, (area, previous_area) in areas.items()
        ]
    )
    area_year_keys = ["area_level", "area", "year"]
    source_name = element_at(lit(list(SOURCE_NAMES.values())), col("source_code"))
    area_total_mw = F.sum("total_mw").over(Window.partitionBy(*area_year_keys))
    return (
        attach_exposure(plant_capacity, register, aggregated=True)
        .where("fips_5 IS NOT NULL")
        .select("*", inline(area_structs).alias("area_level", "area", "first_listing"))
        .groupBy(*area_year_keys, "source_code")
        .agg(
            source_name.alias("source_name"),
            F.sum("mw").alias("total_mw"),
            count_if("first_listing").alias("n_plants"),
        )
        .withColumn("share", col("total_mw") / area_total_mw)
    )


@job
def coal_to_gas_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plants that retired all coal capacity, with a gas switch flag and shale index."""
    tables = Tables(spark, data_dir)
    plant_window = Window.partitionBy("facilid")
    year = col("year")
    coal = col(f"mw_{COAL}")
    gas = coalesce(f"mw_{GAS}", lit(0.0))
    is_last_coal_year = year == col("last_coal_year")
    is_coal_retired = (coal == 0) & (year > col("last_coal_year"))
    in_switch_period = (year.cast("bigint") - col("exit_year")).between(0, SWITCH_YEARS)
    coal_exits = (
        current_capacity(tables.capacity)
        .withColumn("last_coal_year", F.max(when(coal > 0, year)).over(plant_window))
        .where("last_coal_year <= year")
        .withColumn("exit_year", F.min(when(is_coal_retired, year)).over(plant_window))
        .where("exit_year IS NOT NULL")
        .groupBy("facilid", "last_coal_year", "exit_year")
        .agg(
            F.max(when(is_last_coal_year, coal)).alias("coal_mw"),
            F.max(when(is_last_coal_year, gas)).alias("gas_before"),
            F.max(when(in_switch_period, gas)).alias("gas_after"),
        )
        .withColumn("switched", col("gas_after") > col("gas_before"))
    )
    return coal_exits.join(plant_shale_index(tables), "facilid", "left")


@job
def exposure_group_trends(
    spark: SparkSession, data_dir: str, n_groups: int = 4
) -> DataFrame:
    """Compute yearly mean county capacity by shale exposure quantile (group 0 has no shale)."""
    panel = materialize(
        load_panel(Tables(spark, data_dir)).where("shale_index IS NOT NULL")
    )
    return (
        with_exposure_group(panel, "fips_5", n_groups)
        .groupBy("exposure_group", "year")
        .agg(
            count("*").alias("n_counties"),
            avg("shale_index").alias("mean_index"),
            *[avg(name).alias(name.replace("cap_", "mean_")) for name in OUTCOMES],
        )
    )


@job
def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plant capacity in shale and non-shale counties, pre- and post-treatment.

    The filings are scanned once and aggregated to value counts; all statistics are exact.
    """
    group_keys = ["exposed", "post", "variable_name"]
    value_counts = materialize(
        load_analysis_rows(Tables(spark, data_dir))
        .dropna(subset=["shale_index", "post"])
        .withColumn("exposed", col("shale_index") > 0)
        .unpivot(group_keys[:2], [*OUTCOMES, "shale_index"], "variable_name", "value")
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("n"))
    )
    value, n = col("value"), col("n")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = exact_quantiles(
        value_counts.where(value.isNotNull()), group_keys, "value", "n", probabilities
    )

    # Center the moments on the median to avoid catastrophic cancellation in the variance.
    offset = value - col("p50")
    n_values = total(when(value.isNotNull(), n))
    mean_offset = try_divide(F.sum(n * offset), n_values)
    variance = try_divide(
        F.sum(n * offset * offset) - n_values * mean_offset * mean_offset, n_values - 1
    )
    grouped = lookup_join(value_counts, quantiles, group_keys).groupBy(*group_keys)
    return grouped.agg(
        n_values.alias("n_values"),
        (F.sum(n) - n_values).alias("n_missing"),
        (F.max("p50") + mean_offset).alias("mean"),
        sqrt(variance).alias("sd"),
        F.min(value).alias("minimum"),
        *[F.max(name).alias(name) for name in probabilities],
        F.max(value).alias("maximum"),
    )
