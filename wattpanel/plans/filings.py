"""Deduplicate filings to the latest record per plant and period, and derive plant histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    min_by,
    try_divide,
    when,
)

from wattpanel.functions.numbers import finite, normalize_id
from wattpanel.functions.vectors import vector_sum
from wattpanel.operators.columns import map_columns
from wattpanel.operators.graph import connected_components
from wattpanel.operators.joins import lookup_join
from wattpanel.operators.rows import greatest_per_key
from wattpanel.plans.design import (
    SOURCE_NAMES,
    megawatts_array,
    explode_by_source,
    get_source_value,
)
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.sources.tables import Tables

_ID_COLUMNS = ["facilid", "utilid"]
CAPACITY_KEY = ["facilid", "year"]
GENERATION_KEY = ["facilid", "unit_id", "source_code", "year", "month"]
# Keep the latest filing. The measures are tiebreakers, so the result is independent of input order.
CAPACITY_PRECEDENCE = ["filed_at", "megawatts"]
GENERATION_PRECEDENCE = ["filed_at", "net_mwh", "fuel_mmbtu"]


def parse_capacity(capacity: DataFrame) -> DataFrame:
    """Parse capacities into a `megawatts` array and drop filings with no valid plant id or year."""
    parsed_cols = {"facilid": normalize_id("facilid"), "megawatts": megawatts_array()}
    return capacity.withColumns(parsed_cols).dropna(subset=CAPACITY_KEY)


def current_capacity(capacity: DataFrame) -> DataFrame:
    """Return the latest filing per plant and year, with the filing count in `n_filings`.

    Capacities are returned both as the `megawatts` array and as columns `mw_1` to `mw_12`.
    """
    n_filings = count("*").alias("n_filings")
    latest = greatest_per_key(
        parse_capacity(capacity), CAPACITY_KEY, CAPACITY_PRECEDENCE, n_filings
    )
    mw_cols = [
        get_source_value("megawatts", source).alias(f"mw_{source}")
        for source in SOURCE_NAMES
    ]
    return latest.select(*CAPACITY_KEY, *mw_cols, "filed_at", "n_filings", "megawatts")


def capacity_by_source(capacity: DataFrame) -> DataFrame:
    """Return the latest `capacity_mw` per plant, year and `source_code`, where it is positive."""
    exploded = explode_by_source(current_capacity(capacity), "megawatts", "capacity_mw")
    return exploded.where("capacity_mw > 0").select(
        "facilid", "year", "source_code", "capacity_mw"
    )


def clean_generation(generation: DataFrame) -> DataFrame:
    """Normalize the plant id and replace non-finite measures with null."""
    cleaned = map_columns(generation, ["net_mwh", "fuel_mmbtu"], finite)
    return cleaned.withColumn("facilid", normalize_id("facilid"))


def current_generation(generation: DataFrame) -> DataFrame:
    """Return the latest filing per plant, unit, source and period, with `n_filings`."""
    filings = clean_generation(generation).dropna(subset=GENERATION_KEY)
    n_filings = count("*").alias("n_filings")
    latest = greatest_per_key(filings, GENERATION_KEY, GENERATION_PRECEDENCE, n_filings)
    return latest.select(
        *GENERATION_KEY, "net_mwh", "fuel_mmbtu", "filed_at", "n_filings"
    )


def plant_owner_years(filings: DataFrame) -> DataFrame:
    """Select `facilid` and `utilid` as bigints, plus `year`, where both ids are valid."""
    id_cols = [normalize_id(name).cast("bigint").alias(name) for name in _ID_COLUMNS]
    return filings.select(*id_cols, "year").dropna(subset=_ID_COLUMNS)


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast the numeric ids from `plant_owner_years` back to strings."""
    return map_columns(df, _ID_COLUMNS, lambda id_col: id_col.cast("string"))


@job
def latest_capacity_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate capacity filings to the latest parsed record per plant and year."""
    return current_capacity(Tables(spark, data_dir).capacity).drop("megawatts")


@job
def latest_generation_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate generation filings to the latest record per plant, unit, source and period."""
    return current_generation(Tables(spark, data_dir).generation)


@job
def filing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by year how many plants refiled capacity and how much duplicates inflate the total.

    `filed_mw` sums every filing, as the study does; `current_mw` sums only the latest filings.
    """
    filings = parse_capacity(Tables(spark, data_dir).capacity)
    total_mw = vector_sum(array_compact("megawatts"))
    latest = greatest_per_key(
        filings,
        CAPACITY_KEY,
        CAPACITY_PRECEDENCE,
        count("*").alias("n_filings"),
        F.min("megawatts").alias("lowest"),
        F.max("megawatts").alias("highest"),
        F.sum(total_mw).alias("filed_mw"),
    )
    return latest.groupBy("year").agg(
        count("*").alias("n_plants"),
        count_if(col("n_filings") > 1).alias("n_refiled"),
        count_if(col("lowest") != col("highest")).alias("n_revised"),
        F.sum("filed_mw").alias("filed_mw"),
        F.sum(total_mw).alias("current_mw"),
    )


@job
def plant_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's runs of consecutive reporting years, and the gaps between them."""
    filings = Tables(spark, data_dir).capacity
    plant_years = (
        filings.select(normalize_id("facilid").alias("facilid"), "year")
        .distinct()
        .dropna()
    )
    plant_window = Window.partitionBy("facilid").orderBy("year")
    gap = col("year").cast("bigint") - lag("year").over(plant_window) - 1
    return (
        plant_years.withColumn("gap", gap)
        .withColumn(
            "spell_no", (count_if(col("gap") > 0).over(plant_window) + 1).cast("int")
        )
        .groupBy("facilid", "spell_no")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("n_years"),
            min_by("gap", "year").alias("gap_before"),
        )
    )


@job
def capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List capacity additions, expansions, reductions and retirements by plant and source."""
    plant_window = Window.partitionBy("facilid")
    series_window = Window.partitionBy("facilid", "source_code").orderBy("year")
    mw = col("mw")
    previous_mw = col("previous_mw")
    change_kind = (
        when(previous_mw == 0, "added")
        .when(mw == 0, "retired")
        .when(mw > previous_mw, "expanded")
        .otherwise("reduced")
    )
    # Most series are constant, so filter those out before the window sort.
    mw_cols = [col(f"mw_{source}") for source in SOURCE_NAMES]
    varying = array(
        *[
            when(F.min(c).over(plant_window) < F.max(c).over(plant_window), c)
            for c in mw_cols
        ]
    )
    latest = current_capacity(Tables(spark, data_dir).capacity).withColumn(
        "varying", varying
    )
    return (
        explode_by_source(latest, "varying", "mw")
        .where(mw >= 0)
        .select(
            "facilid",
            "source_code",
            "year",
            lag("year").over(series_window).alias("previous_year"),
            lag("mw").over(series_window).alias("previous_mw"),
            "mw",
        )
        .where(mw != previous_mw)
        .withColumns({"change_mw": mw - previous_mw, "change_kind": change_kind})
    )


@job
def plant_capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile capacity with generation and compute capacity factors by plant, year and source."""
    tables = Tables(spark, data_dir)
    group_keys = ["facilid", "year", "source_code"]
    generation = current_generation(tables.generation).select(
        *group_keys, "net_mwh", "n_filings"
    )
    coverage = (
        when(count("n_filings") == 0, "capacity_only")
        .when(count("capacity_mw") == 0, "generation_only")
        .otherwise("both")
    )
    hours_in_year = expr(
        "24 * IF(year % 4 = 0 AND (year % 100 != 0 OR year % 400 = 0), 366, 365)"
    )
    return (
        capacity_by_source(tables.capacity)
        .unionByName(generation, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("capacity_mw").alias("capacity_mw"),
            F.sum("net_mwh").alias("net_mwh"),
            coverage.alias("coverage"),
        )
        .withColumn(
            "capacity_factor", try_divide("net_mwh", col("capacity_mw") * hours_in_year)
        )
    )


@job
def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plants into connected components by shared ownership.

    Each plant is first mapped to its minimum owner id, so the graph contains only owner nodes
    and only plants with multiple owners add edges.
    """
    capacity, generation = map(
        plant_owner_years, Tables(spark, data_dir).filings.values()
    )
    pairs = capacity.union(generation).selectExpr("facilid AS plant", "utilid AS owner")
    edges = materialize(pairs.distinct())
    edges = lookup_join(
        edges, edges.groupBy("plant").agg(F.min("owner").alias("home")), ["plant"]
    )
    components = connected_components(
        edges.where("owner != home").selectExpr("owner a", "home b")
    )
    members = materialize(
        lookup_join(edges, components, {"home": "node"}).selectExpr(
            "plant",
            "owner",
            "owner = home AS at_home",
            "coalesce(component, home) AS network",
        )
    )
    networks = members.groupBy("network").agg(
        F.min("plant").cast("string").alias("network_id"),
        count_if("at_home").alias("n_plants"),
        count_distinct("owner").alias("n_owners"),
    )
    return lookup_join(members.where("at_home"), networks, ["network"]).selectExpr(
        "string(plant) AS facilid", "network_id", "n_plants", "n_owners"
    )
