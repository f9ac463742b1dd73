"""Enrich filings with plant locations, county FIPS codes and county shale scores.

All three steps are left joins, so no filing is dropped, and each adds a `has_` match flag.
The last two depend only on the plant, so when the steps run together they are applied to the
plant register first and the filings are joined only once.
For published filings, the join output is clustered by plant, which gives the best compression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nanvl
from pyspark.sql.types import DoubleType

from wattpanel.functions.codes import zero_pad
from wattpanel.functions.numbers import normalize_id
from wattpanel.functions.text import clean_name, clean_text
from wattpanel.functions.treatment import log_index
from wattpanel.operators.aggregates import (
    aggregate_by_group,
    distinct_count,
    match_metrics,
    null_fraction,
)
from wattpanel.operators.columns import map_columns, require_columns
from wattpanel.operators.joins import count_keys, lookup_join
from wattpanel.plans.crosswalks import CountyLookup
from wattpanel.plans.design import SCORE_MAX, SCORE_SUM
from wattpanel.registry import job
from wattpanel.session import run_concurrently
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

# The columns of the plant register that are attached to filings.
LOCATION_COLUMNS = (
    "plant_code",
    "utility_id",
    "plant_name",
    "utility_name",
    "county",
    "state",
    "longitude",
    "latitude",
)
PLACE_KEY = ("state_clean", "county_clean")
COUNTY_CODE = "fips_state_county_5digit"
MATCH_FLAGS = ("has_location", "has_county", "has_score")


def clean_register(locations: DataFrame) -> DataFrame:
    """Select `LOCATION_COLUMNS`, normalize the ids and trim the county and state names."""
    register = require_columns(locations, LOCATION_COLUMNS, "the plant register")
    register = map_columns(
        register.select(*LOCATION_COLUMNS), ["county", "state"], clean_text
    )
    return map_columns(register, ["plant_code", "utility_id"], normalize_id)


def online_years(locations: DataFrame) -> DataFrame:
    """Return the earliest `online_year` in the register for each `facilid`."""
    plants = locations.groupBy(normalize_id("plant_code").alias("facilid"))
    return plants.agg(F.min("online_year").cast("bigint").alias("online_year"))


def clean_place_columns() -> dict[str, Column]:
    """Return expressions that normalize `state` and `county` into the `PLACE_KEY` join columns."""
    return {"state_clean": clean_name("state"), "county_clean": clean_name("county")}


def clean_filings(filings: DataFrame) -> DataFrame:
    """Normalize the plant id, trim the owner id and replace NaN with null."""
    require_columns(filings, ["facilid", "utilid"], "the filings")
    filings = map_columns(filings, DoubleType, lambda value: nanvl(value, lit(None)))
    return filings.withColumns(
        {"facilid": normalize_id("facilid"), "utilid": clean_text("utilid")}
    )


def attach_location(df: DataFrame, register: DataFrame, **options) -> DataFrame:
    """Join cleaned rows to the cleaned register on plant id only, since owners change over time.

    `options` are passed to `lookup_join`.
    """
    join_keys = {"facilid": "plant_code"}
    return lookup_join(
        df, register, join_keys, suffix="_loc", indicator="has_location", **options
    )


def attach_county_codes(located: DataFrame, directory: CountyLookup) -> DataFrame:
    """Add county codes by exact name match, ignoring only case and surrounding whitespace."""
    require_columns(located, ["state", "county"], "the located records")
    return lookup_join(
        located.withColumns(clean_place_columns()),
        directory.entries,
        PLACE_KEY,
        indicator="has_county",
        fixed_inputs=[directory.states, directory.counties],
    )


def roll_up_scores(scores: DataFrame) -> DataFrame:
    """Aggregate shale play scores to a sum, maximum and `shale_index` per county."""
    require_columns(scores, ["fips", "valscorew", "valscorem"], "the shale scores")
    play_scores = scores.where("fips IS NOT NULL").withColumn(
        "fips_5", zero_pad("fips")
    )
    n_rows = count("*").alias("n_rows")
    county_scores = aggregate_by_group(
        play_scores,
        ["fips_5"],
        {SCORE_SUM: "valscorew"},
        {SCORE_MAX: "valscorem"},
        n_rows,
    )
    return county_scores.withColumn("shale_index", log_index(SCORE_SUM))


def attach_scores(coded: DataFrame, scores: DataFrame) -> DataFrame:
    """Add `fips_5` and the county's total and maximum shale scores, defaulting the scores to 0."""
    require_columns(coded, [COUNTY_CODE], "the coded records")
    county_scores = roll_up_scores(scores).select("fips_5", SCORE_SUM, SCORE_MAX)
    padded = coded.withColumn("fips_5", zero_pad(COUNTY_CODE))
    scored = lookup_join(
        padded, county_scores, ["fips_5"], indicator="has_score", fixed_inputs=[scores]
    )
    return scored.fillna(0.0, [SCORE_SUM, SCORE_MAX])


def build_county_register(tables: Tables) -> DataFrame:
    """Clean the plant register and add county codes."""
    register, county_lookup = run_concurrently(
        tables.spark,
        lambda: clean_register(tables.locations),
        lambda: CountyLookup.from_sheets(tables),
    )
    return attach_county_codes(register, county_lookup)


def coded_filings(filings: DataFrame, register: DataFrame, **options) -> DataFrame:
    """Clean raw `filings` and add locations and county codes from `build_county_register`."""
    located = attach_location(clean_filings(filings), register, **options)
    return located.fillna({"has_county": False})


def load_capacity_with_counties(tables: Tables, **options) -> DataFrame:
    """Load capacity filings enriched with locations and county codes."""
    return coded_filings(tables.capacity, build_county_register(tables), **options)


def coded_generation(tables: Tables, **options) -> DataFrame:
    """Load generation filings enriched with locations and county codes."""
    return coded_filings(tables.generation, build_county_register(tables), **options)


def load_scored_capacity(tables: Tables, **options) -> DataFrame:
    """Load capacity filings enriched with locations, county codes and shale scores."""
    return attach_scores(load_capacity_with_counties(tables, **options), tables.scores)


def build_exposure_register(tables: Tables) -> DataFrame:
    """Build the enriched register, keeping only plant codes, county codes and shale scores.

    The narrow schema lets several times as many plants fit in a broadcast join.
    """
    scored = attach_scores(build_county_register(tables), tables.scores)
    return scored.select("plant_code", COUNTY_CODE, "fips_5", SCORE_SUM, SCORE_MAX)


def attach_exposure(df: DataFrame, register: DataFrame, **options) -> DataFrame:
    """Join cleaned rows to the output of `build_exposure_register`. Unmatched plants score 0."""
    return attach_location(df, register, **options).fillna(0.0, [SCORE_SUM, SCORE_MAX])


def plant_shale_index(tables: Tables) -> DataFrame:
    """Return the maximum `shale_index` for each `facilid` that has a county code."""
    plants = (
        build_exposure_register(tables)
        .dropna(subset=[COUNTY_CODE])
        .groupBy("plant_code")
    )
    return plants.agg(F.max(log_index(SCORE_SUM))).toDF("facilid", "shale_index")


def registered_plants(locations: DataFrame) -> int:
    """Count the distinct plants in the register."""
    raw_ids = locations.select("plant_code").distinct()
    return raw_ids.agg(distinct_count(normalize_id("plant_code"))).first()[0]


def store_located(
    out: Outputs,
    name: str,
    filings: DataFrame,
    locations: DataFrame,
    count_registered: Callable[[DataFrame], int] = registered_plants,
) -> DataFrame:
    """Publish filings with locations, and report plant counts and the county null rate.

    A single count of filings by plant provides both the plant count and the join's hot keys.
    """
    cleaned = clean_filings(filings)
    register = clean_register(locations)
    key_counts = count_keys(cleaned, "facilid")
    located = attach_location(cleaned, register, key_counts=key_counts, clustered=True)
    county_null_rate = null_fraction("county")
    published, n_registered = run_concurrently(
        out.spark,
        lambda: out.publish(
            name, located, MATCH_FLAGS, missing_county_share=county_null_rate
        ),
        lambda: count_registered(locations),
    )
    out.report(
        name, n_registered_plants=n_registered, n_filing_plants=key_counts.n_keys
    )
    return published


def store_coded_capacity(out: Outputs, coded: DataFrame) -> DataFrame:
    """Publish capacity filings with county codes, and report county match metrics."""
    return out.publish(
        "capacity_add_fips", coded, MATCH_FLAGS, **match_metrics("has_county")
    )


def store_coded_generation(out: Outputs, coded: DataFrame) -> DataFrame:
    """Publish generation filings with county codes, and report county match metrics."""
    return out.publish_blanked(
        "generation_add_fips", coded, MATCH_FLAGS, **match_metrics("has_county")
    )


def store_scored_capacity(out: Outputs, scored: DataFrame) -> DataFrame:
    """Publish capacity filings with shale scores, and report score match metrics."""
    return out.publish_blanked(
        "capacity_add_shale", scored, MATCH_FLAGS, **match_metrics("has_score")
    )


@job
def capacity_add_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the plant's name, owner, location and coordinates to every capacity filing."""
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    return store_located(
        out, "capacity_add_location", tables.capacity, tables.locations
    )


@job
def generation_add_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the plant's name, owner, location and coordinates to every generation filing."""
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    return store_located(
        out, "generation_add_location", tables.generation, tables.locations
    )


@job
def capacity_add_fips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add locations and county FIPS codes to capacity filings, and report the match rate."""
    coded = load_capacity_with_counties(Tables(spark, data_dir), clustered=True)
    return store_coded_capacity(Outputs(spark, out_dir), coded)


@job
def generation_add_fips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add locations and county FIPS codes to generation filings, and report the match rate."""
    coded = coded_generation(Tables(spark, data_dir), clustered=True)
    return store_coded_generation(Outputs(spark, out_dir), coded)


@job
def capacity_add_shale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add shale scores to every capacity filing by county FIPS code."""
    scored = load_scored_capacity(Tables(spark, data_dir), clustered=True)
    return store_scored_capacity(Outputs(spark, out_dir), scored)


@job
def county_shale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shale play scores to a total, maximum and shale index per county."""
    return roll_up_scores(Tables(spark, data_dir).scores)
