"""Suggested fixes for rows that exact joins miss. `corrections` applies them after review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, regexp_replace, struct

from wattpanel.functions.codes import compose_code
from wattpanel.functions.geo import is_position
from wattpanel.operators.fuzzy import edit_distance_join
from wattpanel.operators.joins import lookup_join, find_unmatched
from wattpanel.operators.nearest import nearest_site
from wattpanel.plans.crosswalks import CountyLookup, clean_county_sheet
from wattpanel.plans.design import SCORE_SUM
from wattpanel.plans.enrichment import (
    COUNTY_CODE,
    PLACE_KEY,
    clean_place_columns,
    build_county_register,
    roll_up_scores,
)
from wattpanel.plans.panels import load_capacity_with_exposure
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.sources.tables import Tables

# County name suffixes that appear in the registers but not in the FIPS code workbook.
_COUNTY_SUFFIX = r" (COUNTY|PARISH|BOROUGH)\z"


@job
def orphan_shale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shale scores keyed by obsolete county codes and count the affected filings."""
    tables = Tables(spark, data_dir)
    counties = clean_county_sheet(tables.county_sheet).select(
        compose_code("fips_state_code", "fips_county_2002").alias("fips_5"),
        col("fips_state_county_2007").alias("current_fips"),
    )
    scores = roll_up_scores(tables.scores).select("fips_5", SCORE_SUM)
    orphans = find_unmatched(scores, counties, {"fips_5": "current_fips"})
    fips_mapping = counties.groupBy("fips_5").agg(
        F.min("current_fips").alias("current_fips")
    )
    recoded = lookup_join(orphans, fips_mapping, ["fips_5"])
    counts = {"n_capacity_rows": F.count("*"), "n_plants": count_distinct("facilid")}
    filing_counts = (
        load_capacity_with_exposure(tables)
        .groupBy(col("fips_5").alias("current_fips"))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    joined = recoded.join(filing_counts, "current_fips", "left")
    return joined.select(*recoded.columns, *counts).fillna(0, list(counts))


@job
def suggest_county_matches(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a fuzzy match within the same state for misspelled or suffixed county names."""
    tables = Tables(spark, data_dir)
    county_entries = materialize(CountyLookup.from_sheets(tables).entries)
    name_counts = (
        tables.locations.withColumns(clean_place_columns())
        .where("state_clean != '' AND county_clean != ''")
        .groupBy(*PLACE_KEY)
        .agg(F.count("*").alias("n_locations"))
    )
    unmatched = find_unmatched(name_counts, county_entries, PLACE_KEY)
    stems = unmatched.withColumn(
        "stem", regexp_replace("county_clean", _COUNTY_SUFFIX, "")
    )
    lookup = county_entries.selectExpr(
        "state_clean",
        "county_clean AS suggested_name",
        f"{COUNTY_CODE} AS suggested_fips",
    ).dropna()
    matches = edit_distance_join(
        stems, lookup, ["state_clean"], "stem", "suggested_name", max_edits
    )
    closest = F.min(struct("edit_distance", "suggested_fips", "suggested_name"))
    best_matches = matches.groupBy(*PLACE_KEY).agg(closest.alias("best"))
    return unmatched.join(best_matches, list(PLACE_KEY), "left").select(
        *unmatched.columns,
        "best.suggested_name",
        "best.suggested_fips",
        "best.edit_distance",
    )


@job
def county_by_nearest_plant(
    spark: SparkSession, data_dir: str, radius_m: int = 50_000
) -> DataFrame:
    """Suggest the nearest matched plant's county for plants with an unmatched county name."""
    tables = Tables(spark, data_dir)
    coord_cols = ["longitude", "latitude"]
    sites = materialize(
        build_county_register(tables)
        .where(is_position(*coord_cols) & col("plant_code").isNotNull())
        .groupBy("plant_code", *coord_cols, *PLACE_KEY)
        .agg(
            F.min(COUNTY_CODE).alias("suggested_fips"),
            expr("bigint(plant_code) AS donor"),
        )
    )
    unmatched = (
        sites.where("suggested_fips IS NULL")
        .select("plant_code", *coord_cols)
        .distinct()
    )
    donors = sites.where("suggested_fips IS NOT NULL")
    nearest = nearest_site(
        unmatched, donors, radius_m, prefer=["suggested_fips", "donor"]
    )
    return lookup_join(unmatched, nearest, coord_cols).selectExpr(
        *unmatched.columns,
        "suggested_fips",
        "string(donor) AS donor_plant",
        "distance_m",
    )
