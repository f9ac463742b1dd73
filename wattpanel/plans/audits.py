"""Audits of the enrichment joins: match rates, unmatched rows and fan-out.

When only counts are needed, filings are pre-aggregated per plant and the counts are passed through
the same joins instead of the individual rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lag,
    struct,
    try_divide,
    when,
)

from wattpanel.functions.codes import zero_pad
from wattpanel.functions.formatting import format_percent
from wattpanel.functions.numbers import normalize_id
from wattpanel.functions.text import clean_name
from wattpanel.operators.aggregates import total
from wattpanel.operators.joins import lookup_join, find_duplicate_keys
from wattpanel.operators.ranking import running_totals
from wattpanel.operators.rows import union_with_label
from wattpanel.operators.small import create_summary_df
from wattpanel.plans.crosswalks import STATE_KEY, clean_county_sheet, clean_state_sheet
from wattpanel.plans.enrichment import (
    MATCH_FLAGS,
    PLACE_KEY,
    attach_location,
    attach_scores,
    clean_place_columns,
    clean_register,
    coded_filings,
    build_county_register,
)
from wattpanel.plans.filings import (
    GENERATION_KEY,
    clean_generation,
    cast_ids_to_string,
    plant_owner_years,
)
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

# Enrichment steps to audit for each filing dataset, in order.
_STEPS = {"capacity": ("location", "fips", "shale"), "generation": ("location", "fips")}


def count_filings_per_plant(tables: Tables) -> DataFrame:
    """Count filings as `n` per `dataset` and normalized `facilid`. Invalid ids group under null."""
    ids_df = union_with_label(
        "dataset", {name: df.select("facilid") for name, df in tables.filings.items()}
    )
    by_plant = ids_df.groupBy("dataset", normalize_id("facilid").alias("facilid"))
    return by_plant.agg(count("*").alias("n"))


def summarize_plant_locations(locations_df: DataFrame) -> DataFrame:
    """Return the row count, distinct place count and first sorted place per `plant_code`."""
    register_df = clean_register(locations_df).withColumns(clean_place_columns())
    place_counts_df = register_df.groupBy("plant_code", *PLACE_KEY).count()
    return place_counts_df.groupBy("plant_code").agg(
        F.sum("count").alias("n_location_rows"),
        count("*").alias("n_places"),
        F.min(struct(*PLACE_KEY)).alias("place"),
    )


@job
def enrichment_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, output and matched row counts for each enrichment step."""
    tables = Tables(spark, data_dir)
    plants_df = materialize(count_filings_per_plant(tables))
    located_df = attach_location(
        plants_df, clean_register(tables.locations), aggregated=True
    )
    coded_df = attach_location(
        plants_df, build_county_register(tables), aggregated=True
    )
    scored_df = attach_scores(coded_df.where("dataset = 'capacity'"), tables.scores)

    def flag_matches(
        df: DataFrame, matched_sql: str, no_county_sql: str = "county IS NULL"
    ) -> DataFrame:
        return df.selectExpr(
            "dataset", "n", f"{matched_sql} AS matched", f"{no_county_sql} AS placeless"
        )

    step_dfs = {
        "input": flag_matches(plants_df, "false", "false"),
        "location": flag_matches(located_df, "has_location"),
        "fips": flag_matches(coded_df, "has_county"),
        "shale": flag_matches(scored_df, "has_score"),
    }
    by_step = union_with_label("step", step_dfs).groupBy("dataset", "step")
    counts_df = by_step.agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n) FILTER (WHERE matched) AS n_matched"),
        expr("sum(n) FILTER (WHERE placeless) AS n_placeless"),
    )
    step_order = [
        (name, *step) for name in _STEPS for step in enumerate(("input", *_STEPS[name]))
    ]
    previous_count = lag("n_rows").over(
        Window.partitionBy("dataset").orderBy("position")
    )
    return (
        create_summary_df(
            spark, step_order, "dataset string, position int, step string"
        )
        .join(counts_df, ["dataset", "step"], "left")
        .fillna(0)
        .withColumn("n_input", previous_count)
        .where("position > 0")
        .select(
            concat_ws("_add_", "dataset", "step").alias("stage"),
            "n_input",
            "n_rows",
            "n_matched",
            try_divide("n_matched", "n_rows").alias("match_rate"),
            format_percent("n_matched", "n_rows").alias("match_text"),
            try_divide("n_placeless", "n_rows").alias("missing_county_share"),
        )
    )


@job
def lookup_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in each lookup table, which could cause join fan-out or fail a run."""
    tables = Tables(spark, data_dir)
    counties_df = clean_county_sheet(tables.county_sheet)
    key_dfs = {
        "locations": tables.locations.select(normalize_id("plant_code")),
        "states": clean_state_sheet(tables.state_sheet).select(*STATE_KEY),
        "counties": counties_df.select("fips_state_code", clean_name("county_name")),
        "scores": tables.scores.select(zero_pad("fips"), "play"),
    }

    def find_violations(df: DataFrame) -> DataFrame:
        key_names = ["key_1", "key_2"][: len(df.columns)]
        second_key = "key_2" if "key_2" in key_names else "string(NULL) AS key_2"
        return find_duplicate_keys(df.toDF(*key_names), key_names).selectExpr(
            "key_1", second_key, "n_rows"
        )

    return union_with_label(
        "lookup_name", {name: find_violations(df) for name, df in key_dfs.items()}
    )


@job
def unmatched_fact_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export filings with no county match, each labelled with the first applicable reason."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    register_df = materialize(build_county_register(tables))
    states_df = clean_state_sheet(tables.state_sheet)
    states_df = states_df.select(
        clean_name("state_name").alias("state_clean")
    ).distinct()
    reason = (
        when(col("facilid").isNull(), "bad_id")
        .when(~col("has_location"), "no_location")
        .when(expr("coalesce(state, '') = '' OR coalesce(county, '') = ''"), "no_name")
        .when(~col("has_state"), "unknown_state")
        .otherwise("unknown_county")
    )

    def export_unmatched(name: str) -> DataFrame:
        unmatched_df = coded_filings(tables.filings[name], register_df).where(
            "NOT has_county"
        )
        flagged_df = lookup_join(
            unmatched_df, states_df, ["state_clean"], indicator="has_state"
        )
        flags = [*MATCH_FLAGS, "has_state"]
        output_df = outputs.publish(
            f"{name}_unmatched", flagged_df.withColumn("reason", reason), flags
        )
        return output_df.select(
            "facilid", "utilid", "year", "state", "county", "reason"
        )

    unmatched_dfs = run_concurrently(
        spark, *[partial(export_unmatched, name) for name in tables.filings]
    )
    return union_with_label("dataset", dict(zip(tables.filings, unmatched_dfs)))


@job
def unmatched_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank place names with no county match by the number of affected filings."""
    tables = Tables(spark, data_dir)
    unmatched_df = (
        build_county_register(tables)
        .where("NOT has_county")
        .select("plant_code", *PLACE_KEY)
    )
    count_exprs = [
        total(when(col("dataset") == name, col("n"))).alias(f"n_{name}_rows")
        for name in tables.filings
    ]
    located_df = attach_location(
        count_filings_per_plant(tables), unmatched_df, aggregated=True
    )
    by_place = located_df.where("has_location").groupBy(*PLACE_KEY)
    place_counts_df = materialize(
        by_place.agg(
            count_distinct("facilid").alias("n_plants"),
            *count_exprs,
            F.sum("n").alias("loss"),
        )
    )
    ranks_df = running_totals(
        place_counts_df.groupBy("loss").count(), [], ["loss"], "count"
    )
    ranks_df = ranks_df.selectExpr("loss", "overall - running + 1 AS loss_rank")
    return lookup_join(place_counts_df, ranks_df, ["loss"]).drop("loss")


@job
def location_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report register join fan-out per plant, including rows that matching null ids would add."""
    tables = Tables(spark, data_dir)
    duplicates_df = summarize_plant_locations(tables.locations).where(
        "n_location_rows > 1"
    )
    joined_df = count_filings_per_plant(tables).join(
        duplicates_df, expr("facilid <=> plant_code")
    )
    return joined_df.selectExpr(
        "dataset",
        "facilid AS plant_id",
        "n AS n_fact_rows",
        "n_location_rows",
        "n_places",
        "n * (n_location_rows - 1) AS extra_rows",
    )


@job
def validated_location_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join generation filings to locations without fan-out, quarantining conflicting locations."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    has_single_place = col("n_places") == 1
    plants_df = summarize_plant_locations(tables.locations).select(
        col("plant_code").alias("facilid"),
        *[when(has_single_place, col("place")[name]).alias(name) for name in PLACE_KEY],
        when(has_single_place, "both").otherwise("conflict").alias("match_status"),
    )
    register_df = tables.locations.withColumn("facilid", normalize_id("plant_code"))
    conflicts_df = lookup_join(register_df, plants_df, ["facilid"]).where(
        "match_status = 'conflict'"
    )
    filings_df = clean_generation(tables.generation).select(*GENERATION_KEY, "filed_at")
    located_df = lookup_join(filings_df, plants_df, ["facilid"]).fillna(
        {"match_status": "left_only"}
    )

    name = "validated_location_join"
    output_df, n_input, _ = run_concurrently(
        spark,
        lambda: outputs.table(name, located_df),
        tables.generation.count,
        lambda: outputs.table(
            "conflicting_locations", conflicts_df.select(*tables.locations.columns)
        ),
    )
    if outputs.size(name) != n_input:
        raise RuntimeError(
            f"{n_input} filings became {outputs.size(name)} located rows"
        )
    return output_df


@job
def owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose owner differs from the register. A join on both ids would miss them."""
    tables = Tables(spark, data_dir)
    filed_owners_df = (
        union_with_label(
            "dataset",
            {name: plant_owner_years(df) for name, df in tables.filings.items()},
        )
        .groupBy("dataset", "facilid", "utilid")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            count("*").alias("n_rows"),
        )
    )
    register_df = clean_register(tables.locations)
    owners_df = register_df.selectExpr(
        "bigint(plant_code) facilid", "bigint(utility_id) utilid"
    ).dropna()
    min_utility_id = F.min("utilid").cast("string").alias("register_utility_id")
    return cast_ids_to_string(
        filed_owners_df.join(owners_df.distinct(), ["facilid", "utilid"], "left_anti")
        .join(owners_df.groupBy("facilid").agg(min_utility_id), "facilid")
        .select(
            "dataset",
            "facilid",
            "utilid",
            "register_utility_id",
            *filed_owners_df.columns[3:],
        )
    )
