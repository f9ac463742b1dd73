"""Spatial analysis of shale potential: county adjacency, regions, distances and spillovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, expr, when

from wattpanel.estimation.dyadic import dyadic_regression
from wattpanel.estimation.ols import two_way_regression
from wattpanel.functions.codes import format_code
from wattpanel.functions.treatment import log_index
from wattpanel.operators.graph import connected_components, hop_distances
from wattpanel.operators.joins import lookup_join
from wattpanel.plans.design import OUTCOMES, SCORE_SUM
from wattpanel.plans.enrichment import roll_up_scores
from wattpanel.plans.panels import load_analysis_rows, load_panel
from wattpanel.plans.study import SLOPE_COLUMNS, TREATMENT, county_year_cells
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.tables import Tables


def build_adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """Return distinct edges from county `a` to neighbour `b`, in both directions.

    A county paired with itself or with an invalid code appears with a null `b`.
    """
    codes = {"a": format_code("county_fips"), "b": format_code("neighbor_fips")}
    edges = adjacency.withColumns(codes).selectExpr("stack(2, a, b, b, a) AS (a, b)")
    return edges.where("a IS NOT NULL").selectExpr("a", "nullif(b, a) AS b").distinct()


def compute_neighbour_exposure(tables: Tables) -> DataFrame:
    """Return each county's shale index and the mean index of its neighbours."""
    scores = roll_up_scores(tables.scores).select("fips_5", SCORE_SUM)
    neighbour_index = when(col("b").isNotNull(), log_index(SCORE_SUM))
    exposure = (
        lookup_join(build_adjacency_edges(tables.adjacency), scores, {"b": "fips_5"})
        .groupBy(col("a").alias("fips_5"))
        .agg(
            count("b").alias("n_neighbors"),
            count_if(neighbour_index > 0).alias("n_shale_neighbors"),
            avg(neighbour_index).alias("neighbor_index"),
        )
    )
    own_index = log_index(SCORE_SUM).alias("shale_index")
    return lookup_join(exposure, scores, ["fips_5"]).select(
        "fips_5", own_index, *exposure.columns[1:]
    )


def shale_counties(tables: Tables) -> DataFrame:
    """Return the counties with a positive shale index and their total scores."""
    return (
        roll_up_scores(tables.scores)
        .where("shale_index > 0")
        .select("fips_5", SCORE_SUM)
    )


@job
def neighbor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's exposure to shale potential in adjacent counties."""
    return compute_neighbour_exposure(Tables(spark, data_dir))


@job
def spillover_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the direct shale effect and the spillover effect from adjacent counties."""
    tables = Tables(spark, data_dir)
    cells, exposure = run_concurrently(
        spark,
        lambda: county_year_cells(load_analysis_rows(tables)),
        lambda: materialize(
            compute_neighbour_exposure(tables).select("fips_5", "neighbor_index")
        ),
    )
    cells = cells.transform(lambda df: lookup_join(df, exposure, {"unit": "fips_5"}))
    cells = cells.with_columns(neighbor_post=expr("post * coalesce(neighbor_index, 0)"))
    regression = two_way_regression(cells, [TREATMENT, "neighbor_post"])
    return regression.estimates().select("outcome", "term", *SLOPE_COLUMNS)


@job
def border_pair_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shale effect from differences between adjacent counties in the same year."""
    tables = Tables(spark, data_dir)
    value_cols = [TREATMENT, *OUTCOMES]
    panel = load_panel(tables).where("shale_index IS NOT NULL")
    panel = materialize(
        panel.selectExpr("fips_5", "year", "shale_index > 0 AS exposed", *value_cols)
    )
    differences = (
        build_adjacency_edges(tables.adjacency)
        .where("a < b")
        .join(panel.alias("near"), expr("a = near.fips_5"))
        .join(panel.alias("far"), expr("b = far.fips_5 AND near.year = far.year"))
        .where("near.exposed OR far.exposed")
        .selectExpr(
            "a", "b", *[f"near.{name} - far.{name} AS {name}" for name in value_cols]
        )
    )
    return dyadic_regression(differences, OUTCOMES, TREATMENT)


@job
def shale_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shale counties into regions (connected components) and count the plants in each."""
    tables = Tables(spark, data_dir)
    counties = shale_counties(tables)
    edges = build_adjacency_edges(tables.adjacency).where("a < b")
    for endpoint in ("a", "b"):
        edges = edges.join(
            counties.select(col("fips_5").alias(endpoint)), endpoint, "left_semi"
        )
    members = materialize(
        lookup_join(
            counties, connected_components(edges), {"fips_5": "node"}
        ).selectExpr("fips_5", SCORE_SUM, "coalesce(component, fips_5) AS region")
    )
    regions = members.groupBy("region").agg(
        F.min("fips_5").alias("region_id"),
        count("*").alias("n_counties"),
        F.sum(SCORE_SUM).alias("region_score"),
    )
    plant_counts = (
        lookup_join(
            load_analysis_rows(tables).select("fips_5", "facilid"), members, ["fips_5"]
        )
        .dropna(subset=["region"])
        .groupBy("region")
        .agg(count_distinct("facilid").alias("n_plants"))
    )
    totals = regions.join(plant_counts, "region", "left").fillna({"n_plants": 0})
    county_regions = members.select("fips_5", "region")
    return lookup_join(county_regions, totals, ["region"]).drop("region")


@job
def capacity_by_shale_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum capacity by year and hop distance to the nearest shale county."""
    tables = Tables(spark, data_dir)
    sources = shale_counties(tables).selectExpr("fips_5 AS node")
    distances, panel = run_concurrently(
        spark,
        lambda: hop_distances(
            build_adjacency_edges(tables.adjacency).dropna(), sources
        ),
        lambda: materialize(load_panel(tables)),
    )
    return (
        lookup_join(panel, distances, {"fips_5": "node"})
        .groupBy("hops", "year")
        .agg(
            count("*").alias("n_counties"),
            *[F.sum(name).alias(name) for name in OUTCOMES],
        )
    )
