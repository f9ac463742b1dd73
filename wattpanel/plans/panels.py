"""County-year panels and plant-level tables used as regression inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    when,
)

from wattpanel.functions.codes import standardize_code
from wattpanel.functions.treatment import log_index
from wattpanel.operators.aggregates import aggregate_by_group, total
from wattpanel.operators.columns import require_columns
from wattpanel.operators.rows import drop_missing
from wattpanel.plans.design import (
    CAPACITY_SOURCES,
    COAL,
    CUTOFF_YEAR,
    GAS,
    OUTCOMES,
    SCORE_MAX,
    SCORE_SUM,
    SOLAR,
    WIND,
    capacity_column,
    megawatts,
    with_treatment,
)
from wattpanel.plans.enrichment import (
    COUNTY_CODE,
    MATCH_FLAGS,
    attach_exposure,
    clean_filings,
    build_exposure_register,
    load_scored_capacity,
)
from wattpanel.plans.filings import current_generation
from wattpanel.registry import job
from wattpanel.scratch import ScratchTable
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

PANEL_KEY = ("fips_5", "year")
ANALYSIS_COLUMNS = (
    "facilid",
    "utilid",
    "filed_at",
    *PANEL_KEY,
    *CAPACITY_SOURCES,
    SCORE_SUM,
    SCORE_MAX,
    "cap_re",
    "shale_raw",
    "shale_index",
    "post",
    "shale_post",
)
GENERATION_SOURCES = {"gen_coal": [COAL], "gen_ng": [GAS], "gen_re": [WIND, SOLAR]}


def require_capacities(filings: DataFrame) -> DataFrame:
    """Validate that `filings` has the required capacity columns, naming any missing on failure."""
    required_cols = map(capacity_column, CAPACITY_SOURCES.values())
    return require_columns(filings, required_cols, "the capacity filings")


def with_study_variables(df: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Add renewable capacity and treatment variables, derived from capacities, scores and year."""
    derived_cols = {
        "cap_re": col("cap_wind") + col("cap_solar"),
        "shale_raw": col(SCORE_SUM),
        "shale_index": log_index(SCORE_SUM),
    }
    return with_treatment(df.withColumns(derived_cols), cutoff)


def build_panel(
    scored: DataFrame, cutoff: int = CUTOFF_YEAR, default_fips: str | None = None
) -> DataFrame:
    """Aggregate scored filings by county and year.

    Missing county-years are not filled, and unparseable capacities are ignored. Filings without a
    county are assigned to `default_fips` if it is set, and dropped otherwise.
    """
    df = _with_capacities(scored)
    df = df.fillna({"fips_5": default_fips}) if default_fips else df
    panel = aggregate_by_group(
        drop_missing(df, PANEL_KEY),
        PANEL_KEY,
        sums={name: name for name in CAPACITY_SOURCES},
        maxima={name: name for name in (SCORE_SUM, SCORE_MAX)},
    )
    return with_study_variables(panel, cutoff)


def build_analysis_rows(scored: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Return scored filings that have a county, with numeric capacities and study variables.

    Other columns pass through unchanged.
    """
    df = _with_capacities(scored).withColumn(
        "fips_5", standardize_code(scored, COUNTY_CODE)
    )
    return with_study_variables(drop_missing(df, [COUNTY_CODE]), cutoff)


def load_capacity_with_exposure(tables: Tables) -> DataFrame:
    """Load capacity filings enriched with county FIPS codes and shale scores."""
    filings = clean_filings(require_capacities(tables.capacity))
    return attach_exposure(filings, build_exposure_register(tables))


def load_panel(tables: Tables) -> DataFrame:
    """Build the county-year panel from the input tables."""
    return build_panel(load_capacity_with_exposure(tables))


def load_analysis_rows(tables: Tables) -> DataFrame:
    """Build plant-level analysis rows, without the plant register's name and location columns."""
    return build_analysis_rows(load_capacity_with_exposure(tables))


def balance_panel(panel: DataFrame) -> tuple[DataFrame, list[int]]:
    """Fill missing county-years with zero capacity, and return the balanced panel and its years."""
    scratch = ScratchTable(panel, years=collect_set("year"))
    years = sorted(scratch.metrics["years"])
    missing_years = array_except(lit(years).cast("array<int>"), collect_list("year"))
    missing_rows = (
        scratch.frame.groupBy("fips_5")
        .agg(F.max("shale_index").alias("shale_index"), missing_years.alias("absent"))
        .withColumn("year", explode("absent"))
        .withColumns({"observed": lit(False), **dict.fromkeys(OUTCOMES, lit(0.0))})
    )
    columns = [*PANEL_KEY, "observed", *OUTCOMES, "shale_index"]
    observed = scratch.frame.withColumn("observed", lit(True))
    return (
        with_treatment(observed.select(*columns).union(missing_rows.select(*columns))),
        years,
    )


def build_generation_panel(tables: Tables) -> DataFrame:
    """Aggregate current generation by county and year, pre-aggregating by plant before any join."""
    measures = {
        name: when(col("source_code").isin(sources), col("net_mwh"))
        for name, sources in GENERATION_SOURCES.items()
    }
    measures = {"n_rows": lit(1), **measures, "gen_total": col("net_mwh")}
    plant_totals = (
        current_generation(tables.generation)
        .groupBy("facilid", "year")
        .agg(*[total(expr).alias(name) for name, expr in measures.items()])
    )
    panel = (
        attach_exposure(plant_totals, build_exposure_register(tables), aggregated=True)
        .where("fips_5 IS NOT NULL")
        .groupBy(*PANEL_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            log_index(F.max(SCORE_SUM)).alias("shale_index"),
        )
    )
    return with_treatment(panel)


def store_panel(out: Outputs, panel: DataFrame) -> DataFrame:
    """Store the panel, and export it as CSV sorted by county and year."""
    stored = out.table("county_year_panel", panel)
    out.csv("county_year_panel", stored, order_by=PANEL_KEY)
    return stored


def store_analysis_rows(out: Outputs, tables: Tables) -> DataFrame:
    """Store the plant-level analysis rows with all enrichment columns."""
    require_capacities(tables.capacity)
    return out.table(
        "plant_analysis_rows",
        build_analysis_rows(load_scored_capacity(tables)),
        MATCH_FLAGS,
    )


@job
def county_year_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate capacity filings by county and year, and add the treatment variables."""
    return store_panel(Outputs(spark, out_dir), load_panel(Tables(spark, data_dir)))


@job
def plant_analysis_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the plant-level table for the main regression. The stored copy keeps every column."""
    stored = store_analysis_rows(Outputs(spark, out_dir), Tables(spark, data_dir))
    return stored.select(*ANALYSIS_COLUMNS)


@job
def balanced_county_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a balanced county-year panel, flagging the rows that were observed."""
    return balance_panel(load_panel(Tables(spark, data_dir)))[0]


@job
def county_year_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current generation filings by county and year, and add the treatment variables."""
    return build_generation_panel(Tables(spark, data_dir))


def _with_capacities(scored: DataFrame) -> DataFrame:
    capacity_cols = {
        name: megawatts(source) for name, source in CAPACITY_SOURCES.items()
    }
    return require_capacities(scored).withColumns(capacity_cols)
