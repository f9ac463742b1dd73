"""Streams of capacity and generation filings, joined to the static lookups in `data_dir`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, trunc

from wattpanel.functions.numbers import normalize_id
from wattpanel.operators.joins import lookup_join, materialize_lookup
from wattpanel.operators.rows import greatest_per_key
from wattpanel.plans.design import SOURCE_NAMES, capacity_column
from wattpanel.plans.enrichment import (
    COUNTY_CODE,
    MATCH_FLAGS,
    attach_exposure,
    clean_filings,
    coded_filings,
    build_county_register,
    build_exposure_register,
)
from wattpanel.plans.filings import (
    GENERATION_KEY,
    GENERATION_PRECEDENCE,
    clean_generation,
)
from wattpanel.plans.panels import build_panel
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables
from wattpanel.sources.versioned import VersionedTable
from wattpanel.streaming.runner import (
    FILES_PER_BATCH,
    BatchLog,
    run_available_now,
    read_landing_snapshot,
    publish_totals,
    read_landing_stream,
)

GENERATION_SCHEMA = (
    "facilid string, utilid string, plant_name string, unit_id string, source_code int, year int,"
    " month int, net_mwh double, fuel_mmbtu double, filed_at timestamp_ntz, remarks string"
)
CAPACITY_SCHEMA = (
    "facilid string, utilid string, year int, "
    + "".join(f"{capacity_column(source)} string, " for source in SOURCE_NAMES)
    + "filed_at timestamp_ntz"
)
CURRENT_GENERATION_SCHEMA = (
    "facilid string, unit_id string, source_code int, year int, month int, net_mwh double,"
    " fuel_mmbtu double, filed_at timestamp_ntz"
)


@job
def stream_enrich_generation(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich new generation filings with location and county codes and append them to a table."""
    tables = Tables(spark, data_dir)
    out = Outputs(spark, out_dir)
    name = "coded_generation"
    filings_df = read_landing_stream(
        spark, landing_dir, GENERATION_SCHEMA, files_per_batch
    )
    profile_df = clean_filings(
        read_landing_snapshot(spark, landing_dir, GENERATION_SCHEMA)
    )
    lookup_df, lookup_bytes = materialize_lookup(
        build_county_register(tables), ["plant_code"]
    )
    enriched_df = coded_filings(
        filings_df, lookup_df, table_bytes=lookup_bytes, profile=profile_df
    ).drop(*MATCH_FLAGS)
    run_available_now(
        enriched_df.writeStream.format("parquet").option("path", out.path(name)),
        out,
        name,
    )
    return spark.read.schema(enriched_df.schema).parquet(out.path(name))


@job
def stream_county_year_panel(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the county-year panel as a stateful aggregation of incoming capacity filings."""
    filings_df = read_landing_stream(
        spark, landing_dir, CAPACITY_SCHEMA, files_per_batch
    )
    lookup_df = materialize(build_exposure_register(Tables(spark, data_dir)))
    profile_df = clean_filings(
        read_landing_snapshot(spark, landing_dir, CAPACITY_SCHEMA)
    )
    panel_df = build_panel(
        attach_exposure(clean_filings(filings_df), lookup_df, profile=profile_df)
    )
    return publish_totals(
        panel_df, Outputs(spark, out_dir), "county_year_panel", state_partitions
    )


@job
def stream_match_monitor(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Publish county match counts and rates for incoming generation filings by filing month."""
    lookup_df = build_county_register(Tables(spark, data_dir))
    plants_df = lookup_df.groupBy("plant_code").agg(
        (count(COUNTY_CODE) > 0).alias("coded")
    )
    filings_df = clean_generation(
        read_landing_stream(spark, landing_dir, GENERATION_SCHEMA, files_per_batch)
    )
    profile_df = clean_generation(
        read_landing_snapshot(spark, landing_dir, GENERATION_SCHEMA)
    )
    counts_df = (
        lookup_join(
            filings_df,
            materialize(plants_df),
            {"facilid": "plant_code"},
            profile=profile_df,
        )
        .groupBy(trunc("filed_at", "month").alias("filing_month"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("facilid").isNull()).alias("n_bad_id"),
            count("coded").alias("n_located"),
            count_if("coded").alias("n_coded"),
        )
        .withColumn("coded_share", col("n_coded") / col("n_rows"))
    )
    return publish_totals(
        counts_df, Outputs(spark, out_dir), "match_monitor", state_partitions
    )


@job
def stream_upsert_generation(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming filings, including amendments and late arrivals, into `current_generation`.

    The table holds all state: each batch writes only its latest row per key, and batches are
    merged on read. The upsert is idempotent, so replaying a batch has no effect. Filings with an
    incomplete key are quarantined unchanged.
    """
    out = Outputs(spark, out_dir)
    name = "current_generation"
    deduplicate = partial(
        greatest_per_key, keys=GENERATION_KEY, order=GENERATION_PRECEDENCE
    )
    table = VersionedTable(
        spark, out.path(name), CURRENT_GENERATION_SCHEMA, deduplicate
    )
    quarantine = BatchLog(out, "quarantined_generation")
    has_null_key = expr(" OR ".join(f"{key_col} IS NULL" for key_col in GENERATION_KEY))
    has_invalid_key = has_null_key | normalize_id("facilid").isNull()

    def upsert(batch_df: DataFrame) -> None:
        table.upsert(clean_generation(batch_df.where(~has_invalid_key)))
        table.expire()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.where(has_invalid_key)
        run_concurrently(
            spark,
            lambda: upsert(batch_df),
            lambda: quarantine.append(invalid_df, batch_id),
        )

    filings_df = read_landing_stream(
        spark, landing_dir, GENERATION_SCHEMA, files_per_batch
    )
    run_available_now(filings_df.writeStream.foreachBatch(process_batch), out, name)
    return table.read()
