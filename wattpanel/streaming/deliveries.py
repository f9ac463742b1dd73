"""Exactly-once streaming ingestion of capacity files, with a per-file intake log."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from wattpanel.operators.joins import find_unmatched
from wattpanel.operators.small import collect_summary
from wattpanel.plans.intake import (
    accepted_records,
    parse_deliveries,
    quarantined_records,
    rejected_files,
)
from wattpanel.registry import job
from wattpanel.scratch import ScratchTable, materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.deliveries import fits_header
from wattpanel.sources.files import (
    as_csv_text,
    overlooked_files,
    stream_text_files,
    with_content,
)
from wattpanel.sources.outputs import Outputs
from wattpanel.streaming.runner import (
    FILES_PER_BATCH,
    BatchLog,
    run_available_now,
    read_landing_stream,
)

DELIVERY_SCHEMA = "file_name string, received_at timestamp_ntz, csv_text string"
_LOG = "intake_log"


def intake_log(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file's status and its loaded and quarantined record counts."""
    n_loaded = F.sum(size(F.filter("records", fits_header)))
    return parsed_df.groupBy("file_name", "received_at", "status").agg(
        n_loaded.alias("n_loaded"),
        (F.sum(size("records")) - n_loaded).alias("n_quarantined"),
    )


def load_batch(out: Outputs, files: DataFrame, batch_id: int | str) -> None:
    """Write the records, rejected files and log entries for one batch of `DELIVERY_SCHEMA` rows."""
    staging_table = ScratchTable(parse_deliveries(files))
    output_dfs = {
        "capacity_records": accepted_records(staging_table.frame),
        "quarantined_records": quarantined_records(staging_table.frame),
        "rejected_files": rejected_files(staging_table.frame, "csv_text"),
    }
    writes = [
        partial(BatchLog(out, name).append, df, batch_id)
        for name, df in output_dfs.items()
    ]
    run_concurrently(out.spark, *writes)
    # Write the log last so it never lists a file whose records have not been written.
    BatchLog(out, _LOG).append(intake_log(staging_table.frame), batch_id)
    staging_table.discard()


def load_deliveries(files: DataFrame, out: Outputs) -> DataFrame:
    """Load all available `DELIVERY_SCHEMA` rows from a stream and return the intake log."""
    run_available_now(
        files.writeStream.foreachBatch(partial(load_batch, out)), out, _LOG
    )
    return BatchLog(out, _LOG).read(intake_log(parse_deliveries(files)).schema)


def load_skipped_files(landing_dir: str, out: Outputs, log_df: DataFrame) -> None:
    """Load files that the streaming source skips and that are not yet in `log_df`.

    As in Structured Streaming, each file's batch assignment is persisted before it is loaded, so
    an interrupted batch is replayed with the same files.
    """
    assignments = BatchLog(out, "overlooked_files")
    schema = "file_name string, sweep string"
    skipped_df = materialize(overlooked_files(out.spark, landing_dir))
    pending_df = find_unmatched(skipped_df, log_df, ["file_name"])
    if pending_df.isEmpty():
        return
    new_batch_id = f"overlooked-{uuid.uuid4().hex}"
    unassigned_df = find_unmatched(pending_df, assignments.read(schema), ["file_name"])
    assignments.append(
        unassigned_df.select("file_name", lit(new_batch_id).alias("sweep")),
        new_batch_id,
    )
    assigned_df = skipped_df.join(assignments.read(schema), "file_name")
    pending_batches_df = (
        assigned_df.join(pending_df, "file_name", "left_semi")
        .select("sweep")
        .distinct()
    )
    for (batch_id,) in collect_summary(pending_batches_df):
        files_df = with_content(assigned_df.where(col("sweep") == batch_id))
        load_batch(
            out,
            files_df.select("file_name", "received_at", as_csv_text("content")),
            batch_id,
        )


@job
def stream_capacity_file_intake(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest capacity files delivered in Parquet, one file per row with its arrival timestamp."""
    files_df = read_landing_stream(spark, landing_dir, DELIVERY_SCHEMA, files_per_batch)
    return load_deliveries(files_df, Outputs(spark, out_dir))


@job
def stream_capacity_folder_intake(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest capacity files delivered as plain CSV and log every file, including empty ones."""
    out = Outputs(spark, out_dir)
    log_df = load_deliveries(
        stream_text_files(spark, landing_dir, files_per_batch), out
    )
    load_skipped_files(landing_dir, out, log_df)
    return BatchLog(out, _LOG).read(log_df.schema)
