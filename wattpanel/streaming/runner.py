"""Helpers for streaming from a landing folder with the `availableNow` trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattpanel.filesystem import SharedPath
from wattpanel.operators.small import create_summary_df
from wattpanel.session import setting
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.versioned import VersionedTable

FILES_PER_BATCH = 1000


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def read_landing_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the landing folder as a static DataFrame, used to detect skewed join keys."""
    return spark.read.schema(schema).parquet(str(folder))


def run_available_now(
    writer: DataStreamWriter, out: Outputs, name: str, num_partitions: int | None = None
) -> None:
    """Process all available data, resuming from the checkpoint in `NAME.progress`.

    The shuffle partition count is fixed on a query's first run: `num_partitions` if given,
    otherwise the session setting. Stateful queries commit one state store per partition per batch.
    """
    writer = writer.option("checkpointLocation", out.path(f"{name}.progress"))
    conf_key = "spark.sql.shuffle.partitions"
    with setting(out.spark, conf_key, num_partitions or out.spark.conf.get(conf_key)):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def publish_totals(
    totals_df: DataFrame, out: Outputs, name: str, num_partitions: int | None
) -> DataFrame:
    """Write a full snapshot of a streaming aggregate after each batch and return the latest one."""
    table = VersionedTable(out.spark, out.path(name), totals_df.schema)

    def write_snapshot(batch_df: DataFrame, _: int) -> None:
        table.write(batch_df)
        table.expire()

    run_available_now(
        totals_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        out,
        name,
        num_partitions,
    )
    return table.read()


class BatchLog:
    """An append-only table where each batch overwrites its own folder, so replay is idempotent."""

    def __init__(self, out: Outputs, name: str):
        self._spark = out.spark
        self._folder = SharedPath(out.spark, out.path(name))

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        df.write.mode("overwrite").parquet(str(self._folder / f"batch={batch_id}"))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all batches. They are only guaranteed complete once the stream has caught up."""
        if not self._folder.exists():
            return create_summary_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            str(self._folder), recursiveFileLookup=True
        )
