"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss, and gives the optimizer the
actual data size instead of an unreliable post-join estimate.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wattpanel.filesystem import OwnedPath
from wattpanel.session import setting

# A row group is the smallest unit a task can read, so limit its size to keep files splittable.
ROW_GROUP_ROWS = 100_000


def shared_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wattpanel-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


class ScratchTable(OwnedPath):
    """A temporary Parquet copy of `df`, deleted on `discard` or application exit.

    `frame` reads the table back, and `metrics` holds the named aggregates, which are computed
    during the write without an extra pass.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        super().__init__(df.sparkSession, new_scratch_path(df.sparkSession, "table"))
        self.frame, self.metrics = write_and_measure(
            df, str(self), "errorifexists", metrics
        )
        self._files.deleteOnExit(self._path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so multiple queries can reuse the result."""
    return ScratchTable(df).frame


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that makes Spark delete shuffle files as each query finishes.

    Otherwise they remain until the next garbage collection, and a long chain of materialized steps
    keeps all of its shuffle files on disk at once.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def write_and_measure(
    df: DataFrame,
    path: str,
    mode: str,
    metrics: dict[str, Column],
    without: Sequence[str] = (),
    **options: str,
) -> tuple[DataFrame, dict]:
    """Write `df` as Parquet; return the stored table and `metrics` over the written rows.

    Columns in `without` are available to the metrics but dropped before writing. `options` are
    passed to the writer.
    """
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *[expr.alias(name) for name, expr in metrics.items()]
        )
    df = df.drop(*without)
    writer = df.write.mode(mode).option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
    writer.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), (
        observation.get if metrics else {}
    )
