"""Helpers for moving small results, such as coefficients, between DataFrames and the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 200_000


def collect_summary(df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small aggregate, raising if it exceeds `limit` rows to avoid a driver OOM."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} rows of {', '.join(df.columns)}")
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)
