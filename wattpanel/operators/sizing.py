"""How large a table is, for choosing between plans that give the same rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wattpanel.operators.columns import column


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate. It starts from compressed file sizes and costs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_bytes(schema: StructType) -> Column:
    """The uncompressed size of a row."""
    return sum(map(_field_bytes, schema))


def _field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return coalesce(octet_length(value), lit(0)).cast("bigint") + 8
