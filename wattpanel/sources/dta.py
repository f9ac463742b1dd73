"""Read and write Stata `.dta` files, using pandas to decode or encode each file in a Spark task."""

from __future__ import annotations

import gc
import io
import itertools
import struct
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.io.stata import StataWriterUTF8
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_and,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    timestamp_diff,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from wattpanel.filesystem import SharedPath
from wattpanel.operators.columns import fill_null_strings, column, map_columns
from wattpanel.sources.csv import write_csv
from wattpanel.sources.files import get_file, put_file

FORMAT = 118
SHARD_BYTES = 32 * 2**20
# Encoding creates a Python object per value, and that overhead dominates memory for short values.
SHARD_VALUES = 500_000

# Valid ranges of Stata's `long` and `double`; larger values are reserved for missing-value codes.
_INT_RANGE = (-2_147_483_647, 2_147_483_620)
_DOUBLE_RANGE = (-1.7976931348623157e308, 8.988465674311579e307)
_TIMES = (DateType, TimestampNTZType, TimestampType)
# Longer strings are stored as strL, which is slow, so rows containing them go to separate files.
_FIXED_WIDTH_BYTES = 244
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_DECODING_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    ArithmeticError,
    MemoryError,
    OSError,
    struct.error,
)


def decode_dta(
    files_df: DataFrame, variables: Mapping[str, str], optional: Sequence[str] = ()
) -> DataFrame:
    """Decode rows of `file_name` and `content` into `file_name`, `row_no`, `variables`, `error`.

    `variables` maps each name to `string`, `int`, `double` or `mixed`. A `mixed` variable is a
    string in some files and numeric in others, and produces `NAME_text` and `NAME_number` columns.
    Labelled values keep their stored codes, and `optional` variables missing from a file are null.
    A file that fails to decode produces a single row with only `file_name` and `error` set.
    If the input has `uri` instead of `content`, each file is fetched by the task that decodes it.
    """
    columns = []
    for name, dtype in variables.items():
        if dtype == "mixed":
            columns += [(f"{name}_text", "string"), (f"{name}_number", "double")]
        else:
            columns.append((name, dtype))
    columns_ddl = "".join(f"`{name}` {dtype}, " for name, dtype in columns)
    return files_df.select(
        "file_name", "content" if "content" in files_df.columns else "uri"
    ).mapInArrow(
        partial(
            _decode_batches,
            variables=dict(variables),
            columns=columns,
            optional=optional,
        ),
        f"file_name string, row_no bigint, {columns_ddl}error string",
    )


def require_decoded(decoded_df: DataFrame) -> DataFrame:
    """Drop `error` from `decode_dta` output, failing at execution time on any decoding error."""
    assertion = assert_true(
        F.col("error").isNull(), concat_ws(": ", "file_name", "error")
    )
    return decoded_df.where(assertion.isNull()).drop("error")


def write_dta(
    df: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> dict[str, str]:
    """Overwrite `folder` with standalone `.dta` shards and a CSV manifest listing them.

    Null strings are written as empty strings, and out-of-range numbers as missing. Dates and
    timestamps become Stata datetimes (milliseconds since 1960). Long and decimal columns become
    strings if casting to double would lose precision. An empty DataFrame produces one empty file.
    Only the manifest uses Spark's commit protocol, so files orphaned by failed task attempts are
    never listed. Returns the storage type of each column.
    """
    time_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _TIMES)
    ]
    names = df.columns
    lossy_cols = _find_lossy_double_columns(df)
    df = df.select(
        *[_stored(field, field.name in lossy_cols) for field in df.schema]
    ).toDF(*names)
    df = map_columns(df, IntegerType, lambda col: when(col.between(*_INT_RANGE), col))
    df = map_columns(df, DoubleType, lambda col: when(col.between(*_DOUBLE_RANGE), col))
    target = SharedPath(df.sparkSession, folder)
    observation = Observation()
    manifest_df = fill_null_strings(df).mapInArrow(
        partial(
            _write_shards, folder=str(target), shard_bytes=shard_bytes, times=time_cols
        ),
        "file_name string, n_rows bigint",
    )
    write_csv(manifest_df.observe(observation, count("*").alias("files")), str(target))
    if not observation.get["files"]:
        put_file(
            f"{target}/empty.dta",
            _encode(to_arrow_schema(df.schema).empty_table(), time_cols),
        )
        (target / "empty.csv").write_text("file_name,n_rows\nempty.dta,0\n")
    return dict(df.dtypes)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_name` and `n_rows` of each file that `write_dta` wrote to `folder`."""
    reader = spark.read.schema("file_name string, n_rows bigint")
    return reader.csv(folder, header=True, pathGlobFilter="*.csv")


def read_dta_export(
    spark: SparkSession, folder: str, variables: Mapping[str, str]
) -> DataFrame:
    """Read the files listed in the manifest of `folder`, failing if any is missing or corrupt."""
    uri = str(SharedPath(spark, folder))
    manifest_df = read_manifest(spark, folder).withColumn(
        "uri", concat(lit(f"{uri}/"), "file_name")
    )
    repartitioned_df = manifest_df.repartition(spark.sparkContext.defaultParallelism)
    return require_decoded(decode_dta(repartitioned_df, variables)).select(*variables)


def _find_lossy_double_columns(df: DataFrame) -> set[str]:
    """Find columns that lose precision as doubles. Only long and decimal columns are scanned."""
    candidates = [
        field
        for field in df.schema
        if isinstance(field.dataType, (LongType, DecimalType))
    ]
    typed_cols = [(column(field.name), field.dataType) for field in candidates]
    checks = [
        col.eqNullSafe(col.cast("double").try_cast(dtype)) for col, dtype in typed_cols
    ]
    results = df.agg(*map(bool_and, checks)).first() if candidates else ()
    return {
        field.name
        for field, is_lossless in zip(candidates, results)
        if is_lossless is False
    }


def _stored(field: StructField, as_string: bool) -> Column:
    col, dtype = column(field.name), field.dataType
    if isinstance(dtype, _TIMES):
        epoch = expr("TIMESTAMP_NTZ '1960-01-01 00:00:00'")
        micros = timestamp_diff("MICROSECOND", epoch, col.cast("timestamp_ntz"))
        return floor(micros.cast("decimal(20, 0)") / 1000).cast("double")
    if isinstance(dtype, (BooleanType, ByteType, ShortType, IntegerType)):
        return col.cast("int")
    return col.cast(
        "double" if isinstance(dtype, NumericType) and not as_string else "string"
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    variables: dict[str, str],
    columns: list[tuple[str, str]],
    optional: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("file_name", pa.string()),
            ("row_no", pa.int64()),
            *[(name, _ARROW_TYPES[dtype]) for name, dtype in columns],
            ("error", pa.string()),
        ]
    )
    for batch in batches:
        for name, source in zip(batch["file_name"].to_pylist(), batch.column(1)):
            content = (
                get_file(source.as_py())
                if "uri" in batch.schema.names
                else source.as_py()
            )
            try:
                values = _decode(content, variables, optional)
            except _DECODING_ERRORS as error:
                error_row = {
                    "file_name": name,
                    "error": f"{type(error).__name__}: {error}",
                }
                yield pa.RecordBatch.from_pylist([error_row], schema)
                continue
            n = len(values[0])
            arrays = [
                pa.repeat(name, n),
                pa.arange(1, n + 1),
                *values,
                pa.nulls(n, pa.string()),
            ]
            yield pa.record_batch(arrays, schema=schema)


def _decode(
    content: bytes, variables: dict[str, str], optional: Sequence[str]
) -> list[pa.Array]:
    if content.startswith(b"<stata_dta>") and b"</stata_dta>" not in content:
        raise ValueError("the file is cut short")
    pdf = pd.read_stata(
        io.BytesIO(content), convert_categoricals=False, convert_dates=False
    )
    arrays = []
    for name, dtype in variables.items():
        is_missing = name in optional and name not in pdf
        values = (
            pa.nulls(len(pdf)) if is_missing else pa.array(pdf[name], from_pandas=True)
        )
        if dtype != "mixed":
            arrays.append(values.cast(_ARROW_TYPES[dtype]))
        elif pa.types.is_string(values.type):
            arrays += [values, pa.nulls(len(values), pa.float64())]
        else:
            arrays += [pa.nulls(len(values), pa.string()), values.cast(pa.float64())]
    return arrays


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    shard_bytes: int,
    times: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    shards = itertools.chain.from_iterable(
        map(_split_by_width, _buffer_batches(batches, shard_bytes))
    )
    for shard_index, shard in enumerate(shards):
        name = f"part-{TaskContext.get().partitionId():05d}-{shard_index:04d}.dta"
        put_file(f"{folder}/{name}", _encode(shard, times))
        # pandas leaves string data in reference cycles; collect them so memory doesn't accumulate.
        gc.collect()
        yield pa.record_batch({"file_name": [name], "n_rows": [shard.num_rows]})


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing at `target_bytes` bytes or `SHARD_VALUES` values."""
    buffer, buffer_bytes, buffer_rows = [], 0, 0
    for batch in batches:
        max_rows = max(SHARD_VALUES // batch.num_columns, 1)
        while batch.num_rows:
            chunk = batch.slice(0, max_rows - buffer_rows)
            batch = batch.slice(chunk.num_rows)
            buffer.append(chunk)
            buffer_bytes = buffer_bytes + chunk.nbytes
            buffer_rows = buffer_rows + chunk.num_rows
            if buffer_bytes >= target_bytes or buffer_rows == max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffer_bytes, buffer_rows = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _wide_value_masks(rows: pa.Table) -> dict[str, pa.ChunkedArray]:
    """Return a boolean mask per string column, marking values over the fixed-width limit."""
    str_cols = [field.name for field in rows.schema if pa.types.is_string(field.type)]
    return {
        name: pc.greater(pc.binary_length(rows[name]), _FIXED_WIDTH_BYTES)
        for name in str_cols
    }


def _split_by_width(rows: pa.Table) -> list[pa.Table]:
    is_wide = reduce(
        pc.or_, _wide_value_masks(rows).values(), pa.repeat(False, rows.num_rows)
    )
    return [
        part
        for part in (rows.filter(pc.invert(is_wide)), rows.filter(is_wide))
        if part.num_rows
    ]


def _encode(shard: pa.Table, times: Sequence[str]) -> bytes:
    strl_cols = [
        name for name, mask in _wide_value_masks(shard).items() if pc.any(mask).as_py()
    ]
    buffer = io.BytesIO()
    pdf = shard.to_pandas(types_mapper={pa.int32(): pd.Int32Dtype()}.get)
    writer = StataWriterUTF8(
        buffer, pdf, write_index=False, version=FORMAT, convert_strl=strl_cols
    )
    for name in times:
        writer.fmtlist[shard.column_names.index(name)] = "%tc"
    writer.write_file()
    return buffer.getvalue()
