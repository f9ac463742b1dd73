"""Convert Arrow text batches to word or character arrays, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 8 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 32


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: `codes` index `vocabulary`, and `rows` index the source texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default suits numeric rows. For documents it produces batches of tens of megabytes,
    and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return balanced, consecutive slices totalling about `limit` each, barring oversized items."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    total = int(sizes.sum())
    splits = (
        np.flatnonzero(np.diff(offsets * max(round(total / limit), 1) // max(total, 1)))
        + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *splits.tolist(), len(sizes)])
        if len(sizes)
    ]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `chunk_bytes`, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    for rows in slices_by_size(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, chunk_bytes
    ):
        yield texts[rows]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. The vocabulary may contain an unused ""."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), token_lists.value_lengths().to_numpy()
    )
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], rows[is_word]
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` into binary values, which Spark transfers as opaque bytes."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_binary(packed: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode the output of `pack_binary` into a single flat array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def map_texts(
    func: Callable[[pa.Array], object],
    text_col: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` chunk by chunk in an Arrow UDF, producing one `return_type` value per text.

    `func` must return a list or array of values or, for a struct type, a dict of such columns.
    """
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def to_arrow_array(values) -> pa.Array:
        if isinstance(values, dict):
            values = pa.record_batch(values).to_struct_array()
        if isinstance(values, pa.Array):
            return values.cast(arrow_type)
        return pa.array(values, arrow_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            to_arrow_array(func(chunk))
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    text_col = col(text_col) if isinstance(text_col, str) else text_col
    return arrow_udf(process_batch, data_type)(text_col.cast("string"))


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], object], text_col: str, columns: str
) -> DataFrame:
    """Add `columns` (a DDL schema) to `docs` by expanding the struct from one `map_texts` call."""
    result = map_texts(func, text_col, columns)
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(columns).names}
    )
