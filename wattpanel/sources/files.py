"""Whole-file I/O helpers, including readers that return one row per file."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    make_valid_utf8,
    substring_index,
    timestamp_millis,
    xxhash64,
)

from wattpanel.filesystem import COMPLETION_MARKER, SharedPath

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Non-data files created by writers: commit markers, checksums and temporary files.
_METADATA_FILE_PATTERNS = (
    "_SUCCESS",
    COMPLETION_MARKER,
    ".*.crc",
    ".attempt-*",
    "*._COPYING_",
)


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `file_name` and `content` for all data files in `folder`, even empty or hidden ones."""
    scan_df = spark.read.format("binaryFile").schema(_FILE_SCHEMA).load(folder)
    files_df = scan_df.select(_base_name("path").alias("file_name"), "content")
    return files_df.union(
        with_content(overlooked_files(spark, folder)).select(*files_df.columns)
    )


def overlooked_files(spark: SparkSession, folder: str) -> DataFrame:
    """List `uri`, `file_name` and `received_at` for the data files that Spark's readers skip:
    empty files and those whose names start with `_` or `.`. The listing runs on an executor.
    """
    uri = str(SharedPath(spark, folder))

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(uri)
        target = filesystem.get_file_info(path)
        for info in (
            [target]
            if target.is_file
            else filesystem.get_file_info(fs.FileSelector(path))
        ):
            name = info.base_name
            is_skipped = info.is_file and (
                info.size == 0 or name.startswith(("_", "."))
            )
            if is_skipped and not any(
                fnmatchcase(name, pattern) for pattern in _METADATA_FILE_PATTERNS
            ):
                file_uri = uri if target.is_file else f"{uri}/{name}"
                mtime_ms = info.mtime_ns // 10**6
                yield pa.record_batch(
                    {"uri": [file_uri], "name": [name], "ms": [mtime_ms]}
                )

    files_df = spark.range(1, numPartitions=1).mapInArrow(
        list_files, "uri string, name string, ms long"
    )
    received_at = timestamp_millis("ms").cast("timestamp_ntz").alias("received_at")
    return files_df.select("uri", col("name").alias("file_name"), received_at)


def with_content(files_df: DataFrame) -> DataFrame:
    """Add the `content` of the file at each `uri`, repartitioning to read on all cores."""

    def fetch_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, uri in enumerate(batch["uri"].to_pylist()):
                yield batch.slice(i, 1).append_column(
                    "content", pa.array([get_file(uri)])
                )

    schema = files_df.withColumn("content", lit(None).cast("binary")).schema
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(num_partitions).mapInArrow(fetch_content, schema)


def dataset_signature(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every data file without reading its content."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(count("*"), digest).first())


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `file_name` and `csv_text` for every UTF-8 file in `folder`."""
    return read_binary_files(spark, folder).select("file_name", as_csv_text("content"))


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream `file_name`, `received_at` and `csv_text` for each new non-empty file in `folder`."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.load(folder, maxFilesPerTrigger=files_per_batch).select(
        _base_name("path").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        as_csv_text("content"),
    )


def get_file(uri: str) -> bytes:
    """Read one file from inside a task."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def put_file(uri: str, content: bytes) -> None:
    """Write one file atomically from inside a task. Safe to retry."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path, since tasks cannot use Hadoop's API."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _base_name(path_col: str) -> Column:
    return substring_index(path_col, "/", -1)


def as_csv_text(content_col: str) -> Column:
    """Decode a binary column as `csv_text`, replacing invalid UTF-8 sequences."""
    return make_valid_utf8(col(content_col).cast("string")).alias("csv_text")
