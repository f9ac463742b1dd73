"""Versioned Parquet tables with merge-on-read upserts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from wattpanel.filesystem import COMPLETION_MARKER, OwnedPath, SharedPath
from wattpanel.operators.small import create_summary_df
from wattpanel.scratch import write_and_measure

MAX_DELTAS = 64


class _Version(NamedTuple):
    """A full snapshot (`base`) or the changes in versions `first` through `number` (`delta`)."""

    number: int
    kind: str
    first: int

    @classmethod
    def parse(cls, folder_name: str) -> _Version:
        kind, first, number = folder_name.split("-")
        return cls(int(number), kind, int(first))

    @property
    def folder_name(self) -> str:
        return f"{self.kind}-{self.first}-{self.number}"


class VersionedTable:
    """A table stored as numbered version folders, of which only committed ones are read.

    An interrupted write leaves the previous snapshot intact. `write` overwrites the table.
    `upsert` writes only a delta, which `merge_fn` merges with older rows on read. `merge_fn` must
    return one row per key, with the same result regardless of the order in which rows are merged.
    Deltas are compacted once they outgrow their base, so an update's amortized cost is a small
    multiple of its own size rather than the table's. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._empty = create_summary_df(spark, [], schema)
        self._resolve = merge_fn
        self._stored = sorted(
            map(_Version.parse, self._folder.complete_folders("*-*-*"))
        )
        self._written: dict[_Version, OwnedPath] = {}

    def exists(self) -> bool:
        return bool(self._stored)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._merged(self._current())

    def write(self, df: DataFrame) -> None:
        """Commit `df` as a full snapshot. It may be derived from the current snapshot."""
        self._commit(df, "base", first=0)

    def upsert(self, updates_df: DataFrame) -> None:
        """Commit `updates_df` as a delta and compact if needed. This operation is idempotent."""
        self._commit(self._resolve(updates_df.select(*self._empty.columns)), "delta")
        oldest, *deltas = versions = self._current()
        if sum(map(self._size, deltas)) > self._size(oldest):
            self.write(self._merged(versions))
        elif len(deltas) >= MAX_DELTAS:
            self._commit(self._merged(deltas), "delta", deltas[0].first)

    def superseded(self) -> list[str]:
        """List the folders not used by the current snapshot. They may be deleted at any time."""
        unused = set(self._stored) - set(self._current())
        return [str(self._folder / version.folder_name) for version in sorted(unused)]

    def expire(self, keep: int = 1) -> None:
        """Delete superseded versions written by this instance.

        The `keep` snapshots before the current one are retained for in-flight queries.
        Versions from earlier runs are left for their owner to clean up; `superseded` lists them.
        """
        retained = {
            version for offset in range(keep + 1) for version in self._current(offset)
        }
        for version in set(self._written) - retained:
            self._written.pop(version).discard()
            self._stored.remove(version)

    def _current(self, offset: int = 0) -> list[_Version]:
        """Return the versions in the snapshot as of `offset` commits ago, oldest first."""
        versions = []
        for version in self._stored[::-1][offset:]:
            if not versions or version.number < versions[-1].first:
                versions.append(version)
        return versions[::-1]

    def _merged(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            return self._empty
        paths = [str(self._folder / version.folder_name) for version in versions]
        df = self._spark.read.schema(self._empty.schema).parquet(*paths)
        return self._resolve(df).select(*df.columns) if len(paths) > 1 else df

    def _size(self, version: _Version) -> int:
        return int(
            (self._folder / version.folder_name / COMPLETION_MARKER).read_text() or 0
        )

    def _commit(self, df: DataFrame, kind: str, first: int | None = None) -> None:
        number = self._stored[-1].number + 1 if self._stored else 0
        version = _Version(number, kind, number if first is None else first)
        target = OwnedPath(self._spark, self._folder / version.folder_name)
        output_df = df.select(*self._empty.columns)
        _, metrics = write_and_measure(
            output_df, str(target), "overwrite", {"size": count("*")}
        )
        target.mark_complete(str(metrics["size"]))
        self._stored.append(version)
        self._written[version] = target
