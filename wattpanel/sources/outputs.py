"""Write and manage a job's output tables, exports and reports."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from wattpanel.filesystem import SharedPath
from wattpanel.operators.columns import fill_null_strings
from wattpanel.operators.sizing import estimated_bytes
from wattpanel.scratch import new_scratch_path, write_and_measure
from wattpanel.session import run_concurrently
from wattpanel.sources.csv import write_csv
from wattpanel.sources.dta import write_dta

log = logging.getLogger(__name__)

PLAIN_CSV_SETTING = "spark.wattpanel.plainCsvBytes"
DEFAULT_PLAIN_CSV_BYTES = 32 * 2**20

# Outputs are long-lived, so they use stronger compression than intermediate tables.
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_NULL_FILLED_SUFFIX = ".blanked.parquet"
_SUFFIXES = (".parquet", _NULL_FILLED_SUFFIX, ".csv", ".dta", ".txt", ".report.json")


class Outputs:
    """A folder of named outputs. Writing to an existing name overwrites it.

    If `folder` is omitted, a new one under the shared checkpoint folder is used. If `dta` is set,
    every table is also exported to the folder `NAME.dta`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, dta: bool = False
    ):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, "outputs")
        self.dta = dta
        self._reports: dict[str, dict] = {}
        self._sizes: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, without: Sequence[str] = (), **metrics: Column
    ) -> DataFrame:
        """Write `df` to `NAME.parquet` and return the stored table.

        `metrics` are computed during the write and added to the report. They may reference the
        columns in `without`, which are excluded from the output.
        """
        path = self.path(f"{name}.parquet")
        all_metrics = {"_size": count("*"), **metrics}
        stored_df, values = write_and_measure(
            df, path, "overwrite", all_metrics, without, **_ZSTD_OPTIONS
        )
        self._sizes[name] = values.pop("_size")
        if values:
            self.report(name, **values)
        if self.dta:
            write_dta(stored_df, self.path(f"{name}.dta"))
        return stored_df

    def has_stored(self, name: str) -> bool:
        """Return whether this instance has written `NAME.parquet`."""
        return name in self._sizes

    def size(self, name: str) -> int:
        """Return the number of rows this instance wrote to `NAME.parquet`."""
        return self._sizes[name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}.parquet"))

    def csv(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Export a stored table to the folder `NAME.csv`.

        Uncompressed CSV is several times larger than Parquet, so the files are gzipped if the
        table's estimated size exceeds the `PLAIN_CSV_SETTING` threshold.
        """
        limit = int(
            self.spark.conf.get(PLAIN_CSV_SETTING, str(DEFAULT_PLAIN_CSV_BYTES))
        )
        write_csv(
            df, self.path(f"{name}.csv"), order_by, compress=estimated_bytes(df) > limit
        )

    def publish(
        self, name: str, df: DataFrame, without: Sequence[str] = (), **metrics: Column
    ) -> DataFrame:
        """Write `df` to Parquet and export that copy as CSV, so `df` is evaluated only once."""
        stored_df = self.table(name, df, without, **metrics)
        self.csv(name, stored_df)
        return stored_df

    def publish_blanked(
        self, name: str, df: DataFrame, without: Sequence[str] = (), **metrics: Column
    ) -> DataFrame:
        """Like `publish`, with one more copy, `NAME.blanked.parquet`, that has no null text."""
        stored_df = self.table(name, df, without, **metrics)
        path = self.path(name + _NULL_FILLED_SUFFIX)
        run_concurrently(
            self.spark,
            lambda: self.csv(name, stored_df),
            lambda: write_and_measure(
                fill_null_strings(stored_df), path, "overwrite", {}, **_ZSTD_OPTIONS
            ),
        )
        return stored_df

    def text(self, file_name: str, text: str) -> None:
        SharedPath(self.spark, self.path(file_name)).write_text(text)

    def report(self, name: str, **metrics: object) -> None:
        """Log `figures` and add them to `NAME.report.json`."""
        log.info("%s: %s", name, json.dumps(metrics))
        report = self._reports.setdefault(name, {})
        report.update(metrics)
        self.text(f"{name}.report.json", json.dumps(report, indent=2) + "\n")

    def figures(self, name: str) -> dict:
        """Return all metrics this instance has reported for `name`."""
        return dict(self._reports.get(name, {}))

    def withdraw(self, names: Iterable[str]) -> None:
        """Archive the named outputs in every format to prevent stale reads.

        They belong to an earlier run, so they are moved under `_withdrawn` instead of deleted.
        """
        folder = SharedPath(self.spark, self.folder)
        archive_dir = folder / f"_withdrawn/{time.time_ns()}"
        for name, suffix in product(names, _SUFFIXES):
            if (output := folder / (name + suffix)).exists():
                output.move_into(archive_dir)
                log.warning("%s%s: withdrawn to %s", name, suffix, archive_dir)
