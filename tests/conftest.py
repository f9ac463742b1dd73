"""Shared fixtures: a Spark session, a dirty copy of the test tables, and job results on it."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import TABLES, to_pandas, write_tables
from wattpanel.plans.sql import statement
from wattpanel.registry import all_jobs
from wattpanel.session import get_session

_UNCONSTRAINED = (
    "plant_generation",
    "plant_capacity",
    "plant_locations",
    "shale_scores",
    "county_adjacency",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test data is too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Copy the sf0.01 tables, shuffling the unconstrained ones and adding nulls and duplicates."""
    src_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    out_dir = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(src_dir / f"{name}.parquet")
        if name in _UNCONSTRAINED:
            n = table.num_rows
            columns = [
                pc.if_else(rng.random(n) < 0.005, None, values) for values in table
            ]
            row_indices = rng.permutation(
                np.append(np.arange(n), rng.integers(n, size=n // 50))
            )
            table = pa.table(columns, schema=table.schema).take(row_indices)
        pq.write_table(table, out_dir / f"{name}.parquet")
    return str(out_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def expected(duck):
    """Return a function that loads an input table or a named SQL query's result into pandas."""

    @cache
    def fetch(name):
        return duck.sql(
            f"FROM {name}" if name in TABLES else statement(name)
        ).to_arrow_table()

    return lambda name: fetch(name).to_pandas()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _parse_job_marker(mark) -> tuple[str, str]:
    """Return the job name and the input directory fixture name from a `job` marker."""
    return mark.args[0], mark.kwargs.get("tables", "data_dir")


def pytest_collection_modifyitems(items):
    """Run tests that wait on a background job last, so other tests overlap with the jobs."""
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request):
    """Run the jobs required by the selected tests in the background, in a separate session."""
    marks = [
        mark for item in request.session.items for mark in item.iter_markers("job")
    ]
    session = request.getfixturevalue("spark").newSession() if marks else None
    jobs, pool = all_jobs(), ThreadPoolExecutor(3)

    def run_job(name, input_dir):
        return to_pandas(jobs[name](session, input_dir))

    yield {
        (name, dir_fixture): pool.submit(
            run_job, name, request.getfixturevalue(dir_fixture)
        )
        for name, dir_fixture in dict.fromkeys(map(_parse_job_marker, marks))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs):
    """Return the result of the job named in the test's `job` marker as a pandas DataFrame."""
    return started_jobs[
        _parse_job_marker(request.node.get_closest_marker("job"))
    ].result()


@pytest.fixture
def setting(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def files_read(spark, monkeypatch) -> list[str]:
    """Record the input files of every DataFrame the test's session collects or writes to Parquet."""
    files = []

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def record_input_files(self, *args, **kwargs):
            if (df := get_df(self)).sparkSession is spark:
                files.extend(df.inputFiles())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_input_files)

    spy_on(type(spark.range(0)), "collect", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return files
