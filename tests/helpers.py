"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
from contextlib import redirect_stdout
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattpanel.operators.small import create_summary_df

TABLES = (
    "plant_generation",
    "plant_capacity",
    "plant_locations",
    "capacity_files",
    "score_files",
    "state_sheet",
    "county_sheet",
    "shale_scores",
    "county_adjacency",
)
# Each Hypothesis example runs a Spark job, so use a few large examples and disable shrinking.
FAST_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Convert to pandas, rejecting NaN in Spark results because pandas would treat it as null."""
    if isinstance(df, pd.DataFrame):
        return df
    arrow_table = df.toArrow()
    for name, values in zip(arrow_table.column_names, arrow_table):
        assert not (
            pa.types.is_floating(values.type) and pc.any(values.is_nan()).as_py()
        ), name
    return arrow_table.to_pandas()


def table(spark, schema: str, *records: tuple) -> DataFrame:
    return create_summary_df(spark, records, schema)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def apply_column_function(spark, function, values, dtype="string") -> list:
    """Apply a column function to a list of values and return the results in input order."""
    df = create_summary_df(
        spark, enumerate(values), f"position int, value {dtype}"
    ).repartition(1)
    return [value for _, value in rows(df.select("position", function(col("value"))))]


def assert_same_rows(actual, expected, rel=1e-7, absolute=1e-9) -> None:
    """Assert that two DataFrames match, ignoring row order. `expected` may be a list of tuples."""
    actual = to_pandas(actual)
    if not isinstance(expected, list):
        expected = to_pandas(expected)
        assert list(actual.columns) == list(expected.columns)
        expected = expected.itertuples(index=False)
    actual_rows = _normalize_records(actual.itertuples(index=False))
    expected_rows = _normalize_records(expected)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            (
                math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def read_report(folder, name: str) -> dict:
    return json.loads((Path(folder) / f"{name}.report.json").read_text())


def read_csv_folder(folder) -> pd.DataFrame:
    """Read the part files of a CSV export in filename order, with all columns as strings."""
    parts = sorted(Path(folder).glob("*.csv"))
    return pd.concat(
        pd.read_csv(part, dtype=str, keep_default_na=False) for part in parts
    )


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all input tables to `folder`. Omitted columns are null and omitted tables are empty."""
    folder = Path(folder)
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        schema = pq.read_schema(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_sheet(*sheet_rows: tuple) -> list[dict]:
    """Build a sheet with the standard four title rows, then `sheet_rows` starting in column B."""
    sheet_rows = [("title", "title")] * 4 + list(sheet_rows)
    return [
        {
            "row_no": row_no,
            **{f"cell_{letter}": cell for letter, cell in zip("bcdefgh", row)},
        }
        for row_no, row in enumerate(sheet_rows, 1)
    ]


def make_county_row(code: str, name: str) -> tuple:
    """Build a county sheet row whose codes match across both code systems and both years."""
    return code, code[:2], code[2:], name, code[:2], code[2:], code[2:]


def make_capacity_filing(
    facilid, year, coal="0", gas="0", wind="0", solar="0", **overrides
) -> dict:
    sources = {
        f"capacity_source_{n}": mw
        for n, mw in zip((1, 3, 4, 5), (coal, gas, wind, solar))
    }
    return {"facilid": facilid, "utilid": "1", "year": year, **sources, **overrides}


def _normalize_records(records) -> list[tuple]:
    def normalize_value(value):
        if isinstance(value, (np.ndarray, list, tuple)):
            return tuple(map(normalize_value, value))
        if isinstance(value, str):
            return value
        if pd.isna(value):
            return None
        return (
            float(value)
            if isinstance(value, (int, float, np.number, np.bool_))
            else value
        )

    return sorted(
        (tuple(map(normalize_value, record)) for record in records), key=_sort_key
    )


def _sort_key(record: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in record
    ]
