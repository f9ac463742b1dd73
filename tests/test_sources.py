"""Tests for readers, writers and scratch storage. All file contents are synthetic."""

import csv
import io
import math
import random
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import FAST_SETTINGS, assert_same_rows, rows, table
from wattpanel.filesystem import COMPLETION_MARKER
from wattpanel.functions.text import MISSING_TOKENS
from wattpanel.operators.rows import greatest_per_key
from wattpanel.scratch import ScratchTable, shared_root
from wattpanel.sources import dta
from wattpanel.sources.csv import read_csv, read_csv_as_text, scan_csv, write_csv
from wattpanel.sources.sheets import cells_to_columns, parse_sheet_rows
from wattpanel.sources.versioned import VersionedTable

SPECIAL_CHAR_TEXT = st.text(' \t\r\n",\\#0aé\x00\N{GRINNING FACE}', max_size=6)


@FAST_SETTINGS
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=60)
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, values):
    values += [
        (None, None),
        ("NA", " NA"),
        ("a", "b"),
        ('\x00"', ""),
        ("007", "x\r\ny" * 50_000),
    ]
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv(table(spark, "a string, b string", *values), path, quote_all=True)
    expected = [
        tuple(None if v in MISSING_TOKENS else v for v in pair) for pair in values
    ]
    assert_same_rows(read_csv_as_text(spark, path), expected)


def test_csv_types_are_explicit_or_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "plants.csv"
    lines = (
        "Fips,Source 1,N,Name,Gap,Zip",
        '01001,1,7,"A ""B"", C",NA,01',
        "1003,2.5,n/a,1,,02",
    )
    path.write_text("\n".join(lines))
    df = read_csv(
        spark, str(path), types={1: "string", "zip": "string"}, fold_names=True
    )
    assert df.columns == ["fips", "source1", "n", "name", "gap", "zip"]
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes == ["string", "double", "bigint", "string", "double", "string"]
    assert rows(df) == [
        ("01001", 1.0, 7, 'A "B", C', None, "01"),
        ("1003", 2.5, None, "1", None, "02"),
    ]


def test_explicit_numeric_types_accept_formatted_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('year,mwh\n2010.0,"1,234.5"\n,7\n2010.5,x\n')
    df = read_csv(spark, str(tmp_path), types={"year": "int", "mwh": "double"})
    assert rows(df) == [(None, None), (None, 7.0), (2010, 1234.5)]


def test_multiline_csv_is_split_across_tasks(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    rng = random.Random(1)
    notes = [
        "x" + "".join(rng.choices('ab",\n\r', k=rng.randrange(30))) for _ in range(900)
    ]
    records = [(str(i), note) for i, note in enumerate(notes)]
    records.append(("900", "long\n" * 2000))
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "note"), *records])
        file.write('901,a 5" pipe\n902,after\n')
    df = read_csv_as_text(spark, str(tmp_path))
    assert rows(df) == sorted([*records, ("901", 'a 5" pipe'), ("902", "after")])
    assert len(df.inputFiles()) > 10


def test_ragged_records_are_quarantined_or_rejected_not_truncated(spark, tmp_path):
    (tmp_path / "a.csv").write_text("coal,gas\n1,500,2\n\n3,4\nend\n")
    scan = scan_csv(spark, str(tmp_path))
    assert rows(scan.rows) == [("3", "4")]
    assert rows(scan.ragged.drop("file")) == [(2, ["1", "500", "2"]), (5, ["end"])]
    with pytest.raises(PySparkException, match="Line 2 "):
        read_csv_as_text(spark, str(tmp_path)).collect()


def write_files(folder, texts) -> str:
    for i, text in enumerate(texts):
        (folder / f"{i}.csv").write_bytes(text.encode())
    return str(folder)


def test_materialized_lines_are_scanned_only_for_numbering_and_parsing(
    spark, tmp_path, files_read
):
    folder = write_files(tmp_path, ["a,b\r\n1,2\r\n", "a,b\r\n3,4\r\n"])
    assert rows(read_csv_as_text(spark, folder)) == [("1", "2"), ("3", "4")]
    assert max(map(files_read.count, files_read)) == 2


@pytest.mark.parametrize(
    ("texts", "names", "wanted"),
    [
        (
            ["a,b\n,\n\n,NA\na,b\n", "a,b", ""],
            ["a", "b"],
            [(None, None)] * 2 + [("a", "b")],
        ),
        (["a,b\n1,2\n", '"a",b\r\n1,2\r\n'], ["a", "b"], [("1", "2")] * 2),
        (['"a\nx",b\n1,2\n'] * 2, ["a\nx", "b"], [("1", "2")] * 2),
        (['\ufeff"é",\n"1\n2",3\n'], ["é", "_c1"], [("1\n2", "3")]),
    ],
)
def test_only_first_record_of_each_file_is_header(
    spark, tmp_path, texts, names, wanted
):
    df = read_csv_as_text(spark, write_files(tmp_path, texts))
    assert (df.columns, rows(df)) == (names, wanted)


@pytest.mark.parametrize(
    "texts",
    [
        ["a,b\n1,2\n", "b,a\n"],
        ["a,b\n1,2\n", "\na,b\n"],
        ['"a\nx",b\n', '"a\ny",b\n'],
        [""],
    ],
)
def test_rejects_files_without_common_header(spark, tmp_path, texts):
    with pytest.raises(ValueError, match="one header in common"):
        scan_csv(spark, write_files(tmp_path, texts))


def test_wide_csv_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, setting, capsys
):
    setting("spark.sql.adaptive.enabled", "false")
    header = ",".join(f"c{i}" for i in range(40))
    read_csv_as_text(spark, write_files(tmp_path, [header])).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_missing_tokens_become_null_except_in_ragged_records(spark, tmp_path):
    scan = scan_csv(spark, write_files(tmp_path, ['a,b\nNA,""\n"n/a", NA\nNA,,nan\n']))
    assert rows(scan.rows) == [(None, None), (None, " NA")]
    assert rows(scan.ragged.drop("file")) == [(4, ["NA", "", "nan"])]


def test_rejects_column_names_that_collide_after_normalization(spark, tmp_path):
    (tmp_path / "a.csv").write_text("plant name,PlantName\n1,2\n")
    with pytest.raises(ValueError, match="plantname"):
        read_csv(spark, str(tmp_path), fold_names=True)


@FAST_SETTINGS
@given(st.lists(st.lists(SPECIAL_CHAR_TEXT, max_size=4), min_size=30, max_size=30))
def test_parse_sheet_rows_round_trips_csv_writer_output(spark, grid):
    files = []
    for name, line_end, bom in (
        ("lf", "\n", ""),
        ("crlf", "\r\n", "\N{BYTE ORDER MARK}"),
    ):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows([["he\nading"], *grid])
        files.append((name, bom + buffer.getvalue()))
    df = parse_sheet_rows(
        table(spark, "file_name string, csv_text string", *files, ("none", ""))
    )
    lines = [(row_no, cells or [""]) for row_no, cells in enumerate(grid, 1)]
    assert rows(df) == [(name, *line) for name in ("crlf", "lf") for line in lines]


def test_cells_to_columns_pads_short_rows(spark):
    files = table(spark, "file_name string, csv_text string", ("f", "h\n01\n,b,c"))
    assert rows(cells_to_columns(parse_sheet_rows(files), 2)) == [
        ("f", 1, "01", None),
        ("f", 2, "", "b"),
    ]


def test_cells_to_columns_names_columns_beyond_z(spark):
    files = table(
        spark, "file_name string, csv_text string", ("f", "h\n" + "x," * 29 + "last")
    )
    row = cells_to_columns(parse_sheet_rows(files), 30).first()
    assert (len(row), row.cell_z, row.cell_ad) == (32, "x", "last")


def test_write_dta_preserves_values_and_overwrites_previous_export(
    spark, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    folder = tmp_path / "an export"
    valid_rows = [
        (" 007 ", 1, 0.1),
        ("é" * 3000, -5, -1.7e308),
        ("é" * 1500, 2147483620, 5e-324),
    ]
    coerced_rows = [
        (None, None, math.nan),
        ("", 2147483647, 1.7e308),
        (None, None, math.inf),
    ]
    df = table(spark, "name string, year int, mw double", *valid_rows, *coerced_rows)
    dta.write_dta(df.coalesce(1), str(folder), shard_bytes=1)
    row_counts = [
        (path.name, len(pd.read_stata(path))) for path in sorted(folder.glob("*.dta"))
    ]
    assert rows(dta.read_manifest(spark, str(folder))) == row_counts
    assert [n for _, n in row_counts] == [1, 1, 1, 1, 2]
    exported_df = dta.read_dta_export(spark, str(folder), dict(df.dtypes))
    assert rows(exported_df) == [("", None, None)] * 3 + sorted(valid_rows)

    dta.write_dta(df.limit(1).coalesce(1), str(folder))
    (shard,) = folder.glob("*.dta")
    assert rows(dta.read_manifest(spark, str(folder))) == [(shard.name, 1)]
    shard.write_bytes(shard.read_bytes()[:-20])
    with pytest.raises(PySparkException, match="cut short"):
        dta.read_dta_export(spark, str(folder), dict(df.dtypes)).collect()


def test_write_dta_uses_closest_type_preserving_numeric_precision(spark, tmp_path):
    row = (True, 2**40, 2**53 + 1, datetime(2020, 1, 2, 3, 4, 5, 678_999))
    df = table(spark, "flag boolean, n bigint, id bigint, at timestamp_ntz", row)
    dta.write_dta(df, str(tmp_path))
    (path,) = tmp_path.glob("*.dta")
    expected = (1, 2.0**40, "9007199254740993", datetime(2020, 1, 2, 3, 4, 5, 678_000))
    assert tuple(pd.read_stata(path).iloc[0]) == expected


def test_empty_table_writes_one_empty_dta_file(spark, tmp_path):
    types = dta.write_dta(
        table(spark, "name string, year int, at timestamp_ntz"), str(tmp_path)
    )
    (path,) = tmp_path.glob("*.dta")
    assert list(pd.read_stata(path).columns) == ["name", "year", "at"]
    assert rows(dta.read_manifest(spark, str(tmp_path))) == [(path.name, 0)]
    assert rows(dta.read_dta_export(spark, str(tmp_path), types)) == []


def open_versioned(spark, folder):
    return VersionedTable(
        spark,
        str(folder),
        "id int, mw int",
        lambda df: greatest_per_key(df, ["id"], ["mw"]),
    )


def test_upsert_writes_only_changes_and_is_ignored_until_committed(spark, tmp_path):
    versioned_table = open_versioned(spark, tmp_path)
    assert rows(versioned_table.read()) == []
    versioned_table.write(table(spark, "id int, mw int", *[(i, 1) for i in range(5)]))
    versioned_table.upsert(table(spark, "id int, mw int", (0, 2), (0, 3)))
    versioned_table.upsert(table(spark, "id int, mw int", (1, 99)))
    (tmp_path / "delta-2-2" / COMPLETION_MARKER).unlink()
    assert len(pd.read_parquet(tmp_path / "delta-1-1")) == 1
    assert [mw for _, mw in rows(open_versioned(spark, tmp_path).read())] == [
        3,
        1,
        1,
        1,
        1,
    ]


def test_compacts_deltas_and_expires_only_current_run_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wattpanel.sources.versioned.MAX_DELTAS", 2)
    open_versioned(spark, tmp_path).write(
        table(spark, "id int, mw int", (0, 0), (9, 9))
    )
    versioned_table = open_versioned(spark, tmp_path)
    for key in range(3):
        versioned_table.upsert(table(spark, "id int, mw int", (key, 5)))
        assert rows(versioned_table.read()) == [(i, 5) for i in range(key + 1)] + [
            (9, 9)
        ]
    versioned_table.expire(keep=0)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["base-0-0", "base-0-5"]
    assert [Path(path).name for path in versioned_table.superseded()] == ["base-0-0"]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_table = ScratchTable(spark.range(4), total=F.sum("id"))
    path = Path(str(scratch_table).removeprefix("file:"))
    assert path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (scratch_table.frame.count(), scratch_table.metrics) == (4, {"total": 6})
    scratch_table.discard()
    assert path.parent.exists() and not path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
