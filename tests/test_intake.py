"""Tests for file ingestion. The malformed files used here are synthetic."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    make_capacity_filing,
    read_report,
    rows,
    table,
    write_tables,
)
from wattpanel.functions.text import MISSING_TOKENS
from wattpanel.plans import intake
from wattpanel.plans.panels import county_year_panel
from wattpanel.plans.raw_import import import_raw_files
from wattpanel.sources.deliveries import RECORDS_PER_PART, profile_columns

BOM = "\N{BYTE ORDER MARK}"
HEADER = "facilid,utilid,year," + ",".join(f"capacity source {n}" for n in (1, 3, 4, 5))
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(text):
    cleaned = (text or "").replace(",", "").strip()
    return float(cleaned) if NUMBER.fullmatch(cleaned) else None


def parse_integer(text):
    value = None if "," in text else number(text)
    return int(value) if value is not None and value.is_integer() else None


@pytest.fixture(scope="module")
def deliveries(expected):
    """Parse each file with csv.reader into (file, columns, first missing column, status, records)."""
    parsed = []
    for file in expected("capacity_files").itertuples():
        buffer = io.StringIO(file.csv_text.removeprefix(BOM), newline="")
        header, *lines = [line for line in csv.reader(buffer) if line] or [[]]
        columns = [name.lower().replace(" ", "") for name in header]
        missing_column = next(
            (name for name in intake.REQUIRED_FIELDS if name not in columns), None
        )
        has_duplicates = len(set(columns)) < len(columns)
        errors = {
            "empty": not columns,
            "name_clash": has_duplicates,
            "missing_column": missing_column,
        }
        status = next(filter(errors.get, errors), "ok")
        records = [
            dict(zip(columns, line)) for line in lines if len(line) == len(columns)
        ]
        parsed.append(
            (file, columns, missing_column, status, records if status == "ok" else [])
        )
    return parsed


@pytest.mark.job("check_csv_headers")
def test_header_checks(result, deliveries):
    assert_same_rows(
        result, [(file.file_name, *checks) for file, *checks, _ in deliveries]
    )


@pytest.mark.job("infer_csv_types")
def test_inferred_types(result, deliveries):
    counts = defaultdict(Counter)
    for _, columns, _, status, records in deliveries:
        for name in columns if status == "ok" else []:
            counts[name]["files"] += 1
            for value in (record[name] for record in records):
                trimmed = value.strip(" ")
                integer_match = re.fullmatch(r"[+-]?[0-9]+", trimmed)
                kind = (
                    "integer"
                    if integer_match
                    else "decimal" if NUMBER.fullmatch(trimmed) else "text"
                )
                counts[name]["missing" if value in MISSING_TOKENS else kind] += 1
                counts[name]["zero"] += bool(re.fullmatch(r"[+-]?0[0-9]+", trimmed))
    metrics = ("files", "missing", "integer", "decimal", "text", "zero")
    expected_rows = [
        (name, *[count[metric] for metric in metrics]) for name, count in counts.items()
    ]
    assert_same_rows(result.drop(columns="inferred_type"), expected_rows)
    for row in result.itertuples():
        numeric_type = "bigint" if row.n_integer and not row.n_decimal else "double"
        assert row.inferred_type == ("string" if row.n_text else numeric_type)


@pytest.mark.job("upsert_capacity_files")
def test_upsert_matches_applying_changes_sequentially(result, deliveries, expected):
    initial = {
        (f.facilid, f.year): (f.mw_1, f.mw_3, f.mw_4, f.mw_5, f.filed_at, None, "kept")
        for f in expected("latest_capacity_filings").itertuples()
    }
    changes = []
    for file, *_, records in deliveries:
        for record in records:
            plant = parse_integer(record["facilid"])
            year = parse_integer(record["year"])
            values = [number(record[f"capacitysource{n}"]) for n in (1, 3, 4, 5)]
            sort_key = (
                file.received_at,
                file.file_name,
                [-np.inf if v is None else v for v in values],
            )
            if plant is not None and year is not None:
                changes.append((sort_key, (str(plant), year), values))
    current = dict(initial)
    for (received_at, file_name, _), key, values in sorted(
        changes, key=lambda change: change[0]
    ):
        if key not in initial or not received_at < initial[key][4]:
            current[key] = (
                *values,
                received_at,
                file_name,
                "updated" if key in initial else "inserted",
            )
    assert_same_rows(result, [(*key, *values) for key, values in current.items()])


def test_upsert_is_idempotent(spark, tmp_path):
    early = datetime(2021, 1, 1)
    late = datetime(2022, 1, 1)
    text = f"{HEADER}\n1,1,2020,5,,0,0\n2,1,2020,6,0,0,0\n3,1,2021,7,0,0,0\n"
    input_dir = write_tables(
        tmp_path / "data",
        plant_capacity=[
            make_capacity_filing("1", 2020, filed_at=early),
            make_capacity_filing("2", 2020, filed_at=late),
        ],
        capacity_files=[{"file_name": "a.csv", "received_at": early, "csv_text": text}],
    )
    for _ in range(2):
        assert rows(
            intake.upsert_capacity_files(spark, input_dir, str(tmp_path / "out"))
        ) == [
            ("1", 2020, 5.0, None, 0.0, 0.0, early, "a.csv", "updated"),
            ("2", 2020, 0.0, 0.0, 0.0, 0.0, late, None, "kept"),
            ("3", 2021, 7.0, 0.0, 0.0, 0.0, early, "a.csv", "inserted"),
        ]


def test_read_capacity_files_rejects_bad_files_and_quarantines_bad_records(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    files = {
        "a b%.csv": f'\n{HEADER},ZIP\n 012 , 7,2021.0,"1,234.5",NA,W,,00501\n\n1,2\nend of file',
        "crlf.csv": f'{BOM}"Plant Name",{HEADER}\r\n"A ""B"",\r\nC",x,"NA",3e9,1,2,3,4\r\n',
        "clash.csv": f"{HEADER},Year\n",
        "short.csv": "facilid,year\n1,2021\n",
        "header.csv": HEADER,
        "empty.csv": "",
    }
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    assert rows(intake.read_capacity_files(spark, str(input_dir), str(output_dir))) == [
        ("a b%.csv", "12", " 7", 2021, None, "00501", 1234.5, None, None, None),
        ("crlf.csv", None, None, None, 'A "B",\r\nC', None, 1.0, 2.0, 3.0, 4.0),
    ]
    assert rows(spark.read.parquet(str(output_dir / "rejected_files.parquet"))) == [
        ("clash.csv", "name_clash", None),
        ("empty.csv", "empty", "facilid"),
        ("short.csv", "missing_column", "utilid"),
    ]
    assert rows(
        spark.read.parquet(str(output_dir / "quarantined_records.parquet"))
    ) == [
        ("a b%.csv", 2, ["1", "2"]),
        ("a b%.csv", 3, ["end of file"]),
    ]


@pytest.mark.parametrize("extra", [0, 1])
def test_large_file_is_parsed_in_chunks_and_counted_once(spark, extra):
    n = 2 * RECORDS_PER_PART + extra
    text = "\n".join(
        [HEADER, *[f"{plant},1,2021,0,0,0,0" for plant in range(1, n)], "footer"]
    )
    parsed_df = intake.parse_deliveries(
        table(spark, "file_name string, csv_text string", ("f", text))
    )
    assert parsed_df.count() == 2 + extra
    accepted_rows = intake.accepted_records(parsed_df).collect()
    assert sorted(int(record.facilid) for record in accepted_rows) == list(range(1, n))
    assert rows(intake.quarantined_records(parsed_df)) == [("f", n, ["footer"])]
    assert set(rows(profile_columns(parsed_df).select("n_files", "n_integer"))) == {
        (1, n - 1)
    }


def test_read_score_files_loads_valid_files_and_reports_unreadable_files(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    scores = pd.DataFrame(
        {"play": np.int16([1, 2]), "valScoreW": [0.5, np.nan], "valScoreM": 2.0}
    )
    codes = {
        "double": [1000.5, np.nan],
        "int": np.int32([1000, -1]),
        "text": [" 1000\t", " "],
    }
    options = {
        "version": 118,
        "write_index": False,
        "value_labels": {"play": {1: "One", 2: "Two"}},
    }
    for name, fips in codes.items():
        scores.assign(fips=fips).to_stata(input_dir / name, **options)
    scores.assign(fips=1)[:0].to_stata(input_dir / "no rows", **options)
    scores.to_stata(input_dir / "no codes", **options)
    (input_dir / "cut").write_bytes((input_dir / "int").read_bytes()[:-40])
    (input_dir / "junk").write_bytes(b"not a table")
    (input_dir / "empty").touch()
    expected_per_file = (1, "01000", 1, 0.5, 2.0), (2, None, 2, None, 2.0)
    loaded_df = intake.read_score_files(spark, str(input_dir), str(output_dir))
    assert rows(loaded_df) == [
        (name, *row) for name in codes for row in expected_per_file
    ]
    unreadable_files = pd.read_parquet(
        output_dir / "unreadable_files.parquet"
    ).file_name
    assert sorted(unreadable_files) == ["cut", "empty", "junk", "no codes"]


def test_import_raw_files_produces_valid_panel_inputs(spark, tmp_path):
    header_rows = "A,B,C,D\n" + ",title,title\n" * 4
    csv_by_table = {
        "plant_capacity": f'{HEADER},Extra\n012,7,2010,"1,500",0,NA,2,3\n',
        "plant_generation": 'facilid,utilid,year,month,net_mwh\n12,7,2010.0,May,"1,234.5"\n'
        "12,7,2010,5,1,500\n",
        "plant_locations": "Plant_Code,Utility_ID,Plant_Name,Utility_Name,County,State,Longitude,"
        "Latitude\n12.0,7,A,B,Ash,North,-90.5,40\n",
        "state_sheet": header_rows + ",01,North,01\n",
        "county_sheet": header_rows + ",01001,01,001,ASH,01,001,001\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text)
    scores = pd.DataFrame(
        {"fips": [1001.0], "play": "Deep", "valScoreW": 3.0, "valScoreM": 4.0}
    )
    scores.to_stata(tmp_path / "shale_scores.dta")
    adjacency = pd.DataFrame({"county_fips": [1001], "neighbor_fips": 1003})
    adjacency.to_stata(tmp_path / "county_adjacency.dta")
    tables_dir = str(tmp_path / "tables")
    summary = rows(import_raw_files(spark, str(tmp_path), tables_dir))
    assert [row[1] for row in summary] == [1, 5, 1, 1, 1, 1, 5]
    assert "extra bigint" in summary[2][4] and summary[3][2:4] == (1, 1)
    expected_cast_failures = {"lost_year": 0, "lost_month": 1, "lost_net_mwh": 0}
    assert read_report(tables_dir, "plant_generation") == expected_cast_failures
    first_rows = {
        name: pd.read_parquet(f"{tables_dir}/{name}.parquet").iloc[0]
        for name, *_ in summary
    }
    assert (
        first_rows["plant_generation"].year,
        first_rows["plant_generation"].net_mwh,
    ) == (2010, 1234.5)
    assert (
        first_rows["shale_scores"].play,
        first_rows["county_adjacency"].neighbor_fips,
    ) == ("Deep", 1003)
    assert county_year_panel(spark, tables_dir).first()[:8] == (
        "01001",
        2010,
        1500,
        0,
        0,
        2,
        3,
        4,
    )


def test_read_sheet_exports_includes_hidden_csvs_and_skips_marker_files(
    spark, tmp_path
):
    for name in ("a.csv", "_b.csv", ".c.csv", "_SUCCESS"):
        (tmp_path / name).write_text("heading\n007,x\n")
    actual_rows = rows(intake.read_sheet_exports(spark, str(tmp_path)))
    assert actual_rows == [
        (name, 1, ["007", "x"]) for name in (".c.csv", "_b.csv", "a.csv")
    ]


def test_incremental_upsert_processes_only_new_file(spark, tmp_path):
    filings = [make_capacity_filing(str(plant), 2020) for plant in range(1, 20)]
    files, output_dir = [], tmp_path / "out"
    for plant in (1, 2):
        text = f"{HEADER}\n{plant},1,2020,5,0,0,0\n"
        files += [
            {
                "file_name": f"{plant}",
                "received_at": datetime(2022, 1, 1),
                "csv_text": text,
            }
        ]
        input_dir = write_tables(
            tmp_path / "data", plant_capacity=filings, capacity_files=files
        )
        current_df = intake.upsert_capacity_files(spark, input_dir, str(output_dir))
    assert rows(current_df.groupBy("action").count()) == [("kept", 17), ("updated", 2)]
    assert list(
        pd.read_parquet(output_dir / "current_capacity" / "delta-2-2").file_name
    ) == ["2"]
