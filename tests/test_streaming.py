"""Test that streaming jobs match batch results, even when a restart replays a micro-batch."""

from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    make_county_row,
    rows,
    make_sheet,
    write_tables,
)
from wattpanel import scratch
from wattpanel.operators.joins import BROADCAST_SETTING, DuplicateKeyError
from wattpanel.plans import intake
from wattpanel.sources.tables import Tables
from wattpanel.streaming import deliveries, filings


@pytest.fixture
def replay(spark, tmp_path):
    """Stream a table as three files, deleting the second batch's commit to force a replay."""
    landing = tmp_path / "landing"
    out = tmp_path / "out"
    landing.mkdir()

    def run(job, source, *job_args):
        table = pq.read_table(source)
        chunk_size = table.num_rows // 3 + 1
        for i in range(3):
            if i == 2:
                job(spark, *job_args, str(landing), str(out), files_per_batch=1)
                (commits_dir,) = out.glob("*.progress/commits")
                for name in ("1", ".1.crc"):
                    (commits_dir / name).unlink()
            pq.write_table(
                table.slice(i * chunk_size, chunk_size), landing / f"{i}.parquet"
            )
        return job(spark, *job_args, str(landing), str(out), files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("plants", "limit"),
    [(["1", " 01", None], "1000000"), (["1", " 01", None], "0"), ([], "1000000")],
)
def test_location_lookup_is_materialized_once(
    spark, setting, monkeypatch, tmp_path, plants, limit
):
    setting(BROADCAST_SETTING, limit)
    input_dir = write_tables(
        tmp_path / "data",
        state_sheet=make_sheet(("01", "North", "01")),
        county_sheet=make_sheet(make_county_row("01001", "Ash")),
        plant_locations=[
            {"plant_code": p, "state": "North", "county": "Ash"} for p in plants
        ],
        plant_generation=[
            {"facilid": plant} for plant in ("1", "1", "2", "junk", None)
        ],
    )
    Tables(spark, input_dir).generation.write.parquet(landing := f"{tmp_path}/landing")
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tmp_path}/scratch")
    enriched_df = filings.stream_enrich_generation(
        spark, input_dir, landing, f"{tmp_path}/out"
    )
    plant_1_rows = [("1", "01001")] * 4 if plants else [("1", None)] * 2
    expected_rows = [(None, None), (None, None), *plant_1_rows, ("2", None)]
    assert (
        rows(enriched_df.select("facilid", "fips_state_county_5digit")) == expected_rows
    )
    assert (
        sum(
            "plant_code" in pd.read_parquet(path) for path in tmp_path.glob("scratch/*")
        )
        == 1
    )


def test_generation_upsert_keeps_latest_filings(replay, data_dir, expected, tmp_path):
    result_df = replay(
        filings.stream_upsert_generation, f"{data_dir}/plant_generation.parquet"
    )
    latest = expected("latest_generation_filings")
    assert_same_rows(result_df, latest.drop(columns="n_filings"))
    quarantined = pd.read_parquet(tmp_path / "out" / "quarantined_generation")
    assert (
        len(quarantined) == len(expected("plant_generation")) - latest.n_filings.sum()
    )


def test_match_monitor_counts_each_filing_exactly_once(
    replay, spark, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", "11")
    march = datetime(2020, 3, 31, 23, 59)
    location = {"state": "North", "county": "Ash"}
    events = [("1", march), ("2", march), ("x", None), ("1", march), ("3", march)]
    input_dir = write_tables(
        tmp_path / "data",
        state_sheet=make_sheet(("01", "North", "01")),
        county_sheet=make_sheet(
            make_county_row("01001", "Ash"), make_county_row("01003", "Ash")
        ),
        plant_locations=[
            {"plant_code": "1", **location},
            {"plant_code": "1"},
            {"plant_code": "2"},
        ],
        plant_generation=[
            {"facilid": plant, "filed_at": filed_at} for plant, filed_at in events
        ],
    )
    counts = replay(
        filings.stream_match_monitor, f"{input_dir}/plant_generation.parquet", input_dir
    )
    assert rows(counts) == [
        (None, 1, 1, 0, 0, 0.0),
        (date(2020, 3, 1), 4, 0, 3, 2, 0.5),
    ]
    assert len(list(tmp_path.glob("out/*.progress/state/0/[0-9]*"))) == 11
    stream_dirs = f"{tmp_path}/landing", f"{tmp_path}/two"
    filings.stream_match_monitor(spark, input_dir, *stream_dirs, state_partitions=2)
    assert len(list(tmp_path.glob("two/*.progress/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "11"


def test_duplicate_state_key_fails_before_stream_starts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", state_sheet=make_sheet(*[("01", "North", "01")] * 2)
    )
    (tmp_path / "landing").mkdir()
    with pytest.raises(DuplicateKeyError):
        filings.stream_enrich_generation(
            spark, input_dir, f"{tmp_path}/landing", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_file_intake_matches_batch_results(replay, spark, data_dir, tmp_path):
    log_df = replay(
        deliveries.stream_capacity_file_intake, f"{data_dir}/capacity_files.parquet"
    )
    parsed_df = intake.parse_deliveries(Tables(spark, data_dir).capacity_files)
    assert_same_rows(
        log_df.select(log_df.columns[:3]), parsed_df.select(log_df.columns[:3])
    )
    expected_outputs = {
        "n_loaded": ("capacity_records", intake.accepted_records(parsed_df)),
        "n_quarantined": ("quarantined_records", intake.quarantined_records(parsed_df)),
    }
    for count_col, (name, expected_df) in expected_outputs.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/{name}").drop("batch"), expected_df
        )
        logged_counts = log_df.where(f"{count_col} > 0").select("file_name", count_col)
        assert rows(logged_counts) == rows(expected_df.groupBy("file_name").count())


def test_folder_intake_ingests_each_new_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "none.csv").touch()
    for name in ("_a.csv", "b.csv", "c.csv"):
        (landing / name).write_text(
            ",".join(intake.REQUIRED_FIELDS) + "\n1,1,2021,1,2,3,4\nend\n"
        )
        log_df = deliveries.stream_capacity_folder_intake(
            spark, str(landing), f"{tmp_path}/out"
        )
    loaded = [(name, "ok", 1, 1) for name in ("_a.csv", "b.csv", "c.csv")]
    assert rows(log_df.drop("received_at")) == [*loaded, ("none.csv", "empty", 0, 0)]
    assert spark.read.parquet(f"{tmp_path}/out/capacity_records").count() == 3
