"""Tests that large outputs are stored compactly without losing rows. Plant data is synthetic."""

from itertools import groupby

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import make_county_row, rows, make_sheet, table, write_tables
from wattpanel.plans import enrichment
from wattpanel.sources.csv import read_csv_as_text
from wattpanel.sources.outputs import Outputs


@pytest.fixture(autouse=True)
def every_table_is_large(setting):
    setting("spark.wattpanel.plainCsvBytes", "0")


def get_compression_codecs(folder) -> set[str]:
    footers = map(pq.read_metadata, folder.glob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_large_output_is_compressed_and_round_trips(spark, tmp_path):
    records = [("007", 'two\nlines, "quoted"'), ("008", None), ("009", " é ")]
    notes_df = table(spark, "id string, note string", *records)
    Outputs(spark, str(tmp_path)).publish("notes", notes_df)
    assert {part.suffix for part in tmp_path.glob("notes.csv/part-*")} == {".gz"}
    assert get_compression_codecs(tmp_path / "notes.parquet") == {"ZSTD"}
    assert rows(read_csv_as_text(spark, f"{tmp_path}/notes.csv")) == records


@pytest.fixture
def filings_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        state_sheet=make_sheet(("01", "North", "01")),
        county_sheet=make_sheet(make_county_row("01001", "Ash")),
        plant_locations=[{"plant_code": "1", "state": "North", "county": "Ash"}],
        plant_generation=[
            {"facilid": str(n % 2), "net_mwh": float(n)} for n in range(2000)
        ],
    )


def test_generation_add_fips_compresses_null_filled_copy(spark, filings_dir, tmp_path):
    enrichment.generation_add_fips(spark, filings_dir, str(tmp_path))
    null_filled_path = tmp_path / "generation_add_fips.blanked.parquet"
    assert get_compression_codecs(null_filled_path) == {"ZSTD"}
    fips_codes = pd.read_parquet(null_filled_path).fips_state_county_5digit
    assert fips_codes.value_counts().to_dict() == {"": 1000, "01001": 1000}


def test_generation_add_location_compresses_csv_export(spark, filings_dir, tmp_path):
    enrichment.generation_add_location(spark, filings_dir, str(tmp_path))
    part_files = list(tmp_path.glob("generation_add_location.csv/part-*"))
    csv_df = pd.concat(map(pd.read_csv, part_files))
    assert sorted(csv_df.net_mwh) == list(range(2000))
    assert (
        sum(part.stat().st_size for part in part_files)
        < len(csv_df.to_csv(index=False)) / 3
    )


@pytest.mark.parametrize(
    "name",
    [
        "generation_add_location",
        "generation_add_fips",
        "capacity_add_location",
        "capacity_add_fips",
        "capacity_add_shale",
    ],
)
def test_output_is_clustered_by_plant_when_input_is_ordered_by_year(
    spark, tmp_path, name
):
    plant_years = [
        (str(plant), year) for year in range(2001, 2005) for plant in range(30)
    ]
    filings = [{"facilid": plant, "year": year} for plant, year in plant_years]
    input_dir = write_tables(
        tmp_path / "tables",
        plant_locations=[{"plant_code": str(plant)} for plant in range(25)],
        plant_generation=filings,
        plant_capacity=filings,
    )
    enriched_df = getattr(enrichment, name)(spark, input_dir, str(tmp_path))
    assert rows(enriched_df.select("facilid", "year")) == sorted(plant_years)
    csv_df = pd.concat(map(pd.read_csv, tmp_path.glob(f"{name}.csv/part-*")))
    for output_df in (pd.read_parquet(tmp_path / f"{name}.parquet"), csv_df):
        assert len(list(groupby(output_df.facilid))) == 30
