"""Tests for study outputs, reports, failure handling and resumption, using synthetic data."""

import os
import shutil

import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    make_capacity_filing,
    make_county_row,
    get_query_plan,
    read_csv_folder,
    read_report,
    rows,
    make_sheet,
    table,
    write_tables,
)
from wattpanel import cli, scratch
from wattpanel.operators.columns import MissingColumnError
from wattpanel.operators.joins import DuplicateKeyError
from wattpanel.plans import audits, corrections, crosswalks, enrichment, panels
from wattpanel.plans.full_run import COMPLETION_MARKER, full_study_run
from wattpanel.plans.restart import study_from_stage_csv
from wattpanel.sources.files import dataset_signature
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

STATE = ("01", "North\t", "01")
INPUT_TABLES = {
    "state_sheet": make_sheet(STATE),
    "county_sheet": make_sheet(
        make_county_row("01001", "Ash"),
        make_county_row("01003", "ELM"),
        make_county_row("01005", "Oak"),
    ),
    "plant_locations": [
        {"plant_code": "1.0", "state": " north", "county": "ash\xa0"},
        {"plant_code": "2", "state": "North", "county": "Elm"},
        {"plant_code": " 02", "state": "North", "county": "Oak"},
        {"plant_code": "3", "state": "North", "county": "Ash County"},
        {"plant_code": "junk", "state": "North", "county": "Ash"},
    ],
    "plant_capacity": [
        make_capacity_filing("1", 2009, coal="1,000", wind="5", solar="NA"),
        make_capacity_filing("1", 2010, coal="900"),
        make_capacity_filing("1", 2010, coal="800"),
        make_capacity_filing("2", 2009, coal="10"),
        make_capacity_filing("2", 2010, coal="20"),
        make_capacity_filing("3", 2010),
        make_capacity_filing("4", 2010),
        make_capacity_filing("junk", 2010),
    ],
    "plant_generation": [
        {"facilid": "1", "net_mwh": float("nan")},
        {"facilid": "2", "net_mwh": 7.0},
        {"facilid": None},
    ],
    "shale_scores": [
        {"fips": "1001", "valscorew": 1.0, "valscorem": 4.0},
        {"fips": "01001 ", "valscorew": 2.0, "valscorem": float("nan")},
        {"fips": "1003.0", "valscorew": 9.0},
    ],
}
STAGE_ROWS = {
    "capacity_add_location": 10,
    "generation_add_location": 4,
    "state_crosswalk": 1,
    "county_crosswalk": 3,
    "capacity_add_fips": 10,
    "generation_add_fips": 4,
    "capacity_add_shale": 10,
    "county_year_panel": 6,
    "plant_analysis_rows": 7,
    "county_did_study": 3,
    "plant_did_study": 12,
    "published_results_table": 12,
}


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("country"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def out(spark, country, tmp_path_factory):
    folder = tmp_path_factory.mktemp("study")
    assert dict(full_study_run(spark, country, str(folder)).collect()) == STAGE_ROWS
    return folder


def finish_times(out):
    return {
        path.parent.stem: path.stat().st_mtime_ns
        for path in out.glob(f"*/{COMPLETION_MARKER}")
    }


def get_rerun_stages(out, previous_times):
    return [
        name
        for name, mtime in previous_times.items()
        if finish_times(out)[name] != mtime
    ]


def test_reports(out):
    assert read_report(out, "capacity_add_location") == {
        "missing_county_share": 0.2,
        "n_registered_plants": 3,
        "n_filing_plants": 4,
    }
    match_counts = {
        "capacity_add_fips": 7,
        "generation_add_fips": 3,
        "capacity_add_shale": 3,
    }
    for stage, n in match_counts.items():
        total = STAGE_ROWS[stage]
        assert read_report(out, stage) == {
            "n_matched": n,
            "n_rows": total,
            "match_rate": n / total,
        }
    assert (
        read_report(out, "county_did_study")["summary"][0]["coef_shale_post"]
        == 497.7298
    )


def test_plant_tables_are_scanned_only_for_one_count_and_joins(
    spark, country, files_read
):
    full_study_run(spark, country)
    tables = [os.path.basename(file) for file in files_read]
    # Exclude the one file listing per table that computes its signature; it reads no rows.
    scan_counts = {name: tables.count(f"{name}.parquet") - 1 for name in INPUT_TABLES}
    assert scan_counts["plant_capacity"] == scan_counts["plant_generation"] == 2
    assert scan_counts["plant_locations"] == 3


@pytest.mark.parametrize(
    ("ids", "n_plants", "n_rows"),
    [([], 0, 0), ([None, "junk", ""], 0, 3), (["1", "1", " 01", "2.0", None], 2, 11)],
)
def test_plant_counts_exclude_duplicate_and_invalid_ids(
    spark, tmp_path, ids, n_plants, n_rows
):
    input_dir = write_tables(
        tmp_path / "data",
        plant_generation=[{"facilid": plant} for plant in ids],
        plant_locations=[{"plant_code": plant} for plant in ids],
    )
    assert (
        enrichment.generation_add_location(spark, input_dir, str(tmp_path)).count()
        == n_rows
    )
    report = read_report(tmp_path, "generation_add_location")
    assert report["n_filing_plants"] == report["n_registered_plants"] == n_plants


def test_exports(out):
    panel = read_csv_folder(out / "county_year_panel.csv")
    assert list(panel.fips_5) == ["01001", "01001", "01003", "01003", "01005", "01005"]
    assert list(panel.year) == ["2009", "2010"] * 3
    assert pd.read_parquet(out / "capacity_add_shale.parquet").county.isna().any()
    for stage in ("generation_add_fips", "capacity_add_shale"):
        assert pd.read_parquet(out / f"{stage}.blanked.parquet").county.notna().all()
        assert len(read_csv_folder(out / f"{stage}.csv")) == STAGE_ROWS[stage]
    lines = (out / "published_results_table.txt").read_text().splitlines()
    assert lines[8] == "Observations\t7\t7\t6"


def test_missing_source_is_zero_in_panel_but_null_in_plant_rows(out):
    key_filter = "fips_5 == '01001' and year == 2009"
    assert (
        pd.read_parquet(out / "county_year_panel.parquet")
        .query(key_filter)
        .cap_re.item()
        == 5
    )
    assert (
        pd.read_parquet(out / "plant_analysis_rows.parquet")
        .query(key_filter)
        .cap_re.isna()
        .item()
    )


def test_resume_reruns_only_incomplete_stages(spark, country, out):
    previous_times = finish_times(out)
    (out / "generation_add_fips.parquet" / COMPLETION_MARKER).unlink()
    assert dict(full_study_run(spark, country, str(out)).collect()) == STAGE_ROWS
    assert get_rerun_stages(out, previous_times) == ["generation_add_fips"]


def list_output_stages(out):
    return {path.name.split(".")[0] for path in out.glob("[a-z]*")}


def test_validation_fails_fast_and_failed_rerun_leaves_no_stale_outputs(
    spark, tmp_path
):
    invalid_tables = INPUT_TABLES | {
        "state_sheet": make_sheet(STATE, ("09", "Unused", "09"), ("09", "Twice", "09"))
    }
    input_dir = write_tables(tmp_path / "data", **invalid_tables)
    out = tmp_path / "out"
    with pytest.raises(DuplicateKeyError):
        full_study_run(spark, input_dir, str(out))
    previous_times = finish_times(out)
    assert list_output_stages(out) == {"state_crosswalk", "county_crosswalk"}

    sheet_file = tmp_path / "data" / "state_sheet.parquet"
    states = pd.read_parquet(sheet_file, dtype_backend="pyarrow")
    states[:-2].to_parquet(sheet_file)
    assert dict(full_study_run(spark, input_dir, str(out)).collect()) == STAGE_ROWS
    assert get_rerun_stages(out, previous_times) == ["state_crosswalk"]

    states.to_parquet(sheet_file)
    with pytest.raises(DuplicateKeyError):
        full_study_run(spark, input_dir, str(out))
    assert list_output_stages(out) == set(list(STAGE_ROWS)[:4])
    assert len(list(out.glob("_withdrawn/*/published_results_table.txt"))) == 1


def test_signature_changes_when_part_file_is_rewritten_with_same_size(spark, tmp_path):
    part_file = tmp_path / "year=2010" / "part-0.parquet"
    part_file.parent.mkdir()
    part_file.write_bytes(b"before")
    os.utime(part_file, (1e9, 1e9))
    original_signature = dataset_signature(spark, str(tmp_path))
    assert dataset_signature(spark, str(tmp_path)) == original_signature
    part_file.write_bytes(b"after!")
    assert dataset_signature(spark, str(tmp_path)) != original_signature


def test_restart_from_manually_edited_export(spark, out, tmp_path):
    records = read_csv_folder(out / "capacity_add_shale.csv")
    records = records.assign(
        year=records.year + ".0",
        fips_5="99999",
        fips_state_county_5digit=records.fips_state_county_5digit.str.lstrip("0"),
    )
    records = records.iloc[:, ::-1].rename(
        columns=lambda name: name.replace("_", " ").upper()
    )
    records.to_csv(path := f"{tmp_path}/edited.csv", index=False)
    slopes = study_from_stage_csv(spark, "scored", path, f"{tmp_path}/again")
    expected = pd.read_parquet(out / "plant_did_study.parquet").query(
        "term == 'shale_post'"
    )
    columns = slopes.columns[2:]
    assert_same_rows(
        slopes.where("study = 'plant_did_study'").select(columns), expected[columns]
    )
    name = "county_year_panel.parquet"
    assert_same_rows(
        pd.read_parquet(tmp_path / "again" / name), pd.read_parquet(out / name)
    )

    records.drop(columns="CAPACITY SOURCE 3").to_csv(path, index=False)
    with pytest.raises(MissingColumnError, match="capacity_source_3"):
        study_from_stage_csv(spark, "scored", path, f"{tmp_path}/never")
    assert not (tmp_path / "never").exists()


def test_restart_from_located_stage_adds_fips_and_shale_scores(
    spark, country, out, tmp_path
):
    crosswalk_paths = [
        f"{out}/{name}.csv" for name in ("state_crosswalk", "county_crosswalk")
    ]
    records_path = f"{out}/capacity_add_location.csv"
    study_from_stage_csv(
        spark, "located", records_path, str(tmp_path), country, *crosswalk_paths
    )
    for stage in ("capacity_add_fips", "capacity_add_shale"):
        assert read_report(tmp_path, stage) == read_report(out, stage)
    results_file = "published_results_table.txt"
    assert (tmp_path / results_file).read_text() == (out / results_file).read_text()
    with pytest.raises(ValueError, match="state_csv"):
        study_from_stage_csv(spark, "located", records_path, data_dir=country)


def test_restart_from_csv_materializes_parsed_records_once(
    spark, country, tmp_path, monkeypatch
):
    sources = ",".join(f"capacity_source_{n}" for n in (1, 3, 4, 5))
    lines = [f"{code},2010,5,0,0,0\n" for code in ("1001", "901001", "")]
    path = tmp_path / "coded.csv"
    path.write_text(f"fips_state_county_5digit,year,{sources}\n" + "".join(lines))
    scratch_columns = set()
    original_write = scratch.write_and_measure

    def write_spy(df, *args):
        scratch_columns.update(df.columns)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "write_and_measure", write_spy)
    study_from_stage_csv(spark, "coded", str(path), str(tmp_path), country)
    assert "capacity_source_1" not in scratch_columns
    expected_report = {"n_matched": 1, "n_rows": 3, "match_rate": 1 / 3}
    assert read_report(tmp_path, "capacity_add_shale") == expected_report
    assert list(read_csv_folder(tmp_path / "county_year_panel.csv").fips_5) == [
        "01001",
        "901001",
    ]


def test_proposed_and_reviewed_corrections(spark, country, tmp_path):
    def run_repair(**options):
        repaired_df = corrections.repair_county_codes(spark, country, **options)
        return rows(
            repaired_df.groupBy("code_source", "fips_5", "shale_valscorew_sum").count()
        )

    exact = [
        ("exact", "01001", 3.0, 3),
        ("exact", "01003", 0.0, 2),
        ("exact", "01005", 0.0, 2),
    ]
    unmatched = ("none", None, 0.0, 2)
    assert run_repair(out_dir=f"{tmp_path}/out") == [
        *exact,
        ("name", "01001", 3.0, 1),
        unmatched,
    ]

    reviewed = tmp_path / "reviewed"
    shutil.copytree(
        tmp_path / "out/nearest_corrections.csv", reviewed / "nearest_corrections.csv"
    )
    corrections_csv = "state_clean,county_clean,suggested_fips\nnorth,Ash County,1003\n"
    (reviewed / "name_corrections.csv").write_text(corrections_csv)
    (reviewed / "score_corrections.csv").write_text(
        "fips_5,current_fips\n1003.0,1003\n"
    )
    exact[1] = ("exact", "01003", 9.0, 2)
    assert run_repair(reviewed_dir=str(reviewed)) == [
        *exact,
        ("name", "01003", 9.0, 1),
        unmatched,
    ]

    (reviewed / "name_corrections.csv").write_text(
        corrections_csv + "NORTH,ASH COUNTY,01005\n"
    )
    with pytest.raises(DuplicateKeyError):
        run_repair(out_dir=f"{tmp_path}/never", reviewed_dir=str(reviewed))
    assert not (tmp_path / "never").exists()


def test_output_tables_can_be_exported_as_dta(spark, tmp_path):
    Outputs(spark, str(tmp_path), dta=True).table(
        "codes", table(spark, "code string", ("007",))
    )
    (path,) = tmp_path.glob("codes.dta/*.dta")
    assert list(pd.read_stata(path).code) == ["007"]


def test_missing_columns_fail_before_write_and_extra_columns_pass_through(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "data", **INPUT_TABLES)
    out = tmp_path / "out"
    path = tmp_path / "data" / "plant_capacity.parquet"
    filings = pd.read_parquet(path, dtype_backend="pyarrow")
    filings.drop(columns="capacity_source_4").assign(**{"form no.": 7}).to_parquet(path)
    with pytest.raises(MissingColumnError, match="capacity_source_4"):
        panels.county_year_panel(spark, input_dir, str(out))
    assert not out.exists()
    assert enrichment.capacity_add_shale(spark, input_dir).first()["form no."] == 7


def test_header_rows_are_skipped_after_filtering_blank_and_total_rows(spark):
    grid = table(
        spark,
        "row_no bigint, cell_b string, cell_c string, cell_d string",
        (9, "03 ", "East", "04"),
        (1, "State codes", None, None),
        (2, " ", "", None),
        (3, None, "2007 edition", None),
        (4, "00", "All states", "00"),
        (5, "GOVS", None, "FIPS"),
        (6, "code", "Name", "code"),
        (7, None, "North", "01"),
    )
    assert rows(crosswalks.clean_state_sheet(grid)) == [
        (None, "North", "01"),
        ("03", "East", "04"),
    ]


def test_unmatched_and_conflicting_rows_are_quarantined(spark, country, tmp_path):
    audits.unmatched_fact_rows(spark, country, str(tmp_path))
    unmatched = read_csv_folder(tmp_path / "capacity_unmatched.csv")
    assert sorted(unmatched.reason) == ["bad_id", "no_location", "unknown_county"]
    assert "capacity_source_12" in unmatched.columns
    result_df = audits.validated_location_join(spark, country, str(tmp_path))
    assert rows(result_df.select("match_status")) == [
        ("both",),
        ("conflict",),
        ("left_only",),
    ]
    conflicts = pd.read_parquet(tmp_path / "conflicting_locations.parquet")
    assert sorted(conflicts.county) == ["Elm", "Oak"]


def test_panel_plan_prunes_columns_and_avoids_shuffling_filings(spark, data_dir):
    plan = get_query_plan(panels.load_panel(Tables(spark, data_dir)))
    for unexpected in (
        "SortMergeJoin",
        "Python",
        "capacity_source_2",
        "site_notes",
        "filed_at",
    ):
        assert unexpected not in plan
    assert any(
        "PushedFilters" in line and "IsNotNull(year)" in line
        for line in plan.splitlines()
    )


def test_jobs_return_materialized_results_without_recomputing_joins(spark, country):
    for job in (enrichment.generation_add_fips, enrichment.capacity_add_shale):
        assert "Join" not in get_query_plan(job(spark, country))


def test_command_line(spark, country, tmp_path, capsys):
    save_path = tmp_path / "saved"
    options = ["--data-dir", country, "--max-edits", "1", "--save", str(save_path)]
    cli.main(["suggest_county_matches", *options])
    assert "ASH COUNTY" in capsys.readouterr().out
    assert list(pd.read_parquet(save_path).suggested_fips) == ["01001"]
    assert "cluster_bootstrap" in cli.build_parser().format_help()
