"""Tests for search, sampling, estimation and prediction jobs, using brute force or held-out data."""

import itertools
import math
import re
import shutil

import numpy as np
import pandas as pd
import pytest

from tests import brute_force as brute
from tests.helpers import assert_same_rows, read_report, to_pandas
from wattpanel.plans.filings import GENERATION_KEY
from wattpanel.plans.prediction import coal_cut_forecast, impute_generation


@pytest.mark.job("owner_networks")
def test_owner_networks(result, expected):
    edges = expected("filing_ids")[["facilid", "utilid"]].dropna().drop_duplicates()
    components = brute.components(
        (int(plant), owner) for plant, owner in edges.to_numpy()
    )
    expected_rows = []
    for plant in edges.facilid.unique():
        nodes = components[int(plant)]
        plants = [node for node in nodes if isinstance(node, int)]
        expected_rows.append(
            (plant, str(min(plants)), len(plants), len(nodes) - len(plants))
        )
    assert_same_rows(result, expected_rows)


@pytest.mark.job("drop_singletons")
def test_drop_singletons(result, expected):
    filings = expected("filing_ids").query("dataset == 'capacity'").dropna()
    remaining, dropped = filings, {}
    for iteration in itertools.count(1):
        is_singleton = ~remaining.duplicated(
            "facilid", keep=False
        ) | ~remaining.duplicated(["utilid", "year"], False)
        if not is_singleton.any():
            break
        dropped |= {
            tuple(row)[1:]: iteration for row in remaining[is_singleton].to_numpy()
        }
        remaining = remaining[~is_singleton]
    sizes = filings.groupby(["facilid", "utilid", "year"]).size()
    assert_same_rows(
        result, [(*k, n, k not in dropped, dropped.get(k)) for k, n in sizes.items()]
    )


@pytest.mark.job("impute_generation")
def test_imputation_beats_baseline_without_data_leakage(
    result, expected, spark, data_dir, tmp_path
):
    filings = expected("latest_generation_filings").eval("annual = month == 0")
    is_train = (filings.year < 2017) & filings.net_mwh.notna()
    assert_same_rows(
        result[[*GENERATION_KEY, "net_mwh"]], filings[~is_train].iloc[:, :6]
    )
    assert np.isfinite(result.predicted_mwh).all()
    means = (
        filings[is_train]
        .groupby(["source_code", "annual"])
        .net_mwh.mean()
        .rename("baseline")
    )
    test_df = result[result.row_role == "test"].eval("annual = month == 0")
    test_df = test_df.join(means, on=means.index.names)
    baseline_mae = (
        (test_df.net_mwh - test_df.baseline.fillna(filings.net_mwh[is_train].mean()))
        .abs()
        .mean()
    )
    assert (test_df.net_mwh - test_df.predicted_mwh).abs().mean() < 0.3 * baseline_mae

    perturbed_dir = shutil.copytree(data_dir, tmp_path / "data")
    raw_df = pd.read_parquet(
        perturbed_dir / "plant_generation.parquet", dtype_backend="pyarrow"
    )
    raw_df.loc[(raw_df.year >= 2017).fillna(False), "net_mwh"] *= 3
    raw_df.assign(fuel_mmbtu=1.0).to_parquet(perturbed_dir / "plant_generation.parquet")
    rerun_df = impute_generation(spark, str(perturbed_dir), str(tmp_path))
    assert_same_rows(rerun_df.drop("net_mwh"), result.drop(columns="net_mwh"))
    report = read_report(tmp_path, "imputed_generation")
    expected_mae = (3 * test_df.net_mwh - test_df.predicted_mwh).abs().mean()
    assert report["model_mean_absolute_error"] == pytest.approx(expected_mae)


def test_coal_cut_forecast_on_held_out_years(spark, data_dir, expected, tmp_path):
    forecast = to_pandas(coal_cut_forecast(spark, data_dir, str(tmp_path)))
    coal = expected("latest_capacity_filings")[["facilid", "year", "mw_1"]].dropna()
    year_pairs = coal.merge(coal.assign(year=coal.year - 1), on=["facilid", "year"])
    year_pairs = year_pairs.query("mw_1_x > 0 and year >= 2015").to_numpy()
    assert_same_rows(
        forecast.iloc[:, :4], [(*row[:3], row[3] < row[2]) for row in year_pairs]
    )
    positive_scores = forecast.risk[forecast.was_cut]
    negative_scores = forecast.risk[~forecast.was_cut]
    auc = (
        np.sign(positive_scores.to_numpy()[:, None] - negative_scores.to_numpy()).mean()
        + 1
    ) / 2
    assert read_report(tmp_path, "coal_cut_forecast")[
        "area_under_roc"
    ] == pytest.approx(auc)
    assert auc > 0.62 and abs(forecast.risk.mean() - forecast.was_cut.mean()) < 0.05
