"""Tests for the estimators on small unbalanced panels, including degenerate cases."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring

from tests import brute_force as brute
from tests.helpers import assert_same_rows, get_query_plan, rows, table, to_pandas
from wattpanel.estimation.cells import collapse_to_cells
from wattpanel.estimation.dyadic import dyadic_regression
from wattpanel.estimation.effects import fixed_effects
from wattpanel.estimation.heterogeneity import calibration, cross_fitted_effects
from wattpanel.estimation.jackknife import (
    leave_one_group_out_estimates,
    leave_one_unit_out_slopes,
)
from wattpanel.estimation.logistic import area_under_roc, fit_logistic
from wattpanel.estimation.model import fe_ols
from wattpanel.estimation.ols import ABSORB, CLUSTERS_ONLY, Fit, two_way_regression
from wattpanel.estimation.poisson import poisson_regression
from wattpanel.estimation.resampling import bootstrap_slopes, permutation_slopes
from wattpanel.estimation.singletons import find_singletons, without_singletons
from wattpanel.estimation.synthetic import fit_synthetic_controls
from wattpanel.estimation.tables import results_table, format_table_as_tsv, term_summary
from wattpanel.plans.dynamics import yearly_regression

# Maps each county to its score and outcomes for 2008-2011. The last county is a singleton.
SMALL_PANEL = {
    "01001": (0, [10, 11, 13, 12]),
    "01003": (1, [20, 19, 25, 27]),
    "42015": (3, [5, None, 14, 15]),
    "48439": (7, [30, 33, 41, None]),
    "54051": (0, [None, 8, 7, 10]),
    "56005": (2, [None, None, None, 50]),
}
TERMS = ["shale_post", "shale_index", "post"]


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


@pytest.fixture(scope="module")
def small():
    records = [
        (county, year, math.log1p(score), int(year >= 2010), float(y))
        for county, (score, values) in SMALL_PANEL.items()
        for year, y in enumerate(values, 2008)
        if y is not None
    ]
    pdf = pd.DataFrame(records, columns=["fips_5", "year", "shale_index", "post", "y"])
    return pdf.assign(shale_post=pdf.shale_index * pdf.post)


@pytest.fixture(scope="module")
def small_regression(spark, small):
    cells = collapse_to_cells(to_spark(spark, small), ["y"], "fips_5", "year", TERMS)
    return two_way_regression(cells, ["shale_post"])


@pytest.mark.parametrize(
    ("convention", "wanted"),
    [
        ("dummy", (4.314670, 1.060651, 4.067945, 0.000047, False, 18, 6, 0.995527)),
        ("absorb", (4.314670, 0.742604, 5.810188, 0.004367, False, 17, 5, 0.992902)),
    ],
)
def test_fe_ols_matches_known_estimates(spark, small, convention, wanted):
    estimates = fe_ols(
        to_spark(spark, small), ["y"], TERMS, "fips_5", "year", convention=convention
    )
    by_term = {row.term: row[2:] for row in estimates.collect()}
    assert by_term["shale_post"] == pytest.approx(wanted, abs=1e-6)
    assert (
        by_term["shale_index"][:5]
        == by_term["post"][:5]
        == (None, None, None, None, True)
    )
    if convention == "absorb":
        assert by_term["constant"][:2] == pytest.approx((16.063747, 0.272506), abs=1e-6)


def test_row_level_regressors_and_coarse_clusters_match_dense_least_squares(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(400, 3)), columns=["x 1", "x.2", "y"])
    pdf = pdf.assign(county=rng.integers(24, size=400), year=rng.integers(6, size=400))
    pdf = pdf.assign(state=pdf.county // 4, both=pdf["x 1"] - 2 * pdf["x.2"])
    pdf.loc[:9, "y"], pdf.loc[10:14, "x.2"] = np.nan, np.inf
    df = to_spark(spark, pdf).repartition(5)
    estimates = fe_ols(
        df, ["y"], ["x 1", "x.2", "both"], "county", "year", cluster="state"
    )

    sample = pdf[15:]
    dummies = brute.dummies(sample.county), brute.dummies(sample.year)[:, 1:]
    design = np.hstack([sample[["x 1", "x.2"]], *dummies])
    coef = np.linalg.lstsq(design, sample.y)[0]
    influence = np.linalg.pinv(design)[:2] * (sample.y - design @ coef).to_numpy()
    variance = np.square(influence @ brute.dummies(sample.state)).sum(axis=1)
    se = np.sqrt(variance * 6 / 5 * 384 / (385 - 8))
    assert_same_rows(
        estimates.where("term != 'constant'").select(
            "term", "coef", "se", "n_clusters"
        ),
        [
            ("x 1", coef[0], se[0], 6),
            ("x.2", coef[1], se[1], 6),
            ("both", None, None, 6),
        ],
    )
    with pytest.raises(ValueError, match="several clusters"):
        fe_ols(df, ["y"], ["x 1"], "state", "year", cluster="county")


def test_fixed_effects_only_model_reports_sample_statistics(spark, small):
    df = to_spark(spark, small)
    estimates = fe_ols(df, ["y"], [], "fips_5", "year")
    fit = brute.fit(brute.sample(small, "y"), "y")
    expected_r2 = 1 - fit.y.var() / fit.rows.y.var(ddof=0)
    assert_same_rows(
        estimates.select("n_obs", "n_clusters", "r2"), [(17, 5, expected_r2)]
    )
    with pytest.raises(TypeError, match="integers"):
        fe_ols(df, ["y"], [], "year", "fips_5")


def test_degenerate_outcomes_are_fitted_independently(spark, small):
    effects = small.fips_5.astype(float) / 7 + small.year / 3
    outcomes = {
        "shifted": small.y + effects,
        "perfect": 2.5 * small.shale_post + effects,
        "effects_only": effects,
        "constant": 0.1,
        "before_only": small.y.where(small.post == 0),
        "one_county": small.y.where(small.fips_5 == "01003"),
        "absent": np.nan,
    }
    df = to_spark(spark, small.assign(**outcomes))
    estimates = fe_ols(df, list(outcomes), ["shale_post"], "fips_5", "year")
    estimates = estimates.where("term != 'constant'")
    assert_same_rows(
        estimates.selectExpr(
            "outcome", "coef", "se", "pval", "omitted", "n_obs", "r2 IS NULL"
        ),
        [
            ("shifted", 4.314670, 0.742604, 0.004367, False, 17, False),
            ("perfect", 2.5, 0, None, False, 17, False),
            ("effects_only", 0, 0, None, False, 17, False),
            ("constant", 0, 0, None, False, 17, True),
            ("before_only", None, None, None, True, 6, False),
            ("one_county", None, None, None, True, 0, True),
            ("absent", None, None, None, True, 0, True),
        ],
        absolute=1e-6,
    )


def test_last_yearly_term_is_omitted_when_base_year_is_missing(spark, small):
    sample = brute.sample(small[small.year != 2009], "y")
    cells = collapse_to_cells(to_spark(spark, sample), ["y"], "fips_5", "year", TERMS)
    regression, years = yearly_regression(cells)
    fit = regression.fits["y",]
    assert [years[term] for term in fit.kept] == [2008, 2010]
    terms = {
        f"in_{year}": sample.shale_index * (sample.year == year)
        for year in (2008, 2010)
    }
    expected = brute.fit(sample.assign(**terms), "y", list(terms))
    assert fit.coef == pytest.approx(expected.coef)
    assert ABSORB.covariance(fit) == pytest.approx(expected.covariance(k=5))


def test_joint_test_requires_nonsingular_covariance_and_enough_clusters():
    fit = Fit(
        ("a", "b"), ("a", "b"), np.array([1.0, 3.0]), np.eye(2), n_obs=9, n_clusters=3
    )
    assert CLUSTERS_ONLY.joint_test(fit, ["a", "b"]) == pytest.approx(5 / 1.5)
    assert CLUSTERS_ONLY.joint_test(fit, []) is None
    for degenerate_fit in (
        replace(fit, sandwich=np.ones((2, 2))),
        replace(fit, n_clusters=2),
    ):
        assert CLUSTERS_ONLY.joint_test(degenerate_fit, ["a", "b"]) is None


def test_singletons_are_dropped_iteratively(spark):
    core = [(1, 1), (1, 2), (2, 1), (2, 2), (7, 7), (7, 7)]
    chain = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4)]
    df = table(
        spark,
        "a int, b int, y double",
        *[(*keys, 1.0) for keys in core + chain + [(9, 9)]],
    )
    retained_cells = without_singletons(collapse_to_cells(df, ["y"], "a", "b")).frame
    assert rows(retained_cells.select("unit", "period")) == sorted(set(core))
    singletons = find_singletons(df.groupBy("a", "b").count(), [["a"], ["b"]], "count")
    assert rows(singletons) == [(*keys, 5 - i) for i, keys in enumerate(chain)] + [
        (9, 9, 1)
    ]


def brute_force_singletons(pairs):
    singletons, remaining = [], pd.DataFrame(pairs, columns=["a", "b"])
    for iteration in itertools.count(1):
        is_singleton = ~remaining.a.duplicated(keep=False) | ~remaining.b.duplicated(
            keep=False
        )
        if not is_singleton.any():
            return sorted(singletons)
        singletons += [
            (a, b, iteration) for a, b in remaining[is_singleton].to_numpy().tolist()
        ]
        remaining = remaining[~is_singleton]


def test_long_singleton_chain_is_pruned_in_single_pass(spark):
    pairs = [(0, 0), (0, 0), *[((i + 1) // 2, i // 2) for i in range(1, 401)]]
    counts = table(spark, "a int, b int", *pairs).groupBy("a", "b").count()
    singletons = find_singletons(counts, [["a"], ["b"]], "count")
    assert rows(singletons) == brute_force_singletons(pairs)
    assert rows(singletons)[0] == (1, 0, 400) and "Union" not in get_query_plan(
        singletons
    )


def test_singleton_pruning_across_blocks_preserves_iteration_numbers(spark):
    pairs = list(
        map(tuple, np.random.default_rng(4).integers(40, size=(70, 2)).tolist())
    )
    counts = table(spark, "a int, b int", *pairs).groupBy("a", "b").count()
    singletons = find_singletons(counts, [["a"], ["b"]], "count", rows_per_block=25)
    assert rows(singletons) == brute_force_singletons(pairs)


def test_many_singleton_years_do_not_change_estimates(spark, small):
    singletons = small.dropna(subset="y").sample(1000, replace=True, random_state=0)
    augmented = pd.concat([small, singletons.assign(year=range(3000, 4000))])
    tables = [to_spark(spark, pdf) for pdf in (small, augmented)]
    fits = [fe_ols(df, ["y"], ["shale_post"], "fips_5", "year") for df in tables]
    assert_same_rows(*fits)


def test_many_periods_match_dense_least_squares(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        itertools.product(range(8), range(500)), columns=["fips_5", "year"]
    )
    pdf = pdf.assign(shale_post=rng.normal(size=4000), y=rng.normal(size=4000))
    pdf = brute.sample(pdf.sample(3000, random_state=1), "y")
    estimates = fe_ols(to_spark(spark, pdf), ["y"], ["shale_post"], "fips_5", "year")
    slope = estimates.where("term = 'shale_post'").select(
        "coef", "se", "pval", "n_obs", "n_clusters"
    )
    assert_same_rows(slope, [brute.fit(pdf, "y").absorbed()])


def test_fixed_effects_are_normalized_per_connected_component(spark):
    units = {"a": 10.0, "b": 20.0, "c": 1.0, "d": 2.0}
    periods = {1: 0.0, 2: 3.0, 5: 0.0, 6: -4.0}
    keys = [*itertools.product("ab", (1, 2)), *itertools.product("cd", (5, 6))]
    records = [(u, t, 0.0, units[u] + periods[t]) for u, t in keys]
    df = table(spark, "u string, t int, x double, y double", *records)
    cells = collapse_to_cells(df, ["y"], "u", "t", ["x"])
    effects = fixed_effects(two_way_regression(cells, ["x"]))
    expected = [(str(level), effect) for level, effect in (units | periods).items()]
    assert_same_rows(effects.select("level", "effect"), expected)


def test_poisson_recovers_exact_rate_and_reports_nonconvergence_on_separation(
    spark, small
):
    exact = (
        np.exp(0.4 * small.shale_post + small.year % 3)
        * (small.fips_5 != "54051")
        * 1e6
    )
    df = to_spark(
        spark, small.assign(exact=exact, separated=small.y * (small.shale_post == 0))
    )
    cells = collapse_to_cells(
        df, ["exact", "separated"], "fips_5", "year", ["shale_post"]
    )
    regression, converged = poisson_regression(cells, "shale_post", max_steps=8)
    assert converged == {("exact",): True, ("separated",): False}
    fit = regression.fits["exact",]
    assert (fit.coef[0], fit.n_obs, fit.n_clusters) == (pytest.approx(0.4), 15, 5)


def test_bootstrap_draws_match_refits_on_resampled_units(
    small, small_regression, setting
):
    sample = brute.sample(small, "y")
    county_idx = pd.factorize(sample.fips_5)[0]
    expected = []
    for resample in itertools.combinations_with_replacement(range(5), 5):
        weights = np.bincount(resample, minlength=5)[county_idx]
        if sample.shale_index[weights > 0].nunique() > 1:
            n_orderings = 120 // math.prod(map(math.factorial, np.bincount(resample)))
            refit = brute.fit(sample[weights > 0], "y", weights=weights[weights > 0])
            expected += [refit.coef[0]] * n_orderings
    draws = to_pandas(bootstrap_slopes(small_regression, 999, cells_per_block=6))
    assert 970 < len(draws) < 999
    assert np.abs(draws.slope.to_numpy()[:, None] - expected).min(axis=1).max() < 1e-8
    for cutoff in np.quantile(expected, [0.1, 0.5, 0.9]) + 1e-8:
        assert np.mean(draws.slope < cutoff) == pytest.approx(
            np.mean(expected < cutoff), abs=0.05
        )
    setting("spark.sql.shuffle.partitions", "3")
    assert_same_rows(bootstrap_slopes(small_regression, 999, cells_per_block=6), draws)


def test_permutation_draws_are_uniformly_distributed(small, small_regression):
    sample = brute.sample(small, "y")
    county_idx = pd.factorize(sample.fips_5)[0]
    expected = [
        brute.fit(
            sample.assign(shale_post=np.array(perm)[county_idx] * sample.post), "y"
        ).coef[0]
        for perm in set(
            itertools.permutations(sample.shale_index.groupby(county_idx).first())
        )
    ]
    draws = to_pandas(permutation_slopes(small_regression, "shale_index", "post", 1200))
    distance = np.abs(draws.slope.to_numpy()[:, None] - expected)
    assert sorted(draws.draw) == list(range(1200)) and distance.min(axis=1).max() < 1e-8
    counts = np.bincount(distance.argmin(axis=1), minlength=60)
    assert np.square(counts - 20).sum() / 20 < 100


def test_jackknife_slopes_match_leave_one_out_refits(small, small_regression):
    sample = brute.sample(small, "y")
    expected = [
        ("y", county, brute.fit(sample[sample.fips_5 != county], "y").coef[0])
        for county in sample.fips_5.unique()
    ]
    assert_same_rows(
        leave_one_unit_out_slopes(small_regression, cells_per_block=6), expected
    )


def test_leave_one_group_out_drops_resulting_singletons(spark):
    rng = np.random.default_rng(6)
    cells = [
        *itertools.product(["a1", "a2", "b1", "b2", "c1", "c2"], range(4)),
        ("a1", 9),
    ]
    pdf = pd.DataFrame([*cells, ("b3", 9), ("b3", 0)], columns=["fips_5", "year"])
    pdf = pdf.assign(shale_post=rng.normal(size=27), y=rng.normal(size=27))
    cells = collapse_to_cells(
        to_spark(spark, pdf), ["y"], "fips_5", "year", ["shale_post"]
    )
    regression = two_way_regression(cells, ["shale_post"])
    refits = leave_one_group_out_estimates(
        regression, substring("unit", 1, 1), cells_per_block=9
    )
    samples = {
        group: brute.sample(pdf[pdf.fips_5.str[0] != group], "y") for group in "abc"
    }
    assert [len(sample) for sample in samples.values()] == [16, 16, 19]
    assert_same_rows(
        refits.select("left_out", "coef", "se", "pval", "n_obs", "n_clusters"),
        [
            (group, *brute.fit(sample, "y").absorbed())
            for group, sample in samples.items()
        ],
    )


def test_dyadic_standard_error_is_null_when_all_pairs_share_a_unit(spark):
    star_graph = [
        ("a", b, x, y * x) for b, y in (("b", 1.0), ("c", 3.0)) for x in (0.0, 1.0)
    ]
    df = table(
        spark,
        "a string, b string, x double, y double",
        *star_graph,
        ("d", "e", 1.0, 9.0),
    )
    assert rows(dyadic_regression(df, ["y"], "x")) == [("y", 2.0, None, 2, 4)]
    assert rows(dyadic_regression(df.limit(0), ["y"], "x")) == [("y", None, None, 0, 0)]


def test_logistic_fit_stays_finite_on_separable_data(spark):
    df = table(
        spark, "hit boolean, x double", *[(x > 0, x) for x in (-30.0, -1.0, 1.0, 30.0)]
    )
    probs = [prob for _, prob in rows(df.select("x", fit_logistic(df, "hit", ["x"])))]
    assert 0 < probs[0] < probs[1] < 0.5 and sum(probs) == pytest.approx(2)
    assert fit_logistic(df.where("hit"), "hit", ["x"]) is None


def test_area_under_roc_counts_ties_as_half(spark):
    cases = (False, 0.1), (False, 0.5), (True, 0.5), (True, 0.9)
    df = table(spark, "hit boolean, risk double", *cases)
    assert area_under_roc(df, "hit", "risk") == 0.875


@pytest.mark.parametrize("units_per_block", [8, 100])
def test_synthetic_control_weights_are_optimal(spark, units_per_block):
    rng = np.random.default_rng(4)
    donor_paths = np.vstack([rng.normal(size=(14, 4)), np.zeros((2, 4))])
    target_paths = np.vstack(
        [rng.normal(size=(4, 4)) * 2, donor_paths[:3].mean(axis=0), donor_paths[5]]
    )
    unit_ids = [f"{i:02d}" for i in range(len(donor_paths))]
    donors, targets = (
        table(spark, "unit string, path array<double>", *zip(unit_ids, paths))
        for paths in (donor_paths.tolist(), target_paths.tolist())
    )
    controls = fit_synthetic_controls(targets, donors, 3, units_per_block).collect()
    assert len(controls) == 6
    for row in controls:
        assert row.donors == sorted(set(row.donors)) and min(row.weights) > 0
        assert sum(row.weights) == pytest.approx(1)
        assert row.blend == pytest.approx(
            row.weights @ donor_paths[list(map(int, row.donors))]
        )
        residual = np.subtract(row.blend, row.path)[:3]
        assert ((donor_paths - row.blend)[:, :3] @ residual).min() > -1e-6


def test_cross_fitting_recovers_simulated_heterogeneous_effects(spark):
    rng = np.random.default_rng(5)
    cluster, (age, noise, error) = rng.integers(300, size=3000), rng.normal(
        size=(3, 3000)
    )
    dose = (cluster % 3) * 1.5
    pdf = pd.DataFrame(
        {"outcome": "y", "cluster": cluster, "dose": dose, "age": age, "z": noise}
    )
    pdf = pdf.assign(change=5 * noise + (1 + 2 * age) * dose + error)
    scored = cross_fitted_effects(to_spark(spark, pdf), ["age", "z"])
    actual = to_pandas(scored)
    assert np.abs(actual.effect - (1 + 2 * actual.age)).mean() < 0.1
    assert calibration(scored)["y"] == pytest.approx(
        {"mean_effect": 1, "slope": 1}, abs=0.15
    )


def test_results_table_layout(spark):
    estimates = table(
        spark,
        "outcome string, term string, coef double, se double, t double, pval double,"
        " n_obs bigint, r2 double",
        ("a", "x", -0.25, 0.0625, -4.0, 0.0099, 133724, 0.54),
        ("a", "constant", 1204.5, None, None, None, 133724, 0.54),
        ("b", "z", 1.0, 1.0, 1.0, 0.3, 0, None),
    )
    tsv = format_table_as_tsv(
        results_table(estimates, {"a": "First", "b": "Second"}, ["x", "constant"])
    )
    assert tsv.replace("\t", "|").splitlines() == [
        "|(1)|(2)",
        "VARIABLES|First|Second",
        "||",
        "x|-0.250***|",
        "|(0.062)|",
        "Constant|1,204.500|",
        "||",
        "||",
        "Observations|133,724|0",
        "R-squared|0.540|",
        "Robust standard errors in parentheses||",
        "*** p<0.01, ** p<0.05, * p<0.1||",
    ]
    summary = rows(term_summary(estimates, "x", digits=3))
    assert summary == [("a", -0.25, 0.062, -4.0, 0.01), ("b", None, None, None, None)]
