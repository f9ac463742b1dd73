"""Tests for DataFrame operators on small inputs. Search operators are checked against brute force."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql.types import IntegerType

from tests import brute_force as brute
from tests.helpers import assert_same_rows, rows, table
from wattpanel.operators import aggregates, columns
from wattpanel.operators.fuzzy import edit_distance_join
from wattpanel.operators.graph import connected_components, hop_distances
from wattpanel.operators.nearest import nearest_site
from wattpanel.operators.ranking import exact_quantiles, running_totals
from wattpanel.operators.rows import (
    drop_blank_rows,
    drop_sentinel_rows,
    greatest_per_key,
    skip_rows,
)
from wattpanel.operators.small import collect_summary


def test_rename_is_simultaneous_and_rejects_name_collisions(spark):
    df = table(spark, "a int, b int")
    assert columns.rename(df, {"a": "b", "b": "c"}).columns == ["b", "c"]
    with pytest.raises(ValueError, match="'b'"):
        columns.rename(df, {"a": "B"})


@pytest.mark.parametrize("selector", [["mw.1", "mw 2"], "mw*", IntegerType])
def test_map_columns_and_fill_null_strings(spark, selector):
    df = table(spark, "`mw.1` int, `mw 2` int, name string", (1, None, None))
    assert rows(columns.map_columns(df, selector, lambda value: -value)) == [
        (-1, None, None)
    ]
    assert rows(columns.fill_null_strings(df)) == [(1, None, "")]


def test_drops_blank_and_sentinel_rows(spark):
    df = table(
        spark, "a string, b string", (None, ""), (None, "x"), ("00", "y"), ("01", None)
    )
    filtered_df = drop_sentinel_rows(drop_blank_rows(df, ["a", "b"]), "a", "00")
    assert rows(filtered_df) == [(None, "x"), ("01", None)]


def test_skip_rows_globally_and_per_file(spark):
    df = table(
        spark, "file string, at int", ("a", 9), ("b", 2), ("a", 1), ("b", 5), ("a", 3)
    )
    assert rows(skip_rows(df, 3, "at")) == [("a", 9), ("b", 5)]
    assert rows(skip_rows(df, 2, "at", per=["file"])) == [("a", 9)]


def test_greatest_per_key_returns_entire_row(spark):
    df = table(
        spark, "k int, at int, v int", (1, None, 9), (1, 2, None), (2, 1, 3), (2, 1, 4)
    )
    assert rows(greatest_per_key(df, ["k"], ["at", "v"])) == [(1, 2, None), (2, 1, 4)]


def test_aggregate_by_group_ignores_null_and_non_finite_values(spark):
    df = table(
        spark, "k int, v double", (1, None), (2, math.nan), (2, -1.0), (2, math.inf)
    )
    aggregated_df = aggregates.aggregate_by_group(df, ["k"], {"sum": "v"}, {"max": "v"})
    assert rows(aggregated_df) == [(1, 0.0, None), (2, -1.0, -1.0)]


def test_audit_aggregates(spark):
    df = table(
        spark, "id int, hit boolean", (1, True), (1, True), (None, True), (None, False)
    )
    metrics = [
        aggregates.distinct_count("id"),
        aggregates.distinct_count("id", count_null=True),
        aggregates.null_fraction("id"),
        *aggregates.match_metrics("hit").values(),
    ]
    assert rows(df.agg(*metrics)) == [(1, 2, 0.5, 3, 4, 0.75)]
    assert rows(df.limit(0).agg(*metrics)) == [(0, 0, None, 0, 0, None)]


def test_collect_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(5), limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5"):
        collect_summary(spark.range(6), limit=5)


def test_running_totals_and_quantiles_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    data = [
        (g, rng.uniform(-5, 5), rng.randint(1, 9))
        for g in ["a"] * 200 + [None] * 30 + ["c"]
    ]
    df = table(spark, "g string, v double, n bigint", *data)

    def sum_weights(group, upper_bound=math.inf):
        return sum(n for g, v, n in data if g == group and v <= upper_bound)

    expected_rows = [(g, v, sum_weights(g, v), sum_weights(g)) for g, v, _ in data]
    totals_df = running_totals(df, ["g"], ["v"], "n")
    assert_same_rows(totals_df.select("g", "v", "running", "overall"), expected_rows)

    probabilities = {"low": 0.0, "middle": 0.5, "high": 0.99, "top": 1.0}
    values = {
        k: [v for g, v, n in data if g == k for _ in range(n)] for k in ("a", None, "c")
    }
    expected_rows = [
        (key, *np.quantile(v, list(probabilities.values())))
        for key, v in values.items()
    ]
    assert_same_rows(exact_quantiles(df, ["g"], "v", "n", probabilities), expected_rows)


@pytest.mark.parametrize("edges_per_block", [100, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_block):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(400)] + [(1000, 1000 + i) for i in range(300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    nodes_by_component = {}
    edges_df = table(spark, "a bigint, b bigint", *edges, (-1, -1))
    for node, component in connected_components(edges_df, edges_per_block).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected_components = {
        tuple(sorted(nodes)) for nodes in brute.components([*edges, (-1, -1)]).values()
    }
    assert {
        tuple(sorted(nodes)) for nodes in nodes_by_component.values()
    } == expected_components


def test_hop_distances_on_path_requiring_multiple_passes(spark):
    path = [(i, i + 1) for i in range(14)]
    edges_df = table(spark, "a int, b int", *path, (0, 2), (50, 51), (60, 0))
    distances_df = hop_distances(edges_df, table(spark, "node int", (0,), (99,)))
    assert rows(distances_df) == [
        (0, 0),
        (1, 1),
        *[(i, i - 1) for i in range(2, 15)],
        (99, 0),
    ]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(3)
    words = {
        "".join(rng.choices("AÑ\N{GRINNING FACE}", k=rng.randrange(9)))
        for _ in range(300)
    }
    left_df = table(spark, "k int, a string", *[(1, word) for word in words], (2, "A"))
    right_df = table(spark, "k int, b string", *[(1, word) for word in words])
    pairs = [
        (1, a, b, brute.edit_distance(a, b))
        for a, b in itertools.product(words, repeat=2)
    ]
    joined_df = edit_distance_join(left_df, right_df, ["k"], "a", "b", max_edits)
    assert rows(joined_df) == sorted(pair for pair in pairs if pair[3] <= max_edits)


def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(spark):
    rng = random.Random(4)

    def generate_points(n):
        areas = [(-100, 40, 0.002), (-100, 40, 1.0), (180, -10, 0.3), (0, 89.9, 0.1)]
        return [
            ((x + rng.uniform(-r, r) + 180) % 360 - 180, y + rng.uniform(-r, r))
            for x, y, r in areas
            for _ in range(n)
        ]

    def haversine_m(p, q):
        (x1, y1), (x2, y2) = np.radians(p), np.radians(q)
        lon_term = math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return int(
            2 * 6_371_000 * math.asin((math.sin((y2 - y1) / 2) ** 2 + lon_term) ** 0.5)
            + 0.5
        )

    tied_sites = [(10.0, 10.1), (10.0, 10.1), (10.0, 9.899999)]
    sites = [(*coords, -i) for i, coords in enumerate(generate_points(60) + tied_sites)]
    points = generate_points(15) + [(10.0, 10.0), (170.0, 89.9), (50.0, 50.0)]
    expected_nearest = {
        p: min((haversine_m(p, site[:2]), site[2]) for site in sites) for p in points
    }
    nearest_df = nearest_site(
        table(spark, "longitude double, latitude double", *points),
        table(spark, "longitude double, latitude double, id int", *sites),
        radius_m=50_000,
        prefer=["id"],
    )
    assert rows(nearest_df) == sorted(
        (*p, i, d) for p, (d, i) in expected_nearest.items() if d <= 50_000
    )
