"""An exact geospatial nearest-neighbour join that stays efficient in dense areas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from wattpanel.functions.geo import arc_length, to_cartesian
from wattpanel.operators.joins import lookup_join
from wattpanel.scratch import ScratchTable, materialize

SITES_PER_CELL = 32
_SPLIT_FACTOR = 4
_MIN_CELL_SIZE_M = 0.1
# Distances are rounded to whole metres, so a site slightly further away may still tie.
_ROUNDING_TOLERANCE_M = 1.5


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_m: int,
    prefer: Sequence[str],
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Find the nearest site for each distinct `longitude` and `latitude` in `points`.

    Adds `distance_m`, in whole metres, and the site's `prefer` columns, which break ties in
    ascending order. Points with no site within `radius_m` are dropped.

    Sites are binned into a 3D grid, and cells that cannot contain a point's nearest site are
    pruned. Dense cells are subdivided and pruned again, so each point is compared with the sites
    in a few small cells rather than with every nearby site.
    """
    coord_columns = ["longitude", "latitude"]
    coords = to_cartesian(*coord_columns)
    sites = sites.groupBy(*coord_columns).agg(F.min(struct(*prefer)).alias("site"))
    sites = materialize(
        sites.select("site", *[v.alias(f"site_{a}") for a, v in zip("xyz", coords)])
    )
    points = (
        points.select(*coord_columns).distinct().withColumns(dict(zip("xyz", coords)))
    )

    search_radius = radius_m + _ROUNDING_TOLERANCE_M
    cell_size = 2 * search_radius
    pending_df = _cells_within_radius(points, search_radius, cell_size)
    site_coords = [col(f"site_{axis}") for axis in "xyz"]
    parent_cell = _grid_cell(site_coords, cell_size)
    pair_dfs = []
    while True:
        binned_df = sites.withColumns(
            {"outer": parent_cell, "cube": _grid_cell(site_coords, cell_size)}
        )
        needs_split = (col("n_sites") > sites_per_cell) & lit(
            cell_size > _MIN_CELL_SIZE_M
        )
        candidates = ScratchTable(
            _candidate_cells(pending_df, binned_df, radius_m).withColumn(
                "crowded", needs_split
            ),
            n_crowded=count_if("crowded"),
        )
        pair_dfs.append(
            lookup_join(candidates.frame.where("NOT crowded"), binned_df, ["cube"])
        )
        if not candidates.metrics["n_crowded"]:
            break
        pending_df = candidates.frame.where("crowded").selectExpr(
            *coord_columns, *"xyz", "cube AS outer"
        )
        parent_cell = _grid_cell(site_coords, cell_size)
        cell_size = cell_size / _SPLIT_FACTOR

    distance = floor(arc_length(_vector_norm("{0} - site_{0}")) + 0.5)
    return (
        reduce(DataFrame.unionByName, pair_dfs)
        .withColumn("distance_m", distance)
        .where(col("distance_m") <= radius_m)
        .groupBy(*coord_columns)
        .agg(F.min(struct("distance_m", "site")).alias("best"))
        .select(*coord_columns, "best.site.*", "best.distance_m")
    )


def _cells_within_radius(
    points: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Pair each point with its nearby top-level cells (`outer`), at most two per axis."""
    for axis, index in zip("xyz", "ijk"):
        first, last = (
            floor((col(axis) + offset) / cell_size) for offset in (-radius, radius)
        )
        points = points.withColumn(index, explode(sequence(first, last)))
    return points.withColumn("outer", struct(*"ijk")).drop(*"ijk")


def _candidate_cells(
    pending_df: DataFrame, binned_df: DataFrame, radius_m: int
) -> DataFrame:
    """Pair each point with the cells whose minimum distance does not exceed any cell's maximum."""
    bounding_boxes_df = binned_df.groupBy("outer", "cube").agg(
        count("*").alias("n_sites"),
        *[F.min(f"site_{axis}").alias(f"low_{axis}") for axis in "xyz"],
        *[F.max(f"site_{axis}").alias(f"high_{axis}") for axis in "xyz"],
    )
    min_distance = _vector_norm("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    max_distance = _vector_norm("greatest({0} - low_{0}, high_{0} - {0})")
    upper_bound = least(
        F.min(max_distance).over(Window.partitionBy("longitude", "latitude")),
        lit(radius_m),
    )
    return (
        lookup_join(pending_df, bounding_boxes_df, ["outer"])
        .where("n_sites > 0")
        .withColumn("bound", upper_bound)
        .where(min_distance <= col("bound") + _ROUNDING_TOLERANCE_M)
        .select("longitude", "latitude", *"xyz", "cube", "n_sites")
    )


def _grid_cell(coords: Sequence[Column], cell_size: float) -> Column:
    return struct(
        *[floor(value / cell_size).alias(name) for name, value in zip("ijk", coords)]
    )


def _vector_norm(component_sql: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its per-axis component."""
    return sqrt(
        expr(" + ".join(f"pow({component_sql.format(axis)}, 2)" for axis in "xyz"))
    )
