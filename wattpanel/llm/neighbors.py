"""Approximate nearest neighbor search by Euclidean distance, using a random projection forest.

The hyperplanes are fitted on a bounded sample, then every row is assigned to one leaf per tree.
Each query selects its best leaves from a priority queue shared by all trees. It is then cogrouped
with the rows in those leaves, which are reranked by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    xxhash64,
)

from wattpanel.llm.projection_forest import RandomProjectionForest
from wattpanel.llm.text import to_list_array, concat_ranges, run_starts
from wattpanel.scratch import ScratchTable, materialize

_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, distance double"
_MAX_DISTANCES = 2**20


@dataclass(frozen=True)
class NeighborIndex:
    """An index of all valid rows and their `leaves`. Each query searches `probes` leaves."""

    forest: RandomProjectionForest
    rows: DataFrame
    n_rows: int
    probes: int
    neighbors: int

    def search(self, queries: DataFrame, block_rows: int = 4096) -> DataFrame:
        """Return approximate nearest neighbors as `query_id`, 1-based `rank`, `vec_id`, `distance`.

        Queries use the schema of the indexed table, and invalid ones are dropped. A query never
        matches a row with its own id. Distances are exact in double precision, with ties broken by
        the smaller id. Rows and queries with duplicate ids are merged, keeping the minimum
        distance.

        Adjacent leaves are grouped into bins, so a query is shuffled once per bin, not per leaf.
        Bins with more than `block_rows` rows or queries are split into cross-joined blocks, which
        bounds task size without losing candidates from skewed leaves.
        """
        forest = self.forest
        probes = self.probes
        k = self.neighbors
        width = forest.thresholds.shape[1]
        dimensions = forest.directions.shape[2]
        leaves_per_bin = width * block_rows // max(self.n_rows, block_rows)
        bin_bits = max(leaves_per_bin, 1).bit_length() - 1

        def probe_leaves(vectors: np.ndarray) -> pa.Array:
            query_leaves = [forest.probe(vector, probes, k + 1) for vector in vectors]
            leaves = np.concatenate(query_leaves)
            bins = (
                np.arange(len(query_leaves)).repeat(list(map(len, query_leaves))) << 32
                | leaves >> bin_bits
            )
            bin_starts = run_starts(bins)
            by_bin = to_list_array(
                leaves.astype(np.int32), np.diff(bin_starts, append=len(bins))
            )
            return to_list_array(by_bin, np.bincount(bins[bin_starts] >> 32))

        queries = _filter_valid_embeddings(queries).where(size("vector") == dimensions)
        probed = materialize(
            queries.withColumn(
                "leaves", _map_vectors(probe_leaves, "array<array<int>>")
            )
        )
        query_bins = probed.withColumn("leaves", explode("leaves"))
        query_bins = query_bins.withColumn(
            "bin", shiftright(col("leaves")[0], bin_bits)
        )
        row_bins = self.rows.select("vec_id", "vector", explode("leaves").alias("leaf"))
        row_bins = row_bins.withColumn("bin", shiftright("leaf", bin_bits))

        query_bins, row_bins = _replicate_for_block_join(
            query_bins, row_bins, block_rows
        )
        block_keys = ["bin", "query_block", "row_block"]
        cogrouped = query_bins.groupBy(*block_keys).cogroup(
            row_bins.groupBy(*block_keys)
        )
        return _top_k_per_query(
            cogrouped.applyInArrow(
                lambda left, right: _rerank(left, right, k), _PAIRS_SCHEMA
            ),
            k,
        )

    def exact_search(self, queries: pa.Table) -> DataFrame:
        """Return the exact neighbors of a few queries (`vec_id`, `vector`) by brute-force scan."""
        (ids, vectors), k = _ids_and_vectors(queries), self.neighbors

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _limit_duplicate_vectors(pa.table(batch), k)
                pairs = _find_nearest_pairs(ids, vectors, *_ids_and_vectors(rows), k)
                yield from _build_top_k_table(pairs, k).to_batches()

        return _top_k_per_query(
            self.rows.select("vec_id", "vector").mapInArrow(
                scan_batches, _PAIRS_SCHEMA
            ),
            k,
        )


def build_index(
    embeddings: DataFrame,
    neighbors: int = 10,
    target_recall: float = 0.98,
    trees: int = 6,
    sample_rows: int = 16_384,
    leaf_size: int = 16,
    tuning_queries: int = 200,
    seed: int = 0,
) -> NeighborIndex:
    """Index the (`vec_id`, `embedding`) rows and tune the number of leaves probed per query.

    Args:
        neighbors: Number of neighbors returned per query.
        target_recall: Recall that the probe count is tuned to reach on `tuning_queries` sampled
            rows. The ground truth is computed by brute force over all rows.
        sample_rows: Maximum number of rows, sampled by hash, used to fit the hyperplanes. Each leaf
            holds about `leaf_size` of them, so a larger sample gives a finer index.

    A row is excluded if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or differs from the most common dimension. Other columns are ignored. Empty
    input gives an index that returns no results.
    """
    valid_rows = _filter_valid_embeddings(embeddings)
    dim_counts = valid_rows.groupBy(size("vector").alias("n")).count()
    modal_dim = dim_counts.orderBy(desc("count"), "n").first()
    valid_rows = valid_rows.where(size("vector") == (modal_dim.n if modal_dim else 1))
    sample_key = xxhash64("vec_id", "vector", lit(seed))
    sample = valid_rows.orderBy(sample_key).limit(sample_rows).toArrow()
    points = _to_matrix(sample["vector"]) if modal_dim else np.ones((1, 1))
    forest = RandomProjectionForest.fit(points, trees, leaf_size, seed)

    def assign_leaves(vectors: np.ndarray) -> pa.Array:
        return to_list_array(
            forest.leaves_of(vectors).ravel(), np.full(len(vectors), trees)
        )

    with_leaves = valid_rows.withColumn(
        "leaves", _map_vectors(assign_leaves, "array<int>")
    )
    scratch = ScratchTable(with_leaves, n=count("*"))
    index = NeighborIndex(
        forest, scratch.frame, scratch.metrics["n"], forest.n_leaves, neighbors
    )
    if not modal_dim:
        return index
    probe_counts = _probes_needed(index, sample[:tuning_queries])
    return replace(
        index,
        probes=max(math.ceil(np.quantile([*probe_counts, 1], target_recall)), trees),
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])


def _map_vectors(func: Callable[[np.ndarray], pa.Array], return_type: str) -> Column:
    def apply_in_chunks(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), 1000)
        return pa.concat_arrays(
            [func(_to_matrix(vectors[i : i + 1000])) for i in starts]
        )

    return arrow_udf(apply_in_chunks, return_type)("vector")


def _probes_needed(index: NeighborIndex, queries: pa.Table) -> Iterator[int]:
    """Yield the number of leaf probes needed to reach each true neighbor of `queries`."""
    ground_truth = index.exact_search(queries).select("query_id", "vec_id")
    # Safe to broadcast and collect: at most `neighbors` rows per query, regardless of index size.
    matches = index.rows.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    matches = matches.agg(F.min("leaves").alias("leaves")).toArrow()
    for query_id, vector in zip(queries["vec_id"], _to_matrix(queries["vector"])):
        probe_ranks = np.argsort(list(index.forest.nearest_leaves(vector))) + 1
        for leaves in (
            matches["leaves"]
            .filter(pc.equal(matches["query_id"], query_id))
            .to_pylist()
        ):
            yield probe_ranks[leaves].min()


def _replicate_for_block_join(
    query_bins: DataFrame, row_bins: DataFrame, block_rows: int
) -> list[DataFrame]:
    """Hash each side into blocks and replicate its rows for every block of the other side."""
    sides = {"query_block": query_bins, "row_block": row_bins}
    counts = [
        side.groupBy("bin").agg(ceil(count("*") / block_rows).alias(f"{name}s"))
        for name, side in sides.items()
    ]
    # Safe to broadcast: one row per bin, and the bin count is bounded by the forest size.
    block_counts = broadcast(materialize(counts[0].join(counts[1], "bin")))
    return [
        side.join(block_counts, "bin")
        .withColumn(block_col, pmod(xxhash64("vec_id"), col(f"{block_col}s")))
        .withColumn(
            other_block_col, explode(expr(f"sequence(0, {other_block_col}s - 1)"))
        )
        .drop("query_blocks", "row_blocks")
        for (block_col, side), other_block_col in zip(sides.items(), reversed(sides))
    ]


def _limit_duplicate_vectors(rows: pa.Table, k: int) -> pa.Table:
    """Keep the k + 1 smallest ids per distinct vector, as no others can be in a query's top k."""
    vectors = _to_matrix(rows["vector"])
    keys = pd.DataFrame(
        {"id": rows["vec_id"], "bytes": [vector.tobytes() for vector in vectors]}
    )
    candidates = keys.drop_duplicates().sort_values("id").groupby("bytes").head(k + 1)
    return rows.take(candidates.index.to_numpy())


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest rows from its probed leaves within one block."""
    if not len(queries) or not len(rows):
        return _build_top_k_table([], k)
    rows = _limit_duplicate_vectors(rows, k).sort_by("leaf")
    row_ids, row_vectors = _ids_and_vectors(rows)
    ids, vectors = _ids_and_vectors(queries)
    probe_to_query = pd.Series(pc.list_parent_indices(queries["leaves"]))
    probes_by_leaf = probe_to_query.groupby(
        pc.list_flatten(queries["leaves"]).to_numpy()
    ).indices
    leaves = rows["leaf"].to_numpy()
    probe_to_query = probe_to_query.to_numpy()
    pairs = []
    for leaf, probe_idx in probes_by_leaf.items():
        row_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        query_idx = probe_to_query[probe_idx]
        pairs += _find_nearest_pairs(
            ids[query_idx],
            vectors[query_idx],
            row_ids[row_slice],
            row_vectors[row_slice],
            k,
        )
    return _build_top_k_table(pairs, k)


def _find_nearest_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> list[tuple[np.ndarray, ...]]:
    """Return exact distances for pairs ranked top k by a matrix product, within rounding error."""
    pairs = []
    batch_size = max(_MAX_DISTANCES // max(rows.size, 1), 1) * 16
    squared_norms = np.einsum("ij,ij->i", rows, rows)
    for start in range(0, len(queries) if len(rows) else 0, batch_size):
        ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        scores = squared_norms - 2 * batch @ rows.T
        scores[ids[:, None] == row_ids] = np.inf
        tolerance = 1e-12 * (squared_norms.max() + np.einsum("ij,ij->i", batch, batch))
        kth = min(k, len(rows)) - 1
        query_idx, row_idx = np.nonzero(
            ~(scores > (np.partition(scores, kth)[:, kth] + tolerance)[:, None])
        )
        pairs.append(
            (
                ids[query_idx],
                row_ids[row_idx],
                np.linalg.norm(batch[query_idx] - rows[row_idx], axis=1),
            )
        )
    return pairs


def _build_top_k_table(pairs: list[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    """Return the `k` nearest pairs per query, excluding duplicates and self-matches."""
    empty = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    query_ids, row_ids, distances = map(np.concatenate, zip(empty, *pairs))
    order = np.lexsort([row_ids, distances, query_ids])
    is_duplicate = pd.MultiIndex.from_arrays(
        [query_ids[order], row_ids[order]]
    ).duplicated()
    order = order[(query_ids[order] != row_ids[order]) & ~is_duplicate]
    starts = run_starts(query_ids[order])
    top_k = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    return pa.table(
        {
            "query_id": query_ids[top_k],
            "vec_id": row_ids[top_k],
            "distance": distances[top_k],
        }
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        pairs.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "distance")
    )
