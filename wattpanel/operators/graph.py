"""Connected components and hop distances over an edge list with columns `(a, b)`."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, pmod, xxhash64

from wattpanel.operators.joins import lookup_join
from wattpanel.scratch import ScratchTable, materialize

EDGES_PER_BLOCK = 500_000
HOPS_PER_PASS = 6


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return one row per `node` with its `component`, identified by an arbitrary member node.

    Edges are hash-partitioned into blocks of bounded size, regardless of node degree, and each
    block contracts its connected nodes to one root. Roots that share a node are linked, giving a
    smaller graph for the next pass. Roots are chosen in a new pseudo-random order each time, so
    even a long chain shrinks by a constant factor per pass.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    graph = ScratchTable(edges.select("a", "b").distinct(), size=count("*"))
    parents = []
    for depth in itertools.count():
        n_blocks = max(math.ceil(graph.metrics["size"] / edges_per_block), 1)
        roots = materialize(
            graph.frame.withColumns(
                {f"{end}_rank": xxhash64(lit(depth), end) for end in "ab"}
            )
            .groupBy(pmod(xxhash64("a_rank", "b_rank"), lit(n_blocks)))
            .applyInPandas(
                _find_block_roots,
                f"node {node_type}, root {node_type}, root_rank bigint",
            )
        )
        graph.discard()
        if n_blocks == 1:
            break
        parent = min_by("root", "root_rank")
        parents.append(roots.groupBy("node").agg(parent.alias("parent")))
        # A node has at most one root per block, which bounds the window partition size.
        root_edges = roots.select("root", parent.over(Window.partitionBy("node"))).toDF(
            "a", "b"
        )
        graph = ScratchTable(root_edges.where("a != b").distinct(), size=count("*"))

    labels = roots.selectExpr("node", "root AS component")
    for level in reversed(parents):
        resolved = lookup_join(level, labels.toDF("parent", "component"), ["parent"])
        component = coalesce("component", "parent").alias("component")
        labels = materialize(resolved.select("node", component))
    return labels


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of `hops` from any of the `sources` to each reachable `node`.

    Edges are directed from `a` to `b`. Results are checkpointed only every few hops because, for a
    region adjacency graph, the write costs more than the hops do.
    """
    nodes = edges.select("b").union(sources.select("node")).distinct()
    self_loops = nodes.selectExpr("b AS node", "b AS next", "0 AS step")
    steps = materialize(
        edges.selectExpr("a AS node", "b AS next", "1 AS step").union(self_loops)
    )
    distances = sources.selectExpr("node", "0 AS hops")
    checkpoint = None
    for hop_limit in itertools.count(HOPS_PER_PASS, HOPS_PER_PASS):
        for _ in range(HOPS_PER_PASS):
            paths = distances.join(steps, "node").selectExpr(
                "next AS node", "hops + step AS hops"
            )
            distances = paths.groupBy("node").agg(F.min("hops").alias("hops"))
        previous = checkpoint
        checkpoint = ScratchTable(distances, furthest=F.max("hops"))
        if previous:
            previous.discard()
        distances = checkpoint.frame
        if checkpoint.metrics["furthest"] != hop_limit:
            return distances


def _find_block_roots(block: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a block of edges to the lowest-ranked node in its block-local component."""
    endpoints, nodes = pd.factorize(pd.concat([block["a"], block["b"]]))
    rank = np.empty(len(nodes), dtype=np.int64)
    rank[endpoints] = np.concatenate([block["a_rank"], block["b_rank"]])
    order = np.argsort(rank)
    a, b = np.argsort(order)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    root_idx = order[root]
    return pd.DataFrame(
        {"node": nodes[order], "root": nodes[root_idx], "root_rank": rank[root_idx]}
    )
