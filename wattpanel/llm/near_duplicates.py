"""Near-duplicate detection based on the Jaccard similarity of word shingle sets."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    size,
)

from wattpanel.llm.prefix_join import GroupedPrefixJoin
from wattpanel.llm.prefixes import prefix_length, with_prefixes
from wattpanel.llm.shingles import shingle_sets
from wattpanel.operators.aggregates import total
from wattpanel.operators.graph import connected_components
from wattpanel.scratch import ScratchTable, eager_shuffle_cleanup, materialize

MAX_BROADCAST_IDS = 1_000_000
# Extra fraction of the hash range that the prefilter counts, beyond the prefix's fraction of a set.
_SCREEN_MARGIN = 0.15
# Estimated size of a row's other columns, measured in shingles.
_ROW_OVERHEAD = 8


class NearDuplicates(NamedTuple):
    """The result of the similarity join.

    Attributes:
        members: One row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in
            its connected component) and `representative_id` (the smallest id with the same set).
        links: Verified pairs of representatives: `doc_id_a`, `doc_id_b` and `jaccard`.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, all_links: bool = False
) -> NearDuplicates:
    """Link documents whose `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Components are exact, barring
    64-bit shingle hash collisions, and the threshold is inclusive. Pairs already known to be
    connected are skipped, which avoids O(n^2) comparisons in a cluster of n near duplicates. Set
    `all_links` to verify and return those pairs too.

    Null or empty texts have no shingles and never match, and long texts are not truncated. Each row
    is a separate document, even with duplicate rows or ids. A component's id is null only if all
    its ids are null. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    with eager_shuffle_cleanup(docs.sparkSession):
        rows = _prefilter_candidates(docs, width, ratio)
        min_ids = (
            rows.where("NOT alone")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        representatives = ScratchTable(min_ids, n=count("*"))
        sets = _full_shingle_sets(
            _filter_by_ids(docs, representatives, "left_semi"), width, ratio
        )

        join = GroupedPrefixJoin(sets, ratio)
        links = join.links_between() if all_links else join.leader_links()
        components = connected_components(links)
        if (
            not all_links
            and not (extra_links := join.links_between(components)).isEmpty()
        ):
            links = links.union(extra_links)
            components = connected_components(links)
        linked = sets.join(components.hint("merge"), "node")
        members = _assign_components(rows, representatives.frame, linked)
    for side in "ab":
        links = links.join(
            sets.selectExpr(f"node AS {side}", f"doc_id AS doc_id_{side}"), side
        )
    return NearDuplicates(members, links.select("doc_id_a", "doc_id_b", "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each `find_near_duplicates` component.

    All columns are preserved. Rows with the same id, including null, are kept or dropped together,
    and are deduplicated by text if kept.
    """
    members = find_near_duplicates(docs, width, threshold).members
    should_keep = bool_or(expr("doc_id <=> component_id")).alias("stays")
    id_status = members.groupBy("doc_id").agg(should_keep, count("*").alias("rows"))
    flagged_ids = id_status.where("NOT stays OR rows > 1")
    flagged_ids = ScratchTable(flagged_ids, n=count("*"), repeated=count_if("stays"))
    unique_docs = _filter_by_ids(docs, flagged_ids, "left_anti")
    if not flagged_ids.metrics["repeated"]:
        return unique_docs
    duplicate_ids = ScratchTable(flagged_ids.frame.where("stays"), n=count("*"))
    return unique_docs.union(
        _filter_by_ids(docs, duplicate_ids, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _filter_by_ids(docs: DataFrame, id_table: ScratchTable, how: str) -> DataFrame:
    """Filter by a table of `n` ids, broadcasting it when small to avoid shuffling the texts."""
    strategy = (
        "broadcast" if id_table.metrics["n"] <= MAX_BROADCAST_IDS else "shuffle_hash"
    )
    ids = id_table.frame.select("doc_id").hint(strategy)
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)


def _materialize_shingle_sets(
    docs: DataFrame, width: int, share: float = 1.0
) -> ScratchTable:
    sets = shingle_sets(docs, width, share).withColumn(
        "node", monotonically_increasing_id()
    )
    return ScratchTable(sets, n=total(size("shingles") + _ROW_OVERHEAD))


def _prefilter_candidates(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's set `size` and `fingerprint`, flagging it `alone` if it cannot match.

    A row cannot match if it has enough private (unshared) shingles to fill its prefix. For most
    rows, counting the shingles in part of the hash range is enough to prove this. The remaining
    rows are candidates for the join.
    """
    scratch = _materialize_shingle_sets(
        docs, width, share=float(1 - threshold) + _SCREEN_MARGIN
    )
    with_counts = with_prefixes(
        scratch.frame, scratch.metrics["n"], threshold, keep_shingles=False
    )
    is_singleton = expr("size = 0") | (
        col("n_private") >= prefix_length(col("size"), threshold)
    )
    rows = materialize(
        with_counts.select("doc_id", "size", "fingerprint", is_singleton.alias("alone"))
    )
    scratch.discard()
    return rows


def _full_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    scratch = _materialize_shingle_sets(docs, width)
    sets = with_prefixes(scratch.frame, scratch.metrics["n"], threshold)
    sets = materialize(sets.where(size("prefix") > 0))
    scratch.discard()
    return sets


def _assign_components(
    rows: DataFrame, representatives: DataFrame, linked: DataFrame
) -> DataFrame:
    linked = materialize(linked.select("fingerprint", "doc_id", "component"))
    min_ids = materialize(
        linked.groupBy("component").agg(F.min("doc_id").alias("first"))
    )
    component_labels = linked.join(min_ids.hint("merge"), "component").drop("component")
    labels = component_labels.union(
        representatives.select("fingerprint", "doc_id", "doc_id")
    )
    labels = labels.groupBy("fingerprint").agg(F.min("first"), F.min("doc_id"))
    labels = materialize(labels.toDF("fingerprint", "first", "same"))
    return rows.join(labels.hint("merge"), "fingerprint", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(first, doc_id) AS component_id",
        "nvl(same, doc_id) AS representative_id",
    )
