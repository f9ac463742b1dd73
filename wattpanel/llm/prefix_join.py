"""Exact Jaccard similarity self-join using grouped prefix filtering (Bouros, Ge and Mamoulis 2012).

Sets with the same prefix and size pass the same filters, so they are collapsed into one group.
Group pairs are filtered, expanded into candidate pairs of members, and then verified.

Both sides of every join here are plain shuffles, never the output of an aggregate. This lets
adaptive query execution split partitions that are skewed by a hot token, group or leader.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from wattpanel.scratch import ScratchTable, materialize

_GROUP_COLUMNS = ("group", "size", "n_private", "prefix")


class GroupedPrefixJoin:
    """Similarity self-join over the materialized output of `with_prefixes`.

    A link is a row (`a`, `b`, `jaccard`) for two nodes with a similarity of at least `threshold`.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._sets = sets.withColumn("group", xxhash64("size", "prefix"))
        self._threshold = threshold

    def leader_links(self) -> DataFrame:
        """Link each set to the head (smallest node) of its own group and of two leader groups.

        Each prefix token has two leaders: the group with the lowest fraction of private tokens
        (likely the original in a duplicate cluster) and one chosen by hash (likely a typical
        member). This verifies at most three pairs per set but can connect a cluster of any size.
        """
        groups = self._sets.groupBy(*_GROUP_COLUMNS).agg(F.min("node").alias("head"))
        entries = _explode_prefixes(materialize(groups))
        sort_keys = {
            "plainest": struct(expr("n_private / size"), -col("size"), "head"),
            "typical": struct(xxhash64("head"), "head"),
        }
        leaders = entries.groupBy("token").agg(
            *[
                F.min(struct(key.alias("by"), "entry")).alias(name)
                for name, key in sort_keys.items()
            ]
        )
        leader_heads = [
            F.min(when(self._may_link("entry", f"{name}.entry"), col(f"{name}.by")))[
                "head"
            ]
            for name in sort_keys
        ]
        by_group = entries.join(materialize(leaders).hint("merge"), "token").groupBy(
            "group"
        )
        heads = array_distinct(array(F.min("head"), *leader_heads))
        candidates = materialize(by_group.agg(heads.alias("b")))
        members = self._sets.selectExpr("node AS a", "group").join(
            candidates.hint("merge"), "group"
        )
        return self._verify(
            members.select("a", explode("b").alias("b")).where("a != b")
        )

    def links_between(self, components: DataFrame | None = None) -> DataFrame:
        """Return all links except those within one of the known `components` (node, component)."""
        labeled = self._sets.withColumn("label", col("node"))
        if components:
            labeled = labeled.join(components.hint("merge"), "node", "left")
            labeled = labeled.withColumn("label", coalesce("component", "node"))
        labeled = materialize(labeled.select("node", "label", *_GROUP_COLUMNS))
        candidates = ScratchTable(
            self._group_pairs(labeled.drop("node").distinct()), n=count("*")
        )
        pairs = (
            candidates.frame if candidates.metrics["n"] else candidates.frame.limit(0)
        )
        for side in "ab":
            join_keys = [f"group_{side}", f"label_{side}"]
            members = labeled.select("node", "group", "label").toDF(side, *join_keys)
            pairs = pairs.join(members.hint("merge"), join_keys)
        return self._verify(pairs.select("a", "b"))

    def _group_pairs(self, subgroups: DataFrame) -> DataFrame:
        """Pair the `subgroups` (groups split by label) that differ in label and pass all filters.

        Subgroups with a token's most common label are never joined to each other on that token, so
        a large cluster that is already connected generates no pairs.
        """
        entries = _explode_prefixes(subgroups)
        label_stats = (
            entries.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                max_by("label", struct("count", "label")).alias("usual"),
                count("*").alias("n"),
            )
        )
        entry = struct("entry.*", "group", "label", expr("label = usual AS usual"))
        entries = entries.join(
            materialize(label_stats.where("n > 1")).hint("merge"), "token"
        )
        entries = materialize(entries.select("token", entry.alias("entry")))

        minority_entries = entries.where("NOT entry.usual").withColumnRenamed(
            "entry", "other"
        )
        # Groups that share the previous token were already paired on that token.
        candidates = entries.join(minority_entries.hint("merge"), "token").where(
            expr("entry.usual OR entry.label < other.label")
            & expr("entry.previous IS NULL OR NOT entry.previous <=> other.previous")
            & self._may_link("entry", "other")
        )
        keys = [struct(f"{side}.group", f"{side}.label") for side in ("entry", "other")]
        ordered = (
            candidates.select(least(*keys), greatest(*keys))
            .toDF("a", "b")
            .select("a.*", "b.*")
        )
        return ordered.toDF("group_a", "label_a", "group_b", "label_b").distinct()

    def _may_link(self, left: str, right: str) -> Column:
        """Build the size and positional filter: the overlap of two sets cannot exceed the shorter
        of their suffixes starting at the first shared token."""
        max_overlap = least(f"{left}.rest", f"{right}.rest")
        return self._reaches(max_overlap, col(f"{left}.size") + col(f"{right}.size"))

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        union_size = total_size - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            sets = self._sets.select("node", "shingles", "size").toDF(
                side, f"set_{side}", f"n_{side}"
            )
            pairs = pairs.join(sets.hint("merge"), side)
        overlap = (
            size(array_intersect("set_a", "set_b")).cast("bigint").alias("overlap")
        )
        with_overlap = materialize(
            pairs.select("a", "b", overlap, expr("n_a + n_b AS total"))
        )
        links = with_overlap.where(self._reaches(col("overlap"), col("total")))
        return links.selectExpr("a", "b", "overlap / (total - overlap) AS jaccard")


def _explode_prefixes(groups: DataFrame) -> DataFrame:
    """Explode each prefix into one row per `token`. The `entry` struct holds the set size, the
    suffix length from that token (`rest`), and the `previous` token."""
    previous = F.slice(
        array_prepend("prefix", lit(None).cast("bigint")), 1, size("prefix")
    )
    token_pairs = arrays_zip(col("prefix").alias("token"), previous.alias("previous"))
    entry = struct("size", expr("size - n_private - position AS rest"), "step.previous")
    return (
        groups.select("*", posexplode(token_pairs).alias("position", "step"))
        .withColumns({"token": col("step.token"), "entry": entry})
        .drop("prefix", "position", "step")
    )
