"""URL filtering with explicit rules and learned path templates, using only Spark built-ins.

Each host's paths form a tree. Segments that vary between pages become wildcards, sibling branches
with similar label rates are merged, and each remaining path is a template. A template is blocked
when its labelled pages are mostly bad, after smoothing towards the host's rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    named_struct,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattpanel.llm.expressions import ascii_lower
from wattpanel.operators.columns import column
from wattpanel.operators.joins import lookup_join
from wattpanel.scratch import ScratchTable, materialize

ALLOW, BLOCK = "allow", "block"
# Matches runs of digits, and hexadecimal IDs of eight or more characters that contain a digit.
_PATH_VARIABLE_PATTERN = (
    r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+\d)[0-9A-Fa-f-]{8,}+(?![A-Za-z])|\d++"
)
_PURITY_BANDS = 4
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if there is no `://`."""
    url, pattern = coalesce(url, lit("")), r"://([^/?#]*+)([^?#]*+)"
    host, path = (regexp_extract(url, pattern, group) for group in (1, 2))
    return {"host": ascii_lower(host), "path": path}


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_purity: float = 0.5,
    url_col: str = "url",
    **template_options: float,
) -> DataFrame:
    """Classify each page's URL, learning templates from the rows where `is_bad` is not null.

    Adds `host`, `path`, the longest matching `rule`, the page's `template` and its `purity` (see
    `learn_templates`), and a `verdict`. A matching rule sets the verdict; otherwise it is "block"
    if purity exceeds `max_purity`. Ties between rules of equal length go to the earlier rule.

    Null and malformed URLs have an empty host and path, and are classified as one group. Paths may
    have any depth. Duplicate rows are kept and each is counted. Existing columns with the output
    names are replaced, other columns pass through, and empty input gives empty output.
    """
    url_parts = split_url(column(url_col))
    training_df = pages.select(*url_parts.values(), is_bad).toDF("host", "path", "bad")
    templates = learn_templates(training_df, **template_options)
    page_struct = struct(*map(column, pages.columns))
    parsed = pages.select(page_struct, *url_parts.values()).toDF("page", "host", "path")
    result = lookup_join(
        parsed.withColumn("shape", _path_pattern(col("path"))),
        templates.select("host", "shape", "template", "purity"),
        ["host", "shape"],
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    fallback = when(col("purity") > max_purity, BLOCK).otherwise(ALLOW)
    result = result.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule.verdict, fallback)}
    )
    page = col("page")
    for name in ("host", "path", "rule", "template", "purity", "verdict"):
        page = page.withField(name, col(name))
    return result.select(page.alias("page")).select("page.*")


def learn_templates(
    pages: DataFrame, min_support: int = 5, prior: float = 10.0, z_limit: float = 2.58
) -> DataFrame:
    """Return the `template` for each `host` and path `shape`, with its counts and `purity`.

    Pages are pre-aggregated by shape, and all later steps are aggregations and lookups on those
    counts. This avoids skew: even a host with a third of all pages never lands in a single task.

    Args:
        pages: DataFrame with `host`, `path` and `bad`, which is null for unlabelled pages.
        min_support: Segments found at a given depth in fewer of the host's pages become wildcards.
        prior: Weight, in pages, of the host's rate in a template's purity, and of the global rate
            in the host's. Purity is the smoothed fraction of bad pages, or 0 without any labels.
        z_limit: Branches beyond this z-score from their siblings' pooled rate are not merged.
    """
    shape_counts = pages.groupBy("host", _path_pattern(col("path"))).agg(
        count("*"), count("bad"), count_if("bad")
    )
    shape_table = ScratchTable(
        shape_counts.toDF("host", "shape", *_COUNT_COLUMNS).withColumn(
            "id", monotonically_increasing_id()
        ),
        rate=F.sum("n_bad") / (F.sum("n_labelled") + 1),
    )
    shapes = shape_table.frame
    global_rate = lit(shape_table.metrics["rate"] or 0.0)

    segments = _merge_branches(_build_path_tree(shapes, min_support), z_limit)
    sorted_segments = array_sort(collect_list(struct("depth", "segment")))["segment"]
    template_paths = segments.groupBy("id").agg(
        array_join(sorted_segments, "/").alias("template")
    )
    shapes = materialize(shapes.join(template_paths, "id"))

    def smooth_rate(prior_rate: Column) -> Column:
        return (col("n_bad") + prior * prior_rate) / (col("n_labelled") + prior)

    hosts = _sum_counts(shapes, "host").select(
        "host", smooth_rate(global_rate).alias("host_rate")
    )
    templates = lookup_join(_sum_counts(shapes, "host", "template"), hosts, ["host"])
    templates = templates.withColumn("purity", smooth_rate(col("host_rate"))).drop(
        "host_rate"
    )
    return lookup_join(
        shapes.select("host", "shape", "template"), templates, ["host", "template"]
    )


def is_symbol_heavy(html: Column, max_symbol_ratio: float = 0.08) -> Column:
    """Flag pages whose visible text has a high symbol ratio, as a weak label for unreviewed pages.

    Returns null for pages with no visible text.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*+>?|<[^>]*+>?|(?<=&)#?\w++;"
    )
    visible_text = regexp_replace(html, markup_pattern, "")
    n_symbols = length(regexp_replace(visible_text, r"[^!#$%&*+=@^_`|~]++", ""))
    return try_divide(n_symbols, length(visible_text)) > max_symbol_ratio


def _path_pattern(path: Column) -> Column:
    return regexp_replace(path, _PATH_VARIABLE_PATTERN, "*")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            named_struct(
                *map(lit, ("rule", rule.host + rule.path, "verdict", rule.verdict))
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _build_path_tree(shapes: DataFrame, min_support: int) -> DataFrame:
    """Return one row per shape and `depth`, with its `segment` (or a wildcard) and `parent` key."""
    keys = ["host", "depth", "segment"]
    segments = shapes.select(
        "id",
        "host",
        *_COUNT_COLUMNS,
        posexplode(split("shape", "/")).alias("depth", "segment"),
    )
    literals = (
        _sum_counts(segments, *keys).where(col("n_pages") >= min_support).select(*keys)
    )
    segments = lookup_join(segments, literals, keys, indicator="is_literal")
    segments = segments.withColumn(
        "segment", expr("IF(is_literal OR segment = '', segment, '*')")
    )
    ancestors = (
        Window.partitionBy("id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent = xxhash64("host", bit_xor(xxhash64("depth", "segment")).over(ancestors))
    return materialize(
        segments.select(
            "id", "depth", "segment", *_COUNT_COLUMNS, parent.alias("parent")
        )
    )


def _merge_branches(segments: DataFrame, z_limit: float) -> DataFrame:
    """Merge sibling segments with similar bad-page rates under one name, such as `{de..fr}`.

    Siblings are bucketed by rate, and a z-test against the bucket's pooled rate excludes outliers.
    This takes two aggregations regardless of the number of siblings.
    """
    band = floor(expr("(n_bad + 0.5) / (n_labelled + 1)") * _PURITY_BANDS)
    branches = (
        _sum_counts(segments, "parent", "segment")
        .where("n_labelled > 0")
        .withColumn("band", band)
    )
    branches = materialize(branches)
    band_keys = ["parent", "band"]
    rates = _sum_counts(branches, *band_keys).selectExpr(
        *band_keys, "n_bad / n_labelled AS rate"
    )
    inliers = lookup_join(branches, rates, band_keys).where(
        f"abs(n_bad - n_labelled * rate) <= {z_limit} * sqrt(n_labelled * rate * (1 - rate))"
    )
    name = format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias("merged")
    names = (
        inliers.groupBy(*band_keys)
        .agg(name, count("*").alias("size"))
        .where("size > 1")
    )
    renamed = lookup_join(inliers, names, band_keys).select(
        "parent", "segment", "merged"
    )
    merged = lookup_join(segments, renamed, ["parent", "segment"])
    return merged.withColumn("segment", coalesce("merged", "segment"))
