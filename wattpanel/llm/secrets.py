"""Detect and redact secrets by linking credential parts, using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
reported on their own. Weak patterns, such as a user name or a short password, are prone to false
positives and are reported only when a complementary part occurs nearby in the same scope.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
)

from wattpanel.llm.expressions import let
from wattpanel.operators.columns import column
from wattpanel.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300
MASK = "[SECRET]"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one kind of credential part.

    Attributes:
        pattern: A Java regular expression; its leftmost non-overlapping matches are used.
        links_to: The roles that complement this one. Two parts link if each lists the other's role.
        weak: Report a match only if it is linked to another part.
        value_group: The capture group at the end of the match that contains the value.
        min_value: Minimum value length; matches with a shorter value are dropped.
        clues: Substrings used as a cheap prefilter. Every match must contain one of them.
        follower: Never links to another follower, so it is skipped when selecting candidate rows.
    """

    kind: str
    role: str
    pattern: str
    links_to: tuple[str, ...] = (IDENTIFIER, ENDPOINT)
    weak: bool = False
    value_group: int = 0
    min_value: int = 1
    clues: tuple[str, ...] = ()
    follower: bool = False

    def occurs_in(self, text: Column) -> Column:
        passes_prefilter = reduce(
            operator.or_, map(text.contains, self.clues), lit(not self.clues)
        )
        return passes_prefilter & text.rlike(self.pattern)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = ("=", ":")
# Patterns for credential parts. Spans with the same start offset are reported in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([a-z0-9+/_.=-]+)",
        value_group=2,
        min_value=12,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", (SECRET, ENDPOINT), clues=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}"),
    CredentialPattern(
        "private_key",
        SECRET,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----",
        clues=("-----BEGIN",),
    ),
    CredentialPattern(
        "url_login", SECRET, r"(?<=://)[^\s:/@\[]++:[^\s/@]++(?=@)", clues=("://",)
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret)_?key){_ASSIGNMENT_PATTERN}"
        r"""([^\s"',;&\[\]<>{}]+)""",
        weak=True,
        value_group=1,
        min_value=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        r"(?i)(?:user(?:_?name)?|login|uid|(?:client|account|app|key|user|tenant)_?s?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@-]+)",
        (SECRET,),
        weak=True,
        value_group=1,
        min_value=2,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])"
        r"[\w+/-]++={0,2}",
        (IDENTIFIER,),
        weak=True,
        follower=True,
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:\b[a-z][a-z0-9+]{{1,15}}://(?:[^\s/@]++@)?|\b(?:host|server|endpoint){_ASSIGNMENT_PATTERN}"
        r"(?![a-z0-9+]{2,16}://)|\b(?=\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}:\d))"
        r"([\w.-]*\w(?::\d{1,5})?)",
        (SECRET, IDENTIFIER),
        weak=True,
        value_group=1,
        clues=_ASSIGNMENT_OPERATORS,
        follower=True,
    ),
)
# A scope ends at a blank line, and before a `[section]` heading or a `---` separator.
_SCOPE_END = CredentialPattern(
    "scope",
    "scope",
    r"\n(?=[ \t\r]*+(?:\[[^\]\n]++\]|-{3,}+)?[ \t\r]*+\n)",
    (),
    weak=True,
)
_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, kind: string, role: string, "
    "linked_kinds: array<string>>>"
)
_BLOCK_CHARS = 1024


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` column of detected spans, sorted by start offset and then by pattern order.

    A span has `start` and `end` (zero-based code points, end exclusive), its `kind` and `role`, and
    the `linked_kinds` of the complementary parts within `reach` characters in the same scope.

    Null or empty texts have no spans, and long texts are not truncated. Rows are identified by
    position, so duplicate rows and null ids are preserved, each with its own result. An existing
    `secrets` column is replaced, other columns pass through, and empty input gives empty output.
    """
    clean_docs, candidates = _split_candidates(docs, shapes, text)
    span = struct("start", "end", "kind", "role", "linked_kinds")
    sorted_spans = array_sort(
        collect_list(struct("start", "shape", span.alias("span")))
    )
    spans_by_row = (
        _find_reportable_matches(candidates, shapes, reach)
        .groupBy("row")
        .agg(sorted_spans.alias("found"))
    )
    empty_spans = array().cast(_SPANS_SCHEMA)
    scanned_doc = col("doc").withField(
        "secrets", coalesce(col("found.span"), empty_spans)
    )
    return clean_docs.withColumn("secrets", empty_spans).unionByName(
        _join_results(candidates, spans_by_row, scanned_doc)
    )


def redact_secrets(
    docs: DataFrame,
    shapes: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
    mask: str = MASK,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace the value in every span that `scan_secrets` detects with `mask`.

    Keys such as `password=` are preserved, and overlapping values share one mask. All rows are
    kept, and texts without spans, including nulls, are unchanged. For redacted texts, the column
    named by `length` is updated to the new character count.
    """
    clean_docs, candidates = _split_candidates(docs, shapes, text)
    preceding_window = Window.partitionBy("row").orderBy("value_start", "shape")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = when(col("start") <= col("value_start"), struct("start", "value_start"))
    gaps = (
        _find_reportable_matches(candidates, shapes, reach)
        .withColumn("start", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy("row")
        .agg(
            array_sort(collect_list(gap)).alias("gaps"), F.max("end").alias("last_end")
        )
    )
    original_text = col("doc")[text]
    trailing_gap = struct(
        col("last_end").alias("start"), F.length(original_text).alias("value_start")
    )
    unmasked_segments = _substrings(original_text, concat("gaps", array(trailing_gap)))

    def update_doc(redacted_text: Column) -> Column:
        doc = col("doc").withField(text, redacted_text)
        if length not in docs.columns:
            return doc
        return doc.withField(
            length, F.length(redacted_text).cast(docs.schema[length].dataType)
        )

    doc = when(col("gaps").isNull(), col("doc"))
    doc = doc.otherwise(let(array_join(unmasked_segments, mask), update_doc))
    return clean_docs.unionByName(_join_results(candidates, gaps, doc))


def _split_candidates(
    docs: DataFrame, shapes: Sequence[CredentialPattern], text: str
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into clean rows and materialized candidates that may contain a credential.

    Clean rows are never shuffled.
    """
    conditions = [rule.occurs_in(column(text)) for rule in shapes if not rule.follower]
    is_candidate = coalesce(reduce(operator.or_, conditions), lit(False))
    doc_struct = struct(*map(column, docs.columns)).alias("doc")
    candidates = materialize(
        docs.where(is_candidate).select(
            monotonically_increasing_id().alias("row"), doc_struct
        )
    )
    return docs.where(~is_candidate), candidates.withColumn("text", col("doc")[text])


def _join_results(candidates: DataFrame, results: DataFrame, doc: Column) -> DataFrame:
    joined = candidates.join(results.hint("merge"), "row", "left")
    return joined.select(doc.alias("doc")).select("doc.*")


def _find_matches(
    candidates: DataFrame, shapes: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per match, with its offsets and scope.

    Spark does not expose match offsets, so they are computed as a running total of the lengths of
    the matches and the gaps between them. Only lengths are shuffled, never the matched values.
    """
    text = col("text")

    def extract_matches(rule_idx: int, rule: CredentialPattern) -> Column:
        def extract_lengths(group: int) -> Column:
            return transform(
                regexp_extract_all(text, lit(rule.pattern), group), F.length
            )

        gap_lengths = transform(split(text, rule.pattern), F.length)
        matches = arrays_zip(
            gap_lengths.alias("gap"),
            extract_lengths(0).alias("size"),
            extract_lengths(rule.value_group).alias("value"),
        )
        attributes = {
            name: getattr(rule, name) for name in ("kind", "role", "weak", "min_value")
        }
        return struct(
            lit(rule_idx).alias("shape"),
            *[lit(value).alias(name) for name, value in attributes.items()],
            lit(list(rule.links_to)).cast("array<string>").alias("links_to"),
            when(rule.occurs_in(text), matches).alias("found"),
        )

    matches_by_rule = array(
        *[extract_matches(*item) for item in enumerate([*shapes, _SCOPE_END])]
    )
    row_window = Window.partitionBy("row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rule_window = Window.partitionBy("row", "shape").orderBy("ordinal")
    return (
        candidates.select("row", inline(matches_by_rule))
        .select("*", posexplode("found").alias("ordinal", "match"))
        .where("match.size IS NOT NULL")
        .drop("found")
        .repartition("row")
        .withColumn("end", F.sum(expr("match.gap + match.size")).over(rule_window))
        .withColumn("start", expr("end - match.size"))
        .withColumn("value_start", expr("end - match.value"))
        .withColumn(
            "scope", count_if(expr("role = 'scope'")).over(row_window.orderBy("start"))
        )
        .where("role != 'scope' AND match.value >= min_value")
        .drop("ordinal", "match", "min_value")
    )


def _find_reportable_matches(
    candidates: DataFrame, shapes: Sequence[CredentialPattern], reach: int
) -> DataFrame:
    """Return strong matches, plus linked weak matches whose value is not inside a strong match.

    The interval join is implemented as an equi-join on cells of `reach` characters. Matches of one
    pattern never overlap, so the number of matches per cell is bounded however many a text has.
    """
    matches = materialize(_find_matches(candidates, shapes))

    def explode_cells(margin: int) -> DataFrame:
        width = max(reach, 1)
        cells_expr = (
            f"sequence((start - {margin}) DIV {width}, (end + {margin}) DIV {width})"
        )
        return matches.withColumn("cell", explode(expr(cells_expr)))

    other = struct("start", "end", "kind", "role", "weak", "links_to").alias("other")
    other_matches = explode_cells(0).select("row", "scope", "cell", other).hint("merge")
    distance = expr("greatest(other.start - end, start - other.end)")
    is_linked = expr(
        "array_contains(links_to, other.role) AND array_contains(other.links_to, role)"
    )
    # Two overlapping weak matches do not confirm each other.
    is_linked &= (distance >= 0) | expr("NOT (weak AND other.weak)")
    inside_strong = expr(
        "NOT other.weak AND other.start <= value_start AND end <= other.end"
    )
    # Every match joins at least to itself, so the inner join drops none.
    return (
        explode_cells(reach)
        .join(other_matches, ["row", "scope", "cell"])
        .where(distance <= reach)
        .groupBy("row", "shape", "start", "value_start", "end", "kind", "role", "weak")
        .agg(
            array_sort(collect_set(when(is_linked, col("other.kind")))).alias(
                "linked_kinds"
            ),
            bool_or(inside_strong).alias("inside_strong"),
        )
        .where("NOT weak OR size(linked_kinds) > 0 AND NOT inside_strong")
    )


def _substrings(text: Column, gaps: Column) -> Column:
    """Extract the substring from `start` up to `value_start` for each gap.

    `substring` scans from the start of the string on every call, so the text is split into blocks
    first.
    """

    def extract_gap(blocks: Column, gap: Column) -> Column:
        size = gap.value_start - gap.start
        gap_blocks = F.slice(
            blocks, floor(gap.start / _BLOCK_CHARS) + 1, floor(size / _BLOCK_CHARS) + 2
        )
        return substring(array_join(gap_blocks, ""), gap.start % _BLOCK_CHARS + 1, size)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return let(
        text_blocks,
        lambda blocks: transform(gaps, lambda gap: extract_gap(blocks, gap)),
    )
