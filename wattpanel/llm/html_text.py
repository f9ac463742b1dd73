"""Extract the main content of a web page using text density.

Once markup is stripped, an article is a run of text-dense lines surrounded by sparse boilerplate.
Line lengths are summed over a sliding window, and text is kept from where the sum rises sharply to
where it drops to zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from wattpanel.llm.html_lines import Line, extract_page_lines
from wattpanel.llm.text import map_texts

_SENTENCE_END = re.compile(r"[.!?…](?!\w)|[。！？]")
_COPYRIGHT = re.compile(r"©|copyright\W+\d{4}", re.IGNORECASE)
_ASIDE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:(?:leave|add|post) a |(?:reader|user|recent|no|one) )?"
    r"(?:comments?|repl(?:y|ies)|responses)"
    r"|related|(?:related|recent|popular|more) (?:articles|posts|stories|links|news)"
    r"|about us|advertisement|sponsored|newsletter|subscribe|share this)[\W\d]*+",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: int = 150, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article blocks, in order, joined by single spaces.

    Character references are decoded and whitespace is collapsed. No shuffle is required.

    Args:
        window: Sliding window size, in lines.
        surge: Minimum total text length a window needs to start a content span. If a page never
            reaches it, the page's maximum is used instead so that short articles are still found.

    Null, empty and content-free pages produce "". Long and malformed pages are parsed in full. All
    rows are kept, including duplicates. An existing `text` column is replaced, other columns pass
    through, and empty input produces an empty result.
    """

    def extract(documents: pa.Array) -> list[str]:
        return [
            extract_page_text(page, window, surge) for page in documents.to_pylist()
        ]

    return pages.withColumn("text", map_texts(extract, html_col, "string"))


def extract_page_text(html: str, window: int, surge: int) -> str:
    """Extract the article text of one page, trimming leading and trailing link-heavy lines."""
    lines = _pad_layout_breaks(extract_page_lines(html), window)
    sums = block_lengths([line.length for line in lines], window)
    threshold = max(min(surge, max(sums, default=0)), 1)
    # Boost headlines to the threshold so that even a very short article starts a span.
    sums = [total + threshold * line.is_headline for line, total in zip(lines, sums)]
    spans = list(find_dense_spans(sums, threshold))
    article = _select_article_lines(lines, spans) if spans else []
    content_indices = [
        i for i, line in enumerate(article) if line.length or line.is_headline
    ] or [0]
    return " ".join(
        line.text
        for line in article[content_indices[0] : content_indices[-1] + 1]
        if line.text
    )


def block_lengths(lengths: list[int], window: int) -> list[int]:
    """Return the total length of the `window` lines starting at each line."""
    prefix_sums = [0, *accumulate(lengths + [0] * window)]
    return [prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))]


def find_dense_spans(sums: list[int], threshold: int) -> Iterator[slice]:
    """Yield a slice for each run of nonzero window sums that reaches `threshold`."""
    start, reached_threshold = 0, False
    for position, total in enumerate([*sums, 0]):
        reached_threshold |= total >= threshold
        if not total:
            if reached_threshold:
                yield slice(start, position)
            start, reached_threshold = position + 1, False


def _pad_layout_breaks(lines: list[Line], window: int) -> list[Line]:
    """Expand each blank line to a full window so the window sum is zero at layout boundaries.

    If the markup identifies the article, lines outside it are blanked. Inside the article, and
    between paragraphs with the same `flow`, links and nested containers do not split the text.
    """
    depth = max((line.depth for line in lines if line.length), default=0)
    last_index_by_flow = {
        line.flow: i for i, line in enumerate(lines) if line.flow and line.length
    }
    padded, flow_end = [], 0
    for i, line in enumerate(lines):
        if line.depth == 2 or i < flow_end:
            padded += [line._replace(length=line.length or 1)] if line.text else []
        elif line.text and line.depth == depth:
            padded.append(line)
        else:
            padded += [Line()] * window
        if line.length and line.depth == depth:
            flow_end = max(flow_end, last_index_by_flow.get(line.flow, 0))
    return padded


def _select_article_lines(lines: list[Line], spans: list[slice]) -> list[Line]:
    """Select the article's lines, starting at the largest span or an earlier span that contains
    the headline. Each subsequent section is evaluated separately."""

    def text_length(span: slice) -> int:
        return sum(line.length for line in lines[span])

    largest_idx = spans.index(max(spans, key=text_length))
    headline_indices = [
        i
        for i in range(largest_idx + 1)
        if any(line.is_headline for line in lines[spans[i]])
    ]
    first_span = spans[max(headline_indices, default=largest_idx)]
    start, stop = first_span.start, first_span.stop
    if first_span != spans[largest_idx] and not any(
        line.flow for line in lines[first_span]
    ):
        # Attach a standalone headline to the largest span only if no menu separates them.
        gap_lines = lines[stop : spans[largest_idx].start]
        if any(line.text and not line.length for line in gap_lines):
            start = spans[largest_idx].start
        stop = spans[largest_idx].stop
    return [
        *lines[start:stop],
        *_iter_continuation_lines(lines, stop, spans, spans[largest_idx]),
    ]


def _iter_continuation_lines(
    lines: list[Line], start: int, spans: list[slice], largest_span: slice
) -> Iterator[Line]:
    """Yield the lines of the blank-delimited sections from `start` on that continue the article.

    The largest span is included, as are sections that start with a paragraph or subheading
    (comments and sidebars start with a name or link instead). A section below the density threshold
    must also directly follow the article, contain a sentence or subheading, and not be mostly
    links. Content under a heading such as "Comments" is skipped until the next section with its own
    subheading. Copyright lines are treated as blank.
    """

    def has_content(i: int) -> bool:
        return bool(lines[i].text) and not _COPYRIGHT.match(lines[i].text)

    dense_indices = {i for span in spans for i in range(span.start, span.stop)}
    follows_article, in_aside = True, False
    for is_section, group in groupby(range(start, len(lines)), has_content):
        if not is_section:
            continue
        indices = list(group)
        first_line, *_ = section = [lines[i] for i in indices]
        starts_aside = bool(_ASIDE_HEADING.fullmatch(first_line.text))
        in_aside = starts_aside or in_aside and not first_line.is_subheading
        is_prose = 2 * sum(line.length for line in section) > sum(
            len(line.text) for line in section
        )
        is_prose &= any(
            line.is_subheading or _SENTENCE_END.search(line.text) for line in section
        )
        is_content = (
            follows_article and is_prose or not dense_indices.isdisjoint(indices)
        )
        overlaps_largest = (
            indices[0] < largest_span.stop and indices[-1] >= largest_span.start
        )
        has_valid_start = first_line.flow or first_line.is_subheading
        if follows_article := not in_aside and (
            overlaps_largest or has_valid_start and is_content
        ):
            yield from section
