"""Column expressions on texts that stay inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# Telling words of broad subjects.
TOPIC_KEYWORDS = {
    "legal": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "court",
        "contract",
        "liability",
    ),
    "software": (
        "token",
        "password",
        "function",
        "server",
        "import",
        "compiler",
        "database",
    ),
    "science": (
        "theorem",
        "experiment",
        "protein",
        "hypothesis",
        "equation",
        "species",
    ),
    "business": ("market", "revenue", "shares", "investors", "profit", "customers"),
}


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else, whatever the locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, even where it is used inside a lambda."""
    return transform(array(value), lambda bound: use(bound))[0]


def words(text: Column) -> Column:
    """The pieces of a text between ASCII white space. A null text has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]++"), 0)


def keyword_topic(
    words: Column,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    other: str = "general",
) -> Column:
    """The topic with most distinct keywords among `words`; on a tie, the first in name order.

    A keyword may be capitalised, and followed by a comma or a full stop.
    """
    forms = {
        topic: [
            w + end
            for w in (*listed, *map(str.title, listed))
            for end in ("", ".", ",")
        ]
        for topic, listed in keywords.items()
    }

    def best(found: Column) -> Column:
        hits = [
            struct(-size(array_intersect(found, lit(listed))), lit(topic)).cast(
                "struct<rank: int, topic: string>"
            )
            for topic, listed in forms.items()
        ]
        return when(size(found) > 0, array_min(array(*hits))["topic"]).otherwise(other)

    every_form = lit([form for listed in forms.values() for form in listed])
    return let(array_intersect(words, every_form), best)


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone, so a retried task draws it again."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
