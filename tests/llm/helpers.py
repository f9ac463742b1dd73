"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import table

SYLLABLES = "ba ke li mo nu ra se ti vo za pen dor wil gan fe hu".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_toxic_text(
    rng: random.Random, insults: Sequence[str] = ("idiot", "moron", "imbecile")
) -> str:
    """Generate synthetic text containing three insults."""
    return " ".join(
        f"{generate_text(rng, 25)} {rng.choice(insults)}." for _ in range(3)
    )


def documents(spark, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", *enumerate(texts)).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, lit("mine")))


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of `column`, sorted by the first column with nulls first."""
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda r: (r[0] is not None, r[0]))
    ]


def tokenize_ascii(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
