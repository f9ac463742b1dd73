"""Test license detection and SPDX expression parsing."""

import random
import re

import pytest

from tests.helpers import rows, table
from tests.llm.helpers import collect_sorted_by_id, documents, with_conflicting_columns
from wattpanel.llm.license_expressions import evaluate, to_postfix, tokenize_expression
from wattpanel.llm.licenses import scan_licenses

EXPRESSIONS = [
    ("MIT OR GPL-3.0 AND MPL-2.0", "mit OR gpl-3.0 AND mpl-2.0", "permissive"),
    ("(MIT or GPL-3.0) and MPL-2.0", "(mit OR gpl-3.0) AND mpl-2.0", "weak-copyleft"),
    (
        "GPL-2.0+ WITH GCC-exception AND MIT",
        "gpl-2.0+ WITH gcc-exception AND mit",
        "weak-copyleft",
    ),
    ("((CC-BY-NC-4.0)). Or else", "cc-by-nc-4.0", "restricted"),
    ("MIT AND (GPL-3.0 OR", "mit", "permissive"),
    ("MIT with some changes", "mit", "permissive"),
    ("MIT) OR 0BSD", "mit", "permissive"),
    ("MIT AND LicenseRef-Own", "mit AND licenseref-own", "unknown"),
]
NOTICES = {
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\n": (
        ["gpl-2.0-only", "mit"],
        "permissive",
    ),
    "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], "permissive"),
    "the GNU Lesser General\nPublic License v2.1": (["lgpl-2.1"], "weak-copyleft"),
    "Licensed under CC BY-NC 4.0.": (["cc-by-nc-4.0"], "restricted"),
    "é License: MIT or Apache-2.0 and more": (["apache-2.0", "mit"], "permissive"),
    "GPLv3. ALL RIGHTS RESERVED!": (["gpl-3.0", "reserved"], "reserved"),
    "released under pressure, mit einer driving license": ([], None),
    "small rights reserved, écc by": ([], None),
}


@pytest.mark.parametrize("text, canonical, terms", EXPRESSIONS)
def test_normalizes_and_classifies_expressions(text, canonical, terms):
    assert evaluate(to_postfix(tokenize_expression(text.encode(), 0)))[:2] == (
        canonical,
        terms,
    )


@pytest.mark.parametrize("text", ["", "OR MIT", "()", "(MIT"])
def test_invalid_expression_returns_empty_postfix(text):
    assert to_postfix(tokenize_expression(text.encode(), 0)) == []


def test_detects_license_tags_and_notices(spark):
    actual = rows(
        scan_licenses(documents(spark, *NOTICES)).select("text", "licenses", "terms")
    )
    assert {text: tuple(rest) for text, *rest in actual} == NOTICES


def test_finds_every_phrase_occurrence(spark):
    rng = random.Random(0)
    phrases = ("cc by", "all rights reserved", "general public license")
    fragments = "CC |by-|all rights |Reserved|. |é|general_public\n|license |sa ".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=size)) for size in [30] * 100 + [50_000]]
    for text, row in zip(
        texts, sorted(scan_licenses(documents(spark, *texts)).collect())
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = [
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 3)
        ]
        assert row.n_words == len(words)
        assert [f[:2] for f in row.findings if f.phrase in phrases] == sorted(
            {ngram for ngram in ngrams if ngram[1] in phrases}
        )


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    records = (None, "cc by"), (1, "cc by"), (1, "cc by"), (2, None), (3, "")
    docs = with_conflicting_columns(
        table(spark, "doc_id int, text string", *records), "confidence", "own"
    )
    assert collect_sorted_by_id(
        scan_licenses(docs).where("own = 'mine'"), "confidence"
    ) == [0.8, 0.8, 0.8, 0, 0]
    assert rows(scan_licenses(documents(spark))) == []
