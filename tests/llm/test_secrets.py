"""Tests for secret scanning and redaction. All keys, passwords and hostnames are fake."""

import random
import re

import pytest

from tests.helpers import get_query_plan, rows, table
from tests.llm.helpers import collect_sorted_by_id, documents, with_conflicting_columns
from wattpanel.llm.secrets import redact_secrets, scan_secrets

KEY_ID = "AKIA" + "MADEUP00" * 2
OPAQUE = "MadeUp0Value/" * 3 + "x"
# Maps each input text to its expected (kind, matched substring) pairs.
CASES = {
    "plain prose, with a user: but no secret": [],
    "password=hunter2": [],
    "user=alice at https://db.example.com": [],
    f"see https://example.com/ for {OPAQUE}": [],
    "user=alice password=hunter2": [
        ("account", "user=alice"),
        ("password", "password=hunter2"),
    ],
    "host: db.example.com:5432\npwd='a!b2'": [
        ("endpoint", "host: db.example.com:5432"),
        ("password", "pwd='a!b2"),
    ],
    f"\N{GRINNING FACE} {KEY_ID} {OPAQUE}": [("access", KEY_ID), ("opaque", OPAQUE)],
    "user=alice\n\npassword=hunter2": [],
    "user=alice\n[other]\npassword=hunter2": [],
    "user=alice"
    + " " * 300
    + "pwd=abcd": [("account", "user=alice"), ("password", "pwd=abcd")],
    "user=alice" + " " * 301 + "pwd=abcd": [],
    "pg://bob:pw@db.example.com/x": [
        ("endpoint", "pg://bob:pw@db.example.com"),
        ("url_login", "bob:pw"),
    ],
    'login=bob TOKEN = "0123456789abcdef"': [
        ("account", "login=bob"),
        ("assign", 'TOKEN = "0123456789abcdef'),
        ("hex", "0123456789abcdef"),
    ],
}


def base_spans(text):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    matches = [
        (m.span(), 0, "assign")
        for m in re.finditer(assignment, text)
        if len(m[2]) >= 12
    ]
    matches += [
        (m.span(), 1, "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 17
    ]
    matches += [
        (m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return [
        (*span, kind)
        for span, _, kind in sorted(matches, key=lambda m: (m[0][0], m[1]))
    ]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    spans_by_doc = collect_sorted_by_id(
        scan_secrets(documents(spark, *CASES)), "secrets"
    )
    actual = {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(CASES, spans_by_doc)
    }
    assert actual == CASES


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = ["token=", "Api_Key: ", "secret", "AKIA", "AB12CD3", "deadbeef", *"' \né𝒳="]
    texts = ["".join(rng.choices(parts, k=size)) for size in [60] * 150 + [40_000]]
    spans_by_doc = collect_sorted_by_id(
        scan_secrets(documents(spark, *texts)), "secrets"
    )
    actual = [
        [s[:3] for s in spans if s.kind in ("assign", "access", "hex")]
        for spans in spans_by_doc
    ]
    assert actual == list(map(base_spans, texts))


def test_redaction_masks_secret_values_and_preserves_other_text(spark):
    filler = "é𝒳 word\n" * 700
    redactions = {
        'token = "0123456789abcdef" end': 'token = "[SECRET]" end',
        f"{KEY_ID} {OPAQUE}": "[SECRET] [SECRET]",
        f"{filler}user=al pwd=abcd {filler}{KEY_ID}": (
            f"{filler}user=[SECRET] pwd=[SECRET] {filler}[SECRET]"
        ),
        "password=hunter2": "password=hunter2",
        None: None,
    }
    docs = documents(spark, *redactions).selectExpr("*", "-1L AS n_chars")
    lengths = [
        len(after) if after != before else -1 for before, after in redactions.items()
    ]
    expected = list(zip(range(5), redactions.values(), lengths))
    assert rows(redact_secrets(docs, length="n_chars")) == expected


def test_scan_handles_edge_case_rows_and_column_conflicts_without_python_udfs(spark):
    records = (1, KEY_ID), (1, KEY_ID), (None, KEY_ID), (2, None), (3, "")
    docs = with_conflicting_columns(
        table(spark, "doc_id int, text string", *records), "row", "doc", "secrets"
    )
    scanned = scan_secrets(docs)
    assert rows(scanned.selectExpr("doc_id", "size(secrets)", "row", "doc")) == [
        (doc_id, n, "mine", "mine")
        for doc_id, n in [(None, 1), (1, 1), (1, 1), (2, 0), (3, 0)]
    ]
    assert "Python" not in get_query_plan(scanned)


@pytest.mark.parametrize("operator", [scan_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert rows(operator(documents(spark))) == []
