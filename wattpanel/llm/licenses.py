"""License detection: one Aho-Corasick pass per text finds all SPDX tags and notice phrases."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattpanel.llm.license_expressions import (
    combine,
    evaluate,
    extract_license_ids,
    to_postfix,
    tokenize_expression,
)
from wattpanel.llm.text import with_text_columns

# Maps each notice phrase to its license identifier.
NOTICES = {
    "all rights reserved": "reserved",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "apache licence": "apache",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
}
# Published versions of each license family. A versioned short name like `GPL-3.0` is an identifier.
_VERSIONS = {
    "gpl": ("1.0", "2.0", "3.0"),
    "lgpl": ("2.0", "2.1", "3.0"),
    "agpl": ("3.0",),
    "gfdl": ("1.2", "1.3"),
    "mpl": ("1.1", "2.0"),
    "epl": ("1.0", "2.0"),
    "apache": ("1.1", "2.0"),
    "bsd": ("2-clause", "3-clause"),
    "cc": ("2.0", "2.5", "3.0", "4.0"),
    "cc0": ("1.0",),
}
_SPDX_TAG = "spdx license identifier"
# Phrases that can introduce a license expression in free text.
_LEAD_INS = (
    "licensed under",
    "released under",
    "distributed under",
    "license",
    "licence",
)
# Confidence that a license applies to the text, by kind of finding.
_CONFIDENCE = {"tag": 1.0, "statement": 0.9, "notice": 0.8, "identifier": 0.5}

_SPACE = ord(" ")
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else _SPACE
    for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words bigint, "
    "findings array<struct<word: bigint, phrase: string, kind: string, expression: string>>, "
    "licenses array<string>, expression string, terms string, confidence double"
)


class _Phrase(NamedTuple):
    words: str
    kind: str
    license: str | None = None


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add columns describing the licenses detected in each text, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, so phrase matching ignores
    case and punctuation. The added columns are:

    - `n_words` and `findings`: the word count, and every match with its 0-based `word` offset.
    - `licenses`: the sorted identifiers. Matches contained in a longer phrase or an expression are
      excluded, so "Lesser General Public License" does not also count as the GPL.
    - `expression`: all detected expressions joined by AND, and the `terms` it evaluates to.
    - `confidence`: the highest confidence of any finding, from 0 to 1.

    Texts without findings, including empty and null ones, get no licenses, null expression and
    terms, and confidence 0. A malformed expression is parsed up to the first error. Rows of any
    length are processed independently, so duplicates get identical results and nulls in other
    columns have no effect. Existing output columns are overwritten. Empty input gives empty output.
    """
    automaton = ahocorasick.Automaton()
    for phrase in _build_phrases(notices):
        automaton.add_word(f" {phrase.words} ", phrase)
    automaton.make_automaton()

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            _scan_text(automaton, raw) for raw in texts.cast(pa.binary()).to_pylist()
        ]

    return with_text_columns(docs, scan_batch, text, _RESULT_SCHEMA)


def _build_phrases(notices: Mapping[str, str]) -> Iterator[_Phrase]:
    """Yield the search phrases, including common version formats of each notice and short name."""

    def make_phrase(wording: str, kind: str, license_id: str) -> _Phrase:
        words = b" ".join(wording.encode().translate(_WORD_BYTES).split())
        return _Phrase(words.decode("latin-1"), kind, license_id)

    yield _Phrase(_SPDX_TAG, "tag")
    yield from (_Phrase(words, "statement") for words in _LEAD_INS)
    for wording, name in notices.items():
        for version in _VERSIONS.get(name.split("-")[0], ()):
            license_id = f"{name}-{version}"
            yield make_phrase(license_id, "identifier", license_id)
            for number in (version, version.removesuffix(".0")):
                yield make_phrase(f"{name}v{number}", "identifier", license_id)
                for prefix in ("", "v", "version "):
                    yield make_phrase(
                        f"{wording} {prefix}{number}", "notice", license_id
                    )
    yield from (
        make_phrase(wording, "notice", name) for wording, name in notices.items()
    )


def _scan_text(automaton: ahocorasick.Automaton, raw: bytes) -> tuple:
    normalized = raw.translate(_WORD_BYTES)
    words = normalized.split()
    matches = _find_phrases(automaton, f" {b' '.join(words).decode('latin-1')} ")
    if not matches:
        return len(words), [], [], None, None, 0.0

    in_word = np.frombuffer(normalized + b" ", dtype=np.uint8) != _SPACE
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    findings, statements = [], []
    for start, end, phrase in matches:
        expr_start, postfix = start, [phrase.license]
        if phrase.license is None:
            expr_start = end
            postfix = _parse_expression_after(raw, int(word_ends[end - 1]), phrase)
            end += len(" ".join(postfix).encode().translate(_WORD_BYTES).split())
        if postfix:
            findings.append(
                (start, phrase.words, phrase.kind, evaluate(postfix).expression)
            )
            statements.append((expr_start, end, postfix))
    if not findings:
        return len(words), [], [], None, None, 0.0

    grants, licenses, covered_end = set(), set(), 0
    for _, end, postfix in sorted(statements, key=lambda item: (item[0], -item[1])):
        if end > covered_end:
            covered_end = end
            grants.add(evaluate(postfix))
            licenses.update(extract_license_ids(postfix))
    combined = combine("and", sorted(grants))
    confidence = max(_CONFIDENCE[kind] for _, _, kind, _ in findings)
    return (
        len(words),
        sorted(findings),
        sorted(licenses),
        combined.expression,
        combined.terms,
        confidence,
    )


def _find_phrases(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, int, _Phrase]]:
    """Return (start word, end word, phrase) for each match in single-spaced, space-padded text."""
    matches, position, end = [], 0, 0
    for match_end, phrase in automaton.iter(text):
        end += text.count(" ", position, match_end)
        position = match_end
        matches.append((end - phrase.words.count(" ") - 1, end, phrase))
    return matches


def _parse_expression_after(raw: bytes, position: int, phrase: _Phrase) -> list[str]:
    """Parse the expression after a tag or lead-in. A single-word lead-in requires a colon."""
    has_colon = raw[position : position + 1] == b":"
    if not has_colon and " " not in phrase.words:
        return []
    return to_postfix(
        tokenize_expression(raw, position + has_colon), known_only=phrase.kind != "tag"
    )
