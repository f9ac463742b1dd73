"""Test the q-gram filter against brute-force edit distance, using synthetic items and documents."""

import random

import numpy as np
import pytest

from tests.helpers import rows, table
from tests.llm.helpers import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wattpanel.llm import qgrams
from wattpanel.llm.decontamination import drop_contaminated, find_leaks
from wattpanel.llm.text import code_points

RNG = random.Random(0)
ITEM = generate_text(RNG, 50).rstrip(".")
OTHER = generate_text(RNG, 14).rstrip(".")
FILLER = generate_text(RNG, 40)


def fewest_edits(passage, text):
    row = np.zeros(len(text) + 1, dtype=int)
    offsets = np.arange(len(text) + 1)
    for char in code_points(passage):
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (code_points(text) != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = RNG.randrange(len(text))
        text = (
            text[:pos] + RNG.choice(["", *alphabet]) + text[pos + RNG.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("q, alphabet", [(3, "abcš"), (5, "ab"), (9, "abcdefg")])
def test_search_has_no_false_negatives_or_false_positives(q, alphabet, monkeypatch):
    monkeypatch.setattr(qgrams, "_SPAN", 256)
    monkeypatch.setattr(qgrams, "_MAX_HITS", 300)
    passages = [
        "".join(RNG.choices(alphabet, k=RNG.randint(30, 60))) for _ in range(40)
    ]
    lengths = np.array(list(map(len, passages)))
    max_edits = np.minimum(lengths // q - 1, 6)
    text = "".join(
        apply_random_edits(passage, RNG.randint(0, 10), alphabet)
        for passage in passages
    )
    chars = code_points("".join(passages))
    starts = np.cumsum(lengths) - lengths
    matches = qgrams.PassageIndex(chars, starts, lengths, max_edits, q).search(
        code_points(text)
    )
    min_edits = {
        passage: matches[matches[:, 0] == passage, 3].min() for passage in matches[:, 0]
    }
    expected = [fewest_edits(passage, text) for passage in passages]
    assert min_edits == {
        i: edits for i, edits in enumerate(expected) if edits <= max_edits[i]
    }
    assert 5 < len(min_edits) < 40


@pytest.mark.parametrize("q, alphabet", [(3, "abcš"), (6, "abcdefg")])
def test_sliding_window_search_matches_brute_force(q, alphabet, monkeypatch):
    monkeypatch.setattr(qgrams, "_SPAN", 64)
    rng = random.Random(q)
    lengths = np.full(30, 90)
    n_matched = 0
    passages = ["".join(rng.choices(alphabet, k=90)) for _ in lengths]
    chars = code_points("".join(passages))
    starts = np.cumsum(lengths) - lengths
    index = qgrams.PassageIndex(chars, starts, lengths, np.full(30, 4), q, window=40)
    for passage_id, passage in enumerate(passages):
        letters = list(passage[rng.randint(0, 46) :][:44])
        for pos in rng.sample(range(44), rng.randint(0, 10)):
            letters[pos] = rng.choice(["", "x", f"x{letters[pos]}"])
        text = "".join(letters)
        expected = min(fewest_edits(passage[pos : pos + 40], text) for pos in range(51))
        matches = index.search(code_points(text))
        assert matches[matches[:, 0] == passage_id, 3].min(initial=5) == min(
            expected, 5
        )
        n_matched += expected <= 4
    assert 5 < n_matched < 30


def test_finds_excerpts_at_every_offset(spark):
    item = generate_text(random.Random(1), 200).replace(".", "")
    words = item.split()
    verbatim = [item[pos : pos + 100] for pos in range(len(item) - 99)]
    edited = [
        "".join("x" if i % 10 == 5 else c for i, c in enumerate(text))
        for text in verbatim
    ]
    ngrams, short_ngrams = (
        [" ".join(words[pos : pos + n]) for pos in range(201 - n)] for n in (13, 12)
    )
    docs = documents(
        spark, *[f"qq {text} qq" for text in ngrams + verbatim + edited + short_ngrams]
    )
    benchmark_df = table(spark, "item_id bigint, text string", (1, item))
    leaks = collect_sorted_by_id(find_leaks(docs, benchmark_df), "leaks")
    expected = (
        [[0]] * len(ngrams + verbatim) + [[10]] * len(edited) + [[]] * len(short_ngrams)
    )
    assert [[leak.edits for leak in doc_leaks] for doc_leaks in leaks] == expected
    for (leak,), ngram in zip(leaks, ngrams):
        # With its two surrounding spaces, an 88-character n-gram is also within 10 edits of a
        # full passage.
        assert (leak.start, leak.end) == (
            (3, len(ngram) + 3) if len(ngram) < 88 else (0, len(ngram) + 4)
        )


@pytest.fixture
def benchmark(spark):
    items = (7, ITEM), (7, ITEM), (None, OTHER), (8, None), (9, ""), (10, FILLER[:12])
    return table(spark, "item_id bigint, text string", *items)


@pytest.mark.parametrize(
    "block_chars", [10**6, 300], ids=["one block", "several blocks"]
)
def test_finds_full_edited_and_partial_leaks(spark, benchmark, block_chars):
    prefix = f"𝒳 {generate_text(RNG, 40_000)} -- "
    texts = [
        f"{prefix}{ITEM}",
        ITEM.upper().replace(" ", "!!\n"),
        f"{FILLER} {apply_random_edits(ITEM, 12, 'xyz')} {FILLER}",
        ITEM[60:220],
        OTHER,
        OTHER[:40],
        OTHER[40:],
        " ".join(reversed(ITEM.split())),
        FILLER,
    ]
    leaks = collect_sorted_by_id(
        find_leaks(documents(spark, *texts), benchmark, block_chars=block_chars),
        "leaks",
    )
    item_ids = [{leak.item_id for leak in doc_leaks} for doc_leaks in leaks]
    assert item_ids == [{7}] * 4 + [{None}] + [set()] * 4
    assert (
        leaks[0][0].start == pytest.approx(len(prefix), abs=10)
        and leaks[0][0].edits == 0
    )
    assert leaks[0][-1].end == len(texts[0])


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, benchmark):
    clean_rows = [(None, FILLER), (2, None), (3, ""), (3, "")]
    docs = table(
        spark,
        "doc_id int, text string",
        (1, ITEM),
        (1, ITEM),
        (None, ITEM),
        *clean_rows,
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs, "leaks", "doc"), benchmark
    )
    assert rows(clean_df) == [(*row, "mine", "mine") for row in clean_rows]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 7
    assert rows(find_leaks(documents(spark), benchmark)) == []
