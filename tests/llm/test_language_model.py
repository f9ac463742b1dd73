"""Test the HMM language model against brute-force path enumeration and on held-out text."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows, table
from tests.llm.helpers import (
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    tokenize_ascii,
    generate_text,
    with_conflicting_columns,
)
from wattpanel.llm.hmm import Hmm
from wattpanel.llm.language_model import train_language_model

SEQUENCES = [[0, 2, 1, 1], [3], [2, 2, 0, 3, 1], [1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array(list(map(len, SEQUENCES)))
RNG = random.Random(0)
# Two synthetic languages with disjoint syllable sets.
TEXTS = [generate_text(RNG, 60, SYLLABLES[i % 2 :: 4]) for i in range(90)]
TRAINING_TEXTS = [*TEXTS[:80], None, "", " \t\n", "ÉCOLE École\xa0x\x0bY", TEXTS[0]]


@pytest.fixture(scope="module")
def hmm():
    return Hmm.from_counts(np.random.default_rng(0).gamma(1, 5, size=(1 + 3 + 4, 3)))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, *TRAINING_TEXTS)
    return train_language_model(
        docs, states=8, own_symbols=40, classes=64, listed_tokens=60
    )


def enumerate_state_paths(hmm, sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = hmm.transition[path[:-1], path[1:]].prod()
        yield path, hmm.start[path[0]] * transition_prob * hmm.emission[
            sequence, path
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths(hmm):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(hmm, sequence)))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected, rel=1e-12)


def test_expected_counts_weight_paths_by_posterior(hmm):
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        likelihood = sum(p for _, p in enumerate_state_paths(hmm, sequence))
        for path, p in enumerate_state_paths(hmm, sequence):
            row_idx = [
                0,
                *[1 + state for state in path[:-1]],
                *[4 + symbol for symbol in sequence],
            ]
            np.add.at(expected, (row_idx, path * 2), p / likelihood)
    assert hmm.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected, rel=1e-5)


def test_em_iterations_never_decrease_likelihood(hmm):
    log_likelihoods = []
    for _ in range(5):
        log_likelihoods.append(hmm.log10_likelihoods(SYMBOLS, LENGTHS).sum())
        hmm = Hmm.from_counts(hmm.expected_counts(SYMBOLS, LENGTHS), prior=1e-9)
    assert log_likelihoods == sorted(log_likelihoods)


def test_token_counts_and_unigram_baseline_match_reference(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize_ascii(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [
        *TEXTS[78:82],
        None,
        "",
        "école Écolex never-seen y",
        generate_text(RNG, 30_000),
        "x" * 9000,
    ]
    records = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    expected = []
    for doc_id, text in records:
        token_counts = [counts[token] for token in [*tokenize_ascii(text), None]]
        baseline = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), baseline)
        )
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", *records), "row", "score"
    )
    scored_df = model.score(docs).where("score < 0 AND score > -1e9")
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert_same_rows(scored_df.drop("score"), expected)


def test_beats_baseline_on_held_out_text_but_not_mixed_languages(spark, model):
    mixed_text = " ".join(itertools.chain(*zip(TEXTS[80].split(), TEXTS[81].split())))
    scored_df = model.score(documents(spark, mixed_text, *TEXTS[80:]))
    gains = collect_sorted_by_id(
        scored_df.selectExpr("doc_id", "(score - unigram_score) / n_tokens AS gain"),
        "gain",
    )
    assert gains[0] < 0 and min(gains[1:]) > 0.1


def test_smoothed_word_counts_sum_to_class_mass(model):
    vocabulary = model.vocabulary.toArrow()
    lexicon = model.lexicon
    symbols = lexicon.look_up(vocabulary["token"].combine_chunks())[0]
    smoothed_counts = np.bincount(
        symbols, vocabulary["count"].to_numpy() + 0.1, lexicon.n_symbols
    )
    assert smoothed_counts[lexicon.n_own :] + 0.1 == pytest.approx(lexicon.class_mass)


def test_handles_empty_input(spark, model):
    assert rows(model.score(documents(spark))) == []
    empty_model = train_language_model(documents(spark), iterations=1, classes=10)
    assert_same_rows(empty_model.score(documents(spark, "a b")), [(0, 3, 0, -3.0, 0.0)])
