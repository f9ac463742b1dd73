"""Test the string kernel against a reference implementation and the classifier on held-out text.

The toxic sentences are synthetic test data.
"""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows, table
from tests.llm.helpers import (
    collect_sorted_by_id,
    documents,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)
from wattpanel.llm import phrases
from wattpanel.llm.sentences import split_sentences
from wattpanel.llm.string_kernel import KernelSvm, SubsequenceKernel
from wattpanel.llm.toxicity import train_toxicity_model

KERNEL = SubsequenceKernel()
WORDS = ["idiot", "idxiot", "banana", "bananas", "é", "editor"]


def subsequences(word):
    weights, padded = Counter(), f"^{word}$"
    for length in KERNEL.lengths:
        for indices in itertools.combinations(range(len(padded)), length):
            if (gaps := indices[-1] - indices[0] + 1 - length) <= KERNEL.max_gaps:
                weights["".join(padded[i] for i in indices)] += KERNEL.decay**gaps
    norm = np.linalg.norm(list(weights.values()))
    return Counter({key: weight / norm for key, weight in weights.items()})


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 80) if i % 4 else generate_toxic_text(rng)
        for i in range(240)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(242)]
    edge_case_rows = (0, 1), (1, None), (None, 1), (999, 1)
    labels = table(spark, "doc_id bigint, toxic int", *label_rows, *edge_case_rows)
    return train_toxicity_model(
        documents(spark, *texts, None, ""), labels, landmarks=120
    )


def test_kernel_counts_gapped_subsequences():
    vectors = list(map(subsequences, WORDS))
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    assert np.allclose(
        KERNEL.matrix(pa.array(WORDS), pa.array(WORDS)), expected, atol=1e-6
    )


def test_hard_margin_svm_has_minimum_margin_of_one():
    signs = np.array([1.0, 1, -1, -1, -1, -1])
    words = pa.array(WORDS)
    svm = KernelSvm.fit(KERNEL, words, signs, np.full(6, 1e4), landmarks=words)
    assert (signs * svm.margins(words, floor=-9.0)).min() == pytest.approx(1, abs=0.01)


def test_split_sentences_normalizes_obfuscated_words():
    sentences = split_sentences(pa.array(["A B!c. two\nW.o.R.D x", "", "you f o o l"]))
    words = np.split(
        np.array(sentences.vocabulary.take(sentences.codes)), sentences.starts[1:]
    )
    assert list(map(" ".join, words)) == ["a bc", "two", "word x", "you fool o o l"]
    assert list(sentences.rows) == [0, 0, 0, 2]


def test_long_word_is_chunked_without_truncation():
    sentences = split_sentences(pa.array(["é" * 2500]))
    assert list(map(len, sentences.vocabulary.take(sentences.codes).to_pylist())) == [
        1000,
        1000,
        500,
    ]


def test_held_out_accuracy(spark, model):
    rng = random.Random(1)
    texts = [
        generate_toxic_text(rng) if i % 2 else generate_text(rng, rng.randint(1, 300))
        for i in range(200)
    ]
    scores = np.array(
        collect_sorted_by_id(model.score(documents(spark, *texts)), "toxicity")
    )
    assert np.mean((scores >= 0.7) == np.arange(200) % 2) >= 0.98


@pytest.mark.parametrize(
    "disguise", ["idiiot", "i.d.i.o.t", "m o r o n", "imbcile", "IMBE3CILE"]
)
def test_detects_obfuscated_insults(model, disguise):
    assert (
        model.probabilities(
            pa.array([generate_toxic_text(random.Random(2), [disguise])])
        )[0]
        >= 0.7
    )


@pytest.mark.parametrize("split", ["id iot", "mo ron", "imb ecile"])
def test_detects_insults_split_by_space(model, split):
    assert (
        model.probabilities(pa.array([generate_toxic_text(random.Random(2), [split])]))[
            0
        ]
        >= 0.7
    )


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng = random.Random(4)
    benign_words = ["go", "drop", "dead"]
    texts = [
        (
            " ".join(f"{generate_text(rng, 8)} {word}" for word in benign_words * 3)
            if i % 4
            else generate_toxic_text(rng, [" ".join(benign_words)])
        )
        for i in range(280)
    ]
    labels = table(
        spark, "doc_id bigint, toxic int", *[(i, int(i % 4 == 0)) for i in range(240)]
    )
    model = train_toxicity_model(documents(spark, *texts), labels, landmarks=120)
    assert (
        list(model.probabilities(pa.array(texts[240:])) >= 0.7)
        == [True, *[False] * 3] * 10
    )


def test_phrase_margins_match_brute_force_sliding_windows(monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK_CHARS", 50)
    rng = random.Random(5)
    training = pa.array(["ba ke", "li mo nu", "pen dor", "wil gan", "se ti"])
    signs = np.array([1.0, 1, -1, -1, -1])
    svm = KernelSvm.fit(
        SubsequenceKernel(ends="  "), training, signs, np.full(5, 9.0), training
    )
    texts = [
        generate_text(rng, rng.randint(1, 12)).replace(".", "") for _ in range(100)
    ]
    expected = []
    for words in map(str.split, texts):
        windows = [
            " ".join(words[i : i + n])
            for n in (2, 3)
            for i in range(len(words) - n + 1)
        ]
        expected.append(
            svm.margins(pa.array(windows, pa.string()), floor=0.0).max(initial=0) or -1
        )
    assert np.allclose(
        phrases.compute_phrase_margins(svm, split_sentences(pa.array(texts))), expected
    )
    assert 5 < expected.count(-1) < 95


def test_model_handles_edge_case_rows_and_column_conflicts(spark, model):
    rng = random.Random(3)
    clean = [
        (None, generate_text(rng, 50_000)),
        (2, None),
        (3, ""),
        (3, ""),
        (4, "?! 1"),
        (5, "z" * 9999),
    ]
    toxic = [(1, generate_toxic_text(rng))] * 2 + [
        (6, " ".join(generate_toxic_text(rng) for _ in range(300)))
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id int, text string", *clean, *toxic), "toxicity"
    )
    assert rows(model.drop_toxic(docs)) == [(*row, "mine") for row in clean]
    assert model.score(docs).where("toxicity BETWEEN 0 AND 1").count() == 9
    assert rows(model.score(documents(spark))) == []


def test_model_trained_without_labels_scores_zero(spark):
    docs = documents(spark, "you idiot")
    model = train_toxicity_model(docs, table(spark, "doc_id bigint, toxic int"))
    assert collect_sorted_by_id(model.score(docs), "toxicity") == [0.0]
