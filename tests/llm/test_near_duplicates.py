"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, greatest, least

from tests.helpers import assert_same_rows, rows, table
from tests.llm.helpers import (
    documents,
    tokenize_ascii,
    generate_text,
    with_conflicting_columns,
)
from wattpanel.llm import near_duplicates
from wattpanel.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wattpanel.llm.prefixes import with_prefixes
from wattpanel.llm.shingles import shingle_sets
from wattpanel.scratch import materialize


def shingles(text, width):
    words = tokenize_ascii(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_similar_pairs(texts, width, threshold_pct):
    sets = [shingles(text, width) for text in texts]
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            yield i, j, len(a & b) / len(a | b)


def generate_near_duplicate_chains(rng, n_texts):
    """Generate texts by slightly editing earlier ones, so clusters form chains, not star graphs."""
    texts = [generate_text(rng, rng.randint(30, 90)).split() for _ in range(6)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 3)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_connected_components_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    long_text = generate_text(rng, 20_000)
    numeric_text = " ".join(map(str, range(9 + width)))
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b",
        "a b a b",
        "a",
        "a\0",
    ]
    edge_cases += ["x" * 40, "x" * 39 + "y"]
    at_threshold = [numeric_text, numeric_text[2 * (100 - percent) // 10 :]]
    texts = [
        *generate_near_duplicate_chains(rng, 200),
        *edge_cases,
        *at_threshold,
        long_text,
        long_text[300:],
    ]
    rng.shuffle(texts)
    labels = list(range(len(texts)))
    for i, j, _ in brute_force_similar_pairs(texts, width, percent):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    sets = [shingles(text, width) for text in texts]
    expected = [
        (i, len(s), labels[i], sets.index(s) if s else i) for i, s in enumerate(sets)
    ]
    result = find_near_duplicates(documents(spark, *texts), width, percent / 100)
    assert rows(result.members) == expected


def test_all_links_returns_every_similar_pair(spark):
    texts = list(dict.fromkeys(generate_near_duplicate_chains(random.Random(1), 120)))
    links = find_near_duplicates(documents(spark, *texts), 3, 0.8, all_links=True).links
    ordered_ids = least("doc_id_a", "doc_id_b"), greatest("doc_id_a", "doc_id_b")
    assert_same_rows(
        links.select(*ordered_ids, "jaccard"),
        list(brute_force_similar_pairs(texts, 3, 80)),
    )


def test_large_cluster_has_linear_link_count(spark):
    original = generate_text(random.Random(2), 100)
    result = find_near_duplicates(
        documents(spark, *[f"{original} copy{i}" for i in range(1500)])
    )
    assert rows(result.members.groupBy("component_id").count()) == [(0, 1500)]
    assert result.links.count() < 3 * 1500


def test_prefixes_are_independent_of_block_count(spark):
    docs = documents(spark, None, *generate_near_duplicate_chains(random.Random(3), 40))
    shingles_df = materialize(shingle_sets(docs, 3).withColumn("node", col("doc_id")))
    single_block_df, multi_block_df = (
        with_prefixes(shingles_df, 2000, Fraction(4, 5), per_block=size)
        for size in (9999, 60)
    )
    assert rows(single_block_df) == rows(multi_block_df)


@pytest.mark.parametrize("max_ids", [1000, -1], ids=["broadcast", "shuffle"])
def test_keeps_one_row_per_cluster(spark, monkeypatch, max_ids):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", max_ids)
    a, b, c = (generate_text(random.Random(seed), 60) for seed in range(3))
    expected_rows = [(None, c), (1, a), (4, b), (5, None), (6, ""), (7, "")]
    duplicate_rows = [(2, a.upper()), (3, f"{a} more"), (4, b)]
    docs = table(spark, "doc_id bigint, text string", *duplicate_rows, *expected_rows)
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs, "size", "node")
    )
    assert rows(deduplicated_df) == [(*row, "mine", "mine") for row in expected_rows]


def test_handles_empty_input(spark):
    assert rows(drop_near_duplicates(documents(spark))) == []
