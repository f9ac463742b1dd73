"""Test raking against a dense reference implementation, and sampling against target marginals."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, get_query_plan, rows, table, to_pandas
from tests.llm.helpers import documents, with_conflicting_columns
from wattpanel.llm import mixing
from wattpanel.llm.mixing import mix_corpus, rake, explode_copies, with_tokens_and_topic


@pytest.mark.parametrize("many_levels", [False, True])
def test_raking_matches_dense_proportional_fitting(spark, monkeypatch, many_levels):
    if many_levels:
        monkeypatch.setattr(mixing, "_MAX_BROADCAST_LEVELS", 0)
        monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 4)
    tokens = np.array([[50, 20, 10], [30, 25, 15]])
    row_targets = np.array([0.25, 0.75])
    col_targets = np.sqrt(tokens.sum(0)) / np.sqrt(tokens.sum(0)).sum()
    weights = tokens.astype(float)
    for _ in range(100):
        weights *= (150 * row_targets / weights.sum(1))[:, None]
        weights *= 150 * col_targets / weights.sum(0)
    indices = list(itertools.product(range(2), range(3)))
    cells = table(
        spark,
        "a int, b int, tokens bigint",
        *[(*idx, int(tokens[idx])) for idx in indices],
    )
    raked_df = rake(cells, {"a": {0: 1, 1: 3, 2: 5}, "b": 0.5})
    assert_same_rows(
        raked_df, [(*idx, tokens[idx], weights[idx]) for idx in indices], rel=1e-4
    )


def test_sample_matches_target_marginals(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 7)) AS source",
        "IF(id % 5 = 0, NULL, 'en') AS lang",
        "string(id % 11 < 2) AS topic",
        "10 + id % 13 AS n_tokens",
    )
    targets = {"source": 0.0, "lang": {"en": 1, None: 1}, "topic": 1.0}
    mixed_df = mix_corpus(docs, targets, budget=0.6)
    assert "Python" not in get_query_plan(mixed_df)
    corpus_pdf = to_pandas(docs)
    sample_pdf = to_pandas(explode_copies(mixed_df))
    assert sample_pdf.n_tokens.sum() == pytest.approx(
        0.6 * corpus_pdf.n_tokens.sum(), rel=0.02
    )
    assert sample_pdf["copy"].max() == 2
    marginals = {"source": [1 / 8] * 8, "lang": [0.5, 0.5], "topic": [9 / 11, 2 / 11]}
    for column, expected in marginals.items():
        shares = (
            sample_pdf.groupby(column, dropna=False).n_tokens.sum()
            / sample_pdf.n_tokens.sum()
        )
        assert list(shares) == pytest.approx(expected, abs=0.01)


def test_infeasible_targets_log_warning(spark, caplog):
    cells = table(spark, "a int, b int, tokens bigint", (0, 0, 10), (1, 1, 10))
    raked_df = rake(cells, {"a": {0: 1, 1: 1}, "b": {0: 1, 1: 3}})
    assert_same_rows(raked_df.select("weight"), [(5.0,), (15.0,)])
    assert "cannot all be met" in caplog.text


def test_counts_tokens_and_assigns_topics(spark):
    texts = (
        None,
        " \t",
        "A theorem,\na Protein. market",
        "market license",
        "a " * 99_999 + "court",
    )
    enriched_df = with_tokens_and_topic(
        with_conflicting_columns(documents(spark, *texts), "topic")
    )
    assert rows(enriched_df.drop("text")) == [
        (0, 0, "general"),
        (1, 0, "general"),
        (2, 5, "science"),
        (3, 2, "business"),
        (4, 100_000, "legal"),
    ]


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    records = (
        (None, "a", 4),
        (1, "a", 4),
        (1, "a", 4),
        (2, "a", None),
        (3, "b", 0),
        (4, "c", 12),
    )
    docs = table(spark, "doc_id int, source string, n_tokens int", *records)
    docs = with_conflicting_columns(docs, "rate", "doc", "n", "level_0")
    mixed_df = mix_corpus(docs, {"source": {"a": 1, "b": 1}}, budget=1).where(
        col("n") == "mine"
    )
    expected = [(None, 2), (1, 2), (1, 2), (2, 0), (3, 0), (4, 0)]
    assert rows(mixed_df.select("doc_id", "copies")) == expected
    assert rows(mix_corpus(docs.limit(0), {"source": 1.0})) == []
