"""Report tests on the sf0.01 tables, validated against SQL, brute force or held-out labels."""

import html
import os
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.helpers import assert_same_rows, to_pandas
from wattpanel.llm import queries, sql


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def read(folder):
    return lambda name: pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def report(spark, folder):
    def run_report(query):
        result = to_pandas(query(spark, folder))
        return result.sort_values(result.columns[0], kind="stable", ignore_index=True)

    return run_report


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.language_model_scores, sql.UNIGRAM_SCORES),
        (queries.secret_spans, sql.SECRET_COUNTS),
        (queries.url_verdicts, sql.URL_RULE_MATCHES),
        (queries.near_duplicate_components, sql.SHINGLE_COMPONENTS),
    ],
    ids=["unigram scores", "secret counts", "url rules", "components"],
)
def test_report_matches_reference_sql(report, read, query, statement):
    conn, docs = duckdb.connect(), read("documents")
    training = docs[[zlib.crc32(b"%d" % i) % 10 != 0 for i in docs.doc_id]]
    for name, pdf in {
        "documents": docs,
        "training": training,
        "pages": read("pages"),
    }.items():
        conn.register(name, pdf)
    expected = conn.sql(statement).to_arrow_table().to_pandas()
    assert_same_rows(report(query)[expected.columns], expected)


def test_license_notice_phrases_map_to_base_labels(report, read):
    actual = report(queries.license_labels)
    texts = read("documents").text.str.lower()
    for phrase, label in zip(queries.BASE_PHRASES, ("cc-by", "gpl", "reserved")):
        expected = texts.str.contains(r"\b" + phrase.replace(" ", r"\W+") + r"\b")
        assert expected.any() and actual.base_labels.str.contains(label).equals(
            expected
        )
    assert actual.first_word.notna().equals(actual.n_base > 0)


def test_nearest_neighbor_recall(report, read):
    vectors = np.stack(read("embeddings").embedding).astype(float)
    hit_counts = [
        group.vec_id.isin(
            np.argsort(np.linalg.norm(vectors - vectors[query], axis=1))[1:11]
        ).sum()
        for query, group in report(queries.nearest_neighbors).groupby("query_id")
    ]
    assert len(hit_counts) == len(vectors) // 100 and np.mean(hit_counts) >= 9


def test_flags_all_verbatim_benchmark_leaks_and_few_other_documents(report, read):
    items = read("benchmark").text
    verbatim = read("documents").text.map(
        lambda text: any(item in text for item in items)
    )
    flagged = report(queries.benchmark_leaks).contaminated
    assert flagged[verbatim].all() and 0 < flagged.sum() < 1.3 * verbatim.sum()


def test_page_text_matches_article_element(report, read):
    articles = read("pages").html.str.extract("(?s)<article>(.*)</article>")[0]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", body)).split())
        for body in articles
    ]
    assert list(report(queries.page_texts).text) == expected


def test_mixture_targets_half_the_tokens_with_smoothed_language_weights(report):
    plan = report(queries.source_mixture)
    weights = plan.groupby("lang").n_tokens.sum() ** 0.7
    planned_shares = (plan.rate * plan.n_tokens).groupby(
        plan.lang
    ).sum() / plan.n_tokens.sum()
    assert list(planned_shares) == pytest.approx(
        list(weights / weights.sum() / 2), rel=1e-3
    )


def test_toxicity_recall_and_precision_on_held_out_labels(report, read):
    holdout = report(queries.toxicity_scores).merge(read("labels")).query("held_out")
    true_pos = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_pos >= 0.8 * holdout.toxic.sum()
        and true_pos >= 0.9 * holdout.predicted.sum()
    )
