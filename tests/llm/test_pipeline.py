"""End-to-end pipeline tests on a synthetic corpus with known cases. The credential is fake."""

import random

import pytest

import corpus_pipeline
from tests.helpers import rows, table
from tests.llm.helpers import (
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)
from wattpanel.scratch import materialize

RNG = random.Random(0)
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(RNG, 40)
TEXTS = {
    i: generate_text(RNG, 80) if i >= 30 else generate_toxic_text(RNG)
    for i in range(150)
}
TEXTS |= {
    200: TEXTS[40],
    201: TEXTS[41] + " one more",
    202: f"{generate_text(RNG, 50)} {BENCHMARK_ITEM}",
    203: "the password=MadeUpForTheTest here",
    204: None,
    205: "",
    206: generate_text(RNG, 20_000),
    None: generate_text(RNG, 80),
}


def write_corpus(spark, folder, texts):
    records = [
        (i, text, "en", f"s{i % 2}" if i else None, len(text or ""))
        for i, text in texts.items()
    ]
    tables = {
        "documents": table(spark, SCHEMA, *records, *records[50:51]),
        "labels": spark.range(5, 120).selectExpr(
            "id AS doc_id", "int(id < 30) AS toxic"
        ),
        "benchmark": table(spark, "item_id bigint, text string", (0, BENCHMARK_ITEM)),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), TEXTS)
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc", "leaks", "size"
    )
    snapshots = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
        snapshots.append(docs.collect())
    return snapshots


def test_each_filter_drops_only_expected_documents(results):
    ids = [{row.doc_id for row in snapshot} for snapshot in results]
    assert [ids[i] - ids[i + 1] for i in range(4)] == [
        set(range(30)),
        {200, 201},
        {202},
        set(),
    ]
    assert len(results[2]) == len(ids[2])


def test_only_redacted_document_is_modified_before_mixing(results):
    (changed_row,) = set(results[4]) - set(results[0])
    assert changed_row[:5] == (203, "the password=[SECRET] here", "en", "s1", 26)


def test_mixture_samples_from_filtered_documents(results):
    sampled_rows = {row[:8] for row in results[5]}
    assert (
        sampled_rows < set(results[4])
        and 0.3 < len(sampled_rows) / len(results[4]) < 0.9
    )
    assert all(row.n_tokens and row.rate for row in results[5])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))) == []
