"""Report queries that run each operator with its standard settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from wattpanel.llm.decontamination import find_leaks
from wattpanel.llm.html_text import extract_main_text
from wattpanel.llm.language_model import train_language_model
from wattpanel.llm.licenses import scan_licenses
from wattpanel.llm.mixing import mix_corpus, with_tokens_and_topic
from wattpanel.llm.near_duplicates import find_near_duplicates
from wattpanel.llm.neighbors import build_index
from wattpanel.llm.secrets import scan_secrets
from wattpanel.llm.toxicity import THRESHOLD, train_toxicity_model
from wattpanel.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, is_symbol_heavy
from wattpanel.scratch import materialize
from wattpanel.sources.tables import Tables

BASE_SECRETS = ("assign", "access", "hex")
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def fold(n_folds: int) -> Column:
    """Assign each document a fold from the CRC32 of its id, reproducible in any engine."""
    return crc32(col("doc_id").cast("string")) % n_folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model and a unigram baseline.

    Both are trained on 90% of the documents; the rest are held out to measure generalisation.
    """
    docs = Tables(spark, data_dir).read("documents")
    held_out = fold(10) == 0
    model = train_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a digest for `BASE_SECRETS` kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    linked_spans = F.filter("secrets", lambda span: size(span.linked_kinds) > 0)
    return scan_secrets(
        Tables(spark, data_dir).read("documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ],
        sha2(format_spans(filter_by_kind(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(linked_spans).cast("bigint").alias("n_linked"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licences, and locate the three most common notice phrases."""
    scanned = scan_licenses(Tables(spark, data_dir).read("documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels(col("base.expression")).alias("base_labels"),
        format_labels(concat("base.expression", "licenses")).alias("labels"),
        col("confidence").alias("score"),
        "expression",
        "terms",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, by explicit rule or by its URL template's junk rate."""
    pages = Tables(spark, data_dir).read("pages")
    verdicts = filter_urls(pages, is_symbol_heavy(col("html")), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = Tables(spark, data_dir).read("embeddings")
    neighbors = build_index(embeddings, neighbors=10).search(
        embeddings.where("vec_id % 100 = 0")
    )
    return neighbors.withColumnRenamed("distance", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the matching spans."""
    tables = Tables(spark, data_dir)
    spans = transform(
        "leaks", lambda leak: concat_ws(":", leak.item_id, leak.start, leak.end)
    )
    return find_leaks(tables.read("documents"), tables.read("benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("bigint").alias("n_items"),
        array_min("leaks.edits").alias("fewest_edits"),
        array_join(spans, ",").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(Tables(spark, data_dir).read("pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mixture that uses half the tokens and rebalances sources, languages and topics."""
    annotated = with_tokens_and_topic(Tables(spark, data_dir).read("documents"))
    return mix_corpus(
        materialize(annotated.select("doc_id", "source", "lang", "topic", "n_tokens"))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a similarity of at least 0.9."""
    docs = Tables(spark, data_dir).read("documents")
    return find_near_duplicates(docs, width=3, threshold=0.9).members


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    tables = Tables(spark, data_dir)
    held_out = fold(3) == 1
    docs = tables.read("documents")
    model = train_toxicity_model(docs, tables.read("labels").where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
