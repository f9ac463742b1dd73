"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Toxicity filtering runs before deduplication, so that a clean near-duplicate of a toxic document is
not dropped with it. Mixing runs last because it needs the final token counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattpanel.cli import main
from wattpanel.llm.decontamination import drop_contaminated
from wattpanel.llm.mixing import mix_corpus, explode_copies, with_tokens_and_topic
from wattpanel.llm.near_duplicates import drop_near_duplicates
from wattpanel.llm.secrets import redact_secrets
from wattpanel.llm.toxicity import train_toxicity_model
from wattpanel.scratch import ScratchTable
from wattpanel.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Each row is classified on its full text only, so duplicates get the same prediction. Null and
    empty texts are kept, and all columns are preserved. Nothing is dropped unless the labels
    include both classes.
    """
    tables = Tables(spark, sf_dir)
    return train_toxicity_model(
        tables.read("documents"), tables.read("labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Duplicate
    rows are reduced to one. Null and empty texts never match other documents, long texts are
    compared in full, and all columns are preserved.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Duplicates are kept or dropped together. Null and empty texts are kept, and all columns are
    preserved.
    """
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for the modified texts.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    return redact_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic distributions.

    Adds or replaces `n_tokens`, `topic`, the sampling `rate`, and `copy`, which exceeds 1 where
    underrepresented documents are upsampled. A null source or language is treated as its own
    category, and texts without words are not sampled.
    """
    return explode_copies(mix_corpus(with_tokens_and_topic(docs)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces empty output.

    Each stage's output is written to shared storage as Parquet and read back by the next stage.
    """
    docs = Tables(spark, sf_dir).read("documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.frame
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
