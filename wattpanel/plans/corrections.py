"""Apply county corrections, either proposed by the repair jobs or manually reviewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from wattpanel.filesystem import SharedPath
from wattpanel.functions.codes import zero_pad
from wattpanel.functions.numbers import normalize_id
from wattpanel.functions.text import clean_name
from wattpanel.operators.joins import lookup_join, require_unique
from wattpanel.operators.rows import drop_missing
from wattpanel.plans import repairs
from wattpanel.plans.design import (
    CAPACITY_SOURCES,
    SCORE_MAX,
    SCORE_SUM,
    capacity_column,
)
from wattpanel.plans.enrichment import (
    COUNTY_CODE,
    MATCH_FLAGS,
    PLACE_KEY,
    attach_scores,
    load_scored_capacity,
)
from wattpanel.plans.restart import read_stage_csv
from wattpanel.registry import job
from wattpanel.scratch import materialize
from wattpanel.session import run_concurrently
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables


class Correction(NamedTuple):
    """A correction table's join keys, its corrected code column and the job that proposes it."""

    keys: tuple[str, ...]
    code: str
    propose: Callable[[SparkSession, str], DataFrame]


CORRECTIONS = {
    "name": Correction(PLACE_KEY, "suggested_fips", repairs.suggest_county_matches),
    "nearest": Correction(
        ("plant_code", "longitude", "latitude"),
        "suggested_fips",
        repairs.county_by_nearest_plant,
    ),
    "score": Correction(("fips_5",), "current_fips", repairs.orphan_shale_scores),
}
REPAIRED_COLUMNS = (
    "facilid",
    "utilid",
    "year",
    "filed_at",
    *map(capacity_column, CAPACITY_SOURCES.values()),
    *PLACE_KEY,
    "old_fips",
    "old_score",
    "fips_5",
    "code_source",
    SCORE_SUM,
    SCORE_MAX,
)
# Normalize manually entered keys to match the format used in the records.
_KEY_NORMALIZERS = {
    **dict.fromkeys(PLACE_KEY, clean_name),
    "plant_code": normalize_id,
    "fips_5": zero_pad,
}


def validate_correction_codes(kind: str, corrections_df: DataFrame) -> DataFrame:
    """Return normalized keys and a zero-padded `{kind}_code`. Raise if a key has multiple codes."""
    keys, code_col, _ = CORRECTIONS[kind]
    normalized_keys = [_KEY_NORMALIZERS.get(key, col)(key).alias(key) for key in keys]
    codes_df = corrections_df.select(
        *normalized_keys, zero_pad(code_col).alias(f"{kind}_code")
    )
    codes_df = drop_missing(codes_df, codes_df.columns).distinct()
    return require_unique(codes_df, keys, f"the {kind} corrections")


def apply_corrections(
    records_df: DataFrame, scores_df: DataFrame, corrections: Mapping[str, DataFrame]
) -> DataFrame:
    """Fill missing county codes by place name, falling back to coordinates, then remap scores
    from retired codes and rescore the records. No rows are dropped or duplicated."""
    df = records_df.withColumnsRenamed(
        {"fips_5": "old_fips", SCORE_SUM: "old_score"}
    ).drop(SCORE_MAX)
    code_cols = {"exact": "old_fips"}
    for kind in ("name", "nearest"):
        df, code_cols[kind] = (
            lookup_join(df, corrections[kind], CORRECTIONS[kind].keys),
            f"{kind}_code",
        )
    source_exprs = [
        when(col(code_col).isNotNull(), source)
        for source, code_col in code_cols.items()
    ]
    df = df.withColumns(
        {
            COUNTY_CODE: coalesce(*code_cols.values()),
            "code_source": coalesce(*source_exprs, lit("none")),
        }
    )
    remapped_df = lookup_join(
        scores_df.withColumn("fips_5", zero_pad("fips")),
        corrections["score"],
        ["fips_5"],
    )
    remapped_df = materialize(
        remapped_df.withColumn("fips", coalesce("score_code", "fips"))
    )
    return attach_scores(df, remapped_df).drop(
        "name_code", "nearest_code", *MATCH_FLAGS
    )


@job
def repair_county_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reviewed_dir: str | None = None,
) -> DataFrame:
    """Apply county corrections to the capacity records and the shale scores.

    Proposals are exported for review as `name_corrections.csv`, `nearest_corrections.csv` and
    `score_corrections.csv`. A file or directory with the same name in `reviewed_dir` overrides
    that proposal. The result is written to `repaired_capacity`, whose CSV export can be used as
    input to `study_from_stage_csv`.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if reviewed_dir and not SharedPath(spark, reviewed_dir).glob("*_corrections.csv"):
        raise FileNotFoundError(f"There are no reviewed corrections in {reviewed_dir}")

    def load_or_propose(kind: str) -> DataFrame:
        (keys, code_col, propose), name = CORRECTIONS[kind], f"{kind}_corrections"
        if (
            reviewed_dir
            and SharedPath(spark, path := f"{reviewed_dir}/{name}.csv").exists()
        ):
            return validate_correction_codes(
                kind, read_stage_csv(spark, path, [*keys, code_col])
            )
        return validate_correction_codes(
            kind, outputs.publish(name, propose(spark, data_dir))
        )

    correction_dfs = run_concurrently(
        spark, *[partial(load_or_propose, kind) for kind in CORRECTIONS]
    )
    corrections = dict(zip(CORRECTIONS, correction_dfs))
    repaired_df = apply_corrections(
        load_scored_capacity(tables), tables.scores, corrections
    )
    return outputs.publish("repaired_capacity", repaired_df).select(*REPAIRED_COLUMNS)
