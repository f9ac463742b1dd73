"""Resume the study from a stage's CSV export, preserving any manual corrections."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, struct

from wattpanel.estimation.ols import DUMMY, two_way_regression
from wattpanel.functions.codes import zero_pad
from wattpanel.operators.aggregates import match_metrics
from wattpanel.operators.columns import require_columns
from wattpanel.operators.rows import union_with_label
from wattpanel.plans.crosswalks import STATE_KEY, CountyLookup
from wattpanel.plans.design import (
    CAPACITY_SOURCES,
    SCORE_MAX,
    SCORE_SUM,
    capacity_column,
)
from wattpanel.plans.enrichment import (
    COUNTY_CODE,
    MATCH_FLAGS,
    attach_county_codes,
    attach_scores,
)
from wattpanel.plans.panels import build_analysis_rows, build_panel, store_panel
from wattpanel.plans.study import (
    SLOPE_COLUMNS,
    TERMS,
    TREATMENT,
    county_year_cells,
    estimate_on_plants,
    store_results_table,
)
from wattpanel.registry import job
from wattpanel.session import run_concurrently
from wattpanel.sources.csv import assign_types, read_csv
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

# Required columns for each starting stage, in addition to the year and capacity columns.
STAGE_COLUMNS = {
    "located": ("state", "county"),
    "coded": (COUNTY_CODE,),
    "scored": (COUNTY_CODE, SCORE_SUM),
}
_MEASURES = ("year", *map(capacity_column, CAPACITY_SOURCES.values()))
_STATE_COLUMNS = (*STATE_KEY, "state_name")
_COUNTY_COLUMNS = (
    *STATE_KEY,
    "county_name",
    "fips_county_2007",
    "fips_state_county_2007",
)
_CODES = ("fips_state", "fips_county", COUNTY_CODE)
_COLUMN_TYPES = {
    "year": "int",
    "filed_at": "timestamp_ntz",
    **dict.fromkeys(("longitude", "latitude", SCORE_SUM, SCORE_MAX), "double"),
}
_STAGE_BY_FLAG = {"has_county": "capacity_add_fips", "has_score": "capacity_add_shale"}


def read_stage_csv(
    spark: SparkSession, path: str, required: Sequence[str]
) -> DataFrame:
    """Read a stage's CSV export, keeping codes as strings.

    Header matching ignores case, whitespace and underscores.
    """

    def normalize(name: str) -> str:
        return re.sub(r"[\s_]", "", name.lower())

    name_map = {
        normalize(name): name for name in (*required, *_COLUMN_TYPES, *_CODES, "fips_5")
    }
    df = read_csv(
        spark, path, fold_names=lambda n: name_map.get(normalize(n), n), others="string"
    )
    require_columns(df, required, path)
    return assign_types(
        df, {n: _COLUMN_TYPES[n] for n in df.columns if n in _COLUMN_TYPES}, "string"
    )


@job
def study_from_stage_csv(
    spark: SparkSession,
    start_from: str,
    records_csv: str,
    out_dir: str | None = None,
    data_dir: str | None = None,
    state_csv: str | None = None,
    county_csv: str | None = None,
) -> DataFrame:
    """Resume the study from a stage's CSV export and run it through both regressions.

    `start_from` is `located`, `coded` or `scored`. The first two read shale scores from
    `data_dir`, and `located` also requires both crosswalks as CSV. The files are the source of
    truth: earlier stages are not recomputed. Writes the panel, the plant-level rows and the
    published results table.
    """
    _check_arguments(
        start_from, data_dir=data_dir, state_csv=state_csv, county_csv=county_csv
    )
    df = read_stage_csv(
        spark, records_csv, [*_MEASURES, *STAGE_COLUMNS[start_from]]
    ).drop(*MATCH_FLAGS)
    if start_from == "located":
        county_lookup = CountyLookup(
            read_stage_csv(spark, state_csv, _STATE_COLUMNS),
            read_stage_csv(spark, county_csv, _COUNTY_COLUMNS).select(*_COUNTY_COLUMNS),
        )
        df = attach_county_codes(df.drop(*_CODES), county_lookup)
    if start_from == "scored":
        df = df if SCORE_MAX in df.columns else df.withColumn(SCORE_MAX, lit(0.0))
        df = df.withColumn("fips_5", zero_pad(COUNTY_CODE)).fillna(
            0.0, [SCORE_SUM, SCORE_MAX]
        )
    else:
        df = attach_scores(
            df.drop(SCORE_SUM, SCORE_MAX), Tables(spark, data_dir).scores
        )

    out = Outputs(spark, out_dir)
    analysis_df = _store_analysis_rows(out, df)
    plant_results, county_results = run_concurrently(
        spark,
        lambda: _run_plant_study(out, analysis_df),
        lambda: _run_county_study(out, analysis_df),
    )
    results = union_with_label(
        "study", {"plant_did_study": plant_results, "county_did_study": county_results}
    )
    slopes = results.where(col("term") == TREATMENT)
    return slopes.select(
        lit(start_from).alias("start_from"), "study", "outcome", *SLOPE_COLUMNS
    )


def _check_arguments(start_from: str, **paths: str | None) -> None:
    if start_from not in STAGE_COLUMNS:
        raise ValueError(f"start_from must be one of {', '.join(STAGE_COLUMNS)}")
    required = {"located": list(paths), "coded": ["data_dir"], "scored": []}[start_from]
    if missing := [name for name in required if not paths[name]]:
        raise ValueError(
            f"To start from {start_from} records, also give {', '.join(missing)}"
        )


def _store_analysis_rows(out: Outputs, scored: DataFrame) -> DataFrame:
    """Write plant-level rows, measuring lookup match rates over all records in the same pass."""
    metrics = {
        stage: struct(*[expr.alias(name) for name, expr in match_metrics(flag).items()])
        for flag, stage in _STAGE_BY_FLAG.items()
        if flag in scored.columns
    }
    observation = Observation()
    if metrics:
        scored = scored.observe(
            observation, *[expr.alias(stage) for stage, expr in metrics.items()]
        )
    analysis_df = out.table(
        "plant_analysis_rows", build_analysis_rows(scored), MATCH_FLAGS
    )
    for stage, stage_metrics in observation.get.items() if metrics else ():
        out.report(stage, **stage_metrics.asDict())
    return analysis_df


def _run_plant_study(out: Outputs, analysis_df: DataFrame) -> DataFrame:
    estimates = estimate_on_plants(analysis_df)
    store_results_table(out, estimates)
    return estimates


def _run_county_study(out: Outputs, analysis_df: DataFrame) -> DataFrame:
    """Build and write the county panel, then fit the county-level regression.

    The panel uses the same records as `analysis_df`, but never truncates county codes.
    """
    scored = analysis_df.withColumn("fips_5", zero_pad(COUNTY_CODE))
    cells = county_year_cells(store_panel(out, build_panel(scored)))
    return two_way_regression(cells, TERMS, DUMMY).estimates()
