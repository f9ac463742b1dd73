"""Resumable end-to-end study pipeline, from raw tables to the published results table."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattpanel import __version__
from wattpanel.filesystem import SharedPath
from wattpanel.operators.columns import MissingColumnError
from wattpanel.operators.joins import DuplicateKeyError
from wattpanel.operators.small import create_summary_df
from wattpanel.plans.crosswalks import (
    CountyLookup,
    clean_county_sheet,
    clean_state_sheet,
)
from wattpanel.plans.enrichment import (
    attach_county_codes,
    attach_scores,
    clean_filings,
    clean_register,
    registered_plants,
    roll_up_scores,
    store_coded_capacity,
    store_coded_generation,
    store_located,
    store_scored_capacity,
)
from wattpanel.plans.panels import (
    build_analysis_rows,
    build_panel,
    require_capacities,
    store_panel,
)
from wattpanel.plans.study import (
    estimate_on_counties,
    estimate_on_plants,
    store_results_table,
)
from wattpanel.registry import job
from wattpanel.session import run_once, run_concurrently
from wattpanel.sources.files import dataset_signature
from wattpanel.sources.outputs import Outputs
from wattpanel.sources.tables import Tables

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_FINISHED.json"

_CROSSWALKS = ("state_crosswalk", "county_crosswalk")
# Dependencies of each stage (input tables and upstream stages), in topological order.
STAGE_INPUTS = {
    "state_crosswalk": ("state_sheet",),
    "county_crosswalk": ("county_sheet",),
    "capacity_add_location": ("plant_capacity", "plant_locations"),
    "generation_add_location": ("plant_generation", "plant_locations"),
    "capacity_add_fips": ("capacity_add_location", *_CROSSWALKS),
    "generation_add_fips": ("generation_add_location", *_CROSSWALKS),
    "capacity_add_shale": ("capacity_add_fips", "shale_scores"),
    "county_year_panel": ("capacity_add_shale",),
    "plant_analysis_rows": ("capacity_add_shale",),
    "county_did_study": ("county_year_panel",),
    "plant_did_study": ("plant_analysis_rows",),
    "published_results_table": ("plant_did_study",),
}
_TABLES = sorted(set().union(*STAGE_INPUTS.values()) - set(STAGE_INPUTS))


class StudyRun:
    """Runs pipeline stages that read input tables or the stored outputs of upstream stages.

    Each stage finishes by writing a completion marker with a fingerprint of its inputs. The marker
    is stored in the stage's table directory, so starting to overwrite the table invalidates it.
    """

    def __init__(self, tables: Tables, out: Outputs):
        self.out = out
        self.sizes: dict[str, int] = {}
        self.frames: dict[str, DataFrame] = {}
        self._versions: dict[str, str] = {}

        def load_table(name: str) -> None:
            self._versions[name] = dataset_signature(out.spark, tables.path(name))
            self.frames[name] = tables.read(name)

        run_concurrently(out.spark, *[partial(load_table, name) for name in _TABLES])

    def stage(self, name: str, build_fn: Callable[..., DataFrame]) -> None:
        """Build and store a stage with `build_fn`, unless its stored output is up to date."""
        inputs = STAGE_INPUTS[name]
        versions = [
            __version__,
            name,
            self.out.dta,
            *[self._versions[source] for source in inputs],
        ]
        fingerprint = hashlib.sha256(json.dumps(versions).encode()).hexdigest()
        path = SharedPath(
            self.out.spark, self.out.path(f"{name}.parquet/{COMPLETION_MARKER}")
        )
        marker = _read_completion_marker(path)
        if marker.get("fingerprint") == fingerprint:
            log.info("%s: already finished", name)
        else:
            if marker:
                path.write_text("{}")
            result = build_fn(*[self.frames[source] for source in inputs])
            if not self.out.has_stored(name):
                self.out.table(name, result)
            marker = {"fingerprint": fingerprint, "n_rows": self.out.size(name)}
            path.write_text(json.dumps(marker))
        self._versions[name], self.sizes[name] = fingerprint, marker["n_rows"]
        self.frames[name] = self.out.read(name)

    def validate(self, checks: Mapping[tuple[str, ...], Callable[[], object]]) -> list:
        """Run every check, and return their results or raise the first failure.

        A failed check invalidates existing outputs of its stages and of all downstream stages.
        """
        results, failures, stale_stages = [], [], set()
        for stages, check in checks.items():
            try:
                results.append(check())
            except (MissingColumnError, DuplicateKeyError) as exc:
                failures.append(exc)
                stale_stages.update(stages)
        if not failures:
            return results
        for name, inputs in STAGE_INPUTS.items():
            if stale_stages.intersection(inputs):
                stale_stages.add(name)
        self.out.withdraw(sorted(stale_stages))
        raise failures[0]


@job
def full_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, dta: bool = False
) -> DataFrame:
    """Run and store all twelve stages of the study, and return the row count of each.

    A rerun with the same output directory skips completed stages and rebuilds those whose inputs
    changed. All validation runs before any filings are written. With `dta`, every stage is also
    exported as `.dta` files.
    """
    out = Outputs(spark, out_dir, dta)
    run = StudyRun(Tables(spark, data_dir), out)
    frames = run.frames
    count_registered = run_once(registered_plants)

    def run_crosswalk_stage(
        name: str, clean_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        run.stage(name, lambda sheet: out.publish(name, clean_fn(sheet)))

    def run_location_stages(
        filing_type: str, store_fn: Callable[..., DataFrame]
    ) -> None:
        name = f"{filing_type}_add_location"
        run.stage(
            name, partial(store_located, out, name, count_registered=count_registered)
        )
        add_fips = partial(attach_county_codes, directory=county_lookup)
        run.stage(f"{filing_type}_add_fips", lambda df, *_: store_fn(out, add_fips(df)))

    def run_county_study() -> None:
        run.stage("county_year_panel", lambda df: store_panel(out, build_panel(df)))
        run.stage("county_did_study", partial(estimate_on_counties, out))

    def run_plant_study() -> None:
        run.stage("plant_analysis_rows", build_analysis_rows)
        run.stage("plant_did_study", estimate_on_plants)
        run.stage("published_results_table", partial(store_results_table, out))

    def run_capacity_branch() -> None:
        run_location_stages("capacity", store_coded_capacity)
        run.stage(
            "capacity_add_shale",
            lambda capacity, scores: store_scored_capacity(
                out, attach_scores(capacity, scores)
            ),
        )
        run_concurrently(spark, run_county_study, run_plant_study)

    run.validate(_column_checks(frames))
    run_concurrently(
        spark,
        lambda: run_crosswalk_stage("state_crosswalk", clean_state_sheet),
        lambda: run_crosswalk_stage("county_crosswalk", clean_county_sheet),
    )
    fips_stages = "capacity_add_fips", "generation_add_fips"
    (county_lookup,) = run.validate(
        {fips_stages: lambda: CountyLookup(*map(frames.get, _CROSSWALKS))}
    )
    run_generation_branch = partial(
        run_location_stages, "generation", store_coded_generation
    )
    run_concurrently(spark, run_capacity_branch, run_generation_branch)
    return create_summary_df(
        spark, sorted(run.sizes.items()), "stage string, n_rows bigint"
    )


def _column_checks(
    tables: Mapping[str, DataFrame],
) -> dict[tuple[str, ...], Callable[[], object]]:
    """Return required-column checks, keyed by the stages they apply to.

    A stage's first transformation validates its columns at planning time, so no rows are read.
    """
    steps = {
        ("state_crosswalk",): (clean_state_sheet, "state_sheet"),
        ("county_crosswalk",): (clean_county_sheet, "county_sheet"),
        ("capacity_add_location",): (clean_filings, "plant_capacity"),
        ("generation_add_location",): (clean_filings, "plant_generation"),
        ("capacity_add_location", "generation_add_location"): (
            clean_register,
            "plant_locations",
        ),
        ("capacity_add_shale",): (roll_up_scores, "shale_scores"),
        ("county_year_panel", "plant_analysis_rows"): (
            require_capacities,
            "plant_capacity",
        ),
    }
    return {
        stages: partial(step, tables[name]) for stages, (step, name) in steps.items()
    }


def _read_completion_marker(path: SharedPath) -> dict:
    """Read the completion marker at `path`, returning `{}` if it is missing or truncated."""
    try:
        return json.loads(path.read_text()) if path.exists() else {}
    except json.JSONDecodeError:
        return {}
