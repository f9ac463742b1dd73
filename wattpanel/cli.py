"""Command-line interface: `python -m wattpanel JOB ...`, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from wattpanel.registry import Job, all_jobs
from wattpanel.session import get_session

_OPTION_TYPES = {"int": int, "int | None": int, "float": float}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the study's jobs."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--save", metavar="PATH", help="store the result as Parquet, at a new path"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )

    parser = argparse.ArgumentParser(prog="wattpanel")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or all_jobs()).items()):
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, parents=[common]
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            if parameter.annotation == "bool":
                subparser.add_argument(flag, action="store_true")
                continue
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                type=_OPTION_TYPES.get(parameter.annotation, str),
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, save_path, n_rows = (
        options.pop(key) for key in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wattpanel").setLevel(logging.INFO)
    spark = get_session(master)
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(n_rows, truncate=40)
