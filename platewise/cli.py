"""Command-line interface for running jobs. Options are generated from each job function's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass, replace

from pyspark.sql import DataFrame

from platewise.jobs import (
    corrections,
    end_to_end,
    loading,
    modeling,
    preparation,
    reporting,
)
from platewise.session import build_session

JOBS: dict[str, Callable] = {
    "load-seasons": loading.load_seasons,
    "append-exports": loading.append_exports,
    "ingest-exports": loading.ingest_exports,
    "backfill": loading.backfill,
    "clean": preparation.clean,
    "quarantine": preparation.quarantine_rejects,
    "features": preparation.build_features,
    "rate": preparation.rate_pitches,
    "at-bats": preparation.build_at_bats,
    "run-expectancy": preparation.estimate_run_expectancy,
    "cardinality": preparation.summarize_cardinality,
    "train": modeling.train,
    "fit": modeling.fit,
    "tune": modeling.tune,
    "retrain": modeling.retrain,
    "explain": modeling.explain,
    "leaderboard": reporting.publish_leaderboard,
    "action-leaderboard": reporting.publish_action_leaderboard,
    "profile": reporting.publish_profile,
    "create-store": corrections.create_store,
    "merge-revisions": corrections.merge_revisions,
    "refresh-buckets": corrections.refresh_bucket_totals,
    "all": end_to_end.raw_to_leaderboard,
}


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _to_cli_flag(parameter.name)
    default = parameter.default
    if is_dataclass(default):
        for name, value in asdict(default).items():
            parser.add_argument(
                _to_cli_flag(name),
                type=type(value),
                default=value,
                help="default: %(default)s",
            )
    elif parameter.name == "ranges":
        parser.add_argument(
            "--range",
            dest="ranges",
            action="append",
            nargs=2,
            metavar=("FIRST_DAY", "LAST_DAY"),
        )
    elif parameter.name.endswith("_paths"):
        parser.add_argument(flag, nargs="+", required=True)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        arg_type = int if parameter.annotation.startswith("int") else str
        parser.add_argument(flag, type=arg_type, help=f"default: {default}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="platewise", description="Swing-or-take analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show its result if it returns a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options["job"]]
    job_kwargs = {}
    for parameter in _job_parameters(job):
        if is_dataclass(parameter.default):
            overrides = {
                field.name: options[field.name] for field in fields(parameter.default)
            }
            job_kwargs[parameter.name] = replace(parameter.default, **overrides)
        elif options[parameter.name] is not None:
            job_kwargs[parameter.name] = options[parameter.name]

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    result = job(build_session(), **job_kwargs)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
