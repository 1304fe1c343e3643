"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from curbcast import queries
from curbcast.exceptions import InputError
from curbcast.plans import (
    backfill,
    baseline,
    dashboard,
    evaluation,
    features,
    feed,
    monthly_run,
    pickups,
    promotion,
    training,
    trip_files,
    zones,
)
from curbcast.session import build_session
from curbcast.streaming.forecasts import BaselineScoring, LagFeatures, ModelScoring
from curbcast.streaming.job import StreamJob
from curbcast.streaming.monitors import ErrorMonitor, ForecastMatching, LateArrivals
from curbcast.streaming.pickups import (
    CorrectedPickups,
    HourlyPickups,
    ProvisionalPickups,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}")
        for name in module_names
        if name != "tables"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a data directory."""
    return get_named_queries()[name](spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "run": monthly_run.run_months,
    "backfill": backfill.backfill,
    "import-trips": trip_files.import_trip_files,
    "import-published": trip_files.import_published,
    "clean-trips": pickups.store_clean_trips,
    "pickups": pickups.build_pickups,
    "activity": pickups.summarize_activity,
    "features": features.build_features,
    "append-features": features.append_features,
    "baseline": baseline.run_baseline,
    "fit-baseline": baseline.fit_live_baseline,
    "train": training.run_training,
    "retrain": promotion.retrain_and_promote,
    "tune": training.tune_model,
    "fit-live-model": training.fit_live_model,
    "fit-next-hour": training.fit_next_hour_model,
    "next-hour": training.forecast_next_hour,
    "score-next": training.score_following_months,
    "explain": training.explain_holdout,
    "evaluate": evaluation.evaluate_predictions,
    "labelled-errors": evaluation.report_labelled_errors,
    "evaluate-scores": evaluation.evaluate_scores,
    "load-scores": evaluation.load_score_batches,
    "dashboard": dashboard.load_page,
    "dashboard-data": dashboard.load_dataset,
    "zone-chart": dashboard.load_zone_chart,
    "ingest-feed": feed.ingest_feed,
    "load-corrections": feed.load_corrections,
    "merge-late": feed.merge_late_feed,
    "load-zone-drafts": zones.load_zone_drafts,
    "merge-zones": zones.merge_zone_revisions,
    "relabel": zones.relabel_pickups,
    "label-as-of": zones.label_pickups_as_of,
    "stream-pickups": HourlyPickups,
    "stream-corrected": CorrectedPickups,
    "stream-provisional": ProvisionalPickups,
    "stream-lateness": LateArrivals,
    "stream-features": LagFeatures,
    "stream-baseline": BaselineScoring,
    "stream-model": ModelScoring,
    "stream-errors": ErrorMonitor,
    "stream-matching": ForecastMatching,
    "query": run_query,
}

# argparse overrides for parameters whose type cannot be inferred automatically.
_MONTH_LIST_OPTION = {"nargs": "+", "metavar": "YYYY-MM", "help": "default: all"}
_OPTION_OVERRIDES = {
    "months": _MONTH_LIST_OPTION,
    "model_months": _MONTH_LIST_OPTION,
    "since": {"type": datetime.fromisoformat},
    "until": {"type": datetime.fromisoformat},
    "zone_id": {"type": int},
    "max_steps": {"type": int},
    "max_files_per_batch": {"type": int},
}
_NUMERIC_TYPES = {"int": int, "float": float}
_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="curbcast", description="Hourly taxi demand and its forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save-to",
            metavar="PATH",
            help="also save the result as a new Parquet table",
        )
        if inspect.isclass(job):
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, for example '1 minute'",
            )
        _add_options(subparser, job)
        if job is run_query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{query.__name__}\n    {query.__doc__}"
                for query in get_named_queries().values()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    try:
        _run(SparkSession.getActiveSession() or build_session(), options)
    except (InputError, AnalysisException) as exc:
        if (
            isinstance(exc, AnalysisException)
            and exc.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        print(f"curbcast: {exc}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: dict) -> None:
    job = COMMANDS[options["command"]]
    result = job(spark, **_build_job_kwargs(job, options))
    if isinstance(result, StreamJob):
        result.start(options["every"]).awaitTermination()
        result = result.result()
    if options["save_to"]:
        result.write.parquet(options["save_to"])
        result = spark.read.parquet(options["save_to"])
    if options["show"]:
        result.show(options["show"], truncate=40)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter, expanding dataclass defaults into one option per field."""
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            _add_options(parser, type(parameter.default))
            continue
        kwargs = {
            "type": _NUMERIC_TYPES.get(parameter.annotation, str),
            **_OPTION_OVERRIDES.get(parameter.name, {}),
        }
        if job is run_query and parameter.name == "name":
            kwargs.update(choices=list(get_named_queries()), metavar="NAME")
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        flag = "--" + parameter.name.removesuffix("_path").replace("_", "-")
        parser.add_argument(flag, dest=parameter.name, **kwargs)


def _build_job_kwargs(job: Callable, options: dict) -> dict:
    kwargs = {}
    for parameter in _get_job_parameters(job):
        cls = type(parameter.default)
        is_dataclass = dataclasses.is_dataclass(parameter.default)
        kwargs[parameter.name] = (
            cls(**_build_job_kwargs(cls, options))
            if is_dataclass
            else options[parameter.name]
        )
    return kwargs
