"""The command line: ``python -m salescast JOB DATA_DIR [--output-dir DIR] [the job's options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from salescast.forecasting.base import Forecaster
from salescast.operators.features import LAGS, WINDOWS, History
from salescast.plans import (
    custom_models,
    customers,
    estimates,
    facts,
    features,
    forecasts,
    ingest,
    linear_models,
    maintenance,
    revenue,
    seasonality,
    studies,
    tree_models,
)
from salescast.session import build_session
from salescast.sources.outputs import OutputFolder
from salescast.streaming import jobs as streaming

JOB_MODULES = (
    studies,
    custom_models,
    ingest,
    facts,
    revenue,
    seasonality,
    features,
    customers,
    estimates,
    linear_models,
    tree_models,
    forecasts,
    maintenance,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a subcommand per job, with options for numeric, string and list parameters and model hyperparameters."""
    parser = argparse.ArgumentParser(
        prog="salescast", description="Sales analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("--output-dir", help="where to store the job's tables")
        for parameter in inspect.signature(job).parameters.values():
            _add_option(
                subparser, parameter.name, parameter.default, parameter.annotation
            )
        for model_name, model in _get_job_models(job).items():
            for option, hyperparam in _get_model_options(model_name, model).items():
                _add_option(subparser, option, getattr(model, hyperparam))
        if _get_job_models(job):
            _add_option(subparser, "lags", LAGS, Sequence[int])
            _add_option(subparser, "windows", WINDOWS, Sequence[int])
            subparser.add_argument(
                "--features",
                nargs="+",
                help="the columns to learn from, instead of lags and windows",
            )
    return parser


def parse_arguments(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> dict:
    """Return the selected ``job`` and its arguments, with model options resolved into configured forecasters."""
    options = vars(build_parser(modules).parse_args(argv))
    if models := _get_job_models(options["job"]):
        derived_features = History(
            options.pop("lags"), options.pop("windows")
        ).model_features()
        feature_cols = tuple(options.pop("features") or derived_features)
        for model_name, model in models.items():
            hyperparams = {
                name: options.pop(option)
                for option, name in _get_model_options(model_name, model).items()
            }
            options[model_name] = replace(model, features=feature_cols, **hyperparams)
    return options


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and show the first rows of its result."""
    options = parse_arguments(argv, modules)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("salescast").setLevel(logging.INFO)
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = build_session(f"salescast {job.__name__}")
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, output_dir=output_dir, **options)
    elif output_dir:
        result = OutputFolder(spark, output_dir).write(
            job.__name__, job(spark, **options)
        )
    else:
        result = job(spark, **options)
    result.show(truncate=40)


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    default: object,
    annotation: object = None,
) -> None:
    option = f"--{name.replace('_', '-')}"
    if isinstance(default, tuple):
        (element_type,) = get_args(annotation)
        parser.add_argument(
            option,
            type=element_type,
            nargs="*",
            default=default,
            help=f"default: {default}",
        )
    elif isinstance(default, (int, float, str)):
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default!r}"
        )
    elif annotation in (int | None, float | None):
        parser.add_argument(option, type=get_args(annotation)[0])


def _get_job_models(job: Callable[..., DataFrame]) -> dict[str, Forecaster]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        model_name: model
        for model_name, model in defaults.items()
        if isinstance(model, Forecaster)
    }


def _get_model_options(model_name: str, model: Forecaster) -> dict[str, str]:
    """Map option names to numeric hyperparameter names, prefixing options with ``model_name`` unless it is "model"."""
    prefix = "" if model_name == "model" else f"{model_name}_"
    return {
        prefix + name: name
        for name, value in vars(model).items()
        if isinstance(value, (int, float))
    }
