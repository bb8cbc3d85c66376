"""Run any job from the command line: ``python -m tallyglass NAME --data FOLDER [--out FOLDER]``."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, get_args

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyglass import plans
from tallyglass.session import build_session
from tallyglass.sources.versions import publish
from tallyglass.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

EXIT_UNREADABLE_INPUT = 2
# Spark error conditions for missing, corrupt or schema-incompatible input.
_INPUT_ERRORS = (
    "PATH_NOT_FOUND",
    "FAILED_READ_FILE",
    "UNABLE_TO_INFER_SCHEMA",
    "FileNotFound",
)


def _find_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_analyses() -> dict[str, Job]:
    """Return all analyses in ``tallyglass.plans`` by name. Skips ``table`` modules, which only contain readers."""
    analyses = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith(".table"):
            analyses |= _find_jobs(importlib.import_module(module.name))
    return analyses


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a flag for each job parameter that defaults to False, and an option for each config dataclass field."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is False:
            subparser.add_argument(f"--{name}", action="store_true")
        elif dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                arg_type = (get_args(field.type) or [field.type])[0]
                default = getattr(parameter.default, field.name)
                flag = f"--{field.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=default,
                    help=f"of the {name}; {default} unless given",
                )


def _get_job_arguments(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed CLI options."""
    parameters = inspect.signature(job).parameters
    configs = {
        name: param.default
        for name, param in parameters.items()
        if dataclasses.is_dataclass(param.default)
    }
    return {name: options[name] for name in parameters if name in options} | {
        name: dataclasses.replace(
            config, **{field: options[field] for field in vars(config)}
        )
        for name, config in configs.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyglass", description="Run one of the ready-made jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="NAME", required=True)
    for name, job in (discover_analyses() | _find_jobs(streaming_jobs)).items():
        doc = inspect.getdoc(job)
        is_stream = job.__module__ == streaming_jobs.__name__
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="the folder that holds the input",
        )
        subparser.add_argument(
            "--out",
            dest="out_dir",
            required=is_stream,
            help="where to store what the job makes",
        )
        if is_stream:
            subparser.add_argument(
                "--every", help="keep running, and look for new files at this interval"
            )
        _add_options(subparser, job)
        subparser.set_defaults(job=job, is_stream=is_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the named job and return the exit code. Unreadable input is reported as a one-line error.

    Analysis results are written to ``<out>/<job name>``. Without ``--out``, the first rows are printed.
    """
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyglass").setLevel(logging.INFO)
    job_name = options.job.__name__
    try:
        spark = build_session(f"tallyglass {job_name}")
        result_df = options.job(spark, **_get_job_arguments(options.job, vars(options)))
        if options.out_dir and not options.is_stream:
            publish(result_df, f"{options.out_dir}/{job_name}")
        else:
            result_df.show()
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        lines = f"{type(error).__name__}: {error}".splitlines()
        input_errors = [
            line
            for line in lines
            if any(condition in line for condition in _INPUT_ERRORS)
        ]
        if not input_errors:
            raise
        print(
            f"Cannot read the input of {job_name}: {input_errors[0].strip(': ')}",
            file=sys.stderr,
        )
        return EXIT_UNREADABLE_INPUT
    return 0
