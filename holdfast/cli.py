"""Command-line interface with one subcommand per job and the job's parameters exposed as options."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.learning.learners import Learner, learner_from_settings
from holdfast.plans import (
    benchmarks,
    evaluation,
    exploration,
    information,
    loading,
    mistakes,
    modelling,
    monitoring,
    preparation,
    retention,
    run_history,
    scoring,
    service,
)
from holdfast.session import create_session
from holdfast.sources.store import Output
from holdfast.streaming import requests, watch

_MODULES = (
    loading,
    exploration,
    preparation,
    information,
    modelling,
    benchmarks,
    evaluation,
    run_history,
    scoring,
    mistakes,
    retention,
    service,
    monitoring,
    requests,
    watch,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to store the job's tables and its result"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir" and (
                kwargs := _argument_options(parameter)
            ):
                required = parameter.default is parameter.empty
                option = "--" + parameter.name.replace("_", "-")
                help_text = None if required else f"default: {parameter.default}"
                subparser.add_argument(
                    option,
                    required=required,
                    default=argparse.SUPPRESS,
                    help=help_text,
                    **kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a job, write its full output to the ``result`` table and show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    spark = create_session()
    output = Output(spark, options.pop("output_dir"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output.folder
    output.publish("result", job(spark, **options)).show()
    print(f"Stored in {output.folder}")


def _argument_options(parameter: inspect.Parameter) -> dict | None:
    """Return a parameter's ``add_argument`` kwargs, or None if unsupported. Search spaces are Python-only."""
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        return {"action": "store_true"}
    if arg_type is Learner:
        defaults = parameter.default.settings if parameter.default else {}
        return {
            "metavar": "JSON",
            "type": lambda text: learner_from_settings(defaults | json.loads(text)),
        }
    if isinstance(parameter.default, tuple):
        return {"type": arg_type, "nargs": "+"}
    return (
        {"type": arg_type}
        if arg_type in (str, int, float) and not isinstance(parameter.default, dict)
        else None
    )
