"""Command-line interface: ``python -m riskloom JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    datasets,
    end_to_end,
    evaluation,
    features,
    ledger,
    maintenance,
    models,
    requests,
    scoring,
    screening,
    selection,
    training,
)
from riskloom.plans.support import log
from riskloom.session import session_builder
from riskloom.sources.models import ModelError
from riskloom.streaming import context as live_context
from riskloom.streaming import scoring as live_scoring
from riskloom.streaming import transactions as live_transactions

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    end_to_end,
    features,
    training,
    selection,
    scoring,
    requests,
    models,
    evaluation,
    screening,
    ledger,
    datasets,
    maintenance,
    live_scoring,
    live_transactions,
    live_context,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    program: str = "riskloom",
) -> int:
    """Run the selected job from ``modules`` and return the exit code."""
    args = vars(_build_parser(modules, program).parse_args(argv))
    job = args["job"]
    options = {
        name: _resolve_option(name, default, args)
        for name, default in _get_param_defaults(job).items()
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder(f"riskloom {job.__name__}").getOrCreate()
    try:
        result_df = job(spark, args["data_dir"], **options)
    except (ModelError, end_to_end.StageFailed) as error:
        log.error("%s", error)
        return 1
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show()
    return 0


def _build_parser(
    modules: Sequence[ModuleType], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save", help="new folder to write the result to, as Parquet"
        )
        for option, default in _get_param_defaults(job).items():
            _add_option(subparser, option, default)
    return parser


def _get_param_defaults(job: Job) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a ``--name`` option, or one option per field if ``default`` is a dataclass."""
    if dataclasses.is_dataclass(default):
        for field_name, value in vars(default).items():
            _add_option(parser, field_name, value)
        return
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": str if default is None else type(default)}
    help_text = None if default is None else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def _resolve_option(name: str, default: object, args: dict[str, object]) -> object:
    if dataclasses.is_dataclass(default):
        return dataclasses.replace(default, **{key: args[key] for key in vars(default)})
    return args[name]
