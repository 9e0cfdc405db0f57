"""Command-line interface: exposes each plan as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from firmmatch.plans import (
    accounts,
    companies,
    grading,
    learning,
    matching,
    onboarding,
    reports,
    results,
    searches,
    service,
    steps,
    streams,
    watchlists,
)
from firmmatch.session import session_builder
from firmmatch.sources.output import Output

_COMMAND_MODULES = (
    results,
    matching,
    searches,
    onboarding,
    accounts,
    companies,
    watchlists,
    reports,
    learning,
    streams,
    service,
    grading,
    steps,
)

_DIRECTORY_ARG_HELP = {
    "input_dir": "the folder with the input tables",
    "output_dir": "the folder for the tables that the run writes",
}

# argparse settings by type annotation. Parameters of other types are not exposed as options.
_ARG_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    str | Sequence[str] | None: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat},
}


def get_commands(
    modules: Sequence[ModuleType] = _COMMAND_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _COMMAND_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmmatch", description="Ready-made Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in get_commands(modules).items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _COMMAND_MODULES
) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("command")
    save_as = options.pop("save_as")
    command = get_commands(modules)[name]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmmatch").setLevel(logging.INFO)
    spark = session_builder(f"firmmatch {name}").getOrCreate()
    output = Output(spark, options["output_dir"])
    if not _writes_tables(command):
        del options["output_dir"]
    result = command(spark, **options)
    if save_as:
        output.table(save_as).replace(result)


def _add_arguments(
    subparser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    for arg_name, help_text in _DIRECTORY_ARG_HELP.items():
        subparser.add_argument(arg_name, help=help_text)
    for parameter in inspect.signature(command).parameters.values():
        if (
            parameter.annotation in _ARG_OPTIONS_BY_TYPE
            and parameter.name not in _DIRECTORY_ARG_HELP
        ):
            is_run_date = parameter.name == "run_date"
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=datetime.now(UTC).date() if is_run_date else parameter.default,
                help="default: %(default)s",
                **_ARG_OPTIONS_BY_TYPE[parameter.annotation],
            )
    subparser.add_argument(
        "--save-as",
        metavar="TABLE",
        default=None if _writes_tables(command) else command.__name__,
        help="write the run's result to this table of the output folder; default: %(default)s",
    )


def _writes_tables(command: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(command).parameters
