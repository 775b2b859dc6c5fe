"""Cleanse, reconcile and load user records."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime

from rollbook.clock import RunClock
from rollbook.jobs.audit import LOG_FORMAT, log
from rollbook.jobs.load import LoadMode
from rollbook.plans.rules import DEFAULT_RULES
from rollbook.registry import (
    get_public_functions,
    get_builtin_queries,
    get_builtin_streams,
)
from rollbook.session import build_session

_TABLE = {
    "metavar": "TABLE",
    "help": "a folder, keyed:FOLDER, jdbc:NAME, connector:FORMAT?OPTIONS or a name in the catalog",
}

# argparse settings for each parameter of the functions in `rollbook.commands`.
_ARGUMENTS = {
    "csv_folder": {"help": "the folder of CSV files"},
    "workbook_folder": {"help": "the folder of workbooks"},
    "data_dir": {"help": "the folder of landed Parquet tables"},
    "output": {"help": "the folder in which the job keeps its tables"},
    "query_name": {
        "choices": get_builtin_queries(),
        "metavar": "name",
        "help": "see `list`",
    },
    "stream_name": {
        "choices": get_builtin_streams(),
        "metavar": "name",
        "help": "see `list`",
    },
    "loads": {
        "nargs": "+",
        "type": datetime.fromisoformat,
        "help": "their load timestamps",
    },
    "--raw": {**_TABLE, "required": True},
    "--final": {**_TABLE, "required": True},
    "--rejects": {**_TABLE, "required": True},
    "--archive": {**_TABLE, "required": True},
    "--record": {**_TABLE, "required": True},
    "--audit": _TABLE,
    "--out": _TABLE,
    "--mode": {
        "choices": [mode.value for mode in LoadMode],
        "default": LoadMode.REFRESH,
    },
    "--age-limit": {
        "type": int,
        "default": DEFAULT_RULES.age_limit,
        "help": "keep older users",
    },
    "--csv-names-only": {
        "action": "store_true",
        "help": "never take a name from a workbook",
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "accept only the first date's form",
    },
    "--run-id": {"required": True, "help": "the same for every attempt at one run"},
    "--batch-no": {
        "type": int,
        "required": True,
        "help": "must rise from one merge to the next",
    },
    "--interval": {
        "help": 'such as "1 minute"; by default take what has arrived and stop'
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate, so a failure exits with a non-zero status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command", None)
    if command is None:
        _print_available_queries()
        return
    if "run_time" in options:
        run_time = options.pop("run_time")
        zone = options.pop("zone")
        options["clock"] = RunClock(run_time) if run_time else RunClock.at(zone=zone)
    with _log_to_file(options.pop("log_file")):
        result = command(build_session(), **options)
    if result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in get_public_functions("rollbook.commands").items():
        summary = _get_docstring_summary(function)
        command = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters)[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--log-file", help="a local file for the log, in place of the console"
        )
    subparsers.add_parser("list", help="Name the ready-made queries and streams.")
    return parser


def _add_argument(parser: argparse.ArgumentParser, parameter: str) -> None:
    if parameter == "clock":
        parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="as 2026-02-09T00:00; by default now",
        )
        parser.add_argument(
            "--zone", default="UTC", help="the time zone in which now is read"
        )
    else:
        name = (
            parameter if parameter in _ARGUMENTS else "--" + parameter.replace("_", "-")
        )
        parser.add_argument(name, **_ARGUMENTS[name])


def _print_available_queries() -> None:
    for kind, functions in (
        ("query", get_builtin_queries()),
        ("stream", get_builtin_streams()),
    ):
        for name, function in functions.items():
            print(f"{kind:<7}{name:<25}{_get_docstring_summary(function)}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


@contextmanager
def _log_to_file(log_file: str | None) -> Iterator[None]:
    handler = (
        logging.FileHandler(log_file, "a", "utf-8")
        if log_file
        else logging.StreamHandler()
    )
    handler.setFormatter(logging.Formatter(LOG_FORMAT))
    log.setLevel(logging.INFO)
    log.addHandler(handler)
    with closing(handler):
        try:
            yield
        finally:
            log.removeHandler(handler)
