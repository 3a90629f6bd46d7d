"""CLI entry point: ``python -m matchflow <command>`` or ``spark-submit matchflow/__main__.py <command>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import Literal, get_args, get_origin

from matchflow.commands import COMMANDS, PASSWORD_ENV_VAR, UsageError
from matchflow.models.store import ModelNotFound
from matchflow.plans.registry import discover_jobs
from matchflow.session import build_session

_TOPIC = "kafka://<host:port>/<name>, or a message folder"
_OPTION_HELP = {
    "base": "an older history elsewhere that --history continues; it is only read",
    "big_chance_xg": "raise an alert for a chance with more xG than this",
    "catalog": "the match catalogue, as Parquet or a .json file",
    "checkpoint": "the stream's own checkpoint folder; it resumes from there",
    "competition": "competition id",
    "count": "number of messages",
    "data": "folder with the input tables",
    "feed": "folder of <match_id>.json files, or a .parquet table of match_id and body",
    "finish": "declare the input ended and emit the results that are still held back",
    "history": "folder of the Parquet event history",
    "interval": "keep running, with a batch every so many seconds; by default stop once caught up",
    "job": "which stream to run",
    "mapping": 'JSON file with the keys of event fields on the wire, such as {"shot_xg": ["xg", "shot.xg"]}',
    "max_rate": "at most so many messages per second and partition, in batches of --interval or 10 seconds",
    "max_shot_rate": "raise an alert if shots are a greater share of the events than this",
    "min_events": "leave the model as it is unless more events than this are stored",
    "models": "folder of the model's versions",
    "name": "name of the job",
    "output": "folder for the results",
    "partitions": "number of partitions of a Kafka topic that is read with --max-rate",
    "preview": "print up to 20 events and result rows of every batch",
    "report": "folder for the list of unreadable files",
    "season": "season id",
    "since": "first UTC date, as YYYY-MM-DD, whose events are new",
    "single_file": "write one file, through a single task",
    "source": f"topic to read: {_TOPIC}",
    "table": "name of the database table",
    "to": f"topic to write: {_TOPIC}",
    "url": "JDBC address of the database",
    "user": f"database user; the password is read from {PASSWORD_ENV_VAR}",
    "windows": "folder of the five-minute window tables, as written by process or backfill",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text, arg_type = _OPTION_HELP[parameter.name], parameter.annotation
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif get_origin(arg_type) is Literal:
        parser.add_argument(flag, choices=get_args(arg_type), help=help_text, **kwargs)
    else:
        arg_type = next(
            (member for member in get_args(arg_type) if member is not NoneType),
            arg_type,
        )
        parser.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            help=help_text,
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchflow", description="Football match-event analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help='List the jobs that "run" knows.').set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchflow").setLevel(logging.INFO)
    try:
        command(build_session(f"matchflow {command.__name__}"), **options)
    except (UsageError, ModelNotFound) as error:
        print(f"matchflow: {error}", file=sys.stderr)
        return 1
    return 0
