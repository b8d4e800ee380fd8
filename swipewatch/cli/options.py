"""Generate CLI options from function signatures, so that each option is declared only once."""

import argparse
import inspect
from collections.abc import Callable, Iterator
from dataclasses import asdict, is_dataclass
from datetime import UTC, date, datetime
from types import NoneType
from typing import get_args

_HELP = {
    "data_dir": "folder of the Parquet tables",
    "output_dir": "where to write; by default a new folder under spark.checkpoint.dir",
    "checkpoint_dir": "where the streams keep their progress and state",
    "topic": "folder of records, or kafka://servers/topic",
    "lake": "folder of the year/month/day lake",
    "documents": "folder, or mongodb:database.collection",
    "messages": "folder, or kafka://servers/topic",
    "metrics": "folder for one row per sink and batch",
    "debug": "write every verdict to the folder debug-view beside the checkpoints",
    "debug_print": "print every verdict of each batch",
    "debug_rows": "print only this many verdicts of each batch",
    "target": "folder, or kafka://servers/topic",
    "set_aside": "folder for the records that the job cannot use",
    "batch_rows": "size of the batches into which order-dependent jobs cut a folder's backlog",
    "lake_trigger": "how often a lake with a stream of its own is written; by default 30 seconds",
    "threshold": "amounts above this are flagged",
    "start": "latest or earliest; a checkpoint always takes precedence",
    "start_at": "the instant that 'latest' refers to; by default the first start",
    "strict": "read a missing verdict as false",
    "independent": "give each sink a stream and a trigger of its own",
    "until_caught_up": "process what is there and finish",
    "length_ms": "length of a window",
    "slide_ms": "time between the starts of two windows",
    "amount_threshold": "window totals above this are flagged",
    "min_count": "windows with this many transactions are flagged",
    "horizon_ms": "how far back the velocity rule looks",
    "min_previous": "earlier transactions that fail the velocity rule",
    "allowed_ms": "allowed lateness",
    "disorder_ms": "how far out of arrival order the source may deliver",
    "span_ms": "row-level results leave in spans of event time of this length",
}


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_TYPE_PARSERS = {date: date.fromisoformat, datetime: _parse_datetime}


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return (parameter for parameter in parameters if parameter.name != "spark")


def add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter, expanding dataclasses into one option per field."""
    for parameter in _get_cli_parameters(function):
        (param_type,) = set(
            get_args(parameter.annotation) or [parameter.annotation]
        ) - {NoneType}
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = _HELP.get(parameter.name, "")
        if is_dataclass(param_type):
            add_options(parser, param_type)
            if is_dataclass(parameter.default):
                parser.set_defaults(**asdict(parameter.default))
        elif param_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag,
                type=_TYPE_PARSERS.get(param_type, param_type),
                required=True,
                help=help_text,
            )
        else:
            help_text += "" if parameter.default is None else " (default: %(default)s)"
            type_parser = _TYPE_PARSERS.get(param_type, param_type)
            parser.add_argument(
                flag, type=type_parser, default=parameter.default, help=help_text
            )


def build_kwargs(function: Callable, options: argparse.Namespace) -> dict[str, object]:
    """Build the function's keyword arguments from the options registered by `add_options`."""
    kwargs = {}
    for parameter in _get_cli_parameters(function):
        param_type = parameter.annotation
        if is_dataclass(param_type):
            kwargs[parameter.name] = param_type(**build_kwargs(param_type, options))
        else:
            kwargs[parameter.name] = getattr(options, parameter.name)
    return kwargs
