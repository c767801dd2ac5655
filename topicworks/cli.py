"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from topicworks.catalog import BATCH_JOBS, QUERIES, STREAM_JOBS
from topicworks.settings import SESSION_DEFAULTS
from topicworks.sources.stored import write_version
from topicworks.streaming.job import TRIGGER_INTERVAL, StreamJob

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the SparkSession configured by `spark-submit`, or in a local session."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("topicworks").setLevel(logging.INFO)
    spark = get_or_create_session(f"topicworks {options.pop('command')}")
    options.pop("run")(spark, **options)


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with defaults that `spark-submit` can override."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark_conf = SparkContext.getOrCreate(SparkConf().setAppName(app_name)).getConf()
    session_conf = {
        key: spark_conf.get(key, value) for key, value in SESSION_DEFAULTS.items()
    }
    return SparkSession.builder.config(map=session_conf).getOrCreate()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to the handler for its options."""
    parser = argparse.ArgumentParser(
        prog="topicworks", description="Spark jobs for topics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for job in BATCH_JOBS:
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), **_get_help_kwargs(job)
        )
        _add_options(subparser, job)
        subparser.set_defaults(run=job)

    for job in STREAM_JOBS:
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), **_get_help_kwargs(job)
        )
        _add_options(subparser, job)
        _add_stream_options(subparser)
        subparser.set_defaults(run=partial(run_stream, job))

    query_parser = subparsers.add_parser("query", **_get_help_kwargs(run_query))
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in QUERIES.items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(query))
        _add_options(subparser, query)
        subparser.add_argument(
            "--output", metavar="LOCATION", help="default: show the first rows"
        )
        subparser.set_defaults(run=partial(run_query, query))
    return parser


def run_stream(
    define: Callable[..., StreamJob],
    spark: SparkSession,
    *,
    mode: str,
    every: timedelta,
    **options,
) -> None:
    """Run a streaming job until it catches up, finishes or is stopped, depending on `mode`."""
    job = define(spark, **options)
    if mode == "catch-up":
        job.catch_up()
    elif mode == "finish":
        job.finish()
    else:
        with _shutdown_on_signal() as shutdown:
            job.run(shutdown, every)


def run_query(
    query: Callable, spark: SparkSession, *, output: str | None, **options
) -> None:
    """Run a query against a data directory containing one NAME.parquet per table."""
    result_df = query(spark, **options)
    if output:
        write_version(result_df, output)
    else:
        result_df.show(truncate=60)


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 5m, 24h or 7d."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if no time zone is given."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_KWARGS_BY_TYPE = {
    str: {"metavar": "LOCATION"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": duration, "metavar": "SPAN"},
    datetime: {"type": moment, "metavar": "TIME"},
    datetime | None: {"type": moment, "metavar": "TIME"},
    Sequence[str]: {"nargs": "*", "metavar": "TEXT"},
    Sequence[int]: {"nargs": "+", "type": int, "metavar": "N"},
}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each function parameter after the SparkSession."""
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        type_kwargs = _OPTION_KWARGS_BY_TYPE[parameter.annotation]
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **type_kwargs, **option_kwargs
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mode",
        choices=["run", "catch-up", "finish"],
        default="run",
        help="run until SIGINT or SIGTERM (default); process what has arrived and stop; or do that "
        "and, because the input has ended for good, also decide the records that still wait",
    )
    parser.add_argument(
        "--every",
        **_OPTION_KWARGS_BY_TYPE[timedelta],
        default=TRIGGER_INTERVAL,
        help="time between micro-batches while running, such as 30s (default: %(default)s)",
    )


@contextmanager
def _shutdown_on_signal() -> Iterator[threading.Event]:
    shutdown = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield shutdown
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    description = inspect.getdoc(function)
    return {"help": description.splitlines()[0], "description": description}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
