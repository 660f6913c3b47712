"""Command-line interface to start a streaming job, load a table, or run a built-in query over an archive."""

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from tripline.cli.jobs import JOBS
from tripline.cli.loads import BATCH_JOBS
from tripline.cli.options import OPTIONS, TOPIC_HELP, Options, seconds
from tripline.config import DAY, MINUTE
from tripline.operators.custom_rules import InvalidRuleError
from tripline.plans import discover_queries
from tripline.session import build_session
from tripline.streaming.job import POLL_INTERVAL, Job, RunMode

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    timedelta: seconds,
}
_PARSERS |= {param_type: param_type for param_type in (int, float, str)}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``. A live job keeps running until it is interrupted."""
    options = _build_parser().parse_args(argv, Options())
    if options.command == "queries":
        for name, query in discover_queries().items():
            params_hint = (
                f" [{', '.join(_get_parameter_parsers(query))}]"
                if _get_parameter_parsers(query)
                else ""
            )
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}{params_hint}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripline").setLevel(logging.INFO)
    options.spark = spark or build_session(f"tripline {options.command}")
    try:
        (_run_job if options.command in JOBS else options.run)(options)
    except InvalidRuleError as error:
        raise SystemExit(str(error)) from error


def _run_job(options: Options) -> None:
    # Every ingest micro-batch writes files, so use a longer interval to produce fewer, larger ones.
    poll_interval = options.poll or (
        MINUTE if options.command == "ingest" else POLL_INTERVAL
    )
    with Job(
        options.spark,
        options.checkpoint,
        RunMode(options.mode),
        options.quarantine,
        poll_interval,
    ) as job:
        options.run(job, options)
        if job.mode is RunMode.LIVE:
            interrupted = threading.Event()
            for signum in (signal.SIGINT, signal.SIGTERM):
                signal.signal(signum, lambda *_: interrupted.set())
            job.wait(interrupted.is_set)


def _get_parameter_parsers(query: Callable) -> dict[str, Callable[[str], object]]:
    """Map each query parameter that can be set from the command line to its parser."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    param_types = {
        param.name: (typing.get_args(param.annotation) or [param.annotation])[0]
        for param in optional_params
    }
    return {
        name: _PARSERS[param_type]
        for name, param_type in param_types.items()
        if param_type in _PARSERS
    }


def _run_query(options: Options) -> None:
    query = discover_queries()[options.name]
    now = datetime.now(UTC)
    parsers = _get_parameter_parsers(query)
    time_defaults = {
        "now": now,
        "test_from": now - 2 * DAY,
        "cut": now - DAY,
        "redo": (now - DAY).date(),
    }
    query_kwargs = {
        name: value for name, value in time_defaults.items() if name in parsers
    }
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in parsers:
            raise SystemExit(
                f"{options.name} has no parameter {name}. It has: {', '.join(parsers) or 'none'}."
            )
        query_kwargs[name] = parsers[name](raw_value)
    result_df = query(options.spark, options.archive, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *flags) in (JOBS | BATCH_JOBS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, epilog=TOPIC_HELP
        )
        subparser.set_defaults(run=handler)
        for flag in flags + (
            ["checkpoint", "mode", "quarantine", "poll"] if name in JOBS else []
        ):
            option = flag.removesuffix("?")
            subparser.add_argument(
                f"--{option}",
                **OPTIONS[option] | ({} if option == flag else {"required": False}),
            )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over an archive."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument(
        "name",
        choices=list(discover_queries()),
        metavar="NAME",
        help="see the queries command",
    )
    query_parser.add_argument("archive", help=OPTIONS["archive"]["help"])
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print the first rows)",
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query; lengths of time are in seconds, and moments follow the wall clock by default",
    )
    return parser
