"""Apply detection rules to log DataFrames. A hit is a row that matches the rule for its log."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tripline.config import DEFAULT_RULES, Rules
from tripline.frames import union_by_name
from tripline.functions.rules import is_c2, is_exploit, is_key_theft, is_webshell_drop
from tripline.intel import Intel
from tripline.logs import Logs, MixedLogs, is_from_log, with_hostname

_PROCESS_COLUMNS = ("process_name", "process_id")
_DETAIL_COLUMNS = (*_PROCESS_COLUMNS, "file_hash")


class _Signal(NamedTuple):
    """A detection rule, the log that it applies to, and the columns to include in the timeline."""

    name: str
    log: str
    flag: Callable[[DataFrame], DataFrame]
    indicator: str
    details: tuple[str, ...] = ()


def flag_exploits(web_logs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all requests with an ``is_hit`` flag for exploits and the server as ``hostname``."""
    return with_hostname(web_logs).withColumn("is_hit", is_exploit(rules))


def flag_webshells(
    file_events: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all file events with an ``is_hit`` flag for webshell drops."""
    labelled = intel.with_label(file_events, "hash", "file_hash", "_shell")
    return labelled.withColumn(
        "is_hit", is_webshell_drop(col("_shell").isNotNull(), rules)
    ).drop("_shell")


def flag_key_theft(
    process_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all process starts with an ``is_hit`` flag for machine key theft."""
    return process_events.withColumn("is_hit", is_key_theft(rules))


def flag_c2(
    connections: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all connections with ``is_tunnel`` and an ``is_hit`` flag for command-and-control traffic."""
    flagged = intel.with_tunnel_flag(connections, "remote_address", "is_tunnel")
    return flagged.withColumn("is_hit", is_c2(col("is_tunnel"), rules))


def _filter_hits(flagged: DataFrame) -> DataFrame:
    return flagged.filter("is_hit").drop("is_hit")


def filter_exploit_hits(web_logs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the exploit requests, with their server as ``hostname``."""
    return _filter_hits(flag_exploits(web_logs, rules))


def webshell_hits(
    file_events: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the file events that drop a webshell."""
    return _filter_hits(flag_webshells(file_events, intel, rules))


def key_theft_hits(
    process_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the process starts that access machine keys."""
    return _filter_hits(flag_key_theft(process_events, rules))


def c2_hits(
    connections: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the command-and-control connections, with ``is_tunnel``."""
    return _filter_hits(flag_c2(connections, intel, rules))


def flag_signals(logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Combine the four logs into one timeline, tagging each row with its log's ``signal`` and ``is_hit``.

    ``indicator`` is what an analyst would search for next: the source address, file name, command line or
    remote address.
    """

    def build_timeline(signal: _Signal) -> DataFrame:
        return signal.flag(getattr(logs, signal.log)).select(
            lit(signal.name).alias("signal"),
            "record_id",
            "timestamp",
            "hostname",
            col(signal.indicator).alias("indicator"),
            "is_hit",
            *signal.details,
        )

    signals = [
        _Signal(
            "exploit", "web_logs", lambda df: flag_exploits(df, rules), "source_ip"
        ),
        _Signal(
            "webshell",
            "file_events",
            lambda df: flag_webshells(df, intel, rules),
            "file_name",
            _DETAIL_COLUMNS,
        ),
        _Signal(
            "key_theft",
            "process_events",
            lambda df: flag_key_theft(df, rules),
            "command_line",
            _PROCESS_COLUMNS,
        ),
        _Signal(
            "c2",
            "network_connections",
            lambda df: flag_c2(df, intel, rules),
            "remote_address",
            _PROCESS_COLUMNS,
        ),
    ]
    # Large indicator lists need joins or long filters, which a single scan would apply to the rows of every log.
    if isinstance(logs, MixedLogs) and intel.is_compact():
        return _build_timeline_single_scan(logs.records, signals)
    return union_by_name(map(build_timeline, signals))


def _build_timeline_single_scan(
    records: DataFrame, signals: Sequence[_Signal]
) -> DataFrame:
    """Build the timeline from mixed ``records``, using only the rule and columns of each record's source log."""

    def select_by_log(build_expr: Callable[[_Signal], Column]) -> Column:
        return coalesce(
            *(when(is_from_log(signal.log), build_expr(signal)) for signal in signals)
        )

    def build_detail_column(name: str) -> Column:
        return select_by_log(
            lambda signal: col(name) if name in signal.details else lit(None)
        ).alias(name)

    # ``flag_exploits`` turns ``destination_hostname`` into ``hostname`` for all rows, so populate it for every log.
    host = when(is_from_log("web_logs"), col("destination_hostname")).otherwise(
        col("hostname")
    )
    flagged = records.withColumn("destination_hostname", host)
    for signal in signals:
        flagged = signal.flag(flagged).withColumnRenamed("is_hit", f"is_{signal.name}")
    return flagged.select(
        select_by_log(lambda signal: lit(signal.name)).alias("signal"),
        "record_id",
        "timestamp",
        "hostname",
        select_by_log(lambda signal: col(signal.indicator)).alias("indicator"),
        select_by_log(lambda signal: col(f"is_{signal.name}")).alias("is_hit"),
        *map(build_detail_column, _DETAIL_COLUMNS),
    )


def signal_hits(logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The hits of all four rules in one timeline."""
    return _filter_hits(flag_signals(logs, intel, rules))
