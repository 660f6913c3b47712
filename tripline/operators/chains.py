"""Build attack chains: hits grouped by host and time range, then attributed and scored together.

These operators work on *partial chains*: mergeable partial aggregates of one or more hits. Tumbling windows,
sliding windows, incidents, micro-batches and late-arriving loads differ only in how they group partial chains,
so they share one definition of a chain.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    pmod,
    when,
    window,
)

from tripline import schemas
from tripline.config import DEFAULT_RULES, MINUTE, UNKNOWN_ACTOR, Rules
from tripline.functions import iocs
from tripline.functions.scoring import SIGNAL_COUNTS, SIGNALS, chain_risk, chain_status
from tripline.functions.times import (
    processing_time,
    to_interval_string,
    last_instant,
    to_micros,
    shift_time,
    window_end,
)
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators.hits import signal_hits

# Maximum number of source IPs listed per chain.
MAX_LISTED_SOURCES = 2
# Keeps each shard to a few hundred thousand IPs even if every IPv4 address appears.
_NUM_SHARDS = 1 << 14
_EVIDENCE_COLUMNS = ("webshells", "c2_indicators")
_LIST_COLUMNS = ("first_sources", "processes", *_EVIDENCE_COLUMNS)

# SQL merge expression for every column a partial chain can have.
_SORTED_UNION = "sort_array(array_distinct(flatten(collect_set({}))))"
_MERGE_EXPRESSIONS = {
    **dict.fromkeys(SIGNAL_COUNTS, "sum({})"),
    "known_actor": "min({})",
    "first_sources": f"slice({_SORTED_UNION}, 1, {MAX_LISTED_SOURCES})",
    "earliest_activity": "min({})",
    "latest_activity": "max({})",
    "processes": _SORTED_UNION,
    "webshells": _SORTED_UNION,
    "c2_indicators": _SORTED_UNION,
    "key_theft": "max({})",
    "first_load": "min({})",
    "last_load": "max({})",
}


def build_partial_chains(
    logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one partial chain per hit with a non-null timestamp. Spark prunes any columns a query does not use."""
    source_ip = _indicator_sql("exploit")
    file_name = _indicator_sql("webshell")
    command = _indicator_sql("key_theft")
    remote_address = _indicator_sql("c2")
    hits = signal_hits(logs, intel, rules).filter(col("timestamp").isNotNull())
    hits = intel.with_label(hits, "ip", source_ip, "actor")
    hits = intel.with_label(hits, "hash", "lower(file_hash)", "shell")
    hits = intel.with_mention_flag(hits, remote_address, "names_tunnel")
    webshells = expr(
        iocs.webshell_evidence_sql("indicator", "file_hash", "shell", rules)
    )
    return hits.select(
        "hostname",
        *(
            (col("signal") == signal).cast("bigint").alias(f"{signal}_count")
            for signal in SIGNALS
        ),
        when(col("actor") != UNKNOWN_ACTOR, col("actor")).alias("known_actor"),
        _as_list(expr(source_ip)).alias("first_sources"),
        col("timestamp").alias("earliest_activity"),
        col("timestamp").alias("latest_activity"),
        _as_list(col("process_name")).alias("processes"),
        when(col("signal") == "webshell", webshells).alias("webshells"),
        when(col("names_tunnel"), array("indicator")).alias("c2_indicators"),
        expr(iocs.key_theft_evidence_sql(file_name, command, rules)).alias("key_theft"),
    )


def _indicator_sql(signal: str) -> str:
    return f"IF(signal = '{signal}', indicator, NULL)"


def _as_list(value: Column) -> Column:
    return when(value.isNotNull(), array(value))


def merge(partials: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial chains by ``keys``, aggregating whichever mergeable columns are present."""
    aggs = (
        expr(f"{_MERGE_EXPRESSIONS[name].format(name)} AS {name}")
        for name in partials.columns
        if name in _MERGE_EXPRESSIONS
    )
    return partials.groupBy(*keys).agg(*aggs)


def aggregate_by_window(partials: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Merge partial chains by host and tumbling window, dropping list columns. ``window_time`` is the window end."""
    return merge(
        partials.drop(*_LIST_COLUMNS),
        window_end("latest_activity", width).alias("window_time"),
        "hostname",
    )


def aggregate_by_window_with_lists(
    partials: DataFrame,
    width: timedelta = MINUTE,
    list_columns: tuple[str, ...] = ("first_sources", *_EVIDENCE_COLUMNS),
) -> DataFrame:
    """Like ``aggregate_by_window``, but keep ``list_columns`` (default: the lowest-sorting source IPs and evidence).

    Hits are first sharded by a hash of their list values. No task has to hold all of a skewed window's source IPs,
    and the final aggregation receives each value once instead of once per upstream task that contained it.
    """
    partials = partials.drop(
        *(name for name in _LIST_COLUMNS if name not in list_columns)
    )
    shard = pmod(F.hash(*list_columns), lit(_NUM_SHARDS)).alias("shard")
    shard_partials = merge(
        partials,
        window_end("latest_activity", width).alias("window_time"),
        "hostname",
        shard,
    )
    return merge(shard_partials, "window_time", "hostname")


def score_chains(chains: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``threat_actor``, ``risk_score`` and ``total_events`` to fully merged chains."""
    attributed = chains.withColumn(
        "threat_actor", coalesce("known_actor", lit(UNKNOWN_ACTOR))
    )
    return attributed.withColumns(
        {
            "risk_score": chain_risk(rules),
            "total_events": expr(" + ".join(SIGNAL_COUNTS)),
        }
    )


def source_ips() -> Column:
    """Format a chain's listed source IPs as the published comma-separated string."""
    return array_join("first_sources", ",").alias("source_ips")


def to_windowed_records(
    chains: DataFrame, rules: Rules = DEFAULT_RULES, now: datetime | None = None
) -> DataFrame:
    """Score fully merged chains and convert them to the 11-field schema of the attack-chain topic."""
    records = score_chains(chains, rules).withColumns(
        {
            "detection_time": processing_time(now),
            "source_ips": source_ips(),
            "ioc_context": expr(iocs.context_sql()),
        }
    )
    return records.select(*schemas.WINDOWED_CHAIN.names)


def correlated_chains(
    logs: Logs,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
    now: datetime | None = None,
) -> DataFrame:
    """Return one scored chain for each host and window with a hit of any signal."""
    return to_windowed_records(
        aggregate_by_window_with_lists(build_partial_chains(logs, intel, rules), width),
        rules,
        now,
    )


def build_extended_chains(
    logs: Logs,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
    now: datetime | None = None,
) -> DataFrame:
    """Like ``correlated_chains``, but with the activity time range and affected processes instead of source IPs."""
    merged = aggregate_by_window_with_lists(
        build_partial_chains(logs, intel, rules),
        width,
        ("processes", *_EVIDENCE_COLUMNS),
    )
    chains = score_chains(merged, rules).withColumns(
        {
            "affected_processes": array_join("processes", ","),
            "ioc_context": expr(iocs.context_sql()),
        }
    )
    return chains.select(
        *schemas.EXTENDED_CHAIN.names, processing_time(now).alias("detection_time")
    )


def build_minimal_chains(
    logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES, width: timedelta = MINUTE
) -> DataFrame:
    """Like ``build_extended_chains``, but skip the list columns to save a shuffle. Fields not computed are null."""
    chains = score_chains(
        aggregate_by_window(build_partial_chains(logs, intel, rules), width), rules
    )
    return chains.to(
        schemas.merge_schemas(
            schemas.EXTENDED_CHAIN,
            schemas.make_schema(detection_time=schemas.TIMESTAMP),
        )
    )


def _select_scored_chains(
    chains: DataFrame, rules: Rules, *leading_columns: Column | str
) -> DataFrame:
    status = chain_status().alias("chain_status")
    return score_chains(chains, rules).select(
        *leading_columns, "threat_actor", "risk_score", status, *SIGNAL_COUNTS
    )


def build_sliding_chains(
    logs: Logs,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    min_signals: int = 2,
) -> DataFrame:
    """Build multi-signal chains over sliding windows, so an attack crossing a minute boundary is scored as one.

    Hits are pre-aggregated into panes shared by overlapping windows before being replicated into each window.
    """
    pane_width = timedelta(microseconds=math.gcd(to_micros(width), to_micros(slide)))
    panes = aggregate_by_window(
        build_partial_chains(logs, intel, rules).filter(col("hostname").isNotNull()),
        pane_width,
    )
    sliding_end = window(
        last_instant("window_time"),
        to_interval_string(width),
        to_interval_string(slide),
    )["end"]
    windows = merge(
        panes.withColumn("window_time", sliding_end), "window_time", "hostname"
    )
    num_signals = sum((col(name) > 0).cast("int") for name in SIGNAL_COUNTS)
    return _select_scored_chains(
        windows.filter(num_signals >= min_signals), rules, "window_time", "hostname"
    )


def sessionize_incidents(
    logs: Logs,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    quiet: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Sessionize each host's hits into scored incidents, splitting on inactivity gaps longer than ``quiet``.

    A tumbling window of width ``quiet`` cannot contain such a gap, so hits are pre-aggregated into these buckets.
    The number of rows sorted per host is then bounded by the time range rather than by the host's event volume.
    """
    buckets = aggregate_by_window(
        build_partial_chains(logs, intel, rules).filter(col("hostname").isNotNull()),
        quiet,
    )
    host_window = Window.partitionBy("hostname").orderBy("window_time")
    is_new_session = col("earliest_activity") > shift_time(
        lag("latest_activity").over(host_window), quiet
    )
    sessionized = buckets.withColumn("after_gap", is_new_session).withColumn(
        "incident", count_if("after_gap").over(host_window)
    )
    return _select_scored_chains(
        merge(sessionized, "hostname", "incident"),
        rules,
        "hostname",
        col("earliest_activity").alias("started_at"),
        col("latest_activity").alias("ended_at"),
    )
