"""Per-signal aggregates by host and time window, with hit counts and exact sets of observed values.

Hits are pre-aggregated per distinct value, which spreads a skewed host's rows across all tasks. The task that
collects a host's set then receives each value only once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, count, try_add, when

from tripline.config import DEFAULT_RULES, MINUTE, UNKNOWN_ACTOR, Rules
from tripline.functions.aggregates import bigint_sum, sorted_set, decimal_sum
from tripline.functions.scoring import has_known_actor
from tripline.functions.times import window_end
from tripline.intel import Intel
from tripline.operators.hits import (
    c2_hits,
    filter_exploit_hits,
    key_theft_hits,
    webshell_hits,
)


def _group_by_host_window(
    hits: DataFrame, width: timedelta, value_cols: list[str], *partial_aggs: Column
) -> GroupedData:
    """Count ``hits`` per window, host and combination of ``value_cols``, then regroup by window and host."""
    return (
        hits.filter(col("timestamp").isNotNull())
        .groupBy(
            window_end("timestamp", width).alias("window_time"), "hostname", *value_cols
        )
        .agg(count("*").alias("hits"), *partial_aggs)
        .groupBy("window_time", "hostname")
    )


def exploit_windows(
    web_logs: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Count exploit attempts and collect their source IPs and threat actors. ``Unknown`` sorts after named actors."""
    attributed = intel.attribute(filter_exploit_hits(web_logs, rules))
    known_actors = sorted_set(when(has_known_actor(), col("threat_actor")))
    unknown_actors = collect_set(when(~has_known_actor(), UNKNOWN_ACTOR))
    return _group_by_host_window(attributed, width, ["source_ip", "threat_actor"]).agg(
        F.sum("hits").alias("exploit_attempts"),
        count("source_ip").alias("unique_exploit_ips"),
        sorted_set("source_ip").alias("exploit_source_ips"),
        concat(known_actors, unknown_actors).alias("threat_actors"),
    )


def aggregate_webshell_windows(
    file_events: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Count webshell drops and collect their file names and hashes."""
    return _group_by_host_window(
        webshell_hits(file_events, intel, rules), width, ["file_name", "file_hash"]
    ).agg(
        F.sum("hits").alias("webshell_file_count"),
        sorted_set("file_name").alias("webshell_files"),
        sorted_set("file_hash").alias("file_hashes"),
    )


def aggregate_key_theft_windows(
    process_events: DataFrame, rules: Rules = DEFAULT_RULES, width: timedelta = MINUTE
) -> DataFrame:
    """Count commands that access machine keys and collect their process names and command lines."""
    return _group_by_host_window(
        key_theft_hits(process_events, rules), width, ["process_name", "command_line"]
    ).agg(
        F.sum("hits").alias("key_theft_attempts"),
        sorted_set("process_name").alias("suspicious_processes"),
        sorted_set("command_line").alias("suspicious_commands"),
    )


def aggregate_c2_windows(
    connections: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
) -> DataFrame:
    """Count command-and-control connections and collect their remote addresses. Byte counts are null on overflow."""
    bytes_transferred = decimal_sum(try_add("bytes_sent", "bytes_received")).alias(
        "moved"
    )
    return _group_by_host_window(
        c2_hits(connections, intel, rules), width, ["remote_address"], bytes_transferred
    ).agg(
        F.sum("hits").alias("c2_connections"),
        sorted_set("remote_address").alias("c2_servers"),
        bigint_sum(col("moved")).alias("total_bytes"),
    )
