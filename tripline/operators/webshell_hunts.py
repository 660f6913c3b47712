"""Threat hunts for webshell activity: initial access, subsequent attack stages, usage and dwell time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lower, substring_index, when

from tripline.config import DEFAULT_RULES, HOUR, Rules
from tripline.functions.times import elapsed, shift_time
from tripline.intel import Intel
from tripline.logs import Logs, with_hostname
from tripline.operators.hits import (
    c2_hits,
    filter_exploit_hits,
    key_theft_hits,
    webshell_hits,
)
from tripline.operators.joins import lookup_join
from tripline.operators.timeline import as_of_join


def attribute_drops_to_exploits(
    web_logs: DataFrame,
    file_events: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Join each webshell drop to the latest exploit request on its host within ``lookback`` and its threat actor."""
    drops = webshell_hits(file_events, intel, rules).select(
        "record_id", "hostname", "file_name", "timestamp"
    )
    exploits = filter_exploit_hits(web_logs, rules).select(
        "hostname", "timestamp", "record_id", "source_ip"
    )
    matched = as_of_join(drops.distinct(), exploits, ["hostname"], "entry")
    within_lookback = col("entry.timestamp") >= shift_time("timestamp", -lookback)
    attributed = intel.attribute(
        matched.withColumn("entry", when(within_lookback, col("entry"))),
        "entry.source_ip",
    )
    return attributed.select(
        "record_id",
        "hostname",
        "file_name",
        col("timestamp").alias("dropped_at"),
        col("entry.record_id").alias("exploit_record_id"),
        col("entry.timestamp").alias("exploit_time"),
        "entry.source_ip",
        when(col("entry").isNotNull(), col("threat_actor")).alias("threat_actor"),
    )


def find_attack_sequences(
    logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES, horizon: timedelta = HOUR
) -> DataFrame:
    """Find exploit requests followed within ``horizon`` by a webshell drop, then optionally key theft and C2 traffic.

    Stages are as-of joined by host, from last to first. The large set of exploit requests is therefore sorted
    only once, when it is joined to drops that already include their subsequent stages.
    """

    def select_host_timestamps(hits: DataFrame) -> DataFrame:
        return hits.select("hostname", "timestamp").dropna()

    def join_next_stage(current_stage: DataFrame, next_stage: DataFrame) -> DataFrame:
        return as_of_join(current_stage, next_stage, ["hostname"], "next", forward=True)

    def null_if_past_horizon(col_name: str) -> Column:
        return when(col(col_name) <= shift_time("timestamp", horizon), col(col_name))

    c2_events = select_host_timestamps(c2_hits(logs.network_connections, intel, rules))
    key_thefts = join_next_stage(
        select_host_timestamps(key_theft_hits(logs.process_events, rules)), c2_events
    )
    drops = join_next_stage(
        select_host_timestamps(webshell_hits(logs.file_events, intel, rules)),
        key_thefts,
    )
    exploits = filter_exploit_hits(logs.web_logs, rules).select(
        "record_id", "hostname", "source_ip", "timestamp"
    )
    sequences = join_next_stage(
        exploits.dropna(subset=["hostname", "timestamp"]), drops
    ).select(
        "record_id",
        "hostname",
        "source_ip",
        col("timestamp").alias("exploit_time"),
        null_if_past_horizon("next.timestamp").alias("webshell_time"),
        null_if_past_horizon("next.next.timestamp").alias("key_theft_time"),
        null_if_past_horizon("next.next.next.timestamp").alias("c2_time"),
    )
    stage_count = (
        when(col("c2_time").isNotNull(), 4)
        .when(col("key_theft_time").isNotNull(), 3)
        .otherwise(2)
    )
    return (
        sequences.filter(col("webshell_time").isNotNull())
        .distinct()
        .withColumn("stages", stage_count)
    )


def summarize_webshell_usage(
    web_logs: DataFrame,
    file_events: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the web requests to each webshell since its first drop, matching on host and file name."""
    join_keys = ["hostname", "shell_name"]
    webshells = (
        webshell_hits(file_events, intel, rules)
        .dropna(subset=["hostname", "file_name", "timestamp"])
        .groupBy("hostname", lower("file_name").alias("shell_name"))
        .agg(F.min("timestamp").alias("dropped_at"))
    )
    requests = with_hostname(web_logs).withColumn(
        "shell_name", lower(substring_index("url_path", "/", -1))
    )
    usage = (
        lookup_join(requests, webshells, join_keys)
        .filter(col("timestamp") >= col("dropped_at"))
        .groupBy(*join_keys)
        .agg(
            count_distinct("record_id").alias("uses"),
            count_distinct("source_ip").alias("sources"),
            F.min("timestamp").alias("first_use"),
            F.max("timestamp").alias("last_use"),
        )
    )
    return webshells.join(usage, join_keys, "left").fillna(0, ["uses", "sources"])


def compute_dwell_times(
    file_events: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the time from each webshell drop to the next deletion of its path, matched case-insensitively."""
    events = file_events.withColumn("path", lower("file_path")).dropna(
        subset=["hostname", "path", "timestamp"]
    )
    drops = webshell_hits(events, intel, rules).select(
        "record_id", "hostname", "file_path", "path", "timestamp"
    )
    deletions = events.filter(col("action") == "delete").select(
        "hostname", "path", "timestamp"
    )
    return as_of_join(
        drops.distinct(), deletions, ["hostname", "path"], "removal", forward=True
    ).select(
        "record_id",
        "hostname",
        "file_path",
        col("timestamp").alias("dropped_at"),
        col("removal.timestamp").alias("removed_at"),
        elapsed("timestamp", "removal.timestamp").alias("dwell_seconds"),
        col("removal").isNull().alias("still_present"),
    )
