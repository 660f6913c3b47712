"""Threat hunts over process events: encoded commands, rare parent-child pairs and process trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    trim,
)

from tripline.config import DEFAULT_RULES, Rules
from tripline.frames import union_by_name
from tripline.functions.aggregates import sorted_set
from tripline.functions.encodings import (
    truncate_for_display_sql,
    first_keyword,
    decode_base64_payload_sql,
    utf16_sql,
)
from tripline.functions.rules import is_worker_shell
from tripline.functions.times import last_instant
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators import graphs
from tripline.operators.hits import c2_hits, flag_key_theft, webshell_hits
from tripline.operators.joins import lookup_join
from tripline.operators.timeline import as_of_join
from tripline.session import materialize, materialize_as_table


def find_encoded_commands(
    process_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return process launches with an attack keyword in a base64-encoded UTF-8 payload, plus the decoded text."""
    decoded_command = expr(
        truncate_for_display_sql(
            decode_base64_payload_sql("command_line", rules), rules
        )
    ).alias("decoded_command")
    commands = process_events.select(
        "record_id", "timestamp", "hostname", "process_name", decoded_command
    )
    return commands.filter(col("decoded_command").isNotNull())


def find_utf16_commands(
    process_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find attack keywords in base64-encoded UTF-16LE payloads, the format of a shell's encoded-command switch."""
    decoded = process_events.withColumn(
        "hidden", expr(decode_base64_payload_sql("command_line", rules, utf16_sql))
    )
    return (
        decoded.filter(col("hidden").isNotNull())
        .select(
            "record_id",
            "timestamp",
            "hostname",
            first_keyword("hidden", rules).alias("keyword"),
            expr(truncate_for_display_sql("hidden", rules)).alias("decoded_command"),
        )
        .distinct()
    )


def find_rare_process_pairs(process_events: DataFrame, max_hosts: int = 3) -> DataFrame:
    """Return parent-child process name pairs seen on at most ``max_hosts`` hosts.

    Pairs are filtered by host count before hostnames are collected, so the arrays stay small.
    """
    pair_keys = ["parent_name", "child_name"]
    per_host = (
        process_events.select(
            "record_id",
            "timestamp",
            "hostname",
            lower(trim("parent_process_name")).alias("parent_name"),
            lower(trim("process_name")).alias("child_name"),
        )
        .dropna(subset=["hostname", *pair_keys])
        .distinct()
        .groupBy(*pair_keys, "hostname")
        .agg(
            count("*").alias("launches"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .transform(materialize)
    )
    rare_pairs = per_host.groupBy(*pair_keys).count().filter(col("count") <= max_hosts)
    pair_stats = (
        lookup_join(per_host, rare_pairs, pair_keys, "left_semi")
        .groupBy(*pair_keys)
        .agg(
            sorted_set("hostname").alias("hostnames"),
            F.sum("launches").alias("launches"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    prevalence = per_host.groupBy("child_name").agg(
        count_distinct("hostname").alias("child_hosts")
    )
    return lookup_join(pair_stats, prevalence, ["child_name"]).select(
        *pair_stats.columns, "child_hosts"
    )


def _build_process_nodes(process_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``node`` row per process, keyed by its parent's PID and the instant just before its launch.

    The time shift ensures that a matched parent starts strictly before its child, which prevents cycles.
    """
    launches = process_events.dropna(subset=["hostname", "timestamp"]).select(
        col("record_id").alias("node"),
        "hostname",
        col("parent_process_id").alias("process_id"),
        last_instant("timestamp").alias("timestamp"),
        *extra_cols,
    )
    return launches.distinct()


def _with_parent(events: DataFrame, process_events: DataFrame) -> DataFrame:
    """Add ``parent``, the record ID of the process that held the event's PID on that host at event time."""
    launches = process_events.select("hostname", "process_id", "timestamp", "record_id")
    matched = as_of_join(events, launches, ["hostname", "process_id"], "parent")
    return materialize(
        matched.withColumn("parent", col("parent.record_id")).drop(
            "process_id", "timestamp"
        )
    )


def build_process_lineage(process_events: DataFrame) -> DataFrame:
    """Return each process with its parent, root process and tree depth, accounting for PID reuse."""
    forest = _with_parent(
        _build_process_nodes(process_events, "process_name"), process_events
    )
    return graphs.find_roots(forest, "process_name").select(
        col("node").alias("record_id"),
        "hostname",
        col("parent").alias("parent_record_id"),
        col("root.node").alias("root_record_id"),
        col("root.process_name").alias("root_process_name"),
        "depth",
    )


def summarize_web_worker_descendants(
    logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the activity of each command shell spawned by a web worker, including all its descendants.

    Process trees are built only from a host's first such shell onwards, so most hosts are skipped.
    """
    shells = logs.process_events.filter(is_worker_shell(rules)).select(
        "record_id", "hostname", col("timestamp").alias("started_at")
    )
    shells = materialize_as_table(shells.distinct())
    first_shells = shells.groupBy("hostname").agg(
        F.min("started_at").alias("first_shell")
    )
    processes = lookup_join(logs.process_events, first_shells, ["hostname"]).filter(
        col("timestamp") >= col("first_shell")
    )

    def to_hit_events(hits: DataFrame, count_col: str) -> DataFrame:
        return hits.select(
            "record_id", "hostname", "process_id", "timestamp", lit(1).alias(count_col)
        ).dropna()

    with_counts = flag_key_theft(processes, rules).withColumns(
        {"processes": lit(1), "key_theft_hits": col("is_hit").cast("int")}
    )
    webshell_events = to_hit_events(
        webshell_hits(logs.file_events, intel, rules), "webshell_hits"
    )
    c2_events = to_hit_events(
        c2_hits(logs.network_connections, intel, rules), "c2_hits"
    )
    launches = _build_process_nodes(with_counts, "processes", "key_theft_hits")
    linked = _with_parent(
        union_by_name(
            [launches, union_by_name([webshell_events, c2_events]).distinct()]
        ),
        processes,
    )
    # Attribute each process to its own node, and each hit to the process that caused it.
    hit_count_cols = ["key_theft_hits", "webshell_hits", "c2_hits"]
    node_counts = linked.select(
        coalesce("node", "parent").alias("node"), "processes", *hit_count_cols
    )
    totals = graphs.aggregate_subtrees(
        linked.dropna(subset="node"), node_counts.dropna(subset="node").fillna(0)
    )
    return shells.join(totals, shells["record_id"] == totals["node"]).select(
        *shells.columns, "processes", col("height").alias("tree_depth"), *hit_count_cols
    )
