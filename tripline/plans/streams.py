"""Plans that run the stateful streaming jobs over an archive."""

import math
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripline import schemas
from tripline.logs import Logs
from tripline.operators.custom_rules import SqlRuleEngine
from tripline.plans.workspace import (
    FIXED_NOW,
    DEFAULT_CUTOFF,
    Workspace,
    split_at_cutoff,
)
from tripline.schemas import INT, merge_schemas, make_schema
from tripline.session import materialize_as_table
from tripline.sources.archive import Archive
from tripline.sources.topics import ArchivedTopic
from tripline.streaming import live_tables, throttle, windows
from tripline.streaming.job import RunMode, Sink

# Without explode, Spark would evaluate the UDF twice: once for the filter and once for the projection.
HIGH_ENTROPY_RULE = """
    SELECT *
    FROM (
        SELECT record_id, timestamp, hostname, process_name,
               length(command_line) AS command_length, explode(array(shannon_entropy(command_line))) AS entropy
        FROM process_events
    )
    WHERE entropy > 5.1
"""


def _shannon_entropy(text: str | None) -> float | None:
    """Return the entropy in bits per code point. Encoded content scores far higher than ordinary commands."""
    if not text:
        return None
    return math.fsum(
        count / len(text) * math.log2(len(text) / count)
        for count in Counter(text).values()
    )


def stream_custom_function(
    spark: SparkSession, folder: str, rule: str = HIGH_ENTROPY_RULE
) -> DataFrame:
    """Run a SQL rule on the process stream with the ``shannon_entropy`` UDF registered, and return its findings."""
    archive = Archive(spark, folder)
    engine = SqlRuleEngine(
        spark,
        {
            "process_events": archive.spread(
                "process_events", archive.stream("process_events")
            )
        },
    )
    engine.add_function("shannon_entropy", _shannon_entropy, "double")
    findings = engine.run(rule)
    workspace = Workspace(spark, "custom-rule")
    sink = workspace.folder("findings", findings.schema)
    with workspace.job() as job:
        job.start("rule", findings, sink.append)
    return sink.read()


def traffic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running counts of total, exploit and normal requests after streaming the full web log."""
    workspace = Workspace(spark, "traffic-mix")
    with workspace.job() as job:
        totals = live_tables.start_traffic_totals(
            job, Archive(spark, folder).stream("web_logs"), workspace.path("totals")
        )
    return totals.read()


def stream_minute_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count hits per signal, host and minute, and collect the exact set of their indicators."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "minute-windows")
    sink = workspace.folder("windows", windows.SIGNAL_WINDOW_SCHEMA)
    logs = Logs.load(archive.stream)
    with workspace.job() as job:
        windows.start_signal_windows(job, logs, sink.append, archive.intel())
    return sink.read()


def _run_exploit_windows_with_restart(
    spark: SparkSession, folder: str, cutoff: datetime, time_col: str
) -> DataFrame:
    """Process requests with ``time_col`` before ``cutoff``, stop, then resume from the checkpoint with the rest."""
    requests = Archive(spark, folder).table("web_logs")
    workspace = Workspace(spark, "exploit-windows")
    projected_df = requests.select(
        "timestamp", "destination_hostname", "source_ip", "request_method", "url_path"
    )
    source = workspace.folder("inbox", projected_df.schema)
    sink = workspace.folder(
        "windows",
        merge_schemas(windows.EXPLOIT_WINDOW_SCHEMA, make_schema(emitted_in_run=INT)),
    )

    def make_run_sink(run_number: int) -> Sink:
        return lambda batch_df, batch: sink.append(
            batch_df.withColumn("emitted_in_run", lit(run_number)), batch
        )

    for run_number, mode, input_df in zip(
        (1, 2),
        (RunMode.CATCH_UP, RunMode.DRAIN),
        split_at_cutoff(requests, cutoff, time_col),
    ):
        source.append(input_df)
        with workspace.job(mode) as job:
            windows.exploit_windows(job, source.stream(), make_run_sink(run_number))
    return sink.read()


def stream_resume(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return exploit windows from a job restarted at event time ``cutoff``, tagged with the run that emitted each."""
    return _run_exploit_windows_with_restart(spark, folder, cutoff, "timestamp")


def stream_late_data(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return exploit windows, dropping late requests that arrived after ``cutoff`` for a window emitted by then."""
    return _run_exploit_windows_with_restart(spark, folder, cutoff, "arrived_at").drop(
        "emitted_in_run"
    )


def stream_attack_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct IPs and hosts involved in exploits, over a one-day window that slides hourly."""
    workspace = Workspace(spark, "attack-spread")
    sink = workspace.folder("windows", windows.SPREAD_WINDOW_SCHEMA)
    with workspace.job() as job:
        windows.attack_spread(
            job, Archive(spark, folder).stream("web_logs"), sink.append
        )
    return sink.read()


def stream_attacker_sessions(
    spark: SparkSession, folder: str, quiet: timedelta = windows.SESSION_GAP
) -> DataFrame:
    """Summarize each attacker IP's sessions across hosts, using ``quiet`` as the session gap."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "attacker-sessions")
    sink = workspace.folder("sessions", windows.SESSION_SCHEMA)
    web_logs = archive.stream("web_logs")
    with workspace.job() as job:
        windows.attacker_sessions(
            job, web_logs, sink.append, archive.intel(), quiet=quiet
        )
    return sink.read()


def stream_confirmed_exploits(
    spark: SparkSession, folder: str, within: timedelta = windows.CONFIRMATION_WINDOW
) -> DataFrame:
    """Return exploit requests followed by a webshell drop on the same host within the confirmation window."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "confirmed-exploits")
    sink = workspace.folder("confirmed", windows.CONFIRMED_EXPLOIT_SCHEMA)
    web_logs = archive.stream("web_logs")
    file_events = archive.stream("file_events")
    with workspace.job() as job:
        windows.confirmed_exploits(
            job, web_logs, file_events, sink.append, archive.intel(), within=within
        )
    return sink.read()


def stream_open_hour_metrics(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the live table of hourly actor metrics, joined to its counts when the job stopped at ``cutoff``."""
    workspace = Workspace(spark, "open-hours")
    source = ArchivedTopic(spark, workspace.path("inbox"), schemas.CHAIN_TOPIC)

    def ingest_and_snapshot(messages: DataFrame) -> DataFrame:
        source.send(messages)
        with workspace.job(RunMode.CATCH_UP) as job:
            hourly_metrics = live_tables.start_live_actor_metrics(
                job, source, workspace.path("hours")
            )
        return materialize_as_table(hourly_metrics.read())

    cutoff_snapshot, final_snapshot = map(
        ingest_and_snapshot,
        split_at_cutoff(
            Archive(spark, folder).topic(schemas.CHAIN_TOPIC).read(), cutoff
        ),
    )
    join_keys = ["window_time", "threat_actor"]
    return (
        final_snapshot.select(
            *join_keys, "attack_count", "unique_targets", "max_risk_score"
        )
        .join(
            cutoff_snapshot.select(
                *join_keys, col("attack_count").alias("count_at_stop")
            ),
            join_keys,
            "left",
        )
        .fillna({"count_at_stop": 0})
    )


def stream_host_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live table of each host's latest chain and highest risk score."""
    source = Archive(spark, folder).topic(schemas.CHAIN_TOPIC)
    workspace = Workspace(spark, "host-status")
    with workspace.job() as job:
        statuses = live_tables.host_status(job, source, workspace.path("hosts"))
    return statuses.read()


def stream_alert_throttle(
    spark: SparkSession, folder: str, quiet: timedelta = throttle.SUPPRESSION_WINDOW
) -> DataFrame:
    """Return each alert's throttling decision: whether it paged responders or which earlier page suppressed it."""
    workspace = Workspace(spark, "alert-throttle")
    # Archive files are unordered, so rewrite them in arrival order to match how a broker delivers messages.
    ordered_dataset = workspace.folder("inbox", schemas.TABLES["chain_messages"])
    ordered_dataset.append(
        Archive(spark, folder).table("chain_messages"),
        order=["arrived_at", "message_id"],
    )
    source = ArchivedTopic(spark, ordered_dataset.path, schemas.CHAIN_TOPIC)
    audit_sink = workspace.folder("audit", throttle.DECISION_SCHEMA)
    with workspace.job() as job:
        throttle.alert_throttle(
            job,
            source,
            workspace.topic("pager"),
            audit_sink.append,
            now=FIXED_NOW,
            quiet=quiet,
        )
    return audit_sink.read()
