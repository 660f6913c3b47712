"""Plans that run the topic-to-topic detection jobs until all archived messages are processed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripline import schemas
from tripline.config import ALLOWED_DELAY, ALLOWED_LEAD, MINUTE
from tripline.frames import union_by_name
from tripline.plans.workspace import (
    FIXED_NOW,
    DEFAULT_CUTOFF,
    Workspace,
    split_at_cutoff,
)
from tripline.sources.archive import Archive
from tripline.sources.topics import ArchivedTopic
from tripline.streaming import detection
from tripline.streaming.job import RunMode
from tripline.streaming.preview import Preview


def instant_detection_job(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Run the instant detection job and return one attributed, scored record per exploit request."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "instant-detection")
    source = archive.topic(schemas.WEB_TOPIC)
    sink = workspace.topic(schemas.CHAIN_TOPIC)
    with workspace.job() as job:
        preview = Preview(job, schemas.INSTANT_DETECTION)
        detection.instant_detection(
            job, source, sink, archive.intel(), now=now, preview=preview
        )
    return sink.records(schemas.INSTANT_DETECTION)


def _run_windowed_detection(
    spark: SparkSession, folder: str, topics: list[str], delay: timedelta, now: datetime
) -> DataFrame:
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "windowed-chains")
    sources = {name: archive.topic(name) for name in topics}
    sink = workspace.topic(schemas.CHAIN_TOPIC)
    with workspace.job() as job:
        detection.windowed_chains(
            job,
            sources,
            sink,
            archive.intel(),
            now=now,
            timing=detection.TimingConfig(MINUTE, delay),
        )
    return sink.records(schemas.WINDOWED_CHAIN)


def attack_chain_job(
    spark: SparkSession,
    folder: str,
    delay: timedelta = ALLOWED_DELAY,
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Run windowed detection on the web log only and return one chain per attacked host and minute."""
    return _run_windowed_detection(spark, folder, [schemas.WEB_TOPIC], delay, now)


def correlated_detection_job(
    spark: SparkSession,
    folder: str,
    delay: timedelta = ALLOWED_DELAY,
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Run windowed detection on all four log topics and return chains that combine every signal."""
    return _run_windowed_detection(spark, folder, list(schemas.LOG_TOPICS), delay, now)


def stream_clock_lead_guard(
    spark: SparkSession,
    folder: str,
    max_lead: timedelta = ALLOWED_LEAD,
    cutoff: datetime = DEFAULT_CUTOFF,
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Run windowed detection on topics with producer clock skew, stopping and resuming the job at ``cutoff``.

    Messages timestamped more than ``max_lead`` after their arrival are quarantined. Otherwise they would advance
    the watermark past every open window when the job stops, and all subsequent messages would be dropped as late.
    """
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "clock-lead-guard")
    input_folder = workspace.folder("inbox", schemas.MESSAGE)
    sink = workspace.topic(schemas.CHAIN_TOPIC)
    sources = {
        name: ArchivedTopic(spark, input_folder.path, name)
        for name in schemas.LOG_TOPICS
    }
    intel = archive.intel()
    timing = detection.TimingConfig(MINUTE, max_lead=max_lead)
    for mode, batch in zip(
        (RunMode.CATCH_UP, RunMode.DRAIN),
        split_at_cutoff(archive.table("unsynced_messages"), cutoff),
    ):
        input_folder.append(batch)
        with workspace.job(mode) as job:
            detection.windowed_chains(job, sources, sink, intel, now=now, timing=timing)
    return sink.records(schemas.WINDOWED_CHAIN)


def actor_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the metrics job and return one activity metric per known threat actor and hour."""
    workspace = Workspace(spark, "actor-metrics")
    sink = workspace.topic("analytics")
    with workspace.job() as job:
        detection.actor_metrics(
            job, Archive(spark, folder).topic(schemas.CHAIN_TOPIC), sink
        )
    return sink.records(schemas.METRIC)


def critical_alerts_job(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Run the alert job and return one alert, with a priority and title, per high-risk chain."""
    workspace = Workspace(spark, "critical-alerts")
    sink = workspace.topic("critical-alerts")
    with workspace.job() as job:
        detection.critical_alerts(
            job, Archive(spark, folder).topic(schemas.CHAIN_TOPIC), sink, now=now
        )
    return sink.records(schemas.ALERT)


def deploy_instant_stack(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Run the instant detection, alert and metrics jobs together and return the alerts and metrics."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "instant-stack")
    outputs = detection.OutputTopics(
        *map(workspace.topic, detection.OutputTopics._fields)
    )
    with workspace.job() as job:
        detection.instant_stack(
            job, archive.topic(schemas.WEB_TOPIC), outputs, archive.intel(), now=now
        )
    return _read_alerts_and_metrics(outputs)


def stream_chained_jobs(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Run the one-minute windowed detection, alert and metrics jobs together and return the alerts and metrics."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "windowed-stack")
    sources = {schemas.WEB_TOPIC: archive.topic(schemas.WEB_TOPIC)}
    outputs = detection.OutputTopics(
        *map(workspace.topic, detection.OutputTopics._fields)
    )
    with workspace.job() as job:
        detection.windowed_stack(job, sources, outputs, archive.intel(), now=now)
    return _read_alerts_and_metrics(outputs)


def _read_alerts_and_metrics(outputs: detection.OutputTopics) -> DataFrame:
    alerts = outputs.alerts.records(schemas.ALERT).withColumn("sink", lit("alerts"))
    metrics = outputs.metrics.records(schemas.METRIC).withColumn("sink", lit("metrics"))
    combined = union_by_name(
        [
            alerts.withColumnsRenamed(
                {"detection_window": "window_time", "alert_title": "summary"}
            ),
            metrics.withColumnRenamed("details", "summary"),
        ]
    )
    return combined.select(
        "sink",
        "window_time",
        "hostname",
        "threat_actor",
        "priority",
        "chain_status",
        "metric_value",
        "summary",
    )
