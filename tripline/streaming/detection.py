"""Detection jobs that read and write JSON topics, and the two pipelines built from them.

log topics -> instant detection or windowed chains -> attack chains -+-> actor metrics
                                                                     +-> critical alerts
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripline import schemas
from tripline.config import ALLOWED_DELAY, DEFAULT_RULES, HOUR, MINUTE, Rules
from tripline.frames import union_by_name
from tripline.functions.rules import is_exploit
from tripline.functions.scoring import SIGNAL_COUNTS, chain_time, is_alert
from tripline.intel import Intel
from tripline.logs import Logs, MixedLogs, topic_of
from tripline.operators import actors, alerts, chains
from tripline.operators.detections import instant_detections
from tripline.schemas import BIGINT, BOOLEAN, INT, STRING, STRING_ARRAY, make_schema
from tripline.sources.folders import Batch
from tripline.sources.topics import CAUSE_COLUMN, Topic
from tripline.streaming import clock
from tripline.streaming.intake import (
    BatchSummaryChannel,
    future_timestamp_reason,
    start_intake,
)
from tripline.streaming.job import Job
from tripline.streaming.preview import Preview

# Schemas of the partial aggregates that each windowed job passes from its intake to its stateful stage.
_PARTIAL_CHAIN_SCHEMA = make_schema(
    hostname=STRING,
    **dict.fromkeys(SIGNAL_COUNTS, BIGINT),
    known_actor=STRING,
    first_sources=STRING_ARRAY,
    webshells=STRING_ARRAY,
    c2_indicators=STRING_ARRAY,
    key_theft=BOOLEAN,
)
_TARGET_SCHEMA = make_schema(
    threat_actor=STRING, hostname=STRING, attack_count=BIGINT, max_risk_score=INT
)

_UNUSED_IN_CHAINS = (
    "request_body",
    "user_agent",
    "referer",
    "query_string",
    "process_path",
    "file_path",
)


class OutputTopics(NamedTuple):
    """The three output topics of a full deployment."""

    chains: Topic
    metrics: Topic
    alerts: Topic


class TimingConfig(NamedTuple):
    """A job's window ``width``, watermark ``delay`` for out-of-order rows, and maximum forward clock skew.

    Messages timestamped more than ``max_lead`` after their arrival are quarantined. ``None`` disables the check.
    """

    width: timedelta
    delay: timedelta = ALLOWED_DELAY
    max_lead: timedelta | None = None


def instant_detection(
    job: Job,
    source: Topic,
    sink: Topic,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    preview: Preview | None = None,
) -> None:
    """Publish one attributed, scored detection for each exploit request as it arrives."""

    def publish_detections(requests: DataFrame, batch: Batch) -> None:
        # Read the clock once so that the sink and the preview get the same timestamp.
        detected_at = now or datetime.now().astimezone()
        detections = instant_detections(
            requests, intel, rules, detected_at, keep=("message_id",)
        )
        sink.publish(detections.withColumnRenamed("message_id", CAUSE_COLUMN), batch)
        if preview:
            preview.show(detections, batch)

    start_intake(
        job,
        source.stream(),
        schemas.WEB_LOG,
        publish_detections,
        only=is_exploit(rules),
        without=["request_body"],
    )


def windowed_chains(
    job: Job,
    sources: Mapping[str, Topic],
    sink: Topic,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    timing: TimingConfig = TimingConfig(MINUTE),
) -> None:
    """Publish one scored attack chain per host and window once the watermark passes the window end.

    ``sources`` holds any of the four log topics, keyed by their standard names: the web log alone yields exploit
    chains, and all four yield the full correlation. Any traffic advances the shared watermark, so an idle source
    does not stall output.
    """
    topic_schemas = {name: schemas.LOG_TOPICS[name] for name in sources}
    messages = union_by_name(
        source.stream().withColumn("topic", lit(name))
        for name, source in sorted(sources.items())
    )

    def pre_aggregate(events: DataFrame) -> DataFrame:
        records = events.withColumnRenamed("message_id", "record_id")
        subscribed_logs = [name for name in Logs._fields if topic_of(name) in sources]
        logs = MixedLogs.split(records, subscribed_logs)
        windows = chains.aggregate_by_window_with_lists(
            chains.build_partial_chains(logs, intel, rules), timing.width
        )
        return windows.withColumnRenamed("latest_activity", "timestamp")

    channel = BatchSummaryChannel(
        job, pre_aggregate, _PARTIAL_CHAIN_SCHEMA, col("timestamp")
    )
    partial_chains = channel.summaries(timing.delay)
    rejection_reason = future_timestamp_reason(col("timestamp"), timing.max_lead)
    start_intake(
        job,
        messages,
        topic_schemas,
        channel.send,
        without=_UNUSED_IN_CHAINS,
        objection=rejection_reason,
        measures=[channel.latest],
    )
    merged_chains = chains.merge(partial_chains, clock.window(timing.width), "hostname")
    channel.start(
        chains.to_windowed_records(clock.with_window_time(merged_chains), rules, now),
        sink.publish,
    )


def actor_metrics(
    job: Job, source: Topic, sink: Topic, timing: TimingConfig = TimingConfig(HOUR)
) -> None:
    """Publish one activity metric per known actor and window once any chain advances the watermark past its end."""
    channel = BatchSummaryChannel(
        job,
        partial(actors.per_target, width=timing.width),
        _TARGET_SCHEMA,
        chain_time(),
    )
    targets = actors.merge_targets(
        channel.summaries(timing.delay), clock.window(timing.width)
    )
    rejection_reason = future_timestamp_reason(chain_time(), timing.max_lead)
    start_intake(
        job,
        source.stream(),
        schemas.WINDOWED_CHAIN,
        channel.send,
        without=["ioc_context"],
        objection=rejection_reason,
        measures=[channel.latest],
    )
    totals = clock.with_window_time(actors.aggregate_by_actor(targets, "window"))
    channel.start(actors.to_metric_records(totals), sink.publish)


def critical_alerts(
    job: Job,
    source: Topic,
    sink: Topic,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
) -> None:
    """Publish a prioritised, titled alert for every high-risk attack-chain record, regardless of schema variant."""

    def publish_alerts(records: DataFrame, batch: Batch) -> None:
        alerts_df = alerts.critical_alerts(records, rules, now, keep=("message_id",))
        sink.publish(alerts_df.withColumnRenamed("message_id", CAUSE_COLUMN), batch)

    start_intake(
        job,
        source.stream(),
        schemas.EXTENDED_CHAIN,
        publish_alerts,
        only=is_alert(rules),
    )


def instant_stack(
    job: Job,
    source: Topic,
    outputs: OutputTopics,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    max_lead: timedelta | None = None,
) -> None:
    """Start instant detection, metrics and alerts as three jobs, linked only by the attack-chain topic."""
    instant_detection(job.child("detection"), source, outputs.chains, intel, rules, now)
    _start_consumers(job, outputs, rules, now, max_lead)


def windowed_stack(
    job: Job,
    sources: Mapping[str, Topic],
    outputs: OutputTopics,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    timing: TimingConfig = TimingConfig(MINUTE),
) -> None:
    """Start windowed chains, metrics and alerts as three jobs, linked only by the attack-chain topic."""
    windowed_chains(
        job.child("detection"), sources, outputs.chains, intel, rules, now, timing
    )
    # A chain's timestamp is its window end, which can be up to one window width after its last hit.
    _start_consumers(
        job,
        outputs,
        rules,
        now,
        None if timing.max_lead is None else timing.max_lead + timing.width,
    )


def _start_consumers(
    job: Job,
    outputs: OutputTopics,
    rules: Rules,
    now: datetime | None,
    max_lead: timedelta | None,
) -> None:
    job.settle()
    critical_alerts(job.child("alerts"), outputs.chains, outputs.alerts, rules, now)
    actor_metrics(
        job.child("metrics"),
        outputs.chains,
        outputs.metrics,
        TimingConfig(HOUR, max_lead=max_lead),
    )
