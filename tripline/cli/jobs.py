"""CLI commands that start streaming jobs. Each command's docstring is used as its help text."""

from pyspark.sql import DataFrame

from tripline import schemas
from tripline.cli.options import Options
from tripline.config import HOUR, MINUTE
from tripline.operators.reputation import HttpService, ReputationDatabase
from tripline.operators.stores import IntelStore
from tripline.streaming import (
    detection,
    enrichment,
    ingest,
    live_tables,
    preview,
    throttle,
    windows,
)
from tripline.streaming.intake import MessageValidator
from tripline.streaming.job import Job
from tripline.streaming.rules import StreamingRule


def _read_events(
    job: Job,
    options: Options,
    option_name: str = "source",
    kind: str = schemas.WEB_TOPIC,
) -> DataFrame:
    """Read valid events from the topic set by ``option_name`` and send rejected messages to the job's quarantine."""
    validator = MessageValidator(
        options.topic(option_name),
        schemas.TOPICS[kind],
        getattr(options, "max_lead", None),
    )
    validator.quarantine(job, kind)
    return validator.events()


def _start_instant_detection(job: Job, options: Options) -> None:
    """Publish and preview a detection for each exploit request."""
    source = options.topic("source")
    sink = options.topic("sink")
    preview_sink = (
        preview.Preview(job, schemas.INSTANT_DETECTION, options.show)
        if options.show
        else None
    )
    detection.instant_detection(
        job, source, sink, options.lookups(), options.rules, options.now, preview_sink
    )


def _start_chains(job: Job, options: Options) -> None:
    """Publish a scored attack chain per host and window, from any of the four logs."""
    sources = options.topics()
    sink = options.topic("sink")
    timing = options.timing(MINUTE)
    detection.windowed_chains(
        job, sources, sink, options.lookups(), options.rules, options.now, timing
    )


def _start_metrics(job: Job, options: Options) -> None:
    """Publish an activity metric per known actor and window."""
    detection.actor_metrics(
        job, options.topic("source"), options.topic("sink"), options.timing(HOUR)
    )


def _start_alerts(job: Job, options: Options) -> None:
    """Publish an alert for each high-risk chain."""
    detection.critical_alerts(
        job, options.topic("source"), options.topic("sink"), options.rules, options.now
    )


def _start_instant_stack(job: Job, options: Options) -> None:
    """Start instant detection, metrics and alerts together."""
    source = options.topic("source")
    outputs = options.outputs()
    detection.instant_stack(
        job,
        source,
        outputs,
        options.lookups(),
        options.rules,
        options.now,
        options.max_lead,
    )


def _start_windowed_stack(job: Job, options: Options) -> None:
    """Start windowed chains, metrics and alerts together."""
    sources = options.topics()
    outputs = options.outputs()
    timing = options.timing(MINUTE)
    detection.windowed_stack(
        job, sources, outputs, options.lookups(), options.rules, options.now, timing
    )


def _start_paging(job: Job, options: Options) -> None:
    """Publish at most one alert per host, priority and window to a pager."""
    source, pager, audit = map(options.topic, ("source", "sink", "audit"))
    suppression_window = options.window or throttle.SUPPRESSION_WINDOW
    throttle.alert_throttle(
        job,
        source,
        pager,
        audit.publish,
        options.rules,
        options.now,
        suppression_window,
    )


def _start_sql_rule(job: Job, options: Options) -> None:
    """Run a custom SQL rule over the topics and publish the results, or preview them if no sink is set."""
    sources = options.topics(schemas.TOPICS)
    sql = options.sql.read_text("utf-8")
    rule = StreamingRule(
        sql,
        sources,
        options.functions,
        options.lookups(),
        options.rules,
        options.delay,
        options.max_lead,
    )
    if options.sink:
        rule.deploy(job, options.topic("sink"))
    else:
        rule.preview(job, options.show)


def _start_sessions(job: Job, options: Options) -> None:
    """Publish a session summary for each attacker IP after a window of inactivity."""
    requests_df = _read_events(job, options)
    sink = options.topic("sink").publish
    session_gap = options.window or windows.SESSION_GAP
    windows.attacker_sessions(
        job,
        requests_df,
        sink,
        options.lookups(),
        options.rules,
        session_gap,
        options.delay,
    )


def _start_exploit_confirmation(job: Job, options: Options) -> None:
    """Publish exploit requests that are followed by a webshell drop within a window."""
    streams = _read_events(job, options), _read_events(
        job, options, "drops", schemas.FILE_TOPIC
    )
    sink = options.topic("sink").publish
    window_duration = options.window or windows.CONFIRMATION_WINDOW
    windows.confirmed_exploits(
        job,
        *streams,
        sink,
        options.lookups(),
        options.rules,
        window_duration,
        options.delay,
    )


def _start_spread_metrics(job: Job, options: Options) -> None:
    """Publish hourly counts of the IPs and hosts involved in exploit requests over the last day."""
    requests_df = _read_events(job, options)
    sink = options.topic("sink").publish
    windows.attack_spread(job, requests_df, sink, options.rules, delay=options.delay)


def _start_deduplication(job: Job, options: Options) -> None:
    """Deduplicate a topic's redelivered and resent events, and publish each event once."""
    events_df = _read_events(job, options, kind=options.kind)
    ingest.deduplicate(
        job, events_df, schemas.TOPICS[options.kind], options.topic("sink").publish
    )


def _start_reputation_enrichment(job: Job, options: Options) -> None:
    """Publish a detection for each exploit request, enriched with the reputation of its source IP."""
    is_endpoint = options.service.startswith(("http:", "https:"))
    service = (
        HttpService(options.service)
        if is_endpoint
        else ReputationDatabase(options.service)
    )
    requests_df = _read_events(job, options)
    sink = options.topic("sink").publish
    enrichment.detect_with_reputation(
        job, requests_df, sink, options.lookups(), service, rules=options.rules
    )


def _start_live_intel(job: Job, options: Options) -> None:
    """Publish a detection for each exploit request, picking up intel store updates without a restart."""
    store = IntelStore(job.spark, options.store)
    if not store.lookups()[0]:
        raise SystemExit(f"{options.store} holds no lists. Fill it with load-intel.")
    enrichment.detect_with_live_intel(
        job,
        _read_events(job, options),
        options.topic("sink").publish,
        store,
        options.rules,
    )


def _start_scoring(job: Job, options: Options) -> None:
    """Score each web request with a saved model and publish the results."""
    enrichment.score_requests(
        job,
        options.topic("source"),
        options.topic("sink").publish,
        options.model,
        options.rules,
    )


def _start_preview(job: Job, options: Options) -> None:
    """Show a topic's decoded messages without publishing anything."""
    preview.passthrough(
        job, options.topic("source"), schemas.TOPICS[options.kind], options.show
    )


def _start_ingest(job: Job, options: Options) -> None:
    """Ingest a topic into a typed table."""
    if options.kind == schemas.CHAIN_TOPIC:
        ingest.ingest_chains(job, options.topic("source"), options.table)
    else:
        ingest.ingest_log(
            job,
            options.topic("source"),
            schemas.LOG_TOPICS[options.kind],
            options.table,
        )


def _start_open_window_metrics(job: Job, options: Options) -> None:
    """Maintain a table of actor metrics that updates while their window is still open."""
    live_tables.start_live_actor_metrics(
        job, options.topic("source"), options.table, options.window or HOUR
    )


def _start_host_status(job: Job, options: Options) -> None:
    """Maintain a table of each host's latest chain and highest risk score."""
    live_tables.host_status(job, options.topic("source"), options.table, options.rules)


_OUTPUTS = detection.OutputTopics._fields
_DETECTION_OPTIONS = ("intel", "rules", "now")
_TIMING_OPTIONS = ("window", "delay", "max-lead")

# Maps each command to its handler and options. A trailing "?" makes an option optional.
JOBS = {
    "instant": (
        _start_instant_detection,
        "source",
        "sink",
        *_DETECTION_OPTIONS,
        "show",
    ),
    "chains": (
        _start_chains,
        *schemas.LOG_TOPICS,
        "sink",
        *_DETECTION_OPTIONS,
        *_TIMING_OPTIONS,
    ),
    "metrics": (_start_metrics, "source", "sink", *_TIMING_OPTIONS),
    "alerts": (_start_alerts, "source", "sink", "rules", "now"),
    "instant-stack": (
        _start_instant_stack,
        "source",
        *_OUTPUTS,
        *_DETECTION_OPTIONS,
        "max-lead",
    ),
    "windowed-stack": (
        _start_windowed_stack,
        *schemas.LOG_TOPICS,
        *_OUTPUTS,
        *_DETECTION_OPTIONS,
        *_TIMING_OPTIONS,
    ),
    "page": (_start_paging, "source", "sink", "audit", "rules", "now", "window"),
    "rule": (
        _start_sql_rule,
        "sql",
        "functions",
        *schemas.TOPICS,
        "sink?",
        "intel",
        "rules",
        "delay",
        "max-lead",
        "show",
    ),
    "sessions": (_start_sessions, "source", "sink", "intel", "rules", *_TIMING_OPTIONS),
    "confirm": (
        _start_exploit_confirmation,
        "source",
        "drops",
        "sink",
        "intel",
        "rules",
        *_TIMING_OPTIONS,
    ),
    "spread": (_start_spread_metrics, "source", "sink", "rules", "delay", "max-lead"),
    "dedupe": (_start_deduplication, "source", "kind", "sink"),
    "reputation": (
        _start_reputation_enrichment,
        "source",
        "sink",
        "service",
        "intel",
        "rules",
    ),
    "live-intel": (_start_live_intel, "source", "sink", "store", "rules"),
    "score": (_start_scoring, "source", "sink", "model", "rules"),
    "preview": (_start_preview, "source", "kind", "show"),
    "ingest": (_start_ingest, "source", "kind", "table"),
    "open-hours": (_start_open_window_metrics, "source", "table", "window"),
    "host-status": (_start_host_status, "source", "table", "rules"),
}
