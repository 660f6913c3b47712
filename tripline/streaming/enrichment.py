"""Streaming detections enriched from external sources: versioned threat intel, a reputation service or a model."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripline import schemas
from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.rules import is_exploit
from tripline.functions.times import instant
from tripline.intel import Intel
from tripline.learning.requests import RequestModel
from tripline.logs import with_hostname
from tripline.operators.detections import score_exploits
from tripline.operators.hits import filter_exploit_hits
from tripline.operators.reputation import (
    LOOKUP_RESULT_SCHEMA,
    LookupPolicy,
    ReputationService,
    fetch_reputations,
    with_reputation,
)
from tripline.operators.stores import IntelStore
from tripline.schemas import (
    BIGINT,
    DOUBLE,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP,
    merge_schemas,
    make_schema,
)
from tripline.sources.folders import Batch
from tripline.sources.tables import BucketedTable
from tripline.sources.topics import Topic
from tripline.streaming.intake import start_intake
from tripline.streaming.job import Job, Sink

_CACHE_ROWS_PER_BUCKET = 2048

_REQUEST_FIELDS = make_schema(record_id=BIGINT, hostname=STRING, source_ip=STRING)
_ASSESSMENT_FIELDS = make_schema(threat_actor=STRING, risk_score=INT)

# Output schemas of the jobs below.
VERSIONED_DETECTION = merge_schemas(
    _REQUEST_FIELDS, make_schema(intel_version=INT), _ASSESSMENT_FIELDS
)
DETECTION_WITH_REPUTATION = merge_schemas(
    _REQUEST_FIELDS, _ASSESSMENT_FIELDS, LOOKUP_RESULT_SCHEMA
)
SCORED_REQUEST = make_schema(
    message_id=BIGINT,
    hostname=STRING,
    source_ip=STRING,
    is_exploit=BOOLEAN,
    score=DOUBLE,
)


def detect_with_live_intel(
    job: Job,
    web_logs: DataFrame,
    sink: Sink,
    store: IntelStore,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Detect exploits using the current threat intel, and record its version as ``intel_version``.

    Updates to ``store`` take effect in the next micro-batch, without a restart.
    """

    def score_batch(exploits: DataFrame, batch: Batch) -> None:
        version, intel = store.lookups()
        detections = score_exploits(exploits, intel, rules).withColumn(
            "intel_version", lit(version)
        )
        sink(detections.select(*VERSIONED_DETECTION.names), batch)

    job.start(
        "detect",
        filter_exploit_hits(web_logs, rules).select(*_REQUEST_FIELDS.names),
        score_batch,
    )


def detect_with_reputation(
    job: Job,
    web_logs: DataFrame,
    sink: Sink,
    intel: Intel,
    service: ReputationService,
    policy: LookupPolicy = LookupPolicy(),
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Detect exploits and enrich them with source IP reputation from ``service``.

    Lookup results are cached with a TTL and persist across restarts. An outage delays a micro-batch only by the few
    calls needed to detect it: detections are emitted as ``unavailable``, and their IPs are retried when next seen.
    """
    cache_schema = merge_schemas(LOOKUP_RESULT_SCHEMA, make_schema(asked_at=TIMESTAMP))
    cache = BucketedTable(
        job.spark,
        f"{job.checkpoint}/answers",
        cache_schema,
        ["source_ip"],
        _CACHE_ROWS_PER_BUCKET,
    )

    def enrich_batch(detections: DataFrame, batch: Batch) -> None:
        now = datetime.now(UTC)
        is_fresh = col("asked_at") > instant(
            now - timedelta(seconds=policy.remember_seconds)
        )
        try:
            affected_buckets = cache.partitions_of(detections.persist())
            cached = cache.read(affected_buckets).filter(
                is_fresh & (col("lookup_status") != "unavailable")
            )
            cache_misses = (
                detections.select("source_ip")
                .distinct()
                .join(cached, "source_ip", "left_anti")
            )
            fetched = fetch_reputations(cache_misses, service, policy).withColumn(
                "asked_at", instant(now)
            )
            cache.replace(cached.unionByName(fetched), affected_buckets)
            sink(
                with_reputation(
                    detections, cache.read(cache.partitions_of(detections))
                ),
                batch,
            )
        finally:
            detections.unpersist()

    job.start(
        "detect",
        score_exploits(
            filter_exploit_hits(web_logs, rules).select(*_REQUEST_FIELDS.names),
            intel,
            rules,
        ),
        enrich_batch,
    )


def score_requests(
    job: Job, source: Topic, sink: Sink, model_path: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Score every request in the web-log topic with a saved model, and add the rule-based ``is_exploit`` flag."""
    model = RequestModel.load(model_path)

    def score_batch(requests: DataFrame, batch: Batch) -> None:
        scored = with_hostname(model.score(requests)).withColumn(
            "is_exploit", is_exploit(rules)
        )
        sink(scored.select(*SCORED_REQUEST.names), batch)

    start_intake(job, source.stream(), schemas.WEB_LOG, score_batch)
