"""Tables updated incrementally from a stream. They use no watermark, so late records are always included.

Each micro-batch rewrites only the small buckets that contain its keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tripline import schemas
from tripline.config import DEFAULT_RULES, HOUR, Rules
from tripline.functions.scoring import chain_time, has_known_actor, is_alert
from tripline.operators import actors
from tripline.operators.traffic import traffic_mix
from tripline.schemas import BIGINT, INT, STRING, TIMESTAMP, merge_schemas, make_schema
from tripline.sources.folders import Batch
from tripline.sources.tables import BucketedTable, Table
from tripline.sources.topics import Topic
from tripline.streaming.intake import start_intake
from tripline.streaming.job import Job

_TARGETS_PER_BUCKET = 4096

_TRAFFIC_SCHEMA = make_schema(
    total_events=BIGINT, exploit_events=BIGINT, normal_events=BIGINT
)
_HOUR_KEY_SCHEMA = make_schema(window_time=TIMESTAMP, threat_actor=STRING)
_TARGET_SCHEMA = merge_schemas(_HOUR_KEY_SCHEMA, make_schema(hostname=STRING))
_ACTOR_HOUR_SCHEMA = merge_schemas(
    _HOUR_KEY_SCHEMA,
    make_schema(attack_count=BIGINT, unique_targets=BIGINT, max_risk_score=INT),
)
_LATEST_EVENT_SCHEMA = make_schema(
    last_time=TIMESTAMP, last_message_id=BIGINT, last_actor=STRING, last_risk_score=INT
)
_HOST_STATUS_SCHEMA = merge_schemas(
    make_schema(hostname=STRING),
    _LATEST_EVENT_SCHEMA,
    make_schema(chains=BIGINT, alerts=BIGINT, max_risk_score=INT),
)
_FREE_TEXT_COLUMNS = (
    "source_ips",
    "ioc_context",
    "url_path",
    "query_string",
    "referer",
    "affected_processes",
)


def start_traffic_totals(
    job: Job, web_logs: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> Table:
    """Maintain running counts of total, exploit and normal requests in a single-row table at ``path``."""
    table = Table(job.spark, path, _TRAFFIC_SCHEMA)
    job.start(
        "totals",
        traffic_mix(web_logs, rules),
        lambda totals, _: table.replace(totals),
        "complete",
    )
    return table


def start_live_actor_metrics(
    job: Job, source: Topic, path: str, width: timedelta = HOUR
) -> Table:
    """Maintain metrics per known actor and window at ``path``, without waiting for the window to close.

    Distinct target counts are exact because a state table in the checkpoint tracks the targets already counted.
    """
    targets_table = BucketedTable(
        job.spark,
        f"{job.checkpoint}/targets",
        _TARGET_SCHEMA,
        _TARGET_SCHEMA.names,
        _TARGETS_PER_BUCKET,
    )
    metrics_table = BucketedTable(
        job.spark, path, _ACTOR_HOUR_SCHEMA, _HOUR_KEY_SCHEMA.names
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("attack_count", "unique_targets")
        )
        return df.groupBy(*_HOUR_KEY_SCHEMA.names).agg(
            *sum_exprs, F.max("max_risk_score").alias("max_risk_score")
        )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        # Targets are committed last for idempotency: a retry either finds the same new targets or is a no-op.
        if targets_table.has_applied(batch):
            return
        target_metrics = actors.per_target(batch_df, width)
        seen_targets = targets_table.read(
            targets_table.partitions_of(target_metrics)
        ).withColumn("was_counted", lit(True))
        is_new = col("hostname").isNotNull() & col("was_counted").isNull()
        updates = target_metrics.join(
            seen_targets, _TARGET_SCHEMA.names, "left"
        ).withColumn("unique_targets", is_new.cast("bigint"))
        metrics_table.merge(aggregate_metrics(updates), aggregate_metrics, batch)
        targets_table.merge(target_metrics, lambda df: df.distinct(), batch)

    start_intake(
        job,
        source.stream(),
        schemas.WINDOWED_CHAIN,
        upsert,
        only=has_known_actor(),
        without=_FREE_TEXT_COLUMNS,
    )
    return metrics_table


def host_status(
    job: Job, source: Topic, path: str, rules: Rules = DEFAULT_RULES
) -> Table:
    """Maintain each host's latest attack chain, chain and alert counts, and maximum risk score at ``path``."""
    table = BucketedTable(job.spark, path, _HOST_STATUS_SCHEMA, ["hostname"])

    def aggregate_by_host(statuses: DataFrame) -> DataFrame:
        aggregated = statuses.groupBy("hostname").agg(
            F.max(struct(*_LATEST_EVENT_SCHEMA.names)).alias("latest"),
            F.sum("chains").alias("chains"),
            F.sum("alerts").alias("alerts"),
            F.max("max_risk_score").alias("max_risk_score"),
        )
        return aggregated.select(
            "hostname", "latest.*", "chains", "alerts", "max_risk_score"
        )

    def upsert(batch_df: DataFrame, batch: Batch) -> None:
        statuses = batch_df.select(
            "hostname",
            chain_time().alias("last_time"),
            col("message_id").alias("last_message_id"),
            col("threat_actor").alias("last_actor"),
            col("risk_score").alias("last_risk_score"),
            lit(1).alias("chains"),
            when(is_alert(rules), 1).otherwise(0).alias("alerts"),
            col("risk_score").alias("max_risk_score"),
        )
        table.merge(
            aggregate_by_host(statuses.dropna(subset=["hostname", "last_time"])),
            aggregate_by_host,
            batch,
        )

    start_intake(
        job, source.stream(), schemas.ANY_CHAIN, upsert, without=_FREE_TEXT_COLUMNS
    )
    return table
