"""Alert throttling that suppresses repeated pages to responders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from tripline import schemas
from tripline.config import DEFAULT_RULES, MINUTE, Rules
from tripline.functions.scoring import is_alert
from tripline.functions.times import shift_time, window_number
from tripline.operators.alerts import critical_alerts
from tripline.operators.joins import lookup_join
from tripline.operators.spacing import throttle_events
from tripline.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, make_schema
from tripline.sources import json_codec
from tripline.sources.folders import Batch
from tripline.sources.tables import BucketedTable
from tripline.sources.topics import CAUSE_COLUMN, Topic
from tripline.streaming.intake import start_intake
from tripline.streaming.job import Job, Sink

SUPPRESSION_WINDOW = 30 * MINUTE

DECISION_SCHEMA = make_schema(
    message_id=BIGINT,
    arrived_at=TIMESTAMP,
    hostname=STRING,
    priority=STRING,
    paged=BOOLEAN,
    page_message_id=BIGINT,
)

# ``subject`` is the throttle key: host and priority encoded as JSON, so a null host still has a join key.
_LAST_PAGE_SCHEMA = make_schema(
    subject=STRING, paged_at=TIMESTAMP, page_message_id=BIGINT
)


def alert_throttle(
    job: Job,
    source: Topic,
    pager_topic: Topic,
    audit_sink: Sink,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    quiet: timedelta = SUPPRESSION_WINDOW,
) -> None:
    """Publish at most one alert per host and priority to ``pager_topic`` in any ``quiet`` interval, in arrival order.

    ``audit_sink`` receives every alert, with a ``paged`` flag and the ``page_message_id`` of the page that covers it.
    Expired pages are evicted from the state table the next time their bucket is written.
    """
    state_table = BucketedTable(
        job.spark, f"{job.checkpoint}/last_pages", _LAST_PAGE_SCHEMA, ["subject"]
    )

    def throttle_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Suppression state is committed last for idempotency: a retry either sees the previous state or is a no-op.
        if state_table.has_applied(batch):
            return
        alerts = critical_alerts(
            batch_df, rules, now, keep=("message_id", "arrived_at")
        )
        keyed_alerts = alerts.withColumn(
            "subject", json_codec.encode_json("hostname", "priority")
        )
        affected_partitions = state_table.partitions_of(keyed_alerts)
        previous_pages = state_table.read(affected_partitions)
        decisions = _assign_pages(keyed_alerts, previous_pages, quiet).persist()
        try:
            new_pages = decisions.filter("paged")
            audit_sink(
                decisions.select(*alerts.columns, "paged", "page_message_id"), batch
            )
            pager_topic.publish(
                new_pages.select(
                    *schemas.ALERT.names, col("message_id").alias(CAUSE_COLUMN)
                ),
                batch,
            )
            if affected_partitions:
                # Topic partitions can lag each other slightly, so retain pages for an extra suppression window.
                retention_cutoff = decisions.select(
                    shift_time(F.max("arrived_at"), -2 * quiet)
                ).scalar()
                recent_pages = previous_pages.union(
                    new_pages.select(*_LAST_PAGE_SCHEMA.names)
                ).filter(col("paged_at") > retention_cutoff)
                latest_pages = recent_pages.groupBy("subject").agg(
                    F.max(struct("paged_at", "page_message_id")).alias("last")
                )
                state_table.replace(
                    latest_pages.select("subject", "last.*"), affected_partitions, batch
                )
        finally:
            decisions.unpersist()

    start_intake(
        job,
        source.stream(),
        schemas.EXTENDED_CHAIN,
        throttle_batch,
        only=is_alert(rules),
    )


def _assign_pages(
    alerts: DataFrame, previous_pages: DataFrame, quiet: timedelta
) -> DataFrame:
    """Assign each alert to the page that covers it: its subject's previous page, or a new one chosen from ``alerts``.

    Alerts are joined to pages on time bins of length ``quiet``. At most two suppression windows overlap each bin.
    """
    arrived_at = col("arrived_at")
    in_suppression_window = coalesce(
        arrived_at < shift_time("paged_at", quiet), lit(False)
    )
    with_previous_page = lookup_join(alerts, previous_pages, ["subject"], "left")
    unsuppressed_alerts = with_previous_page.filter(~in_suppression_window).select(
        *alerts.columns
    )
    candidates = unsuppressed_alerts.selectExpr(
        "subject AS key", "arrived_at AS timestamp", "message_id AS id"
    )
    new_pages = throttle_events(candidates, quiet).toDF(
        "subject", "paged_at", "page_message_id"
    )
    page_bin = window_number("paged_at", quiet)
    alert_page_pairs = lookup_join(
        unsuppressed_alerts.withColumn("cell", window_number(arrived_at, quiet)),
        new_pages.withColumn("cell", explode(array(page_bin, page_bin + 1))),
        ["subject", "cell"],
    )
    with_new_page = alert_page_pairs.filter(
        (arrived_at >= col("paged_at")) & in_suppression_window
    ).drop("cell")
    decisions = with_previous_page.filter(in_suppression_window).unionByName(
        with_new_page
    )
    return decisions.withColumn("paged", col("message_id") == col("page_message_id"))
