"""Traffic statistics and log quality reports, used to size and tune the detections."""

from pyspark.sql import DataFrame, SparkSession

from tripline import schemas
from tripline.operators import log_health, traffic
from tripline.plans.workspace import Workspace
from tripline.sources.archive import Archive


def approx_unique_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients per host and day, with rollups, from persisted daily sketches."""
    sketches = traffic.build_source_sketches(Archive(spark, folder).table("web_logs"))
    sketch_dataset = Workspace(spark, "unique-sources").folder(
        "sketches", sketches.schema
    )
    sketch_dataset.append(sketches)
    return traffic.unique_sources(sketch_dataset.read())


def heavy_hitter_sources(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Find the client IPs that account for a significant share of all requests."""
    archive = Archive(spark, folder)
    return traffic.find_heavy_hitters(
        archive.table("web_logs"), archive.intel(), min_share
    )


def upload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute upload size quantiles per program, for tuning the large-upload rule."""
    return traffic.summarize_upload_sizes(
        Archive(spark, folder).table("network_connections")
    )


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute arrival delay quantiles per log and day, for choosing the streaming watermark delay."""
    return log_health.summarize_arrival_delays(Archive(spark, folder).logs())


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Count redelivered or resent duplicate rows per log and day."""
    return log_health.summarize_duplicate_deliveries(Archive(spark, folder).logs())


def silent_host_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in detection coverage: long periods in which a host sent no events to a log."""
    return log_health.find_log_gaps(Archive(spark, folder).logs())


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in each topic, to detect producer schema drift."""
    archive = Archive(spark, folder)
    messages = archive.spread("log_messages").unionByName(
        archive.topic(schemas.CHAIN_TOPIC).read()
    )
    return log_health.detect_schema_drift(messages, schemas.TOPICS)
