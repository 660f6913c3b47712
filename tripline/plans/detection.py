"""Detection plans over archived logs: row-level rules, per-minute signal aggregates and custom SQL rules."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripline.functions.rules import is_exploit
from tripline.operators import detections, hits, signal_windows
from tripline.operators.custom_rules import SqlRuleEngine
from tripline.operators.stores import DetectionStore
from tripline.plans.workspace import FIXED_NOW, Workspace
from tripline.sources.archive import Archive

SUCCESSFUL_EXPLOITS_RULE = """
    SELECT window.end AS window_time,
           source_ip,
           threat_actor,
           calculate_risk_score(threat_actor != 'Unknown', true, false, false, false) AS risk_score,
           requests,
           hosts
    FROM (
        SELECT window, source_ip, threat_actor, count(*) AS requests, count(DISTINCT destination_hostname) AS hosts
        FROM (SELECT *, extract_threat_actor(source_ip) AS threat_actor FROM web_logs)
        WHERE is_toolpane_exploit(url_path, query_string, request_method, referer)
          AND response_code BETWEEN 200 AND 299
          AND source_ip IS NOT NULL
        GROUP BY window(timestamp, '1 hour'), source_ip, threat_actor
    )
"""


def classify_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return every web request with an exploit flag, the threat actor for its source IP and a risk score."""
    archive = Archive(spark, folder)
    classified = detections.classify_requests(
        archive.table("web_logs"), archive.intel()
    )
    return classified.select(
        "record_id", "source_ip", "is_exploit", "threat_actor", "risk_score"
    )


def instant_detections(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Return one attributed, scored detection per archived exploit request."""
    archive = Archive(spark, folder)
    return detections.instant_detections(
        archive.table("web_logs"), archive.intel(), now=now
    )


def filter_exploits(spark: SparkSession, folder: str) -> DataFrame:
    """Return exploit requests with all their columns."""
    return Archive(spark, folder).table("web_logs").filter(is_exploit())


def filter_webshells(spark: SparkSession, folder: str) -> DataFrame:
    """Return file events that drop a webshell, with all their columns."""
    archive = Archive(spark, folder)
    return hits.webshell_hits(archive.table("file_events"), archive.intel())


def filter_key_theft(spark: SparkSession, folder: str) -> DataFrame:
    """Return process start events that access machine keys, with all their columns."""
    return hits.key_theft_hits(Archive(spark, folder).table("process_events"))


def filter_c2(spark: SparkSession, folder: str) -> DataFrame:
    """Return command-and-control connections with all their columns and a flag for tunnel domains."""
    archive = Archive(spark, folder)
    return hits.c2_hits(archive.table("network_connections"), archive.intel())


def signal_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The hits of all four rules in one timeline."""
    archive = Archive(spark, folder)
    timeline = hits.signal_hits(archive.logs(), archive.intel())
    return timeline.select(
        "signal",
        "record_id",
        col("timestamp").alias("hit_time"),
        "hostname",
        "indicator",
    )


def extract_iocs(spark: SparkSession, folder: str) -> DataFrame:
    """Extract indicators of compromise from every file, process and network event."""
    archive = Archive(spark, folder)
    return detections.ioc_summaries(archive.logs(), archive.intel())


def exploit_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate exploit attempts per host and minute, with all their source IPs and threat actors."""
    archive = Archive(spark, folder)
    return signal_windows.exploit_windows(archive.table("web_logs"), archive.intel())


def webshell_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate webshell drops per host and minute, with their file names and hashes."""
    archive = Archive(spark, folder)
    return signal_windows.aggregate_webshell_windows(
        archive.table("file_events"), archive.intel()
    )


def key_theft_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate commands that access machine keys per host and minute, with their programs and command lines."""
    return signal_windows.aggregate_key_theft_windows(
        Archive(spark, folder).table("process_events")
    )


def c2_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate C2 connections per host and minute, with their remote addresses and bytes transferred."""
    archive = Archive(spark, folder)
    return signal_windows.aggregate_c2_windows(
        archive.table("network_connections"), archive.intel()
    )


def custom_rule_sql(
    spark: SparkSession, folder: str, rule: str = SUCCESSFUL_EXPLOITS_RULE
) -> DataFrame:
    """Run a SQL ``rule`` over the four logs. The default counts successful exploit attempts per source IP and hour."""
    archive = Archive(spark, folder)
    return SqlRuleEngine(spark, archive.logs()._asdict(), archive.intel()).run(rule)


def backfill_instant_detections(
    spark: SparkSession,
    folder: str,
    rerun_date: date = date(2025, 1, 27),
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Backfill instant detections for the whole web log, reprocess ``rerun_date`` and return the resulting table."""
    archive = Archive(spark, folder)
    web_logs = archive.table("web_logs")
    intel = archive.intel()
    store = DetectionStore(spark, Workspace(spark, "backfill").path("detections"))
    store.backfill(web_logs, intel, now=now)
    store.backfill(web_logs, intel, now=now, day=rerun_date)
    return store.read()
