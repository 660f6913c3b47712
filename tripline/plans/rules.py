"""Plans that run analyst-defined streaming SQL rules on archived topics."""

from pyspark.sql import DataFrame, SparkSession

from tripline import schemas
from tripline.plans import chain_functions
from tripline.plans.workspace import Workspace
from tripline.schemas import BIGINT, INT, STRING, TIMESTAMP, make_schema
from tripline.sources.archive import Archive
from tripline.streaming.rules import StreamingRule

# Structured Streaming does not support COUNT(DISTINCT), so the rule groups by host first.
SITE_ALERTS_RULE = """
    WITH alerting AS (
        SELECT event_time, hostname, site_of(hostname) AS site, ioc_count(ioc_context) AS iocs, risk_score
        FROM attack_chains
        WHERE risk_score >= 50
    ), per_host AS (
        SELECT window, site, hostname, count(*) AS alerts, sum(iocs) AS iocs, max(risk_score) AS risk_score
        FROM alerting
        GROUP BY window(event_time, '1 hour'), site, hostname
    ), per_site AS (
        SELECT window.end AS hour_end, site, sum(alerts) AS alerts, count(hostname) AS hosts, sum(iocs) AS iocs,
               max(risk_score) AS max_risk_score
        FROM per_host
        GROUP BY window, site
    )
    SELECT logged_time(hour_end) AS window_time, site, alerts, hosts, iocs, max_risk_score
    FROM per_site
"""
SITE_ALERTS = make_schema(
    window_time=TIMESTAMP,
    site=STRING,
    alerts=BIGINT,
    hosts=BIGINT,
    iocs=BIGINT,
    max_risk_score=INT,
)

INDICATOR_MATCHES_RULE = """
    WITH events AS (
        SELECT record_id, 'file-events' AS topic, timestamp, hostname, NULL AS decoded_command,
               extract_ioc_context(file_path, file_hash, NULL, NULL) AS context
        FROM file_events
        UNION ALL
        SELECT record_id, 'process-events', timestamp, hostname, decoded_command,
               extract_ioc_context(NULL, NULL, coalesce(decoded_command, command_line), NULL)
        FROM (SELECT *, decode_base64_command(command_line) AS decoded_command FROM process_events)
        UNION ALL
        SELECT record_id, 'network-connections', timestamp, hostname, NULL,
               extract_ioc_context(NULL, NULL, NULL, remote_address)
        FROM network_connections
    ), summarised AS (
        SELECT record_id AS message_id, topic, timestamp, hostname, decoded_command,
               inline(array(from_json(
                   context, 'webshells ARRAY<STRING>, c2_indicators ARRAY<STRING>, key_theft BOOLEAN'
               )))
        FROM events
    )
    SELECT *
    FROM summarised
    WHERE decoded_command IS NOT NULL OR size(webshells) > 0 OR size(c2_indicators) > 0 OR key_theft
"""


def chain_rule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy a rule that uses two Python UDFs and return its alert, host and indicator counts per site and hour."""
    sources = {schemas.CHAIN_TOPIC: Archive(spark, folder).topic(schemas.CHAIN_TOPIC)}
    workspace = Workspace(spark, "chain-rule")
    sink = workspace.topic("findings")
    with workspace.job() as job:
        StreamingRule(SITE_ALERTS_RULE, sources, chain_functions.__file__).deploy(
            job, sink
        )
    return sink.records(SITE_ALERTS)


def stream_rule_preview(
    spark: SparkSession, folder: str, rule: str = INDICATOR_MATCHES_RULE
) -> DataFrame:
    """Preview a SQL ``rule`` on the log topics. The default matches events with plain or base64-encoded indicators."""
    archive = Archive(spark, folder)
    sources = {name: archive.topic(name) for name in schemas.LOG_TOPICS}
    with Workspace(spark, "rule-preview").job() as job:
        rule_preview = StreamingRule(rule, sources, intel=archive.intel()).preview(job)
    return rule_preview.rows()
