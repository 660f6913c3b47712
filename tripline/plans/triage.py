"""Reports on the archived attack-chain topic, covering records from any producer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripline import schemas
from tripline.config import RiskWeights, Rules
from tripline.operators import actors, alerts
from tripline.plans.workspace import FIXED_NOW
from tripline.sources.archive import Archive


def actor_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize chains, targets, exploit and webshell totals and peak risk per known actor and hour."""
    return actors.summarize_actor_activity(
        Archive(spark, folder).chains(schemas.WINDOWED_CHAIN)
    )


def actor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build hourly metric records for the whole archive, to backfill the analytics topic."""
    return actors.actor_metrics(Archive(spark, folder).chains(schemas.WINDOWED_CHAIN))


def critical_alerts(
    spark: SparkSession, folder: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Build alerts for the whole archive, to backfill the alert topic."""
    return alerts.critical_alerts(
        Archive(spark, folder).chains(schemas.EXTENDED_CHAIN), now=now
    )


def score_risk(
    spark: SparkSession, folder: str, weights: RiskWeights = RiskWeights()
) -> DataFrame:
    """Rescore published chains with ``weights`` and flag scores that differ from the producer's."""
    rescored = alerts.rescore_chains(
        Archive(spark, folder).chains(), Rules(weights=weights)
    )
    return rescored.select(
        "message_id", "hostname", "published_score", "risk_score", "changed"
    )


def triage_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a priority, status and title to every published chain, including those below the alert threshold."""
    triaged = alerts.assign_triage(Archive(spark, folder).chains())
    return triaged.select(
        "message_id",
        "hostname",
        "risk_score",
        "priority",
        "chain_status",
        "alert_title",
    )


def chain_triage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count all published chains by day, priority and status, with subtotals."""
    return alerts.build_triage_rollup(Archive(spark, folder).chains())
