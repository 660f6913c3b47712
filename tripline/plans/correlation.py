"""Plans that build attack chains from the four archived logs and derive alerts, metrics and rankings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripline.config import MINUTE
from tripline.logs import Logs
from tripline.operators import actors, alerts, chains, evidence
from tripline.operators.stores import ChainStore
from tripline.plans.workspace import (
    FIXED_NOW,
    DEFAULT_CUTOFF,
    Workspace,
    split_at_cutoff,
)
from tripline.sources.archive import Archive
from tripline.sources.tables import Table


def _load_extended_chains(spark: SparkSession, folder: str) -> DataFrame:
    archive = Archive(spark, folder)
    return chains.build_extended_chains(archive.logs(), archive.intel())


def _load_minimal_chains(spark: SparkSession, folder: str) -> DataFrame:
    archive = Archive(spark, folder)
    return chains.build_minimal_chains(archive.logs(), archive.intel())


def attack_chains(
    spark: SparkSession,
    folder: str,
    width: timedelta = MINUTE,
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Build one attributed, scored chain per attacked host and window, using only the web log."""
    archive = Archive(spark, folder)
    logs = Logs.only(spark, web_logs=archive.table("web_logs"))
    return chains.correlated_chains(logs, archive.intel(), width=width, now=now)


def correlated_chains(
    spark: SparkSession,
    folder: str,
    width: timedelta = MINUTE,
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Correlate all four signals into one attributed, scored chain per host and window."""
    archive = Archive(spark, folder)
    return chains.correlated_chains(
        archive.logs(), archive.intel(), width=width, now=now
    )


def chain_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chain with its first and last hit times, hit count and the programs involved."""
    return _load_extended_chains(spark, folder).drop("ioc_context", "detection_time")


def correlated_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    now: datetime = FIXED_NOW,
) -> DataFrame:
    """Overwrite ``output`` with prioritised alerts as JSON records and return them."""
    alerts_df = alerts.critical_alerts(_load_extended_chains(spark, folder), now=now)
    table = Table(
        spark,
        output or Workspace(spark, "correlated").path("alerts"),
        alerts_df.schema,
        "json",
    )
    table.replace(alerts_df)
    return table.read()


def alert_evidence_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    margin: timedelta = evidence.MARGIN,
) -> DataFrame:
    """Overwrite ``output`` with each host's full log records around its alerts and return the summary columns."""
    archive = Archive(spark, folder)
    logs, intel = archive.logs(), archive.intel()
    evidence_df = evidence.evidence(
        logs,
        alerts.critical_alerts(chains.build_minimal_chains(logs, intel)),
        intel,
        margin=margin,
    )
    table = Table(
        spark,
        output or Workspace(spark, "evidence").path("export"),
        evidence_df.schema,
        partition_by="log_name",
    )
    table.replace(evidence_df)
    return table.read().select(*evidence.SUMMARY_COLUMNS)


def correlated_actor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly metrics per known threat actor, with a peak risk score that reflects all attack stages."""
    return actors.actor_metrics(_load_minimal_chains(spark, folder))


def sliding_chains(
    spark: SparkSession,
    folder: str,
    width: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> DataFrame:
    """Build chains with at least two signals over sliding windows."""
    archive = Archive(spark, folder)
    return chains.build_sliding_chains(
        archive.logs(), archive.intel(), width=width, slide=slide
    )


def host_incidents(
    spark: SparkSession, folder: str, session_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize each host's hits into incidents separated by ``session_gap`` and score each incident."""
    archive = Archive(spark, folder)
    return chains.sessionize_incidents(
        archive.logs(), archive.intel(), quiet=session_gap
    )


def host_risk_ranking(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """Return each day's highest-risk hosts for triage."""
    return alerts.rank_hosts_by_risk(_load_minimal_chains(spark, folder), top=top_n)


def alert_threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare window widths and alert thresholds by alert volume and agreement with analyst verdicts."""
    archive = Archive(spark, folder)
    return alerts.backtest_thresholds(
        archive.logs(), archive.table("host_verdicts"), archive.intel()
    )


def upsert_attack_chains(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the chain table after two upserts: rows that arrived before ``cutoff``, then new and late rows."""
    archive = Archive(spark, folder)
    intel = archive.intel()
    store = ChainStore(spark, Workspace(spark, "upsert").path("chains"))
    for batch_id, batch in enumerate(
        zip(*(split_at_cutoff(log, cutoff) for log in archive.logs())), start=1
    ):
        store.load(batch_id, Logs(*batch), intel)
    return store.read()
