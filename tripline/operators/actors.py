"""Hourly activity aggregates for known threat actors.

Chains are pre-aggregated by actor and target host. A single actor may account for most attacks, so this mitigates
data skew and reduces the distinct target count to a plain count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from tripline.config import HOUR
from tripline.functions.aggregates import bigint_sum, sorted_set, decimal_sum
from tripline.functions.scoring import chain_time, has_known_actor
from tripline.functions.times import window_end


def per_target(chains: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Aggregate the chains of known actors by window, actor and host.

    ``window_time`` is the window end and ``timestamp`` is the time of the latest chain.
    """
    event_time = chain_time()
    return (
        chains.filter(has_known_actor() & event_time.isNotNull())
        .groupBy(
            window_end(event_time, width).alias("window_time"),
            "threat_actor",
            "hostname",
        )
        .agg(
            count("*").alias("attack_count"),
            F.max("risk_score").alias("max_risk_score"),
            F.max(event_time).alias("timestamp"),
            decimal_sum(col("exploit_count")).alias("exploits"),
            decimal_sum(col("webshell_count")).alias("webshells"),
        )
    )


def merge_targets(
    target_totals: DataFrame, window: Column | str = "window_time"
) -> DataFrame:
    """Merge multiple batches of ``per_target`` output into one row per window, actor and host."""
    return target_totals.groupBy(window, "threat_actor", "hostname").agg(
        F.sum("attack_count").alias("attack_count"),
        F.max("max_risk_score").alias("max_risk_score"),
    )


def aggregate_by_actor(
    target_totals: DataFrame, window: str = "window_time", *extra_aggs: Column
) -> DataFrame:
    """Aggregate by window and actor. Input rows must be unique per window, actor and host."""
    return target_totals.groupBy(window, "threat_actor").agg(
        F.sum("attack_count").alias("attack_count"),
        count("hostname").alias("unique_targets"),
        F.max("max_risk_score").alias("max_risk_score"),
        F.min("hostname").alias("first_target"),
        *extra_aggs,
    )


def summarize_actor_activity(chains: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Return chain counts, targets, exploit and webshell totals and maximum risk per known actor and window."""
    actor_totals = aggregate_by_actor(
        per_target(chains, width),
        "window_time",
        bigint_sum(col("exploits")).alias("total_exploits"),
        bigint_sum(col("webshells")).alias("total_webshells"),
        sorted_set("hostname").alias("targeted_hosts"),
    )
    return actor_totals.select(
        col("window_time").alias("hour_window"),
        "threat_actor",
        "attack_count",
        "unique_targets",
        "total_exploits",
        "total_webshells",
        "max_risk_score",
        "targeted_hosts",
    )


def to_metric_records(actor_totals: DataFrame) -> DataFrame:
    """Convert ``aggregate_by_actor`` output to the seven-field schema of the analytics topic."""
    details = concat_ws(
        "", lit("Targets: "), "unique_targets", lit(", Max Risk: "), "max_risk_score"
    )
    return actor_totals.select(
        "window_time",
        lit("threat_actor_activity").alias("analysis_type"),
        "threat_actor",
        col("first_target").alias("hostname"),
        lit("attack_count").alias("metric_name"),
        col("attack_count").cast("double").alias("metric_value"),
        details.alias("details"),
    )


def actor_metrics(chains: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Return one metric record per known actor and window."""
    return to_metric_records(aggregate_by_actor(per_target(chains, width)))
