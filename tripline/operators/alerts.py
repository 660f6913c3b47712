"""Build alerts, triage reports and threshold backtests from attack chains."""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tripline.config import DEFAULT_RULES, HOUR, MINUTE, Rules
from tripline.frames import empty, union_by_name
from tripline.functions.aggregates import resolve_label
from tripline.functions.scoring import (
    SIGNAL_COUNTS,
    alert_title,
    chain_risk,
    chain_status,
    chain_time,
    is_alert,
    priority,
)
from tripline.functions.times import (
    processing_time,
    last_instant,
    utc_date,
    window_start,
)
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators.chains import (
    build_partial_chains,
    merge,
    aggregate_by_window,
    score_chains,
)
from tripline.schemas import BIGINT, INT, make_schema


def with_shape(chains: DataFrame) -> DataFrame:
    """Add ``shape``, the producer type of each attack-chain topic record, inferred from its non-null fields."""

    def any_not_null(*columns: str) -> Column:
        return expr(" OR ".join(f"{name} IS NOT NULL" for name in columns))

    shape = (
        when(
            any_not_null(
                "earliest_activity",
                "latest_activity",
                "total_events",
                "affected_processes",
            ),
            "extended",
        )
        .when(any_not_null("window_time", *SIGNAL_COUNTS), "windowed")
        .when(any_not_null("detection_time", "source_ip", "url_path"), "instant")
        .otherwise("other")
    )
    return chains.withColumn("shape", shape)


def rescore_chains(chains: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recompute risk scores and compare them with the published ones. An instant record counts as one exploit."""
    published = with_shape(chains).withColumnRenamed("risk_score", "published_score")
    rescored = published.withColumn(
        "risk_score",
        chain_risk(rules, exploit="exploit_count > 0 OR shape = 'instant'"),
    )
    return rescored.withColumn(
        "changed", ~col("published_score").eqNullSafe(col("risk_score"))
    )


def assign_triage(chains: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``priority``, ``chain_status`` and ``alert_title`` to every chain."""
    return chains.withColumns(
        {
            "priority": priority(rules),
            "chain_status": chain_status(),
            "alert_title": alert_title(rules),
        }
    )


def critical_alerts(
    chains: DataFrame,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return one prioritised, titled alert per high-risk chain. Passthrough columns in ``keep`` come first."""
    return assign_triage(chains.filter(is_alert(rules)), rules).select(
        *keep,
        col("window_time").alias("detection_window"),
        "hostname",
        "threat_actor",
        "risk_score",
        "priority",
        "chain_status",
        "alert_title",
        col("exploit_count").alias("exploit_attempts"),
        col("webshell_count").alias("webshells_deployed"),
        col("key_theft_count").alias("key_theft_attempts"),
        col("c2_count").alias("c2_connections"),
        col("ioc_context").alias("ioc_details"),
        processing_time(now).alias("alert_generated_at"),
    )


def build_triage_rollup(chains: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count all chains by date, priority and status, with subtotals and a grand total."""
    levels = ["event_date", "priority", "chain_status"]
    triaged = (
        assign_triage(chains, rules)
        .withColumn("event_date", utc_date(chain_time()))
        .dropna(subset="event_date")
    )
    per_host = triaged.groupBy(*levels, "hostname").agg(
        count("*").alias("chains"),
        count_if(is_alert(rules)).alias("alerts"),
        F.max("risk_score").alias("worst"),
    )
    totals = per_host.rollup(*levels).agg(
        bit_count(grouping_id()).alias("rollup_level"),
        F.sum("chains").alias("chains"),
        F.sum("alerts").alias("alerts"),
        count_distinct("hostname").alias("hosts"),
        F.max("worst").alias("max_risk_score"),
    )
    return totals.select(
        "rollup_level", *levels, "chains", "alerts", "hosts", "max_risk_score"
    )


def rank_hosts_by_risk(
    chains: DataFrame, rules: Rules = DEFAULT_RULES, top: int = 20
) -> DataFrame:
    """Return the ``top`` hosts per day, ranked by maximum risk score, then alert count, then hit count."""
    daily_totals = (
        chains.filter(col("hostname").isNotNull())
        .groupBy(utc_date(last_instant("window_time")).alias("event_date"), "hostname")
        .agg(
            F.max("risk_score").alias("max_risk_score"),
            count_if(is_alert(rules)).alias("alerts"),
            F.sum("total_events").alias("hits"),
        )
    )
    # Spark applies the rank limit within each task before the shuffle, so no task processes a full day of rows.
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("max_risk_score"), desc("alerts"), desc("hits"), "hostname"
    )
    ranked = daily_totals.withColumn(
        "risk_rank", row_number().over(rank_window)
    ).filter(col("risk_rank") <= top)
    return ranked.select(
        "event_date", "risk_rank", "hostname", "max_risk_score", "alerts", "hits"
    )


def label_reviewed_hours(host_verdicts: DataFrame) -> DataFrame:
    """Return one ``label`` per reviewed host and hour. The label is null if no review reached a verdict."""
    return host_verdicts.groupBy(
        "hostname", window_start("hour_start", HOUR).alias("hour_start")
    ).agg(resolve_label("compromised").alias("label"))


def backtest_thresholds(
    logs: Logs,
    host_verdicts: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    widths_minutes: Sequence[int] = (1, 5, 15, 60),
    thresholds: Sequence[int] = (25, 50, 75, 90),
) -> DataFrame:
    """Compute alert volume and agreement with analyst verdicts per window width and threshold in one log scan.

    Counts for all settings are packed into one row per host and hour, then per host. Spark sizes tasks by input
    bytes, so duplicating each row per setting before grouping would multiply each task's memory use.
    """
    settings = sorted(set(product(widths_minutes, thresholds)))
    confusion_columns = ("true_positives", "false_positives", "false_negatives")
    spark = host_verdicts.sparkSession
    if not settings:
        count_fields = dict.fromkeys(("alerts", "hosts", *confusion_columns), BIGINT)
        return empty(
            spark, make_schema(width_minutes=INT, threshold=INT, **count_fields)
        )

    partials = build_partial_chains(logs, intel, rules).filter(
        col("hostname").isNotNull()
    )
    windows = [
        struct(
            lit(width).alias("width_minutes"),
            window_start("latest_activity", width * MINUTE).alias("start"),
        )
        for width in widths_minutes
    ]
    panes = aggregate_by_window(partials, math.gcd(*widths_minutes) * MINUTE).select(
        "*", inline(array(*windows))
    )
    alerts = (
        score_chains(merge(panes, "width_minutes", "start", "hostname"), rules)
        .filter(col("risk_score") >= min(thresholds))
        .select(
            "hostname",
            window_start("start", HOUR).alias("hour_start"),
            "width_minutes",
            "risk_score",
        )
    )
    alert_counts = [
        count_if((col("width_minutes") == width) & (col("risk_score") >= threshold))
        for width, threshold in settings
    ]
    join_keys = ["hostname", "hour_start"]
    hourly_alerts = alerts.groupBy(*join_keys).agg(array(*alert_counts).alias("alerts"))
    # Guarantees one output row per setting even with no alerts or reviews, without affecting the counts.
    placeholder = spark.range(1, numPartitions=1).drop("id")
    hourly = union_by_name(
        [
            hourly_alerts.join(label_reviewed_hours(host_verdicts), join_keys, "full"),
            placeholder,
        ]
    )
    outcomes = [
        _evaluate_host_outcome(index, *setting)
        for index, setting in enumerate(settings)
    ]
    host_outcomes = (
        hourly.groupBy("hostname")
        .agg(array(*outcomes).alias("outcomes"))
        .select(inline("outcomes"))
    )
    return host_outcomes.groupBy("width_minutes", "threshold").agg(
        F.sum("alerts").alias("alerts"),
        count_if(col("alerts") > 0).alias("hosts"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in confusion_columns),
    )


def _evaluate_host_outcome(setting_index: int, width: int, threshold: int) -> Column:
    """Aggregate a host's hourly ``label`` and ``alerts[setting_index]`` into alert and confusion matrix counts."""
    alert_count = coalesce(col("alerts")[setting_index], lit(0))
    has_alert, label = alert_count > 0, col("label")
    return struct(
        lit(width).alias("width_minutes"),
        lit(threshold).alias("threshold"),
        F.sum(alert_count).alias("alerts"),
        count_if(has_alert & (label == 1)).alias("true_positives"),
        count_if(has_alert & (label == 0)).alias("false_positives"),
        count_if(~has_alert & (label == 1)).alias("false_negatives"),
    )
