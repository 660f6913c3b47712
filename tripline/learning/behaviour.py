"""Unsupervised anomaly detection on hourly host activity, without detection rules."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    length,
    lit,
    log1p,
    lower,
    rint,
    timestamp_micros,
    trim,
    unix_micros,
    upper,
)

from tripline.config import DEFAULT_RULES, HOUR
from tripline.frames import union_by_name
from tripline.functions.rules import is_administrative, is_outbound
from tripline.functions.times import utc_date, window_start
from tripline.logs import Logs, with_hostname
from tripline.operators.timeline import running
from tripline.schemas import BIGINT, DOUBLE, STRING, make_schema
from tripline.session import materialize, materialize_with_metric

# Smooth each host's baseline with this many hours of fleet-average activity so a short history cannot dominate it.
_PRIOR_HOURS = 5
# Added to each variance so that a near-constant measure does not dominate the score.
_RIDGE = 0.01

_SCORED_HOUR_SCHEMA = make_schema(
    hostname=STRING,
    hour_start=BIGINT,
    anomaly_score=DOUBLE,
    top_measure=STRING,
    observed=BIGINT,
    usual=DOUBLE,
)


def _measures() -> dict[str, dict[str, Column]]:
    """Return the expressions to sum per host and hour, keyed by log name and measure name."""
    action = lower(trim("action"))
    return {
        "web_logs": {
            "requests": lit(1),
            "posts": upper(trim("request_method")) == "POST",
            "failed_requests": col("response_code") >= 400,
        },
        "process_events": {
            "process_starts": lit(1),
            "shell_starts": lower(trim("process_name")).isin(
                *DEFAULT_RULES.command_shells
            ),
            "long_commands": length("command_line") > 100,
        },
        "file_events": {
            "file_changes": action != "read",
            "file_deletions": action == "delete",
            "pages_written": action.isin("create", "modify")
            & lower("file_name").rlike(r"\.(aspx?|jsp?|php)\s*$"),
        },
        "network_connections": {
            "outbound_connections": is_outbound(),
            "admin_connections": is_administrative(),
            "large_transfers": col("bytes_sent") > 100_000,
        },
    }


def hourly_activity(logs: Logs) -> DataFrame:
    """Sum every measure by host and hour, returning one row per host-hour with at least one event."""
    measures = _measures()
    events = union_by_name(
        with_hostname(log)
        .dropna(subset=["hostname", "timestamp"])
        .select(
            "hostname",
            "timestamp",
            *(
                value.cast("int").alias(name)
                for name, value in measures[log_name].items()
            ),
        )
        for log_name, log in logs._asdict().items()
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in events.columns[2:])
    return events.groupBy(
        "hostname", window_start("timestamp", HOUR).alias("hour_start")
    ).agg(*totals)


def anomaly_scores(logs: Logs) -> DataFrame:
    """Compute each active host-hour's ``anomaly_score`` and the measure that deviates most from its baseline.

    Normal behaviour is modelled by each host's mean log-scaled activity and the fleet-wide covariance of the
    residuals. The score is the Mahalanobis distance from the host's baseline, so an hour that is merely busy
    scores low and an unusual combination of measures scores high. Only the small covariance matrix is collected.
    """
    activity = hourly_activity(logs)
    names = activity.columns[2:]
    scaled, fleet_means = materialize_with_metric(
        activity.withColumns({name: log1p(name) for name in names}),
        array(*map(avg, names)),
    )
    # Each host has one row per hour, so the time range bounds the window partition size.
    host_window = Window.partitionBy("hostname")
    baselines = (
        (F.sum(name).over(host_window) + _PRIOR_HOURS * (mean or 0.0))
        / (count("*").over(host_window) + _PRIOR_HOURS)
        for name, mean in zip(names, fleet_means)
    )
    residuals = materialize(
        scaled.select(
            "*",
            *(
                (col(name) - mean).alias(f"{name}_departure")
                for name, mean in zip(names, baselines)
            ),
        )
    )
    covariance = _second_moments(residuals.drop(*scaled.columns)) + _RIDGE * np.eye(
        len(names)
    )
    # Pass timestamps to pandas as integers because local times are ambiguous when daylight saving time ends.
    host_hours = residuals.withColumn("hour_start", unix_micros("hour_start"))
    scored = host_hours.mapInPandas(
        partial(_score_hours, names, covariance), _SCORED_HOUR_SCHEMA
    )
    return scored.withColumn("hour_start", timestamp_micros("hour_start"))


def _second_moments(residuals: DataFrame) -> np.ndarray:
    """Compute the mean outer product of the rows by aggregating partial sums from each task."""
    num_measures = len(residuals.columns)
    partial_sums = residuals.mapInPandas(
        _outer_product_sums, "cell bigint, total double, hours bigint"
    )
    moments = np.zeros(num_measures * num_measures)
    for cell, mean in (
        partial_sums.groupBy("cell").agg(F.sum("total") / F.sum("hours")).collect()
    ):
        moments[cell] = mean
    return moments.reshape(num_measures, num_measures)


def _outer_product_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        totals = (batch.T @ batch).to_numpy().ravel()
        yield pd.DataFrame(
            {"cell": range(totals.size), "total": totals, "hours": len(batch)}
        )


def _score_hours(
    names: list[str], covariance: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    for batch in batches:
        residuals = batch[[f"{name}_departure" for name in names]].to_numpy()
        top_measure_idx = np.abs(residuals / np.sqrt(covariance.diagonal())).argmax(
            axis=1
        )
        top_cells = np.arange(len(batch)), top_measure_idx
        log_observed = batch[names].to_numpy()[top_cells]
        yield batch[["hostname", "hour_start"]].assign(
            anomaly_score=np.linalg.norm(residuals @ whitening.T, axis=1).round(6),
            top_measure=np.array(names)[top_measure_idx],
            observed=np.expm1(log_observed).round().astype("int64"),
            usual=np.expm1(log_observed - residuals[top_cells]).round(6),
        )


def ranked_anomalies(logs: Logs) -> DataFrame:
    """Rank host-hours within each UTC day. ``anomaly_rank`` is one plus the number of higher-scoring host-hours.

    Ranking is done in slices, so a full day of a large fleet never ends up in a single task.
    """
    scores = anomaly_scores(logs)
    sort_key = rint(col("anomaly_score") * -1e6).cast("bigint")
    dated = scores.withColumns(
        {"event_date": utc_date("hour_start"), "position": sort_key, "higher": lit(1)}
    )
    ranked = running(dated, ["event_date"], "position", {"higher": F.sum}, strict=True)
    return ranked.select(
        "event_date",
        (coalesce("higher", lit(0)) + 1).alias("anomaly_rank"),
        *scores.columns,
    )
