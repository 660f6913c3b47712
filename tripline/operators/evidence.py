"""Everything that alerted hosts logged around their alerts, for responders."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, struct

from tripline import schemas
from tripline.config import DEFAULT_RULES, MINUTE, Rules
from tripline.frames import union_by_name
from tripline.functions.times import last_instant, shift_time, window_number
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators.hits import (
    flag_c2,
    flag_exploits,
    flag_key_theft,
    flag_webshells,
)
from tripline.operators.joins import prefilter_by_keys, lookup_join
from tripline.session import materialize_as_table

MARGIN = 15 * MINUTE
SUMMARY_COLUMNS = (
    "log_name",
    "record_id",
    "hostname",
    "timestamp",
    "is_hit",
    "alerts",
    "detection_window",
    "priority",
)


def evidence(
    logs: Logs,
    alerts: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    margin: timedelta = MARGIN,
) -> DataFrame:
    """Each distinct record that a host logged within ``margin`` of the minute of one of its ``alerts``.

    ``SUMMARY`` comes first: whether the record is a hit, how many alerts it is evidence for, and the most urgent
    and then earliest of them. The logged fields of all four logs follow, null where a log has no such field.

    The alerts near a record are those of a range of minutes. They are totalled per host and possible range
    beforehand, so each record meets one row in an equi-join, however many alerts overlap. Most records are far
    from any alert, and are dropped ahead of that join's shuffle.
    """
    flagged = Logs(
        flag_exploits(logs.web_logs, rules).withColumn(
            "destination_hostname", col("hostname")
        ),
        flag_key_theft(logs.process_events, rules),
        flag_webshells(logs.file_events, intel, rules),
        flag_c2(logs.network_connections, intel, rules),
    )
    records = union_by_name(
        log.withColumn("log_name", lit(name)) for name, log in flagged._asdict().items()
    )
    ends = {"first": -margin, "last": margin}
    ranged = records.withColumns(
        {
            end: window_number(shift_time("timestamp", by), MINUTE)
            for end, by in ends.items()
        }
    )
    # Stored, so that its true size is known and the logs need no shuffle when alerts are few.
    nearby = materialize_as_table(_aggregate_alerts_by_range(alerts, margin))
    # In stretches as long as an alert's span, all the ranges of an alert start in two of them.
    stretch = expr(f"first DIV {math.ceil(2 * abs(margin) / MINUTE) + 1}")
    candidates = prefilter_by_keys(ranged, nearby, ["hostname", stretch])
    found = lookup_join(candidates, nearby, ["hostname", *ends]).fillna(
        {"is_hit": False}
    )
    logged = (
        name
        for name in schemas.merge_schemas(*schemas.LOG_TOPICS.values()).names
        if name not in SUMMARY_COLUMNS
    )
    return found.select(*SUMMARY_COLUMNS, *logged).distinct()


def _aggregate_alerts_by_range(alerts: DataFrame, margin: timedelta) -> DataFrame:
    """The number of alerts and the most urgent one, for each range of minutes that a record can be near."""
    minute = window_number(last_instant("detection_window"), MINUTE)
    span = col("span")
    spans = sorted({math.floor(2 * margin / MINUTE), math.ceil(2 * margin / MINUTE)})
    return (
        alerts.dropna(subset="hostname")
        .withColumn("span", explode(lit(spans)))
        .withColumn("first", explode(sequence(minute - span, minute)))
        .groupBy("hostname", "first", (col("first") + span).alias("last"))
        .agg(
            count("*").alias("alerts"),
            F.min(struct("priority", "detection_window")).alias("urgent"),
        )
        .select("hostname", "first", "last", "alerts", "urgent.*")
    )
