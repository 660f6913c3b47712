"""Threat hunts over the connection log: C2 process attribution, beaconing and slow exfiltration."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tripline.config import DEFAULT_RULES, HOUR, Rules
from tripline.functions.rules import is_outbound, is_upload
from tripline.functions.times import SECOND, to_micros
from tripline.intel import Intel
from tripline.operators.hits import c2_hits, flag_c2
from tripline.operators.joins import lookup_join
from tripline.operators.timeline import as_of_join, running
from tripline.session import materialize


def attribute_c2_to_processes(
    connections: DataFrame,
    process_events: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join each command-and-control connection to the process that held its process id at the time."""
    detail_columns = ("command_line", "user_name", "parent_process_name")
    hits = c2_hits(connections, intel, rules).select(
        "record_id", "timestamp", "hostname", "process_id", "remote_address"
    )
    process_starts = process_events.select(
        "hostname", "process_id", "timestamp", "record_id", *detail_columns
    )
    return as_of_join(
        hits.distinct(), process_starts, ["hostname", "process_id"], "owner"
    ).select(
        *hits.columns,
        col("owner.record_id").alias("process_record_id"),
        col("owner.timestamp").alias("started_at"),
        *(f"owner.{name}" for name in detail_columns),
    )


def detect_beacons(
    connections: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    min_contacts: int = 10,
    jitter: float = 0.1,
    min_regular_share: float = 0.8,
) -> DataFrame:
    """Find endpoints that a host contacts at regular intervals, whether or not they match the C2 rule.

    The period is the exact (lower) median gap between contacts, computed from a cumulative histogram of gap lengths.
    A gap is regular if it differs from the period by at most ``jitter`` times the period.
    """
    channel_keys = ["hostname", "remote_address", "remote_port"]
    contacts = (
        flag_c2(
            connections.filter(is_outbound()).dropna(
                subset=[*channel_keys, "timestamp"]
            ),
            intel,
            rules,
        )
        .groupBy(*channel_keys, unix_micros("timestamp").alias("at"))
        .agg((count_if("is_hit") > 0).alias("known_c2"))
    )
    lagged_contacts = running(
        contacts.withColumn("previous", col("at")),
        channel_keys,
        "at",
        {"previous": F.max},
        strict=True,
    )
    gap_histogram = (
        lagged_contacts.groupBy(
            *channel_keys, (col("at") - coalesce("previous", "at")).alias("gap")
        )
        .agg(
            count("previous").alias("gaps"),
            F.min("at").alias("first_seen"),
            F.max("at").alias("last_seen"),
            F.max("known_c2").alias("known_c2"),
        )
        .transform(materialize)
    )
    channel_stats = gap_histogram.groupBy(*channel_keys).agg(
        F.sum("gaps").alias("all_gaps"),
        timestamp_micros(F.min("first_seen")).alias("first_seen"),
        timestamp_micros(F.max("last_seen")).alias("last_seen"),
        F.max("known_c2").alias("known_c2"),
    )
    gap_counts = gap_histogram.filter(col("gaps") > 0).select(
        *channel_keys, "gap", "gaps"
    )
    candidate_gaps = lookup_join(
        gap_counts,
        channel_stats.filter(col("all_gaps") + 1 >= min_contacts),
        channel_keys,
    )
    periods = (
        running(candidate_gaps, channel_keys, "gap", {"gaps": F.sum})
        .filter(2 * col("gaps") >= col("all_gaps"))
        .groupBy(*channel_stats.columns)
        .agg(F.min("gap").alias("period"))
    )
    regular_counts = (
        lookup_join(gap_counts, periods, channel_keys)
        .filter(
            _compare_to_share(F.abs(col("gap") - col("period")), jitter, col("period"))
            <= 0
        )
        .groupBy(*periods.columns)
        .agg(F.sum("gaps").alias("regular_gaps"))
    )
    return regular_counts.filter(
        _compare_to_share(col("regular_gaps"), min_regular_share, col("all_gaps")) >= 0
    ).select(
        *channel_keys,
        (col("all_gaps") + 1).alias("contacts"),
        (col("period") / to_micros(SECOND)).alias("period_seconds"),
        "regular_gaps",
        "first_seen",
        "last_seen",
        "known_c2",
    )


def _compare_to_share(value: Column, share: float, total: Column) -> Column:
    """Return a number with the sign of ``value - share * total``, computed without rounding."""
    fraction = Fraction(str(share))
    return (
        value.cast("decimal(38, 0)") * fraction.denominator
        - total.cast("decimal(38, 0)") * fraction.numerator
    )


def detect_slow_exfiltration(
    connections: DataFrame, rules: Rules = DEFAULT_RULES, window_size: timedelta = HOUR
) -> DataFrame:
    """Find uploads that each stay within the large-upload threshold but together exceed it within ``window_size``.

    Each upload is added to a running sum at its timestamp and subtracted ``window_size`` later, which yields every
    sliding window total in one ordered pass.
    """
    channel_keys = ["hostname", "remote_address"]
    small_uploads = (
        connections.filter(
            is_upload() & col("bytes_sent").between(1, rules.large_upload_bytes)
        )
        .select("record_id", *channel_keys, "timestamp", "bytes_sent")
        .dropna()
        .distinct()
    )
    enters_window = col("pieces") > 0
    deltas = small_uploads.withColumn("pieces", explode(lit([1, -1]))).select(
        *channel_keys,
        (
            unix_micros("timestamp")
            + when(enters_window, 0).otherwise(to_micros(window_size))
        ).alias("at"),
        (col("bytes_sent") * col("pieces")).alias("sent"),
        "pieces",
        enters_window.alias("enters"),
    )
    peaks = (
        running(deltas, channel_keys, "at", {"sent": F.sum, "pieces": F.sum})
        .filter(col("enters") & (col("sent") > rules.large_upload_bytes))
        .groupBy(*channel_keys)
        .agg(
            F.max(struct("sent", (-col("at")).alias("earliness"), "pieces")).alias(
                "peak"
            )
        )
    )
    return peaks.select(
        *channel_keys,
        col("peak.sent").alias("peak_bytes"),
        timestamp_micros(-col("peak.earliness")).alias("peak_time"),
        "peak.pieces",
    )
