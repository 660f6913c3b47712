"""Event-time jobs over typed log streams. Each emits a window or session once, when it closes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
)

from tripline.config import ALLOWED_DELAY, DAY, DEFAULT_RULES, HOUR, MINUTE, Rules
from tripline.frames import union_by_name
from tripline.functions.aggregates import distinct_sketch, sorted_set
from tripline.functions.times import to_interval_string, to_micros, shift_time
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators.hits import flag_exploits, flag_signals, flag_webshells
from tripline.operators.timeline import as_of_join, running
from tripline.schemas import BIGINT, STRING, STRING_ARRAY, TIMESTAMP, make_schema
from tripline.session import materialize, materialize_with_metric
from tripline.sources.folders import Batch
from tripline.sources.tables import BucketedTable
from tripline.streaming import clock
from tripline.streaming.job import Job, Sink

SESSION_GAP = 15 * MINUTE
CONFIRMATION_WINDOW = 5 * MINUTE

# Output schemas of the jobs in this module.
SIGNAL_WINDOW_SCHEMA = make_schema(
    signal=STRING,
    window_time=TIMESTAMP,
    hostname=STRING,
    hits=BIGINT,
    distinct_indicators=BIGINT,
    indicators=STRING_ARRAY,
)
EXPLOIT_WINDOW_SCHEMA = make_schema(
    window_time=TIMESTAMP,
    hostname=STRING,
    exploit_attempts=BIGINT,
    unique_exploit_ips=BIGINT,
)
SPREAD_WINDOW_SCHEMA = make_schema(
    window_time=TIMESTAMP,
    exploit_requests=BIGINT,
    unique_sources=BIGINT,
    unique_hosts=BIGINT,
)
SESSION_SCHEMA = make_schema(
    source_ip=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    threat_actor=STRING,
    requests=BIGINT,
    hosts=BIGINT,
)
CONFIRMED_EXPLOIT_SCHEMA = make_schema(
    record_id=BIGINT,
    hostname=STRING,
    source_ip=STRING,
    exploit_time=TIMESTAMP,
    drops=BIGINT,
    first_drop_time=TIMESTAMP,
)

_VISIT_SCHEMA = make_schema(source_ip=STRING, hostname=STRING, timestamp=TIMESTAMP)


def _get_watermarked_hits(
    job: Job, flagged_events: DataFrame, delay: timedelta
) -> DataFrame:
    """Return hits with a non-null timestamp. The watermark is applied first so that benign rows also advance it."""
    return (
        job.on_event_time(flagged_events, delay)
        .filter("is_hit AND timestamp IS NOT NULL")
        .drop("is_hit")
    )


def start_signal_windows(
    job: Job,
    logs: Logs,
    sink: Sink,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
    delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Count hits per signal, host and window, and collect the exact set of indicators.

    State holds one counter per indicator instead of a growing set per host; arrays are built when the window closes.
    """
    hits = _get_watermarked_hits(job, flag_signals(logs, intel, rules), delay)
    indicator_counts = hits.groupBy(
        "signal", clock.window(width), "hostname", "indicator"
    ).count()
    windows = indicator_counts.groupBy("signal", "window", "hostname").agg(
        F.sum("count").alias("hits"),
        count("indicator").alias("distinct_indicators"),
        sorted_set("indicator").alias("indicators"),
    )
    job.start_timed("windows", clock.with_window_time(windows), sink)


def exploit_windows(
    job: Job,
    web_logs: DataFrame,
    sink: Sink,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = MINUTE,
    delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Count exploit attempts and distinct source IPs per host and window.

    Late requests are counted while their window is open and dropped after it closes.
    """
    hits = _get_watermarked_hits(job, flag_exploits(web_logs, rules), delay)
    source_counts = hits.groupBy(clock.window(width), "hostname", "source_ip").count()
    windows = source_counts.groupBy("window", "hostname").agg(
        F.sum("count").alias("exploit_attempts"),
        count("source_ip").alias("unique_exploit_ips"),
    )
    job.start_timed("windows", clock.with_window_time(windows), sink)


def attack_spread(
    job: Job,
    web_logs: DataFrame,
    sink: Sink,
    rules: Rules = DEFAULT_RULES,
    width: timedelta = DAY,
    slide: timedelta = HOUR,
    delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Estimate distinct exploit source IPs and target hosts over sliding windows of ``width``, every ``slide``.

    Requests are pre-aggregated into bounded-size HLL sketches per pane; only the sketches are copied into the
    overlapping windows.
    """
    if width % slide:
        raise ValueError("The window's width must be a multiple of its slide.")
    hits = _get_watermarked_hits(job, flag_exploits(web_logs, rules), delay)
    panes = hits.groupBy(clock.window(slide).alias("pane")).agg(
        count("*").alias("requests"),
        distinct_sketch("source_ip").alias("sources"),
        distinct_sketch("hostname").alias("hosts"),
    )
    windows = panes.groupBy(clock.window(width, slide, of="pane")).agg(
        F.sum("requests").alias("exploit_requests"),
        hll_sketch_estimate(hll_union_agg("sources")).alias("unique_sources"),
        hll_sketch_estimate(hll_union_agg("hosts")).alias("unique_hosts"),
    )
    job.start_timed("windows", clock.with_window_time(windows), sink)


def attacker_sessions(
    job: Job,
    web_logs: DataFrame,
    sink: Sink,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    quiet: timedelta = SESSION_GAP,
    delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Sessionize exploit requests by source IP across hosts, emitting a summary after a gap longer than ``quiet``.

    A scanner can hit every host in one session, so state tracks the session and each host visit separately instead
    of holding a set of hosts. Visits close first and are buffered in a table until their session closes.
    """
    hits = _get_watermarked_hits(job, flag_exploits(web_logs, rules), delay).dropna(
        subset="source_ip"
    )
    session_windows = (
        hits.withColumn("is_visit", explode(lit([False, True])))
        .withColumn("hostname", when(col("is_visit"), col("hostname")))
        .groupBy(
            "source_ip",
            "is_visit",
            "hostname",
            session_window(clock.EVENT_TIME, to_interval_string(quiet)),
        )
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("requests"),
        )
    )
    pending_visits = BucketedTable(
        job.spark, f"{job.checkpoint}/visits", _VISIT_SCHEMA, ["source_ip"]
    )

    def summarize_sessions(batch_df: DataFrame, batch: Batch) -> None:
        batch_df, row_count = materialize_with_metric(batch_df, count("*"))
        if not row_count or pending_visits.has_applied(batch):
            return
        affected_partitions = pending_visits.partitions_of(batch_df)
        visits = pending_visits.read(affected_partitions).unionByName(
            batch_df.filter("is_visit").select(*_VISIT_SCHEMA.names)
        )
        sessions = batch_df.filter("NOT is_visit").select(
            "source_ip", "timestamp", "ended_at", "requests"
        )
        session_visits = materialize(
            as_of_join(visits, sessions, ["source_ip"], "session")
        )
        in_closed_session = coalesce(
            col("timestamp") <= col("session.ended_at"), lit(False)
        )
        closed_sessions = (
            session_visits.filter(in_closed_session)
            .groupBy("source_ip", "session")
            .agg(count_distinct("hostname").alias("hosts"))
        )
        summaries = intel.attribute(closed_sessions).selectExpr(
            "source_ip",
            "session.timestamp AS started_at",
            "session.ended_at",
            "threat_actor",
            "session.requests",
            "hosts",
        )
        sink(summaries, batch)
        pending_visits.replace(
            session_visits.filter(~in_closed_session), affected_partitions, batch
        )

    job.start_timed("sessions", session_windows, summarize_sessions)


def confirmed_exploits(
    job: Job,
    web_logs: DataFrame,
    file_events: DataFrame,
    sink: Sink,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    within: timedelta = CONFIRMATION_WINDOW,
    delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Emit exploit requests followed by a webshell drop on the same host at most ``within`` later.

    A stream-stream join would pair every request in a burst with every drop. Instead, state holds each
    distinct hit until its window closes. Windows are twice as long as ``within`` and overlap by half, so a
    request in a window's first half is emitted together with all drops that can confirm it.
    """
    columns = ("record_id", "hostname", "timestamp", "is_hit")
    requests = flag_exploits(web_logs, rules).select(
        *columns, "source_ip", lit(False).alias("is_drop")
    )
    drops = flag_webshells(file_events, intel, rules).select(
        *columns, lit(True).alias("is_drop")
    )
    hits = _get_watermarked_hits(job, union_by_name([requests, drops]), delay).dropna(
        subset="hostname"
    )
    windowed_hits = (
        hits.withColumn("window", clock.window(2 * within, within))
        .filter(
            col("is_drop")
            | (col(clock.EVENT_TIME) < shift_time("window.start", within))
        )
        .groupBy(
            "window",
            "hostname",
            "is_drop",
            "record_id",
            "source_ip",
            unix_micros("timestamp").alias("time"),
        )
        .count()
    )
    job.start_timed(
        "confirm",
        windowed_hits.drop("count"),
        lambda batch_df, batch: sink(_count_drops(batch_df, within), batch),
    )


def _count_drops(windowed_hits: DataFrame, within: timedelta) -> DataFrame:
    """Return confirmed requests with the number of webshell drops that follow each by at most ``within``.

    Uses a running sum in reverse time order: each drop counts from its own timestamp back to ``within`` earlier.
    """
    is_drop = col("is_drop")
    event_micros = col("time")
    deltas = windowed_hits.withColumn(
        "drops", explode(when(is_drop, lit([1, -1])).otherwise(lit([0])))
    ).withColumns(
        {
            "back": when(col("drops") < 0, to_micros(within) + 1).otherwise(0)
            - event_micros,
            "first_drop": when(col("drops") > 0, event_micros),
        }
    )
    running_counts = running(
        deltas, ["window", "hostname"], "back", {"drops": F.sum, "first_drop": F.min}
    )
    return running_counts.filter(~is_drop & (col("drops") > 0)).select(
        "record_id",
        "hostname",
        "source_ip",
        timestamp_micros(event_micros).alias("exploit_time"),
        "drops",
        timestamp_micros("first_drop").alias("first_drop_time"),
    )
