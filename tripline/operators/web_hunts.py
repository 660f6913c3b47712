"""Threat hunts over web logs for activity that per-host windows and the exploit rule miss."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    grouping,
    inline,
    lead,
    least,
    lit,
    lower,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from tripline.config import DEFAULT_RULES, HOUR, MINUTE, Rules
from tripline.functions.encodings import percent_decoded
from tripline.functions.rules import is_successful_response
from tripline.functions.times import to_micros, utc_date, window_number
from tripline.intel import Intel
from tripline.logs import with_hostname
from tripline.operators.hits import filter_exploit_hits, flag_exploits
from tripline.operators.timeline import running


def build_attacker_profiles(
    web_logs: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a profile of each source IP that sent an exploit request, as input for a blocklist.

    Grouping sets count requests per IP by host, day and user agent in one pass. The distinct counts and the most
    frequent user agent are then derived without collecting per-IP arrays.
    """
    exploit_cols = {
        "hostname": col("hostname"),
        "timestamp": col("timestamp"),
        "day": utc_date("timestamp"),
        "user_agent": col("user_agent"),
        "answered": is_successful_response(),
    }
    requests = (
        flag_exploits(web_logs.filter(col("source_ip").isNotNull()), rules)
        .withColumns(
            {name: when(col("is_hit"), value) for name, value in exploit_cols.items()}
        )
        .select("record_id", "source_ip", "is_hit", *exploit_cols)
        .distinct()
    )
    dimensions = ("hostname", "day", "user_agent")
    dimension_stats = requests.groupingSets(
        [["source_ip", name] for name in dimensions], "source_ip", *dimensions
    ).agg(
        (grouping("user_agent") == 0).alias("by_agent"),
        F.count("*").alias("requests"),
        count_if("is_hit").alias("exploit_requests"),
        count_if("answered").alias("answered_exploits"),
        F.min("timestamp").alias("first_exploit"),
        F.max("timestamp").alias("last_exploit"),
    )
    count_cols = ("requests", "exploit_requests", "answered_exploits")
    agent_sort_key = struct((-col("exploit_requests")).alias("rarity"), "user_agent")
    profiles = dimension_stats.groupBy("source_ip").agg(
        *(F.sum(when(col("by_agent"), col(name))).alias(name) for name in count_cols),
        F.count("hostname").alias("hosts_attacked"),
        F.count("day").alias("active_days"),
        F.min("first_exploit").alias("first_exploit"),
        F.max("last_exploit").alias("last_exploit"),
        F.min(when(col("user_agent").isNotNull(), agent_sort_key))["user_agent"].alias(
            "top_user_agent"
        ),
    )
    attackers = intel.attribute(profiles.filter(col("exploit_requests") > 0))
    return attackers.select("source_ip", "threat_actor", *profiles.columns[1:])


def find_evasive_requests(
    web_logs: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES, max_rounds: int = 3
) -> DataFrame:
    """Find exploit attempts that obfuscate the page name with up to ``max_rounds`` rounds of percent-encoding."""
    page = rules.exploit_page.lower()
    path = col("url_path")
    is_exploit_method = upper("request_method") == rules.exploit_method.upper()
    candidates = with_hostname(web_logs).filter(
        path.contains("%") & is_exploit_method & ~lower(path).contains(page)
    )
    round_matches = []
    for decode_round in range(1, max_rounds + 1):
        path = percent_decoded(path)
        round_matches.append(when(lower(path).contains(page), decode_round))
    evasive_requests = candidates.withColumn(
        "decode_rounds", coalesce(*round_matches)
    ).filter(col("decode_rounds").isNotNull())
    return (
        intel.attribute(evasive_requests)
        .select(
            "record_id",
            "timestamp",
            "hostname",
            "source_ip",
            "threat_actor",
            "url_path",
            "decode_rounds",
        )
        .distinct()
    )


def detect_scan_sweeps(
    web_logs: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    span: timedelta = 10 * MINUTE,
    min_hosts: int = 5,
) -> DataFrame:
    """Find source IPs that attempted the exploit on at least ``min_hosts`` hosts in a sliding window of ``span``.

    Each request marks its host as active for ``span``. After each host's intervals are trimmed to remove overlaps,
    the distinct host count is a running sum of +1 at each interval's start and -1 at its end.
    """
    requests = filter_exploit_hits(web_logs, rules).dropna(
        subset=["timestamp", "source_ip", "hostname"]
    )
    event_micros = unix_micros("timestamp")
    intervals = requests.groupBy(
        "source_ip", "hostname", window_number("timestamp", span).alias("cell")
    ).agg(
        F.min(event_micros).alias("start"),
        (F.max(event_micros) + to_micros(span)).alias("end"),
    )
    interval_window = Window.partitionBy("source_ip", "hostname").orderBy("cell")
    intervals = intervals.withColumn("next", lead("start").over(interval_window))
    deltas = array(
        struct(
            col("start").alias("at"),
            lit(1).alias("hosts"),
            col("next").isNull().alias("last_visit"),
        ),
        struct(
            least("end", "next").alias("at"),
            lit(-1).alias("hosts"),
            lit(False).alias("last_visit"),
        ),
    )
    host_counts = running(
        intervals.select("source_ip", inline(deltas)),
        ["source_ip"],
        "at",
        {"hosts": F.sum},
    )
    sources = host_counts.groupBy("source_ip").agg(
        F.max(struct("hosts", (-col("at")).alias("earliness"))).alias("peak"),
        count_if("last_visit").alias("total_hosts"),
    )
    return intel.attribute(sources.filter(col("peak.hosts") >= min_hosts)).select(
        "source_ip",
        "threat_actor",
        col("peak.hosts").alias("peak_hosts"),
        timestamp_micros(-col("peak.earliness")).alias("peak_time"),
        "total_hosts",
    )


def detect_request_rate_anomalies(
    web_logs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    baseline_hours: int = 24,
    stddev_floor: float = 5,
    z_limit: float = 3,
) -> DataFrame:
    """Find hours in which a host's request count has a z-score above ``z_limit`` against its rolling baseline.

    The threshold is checked with integer arithmetic, so rounding cannot affect an hour that lies exactly on it.
    """
    hourly = (
        flag_exploits(web_logs, rules)
        .dropna(subset=["timestamp", "hostname"])
        .select(
            "record_id",
            "hostname",
            window_number("timestamp", HOUR).alias("hour"),
            "is_hit",
        )
        .distinct()
        .groupBy("hostname", "hour")
        .agg(
            F.count("*").alias("requests"), count_if("is_hit").alias("exploit_requests")
        )
    )
    baseline_window = (
        Window.partitionBy("hostname").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    count = col("requests").cast("decimal(38, 0)")
    baseline_total = col("total")
    with_baseline = hourly.withColumns(
        {
            "total": F.sum(count).over(baseline_window),
            "squares": F.sum(count * count).over(baseline_window),
        }
    )
    # The deviation from the mean is scaled by baseline_hours, and the variance by baseline_hours squared.
    scaled_deviation = count * baseline_hours - baseline_total
    scaled_variance = col("squares") * baseline_hours - baseline_total * baseline_total
    threshold = Fraction(str(z_limit))
    min_scaled_deviation = threshold * Fraction(str(stddev_floor)) * baseline_hours
    anomalies = with_baseline.filter(
        (baseline_total > 0)
        & (
            scaled_deviation * min_scaled_deviation.denominator
            > min_scaled_deviation.numerator
        )
        & (
            scaled_deviation * scaled_deviation * threshold.denominator**2
            > scaled_variance * threshold.numerator**2
        )
    )
    stddev = sqrt(scaled_variance.cast("double")) / baseline_hours
    return anomalies.select(
        "hostname",
        timestamp_micros((col("hour") + 1) * to_micros(HOUR)).alias("window_time"),
        "requests",
        "exploit_requests",
        (baseline_total.cast("double") / baseline_hours).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        (
            scaled_deviation.cast("double")
            / baseline_hours
            / greatest(stddev, lit(float(stddev_floor)))
        ).alias("z_score"),
    )
