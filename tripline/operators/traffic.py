"""Traffic statistics computed from aggregates and sketches that stay compact as log volume grows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
)

from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.aggregates import distinct_sketch, quantiles
from tripline.functions.rules import is_exploit, is_upload
from tripline.functions.times import utc_date
from tripline.intel import Intel


def traffic_mix(web_logs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with the total, exploit and normal request counts."""
    totals = web_logs.agg(
        count("*").alias("total_events"),
        count_if(is_exploit(rules)).alias("exploit_events"),
    )
    return totals.withColumn(
        "normal_events", col("total_events") - col("exploit_events")
    )


def build_source_sketches(web_logs: DataFrame) -> DataFrame:
    """Return the request count and a mergeable HyperLogLog sketch of source IPs for each host and day."""
    return (
        web_logs.dropna(subset=["timestamp", "destination_hostname", "source_ip"])
        .groupBy(
            col("destination_hostname").alias("hostname"),
            utc_date("timestamp").alias("event_date"),
        )
        .agg(
            count("*").alias("requests"), distinct_sketch("source_ip").alias("sources")
        )
    )


def unique_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct source IPs per host and day, per host, per day and overall. Null keys mark totals."""
    return sketches.cube("hostname", "event_date").agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("sources")).alias("unique_sources"),
    )


def find_heavy_hitters(
    web_logs: DataFrame, intel: Intel, min_share: float = 0.002
) -> DataFrame:
    """Return the source IPs that account for more than ``min_share`` of all requests.

    Counts are exact. Map-side aggregation means a high-volume IP shuffles only one row per task.
    """
    requests = web_logs.filter(col("source_ip").isNotNull())
    counts = requests.groupBy("source_ip").agg(count("*").alias("estimated_requests"))
    with_total = counts.withColumn(
        "total_requests", counts.agg(F.sum("estimated_requests")).scalar()
    )
    heavy_hitters = with_total.filter(
        col("estimated_requests") > min_share * col("total_requests")
    )
    return intel.attribute(heavy_hitters).select(
        "source_ip", "threat_actor", "estimated_requests", "total_requests"
    )


def summarize_upload_sizes(
    connections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return upload size quantiles, the maximum size and the count over the large-upload limit per process name."""
    uploads = connections.filter(is_upload() & (col("bytes_sent") >= 0))
    return uploads.groupBy(lower("process_name").alias("process_name")).agg(
        count("*").alias("connections"),
        count_if(col("bytes_sent") > rules.large_upload_bytes).alias("over_limit"),
        F.max("bytes_sent").alias("max_bytes"),
        *quantiles("bytes_sent", "bytes"),
    )
