"""Lateral movement analysis over administrative connections between hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.rules import is_administrative
from tripline.intel import Intel
from tripline.operators import graphs
from tripline.operators.hits import webshell_hits
from tripline.operators.joins import lookup_join
from tripline.session import materialize_as_table, release


def infer_address_owners(connections: DataFrame) -> DataFrame:
    """Map each ``address`` to its ``owner``, the host that most often reports it as its local address."""
    record_counts = (
        connections.dropna(subset=["local_address", "hostname"])
        .groupBy(col("local_address").alias("address"), "hostname")
        .agg(count_distinct("record_id").alias("records"))
    )
    top_host = F.min(struct((-col("records")).alias("rank"), "hostname"))
    return record_counts.groupBy("address").agg(top_host["hostname"].alias("owner"))


def find_lateral_moves(
    connections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return administrative connections from one host (``source``) to another (``target``), with ``timestamp``."""
    attempts = connections.filter(is_administrative(rules)).select(
        col("hostname").alias("source"),
        col("remote_address").alias("address"),
        "timestamp",
    )
    resolved = lookup_join(
        attempts.dropna(), infer_address_owners(connections), ["address"]
    )
    return resolved.select("source", col("owner").alias("target"), "timestamp").filter(
        "source != target"
    )


def find_reachable_hosts(
    connections: DataFrame,
    file_events: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return hosts reachable from a webshell host by time-ordered moves, with earliest arrival and minimum hops."""
    origins = (
        webshell_hits(file_events, intel, rules)
        .dropna(subset=["hostname", "timestamp"])
        .groupBy(col("hostname").alias("node"))
        .agg(F.min("timestamp").alias("reached_at"))
    )
    sorted_moves = materialize_as_table(
        find_lateral_moves(connections, rules).sortWithinPartitions("timestamp")
    )
    reached = graphs.find_earliest_arrivals(origins, sorted_moves)
    release(sorted_moves)
    return reached.select(
        col("node").alias("hostname"), "reached_at", col("hops").alias("min_hops")
    )


def rank_pivot_hosts(
    connections: DataFrame,
    rules: Rules = DEFAULT_RULES,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score hosts by PageRank over administrative connections to prioritize hardening."""
    ranks = graphs.compute_page_rank(
        find_lateral_moves(connections, rules).select("source", "target").distinct(),
        steps,
        damping,
    )
    return ranks.withColumnsRenamed({"node": "hostname", "score": "pivot_score"})
