"""Cluster attacker infrastructure by co-occurrence on the same host in the same minute."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    lit,
    lower,
    size,
    struct,
    when,
)

from tripline.config import DEFAULT_RULES, MINUTE, Rules
from tripline.frames import union_by_name
from tripline.functions.aggregates import sorted_set
from tripline.functions.scoring import has_known_actor
from tripline.functions.times import window_number
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators import graphs
from tripline.operators.hits import c2_hits, filter_exploit_hits, webshell_hits
from tripline.operators.joins import lookup_join
from tripline.session import materialize_as_table

_IP_NODE_PREFIX = "ip:"


def _extract_indicator_nodes(
    logs: Logs, intel: Intel, rules: Rules, width: timedelta
) -> DataFrame:
    """Return each IP, webshell hash and tunnel name as a ``node``, deduplicated per ``group`` (host and window)."""

    def to_nodes(hits: DataFrame, prefix: str, indicator: Column) -> DataFrame:
        group = struct("hostname", window_number("timestamp", width).alias("window"))
        valid_hits = hits.dropna(subset=["hostname", "timestamp"]).filter(
            indicator.isNotNull()
        )
        return valid_hits.select(
            concat(lit(prefix), indicator).alias("node"), group.alias("group")
        )

    tunnels = c2_hits(logs.network_connections, intel, rules).filter("is_tunnel")
    nodes = union_by_name(
        [
            to_nodes(
                filter_exploit_hits(logs.web_logs, rules),
                _IP_NODE_PREFIX,
                col("source_ip"),
            ),
            to_nodes(
                webshell_hits(logs.file_events, intel, rules),
                "hash:",
                lower("file_hash"),
            ),
            to_nodes(tunnels, "tunnel:", col("remote_address")),
        ]
    )
    return materialize_as_table(nodes.distinct())


def cluster_campaigns(
    logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES, width: timedelta = MINUTE
) -> DataFrame:
    """Assign every node to a campaign cluster and add the cluster's node and host counts.

    Each group is represented by its minimum node (the hub), and hubs are connected through shared nodes. This
    avoids pairwise edges within a group and keeps large sets of single-use IPs out of the connected components search.
    """
    sightings = _extract_indicator_nodes(logs, intel, rules, width)
    hubs = sightings.groupBy("group").agg(F.min("node").alias("hub"))
    node_hubs = materialize_as_table(
        lookup_join(sightings, hubs, ["group"])
        .select("node", "group.hostname", "hub")
        .distinct()
    )
    hub_bounds = node_hubs.groupBy("node").agg(
        F.min("hub").alias("target"), F.max("hub").alias("greatest")
    )
    edges = lookup_join(
        node_hubs, hub_bounds.filter("target != greatest"), ["node"]
    ).selectExpr("hub AS source", "target")
    components = graphs.find_connected_components(edges).withColumnRenamed(
        "node", "hub"
    )
    members = lookup_join(node_hubs, components, ["hub"], "left").withColumn(
        "cluster_id", coalesce("component", "hub")
    )
    sizes = members.groupBy("cluster_id").agg(
        count_distinct("node").alias("cluster_size"),
        count_distinct("hostname").alias("cluster_hosts"),
    )
    nodes = members.select("node", "cluster_id").distinct()
    return lookup_join(nodes, materialize_as_table(sizes), ["cluster_id"]).select(
        "node", *sizes.columns
    )


def infer_actors_by_association(
    logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES, width: timedelta = MINUTE
) -> DataFrame:
    """List the actors of the nearest attributed IPs for each unattributed node, suggesting one only if all agree."""
    sightings = _extract_indicator_nodes(logs, intel, rules, width)
    ip_nodes = sightings.filter(col("node").startswith(_IP_NODE_PREFIX)).select("node")
    seeds = (
        intel.attribute(ip_nodes, f"substr(node, {len(_IP_NODE_PREFIX) + 1})")
        .filter(has_known_actor())
        .distinct()
    )
    labels = graphs.propagate_nearest_labels(
        sightings, seeds.withColumnRenamed("threat_actor", "label")
    )
    candidates = (
        labels.filter(col("hops") > 0)
        .groupBy("node", "hops")
        .agg(sorted_set("label").alias("candidate_actors"))
    )
    has_single_candidate = size("candidate_actors") == 1
    return candidates.withColumn(
        "suggested_actor", when(has_single_candidate, get("candidate_actors", 0))
    )
