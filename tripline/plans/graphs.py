"""Graph queries of arbitrary depth over process trees, lateral movement and attacker infrastructure."""

from pyspark.sql import DataFrame, SparkSession

from tripline.config import DEFAULT_RULES, Rules
from tripline.operators import campaigns, lateral, process_hunts
from tripline.sources.archive import Archive

Ports = tuple[int, ...]


def process_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return every process with its parent, root and depth in the process tree."""
    return process_hunts.build_process_lineage(
        Archive(spark, folder).table("process_events")
    )


def web_worker_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the activity of each command shell spawned by a web worker, including all its descendants."""
    archive = Archive(spark, folder)
    return process_hunts.summarize_web_worker_descendants(
        archive.logs(), archive.intel()
    )


def lateral_movement_reach(
    spark: SparkSession, folder: str, ports: Ports = DEFAULT_RULES.admin_ports
) -> DataFrame:
    """Find every host an intruder could have reached from a webshell over administrative connections."""
    archive = Archive(spark, folder)
    connections = archive.table("network_connections")
    file_events = archive.table("file_events")
    return lateral.find_reachable_hosts(
        connections, file_events, archive.intel(), Rules(admin_ports=ports)
    )


def pivot_host_rank(
    spark: SparkSession, folder: str, ports: Ports = DEFAULT_RULES.admin_ports
) -> DataFrame:
    """Score hosts by how much administrative traffic leads to them."""
    return lateral.rank_pivot_hosts(
        Archive(spark, folder).table("network_connections"), Rules(admin_ports=ports)
    )


def infrastructure_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster attacker addresses, webshell hashes and tunnel domains into campaigns."""
    archive = Archive(spark, folder)
    return campaigns.cluster_campaigns(archive.logs(), archive.intel())


def actor_by_association(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a threat actor for unattributed infrastructure from the nearest threat intel address in the graph."""
    archive = Archive(spark, folder)
    return campaigns.infer_actors_by_association(archive.logs(), archive.intel())
