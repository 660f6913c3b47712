"""Threat hunts over the archived logs that find activity the rules miss and add context to rule hits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripline.config import MINUTE
from tripline.operators import (
    near_misses,
    network_hunts,
    process_hunts,
    web_hunts,
    webshell_hunts,
)
from tripline.sources.archive import Archive


def attacker_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a profile of every source IP that sent an exploit request."""
    archive = Archive(spark, folder)
    return web_hunts.build_attacker_profiles(archive.table("web_logs"), archive.intel())


def evasive_request_hunt(spark: SparkSession, folder: str) -> DataFrame:
    """Find exploit attempts that the rule misses because the page name is percent-encoded."""
    archive = Archive(spark, folder)
    return web_hunts.find_evasive_requests(archive.table("web_logs"), archive.intel())


def near_miss_hunt(spark: SparkSession, folder: str) -> DataFrame:
    """Find log rows that fail to match their rule only because of letter case or surrounding spaces."""
    archive = Archive(spark, folder)
    return near_misses.near_misses(archive.logs(), archive.intel())


def scan_sweeps(
    spark: SparkSession, folder: str, span: timedelta = 10 * MINUTE, min_hosts: int = 5
) -> DataFrame:
    """Detect source IPs that attempt the exploit on at least ``min_hosts`` hosts within ``span``."""
    archive = Archive(spark, folder)
    return web_hunts.detect_scan_sweeps(
        archive.table("web_logs"), archive.intel(), span=span, min_hosts=min_hosts
    )


def request_rate_anomalies(
    spark: SparkSession, folder: str, stddev_floor: float = 5, z_limit: float = 3
) -> DataFrame:
    """Detect hours in which a host's request rate spikes above its baseline from the previous day."""
    web_logs = Archive(spark, folder).table("web_logs")
    return web_hunts.detect_request_rate_anomalies(
        web_logs, stddev_floor=stddev_floor, z_limit=z_limit
    )


def ordered_attack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Find exploit requests followed by later attack stages on the same host, in order and within an hour."""
    archive = Archive(spark, folder)
    return webshell_hunts.find_attack_sequences(archive.logs(), archive.intel())


def webshell_entry_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each webshell drop to the preceding exploit request, its source IP and its threat actor."""
    archive = Archive(spark, folder)
    return webshell_hunts.attribute_drops_to_exploits(
        archive.table("web_logs"), archive.table("file_events"), archive.intel()
    )


def webshell_access_hunt(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests and distinct source IPs for each webshell since it was dropped."""
    archive = Archive(spark, folder)
    return webshell_hunts.summarize_webshell_usage(
        archive.table("web_logs"), archive.table("file_events"), archive.intel()
    )


def webshell_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each webshell's dwell time on disk and flag those that are still present."""
    archive = Archive(spark, folder)
    return webshell_hunts.compute_dwell_times(
        archive.table("file_events"), archive.intel()
    )


def hunt_encoded_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Find commands that contain an attack keyword in base64-encoded UTF-8 text."""
    return process_hunts.find_encoded_commands(
        Archive(spark, folder).table("process_events")
    )


def hunt_utf16_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Find commands that contain an attack keyword in base64-encoded UTF-16 text."""
    return process_hunts.find_utf16_commands(
        Archive(spark, folder).table("process_events")
    )


def rare_process_pairs(
    spark: SparkSession, folder: str, max_hosts: int = 3
) -> DataFrame:
    """Find parent-child process pairs that occur on at most ``max_hosts`` hosts."""
    return process_hunts.find_rare_process_pairs(
        Archive(spark, folder).table("process_events"), max_hosts
    )


def c2_process_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each command-and-control connection to its originating command, user and parent process."""
    archive = Archive(spark, folder)
    connections = archive.table("network_connections")
    process_events = archive.table("process_events")
    return network_hunts.attribute_c2_to_processes(
        connections, process_events, archive.intel()
    )


def beacon_detection(
    spark: SparkSession,
    folder: str,
    min_contacts: int = 10,
    jitter: float = 0.1,
    min_regular_share: float = 0.8,
) -> DataFrame:
    """Detect hosts that connect to a remote endpoint at regular intervals."""
    archive = Archive(spark, folder)
    return network_hunts.detect_beacons(
        archive.table("network_connections"),
        archive.intel(),
        min_contacts=min_contacts,
        jitter=jitter,
        min_regular_share=min_regular_share,
    )


def slow_exfiltration(spark: SparkSession, folder: str) -> DataFrame:
    """Detect uploads that individually stay under the large-upload threshold but together exceed it within an hour."""
    return network_hunts.detect_slow_exfiltration(
        Archive(spark, folder).table("network_connections")
    )
