"""Test detection rules, risk scores and labels against hand-computed results."""

import json
from dataclasses import replace

from tests.support import (
    LISTED_ACTOR,
    LISTED_SOURCE,
    START,
    at,
    connection,
    drop,
    make_df,
    launch,
    make_logs,
    page_view,
    request,
    collect_sorted_rows,
)
from tripline import schemas
from tripline.config import DEFAULT_RULES, RiskWeights
from tripline.functions.iocs import EMPTY_CONTEXT
from tripline.intel import InlineIntel
from tripline.operators import actors, alerts, chains, detections, hits, signal_windows

INTEL = InlineIntel()
SHELL_HASH = "fe3a3042890c1f11361368aeb2cc12647a6fdae1"


def test_rules_match_attacks_and_ignore_near_misses(spark):
    upload = {"remote_port": 443, "bytes_sent": 1_000_001}
    cases = {
        "web_logs": (
            [
                request(),
                request(request_method="post", url_path="/TOOLPANE.ASPX"),
                request(None, source_ip=None),
            ],
            [request(request_method=method) for method in ("GET", "POST ", "", None)]
            + [
                request(url_path=path)
                for path in ("/%54oolPane.aspx", "/tool-pane.aspx", "", None)
            ],
        ),
        "file_events": (
            [drop(file_name=name) for name in ("spinstall_old.aspx", "xxx.aspx")]
            + [drop(file_name=None, file_hash=SHELL_HASH)],
            [
                drop(action="modify"),
                drop(file_name="SPINSTALL0.ASPX", file_hash=SHELL_HASH.upper()),
            ],
        ),
        "process_events": (
            [
                launch(),
                launch(process_name="powershell.exe", command_line="aspnet-regiis"),
            ],
            [
                launch(command_line=command)
                for command in ("aspnet_regiis", "machinekey", None)
            ],
        ),
        "network_connections": (
            [
                connection(),
                connection(**upload),
                connection(remote_port=None, remote_address="a.ngrok-free.app"),
            ],
            [
                connection(remote_port=443, bytes_sent=1_000_000),
                connection(**upload, direction="inbound"),
                connection(remote_port=443, remote_address="ngrok-free.app"),
            ],
        ),
    }
    tables = {
        name: [{**row, "record_id": 1} for row in matches]
        + [{**row, "record_id": 0} for row in near_misses]
        for name, (matches, near_misses) in cases.items()
    }
    hit_counts_df = (
        hits.signal_hits(make_logs(spark, **tables), INTEL)
        .groupBy("signal", "record_id")
        .count()
    )
    assert collect_sorted_rows(hit_counts_df) == [
        ("c2", 1, 3),
        ("exploit", 1, 3),
        ("key_theft", 1, 2),
        ("webshell", 1, 3),
    ]


def test_two_exploits_produce_chain_metric_and_alert(spark):
    requests = [
        request(0, source_ip=LISTED_SOURCE),
        request(1, source_ip=LISTED_SOURCE),
        page_view(2),
    ]
    chains_df = chains.correlated_chains(
        make_logs(spark, web_logs=requests), INTEL, now=START
    )
    assert collect_sorted_rows(chains_df) == [
        (
            at(60),
            "web1",
            LISTED_ACTOR,
            55,
            2,
            0,
            0,
            0,
            START,
            LISTED_SOURCE,
            EMPTY_CONTEXT,
        )
    ]
    assert collect_sorted_rows(actors.actor_metrics(chains_df)) == [
        (
            at(3600),
            "threat_actor_activity",
            LISTED_ACTOR,
            "web1",
            "attack_count",
            1.0,
            "Targets: 1, Max Risk: 55",
        )
    ]
    assert collect_sorted_rows(
        alerts.critical_alerts(chains_df), "priority", "chain_status", "alert_title"
    ) == [("P3", "INITIAL_EXPLOITATION", f"Attack Detected on web1 by {LISTED_ACTOR}")]


def test_chain_truncates_to_two_lowest_source_ips_but_keeps_actor_attribution(spark):
    requests = [request(source_ip=f"10.0.{i // 250}.{i % 250}") for i in range(5_000)]
    logs = make_logs(
        spark, web_logs=[*requests, *requests[:3], request(source_ip="96.9.125.147")]
    )
    chains_df = chains.correlated_chains(logs, INTEL)
    assert collect_sorted_rows(
        chains_df, "threat_actor", "exploit_count", "source_ips"
    ) == [("CN-NoShell", 5_004, "10.0.0.0,10.0.0.1")]


def test_sliding_windows_and_incidents_correlate_across_minute_boundary(spark):
    logs = make_logs(
        spark,
        web_logs=[request(59.999999)],
        file_events=[drop(60)],
        process_events=[launch(60 + 1800)],
        network_connections=[connection(60 + 3600.000001)],
    )
    assert collect_sorted_rows(chains.correlated_chains(logs, INTEL), "risk_score") == [
        (10,),
        (15,),
        (20,),
        (25,),
    ]
    assert collect_sorted_rows(
        chains.build_sliding_chains(logs, INTEL), "window_time", "risk_score"
    ) == [(at(end), 45) for end in (120, 180, 240, 300)]
    assert collect_sorted_rows(
        chains.sessionize_incidents(logs, INTEL), "risk_score", "chain_status"
    ) == [
        (10, "SUSPICIOUS_ACTIVITY"),
        (60, "COMPLETE_CHAIN"),
    ]


def test_priority_threshold_boundaries(spark):
    expected = [
        (None, None, None, "P4"),
        (15, "Unknown", 1, "P2"),
        (49, "Amber", 0, "P4"),
        (50, "Amber", 0, "P3"),
        (74, "Amber", 0, "P3"),
        (75, "Amber", 0, "P2"),
        (90, None, 0, "P2"),
        (90, "Amber", 0, "P1"),
        (90, "Unknown", 0, "P2"),
    ]
    columns = ("risk_score", "threat_actor", "key_theft_count")
    chains_df = make_df(
        spark, schemas.EXTENDED_CHAIN, [dict(zip(columns, case)) for case in expected]
    )
    assert (
        collect_sorted_rows(alerts.assign_triage(chains_df), *columns, "priority")
        == expected
    )
    assert collect_sorted_rows(alerts.critical_alerts(chains_df), "risk_score") == [
        (50,),
        (74,),
        (75,),
        (90,),
        (90,),
        (90,),
    ]


def test_rules_and_weights_are_configurable(spark):
    rules = replace(
        DEFAULT_RULES,
        exploit_page="It's.php",
        c2_ports=(),
        weights=RiskWeights(exploit=80, webshell=70),
    )
    logs = make_logs(
        spark,
        web_logs=[request(), request(url_path="/it's.PHP")],
        file_events=[drop()],
        network_connections=[connection()],
    )
    chains_df = chains.correlated_chains(logs, INTEL, rules)
    assert collect_sorted_rows(
        chains_df, "exploit_count", "c2_count", "risk_score"
    ) == [(1, 0, 100)]


def test_ioc_summary_preserves_order_duplicates_and_whitespace(spark):
    path = 'D:\\"a", b]\\spinstall1.aspx\\XXX.aspx\\DEBUG_DEV.JS'
    logs = make_logs(
        spark, file_events=[drop(file_path=path, file_hash=SHELL_HASH.upper())]
    )
    webshells = [path, path, "xxx.aspx (hash: FE3A3042...)"]
    summary = {
        "webshells": webshells,
        "suspicious_paths": [],
        "c2_indicators": [],
        "key_theft": True,
    }
    assert collect_sorted_rows(
        detections.ioc_summaries(logs, INTEL), "ioc_context"
    ) == [(json.dumps(summary),)]


def test_byte_totals_are_exact_and_tolerate_nulls_and_overflow(spark):
    max_long = 2**63 - 1
    bytes_by_host = {
        "missing": [(10, None), (1, 2)],
        "row overflows": [(max_long, 1), (1, 2)],
        "total overflows": [(max_long, 0), (1, 0)],
        "total recovers": [(max_long, 0), (1, 0), (-1, -1)],
    }
    rows = [
        connection(hostname=host, bytes_sent=sent, bytes_received=received)
        for host, pairs in bytes_by_host.items()
        for sent, received in pairs
    ]
    totals_df = signal_windows.aggregate_c2_windows(
        make_df(spark, "network_connections", rows), INTEL
    )
    assert collect_sorted_rows(totals_df, "hostname", "total_bytes") == list(
        zip(bytes_by_host, [3, 3, None, max_long - 1])
    )
