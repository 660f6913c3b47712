"""Boundary tests for threat hunts, using hand-computed cases at and just beyond each threshold."""

import pytest

from tests.support import (
    START,
    at,
    connection,
    drop,
    launch,
    page_view,
    request,
    collect_sorted_rows,
    write_archive,
)
from tripline.plans import correlation, hunts, intelligence, statistics

MICROSECOND = 0.000001
HOUR = 3600


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_archive(tmp_path, **tables))


def test_beacon_requires_ten_connections_and_80_percent_of_intervals_within_tolerance(
    run,
):
    intervals_by_address = {
        "ten": [100] * 9,
        "nine": [100] * 8 + [0],
        "on the edge": [100] * 6 + [90, 110, 500, 500],
        "past the edge": [100] * 6 + [90, 110 + MICROSECOND, 500, 500],
    }
    connections = [
        connection(sum(intervals[:count]), remote_address=address, remote_port=443)
        for address, intervals in intervals_by_address.items()
        for count in range(len(intervals) + 1)
    ]
    assert collect_sorted_rows(
        run(hunts.beacon_detection, network_connections=connections)
    ) == [
        ("web1", "on the edge", 443, 11, 100.0, 8, at(0), at(1800), False),
        ("web1", "ten", 443, 10, 100.0, 9, at(0), at(900), False),
    ]


def test_slow_exfiltration_requires_over_a_million_bytes_in_under_an_hour(run):
    chunks_by_address = {
        "over": [(0, 500_000), (HOUR - MICROSECOND, 500_001)],
        "exactly a million": [(0, 500_000), (1, 500_000)],
        "exactly an hour": [(0, 500_000), (HOUR, 500_001)],
        "at once": [(5, 1_000_000), (5, 1)],
        "one large piece": [(0, 1_000_001), (1, 1)],
    }
    uploads = [
        connection(time, remote_address=address, protocol="tcp", bytes_sent=size)
        for address, chunks in chunks_by_address.items()
        for time, size in chunks
    ]
    assert collect_sorted_rows(
        run(hunts.slow_exfiltration, network_connections=uploads)
    ) == [
        ("web1", "at once", 1_000_001, at(5), 2),
        ("web1", "over", 1_000_001, at(HOUR - MICROSECOND), 2),
    ]


def test_scan_sweep_requires_five_hosts_in_under_ten_minutes(run):
    scans = {
        "in time": ("abcde", 600 - MICROSECOND),
        "too slow": ("abcde", 600),
        "four hosts": ("abcda", 9),
    }
    requests = [
        request(time, source_ip=source, destination_hostname=host)
        for source, (hosts, last_time) in scans.items()
        for host, time in zip(hosts, (0, 1, 1, 2, last_time))
    ]
    requests.append(request(HOUR, source_ip="in time", destination_hostname="f"))
    assert collect_sorted_rows(run(hunts.scan_sweeps, web_logs=requests)) == [
        ("in time", "Unknown", 5, at(600 - MICROSECOND), 6)
    ]


def test_request_rate_anomaly_requires_z_score_above_three(run):
    # One request per hour gives a mean of 1 and a stddev of 0, so the stddev floor of 5 sets the threshold at 16.
    baseline = [
        page_view(hour * HOUR, destination_hostname=host)
        for host in ("on", "past")
        for hour in range(24)
    ]
    spike_sizes = {"on": 16, "past": 17, "no baseline": 99}
    spikes = [
        page_view(24 * HOUR, destination_hostname=host)
        for host, size in spike_sizes.items()
        for _ in range(size)
    ]
    result = run(hunts.request_rate_anomalies, web_logs=baseline + spikes)
    assert collect_sorted_rows(result) == [
        ("past", at(25 * HOUR), 17, 0, 1.0, 0.0, pytest.approx(3.2))
    ]


def test_attack_stages_must_occur_in_order_within_one_hour(run):
    stage_times = {
        "whole": (0, 0, HOUR),
        "late call": (1, 2, HOUR + MICROSECOND),
        "early theft": (2, 2 - MICROSECOND, 3),
        "early drop": (-MICROSECOND, 1, 2),
    }
    tables = {
        "web_logs": [request(0, destination_hostname=host) for host in stage_times]
    }
    event_factories = {
        "file_events": drop,
        "process_events": launch,
        "network_connections": connection,
    }
    for stage, (name, make_event) in enumerate(event_factories.items()):
        tables[name] = [
            make_event(times[stage], hostname=host)
            for host, times in stage_times.items()
        ]
    result = run(hunts.ordered_attack_sequences, **tables)
    assert collect_sorted_rows(
        result, "hostname", "webshell_time", "key_theft_time", "c2_time", "stages"
    ) == [
        ("early theft", at(2), None, None, 2),
        ("late call", at(1), at(2), None, 3),
        ("whole", at(0), at(0), at(HOUR), 4),
    ]


def test_intel_update_applies_from_effective_time_and_last_update_wins_ties(run):
    entry = {"indicator": "192.0.2.1", "kind": "ip"}
    changes = [
        (10, "upsert", "Lost"),
        (10, "upsert", "Cinder"),
        (20, "remove", None),
        (30, "upsert", "Amber"),
    ]
    result = run(
        intelligence.attribute_as_of,
        web_logs=[request(time) for time in (10 - MICROSECOND, 10, 20, None)],
        threat_intel=[{**entry, "label": "Amber"}],
        intel_updates=[
            {**entry, "effective_at": at(t), "change_type": change_type, "label": label}
            for t, change_type, label in changes
        ],
    )
    assert collect_sorted_rows(
        result, "record_id", "actor_then", "actor_now", "reattributed"
    ) == [
        (1, "Amber", "Amber", False),
        (2, "Cinder", "Amber", True),
        (3, "Unknown", "Amber", True),
        (4, None, "Amber", False),
    ]


def test_backtest_includes_scores_at_threshold_and_windows_in_reviewed_hour(run):
    # An exploit by a known actor scores 55, or 75 if the next minute's webshell drop falls in the same window.
    verdicts = [
        ("web1", 0, 1),
        ("web1", 0, 0),
        ("web1", HOUR, 1),
        ("web2", 0, 0),
        ("web3", 0, None),
    ]
    result = run(
        correlation.alert_threshold_backtest,
        web_logs=[
            request(60 - MICROSECOND),
            request(HOUR - MICROSECOND, source_ip="other", destination_hostname="web2"),
        ],
        file_events=[drop(60)],
        threat_intel=[{"indicator": "192.0.2.1", "kind": "ip", "label": "Amber"}],
        host_verdicts=[
            {"hostname": host, "hour_start": at(t), "compromised": compromised}
            for host, t, compromised in verdicts
        ],
    )
    both_alerted = (2, 2, 1, 1, 1)
    web1_alerted = (1, 1, 1, 0, 1)
    none_alerted = (0, 0, 0, 0, 2)
    assert collect_sorted_rows(result) == [
        (window_minutes, threshold, *counts)
        for window_minutes in (1, 5, 15, 60)
        for threshold, counts in {
            25: both_alerted,
            50: web1_alerted,
            75: none_alerted if window_minutes == 1 else web1_alerted,
            90: none_alerted,
        }.items()
    ]


def test_silent_host_gap_must_exceed_twelve_hours(run):
    half_day = 12 * HOUR
    arrivals = {
        "on": [0, half_day, 2 * half_day],
        "past": [0, half_day + MICROSECOND],
        "gone": [half_day - MICROSECOND],
        None: [0],
    }
    requests = [
        page_view(destination_hostname=host, arrived_at=at(t))
        for host, times in arrivals.items()
        for t in times
    ]
    assert collect_sorted_rows(run(statistics.silent_host_gaps, web_logs=requests)) == [
        ("web_logs", "gone", at(half_day - MICROSECOND), None, half_day),
        ("web_logs", "past", at(0), at(half_day + MICROSECOND), half_day),
    ]


def test_duplicate_deliveries_are_counted_by_distinct_record_id(run):
    duplicates = [
        request(0, record_id=record_id, arrived_at=at(t))
        for record_id, t in [(1, 0), (1, 0), (2, 5), (3, 90.9)]
    ]
    unique_requests = [
        request(MICROSECOND, record_id=4),
        request(0, record_id=5, referer=""),
    ]
    result = run(statistics.duplicate_deliveries, web_logs=duplicates + unique_requests)
    assert collect_sorted_rows(result) == [("web_logs", START.date(), 3, 1, 2, 90)]


def test_near_miss_reports_only_fields_that_prevented_a_match(run):
    commands = [
        ("cmd.exe", "type machinekey"),
        ("CMD.EXE", "type machinekey"),
        ("PowerShell.exe", "Run aspnet_regiis"),
        ("powershell.exe ", "ASPNET_REGIIS"),
        ("CMD.EXE", "type MachineKey"),
    ]
    result = run(
        hunts.near_miss_hunt,
        process_events=[
            launch(process_name=name, command_line=command)
            for name, command in commands
        ],
        file_events=[
            drop(action="Create", file_hash="AB"),
            drop(file_name="XXX.aspx", file_hash="AB"),
        ],
        network_connections=[
            connection(
                protocol="TCP", remote_address="A.test", remote_port=1, bytes_sent=10**7
            )
        ],
        web_logs=[request(request_method="post"), request(request_method="POST ")],
    )
    assert collect_sorted_rows(result, "signal", "record_id", "untidy_fields") == [
        ("c2", 1, ("protocol",)),
        ("exploit", 2, ("request_method",)),
        ("key_theft", 1, ("command_line",)),
        ("key_theft", 2, ("command_line",)),
        ("key_theft", 3, ("process_name",)),
        ("key_theft", 4, ("command_line", "process_name")),
        ("webshell", 1, ("action",)),
        ("webshell", 2, ("file_name",)),
    ]


@pytest.mark.parametrize("margin", [900, 45])
def test_evidence_intervals_include_start_and_exclude_end(spark, tmp_path, margin):
    times = [
        -margin - MICROSECOND,
        -margin,
        60 - margin,
        60 + margin - MICROSECOND,
        60 + margin,
        120 + margin,
    ]
    folder = write_archive(
        tmp_path,
        web_logs=[request(0), request(60)],
        process_events=[launch(time, command_line="dir") for time in times],
        threat_intel=[{"indicator": "192.0.2.1", "kind": "ip", "label": "Amber"}],
    )
    result = correlation.alert_evidence_export(
        spark, folder, margin=at(margin) - START
    ).filter("NOT is_hit")
    expected = [(2, 1, at(60)), (3, 2, at(60)), (4, 2, at(60)), (5, 1, at(120))]
    assert (
        collect_sorted_rows(result, "record_id", "alerts", "detection_window")
        == expected
    )
