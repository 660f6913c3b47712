"""End-to-end tests for every CLI job, using directories of JSON Lines files."""

import json
from datetime import UTC, datetime

import pytest

from tests.support import (
    LISTED_SOURCE,
    START,
    at,
    drop,
    page_view,
    payload,
    request,
    collect_sorted_rows,
    write_archive,
)
from tripline import cli
from tripline.operators.stores import ChainStore, DetectionStore


@pytest.fixture
def run(spark, tmp_path):
    """Write sample events and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    for name, records in {
        "web": [request(source_ip=LISTED_SOURCE), page_view()],
        "files": [drop(1)],
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "events.json").write_text("\n".join(map(payload, records)))

    def run_command(command):
        args = command.split()
        if args[0] in cli.JOBS:
            args += ["--checkpoint", f"@state-{args[0]}", "--mode", "drain"]
        cli.main(
            [str(tmp_path / arg[1:]) if arg.startswith("@") else arg for arg in args],
            spark,
        )

    return run_command


def read_published_values(folder, field):
    return sorted(
        json.loads(line)[field]
        for path in folder.rglob("part-*")
        for line in path.read_text().splitlines()
    )


def test_pipeline_jobs_run_individually(run, spark, tmp_path):
    (tmp_path / "rules").write_text(
        json.dumps(
            {"weights": {"webshell": 40}, "c2_ports": [1], "alert_headline": "On "}
        )
    )
    run(
        "chains --web-logs @web --file-events @files --sink @chains --rules @rules --window 300"
    )
    run("metrics --source @chains --sink @metrics")
    run("alerts --source @chains --sink @alerts --rules @rules")
    run("page --source @chains --sink @pager --audit @audit")
    run("open-hours --source @chains --table @hours")
    run("host-status --source @chains --table @hosts")
    run("ingest --source @chains --kind attack-chains --table @landed")
    assert read_published_values(tmp_path / "chains", "window_time") == [
        "2025-01-27T10:05:00.000000Z"
    ]
    assert read_published_values(tmp_path / "metrics", "details") == [
        "Targets: 1, Max Risk: 95"
    ]
    assert read_published_values(tmp_path / "alerts", "alert_title") == [
        "On web1 by Storm-2603"
    ]
    assert read_published_values(tmp_path / "pager", "priority") == ["P1"]
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("hours", "hosts", "landed")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    ("start", "field", "expected"),
    [
        ("sessions", "hosts", [1]),
        ("confirm --drops @files", "drops", [1]),
        ("spread", "unique_sources", [1] * 24),
        ("dedupe", "request_method", ["GET", "POST"]),
    ],
)
def test_stateful_jobs(run, tmp_path, start, field, expected):
    run(f"{start} --source @web --sink @findings")
    assert read_published_values(tmp_path / "findings", field) == expected


def test_scoring_with_trained_model(run, odd, tmp_path):
    run(f"train --archive {odd} --model @model")
    run("score --source @web --sink @scores --model @model")
    assert read_published_values(tmp_path / "scores", "is_exploit") == [False, True]


def test_batch_loads_use_stored_threat_intel(run, spark, tmp_path):
    indicator = {"indicator": "192.0.2.1", "kind": "ip", "label": "Amber"}
    update = {
        **indicator,
        "label": "Cinder",
        "change_type": "upsert",
        "effective_at": START,
    }
    write_archive(
        tmp_path / "archive",
        web_logs=[request()],
        threat_intel=[indicator],
        intel_updates=[update],
    )
    run("load-intel --archive @archive --table @lists --number 1")
    run("load-chains --archive @archive --table @chains --number 1 --intel @lists")
    run(
        "backfill --archive @archive --table @detections --day 2025-01-27 --intel @archive/threat_intel.parquet"
    )
    run("replay --archive @archive --web-logs @replayed")
    assert collect_sorted_rows(
        ChainStore(spark, str(tmp_path / "chains")).read(), "threat_actor"
    ) == [("Cinder",)]
    assert collect_sorted_rows(
        DetectionStore(spark, str(tmp_path / "detections")).read(), "threat_actor"
    ) == [("Amber",)]
    assert read_published_values(tmp_path / "replayed", "source_ip") == ["192.0.2.1"]


@pytest.mark.parametrize(
    "start", ["instant-stack --source @web", "windowed-stack --web-logs @web"]
)
def test_stacks_publish_alerts_and_metrics(run, tmp_path, start):
    run(
        f"{start} --chains @chains --metrics @metrics --alerts @alerts --now 2025-02-01T00:00"
    )
    assert read_published_values(tmp_path / "alerts", "alert_generated_at") == [
        "2025-02-01T00:00:00.000000Z"
    ]
    assert read_published_values(tmp_path / "metrics", "metric_value") == [1.0]


@pytest.mark.parametrize(
    "start", ["instant --source @web --sink @chains", "preview --source @web"]
)
def test_previews_are_printed(run, capsys, start):
    run(start)
    assert LISTED_SOURCE in capsys.readouterr().out


def test_windowed_rule_runs_from_sql_file(run, tmp_path):
    (tmp_path / "rule").write_text(
        """
        SELECT window.end AS window_time, count(*) AS known_requests
        FROM web_logs WHERE extract_threat_actor(source_ip) != 'Unknown' GROUP BY window(timestamp, '1 minute');"""
    )
    run("rule --sql @rule --web-logs @web --sink @findings")
    assert read_published_values(tmp_path / "findings", "known_requests") == [1]


def test_preview_and_deploy_udf_rule_on_chain_topic(run, tmp_path, capsys):
    (tmp_path / "functions").write_text(
        "def shout(text: str) -> str:\n    return text.upper()"
    )
    (tmp_path / "rule").write_text(
        "SELECT shout(threat_actor) AS actor FROM attack_chains WHERE shape = 'instant'"
    )
    run("instant --source @web --sink @chains --show 0")
    run("rule --sql @rule --functions @functions --attack-chains @chains")
    assert "STORM-2603" in capsys.readouterr().out
    run(
        "rule --sql @rule --functions @functions --attack-chains @chains --sink @findings"
    )
    assert read_published_values(tmp_path / "findings", "actor") == ["STORM-2603"]
    with pytest.raises(SystemExit, match="attack_chains"):
        run("rule --sql @rule --web-logs @web")


@pytest.mark.parametrize("start", ["chains --web-logs @web", "sessions --source @web"])
def test_future_and_malformed_messages_are_quarantined_by_default(
    run, spark, tmp_path, start
):
    # Synthetic input: an event dated in the year 2999 and a line of invalid JSON.
    (tmp_path / "web" / "odd.json").write_text(
        payload(page_view(timestamp=START.replace(year=2999))) + "\nEOF"
    )
    run(f"{start} --sink @findings --quarantine @rejected")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")), "reason"
    ) == [("future_time",), ("not_object",)]


def test_all_windowed_commands_have_max_lead_option():
    assert all(
        "max-lead" in options
        for _, *options in cli.JOBS.values()
        if "delay" in options or "metrics" in options
    )


def test_detections_are_enriched_with_reputation_and_live_intel(run, spark, tmp_path):
    write_archive(
        tmp_path / "archive",
        threat_intel=[{"indicator": LISTED_SOURCE, "kind": "ip", "label": "Amber"}],
    )
    spark.sql(
        f"SELECT '{LISTED_SOURCE}' AS source_ip, 'scanner' AS reputation"
    ).write.parquet(str(tmp_path / "known"))
    run("load-intel --archive @archive --table @lists --number 1")
    run("live-intel --source @web --sink @attributed --store @lists")
    run("reputation --source @web --sink @reputed --service @known")
    assert read_published_values(tmp_path / "attributed", "threat_actor") == ["Amber"]
    assert read_published_values(tmp_path / "reputed", "reputation") == ["scanner"]


def test_compact_merges_ingested_files(run, tmp_path, capsys):
    run("ingest --source @web --table @landed")
    (tmp_path / "web" / "more.json").write_text(payload(request(1)))
    run("ingest --source @web --table @landed")
    run("compact --table @landed")
    assert "event_date=2025-01-27: 2 files, now 1" in capsys.readouterr().out


def test_queries_accept_parameters_and_default_to_current_time(run, spark, tmp_path):
    write_archive(tmp_path / "archive", web_logs=[request()])
    start_time = datetime.now(UTC)
    run("query attack_chains @archive --set width=300 --output @chains")
    ((window_time, detection_time),) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/chains"), "window_time", "detection_time"
    )
    assert window_time == at(300) and detection_time >= start_time
    with pytest.raises(SystemExit, match="It has: width, now"):
        run("query attack_chains @archive --set size=1")


def test_list_and_run_builtin_queries(spark, odd, tmp_path, capsys):
    cli.main(["queries"])
    assert "signal_hits: The hits of all four rules" in capsys.readouterr().out
    cli.main(["query", "signal_hits", odd, "--output", str(tmp_path / "hits")], spark)
    assert (
        spark.read.parquet(str(tmp_path / "hits")).select("signal").distinct().count()
        == 4
    )
