"""Bounded runs produce consistent results across input splits, failure recovery and extreme timestamps."""

import itertools
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_results_equal,
    at,
    query_duckdb,
    page_view,
    payload,
    request,
    collect_sorted_rows,
    write_archive,
)
from tripline import schemas
from tripline.logs import Logs
from tripline.plans import jobs, sql, streams, workspace
from tripline.plans.workspace import DEFAULT_CUTOFF
from tripline.sources.folders import BATCH_BYTES
from tripline.streaming.job import Job

NUM_FILES = 5


@pytest.fixture(scope="module")
def scattered(odd, tmp_path_factory):
    """Copy the ``odd`` archive with each table split round-robin across several files, so rows are out of order."""
    folder = tmp_path_factory.mktemp("scattered")
    for name in schemas.TABLES:
        table = pq.read_table(f"{odd}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()
        for part in range(NUM_FILES):
            pq.write_table(
                table[part::NUM_FILES], folder / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_minute_windows,
        streams.stream_attack_spread,
        streams.stream_attacker_sessions,
        streams.stream_confirmed_exploits,
        streams.stream_alert_throttle,
    ],
)
def test_single_file_micro_batches_and_crash_recovery_preserve_results(
    spark, odd, scattered, monkeypatch, query
):
    expected = query(spark, odd).toArrow()
    batch_ids = []
    original_start = Job.start

    def start_and_resume(job, stage, rows, sink):
        def write_and_fail_once(batch_df, batch):
            sink(batch_df, batch)
            batch_ids.append(batch.number)
            if batch_ids == [0, 1, 2]:
                raise OSError("died on purpose")

        if not batch_ids:
            with pytest.raises(StreamingQueryException, match="died on purpose"):
                with Job(job.spark, job.checkpoint, job.mode) as first_attempt:
                    original_start(first_attempt, stage, rows, write_and_fail_once)
        original_start(job, stage, rows, write_and_fail_once)

    monkeypatch.setattr(Job, "start", start_and_resume)
    rate_limited_session = spark.newSession()
    rate_limited_session.conf.set(BATCH_BYTES, "1")
    rate_limited_session.conf.set("spark.sql.shuffle.partitions", str(NUM_FILES))
    rate_limited_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert_results_equal(query(rate_limited_session, scattered), expected)
    assert batch_ids[:6] == [0, 1, 2, 2, 3, 4]


def test_far_future_event_closes_windows_without_draining_the_job(spark, tmp_path):
    requests = [
        request(0),
        page_view(timestamp=datetime(9000, 1, 1, tzinfo=UTC), arrived_at=at(0)),
    ]
    folder = write_archive(
        tmp_path, web_logs=[*requests, request(timestamp=DEFAULT_CUTOFF)]
    )
    assert collect_sorted_rows(streams.stream_late_data(spark, folder)) == [
        (at(60), "web1", 1, 1)
    ]


def test_window_is_emitted_for_max_timestamp(spark, tmp_path):
    max_time_request = request(timestamp=datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC))
    folder = write_archive(
        tmp_path,
        log_messages=[
            {"topic": schemas.WEB_TOPIC, "payload": payload(max_time_request)}
        ],
    )
    window_ends = jobs.attack_chain_job(spark, folder).selectExpr(
        "unix_seconds(window_time) AS seconds", "exploit_count"
    )
    assert collect_sorted_rows(window_ends) == [
        (max_time_request["timestamp"].timestamp() + 1, 1)
    ]


@pytest.mark.parametrize("archive", ["fleet", "odd"])
def test_clock_lead_guard_drops_only_future_dated_or_late_messages(
    spark, fleet, odd, tmp_path, monkeypatch, archive
):
    folder = {"fleet": fleet, "odd": odd}[archive]
    unsynced_messages = query_duckdb(folder, "FROM unsynced_messages").to_pylist()
    messages_archive = write_archive(
        tmp_path / "messages", log_messages=unsynced_messages
    )
    tables = {}
    for name in Logs._fields:
        decoded_sql = f"FROM ({sql.load_statement(f'ingest_{name}')}) JOIN log_messages USING (message_id)"
        within_clock_skew_sql = (
            f"{decoded_sql} WHERE timestamp <= arrived_at + INTERVAL 5 MINUTE"
        )
        tables[name] = query_duckdb(messages_archive, within_clock_skew_sql).to_pylist()
    max_event_time = max(
        row["timestamp"]
        for row in itertools.chain(*tables.values())
        if row["arrived_at"] < DEFAULT_CUTOFF
    )
    open_window_start = (max_event_time - timedelta(seconds=10)).replace(
        second=0, microsecond=0
    )
    for name, rows in tables.items():
        tables[name] = [
            row
            for row in rows
            if row["arrived_at"] < DEFAULT_CUTOFF
            or row["timestamp"] >= open_window_start
        ]
    indicators = query_duckdb(folder, "FROM threat_intel").to_pylist()
    filtered_archive = write_archive(
        tmp_path / "remaining", threat_intel=indicators, **tables
    )

    monkeypatch.setattr(workspace, "new_workspace", lambda *_: str(tmp_path / "run"))
    assert_results_equal(
        jobs.stream_clock_lead_guard(spark, folder),
        query_duckdb(filtered_archive, sql.load_statement("correlated_chains")),
    )
    job = workspace.Workspace(spark, "run").job()
    assert job.late_rows() > 0
    assert {("future_time",), ("not_object",)} <= set(
        collect_sorted_rows(job.quarantine.read(), "reason")
    )
