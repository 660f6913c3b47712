"""Stateful jobs restarted after each input batch produce the same results as an uninterrupted run."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_results_equal,
    at,
    query_duckdb,
    make_df,
    page_view,
    payload,
    request,
    collect_sorted_rows,
)
from tripline import schemas
from tripline.config import HOUR, MINUTE
from tripline.logs import Logs
from tripline.operators import signal_windows
from tripline.plans import chain_functions, ingestion, rules, sql
from tripline.plans.workspace import DEFAULT_CUTOFF, split_at_cutoff
from tripline.sources.archive import Archive
from tripline.sources.folders import FileDataset
from tripline.sources.tables import Table
from tripline.sources.topics import ArchivedTopic, JsonLinesTopic
from tripline.streaming import ingest, live_tables, throttle, windows
from tripline.streaming.job import Job, RunMode
from tripline.streaming.rules import StreamingRule


class ReplayHarness:
    """Replay archived tables through a job in three batches and capture its output."""

    def __init__(self, spark, archive_dir, scratch_dir):
        self.spark = spark
        self.folder = archive_dir
        self.scratch = scratch_dir
        self.archive = Archive(spark, archive_dir)
        self.emitted_per_run = []
        self._output = None

    def path(self, name):
        return str(self.scratch / name)

    def inbox(self, table):
        return FileDataset(self.spark, self.path(table), schemas.TABLES[table])

    def chain_topic(self):
        return ArchivedTopic(
            self.spark, self.path("chain_messages"), schemas.CHAIN_TOPIC
        )

    def sink(self, batch_df, batch):
        self._output = FileDataset(self.spark, self.path("output"), batch_df.schema)
        self._output.append(batch_df, batch)

    def output(self):
        return self._output.read()

    def plain(self, name):
        """Read a table as plain Parquet, as an external consumer would."""
        return self.spark.read.parquet(self.path(name))

    def job(self, mode=RunMode.CATCH_UP):
        return Job(self.spark, self.path("job"), mode)

    def run(self, start, tables, time_col):
        remaining = {table: self.archive.table(table) for table in tables}
        for cutoff in (DEFAULT_CUTOFF - 20 * MINUTE, DEFAULT_CUTOFF, None):
            for table, df in remaining.items():
                batch_df, remaining[table] = (
                    split_at_cutoff(df, cutoff, time_col) if cutoff else (df, None)
                )
                self.inbox(table).append(batch_df)
            with self.job(RunMode.CATCH_UP if cutoff else RunMode.DRAIN) as job:
                result = start(job)
            self.emitted_per_run.append(self.output().count() if self._output else 0)
        return result

    def check(self, actual_df, query_name, *ignored_columns):
        expected = query_duckdb(
            self.folder, sql.load_statement(query_name)
        ).drop_columns(list(ignored_columns))
        assert_results_equal(actual_df.select(expected.column_names), expected)


@pytest.fixture
def replay(spark, odd, tmp_path):
    return ReplayHarness(spark, odd, tmp_path)


def test_signal_windows(replay):
    def start(job):
        logs = Logs.load(lambda name: replay.inbox(name).stream())
        windows.start_signal_windows(job, logs, replay.sink, replay.archive.intel())

    replay.run(start, Logs._fields, "timestamp")
    replay.check(replay.output(), "stream_minute_windows")
    assert (
        0
        < replay.emitted_per_run[0]
        < replay.emitted_per_run[1]
        < replay.emitted_per_run[2]
    )


def test_attacker_sessions(replay):
    def start(job):
        windows.attacker_sessions(
            job, replay.inbox("web_logs").stream(), replay.sink, replay.archive.intel()
        )

    replay.run(start, ["web_logs"], "timestamp")
    replay.check(replay.output(), "stream_attacker_sessions")
    assert 0 < replay.emitted_per_run[0] < replay.emitted_per_run[2]


def test_late_request_merges_two_sessions(spark, replay):
    requests_by_mode = {
        RunMode.CATCH_UP: [request(0), request(1800)],
        RunMode.DRAIN: [request(900, destination_hostname="web2")],
    }
    for mode, requests in requests_by_mode.items():
        replay.inbox("web_logs").append(make_df(spark, "web_logs", requests))
        with replay.job(mode) as job:
            stream = replay.inbox("web_logs").stream()
            windows.attacker_sessions(
                job, stream, replay.sink, replay.archive.intel(), delay=HOUR
            )
    assert collect_sorted_rows(
        replay.output(), "started_at", "ended_at", "requests", "hosts"
    ) == [(at(0), at(1800), 3, 2)]


def test_confirmed_exploits(replay):
    def start(job):
        streams = (
            replay.inbox("web_logs").stream(),
            replay.inbox("file_events").stream(),
        )
        windows.confirmed_exploits(job, *streams, replay.sink, replay.archive.intel())

    replay.run(start, ["web_logs", "file_events"], "timestamp")
    replay.check(replay.output(), "stream_confirmed_exploits")
    assert 0 < replay.emitted_per_run[1] < replay.emitted_per_run[2]


def test_late_request_is_counted_only_while_window_is_open(spark, replay):
    for requests in (
        [request(0), page_view(125)],
        [request(1), request(61), page_view(130)],
    ):
        replay.inbox("web_logs").append(make_df(spark, "web_logs", requests))
        with replay.job() as job:
            windows.exploit_windows(
                job,
                replay.inbox("web_logs").stream(),
                replay.sink,
                delay=timedelta(seconds=10),
            )
    assert collect_sorted_rows(replay.output(), "window_time", "exploit_attempts") == [
        (at(60), 1),
        (at(120), 1),
    ]
    assert job.late_rows() == 1


def test_streaming_windows_match_batch_for_custom_duration(replay):
    window_duration = timedelta(seconds=17)
    with replay.job(RunMode.DRAIN) as job:
        windows.exploit_windows(
            job, replay.archive.stream("web_logs"), replay.sink, width=window_duration
        )
    expected_df = signal_windows.exploit_windows(
        replay.archive.table("web_logs"), replay.archive.intel(), width=window_duration
    )
    assert_results_equal(
        replay.output(), expected_df.select(windows.EXPLOIT_WINDOW_SCHEMA.names)
    )


def test_deduplication(spark, replay, fleet):
    def start(job):
        ingest.deduplicate(
            job, replay.inbox("web_logs").stream(), schemas.WEB_LOG, replay.sink
        )
        return job

    for query in replay.run(start, ["web_logs"], "arrived_at").queries().values():
        assert not re.search("Python|Pandas|InArrow", query._jsq.explainInternal(False))
    assert not list((replay.scratch / "job" / "thinned").iterdir())
    for deduplicated_df, archive_dir in (
        (replay.output(), replay.folder),
        (ingestion.stream_dedupe_requests(spark, fleet), fleet),
    ):
        expected = query_duckdb(
            archive_dir,
            "SELECT DISTINCT * EXCLUDE (record_id, arrived_at) FROM web_logs",
        )
        assert_results_equal(deduplicated_df.drop("record_id"), expected)
        assert set(collect_sorted_rows(deduplicated_df)) <= set(
            collect_sorted_rows(
                query_duckdb(archive_dir, "SELECT * EXCLUDE (arrived_at) FROM web_logs")
            )
        )


def test_windowed_rule_preserves_open_windows_across_restarts(spark, replay):
    sink = JsonLinesTopic(spark, replay.path("findings"))
    sources = {schemas.CHAIN_TOPIC: replay.chain_topic()}
    watermark_delay = timedelta(days=200_000)
    rule = StreamingRule(
        rules.SITE_ALERTS_RULE, sources, chain_functions.__file__, delay=watermark_delay
    )
    replay.run(lambda job: rule.deploy(job, sink), ["chain_messages"], "arrived_at")
    replay.check(sink.records(rules.SITE_ALERTS), "chain_rule_job")


def test_traffic_totals(replay):
    def start(job):
        return live_tables.start_traffic_totals(
            job, replay.inbox("web_logs").stream(), replay.path("totals")
        )

    replay.run(start, ["web_logs"], "arrived_at")
    replay.check(replay.plain("totals"), "traffic_mix")


def test_host_status(replay):
    def start(job):
        return live_tables.host_status(job, replay.chain_topic(), replay.path("hosts"))

    replay.run(start, ["chain_messages"], "arrived_at")
    replay.check(replay.plain("hosts"), "stream_host_status")


def test_alert_throttle(spark, replay):
    pager = JsonLinesTopic(spark, replay.path("pager"))

    def start(job):
        throttle.alert_throttle(job, replay.chain_topic(), pager, replay.sink)

    replay.run(start, ["chain_messages"], "arrived_at")
    replay.check(replay.output(), "stream_alert_throttle")
    assert_results_equal(
        pager.records(schemas.ALERT),
        replay.output().filter("paged").select(schemas.ALERT.names),
    )


def test_alert_throttle_evicts_expired_state(spark, replay):
    for seconds, hosts in [(0, "abc"), (1799, "ad"), (3600, "e")]:
        chains = enumerate(
            (payload({"hostname": host, "risk_score": 50}) for host in hosts), seconds
        )
        messages = [
            {"message_id": message_id, "payload": body, "arrived_at": at(seconds)}
            for message_id, body in chains
        ]
        replay.inbox("chain_messages").append(
            make_df(spark, "chain_messages", messages)
        )
        with replay.job() as job:
            throttle.alert_throttle(
                job,
                replay.chain_topic(),
                JsonLinesTopic(spark, replay.path("pager")),
                replay.sink,
            )
    assert collect_sorted_rows(
        replay.output().filter("NOT paged"), "message_id", "page_message_id"
    ) == [(1799, 0)]
    assert collect_sorted_rows(replay.plain("job/last_pages"), "page_message_id") == [
        (1800,),
        (3600,),
    ]


def test_live_actor_metrics_do_not_double_count_after_crash_between_table_writes(
    replay, monkeypatch
):
    def run_job():
        with replay.job() as job:
            return live_tables.start_live_actor_metrics(
                job, replay.chain_topic(), replay.path("hours")
            )

    def replace_then_fail(*args, original_replace=Table.replace):
        original_replace(*args)
        raise OSError("died on purpose")

    replay.inbox("chain_messages").append(replay.archive.table("chain_messages"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died on purpose"
    ):
        patch.setattr(Table, "replace", replace_then_fail)
        run_job()
    run_job()
    replay.check(replay.plain("hours"), "stream_open_hour_metrics", "count_at_stop")
