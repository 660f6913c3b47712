"""Test topic-to-topic streaming jobs under restarts, crashes, idle sources and arbitrary micro-batch boundaries."""

import uuid
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LISTED_ACTOR,
    LISTED_SOURCE,
    START,
    assert_results_equal,
    at,
    connection,
    drop,
    query_duckdb,
    launch,
    page_view,
    payload,
    request,
    collect_sorted_rows,
    write_archive,
)
from tripline import schemas
from tripline.intel import InlineIntel
from tripline.logs import Logs
from tripline.plans import jobs, sql
from tripline.sources.archive import Archive
from tripline.sources.topics import JsonLinesTopic
from tripline.streaming import detection, ingest
from tripline.streaming.job import AlreadyDrainedError, Job, RunMode
from tripline.streaming.preview import Preview

INTEL = InlineIntel()
# Synthetic log line that is not valid JSON.
MALFORMED_MESSAGE = "-- log rotated --"


@pytest.fixture
def topic(spark, tmp_path):
    return lambda name, **options: JsonLinesTopic(
        spark, str(tmp_path / name), **options
    )


@pytest.fixture
def job(spark, tmp_path):
    return lambda mode=RunMode.CATCH_UP, name="job": Job(
        spark, str(tmp_path / name), mode
    )


@pytest.fixture
def send(tmp_path):
    def publish_records(topic_name, *records):
        staging_file = tmp_path / uuid.uuid4().hex
        staging_file.write_text(
            "\n".join(
                record if isinstance(record, str) else payload(record)
                for record in records
            )
        )
        (tmp_path / topic_name).mkdir(exist_ok=True)
        staging_file.rename(tmp_path / topic_name / staging_file.name)

    return publish_records


def get_ingest_task_counts(streaming_job):
    """Return the task count of each Spark stage executed by the job's ``intake`` query."""
    sc = streaming_job.spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_infos = map(
        tracker.getJobInfo,
        tracker.getJobIdsForGroup(streaming_job.queries()["intake"].runId),
    )
    stages = map(
        tracker.getStageInfo,
        {stage_id for info in job_infos for stage_id in info.stageIds},
    )
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


class FailAfterWriteTopic(JsonLinesTopic):
    """Topic that writes a batch and then raises, simulating a crash before the checkpoint is committed."""

    def send(self, messages, batch=None):
        super().send(messages, batch)
        raise OSError("died on purpose")


def test_instant_detection_is_exactly_once_after_crash(
    spark, tmp_path, topic, job, send
):
    send("web", request(source_ip="first"), page_view(), MALFORMED_MESSAGE)
    with pytest.raises(
        StreamingQueryException, match="died on purpose"
    ), job() as failing_job:
        detection.instant_detection(
            failing_job,
            topic("web"),
            FailAfterWriteTopic(spark, str(tmp_path / "chains")),
            INTEL,
        )
    send("web", request(source_ip="second"), request(source_ip="second"))
    for _ in range(2):
        with job() as resumed_job:
            preview = Preview(resumed_job, schemas.INSTANT_DETECTION)
            detection.instant_detection(
                resumed_job, topic("web"), topic("chains"), INTEL, preview=preview
            )
    expected_sources = [("first",), ("second",), ("second",)]
    assert (
        collect_sorted_rows(
            topic("chains").records(schemas.INSTANT_DETECTION), "source_ip"
        )
        == expected_sources
    )
    assert collect_sorted_rows(preview.rows(), "source_ip") == expected_sources
    assert collect_sorted_rows(resumed_job.quarantine.read(), "payload", "reason") == [
        (MALFORMED_MESSAGE, "not_object")
    ]


def test_two_producers_can_share_a_topic(topic, job, send):
    send("web", request(source_ip=LISTED_SOURCE))
    with job(name="instant") as instant_job, job(
        RunMode.DRAIN, "windowed"
    ) as windowed_job:
        detection.instant_detection(instant_job, topic("web"), topic("chains"), INTEL)
        detection.windowed_chains(
            windowed_job, {schemas.WEB_TOPIC: topic("web")}, topic("chains"), INTEL
        )
    with job(name="second instant") as instant_job:
        detection.instant_detection(instant_job, topic("web"), topic("chains"), INTEL)
    with job() as alert_job:
        detection.critical_alerts(alert_job, topic("chains"), topic("alerts"))
    assert collect_sorted_rows(
        topic("alerts").records(schemas.ALERT), "detection_window", "chain_status"
    ) == [
        (None, "SUSPICIOUS_ACTIVITY"),
        (None, "SUSPICIOUS_ACTIVITY"),
        (at(60), "INITIAL_EXPLOITATION"),
    ]


def test_benign_traffic_closes_window_after_restart_with_idle_sources(topic, job, send):
    def run_and_collect():
        with job() as streaming_job:
            detection.windowed_chains(
                streaming_job,
                {name: topic(name) for name in schemas.LOG_TOPICS},
                topic("out"),
                INTEL,
            )
        return collect_sorted_rows(
            topic("out").records(schemas.WINDOWED_CHAIN),
            "window_time",
            "risk_score",
            "source_ips",
        )

    send(
        schemas.WEB_TOPIC,
        request(10, source_ip="c"),
        request(11, source_ip="b"),
        page_view(69),
    )
    assert run_and_collect() == []
    send(schemas.WEB_TOPIC, request(5, source_ip="a"), page_view(70))
    send(schemas.FILE_TOPIC, drop(59))
    assert run_and_collect() == [(at(60), 45, "a,b")]


def test_live_stack_alerts_immediately_and_closes_idle_window_on_clock_advance(
    topic, job, send
):
    outputs = detection.OutputTopics(topic("chains"), topic("metrics"), topic("alerts"))
    with job(RunMode.LIVE) as live_job:
        detection.instant_stack(live_job, topic("web"), outputs, INTEL, now=START)
        send("web", request(source_ip=LISTED_SOURCE), request(), MALFORMED_MESSAGE)
        live_job.process_available()
        assert collect_sorted_rows(
            outputs.alerts.records(schemas.ALERT), "threat_actor"
        ) == [(LISTED_ACTOR,)]
        assert collect_sorted_rows(outputs.metrics.records(schemas.METRIC)) == []
        live_job.advance_clock(at(3610))
        live_job.process_available()
        assert collect_sorted_rows(
            outputs.metrics.records(schemas.METRIC), "window_time", "metric_value"
        ) == [(at(3600), 1.0)]
    assert collect_sorted_rows(live_job.quarantine.read(), "payload") == [
        (MALFORMED_MESSAGE,)
    ]
    assert not any(query.isActive for query in live_job.queries().values())


def test_max_lead_prevents_future_events_from_advancing_watermark(topic, job, send):
    timing = detection.TimingConfig(timedelta(minutes=1), max_lead=timedelta(minutes=5))
    for records in (
        [page_view(timestamp=START.replace(year=2999))],
        [request(0), page_view(70)],
    ):
        send("web", *records)
        with job() as streaming_job:
            detection.windowed_chains(
                streaming_job,
                {schemas.WEB_TOPIC: topic("web")},
                topic("out"),
                INTEL,
                timing=timing,
            )
    assert collect_sorted_rows(
        topic("out").records(schemas.WINDOWED_CHAIN), "window_time"
    ) == [(at(60),)]
    assert collect_sorted_rows(streaming_job.quarantine.read(), "reason") == [
        ("future_time",)
    ]


def test_windowed_ingest_materializes_cache_once(topic, job, send):
    for name in schemas.LOG_TOPICS:
        send(name, request(), MALFORMED_MESSAGE)
    with job() as streaming_job:
        detection.windowed_chains(
            streaming_job,
            {name: topic(name) for name in schemas.LOG_TOPICS},
            topic("out"),
            INTEL,
        )
    # Expected stages: parse, quarantine, detect hits, merge their shards and write for the downstream query.
    assert len(get_ingest_task_counts(streaming_job)) == 5


def test_all_rules_share_one_scan_per_micro_batch(topic, job, send):
    for name, record in zip(
        schemas.LOG_TOPICS, (request(), launch(), drop(), connection())
    ):
        send(name, record)
    with job(RunMode.DRAIN) as streaming_job:
        detection.windowed_chains(
            streaming_job,
            {name: topic(name) for name in schemas.LOG_TOPICS},
            topic("out"),
            INTEL,
        )
    assert collect_sorted_rows(
        topic("out").records(schemas.WINDOWED_CHAIN), "hostname", "risk_score"
    ) == [("web1", 70)]
    # The batch has one partition per topic.
    assert max(get_ingest_task_counts(streaming_job)) == len(schemas.LOG_TOPICS)


def test_only_valid_timestamped_messages_advance_watermark(topic, job, send):
    timing = detection.TimingConfig(timedelta(minutes=1), max_lead=timedelta(minutes=5))

    def run_and_collect(*records):
        send("web", *records)
        with job() as streaming_job:
            detection.windowed_chains(
                streaming_job,
                {schemas.WEB_TOPIC: topic("web")},
                topic("out"),
                INTEL,
                timing=timing,
            )
        return collect_sorted_rows(
            topic("out").records(schemas.WINDOWED_CHAIN), "hostname", "exploit_count"
        )

    # Synthetic input: a blank line, a field with the wrong type and a future timestamp.
    assert (
        run_and_collect(
            " ",
            page_view(999, response_code="fine"),
            page_view(timestamp=START.replace(year=2999)),
        )
        == []
    )
    assert run_and_collect(request(None), {}) == []
    assert (
        run_and_collect(
            request(),
            request(),
            request(destination_hostname=None),
            page_view(69.999999),
        )
        == []
    )
    assert run_and_collect(page_view(70, destination_hostname=None)) == [
        (None, 1),
        ("web1", 2),
    ]
    assert collect_sorted_rows(job().quarantine.read(), "reason") == [
        ("bad_field",),
        ("blank",),
        ("future_time",),
    ]


def test_stack_restart_does_not_publish_duplicates(topic, job, send):
    outputs = detection.OutputTopics(topic("chains"), topic("metrics"), topic("alerts"))
    send(
        "web",
        request(0, source_ip=LISTED_SOURCE),
        request(3599, source_ip=LISTED_SOURCE),
    )
    for _ in range(2):
        with job(RunMode.DRAIN) as stack_job:
            detection.windowed_stack(
                stack_job, {schemas.WEB_TOPIC: topic("web")}, outputs, INTEL
            )
        assert [output.read().count() for output in outputs] == [2, 1, 2]


@pytest.mark.parametrize("mode", list(RunMode))
def test_drained_job_raises_on_new_input(topic, job, send, mode):
    def send_and_run(mode):
        send("chains", {"window_time": START, "threat_actor": "Amber"})
        with job(mode) as streaming_job:
            detection.actor_metrics(streaming_job, topic("chains"), topic("metrics"))

    send_and_run(RunMode.DRAIN)
    with pytest.raises(AlreadyDrainedError):
        send_and_run(mode)


def test_live_job_cleans_up_processed_summaries_and_can_resume(
    topic, job, send, tmp_path
):
    with job(RunMode.LIVE) as live_job:
        detection.actor_metrics(live_job, topic("chains"), topic("metrics"))
        for second in range(1, 5):
            send("chains", {"detection_time": at(second), "threat_actor": "Amber"})
            live_job.process_available()
    assert len(list((tmp_path / "job" / "summaries").iterdir())) < 4
    with job(RunMode.DRAIN) as resumed_job:
        detection.actor_metrics(resumed_job, topic("chains"), topic("metrics"))
    assert collect_sorted_rows(
        topic("metrics").records(schemas.METRIC), "metric_value"
    ) == [(4.0,)]


def test_ingest_writes_archive_table_without_duplicates(
    spark, topic, job, send, tmp_path
):
    for records in (
        [request(0), MALFORMED_MESSAGE],
        [request(86_400), request(None)],
        [],
    ):
        send("web", *records)
        with job() as ingest_job:
            ingest.ingest_log(
                ingest_job,
                topic("web"),
                schemas.WEB_LOG,
                str(tmp_path / "web_logs.parquet"),
            )
    ingested_df = Archive(spark, str(tmp_path)).table("web_logs")
    assert ingested_df.schema == schemas.TABLES["web_logs"]
    assert collect_sorted_rows(ingested_df, "timestamp") == [
        (None,),
        (at(0),),
        (at(86_400),),
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    ingested_df.dropna(subset="arrived_at"), "record_id"
                )
            )
        )
        == 3
    )
    assert (tmp_path / "web_logs.parquet" / "event_date=2025-01-28").is_dir()


def test_metrics_are_independent_of_micro_batch_boundaries(topic, job, send):
    for minute, host in [(600, "web1"), (60, "web1"), (1, "web2"), (2, "web1")]:
        chain = {
            "window_time": START + timedelta(minutes=minute),
            "threat_actor": "Amber",
            "risk_score": minute,
        }
        send("chains", {**chain, "hostname": host})
    with job(RunMode.DRAIN) as streaming_job:
        detection.actor_metrics(
            streaming_job, topic("chains", maxFilesPerTrigger="1"), topic("metrics")
        )
    assert streaming_job.queries()["intake"].lastProgress.batchId >= 3
    assert collect_sorted_rows(
        topic("metrics").records(schemas.METRIC),
        "window_time",
        "metric_value",
        "details",
    ) == [
        (at(3600), 3.0, "Targets: 2, Max Risk: 60"),
        (at(36_000), 1.0, "Targets: 1, Max Risk: 600"),
    ]


@pytest.mark.parametrize("archive", ["fleet", "odd"])
def test_correlated_job_matches_reference_sql_on_decoded_topics(
    spark, fleet, odd, tmp_path, archive
):
    folder = {"fleet": fleet, "odd": odd}[archive]
    tables = {
        name: query_duckdb(folder, sql.load_statement(f"ingest_{name}")).to_pylist()
        for name in Logs._fields
    }
    decoded_folder = write_archive(
        tmp_path,
        threat_intel=query_duckdb(folder, "FROM threat_intel").to_pylist(),
        **tables,
    )
    assert_results_equal(
        jobs.correlated_detection_job(spark, folder),
        query_duckdb(decoded_folder, sql.load_statement("correlated_chains")),
    )
