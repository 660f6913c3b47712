"""Test that all three transports expose the same message format. Kafka is tested with a fake connector."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import (
    LISTED_ACTOR,
    LISTED_SOURCE,
    START,
    make_df,
    payload,
    request,
    collect_sorted_rows,
)
from tripline import schemas
from tripline.intel import InlineIntel
from tripline.sources.folders import Batch
from tripline.sources.topics import CAUSE_COLUMN, KafkaTopic, open_topic
from tripline.streaming.detection import instant_detection
from tripline.streaming.job import Job

KAFKA_RECORD_SCHEMA = (
    "value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


@pytest.mark.parametrize("suffix", ["", "#web-logs"], ids=["json lines", "archive"])
def test_published_rows_round_trip(spark, tmp_path, suffix):
    topic = open_topic(spark, f"{tmp_path}/topic{suffix}")
    df = make_df(
        spark,
        schemas.WEB_LOG,
        [request(0.000001, request_body='"\r\n\u2028é', referer=""), {}],
    )
    assert collect_sorted_rows(topic.records(schemas.WEB_LOG)) == []
    topic.publish(df)
    assert collect_sorted_rows(topic.records(schemas.WEB_LOG)) == collect_sorted_rows(
        df
    )
    assert topic.read().columns == topic.stream().columns == schemas.MESSAGE.names
    assert all(
        list(json.loads(text)) == schemas.WEB_LOG.names
        for (text,) in collect_sorted_rows(topic.read(), "payload")
    )


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark,
        "kafka://one:9092,two:9092/web-logs?startingOffsets=latest&kafka.security.protocol=SSL",
    )
    client_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.read_options == {
        **client_options,
        "subscribe": "web-logs",
        "startingOffsets": "latest",
    }
    assert topic.write_options == {**client_options, "topic": "web-logs"}


def test_kafka_records_map_to_messages_and_back(spark):
    records = [("é".encode(), "web-logs", 1, 0, START), (None, "web-logs", 0, 1, START)]
    messages_df = KafkaTopic.to_messages(
        spark.createDataFrame(records, KAFKA_RECORD_SCHEMA)
    )
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGE, []).dtypes
    assert collect_sorted_rows(messages_df) == [
        (1, "web-logs", "é", START),
        (65_536, "web-logs", None, START),
    ]
    assert collect_sorted_rows(KafkaTopic.to_records(messages_df), "key", "value") == [
        ("1", "é"),
        ("65536", None),
    ]


def test_message_keys_are_stable_on_retry_and_unique_for_repeated_alerts(
    spark, monkeypatch
):
    keys = []
    topic = open_topic(spark, "kafka://broker.test:9092/alerts")
    monkeypatch.setattr(
        topic,
        "send",
        lambda df, _: keys.append(
            set(collect_sorted_rows(topic.to_records(df), "key"))
        ),
    )
    for batch_id in (0, 0, 1):
        alerts_df = spark.range(2).selectExpr(
            "'web1' AS hostname", "now() AS alert_generated_at", f"id AS {CAUSE_COLUMN}"
        )
        topic.publish(alerts_df, Batch("job", batch_id))
    assert keys[0] == keys[1] and len(keys[0] | keys[2]) == 4


def test_job_streams_between_kafka_topics(spark, tmp_path, monkeypatch):
    # Synthetic records: an exploit request, a tombstone and invalid UTF-8.
    values = [payload(request(source_ip=LISTED_SOURCE)).encode(), None, b"\xff\xfe}"]

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(values)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                [
                    (values[i], "web-logs", 0, i, START)
                    for i in range(start["offset"], end["offset"])
                ]
            )

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, topic):
            self.prefix = str(tmp_path / topic)

        def write(self, rows):
            for row in rows:
                Path(f"{self.prefix}-{uuid.uuid4().hex}").write_text(row.value)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def simpleStreamReader(self, schema):
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options["topic"])

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaDataSource.name())
    source, sink = (
        open_topic(spark, f"kafka://broker.test:9092/{name}")
        for name in ("web-logs", "chains")
    )
    with Job(spark, str(tmp_path / "job")) as job:
        instant_detection(job, source, sink, InlineIntel())
        job.process_available()
    assert [
        json.loads(path.read_text())["threat_actor"]
        for path in tmp_path.glob("chains-*")
    ] == [LISTED_ACTOR]
    assert collect_sorted_rows(
        job.quarantine.read().select("message_id", "reason")
    ) == [(65_536, "blank"), (131_072, "not_object")]
