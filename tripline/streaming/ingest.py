"""Ingestion, replay, validation and deduplication of records between topics and typed tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.functions.times import utc_date
from tripline.logs import Logs, topic_of
from tripline.operators.alerts import with_shape
from tripline.schemas import BIGINT, DATE, STRING, merge_schemas, make_schema
from tripline.session import run_concurrently
from tripline.sources import json_codec
from tripline.sources.folders import Batch, FileDataset
from tripline.sources.topics import Topic
from tripline.streaming.intake import StagingDirectory, start_intake
from tripline.streaming.job import Job, Sink


def ingest_log(
    job: Job, source: Topic, log_schema: StructType, path: str
) -> FileDataset:
    """Append a log topic to a table at ``path``, partitioned by the UTC ``event_date``, and return the table.

    The table uses the log archive schema, with the message id as ``record_id``, so every threat hunt can run on it.
    """
    schema = merge_schemas(
        schemas.make_archive_schema(log_schema), make_schema(event_date=DATE)
    )
    table = FileDataset(job.spark, path, schema, partition_by="event_date")

    def write_batch(events: DataFrame, batch: Batch) -> None:
        table.append(
            events.withColumns(
                {"record_id": col("message_id"), "event_date": utc_date("timestamp")}
            ),
            batch,
        )

    start_intake(job, source.stream(), log_schema, write_batch)
    return table


def ingest_chains(job: Job, source: Topic, path: str) -> FileDataset:
    """Append attack-chain records of all schema variants to one table at ``path``, and return the table."""
    schema = merge_schemas(
        make_schema(message_id=BIGINT, shape=STRING), schemas.ANY_CHAIN
    )
    table = FileDataset(job.spark, path, schema)
    start_intake(
        job,
        source.stream(),
        schemas.ANY_CHAIN,
        lambda df, batch: table.append(with_shape(df), batch),
    )
    return table


def partition_by_validity(
    messages: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate and write a static DataFrame of log messages in one pass, and return the accepted and rejected rows.

    They are stored under ``path`` in the partitions ``outcome=accepted`` and ``outcome=quarantined``. Messages from
    non-log topics are ignored.
    """
    decoded = json_codec.decode(
        messages.filter(col("topic").isin(*schemas.LOG_TOPICS)), schemas.LOG_TOPICS
    )
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    schema = merge_schemas(schemas.REJECTED_MESSAGE, make_schema(outcome=STRING))
    dataset = FileDataset(messages.sparkSession, path, schema, partition_by="outcome")
    written = dataset.read(dataset.append(decoded.withColumn("outcome", outcome)))
    return written.filter("outcome = 'accepted'"), written.filter(
        "outcome = 'quarantined'"
    )


def replay(logs: Logs, topics: Mapping[str, Topic]) -> None:
    """Send archived logs to their ``topics`` as JSON, so that the streaming jobs can run on historical data."""

    def send_log(topic: str, log_df: DataFrame) -> None:
        payload = json_codec.encode_json(*schemas.LOG_TOPICS[topic].names)
        topics[topic].send(
            log_df.select(
                col("record_id").alias("message_id"),
                payload.alias("payload"),
                "arrived_at",
            )
        )

    logs_by_topic = {topic_of(name): log_df for name, log_df in logs._asdict().items()}
    run_concurrently(
        logs.web_logs.sparkSession,
        *(partial(send_log, topic, logs_by_topic[topic]) for topic in topics)
    )


def deduplicate(
    job: Job, events: DataFrame, log_schema: StructType, sink: Sink
) -> None:
    """Emit the first occurrence of each event. Duplicates are rows that match on all ``log_schema`` fields.

    Duplicates can arrive arbitrarily late, so state never expires; it stores only a SHA-256 digest per event.
    Spark's stateful deduplication does no map-side aggregation, so a burst of duplicates would skew a single task.
    A first stage therefore deduplicates each micro-batch with a regular aggregation, which combines before the shuffle.
    """
    with_digest = events.select(
        "record_id",
        *log_schema.names,
        json_codec.digest(*log_schema.names).alias("digest")
    )
    staging = StagingDirectory(job, "thinned", with_digest.schema)

    def deduplicate_batch(df: DataFrame, batch: Batch) -> None:
        staging.send(
            df.groupBy("digest", *log_schema.names).agg(
                F.min("record_id").alias("record_id")
            ),
            batch,
        )

    job.start("thin", with_digest, deduplicate_batch)
    staging.start(
        "deduplicate", staging.stream().dropDuplicates(["digest"]).drop("digest"), sink
    )
