"""Plans that ingest raw topics into typed tables and replay tables back to topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, from_json, substring_index

from tripline import schemas
from tripline.frames import union_by_name
from tripline.logs import Logs
from tripline.plans.workspace import DEFAULT_CUTOFF, Workspace, split_at_cutoff
from tripline.schemas import BIGINT, STRING, TIMESTAMP, merge_schemas, make_schema
from tripline.sources.archive import Archive
from tripline.sources.compaction import TARGET_BYTES, compact
from tripline.sources.topics import ArchivedTopic
from tripline.streaming import ingest, preview
from tripline.streaming.job import RunMode


def passthrough_preview(
    spark: SparkSession, folder: str, topic: str = schemas.WEB_TOPIC
) -> DataFrame:
    """Return the live preview of a log topic, with messages decoded but otherwise unchanged."""
    with Workspace(spark, "preview").job() as job:
        topic_preview = preview.passthrough(
            job, Archive(spark, folder).topic(topic), schemas.LOG_TOPICS[topic]
        )
    return topic_preview.rows()


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed log messages in a single pass and return them with their rejection reasons."""
    messages = Archive(spark, folder).spread("log_messages")
    _, rejected = ingest.partition_by_validity(
        messages, Workspace(spark, "quarantine").path("messages")
    )
    return rejected.select("message_id", "topic", "payload", "reason")


def _ingest(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    source = Archive(spark, folder).topic(topic)
    workspace = Workspace(spark, "ingest")
    with workspace.job() as job:
        table = ingest.ingest_log(
            job, source, schemas.LOG_TOPICS[topic], workspace.path(topic)
        )
    return table.read().withColumnRenamed("record_id", "message_id").drop("arrived_at")


def ingest_web_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the web-log topic into a typed table partitioned by date."""
    return _ingest(spark, folder, schemas.WEB_TOPIC)


def ingest_process_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the process-event topic into a typed table partitioned by date."""
    return _ingest(spark, folder, schemas.PROCESS_TOPIC)


def ingest_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the file-event topic into a typed table partitioned by date."""
    return _ingest(spark, folder, schemas.FILE_TOPIC)


def ingest_network_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the network-connection topic into a typed table partitioned by date."""
    return _ingest(spark, folder, schemas.NETWORK_TOPIC)


def ingest_mixed_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the attack-chain topic, whose producers use different schemas, into one typed table."""
    source = Archive(spark, folder).topic(schemas.CHAIN_TOPIC)
    workspace = Workspace(spark, "ingest")
    with workspace.job() as job:
        table = ingest.ingest_chains(job, source, workspace.path(schemas.CHAIN_TOPIC))
    return table.read()


def compact_landed_logs(
    spark: SparkSession,
    folder: str,
    target_bytes: int = TARGET_BYTES,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Ingest the web log, compact it at ``cutoff`` and at the end, and return row and file statistics per date."""
    workspace = Workspace(spark, "compaction")
    source = ArchivedTopic(spark, workspace.path("inbox"), schemas.WEB_TOPIC)
    for batch in split_at_cutoff(
        Archive(spark, folder).topic(schemas.WEB_TOPIC).read(), cutoff
    ):
        source.send(batch)
        with workspace.job(RunMode.CATCH_UP) as job:
            table = ingest.ingest_log(
                job, source, schemas.WEB_LOG, workspace.path("web_logs")
            )
        report = compact(spark, table.path, target_bytes)
    stats_schema = make_schema(
        files_before=BIGINT, bytes_before=BIGINT, files_after=BIGINT
    )
    file_stats = spark.createDataFrame(
        report, merge_schemas(make_schema(partition=STRING), stats_schema)
    )
    daily_stats = table.read().groupBy("event_date")
    daily_stats = daily_stats.agg(
        count("*").alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    join_condition = (
        substring_index("partition", "=", -1)
        .try_cast("date")
        .eqNullSafe(col("event_date"))
    )
    return daily_stats.join(file_stats, join_condition).select(
        *daily_stats.columns, *stats_schema.names
    )


def replay_logs_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archived logs to their four topics as JSON and read the messages back."""
    workspace = Workspace(spark, "replay")
    topics = {
        name: ArchivedTopic(spark, workspace.path(name), name)
        for name in schemas.LOG_TOPICS
    }
    ingest.replay(Logs.load(Archive(spark, folder).spread), topics)
    event = from_json(
        "payload",
        make_schema(timestamp=TIMESTAMP, hostname=STRING, destination_hostname=STRING),
    )
    return (
        union_by_name(topic.read() for topic in topics.values())
        .withColumn("event", event)
        .select(
            "topic",
            col("message_id").alias("record_id"),
            col("event.timestamp").alias("event_time"),
            coalesce("event.hostname", "event.destination_hostname").alias("hostname"),
            "payload",
        )
    )


def stream_dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the web log stream, removing redelivered and resent requests."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "dedupe")
    requests = archive.spread("web_logs", archive.stream("web_logs"))
    sink = workspace.folder(
        "requests", merge_schemas(make_schema(record_id=BIGINT), schemas.WEB_LOG)
    )
    with workspace.job() as job:
        ingest.deduplicate(job, requests, schemas.WEB_LOG, sink.append)
    return sink.read()
