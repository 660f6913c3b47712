"""Topics: streams of JSON messages backed by a Kafka broker, a JSON Lines directory or a Parquet archive.

Every transport exposes the same four-column message schema, so jobs are transport-agnostic.
"""

from abc import ABC, abstractmethod
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, xxhash64
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.sources import json_codec
from tripline.sources.folders import Batch, FileDataset

CAUSE_COLUMN = "_cause"

_PROCESSING_TIME_COLUMNS = ("detection_time", "alert_generated_at")
_MAX_KAFKA_PARTITIONS = 1 << 16
_KAFKA_MESSAGES_PER_CORE = 250_000


class Topic(ABC):
    """A source and sink of messages (``message_id``, ``topic``, ``payload``, ``arrived_at``)."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the messages as a streaming DataFrame."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    @abstractmethod
    def send(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Append messages that are already serialised."""

    def publish(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append each row as one flat JSON record.

        If ``batch`` is given, each record gets a deterministic id (its Kafka key) that is stable across retries. The
        id is a hash of the batch and all fields except processing timestamps. ``CAUSE_COLUMN`` is hashed but not
        published, so identical records from different source messages get different ids.
        """
        hash_input = json_codec.encode_json(
            *(name for name in df.columns if name not in _PROCESSING_TIME_COLUMNS)
        )
        messages = df.select(
            (
                xxhash64(lit(str(batch)), hash_input)
                if batch
                else lit(None).cast("bigint")
            ).alias("message_id"),
            json_codec.encode_json(*df.drop(CAUSE_COLUMN).columns).alias("payload"),
            current_timestamp().alias("arrived_at"),
        )
        self.send(messages, batch)

    def records(self, schema: StructType) -> DataFrame:
        """Parse the topic's current messages with ``schema`` and return the valid records."""
        return json_codec.accepted(json_codec.decode(self.read(), schema)).select(
            *schema.names
        )


class KafkaTopic(Topic):
    """A topic in a Kafka-compatible broker. ``options`` are passed to Spark's Kafka connector.

    Delivery is at-least-once: a partially written batch is resent in full with the same keys. Unless overridden
    in ``options``, a micro-batch reads at most 250,000 messages per core.
    """

    connector = "kafka"

    def __init__(self, spark: SparkSession, servers: str, name: str, **options: str):
        self._spark = spark
        self.name = name
        defaults = {
            "kafka.bootstrap.servers": servers,
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.read_options = defaults | options
        client_options = {
            key: value
            for key, value in self.read_options.items()
            if key.startswith("kafka.")
        }
        self.write_options = {**client_options, "topic": name}

    def stream(self) -> DataFrame:
        rate_limit = {
            "maxOffsetsPerTrigger": str(
                _KAFKA_MESSAGES_PER_CORE * self._spark.sparkContext.defaultParallelism
            )
        }
        return self.to_messages(
            self._spark.readStream.load(
                format=self.connector, **rate_limit | self.read_options
            )
        )

    def read(self) -> DataFrame:
        return self.to_messages(
            self._spark.read.load(format=self.connector, **self.read_options)
        )

    def send(self, messages: DataFrame, batch: Batch | None = None) -> None:
        self.to_records(messages).write.save(
            format=self.connector, mode="append", **self.write_options
        )

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving ``message_id`` from the offset and partition."""
        return records.select(
            (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias(
                "message_id"
            ),
            "topic",
            col("value").cast("string").alias("payload"),
            col("timestamp").alias("arrived_at"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, keyed by ``message_id`` when it is set."""
        return messages.select(
            col("message_id").cast("string").alias("key"), col("payload").alias("value")
        )


class JsonLinesTopic(Topic):
    """A directory of text files with one message per line. ``options`` are passed to Spark's file stream source.

    Lines have no message id, so jobs assign one at intake. The arrival time is the file's modification time.
    """

    def __init__(self, spark: SparkSession, path: str, **options: str):
        self._folder = FileDataset(
            spark, path, schemas.make_schema(value=schemas.STRING), "text"
        )
        self._options = options
        self.name = self._folder.path.rpartition("/")[2]

    def stream(self) -> DataFrame:
        return self._to_messages(self._folder.stream(**self._options))

    def read(self) -> DataFrame:
        self._folder.files.make_folder()
        return self._to_messages(self._folder.read())

    def send(self, messages: DataFrame, batch: Batch | None = None) -> None:
        self._folder.append(messages.select(col("payload").alias("value")), batch)

    def _to_messages(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            lit(None).cast("bigint").alias("message_id"),
            lit(self.name).alias("topic"),
            col("value").alias("payload"),
            col("_metadata.file_modification_time").alias("arrived_at"),
        )


class ArchivedTopic(Topic):
    """Messages stored in Parquet with their ids and arrival times. ``options`` are passed to the file stream source.

    An archive may contain several topics. If it has no ``topic`` column, all its messages belong to this topic.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, **options: str):
        self._folder = FileDataset(spark, path, schemas.MESSAGE)
        self._options = options
        self.name = name

    def stream(self) -> DataFrame:
        return self._own(self._folder.stream(**self._options))

    def read(self) -> DataFrame:
        return self._own(self._folder.read())

    def send(self, messages: DataFrame, batch: Batch | None = None) -> None:
        self._folder.append(messages.withColumn("topic", lit(self.name)), batch)

    def _own(self, messages: DataFrame) -> DataFrame:
        topic = col("topic")
        topic_messages = self._folder.spread(
            messages.filter(topic.isNull() | (topic == self.name))
        )
        return topic_messages.withColumn("topic", lit(self.name))


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open the topic at ``kafka://SERVERS/TOPIC``, at ``ARCHIVE#TOPIC`` or in the JSON Lines directory ``PATH``.

    Transport options can be appended as a query string: ``?key=value&...``.
    """
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    if location.startswith("kafka://"):
        url = urlsplit(location)
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), **options)
    path, _, name = location.partition("#")
    return (
        ArchivedTopic(spark, path, name, **options)
        if name
        else JsonLinesTopic(spark, path, **options)
    )
