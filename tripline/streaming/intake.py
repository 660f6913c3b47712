"""The first stage of every job on a JSON topic: decode once, quarantine invalid messages and forward valid ones."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.frames import union_by_name
from tripline.functions.scoring import chain_time
from tripline.functions.times import shift_time
from tripline.schemas import BOOLEAN, TIMESTAMP, merge_schemas, make_schema
from tripline.session import run_concurrently
from tripline.sources import json_codec
from tripline.sources.folders import Batch, FileDataset
from tripline.sources.topics import Topic
from tripline.streaming.job import Job, RunMode, Sink

# In live mode, staged files are read by the next micro-batch, which is committed by the one after it.
# A restart can replay one more batch.
_BATCHES_UNTIL_EXPIRY = 3


def start_intake(
    job: Job,
    messages: DataFrame,
    schema: json_codec.DeclaredSchema,
    sink: Callable[..., object],
    only: Column | None = None,
    without: Sequence[str] = (),
    objection: Column | None = None,
    measures: Sequence[Column] = (),
) -> None:
    """Decode ``messages``, quarantine the rejected ones and pass the rest to ``sink``.

    JSON parsing costs more than all the detection logic, so each micro-batch is parsed once and cached for its outputs.
    ``only`` (a row filter) and ``without`` (columns to drop) keep data the sink does not need out of that cache.
    ``objection`` evaluates to an additional rejection reason for a well-formed message, or to null to accept it.

    ``measures`` are named aggregates over the accepted messages, passed to ``sink`` as keyword arguments after the
    DataFrame and batch. They are computed first, in a pass that materialises the cache. Concurrent readers of a cold
    cache would each try to populate it, which on a cluster parses parts of the batch more than once.
    """
    is_rejected = col("reason").isNotNull()
    decoded = json_codec.decode(messages, schema)
    if objection is not None:
        decoded = decoded.withColumn("reason", coalesce("reason", objection))
    decoded = decoded.withColumn("payload", when(is_rejected, col("payload")))
    if only is not None:
        decoded = decoded.filter(is_rejected | only)

    def route_batch(df: DataFrame, batch: Batch) -> None:
        generated_id = xxhash64(lit(str(batch)), monotonically_increasing_id())
        df = df.withColumn("message_id", coalesce("message_id", generated_id)).persist()
        try:
            accepted = json_codec.accepted(df)
            metrics = _observe_metrics(accepted, measures) if measures else {}
            run_concurrently(
                job.spark,
                lambda: job.quarantine.append(json_codec.rejected(df), batch),
                lambda: sink(accepted, batch, **metrics),
            )
        finally:
            df.unpersist()

    job.start("intake", decoded.drop(*without), route_batch)


def _observe_metrics(df: DataFrame, measures: Sequence[Column]) -> dict[str, object]:
    """Compute ``measures``, keyed by name. An observation takes one stage, whereas an aggregation would take three."""
    observation = Observation()
    df.observe(observation, *measures).select().write.save(format="noop", mode="append")
    return observation.get


def future_timestamp_reason(
    timestamp: Column, max_lead: timedelta | None
) -> Column | None:
    """Return the rejection reason for messages whose ``timestamp`` is more than ``max_lead`` after their arrival.

    A single such message advances the shared watermark, making all valid traffic up to that time count as late data.
    """
    return (
        None
        if max_lead is None
        else when(timestamp > shift_time("arrived_at", max_lead), "future_time")
    )


class MessageValidator:
    """Splits a topic into typed events and rejected messages, for jobs that keep whole events in their state.

    Messages are rejected if they do not match ``schema`` or are timestamped more than ``max_lead`` after arrival.
    """

    def __init__(
        self, source: Topic, schema: StructType, max_lead: timedelta | None = None
    ):
        record_id = coalesce("message_id", xxhash64("payload", "arrived_at"))
        self._declared = schema
        self._decoded = json_codec.decode(
            source.stream().withColumn("record_id", record_id), schema
        )
        objection = future_timestamp_reason(
            col("timestamp") if "timestamp" in schema.names else chain_time(), max_lead
        )
        if objection is not None:
            self._decoded = self._decoded.withColumn(
                "reason", coalesce("reason", objection)
            )

    def events(self) -> DataFrame:
        """Return the accepted messages as a typed log stream. ``record_id`` is the message id, or a hash if missing."""
        return json_codec.accepted(self._decoded).select(
            *schemas.make_archive_schema(self._declared).names
        )

    def quarantine(self, job: Job, name: str) -> None:
        """Start a stage of ``job`` that reads the source independently and quarantines the rejected messages."""
        rejected = json_codec.rejected(
            self._decoded.withColumn("message_id", col("record_id"))
        )
        job.start(f"rejected-{name}", rejected, job.quarantine.append)


class StagingDirectory:
    """A directory under the checkpoint location that passes intermediate data from one job stage to the next."""

    def __init__(self, job: Job, name: str, schema: StructType):
        self._job = job
        self._is_live = job.mode is RunMode.LIVE
        self._folder = FileDataset(job.spark, f"{job.checkpoint}/{name}", schema)
        self._batches_done = 0
        self._sent: deque[tuple[int, str]] = deque()

    def send(self, df: DataFrame, batch: Batch) -> None:
        """Write a micro-batch to the staging directory. Used as the upstream stage's sink."""
        for part in self._folder.append(df, batch):
            self._sent.append((self._batches_done, part))

    def stream(self) -> DataFrame:
        """Stream the staged rows. Bounded runs start with a backlog and are rate-limited; live runs keep up."""
        return self._folder.stream(paced=not self._is_live)

    def start(self, stage: str, df: DataFrame, sink: Sink, timed: bool = False) -> None:
        """Start the downstream stage, and delete the files staged by this run once they have been consumed."""

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            sink(batch_df, batch)
            self._batches_done += 1
            if self._is_live:
                self._clear(sent_before=self._batches_done - _BATCHES_UNTIL_EXPIRY)

        (self._job.start_timed if timed else self._job.start)(stage, df, process_batch)
        self._job.when_done(self._clear)

    def _clear(self, sent_before: float = math.inf) -> None:
        while self._sent and self._sent[0][0] < sent_before:
            self._folder.files.remove(self._sent.popleft()[1])


class BatchSummaryChannel:
    """Passes pre-aggregated summaries of each micro-batch from a job's intake to its windowed stage.

    A stateful query cannot also write to the quarantine, and a second reader would parse everything again. Instead,
    ``aggregate_fn`` reduces the accepted messages to rows with a ``timestamp`` and the fields of ``schema``, and only
    those enter the state store. The maximum ``timestamp`` across all accepted messages is forwarded too, so that benign
    traffic also closes windows. The intake computes it using the ``latest`` aggregate.
    """

    def __init__(
        self,
        job: Job,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        schema: StructType,
        timestamp: Column,
    ):
        self.latest = F.max(unix_micros(timestamp)).alias("latest")
        self._job = job
        self._summarise = aggregate_fn
        self._handover = StagingDirectory(
            job,
            "summaries",
            merge_schemas(schema, make_schema(timestamp=TIMESTAMP, is_summary=BOOLEAN)),
        )

    def send(self, accepted: DataFrame, batch: Batch, latest: int | None) -> None:
        """Stage a micro-batch's summaries and its maximum timestamp. Used as the intake's sink."""
        summaries = self._summarise(accepted).withColumn("is_summary", lit(True))
        heartbeat = accepted.sparkSession.sql(
            "SELECT timestamp_micros(bigint(?)) AS timestamp", [latest]
        )
        self._handover.send(union_by_name([summaries, heartbeat]), batch)

    def summaries(self, delay: timedelta) -> DataFrame:
        """Return the summaries as a stream with an event-time watermark."""
        return (
            self._job.on_event_time(self._handover.stream(), delay)
            .filter("is_summary")
            .drop("is_summary")
        )

    def start(self, windowed_df: DataFrame, sink: Sink) -> None:
        """Start the stage that computes ``windowed_df`` from the summaries."""
        self._handover.start("windows", windowed_df, sink, timed=True)
