"""Lifecycle management for a job's streaming queries: start, resume and stop."""

from collections.abc import Callable
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline import schemas
from tripline.functions.times import to_interval_string
from tripline.session import default_settings, is_local_mode
from tripline.sources.files import HadoopFileSystem
from tripline.sources.folders import Batch, FileDataset
from tripline.streaming.clock import EVENT_TIME, EventTimeClock
from tripline.streaming.progress import ProgressTracker

# A micro-batch handler, such as ``Topic.publish``, ``FileDataset.append`` or ``Preview.show``.
Sink = Callable[[DataFrame, Batch], object]

POLL_INTERVAL = timedelta(milliseconds=200)

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system a plain rename is atomic, and Hadoop's default implementation spawns a process per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


class RunMode(Enum):
    """Execution mode of a job.

    ``LIVE`` runs until stopped. ``CATCH_UP`` processes the available input and stops, keeping open windows for the
    next run. ``DRAIN`` treats the available input as final and permanently closes every window. Both bounded modes
    read all input before closing any window, so input order and micro-batch boundaries do not affect the result.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    DRAIN = "drain"


class AlreadyDrainedError(RuntimeError):
    """Raised when a drained job receives new input or is restarted in another mode."""


class Job:
    """Manages a group of streaming queries whose state is stored under ``checkpoint``.

    Restarting a job with the same checkpoint resumes it. Rejected messages go to the ``quarantine`` directory,
    by default inside the checkpoint. Exiting a ``with`` block waits for a bounded job and stops a live one.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        mode: RunMode = RunMode.LIVE,
        quarantine: str | None = None,
        poll_interval: timedelta = POLL_INTERVAL,
    ):
        self.spark = spark
        self.checkpoint = checkpoint.rstrip("/")
        self.mode = mode
        self.quarantine = FileDataset(
            spark,
            quarantine or f"{self.checkpoint}/quarantine",
            schemas.REJECTED_MESSAGE,
        )
        self._poll_every = poll_interval
        self._clock = EventTimeClock(spark, f"{self.checkpoint}/clock")
        self._stages: dict[str, StreamingQuery] = {}
        self._children: dict[str, Job] = {}
        self._progress = ProgressTracker(
            HadoopFileSystem(spark, f"{self.checkpoint}/late")
        )
        self._timed_stage: str | None = None
        self._run_again: Callable[[], None] | None = None
        self._when_done: list[Callable[[], None]] = []

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self.settle()
        finally:
            self.stop()

    def child(self, name: str) -> "Job":
        """Create a child job with its own checkpoint and quarantine, awaited and stopped together with this job."""
        self._children[name] = Job(
            self.spark,
            f"{self.checkpoint}/{name}",
            self.mode,
            f"{self.quarantine.path}/{name}",
            self._poll_every,
        )
        return self._children[name]

    def queries(self) -> dict[str, StreamingQuery]:
        """Return the queries of this job and its children by stage name, for monitoring status and progress."""
        child_queries = {
            f"{name}/{stage}": query
            for name, job in self._children.items()
            for stage, query in job.queries().items()
        }
        return self._stages | child_queries

    def start(
        self, stage: str, df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> None:
        """Call ``settle``, then start a query that writes each micro-batch of ``df`` to ``sink``."""
        self.settle()
        self._launch(stage, df, sink, output_mode)

    def _launch(self, stage: str, df: DataFrame, sink: Sink, output_mode: str) -> None:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it is stable across restarts and unique per producer.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            sink(batch_df, Batch(query_id, batch_id))
            if stage == self._timed_stage:
                self._note_progress()

        trigger = (
            {"processingTime": to_interval_string(self._poll_every)}
            if self.mode is RunMode.LIVE
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with default_settings(self.spark, self._settings()):
            self._stages[stage] = writer.start(
                checkpointLocation=f"{self.checkpoint}/{stage}"
            )

    def start_timed(self, stage: str, df: DataFrame, sink: Sink) -> None:
        """Like ``start``, but for the job's single event-time stage, whose input comes from ``on_event_time``."""
        self.start(stage, df, sink)
        self._timed_stage = stage
        if self.mode is not RunMode.LIVE:
            self._run_again = lambda: self._launch(stage, df, sink, "append")

    def when_done(self, callback: Callable[[], None]) -> None:
        """Run ``callback`` once the stages started so far have processed all input. No-op for live jobs."""
        if self.mode is not RunMode.LIVE:
            self._when_done.append(callback)

    def _settings(self) -> dict[str, str]:
        settings = dict(_STATE_SETTINGS)
        if HadoopFileSystem(self.spark, self.checkpoint).is_mounted():
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        if is_local_mode(self.spark):
            # Each shuffle partition has its own state store, and the default of 200 is too many for one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return settings

    def on_event_time(
        self, df: DataFrame, delay: timedelta, time_column: str = EVENT_TIME
    ) -> DataFrame:
        """Add a watermark to ``df`` so that a window closes once any row's ``timestamp`` is ``delay`` past its end.

        Use the window functions in the ``clock`` module, or Spark's built-in ones with ``time_column="timestamp"``.
        """
        if self.mode is not RunMode.DRAIN and self._clock.has_ended():
            raise AlreadyDrainedError(
                f"{self.checkpoint} was drained and would drop every row as late. Use a new one."
            )
        return self._clock.watermarked(
            df, delay, time_column, held=self.mode is not RunMode.LIVE
        )

    def advance_clock(self, event_time: datetime) -> None:
        """Advance the clock to ``event_time`` so that windows can close while all sources are idle."""
        self._clock.tick(event_time)
        for child in self._children.values():
            child.advance_clock(event_time)
            # The next child must consume this child's output before its own clock advances.
            self.process_available()

    def settle(self) -> None:
        """Wait for a bounded job's stages to finish, so that the next stage sees their complete output."""
        if self.mode is not RunMode.LIVE:
            self.wait()

    def process_available(self) -> None:
        """Block until a live job has processed all available input, stage by stage."""
        for query in self.queries().values():
            query.processAllAvailable()

    def late_rows(self) -> int:
        """Return the number of late rows dropped by this job and its children across all runs.

        Rows with the same key and window that arrived together count as one. Counts are persisted in ``late/``.
        """
        self._note_progress()
        return sum(job._progress.late_rows() for job in self._family())

    def wait(self, should_stop: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries end or ``should_stop`` is true. The first failure stops the rest and is raised."""
        active_queries = list(self.queries().values())
        try:
            while active_queries and not should_stop():
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
                self._note_progress()
        finally:
            self.stop()
        for job in [] if active_queries else self._family():
            job._close_windows()
            while job._when_done:
                job._when_done.pop()()

    def _family(self) -> list["Job"]:
        return [
            self,
            *(job for child in self._children.values() for job in child._family()),
        ]

    def _note_progress(self) -> None:
        for job in self._family():
            if job._timed_stage:
                job._progress.catch_up(job._stages[job._timed_stage])

    def _close_windows(self) -> None:
        """Advance the watermark and emit the windows it closes, once all input is in the state store."""
        restart_query, self._run_again = self._run_again, None
        if not restart_query or self._clock.has_ended():
            if restart_query and self._progress.rows:
                raise AlreadyDrainedError(
                    f"Rows reached {self.checkpoint} after it was drained. They need a new one."
                )
            return
        if self.mode is RunMode.DRAIN:
            self._clock.end()
        elif self._progress.latest is not None:
            self._clock.tick(self._progress.latest)
        else:
            return
        restart_query()
        self.wait()

    def stop(self) -> None:
        """Stop all queries. Progress and open windows are preserved in the checkpoint."""
        for job in self._family():
            for query in job._stages.values():
                if query.isActive:
                    # The input was not fully read, so leave windows open and skip the completion callbacks.
                    job._run_again, job._when_done = None, []
                    query.stop()
