"""Live preview of a streaming job's output."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripline.sources.folders import Batch, FileDataset
from tripline.sources.topics import Topic
from tripline.streaming.intake import MessageValidator
from tripline.streaming.job import Job


class Preview:
    """A sink that stores a job's output so that it can be queried while the job runs.

    Rows are stored in the job's checkpoint directory rather than in memory, so no row limit is needed. The first
    ``echo_rows`` rows of each micro-batch are also printed.
    """

    def __init__(self, job: Job, schema: StructType, echo_rows: int = 0):
        self._folder = FileDataset(job.spark, f"{job.checkpoint}/preview", schema)
        self._echo = echo_rows

    def show(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch to the preview and optionally print its first rows."""
        parts = self._folder.append(batch_df, batch)
        if parts and self._echo:
            self._folder.read(parts).show(self._echo)

    def rows(self) -> DataFrame:
        """Return all rows written to the preview so far."""
        return self._folder.read()


def passthrough(
    job: Job, source: Topic, schema: StructType, echo_rows: int = 0
) -> Preview:
    """Preview a topic's decoded, untransformed messages to verify the source and its schema. Nothing is published."""
    preview = Preview(job, schema, echo_rows)
    job.start("passthrough", MessageValidator(source, schema).events(), preview.show)
    return preview
