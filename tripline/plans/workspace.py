"""Helpers for running jobs reproducibly over an archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripline.functions.times import instant
from tripline.session import new_workspace
from tripline.sources.folders import FileDataset
from tripline.sources.topics import JsonLinesTopic
from tripline.streaming.job import Job, RunMode

# Plan defaults: the timestamp written to outputs, the cutoff that splits the archive into two incremental loads,
# and the start of the holdout period whose reviews are used to test a model.
FIXED_NOW = datetime(2025, 2, 1, tzinfo=UTC)
DEFAULT_CUTOFF = datetime(2025, 1, 28, 0, 0, 30, tzinfo=UTC)
TEST_FROM = datetime(2025, 1, 29, tzinfo=UTC)


class Workspace:
    """A unique working directory for the checkpoint, topics and tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = new_workspace(spark, name)

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self._root}/{name}"

    def job(self, mode: RunMode = RunMode.DRAIN) -> Job:
        """Create the run's streaming job. Jobs from later calls resume from the same checkpoint."""
        return Job(self._spark, self.path("checkpoint"), mode, self.path("quarantine"))

    def topic(self, name: str) -> JsonLinesTopic:
        """Return a topic backed by JSON Lines files."""
        return JsonLinesTopic(self._spark, self.path(name))

    def folder(self, name: str, schema: StructType) -> FileDataset:
        """Return an append-only Parquet dataset."""
        return FileDataset(self._spark, self.path(name), schema)


def split_at_cutoff(
    df: DataFrame, cut: datetime, time_col: str = "arrived_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with ``time_col`` before ``cut`` and the rest, including null timestamps."""
    is_before_cutoff = col(time_col) < instant(cut)
    return df.filter(is_before_cutoff), df.filter(
        ~is_before_cutoff | col(time_col).isNull()
    )
