"""Append-only file datasets with exactly-once batch writes."""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.frames import empty
from tripline.sources.files import HadoopFileSystem
from tripline.sources.json_codec import WRITE_OPTIONS

_LOG = logging.getLogger(__name__)
# Session config key for the maximum micro-batch size in bytes, and its per-core default.
BATCH_BYTES = "spark.tripline.batchBytes"
_BATCH_BYTES_PER_CORE = 128 << 20
# Below this size, the shuffle cost outweighs the benefit of repartitioning.
_MIN_SPREAD_BYTES = 3 << 20


def file_options(file_format: str) -> dict[str, str]:
    """Return the library's reader and writer options for ``file_format``."""
    no_success_file = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    return no_success_file | (WRITE_OPTIONS if file_format == "json" else {})


@dataclass(frozen=True)
class Batch:
    """Idempotency key that distinguishes a retried write from new data. Batch numbers increase per producer."""

    producer: str
    number: int = 0

    @classmethod
    def new(cls) -> "Batch":
        """Create a unique batch ID."""
        return cls(uuid.uuid4().hex)

    def __str__(self) -> str:
        return f"{self.producer}-{self.number:09d}"


class FileDataset:
    """A dataset of files with a common schema under ``path``, supporting batch and streaming reads.

    Each batch is written to a hidden staging directory and then renamed to ``[PARTITION=VALUE/]batch=NAME``. Readers
    never see partial files, retries are idempotent, and multiple producers can write to the same dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.files = HadoopFileSystem(spark, self.path)
        self._format = file_format
        self._options = file_options(file_format)

    def read(self, subdirs: list[str] | None = None) -> DataFrame:
        """Read the whole dataset, or only the given subdirectories."""
        if subdirs == [] or not self.files.exists():
            return empty(self.spark, self.schema)
        schema_with_batch = schemas.merge_schemas(
            self.schema, schemas.make_schema(batch=schemas.STRING)
        )
        reader = self.spark.read.format(self._format).options(**self._options)
        if self.partition_by:
            reader = reader.schema(schema_with_batch).option("basePath", self.path)
        else:
            reader = reader.schema(self.schema).option("recursiveFileLookup", True)
        paths = (
            [f"{self.path}/{subdir}" for subdir in subdirs] if subdirs else [self.path]
        )
        return reader.load(paths).select(*self.schema.names)

    def stream(self, paced: bool = True, **options: str) -> DataFrame:
        """Read the dataset as a stream that picks up new files, oldest first. ``path`` may also be a single file.

        If ``paced`` and ``options`` set no rate limit, micro-batches are capped so they can be cached and retried cheaply.
        """
        if paced and not any(name.lower().endswith("pertrigger") for name in options):
            default_max_bytes = (
                _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
            options["maxBytesPerTrigger"] = self.spark.conf.get(
                BATCH_BYTES, str(default_max_bytes)
            )
        path = self.path
        if self.files.is_file():
            # The file source requires a directory or glob, so wrap a single file name in a glob that matches only it.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        else:
            self.files.make_folder()
        file_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        reader = self.spark.readStream.format(self._format).schema(file_schema)
        return reader.options(
            recursiveFileLookup="true", **self._options, **options
        ).load(path)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df``, read from this dataset, before expensive work if the scan uses at most half the cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_large_enough = self.files.exists() and self.files.size() >= _MIN_SPREAD_BYTES
        if is_large_enough and 2 * self.read().rdd.getNumPartitions() <= num_cores:
            return df.repartition(num_cores, df.columns[0])
        return df

    def append(
        self, df: DataFrame, batch: Batch | None = None, order: Sequence[str] = ()
    ) -> list[str]:
        """Append ``df`` unless ``batch`` was already written, and return the subdirectories this call created.

        A retried batch is still computed, because a stateful stream only commits its state when the batch runs. With
        ``order``, a stream reads the rows of an unpartitioned dataset in that order, regardless of its rate limit.
        """
        batch_dir = f"batch={batch or Batch.new()}"
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        try:
            row_count = self._write(
                df.repartitionByRange(*order) if order else df, staging_dir
            )
            for mtime_ms, name in enumerate(
                self.files.children(staging_dir) if order else (),
                time.time_ns() // 10**6,
            ):
                self.files.set_modified(f"{staging_dir}/{name}", mtime_ms)
            if self.partition_by:
                source_by_target = {
                    f"{partition}/{batch_dir}": f"{staging_dir}/{partition}"
                    for partition in self.files.children(staging_dir)
                }
            else:
                source_by_target = {batch_dir: staging_dir} if row_count else {}
            new_dirs = [
                target for target in source_by_target if not self.files.exists(target)
            ]
            for target in new_dirs:
                self.files.move(source_by_target[target], target)
        finally:
            self.files.remove(staging_dir)
        if new_dirs:
            _LOG.info("Added %d rows to %s as %s", row_count, self.path, batch_dir)
        return new_dirs

    def _write(self, df: DataFrame, subdir: str) -> int:
        observation = Observation()
        writer = (
            df.select(*self.schema.names)
            .observe(observation, count("*").alias("rows"))
            .write
        )
        writer.options(**self._options)
        writer.save(
            f"{self.path}/{subdir}", self._format, partitionBy=self.partition_by
        )
        return observation.get["rows"]
