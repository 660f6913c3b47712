"""Small-file compaction for tables written by streaming ingestion."""

import math
from collections.abc import Iterable
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import SparkSession

from tripline.session import run_concurrently
from tripline.sources.files import HadoopFileSystem
from tripline.sources.folders import Batch
from tripline.sources.swap import FileSwap

TARGET_BYTES = 128 << 20

_COMPACTED_BATCH_DIR = "batch=compacted"
_MAX_CONCURRENT_PARTITIONS = 8


class PartitionFiles(NamedTuple):
    """Data file statistics for one partition before and after compaction."""

    partition: str
    files_before: int
    bytes_before: int
    files_after: int


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> list[PartitionFiles]:
    """Compact the small batches in each partition of the ingested table at ``path`` into files near ``target_bytes``.

    The data is unchanged. Batches whose files average more than half the target size are skipped, so each row is
    rewritten only a few times however often this runs. It is safe to run during ingestion and to rerun after an
    interruption. Replaced files move to the hidden ``_superseded`` directory. Do not compact a table used as a
    streaming source: the stream would reprocess the compacted files as new rows.
    """
    if target_bytes < 1:
        raise ValueError("The target size must be positive.")
    fs = HadoopFileSystem(spark, path)
    swap = FileSwap(fs)
    swap.recover()
    report = []
    # An unpartitioned table stores its batch directories at the root.
    partition_dirs = {
        "." if name.startswith("batch=") else name
        for name in fs.children()
        if "=" in name
    }
    for partitions in batched(sorted(partition_dirs), _MAX_CONCURRENT_PARTITIONS):
        sizes_before = {
            partition: _get_batch_file_sizes(fs, partition) for partition in partitions
        }
        with swap.draft() as staging_dir:
            rewrites, dirs_to_add, dirs_to_remove = [], [], []
            for partition, batches in sizes_before.items():
                small_batches = {
                    name: sizes
                    for name, sizes in batches.items()
                    if 2 * sum(sizes) <= target_bytes * len(sizes)
                }
                num_output_files = math.ceil(
                    sum(map(sum, small_batches.values())) / target_bytes
                )
                if num_output_files < sum(map(len, small_batches.values())):
                    compacted_dir = f"{partition}/{_COMPACTED_BATCH_DIR}{Batch.new()}"
                    sources = [f"{path}/{name}" for name in small_batches]
                    rewrites.append(
                        partial(
                            _rewrite,
                            spark,
                            sources,
                            f"{path}/{staging_dir}/{compacted_dir}",
                            num_output_files,
                        )
                    )
                    for name in _get_retriable_batches(small_batches):
                        fs.make_folder(f"{staging_dir}/{name}")
                    dirs_to_add += [
                        *_get_retriable_batches(small_batches),
                        compacted_dir,
                    ]
                    dirs_to_remove += small_batches
            if rewrites:
                run_concurrently(spark, *rewrites)
                swap.commit(
                    staging_dir, {name: name for name in dirs_to_add}, dirs_to_remove
                )
        for partition, batches in sizes_before.items():
            sizes = [size for file_sizes in batches.values() for size in file_sizes]
            files_after = sum(map(len, _get_batch_file_sizes(fs, partition).values()))
            report.append(
                PartitionFiles(partition, len(sizes), sum(sizes), files_after)
            )
    return report


def _get_batch_file_sizes(fs: HadoopFileSystem, partition: str) -> dict[str, list[int]]:
    """Return the data file sizes for each batch directory in ``partition``."""
    batch_dirs = (
        f"{partition}/{name}"
        for name in fs.children(partition)
        if name.startswith("batch=")
    )
    return {batch_dir: list(fs.sizes(batch_dir).values()) for batch_dir in batch_dirs}


def _get_retriable_batches(batch_dirs: Iterable[str]) -> list[str]:
    """Return each producer's latest batch, which is kept as an empty marker directory so retries stay idempotent."""
    return list(
        {
            name.rpartition("-")[0]: name
            for name in sorted(batch_dirs)
            if _COMPACTED_BATCH_DIR not in name
        }.values()
    )


def _rewrite(spark: SparkSession, sources: list[str], target: str, count: int) -> None:
    df = spark.read.parquet(*sources, mergeSchema=True, recursiveFileLookup=True)
    df.coalesce(count).write.parquet(target)
