"""File-based tables with partition overwrite and upsert support. Readers see only the current rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tripline.frames import empty
from tripline.schemas import INT, merge_schemas, make_schema
from tripline.sources.files import HadoopFileSystem
from tripline.sources.folders import Batch, file_options
from tripline.sources.swap import FileSwap

Partition = date | int | str | None

BUCKET_ROWS = 256
_MAX_BUCKETS = 1 << 14

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Only files with this prefix belong to a table. Other files in its directory are never modified.
_INTERNAL_PREFIX = "tripline-"
_MARKERS_PATH = "_marks"
_BUCKET_COUNT = "buckets"


class Table:
    """An optionally partitioned directory of plain data files. Supports one writer at a time.

    Spark's overwrite deletes before it renames, which would lose merged rows if the job failed in between. Instead,
    a ``FileSwap`` commits the new files together with a batch marker, so that retries can be detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._format = file_format
        self._partition_by = partition_by
        self._files = HadoopFileSystem(spark, self._path)
        self._swap = FileSwap(self._files)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is only valid until the next write."""
        directories = list(
            filter(
                self._files.exists,
                [""] if partitions is None else self._folders(partitions),
            )
        )
        if not directories:
            return empty(self._spark, self._schema)
        options = {
            **file_options(self._format),
            "basePath": self._path,
            "pathGlobFilter": f"{_INTERNAL_PREFIX}*",
        }
        paths = [f"{self._path}/{name}" for name in directories]
        return self._spark.read.load(
            paths, self._format, self._schema, **options
        ).select(*self._schema.names)

    def producers(self) -> list[str] | None:
        """List the producers that have committed a batch, or return ``None`` while a file swap is in progress."""
        return (
            None if self._swap.is_under_way() else self._files.children(_MARKERS_PATH)
        )

    def has_applied(self, batch: Batch) -> bool:
        """Check whether ``batch`` has already been committed. Only the writer may call this."""
        return self._mark(batch.producer, -1) >= batch.number

    def partitions_of(self, df: DataFrame) -> list[Partition] | None:
        """Return the distinct partition values in ``df``, or ``None`` if the table is unpartitioned."""
        return (
            [row[0] for row in df.select(self._partition_by).distinct().collect()]
            if self._partition_by
            else None
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition] | None = None,
        batch: Batch | None = None,
    ) -> int:
        """Overwrite the table, or ``partitions`` (which must cover all of ``df``), and return the written row count."""
        return self._exchange(
            df, partitions, {batch.producer: batch.number} if batch else {}
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch,
    ) -> None:
        """Upsert ``updates`` exactly once, rewriting only the affected partitions.

        ``merge_fn`` receives the union of the existing and new rows and reduces it to one row per key.
        """
        if self.has_applied(batch):
            return
        updates = updates.select(
            *(name for name in self._schema.names if name in updates.columns)
        )
        try:
            partitions = self.partitions_of(updates.persist())
            if partitions != []:
                self.replace(
                    merge_fn(
                        self.read(partitions).select(*updates.columns).union(updates)
                    ),
                    partitions,
                    batch,
                )
        finally:
            updates.unpersist()

    def _exchange(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None,
        markers: Mapping[str, int],
    ) -> int:
        self._swap.recover()
        df = df.select(*self._schema.names)
        observation = Observation()
        if self._partition_by:
            df = df.hint("rebalance", self._partition_by)
        writer = df.observe(observation, count("*").alias("rows")).write.options(
            **file_options(self._format)
        )
        with self._swap.draft() as staging_dir:
            writer.save(
                f"{self._path}/{staging_dir}",
                self._format,
                partitionBy=self._partition_by,
            )
            to_add = {
                prefix + name: prefix + _INTERNAL_PREFIX + name
                for prefix in self._folders(None, staging_dir)
                for name in self._files.children(f"{staging_dir}/{prefix}")
            }
            existing = (
                (prefix, name)
                for prefix in self._folders(partitions)
                for name in self._files.children(prefix)
            )
            to_remove = [
                prefix + name
                for prefix, name in existing
                if name.startswith(_INTERNAL_PREFIX)
            ]
            for name, value in markers.items():
                self._files.make_folder(f"{staging_dir}/_{name}")
                to_add[f"_{name}"] = f"{_MARKERS_PATH}/{name}/{value}"
                to_remove += (
                    f"{_MARKERS_PATH}/{name}/{old}"
                    for old in self._files.children(f"{_MARKERS_PATH}/{name}")
                )
            self._swap.commit(staging_dir, to_add, to_remove)
        return observation.get["rows"]

    def _folders(
        self, partitions: Iterable[Partition] | None, root: str = ""
    ) -> list[str]:
        """Return the path prefixes of the given partitions, or of all partitions under ``root``."""
        if not self._partition_by:
            return [""]
        if partitions is None:
            return [
                f"{name}/"
                for name in self._files.children(root)
                if name.startswith(f"{self._partition_by}=")
            ]
        return [
            f"{self._partition_by}={_NULL_PARTITION if value is None else value}/"
            for value in partitions
        ]

    def _mark(self, name: str, default: int) -> int:
        self._swap.recover()
        return max(
            map(int, self._files.children(f"{_MARKERS_PATH}/{name}")), default=default
        )


class BucketedTable(Table):
    """A table hash-partitioned on ``keys`` into small buckets, so that an update rewrites only the affected ones.

    When the average bucket exceeds twice ``bucket_rows``, all rows are rehashed into more buckets. This happens only
    when the table has doubled in size, so the amortised cost per row is constant.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_rows: int = BUCKET_ROWS,
    ):
        super().__init__(
            spark,
            path,
            merge_schemas(schema, make_schema(bucket=INT)),
            partition_by="bucket",
        )
        self._keys = keys
        self._bucket_rows = bucket_rows

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return super().read(partitions).drop("bucket")

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct bucket ids for the keys in ``df`` (at most 16,384)."""
        return super().partitions_of(self._dealt(df, self._mark(_BUCKET_COUNT, 1)))

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition] | None = None,
        batch: Batch | None = None,
    ) -> int:
        num_buckets = self._mark(_BUCKET_COUNT, 1)
        rows_written = super().replace(self._dealt(df, num_buckets), partitions, batch)
        buckets_rewritten = num_buckets if partitions is None else len(partitions)
        if (
            rows_written > 2 * self._bucket_rows * buckets_rewritten
            and num_buckets < _MAX_BUCKETS
        ):
            total_rows = (
                rows_written
                if buckets_rewritten == num_buckets
                else self.read().count()
            )
            target_buckets = min(
                1 << (total_rows // (2 * self._bucket_rows)).bit_length(), _MAX_BUCKETS
            )
            if target_buckets > num_buckets:
                self._exchange(
                    self._dealt(self.read(), target_buckets),
                    None,
                    {_BUCKET_COUNT: target_buckets},
                )
        return rows_written

    def _dealt(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(xxhash64(*self._keys), lit(num_buckets)).cast("int")
        )
