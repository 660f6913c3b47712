"""Containers for a fleet's four log DataFrames."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripline import schemas
from tripline.frames import empty, union_by_name


def with_hostname(df: DataFrame) -> DataFrame:
    """A log whose monitored machine is called ``hostname``; the web log calls it ``destination_hostname``."""
    if "destination_hostname" not in df.columns:
        return df
    return df.drop("hostname").withColumnRenamed("destination_hostname", "hostname")


def topic_of(log_name: str) -> str:
    """Return the source topic for the named log."""
    return log_name.replace("_", "-")


def is_from_log(log_name: str) -> Column:
    """Return a predicate that matches records from the named log's source topic."""
    return col("topic") == topic_of(log_name)


class Logs(NamedTuple):
    """Batch or streaming DataFrames, each with a ``record_id`` and the logged fields of its topic."""

    web_logs: DataFrame
    process_events: DataFrame
    file_events: DataFrame
    network_connections: DataFrame

    @classmethod
    def load(cls, read_log: Callable[[str], DataFrame]) -> "Logs":
        """Load all four logs by calling ``read_log`` with each log name."""
        return cls(*map(read_log, cls._fields))

    @classmethod
    def only(cls, spark: SparkSession, **logs: DataFrame) -> "Logs":
        """Create an instance from the given logs, using empty DataFrames for the rest."""
        return cls.load(
            lambda name: (
                logs[name] if name in logs else empty(spark, schemas.TABLES[name])
            )
        )

    def together(self, *columns: str) -> DataFrame:
        """Union all four logs, selecting ``log_name`` and the given shared columns."""
        return union_by_name(
            with_hostname(df).select(lit(name).alias("log_name"), *columns)
            for name, df in self._asdict().items()
        )


class MixedLogs(Logs):
    """Logs backed by a single DataFrame, ``records``, which an operator can scan once instead of once per log."""

    records: DataFrame

    @classmethod
    def split(cls, records: DataFrame, log_names: Collection[str]) -> "MixedLogs":
        """Split ``records`` by topic into the named logs. The other logs are empty."""
        logs = cls.only(
            records.sparkSession,
            **{name: records.filter(is_from_log(name)) for name in log_names}
        )
        selected_records = records.filter(col("topic").isin(*map(topic_of, log_names)))
        logs.records = selected_records.to(
            schemas.merge_schemas(*schemas.LOG_TOPICS.values(), records.schema)
        )
        return logs
