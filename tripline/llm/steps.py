"""Helpers for materializing and broadcasting the intermediate results of corpus operators."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count

from tripline.operators.joins import lookup_join
from tripline.session import (
    default_settings,
    materialize_as_table,
    materialize_with_metric,
)

BROADCAST_ROWS = 500_000
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker each hold a few off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage so they survive executor loss, and clean up upstream shuffle files."""
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize_as_table(rows)


def store_with_metric(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` with ``store`` and compute the aggregate ``metric`` (default: row count) in the same pass."""
    return materialize_with_metric(
        rows, count("*") if metric is None else metric, store
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``row_count`` is at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row. Unlike a window function, this never sends a whole group to one task."""
    aggregated_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(rows.drop(*aggregates), aggregated_df, keys)
