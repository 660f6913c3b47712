"""Per-key event throttling that enforces a minimum gap between retained events."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, timestamp_micros, unix_micros

from tripline.functions.times import to_micros, shift_time
from tripline.operators import graphs
from tripline.operators.timeline import as_of_join
from tripline.session import materialize_with_metric

MAX_SCAN_ROWS = 200_000


def throttle_events(
    events: DataFrame, gap: timedelta, max_scan_rows: int = MAX_SCAN_ROWS
) -> DataFrame:
    """Keep the first event per key, then each event at least ``gap`` after the last retained one.

    ``events`` must have ``key``, ``timestamp`` and a unique ``id``. Timestamp ties are broken by the lowest ``id``.

    Each decision depends on the previously retained event. If no key exceeds ``max_scan_rows``, each key is scanned
    in time order by a single task. Otherwise each event is linked to its next eligible event, and the resulting
    graph is traversed in parallel.
    """
    if gap <= timedelta():
        raise ValueError("The gap must be positive.")
    deduplicated = events.groupBy("key", "timestamp").agg(F.min("id").alias("id"))
    candidates, row_count = materialize_with_metric(deduplicated, count("*"))
    if (
        row_count <= max_scan_rows
        or candidates.groupBy("key")
        .count()
        .filter(col("count") > max_scan_rows)
        .isEmpty()
    ):
        return _throttle_by_scan(candidates, gap)
    return _throttle_by_graph(candidates, gap)


def _throttle_by_scan(events: DataFrame, gap: timedelta) -> DataFrame:
    with_micros = events.withColumn("timestamp", unix_micros("timestamp"))
    sorted_events = with_micros.repartition("key").sortWithinPartitions(
        "key", "timestamp"
    )
    throttled = sorted_events.mapInPandas(
        partial(_throttle_partition, to_micros(gap)), with_micros.schema
    )
    return throttled.withColumn("timestamp", timestamp_micros("timestamp"))


def _throttle_partition(
    gap: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    current_key, next_allowed_time = None, 0
    for batch in batches:
        retained_indices = []
        for index, (key, timestamp) in enumerate(
            zip(batch["key"].tolist(), batch["timestamp"].tolist())
        ):
            if key != current_key or timestamp >= next_allowed_time:
                current_key = key
                next_allowed_time = timestamp + gap
                retained_indices.append(index)
        yield batch.iloc[retained_indices]


def _throttle_by_graph(events: DataFrame, gap: timedelta) -> DataFrame:
    """Keep each key's first event and its ancestors, where an event's parent is the next eligible event."""
    shifted = events.withColumn("timestamp", shift_time("timestamp", gap))
    edges = as_of_join(shifted, events, ["key"], "next", forward=True).selectExpr(
        "id AS node", "next.id AS parent"
    )
    first_events = (
        events.groupBy("key")
        .agg(min_by("id", "timestamp").alias("node"))
        .selectExpr("node", "1 AS firsts")
    )
    retained_nodes = graphs.aggregate_subtrees(edges, first_events).filter("firsts > 0")
    return events.join(
        retained_nodes, events["id"] == retained_nodes["node"], "left_semi"
    )
