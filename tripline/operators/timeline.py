"""Running aggregates and as-of joins that stay parallel under key skew.

A window partitioned by key sorts each key in a single task. To avoid that bottleneck, a sample is used to detect
hot keys and split the sort order into slices of roughly equal size. Each slice of a hot key is scanned
independently, starting from a carry-in row that holds the aggregate of all earlier slices. Sampling affects
only the partitioning, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    percentile_approx,
    rand,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tripline.frames import union_by_name
from tripline.operators.joins import lookup_join
from tripline.session import materialize_with_metric

# An aggregate that can be applied to its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
MergeableAggregate = Callable[[str], Column]

MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 5_000_000
_SAMPLE_ROWS_PER_SLICE = 100
_MIN_POSITION = -(2**63) + 1


def running(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    strict: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running aggregate per key, ordered by ``position``.

    ``position`` is a non-null integer column. The frame includes all rows at the current position, or only earlier
    positions if ``strict`` is set. Each task sorts at most roughly ``slice_rows`` rows of any one key.
    """
    materialized, row_count = materialize_with_metric(
        df.withColumn("_draw", rand(0)), count("*")
    )
    num_slices = math.ceil(
        row_count / (slice_rows or _default_slice_rows(df, row_count))
    )
    hot_keys, boundaries = (
        _find_hot_keys(materialized, keys, position, row_count, num_slices)
        if num_slices > 1
        else ([], [])
    )
    if not hot_keys:
        return _with_running_totals(
            materialized, keys, position, aggregates, strict
        ).select(*df.columns)

    is_hot = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key}L' for key in hot_keys)})"
    )
    sliced = materialized.withColumn(
        "_slice", when(is_hot, _slice_number(position, boundaries)).otherwise(0)
    )
    # Salt rows that fall exactly on a boundary: there may be arbitrarily many, and they all get the same result.
    on_boundary = col("_slice") % 2 == 1
    sliced = sliced.withColumn(
        "_share", when(on_boundary, floor(col("_draw") * num_slices)).otherwise(0)
    )
    partition_cols = [*keys, "_slice", "_share"]

    subtotals = (
        sliced.filter(is_hot)
        .groupBy(*partition_cols)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    exclusive_frame, inclusive_frame = (
        slice_window.rangeBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    carry_includes_slice = on_boundary & lit(not strict)
    carry_rows = subtotals.withColumns(
        {
            name: when(
                carry_includes_slice, agg_fn(name).over(inclusive_frame)
            ).otherwise(agg_fn(name).over(exclusive_frame))
            for name, agg_fn in aggregates.items()
        }
    )
    data_rows = sliced.withColumns(
        {name: when(~carry_includes_slice, col(name)) for name in aggregates}
    )
    # A carry-in row has a null position, so it sorts first in its slice.
    with_totals = _with_running_totals(
        union_by_name([data_rows, carry_rows]),
        partition_cols,
        position,
        aggregates,
        strict,
    )
    return with_totals.filter(col(position).isNotNull()).select(*df.columns)


def _default_slice_rows(df: DataFrame, row_count: int) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(row_count // (2 * num_partitions), MIN_SLICE_ROWS), MAX_SLICE_ROWS)


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], position: str, row_count: int, num_slices: int
) -> tuple[list[int], list[int]]:
    """Return the hashes of keys larger than a slice and the slice boundaries, up to about ``num_slices`` of each."""
    fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE * num_slices / row_count)
    sample = (
        df.filter(col("_draw") < fraction)
        .select(xxhash64(*keys).alias("key"), position)
        .persist()
    )
    try:
        hot_key_counts = (
            sample.groupBy("key")
            .count()
            .filter(col("count") > fraction * row_count / num_slices)
            .collect()
        )
        if not hot_key_counts:
            return [], []
        quantiles = f"array({', '.join(f'{step / num_slices}D' for step in range(1, num_slices))})"
        boundaries = sample.select(
            percentile_approx(position, expr(quantiles), 10 * num_slices)
        ).first()[0]
        return [row.key for row in hot_key_counts], sorted(set(boundaries))
    finally:
        sample.unpersist()


def _slice_number(position: str, boundaries: list[int]) -> Column:
    """Find a position's slice number by binary search: even between boundaries, odd exactly on a boundary."""
    boundary_array = expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    )
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    position_col = col(position)
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(boundary_array, acc + stride - 1) <= position_col, acc + stride
        ).otherwise(acc),
        lambda acc: 2 * acc
        - get(boundary_array, acc - 1).eqNullSafe(position_col).cast("int"),
    )


def _with_running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    position: str,
    aggregates: Mapping[str, MergeableAggregate],
    strict: bool,
) -> DataFrame:
    frame = (
        Window.partitionBy(*partition_cols)
        .orderBy(position)
        .rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    )
    return df.withColumns(
        {name: agg_fn(name).over(frame) for name, agg_fn in aggregates.items()}
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    name: str,
    *,
    forward: bool = False,
    slice_rows: int | None = None,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same keys at or before its ``timestamp``.

    With ``forward``, match the earliest row at or after it instead. The match is added as the struct column
    ``name``, holding the right row's ``timestamp`` and other non-key columns; ties go to the greatest values of
    those columns. The struct is null if there is no match, and null keys or timestamps never match.

    ``right`` is filtered to the join keys in ``left``, then both sides are unioned and sorted, which avoids a
    many-to-many join.
    """
    position = unix_micros("timestamp") * (-1 if forward else 1)
    value_cols = [
        column for column in right.columns if column not in (*keys, "timestamp")
    ]
    candidates = lookup_join(
        right.dropna(subset=[*keys, "timestamp"]),
        left.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    right_rows = candidates.select(
        *keys,
        position.alias("_position"),
        struct(position.alias("_order"), "timestamp", *value_cols).alias(name),
    )
    left_rows = left.withColumns(
        {"_position": coalesce(position, lit(_MIN_POSITION)), "_is_probe": lit(True)}
    )
    matched = running(
        union_by_name([left_rows, right_rows]),
        keys,
        "_position",
        {name: F.max},
        slice_rows=slice_rows,
    )
    return matched.filter("_is_probe").select(
        *left.columns, col(name).dropFields("_order").alias(name)
    )
