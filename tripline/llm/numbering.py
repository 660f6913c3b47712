"""Skew-resistant row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, row_number, sqrt, xxhash64


def with_group_row_number(
    df: DataFrame, group_col: str, group_size: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``number``, a consecutive zero-based row number within each group. ``df`` must be materialised.

    Each group is split into slices by the hash of ``order_cols``. Slices are numbered independently and offset by
    the row count of preceding slices, so no task sees much more than ``sqrt(group_size)`` rows of a group.
    """
    sliced = df.withColumn(
        "slice", pmod(xxhash64(*order_cols), ceil(sqrt(group_size) / 4))
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("slice")
    offsets = sliced.groupBy(group_col, "slice").count()
    offsets = offsets.select(
        group_col,
        "slice",
        (F.sum("count").over(cumulative_window) - col("count")).alias("first"),
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(group_col, "slice").orderBy(*order_cols))
        - 1
    )
    with_offsets = sliced.join(offsets.hint("shuffle_hash"), [group_col, "slice"])
    return with_offsets.select(
        *df.columns, (col("first") + index_in_slice).alias("number")
    )
