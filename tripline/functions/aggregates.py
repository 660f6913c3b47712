"""Aggregates whose results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    hll_sketch_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sort_array,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# About 40 KB per sketch. Exact up to this many values, with a rank error under 0.2% beyond that.
QUANTILE_SKETCH_SIZE = 1_600


def sorted_set(column: Column | str) -> Column:
    """Collect the distinct non-null values, sorted by code point."""
    return sort_array(collect_set(column))


def decimal_sum(column: Column) -> Column:
    """Sum 64-bit integers as ``decimal(38, 0)``, so that only the final total needs an overflow check."""
    return F.sum(column.cast("decimal(38, 0)"))


def bigint_sum(column: Column) -> Column:
    """Return the exact sum as a 64-bit integer, or null on overflow."""
    return decimal_sum(column).try_cast("bigint")


def distinct_sketch(col_name: str, precision: int = SKETCH_PRECISION) -> Column:
    """Build a HyperLogLog sketch of a string column. Values are hashed first because the sketch would skip ``''``."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), precision
    )


def resolve_label(col_name: str) -> Column:
    """Resolve multiple review labels to one: 1 if any is 1, else 0 if any is 0, else null."""
    return F.max(when(col(col_name).isin(0, 1), col(col_name)))


def quantiles(
    col_name: str, unit: str, percentiles: tuple[int, ...] = (50, 95, 99)
) -> list[Column]:
    """Return approximate percentiles of a bigint column, aliased like ``p95_UNIT``, from one shared KLL sketch."""
    sketch = kll_sketch_agg_bigint(col_name, QUANTILE_SKETCH_SIZE)
    return [
        kll_sketch_get_quantile_bigint(sketch, lit(percentile / 100)).alias(
            f"p{percentile}_{unit}"
        )
        for percentile in percentiles
    ]
