"""Text column expressions shared by several operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace (0x09 to 0x0D and 0x20), which is what \s matches in Java.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key(docs: DataFrame) -> Column:
    """Build a composite key that distinguishes rows even with null or duplicate ids. Duplicate rows share a key."""
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("text_hash"))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the leftmost non-overlapping matches of ``pattern``, or the given capture ``group`` of each."""
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column) -> Column:
    """Split ``text`` into words without normalising them."""
    return extract_matches(text, WORD_PATTERN)


def let(*values: Column, then: Callable[..., Column]) -> Column:
    """Return ``then(*values)``, evaluating each value only once.

    Spark does not reuse subexpressions across lambda invocations, so an expression referenced directly inside
    ``transform`` would be re-evaluated for every element.
    """
    bindings = struct(*(value.alias(f"v{i}") for i, value in enumerate(values)))
    return transform(
        array(bindings), lambda row: then(*(row[f"v{i}"] for i in range(len(values))))
    )[0]


def indices(count: Column) -> Column:
    """Return an array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def windows(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements in the array ``items``."""
    return let(
        items,
        then=lambda items: transform(
            indices(size(items) - (width - 1)),
            lambda start: combine(
                items[start], *(items[start + offset] for offset in range(1, width))
            ),
        ),
    )


def phrase(*parts: Column) -> Column:
    """Join ``parts`` with single spaces."""
    return concat_ws(" ", *parts)


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan: O(n log n), versus O(n^2) for repeated appends."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    strides = expr(f"array({', '.join(str(1 << bit) for bit in range(31))})")
    return let(
        values,
        then=lambda arr: aggregate(
            F.filter(strides, lambda step: step < size(arr)), arr, scan_step
        ),
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns inside ``select``, evaluating it once even if a later filter reads its fields."""
    return inline(array(struct_col))
