"""Joins for large inputs that may have skewed keys and a low match rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

# Number of hash slots, which caps the broadcast size in ``prefilter_by_keys``.
_SLOTS = 1 << 20


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if it is small enough; otherwise AQE splits skewed partitions at run time. Skew join
    optimization only applies when both inputs are freshly shuffled and no downstream operator relies on the output
    partitioning, which an adjacent aggregation on the same keys prevents. An extra derived join key ensures both.
    """
    key_hash = expr(f"hash(CAST(`{keys[0]}` AS STRING)) AS _key_hash")
    return (
        df.select("*", key_hash)
        .join(table.select("*", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``table``, plus some false positives, without shuffling ``df``.

    Keys must have the same types on both sides. They are hashed into a fixed number of slots, and only the slot ids
    occupied by ``table`` are broadcast. A very large table raises the false positive rate, but memory stays bounded.
    """
    slot = pmod(xxhash64(*keys), lit(_SLOTS))
    occupied_slots = table.select(slot.alias("_slot")).distinct()
    return df.join(broadcast(occupied_slots), slot == col("_slot"), "left_semi")
