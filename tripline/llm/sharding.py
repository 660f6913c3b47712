"""Partition documents into size-bounded shards using extendible hashing.

A *bucket* holds the documents whose hash starts with its prefix. Only buckets over the byte limit are split, on the
next bit, until every bucket fits (Fagin et al., "Extendible Hashing", 1979). A *directory* maps the leading hash bits
to buckets, and several entries may point to one shallow bucket. When a corpus grows, the shards that still fit keep
their names and documents, and each oversized shard splits into its own children.

A bucket's number is its prefix with a leading 1 bit, so the root is 1 and the children of n are 2n and 2n + 1. The
directory is multi-level. The first level's depth is estimated from the corpus size, and only entries that are still
oversized get another level, so a few outlier documents cannot repeatedly double the directory size. Building it reads
only a hash and a size per document. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from tripline.frames import union_by_name
from tripline.llm.columns import text_or_empty
from tripline.llm.numbering import with_group_row_number
from tripline.llm.steps import broadcast_if_small, store, store_with_metric
from tripline.operators.joins import lookup_join
from tripline.session import release

SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_FURTHER_BITS = 12
_ADDED_COLUMNS = ("n_bytes", "depth", "shard")


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size), ``depth`` (bucket depth) and ``shard`` columns to ``docs``.

    A shard's name is ``h`` followed by its prefix, such as ``h0110``, and its texts total at most ``max_bytes``. The
    hash covers both id and text, so duplicate texts and large sources do not cause skew. Rows with the same id and
    text cannot be split by hash: if they overflow a bucket they go into numbered overflow pages, such as ``h0110-2``.
    A shard exceeds the limit only if a single text does, in which case it contains only that text.

    Null ids are hashed like any other value, and null texts count as 0 bytes. Existing columns with the same names as
    the added ones are replaced. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    address = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS) + (
        1 << _HASH_BITS
    )
    text_bytes = octet_length(text_or_empty()).cast("long")
    df = docs.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("document"),
        address.alias("address"),
        text_bytes.alias("n_bytes"),
    )
    df, overflow_count = _with_buckets(df, max_bytes)

    prefix = substring(F.bin("bucket.number"), 2, _HASH_BITS)
    df = df.withColumns({"depth": length(prefix), "shard": concat(lit("h"), prefix)})
    if overflow_count:
        is_overflow = _overflows(col("bucket"), max_bytes)
        overflow_df = store(
            df.filter(is_overflow).withColumn("copy", monotonically_increasing_id())
        )
        page = expr(f"number DIV greatest({max_bytes} DIV n_bytes, 1)")
        numbered_df = with_group_row_number(
            overflow_df, "address", col("bucket.n_docs"), ["copy"]
        )
        df = union_by_name(
            [
                df.filter(~is_overflow),
                numbered_df.withColumn("shard", concat_ws("-", "shard", page)),
            ]
        )
    return df.select("document.*", *_ADDED_COLUMNS)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard from ``assign_shards`` as one Parquet file in ``path/shard=NAME`` and return the written data.

    ``path`` must not exist yet.
    """
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _with_buckets(df: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Add each row's ``bucket`` from the multi-level directory, and count the entries that need overflow pages."""
    sizes, total_bytes = store_with_metric(
        df.select("address", "n_bytes"), F.sum("n_bytes")
    )
    unassigned, overflow_count = sizes, 0
    df = df.withColumn("bucket", lit(None))
    min_depth = 0
    max_depth = min(
        math.ceil((total_bytes or 0) / max_bytes).bit_length() + 1, _HASH_BITS
    )
    entry_bucket = col("found")
    metrics = array(
        count("*"),
        count_if(entry_bucket.isNull()),
        count_if(_overflows(entry_bucket, max_bytes)),
    )
    while True:
        level, (num_entries, num_oversized, num_overflowing) = store_with_metric(
            _build_directory_level(unassigned, min_depth, max_depth, max_bytes), metrics
        )
        level = broadcast_if_small(level, num_entries)
        overflow_count = overflow_count + num_overflowing
        join_condition = _ancestor(col("address"), lit(max_depth)) == col("entry")
        df = (
            df.join(level, join_condition, "left")
            .withColumn("bucket", coalesce("bucket", entry_bucket))
            .drop("entry", "found")
        )
        if not num_oversized:
            release(sizes)
            return df, overflow_count
        unassigned = sizes.join(
            level.filter(entry_bucket.isNull()), join_condition, "left_semi"
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _FURTHER_BITS, _HASH_BITS)


def _build_directory_level(
    sizes: DataFrame, first: int, last: int, max_bytes: int
) -> DataFrame:
    """Map each ``entry`` of ``last`` bits to the shallowest bucket of at least ``first`` bits that needs no split.

    The bucket is returned in the ``found`` column, which is null if the entry itself must be split further.
    """
    entries = sizes.groupBy(_ancestor(col("address"), lit(last)).alias("entry")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_docs"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    ancestors = entries.withColumn("depth", explode(sequence(lit(first), lit(last))))
    ancestors = ancestors.withColumn("number", _ancestor(col("lowest"), col("depth")))
    can_be_leaf = (F.sum("n_bytes") <= max_bytes) | (
        F.min("lowest") == F.max("highest")
    )
    bucket = struct(
        "number", F.sum("n_bytes").alias("n_bytes"), F.sum("n_docs").alias("n_docs")
    )
    buckets = ancestors.groupBy("number").agg(when(can_be_leaf, bucket).alias("found"))
    return (
        lookup_join(ancestors, buckets, ["number"])
        .groupBy("entry")
        .agg(F.min("found").alias("found"))
    )


def _ancestor(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, _HASH_BITS - depth)


def _overflows(bucket: Column, max_bytes: int) -> Column:
    return (bucket["n_bytes"] > max_bytes) & (bucket["n_docs"] > 1)
