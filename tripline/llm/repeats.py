"""Group identical text fragments across a corpus for the operators that remove repeated passages.

``find_runs`` groups records (see ``runs``) by key to find matching runs, then groups the matches by document.
A corpus has up to one record per word, so records are shuffled as packed binary blocks, which is far cheaper than rows.

Hot keys are combined map-side, like a partial aggregate: each task resolves what it can locally and forwards only
the records from each key's earliest documents. The reduce task does the same incrementally as it reads.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tripline.llm import arrays
from tripline.llm.arrays import TextChunk
from tripline.llm.columns import text_or_empty
from tripline.llm.runs import (
    RUN_DTYPE,
    SPANS_SCHEMA,
    merge_runs,
    span_totals,
    spans_column,
)
from tripline.llm.steps import store_with_metric

BUCKET_BYTES = 16 << 20
_BLOCK_SCHEMA = "bucket long, settled boolean, block binary"


@dataclass(frozen=True)
class SearchSpec:
    """The record dtype and callbacks that define a ``find_runs`` search.

    ``settle`` takes any subset of the records and returns the confirmed matches and the pending records, which must
    still be compared with others that share their key. ``spread`` may transform pending records before the shuffle,
    producing any number of (matched, pending) pairs. ``finish`` may select additional runs from the records that are
    still pending once all records for each key have been compared.
    """

    record: np.dtype
    records_of: Callable[[TextChunk], np.ndarray]
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    spread: Callable[[np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]] = (
        lambda records: [(records[:0], records)]
    )
    finish: Callable[[np.ndarray], Iterable[np.ndarray]] = lambda records: ()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` (a hash of the text) and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        F.hash(text_or_empty()).alias("variant"),
        text_or_empty().alias("text"),
    )


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which is used to choose the number of buckets."""
    return texts.select(F.sum(octet_length("text"))).first()[0] or 0


def find_runs(
    texts: DataFrame, spec: SearchSpec, expected_records: float
) -> tuple[DataFrame, int]:
    """Return the sorted, merged ``runs`` matching ``spec`` per ``doc_id`` and ``variant``, and their total length.

    Texts with a null id are ignored. ``expected_records`` only affects partitioning.
    """
    num_buckets = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(expected_records * spec.record.itemsize / BUCKET_BYTES),
    )

    def bucket_by_document(records: np.ndarray) -> pa.RecordBatch:
        runs = merge_runs(records)
        return _serialize_blocks(
            runs,
            arrays.mix64(runs["doc_id"].view(np.uint64)) % num_buckets,
            settled=True,
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(
            map(spec.records_of, arrays.iter_text_chunks(batches))
        ):
            matched, pending = spec.settle(records)
            yield bucket_by_document(matched)
            for matched, outgoing in spec.spread(pending):
                yield bucket_by_document(matched)
                yield _serialize_blocks(
                    outgoing, outgoing["key"] % num_buckets, settled=False
                )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, max_buffer_bytes = [np.empty(0, spec.record)], 2 * BUCKET_BYTES
        for batch in batches:
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            yield batch.filter(settled)
            buffer.append(
                _deserialize_blocks(batch["block"].filter(~settled), spec.record)
            )
            if sum(part.nbytes for part in buffer) > max_buffer_bytes:
                matched, *buffer = spec.settle(np.concatenate(buffer))
                max_buffer_bytes = max(max_buffer_bytes, 2 * buffer[0].nbytes)
                yield bucket_by_document(matched)
        matched, pending = spec.settle(np.concatenate(buffer))
        yield from map(bucket_by_document, (matched, *spec.finish(pending)))

    # A task's output depends on which rows are batched together, so sort them to keep task retries deterministic.
    sorted_texts = texts.filter(col("doc_id").isNotNull()).sortWithinPartitions(
        *texts.columns
    )
    matched_blocks = (
        sorted_texts.mapInArrow(map_partition, _BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _BLOCK_SCHEMA)
    )
    doc_runs = matched_blocks.groupBy("bucket").applyInArrow(
        _merge_runs_by_document,
        f"doc_id long, variant int, runs {SPANS_SCHEMA}, n long",
    )
    doc_runs, total_length = store_with_metric(doc_runs, F.sum("n"))
    return doc_runs, total_length or 0


def with_runs(
    texts: DataFrame, doc_runs: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join the ``runs`` column of ``doc_runs`` onto ``texts``, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(
        doc_runs.select(*join_keys, "runs").hint("shuffle_hash"), join_keys, how
    )


def _coalesce_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays until they reach ``BUCKET_BYTES``, to produce fewer, larger blocks."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += part.nbytes
        if buffered_bytes >= BUCKET_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _serialize_blocks(
    records: np.ndarray, bucket: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize records into one block per bucket, transposing their bytes for better compression."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = arrays.group_bounds(bucket[order])
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    blocks = pa.array(
        [byte_matrix[start:end].T.tobytes() for start, end in zip(bounds, bounds[1:])],
        pa.binary(),
    )
    bucket_ids = bucket[order[bounds[:-1]]].astype(np.int64)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "settled": np.full(len(blocks), settled),
            "block": blocks,
        }
    )


def _deserialize_blocks(blocks: pa.Array, dtype: np.dtype) -> np.ndarray:
    data, bounds = arrays.flatten_bytes(blocks)
    byte_matrix = np.empty((len(data) // dtype.itemsize, dtype.itemsize), np.uint8)
    for start, end in zip(bounds, bounds[1:]):
        byte_matrix[start // dtype.itemsize : end // dtype.itemsize] = (
            data[start:end].reshape(dtype.itemsize, -1).T
        )
    return byte_matrix.view(dtype).ravel()


def _merge_runs_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    runs = np.empty(0, RUN_DTYPE)
    for new_runs in _coalesce_arrays(
        _deserialize_blocks(batch["block"], RUN_DTYPE) for batch in batches
    ):
        runs = merge_runs(np.concatenate([runs, new_runs]))
    bounds = arrays.group_bounds(runs["doc_id"], runs["variant"])
    spans = (
        arrays.parent_indices(np.diff(bounds)),
        runs["start"],
        runs["start"] + runs["length"],
        len(bounds) - 1,
    )
    doc_keys = {name: runs[name][bounds[:-1]] for name in ("doc_id", "variant")}
    yield pa.record_batch(
        {**doc_keys, "runs": spans_column(*spans), "n": span_totals(*spans)}
    )
