"""Array helpers for runs of sliding windows, used within the tasks of the passage-removal operators.

A *run* is a range of consecutive window start positions in one document. A *record* is a run with a ``key``, the hash
of content shared by all its windows. A *span* is the text covered by the windows of adjacent or overlapping runs.
"""

import numpy as np
import pyarrow as pa

from tripline.llm import arrays
from tripline.llm.arrays import TextChunk

# ``variant`` distinguishes different texts that share a ``doc_id``.
RUN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("length", "<i4")]
)
RECORD_DTYPE = np.dtype([*RUN_DTYPE.descr, ("key", "<u8")])
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def build_run_records(
    chunk: TextChunk,
    bounds: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    dtype: np.dtype,
) -> np.ndarray:
    """Build records from runs with chunk-relative ``starts``, where ``bounds`` holds the text boundaries.

    ``variant`` and ``offset`` (a text's start position in its document) default to 0 if the chunk lacks those columns.
    """
    row_idx = np.searchsorted(bounds, starts, "right") - 1

    def column_or_zero(name: str) -> np.ndarray | int:
        return (
            chunk.rows[name].to_numpy()[row_idx]
            if name in chunk.rows.column_names
            else 0
        )

    records = np.zeros(len(starts), dtype)
    records["doc_id"], records["variant"] = column_or_zero("doc_id"), column_or_zero(
        "variant"
    )
    records["start"], records["length"] = (
        starts - bounds[row_idx] + column_or_zero("offset"),
        lengths,
    )
    return records


def in_several_documents(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records whose key occurs in multiple documents, and the records to forward for further comparison.

    All unmatched records are forwarded. A shared key is represented by one record from each of two documents.
    """
    order = np.argsort(records["key"])
    bounds = arrays.group_bounds(records["key"][order])
    doc_ids = records["doc_id"][order]
    group_sizes = np.diff(bounds)
    is_other_doc = doc_ids != np.repeat(doc_ids[bounds[:-1]], group_sizes)
    other_doc_idx = np.maximum.reduceat(
        np.where(is_other_doc, np.arange(len(doc_ids)), 0), bounds[:-1]
    )
    is_shared = np.empty(len(doc_ids), bool)
    is_shared[order] = np.repeat(other_doc_idx > 0, group_sizes)
    should_forward = ~is_shared
    should_forward[order[bounds[:-1]]] = should_forward[order[other_doc_idx]] = True
    return records.compress(is_shared), records.compress(should_forward)


def find_duplicate_records(
    records: np.ndarray, digest: np.ndarray, *content_fields: str
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``records`` into duplicates and remaining records.

    A record is a duplicate if a document with a smaller id has the same ``digest`` and ``content_fields`` values.
    """
    order = np.argsort(digest)
    bounds = arrays.group_bounds(
        digest[order], *(records[name][order] for name in content_fields)
    )
    if len(bounds) > len(arrays.group_bounds(digest[order])):
        # Hash collision: sort by content as well, so that all duplicates are adjacent.
        order = np.lexsort([*(records[name] for name in content_fields), digest])
        bounds = arrays.group_bounds(
            digest[order], *(records[name][order] for name in content_fields)
        )
    doc_ids = records["doc_id"][order]
    is_duplicate = np.empty(len(doc_ids), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
    )
    return records.compress(is_duplicate), records.compress(~is_duplicate)


def merge_runs(records: np.ndarray) -> np.ndarray:
    """Sort the runs in ``records`` and merge those that overlap or are adjacent."""
    order = np.lexsort([records[name] for name in ("start", "variant", "doc_id")])
    doc_ids, variants, starts, lengths = (
        records[name][order] for name in RUN_DTYPE.names
    )
    # Offset each document into its own 32-bit range, so that one running maximum works across all documents.
    starts = starts + (
        arrays.parent_indices(np.diff(arrays.group_bounds(doc_ids, variants))) << 32
    )
    max_ends = np.maximum.accumulate(starts + lengths)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    runs = np.empty(len(first), RUN_DTYPE)
    runs["doc_id"], runs["variant"] = doc_ids[first], variants[first]
    runs["start"], runs["length"] = (
        starts[first] & 0xFFFFFFFF,
        max_ends[last] - starts[first],
    )
    return runs


def extract_runs(
    chunk: TextChunk, text_lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of the chunk's ``runs``, clipped so that every window fits in its text."""
    runs, row_idx = arrays.flatten_lists(chunk.rows["runs"])
    starts = runs.field("start").to_numpy().astype(np.int64)
    ends = np.minimum(runs.field("end").to_numpy(), text_lengths[row_idx] - width + 1)
    is_nonempty = starts < ends
    return row_idx[is_nonempty], starts[is_nonempty], ends[is_nonempty]


def covered_spans(
    chunk: TextChunk, text_lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of the maximal spans covered by the windows of the chunk's ``runs``."""
    row_idx, starts, ends = extract_runs(chunk, text_lengths, width)
    ends = ends + width - 1
    is_boundary = np.ones(len(row_idx) + 1, bool)
    is_boundary[1:-1] = (row_idx[1:] != row_idx[:-1]) | (starts[1:] > ends[:-1])
    return row_idx[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def spans_column(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an Arrow column with a list of spans for each row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return arrays.list_column(spans, np.bincount(row_idx, minlength=num_rows))


def span_totals(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the total span length for each row."""
    return np.bincount(row_idx, ends - starts, num_rows).astype(np.int64)


def remove_spans(
    chunk: TextChunk, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the chunk's texts as bytes with the spans removed. Spans must be sorted, disjoint and chunk-relative."""
    gaps = zip([0, *ends], [*starts, len(chunk.data)])
    remaining_bytes = np.concatenate([chunk.data[start:end] for start, end in gaps])
    return arrays.binary_column(
        remaining_bytes,
        np.diff(chunk.bounds) - span_totals(row_idx, starts, ends, chunk.rows.num_rows),
    )
