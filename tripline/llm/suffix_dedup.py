"""Removes byte sequences that duplicate an earlier document, using longest-previous-factor arrays.

The *longest previous factor* (LPF) of a suffix is its longest prefix that also occurs in an earlier document. In
suffix order, that prefix is shared with the nearest preceding or following suffix from such a document (Crochemore
and Ilie, "Computing Longest Previous Factor in Linear Time and Applications", 2008). A window is a duplicate if its
LPF is at least the window length.

No task holds the suffix array of the whole corpus. Suffixes that start with the same window have the same *anchor*
(minimizer), the substring of that window with the smallest hash, so the array is partitioned by anchor:

1. Only the anchors are shuffled, to find the text segments whose anchors also occur in another document.
2. Those segments are split into *fragments*, consecutive suffixes that share an anchor, and shuffled with their
   bytes. Identical fragments are deduplicated along the way, as all but the earliest are duplicates in full.
3. Each task sorts the suffixes of its fragments and computes their longest common prefix (LCP) and LPF arrays.

Hashes are only used for partitioning and grouping. Every removal is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripline.llm import arrays
from tripline.llm.arrays import TextChunk
from tripline.llm.repeats import (
    SearchSpec,
    find_runs,
    count_text_bytes,
    select_texts,
    with_runs,
)
from tripline.llm.runs import (
    RECORD_DTYPE,
    RUN_DTYPE,
    SPANS_SCHEMA,
    covered_spans,
    in_several_documents,
    find_duplicate_records,
    build_run_records,
    extract_runs,
    span_totals,
    spans_column,
    remove_spans,
)
from tripline.llm.steps import store
from tripline.session import release

# Approximate number of suffixes sorted per batch.
MAX_SUFFIXES_PER_SORT = 200_000
_MAX_SLOTS = 1 << 24


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, sort_suffixes: int = MAX_SUFFIXES_PER_SORT
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive UTF-8 bytes that also occurs in a document with a smaller id.

    Windows are matched against the original input and never span documents, so the first document keeps a passage
    and duplicates within a document are retained. ``sort_suffixes`` limits sort memory without affecting the result.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining bytes; a removal may split a character),
    ``n_bytes``, ``n_removed`` and ``spans``, the maximal removed byte ranges (end-exclusive).

    Null text is treated as empty, and text shorter than the window is unchanged. Rows that share an id are processed
    independently and are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if window < 14:
        raise ValueError("The window needs 14 bytes or more.")
    # Longer anchors produce fewer chance matches, while shorter ones cover more suffixes each.
    shape = _Shape(window, anchor=window * 4 // 7)
    texts = select_texts(docs)

    candidate_runs, suffix_count = find_runs(
        texts.drop("variant"),
        SearchSpec(RECORD_DTYPE, shape.anchors, in_several_documents),
        count_text_bytes(texts) * shape.density,
    )
    segments = store(
        with_runs(texts, candidate_runs, ["doc_id"]).mapInArrow(
            shape.stretches,
            "least_anchor long, doc_id long, variant int, offset int, text binary",
        )
    )
    spec = SearchSpec(
        shape.fragment,
        shape.fragments,
        shape.merge_equal,
        partial(
            shape.spread,
            crowded=_find_skewed_anchors(segments, shape, suffix_count, sort_suffixes),
        ),
        partial(shape.with_previous_factors, sort_suffixes=sort_suffixes),
    )
    # Duplicate and near-duplicate segments usually share a minimum anchor. Co-locate them for map-side deduplication.
    duplicate_runs, _ = find_runs(
        segments.repartitionByRange("least_anchor", "doc_id"),
        spec,
        suffix_count * shape.density,
    )
    release(candidate_runs, segments)
    return with_runs(texts, duplicate_runs, ["doc_id", "variant"], "left").mapInArrow(
        shape.cut,
        f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SPANS_SCHEMA}",
    )


def longest_previous_factors(
    doc_ids: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Compute the LPF array of sorted suffixes given their ``doc_ids``. Lengths below ``min_length`` are set to 0.

    ``lcp[i]`` is the length of the longest common prefix of suffixes i and i + 1.
    """
    previous_lcp = _lcp_with_previous_smaller(doc_ids, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(doc_ids[::-1], lcp[::-1], min_length)[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _lcp_with_previous_smaller(
    doc_ids: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Use pointer jumping to find each suffix's LCP with the nearest preceding suffix with a smaller document id."""
    pointers = np.arange(-1, len(doc_ids) - 1)
    prefix_lengths = np.append(0, lcp)
    active = np.flatnonzero(prefix_lengths >= min_length)
    while len(active := active[doc_ids[pointers[active]] >= doc_ids[active]]):
        prev = pointers[active]
        prefix_lengths[active], pointers[active] = (
            np.minimum(prefix_lengths[active], prefix_lengths[prev]),
            pointers[prev],
        )
        active = active[prefix_lengths[active] >= min_length]
    return np.where(prefix_lengths >= min_length, prefix_lengths, 0)


@dataclass(frozen=True)
class _SkewedAnchorBitmap:
    """A bitmap marking the anchor hash slots that have too many suffixes for a single sort."""

    slots: int
    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys % self.slots
        return self.bits[slot >> 3] >> (slot & 7) & 1 == 1


def _find_skewed_anchors(
    segments: DataFrame, shape: "_Shape", suffix_count: int, sort_suffixes: int
) -> _SkewedAnchorBitmap:
    num_slots = min(10 * suffix_count // sort_suffixes + 1, _MAX_SLOTS)

    def emit_suffix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            _, lengths, keys = shape.anchor_runs(chunk.data, chunk.bounds)
            yield pa.record_batch(
                {"slot": (keys % num_slots).astype(np.int32), "n": lengths}
            )

    totals = (
        segments.select("text")
        .mapInArrow(emit_suffix_counts, "slot int, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    is_skewed = np.zeros(num_slots, bool)
    is_skewed[
        totals.filter(col("n") > suffix_count / num_slots + sort_suffixes)
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return _SkewedAnchorBitmap(num_slots, np.packbits(is_skewed, bitorder="little"))


@dataclass(frozen=True)
class _Shape:
    """Executor-side deduplication steps for the given window and anchor lengths, in bytes."""

    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """The number of windows that contain a given anchor."""
        return self.window - self.anchor + 1

    @property
    def density(self) -> float:
        """The expected number of anchors per suffix."""
        return 2 / (self.reach + 1)

    @property
    def width(self) -> int:
        """The maximum fragment length in bytes."""
        return self.reach + self.window - 1

    @property
    def fragment(self) -> np.dtype:
        return np.dtype([*RECORD_DTYPE.descr, ("text", f"S{self.width}")])

    def anchor_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and anchor hash of each run of windows sharing an anchor in concatenated texts."""
        hashes = arrays.sliding_reduce(
            arrays.mix64(arrays.uint64_windows(data).copy()),
            self.anchor,
            arrays.chained,
            8,
        )
        min_hashes = arrays.sliding_reduce(hashes, self.reach, np.minimum)
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[offsets] = is_boundary[start_limits] = True
        run_bounds = np.flatnonzero(is_boundary)
        is_valid = (
            run_bounds[:-1]
            < start_limits[np.searchsorted(offsets, run_bounds[:-1], "right") - 1]
        )
        starts = run_bounds[:-1][is_valid]
        return starts, np.diff(run_bounds)[is_valid], min_hashes[starts]

    def anchors(self, chunk: TextChunk) -> np.ndarray:
        starts, lengths, keys = self.anchor_runs(chunk.data, chunk.bounds)
        records = build_run_records(chunk, chunk.bounds, starts, lengths, RECORD_DTYPE)
        records["key"] = keys
        return records

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the text segment covered by each run's windows as a separate row."""
        for chunk in arrays.iter_text_chunks(batches):
            row_idx, starts, ends = extract_runs(
                chunk, np.diff(chunk.bounds), self.window
            )
            sizes = ends - starts + self.window - 1
            data = chunk.data[
                arrays.concat_ranges(chunk.bounds[row_idx] + starts, sizes)
            ]
            offsets = arrays.lengths_to_offsets(sizes)
            run_starts, _, keys = self.anchor_runs(data, offsets)
            yield pa.record_batch(
                {
                    "least_anchor": np.minimum.reduceat(
                        keys, np.searchsorted(run_starts, offsets[:-1])
                    ).view(np.int64),
                    "doc_id": chunk.rows["doc_id"].take(row_idx),
                    "variant": chunk.rows["variant"].take(row_idx),
                    "offset": starts.astype(np.int32),
                    "text": arrays.binary_column(data, sizes),
                }
            )

    def fragments(self, chunk: TextChunk) -> np.ndarray:
        starts, lengths, keys = self.anchor_runs(chunk.data, chunk.bounds)
        # Periodic text can keep the same anchor indefinitely, so split long runs into multiple fragments.
        fragment_counts = -(-lengths // self.reach)
        run_idx = arrays.parent_indices(fragment_counts)
        shifts = arrays.concat_ranges(0, fragment_counts) * self.reach
        starts = starts[run_idx] + shifts
        lengths = np.minimum(lengths[run_idx] - shifts, self.reach)
        records = build_run_records(chunk, chunk.bounds, starts, lengths, self.fragment)
        records["key"] = keys[run_idx]
        records["text"] = self._padded(chunk.data, starts, lengths + self.window - 1)
        return records

    def merge_equal(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split ``fragments`` into exact duplicates of earlier fragments and the remainder."""
        starts = np.arange(len(fragments)) * self.width
        ends = starts + fragments["length"] + self.window - 1
        hashes = arrays.span_hashes(_as_byte_array(fragments["text"]), starts, ends)
        return find_duplicate_records(fragments, hashes, "length", "text")

    def spread(
        self, fragments: np.ndarray, crowded: _SkewedAnchorBitmap
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split fragments with skewed anchors into individual suffixes, in bounded batches.

        A phrase that appears in many documents with different contexts would overload one task. Its suffixes are
        instead shuffled individually, keyed by the hash of the full window, which still co-locates identical windows.
        """
        is_skewed = crowded.holds(fragments["key"])
        yield fragments[:0], fragments.compress(~is_skewed)
        fragments = fragments.compress(is_skewed)
        for start, stop in arrays.iter_slices(
            arrays.lengths_to_offsets(fragments["length"]), MAX_SUFFIXES_PER_SORT
        ):
            suffixes, suffix_starts = self._suffixes(fragments[start:stop])
            data = _as_byte_array(fragments["text"][start:stop])
            suffixes["key"] = arrays.span_hashes(
                data, suffix_starts, suffix_starts + self.window
            )
            suffixes["text"] = self._padded(
                data, suffix_starts, np.full(len(suffix_starts), self.window)
            )
            yield self.merge_equal(suffixes)

    def with_previous_factors(
        self, fragments: np.ndarray, sort_suffixes: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes of ``fragments`` whose longest previous factor is at least the window length."""
        order = np.argsort(fragments["key"])
        bounds = arrays.group_bounds(fragments["key"][order])
        doc_ids = fragments["doc_id"][order]
        has_multiple_docs = np.minimum.reduceat(
            doc_ids, bounds[:-1]
        ) < np.maximum.reduceat(doc_ids, bounds[:-1])
        fragments = fragments.take(order[np.repeat(has_multiple_docs, np.diff(bounds))])
        bounds = arrays.group_bounds(fragments["key"])
        for start, stop in arrays.iter_slices(
            arrays.lengths_to_offsets(fragments["length"])[bounds], sort_suffixes
        ):
            batch = fragments[bounds[start] : bounds[stop]]
            suffixes, suffix_starts = self._suffixes(batch)
            sizes = (
                np.repeat(batch["length"], batch["length"])
                - suffix_starts % self.width
                + self.window
                - 1
            )
            texts = self._padded(_as_byte_array(batch["text"]), suffix_starts, sizes)
            suffix_array = np.argsort(texts, kind="stable")
            byte_matrix = _as_byte_array(texts[suffix_array]).reshape(-1, self.width)
            sizes = sizes[suffix_array]
            mismatches = byte_matrix[1:] != byte_matrix[:-1]
            lcp = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), self.width
            )
            lcp = np.minimum(lcp, np.minimum(sizes[1:], sizes[:-1]))
            lpf = longest_previous_factors(
                suffixes["doc_id"][suffix_array], lcp, self.window
            )
            yield suffixes.take(suffix_array[lpf >= self.window])[
                list(RUN_DTYPE.names)
            ].astype(RUN_DTYPE)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            row_idx, starts, ends = covered_spans(
                chunk, np.diff(chunk.bounds), self.window
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk.rows["doc_id"],
                    "kept": remove_spans(
                        chunk,
                        row_idx,
                        chunk.bounds[row_idx] + starts,
                        chunk.bounds[row_idx] + ends,
                    ),
                    "n_bytes": np.diff(chunk.bounds),
                    "n_removed": span_totals(
                        row_idx, starts, ends, chunk.rows.num_rows
                    ),
                    "spans": spans_column(row_idx, starts, ends, chunk.rows.num_rows),
                }
            )

    def _suffixes(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one record per suffix, and each suffix's start offset in the concatenated fragment texts."""
        fragment_idx = arrays.parent_indices(fragments["length"])
        shifts = arrays.concat_ranges(0, fragments["length"])
        suffixes = fragments.take(fragment_idx)
        suffixes["start"] += shifts
        suffixes["length"] = 1
        return suffixes, fragment_idx * self.width + shifts

    def _padded(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return spans of ``data`` as zero-padded, fixed-width byte strings."""
        byte_matrix = sliding_window_view(
            np.concatenate([data, np.zeros(self.width, np.uint8)]), self.width
        )[starts]
        byte_matrix *= np.tri(self.width + 1, self.width, -1, np.uint8)[sizes]
        return byte_matrix.view(f"S{self.width}").ravel()


def _as_byte_array(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(np.uint8)
