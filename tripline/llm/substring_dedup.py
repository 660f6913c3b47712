"""Removes word sequences that duplicate an earlier document, using iterative seed doubling.

Shuffling a fingerprint of every 50-word window would move several times the corpus size. Instead, each window is
first represented by a short *seed*, its minimizer: the 13-word n-gram with the smallest hash. Adjacent windows
usually share a seed, which leaves one record per twenty words. Only seeds that also occur in another document are
doubled in length within their window, and only those that still match are doubled again. The search ends when the
seeds reach the window length or no candidates remain.

Identical windows select and extend their seeds identically, so no level misses a duplicate. Full windows are
compared by 128-bit fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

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

_FULL_WINDOW_DTYPE = np.dtype([*RECORD_DTYPE.descr, ("check", "<u8")])


def remove_repeated_words(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, so the first document keeps a passage and duplicates within a document are retained. ``doublings`` affects
    performance only.

    Returns one row per input row: ``doc_id``, ``text`` (without the removed words and their trailing whitespace),
    ``n_words``, ``n_removed`` and ``spans``, the removed word index ranges (end-exclusive).

    Null text is treated as empty, and text shorter than the window is unchanged. Rows that share an id are processed
    independently and are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if window < 2 or doublings < 1:
        raise ValueError(
            "The window needs two words or more, and a seed must be doubled at least once."
        )
    seed_length = math.ceil(window / 2**doublings)
    lengths = sorted(
        {min(seed_length << level, window) for level in range(doublings + 1)}
    )
    texts = select_texts(docs)

    def search_level(
        df: DataFrame, level: int, expected_records: float
    ) -> tuple[DataFrame, int]:
        build_records = partial(
            _build_seed_records, window=window, lengths=lengths[: level + 1]
        )
        if lengths[level] == window:
            return find_runs(
                df,
                SearchSpec(_FULL_WINDOW_DTYPE, build_records, _find_duplicate_records),
                expected_records,
            )
        spec = SearchSpec(RECORD_DTYPE, build_records, in_several_documents)
        return find_runs(df.drop("variant"), spec, expected_records)

    # A word plus its separator takes at least two bytes, and a seed represents about half the windows containing it.
    matches, match_count = search_level(
        texts, 0, count_text_bytes(texts) / (window - seed_length + 2)
    )
    if match_count:
        candidate_docs = store(with_runs(texts, matches, ["doc_id"]))
        for level in range(1, len(lengths)):
            level_docs = (
                candidate_docs
                if level == 1
                else with_runs(candidate_docs.drop("runs"), matches, ["doc_id"])
            )
            previous_matches, (matches, match_count) = matches, search_level(
                level_docs, level, match_count
            )
            release(previous_matches)
            if not match_count:
                break
        release(candidate_docs)
    return with_runs(texts, matches, ["doc_id", "variant"], "left").mapInArrow(
        partial(_remove_duplicate_spans, window=window),
        f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_SCHEMA}",
    )


def _build_seed_records(slab: TextChunk, window: int, lengths: list[int]) -> np.ndarray:
    """Build seed records for the candidate windows, extending each seed through ``lengths``.

    If there is no ``runs`` column, every window is a candidate.
    """
    word_starts, word_ends, offsets = arrays.word_spans(slab)
    word_hashes = arrays.span_hashes(slab.data, word_starts, word_ends)
    word_counts = np.diff(offsets)
    if "runs" in slab.rows.column_names:
        row_idx, starts, ends = extract_runs(slab, word_counts, window)
        candidates = arrays.concat_ranges(offsets[row_idx] + starts, ends - starts)
    else:
        candidates = arrays.concat_ranges(
            offsets[:-1], np.maximum(word_counts - window + 1, 0)
        )

    hashes = arrays.sliding_reduce(word_hashes, lengths[0], arrays.chained)
    # Pack the position into the low 32 bits of each hash so that the minimum also gives the argmin.
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    pos = (
        arrays.sliding_reduce(packed, window - lengths[0] + 1, np.minimum)[candidates]
        & 0xFFFFFFFF
    ).astype(np.int64)
    for old_len, new_len in zip(lengths, lengths[1:]):
        hashes = arrays.sliding_reduce(hashes, new_len, arrays.chained, covered=old_len)
        # Extend the seed to the right if it fits in the window, otherwise to the left.
        pos = np.where(
            pos + new_len <= candidates + window,
            pos,
            np.maximum(candidates, pos + old_len - new_len),
        )

    fields = {"key": hashes[pos]}
    if lengths[-1] == window:
        fields["check"] = arrays.sliding_reduce(
            arrays.mix64(word_hashes), window, arrays.chained
        )[pos]
    run_bounds = arrays.group_bounds(
        *fields.values(), candidates - np.arange(len(candidates))
    )
    dtype = _FULL_WINDOW_DTYPE if "check" in fields else RECORD_DTYPE
    records = build_run_records(
        slab, offsets, candidates[run_bounds[:-1]], np.diff(run_bounds), dtype
    )
    for name, values in fields.items():
        records[name] = values[run_bounds[:-1]]
    return records


def _find_duplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return find_duplicate_records(records, records["key"], "check")


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_text_chunks(batches):
        word_starts, _, offsets = arrays.word_spans(chunk)
        row_idx, starts, ends = covered_spans(chunk, np.diff(offsets), window)
        next_word_starts = np.append(word_starts, len(chunk.data))[
            offsets[row_idx] + ends
        ]
        deduplicated = remove_spans(
            chunk,
            row_idx,
            word_starts[offsets[row_idx] + starts],
            np.minimum(next_word_starts, chunk.bounds[row_idx + 1]),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk.rows["doc_id"],
                "text": deduplicated.view(pa.string()),
                "n_words": np.diff(offsets),
                "n_removed": span_totals(row_idx, starts, ends, len(deduplicated)),
                "spans": spans_column(row_idx, starts, ends, len(deduplicated)),
            }
        )
