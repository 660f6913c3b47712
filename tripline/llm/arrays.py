"""NumPy helpers for vectorized processing of many texts as a single byte array."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process texts in chunks of about this size to bound task memory and keep arrays in the CPU cache.
CHUNK_BYTES = 1 << 18
# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TextChunk(NamedTuple):
    """Complete ``rows`` and their concatenated text bytes. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Split batches with a non-null ``text`` column into chunks. A text over ``size`` bytes gets its own chunk."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for start, end in iter_slices(offsets, size):
            bounds = offsets[start : end + 1]
            yield TextChunk(
                batch.slice(start, end - start),
                data[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of consecutive items totalling at most ``size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary column's bytes, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the elements of a list column and their parent row indices. Null lists are treated as empty."""
    return column.flatten(), parent_indices(
        column.value_lengths().fill_null(0).to_numpy()
    )


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column by splitting ``data`` into consecutive values of the given ``lengths``."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_column(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item ``lengths`` to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each position in a flattened array, given the item ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs in which all ``columns`` are constant. The columns must have equal length."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def word_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's start and exclusive end byte, plus each text's word offsets."""
    in_word = (chunk.data != 0x20) & ((chunk.data < 0x09) | (chunk.data > 0x0D))
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[chunk.bounds] = True
    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return starts, ends, np.searchsorted(starts, chunk.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of a sequence's prefix and suffix into a hash of the whole sequence."""
    hashes = left * _GOLDEN
    hashes += right
    hashes ^= hashes >> 29
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``. Spans can have any non-zero length."""
    counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, counts) + 8 * concat_ranges(0, counts)
    remaining = (np.repeat(ends, counts) - block_starts).astype(np.uint64)
    blocks = uint64_windows(data)[block_starts] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining * _GOLDEN), lengths_to_offsets(counts)[:-1]
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    covered: int = 1,
) -> np.ndarray:
    """Reduce every sliding window of ``width`` positions in O(log width) passes.

    Each input value already aggregates ``covered`` positions. The last pass combines two halves that may overlap,
    which is safe for hashes and minima.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
