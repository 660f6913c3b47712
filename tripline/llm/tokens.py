"""Tokenizes documents and splits the token ids into pieces of bounded length."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tripline.llm import arrays
from tripline.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLAB_BYTES = 1 << 20
_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 2000
_WHITESPACE_TEST_TEXT = "It's one,  two\tand\n\n3 4 naïve words. !"


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    piece_tokens: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row's full text, append ``eos_token_id``, and split into pieces of at most ``piece_tokens``.

    ``tokenizer_file`` uses the ``tokenizers`` library format and only needs to exist on the driver. It defaults to
    ``word_bpe_49k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Null or empty text produces only ``eos_token_id``. Document ids may be null or
    duplicated; every row is encoded.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers retain broadcast values between tasks, so the word cache stored in this one is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (path.read_text(encoding="utf-8"), {})
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in arrays.iter_text_chunks(batches, _SLAB_BYTES):
            encoder = encoder or _Encoder(*broadcast_state.value)
            ids, offsets = encoder.encode(chunk.rows["text"].cast(pa.string()))
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // piece_tokens)
            row_idx = arrays.parent_indices(piece_counts)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_idx] - piece_idx * piece_tokens, piece_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk.rows["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * piece_tokens,
                    "length": lengths,
                    "ids": arrays.binary_column(ids, lengths * ids.itemsize),
                }
            )
        # An idle worker would otherwise hold its peak memory while the executor runs other tasks.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _WordTokenCache:
    """Caches words and their token ids in two fixed-size buffers, with a sorted index of word hashes.

    Only the index is copied on insert, so worker memory stays flat. The cache initially holds the empty string.
    """

    def __init__(self):
        self._text = np.empty(_CACHE_BYTES // 2, np.uint8)
        self._ids = np.empty(_CACHE_BYTES // 8, np.uint32)
        self._text_bounds, self._id_bounds = np.zeros((2, _CACHE_BYTES // 32), np.int32)
        self._hashes = np.zeros(1, np.uint32)
        self._numbers = np.zeros(1, np.int32)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache-hit mask for ``words`` and the token ids of the hits. Hash matches are verified by value."""
        count = len(self._numbers)
        entry_idx = self._numbers[
            np.minimum(np.searchsorted(self._hashes, self._hashes_of(words)), count - 1)
        ]
        cached_words = pa.StringArray.from_buffers(
            count, pa.py_buffer(self._text_bounds), pa.py_buffer(self._text)
        )
        is_cached = pc.equal(cached_words.take(entry_idx), words).to_numpy(
            zero_copy_only=False
        )
        return is_cached, pa.ListArray.from_arrays(
            self._id_bounds[: count + 1], self._ids
        ).take(entry_idx[is_cached])

    def add(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache new ``words``. Does nothing unless they all fit."""
        start = len(self._numbers)
        stop = len(self._numbers) + len(words)
        text, text_offsets = arrays.flatten_bytes(words)
        text_offsets = text_offsets + self._text_bounds[start]
        id_offsets = ids.offsets.to_numpy() + self._id_bounds[start]
        if (
            stop >= len(self._id_bounds)
            or text_offsets[-1] > len(self._text)
            or id_offsets[-1] > len(self._ids)
        ):
            return
        self._text[text_offsets[0] : text_offsets[-1]] = text
        self._ids[id_offsets[0] : id_offsets[-1]] = ids.flatten().to_numpy()
        self._text_bounds[start : stop + 1], self._id_bounds[start : stop + 1] = (
            text_offsets,
            id_offsets,
        )
        hashes = self._hashes_of(words)
        order = np.argsort(hashes)
        insert_idx = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_idx, hashes[order])
        self._numbers = np.insert(self._numbers, insert_idx, start + order)

    @staticmethod
    def _hashes_of(words: pa.Array) -> np.ndarray:
        text, offsets = arrays.flatten_bytes(words)
        hashes = np.zeros(len(words), np.uint32)
        is_nonempty = offsets[1:] > offsets[:-1]
        hashes[is_nonempty] = arrays.span_hashes(
            text, offsets[:-1][is_nonempty], offsets[1:][is_nonempty]
        ).astype(np.uint32)
        return hashes


class _Encoder:
    """Encodes texts in batches.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. Most words in a
    corpus repeat, so each is encoded once and stored in a bounded ``cache``. Other tokenizers encode full texts.
    """

    def __init__(self, tokenizer_json: str, cache: dict):
        if not cache:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache.update(
                tokenizer=Tokenizer.from_str(tokenizer_json), known=_WordTokenCache()
            )
        self._tokenizer = cache["tokenizer"]
        self._known = cache["known"]
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._each(pa.array(texts)).flatten()
            for texts in ([_WHITESPACE_TEST_TEXT], _WHITESPACE_TEST_TEXT.split())
        )
        self._by_word = full_text_ids.equals(per_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self._by_word:
            encoded = self._each(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        is_cached, cached_ids = self._known.find(dict_array.dictionary)
        new_words = dict_array.dictionary.filter(~is_cached)
        new_ids = self._each(new_words)
        self._known.add(new_words, new_ids)
        lookup_idx = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        encoded = pa.concat_arrays([cached_ids, new_ids]).take(
            lookup_idx[dict_array.indices.to_numpy()]
        )
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _each(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded_batches)
