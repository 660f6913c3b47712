"""A toxicity classifier on character n-grams scaled by their naive Bayes log-count ratios.

An n-gram's feature value is 0 if it is absent, and otherwise the log ratio of its frequency in toxic and non-toxic
texts. A linear classifier on these features outperforms both naive Bayes and raw counts (Wang and Manning,
"Baselines and Bigrams", 2012). Character n-grams need no tokenizer and are robust to inflections and compounds.

N-grams are mapped to slots by feature hashing. Spark counts the slots per label, and the most discriminative become
the features. Features record presence only, so an insult has the same weight in a long text as in a short one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    lit,
    make_valid_utf8,
)

from tripline.llm import arrays
from tripline.llm.arrays import TextChunk
from tripline.llm.columns import text_or_empty
from tripline.llm.steps import store_with_metric
from tripline.llm.training import (
    MAX_TRAINING_ROWS,
    SparseMatrix,
    fit_logistic,
    sample_training_data,
)
from tripline.session import release

_SLOT_BITS = 22
_COUNT_BLOCKS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
_MIN_G_STATISTIC = 10.83
_SMOOTHING = 2.0
# Normalize ASCII punctuation and whitespace to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model, holding the n-gram ``lengths`` and each feature's hash slot, log-count ratio and weight."""

    lengths: range
    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row's full text, without a shuffle.

        Null text is treated as empty and scores the same as any text with no matching features.
        """

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scaled_weights = self.ratios * self.weights
            for chunk, row_idx, feature_idx in _extract_features(
                batches, self.slots, self.lengths
            ):
                logits = self.intercept + np.bincount(
                    row_idx, scaled_weights[feature_idx], chunk.rows.num_rows
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk.rows["doc_id"],
                        "score": (1 + np.tanh(logits / 2)) / 2,
                    }
                )

        texts = docs.select(col("doc_id").cast("long"), _pad_text())
        return texts.mapInArrow(score_partition, "doc_id long, score double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lengths: range = range(3, 9),
    max_features: int = 8192,
    ridge: float = 1.0,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_cells: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that have ``labels`` (``doc_id``, and ``label`` 0 or 1).

    Uses at most ``max_training_rows`` labelled documents, selected by ``sample_training_data``. Their feature indices
    are collected to the driver, but their texts are not. Features are selected by descending G-statistic, up to
    ``max_features`` features or ``max_training_cells`` occurrences in the sample. If either class is missing, the
    model has no features, and with no examples at all it scores 0.5.
    """
    sample = sample_training_data(docs, labels, max_training_rows).select(
        "doc_id", "label", _pad_text()
    )
    sample, class_sizes = store_with_metric(
        sample, array(count_if(col("label") == 0), count_if(col("label") == 1))
    )
    slots, ratios = _select_features(
        sample,
        np.array(class_sizes)[:, None],
        lengths,
        max_features,
        max_training_cells,
    )

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, row_idx, feature_idx in _extract_features(batches, slots, lengths):
            features = arrays.list_column(
                feature_idx.astype(np.int32),
                np.bincount(row_idx, minlength=chunk.rows.num_rows),
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk.rows["doc_id"],
                    "label": chunk.rows["label"],
                    "features": features,
                }
            )

    id_type = sample.schema["doc_id"].dataType.simpleString()
    table = (
        sample.mapInArrow(
            featurize_partition, f"doc_id {id_type}, label int, features array<int>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    release(sample)
    col_idx, row_idx = arrays.flatten_lists(table["features"].combine_chunks())
    matrix = SparseMatrix(
        row_idx, col_idx.to_numpy(), ratios[col_idx.to_numpy()], len(slots)
    )
    weights, intercept = fit_logistic(
        matrix, table["label"].to_numpy(), np.ones(len(table)), ridge=ridge
    )
    return ToxicityModel(lengths, slots, ratios, weights, intercept)


def _pad_text() -> Column:
    """Pad the text with spaces so that its first and last words have the same boundaries as other words."""
    return concat(lit(" "), make_valid_utf8(text_or_empty()), lit(" ")).alias("text")


def _hash_ngrams(
    chunk: TextChunk, lengths: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the hash slot and row index of the n-gram starting at every character.

    N-grams that would run past the end of their text are assigned a sentinel slot after the regular slots.
    """
    lowercased = pc.utf8_lower(chunk.rows["text"])
    char_counts = pc.utf8_length(lowercased).to_numpy()
    normalized = (
        _BYTE_NORMALIZATION_TABLE[arrays.flatten_bytes(lowercased)[0]]
        .tobytes()
        .decode()
    )
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    row_idx = arrays.parent_indices(char_counts)
    ends = arrays.lengths_to_offsets(char_counts)[1:]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, lengths[-1] + 1):
        hashes = hashes[:-1]
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in lengths:
            slots = hashes >> (32 - _SLOT_BITS)
            invalid_starts = (ends[:, None] - np.arange(1, length)).ravel()
            slots[
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(slots))]
            ] = (1 << _SLOT_BITS)
            yield slots, row_idx[: len(slots)]


def _extract_features(
    batches: Iterator[pa.RecordBatch], slots: np.ndarray, lengths: range
) -> Iterator[tuple[TextChunk, np.ndarray, np.ndarray]]:
    """Yield each chunk with its distinct (row index, feature index) pairs. Feature indices refer to ``slots``."""
    is_feature = np.zeros((1 << _SLOT_BITS) + 1, bool)
    is_feature[slots] = True
    for chunk in arrays.iter_text_chunks(batches):
        packed_pairs = []
        for ngram_slots, row_idx in _hash_ngrams(chunk, lengths):
            match_idx = np.flatnonzero(is_feature.take(ngram_slots))
            packed_pairs.append(row_idx[match_idx] << 32 | ngram_slots[match_idx])
        row_idx, ngram_slots = _distinct_pairs(packed_pairs)
        yield chunk, row_idx, np.searchsorted(slots, ngram_slots)


def _distinct_pairs(packed_pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sorted_pairs = np.sort(np.concatenate(packed_pairs))
    return np.divmod(sorted_pairs[arrays.group_bounds(sorted_pairs)[:-1]], 1 << 32)


def _select_features(
    sample: DataFrame,
    class_sizes: np.ndarray,
    lengths: range,
    max_features: int,
    max_cells: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots with the highest G-statistics, in slot order, and their log-count ratios."""
    if not class_sizes.all():
        return np.empty(0, np.int64), np.empty(0)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(((1 << _SLOT_BITS) + 1, 2), np.int32)
        for chunk in arrays.iter_text_chunks(batches):
            row_idx, slot = _distinct_pairs(
                [
                    row_idx << 32 | ngram_slots
                    for ngram_slots, row_idx in _hash_ngrams(chunk, lengths)
                ]
            )
            np.add.at(
                counts.ravel(),
                2 * slot + chunk.rows["label"].to_numpy()[row_idx],
                np.int32(1),
            )
        for block, block_counts in enumerate(np.split(counts[:-1], _COUNT_BLOCKS)):
            yield pa.record_batch(
                {"block": [block], "counts": [block_counts.tobytes()]}
            )

    def select_significant_slots(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            np.frombuffer(blob.as_buffer(), np.int32)
            for batch in batches
            for blob in batch["counts"]
        )
        counts = sum(partial_counts).reshape(-1, 2).T
        candidates = np.flatnonzero(counts.sum(axis=0) > 1)
        g_stats = _compute_g_statistic(counts[:, candidates], class_sizes)
        is_significant = g_stats >= _MIN_G_STATISTIC
        slot, (clean, toxic) = (
            key[0].as_py() * counts.shape[1] + candidates[is_significant],
            counts[:, candidates[is_significant]],
        )
        yield pa.record_batch(
            {
                "slot": slot,
                "evidence": g_stats[is_significant],
                "clean": clean,
                "toxic": toxic,
            }
        )

    texts = sample.select("label", "text").coalesce(_COUNT_BLOCKS)
    blocks = texts.mapInArrow(compute_partial_counts, "block long, counts binary")
    significant_slots = blocks.groupBy("block").applyInArrow(
        select_significant_slots, "slot long, evidence double, clean int, toxic int"
    )
    top_features = (
        significant_slots.orderBy(desc("evidence"), "slot")
        .limit(max_features)
        .toArrow()
    )
    counts = np.array(
        [top_features["clean"].to_numpy(), top_features["toxic"].to_numpy()]
    )
    within_limit = np.cumsum(counts.sum(axis=0)) <= max_cells
    slots = top_features["slot"].to_numpy()[within_limit]
    clean_freq, toxic_freq = (
        counts[:, within_limit] / class_sizes + _SMOOTHING / class_sizes.sum()
    )
    return np.sort(slots), np.log(toxic_freq / clean_freq)[np.argsort(slots)]


def _compute_g_statistic(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute each slot's G-statistic under the null hypothesis that its presence is independent of the label."""

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / trials)
            for count in (successes, trials - successes)
        )

    return 2 * (
        log_likelihood(counts, class_sizes).sum(axis=0)
        - log_likelihood(counts.sum(axis=0), class_sizes.sum())
    )
