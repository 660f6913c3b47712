"""Training utilities shared by both classifiers: bounded sampling and regularized logistic regression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tripline.llm.columns import text_or_empty

MAX_TRAINING_ROWS = 20_000
_MAX_STEPS = 1000
_TOLERANCE = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``width`` columns."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_rows`` labelled documents with the lowest id hashes.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids are resolved by taking the maximum label and
    text. The sample is deterministic regardless of how the inputs are partitioned.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    sample_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample_labels = sample_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_labels), "doc_id"
    )
    num_partitions = min(docs.sparkSession.sparkContext.defaultParallelism, 16)
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartition(num_partitions)
    )


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by accelerated proximal gradient descent and return its weights and intercept.

    Minimizes the summed log loss plus the L1 and L2 penalties, weighting row i by ``sample_weights[i]``. If either
    class is missing, all weights are 0 and the intercept is the log-odds of label 1 with add-one smoothing.
    """
    n_positive = (labels * sample_weights).sum()
    n_examples = sample_weights.sum()
    weights = np.append(
        np.zeros(features.width),
        np.log((n_positive + 1) / (n_examples - n_positive + 1)),
    )
    if n_positive in (0, n_examples):
        return weights[:-1], float(weights[-1])
    row_idx = np.append(features.row, np.arange(len(labels)))
    col_idx = np.append(features.column, np.full(len(labels), features.width))
    values = np.append(features.value, np.ones(len(labels)))

    def matvec(vector: np.ndarray, entries: np.ndarray = values) -> np.ndarray:
        return np.bincount(row_idx, entries * vector[col_idx], len(labels))

    def rmatvec(vector: np.ndarray, entries: np.ndarray = values) -> np.ndarray:
        return np.bincount(col_idx, entries * vector[row_idx], len(weights))

    # The row sums of |X|'|X| / 4 bound the curvature of the loss, which gives a safe step size for each weight.
    step_sizes = 4 / np.maximum(
        rmatvec(
            sample_weights * matvec(np.ones(len(weights)), abs(values)), abs(values)
        ),
        1e-12,
    )
    prox_steps = np.append(step_sizes[:-1], 0.0)
    lookahead = weights
    for iteration in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(matvec(lookahead) / 2)) / 2
        updated = lookahead - step_sizes * rmatvec(
            sample_weights * (probabilities - labels)
        )
        updated = (
            np.sign(updated)
            * np.maximum(abs(updated) - prox_steps * lasso, 0)
            / (1 + prox_steps * ridge)
        )
        delta, weights = updated - weights, updated
        if iteration > 10 and abs(delta).max() < _TOLERANCE:
            break
        lookahead = weights + iteration / (iteration + 3) * delta
    return weights[:-1], float(weights[-1])
