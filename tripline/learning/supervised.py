"""Shared helpers for supervised models trained on analyst reviews."""

import logging
import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, when, xxhash64

from tripline.functions.times import instant
from tripline.session import materialize_with_metric

_LOG = logging.getLogger(__name__)
_EXAMPLES_PER_TASK = 50_000


def split(time: str, test_from: datetime) -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``. A time-based split evaluates on future data, as in production."""
    return (
        when(col("label").isNull(), "unlabelled")
        .when(col(time) < instant(test_from), "train")
        .otherwise("test")
    )


def train_classifier(
    examples: DataFrame, width: int, estimator: LogisticRegression, path: str
) -> LogisticRegressionModel:
    """Fit ``estimator`` on ``label`` and ``features`` (of length ``width``) and save the model to a new ``path``.

    The returned model is reloaded from ``path``, so it matches what later jobs load and holds no training data.

    One all-zero example per class acts as a prior, so even an empty or single-class training set produces a usable
    model. Duplicate examples are merged into weighted rows and sorted deterministically, so the same reviews
    produce the same model regardless of partitioning or row order.
    """
    zeros = array_to_vector(array_repeat(lit(0.0), width)).alias("features")
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("label"), zeros
    )
    weighted = (
        examples.select("label", "features")
        .unionByName(prior)
        .groupBy("label", "features")
        .count()
    )
    hashed, count = materialize_with_metric(
        weighted.withColumn("order", xxhash64("label", "features")), F.count("*")
    )
    if count == 2:
        _LOG.warning(
            "No reviews to learn from, so the model at %s gives everything the same score",
            path,
        )
    sorted_df = hashed.repartition(
        math.ceil(count / _EXAMPLES_PER_TASK), "order"
    ).sortWithinPartitions("order")
    estimator.fit(sorted_df, {estimator.weightCol: "count"}).save(path)
    return LogisticRegressionModel.load(path)


def with_score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of label 1."""
    passthrough_cols = [name for name in df.columns if name != "features"]
    return model.transform(df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias("score")
    )
