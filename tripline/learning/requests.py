"""A classifier for malicious web requests, including those that the exploit rule misses."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trim, upper, when

from tripline import schemas
from tripline.functions.aggregates import resolve_label
from tripline.functions.encodings import percent_decoded
from tripline.learning.supervised import split, train_classifier, with_score
from tripline.operators.joins import lookup_join

NUM_FEATURES = 1 << 16

# Coarse request features. Each is a comma-separated list of SQL expressions that are hashed together.
_CATEGORICAL_FEATURES = {
    "method": "method",
    "page": "method, lower(substring_index(path, '/', -1))",
    "escaped": "path != url_path",
    "status": "method, response_code",
    "network": "substring_index(substring_index(source_ip, '.', 1), ':', 1)",
    "origin": "method, referer = '', contains(referer, destination_hostname)",
    "response": "floor(log2(response_size))",
    "body": "floor(log2(length(request_body)))",
}
_TEXT_COLUMNS = ("path", "query_string", "referer", "user_agent", "request_body")


def _with_features(requests: DataFrame) -> DataFrame:
    """Add a ``features`` vector built from each request's categorical features and text tokens.

    Feature hashing keeps the model size fixed, needs no vocabulary and handles unseen values.
    """
    raw_path = col("url_path")
    path = when(
        raw_path.contains("%"), percent_decoded(percent_decoded(raw_path))
    ).otherwise(raw_path)
    category_hashes = ", ".join(
        f"hash('{name}', {exprs})" for name, exprs in _CATEGORICAL_FEATURES.items()
    )
    token_hashes = ", ".join(
        rf"transform(regexp_extract_all(lower(nvl({column}, '')), r'\p{{L}}+', 0), word -> hash('{column}', word))"
        for column in _TEXT_COLUMNS
    )
    normalised = requests.withColumns(
        {"path": path, "method": upper(trim("request_method"))}
    )
    hashed = normalised.withColumn(
        "traits", expr(f"concat(array({category_hashes}), {token_hashes})")
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(hashed).select(*requests.columns, "features")


class RequestModel:
    """Logistic regression classifier that uses only the logged fields of a request."""

    def __init__(self, model: LogisticRegressionModel):
        self._fitted = model

    @classmethod
    def train(
        cls,
        web_logs: DataFrame,
        request_labels: DataFrame,
        test_from: datetime,
        path: str,
    ) -> "RequestModel":
        """Train on labelled requests before ``test_from`` and save the model to ``path``, which must not exist."""
        labelled = lookup_join(
            web_logs, _aggregate_labels(request_labels), ["record_id"]
        )
        train_df = labelled.filter(split("timestamp", test_from) == "train")
        examples = _with_features(
            train_df.select("record_id", "label", *schemas.WEB_LOG.names).distinct()
        )
        estimator = LogisticRegression(
            regParam=0.002, standardization=False, maxIter=30, tol=1e-4
        )
        return cls(train_classifier(examples, NUM_FEATURES, estimator, path))

    @classmethod
    def load(cls, path: str) -> "RequestModel":
        """Load a saved model from ``path``."""
        return cls(LogisticRegressionModel.load(path))

    def score(self, requests: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 (benign) to 1 (malicious) to a batch or streaming DataFrame of requests."""
        return with_score(_with_features(requests), self._fitted)


def _aggregate_labels(request_labels: DataFrame) -> DataFrame:
    return request_labels.groupBy("record_id").agg(
        resolve_label("malicious").alias("label")
    )


def scored_requests(
    model: RequestModel,
    web_logs: DataFrame,
    request_labels: DataFrame,
    test_from: datetime,
) -> DataFrame:
    """Return the score, label and split of each distinct request. Scoring runs first to avoid shuffling text."""
    scores = model.score(web_logs).select("record_id", "timestamp", "score").distinct()
    labelled = scores.join(_aggregate_labels(request_labels), "record_id", "left")
    return labelled.select(
        "record_id", split("timestamp", test_from).alias("split"), "label", "score"
    )
