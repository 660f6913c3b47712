"""A host-hour compromise classifier, as an alternative to the hand-tuned risk weights."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, count_if, lit, log1p

from tripline.config import DEFAULT_RULES, HOUR, Rules
from tripline.frames import union_by_name
from tripline.functions.rules import is_worker_shell
from tripline.functions.scoring import SIGNAL_COUNTS
from tripline.functions.times import window_number, window_start
from tripline.intel import Intel
from tripline.learning.supervised import split, train_classifier, with_score
from tripline.logs import Logs
from tripline.operators.alerts import label_reviewed_hours
from tripline.operators.chains import build_partial_chains
from tripline.session import materialize

_EVIDENCE_COLUMNS = (
    *SIGNAL_COUNTS,
    "known_exploits",
    "named_webshells",
    "tunnels",
    "worker_shells",
)
_HISTORY_COLUMNS = ("webshell_count", "key_theft_count", "c2_count", "tunnels")
_HISTORY_HOURS = 3
_NUM_FEATURES = 2 * len(_EVIDENCE_COLUMNS) + len(_HISTORY_COLUMNS) + len(SIGNAL_COUNTS)


def build_host_hour_features(
    logs: Logs,
    host_verdicts: DataFrame,
    intel: Intel,
    test_from: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build ``label``, ``split`` and ``features`` for each host-hour with a rule hit or an analyst review.

    Features cover the hour's rule hits, shells spawned by the web server, and a lookback window that separates
    a new compromise from follow-on activity. No data from after the hour is used.
    """
    hits = build_partial_chains(logs, intel, rules).select(
        "hostname",
        window_start("latest_activity", HOUR).alias("hour_start"),
        *SIGNAL_COUNTS,
        col("known_actor").isNotNull().cast("int").alias("known_exploits"),
        array_size("webshells").alias("named_webshells"),
        array_size("c2_indicators").alias("tunnels"),
    )
    shells = logs.process_events.filter(is_worker_shell(rules)).select(
        "hostname",
        window_start("timestamp", HOUR).alias("hour_start"),
        lit(1).alias("worker_shells"),
    )
    candidates = union_by_name([hits, label_reviewed_hours(host_verdicts)]).withColumn(
        "listed", lit(True)
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _EVIDENCE_COLUMNS)
    host_hours = (
        union_by_name([candidates, shells])
        .dropna(subset=["hostname", "hour_start"])
        .groupBy("hostname", "hour_start")
        .agg(F.max("listed").alias("listed"), F.max("label").alias("label"), *totals)
        .filter("listed")
    )
    window = (
        Window.partitionBy("hostname")
        .orderBy(window_number("hour_start", HOUR))
        .rangeBetween(-_HISTORY_HOURS, -1)
    )
    num_signals = sum((col(name) > 0).cast("int") for name in SIGNAL_COUNTS)
    features = [
        *(col(name) > 0 for name in _EVIDENCE_COLUMNS),
        *(log1p(name) for name in _EVIDENCE_COLUMNS),
        *(count_if(col(name) > 0).over(window) > 0 for name in _HISTORY_COLUMNS),
        *(num_signals > threshold for threshold in range(len(SIGNAL_COUNTS))),
    ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return materialize(
        host_hours.select(
            "hostname",
            "hour_start",
            split("hour_start", test_from).alias("split"),
            "label",
            vector.alias("features"),
        )
    )


def train(host_hours: DataFrame, path: str) -> LogisticRegressionModel:
    """Fit a model on the ``train`` split of ``build_host_hour_features`` and save it to a new ``path``."""
    estimator = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4)
    return train_classifier(
        host_hours.filter(col("split") == "train"), _NUM_FEATURES, estimator, path
    )


def score(host_hours: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score each row from ``build_host_hour_features`` with the probability that a compromise began in that hour."""
    return with_score(host_hours, model)
