"""Plans that train models on an archive and return their scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripline import schemas
from tripline.learning import behaviour, compromise, peers
from tripline.learning.requests import RequestModel, scored_requests
from tripline.plans.workspace import TEST_FROM, Workspace
from tripline.sources.archive import Archive
from tripline.streaming import enrichment


def request_classifier(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a classifier on analyst labels, save it to ``model_path`` and score every request."""
    archive = Archive(spark, folder)
    web_logs = archive.table("web_logs")
    labels = archive.table("request_labels")
    model_path = model_path or Workspace(spark, "request-model").path("model")
    model = RequestModel.train(web_logs, labels, test_from, model_path)
    return scored_requests(model, archive.spread("web_logs"), labels, test_from)


def stream_request_scoring(
    spark: SparkSession, folder: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train and save the request model, then score the web-log stream with both the model and the exploit rule."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "request-scoring")
    model_path = workspace.path("model")
    RequestModel.train(
        archive.table("web_logs"),
        archive.table("request_labels"),
        test_from,
        model_path,
    )
    sink = workspace.folder("scores", enrichment.SCORED_REQUEST)
    with workspace.job() as job:
        enrichment.score_requests(
            job, archive.topic(schemas.WEB_TOPIC), sink.append, model_path
        )
    return sink.read()


def host_compromise_model(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train a model on analyst verdicts, save it to ``model_path`` and score each host-hour."""
    archive = Archive(spark, folder)
    features = compromise.build_host_hour_features(
        archive.logs(), archive.table("host_verdicts"), archive.intel(), test_from
    )
    model = compromise.train(
        features, model_path or Workspace(spark, "compromise-model").path("model")
    )
    return compromise.score(features, model)


def host_peer_groups(
    spark: SparkSession, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster hosts by the programs they run and compute each host's distance from its peers."""
    return peers.peer_groups(
        Archive(spark, folder).table("process_events"), num_clusters
    )


def host_behaviour_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's host-hours by their deviation from a baseline built from all four logs."""
    return behaviour.ranked_anomalies(Archive(spark, folder).logs())
