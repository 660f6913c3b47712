"""Plans that update threat intel indicators and apply them to historical and live traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import intel_feed
from tripline.operators.reputation import (
    HttpService,
    ReputationDatabase,
    derive_reputations,
)
from tripline.operators.stores import IntelStore
from tripline.plans.workspace import DEFAULT_CUTOFF, Workspace, split_at_cutoff
from tripline.sources.archive import Archive
from tripline.streaming import enrichment
from tripline.streaming.job import RunMode


def merge_intel_updates(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the stored indicators after merging the updates that arrived before ``cutoff``, then the rest."""
    archive = Archive(spark, folder)
    store = IntelStore(spark, Workspace(spark, "intel").path("lists"))
    store.seed(archive.table("threat_intel"))
    for batch_id, updates in enumerate(
        split_at_cutoff(archive.table("intel_updates"), cutoff), start=1
    ):
        store.load(batch_id, updates)
    return store.read()


def attribute_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each exploit request to a threat actor using both point-in-time and current intel."""
    archive = Archive(spark, folder)
    return intel_feed.attribute_as_of(
        *map(archive.table, ("web_logs", "threat_intel", "intel_updates"))
    )


def intel_retro_hunt(spark: SparkSession, folder: str) -> DataFrame:
    """Search all archived logs for sightings of every current indicator."""
    archive = Archive(spark, folder)
    return intel_feed.retro_hunt(
        archive.logs(), archive.table("threat_intel"), archive.table("intel_updates")
    )


def stream_intel_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run streaming detection and, at ``cutoff``, apply the intel updates received so far without a restart."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "intel-refresh")
    requests = archive.table("web_logs")
    before_cutoff, after_cutoff = split_at_cutoff(requests, cutoff)
    projected = requests.select(
        "record_id", "destination_hostname", "source_ip", "request_method", "url_path"
    )
    source = workspace.folder("inbox", projected.schema)
    sink = workspace.folder("detections", enrichment.VERSIONED_DETECTION)
    store = IntelStore(spark, workspace.path("lists"))
    store.seed(archive.table("threat_intel"))
    with workspace.job(RunMode.LIVE) as job:
        enrichment.detect_with_live_intel(job, source.stream(), sink.append, store)
        source.append(before_cutoff)
        job.process_available()
        store.load(1, split_at_cutoff(archive.table("intel_updates"), cutoff)[0])
        source.append(after_cutoff)
        job.process_available()
    return sink.read()


def external_reputation_lookup(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Enrich streaming detections with IP reputation from ``url`` or, if unset, a database of historical activity."""
    archive = Archive(spark, folder)
    workspace = Workspace(spark, "reputation")
    if not url:
        reputations = derive_reputations(
            archive.table("web_logs"), archive.table("threat_intel")
        )
        reputations.orderBy("source_ip").write.parquet(workspace.path("database"))
    service = (
        HttpService(url) if url else ReputationDatabase(workspace.path("database"))
    )
    sink = workspace.folder("detections", enrichment.DETECTION_WITH_REPUTATION)
    with workspace.job() as job:
        enrichment.detect_with_reputation(
            job, archive.stream("web_logs"), sink.append, archive.intel(), service
        )
    return sink.read()
