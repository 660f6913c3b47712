"""Batch CLI commands that read an archive and persist the results. Each docstring is used as help text."""

from datetime import UTC, datetime

from tripline import schemas
from tripline.cli.options import Options
from tripline.learning.requests import RequestModel
from tripline.operators.stores import ChainStore, DetectionStore, IntelStore
from tripline.sources.archive import Archive
from tripline.sources.compaction import compact
from tripline.streaming import ingest


def _backfill(options: Options) -> None:
    """Backfill a table of instant detections from an archive, or reprocess a single day."""
    web_logs_df = Archive(options.spark, options.archive).table("web_logs")
    store = DetectionStore(options.spark, options.table)
    store.backfill(
        web_logs_df, options.lookups(), options.rules, options.now, options.day
    )


def _load_chains(options: Options) -> None:
    """Merge an archive of new and late-arriving log rows into a table of correlated chains."""
    logs = Archive(options.spark, options.archive).logs()
    ChainStore(options.spark, options.table, options.rules).load(
        options.number, logs, options.lookups()
    )


def _load_intel(options: Options) -> None:
    """Seed the intel store from an archive's indicator table and merge in its threat intel updates."""
    archive = Archive(options.spark, options.archive)
    store = IntelStore(options.spark, options.table)
    store.seed(archive.table("threat_intel"))
    store.load(options.number, archive.table("intel_updates"))


def _train(options: Options) -> None:
    """Train a request model on the labeled requests up to now, and save it for the score command."""
    archive = Archive(options.spark, options.archive)
    cutoff = options.now or datetime.now(UTC)
    RequestModel.train(
        archive.table("web_logs"),
        archive.table("request_labels"),
        cutoff,
        options.model,
    )


def _replay(options: Options) -> None:
    """Replay archived logs to the given topics as JSON, to run the streaming jobs on historical data."""
    ingest.replay(Archive(options.spark, options.archive).logs(), options.topics())


def _compact(options: Options) -> None:
    """Compact the small files that the ingest command writes to a table."""
    for partition, files_before, _, files_after in compact(
        options.spark, options.table, options.target_bytes
    ):
        print(f"{partition}: {files_before} files, now {files_after}")


# Maps each command to its handler and options.
BATCH_JOBS = {
    "backfill": (_backfill, "archive", "table", "day", "intel", "rules", "now"),
    "load-chains": (_load_chains, "archive", "table", "number", "intel", "rules"),
    "load-intel": (_load_intel, "archive", "table", "number"),
    "compact": (_compact, "table", "target-bytes"),
    "train": (_train, "archive", "model", "now"),
    "replay": (_replay, "archive", *schemas.LOG_TOPICS),
}
