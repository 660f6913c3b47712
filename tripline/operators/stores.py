"""Tables maintained by idempotent batch loads. A completed or interrupted load is safe to rerun."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripline import schemas
from tripline.config import DAY, DEFAULT_RULES, MINUTE, Rules
from tripline.functions.scoring import SIGNAL_COUNTS
from tripline.functions.times import instant, last_instant, utc_date
from tripline.intel import Intel, load_intel
from tripline.logs import Logs
from tripline.operators import chains, intel_feed
from tripline.operators.detections import instant_detections
from tripline.schemas import (
    BIGINT,
    DATE,
    INT,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    merge_schemas,
    make_schema,
)
from tripline.session import materialize_as_table
from tripline.sources.folders import Batch, FileDataset
from tripline.sources.tables import Table


class DetectionStore:
    """Instant detections for archived requests, partitioned by request date."""

    _SCHEMA = merge_schemas(
        make_schema(record_id=BIGINT, event_time=TIMESTAMP, event_date=DATE),
        schemas.INSTANT_DETECTION,
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, self._SCHEMA, partition_by="event_date")

    def backfill(
        self,
        web_logs: DataFrame,
        intel: Intel,
        rules: Rules = DEFAULT_RULES,
        now: datetime | None = None,
        day: date | None = None,
    ) -> None:
        """Overwrite one UTC ``day`` partition, or the whole table, with the detections found in ``web_logs``."""
        if day:
            start = datetime.combine(day, time(), UTC)
            web_logs = web_logs.filter(
                col("timestamp").between(
                    instant(start), last_instant(instant(start + DAY))
                )
            )
        detections = instant_detections(
            web_logs, intel, rules, now, keep=("record_id", "timestamp")
        )
        with_event_date = detections.withColumns(
            {"event_time": col("timestamp"), "event_date": utc_date("timestamp")}
        )
        self._table.replace(with_event_date, [day] if day else None)

    def read(self) -> DataFrame:
        """Return all stored detections."""
        return self._table.read()


class ChainStore:
    """Correlated attack chains, updated incrementally from new and late-arriving log rows.

    Each chain stores its partial aggregates, so a load reads only its own rows and the affected date partitions.
    """

    _CHAIN = make_schema(
        window_time=TIMESTAMP,
        hostname=STRING,
        threat_actor=STRING,
        risk_score=INT,
        **dict.fromkeys(SIGNAL_COUNTS, BIGINT),
        source_ips=STRING,
        first_load=INT,
        last_load=INT,
    )
    _SCHEMA = merge_schemas(
        _CHAIN,
        make_schema(known_actor=STRING, first_sources=STRING_ARRAY, event_date=DATE),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        width: timedelta = MINUTE,
    ):
        self._table = Table(spark, path, self._SCHEMA, partition_by="event_date")
        self._rules = rules
        self._width = width

    def load(self, number: int, logs: Logs, intel: Intel) -> None:
        """Merge the hits in ``logs`` into the table, unless load ``number`` has already been applied."""
        hits = chains.build_partial_chains(logs, intel, self._rules)
        partial_chains = chains.aggregate_by_window_with_lists(
            hits, self._width, ("first_sources",)
        ).withColumns(
            {
                "first_load": lit(number),
                "last_load": lit(number),
                "event_date": utc_date(last_instant("window_time")),
            }
        )

        def merge_and_score(df: DataFrame) -> DataFrame:
            merged = chains.merge(df, "event_date", "window_time", "hostname")
            return chains.score_chains(merged, self._rules).select(
                "*", chains.source_ips()
            )

        self._table.merge(partial_chains, merge_and_score, Batch(f"load{number}"))

    def read(self) -> DataFrame:
        """Return the scored chains, with the first and last load that contributed to each."""
        return self._table.read().select(*self._CHAIN.names)


class IntelStore:
    """Indicator lists maintained from a threat intel update feed.

    The ``indicators`` directory holds the active indicators. ``entries`` also keeps tombstones, so an out-of-order
    update cannot restore a deleted indicator. Invalid updates are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = Table(spark, f"{path}/entries", intel_feed.ENTRY_SCHEMA)
        indicator_schema = merge_schemas(
            schemas.INDICATOR, make_schema(update_id=BIGINT, effective_at=TIMESTAMP)
        )
        self._table = Table(spark, f"{path}/indicators", indicator_schema)
        self._loaded: tuple[int, Intel] | None = None
        quarantine_schema = merge_schemas(
            schemas.TABLES["intel_updates"], make_schema(reason=STRING)
        )
        self.quarantine = FileDataset(spark, f"{path}/quarantine", quarantine_schema)

    def seed(self, indicators: DataFrame) -> None:
        """Load the initial indicators. Subsequent calls have no effect."""
        self._merge(intel_feed.indicators_to_entries(indicators), Batch("seed"))

    def load(self, number: int, updates: DataFrame) -> None:
        """Merge ``updates`` unless load ``number`` has already been applied. Loads may arrive in any order."""
        batch = Batch(f"load{number}")
        self.quarantine.append(
            updates.withColumn("reason", intel_feed.update_rejection_reason()).dropna(
                subset="reason"
            ),
            batch,
        )
        self._merge(intel_feed.updates_to_entries(updates), batch)

    def _merge(self, entries: DataFrame, batch: Batch) -> None:
        self._entries.merge(entries, intel_feed.latest_entries, batch)
        if not self._table.has_applied(batch):
            self._table.replace(
                intel_feed.filter_active_entries(self._entries.read()), batch=batch
            )

    def read(self) -> DataFrame:
        """Return the active indicators, each with the update that set it, if any."""
        return self._table.read()

    def lookups(self) -> tuple[int, Intel]:
        """Return the current version (1 after seeding) and its ``Intel`` lookups. Each version is loaded once."""
        loads = self._table.producers()
        if loads is None and not self._loaded:
            raise RuntimeError(
                "The lists are being changed. If their last load was interrupted, run it again."
            )
        if loads is not None and (not self._loaded or self._loaded[0] != len(loads)):
            # Snapshot the table: large lists are re-read on every lookup, and the next load overwrites their files.
            self._loaded = len(loads), load_intel(
                materialize_as_table(self.read()) if loads else self.read()
            )
        return self._loaded
