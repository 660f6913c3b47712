"""Merge threat intelligence feed updates and match the resulting indicators against historical logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
)

from tripline import schemas
from tripline.config import DEFAULT_RULES, UNKNOWN_ACTOR, Rules
from tripline.frames import union_by_name
from tripline.intel import KINDS, load_intel
from tripline.logs import Logs, with_hostname
from tripline.operators.hits import filter_exploit_hits
from tripline.operators.joins import lookup_join
from tripline.operators.timeline import as_of_join

# An indicator's latest state. Removals are kept as tombstones (null kind and label) so older updates cannot undo them.
ENTRY_SCHEMA = schemas.merge_schemas(
    schemas.INDICATOR,
    schemas.make_schema(update_id=schemas.BIGINT, effective_at=schemas.TIMESTAMP),
)


def update_rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    change_type = col("change_type")
    return (
        when(col("indicator").isNull() | (col("indicator") == ""), "no_indicator")
        .when(col("effective_at").isNull(), "no_effective_time")
        .when(change_type == "remove", None)
        .when(~change_type.eqNullSafe("upsert"), "unknown_change")
        .when(col("kind").isNull() | ~col("kind").isin(*KINDS), "unknown_kind")
        .when(col("label").isNull(), "no_label")
    )


def indicators_to_entries(indicators: DataFrame) -> DataFrame:
    """Convert the initial indicators to entries that any update supersedes."""
    null_columns = {
        "update_id": lit(None).cast("bigint"),
        "effective_at": lit(None).cast("timestamp"),
    }
    return indicators.withColumns(null_columns).select(*ENTRY_SCHEMA.names)


def updates_to_entries(updates: DataFrame) -> DataFrame:
    """Convert the valid updates to entries."""
    is_upsert = col("change_type") == "upsert"
    valid_updates = updates.filter(update_rejection_reason().isNull())
    return valid_updates.withColumns(
        {name: when(is_upsert, col(name)) for name in ("kind", "label")}
    ).select(*ENTRY_SCHEMA.names)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each indicator by ``effective_at``, breaking ties by highest ``update_id``."""
    latest_entry = F.max(struct("effective_at", "update_id", "kind", "label")).alias(
        "entry"
    )
    return (
        entries.groupBy("indicator")
        .agg(latest_entry)
        .select("indicator", "entry.*")
        .select(*ENTRY_SCHEMA.names)
    )


def filter_active_entries(entries: DataFrame) -> DataFrame:
    """Filter out tombstone entries."""
    return entries.filter(col("kind").isNotNull())


def get_current_indicators(indicators: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the active indicators after applying all ``updates``, regardless of arrival order."""
    return filter_active_entries(
        latest_entries(
            indicators_to_entries(indicators).unionByName(updates_to_entries(updates))
        )
    )


def attribute_as_of(
    web_logs: DataFrame,
    indicators: DataFrame,
    updates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute each exploit request to an actor, both as of its event time and using current intelligence."""
    requests = (
        filter_exploit_hits(web_logs, rules)
        .select("record_id", "timestamp", "source_ip")
        .distinct()
    )
    changes = updates_to_entries(updates).select(
        col("indicator").alias("source_ip"),
        col("effective_at").alias("timestamp"),
        "update_id",
        when(col("kind") == "ip", col("label")).otherwise(UNKNOWN_ACTOR).alias("actor"),
    )
    attributed = as_of_join(requests, changes, ["source_ip"], "change")
    attributed = load_intel(indicators).attribute(attributed, name="actor_at_start")
    attributed = load_intel(get_current_indicators(indicators, updates)).attribute(
        attributed, name="actor_now"
    )
    actor_at_event = when(
        col("timestamp").isNotNull(), coalesce("change.actor", "actor_at_start")
    )
    return attributed.select(
        *requests.columns,
        actor_at_event.alias("actor_then"),
        "actor_now",
        coalesce(actor_at_event != col("actor_now"), lit(False)).alias("reattributed"),
    )


def _extract_observables(logs: Logs) -> DataFrame:
    """Extract every logged value that an indicator could match, lower-cased and tagged with the indicator kind."""

    def build_observable(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("sought"))

    def extract_from_log(log_name: str, column: str, candidates: Column) -> DataFrame:
        df = with_hostname(getattr(logs, log_name)).filter(col(column).isNotNull())
        return df.withColumn("value", lower(column)).select(
            lit(log_name).alias("log_name"),
            "record_id",
            "timestamp",
            "hostname",
            inline(candidates),
        )

    value = col("value")
    domain_suffixes = transform(
        split(value, r"\."),
        lambda _, index: build_observable(
            "domain", call_function("substring_index", value, lit("."), -1 - index)
        ),
    )
    return union_by_name(
        [
            extract_from_log(
                "web_logs", "source_ip", array(build_observable("ip", value))
            ),
            extract_from_log(
                "process_events", "process_hash", array(build_observable("hash", value))
            ),
            extract_from_log(
                "file_events", "file_hash", array(build_observable("hash", value))
            ),
            extract_from_log(
                "network_connections",
                "remote_address",
                array_append(domain_suffixes, build_observable("ip", value)),
            ),
        ]
    )


def retro_hunt(logs: Logs, indicators: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize historical sightings of each current indicator, including indicators added after the events."""
    initial_indicators = indicators.select(
        "indicator", lit(False).alias("is_new")
    ).distinct()
    current = (
        get_current_indicators(indicators, updates)
        .join(initial_indicators, "indicator", "left")
        .fillna({"is_new": True})
    )
    sightings = lookup_join(
        _extract_observables(logs),
        current.withColumn("sought", lower("indicator")),
        ["kind", "sought"],
    )
    group_keys = ["indicator", "log_name", "kind", "label", "is_new"]
    return sightings.groupBy(*group_keys).agg(
        count_distinct("record_id").alias("sightings"),
        count_distinct("hostname").alias("hosts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
