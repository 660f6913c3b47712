"""Data quality checks for logs: schema drift, ingestion gaps, late arrivals and duplicate deliveries."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    from_json,
    inline,
    lead,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.config import HOUR
from tripline.frames import union_by_name
from tripline.functions.aggregates import quantiles
from tripline.functions.times import elapsed, shift_time, utc_date, window_number
from tripline.logs import Logs, topic_of
from tripline.session import materialize_as_table
from tripline.sources import json_codec

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_MILLISECOND = timedelta(milliseconds=1)


def detect_schema_drift(
    messages: DataFrame, declared_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Report the top-level fields and JSON types observed in each topic, and whether each field is declared.

    ``"1"`` and ``1`` are indistinguishable once parsed into a map of strings. Every JSON string is therefore
    prefixed with ``s`` before parsing, so that a value's first character identifies its type.
    """
    valid_messages = json_codec.decode(messages, StructType()).filter("reason IS NULL")
    prefixed_payload = from_json(
        regexp_replace("payload", _JSON_STRING, '"s$1"'), "map<string, string>"
    )
    # Layouts have low cardinality, so aggregate by layout before exploding into fields.
    layout = transform(
        map_entries(prefixed_payload),
        lambda field: struct(
            field.key.alias("key"), field.value.substr(1, 1).alias("initial")
        ),
    )
    layouts = valid_messages.groupBy("topic", layout.alias("layout")).agg(
        count("*").alias("messages"),
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
    )
    deduplicated_fields = expr(
        "filter(layout, (field, at) -> array_position(layout.key, field.key) = at + 1)"
    )
    fields = layouts.select("*", inline(deduplicated_fields))
    first_char = col("initial")
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )
    observed_fields = fields.groupBy(
        "topic", substr("key", lit(2)).alias("field_name"), json_type.alias("json_type")
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
    declared_by_topic = (
        when(col("topic") == topic, col("field_name").isin(schema.names))
        for topic, schema in declared_schemas.items()
    )
    return observed_fields.withColumn(
        "declared", coalesce(*declared_by_topic, lit(False))
    )


def find_log_gaps(logs: Logs, max_gap: timedelta = 12 * HOUR) -> DataFrame:
    """Find periods longer than ``max_gap`` in which a host delivered nothing to a log, including ongoing gaps.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last arrival are sorted.
    """
    buckets = materialize_as_table(
        logs.together("hostname", "arrived_at")
        .groupBy(
            "log_name", "hostname", window_number("arrived_at", max_gap).alias("cell")
        )
        .agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("silent_from")
        )
    )
    # Safe to broadcast: one row for each of the four logs.
    log_ends = broadcast(
        buckets.groupBy("log_name").agg(F.max("silent_from").alias("log_end"))
    )
    host_window = Window.partitionBy("log_name", "hostname").orderBy("cell")
    gaps = buckets.filter(col("hostname").isNotNull()).withColumn(
        "resumed_at", lead("first").over(host_window)
    )
    gap_end = coalesce("resumed_at", "log_end")
    return (
        gaps.join(log_ends, "log_name")
        .filter(gap_end > shift_time("silent_from", max_gap))
        .withColumn("silent_seconds", elapsed("silent_from", gap_end))
        .select("log_name", "hostname", "silent_from", "resumed_at", "silent_seconds")
    )


def summarize_arrival_delays(logs: Logs) -> DataFrame:
    """Summarize arrival delays per log and day, to help choose the allowed lateness for streaming windows."""
    timestamped = logs.together("timestamp", "arrived_at").filter(
        col("timestamp").isNotNull()
    )
    delays = timestamped.withColumn(
        "delay", elapsed("timestamp", "arrived_at", _MILLISECOND)
    )
    return delays.groupBy("log_name", utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("records"),
        count_if(col("delay") > 10_000).alias("over_10_seconds"),
        *quantiles("delay", "ms"),
    )


def summarize_duplicate_deliveries(logs: Logs) -> DataFrame:
    """Summarize distinct events, duplicates and the longest duplicate delay per log and first arrival date.

    A duplicate is ``redelivered`` if it repeats a record id and ``resent`` if it has a new one. Detection counts
    include duplicates, so this shows how inflated they are. Only digests are shuffled, not the full events.
    """
    deliveries = union_by_name(
        df.select(
            lit(name).alias("log_name"),
            json_codec.digest(*schemas.LOG_TOPICS[topic_of(name)].names).alias(
                "digest"
            ),
            "record_id",
            "arrived_at",
        )
        for name, df in logs._asdict().items()
    )
    events = deliveries.groupBy("log_name", "digest").agg(
        count("*").alias("rows"),
        count_distinct("record_id").alias("records"),
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
    )
    return events.groupBy("log_name", utc_date("first").alias("arrival_date")).agg(
        count("*").alias("events"),
        F.sum(col("rows") - col("records")).alias("redelivered"),
        F.sum(col("records") - 1).alias("resent"),
        F.max(elapsed("first", "last")).alias("longest_repeat_seconds"),
    )
