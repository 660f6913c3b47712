"""Test running aggregates and as-of joins against brute-force results, with hot keys split into many slices."""

import operator
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import at, make_df, collect_sorted_rows
from tripline.operators.spacing import throttle_events
from tripline.operators.timeline import as_of_join, running
from tripline.schemas import BIGINT, STRING, TIMESTAMP, make_schema

KEYS = ["hot"] * 12 + [None] * 5 + ["a", "b", ""]


@pytest.mark.parametrize("slice_rows", [None, 40])
@pytest.mark.parametrize("strict", [False, True])
def test_running_aggregates_match_brute_force(spark, strict, slice_rows):
    rng = random.Random(3)
    choice = rng.choice
    rows = [
        (
            number,
            choice(KEYS),
            choice([7, 2**62 + number % 2, rng.randint(-60, 60)]),
            choice([None, -2, 5]),
        )
        for number in range(900)
    ]
    in_window = operator.lt if strict else operator.le
    expected = []
    for number, key, position, _ in rows:
        window_rows = [
            row for row in rows if row[1] == key and in_window(row[2], position)
        ]
        values = [row[3] for row in window_rows if row[3] is not None]
        expected.append(
            (
                number,
                sum(values) if values else None,
                max((row[0] for row in window_rows), default=None),
            )
        )
    schema = make_schema(number=BIGINT, key=STRING, position=BIGINT, total=BIGINT)
    df = make_df(
        spark, schema, [dict(zip(schema.names, row)) for row in rows]
    ).withColumn("highest", col("number"))
    aggregates = {"total": F.sum, "highest": F.max}
    totals_df = running(
        df, ["key"], "position", aggregates, strict=strict, slice_rows=slice_rows
    )
    assert collect_sorted_rows(totals_df, "number", "total", "highest") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_fact(spark, forward):
    rng = random.Random(4)
    events, facts = (
        [
            {
                "number": number,
                "key": rng.choice(KEYS),
                "timestamp": at(rng.choice([None, 9, *range(-20, 20)])),
            }
            for number in range(count)
        ]
        for count in (500, 150)
    )
    expected = []
    for event in events:
        non_null = [
            fact for fact in facts if None not in (*fact.values(), *event.values())
        ]
        candidates = [fact for fact in non_null if fact["key"] == event["key"]]
        gaps = [
            (
                (event["timestamp"] - fact["timestamp"]).total_seconds()
                * (-1) ** forward,
                fact,
            )
            for fact in candidates
        ]
        ranked = sorted((gap, -fact["number"]) for gap, fact in gaps if gap >= 0)
        expected.append((event["number"], -ranked[0][1] if ranked else None))
    schema = make_schema(number=BIGINT, key=STRING, timestamp=TIMESTAMP)
    input_dfs = make_df(spark, schema, events), make_df(
        spark, schema, facts + facts[:20]
    )
    joined_df = as_of_join(*input_dfs, ["key"], "fact", forward=forward, slice_rows=30)
    assert (
        collect_sorted_rows(joined_df.selectExpr("number", "fact.number AS fact"))
        == expected
    )


@pytest.mark.parametrize(
    "position",
    ["id", "IF(id % 10 = 0, id, 42)"],
    ids=["spread in time", "in one instant"],
)
def test_hot_key_is_split_across_partitions(spark, position):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(60_000).selectExpr(
        "'hot' AS key", f"{position} AS position", "1 AS seen"
    )
    totals_df = running(df, ["key"], "position", {"seen": F.sum}, slice_rows=1_000)
    stats_df = totals_df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("seen").alias("seen")
    )
    ((max_partition_rows, final_total),) = collect_sorted_rows(
        stats_df.agg(F.max("rows"), F.max("seen"))
    )
    assert final_total == 60_000
    assert max_partition_rows < 8_000


@pytest.mark.parametrize("max_scan_rows", [10_000, 10], ids=["scanned", "linked"])
def test_throttle_events_keeps_first_event_after_each_gap(spark, max_scan_rows):
    rng = random.Random(5)
    events = [
        (rng.choice("aaab"), at(rng.randint(0, 600)), event_id)
        for event_id in range(400)
    ]
    gap, expected = timedelta(seconds=30), []
    for key, timestamp, event_id in sorted(events):
        if not expected or expected[-1][0] != key or timestamp >= expected[-1][1] + gap:
            expected.append((key, timestamp, event_id))
    schema = make_schema(key=STRING, timestamp=TIMESTAMP, id=BIGINT)
    df = make_df(spark, schema, [dict(zip(schema.names, event)) for event in events])
    assert collect_sorted_rows(throttle_events(df, gap, max_scan_rows)) == expected
