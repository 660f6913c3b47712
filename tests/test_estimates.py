"""Approximate counts and quantiles are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import query_duckdb, collect_sorted_rows
from tripline.functions.aggregates import quantiles
from tripline.operators import traffic
from tripline.plans import statistics, streams


@pytest.fixture(params=["fleet", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(approx_rows, exact_rows, num_approx_cols):
    """Assert that the last ``num_approx_cols`` columns match within tolerance and all others match exactly."""
    assert [row[:-num_approx_cols] for row in approx_rows] == [
        row[:-num_approx_cols] for row in exact_rows
    ]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[-num_approx_cols:] == pytest.approx(
            exact_row[-num_approx_cols:], rel=0.03, abs=1
        )


def assert_quantiles_close(estimates, values):
    sorted_values = sorted(values)
    for probability, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        assert bisect_left(sorted_values, estimate) <= (probability + 0.005) * len(
            sorted_values
        )
        assert bisect_right(sorted_values, estimate) >= (probability - 0.005) * len(
            sorted_values
        )


def assert_groups_close(approx_rows, exact_rows):
    assert [row[:-3] for row in approx_rows] == [row[:-1] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert_quantiles_close(approx_row[-3:], exact_row[-1])


def test_unique_sources(spark, folder):
    exact_sql = """
        SELECT destination_hostname, timestamp::DATE AS day, count(*), count(DISTINCT source_ip) FROM web_logs
        WHERE timestamp IS NOT NULL AND destination_hostname IS NOT NULL AND source_ip IS NOT NULL
        GROUP BY CUBE (destination_hostname, day)"""
    assert_counts_close(
        collect_sorted_rows(statistics.approx_unique_sources(spark, folder)),
        collect_sorted_rows(query_duckdb(folder, exact_sql)),
        1,
    )


def test_attack_spread(spark, folder):
    exact_sql = """
        SELECT date_trunc('hour', timestamp) + to_hours(ahead), count(*),
               count(DISTINCT source_ip), count(DISTINCT destination_hostname)
        FROM web_logs, range(1, 25) hours (ahead)
        WHERE upper(request_method) = 'POST' AND url_path ILIKE '%toolpane.aspx%' AND timestamp IS NOT NULL
        GROUP BY 1"""
    assert_counts_close(
        collect_sorted_rows(streams.stream_attack_spread(spark, folder)),
        collect_sorted_rows(query_duckdb(folder, exact_sql)),
        2,
    )


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    requests = spark.range(400_000).selectExpr(
        "timestamp_seconds(id) AS timestamp",
        "'web1' AS destination_hostname",
        "string(id % 250000) AS source_ip",
    )
    sketches = traffic.build_source_sketches(requests)
    assert all(
        len(sketch) < 17_000 for (sketch,) in collect_sorted_rows(sketches, "sources")
    )
    assert collect_sorted_rows(traffic.unique_sources(sketches))[0] == (
        None,
        None,
        400_000,
        pytest.approx(250_000, rel=0.03),
    )


def test_upload_sizes(spark, folder):
    exact_sql = """
        SELECT lower(process_name), count(*), count(*) FILTER (bytes_sent > 1000000), max(bytes_sent), list(bytes_sent)
        FROM network_connections WHERE protocol = 'tcp' AND direction = 'outbound' AND bytes_sent >= 0 GROUP BY 1"""
    assert_groups_close(
        collect_sorted_rows(statistics.upload_size_quantiles(spark, folder)),
        collect_sorted_rows(query_duckdb(folder, exact_sql)),
    )


def test_arrival_delays(spark, folder):
    delays_sql = " UNION ALL ".join(
        f"SELECT '{log}' AS log, arrived_at, floor(date_diff('us', timestamp, arrived_at) / 1000) AS ms FROM {log}"
        for log in ("web_logs", "process_events", "file_events", "network_connections")
    )
    exact_sql = f"""
        SELECT log, arrived_at::DATE, count(*), count(*) FILTER (ms > 10000), list(ms)
        FROM ({delays_sql}) WHERE ms IS NOT NULL GROUP BY 1, 2"""
    assert_groups_close(
        collect_sorted_rows(statistics.arrival_delay_quantiles(spark, folder)),
        collect_sorted_rows(query_duckdb(folder, exact_sql)),
    )


def test_quantiles_merge_across_partitions(spark):
    (estimates,) = collect_sorted_rows(
        spark.range(500_000, numPartitions=50).agg(*quantiles("id", "rows"))
    )
    assert_quantiles_close(estimates, range(500_000))
