"""Test query plan properties that only matter at scale."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_results_equal,
    at,
    get_physical_plan,
    request,
    collect_sorted_rows,
    write_archive,
)
from tripline.operators import graphs, timeline
from tripline.operators.joins import lookup_join
from tripline.operators.timeline import running
from tripline.plans import discover_queries
from tripline.session import materialize_with_metric, shared_folder
from tripline.sources.archive import Archive
from tripline.sources.folders import FileDataset

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("instant_detections", 0),
        ("classify_requests", 0),
        ("signal_hits", 0),
        ("extract_iocs", 0),
        ("hunt_encoded_commands", 0),
        ("critical_alerts", 0),
        ("chain_activity_span", 2),
        ("host_risk_ranking", 3),
        ("correlated_chains", 2),
        ("actor_metrics", 2),
    ],
)
def test_core_detections_avoid_joins_python_udfs_and_extra_shuffles(
    spark, fleet, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, fleet))
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)
    assert plan.count("Exchange") == shuffles


def test_predicate_pushdown_and_column_pruning(spark, fleet):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(QUERIES["host_risk_ranking"](session, fleet))
    assert (
        "EqualTo(action,create)" in plan
        and "In(remote_port, [4444,8080,8443,9001])" in plan
    )
    assert not re.search("request_body|user_agent|file_path|collect_set", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 1) AS key", "id"
    )
    key_counts_df = skewed_df.groupBy(col("key").cast("int").alias("key")).count()
    totals_df = (
        lookup_join(skewed_df, key_counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") + col("count")))
    )
    assert len(totals_df.collect()) == 10_001
    assert "skew=true" in get_physical_plan(totals_df)


def test_task_retries_do_not_affect_results(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("died on purpose")

    input_df = spark.range(3_000, numPartitions=3).selectExpr(
        "id", "id % 2 AS key", "1L AS seen"
    )
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    dataset = FileDataset(spark, str(tmp_path), input_df.schema, partition_by="key")
    dataset.append(flaky_df)
    assert_results_equal(dataset.read(), input_df)
    assert materialize_with_metric(flaky_df, F.count("*"))[1] == 3_000
    totals_df = running(flaky_df, ["key"], "id", {"seen": F.sum}, slice_rows=200)
    assert collect_sorted_rows(totals_df, "id", "seen") == [
        (i, i // 2 + 1) for i in range(3_000)
    ]


def test_scan_is_repartitioned_only_when_most_cores_would_be_idle(spark, tmp_path):
    requests = [
        request(request_body=random.Random(seed).randbytes(2_000).hex())
        for seed in range(1_000)
    ]
    single_file_archive = Archive(
        spark, write_archive(tmp_path / "lone", web_logs=requests)
    )
    repartitioned_df = single_file_archive.table("web_logs").repartition(
        spark.sparkContext.defaultParallelism
    )
    repartitioned_df.write.parquet(str(tmp_path / "folder" / "web_logs.parquet"))
    assert (
        single_file_archive.spread("web_logs").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert_results_equal(
        single_file_archive.spread("web_logs"), single_file_archive.table("web_logs")
    )
    assert "Exchange" not in get_physical_plan(
        single_file_archive.spread("file_events")
    )
    assert "Exchange" not in get_physical_plan(
        Archive(spark, str(tmp_path / "folder")).spread("web_logs")
    )


def test_as_of_join_filters_facts_by_probe_keys_before_sorting(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        timeline, "running", lambda df, *_, **__: row_counts.append(df.count()) or df
    )
    facts_df = spark.range(1000).selectExpr(
        "id % 100 AS key", "timestamp_seconds(id) AS timestamp"
    )
    timeline.as_of_join(facts_df.limit(1), facts_df, ["key"], "fact")
    assert row_counts == [11]


def test_backtest_does_not_replicate_verdicts_per_parameter_combination(
    spark, tmp_path, capsys
):
    verdicts = [
        {
            "hostname": f"web{host}",
            "hour_start": at(3600 * hour),
            "compromised": host % 2,
        }
        for host in range(100)
        for hour in range(5)
    ]
    archive_dir = write_archive(tmp_path, web_logs=[request()], host_verdicts=verdicts)
    backtest_df = QUERIES["alert_threshold_backtest"](spark, archive_dir)
    assert sorted(backtest_df.collect()) == [
        (
            width,
            threshold,
            *((1, 1, 1, 0, 249) if threshold == 25 else (0, 0, 0, 0, 250)),
        )
        for width in (1, 5, 15, 60)
        for threshold in (25, 50, 75, 90)
    ]
    backtest_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert len(verdicts) <= max(map(float, shuffle_row_counts)) < 2 * len(verdicts)


def test_connected_components_cleans_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripline.session.shared_folder", lambda _: str(tmp_path))
    components_df = graphs.find_connected_components(
        spark.range(9).selectExpr("id AS source", "id + 1 AS target")
    )
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(10)]
    assert len(list(tmp_path.iterdir())) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_all_queries_handle_empty_archive(spark, tmp_path):
    archive_dir = write_archive(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: query(spark, archive_dir).toArrow().num_rows,
                    QUERIES.values(),
                ),
            )
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "alert_threshold_backtest": 16,
        "traffic_mix": 1,
    }
