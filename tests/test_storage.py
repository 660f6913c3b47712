"""Datasets, tables and stores apply each change exactly once, even if a write fails partway through."""

import itertools
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.support import (
    START,
    assert_results_equal,
    at,
    query_duckdb,
    make_df,
    make_logs,
    page_view,
    request,
    collect_sorted_rows,
)
from tripline.intel import InlineIntel
from tripline.operators.stores import ChainStore, DetectionStore, IntelStore
from tripline.plans import sql
from tripline.plans.correlation import alert_evidence_export, correlated_alerts
from tripline.plans.ingestion import compact_landed_logs
from tripline.schemas import BIGINT, INT, make_schema
from tripline.sources.compaction import compact
from tripline.sources.files import HadoopFileSystem
from tripline.sources.folders import Batch, FileDataset
from tripline.sources.tables import BucketedTable, Table

COUNTS_SCHEMA = make_schema(part=INT, amount=BIGINT)


def counts(spark, *rows):
    return make_df(
        spark, COUNTS_SCHEMA, [dict(zip(COUNTS_SCHEMA.names, row)) for row in rows]
    )


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("amount").alias("amount"))


def failing(rows):
    return rows.repartition(2).withColumn(
        "amount", raise_error("lost on purpose").cast("bigint")
    )


def data_files(directory):
    return {
        path
        for path in directory.rglob("*.parquet")
        if not re.search("(^|/)[_.]", str(path.relative_to(directory)))
    }


def crash_at_every_rename(monkeypatch, prepare_action):
    """Inject a failure at each file rename in turn, yielding its index. ``prepare_action(index)`` returns the action to run."""
    for crash_index in itertools.count():
        rename_counter = itertools.count()

        def flaky_move(*args, original_move=HadoopFileSystem.move):
            if next(rename_counter) == crash_index:
                raise OSError("died on purpose")
            original_move(*args)

        action = prepare_action(crash_index)
        with monkeypatch.context() as patch:
            patch.setattr(HadoopFileSystem, "move", flaky_move)
            try:
                return action()
            except OSError:
                pass
        yield crash_index


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_dataset_ignores_duplicate_and_failed_batches(spark, tmp_path, partition_by):
    dataset = FileDataset(
        spark, str(tmp_path / "new"), COUNTS_SCHEMA, partition_by=partition_by
    )
    assert collect_sorted_rows(dataset.read()) == []
    with pytest.raises(PySparkException, match="lost on purpose"):
        dataset.append(failing(counts(spark, (1, 1))), Batch("first"))
    assert collect_sorted_rows(dataset.read()) == []
    for producer in ("first", "first", "second"):
        dataset.append(counts(spark, (1, 1), (None, 2)), Batch(producer))
    assert dataset.append(counts(spark), Batch("empty")) == []
    assert collect_sorted_rows(dataset.read()) == [(None, 2), (None, 2), (1, 1), (1, 1)]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table():
        return Table(spark, str(tmp_path), COUNTS_SCHEMA, partition_by="part")

    open_table().merge(
        counts(spark, (1, 1), (2, 1), (None, 1)), add_up, Batch("feed", 0)
    )
    unaffected_files = data_files(tmp_path / "part=1")
    snapshot = open_table().read().toArrow()
    changes_df = counts(spark, (2, 10), (None, 10), (3, 10))
    with pytest.raises(PySparkException, match="lost on purpose"):
        open_table().merge(changes_df, failing, Batch("feed", 1))
    assert_results_equal(open_table().read(), snapshot)
    for _ in range(2):
        open_table().merge(changes_df, add_up, Batch("feed", 1))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "part", "amount") == [
        (None, 11),
        (1, 1),
        (2, 11),
        (3, 10),
    ]
    assert data_files(tmp_path / "part=1") == unaffected_files


def test_merge_retry_recovers_from_crash_at_any_rename(spark, tmp_path, monkeypatch):
    def merge_batch(table_id, batch_id):
        table = Table(spark, str(tmp_path / str(table_id)), COUNTS_SCHEMA)
        table.merge(counts(spark, (1, 1)).coalesce(1), add_up, Batch("feed", batch_id))

    def prepare_merge(table_id):
        merge_batch(table_id, 0)
        return lambda: merge_batch(table_id, 1)

    for crash_index in crash_at_every_rename(monkeypatch, prepare_merge):
        assert len(data_files(tmp_path / str(crash_index))) <= 1
        merge_batch(crash_index, 1)
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / str(crash_index)))
        ) == [(1, 2)]
    assert crash_index >= 5


def test_table_deletes_only_files_written_in_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody else's")
    Table(spark, str(tmp_path), COUNTS_SCHEMA).replace(
        counts(spark, (1, 0)).coalesce(1)
    )
    (previous_run_file,) = data_files(tmp_path)
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    for amount in range(1, 4):
        table.replace(counts(spark, (1, amount)).coalesce(1))
    assert (
        collect_sorted_rows(table.read()) == [(1, 3)]
        and (tmp_path / "notes.txt").exists()
    )
    assert [path.name for path in (tmp_path / "_superseded").rglob("*.parquet")] == [
        previous_run_file.name
    ]


def test_merging_few_keys_rewrites_small_fraction_of_bucketed_table(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["part"])
    table.merge(
        spark.range(100_000).selectExpr("int(id) AS part", "1L AS amount"),
        add_up,
        Batch("feed", 0),
    )
    files_before = data_files(tmp_path)
    table.merge(
        counts(spark, *((part, 1) for part in range(30))), add_up, Batch("feed", 1)
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in data_files(tmp_path) - files_before
        )
        < 13_000
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).groupBy("amount").count()
    ) == [(1, 99_970), (2, 30)]


def test_interrupted_compaction_preserves_rows_and_batch_idempotency(
    spark, tmp_path, monkeypatch
):
    def open_dataset(dataset_id):
        return FileDataset(
            spark, str(tmp_path / str(dataset_id)), COUNTS_SCHEMA, partition_by="part"
        )

    def append_batch(dataset_id, batch_id):
        open_dataset(dataset_id).append(
            counts(spark, (1, batch_id), *[(None, 9)][batch_id:]).coalesce(1),
            Batch("feed", batch_id),
        )

    def prepare_compaction(dataset_id):
        append_batch(dataset_id, 0)
        append_batch(dataset_id, 1)
        return lambda: compact(spark, open_dataset(dataset_id).path)

    for crash_index in crash_at_every_rename(monkeypatch, prepare_compaction):
        unaffected_files = data_files(
            tmp_path / str(crash_index) / "part=__HIVE_DEFAULT_PARTITION__"
        )
        assert [
            stats.files_after
            for stats in compact(spark, open_dataset(crash_index).path)
        ] == [1, 1]
        append_batch(crash_index, 1)
        assert collect_sorted_rows(
            spark.read.parquet(open_dataset(crash_index).path), "part", "amount"
        ) == [(None, 9), (1, 0), (1, 1)]
        assert unaffected_files < data_files(tmp_path / str(crash_index))
    assert crash_index >= 5


def test_compacts_unpartitioned_dataset(spark, tmp_path):
    dataset = FileDataset(spark, str(tmp_path), COUNTS_SCHEMA)
    for batch_id in range(3):
        dataset.append(
            counts(spark, (batch_id, 1)).coalesce(1), Batch("feed", batch_id)
        )
    assert [
        (stats.files_before, stats.files_after)
        for stats in compact(spark, dataset.path)
    ] == [(3, 1)]
    assert collect_sorted_rows(dataset.read()) == [(0, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("target_bytes", [128 << 20, 40_000])
def test_compaction_preserves_ingested_logs(spark, fleet, target_bytes):
    partition_stats = compact_landed_logs(spark, fleet, target_bytes).toArrow()
    expected_sql = f"""SELECT event_date, count(*) AS messages, min(timestamp) AS first_time, max(timestamp) AS last_time
                 FROM ({sql.load_statement("ingest_web_logs")}) GROUP BY event_date"""
    assert_results_equal(
        partition_stats.select(range(4)), query_duckdb(fleet, expected_sql)
    )
    for files_before, bytes_before, files_after in collect_sorted_rows(
        partition_stats, "files_before", "bytes_before", "files_after"
    ):
        assert (
            1 <= files_after <= min(files_before, -(-2 * bytes_before // target_bytes))
        )


def test_backfill_overwrites_date_partition_even_with_empty_result(spark, tmp_path):
    store = DetectionStore(spark, str(tmp_path))
    intel = InlineIntel()
    store.backfill(
        make_df(spark, "web_logs", [request(0), request(86_400), request(None)]), intel
    )
    store = DetectionStore(spark, str(tmp_path))
    store.backfill(
        make_df(spark, "web_logs", [page_view(0), request(-86_400)]),
        intel,
        day=START.date(),
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "record_id", "event_date"
    ) == [(2, date(2025, 1, 28)), (3, None)]


def test_late_batch_updates_its_window_exactly_once(spark, tmp_path):
    def load_batch(batch_id, *source_ips):
        requests = [
            request(source_ip=ip, destination_hostname=None) for ip in source_ips
        ]
        ChainStore(spark, str(tmp_path)).load(
            batch_id, make_logs(spark, web_logs=requests), InlineIntel()
        )

    load_batch(1, "c", "d,e")
    for _ in range(2):
        load_batch(2, "96.9.125.147", "c")
    assert collect_sorted_rows(ChainStore(spark, str(tmp_path)).read()) == [
        (at(60), None, "CN-NoShell", 55, 4, 0, 0, 0, "96.9.125.147,c", 1, 2)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "risk_score", "exploit_count"
    ) == [(55, 4)]


def test_stale_upsert_does_not_restore_deleted_indicator(spark, tmp_path):
    def make_update(update_id, seconds, change_type, indicator="a"):
        fields = {"indicator": indicator, "kind": "ip", "label": "New"}
        return {
            "update_id": update_id,
            "effective_at": at(seconds),
            "change_type": change_type,
            **fields,
        }

    store = IntelStore(spark, str(tmp_path))
    store.seed(
        make_df(
            spark,
            "threat_intel",
            [
                {"indicator": indicator, "kind": "ip", "label": "Old"}
                for indicator in "abc"
            ],
        )
    )
    store.load(1, make_df(spark, "intel_updates", [make_update(1, 10, "remove")]))
    late_updates_df = make_df(
        spark,
        "intel_updates",
        [
            make_update(2, 5, "upsert"),
            make_update(3, 5, "upsert", "b"),
            make_update(4, 20, "rename"),
        ],
    )
    for _ in range(2):
        store.load(2, late_updates_df)
    for indicators_df in (
        store.read(),
        spark.read.parquet(str(tmp_path / "indicators")),
    ):
        assert collect_sorted_rows(
            indicators_df, "indicator", "label", "update_id"
        ) == [("b", "New", 3), ("c", "Old", None)]
    assert collect_sorted_rows(store.quarantine.read(), "update_id", "reason") == [
        (4, "unknown_change")
    ]
    assert store.lookups()[0] == 3


def test_alert_rerun_overwrites_previous_output(spark, odd, tmp_path):
    first_run = correlated_alerts(spark, odd, str(tmp_path)).toArrow()
    second_run = correlated_alerts(spark, odd, str(tmp_path))
    assert_results_equal(spark.read.json(str(tmp_path), second_run.schema), first_run)


def test_evidence_export_is_idempotent_and_preserves_records(spark, odd, tmp_path):
    for _ in range(2):
        manifest = alert_evidence_export(spark, odd, str(tmp_path)).toArrow()
    exported_df = spark.read.parquet(str(tmp_path))
    assert_results_equal(exported_df.select(manifest.column_names), manifest)
    for (name,) in set(collect_sorted_rows(manifest, "log_name")):
        source_table = query_duckdb(odd, f"SELECT * EXCLUDE (arrived_at) FROM {name}")
        assert set(
            collect_sorted_rows(
                exported_df.filter(col("log_name") == name), *source_table.column_names
            )
        ) <= set(collect_sorted_rows(source_table))
