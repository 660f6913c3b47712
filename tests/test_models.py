"""Evaluate models on holdout labels and check for label leakage."""

import random
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    area_under_roc,
    at,
    connection,
    drop,
    query_duckdb,
    make_df,
    launch,
    make_logs,
    page_view,
    request,
    collect_sorted_rows,
)
from tripline.intel import InlineIntel
from tripline.learning import behaviour, compromise, peers
from tripline.learning.requests import RequestModel
from tripline.plans import ingestion, models, sql
from tripline.plans.workspace import TEST_FROM
from tripline.sources.archive import Archive


def copy_archive_with_table(fleet, target_dir, table_name, query):
    """Copy the archive, replace one table with the result of ``query`` and return the path of the copy."""
    shutil.copytree(
        fleet, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    target_dir.chmod(0o755)
    pq.write_table(query_duckdb(fleet, query), target_dir / f"{table_name}.parquet")
    return str(target_dir)


def compute_holdout_auc(scored):
    holdout = scored.filter("split = 'test'").toArrow().to_pandas()
    assert holdout.label.value_counts().min() >= 25
    return area_under_roc(holdout.label, holdout.score)


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("requests") / "model")


@pytest.fixture(scope="module")
def request_scores(spark, fleet, model_path):
    return models.request_classifier(spark, fleet, model_path)


def test_request_model_detects_malicious_requests(request_scores, fleet):
    splits_sql = f"""
        SELECT record_id, max(malicious) AS label,
               if(label IS NULL, 'unlabelled', if(min(timestamp) < '{TEST_FROM}', 'train', 'test')) AS split
        FROM web_logs LEFT JOIN request_labels USING (record_id) GROUP BY record_id"""
    assert collect_sorted_rows(
        request_scores, "record_id", "label", "split"
    ) == collect_sorted_rows(query_duckdb(fleet, splits_sql))
    assert compute_holdout_auc(request_scores) >= 0.9


def test_request_scores_ignore_holdout_labels(spark, request_scores, fleet, tmp_path):
    flipped_labels_sql = f"""
        SELECT * REPLACE (if(record_id IN (SELECT record_id FROM web_logs WHERE timestamp < '{TEST_FROM}'),
                             malicious, 1 - malicious) AS malicious)
        FROM request_labels ORDER BY label_id DESC"""
    rescored = models.request_classifier(
        spark,
        copy_archive_with_table(
            fleet, tmp_path / "copy", "request_labels", flipped_labels_sql
        ),
    )
    assert collect_sorted_rows(rescored, "record_id", "score") == collect_sorted_rows(
        request_scores, "record_id", "score"
    )


def test_streaming_scores_match_batch_scores(spark, request_scores, fleet, model_path):
    streaming_scores = models.stream_request_scoring(spark, fleet)
    batch_scores = RequestModel.load(model_path).score(
        ingestion.ingest_web_logs(spark, fleet)
    )
    assert collect_sorted_rows(
        streaming_scores, "message_id", "score"
    ) == collect_sorted_rows(batch_scores, "message_id", "score")
    scores_pdf = streaming_scores.toArrow().to_pandas()
    assert area_under_roc(scores_pdf.is_exploit, scores_pdf.score) >= 0.9


@pytest.mark.parametrize(
    "plan", [models.request_classifier, models.host_compromise_model]
)
def test_edge_case_rows_get_valid_scores(spark, odd, plan):
    scores = collect_sorted_rows(plan(spark, odd), "score")
    assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_compromise_model_detects_intrusions_and_ignores_holdout_labels(
    spark, fleet, tmp_path
):
    scored = models.host_compromise_model(spark, fleet)
    assert compute_holdout_auc(scored) >= 0.85
    flipped_labels_sql = f"""
        SELECT * REPLACE (if(hour_start < '{TEST_FROM}', compromised, 1 - compromised) AS compromised)
        FROM host_verdicts"""
    rescored = models.host_compromise_model(
        spark,
        copy_archive_with_table(
            fleet, tmp_path / "copy", "host_verdicts", flipped_labels_sql
        ),
    )
    assert collect_sorted_rows(
        rescored, "hostname", "hour_start", "score"
    ) == collect_sorted_rows(scored, "hostname", "hour_start", "score")


def test_scores_exactly_the_host_hours_with_a_hit_or_verdict(spark, odd):
    host_hours_sql = f"""
        SELECT hostname, date_trunc('hour', timestamp) AS hour_start, max(compromised) FILTER (compromised IN (0, 1))
        FROM (SELECT hostname, hit_time AS timestamp, NULL AS compromised FROM ({sql.load_statement("signal_hits")})
              UNION ALL SELECT hostname, hour_start, compromised FROM host_verdicts)
        WHERE hostname IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
    scored = models.host_compromise_model(spark, odd)
    assert collect_sorted_rows(
        scored, "hostname", "hour_start", "label"
    ) == collect_sorted_rows(query_duckdb(odd, host_hours_sql))


def test_host_hour_features_do_not_leak_future_events(spark):
    verdicts = make_df(
        spark,
        "host_verdicts",
        [{"hostname": "idle", "hour_start": at(5), "compromised": 0}],
    )

    def get_first_hour_features(*future_events):
        logs = make_logs(
            spark, web_logs=[request(3599)], file_events=list(future_events)
        )
        features_df = compromise.build_host_hour_features(
            logs, verdicts, InlineIntel(), TEST_FROM
        )
        return {
            row.hostname: row.features
            for row in features_df.filter(features_df.hour_start == at(0)).collect()
        }

    assert set(get_first_hour_features()) == {"idle", "web1"}
    assert get_first_hour_features(drop(3600)) == get_first_hour_features()


@pytest.mark.parametrize(("archive", "spread_left"), [("fleet", 0.5), ("odd", 1)])
def test_peer_distances_are_exact_and_clusters_are_compact(
    spark, fleet, odd, archive, spread_left
):
    folder = {"fleet": fleet, "odd": odd}[archive]
    launches_sql = """
        SELECT hostname, lower(process_name) AS program, count(DISTINCT record_id) AS launches FROM process_events
        WHERE hostname IS NOT NULL AND process_name IS NOT NULL GROUP BY ALL"""
    counts = (
        query_duckdb(folder, launches_sql)
        .to_pandas()
        .pivot_table("launches", "hostname", "program", fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        models.host_peer_groups(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("hostname")
        .sort_index()
    )
    assert result.launches.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(result.peer_group).mean()
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[result.peer_group].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert set(centroids.index) <= set(range(5))
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= spread_left * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_separates_roles_that_differ_only_in_low_frequency_programs(spark):
    # All hosts run the same 150 programs, each more frequent overall than any of a role's 200 specific programs.
    process_events = spark.range(40 * 350).selectExpr(
        "id AS record_id",
        "string(id % 40) AS hostname",
        "concat(id DIV 40, IF(id DIV 40 < 150, ' of all', concat(' of role ', id % 2))) AS process_name",
    )
    result = collect_sorted_rows(
        peers.peer_groups(process_events, groups=2),
        "hostname",
        "peer_group",
        "distance",
    )
    assert (
        len({(int(host) % 2, group) for host, group, _ in result})
        == len({group for _, group, _ in result})
        == 2
    )
    assert max(distance for *_, distance in result) < 1e-6


def test_exact_iterations_improve_poor_initial_clusters(spark, fleet):
    process_events = Archive(spark, fleet).table("process_events")
    results = (
        peers.peer_groups(process_events, sketch_size=2, tolerance=tolerance).toPandas()
        for tolerance in (1, 0.05)
    )
    initial_cost, final_cost = ((result.distance**2).sum() for result in results)
    assert final_cost < 0.9 * initial_cost


def test_injected_intrusion_ranks_above_high_traffic_hosts(spark):
    rng = random.Random(8)
    traffic = [
        page_view(hour * 3600, destination_hostname=host)
        for host, volume in (("web1", 3), ("web2", 5), ("portal", 200))
        for hour in range(12)
        for _ in range(rng.randint(volume, 2 * volume))
    ]
    event_factories = {
        "file_events": drop,
        "process_events": launch,
        "network_connections": connection,
    }
    logs = make_logs(
        spark,
        web_logs=traffic,
        **{log: [make_event(7200)] * 4 for log, make_event in event_factories.items()},
    )
    ranking = collect_sorted_rows(
        behaviour.ranked_anomalies(logs),
        "anomaly_rank",
        "hostname",
        "hour_start",
        "observed",
    )
    assert len(ranking) == 36 and ranking[0] == (1, "web1", at(7200), 4)


def test_unsupervised_anomaly_scores_agree_with_analyst_verdicts(spark, fleet):
    scores = models.host_behaviour_anomalies(spark, fleet).toArrow().to_pandas()
    scores_by_day = scores.groupby("event_date").anomaly_score
    assert (
        scores.anomaly_rank == scores_by_day.rank(method="min", ascending=False)
    ).all()
    verdicts = query_duckdb(
        fleet, "FROM host_verdicts WHERE compromised IS NOT NULL"
    ).to_pandas()
    labelled_scores = scores.merge(verdicts, on=["hostname", "hour_start"])
    assert (
        area_under_roc(labelled_scores.compromised, labelled_scores.anomaly_score)
        >= 0.75
    )
