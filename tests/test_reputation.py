"""External reputation lookups are batched and retried, and service failures drop no rows. All services are stubs."""

import io
import json
import time
import urllib.request
from http.client import IncompleteRead

import pytest

from tests.support import make_df, page_view, request, collect_sorted_rows
from tripline import schemas
from tripline.intel import InlineIntel
from tripline.operators.reputation import (
    HttpService,
    LookupPolicy,
    ReputationDatabase,
    fetch_reputations,
    derive_reputations,
    with_reputation,
)
from tripline.sources.folders import FileDataset
from tripline.streaming.enrichment import detect_with_reputation
from tripline.streaming.job import Job, RunMode


@pytest.fixture
def detections(spark):
    source_ips = ["bad"] * 50 + ["good", None]
    return make_df(
        spark, "web_logs", [request(source_ip=ip) for ip in source_ips]
    ).select("source_ip")


def outcomes(enriched_df):
    return collect_sorted_rows(enriched_df.groupBy(*enriched_df.columns).count())


def test_lookup_deduplicates_addresses_and_retries_on_failure(detections, tmp_path):
    call_log = tmp_path / "calls"
    call_log.touch()

    def flaky_service(addresses):
        with call_log.open("a") as log:
            log.write(",".join(sorted(addresses)) + "\n")
        if len(call_log.read_text().split()) == 1:
            raise ConnectionError("the first call fails")
        return {"bad": "scanner"}

    assert outcomes(
        with_reputation(
            detections,
            fetch_reputations(detections, flaky_service, LookupPolicy(tasks=1)),
        )
    ) == [
        (None, None, "no_address", 1),
        ("bad", "scanner", "listed", 50),
        ("good", None, "unlisted", 1),
    ]
    assert call_log.read_text().split() == ["bad,good", "bad,good"]


def test_lookup_times_out_on_unresponsive_service(detections):
    start_time = time.monotonic()
    reputations_df = fetch_reputations(
        detections, lambda _: time.sleep(30), LookupPolicy(tasks=1, timeout_seconds=0.2)
    )
    enriched_df = with_reputation(detections, reputations_df)
    assert outcomes(enriched_df)[1:] == [
        ("bad", None, "unavailable", 50),
        ("good", None, "unavailable", 1),
    ]
    assert time.monotonic() - start_time < 25


def test_slow_but_healthy_service_resolves_all_addresses(spark):
    def slow_service(addresses):
        time.sleep(0.05)
        return dict.fromkeys(addresses, "seen")

    policy = LookupPolicy(
        tasks=1, calls_per_task=2, addresses_per_call=10, timeout_seconds=1
    )
    reputations_df = fetch_reputations(
        spark.range(1000).selectExpr("string(id) AS source_ip"), slow_service, policy
    )
    assert outcomes(reputations_df.select("lookup_status")) == [("listed", 1000)]


def test_circuit_breaker_opens_after_max_failures(spark, tmp_path):
    def failing_service(_):
        with (tmp_path / "calls").open("a") as log:
            log.write("x")
        raise IncompleteRead(b"{")

    policy = LookupPolicy(
        tasks=1,
        calls_per_task=1,
        addresses_per_call=1,
        backoff_seconds=0,
        max_failures=4,
    )
    reputations_df = fetch_reputations(
        spark.range(500).selectExpr("string(id) AS source_ip"), failing_service, policy
    )
    assert outcomes(reputations_df.select("lookup_status")) == [("unavailable", 500)]
    assert (tmp_path / "calls").read_text() == "xxxx"


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        (["bad"], (None, "unavailable")),
        (None, (None, "unavailable")),
        ({"bad": 0.9}, ("0.9", "listed")),
        ({"bad": {"score": 1}}, ('{"score": 1}', "listed")),
    ],
)
def test_unexpected_response_does_not_fail_task(detections, answer, expected):
    reputations_df = fetch_reputations(
        detections, lambda _: answer, LookupPolicy(tasks=1, backoff_seconds=0)
    )
    assert collect_sorted_rows(reputations_df)[0] == ("bad", *expected)


def test_invalid_database_path_or_url_fails_fast(tmp_path):
    with pytest.raises(OSError):
        ReputationDatabase(str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="HTTP"):
        HttpService("reputation.test/v1")


def test_derives_reputations_from_request_history_and_threat_intel(spark):
    requests = [page_view(source_ip="198.51.100.1", response_code=404)] * 10 + [
        page_view(source_ip="198.51.100.2")
    ]
    requests += [
        page_view(seconds, source_ip="198.51.100.3") for seconds in (0, 2 * 86_400)
    ] + [request()]
    intel_df = make_df(
        spark,
        "threat_intel",
        [{"indicator": "192.0.2.7", "kind": "ip", "label": "Amber"}],
    )
    assert collect_sorted_rows(
        derive_reputations(make_df(spark, "web_logs", requests), intel_df)
    ) == [
        ("192.0.2.1", "attacker_network"),
        ("192.0.2.7", "known_attacker"),
        ("198.51.100.1", "scanner"),
        ("198.51.100.3", "regular_client"),
    ]


def test_job_caches_successful_lookups_but_not_failures(spark, tmp_path):
    input_dataset = FileDataset(
        spark, str(tmp_path / "inbox"), schemas.TABLES["web_logs"]
    )
    emitted = []

    def collect_batch(batch_df, _):
        emitted.extend(collect_sorted_rows(batch_df, "source_ip", "reputation"))

    def failing_service(_):
        raise ConnectionError("the service is down")

    runs = [
        ("a", lambda addresses: dict.fromkeys(addresses, "first answer")),
        ("ab", failing_service),
        ("ab", lambda addresses: dict.fromkeys(addresses, "later answer")),
    ]
    for source_ips, service in runs:
        input_dataset.append(
            make_df(spark, "web_logs", [request(source_ip=ip) for ip in source_ips])
        )
        with Job(spark, str(tmp_path / "job"), RunMode.CATCH_UP) as job:
            detect_with_reputation(
                job, input_dataset.stream(), collect_batch, InlineIntel(), service
            )
    cached_row = ("a", "first answer")
    assert emitted == [
        cached_row,
        cached_row,
        ("b", None),
        cached_row,
        ("b", "later answer"),
    ]


def test_http_client_posts_addresses_as_json(monkeypatch):
    def fake_urlopen(http_request, timeout):
        assert (http_request.get_method(), http_request.full_url, timeout) == (
            "POST",
            "https://reputation.test/v1",
            2,
        )
        return io.StringIO(
            json.dumps(
                dict.fromkeys(json.loads(http_request.data)["addresses"], "scanner")
            )
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpService("https://reputation.test/v1", 2)(("a", "b")) == {
        "a": "scanner",
        "b": "scanner",
    }
