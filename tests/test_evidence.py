"""The evidence export prefilters records to reduce shuffle size without dropping any matches."""

import re
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    at,
    make_df,
    launch,
    make_logs,
    page_view,
    request,
    collect_sorted_rows,
)
from tripline.config import MINUTE
from tripline.intel import InlineIntel
from tripline.operators import joins
from tripline.operators.evidence import evidence
from tripline.schemas import STRING, TIMESTAMP, make_schema

ALERT_SCHEMA = make_schema(hostname=STRING, detection_window=TIMESTAMP, priority=STRING)


def make_alerts_df(spark, *alerts):
    return make_df(
        spark, ALERT_SCHEMA, [dict(zip(ALERT_SCHEMA.names, alert)) for alert in alerts]
    )


def test_records_far_from_any_alert_are_not_shuffled(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    page_views = [
        page_view(60 * minute, destination_hostname=host)
        for host in ("web1", "web2")
        for minute in range(1_000)
    ]
    evidence_df = evidence(
        make_logs(session, web_logs=page_views),
        make_alerts_df(session, ("web1", at(6_000), "P1")),
        InlineIntel(),
    )
    assert len(evidence_df.collect()) == 31
    evidence_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 2 * 31


def test_prefilter_caps_broadcast_size_and_keeps_all_matches(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "_SLOTS", 8)
    filtered_df = joins.prefilter_by_keys(
        spark.range(100), spark.range(50, 10_000), ["id"]
    )
    assert [row.id for row in sorted(filtered_df.collect()) if row.id >= 50] == list(
        range(50, 100)
    )
    filtered_df.explain("formatted")
    assert re.findall(
        r"BroadcastQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    ) == ["8"]


@pytest.mark.parametrize(
    "margin", [timedelta(), timedelta(seconds=45), 15 * MINUTE], ids=str
)
def test_evidence_is_complete_before_and_after_unix_epoch(spark, margin):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    window_ends = [epoch + minute * MINUTE for minute in (-62, -31, 0, 1, 47)]
    event_times = [
        epoch + timedelta(seconds=seconds) for seconds in range(-6_000, 6_000, 15)
    ]
    logs = make_logs(
        spark, process_events=[launch(timestamp=time) for time in event_times]
    )
    evidence_df = evidence(
        logs,
        make_alerts_df(spark, *(("web1", end, "P2") for end in window_ends)),
        InlineIntel(),
        margin=margin,
    )
    alert_counts = [
        (time, sum(end - MINUTE - margin <= time < end + margin for end in window_ends))
        for time in event_times
    ]
    assert collect_sorted_rows(evidence_df, "timestamp", "alerts") == [
        (time, count) for time, count in alert_counts if count
    ]


def test_null_join_keys_never_match_and_only_duplicates_are_merged(spark):
    duplicates = [request(1, record_id=1), request(1, record_id=1, arrived_at=at(99))]
    same_id_records = [request(2, record_id=2), request(2, record_id=2, url_path=None)]
    null_key_records = [request(None), request(3, destination_hostname=None)]
    logs = make_logs(
        spark,
        web_logs=[
            *duplicates,
            *same_id_records,
            *null_key_records,
            request(4, destination_hostname=""),
        ],
    )
    alerts = make_alerts_df(
        spark, *((host, at(60), "P3") for host in ("web1", "", None))
    )
    assert collect_sorted_rows(
        evidence(logs, alerts, InlineIntel()), "record_id", "hostname", "is_hit"
    ) == [
        (1, "web1", True),
        (2, "web1", False),
        (2, "web1", True),
        (7, "", True),
    ]
    assert (
        collect_sorted_rows(evidence(logs, make_alerts_df(spark), InlineIntel())) == []
    )
