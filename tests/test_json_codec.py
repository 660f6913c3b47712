"""Strict decoding and lossless encoding of JSON messages."""

import json
import random
from datetime import UTC, datetime

import pytest

from tests.support import query_duckdb, make_df, get_physical_plan, collect_sorted_rows
from tripline import schemas
from tripline.logs import Logs, topic_of
from tripline.operators.log_health import detect_schema_drift
from tripline.plans.ingestion import replay_logs_as_json
from tripline.sources import json_codec

# Synthetic payloads, most deliberately malformed, mapped to their expected rejection reason (None if valid).
EXPECTED_REJECT_REASONS = {
    None: "blank",
    "": "blank",
    " \t\r\n": "blank",
    "\u00a0": "not_object",
    "EOF": "not_object",
    "null": "not_object",
    "17": "not_object",
    "[{}]": "not_object",
    "{} {}": "not_object",
    "{},{}": "not_object",
    "{} trailing": "not_object",
    "{}]": "not_object",
    "}": "not_object",
    "{,}": "not_object",
    "{{}": "not_object",
    "{}}": "not_object",
    '[{"a": 1}': "not_object",
    '{"a": 1} {"a": 2}': "not_object",
    '{"a": {"b": 1}': "not_object",
    '{"a": {}': "not_object",
    '{"a": "}': "not_object",
    '{"a":}': "not_object",
    '{"url_path": "/",}': "not_object",
    "{'url_path': '/'}": "not_object",
    '{"extra": NaN}': "not_object",
    '{"response_code": 007}': "not_object",
    '{"url_path": "raw\ttab"}': "not_object",
    '{"url_path": "cut by a tab\t, "referer": ""}': "not_object",
    '{"url_path": [1,], "referer": ""}': "not_object",
    '{"url_path": "/': "not_object",
    '{"response_code": 200.0}': "bad_field",
    '{"response_code": 2e2}': "bad_field",
    '{"response_code": true}': "bad_field",
    '{"response_code": ""}': "bad_field",
    '{"response_code": [200]}': "bad_field",
    '{"response_code": 2147483648}': "bad_field",
    '{"response_size": 9223372036854775808}': "bad_field",
    '{"timestamp": "2025-02-29T00:00:00Z"}': "bad_field",
    '{"timestamp": "2025-01-24T08:05:00"}': "bad_field",
    '{"timestamp": "2025-01-24T08:05:00Z\\n"}': "bad_field",
    '{"timestamp": "now"}': "bad_field",
    '{"timestamp": {}}': "bad_field",
    "{}": None,
    "{ \n }": None,
    '{"extra": {}}': None,
    '\n {"response_code": null}\n': None,
    '{"Response_Code": "not declared in this case"}': None,
    '{"process_id": "declared only by another topic"}': None,
    '{"response_code": -2147483648, "response_size": -9223372036854775808}': None,
}


def messages(spark, payloads):
    return make_df(
        spark,
        schemas.MESSAGE,
        [{"topic": schemas.WEB_TOPIC, "payload": payload} for payload in payloads],
    )


@pytest.mark.parametrize(
    "declared", [schemas.WEB_LOG, schemas.LOG_TOPICS], ids=["one schema", "by topic"]
)
def test_decode_assigns_expected_reject_reasons(spark, declared):
    assert (
        dict(
            collect_sorted_rows(
                json_codec.decode(messages(spark, EXPECTED_REJECT_REASONS), declared),
                "payload",
                "reason",
            )
        )
        == EXPECTED_REJECT_REASONS
    )


def test_decode_matches_strict_parser_on_fuzzed_payloads(spark):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng, fuzzed_payloads = random.Random(9), set()
    for _ in range(5_000):
        payload = '{"url_path": "/a\\n", "referer": {"b": [1, {}]}, "other": [{"c": "é"}], "user_agent": null}'
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice([*'{}[]",:\\\t 0x', ""])
                + payload[offset + rng.randint(0, 2) :]
            )
        fuzzed_payloads.add(payload)
    decoded = json_codec.decode(messages(spark, fuzzed_payloads), schemas.WEB_LOG)
    assert {
        payload
        for (payload,) in collect_sorted_rows(
            decoded.filter("reason IS NULL"), "payload"
        )
    } == set(filter(is_json_object, fuzzed_payloads))


def test_timestamps_with_different_offsets_decode_to_same_instant(spark):
    timestamps = [
        "2025-01-24T08:05:00.120001Z",
        "2025-01-24T10:05:00.120001+02:00",
        "2025-01-24T04:35:00.1200019-0330",
    ]
    decoded = json_codec.decode(
        messages(spark, [json.dumps({"timestamp": time}) for time in timestamps]),
        schemas.WEB_LOG,
    )
    assert (
        collect_sorted_rows(decoded, "timestamp")
        == [(datetime(2025, 1, 24, 8, 5, 0, 120001, UTC),)] * 3
    )


def test_each_message_is_parsed_once(spark):
    decoded = json_codec.accepted(
        json_codec.decode(messages(spark, ["{}"]).repartition(2), schemas.WEB_LOG)
    )
    assert (
        get_physical_plan(decoded.filter("response_code = 200")).count("from_json(")
        == 1
    )


def test_replayed_logs_round_trip_through_json(spark, odd):
    replayed = replay_logs_as_json(spark, odd)
    for name in Logs._fields:
        log_schema = schemas.LOG_TOPICS[topic_of(name)]
        host_col = "destination_hostname" if name == "web_logs" else "hostname"
        encoded = replayed.filter(replayed.topic == topic_of(name))
        archived = query_duckdb(odd, f"FROM {name}")
        decoded = json_codec.accepted(
            json_codec.decode(encoded.select("record_id", "payload"), log_schema)
        )
        assert collect_sorted_rows(decoded) == collect_sorted_rows(
            archived, "record_id", *log_schema.names
        )
        assert collect_sorted_rows(
            encoded, "record_id", "event_time", "hostname"
        ) == collect_sorted_rows(archived, "record_id", "timestamp", host_col)
        for event_time, payload in collect_sorted_rows(
            encoded, "event_time", "payload"
        ):
            assert "\n" not in payload and list(json.loads(payload)) == log_schema.names
            assert json.loads(payload)["timestamp"] == (
                event_time and event_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            )


def test_schema_drift_reports_json_types_and_counts_duplicate_keys_once(spark):
    payload = r'{"a": "1", "b": 1, "\u0063": "{\"x\\\": 1}", "": [{"k": 1, "k": 2}], "e": 1e999, "b": 2, "referer": null}'
    report = detect_schema_drift(
        messages(spark, [payload, payload + "x"]), schemas.LOG_TOPICS
    )
    assert collect_sorted_rows(
        report, "field_name", "json_type", "messages", "declared"
    ) == [
        ("", "array", 1, False),
        ("a", "string", 1, False),
        ("b", "number", 1, False),
        ("c", "string", 1, False),
        ("e", "number", 1, False),
        ("referer", "null", 1, True),
    ]
