"""Logs combined in one DataFrame produce the same timeline as logs in separate DataFrames."""

import pytest

from tests.support import (
    assert_results_equal,
    connection,
    drop,
    make_df,
    launch,
    make_logs,
    get_physical_plan,
    request,
)
from tripline import schemas
from tripline.config import BUILT_IN_INDICATORS
from tripline.intel import MAX_COMPACT_DOMAINS, InlineIntel, JoinedIntel
from tripline.logs import Logs, MixedLogs, topic_of
from tripline.operators.hits import flag_signals, signal_hits
from tripline.schemas import BIGINT, STRING, merge_schemas, make_schema

LISTED_HASH = next(
    indicator for indicator, kind, _ in BUILT_IN_INDICATORS if kind == "hash"
)
# Synthetic record that has the fields of all four log types and matches every detection rule.
ALL_SIGNALS_RECORD = {
    **request(),
    **launch(),
    **drop(file_hash=LISTED_HASH),
    **connection(hostname="db1", process_id=7),
}
RECORDS = [
    {**ALL_SIGNALS_RECORD, "record_id": 1},
    {**ALL_SIGNALS_RECORD, "record_id": 1},
    *({**ALL_SIGNALS_RECORD, name: None} for name in ALL_SIGNALS_RECORD),
    *(
        {**ALL_SIGNALS_RECORD, name: ""}
        for name, value in ALL_SIGNALS_RECORD.items()
        if isinstance(value, str)
    ),
    {},
]


def make_mixed_logs(spark, log_names, records):
    schema = merge_schemas(
        make_schema(record_id=BIGINT, topic=STRING),
        *(schemas.TABLES[name] for name in log_names),
    )
    rows = [
        {"record_id": record_id, "topic": topic_of(name), **record}
        for name in Logs._fields
        for record_id, record in enumerate(records, start=1)
    ]
    return MixedLogs.split(make_df(spark, schema, rows), log_names)


@pytest.mark.parametrize("records", [RECORDS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "names",
    [Logs._fields, ["web_logs"], ["file_events", "network_connections"]],
    ids="+".join,
)
def test_records_use_only_the_rule_and_fields_of_their_log_type(spark, names, records):
    separate_logs = make_logs(spark, **dict.fromkeys(names, records))
    assert_results_equal(
        flag_signals(make_mixed_logs(spark, names, records), InlineIntel()),
        flag_signals(separate_logs, InlineIntel()),
    )


def test_large_indicator_lists_are_joined_per_log_type(spark):
    logs = make_mixed_logs(spark, Logs._fields, RECORDS)
    result = signal_hits(
        logs, JoinedIntel(spark.createDataFrame(BUILT_IN_INDICATORS, schemas.INDICATOR))
    )
    assert get_physical_plan(result).index("Union") < get_physical_plan(result).index(
        "Join"
    )
    assert_results_equal(result, signal_hits(logs, InlineIntel()))


def test_large_inline_domain_lists_are_matched_per_log_type(spark):
    logs = make_mixed_logs(spark, Logs._fields, RECORDS)
    domains = [
        (f"tunnel{index}.example", "domain", "x")
        for index in range(MAX_COMPACT_DOMAINS + 1)
    ]
    small_list_hits, large_list_hits = (
        signal_hits(logs, InlineIntel([*BUILT_IN_INDICATORS, *extra_domains]))
        for extra_domains in ([], domains)
    )
    assert "Union" in get_physical_plan(
        large_list_hits
    ) and "Union" not in get_physical_plan(small_list_hits)
    assert_results_equal(large_list_hits, small_list_hits)
