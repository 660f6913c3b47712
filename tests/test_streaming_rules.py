"""Test analyst-defined streaming SQL rules: UDFs, large indicator lists, deployment and preview."""

import json

import pytest

from tests.support import (
    START,
    assert_results_equal,
    query_duckdb,
    collect_sorted_rows,
    write_archive,
)
from tripline import schemas
from tripline.intel import InlineIntel, JoinedIntel, load_intel
from tripline.logs import Logs
from tripline.operators.custom_rules import InvalidRuleError, SqlRuleEngine
from tripline.plans import rules, sql, triage
from tripline.sources.archive import Archive
from tripline.sources.topics import JsonLinesTopic
from tripline.streaming.job import Job, RunMode
from tripline.streaming.rules import StreamingRule

ALL_FUNCTIONS_SQL = """
    SELECT event_time, concat_ws(
        '|', extract_threat_actor(source_ip),
        calculate_risk_score(true, is_toolpane_exploit(url_path, NULL, request_method, NULL), false, false, false),
        extract_ioc_context(NULL, NULL, NULL, NULL)
    ) AS finding FROM web_logs
    UNION ALL SELECT event_time, decode_base64_command(command_line) FROM process_events
    UNION ALL SELECT event_time, extract_ioc_context(file_path, file_hash, NULL, NULL) FROM file_events
    UNION ALL SELECT event_time, extract_ioc_context(NULL, NULL, NULL, remote_address) FROM network_connections
"""
STATELESS_SQL = (
    f"SELECT logged_time(event_time) AS time, finding FROM ({ALL_FUNCTIONS_SQL})"
)
WINDOWED_SQL = f"""
    SELECT logged_time(window.end) AS time, finding, n
    FROM (SELECT window, finding, count(*) AS n FROM ({ALL_FUNCTIONS_SQL}) GROUP BY window(event_time, '1 hour'), finding)
"""


@pytest.fixture
def archive(spark, odd):
    return Archive(spark, odd)


@pytest.fixture
def job(spark, tmp_path):
    return lambda: Job(spark, str(tmp_path / "job"), RunMode.DRAIN)


@pytest.fixture
def long_lists(spark, archive):
    """Return the archive's indicators plus 5,000 that match no logs, some sharing a prefix with the originals."""
    unmatched_df = spark.range(5000).selectExpr(
        "concat(element_at(array('tunnel.test', 'tunnel.', 'x'), int(id % 9 / 3) + 1), id)",
        "element_at(array('ip', 'hash', 'domain'), int(id % 3) + 1)",
        "'unseen'",
    )
    return load_intel(archive.table("threat_intel").union(unmatched_df))


def get_log_topics(archive):
    return {name: archive.topic(name) for name in schemas.LOG_TOPICS}


def get_chain_topics(archive):
    return {schemas.CHAIN_TOPIC: archive.topic(schemas.CHAIN_TOPIC)}


@pytest.mark.parametrize(
    "rule", [STATELESS_SQL, WINDOWED_SQL], ids=["stateless", "windowed"]
)
def test_inline_and_joined_intel_produce_same_results(archive, long_lists, job, rule):
    inline_intel, previews = archive.intel(), []
    assert isinstance(inline_intel, InlineIntel) and isinstance(long_lists, JoinedIntel)
    for intel in (inline_intel, long_lists):
        with job() as preview_job:
            previews.append(
                StreamingRule(rule, get_log_topics(archive), intel=intel).preview(
                    preview_job
                )
            )
    assert (
        previews[0].rows().filter("finding LIKE '%a.tunnel.test.example%'").count() > 0
    )
    assert_results_equal(previews[1].rows(), previews[0].rows())


def test_chain_topic_rule_matches_alert_job_output(spark, odd, archive, job, tmp_path):
    sink = JsonLinesTopic(spark, str(tmp_path / "sink"))
    columns = ("hostname", "threat_actor", "risk_score")
    rule = StreamingRule(
        f"SELECT {', '.join(columns)} FROM attack_chains WHERE risk_score >= 50",
        get_chain_topics(archive),
    )
    with job() as preview_job:
        preview = rule.preview(preview_job)
    assert sink.read().count() == 0
    with job() as deployed_job:
        rule.deploy(deployed_job, sink)
    assert_results_equal(sink.records(schemas.ALERT).select(*columns), preview.rows())

    quarantined_ids = {
        message_id
        for (message_id,) in collect_sorted_rows(
            deployed_job.quarantine.read(), "message_id"
        )
    }
    valid_messages = [
        row
        for row in query_duckdb(odd, "FROM chain_messages").to_pylist()
        if row["message_id"] not in quarantined_ids
    ]
    assert (
        len(valid_messages)
        == query_duckdb(odd, sql.load_statement("ingest_mixed_chains")).num_rows
    )
    alerts_df = triage.critical_alerts(
        spark, write_archive(tmp_path / "kept", chain_messages=valid_messages)
    )
    assert_results_equal(preview.rows(), alerts_df.select(*columns))


def test_streaming_preview_matches_batch_results(
    spark, odd, archive, long_lists, job, tmp_path
):
    decoded_logs = {
        name: query_duckdb(odd, sql.load_statement(f"ingest_{name}"))
        for name in Logs._fields
    }
    tables = {
        name: table.rename_columns({"message_id": "record_id"}).to_pylist()
        for name, table in decoded_logs.items()
    }
    engine = SqlRuleEngine(
        spark,
        Archive(spark, write_archive(tmp_path, **tables)).logs()._asdict(),
        archive.intel(),
    )
    preview_table = rules.stream_rule_preview(spark, odd).toArrow()
    assert (
        len(set(collect_sorted_rows(preview_table, "topic"))) == 3
        and len(set(collect_sorted_rows(preview_table, "decoded_command"))) > 1
    )
    assert_results_equal(preview_table, engine.run(rules.INDICATOR_MATCHES_RULE))
    with job() as preview_job:
        preview = StreamingRule(
            rules.INDICATOR_MATCHES_RULE, get_log_topics(archive), intel=long_lists
        ).preview(preview_job)
    assert_results_equal(preview.rows(), preview_table)


def test_chain_rule_extracts_sites_and_counts_indicators(spark, tmp_path):
    chains = [
        ("a.North.x", 50, '{"a": [1, [2, 3]], "b": {"c": [4]}, "d": []}'),
        ("b.north.X", 90, "[1]"),
        ("b.north.X", 49, '{"a": [1]}'),
        ("solo", 60, "not json"),
        (None, 70, '{"a": [1]}'),
    ]
    fields = ("window_time", "hostname", "risk_score", "ioc_context")
    messages = [
        {"payload": json.dumps(dict(zip(fields, ("2025-01-27T10:00:00Z", *chain))))}
        for chain in chains
    ]
    site_alerts_df = rules.chain_rule_job(
        spark, write_archive(tmp_path, chain_messages=messages)
    )
    assert collect_sorted_rows(site_alerts_df) == [
        (START, None, 2, 1, 1, 70),
        (START, "north.x", 2, 2, 2, 90),
    ]


@pytest.mark.parametrize(
    ("rule", "functions", "complaint"),
    [
        ("SELECT missing FROM attack_chains", "def f(x) -> int: ...", "missing"),
        (
            "SELECT * FROM attack_chains ORDER BY 1 LIMIT 1",
            "def f(x) -> list[str] | None: ...",
            "on a stream",
        ),
        ("SELECT 1 FROM attack_chains", "def f(x:", "cannot be loaded"),
        ("SELECT 1 FROM attack_chains", "from json import loads", "no public function"),
        ("SELECT 1 FROM attack_chains", "def f(x): ...", "return annotation"),
        (
            "SELECT 1 FROM attack_chains",
            "def extract_threat_actor(x) -> str: ...",
            "built-in",
        ),
    ],
)
def test_invalid_rule_raises_before_writing_output(
    spark, archive, job, tmp_path, rule, functions, complaint
):
    (tmp_path / "functions.py").write_text(functions)
    invalid_rule = StreamingRule(
        rule, get_chain_topics(archive), str(tmp_path / "functions.py")
    )
    with pytest.raises(InvalidRuleError, match=complaint), job() as deployed_job:
        invalid_rule.deploy(deployed_job, JsonLinesTopic(spark, str(tmp_path / "sink")))
    assert not list(tmp_path.rglob("part-*"))
