"""Test custom SQL rules and the built-in functions they can call."""

import itertools

import pytest

from tests.support import assert_results_equal, collect_sorted_rows
from tripline.intel import JoinedIntel, load_intel
from tripline.operators import detections, process_hunts
from tripline.operators.custom_rules import InvalidRuleError, SqlRuleEngine
from tripline.plans.detection import SUCCESSFUL_EXPLOITS_RULE, custom_rule_sql
from tripline.sources.archive import Archive


@pytest.fixture
def archive(spark, odd):
    return Archive(spark, odd)


@pytest.fixture
def book(spark, archive):
    return SqlRuleEngine(spark, archive.logs()._asdict())


@pytest.mark.parametrize("load", [load_intel, JoinedIntel])
def test_sql_functions_match_builtin_jobs(spark, odd, archive, load):
    logs = archive.logs()
    inline_intel = archive.intel()
    engine = SqlRuleEngine(spark, logs._asdict(), load(archive.table("threat_intel")))
    classified_df = engine.run("""
        SELECT record_id, is_toolpane_exploit(url_path, query_string, request_method, referer) AS is_exploit,
               extract_threat_actor(source_ip) AS threat_actor
        FROM web_logs""")
    assert_results_equal(
        classified_df,
        detections.classify_requests(logs.web_logs, inline_intel).select(
            classified_df.columns
        ),
    )
    ioc_summaries_df = engine.run(
        """
        SELECT record_id, extract_ioc_context(file_path, file_hash, NULL, NULL) AS ioc_context FROM file_events
        UNION ALL SELECT record_id, extract_ioc_context(NULL, NULL, command_line, NULL) FROM process_events
        UNION ALL SELECT record_id, extract_ioc_context(NULL, NULL, NULL, remote_address) FROM network_connections"""
    )
    assert_results_equal(
        ioc_summaries_df,
        detections.ioc_summaries(logs, inline_intel).select(ioc_summaries_df.columns),
    )
    assert_results_equal(
        engine.run(SUCCESSFUL_EXPLOITS_RULE), custom_rule_sql(spark, odd)
    )


def test_decode_base64_command_matches_encoded_command_hunt(book, archive):
    decoded_df = book.run(
        "SELECT record_id, decode_base64_command(command_line) AS decoded_command FROM process_events"
    )
    assert decoded_df.dropna().count() > 0
    expected_df = process_hunts.find_encoded_commands(archive.table("process_events"))
    assert_results_equal(decoded_df.dropna(), expected_df.select(decoded_df.columns))


def test_risk_score_sums_weights_for_all_signal_combinations(book):
    cases = list(itertools.product(["true", "false", "NULL"], repeat=5))
    values_sql = ", ".join(f"({i}, {', '.join(case)})" for i, case in enumerate(cases))
    scores_df = book.run(
        f"SELECT n, calculate_risk_score(a, b, c, d, e) FROM VALUES {values_sql} AS flags(n, a, b, c, d, e)"
    )
    expected_scores = [
        sum(
            weight for weight, flag in zip((30, 25, 20, 15, 10), case) if flag == "true"
        )
        for case in cases
    ]
    assert collect_sorted_rows(scores_df) == list(enumerate(expected_scores))


def test_rule_supports_braces_comments_and_ctes(book):
    rule = "WITH own AS (SELECT 'aa' AS text FROM web_logs LIMIT 1) SELECT text RLIKE '^a{2}$' FROM own -- twice;"
    assert collect_sorted_rows(book.run(rule)) == [(True,)]


def test_udf_is_callable_but_cannot_override_builtin(book):
    book.add_function("path_depth", lambda path: path and path.count("/") or 0, "int")
    assert collect_sorted_rows(
        book.run("SELECT max(path_depth(url_path)) FROM web_logs")
    ) == [(3,)]
    with pytest.raises(InvalidRuleError, match="built-in"):
        book.add_function("Extract_Threat_Actor", str, "string")


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        ("SELECT missing FROM web_logs", "missing"),
        ("SELECT * FROM other_logs", "other_logs"),
        ("SELECT undefined(url_path) FROM web_logs", "undefined"),
        ("SELECT extract_threat_actor() FROM web_logs", "extract_threat_actor"),
        ("CREATE TABLE copied AS SELECT * FROM web_logs", "Syntax error"),
        ("", "Syntax error"),
    ],
)
def test_invalid_rule_is_rejected_before_execution(book, rule, complaint):
    with pytest.raises(InvalidRuleError, match=complaint):
        book.run(rule)
