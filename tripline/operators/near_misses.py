"""Find rows that fail to match their rule only because of letter case or surrounding spaces.

The rules match text exactly, so an inconsistent log shipper or a deliberate ``machinekey`` causes false negatives.
"""

import operator
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    expr,
    lit,
    sort_array,
    when,
)

from tripline.config import DEFAULT_RULES, Rules
from tripline.frames import union_by_name
from tripline.functions.rules import exploit_sql, has_webshell_name
from tripline.functions.sql_text import matches_any_sql
from tripline.intel import Intel
from tripline.logs import Logs, with_hostname

# One OR branch of a rule: maps each compared field to its (raw match, normalized match) predicates.
_MatchConditions = dict[str, tuple[Column, Column]]


def near_misses(logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return rows that match a rule only after normalization (trimming and lower-casing).

    ``untidy_fields`` lists, in alphabetical order, the fields that prevented the match: those whose raw values
    fail in a rule branch that the normalized row satisfies.
    """
    lowercase_rules = _lowercase_rules(rules)

    def build_conditions(
        field: str, predicate: Callable[[str, Rules], Column]
    ) -> _MatchConditions:
        return {
            field: (
                predicate(field, rules),
                predicate(_normalize_field_sql(field), lowercase_rules),
            )
        }

    def equals(field: str, value: str) -> _MatchConditions:
        return build_conditions(field, lambda field_sql, _: expr(field_sql) == value)

    is_exploit_request = build_conditions(
        "request_method",
        lambda method, ruleset: expr(exploit_sql("url_path", method, ruleset)),
    )

    files = intel.with_label(logs.file_events, "hash", "file_hash", "shell")
    files = intel.with_label(
        files, "hash", _normalize_field_sql("file_hash"), "tidied_shell"
    )
    is_create = equals("action", "create")
    has_shell_name = build_conditions(
        "file_name", lambda name, ruleset: has_webshell_name(expr(name), ruleset)
    )
    has_shell_hash = {
        "file_hash": (col("shell").isNotNull(), col("tidied_shell").isNotNull())
    }

    has_key_name = build_conditions(
        "command_line",
        lambda command, ruleset: expr(
            matches_any_sql("contains", command, ruleset.key_names)
        ),
    )
    uses_key_tool = build_conditions(
        "process_name", lambda name, ruleset: expr(name) == ruleset.key_tool_process
    )
    uses_key_tool |= build_conditions(
        "command_line",
        lambda command, ruleset: expr(command).like(ruleset.key_tool_like),
    )

    connections = intel.with_tunnel_flag(
        logs.network_connections, "remote_address", "tunnel"
    )
    connections = intel.with_tunnel_flag(
        connections, _normalize_field_sql("remote_address"), "tidied_tunnel"
    )
    is_tunnel = {"remote_address": (col("tunnel"), col("tidied_tunnel"))}
    is_c2_port = col("remote_port").isin(*rules.c2_ports)
    is_large = col("bytes_sent") > rules.large_upload_bytes
    is_large_upload = (
        equals("protocol", "tcp")
        | equals("direction", "outbound")
        | {"bytes_sent": (is_large, is_large)}
    )

    return union_by_name(
        [
            _find_log_near_misses(
                "exploit", with_hostname(logs.web_logs), "source_ip", is_exploit_request
            ),
            _find_log_near_misses(
                "webshell",
                files,
                "file_name",
                is_create | has_shell_name,
                is_create | has_shell_hash,
            ),
            _find_log_near_misses(
                "key_theft",
                logs.process_events,
                "command_line",
                has_key_name,
                uses_key_tool,
            ),
            _find_log_near_misses(
                "c2",
                connections,
                "remote_address",
                is_tunnel,
                {"remote_port": (is_c2_port, is_c2_port)},
                is_large_upload,
            ),
        ]
    )


def _find_log_near_misses(
    signal: str, df: DataFrame, indicator: str, *branches: _MatchConditions
) -> DataFrame:
    def matches_branch(branch: _MatchConditions, normalized: bool) -> Column:
        return reduce(
            operator.and_, (predicates[normalized] for predicates in branch.values())
        ).eqNullSafe(True)

    raw_match, normalized_match = (
        reduce(
            operator.or_, (matches_branch(branch, normalized) for branch in branches)
        )
        for normalized in (False, True)
    )
    mismatched_fields = (
        when(matches_branch(branch, True) & ~raw_predicate.eqNullSafe(True), field)
        for branch in branches
        for field, (raw_predicate, _) in branch.items()
    )
    return df.filter(normalized_match & ~raw_match).select(
        lit(signal).alias("signal"),
        "record_id",
        "timestamp",
        "hostname",
        col(indicator).alias("indicator"),
        sort_array(array_distinct(array_compact(array(*mismatched_fields)))).alias(
            "untidy_fields"
        ),
    )


def _normalize_field_sql(field: str) -> str:
    return f"lower(trim({field}))"


def _lowercase_rules(rules: Rules) -> Rules:
    return replace(
        rules,
        webshell_stem=rules.webshell_stem.lower(),
        webshell_extension=rules.webshell_extension.lower(),
        webshell_names=tuple(map(str.lower, rules.webshell_names)),
        key_names=tuple(map(str.lower, rules.key_names)),
        key_tool_process=rules.key_tool_process.lower(),
        key_tool_like=rules.key_tool_like.lower(),
    )
