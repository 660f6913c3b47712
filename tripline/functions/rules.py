"""Predicates over log columns for the four detection rules and related checks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lower

from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.sql_text import matches_any_sql, quoted


def exploit_sql(path: str, method: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build a case-insensitive SQL predicate for the exploit method and page. Inputs are not trimmed or decoded."""
    method_matches = f"upper({method}) = {quoted(rules.exploit_method.upper())}"
    path_matches = f"contains(lower({path}), {quoted(rules.exploit_page.lower())})"
    return f"({method} IS NOT NULL AND {path} IS NOT NULL AND {method_matches} AND {path_matches})"


def is_exploit(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a web request matches the exploit rule; never null."""
    return expr(exploit_sql("url_path", "request_method", rules))


def has_webshell_name(file_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a file name matches a known webshell name or family pattern."""
    matches_family = file_name.contains(rules.webshell_stem) & file_name.endswith(
        rules.webshell_extension
    )
    return matches_family | file_name.isin(*rules.webshell_names)


def is_webshell_drop(has_known_hash: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a file event creates a file with a webshell name or hash."""
    return (col("action") == "create") & (
        has_webshell_name(col("file_name"), rules) | has_known_hash
    )


def is_key_theft(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a process references a machine key or runs the key export tool from the configured shell."""
    references_key = expr(matches_any_sql("contains", "command_line", rules.key_names))
    process_matches = col("process_name") == rules.key_tool_process
    return references_key | (
        process_matches & col("command_line").like(rules.key_tool_like)
    )


def is_worker_shell(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a process is a command shell spawned by the web server worker, a sign of webshell activity."""
    return lower("process_name").isin(*rules.command_shells) & (
        lower("parent_process_name") == rules.web_worker
    )


def is_outbound() -> Column:
    """Check whether the reporting host opened the connection."""
    return col("direction") == "outbound"


def is_administrative(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the reporting host connected to a remote administration port."""
    return is_outbound() & col("remote_port").isin(*rules.admin_ports)


def is_upload() -> Column:
    """Check whether a connection is outbound TCP, and therefore subject to the large-upload rule."""
    return (col("protocol") == "tcp") & is_outbound()


def is_c2(is_tunnel: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a connection targets a tunnel domain or a command-and-control port, or is a large upload."""
    is_large_upload = is_upload() & (col("bytes_sent") > rules.large_upload_bytes)
    return is_tunnel | col("remote_port").isin(*rules.c2_ports) | is_large_upload


def is_successful_response() -> Column:
    """Check whether a web request received a 2xx response."""
    return col("response_code").between(200, 299)
