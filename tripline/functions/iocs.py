"""SQL builders for the indicator of compromise (IOC) summary attached to a detection."""

import re

from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.sql_text import matches_any_sql, quoted

# The summary's wire format; consumers rely on its key order and spacing.
_CONTEXT_FORMAT = '{"webshells": [%s], "suspicious_paths": [], "c2_indicators": [%s], "key_theft": %s}'

EMPTY_CONTEXT = _CONTEXT_FORMAT % ("", "", "false")


def webshell_evidence_sql(
    path: str, file_hash: str, hash_label: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Build a SQL array with one entry per matching webshell indicator: family pattern, known name, known hash."""
    family_pattern = rf"(?iu){re.escape(rules.webshell_stem)}\p{{Nd}}*{re.escape(rules.webshell_extension)}"
    entries = (
        f"IF({path} RLIKE {quoted(family_pattern)}, {path}, NULL)",
        f"IF({matches_any_sql('contains', f'lower({path})', rules.webshell_names)}, {path}, NULL)",
        f"concat({hash_label}, ' (hash: ', left({file_hash}, 8), '...)')",
    )
    return f"array_compact(array({', '.join(entries)}))"


def c2_evidence_sql(address: str, has_tunnel_domain: str) -> str:
    """Build a SQL array that holds ``address`` if it contains a known tunnel domain, and is empty otherwise."""
    return f"IF({has_tunnel_domain}, array({address}), CAST(array() AS ARRAY<STRING>))"


def key_theft_evidence_sql(
    path: str, command: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Build a SQL predicate for a known key dump file or a command that references a machine key; never null."""
    is_key_dump = matches_any_sql("contains", f"lower({path})", rules.key_dump_names)
    return f"coalesce({is_key_dump} OR {matches_any_sql('contains', command, rules.key_names)}, false)"


def context_sql(
    webshells: str = "webshells",
    c2_indicators: str = "c2_indicators",
    key_theft: str = "key_theft",
) -> str:
    """Build SQL that serializes the IOC summary as JSON."""
    prefix, after_webshells, after_c2, suffix = map(quoted, _CONTEXT_FORMAT.split("%s"))
    return (
        f"concat({prefix}, {_json_items_sql(webshells)}, {after_webshells}, {_json_items_sql(c2_indicators)}, "
        f"{after_c2}, CAST({key_theft} AS STRING), {suffix})"
    )


def _json_items_sql(array_expr: str) -> str:
    return f"array_join(transform({array_expr}, item -> trim(BOTH '[]' FROM to_json(array(item)))), ', ')"
