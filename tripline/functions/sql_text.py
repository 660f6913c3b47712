"""Helpers for building SQL expression strings."""

from collections.abc import Iterable, Mapping


def quoted(text: str) -> str:
    """Return ``text`` as a SQL string literal, escaping quotes, backslashes and ``${...}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        + "'"
    )


def is_in_sql(value: str, choices: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether ``value`` is in ``choices``."""
    literals = ", ".join(map(quoted, choices))
    return f"({value} IN ({literals}))" if literals else "false"


def matches_any_sql(function: str, value: str, choices: Iterable[str]) -> str:
    """Build a SQL predicate that is true if ``function(value, choice)``, e.g. ``contains``, holds for any choice."""
    return _balanced_or_sql(
        [f"{function}({value}, {quoted(choice)})" for choice in choices]
    )


def _balanced_or_sql(predicates: list[str]) -> str:
    """Combine ``predicates`` into a balanced OR tree to keep the expression shallow."""
    if len(predicates) < 2:
        return predicates[0] if predicates else "false"
    middle = len(predicates) // 2
    return f"({_balanced_or_sql(predicates[:middle])} OR {_balanced_or_sql(predicates[middle:])})"


def map_lookup_sql(key: str, mapping: Mapping[str, str]) -> str:
    """Build a SQL expression that looks up ``key`` in ``mapping``, returning null if it is missing.

    Spark scans map literals linearly, so a hash-based membership check filters out missing keys first.
    """
    if not mapping:
        return "CAST(NULL AS STRING)"
    entries = ", ".join(
        f"{quoted(name)}, {quoted(value)}" for name, value in mapping.items()
    )
    return f"CASE WHEN {is_in_sql(key, mapping)} THEN map({entries})[{key}] END"
