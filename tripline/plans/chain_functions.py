"""Example module of analyst-defined UDFs. Rules can call any of its public functions by name."""

import json


def site_of(hostname: str | None) -> str | None:
    """Return the lowercased part of the hostname after the first dot, or None if there is no dot."""
    _, dot, site = (hostname or "").partition(".")
    return site.lower() if dot else None


def ioc_count(ioc_context: str | None) -> int:
    """Count the indicators listed in an IOC summary. Return 0 if the input is not a JSON object."""
    try:
        summary = json.loads(ioc_context or "")
    except (ValueError, RecursionError):
        return 0
    values = summary.values() if isinstance(summary, dict) else ()
    return sum(len(value) for value in values if isinstance(value, list))
