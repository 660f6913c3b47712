"""Row-level detection and enrichment. No shuffle is needed when the indicator lists are small."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripline import schemas
from tripline.config import DEFAULT_RULES, Rules
from tripline.frames import union_by_name
from tripline.functions import iocs
from tripline.functions.rules import is_exploit
from tripline.functions.scoring import request_risk
from tripline.functions.times import processing_time
from tripline.intel import Intel
from tripline.logs import Logs
from tripline.operators.hits import filter_exploit_hits

_NULL_STRING_SQL = "CAST(NULL AS STRING)"
_EMPTY_STRING_ARRAY_SQL = "CAST(array() AS ARRAY<STRING>)"


def classify_requests(
    web_logs: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``is_exploit``, ``threat_actor`` and ``risk_score`` to every request."""
    attributed = intel.attribute(web_logs.withColumn("is_exploit", is_exploit(rules)))
    return attributed.withColumn(
        "risk_score", request_risk(rules, exploit="is_exploit")
    )


def score_exploits(
    exploits: DataFrame, intel: Intel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``threat_actor`` and ``risk_score`` to exploit hits."""
    return intel.attribute(exploits).withColumn("risk_score", request_risk(rules))


def instant_detections(
    web_logs: DataFrame,
    intel: Intel,
    rules: Rules = DEFAULT_RULES,
    now: datetime | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return one attributed, scored detection per exploit request. Passthrough columns in ``keep`` come first."""
    detections = score_exploits(
        filter_exploit_hits(web_logs, rules), intel, rules
    ).withColumns(
        {"detection_time": processing_time(now), "ioc_context": lit(iocs.EMPTY_CONTEXT)}
    )
    return detections.select(*keep, *schemas.INSTANT_DETECTION.names)


def ioc_summaries(logs: Logs, intel: Intel, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract indicators of compromise from every file, process and network event, as columns and as JSON."""

    def select_iocs(
        events: DataFrame,
        log_name: str,
        webshells: str = _EMPTY_STRING_ARRAY_SQL,
        c2: str = _EMPTY_STRING_ARRAY_SQL,
        key_theft: str = "false",
    ) -> DataFrame:
        return events.select(
            lit(log_name).alias("log_name"),
            "record_id",
            expr(webshells).alias("webshells"),
            expr(c2).alias("c2_indicators"),
            expr(key_theft).alias("key_theft"),
        )

    file_iocs = select_iocs(
        intel.with_label(logs.file_events, "hash", "lower(file_hash)", "shell"),
        "file_events",
        webshells=iocs.webshell_evidence_sql("file_path", "file_hash", "shell", rules),
        key_theft=iocs.key_theft_evidence_sql("file_path", _NULL_STRING_SQL, rules),
    )
    process_iocs = select_iocs(
        logs.process_events,
        "process_events",
        key_theft=iocs.key_theft_evidence_sql(_NULL_STRING_SQL, "command_line", rules),
    )
    network_iocs = select_iocs(
        intel.with_mention_flag(
            logs.network_connections, "remote_address", "names_tunnel"
        ),
        "network_connections",
        c2=iocs.c2_evidence_sql("remote_address", "names_tunnel"),
    )
    return union_by_name([file_iocs, process_iocs, network_iocs]).withColumn(
        "ioc_context", expr(iocs.context_sql())
    )
