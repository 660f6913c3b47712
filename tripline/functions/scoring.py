"""Risk scores and triage labels for attack chains."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, when

from tripline.config import DEFAULT_RULES, UNKNOWN_ACTOR, Rules
from tripline.functions.sql_text import quoted
from tripline.functions.times import last_instant

SIGNALS = ("exploit", "webshell", "key_theft", "c2")
SIGNAL_COUNTS = tuple(f"{signal}_count" for signal in SIGNALS)

KNOWN_ACTOR_SQL = f"threat_actor != {quoted(UNKNOWN_ACTOR)}"


def risk_score_sql(rules: Rules = DEFAULT_RULES, **conditions: str) -> str:
    """Build SQL for the capped, weighted sum of ``conditions``, keyed by ``RiskWeights`` field. Null counts as false."""
    points = (
        f"IF({condition}, {getattr(rules.weights, name)}, 0)"
        for name, condition in conditions.items()
    )
    return f"least({' + '.join(points)}, {rules.weights.cap})"


def has_known_actor() -> Column:
    """Check whether ``threat_actor`` is a known actor; null if the column is null."""
    return expr(KNOWN_ACTOR_SQL)


def request_risk(rules: Rules = DEFAULT_RULES, exploit: str = "true") -> Column:
    """Score a single request on its actor and exploit signals, since it cannot show later attack stages."""
    return expr(risk_score_sql(rules, known_actor=KNOWN_ACTOR_SQL, exploit=exploit))


def chain_risk(rules: Rules = DEFAULT_RULES, **overrides: str) -> Column:
    """Score a chain from its actor and four signal counts; ``overrides`` replace individual signal conditions."""
    conditions = {signal: f"{signal}_count > 0" for signal in SIGNALS} | overrides
    return expr(risk_score_sql(rules, known_actor=KNOWN_ACTOR_SQL, **conditions))


def chain_time() -> Column:
    """Return a published chain's event time: the last instant of its window, falling back to its detection time."""
    return coalesce(last_instant("window_time"), "detection_time")


def is_alert(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a chain's risk score meets the alert threshold."""
    return col("risk_score") >= rules.alert_score


def priority(rules: Rules = DEFAULT_RULES) -> Column:
    """Assign a chain a priority from P1 to P4. Key theft is at least P2 regardless of score."""
    score = col("risk_score")
    return (
        when((score >= rules.p1_score) & has_known_actor(), "P1")
        .when((score >= rules.p2_score) | (col("key_theft_count") > 0), "P2")
        .when(is_alert(rules), "P3")
        .otherwise("P4")
    )


def chain_status() -> Column:
    """Classify a chain by its progress through the exploit, webshell and key theft stages."""
    reached_exploit = col("exploit_count") > 0
    reached_webshell = reached_exploit & (col("webshell_count") > 0)
    reached_key_theft = reached_webshell & (col("key_theft_count") > 0)
    return (
        when(reached_key_theft, "COMPLETE_CHAIN")
        .when(reached_webshell, "PARTIAL_CHAIN")
        .when(reached_exploit, "INITIAL_EXPLOITATION")
        .otherwise("SUSPICIOUS_ACTIVITY")
    )


def alert_title(rules: Rules = DEFAULT_RULES) -> Column:
    """Build the alert title. A missing host or actor is omitted rather than making the whole title null."""
    actor_suffix = when(has_known_actor(), concat(lit(" by "), "threat_actor"))
    return concat_ws("", lit(rules.alert_headline), "hostname", actor_suffix)
