"""Run analyst-defined SQL detection rules over tables or streams."""

import inspect
import runpy
import threading
import typing
from collections.abc import Callable, Mapping
from types import NoneType, UnionType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tripline.config import DEFAULT_RULES, UNKNOWN_ACTOR, Rules
from tripline.functions import iocs
from tripline.functions.encodings import (
    truncate_for_display_sql,
    decode_base64_payload_sql,
)
from tripline.functions.rules import exploit_sql
from tripline.functions.scoring import SIGNALS, risk_score_sql
from tripline.functions.sql_text import quoted
from tripline.intel import InlineIntel, Intel

# Function names are session-scoped, so an engine's definitions must not be replaced until its rule is resolved.
_REGISTRATION_LOCK = threading.Lock()
_FUNCTIONS_MODULE = "analyst_functions"
_SQL_TYPES = {
    str: "string",
    int: "bigint",
    float: "double",
    bool: "boolean",
    bytes: "binary",
}


class InvalidRuleError(ValueError):
    """Raised when a rule is not a query, has an unresolved reference, or comes with an invalid UDF file."""


class SqlRuleEngine:
    """Runs SQL rules over named ``tables``. Rules can call the built-in functions and any registered UDFs.

    ===================================================================  =======================================
    ``is_toolpane_exploit(path, query, method, referer)``                the exploit rule
    ``extract_threat_actor(ip)``                                         attribution
    ``calculate_risk_score(known_actor, exploit, webshell, theft, c2)``  the risk score
    ``decode_base64_command(command)``                                   the suspicious text in a command
    ``extract_ioc_context(file_path, file_hash, command, url)``          the indicator summary, as JSON
    ===================================================================  =======================================

    Spark inlines these into the query, so they run as fast as they do in the built-in jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        intel: Intel | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._tables = dict(tables)
        self._built_ins = _built_in_functions(intel or InlineIntel(), rules)

    def add_function(self, name: str, function: Callable, return_type: str) -> None:
        """Register a scalar Python function as an Arrow-optimized UDF called ``name``."""
        if name.lower() in self._built_ins:
            raise InvalidRuleError(
                f"{name} is a built-in function and cannot be replaced."
            )
        self._spark.udf.register(name, udf(function, return_type, useArrow=True))

    def add_functions_from(self, path: str) -> None:
        """Execute the Python file at ``path`` and register every public function it defines as a UDF.

        Each must be annotated to return ``str``, ``int``, ``float``, ``bool``, ``bytes`` or a list of one of them,
        optionally ``| None``. The functions are serialized with the tasks, so executors need no copy of the file.
        """
        try:
            namespace = runpy.run_path(str(path), run_name=_FUNCTIONS_MODULE)
            functions = {
                name: (value, typing.get_type_hints(value).get("return"))
                for name, value in namespace.items()
                if inspect.isfunction(value)
                and value.__module__ == _FUNCTIONS_MODULE
                and not name.startswith("_")
            }
        except Exception as error:
            raise InvalidRuleError(f"{path} cannot be loaded: {error!r}") from error
        if not functions:
            raise InvalidRuleError(f"{path} defines no public function.")
        for name, (function, return_annotation) in functions.items():
            self.add_function(name, function, _sql_type(name, return_annotation))

    def run(self, rule: str) -> DataFrame:
        """Return the rows selected by ``rule``. The query is validated eagerly, before any data is read or written."""
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in self._tables
        )
        subquery = rule.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        try:
            with _REGISTRATION_LOCK:
                self._define_functions_used_by(rule)
                # Wrapping the rule in a subquery restricts it to queries: DDL and DML statements fail to parse.
                return self._spark.sql(
                    f"WITH {ctes} SELECT * FROM ({subquery}\n)", **self._tables
                )
        except AnalysisException as error:
            raise InvalidRuleError(
                f"The rule is not a valid query: {str(error).strip().splitlines()[0]}"
            ) from error

    def _define_functions_used_by(self, sql_text: str) -> None:
        for name, definition in self._built_ins.items():
            if name in sql_text.lower():
                self._define_functions_used_by(definition)
                self._spark.sql(
                    f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}"
                )


def _sql_type(name: str, annotation: object) -> str:
    origin = typing.get_origin(annotation)
    type_args = set(typing.get_args(annotation)) - {NoneType}
    if len(type_args) == 1 and origin in (list, typing.Union, UnionType):
        inner_type = _sql_type(name, type_args.pop())
        return f"array<{inner_type}>" if origin is list else inner_type
    if annotation not in _SQL_TYPES:
        raise InvalidRuleError(
            f"{name} needs a return annotation of str, int, float, bool, bytes or a list of them."
        )
    return _SQL_TYPES[annotation]


def _built_in_functions(intel: Intel, rules: Rules) -> dict[str, str]:
    """Return the SQL signature and body of each built-in function, keyed by name."""
    flags = ("known_actor", *SIGNALS)
    event_params = "file_path STRING, file_hash STRING, command STRING, url STRING"
    # Lookups in large indicator lists are subqueries, which array functions accept only when passed as a parameter.
    lookups = (
        f"{intel.label_sql('hash', 'lower(file_hash)')}, {intel.domain_index_sql()}"
    )
    context = iocs.context_sql(
        iocs.webshell_evidence_sql("file_path", "file_hash", "shell", rules),
        iocs.c2_evidence_sql("url", intel.mentions_domain_sql("url", "domains")),
        iocs.key_theft_evidence_sql("file_path", "command", rules),
    )
    definitions = {
        "is_toolpane_exploit": (
            "path STRING, query STRING, method STRING, referer STRING",
            exploit_sql("path", "method", rules),
        ),
        "extract_threat_actor": (
            "ip STRING",
            f"coalesce({intel.label_sql('ip', 'ip')}, {quoted(UNKNOWN_ACTOR)})",
        ),
        "calculate_risk_score": (
            ", ".join(f"{flag} BOOLEAN" for flag in flags),
            risk_score_sql(rules, **{flag: flag for flag in flags}),
        ),
        "decode_base64_command": (
            "command STRING",
            truncate_for_display_sql(
                decode_base64_payload_sql("command", rules), rules
            ),
        ),
        "extract_ioc_context": (
            event_params,
            f"ioc_context_from_lookups(file_path, file_hash, command, url, {lookups})",
        ),
        "ioc_context_from_lookups": (
            f"{event_params}, shell STRING, domains ARRAY<STRING>",
            context,
        ),
    }
    return {
        name: f"({parameters}) RETURN {body}"
        for name, (parameters, body) in definitions.items()
    }
