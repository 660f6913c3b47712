"""Threat intelligence lookups for attacker IP addresses, webshell hashes and tunnel domains.

Small indicator lists are inlined as literals, which avoids a join and lets rules filter at the scan.
Larger lists stay distributed and are joined. Both strategies return the same results and never add or drop rows.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    length,
    lit,
    size,
    sort_array,
    split,
)

from tripline.config import BUILT_IN_INDICATORS, UNKNOWN_ACTOR
from tripline.functions.sql_text import map_lookup_sql, matches_any_sql, quoted
from tripline.operators.joins import lookup_join
from tripline.session import materialize_as_table, materialize_with_metric

KINDS = ("ip", "hash", "domain")

MAX_INLINE_INDICATORS = 1_000
# Inline domains are checked sequentially, so inlining only pays off for much shorter lists.
MAX_INLINE_DOMAINS = 200
# Well above this limit, one filter combining all four rules uses more CPU time than four separate filters.
MAX_COMPACT_DOMAINS = 20


class Intel(ABC):
    """Interface for indicator lookups. ``value`` and ``address`` are SQL expressions over the input rows."""

    @abstractmethod
    def label_sql(self, kind: str, value: str) -> str:
        """Build SQL that returns the label of ``value`` among indicators of this ``kind``, or null if unmatched."""

    @abstractmethod
    def domain_index_sql(self) -> str:
        """Build SQL for the domain array that ``mentions_domain_sql`` searches."""

    @abstractmethod
    def mentions_domain_sql(self, address: str, index: str) -> str:
        """Build a streaming-safe predicate that checks whether ``address`` contains a listed domain, given ``index``."""

    @abstractmethod
    def with_label(self, df: DataFrame, kind: str, value: str, name: str) -> DataFrame:
        """Add column ``name`` with the label of ``value`` among indicators of this ``kind``, or null if unmatched."""

    @abstractmethod
    def with_tunnel_flag(self, df: DataFrame, address: str, name: str) -> DataFrame:
        """Add a non-null flag ``name`` that is true if ``address`` is a subdomain of a listed domain."""

    @abstractmethod
    def with_mention_flag(self, df: DataFrame, address: str, name: str) -> DataFrame:
        """Add a non-null flag ``name`` that is true if ``address`` contains a listed domain. Batch only."""

    def is_compact(self) -> bool:
        """Return whether every lookup is a short expression that needs no join."""
        return False

    def attribute(
        self, df: DataFrame, address: str = "source_ip", name: str = "threat_actor"
    ) -> DataFrame:
        """Add column ``name`` with the threat actor for an exact match on ``address``, defaulting to ``Unknown``."""
        return self.with_label(df, "ip", address, name).fillna({name: UNKNOWN_ACTOR})


class InlineIntel(Intel):
    """Inline lookups for small lists of ``(indicator, kind, label)``. Defaults to the built-in indicators."""

    def __init__(
        self, indicators: Iterable[tuple[str, str, str]] = BUILT_IN_INDICATORS
    ):
        self._lists: dict[str, dict[str, str]] = {kind: {} for kind in KINDS}
        for indicator, kind, label in sorted(indicators):
            self._lists[kind].setdefault(indicator, label)

    def is_compact(self) -> bool:
        return len(self._lists["domain"]) <= MAX_COMPACT_DOMAINS

    def label_sql(self, kind: str, value: str) -> str:
        return map_lookup_sql(value, self._lists[kind])

    def domain_index_sql(self) -> str:
        return "NULL"

    def mentions_domain_sql(self, address: str, index: str = "NULL") -> str:
        return f"coalesce({matches_any_sql('contains', address, self._lists['domain'])}, false)"

    def with_label(self, df: DataFrame, kind: str, value: str, name: str) -> DataFrame:
        return df.withColumn(name, expr(self.label_sql(kind, value)))

    def with_tunnel_flag(self, df: DataFrame, address: str, name: str) -> DataFrame:
        is_subdomain = matches_any_sql(
            "endswith", address, [f".{domain}" for domain in self._lists["domain"]]
        )
        return df.withColumn(name, expr(f"{address} IS NOT NULL AND {is_subdomain}"))

    def with_mention_flag(self, df: DataFrame, address: str, name: str) -> DataFrame:
        return df.withColumn(name, expr(self.mentions_domain_sql(address)))


class JoinedIntel(Intel):
    """Equi-join lookups for indicator lists of any size."""

    def __init__(self, indicators: DataFrame):
        self._indicators = indicators.groupBy("kind", "indicator").agg(
            F.min("label").alias("label")
        )

    def _list(self, kind: str) -> DataFrame:
        return self._indicators.filter(col("kind") == kind).select(
            col("indicator").alias("_sought"), "label"
        )

    @cached_property
    def _view(self) -> str:
        return _register_temp_view(self._indicators)

    @cached_property
    def _domain_index(self) -> tuple[str, int]:
        """The name of a single-row view holding a sorted domain array, and the size of that array.

        Domains that have another listed domain as a prefix are dropped. A substring search cannot use a join
        inside a SQL function on a stream, so each task of such a rule receives the full array (about 25 MB per
        million domains). The other indicator lists, and all built-in jobs, still use joins.
        """
        domains = self._list("domain").select("_sought")
        prefix = explode(
            expr(
                "transform(sequence(1, length(_sought)), size -> left(_sought, size - 1))"
            )
        )
        prefixes = domains.select(
            col("_sought").alias("domain"), prefix.alias("_sought")
        ).filter("domain != ''")
        prefix_free = domains.exceptAll(
            lookup_join(prefixes, domains, ["_sought"], "left_semi").select("domain")
        )
        index = prefix_free.agg(sort_array(collect_list("_sought")).alias("domains"))
        materialized, count = materialize_with_metric(
            index, F.max(size("domains")), materialize_as_table
        )
        return _register_temp_view(materialized), count

    @cached_property
    def _domain_sizes(self) -> tuple[list[int], list[int]]:
        """The distinct domain lengths, in DNS labels and in characters. At most a few hundred values."""
        label_count = size(split("_sought", r"\."))
        sizes = (
            self._list("domain")
            .agg(collect_set(label_count), collect_set(length("_sought")))
            .first()
        )
        return sorted(sizes[0]), sorted(sizes[1])

    def _pieces_sql(self, address: str) -> str:
        """Build SQL for all substrings of ``address`` whose length matches that of a listed domain."""
        lengths = (
            f"CAST(array({', '.join(map(str, self._domain_sizes[1]))}) AS ARRAY<INT>)"
        )
        substrings = f"transform(sequence(1, length({address}) - width + 1), start -> substr({address}, start, width))"
        return f"flatten(transform(filter({lengths}, width -> width <= length({address})), width -> {substrings}))"

    def label_sql(self, kind: str, value: str) -> str:
        condition = f"listed.kind = {quoted(kind)} AND listed.indicator = {value}"
        return f"(SELECT min(listed.label) FROM {self._view} listed WHERE {condition})"

    def domain_index_sql(self) -> str:
        return f"(SELECT domains FROM {self._domain_index[0]})"

    def mentions_domain_sql(self, address: str, index: str) -> str:
        """Binary-search ``index`` for each suffix of ``address``; only the last domain <= a suffix can prefix it."""
        strides = ", ".join(
            str(1 << bit)
            for bit in reversed(range(max(self._domain_index[1], 1).bit_length()))
        )
        suffix = f"substr({address}, start, {max(self._domain_sizes[1], default=0)})"
        step = f"(passed, stride) -> IF(get({index}, passed + stride - 1) <= rest, passed + stride, passed)"
        match = f"startswith(rest, get({index}, aggregate(array({strides}), 0, {step}) - 1))"
        return f"coalesce(exists(transform(sequence(1, length({address})), start -> {suffix}), rest -> {match}), false)"

    def with_label(self, df: DataFrame, kind: str, value: str, name: str) -> DataFrame:
        labels = self._list(kind).withColumnRenamed("label", name)
        return lookup_join(
            df.withColumn("_sought", expr(value)), labels, ["_sought"], "left"
        ).select(*df.columns, name)

    def with_tunnel_flag(self, df: DataFrame, address: str, name: str) -> DataFrame:
        flagged = df.withColumn(name, lit(False))
        for label_count in self._domain_sizes[0]:
            parent_domain = (
                f"nullif(substring_index({address}, '.', -{label_count}), {address})"
            )
            labelled = self.with_label(flagged, "domain", parent_domain, "_service")
            flagged = labelled.withColumn(
                name, col(name) | col("_service").isNotNull()
            ).drop("_service")
        return flagged

    def with_mention_flag(self, df: DataFrame, address: str, name: str) -> DataFrame:
        keyed = df.withColumn("_address", expr(address))
        addresses = keyed.select("_address").distinct()
        substrings = addresses.withColumn(
            "_sought", explode(expr(self._pieces_sql("_address")))
        )
        matches = lookup_join(
            substrings, self._list("domain"), ["_sought"], "left_semi"
        )
        address_flags = matches.select("_address", lit(True).alias(name)).distinct()
        return (
            lookup_join(keyed, address_flags, ["_address"], "left")
            .select(*df.columns, name)
            .fillna({name: False})
        )


def _register_temp_view(df: DataFrame) -> str:
    name = f"indicators_{uuid.uuid4().hex}"
    df.createTempView(name)
    return name


def load_intel(indicators: DataFrame) -> Intel:
    """Build lookups from a table of ``indicator``, ``kind`` and ``label``, inlining it if it is small enough.

    Duplicate indicators keep the minimum label.
    """
    valid_df = (
        indicators.select("indicator", "kind", "label")
        .dropna()
        .filter(col("kind").isin(*KINDS))
    )
    head = valid_df.take(MAX_INLINE_INDICATORS + 1)
    if (
        len(head) <= MAX_INLINE_INDICATORS
        and sum(row.kind == "domain" for row in head) <= MAX_INLINE_DOMAINS
    ):
        return InlineIntel(head)
    return JoinedIntel(valid_df)
