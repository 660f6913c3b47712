"""Source IP reputation lookups that call an external service from executors, with timeouts and retries."""

import json
import math
import threading
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    nullif,
    regexp_extract,
    when,
)

from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.rules import is_exploit
from tripline.functions.times import utc_date
from tripline.operators.joins import lookup_join
from tripline.schemas import STRING, make_schema

LOOKUP_RESULT_SCHEMA = make_schema(
    source_ip=STRING, reputation=STRING, lookup_status=STRING
)

# Takes a batch of IP addresses and returns a verdict for each known one. Serialized and sent to the executors.
ReputationService = Callable[[Sequence[str]], Mapping[str, object]]


@dataclass(frozen=True)
class HttpService:
    """HTTP client that POSTs ``{"addresses": [...]}`` and expects a JSON object mapping addresses to verdicts."""

    url: str
    timeout_seconds: float = 5

    def __post_init__(self):
        url = urlsplit(self.url)
        if url.scheme not in ("http", "https") or not url.hostname:
            raise ValueError(f"{self.url} is no HTTP address.")

    def __call__(self, addresses: Sequence[str]) -> Mapping[str, object]:
        body = json.dumps({"addresses": list(addresses)}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


@dataclass(frozen=True)
class ReputationDatabase:
    """A Parquet table of ``source_ip`` and ``reputation``, maintained by another job and re-read on every call.

    ``path`` must be readable by PyArrow. It is validated on construction so a bad path is not mistaken for an outage.
    """

    path: str

    def __post_init__(self):
        self([""])

    def __call__(self, addresses: Sequence[str]) -> Mapping[str, object]:
        filters = [("source_ip", "in", list(addresses))]
        matches = pq.read_table(
            self.path, columns=["source_ip", "reputation"], filters=filters
        )
        return dict(zip(*matches.to_pydict().values()))


@dataclass(frozen=True)
class LookupPolicy:
    """Concurrency, retry and circuit breaker settings for reputation lookups.

    At most ``tasks * calls_per_task`` calls are awaited at a time, and each times out after ``timeout_seconds``.
    After ``max_failures`` consecutive failures, a task opens its circuit breaker for ``rest_seconds``. Lookups
    continue for as long as the service keeps responding.
    """

    tasks: int = 8
    calls_per_task: int = 4
    addresses_per_call: int = 500
    attempts: int = 3
    backoff_seconds: float = 0.1
    timeout_seconds: float = 10
    max_failures: int = 8
    rest_seconds: float = 30
    remember_seconds: float = 3600


def derive_reputations(
    web_logs: DataFrame,
    indicators: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_requests: int = 10,
    min_days: int = 3,
) -> DataFrame:
    """Derive a ``reputation`` for each classifiable ``source_ip``, in the schema read by ``ReputationDatabase``.

    The first matching label applies: ``known_attacker`` (listed indicator), ``attacker_network`` (same /24 as a
    listed IP), ``scanner`` (at least ``min_requests`` requests, mostly with error responses), or ``regular_client``
    (seen over a span of at least ``min_days``, with most requests not matching the exploit rule).
    """
    listed_ips = (
        indicators.filter(col("kind") == "ip")
        .select(col("indicator").alias("source_ip"))
        .distinct()
    )
    listed_subnets = listed_ips.select(
        _extract_subnet_prefix().alias("network"), lit(True).alias("is_near")
    ).distinct()
    day = utc_date("timestamp")
    request_count = count("*")
    history = web_logs.dropna(subset="source_ip").groupBy("source_ip")
    history = history.agg(
        when(
            (request_count >= min_requests)
            & (2 * count_if(col("response_code") >= 400) > request_count),
            "scanner",
        )
        .when(
            (datediff(F.max(day), F.min(day)) + 1 >= min_days)
            & (2 * count_if(is_exploit(rules)) < request_count),
            "regular_client",
        )
        .alias("conduct")
    )
    sources = history.join(
        listed_ips.withColumn("is_listed", lit(True)), "source_ip", "full"
    )
    verdict = when(col("is_listed"), "known_attacker").when(
        col("is_near"), "attacker_network"
    )
    enriched = lookup_join(
        sources.withColumn("network", _extract_subnet_prefix()),
        listed_subnets,
        ["network"],
        "left",
    )
    return enriched.select(
        "source_ip", verdict.otherwise(col("conduct")).alias("reputation")
    ).dropna()


def fetch_reputations(
    df: DataFrame, service: ReputationService, policy: LookupPolicy = LookupPolicy()
) -> DataFrame:
    """Return one lookup result per distinct ``source_ip`` in ``df``. Non-string verdicts are serialized as JSON.

    The status is ``listed``, ``unlisted``, or ``unavailable`` after repeated failures or invalid responses.
    """
    addresses = (
        df.select("source_ip")
        .dropna()
        .distinct()
        .repartition(policy.tasks, "source_ip")
    )
    return addresses.sortWithinPartitions("source_ip").mapInArrow(
        partial(_lookup_partition, service, policy), LOOKUP_RESULT_SCHEMA
    )


def with_reputation(df: DataFrame, lookup_results: DataFrame) -> DataFrame:
    """Add ``reputation`` and ``lookup_status`` columns. The status is ``no_address`` for rows with no source IP."""
    status = coalesce("lookup_status", lit("no_address")).alias("lookup_status")
    return lookup_join(df, lookup_results, ["source_ip"], "left").select(
        *df.columns, "reputation", status
    )


def _extract_subnet_prefix() -> Column:
    return nullif(regexp_extract("source_ip", r"^(\d+\.\d+\.\d+)\.\d+\z", 1), lit(""))


def _lookup_partition(
    service: ReputationService, policy: LookupPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    client = _Client(service, policy)
    with ThreadPoolExecutor(policy.calls_per_task) as pool:
        for batch in batches:
            yield from pool.map(
                client.answers,
                batched(batch["source_ip"].to_pylist(), policy.addresses_per_call),
            )


class _Client:
    """Per-task service client with retries, timeouts and a circuit breaker."""

    def __init__(self, service: ReputationService, policy: LookupPolicy):
        self._service = service
        self._policy = policy
        self._failures = 0
        self._resting_until = -math.inf

    def answers(self, addresses: Sequence[str]) -> pa.RecordBatch:
        verdicts = self._ask(addresses)
        if verdicts is None:
            verdicts, statuses = [None] * len(addresses), ["unavailable"] * len(
                addresses
            )
        else:
            statuses = [
                "unlisted" if verdict is None else "listed" for verdict in verdicts
            ]
        columns = [
            pa.array(values, pa.string()) for values in (addresses, verdicts, statuses)
        ]
        return pa.record_batch(columns, LOOKUP_RESULT_SCHEMA.names)

    def _ask(self, addresses: Sequence[str]) -> list[str | None] | None:
        for attempt in range(self._policy.attempts):
            if time.monotonic() < self._resting_until:
                break
            time.sleep(self._policy.backoff_seconds * (2**attempt - 1))
            try:
                verdicts = _parse_verdicts(self._call(addresses), addresses)
            except (OSError, ValueError, HTTPException):
                self._failures += 1
                if self._failures >= self._policy.max_failures:
                    self._resting_until = time.monotonic() + self._policy.rest_seconds
            else:
                self._failures = 0
                return verdicts
        return None

    def _call(self, addresses: Sequence[str]) -> object:
        """Call the service in a daemon thread, which is abandoned on timeout."""
        future = Future()

        def call_service() -> None:
            try:
                future.set_result(self._service(addresses))
            except Exception as error:
                future.set_exception(error)

        threading.Thread(target=call_service, daemon=True).start()
        return future.result(self._policy.timeout_seconds)


def _parse_verdicts(response: object, addresses: Sequence[str]) -> list[str | None]:
    if not isinstance(response, Mapping):
        raise ValueError("The service did not answer with an object of verdicts.")

    def serialize_verdict(verdict: object) -> str:
        text = verdict if isinstance(verdict, str) else json.dumps(verdict, default=str)
        return text.encode(errors="replace").decode()

    return [
        None if verdict is None else serialize_verdict(verdict)
        for verdict in map(response.get, addresses)
    ]
