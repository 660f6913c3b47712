"""Test secret detection against a Python regex reference. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_no_python_udfs,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tripline.llm import queries
from tripline.llm.secret_scan import (
    ALLOW_LIST,
    Scanner,
    find_secrets,
    peak_entropy,
    redact_secrets,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp2LmX9vRb4TnK8sWd1YhC"


def brute_force(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, regex, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    parts = ["token", "PassWord", "api_key", "ſecret", "=", ":", " ", "'", '"']
    parts += ["AKIA", "AB12CD3", "0af31c9e", "🙂", "\n"]
    texts = [
        *(f"é🙂 secret = '{'x' * size}'" for size in (11, 12)),
        *("AKIA" + "Z" * size for size in (13, 14)),
        *("f" * size for size in (15, 16)),
        "token=secret: longenoughvalue1",
        f"{generate_text(1, 50_000)} {'0123456789abcdef ' * 5000}",
        *("".join(rng.choices(parts, k=150)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    results = collect_sorted_rows(find_secrets(documents(spark, rows, clashing=True)))
    pattern_matches = Counter(
        (doc_id, tuple(span for span in spans if span[0] != "entropy"))
        for doc_id, spans in results
    )
    assert pattern_matches == Counter(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(RANDOM_KEY[: rng.randint(1, 24)], k=rng.randint(0, 60)))
        for _ in range(100)
    ]

    def entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    expected = [
        max((entropy(text[i : i + 20]) for i in range(len(text) - 19)), default=0)
        for text in texts
    ]
    peaks = documents(spark, list(enumerate(texts))).select(
        "doc_id", peak_entropy(col("text"), 20).alias("peak")
    )
    assert [peak for _, peak in collect_sorted_rows(peaks)] == pytest.approx(
        expected, abs=1e-5
    )


def test_entropy_scan_detects_each_key_type_without_false_positives(spark):
    keys = [
        RANDOM_KEY,
        "9F3A7C1E5B8D2046AF71C3E9",
        "JB5WY3DPEHK7X2QMNZ4TRGV6",
        "z" * 245 + RANDOM_KEY + "z" * 900,
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "getElementsByClassNameOrDefault",
        "org/blog/2024/why-quick-foxes-jump",
        "THE_QUICK_BROWN_FOX_JUMPS",
        "3f2b8c1e-9a47-4d65-b0e3-7c51f8a2d946",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "AB1AB1AB1AB1AB1AB1AB1AB1",
    ]
    docs = documents(
        spark,
        [(doc_id, f"🙂 {value}.") for doc_id, value in enumerate(keys + non_secrets)],
    )
    expected = [(("entropy", 2, 2 + len(key)),) for key in keys] + [()] * len(
        non_secrets
    )
    assert [spans for _, spans in collect_sorted_rows(find_secrets(docs))] == expected


def test_allow_list_suppresses_only_entropy_spans(spark):
    docs = documents(spark, [(1, f"token={RANDOM_KEY}")])
    assert collect_sorted_rows(find_secrets(docs), "spans") == [
        ((("assign", 0, 30), ("entropy", 6, 30)),)
    ]
    assert collect_sorted_rows(
        find_secrets(docs, Scanner(allow_list=[*ALLOW_LIST, "^q7Z"])), "spans"
    ) == [((("assign", 0, 30),),)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret = "f0e1d2c3b4a5968778695a4b"
    cases = {
        f'🙂 token = "{secret}" é {RANDOM_KEY}': '🙂 [SECRET]" é [SECRET]',
        f"{secret} and\n{secret}.": "[SECRET] and\n[SECRET].",
        f"{'f' * 16}AKIA{'Z' * 14}": "[SECRET]",
        f"é {secret}" * 3000: "é [SECRET]" * 3000,
    }
    docs = documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS], clashing=True)
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert Counter(collect_sorted_rows(redacted, "doc_id", "text")) == Counter(
        [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_secret_spans_query(spark, sample):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    result = queries.secret_spans(spark, sample)
    assert has_no_python_udfs(result) and "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result, *result.columns[:5]) == sorted(
        build_expected_row(*row) for row in read_table_rows(sample)
    )
