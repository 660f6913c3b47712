"""Test word-level and byte-level substring deduplication against a brute-force reference."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import collect_sorted_rows
from tripline.llm import queries, repeats
from tripline.llm.runs import RECORD_DTYPE, find_duplicate_records
from tripline.llm.substring_dedup import remove_repeated_words
from tripline.llm.suffix_dedup import longest_previous_factors, remove_repeated_bytes


def brute_force(rows, tokenize, window):
    """Yield each row's ID, token count, removed count, removed spans and retained tokens (words or bytes)."""
    sequences = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, tokens in sorted(entry for entry in sequences if entry[0] is not None):
        for start in range(len(tokens) - window + 1):
            min_id_by_ngram.setdefault(tokens[start : start + window], doc_id)
    for doc_id, tokens in sequences:
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if min_id_by_ngram[tokens[start : start + window]] < doc_id:
                removed_mask[start : start + window] = [True] * window
        removed_runs = [
            list(indices)
            for is_removed, indices in groupby(
                range(len(tokens)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = tuple((indices[0], indices[-1] + 1) for indices in removed_runs)
        yield doc_id, len(tokens), sum(removed_mask), spans, [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]


def as_words(text):
    return tuple(split_words(text))


def as_bytes(text):
    return (text or "").encode()


def assert_words_match(spark, rows, window, **options):
    deduplicated = remove_repeated_words(
        documents(spark, rows, clashing=True), window, **options
    )
    actual = [
        (*row[:-1], as_words(row[-1]))
        for row in collect_sorted_rows(
            deduplicated, "doc_id", "n_words", "n_removed", "spans", "text"
        )
    ]
    assert Counter(actual) == Counter(
        (*row[:-1], tuple(row[-1])) for row in brute_force(rows, as_words, window)
    )


def assert_bytes_match(spark, rows, window, **options):
    deduplicated = remove_repeated_bytes(
        documents(spark, rows, clashing=True), window, **options
    )
    actual = collect_sorted_rows(
        deduplicated, "doc_id", "n_bytes", "n_removed", "spans", "kept"
    )
    assert Counter(actual) == Counter(
        (*row[:-1], bytes(row[-1])) for row in brute_force(rows, as_bytes, window)
    )


def make_edge_case_corpus():
    passage = generate_text(1, 70)
    original = generate_text(2, 300)
    texts = [
        *(
            f"{generate_text(10 + n, n)} {passage}\n{generate_text(100 + n, 40 - n)}"
            for n in range(40)
        ),
        *(
            f"{generate_text(200 + n, 9)} {' '.join(original.split()[100 : 147 + n])} {generate_text(300 + n, 9)}"
            for n in range(7)
        ),
        *(replace_random_words(original, n, n) for n in range(6)),
        *[original] * 30,
        *("ha " * count for count in (49, 50, 51, 400)),
        *("tick tock " * count for count in (24, 25, 300)),
        *("\x00" * count for count in (49, 50, 200)),
        *(f"{prefix}{'語' * 30}{suffix}" for prefix, suffix in ("あア", "いイ")),
        f"{generate_text(3, 60)} {generate_text(3, 60)}",
        f"{generate_text(4, 60_000)} {passage}",
    ]
    random.Random(5).shuffle(texts)
    duplicate_id_rows = [
        (-9, passage),
        (-9, f"{passage} again"),
        (500, original),
        (500, original),
        (500, generate_text(6, 200)),
    ]
    return [*enumerate(texts), *duplicate_id_rows, (None, original), *EDGE_CASE_ROWS]


def make_repetitive_corpus(seed, symbols, separator):
    """Generate documents that share duplicate substrings of varying lengths."""
    rng = random.Random(seed)
    return [
        (n, separator.join(rng.choices(symbols, k=rng.randint(0, 120))))
        for n in range(60)
    ]


def test_word_dedup_handles_edge_cases(spark):
    assert_words_match(spark, make_edge_case_corpus(), 50)


@pytest.mark.parametrize(("window", "doublings"), [(2, 1), (11, 3), (12, 2)])
def test_word_dedup_with_custom_window_sizes(spark, window, doublings):
    assert_words_match(
        spark, make_repetitive_corpus(window, "ab", " "), window, doublings=doublings
    )


def test_doubling_stops_when_no_candidates_remain(spark):
    passage = generate_text(1, 24)
    assert_words_match(
        spark,
        [
            (n, f"{generate_text(10 + n, 60)} {passage} {generate_text(50 + n, 60)}")
            for n in range(20)
        ],
        50,
    )


def test_word_dedup_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, "  a\n\nb  c\td e \n f "), (3, "z\nb c d\n")]
    deduplicated = remove_repeated_words(documents(spark, rows), window=3, doublings=1)
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "b c d"),
        (2, "  a\n\ne \n f "),
        (3, "z\n"),
    ]


def test_byte_dedup_handles_edge_cases(spark):
    assert_bytes_match(spark, make_edge_case_corpus(), 50)


def test_byte_dedup_handles_skewed_anchors_and_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)
    phrase = "Released under a made-up licence, version 1"
    rows = [
        (n, f"{generate_text(n % 70, 3)} {phrase} {generate_text(n % 90, 3)}")
        for n in range(200)
    ]
    assert_bytes_match(spark, rows, 50, sort_suffixes=100)


def test_byte_dedup_with_custom_window_size(spark):
    assert_bytes_match(spark, make_repetitive_corpus(1, "a\x00", ""), 14)


@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5), st.integers(1, 3))
def test_longest_previous_factors(texts, min_length):
    suffixes = sorted(
        (text[start:], doc_id)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) + 1)
    )

    def common_prefix_length(left, right):
        return len(os.path.commonprefix([left[0], right[0]]))

    expected = [
        max(
            (
                common_prefix_length(suffix, other)
                for other in suffixes
                if other[1] < suffix[1]
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    doc_ids = np.array([doc_id for _, doc_id in suffixes])
    lcp_array = list(map(common_prefix_length, suffixes, suffixes[1:]))
    actual = longest_previous_factors(doc_ids, np.array(lcp_array, int), min_length)
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in expected
    ]


def test_hash_collisions_do_not_affect_duplicate_detection():
    records = np.zeros(4, RECORD_DTYPE)
    records["doc_id"], records["key"] = [4, 3, 2, 1], [7, 8, 7, 8]
    duplicates, originals = find_duplicate_records(
        records, np.zeros(4, np.uint64), "key"
    )
    assert (duplicates["doc_id"].tolist(), originals["doc_id"].tolist()) == (
        [4, 3],
        [2, 1],
    )


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_repeated_words_query(spark, sample):
    expected = [
        (
            doc_id,
            num_words,
            num_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, num_words, num_removed, _, retained_words in brute_force(
            read_table_rows(sample), as_words, 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_words(spark, sample)) == sorted(
        expected
    )


def test_repeated_bytes_query(spark, sample):
    expected = [
        (
            doc_id,
            num_bytes,
            num_removed,
            len(spans),
            hashlib.sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc_id, num_bytes, num_removed, spans, retained_bytes in brute_force(
            read_table_rows(sample), as_bytes, 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_bytes(spark, sample)) == sorted(
        expected
    )
