"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows
from tripline.llm import queries, shingle_sets
from tripline.llm.near_dedup import (
    LshForest,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force(rows, threshold_pct):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {tuple(doc[i : i + 5]) for i in range(max(len(doc) - 4, 1))} if doc else set()
        for doc in tokenized_docs
    ]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and groups[left] is not groups[right]
        ):
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                groups[left] |= groups[right]
                for member in groups[right]:
                    groups[member] = groups[left]
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(doc), min_id, row[0] == min_id)
        for row, doc, min_id in zip(rows, shingles, min_ids)
    )


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_groups_match_brute_force_on_edge_cases(spark):
    original = generate_text(1, 200)
    long_text = generate_text(2, 50_000)
    texts = [
        *[original] * 50,
        original.upper(),
        original.replace(" ", "\n\t"),
        *(replace_random_words(original, n, n) for n in range(1, 12)),
        *(numbered_words("drift", 6 * n, 6 * n + 104) for n in range(20)),
        *("Few words", "few  WORDS", "few words more", "ÄÖ", "äö", "", ""),
        *(long_text, replace_random_words(long_text, 1, 100)),
    ]
    random.Random(3).shuffle(texts)
    rows = [*enumerate(texts), (None, original), *EDGE_CASE_ROWS]
    assert Counter(
        collect_sorted_rows(
            near_duplicate_groups(documents(spark, rows, clashing=True), 0.85)
        )
    ) == brute_force(rows, 85)


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = [("a", 104), ("a", 89), ("b", 104), ("b", 88)]
    rows = [
        (doc_id, numbered_words(prefix, 0, size))
        for doc_id, (prefix, size) in enumerate(doc_specs)
    ]
    groups = near_duplicate_groups(documents(spark, rows), 0.85)
    assert collect_sorted_rows(groups) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_finds_sparse_matches_among_variants_without_original(spark, monkeypatch):
    """All variants are similar, but only pairs edited at nearly the same position meet the threshold."""
    monkeypatch.setattr(shingle_sets, "BLOCK_WEIGHT", 30_000)
    original = generate_text(1, 160)
    template = generate_text(2, 100)
    texts = [
        *(replace_random_words(original, n, 2) for n in range(300)),
        *(f"{template} {generate_text(10 + n, 25)}" for n in range(100)),
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows, 85)
    assert 120 < sum(is_canonical for *_, is_canonical in expected) < 390
    groups = near_duplicate_groups(
        documents(spark, rows), 0.85, forest=LshForest(region_size=8)
    )
    assert Counter(collect_sorted_rows(groups)) == expected


def test_deduplication_preserves_columns_and_removes_duplicate_rows(spark):
    original = generate_text(1, 200)
    docs = documents(
        spark,
        [
            (3, original),
            (2, replace_random_words(original, 1, 1)),
            (None, original),
            *EDGE_CASE_ROWS,
        ],
        clashing=True,
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated, "doc_id", "text")) == Counter(
        {(2, replace_random_words(original, 1, 1)), *EDGE_CASE_ROWS}
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_near_duplicates_query(spark, sample):
    assert Counter(
        collect_sorted_rows(queries.near_duplicates(spark, sample))
    ) == brute_force(read_table_rows(sample), 85)
