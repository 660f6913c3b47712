"""Test benchmark contamination detection against a brute-force comparison of all document-item pairs."""

import random
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    has_no_python_udfs,
    read_table_rows,
)
from tests.support import collect_sorted_rows
from tripline.llm import queries, steps
from tripline.llm.decontamination import find_contained_items, drop_contaminated


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, items, threshold_pct=50):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
    ]
    results = Counter()
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        counts = [
            (item_key, len(item_shingles & doc_shingles), len(item_shingles))
            for item_key, item_shingles in shingled_items
        ]
        matches = [
            (item_key, overlap / size)
            for item_key, overlap, size in counts
            if 100 * overlap >= threshold_pct * size
        ]
        max_containment = max((containment for _, containment in matches), default=0)
        results[
            doc_id, bool(matches), len(matches), max_containment, frozenset(matches)
        ] += 1
    return results


def count_result_rows(df):
    return Counter((*row[:-1], frozenset(row[-1])) for row in collect_sorted_rows(df))


def benchmark(spark, items):
    return documents(spark, items, clashing=True).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("percent", "broadcast_rows"), [(50, steps.BROADCAST_ROWS), (70, 0), (100, 0)]
)
def test_detects_full_and_partial_matches_across_item_sizes(
    spark, monkeypatch, percent, broadcast_rows
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(percent)
    questions = [
        generate_text(size, size) for size in (4, 5, 6, 14, 15, 24, 36, 37, 104, 700)
    ]
    questions += [
        f"Which of the following is the best answer? {generate_text(800 + n, n)}"
        for n in range(12)
    ]
    excerpts = [
        " ".join(text.split()[rng.randint(0, len(text.split()) // 2 + 1) :])
        for text in questions * 12
    ]
    excerpts += [
        *questions,
        *(replace_random_words(text, 1, 1) for text in questions),
        questions[3].upper().replace(" ", " ,\n"),
    ]
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n % 40)} {excerpt} {generate_text(2000 + n, n % 3)}",
        )
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [
        (7000, f"{generate_text(1, 80_000)} {questions[2]}"),
        (None, questions[5]),
        (9008, questions[5]),
        *EDGE_CASE_ROWS,
    ]
    items = [
        *enumerate(questions),
        (3, questions[3]),
        (3, questions[4]),
        (None, questions[5]),
        (50, None),
        (51, ""),
    ]
    result = find_contained_items(
        documents(spark, rows, clashing=True), benchmark(spark, items), percent / 100
    )
    assert count_result_rows(result) == brute_force(rows, items, percent)


def test_drop_contaminated_filters_by_text_regardless_of_id(spark):
    question = generate_text(1, 20)
    docs = documents(
        spark,
        [(1, f"Look: {question}"), (None, question), (9008, question), *EDGE_CASE_ROWS],
        clashing=True,
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, question)]))
    assert clean_docs.columns == docs.columns
    assert Counter(collect_sorted_rows(clean_docs, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    )


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contained_items(documents(spark, []), benchmark(spark, rows)).count() == 0
    )
    assert collect_sorted_rows(
        find_contained_items(documents(spark, rows), benchmark(spark, []))
    ) == [(1, False, 0, 0.0, ())]


def test_benchmark_contamination_query(spark, sample):
    result = queries.benchmark_contamination(spark, sample)
    assert has_no_python_udfs(result)
    assert count_result_rows(result) == brute_force(
        read_table_rows(sample),
        read_table_rows(sample, "benchmark", ("item_id", "text")),
    )
