"""Test text statistics against a brute-force reference, and filtering on synthetic clean and low-quality text."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_no_python_udfs,
    read_table_rows,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tripline.llm import queries
from tripline.llm.columns import words
from tripline.llm.quality_rules import (
    drop_low_quality,
    jensen_shannon_distance,
    fit_language_references,
    quality_report,
)
from tripline.llm.text_statistics import count_character_classes

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit language references on a corpus where a third of the rows are duplicates of one long, low-quality text."""
    rows = [
        *((n, generate_text(n, 300)) for n in range(30)),
        *((50 + n, "#### " * 3000) for n in range(15)),
    ]
    return fit_language_references(documents(spark, rows))


def test_counts_match_brute_force_on_edge_cases(spark, references):
    filler = [f"w{i}" for i in range(40)]
    rows = [
        (1, " ".join(["a b c d e", *filler, "a b c d e"])),
        (2, " ".join(["a b c d e", *filler[1:], "a b c d e"])),
        (3, "x x x x x x"),
        (4, "same\nsame\n\n\nsame \n \n \nsame\r\n<b>#1 & 5% | *$"),
        (5, " ".join(filler[:9])),
        (6, " ".join(filler[:10])),
        (7, f"{generate_text(1, 100_000)} {'again ' * 50_000}"),
        *EDGE_CASE_ROWS,
    ]
    report = quality_report(documents(spark, rows, clashing=True), references).toArrow()
    assert Counter(collect_sorted_rows(report, *COUNT_COLUMNS)) == Counter(
        brute_force(*row) for row in rows
    )
    assert (True, True) not in collect_sorted_rows(report, "base_failed", "kept")


@pytest.mark.parametrize("lang", ["en", "unheard of", None])
def test_filters_low_quality_text_by_histogram_distance(spark, references, lang):
    text = generate_text(99, 300)
    keywords = " ".join(word for word in text.split() if word not in COMMON_WORDS)
    short_text = f"{generate_text(98, 12)} {10**15}"
    rows = [
        (1, text),
        (2, text.upper()),
        (3, text.replace(" ", " | ")),
        (4, keywords),
        (5, short_text),
    ]
    docs = documents(spark, rows, clashing=True, lang=lang)
    report = {row.doc_id: row for row in quality_report(docs, references).collect()}
    assert not any(row.base_failed for row in report.values())
    assert report[2].class_distance > 0.5 > 0.1 > report[4].class_distance
    assert report[5].word_distance is None
    filtered_docs = drop_low_quality(docs, references)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_rows(filtered_docs, "doc_id") == [(1,), (5,)]


def test_counts_character_classes(spark):
    text = lit("Éa 日\t42, #🙂")
    assert spark.range(1).select(count_character_classes(text, words(text))).first()[
        0
    ] == [3, 2, 1, 1, 1, 2]


@pytest.mark.parametrize(
    ("left", "right", "distance"),
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0, 0.0], [0.5, 0.5, 0.0], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_jensen_shannon_distance(spark, left, right, distance):
    actual = (
        spark.range(1).select(jensen_shannon_distance(lit(left), lit(right))).first()[0]
    )
    assert actual == pytest.approx(distance)


def test_applies_only_base_rule_without_references(spark):
    assert fit_language_references(documents(spark, [])) == {}
    assert (
        fit_language_references(
            documents(spark, [(n, " ") for n in range(9)], clashing=True)
        )
        == {}
    )
    assert quality_report(documents(spark, []), {}).count() == 0
    report = quality_report(
        documents(spark, [(1, generate_text(1, 99).upper()), (2, None)]), {}
    )
    assert collect_sorted_rows(report, "doc_id", "kept", "class_distance") == [
        (1, True, None),
        (2, False, None),
    ]


def test_fits_all_languages_or_raises_above_limit(spark):
    docs = documents(spark, [(n, f"Word w{n} word") for n in range(300)])
    docs = docs.withColumn("lang", col("doc_id").cast("string"))
    references = fit_language_references(docs, min_documents=1)
    assert all(f"w{n}" in references[str(n)].words for n in range(300))
    with pytest.raises(ValueError, match="more than 299 languages"):
        fit_language_references(docs, min_documents=1, max_languages=299)


def test_quality_divergence_query(spark, sample):
    report = queries.quality_divergence(spark, sample)
    assert has_no_python_udfs(report) and "Exchange" not in get_physical_plan(report)
    report = report.toArrow()
    assert collect_sorted_rows(report, *COUNT_COLUMNS) == sorted(
        brute_force(*row) for row in read_table_rows(sample)
    )
    predictions = {
        doc_id: is_kept
        for doc_id, base_failed, is_kept in collect_sorted_rows(
            report, "doc_id", "base_failed", "kept"
        )
        if not base_failed
    }
    labels = read_table_rows(sample, "labels", ("doc_id", "quality"))
    confusion_matrix = Counter(
        (quality, predictions[doc_id])
        for doc_id, quality in labels
        if doc_id in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
