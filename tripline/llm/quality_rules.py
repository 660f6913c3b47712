"""Filter out texts that differ from typical prose in their language, using Jensen-Shannon distance.

A character class histogram detects all-caps text, tables and symbol noise. A histogram of the language's most
common words detects keyword lists, gibberish and keyword stuffing. Both are compared with per-language reference
distributions fitted on a corpus. Scoring is a single column expression, with no shuffle or Python UDF.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    desc,
    explode,
    from_json,
    greatest,
    length,
    lit,
    log2,
    map_values,
    percentile,
    posexplode,
    rint,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tripline.llm.columns import (
    WORD_PATTERN,
    expand_struct,
    let,
    extract_matches,
    share,
    total,
    text_or_empty,
    words,
)
from tripline.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_character_classes,
    statistics,
)

# Stop words are short, and counting only short words keeps the vocabulary small.
_SHORT_WORD_PATTERN = r"(?<!\S)\S{1,5}+(?!\S)"
_SHARE_STEPS = 2000
_REFERENCES_SCHEMA = "map<string, struct<class_shares: array<double>, words: array<string>, word_shares: array<double>>>"


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions over ``CHARACTER_CLASSES`` and common ``words``, with a final bin for all other words."""

    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for rejecting a text.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated n-grams. A
    histogram is only checked given at least ``min_class_sample`` characters or ``min_word_sample`` words. Short
    texts are still noisy, so each squared limit is increased by ``chance_allowance`` times the divergence expected
    from sampling noise. Characters of the same class occur in runs, so two characters count as one sample.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_class_sample: int = 60
    max_class_distance: float = 0.15
    min_word_sample: int = 30
    max_word_distance: float = 0.12
    chance_allowance: float = 3.0


def fit_language_references(
    docs: DataFrame,
    common_words: int = 16,
    min_documents: int = 5,
    max_languages: int = 10_000,
) -> dict[str, LanguageReference]:
    """Fit a reference for each value of ``lang`` on all of ``docs``. A null language is treated as ``""``.

    Shares are medians across documents, which are more robust to outliers than means. A common word has up to five
    characters and occurs in most documents. Languages with fewer than ``min_documents`` non-blank texts get no
    reference. Ties are broken by byte order.

    Every task holds all references, so exceeding ``max_languages`` raises ``ValueError`` rather than truncating.
    The default exceeds the number of languages in the world.
    """
    texts = docs.select(_language().alias("lang"), "text").filter(
        col("text").rlike(WORD_PATTERN)
    )
    doc_counts = texts.groupBy("lang").count().filter(col("count") >= min_documents)
    languages = [row.lang for row in doc_counts.orderBy("lang").head(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(f"The column lang names more than {max_languages} languages.")
    texts = texts.filter(col("lang").isin(languages))
    frequent_words = _frequent_words(texts, 3 * common_words // 2)

    references = {}
    for language, medians in _median_shares(texts, frequent_words).items():
        class_shares = medians[: len(CHARACTER_CLASSES)]
        word_shares = medians[len(CHARACTER_CLASSES) :]
        ranked = sorted(
            zip(frequent_words[language], word_shares), key=lambda entry: -entry[1]
        )
        top_words = {word: median for word, median in ranked[:common_words] if median}
        if any(class_shares):
            word_shares = [*top_words.values(), max(1 - sum(top_words.values()), 0)]
            references[language] = LanguageReference(
                _normalise(class_shares), list(top_words), _normalise(word_shares)
            )
    return references


def quality_report(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Evaluate each row of ``docs`` (``doc_id``, ``text``, ``lang``) independently; duplicates get equal results.

    Returns ``doc_id``, the counts from ``text_statistics``, ``base_failed``, ``kept``, and ``class_distance`` and
    ``word_distance`` (0 to 1). A distance is null and ignored if the text is too short or there are no references.
    Languages without a reference fall back to the one nearest to the text. Null texts are treated as empty and
    fail the base rule.
    """
    return docs.select("doc_id", expand_struct(_evaluate_quality(references, limits)))


def drop_low_quality(
    docs: DataFrame,
    references: Mapping[str, LanguageReference],
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the rows that ``quality_report`` marks as ``kept``, preserving all columns."""
    return docs.filter(_evaluate_quality(references, limits)["kept"])


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Compute the Jensen-Shannon distance between two arrays that each sum to 1: 0 if identical, 1 if disjoint."""

    def divergence_term(p: Column, q: Column) -> Column:
        return sum(
            when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )

    return sqrt(
        greatest(
            total(zip_with(shares, other_shares, divergence_term), "double") / 2,
            lit(0.0),
        )
    )


def _language() -> Column:
    return coalesce(col("lang"), lit(""))


def _frequent_words(texts: DataFrame, top_n: int) -> dict[str, list[str]]:
    """Return the ``top_n`` most frequent short words for each language."""
    short_word = explode(extract_matches(col("text"), _SHORT_WORD_PATTERN))
    word_counts = (
        texts.select("lang", short_word.alias("word")).groupBy("lang", "word").count()
    )
    ranked = word_counts.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word")),
    )
    return _lists(ranked.filter(col("rank") <= top_n).select("lang", "rank", "word"))


def _median_shares(
    texts: DataFrame, frequent_words: Mapping[str, list[str]]
) -> dict[str, list[float]]:
    """Return each language's median character class shares, followed by the median shares of its frequent words."""
    text = col("text")
    vocabulary = from_json(
        lit(json.dumps(frequent_words)), "map<string, array<string>>"
    )[col("lang")]

    def compute_shares(tokens: Column, n_chars: Column) -> Column:
        word_counts = _count_occurrences(
            vocabulary, _filter_to_vocabulary(tokens, frequent_words.values())
        )
        class_shares = transform(
            count_character_classes(text, tokens), lambda count: count / n_chars
        )
        return concat(
            class_shares, transform(word_counts, lambda count: count / size(tokens))
        )

    bins = texts.select(
        "lang",
        posexplode(let(words(text), length(text), then=compute_shares)).alias(
            "bin", "share"
        ),
    )
    # Rounded shares have low cardinality, so their exact median needs only a small frequency table.
    counts = bins.groupBy(
        "lang", "bin", rint(col("share") * _SHARE_STEPS).cast("int").alias("steps")
    ).count()
    return _lists(
        counts.groupBy("lang", "bin").agg(
            percentile("steps", 0.5, col("count")) / _SHARE_STEPS
        )
    )


def _lists(df: DataFrame) -> dict[str, list]:
    """Collect (language, position, value) rows into an ordered list of values per language."""
    return {
        language: [row[2] for row in rows]
        for language, rows in groupby(sorted(df.collect()), itemgetter(0))
    }


def _normalise(values: Sequence[float]) -> list[float]:
    return [value / sum(values) for value in values]


def _filter_to_vocabulary(
    tokens: Column, word_lists: Iterable[Sequence[str]]
) -> Column:
    """Keep the tokens found in any of ``word_lists``. This costs one hash lookup per token and leaves few to count."""
    return F.filter(tokens, lambda token: token.isin(sorted(set().union(*word_lists))))


def _count_occurrences(vocabulary: Column, tokens: Column) -> Column:
    """Count the occurrences of each ``vocabulary`` word in ``tokens``."""
    return let(
        tokens,
        then=lambda arr: transform(
            vocabulary, lambda word: size(arr) - size(array_remove(arr, word))
        ),
    )


def _evaluate_quality(
    references: Mapping[str, LanguageReference], limits: QualityLimits
) -> Column:
    reference_map = from_json(
        lit(json.dumps({lang: asdict(ref) for lang, ref in references.items()})),
        _REFERENCES_SCHEMA,
    )
    language_reference = try_element_at(reference_map, _language())
    candidates = when(language_reference.isNull(), map_values(reference_map)).otherwise(
        array(language_reference)
    )
    word_lists = [reference.words for reference in references.values()]
    n_word_bins = max(
        (len(reference.word_shares) for reference in references.values()), default=1
    )

    def evaluate_counts(counts: Column) -> Column:
        n_chars = total(counts["classes"])
        n_words = counts["n_words"]
        common_tokens = counts["common"]

        def compute_class_distance(reference: Column) -> Column:
            shares = transform(counts["classes"], lambda count: share(count, n_chars))
            return jensen_shannon_distance(shares, reference["class_shares"])

        def compute_word_distance(reference: Column) -> Column:
            word_counts = _count_occurrences(reference["words"], common_tokens).cast(
                "array<long>"
            )
            word_counts = let(
                word_counts, then=lambda arr: array_append(arr, n_words - total(arr))
            )
            return jensen_shannon_distance(
                transform(word_counts, lambda n: share(n, n_words)),
                reference["word_shares"],
            )

        def build_result(class_distance: Column, word_distance: Column) -> Column:
            is_repetitive = (
                100 * counts["n_repeat_words"] > limits.max_repeat_percent * n_words
            )
            base_failed = (n_words < limits.min_words) | is_repetitive
            class_failed = _exceeds_distance_limit(
                class_distance,
                limits.max_class_distance,
                len(CHARACTER_CLASSES),
                n_chars / 2,
                limits,
            )
            word_failed = _exceeds_distance_limit(
                word_distance, limits.max_word_distance, n_word_bins, n_words, limits
            )
            count_fields = (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
            return struct(
                *(counts[name].alias(name) for name in count_fields),
                base_failed.alias("base_failed"),
                (~(base_failed | class_failed | word_failed)).alias("kept"),
                class_distance.alias("class_distance"),
                word_distance.alias("word_distance"),
            )

        return let(
            when(
                n_chars >= limits.min_class_sample,
                array_min(transform(candidates, compute_class_distance)),
            ),
            when(
                n_words >= limits.min_word_sample,
                array_min(transform(candidates, compute_word_distance)),
            ),
            then=build_result,
        )

    counts = statistics(
        text_or_empty(), common=lambda tokens: _filter_to_vocabulary(tokens, word_lists)
    )
    return let(counts, then=evaluate_counts)


def _exceeds_distance_limit(
    distance: Column,
    max_distance: float,
    n_bins: int,
    sample_size: Column,
    limits: QualityLimits,
) -> Column:
    """Check whether ``distance`` exceeds ``max_distance`` after allowing for sampling noise.

    A sample of size n drawn from the reference itself has an expected divergence of (n_bins - 1) / (8 n ln 2).
    """
    expected_divergence = share(lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return coalesce(
        distance * distance
        > max_distance**2 + limits.chance_allowance * expected_divergence,
        lit(False),
    )
