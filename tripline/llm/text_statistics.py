"""Column expressions for text statistics. Each runs in roughly linear time in the text length."""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripline.llm.columns import WORD_PATTERN, let, total, windows, words

CHARACTER_CLASSES = ("space", "small", "capital", "number", "punctuation", "other")
REPEAT_WORDS = 5

# Caseless scripts count as lowercase. Punctuation covers the marks used in ordinary prose. A run of digits counts
# once, so that a phone number does not make a short text look like a table.
_LOWERCASE_OR_SPACE = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\s]+"
_UPPERCASE = r"[\p{Lu}\p{Lt}]+"
_DIGIT = r"\p{N}+"
_PUNCTUATION = r"""[.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¡¿…、。，！？]+"""
_SYMBOL = r"[#*$%&|<>]+"


def statistics(text: Column, **extra_fields) -> Column:
    """Return a struct of counts for a non-null text, plus ``extra_fields``, each a function of the text's words.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), ``n_repeat_words`` (words in 5-grams
    that occur more than once), ``n_lines`` (lines that contain a word) and ``classes`` (a count for each of
    ``CHARACTER_CLASSES``).
    """

    def build_struct(tokens: Column, residual_chars: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": _count_word_chars(tokens),
            "n_symbols": _count(residual_chars, _SYMBOL),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items()),
            _count_classes(text, tokens, residual_chars).alias("classes"),
            *(
                build_field(tokens).alias(name)
                for name, build_field in extra_fields.items()
            ),
        )

    return let(
        words(text),
        _marks(text),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        then=build_struct,
    )


def count_character_classes(text: Column, tokens: Column) -> Column:
    """Return a count for each of ``CHARACTER_CLASSES``, given ``text`` and its words, ``tokens``."""
    return let(
        _marks(text),
        then=lambda residual_chars: _count_classes(text, tokens, residual_chars),
    )


def _marks(text: Column) -> Column:
    """Strip lowercase letters and whitespace. About 5% of a typical text remains, so further scans are cheap."""
    # An explicit character class is a table lookup, and strips most of the text much faster than Unicode properties.
    return regexp_replace(
        regexp_replace(text, f"[{ascii_lowercase} ]+", ""), _LOWERCASE_OR_SPACE, ""
    )


def _count(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _count_word_chars(tokens: Column) -> Column:
    return length(concat_ws("", tokens))


def _count_classes(text: Column, tokens: Column, residual_chars: Column) -> Column:
    def build_counts(
        n_word_chars: Column,
        n_residual: Column,
        n_upper: Column,
        n_digits: Column,
        n_punct: Column,
    ) -> Column:
        n_numbers = when(n_digits > 0, regexp_count(text, lit(_DIGIT))).otherwise(0)
        n_other = n_residual - n_upper - n_digits - n_punct
        return array(
            length(text) - n_word_chars,
            n_word_chars - n_residual,
            n_upper,
            n_numbers,
            n_punct,
            n_other,
        )

    pattern_counts = (
        _count(residual_chars, pattern)
        for pattern in (_UPPERCASE, _DIGIT, _PUNCTUATION)
    )
    return let(
        _count_word_chars(tokens),
        length(residual_chars),
        *pattern_counts,
        then=build_counts,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-gram hashes makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WORDS)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("window"), start.alias("start")
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(
                let(sort_array(entries), then=find_duplicate_starts),
                then=count_covered_words,
            ),
        ).otherwise(0)

    return let(windows(tokens, REPEAT_WORDS, xxhash64), then=count_from_hashes)
