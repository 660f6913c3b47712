"""Detect credentials in text using three fixed patterns, plus an entropy check for unknown formats.

A *candidate* is a long sequence of characters typically used in keys. Its class is the narrowest alphabet that
contains it. Each class has its own threshold, because hexadecimal has a lower maximum entropy than base64. Entropy is
computed over a sliding window, so a key is detected even inside a long, low-entropy string. Each step updates only two
character counts and their two entropy terms. An allow list suppresses false positives.

Everything is a column expression, so no shuffle or Python UDF is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tripline.llm.columns import (
    expand_struct,
    indices,
    let,
    extract_matches,
    prefix_sums,
    text_or_empty,
)


class Pattern(NamedTuple):
    """A match of ``regex`` is a secret of this ``kind`` if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """A candidate in ``alphabet`` is a secret if any window has at least ``min_bits`` of entropy per character."""

    alphabet: str
    min_bits: float


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    Pattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    Pattern("access", r"AKIA[A-Z0-9]{14,}"),
    Pattern("hex", r"[0-9a-f]{16,}"),
)
# Hexadecimal, upper- or lowercase base32/base36, and base64. About 90% of random 20-character windows meet the threshold.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 3.1),
    CharacterClass("A-Z0-9", 3.6),
    CharacterClass("a-z0-9", 3.6),
    CharacterClass("A-Za-z0-9+/_-", 3.85),
)
# Words, numbers, paths and identifiers; all-caps words; UUIDs; integrity hashes; placeholders and alphabet sequences.
ALLOW_LIST = (
    r"^(?!.*(?:[A-Z]{2}|[A-Za-z][0-9]+[A-Za-z]))",
    r"^[A-Z/_+-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567",
)
ENTROPY = "entropy"
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, rank: int, end: int>>)"
# Entropy terms use fixed-point arithmetic, so that incremental updates do not accumulate rounding error.
_FIXED_POINT_SCALE = 1 << 20
_WINDOWS_PER_SCAN = 256


@dataclass(frozen=True)
class Scanner:
    """A configurable secret detector.

    The last entry in ``classes`` defines the ASCII alphabet used to extract candidates and must contain the others.
    A candidate containing a match of any ``allow_list`` regex is exempt from the entropy check. The allow list
    never suppresses a match of ``patterns``.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start`` and exclusive ``end`` (in code points) of each full match in a non-null text.

        Spans of different kinds may overlap. They are sorted by start, then by the order of ``patterns``,
        with ``entropy`` last.
        """
        span_arrays = []
        for rank, (_, regex, group, min_length) in enumerate(self.patterns):
            meets_min_length = transform(
                extract_matches(text, regex, group),
                lambda value: length(value) >= min_length,
            )
            span_arrays.append(_locate_matches(text, regex, meets_min_length, rank))
        candidate_regex = f"[{self.classes[-1].alphabet}]{{{self.window},}}"
        span_arrays.append(
            _locate_matches(
                text,
                candidate_regex,
                transform(extract_matches(text, candidate_regex), self._looks_random),
                len(span_arrays),
            )
        )
        kinds = lit([*(pattern.kind for pattern in self.patterns), ENTROPY])
        return transform(
            sort_array(concat(*span_arrays)),
            lambda span: struct(
                kinds[span.rank].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    def _looks_random(self, candidate: Column) -> Column:
        """Check that ``candidate`` is not allow-listed and has a high-entropy window.

        Scanning in chunks bounds memory use and short-circuits at the first high-entropy chunk.
        """

        def meets_threshold(data: Column, min_bits: Column) -> Column:
            def has_high_entropy(start: Column) -> Column:
                chunk = substring(
                    data, start, _WINDOWS_PER_SCAN + self.window - 1
                ).cast("string")
                return peak_entropy(chunk, self.window) >= min_bits

            return exists(
                sequence(lit(1), length(data), lit(_WINDOWS_PER_SCAN)), has_high_entropy
            )

        is_allowed = candidate.rlike(
            "|".join(f"(?:{regex})" for regex in self.allow_list) or "(?!)"
        )
        thresholds = (
            when(candidate.rlike(f"^[{alphabet}]+$"), bits)
            for alphabet, bits in self.classes
        )
        return ~is_allowed & let(
            candidate.cast("binary"), coalesce(*thresholds), then=meets_threshold
        )


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Scan each row independently and return ``doc_id`` and ``spans`` (see ``Scanner.spans``). Null text has no spans."""
    return docs.select(
        "doc_id", expand_struct(struct(scanner.spans(text_or_empty()).alias("spans")))
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of secrets in ``text`` with one ``marker``. Other text and nulls are unchanged."""
    text = col("text")

    def rebuild_text(characters: Column, events: Column) -> Column:
        # Sweep the sorted start and end events, keeping the text wherever no span is open.
        def extract_gap(open_spans: Column, i: Column) -> Column:
            start = events[i]["at"]
            end = coalesce(get(events, i + 1)["at"], size(characters))
            gap_chars = transform(
                indices(end - start), lambda offset: characters[start + offset]
            )
            return when(open_spans == 0, array_join(gap_chars, ""))

        gaps = transform(
            prefix_sums(transform(events, lambda event: -event["closes"])), extract_gap
        )
        return concat_ws(marker, substring(text, 1, events[0]["at"]), gaps)

    def redact(spans: Column) -> Column:
        def to_events(span: Column) -> Column:
            endpoints = {"start": -1, "end": 1}.items()
            return array(
                *(
                    struct(span[field].alias("at"), lit(closes).alias("closes"))
                    for field, closes in endpoints
                )
            )

        sorted_events = sort_array(flatten(transform(spans, to_events)))
        return when(
            size(spans) > 0, let(split(text, ""), sorted_events, then=rebuild_text)
        ).otherwise(text)

    return docs.withColumn("text", let(scanner.spans(text_or_empty()), then=redact))


def peak_entropy(text: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over any ``window`` consecutive characters.

    The result is 0 if ``text`` is shorter than ``window``. For character counts c the entropy is
    log2(window) - sum(c log2 c) / window, so the scan only tracks that sum.
    """
    terms = [
        round(count * math.log2(count) * _FIXED_POINT_SCALE) if count else 0
        for count in range(window + 1)
    ]
    term_deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def build_state(counts: Column, current_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), current_sum.alias("current"), min_sum.alias("least")
        )

    def scan(symbols: Column, alphabet_size: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            def update_state(entering: Column, leaving: Column) -> Column:
                counts = acc["counts"]
                increment = term_deltas[
                    counts[entering] - (entering == leaving).cast("int")
                ]
                current_sum = (
                    acc["current"]
                    + increment
                    - when(leaving >= 0, term_deltas[counts[leaving] - 1]).otherwise(0)
                )
                updated_counts = transform(
                    counts,
                    lambda count, symbol: count
                    + (symbol == entering).cast("int")
                    - (symbol == leaving).cast("int"),
                )
                return build_state(
                    updated_counts,
                    current_sum,
                    least(acc["least"], when(i >= window - 1, current_sum)),
                )

            return let(
                symbols[i],
                coalesce(get(symbols, i - window), lit(-1)),
                then=update_state,
            )

        initial_state = build_state(
            array_repeat(lit(0), alphabet_size),
            lit(0).cast("long"),
            lit(terms[-1]).cast("long"),
        )
        return (
            terms[-1]
            - aggregate(indices(size(symbols)), initial_state, slide_window)["least"]
        ) / (_FIXED_POINT_SCALE * window)

    def compute_peak(characters: Column) -> Column:
        def encode_and_scan(alphabet: Column) -> Column:
            symbols = transform(
                characters, lambda character: instr(alphabet, character) - 1
            )
            return let(symbols, length(alphabet), then=scan)

        return let(array_join(array_distinct(characters), ""), then=encode_and_scan)

    return when(
        length(text) >= window, let(split(text, ""), then=compute_peak)
    ).otherwise(0.0)


def _locate_matches(text: Column, regex: str, match_mask: Column, rank: int) -> Column:
    """Return the spans of the ``regex`` matches whose entry in ``match_mask`` is true.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )

    def select_spans(mask: Column) -> Column:
        def compute_spans(matches: Column, gaps: Column) -> Column:
            ends = prefix_sums(
                transform(matches, lambda match, i: length(gaps[i]) + length(match))
            )
            return F.filter(zip_with(matches, ends, build_span), lambda _, i: mask[i])

        spans = let(
            extract_matches(text, regex), split(text, regex), then=compute_spans
        )
        return when(array_contains(mask, True), spans).otherwise(expr(_EMPTY_SPANS_SQL))

    return let(match_mask, then=select_spans)
