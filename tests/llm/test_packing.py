"""Test tokenization against direct tokenizer output, and packing against a sequential best-fit reference."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import collect_sorted_rows
from tripline.llm import queries
from tripline.llm.packing import best_fit_decreasing, pack, assemble_sequences
from tripline.llm.tokens import DEFAULT_TOKENIZER, tokenize


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, piece_tokens, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), piece_tokens)):
            piece_token_ids = token_ids[start : start + piece_tokens]
            yield doc_id, piece_index, start, len(piece_token_ids), np.array(
                piece_token_ids, "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]
        if candidates:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def assert_best_fit(packed, capacity):
    seq_lengths = defaultdict(int)
    placements = collect_sorted_rows(packed, "sequence_id", "offset", "length")
    for sequence_id, offset, length in placements:
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert sorted(seq_lengths.values()) == reference_best_fit(
        [length for *_, length in placements], capacity
    )


@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 20))
def test_packing_plan_matches_sequential_best_fit(lengths, capacity):
    seq_lengths = defaultdict(int)
    for length, _, num_pieces, pieces_per_seq, first_id, offset in best_fit_decreasing(
        Counter(lengths), capacity
    ):
        for sequence_id in range(first_id, first_id + num_pieces // pieces_per_seq):
            assert seq_lengths[sequence_id] == offset
            seq_lengths[sequence_id] += pieces_per_seq * length
    assert sorted(seq_lengths.values()) == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    parts = [
        "It",
        "'s",
        "'",
        "s",
        " ",
        "\n",
        "́",
        " ",
        "Σ",
        "12",
        "<|endoftext|>",
        "...",
        "語",
        "\x1f",
    ]
    texts = [*("a " * size for size in (62, 63, 64, 127)), generate_text(1, 30_000)]
    rows = [
        *enumerate(texts + ["".join(rng.choices(parts, k=30)) for _ in range(200)]),
        *EDGE_CASE_ROWS,
    ]
    pieces = tokenize(
        documents(spark, rows, clashing=True), tokenizer_file(name), piece_tokens=64
    )
    assert Counter(collect_sorted_rows(pieces)) == Counter(
        expected_pieces(rows, 64, name)
    )


def test_sequences_contain_all_pieces_at_assigned_offsets(spark):
    rows = [
        *((n, generate_text(n, n % 50)) for n in range(150)),
        *((200 + n, "one length") for n in range(300)),
        *EDGE_CASE_ROWS,
    ]
    pieces = tokenize(documents(spark, rows), piece_tokens=64)
    packed = pack(
        pieces.selectExpr("*", "7 AS number", "'old' AS offset", "1 AS slice"), 64
    )
    assert packed.columns == [
        *pieces.columns,
        "number",
        "slice",
        "sequence_id",
        "offset",
    ]
    assert Counter(collect_sorted_rows(packed, *pieces.columns)) == Counter(
        expected_pieces(rows, 64)
    )
    assert_best_fit(packed, 64)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, offset, token_ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_handles_empty_input(spark):
    assert assemble_sequences(pack(tokenize(documents(spark, [])))).count() == 0


def test_best_fit_packing_query(spark, sample):
    packed = queries.best_fit_packing(spark, sample).toArrow()
    assert packed.column_names == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in expected_pieces(read_table_rows(sample), 2048)
    ]
    assert collect_sorted_rows(packed, *packed.column_names[:5]) == sorted(expected)
    assert_best_fit(packed, 2048)
