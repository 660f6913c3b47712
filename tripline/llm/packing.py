"""Pack document pieces into training sequences using best-fit decreasing bin packing.

Pieces are processed from longest to shortest, and each goes to the open sequence with the smallest remaining
capacity that fits it (Ding et al., "Fewer Truncations Improve Language Modeling", 2024). A segment tree over the
possible remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The packing of a whole
corpus therefore depends only on the histogram of piece lengths, and one tree lookup places a whole batch of pieces.
Spark counts the lengths, numbers the pieces within each length, and joins them to the packing plan, whose size
depends only on the capacity. The result matches a single sequential pass, so partitioning wastes no capacity.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tripline.llm.numbering import with_group_row_number
from tripline.llm.steps import store

_ADDED_COLUMNS = ("sequence_id", "offset")


class Placement(NamedTuple):
    """An assignment of ``pieces`` pieces of equal ``length``, numbered from ``first_piece``, to consecutive sequences
    from ``first_sequence``. Each sequence already holds ``filled`` tokens and receives ``per_sequence`` pieces.
    """

    length: int
    first_piece: int
    pieces: int
    per_sequence: int
    first_sequence: int
    filled: int


class OpenSequences:
    """Ranges of open sequence ids, indexed by remaining capacity with a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for ``length`` and return ``(free_space, sequences)``, or ``None`` if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequences = self._ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield the placements for ``counts[length]`` pieces of each length."""
    open_sequences = OpenSequences(capacity)
    next_sequence_id = 0
    for length, count in sorted(counts.items(), reverse=True):
        n_placed = 0
        while n_remaining := count - n_placed:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequences = best_fit or (
                capacity,
                range(next_sequence_id, next_sequence_id + n_remaining),
            )
            # Adding a piece reduces a sequence's free space, so it remains the best fit while more pieces fit.
            per_sequence = min(free_space // length, n_remaining)
            used_ids = sequences[: n_remaining // per_sequence]
            yield Placement(
                length,
                n_placed,
                per_sequence * len(used_ids),
                per_sequence,
                used_ids.start,
                capacity - free_space,
            )
            n_placed += per_sequence * len(used_ids)
            open_sequences.add(free_space - per_sequence * length, used_ids)
            if best_fit:
                open_sequences.add(free_space, sequences[len(used_ids) :])
            else:
                next_sequence_id = used_ids.stop


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset``, both zero-based, to the ``pieces`` returned by ``tokenize``.

    Existing columns with those names are replaced, and all others are preserved. Every row is packed, including
    duplicates and rows with a null id. Ties in ``length`` are broken by a hash of ``doc_id`` and ``piece``.
    Raises ``ValueError`` if a length is null, below 1 or above ``capacity``. Empty input returns no rows.
    """
    payload = pieces.drop(*_ADDED_COLUMNS)
    stored = store(
        payload.select(
            "doc_id", "piece", col("length").cast("long"), struct("*").alias("carried")
        )
    )
    # Map out-of-range lengths to 0 so that at most capacity + 1 rows are collected.
    histogram = stored.groupBy(
        when(col("length").between(1, capacity), col("length")).otherwise(0)
    ).count()
    counts = dict(histogram.collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}.")

    placements = [
        placement._asdict() for placement in best_fit_decreasing(counts, capacity)
    ]
    table = pa.Table.from_pylist(
        placements, pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    )
    plan = pieces.sparkSession.createDataFrame(table).withColumnRenamed(
        "length", "planned_length"
    )
    group_sizes = expr(
        f"array({', '.join(f'{counts.get(length, 0)}L' for length in range(capacity + 1))})"
    )
    numbered = with_group_row_number(
        stored, "length", group_sizes[col("length")], ["doc_id", "piece"]
    )
    piece_index = col("number") - col("first_piece")
    join_condition = (
        (col("length") == col("planned_length"))
        & (piece_index >= 0)
        & (piece_index < col("pieces"))
    )
    return numbered.join(broadcast(plan), join_condition).select(
        "carried.*",
        expr("first_sequence + (number - first_piece) DIV per_sequence").alias(
            "sequence_id"
        ),
        (col("filled") + piece_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its token ``ids``, and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as tokens, so group sizes are bounded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
