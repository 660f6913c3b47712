"""Build full shingle sets for documents and compare them by exact Jaccard similarity."""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from tripline.frames import union_by_name
from tripline.llm import arrays
from tripline.llm.arrays import TextChunk
from tripline.llm.columns import indices
from tripline.llm.steps import store, store_with_metric, with_group_aggregates
from tripline.operators.joins import lookup_join
from tripline.session import release

# Each task compares two blocks of sets, each of about this total weight. A set's weight is max(size, _MIN_WEIGHT).
BLOCK_WEIGHT = 200_000
_MIN_WEIGHT = 500
_MATRIX_COLUMNS = 4096
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Similarity(NamedTuple):
    """A Jaccard threshold stored as a fraction, to avoid rounding errors for pairs exactly at the threshold."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold lies above 0 and at most at 1.")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def holds(self, common, size, other_size):
        """Check whether two sets sharing ``common`` elements meet the threshold. Accepts int64 columns or arrays."""
        return self.denominator * common >= self.numerator * (
            size + other_size - common
        )


def hashed_shingles(
    chunk: TextChunk, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text."""
    starts, ends, bounds = arrays.word_spans(chunk)
    word_hashes = arrays.span_hashes(_ASCII_LOWER[chunk.data], starts, ends)
    # Zero-pad short, non-empty texts so that each produces one shingle.
    counts = np.diff(bounds)
    padded_bounds = arrays.lengths_to_offsets(
        np.where(counts > 0, np.maximum(counts, shingle_words), 0)
    )
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[arrays.concat_ranges(padded_bounds[:-1], counts)] = word_hashes
    hashes = arrays.sliding_reduce(padded, shingle_words, arrays.chained)

    counts = np.maximum(np.diff(padded_bounds) - shingle_words + 1, 0)
    shingles = np.concatenate(
        [
            np.sort(hashes[start : start + count])
            for start, count in zip(padded_bounds, counts)
        ]
    )
    row = arrays.parent_indices(counts)
    unique_idx = arrays.group_bounds(row, shingles)[:-1]
    return shingles[unique_idx], np.bincount(row[unique_idx], minlength=len(counts))


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    shingle_sets = np.split(shingles, arrays.lengths_to_offsets(sizes)[1:-1])
    return pa.array(
        [hashlib.blake2b(values, digest_size=16).digest() for values in shingle_sets],
        pa.binary(),
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate ``texts`` by ``node`` and return each ``node`` with the ``shingles`` of its ``text``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingles, sizes = hashed_shingles(chunk, shingle_words)
            shingle_lists = arrays.list_column(shingles.view(np.int64), sizes)
            yield pa.record_batch(
                {"node": chunk.rows["node"], "shingles": shingle_lists}
            )

    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(compute_shingles, "node binary, shingles array<long>")
    )


def confirmed(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate (``source``, ``target``) pairs whose full shingle sets meet the similarity threshold."""
    for endpoint in ("source", "target"):
        pairs = lookup_join(
            pairs, shingle_sets.toDF(endpoint, f"{endpoint}_set"), [endpoint]
        )
    set_columns = (
        array_intersect("source_set", "target_set"),
        "source_set",
        "target_set",
    )
    return pairs.filter(
        similarity.holds(*(F.size(column).cast("long") for column in set_columns))
    ).select("source", "target")


def find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough cross-component edges to connect all similar ``members`` of each group, using exact comparison.

    ``members`` has ``group``, ``node`` and ``component`` columns. A group's id is that of its main component, whose
    members need not be compared with each other. A small group is processed in a single task. A large group is first
    pruned of members that cannot match outside their component, then compared block by block. Individual member
    pairs are never emitted.
    """
    sized_members = lookup_join(members, shingle_sets, ["node"]).withColumn(
        "size", F.size("shingles").cast("long")
    )
    weighted_members = sized_members.withColumn(
        "weight", greatest("size", lit(_MIN_WEIGHT))
    )
    is_large = F.sum("weight") > BLOCK_WEIGHT
    members, large_group_rows = store_with_metric(
        with_group_aggregates(weighted_members, ["group"], is_large=is_large),
        count_if("is_large"),
    )
    tiles = members.filter("NOT is_large").withColumns({"low": lit(0), "high": lit(0)})
    intermediates = [members]
    if large_group_rows:
        intermediates.append(
            store(_prune_by_overlap(members.filter("is_large"), similarity))
        )
        tiles = union_by_name([tiles, _replicate_to_tiles(intermediates[-1])])

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    tiles = tiles.select("group", "low", "high", "component", "shingles").groupBy(
        "group", "low", "high"
    )
    edges = store(tiles.applyInArrow(find_tile_edges, "source binary, target binary"))
    release(*intermediates)
    return edges


def _prune_by_overlap(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop members that share too few shingles with the group's other components to meet the threshold.

    This runs in linear time and removes heavily edited copies and texts that only share a template or a passage.
    """
    postings = members.selectExpr(
        "group", "node", "xxhash64(component) AS owner", "explode(shingles) AS shingle"
    )
    postings = with_group_aggregates(
        postings, ["shingle", "group"], is_foreign=F.min("owner") < F.max("owner")
    )
    overlap_counts = (
        postings.filter("is_foreign")
        .groupBy("group", "node")
        .agg(F.count("*").alias("foreign"))
    )
    common, size = col("foreign"), col("size")
    # Upper bound on similarity: the best possible match has all the shared shingles and the smallest remaining size.
    candidates = overlap_counts.join(
        members.select("group", "node", "size"), ["group", "node"]
    )
    candidates = with_group_aggregates(
        candidates.filter(similarity.holds(common, size, common)),
        ["group"],
        least=F.min("size"),
    )
    eligible = candidates.filter(
        similarity.holds(common, size, greatest("least", common))
    )
    return members.join(eligible, ["group", "node"], "left_semi")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and replicate every member to the tiles (block pairs) that need it.

    Members outside the main component are assigned to the lowest-numbered blocks.
    """
    is_outside_main = col("component") != col("group")
    block_counts = {
        name: ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / BLOCK_WEIGHT
        ).cast("int")
        for name, condition in {
            "outer": is_outside_main,
            "inner": ~is_outside_main,
        }.items()
    }
    num_outer = col("outer")
    num_inner = col("inner")
    node_hash = F.hash("node")
    block = when(is_outside_main, pmod(node_hash, num_outer)).otherwise(
        num_outer + pmod(node_hash, num_inner)
    )
    partner_blocks = indices(
        when(is_outside_main, num_outer + num_inner).otherwise(num_outer)
    )
    replicated = with_group_aggregates(members, ["group"], **block_counts).withColumn(
        "partner", explode(partner_blocks)
    )
    return replicated.withColumns(
        {"low": least(block, "partner"), "high": greatest(block, "partner")}
    )


def _find_spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return edges from each component in ``tile`` to a representative of those it is connected to within the tile."""
    shingles, row = arrays.flatten_lists(tile["shingles"].combine_chunks())
    sizes = np.bincount(row)
    adjacency = similarity.holds(
        _intersection_sizes(shingles.to_numpy(), row, len(sizes)), sizes[:, None], sizes
    )
    labels = np.arange(len(sizes))
    while not np.array_equal(
        min_labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
        labels,
    ):
        labels = min_labels[min_labels]
    components = tile["component"].to_pylist()
    edges = {
        (component, components[root])
        for component, root in zip(components, labels)
        if component != components[root]
    }
    return pa.table(
        [
            pa.array([edge[endpoint] for edge in edges], pa.binary())
            for endpoint in (0, 1)
        ],
        ["source", "target"],
    )


def _intersection_sizes(
    shingles: np.ndarray, row: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct rows by multiplying the incidence matrix by its transpose."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.group_bounds(shingles[order]))
    row = row[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column = arrays.parent_indices(doc_freqs)
    bounds = arrays.lengths_to_offsets(doc_freqs)
    intersections = np.zeros((num_rows, num_rows), np.int64)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, len(doc_freqs))
        cells = slice(bounds[start], bounds[end])
        incidence = np.zeros((num_rows, end - start), np.float32)
        incidence[row[cells], column[cells] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
