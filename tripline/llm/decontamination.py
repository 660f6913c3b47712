"""Detect documents that contain benchmark items using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's word shingles found in the document.
Jaccard similarity is a poor proxy, since a page can quote a whole question and still be mostly unrelated text.
Following Zhu et al., "LSH Ensemble" (2016), the indexed sets are partitioned by size, and each partition is
tuned to its size bounds:

- Items are indexed by their k smallest shingle hashes, where k is one more than the number of shingles a document
  may be missing from the partition's largest item. A contained item thus always shares a hash with the document.
- A document probes the index with all its hashes up to the largest one indexed in the partitions whose items it is
  long enough to contain. The sketch grows with the document, so recall for short items does not drop in long texts.

Candidate pairs are then verified against the exact shingles. Everything runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripline.llm.columns import (
    let,
    extract_matches,
    phrase,
    row_key,
    text_or_empty,
    windows,
)
from tripline.llm.steps import (
    broadcast_if_small,
    store_with_metric,
    with_group_aggregates,
)
from tripline.operators.joins import lookup_join
from tripline.session import release

THRESHOLD = 0.5
SHINGLE_WORDS = 5

_TOKEN_PATTERN = r"[a-z\p{L}\p{N}\p{M}]+"
_PARTITION_RATIO = math.sqrt(2)
# A shingle in more items than this is boilerplate, and is indexed only if an item has too few other shingles.
_TEMPLATE_ITEMS = 8


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) with at least ``threshold`` containment in each document.

    Words are lowercased runs of letters and digits, so matching ignores spacing, case and punctuation.

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items``, ``max_containment`` (0 if no match)
    and ``items``, a sorted array of ``item_id`` and ``containment``. Null texts are treated as empty. Documents and
    items with fewer than ``shingle_words`` words never match. In both tables, rows with null or duplicate ids are
    evaluated on their own text. Duplicate items are counted once.
    """
    matches, n_matches = _find_verified_pairs(docs, benchmark, threshold, shingle_words)
    item_struct = struct(col("item.id").alias("item_id"), "containment")
    items_by_row = matches.groupBy("row").agg(
        sort_array(collect_list(item_struct)).alias("items")
    )
    joined = docs.select("doc_id", row_key(docs).alias("row")).join(
        broadcast_if_small(items_by_row, n_matches), "row", "left"
    )
    items = coalesce("items", array())
    return joined.select(
        "doc_id",
        (F.size(items) > 0).alias("contaminated"),
        F.size(items).cast("long").alias("n_items"),
        coalesce(array_max(items["containment"]), lit(0.0)).alias("max_containment"),
        items.alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contained_items`` flags as contaminated, preserving all columns."""
    matches, n_matches = _find_verified_pairs(docs, benchmark, threshold, shingle_words)
    return docs.join(
        broadcast_if_small(matches, n_matches),
        row_key(docs) == matches["row"],
        "left_anti",
    )


def _find_verified_pairs(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> tuple[DataFrame, int]:
    """Return the verified pairs (``row``, ``item``, ``containment``) and their count."""
    if not 0 < threshold <= 1:
        raise ValueError("A containment threshold lies above 0 and at most at 1.")
    tokens = extract_matches(lower(text_or_empty()), _TOKEN_PATTERN)
    hashes = windows(tokens, width, xxhash64)
    shingles = array_distinct(windows(tokens, width, phrase))
    texts = docs.select(row_key(docs).alias("row"), "text")

    unique_items = benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
    items = unique_items.select(
        row_key(unique_items).alias("item"),
        hashes.alias("hashes"),
        shingles.alias("shingles"),
    )
    items, n_shingles = store_with_metric(
        items.withColumn("size", F.size("shingles")), F.sum("size")
    )
    index, n_indexed = store_with_metric(_build_inverted_index(items, threshold))
    candidates, n_candidates = store_with_metric(
        _find_candidate_pairs(
            texts, hashes, broadcast_if_small(index, n_indexed), threshold
        )
    )

    item_shingles = broadcast_if_small(
        items.select("item", explode("shingles").alias("shingle")), n_shingles or 0
    )
    candidate_shingles = lookup_join(candidates, item_shingles, ["item"]).hint("merge")
    candidate_docs = texts.join(
        broadcast_if_small(candidates, n_candidates), "row", "left_semi"
    )
    doc_shingles = candidate_docs.select(
        "row", explode(shingles).alias("shingle")
    ).join(item_shingles, "shingle", "left_semi")
    overlap_counts = (
        doc_shingles.distinct()
        .join(candidate_shingles, ["row", "shingle"])
        .groupBy("row", "item", "size")
        .count()
    )
    verified = overlap_counts.filter(
        col("count") >= _min_overlap(col("size"), threshold)
    )
    result = store_with_metric(
        verified.select(
            "row", "item", (col("count") / col("size")).alias("containment")
        )
    )
    release(items, index, candidates)
    return result


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return how many of ``size`` shingles must match. Uses decimal arithmetic to keep the threshold inclusive."""
    return ceil(size * lit(threshold).cast("decimal(7, 6)")).cast("int")


def _build_inverted_index(items: DataFrame, threshold: float) -> DataFrame:
    """Build an index from ``hash`` to ``item``, ``size``, ``partition`` and ``quorum`` (minimum hash matches)."""
    item_hashes = items.select(
        "item", "size", explode(array_distinct("hashes")).alias("hash")
    )
    item_hashes = with_group_aggregates(
        item_hashes, ["hash"], is_template=count("*") > _TEMPLATE_ITEMS
    )
    sorted_hashes = sort_array(collect_list(struct("is_template", "hash")))
    hashes_by_item = item_hashes.groupBy("item", "size").agg(sorted_hashes.alias("all"))

    size = col("size")
    partition = ceil(log(_PARTITION_RATIO, size))
    max_size = greatest(
        floor(F.pow(lit(_PARTITION_RATIO), partition)).cast("int"), size
    )
    sketch = F.slice(
        col("all.hash"), 1, max_size - _min_overlap(max_size, threshold) + 1
    )
    min_matches = F.size(sketch) - (size - _min_overlap(size, threshold))
    return hashes_by_item.select(
        explode(sketch).alias("hash"),
        "item",
        "size",
        partition.alias("partition"),
        min_matches.alias("quorum"),
    )


def _find_candidate_pairs(
    texts: DataFrame, hashes: Column, index: DataFrame, threshold: float
) -> DataFrame:
    """Return ``row``, ``item`` and ``size`` where a document's sketch matches at least ``quorum`` item hashes."""
    # Sizes are below 2^31, so there are at most 62 partitions.
    partition_bounds = (
        index.groupBy("partition")
        .agg(F.min(_min_overlap(col("size"), threshold)), F.max("hash"))
        .collect()
    )

    def build_sketch(doc_hashes: Column) -> Column:
        cutoffs = [
            when(F.size(doc_hashes) >= min_size, lit(cutoff).cast("long"))
            for _, min_size, cutoff in partition_bounds
        ]
        max_cutoff = array_max(array(lit(None).cast("long"), *cutoffs))
        return let(
            max_cutoff,
            then=lambda cutoff: F.filter(doc_hashes, lambda value: value <= cutoff),
        )

    probes = texts.select("row", explode(let(hashes, then=build_sketch)).alias("hash"))
    # Duplicate hashes in a document are counted each time. This can add candidates but never drops one.
    hit_counts = (
        probes.join(index, "hash").groupBy("row", "item", "size", "quorum").count()
    )
    return hit_counts.filter(col("count") >= col("quorum")).select(
        "row", "item", "size"
    )
