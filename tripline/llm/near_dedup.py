"""Group near-duplicate documents by word shingle similarity using an LSH forest.

Each document has a MinHash signature, or *path*, in each of several trees, and a tree is a sorted list of paths
(Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search", 2005). More similar documents
share longer path prefixes. Paths with the same prefix form an LSH bucket, called a *region*.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact copies add no search cost.
2. Oversized regions are split on longer prefixes until they are small. A node's candidates are its predecessor and
   successor with the longest common prefixes, and the *centre* (most representative member) of its regions. This
   gives at most three candidates per node, regardless of the number of near duplicates.
3. Candidate pairs are verified on their full shingle sets, and the resulting edges form connected components.
4. If a minimum-depth region still spans several components, an exact search looks for additional edges.

An edge is therefore missed only if its endpoints share no minimum-depth region in any tree and are not otherwise
connected. With the default forest, that affects two pairs in 10^8 at similarity 0.85, and three in 10^6 at 0.8.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from tripline.frames import union_by_name
from tripline.llm import arrays
from tripline.llm.columns import row_key, text_or_empty
from tripline.llm.shingle_sets import (
    Similarity,
    confirmed,
    build_shingle_sets,
    hashed_shingles,
    find_cross_component_edges,
    set_digests,
)
from tripline.llm.steps import (
    broadcast_if_small,
    store,
    store_with_metric,
    with_group_aggregates,
)
from tripline.operators.graphs import find_connected_components
from tripline.operators.joins import lookup_join
from tripline.session import release

_LABEL_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` trees. Regions with over ``region_size`` nodes are split at successive ``depths``."""

    trees: int = 24
    depths: tuple[int, ...] = (4, 7, 10)
    region_size: int = 64
    seed: int = 1

    def paths(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute the concatenated paths of all trees for sets of the given ``sizes``. Empty sets have no paths."""
        n_hashes = self.trees * self.depths[-1]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )
        hash_halves = (
            shingles.astype(np.uint32) | 1,
            (shingles >> 32).astype(np.uint32) | 1,
        )
        offsets = arrays.lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = [
            np.minimum.reduceat(hash_halves[i % 2] * multiplier, offsets)
            for i, multiplier in enumerate(multipliers)
        ]
        labels = (np.stack(min_hashes, axis=1) >> 1).astype(np.uint16)
        return arrays.binary_column(
            labels.ravel(), (sizes > 0) * n_hashes * _LABEL_BYTES
        )

    def leaves(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``, ``tree``, ``path`` and the minimum-depth ``region`` for each node and tree."""
        path_bytes = self.depths[-1] * _LABEL_BYTES
        paths = array(
            *(
                substring("paths", tree * path_bytes + 1, path_bytes)
                for tree in range(self.trees)
            )
        )
        leaves = nodes.select("node", posexplode(paths).alias("tree", "path"))
        return leaves.withColumn("region", _region_key(self.depths[0]))


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Group documents into components connected by a shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Shingles are compared by their 64-bit hashes.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component)
    and ``kept`` (whether the two ids are equal). Null, empty and blank texts never match. Rows with duplicate ids
    are evaluated on their own text. A row with a null id is matched like any other, but is kept only if every id
    in its group is null.
    """
    return _compute_duplicate_groups(docs, threshold, shingle_words, forest).drop("row")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns. Repeated rows are deduplicated."""
    row_counts = (
        _compute_duplicate_groups(docs, threshold, shingle_words, forest)
        .groupBy("row", "kept")
        .count()
    )
    duplicate_keys, (n_keys, n_kept_keys) = store_with_metric(
        row_counts.filter("NOT kept OR count > 1"), array(count("*"), count_if("kept"))
    )
    duplicate_keys = broadcast_if_small(duplicate_keys, n_keys)
    keyed_docs = docs.select(row_key(docs).alias("row"), struct("*").alias("document"))
    deduplicated = keyed_docs.join(duplicate_keys, "row", "left_anti")
    if n_kept_keys:
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicate_keys.filter("kept"), "row", "left_semi"
            ).dropDuplicates(["row"])
        )
    return deduplicated.select("document.*")


def _compute_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_words: int, forest: LshForest
) -> DataFrame:
    similarity = Similarity.of(threshold)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            shingles, sizes = hashed_shingles(chunk, shingle_words)
            signature_columns = {
                "node": set_digests(shingles, sizes),
                "paths": forest.paths(shingles, sizes),
            }
            yield pa.record_batch(
                {"row": chunk.rows["row"], "n_shingles": sizes, **signature_columns}
            )

    texts = docs.select(row_key(docs).alias("row"), text_or_empty().alias("text"))
    row_type = texts.schema["row"].dataType.simpleString()
    signatures = store(
        texts.mapInArrow(
            compute_signatures,
            f"row {row_type}, n_shingles long, node binary, paths binary",
        )
    )
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("row").alias("row"), F.min("paths").alias("paths"))
    )
    nodes = store(nodes)

    leaves = store(
        with_group_aggregates(forest.leaves(nodes), ["region"], size=count("*")).filter(
            "size > 1"
        )
    )
    node_centres = store(_find_region_centres(leaves))
    # Full shingle sets are only needed for nodes that share a region with another node.
    candidate_nodes, n_candidates = store_with_metric(
        nodes.join(node_centres, "node", "left_semi").select("node", "row")
    )
    shingle_sets = store(
        build_shingle_sets(
            texts.join(broadcast_if_small(candidate_nodes, n_candidates), "row"),
            shingle_words,
        )
    )

    edges = store(
        confirmed(
            _find_candidate_pairs(leaves, node_centres, forest),
            shingle_sets,
            similarity,
        )
    )
    components = find_connected_components(edges)
    cross_edges = find_cross_component_edges(
        _find_unresolved_groups(node_centres, components), shingle_sets, similarity
    )
    merged_components = find_connected_components(cross_edges)
    labelled = _relabel_nodes(
        signatures.drop("paths").withColumn("group", col("node")), components, "group"
    )
    labelled = store(_relabel_nodes(labelled, merged_components, "group"))
    release(
        signatures,
        nodes,
        leaves,
        node_centres,
        candidate_nodes,
        shingle_sets,
        edges,
        components,
        cross_edges,
        merged_components,
    )

    doc_id = col("row.id")
    component_id = when(col("n_shingles") > 0, col("least_id")).otherwise(doc_id)
    return with_group_aggregates(labelled, ["group"], least_id=F.min(doc_id)).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "row",
    )


def _prefix(path: Column | str, depth: int) -> Column:
    return substring(path, 1, depth * _LABEL_BYTES)


def _region_key(depth: int) -> Column:
    return xxhash64("tree", _prefix("path", depth))


def _find_region_centres(leaves: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``centre`` of each of its minimum-depth regions and that centre's score.

    A node's score (``company``) is the total size of its regions, and the centre is the highest-scoring member.
    Among edited copies of a text, the original scores highest and is the most likely match for the others.
    """
    scored = with_group_aggregates(
        leaves.select("node", "region", "size"), ["node"], company=F.sum("size")
    )
    with_centres = with_group_aggregates(
        scored, ["region"], best=F.max(struct("company", "node"))
    )
    return with_centres.select(
        "node", col("best.node").alias("centre"), "best.company"
    ).distinct()


def _assign_adaptive_depth(leaves: DataFrame, forest: LshForest) -> DataFrame:
    """Assign each leaf to its shallowest small region. Regions still oversized at maximum depth are split by hash."""
    is_small = col("size") <= forest.region_size
    assigned = []
    for depth in forest.depths[1:]:
        assigned.append(leaves.filter(is_small))
        deeper_leaves = leaves.filter(~is_small).withColumn(
            "region", _region_key(depth)
        )
        leaves = with_group_aggregates(deeper_leaves, ["region"], size=count("*"))
    salt = pmod(xxhash64("node", "tree"), ceil(col("size") / forest.region_size))
    return union_by_name(
        [*assigned, leaves.withColumn("region", xxhash64("region", salt))]
    )


def _find_candidate_pairs(
    leaves: DataFrame, node_centres: DataFrame, forest: LshForest
) -> DataFrame:
    """Pair each node with its nearest predecessor and successor across all trees, and its highest-scoring centre."""
    region_window = Window.partitionBy("region").orderBy("path", "node")
    leaf = struct("path", "node")
    adjacent_leaves = _assign_adaptive_depth(leaves, forest).select(
        "node",
        "path",
        lag(leaf).over(region_window).alias("before"),
        lead(leaf).over(region_window).alias("after"),
    )

    def find_nearest(side: str) -> Column:
        depths = range(forest.depths[0], forest.depths[-1] + 1)
        prefix_matches = sum(
            (_prefix("path", depth) == _prefix(f"{side}.path", depth)).cast("int")
            for depth in depths
        )
        return F.max(struct(prefix_matches, col(f"{side}.node").alias("node")))["node"]

    neighbours = adjacent_leaves.groupBy("node").agg(
        array(find_nearest("before"), find_nearest("after")).alias("others")
    )
    best_centres = node_centres.groupBy("node").agg(
        array(F.max(struct("company", "centre"))["centre"]).alias("others")
    )
    pairs = (
        union_by_name([neighbours, best_centres])
        .select("node", explode("others").alias("other"))
        .filter("node != other")
    )
    return pairs.selectExpr(
        "least(node, other) AS source", "greatest(node, other) AS target"
    ).distinct()


def _find_unresolved_groups(
    node_centres: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``group``, ``node`` and ``component`` for groups that span multiple components.

    Nodes whose centres are in the same component form one group, identified by that component.
    """
    members = node_centres.select(
        col("centre").alias("group"), "node", col("node").alias("component")
    )
    members = _relabel_nodes(
        _relabel_nodes(members, components, "group"), components, "component"
    ).distinct()
    is_mixed = bool_or(col("component") != col("group"))
    return (
        with_group_aggregates(members, ["group"], is_mixed=is_mixed)
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _relabel_nodes(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving nodes missing from ``components`` unchanged."""
    mapping = components.select(
        col("node").alias(node_col), col("component").alias("renamed")
    )
    return (
        lookup_join(df, mapping, [node_col], "left")
        .withColumn(node_col, coalesce("renamed", node_col))
        .drop("renamed")
    )
