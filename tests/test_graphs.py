"""Compare graph algorithms with brute-force results on graphs with long paths, hubs and cycles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import timestamp_seconds

from tests.support import at, collect_sorted_rows
from tripline.operators import graphs


def table(spark, column_names, rows):
    return spark.createDataFrame(pa.table(list(zip(*rows)), column_names.split()))


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent map with a 300-node path, a hub with 200 leaves, a random tree and an isolated root."""
    rng = random.Random(5)
    tree = {node: node - 1 for node in range(1, 300)} | {
        node: 150 for node in range(300, 500)
    }
    return (
        tree
        | {node: rng.randrange(500, node) for node in range(501, 700)}
        | {0: None, 500: None, 700: None}
    )


def get_path_to_root(parents, node):
    return (
        [node]
        if parents[node] is None
        else [node, *get_path_to_root(parents, parents[node])]
    )


def test_roots_and_depths(spark, parents):
    result = graphs.find_roots(table(spark, "node parent", parents.items())).selectExpr(
        "node", "root.node AS root", "depth"
    )
    paths = [get_path_to_root(parents, node) for node in sorted(parents)]
    assert collect_sorted_rows(result) == [
        (path[0], path[-1], len(path) - 1) for path in paths
    ]


def test_subtree_totals(spark, parents):
    totals, heights = Counter(), Counter()
    for node in parents:
        for distance, ancestor in enumerate(get_path_to_root(parents, node)):
            totals[ancestor] += node + 1
            heights[ancestor] = max(heights[ancestor], distance)
    amounts = table(
        spark,
        "node amount",
        [(node, amount) for node in parents for amount in (node, 1)],
    )
    result = graphs.aggregate_subtrees(
        table(spark, "node parent", parents.items()), amounts
    )
    assert collect_sorted_rows(result) == [
        (node, totals[node], heights[node]) for node in sorted(parents)
    ]


def test_connected_components(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(1_000), 1_000)
    path = nodes[:400]
    star = nodes[400:600]
    rest = nodes[600:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *(rng.sample(rest, 2) for _ in range(220)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    result = graphs.find_connected_components(
        table(spark, "source target", edges + edges[:50])
    )
    assert collect_sorted_rows(result) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_page_rank_with_dangling_nodes(spark):
    edges = [(0, 1), (1, 2), (2, 0), (0, 2), (3, 2), (2, 4), (5, 6)]
    adjacency = np.zeros((7, 7))
    for source, target in edges:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.full(7, 1 / 7)
    for _ in range(7):
        scores = 0.15 / 7 + 0.85 * (adjacency / adjacency.sum(axis=0)) @ scores
    result = collect_sorted_rows(
        graphs.compute_page_rank(table(spark, "source target", edges), steps=7),
        "node",
        "score",
    )
    assert [score for _, score in result] == pytest.approx(scores, abs=1e-12)


def test_earliest_arrivals_respect_time_order_and_minimize_hops_independently(spark):
    edges = [
        ("origin", "too early", 4),
        ("origin", "a", 5),
        ("a", "b", 5),
        ("b", "c", 6),
        ("origin", "c", 50),
        ("c", "d", 7),
        ("d", "origin", 8),
        ("d", "later origin", 9),
        ("later origin", "e", 10),
    ]
    result = graphs.find_earliest_arrivals(
        table(spark, "node reached_at", [("origin", at(5)), ("later origin", at(99))]),
        table(
            spark,
            "source target timestamp",
            [(source, target, at(time)) for source, target, time in edges],
        ),
    )
    assert collect_sorted_rows(result) == [
        ("a", at(5), 1),
        ("b", at(5), 2),
        ("c", at(6), 1),
        ("d", at(7), 4),
        ("e", at(10), 6),
        ("later origin", at(9), 0),
        ("origin", at(5), 0),
    ]


def test_late_branch_does_not_prune_edges_of_early_branch(spark):
    edges = [
        ("early", "a", 0),
        ("a", "b", 0),
        ("b", "c", 3),
        ("late", "x", 90),
        ("x", "y", 91),
        ("y", "missed", 4),
    ]
    origins = table(spark, "node reached_at", [("early", 0), ("late", 80)])
    result = graphs.find_earliest_arrivals(
        origins.withColumn("reached_at", timestamp_seconds("reached_at")),
        table(spark, "source target timestamp", edges).withColumn(
            "timestamp", timestamp_seconds("timestamp")
        ),
    )
    assert collect_sorted_rows(result.filter("hops > 0"), "node", "hops") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("x", 1),
        ("y", 2),
    ]


def test_label_propagation_keeps_only_nearest_labels(spark):
    groups = [("red", "a"), ("a", "b", "side"), ("b", "c"), ("c", "blue"), ("x", "y")]
    members = table(
        spark,
        "group node",
        [(group_id, node) for group_id, group in enumerate(groups) for node in group],
    )
    result = graphs.propagate_nearest_labels(
        members, table(spark, "node label", [("red", "R"), ("blue", "B")])
    )
    expected = [
        ("a", "R", 1),
        ("b", "B", 2),
        ("b", "R", 2),
        ("c", "B", 1),
        ("side", "R", 2),
    ]
    assert collect_sorted_rows(result.filter("hops > 0")) == expected
