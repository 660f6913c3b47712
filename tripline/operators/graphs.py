"""Graph algorithms implemented as iterative joins and aggregations.

Traversals run until convergence, with no depth limit. Intermediate results are materialized to shared storage
to truncate lineage and make recovery from executor loss cheap. Only scalar metrics are collected to the driver.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tripline.frames import union_by_name
from tripline.operators.joins import lookup_join
from tripline.session import materialize_as_table, materialize_with_metric, release

_STEPS_PER_PLAN = 5


def _materialize_step(
    df: DataFrame, metric: Column, *previous_dfs: DataFrame
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute ``metric``, then release the intermediate results in ``previous_dfs``."""
    result = materialize_with_metric(df, metric, materialize_as_table)
    release(*previous_dfs)
    return result


def find_roots(forest: DataFrame, *detail_columns: str) -> DataFrame:
    """Add ``root`` (its ``node`` and ``detail_columns``) and ``depth`` to rows of ``node`` and nullable ``parent``.

    Uses pointer jumping, so a tree of depth d takes about log2(d) iterations. Each iteration rewrites only
    the nodes whose root is still unresolved.
    """
    is_unresolved = col("root").isNull()
    initial_state = {
        "ancestor": col("parent"),
        "depth": col("parent").isNotNull().cast("int"),
        "root": when(col("parent").isNull(), struct("node", *detail_columns)),
    }
    current = forest.withColumns(initial_state)
    remaining = True
    resolved = [current.filter(~is_unresolved)]
    while remaining:
        unresolved = current.filter(is_unresolved)
        ancestors = union_by_name([unresolved, *resolved]).select(
            col("node").alias("ancestor"), struct(*initial_state).alias("above")
        )
        updated = lookup_join(unresolved, ancestors, ["ancestor"]).withColumns(
            {
                "ancestor": col("above.ancestor"),
                "depth": col("depth") + col("above.depth"),
                "root": col("above.root"),
            }
        )
        current, remaining = _materialize_step(
            updated.drop("above"), count_if(is_unresolved)
        )
        resolved.append(current.filter(~is_unresolved))
    return union_by_name(resolved).drop("ancestor")


def aggregate_subtrees(forest: DataFrame, node_values: DataFrame) -> DataFrame:
    """Return the sums of ``node_values`` over each node and its descendants, with the subtree's ``height``.

    After k iterations, a node's totals cover the top 2^k levels of its subtree and are propagated to the ancestor
    2^k levels up. This takes log2(depth) iterations and avoids building the transitive closure.
    """
    value_columns = [name for name in node_values.columns if name != "node"]

    def aggregate_by_node(*dfs: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in value_columns)
        max_exprs = (F.max(name).alias(name) for name in ("height", "up", "reach"))
        return union_by_name(dfs).groupBy("node").agg(*sum_exprs, *max_exprs)

    pointers = forest.select(
        "node", col("parent").alias("up"), lit(1).alias("reach"), lit(0).alias("height")
    )
    current, remaining = _materialize_step(
        aggregate_by_node(pointers, node_values), count("up")
    )
    resolved = [current.filter(col("up").isNull())]
    while remaining:
        unresolved = current.filter(col("up").isNotNull())
        ancestors = unresolved.select(
            col("node").alias("up"), col("up").alias("twice_up")
        )
        updated = lookup_join(unresolved, ancestors, ["up"], "left").select(
            "node",
            *value_columns,
            "height",
            col("twice_up").alias("up"),
            (2 * col("reach")).alias("reach"),
        )
        contributions = unresolved.select(
            col("up").alias("node"),
            *value_columns,
            (col("height") + col("reach")).alias("height"),
        )
        current, remaining = _materialize_step(
            aggregate_by_node(updated, contributions), count("up")
        )
        resolved.append(current.filter(col("up").isNull()))
    return aggregate_by_node(*resolved).select("node", *value_columns, "height")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``source`` - ``target`` edges with ``component``, its smallest connected node.

    The result is materialized, and the caller may ``release`` it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither adds edges, and a node's neighbours are reduced to their minimum, never collected.
    """
    high, low = col("high"), col("low")
    canonical_edges = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    current, change_count = _materialize_step(
        canonical_edges.filter(high != low).distinct(), count("*")
    )
    while change_count:
        # Large star: reconnect each node to the smallest neighbour of the node that it points to.
        min_neighbours = (
            current.groupBy("high")
            .agg(F.min("low").alias("least"))
            .withColumnRenamed("high", "low")
        )
        large_star = materialize_as_table(
            lookup_join(
                current.select("high", "low"), min_neighbours, ["low"], "left"
            ).select(
                "high",
                coalesce("least", "low").alias("low"),
                col("least").isNotNull().alias("moved"),
            )
        )
        # Small star: reconnect a node's other smaller neighbours to its smallest one.
        joined = lookup_join(
            large_star,
            large_star.groupBy("high").agg(F.min("low").alias("least")),
            ["high"],
        )
        is_reconnected = low != col("least")
        regrouped = joined.groupBy(
            when(is_reconnected, low).otherwise(high).alias("high"),
            col("least").alias("low"),
        )
        small_star = regrouped.agg(F.max(is_reconnected | col("moved")).alias("moved"))
        current, change_count = _materialize_step(
            small_star, count_if("moved"), current, large_star
        )
    labels = current.select(
        explode(array("high", "low")).alias("node"), low.alias("component")
    ).distinct()
    return _materialize_step(labels, count("*"), current)[0]


def compute_page_rank(
    edges: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node``, ``in_links``, ``out_links`` and ``score`` for distinct edges from ``source`` to ``target``.

    Dangling nodes distribute their score over all nodes, so a node's PageRank is its incoming contributions plus
    an equal share of the residual (teleport and dangling) mass. A virtual node, linked like any other, holds that
    share. Each iteration is then one join and one sum, and several iterations can reuse the same edge shuffle.
    """
    edges = materialize_as_table(edges)
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    nodes, node_count = _materialize_step(
        endpoints.groupBy("node").agg(
            F.sum("end").alias("in_links"), F.sum(1 - col("end")).alias("out_links")
        ),
        count("*"),
    )
    uniform_share = 1 / max(node_count, 1)
    # The virtual node's id is null. Join keys are wrapped in single-element arrays to make the join null-safe.
    virtual_node = lit(None).cast(nodes.schema["node"].dataType)
    source_weights = nodes.select(
        col("node").alias("source"),
        try_divide(lit(damping), "out_links").alias("share"),
    )
    weighted_edges = materialize_as_table(
        lookup_join(edges, source_weights, ["source"])
        .withColumn("giver", explode(array(array("source"), array(virtual_node))))
        .groupBy("giver", "target")
        .agg(F.sum("share").alias("share"))
    )
    ranks = edges.sparkSession.range(1).select(
        array(virtual_node).alias("giver"), lit(uniform_share).alias("held")
    )
    materialized_ranks = ranks
    for step in range(1, steps + 1):
        contributions = lookup_join(weighted_edges, ranks, ["giver"]).selectExpr(
            f"stack(2, target, held * share, NULL, -held * share * {uniform_share}D) AS (node, flow)"
        )
        ranks = (
            contributions.groupBy("node")
            .agg(expr("sum(flow) AS received"))
            .selectExpr(
                "array(node) AS giver",
                f"received + IF(node IS NULL, {uniform_share}D, 0) AS held",
            )
        )
        if step % _STEPS_PER_PLAN == 0 or step == steps:
            ranks = materialized_ranks = _materialize_step(
                ranks, count("*"), materialized_ranks
            )[0]
    release(edges, weighted_edges)
    totals = ranks.selectExpr("giver[0] AS node", "held")
    score = (
        coalesce("held", lit(0.0))
        + totals.filter("node IS NULL").select("held").scalar()
    )
    return nodes.join(totals, "node", "left").select(
        "node", "in_links", "out_links", score.alias("score")
    )


def find_earliest_arrivals(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, ``reached_at`` and ``hops`` for nodes reachable from ``origins`` by time-respecting paths.

    Origins have ``node`` and ``reached_at``; edges have ``source``, ``target`` and ``timestamp``. Iteration k finds
    the earliest arrival within k hops, expanding only nodes that the previous iteration improved. ``hops`` is
    the length of the shortest path, which need not be the earliest one.

    Edges before the frontier's earliest arrival can no longer be traversed, so each iteration filters them out.
    This enables data skipping on Parquet files sorted by time.
    """
    first_arrival = F.min(when(col("step").isNotNull(), unix_micros("reached_at")))
    reached, cutoff_micros = _materialize_step(
        origins.withColumns({"hops": lit(0), "step": lit(0)}), first_arrival
    )
    while cutoff_micros is not None:
        frontier = reached.filter(col("step").isNotNull()).withColumnRenamed(
            "node", "source"
        )
        candidates = (
            lookup_join(
                edges.filter(col("timestamp") >= timestamp_micros(lit(cutoff_micros))),
                frontier,
                ["source"],
            )
            .filter(col("timestamp") >= col("reached_at"))
            .select(
                col("target").alias("node"),
                col("timestamp").alias("offer"),
                (col("step") + 1).alias("step"),
            )
        )
        known_arrival = F.min("reached_at")
        candidate_arrival = F.min("offer")
        step = F.min("step")
        merged = (
            union_by_name([reached.drop("step"), candidates])
            .groupBy("node")
            .agg(
                least(known_arrival, candidate_arrival).alias("reached_at"),
                coalesce(F.min("hops"), step).alias("hops"),
                when(
                    known_arrival.isNull() | (candidate_arrival < known_arrival), step
                ).alias("step"),
            )
        )
        reached, cutoff_micros = _materialize_step(merged, first_arrival, reached)
    return reached.drop("step")


def propagate_nearest_labels(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` connected to a seed, with the ``label`` of its nearest seeds and the ``hops`` to them.

    ``memberships`` maps a ``node`` to a ``group``, and nodes that share a group are neighbours. Labels propagate
    breadth-first through the groups, so a group of n nodes costs n rows instead of n squared edges.
    """
    frontier, frontier_size = _materialize_step(
        seeds.select("node", "label", lit(0).alias("hops")), count("*")
    )
    layers = [frontier]
    while frontier_size:
        group_labels = lookup_join(memberships, frontier, ["node"]).select(
            "group", "label", (col("hops") + 1).alias("hops")
        )
        neighbours = (
            lookup_join(memberships, group_labels.distinct(), ["group"])
            .select("node", "label", "hops")
            .distinct()
        )
        # The graph is undirected, so any previously visited neighbour is in one of the last two layers.
        visited = union_by_name(layers[-2:]).select("node")
        frontier, frontier_size = _materialize_step(
            neighbours.join(visited, "node", "left_anti"), count("*")
        )
        layers.append(frontier)
    return union_by_name(layers)
