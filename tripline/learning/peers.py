"""Cluster hosts into peer groups by the mix of programs they run."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    lower,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tripline.frames import union_by_name
from tripline.operators.joins import lookup_join
from tripline.session import materialize_as_table, materialize_with_metric, release

_HOSTS_PER_TASK = 10_000
# Minimum improvement needed to reassign a host, so rounding errors cannot make it oscillate between clusters.
_MIN_GAIN = 1e-12


def build_host_profiles(process_events: DataFrame, min_launches: int = 5) -> DataFrame:
    """Compute each program's ``count`` and ``share`` of ``launches`` for hosts with at least ``min_launches``."""
    counts = (
        process_events.select(
            "record_id", "hostname", lower("process_name").alias("program")
        )
        .dropna()
        .distinct()
        .groupBy("hostname", "program")
        .count()
    )
    totals = counts.groupBy("hostname").agg(F.sum("count").alias("launches"))
    active = lookup_join(
        counts, totals.filter(col("launches") >= min_launches), ["hostname"]
    )
    return active.withColumn("share", col("count") / col("launches"))


def peer_groups(
    process_events: DataFrame,
    groups: int = 5,
    min_launches: int = 5,
    tolerance: float = 0.005,
    sketch_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Run k-means over all programs and return each host's ``peer_group`` and Euclidean ``distance`` to its centroid.

    Iterations are joins on the host-program table, so no task holds a dense vector of all programs. They stop when
    the fraction of hosts closer to another centroid is at most ``tolerance``. To converge quickly, clusters are
    initialised from sketches: signed feature hashing into ``sketch_size`` dimensions, which roughly preserves distances.
    """
    profiles = materialize_as_table(build_host_profiles(process_events, min_launches))
    assignments = previous = materialize_as_table(
        _assign_initial_clusters(profiles, groups, sketch_size, seed)
    )
    should_reassign = col("nearest.squared") < col("squared") - _MIN_GAIN
    rate_expr = avg(should_reassign.cast("int"))
    while True:
        distances, reassign_rate = materialize_with_metric(
            _compute_centroid_distances(profiles, assignments),
            rate_expr,
            materialize_as_table,
        )
        release(previous)
        if (reassign_rate or 0) <= tolerance:
            release(profiles)
            distance = sqrt(greatest("squared", lit(0.0)))
            return distances.select(
                "hostname", "launches", "peer_group", distance.alias("distance")
            )
        next_group = when(should_reassign, col("nearest.candidate")).otherwise(
            col("peer_group")
        )
        assignments = distances.select("hostname", next_group.alias("peer_group"))
        previous = distances


def _compute_centroid_distances(
    profiles: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each host's ``squared`` distance to its assigned centroid and find the ``nearest`` centroid.

    Uses the expansion ``||x - c||^2 = ||x||^2 + ||c||^2 - 2 * dot(x, c)`` for profile ``x`` and centroid ``c``.
    """
    members = lookup_join(profiles, assignments, ["hostname"])
    # Cluster sizes and centroid norms are both small: one row per cluster.
    sizes = broadcast(assignments.groupBy("peer_group").agg(count("*").alias("hosts")))
    sums = (
        members.groupBy("peer_group", "program")
        .agg(F.sum("share").alias("total"))
        .join(sizes, "peer_group")
    )
    means = sums.select(
        col("peer_group").alias("candidate"), "program", expr("total / hosts AS mean")
    )
    centroid_norms = means.groupBy("candidate").agg(
        F.sum(col("mean") ** 2).alias("term")
    )

    keys = ("hostname", "launches", "peer_group")
    products = lookup_join(members, means, ["program"]).select(
        *keys, "candidate", expr("-2 * share * mean AS term")
    )
    host_norms = members.groupBy(*keys).agg(F.sum(col("share") ** 2).alias("own"))
    norms = host_norms.select(
        "*",
        inline(centroid_norms.agg(collect_list(struct("candidate", "term"))).scalar()),
    )
    terms = union_by_name(
        [products, norms.select(*keys, "candidate", expr("own + term AS term"))]
    )
    distances = terms.groupBy(*keys, "candidate").agg(F.sum("term").alias("squared"))
    return distances.groupBy(*keys).agg(
        F.max(when(col("candidate") == col("peer_group"), col("squared"))).alias(
            "squared"
        ),
        F.min(struct("squared", "candidate")).alias("nearest"),
    )


def _build_sketches(profiles: DataFrame, size: int) -> DataFrame:
    signed_count = expr("IF(xxhash64(program) < 0, -count, count)")
    dense_sketch = expr(f"transform(sequence(0, {size - 1}), at -> nvl(sketch[at], 0))")
    return (
        profiles.groupBy(
            "hostname", pmod(F.hash("program"), lit(size)).alias("dimension")
        )
        .agg((F.sum(signed_count) / F.max("launches")).alias("share"))
        .groupBy("hostname")
        .agg(
            map_from_entries(collect_list(struct("dimension", "share"))).alias("sketch")
        )
        .select("hostname", array_to_vector(dense_sketch).alias("features"))
    )


def _assign_initial_clusters(
    profiles: DataFrame, groups: int, sketch_size: int, seed: int
) -> DataFrame:
    vectors, num_hosts = materialize_with_metric(
        _build_sketches(profiles, sketch_size), count("*")
    )
    if min(num_hosts, groups) < 2:
        return vectors.select("hostname", lit(0).alias("peer_group"))
    # Partition and sort by feature hash so the seeded initialisation is independent of hostnames and row order.
    key = xxhash64("features")
    points = vectors.select("features").repartition(
        math.ceil(num_hosts / _HOSTS_PER_TASK), key
    )
    model = KMeans(k=groups, maxIter=50, seed=seed, predictionCol="peer_group").fit(
        points.sortWithinPartitions(key)
    )
    return model.transform(vectors).select("hostname", "peer_group")
