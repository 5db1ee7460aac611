"""Community detection in a bipartite graph by modularity optimization (Barber, 2007).

Each node on one side starts in its own community. The two sides are then updated alternately: each
node joins the community with the highest modularity gain. Between iterations, communities with more
edges between them than expected are merged, so the number of communities is not fixed in advance.
Assignments and merges are joins, and only totals are collected to the driver. Edges are cached as
pairs of integer ids, partitioned and sorted once per side, so that a join with that side's nodes
shuffles only the nodes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.joins import join_aggregate
from tunemill.operators.ordered import CROWDED_ROWS, assign_surrogate_keys
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize, materialize_with_metrics, release

LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Communities:
    """Community assignments and their modularity.

    ``members`` has ``side`` (an input column name), ``node``, ``community``, ``degree`` and
    ``inside`` (the node's number of intra-community edges).
    """

    members: DataFrame
    modularity: float


@dataclass(frozen=True)
class _BipartiteSide:
    """One side of the graph. ``nodes`` has ``name``, ``degree`` and the integer id ``node``."""

    nodes: DataFrame
    has_hub: bool


def _index_nodes(links: DataFrame, side: str) -> _BipartiteSide:
    """Assign integer ids to nodes in name order. Hubs (high-degree nodes) get negated ids."""
    by_name = links.filter(F.col(side).isNotNull()).groupBy(F.col(side).alias("name"))
    is_hub = F.col("degree") > CROWDED_ROWS
    nodes, metrics = materialize_with_metrics(
        by_name.count().toDF("name", "degree"), hubs=F.count_if(is_hub)
    )
    node_id = F.when(is_hub, -F.col("node")).otherwise(F.col("node"))
    return _BipartiteSide(
        assign_surrogate_keys(nodes, "node", ["name"]).withColumn("node", node_id),
        metrics["hubs"] > 0,
    )


def _with_volumes(assignments: DataFrame) -> DataFrame:
    """Add each node's community ``volume``: the total degree of its members on this side."""
    volumes = assignments.groupBy("community").agg(
        F.sum("degree").cast("double").alias("volume")
    )
    return join_aggregate(assignments, volumes, ["community"])


def _assign_communities(
    links: DataFrame, side: _BipartiteSide, others: DataFrame, total: int
) -> DataFrame:
    """Assign one side's nodes to communities, given the other side's assignments.

    ``gain`` is a node's observed minus expected intra-community edge count. Partitioning by node
    lets both aggregations share one shuffle. Only hub edges are pre-aggregated.
    """
    gain = F.col("count") - F.col("degree") * F.col("volume") / total
    neighbour_labels = _with_volumes(others).selectExpr(
        "node AS own", "community", "volume"
    )
    candidates = links.join(neighbour_labels, "own").selectExpr(
        "far AS node", "community", "volume"
    )
    if side.has_hub:
        hub_counts = candidates.filter("node < 0").groupBy(*candidates.columns).count()
        partial_counts = (
            candidates.filter("node > 0")
            .withColumn("count", F.lit(1))
            .union(hub_counts)
        )
    else:
        partial_counts = candidates.withColumn("count", F.lit(1))
    return materialize(
        partial_counts.repartition("node")
        .groupBy(*candidates.columns)
        .agg(F.sum("count").alias("count"))
        .join(side.nodes.select("node", "degree"), "node")
        .groupBy("node", "degree")
        .agg(F.max(F.struct(gain.alias("gain"), "community")).alias("best"))
        .select("node", "degree", "best.community", "best.gain")
    )


def _with_endpoint_communities(
    links: DataFrame, left_labels: DataFrame, right_labels: DataFrame
) -> DataFrame:
    """Add the endpoint communities of each left-to-right edge as ``a`` and ``b``."""
    return links.join(
        left_labels.selectExpr("node AS own", "community AS a"), "own"
    ).join(right_labels.selectExpr("node AS far", "community AS b"), "far")


def _find_merges(
    links: DataFrame, left_labels: DataFrame, right_labels: DataFrame, total: int
) -> DataFrame:
    """Return each ``community`` with its best merge target, ``into``, if that target is larger."""
    labelled_edges = _with_endpoint_communities(links, left_labels, right_labels)
    cross_edges = labelled_edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (community, into)"
    )
    volumes = (
        left_labels.selectExpr("community", "double(degree) AS left", "0D AS right")
        .union(right_labels.selectExpr("community", "0D", "double(degree)"))
        .groupBy("community")
        .agg(F.expr("struct(sum(left) AS left, sum(right) AS right) AS own"))
    )
    pairs = join_aggregate(
        cross_edges.groupBy("community", "into").count(), volumes, ["community"]
    )
    expected_edges = F.expr("own.left * theirs.right + own.right * theirs.left") / total
    is_target_larger = F.expr(
        "struct(theirs.left + theirs.right AS size, into AS id)"
        " > struct(own.left + own.right AS size, community AS id)"
    )
    return (
        join_aggregate(pairs, volumes.toDF("into", "theirs"), ["into"])
        .withColumns(
            {"gain": F.col("count") - expected_edges, "larger": is_target_larger}
        )
        .filter("gain > 0")
        .groupBy("community")
        .agg(F.max(F.struct("gain", "larger", "into")).alias("best"))
        .filter("best.larger")
        .select("community", "best.into")
    )


def _optimize_modularity(
    left_edges: DataFrame,
    right_edges: DataFrame,
    left: _BipartiteSide,
    right: _BipartiteSide,
    min_gain: float,
) -> tuple[DataFrame, float]:
    """Iterate to convergence and return the node assignments and their modularity.

    Each node has ``place`` (0 for left, 1 for right), ``community`` and ``inside`` (its number of
    intra-community edges).
    """
    # Counting populates both caches. Only then does Spark rely on their partitioning.
    total = max(
        1,
        *run_concurrently(left_edges.sparkSession, left_edges.count, right_edges.count),
    )
    merged = right.nodes.selectExpr("node", "degree", "abs(node) AS community")
    modularity, intermediates = -1.0, []
    while True:
        left_labels = _assign_communities(right_edges, left, merged, total)
        right_labels = _assign_communities(left_edges, right, left_labels, total)
        release(*intermediates)
        modularity, previous_modularity = (
            right_labels.agg(F.sum("gain")).first()[0] or 0
        ) / total, modularity
        merges, metrics = materialize_with_metrics(
            _find_merges(left_edges, left_labels, right_labels, total)
        )
        intermediates = [left_labels, right_labels, merges]
        if not metrics["rows"] and modularity - previous_modularity < min_gain:
            break
        # Skip targets that are themselves merging, to avoid chained merges in one iteration.
        merge_sources = merges.selectExpr("community AS into")
        merged = right_labels.join(
            merges.join(merge_sources, "into", "left_anti"), "community", "left"
        )
        merged = merged.selectExpr(
            "node", "degree", "coalesce(into, community) AS community"
        )
    members = materialize(
        _with_endpoint_communities(left_edges, left_labels, right_labels)
        .selectExpr(
            "stack(2, 0, own, a, 1, far, b) AS (place, node, community)",
            "a = b AS inside",
        )
        .groupBy("place", "node", "community")
        .agg(F.count_if("inside").alias("inside"))
    )
    release(*intermediates)
    return members, modularity


def find_communities(links: DataFrame, min_gain: float = 0.002) -> Communities:
    """Assign every node to a community, given distinct edges as two columns.

    Stops when no merge would increase modularity and updating both sides has improved it by less
    than ``min_gain``.
    """
    side_names, links = links.columns, links.toDF("own", "far").dropna()
    sides = run_concurrently(
        links.sparkSession, *(partial(_index_nodes, links, c) for c in links.columns)
    )
    indexed_edges = links
    for endpoint, side in zip(links.columns, sides):
        indexed_edges = indexed_edges.join(
            side.nodes.selectExpr(f"name AS {endpoint}", "node"), endpoint
        )
        indexed_edges = indexed_edges.drop(endpoint).withColumnRenamed("node", endpoint)
    indexed_edges = materialize(indexed_edges)
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        indexed_edges.count() // LINKS_PER_TASK,
    )
    cached_edges = [
        edges.repartition(num_partitions, "own")
        .sortWithinPartitions("own")
        .persist(StorageLevel.DISK_ONLY)
        for edges in (
            indexed_edges,
            indexed_edges.selectExpr("far AS own", "own AS far"),
        )
    ]
    try:
        members, modularity = _optimize_modularity(*cached_edges, *sides, min_gain)
    finally:
        for edges in cached_edges:
            edges.unpersist()
    release(indexed_edges)
    left_members, right_members = (
        members.filter(F.col("place") == side_index)
        .join(side.nodes, "node")
        .withColumns({"side": F.lit(name), "node": F.col("name")})
        .select("side", "node", "community", "degree", "inside")
        for side_index, (name, side) in enumerate(zip(side_names, sides))
    )
    return Communities(left_members.union(right_members), modularity)
