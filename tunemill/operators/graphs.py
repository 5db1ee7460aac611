"""Graph algorithms implemented as iterative joins and aggregations.

Neighbours are only aggregated with ``min`` or ``sum``, which combine map-side, so a hub's edges are
never shuffled to a single task. Every pass is materialized to shared storage, so losing an executor
means recomputing at most part of one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.groups import union_all
from tunemill.operators.joins import join_aggregate
from tunemill.operators.ordered import assign_surrogate_keys
from tunemill.operators.parcels import (
    PACKED_SCHEMA,
    apply_per_bucket,
    pack_records,
    unpack_records,
)
from tunemill.sources.scratch import materialize, materialize_with_metrics, release

# Approximate per-task limits on edges and scores in a PageRank iteration.
TILE_LINKS = 4_000_000
NODES_PER_BLOCK = 1_000_000

_LINK_DTYPE = np.dtype([("origin", "i4"), ("target", "i4"), ("share", "f8")])
_VECTOR_SCHEMA = (
    "block long, scores binary, total double, total_before double, change double"
)


def build_star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Connect each member to its group's minimum node, avoiding all-pairs edges."""
    min_nodes = memberships.groupBy(group).agg(F.min(node).alias("_least"))
    return join_aggregate(memberships, min_nodes, [group]).select(node, "_least")


def _contract_neighbourhoods(links: DataFrame, salt: int) -> DataFrame:
    """Map each linked ``node`` to the node with the minimum hash within two hops, as ``into``."""
    adjacency = links.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    priority = F.struct(F.xxhash64("other", F.lit(salt)), "other")
    one_hop_min = (
        adjacency.groupBy("node")
        .agg(F.min(priority).alias("ticket"))
        .toDF("other", "ticket")
    )
    return (
        join_aggregate(adjacency, one_hop_min, ["other"])
        .groupBy("node")
        .agg(F.min("ticket")["other"].alias("into"))
    )


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    joined = mapping.join(next_mapping.toDF("into", "further"), "into", "left")
    return joined.select("node", F.coalesce("further", "into").alias("into"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and ``size`` for a two-column edge list.

    Add a self-loop to include an isolated node. Each pass contracts random neighbourhoods and
    continues on the contracted graph, so even a long chain needs a logarithmic number of passes.
    """
    edges, metrics = materialize_with_metrics(
        edges.toDF("a", "b").distinct(), links=F.expr("any(a != b)")
    )
    links = edges.filter("a != b")
    has_links = metrics["links"]
    contractions = []
    while has_links:
        contraction = materialize(
            _contract_neighbourhoods(links, salt=len(contractions))
        )
        contractions.append(contraction)
        previous_links = links
        links, metrics = materialize_with_metrics(
            links.join(contraction.toDF("a", "x"), "a")
            .join(contraction.toDF("b", "y"), "b")
            .filter("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )
        release(previous_links)
        has_links = metrics["rows"]

    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    labels, *earlier_mappings = reversed(
        [nodes.withColumn("into", F.col("node")), *contractions]
    )
    for mapping in earlier_mappings:
        labels = _compose_mappings(mapping, labels)
    labels = materialize(labels)
    release(edges, links, *contractions)
    components = labels.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(labels, components, ["into"]).drop("into")


def _repartition_by_tile(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by tile into at least two partitions, as Spark would reshuffle a single one."""
    return rows.repartition(max(2, num_blocks**2), "address")


def _build_transition_tiles(
    edges: DataFrame, indexed_nodes: DataFrame, num_blocks: int, damping: float
) -> DataFrame:
    """Pack the edges into transition matrix tiles, keyed by origin block and target block."""

    def pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin, target, weight = (column.to_numpy() for column in batch.columns)
            tile_ids = origin % num_blocks * num_blocks + target % num_blocks
            yield from pack_records(
                tile_ids,
                _LINK_DTYPE,
                origin // num_blocks,
                target // num_blocks,
                weight,
            ).to_batches()

    return _repartition_by_tile(
        edges.join(
            indexed_nodes.selectExpr("node AS origin", "number AS a", "leaving"),
            "origin",
        )
        .join(indexed_nodes.selectExpr("node AS target", "number AS b"), "target")
        .select(
            "a",
            "b",
            F.zeroifnull(damping * F.col("weight") / F.col("leaving")).alias("share"),
        )
        .mapInArrow(pack_edges, PACKED_SCHEMA),
        num_blocks,
    )


def _power_iteration_step(
    tiles: DataFrame, vector: DataFrame, num_blocks: int, teleport: float
) -> DataFrame:
    """Compute the next score vector, shuffling only the score blocks and not the tiles."""

    def compute_contributions(tile: pa.Table, origin_block: pa.Table) -> pa.Table:
        links = unpack_records(tile["parcel"], _LINK_DTYPE)
        scores = unpack_records(origin_block["scores"], np.float64)
        origin, target = divmod(origin_block["address"][0].as_py(), num_blocks)
        contributions = np.bincount(
            links["target"], links["share"] * scores[links["origin"]]
        )
        previous_scores = scores.tobytes() if origin == target else b""
        return pa.table(
            {
                "address": [target],
                "inflow": [contributions.tobytes()],
                "before": [previous_scores],
            }
        )

    def sum_contributions(partials: pa.Table) -> pa.Table:
        previous_scores = unpack_records(partials["before"], np.float64)
        scores = np.full(len(previous_scores), teleport)
        for contributions in map(np.frombuffer, partials["inflow"].to_pylist()):
            scores[: len(contributions)] += contributions
        summary = {
            "block": partials["address"][0].as_py(),
            "scores": scores.tobytes(),
            "total": scores.sum(),
            "total_before": previous_scores.sum(),
            "change": (np.abs(scores - previous_scores) / scores).max(initial=0),
        }
        return pa.Table.from_pylist([summary])

    address_expr = f"explode(sequence(block * {num_blocks}, (block + 1) * {num_blocks} - 1)) AS address"
    replicated_scores = _repartition_by_tile(
        vector.selectExpr(address_expr, "scores"), num_blocks
    )
    cogrouped = tiles.groupBy("address").cogroup(replicated_scores.groupBy("address"))
    partials = cogrouped.applyInArrow(
        compute_contributions, "address long, inflow binary, before binary"
    )
    return apply_per_bucket(partials, sum_contributions, _VECTOR_SCHEMA)


def _unpack_scores(vector: DataFrame, num_blocks: int, total: float) -> DataFrame:
    """Return each node's integer id as ``number``, and its ``score`` normalized by ``total``."""

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            scores = np.frombuffer(row["scores"])
            node_ids = np.arange(len(scores)) * num_blocks + row["block"]
            yield pa.record_batch({"number": node_ids, "score": scores / total})

    return vector.mapInArrow(unpack_blocks, "number long, score double")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    steps_per_pass: int = 4,
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``edges`` (``origin``, ``target``, ``weight``).

    The scores sum to 1. Dangling nodes distribute their score uniformly. Iterates until every
    score is provably within the relative ``tolerance`` of the exact solution.

    Nodes are partitioned into blocks, and the edges between two blocks form a tile. Edges are
    partitioned by tile once and cached, so each iteration shuffles only scores.
    """
    endpoints = edges.selectExpr(
        "stack(2, origin, double(weight), target, 0D) AS (node, weight)"
    )
    all_nodes = union_all([endpoints, nodes.select("node")]).groupBy("node")
    all_nodes, graph_metrics = materialize_with_metrics(
        all_nodes.agg(
            F.sum("weight").alias("leaving"), F.count("weight").alias("ends")
        ),
        ends=F.zeroifnull(F.sum("ends")),
        senders=F.expr("count_if(leaving > 0)"),
    )
    indexed_nodes = assign_surrogate_keys(
        all_nodes.drop("ends"), "number", ["node"], above=-1
    )
    release(all_nodes)
    num_nodes = max(graph_metrics["rows"], 1)
    num_blocks = math.ceil(
        max(
            num_nodes / NODES_PER_BLOCK,
            math.sqrt(graph_metrics["ends"] / 2 / TILE_LINKS),
        )
    )
    # A score's relative error is at most the last relative change times the mean length of the
    # random walks that contribute to it. This is an upper bound on that mean.
    max_mean_walk_length = math.log((1 - damping) / num_nodes, damping) + 1 / (
        1 - damping
    )

    initial_score_hex = np.ones(1).tobytes().hex()
    block_size_expr = f"int(({num_nodes + num_blocks - 1} - id) div {num_blocks})"
    vector = nodes.sparkSession.range(num_blocks, numPartitions=num_blocks)
    vector = vector.selectExpr(
        "id AS block",
        f"unhex(repeat('{initial_score_hex}', {block_size_expr})) AS scores",
    )
    teleport = 1 - damping * graph_metrics["senders"] / num_nodes
    tiles = _build_transition_tiles(edges, indexed_nodes, num_blocks, damping).persist()
    try:
        # Spark relies on the partitioning of a cache only once it is populated.
        tiles.count()
        while True:
            previous_vector = vector
            for _ in range(steps_per_pass):
                vector = _power_iteration_step(tiles, vector, num_blocks, teleport)
            vector, metrics = materialize_with_metrics(
                vector,
                total=F.sum("total"),
                total_before=F.sum("total_before"),
                change=F.max("change"),
            )
            release(previous_vector)
            if metrics["change"] * max_mean_walk_length <= tolerance / 2:
                scores = _unpack_scores(vector, num_blocks, metrics["total"])
                return indexed_nodes.join(scores, "number").select("node", "score")
            # Any uniform teleport term gives the same scores up to scale. Restoring exactly the
            # mass lost in a step keeps the total constant, which speeds up convergence.
            teleport += (metrics["total_before"] - metrics["total"]) / num_nodes
    finally:
        tiles.unpersist()
