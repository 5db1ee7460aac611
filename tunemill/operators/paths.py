"""Multi-source shortest paths in a graph defined by groups of mutually connected nodes.

Nodes and groups are both *vertices* of a bipartite graph, which avoids pairwise edges within a
group. Each chain of degree-2 vertices is first contracted into one weighted arc by pointer
doubling. The search then moves between junctions, so a chain of any length takes one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.groups import union_all
from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize_with_metrics, release


def _build_arcs(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Build arcs in both directions, marked ``open`` if ``head`` is a non-source of degree 2."""
    shared_groups = (
        memberships.groupBy("group").count().filter("count > 1").select("group")
    )
    arcs = join_aggregate(memberships, shared_groups, ["group"]).selectExpr(
        "stack(2, node, group, group, node) AS (tail, head)"
    )
    chain_vertices = (
        arcs.groupBy("head")
        .count()
        .filter("count = 2")
        .join(sources, "head", "left_anti")
    )
    return join_aggregate(arcs, chain_vertices, ["head"], "left").selectExpr(
        "tail",
        "head AS first",
        "tail AS last",
        "head",
        "1 AS length",
        "count IS NOT NULL AS open",
    )


def _contract_chains(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Extend each arc to the next junction; return the paths and their count. Cycles stay open."""
    paths, metrics = materialize_with_metrics(arcs, open=F.count_if("open"))
    prev_open_count = None
    while metrics["open"] not in (0, prev_open_count):
        prev_paths = paths
        prev_open_count = metrics["open"]
        continues_path = F.expr("one.head = other.tail AND one.last != other.first")
        extended_paths = (
            paths.filter("open")
            .alias("one")
            .join(paths.alias("other"), continues_path)
            .selectExpr(
                "one.tail",
                "one.first",
                "other.last",
                "other.head",
                "one.length + other.length",
                "other.open",
            )
        )
        paths = paths.filter("NOT open").union(extended_paths)
        paths, metrics = materialize_with_metrics(paths, open=F.count_if("open"))
        release(prev_paths)
    return paths, metrics["rows"]


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source. ``memberships`` holds distinct ``node`` and ``group`` pairs;
    nodes in the same group are one hop apart. It is read several times, so materialize it first.
    """
    dtypes = dict(memberships.dtypes)
    node_vertex, group_vertex = (
        F.struct(
            *(
                F.expr(c if c == vertex_type else "NULL").cast(dtypes[c]).alias(c)
                for c in dtypes
            )
        )
        for vertex_type in ("node", "group")
    )
    distances = sources.distinct().select(
        node_vertex.alias("head"),
        F.lit(0).alias("steps"),
        F.col("node").alias("source"),
        F.lit(True).alias("improved"),
    )
    edges = memberships.select(node_vertex.alias("node"), group_vertex.alias("group"))
    paths, path_count = _contract_chains(_build_arcs(edges, distances.select("head")))
    settled, to_release = [], []
    while True:
        candidates = paths.join(distances.filter("improved"), "head").selectExpr(
            "tail", "steps + length", "source", "true"
        )
        distances, metrics = materialize_with_metrics(
            distances.withColumn("improved", F.lit(False))
            .union(candidates)
            .groupBy("head")
            .agg(F.min(F.struct("steps", "source", "improved")).alias("best"))
            .select("head", "best.*"),
            nearest=F.min(F.when(F.col("improved"), F.col("steps"))),
        )
        release(*to_release)
        to_release = [distances]
        if metrics["nearest"] is None:
            reachable_nodes = union_all([*settled, distances]).filter(
                "head.node IS NOT NULL"
            )
            return reachable_nodes.selectExpr(
                "head.node", "int(steps DIV 2) AS hops", "source"
            )
        # Distances below the frontier are final. Once there are enough, prune those vertices.
        if 8 * metrics["rows"] >= path_count:
            is_settled = F.col("steps") < metrics["nearest"]
            settled.append(distances.filter(is_settled))
            remaining_paths = paths.join(
                settled[-1].selectExpr("head AS tail"), "tail", "left_anti"
            )
            to_release = [paths]
            distances = distances.filter(~is_settled)
            paths, metrics = materialize_with_metrics(
                remaining_paths.select("tail", "head", "length")
            )
            path_count = metrics["rows"]
