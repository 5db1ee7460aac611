"""Approximate nearest neighbour search for low-dimensional points.

Points are sorted along several shifted Z-order curves and compared only with nearby points on each
curve. The cost is linear in the number of points regardless of their distribution, since each block
of a curve has a fixed number of points rather than a fixed extent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.operators.groups import top_per_key
from tunemill.operators.ordered import assign_surrogate_keys

POINTS_PER_BLOCK = 4096


def _with_curve_codes(
    points: DataFrame, axes: Sequence[str], num_curves: int
) -> DataFrame:
    """Return one row per point and ``curve``, with the point's Z-order (Morton) ``code``."""
    bits_per_axis = 62 // len(axes)
    mins, maxs = points.agg(
        *(F.array(*map(agg_fn, axes)) for agg_fn in (F.min, F.max))
    ).first()
    extent = max((high or 0) - (low or 0) for low, high in zip(mins, maxs)) or 1
    shifts = np.random.default_rng(0).random((len(axes), num_curves))
    cells = {
        f"_cell_{i}": F.floor(
            (
                (F.col(axis) - (low or 0)) / extent
                + F.lit(shift.tolist())[F.col("curve")]
            )
            * 2 ** (bits_per_axis - 1)
        )
        for i, (axis, low, shift) in enumerate(zip(axes, mins, shifts))
    }
    z_order_expr = " | ".join(
        f"shiftleft({cell} & {1 << bit}L, {bit * (len(axes) - 1) + i})"
        for i, cell in enumerate(cells)
        for bit in range(bits_per_axis)
    )
    replicated = points.withColumn("curve", F.explode(F.lit(list(range(num_curves)))))
    return (
        replicated.withColumns(cells)
        .withColumn("code", F.expr(z_order_expr))
        .drop(*cells)
    )


def nearest_neighbours(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    count: int,
    num_curves: int = 4,
    window_radius: int = 96,
) -> DataFrame:
    """Return ``count`` neighbours per point: ``key``, ``neighbour``, exact Euclidean ``distance``.

    Increasing ``num_curves`` or ``window_radius`` (points compared on either side) improves recall.
    """
    if not count <= window_radius <= POINTS_PER_BLOCK:
        raise ValueError(f"The reach must lie between the count and {POINTS_PER_BLOCK}")

    def search_block(group_key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        keys = block[key].to_numpy()
        coordinates = block[list(axes)].to_numpy()
        offsets = np.concatenate(
            [np.arange(-window_radius, 0), np.arange(1, window_radius + 1)]
        )
        query_idx = np.flatnonzero(
            block["place"].to_numpy() // POINTS_PER_BLOCK == group_key[1]
        )
        candidate_idx = query_idx[:, None] + offsets
        in_bounds = (candidate_idx >= 0) & (candidate_idx < len(block))
        candidate_idx[~in_bounds] = 0
        sq_distances = sum(
            (axis[query_idx, None] - axis[candidate_idx]) ** 2 for axis in coordinates.T
        )
        sq_distances[~in_bounds] = np.inf
        nearest_idx = np.argpartition(sq_distances, count - 1, axis=1)[:, :count]
        sq_distances, candidate_idx = (
            np.take_along_axis(m, nearest_idx, axis=1).ravel()
            for m in (sq_distances, candidate_idx)
        )
        neighbours = {
            key: keys[query_idx].repeat(count),
            "neighbour": keys[candidate_idx],
            "distance": np.sqrt(sq_distances),
        }
        return pd.DataFrame(neighbours)[np.isfinite(sq_distances)]

    indexed_points = assign_surrogate_keys(
        _with_curve_codes(points.select(key, *axes), axes, num_curves),
        "place",
        ["curve", "code", key],
    )
    # Replicate points near a block boundary into the adjacent block.
    first_block, last_block = (
        F.floor((F.col("place") + offset) / POINTS_PER_BLOCK)
        for offset in (-window_radius, window_radius)
    )
    key_type = dict(points.dtypes)[key]
    candidates = (
        indexed_points.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        .groupBy("curve", "block")
        .applyInPandas(
            search_block, f"{key} {key_type}, neighbour {key_type}, distance double"
        )
    )
    deduplicated = candidates.repartition(key).distinct()
    return top_per_key(deduplicated, [key], ["distance", "neighbour"], count).drop(
        "place"
    )
