"""Bounded training data sampling and logistic regression, shared by the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.groups import top_per_key
from tunemill.sources.scratch import materialize

MAX_STRATA = 512
MAX_NEWTON_ITERATIONS = 200


def bounded_sample(
    df: DataFrame, limit: int, key_cols: list[str], stratum: str | None = None
) -> DataFrame:
    """Sample up to ``limit`` rows per non-null ``stratum`` value, deduplicated on ``key_cols``.

    Rows are selected by key hash, so the sample is independent of partitioning and duplicates.
    Raises ``ValueError`` if there are more than ``MAX_STRATA`` strata.
    """
    group_key = F.xxhash64(stratum) if stratum else F.lit(0).cast("long")
    hashed_df = df.withColumns({"_group": group_key, "_ticket": F.xxhash64(*key_cols)})
    distinct_hashes = materialize(hashed_df.select("_group", "_ticket").distinct())

    def build_group_lookup(source_df: DataFrame, agg_expr: Column) -> Column:
        group_rows = (
            source_df.groupBy("_group").agg(agg_expr).limit(MAX_STRATA + 1).collect()
        )
        if len(group_rows) > MAX_STRATA:
            raise ValueError(f"{stratum} has more than {MAX_STRATA} values")
        lookup = F.create_map(
            *(F.lit(value).cast("long") for row in group_rows for value in row)
        )
        return lookup[F.col("_group")] if group_rows else F.lit(None).cast("long")

    # Hashes are uniformly distributed, so only the low end of their range needs to be sorted.
    fraction = (2 * limit + 50) / build_group_lookup(distinct_hashes, F.count("*"))
    candidates = distinct_hashes.filter(F.col("_ticket") / 2.0**64 + 0.5 <= fraction)
    cutoff = build_group_lookup(
        top_per_key(candidates, ["_group"], ["_ticket"], limit), F.max("_ticket")
    )
    sampled_df = hashed_df.filter(F.col("_ticket") <= cutoff).dropDuplicates(
        ["_group", "_ticket"]
    )
    return sampled_df.drop("_group", "_ticket")


def to_matrix(arrays: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a collected column of equal-length arrays to a matrix."""
    return (
        arrays.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, width)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature and a bias."""

    weights: tuple[float, ...]
    bias: float = 0.0

    def apply(self, features: Column) -> Column:
        """Return the weighted sum of a feature array plus the bias."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float, with_bias: bool
) -> LinearModel:
    """Fit a logistic regression to targets in [0, 1] by damped Newton steps on the summed loss.

    ``l2_penalty`` applies after the features are scaled to unit root mean square. Empty input
    yields all-zero weights.
    """
    n_rows = max(len(features), 1)
    n_features = features.shape[1]
    centre = features.sum(0) / n_rows if with_bias else np.zeros(n_features)
    scale = np.sqrt(((features - centre) ** 2).sum(0) / n_rows)
    scale[scale < 1e-9] = 1
    x = np.column_stack(
        [(features - centre) / scale, np.full(len(features), float(with_bias))]
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits = x @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(n_features + 1)
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -(x @ weights)))
        gradient = x.T @ (probs - targets) + l2_penalty * weights
        hessian = (x.T * (probs * (1 - probs))) @ x + l2_penalty * np.eye(
            n_features + 1
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-7:
            unscaled_weights = weights[:n_features] / scale
            return LinearModel(
                tuple(unscaled_weights.tolist()),
                float(weights[n_features] - unscaled_weights @ centre),
            )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError(
        f"The logistic fit did not converge in {MAX_NEWTON_ITERATIONS} steps"
    )
