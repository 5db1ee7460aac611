"""Feature encoding, fitting and scoring shared by the supervised models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Just enough L2 regularisation to keep a fit well defined on tiny or collinear data.
RIDGE = 1e-4


@dataclass(frozen=True)
class FeatureEncoding:
    """A feature ``vector`` expression and the number of training ``rows`` it was fitted on."""

    vector: Column
    rows: int


@dataclass(frozen=True)
class TargetEncoding:
    """Lookup tables mapping each categorical column's levels to offsets from the mean label."""

    tables: dict[str, DataFrame]

    @property
    def columns(self) -> list[str]:
        """The columns that ``attach`` adds."""
        return [f"{input_col}_effect" for input_col in self.tables]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the target-encoded columns. Null is its own level, and unseen levels encode as 0."""
        for (input_col, lookup), output_col in zip(self.tables.items(), self.columns):
            joined = df.join(
                lookup, F.col(input_col).eqNullSafe(F.col("_level")), "left"
            )
            df = joined.select(*df.columns, F.zeroifnull("_effect").alias(output_col))
        return df


def fit_target_encoding(
    train_df: DataFrame, categorical_cols: Sequence[str], label_col: str
) -> TargetEncoding:
    """Fit a smoothed mean target encoding for categorical columns of any cardinality.

    Shrinkage towards the global mean is stronger for rare levels and when the label's
    within-level variance is high relative to its between-level variance.
    """
    label = F.col(label_col).cast("double")
    count = F.col("n")
    mean = F.col("mean")
    tables = {}
    for input_col in categorical_cols:
        level_stats, metrics = materialize_with_metrics(
            train_df.groupBy(F.col(input_col).alias("_level")).agg(
                F.count("*").alias("n"),
                F.avg(label).alias("mean"),
                F.var_pop(label).alias("v"),
            ),
            centre=F.sum(count * mean) / F.sum(count),
            squares=F.sum(count * mean * mean) / F.sum(count),
            within=F.try_divide(F.sum(count * F.col("v")), F.sum(count - 1)),
        )
        global_mean = metrics["centre"] or 0.0
        between_var = (metrics["squares"] or 0.0) - global_mean**2
        is_informative = between_var > 0 and metrics["within"] is not None
        weight = (
            count / (count + metrics["within"] / between_var)
            if is_informative
            else F.lit(0.0)
        )
        tables[input_col] = level_stats.select(
            "_level", (weight * (mean - global_mean)).alias("_effect")
        )
    return TargetEncoding(tables)


def log_convergence(name: str, iterations: int, max_iterations: int) -> None:
    """Log whether a fit converged or was stopped by its iteration limit."""
    if iterations < max_iterations:
        log.info("The fit of %s converged after %d iterations", name, iterations)
    else:
        log.warning(
            "The fit of %s had not converged after %d iterations", name, iterations
        )


def fit_feature_encoding(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> FeatureEncoding:
    """Fit, in one pass, an encoding that is robust to nulls, outliers and unseen values.

    Numeric columns are clipped to their 1st and 99th training percentiles and scaled by that
    range. Nulls are imputed with the median. ``passthrough_cols`` are included unchanged.
    """
    stats = train_df.agg(
        F.count("*").alias("_rows"),
        *(
            F.percentile_approx(F.col(c).cast("double"), [0.01, 0.5, 0.99], 1000).alias(
                c
            )
            for c in numeric_cols
        ),
    ).first()
    scaled_cols = []
    for name in numeric_cols:
        low, median, high = stats[name] or (0.0, 0.0, 0.0)
        clipped = f"least(greatest(coalesce(double({name}), {median!r}D), {low!r}D), {high!r}D)"
        scaled_cols.append(
            F.expr(f"({clipped} - {median!r}D) / {(high - low) or 1.0!r}D")
        )
    return FeatureEncoding(
        array_to_vector(F.array(*scaled_cols, *passthrough_cols)), stats["_rows"]
    )


def with_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression and add the positive-class ``probability`` to ``test_df``.

    The fit uses iteratively reweighted least squares, which needs a few passes over the training
    data where gradient methods need dozens. If ``train_df`` is empty, the probability is 0.5.
    """
    target_encoding = fit_target_encoding(train_df, categorical_cols, label_col)
    encoding = fit_feature_encoding(train_df, numeric_cols, target_encoding.columns)
    if not encoding.rows:
        return test_df.withColumn("probability", F.lit(0.5))
    train_df = target_encoding.attach(train_df)
    test_df = target_encoding.attach(test_df)
    # Smooth labels with a pseudocount of 0.5 so the fit stays finite even with a single class.
    smoothed_label = (F.col(label_col).cast("double") * encoding.rows + 0.5) / (
        encoding.rows + 1
    )
    examples = train_df.select(
        encoding.vector.alias("features"), smoothed_label.alias("label")
    ).persist()
    try:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE, tol=1e-2, predictionCol="probability"
        )
        model = estimator.fit(examples)
    finally:
        examples.unpersist()
    log_convergence(label_col, model.summary.numIterations, estimator.getMaxIter())
    scored = model.transform(test_df.withColumn("features", encoding.vector))
    return scored.drop("features", *target_encoding.columns)


def evaluate_probabilities(
    scored: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return ROC AUC and calibration metrics for ``probability`` on the labelled rows."""
    labelled = scored.select(
        "probability", F.col(label_col).cast("double").alias("label")
    ).dropna()
    row_count, mean_probability, positive_rate = labelled.agg(
        F.count("*"), F.avg("probability"), F.avg("label")
    ).first()
    has_both_classes = row_count and 0 < positive_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        "rows": row_count,
        "area_under_roc": evaluator.evaluate(labelled) if has_both_classes else None,
        "mean_probability": mean_probability,
        "actual_share": positive_rate,
    }
