"""Data quality checks for constraints that Parquet tables cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A constraint on one column. A row violates it if ``broken`` is true; false or null passes."""

    column: str
    kind: str
    broken: Column


def required(column: str) -> Rule:
    """Return a NOT NULL rule for the column."""
    return Rule(column, "required", F.col(column).isNull())


def max_length(column: str, max_code_points: int) -> Rule:
    """Return a rule limiting the column's untrimmed length to ``max_code_points``."""
    return Rule(column, "length", F.length(column) > max_code_points)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The rules that a row breaks, as text such as ``user_id required``; empty if none."""
    return F.concat_ws(", ", *(F.when(r.broken, f"{r.column} {r.kind}") for r in rules))


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the violations of each rule in a single scan.

    Returns ``column_name``, ``rule``, ``violations`` and ``rows_checked``.
    """
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.kind).alias("rule"),
            F.count_if(rule.broken).alias("violations"),
        )
        for rule in rules
    ]
    totals = df.agg(
        F.array(*rule_results).alias("findings"), F.count("*").alias("rows_checked")
    )
    return totals.select(F.inline("findings"), "rows_checked")


def find_duplicate_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the key values that occur more than once, with their row count as ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign keys missing from ``parent_df``, with their ``row_count``.

    Child rows are aggregated first, so hot keys cannot skew the join.
    """
    by_key = child_df.filter(F.col(key).isNotNull()).groupBy(key)
    return by_key.agg(F.count("*").alias("row_count")).join(parent_df, key, "left_anti")
