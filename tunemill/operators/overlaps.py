"""Exact set similarity joins that avoid a row for every pair of sets sharing a member.

A member's *basket* (its posting list) holds the sets it belongs to. Each set receives its members'
baskets, and a task counts the entries with numpy and emits only viable candidates. A set with too
many entries for one task is counted in parts.

A *wide* member belongs to very many sets and gets no basket, since the cost would be quadratic. Its
contribution is added afterwards, only for the remaining candidate pairs. Pairs that share only
wide members are found by a separate tiled join, pruned with exact bounds. No member or set is ever
excluded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.groups import first_per_key, top_per_key
from tunemill.operators.joins import join_aggregate, left_join_many_to_many
from tunemill.operators.ordered import (
    assign_surrogate_keys,
    with_running_aggregates,
    total,
)
from tunemill.sources.scratch import materialize, materialize_with_metrics

SETS_PER_BASKET = 1024
ENTRIES_PER_PART = 1_000_000


def _count_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each row's ``entries``, keeping candidates that occur at least ``least`` times.

    If ``top`` is set, a candidate must also be within ``wide`` of the ``top``-th highest count.
    """
    for batch in batches:
        entries = batch["entries"]
        values = entries.values.to_numpy()
        offsets = entries.offsets.to_numpy()
        row_params = (batch[name].to_numpy() for name in ("a", "least", "top", "wide"))
        results = []
        for start, end, set_id, min_count, top_k, wide_count in zip(
            offsets, offsets[1:], *row_params
        ):
            candidates, counts = np.unique(values[start:end], return_counts=True)
            counts[candidates == set_id] = 0
            if 0 < top_k <= len(counts):
                min_count = max(
                    min_count, np.partition(counts, -top_k)[-top_k] - wide_count
                )
            mask = counts >= min_count
            results.append(
                (np.full(mask.sum(), set_id), candidates[mask], counts[mask])
            )
        if results:
            yield pa.record_batch(
                [np.concatenate(c) for c in zip(*results)], ["a", "b", "shared"]
            )


class SetOverlaps:
    """Computes overlaps between sets given as (owner, member) rows. Duplicates are ignored.

    Results have ``owner``, ``other``, ``shared`` and ``jaccard``. Internally, set IDs are assigned
    by size and then owner, so smaller sets have lower IDs; ``a`` is a set and ``b`` a candidate.
    """

    def __init__(
        self,
        memberships: DataFrame,
        basket_sets: int = SETS_PER_BASKET,
        part_entries: int = ENTRIES_PER_PART,
    ):
        pairs = materialize(memberships.toDF("owner", "member").distinct())
        degrees, metrics = materialize_with_metrics(
            pairs.groupBy("member").agg(F.count("*").alias("degree")),
            widest=F.max("degree"),
        )
        pairs = pairs.join(degrees, "member").withColumn(
            "is_wide", F.col("degree") > basket_sets
        )
        entry_count = F.sum(F.when(~F.col("is_wide"), F.col("degree")))
        set_stats = pairs.groupBy("owner").agg(
            F.count("*").alias("size"),
            F.count_if("is_wide").alias("wide"),
            F.ceil(entry_count / part_entries).alias("parts"),
        )
        self._sets = assign_surrogate_keys(set_stats, "a", ["size", "owner"])
        self._pairs = pairs.join(self._sets, "owner")
        self._wide = None
        if (metrics["widest"] or 0) > basket_sets:
            self._wide = materialize(
                self._pairs.filter("is_wide").select(
                    "a", "member", "degree", "size", "wide"
                )
            )

    def strongest(self, k: int) -> DataFrame:
        """Return each set's top ``k`` matches by ``place``: largest overlap, then smallest set."""
        pairs = self._narrow_counts(self._pairs, least=F.lit(1), top=k)
        if self._wide is not None:
            pairs = materialize(self._with_wide(pairs))
            wide_pairs = self._best_by_wide_members(pairs, k).join(
                pairs, ["a", "b"], "left_anti"
            )
            pairs = pairs.union(
                self._with_wide(wide_pairs.selectExpr("a", "b", "0L AS shared"))
            )
        return self._described(
            top_per_key(pairs, ["a"], [F.desc("shared"), "b"], k), "place"
        )

    def similar(self, min_jaccard: float, least_size: int = 1) -> DataFrame:
        """Return unique pairs reaching ``min_jaccard``, among sets of size >= ``least_size``."""
        # A match shares at least this fraction of each set. The epsilon absorbs rounding error.
        min_overlap = F.ceil(F.col("size") * (min_jaccard - 1e-12))
        meets_min_size = F.col("size") >= least_size
        pairs = self._narrow_counts(
            self._pairs.filter(meets_min_size),
            least=min_overlap - F.col("wide"),
            top=0,
            least_size=min_overlap,
        )
        if self._wide is not None:
            wide_pairs = self._similar_by_wide_members(
                self._wide.filter(meets_min_size), min_jaccard
            )
            pairs = self._with_wide(pairs.union(wide_pairs.selectExpr("a", "b", "0L")))
        return self._described(pairs).filter(F.col("jaccard") >= min_jaccard)

    def _narrow_counts(
        self,
        memberships: DataFrame,
        least: Column,
        top: int,
        least_size: Column | None = None,
    ) -> DataFrame:
        """Count the members shared by each pair ``a``, ``b``, excluding wide members.

        With ``least_size``, a set is compared only with smaller sets of at least that size.
        """
        is_single_part = F.col("parts") == 1
        receiver = F.struct(
            "a",
            F.pmod(F.xxhash64("member"), "parts").alias("part"),
            F.when(is_single_part, F.greatest(least, F.lit(1)))
            .otherwise(1)
            .alias("least"),
            F.when(is_single_part, top).otherwise(0).alias("top"),
            "wide",
            "size",
            (F.lit(0) if least_size is None else least_size).alias("least_size"),
        )
        basket = F.col("basket")
        if least_size is not None:
            smaller_sets = F.slice(basket, 1, "pos")
            basket = F.filter(
                smaller_sets, lambda _, i: F.col("sizes")[i] >= F.col("col.least_size")
            )
        parts = (
            memberships.filter("NOT is_wide")
            .groupBy("member")
            .agg(F.sort_array(F.collect_list(receiver)).alias("receivers"))
            .withColumns(
                {"basket": F.col("receivers.a"), "sizes": F.col("receivers.size")}
            )
            .select("basket", "sizes", F.posexplode("receivers"))
            .select("col.*", basket.alias("basket"))
            .groupBy("a", "part", "least", "top", "wide")
            .agg(F.flatten(F.collect_list("basket")).alias("entries"))
        )
        counts = parts.mapInArrow(_count_partners, "a bigint, b bigint, shared bigint")
        return counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))

    @staticmethod
    def _similar_by_wide_members(wide_df: DataFrame, min_jaccard: float) -> DataFrame:
        """Find candidate pairs that could reach ``min_jaccard`` on wide members alone.

        Uses prefix and positional filtering. With wide members sorted rarest first, a pair's
        overlap is at most the number either set has remaining from their first common member. It
        must reach ``j / (1 + j)`` of the combined sizes for threshold ``j``, so only the prefixes
        of mostly wide sets are joined.
        """
        threshold = min_jaccard - 1e-12
        overlap_ratio = threshold / (1 + threshold)
        mostly_wide = wide_df.filter(F.col("wide") >= threshold * F.col("size"))
        indexed_df = with_running_aggregates(
            mostly_wide, ["a"], ["degree", "member"], {"passed": total(F.lit(1))}
        )
        probe_prefixes = materialize(
            indexed_df.selectExpr(
                "member", "a", "size", "wide - passed AS remaining"
            ).filter(F.col("remaining") >= threshold * F.col("size"))
        )
        index_prefixes = probe_prefixes.filter(
            F.col("remaining") >= 2 * overlap_ratio * F.col("size")
        )
        candidates = left_join_many_to_many(
            probe_prefixes,
            index_prefixes.toDF("member", "b", "b_size", "b_remaining"),
            "member",
        )
        can_match = F.least("remaining", "b_remaining") >= overlap_ratio * (
            F.col("size") + F.col("b_size")
        )
        return candidates.filter((F.col("b") < F.col("a")) & can_match)

    def _best_by_wide_members(self, overlap_counts: DataFrame, k: int) -> DataFrame:
        """Find each set's top candidates by overlap on wide members only.

        Other members can only increase an overlap, so a top match that shares none of them must be
        among these. Sets with identical wide members have the same candidates, and only the
        ``k + 1`` smallest of them can be candidates themselves.
        """
        wide_df = self._wide
        signature = F.struct(
            *(F.bit_xor(F.xxhash64(F.lit(salt), "member")) for salt in (0, 1)),
            F.count("*"),
        )
        signatures = materialize(
            wide_df.groupBy("a", "wide").agg(signature.alias("kind"))
        )
        # A set is resolved once k matches exceed any overlap possible from wide members alone.
        resolved_sets = (
            overlap_counts.join(signatures, "a")
            .filter("shared > wide")
            .groupBy("a")
            .count()
            .filter(F.col("count") >= k)
        )
        unresolved_sets = materialize(signatures.join(resolved_sets, "a", "left_anti"))
        probe_df = (
            first_per_key(unresolved_sets, ["kind"], ["a"])
            .select("a", "kind")
            .join(wide_df, "a")
        )
        smallest_sets = top_per_key(signatures, ["kind"], ["a"], k + 1)
        index_df = wide_df.join(smallest_sets, "a", "left_semi").selectExpr(
            "member", "a AS b"
        )
        candidates = left_join_many_to_many(
            materialize(probe_df.select("member", "kind")),
            materialize(index_df),
            "member",
        )
        wide_counts = candidates.groupBy("kind", "b").count()
        top_candidates = top_per_key(
            wide_counts, ["kind"], [F.desc("count"), "b"], k + 1
        )
        return join_aggregate(unresolved_sets, top_candidates, ["kind"]).filter(
            "a != b"
        )

    def _with_wide(self, narrow_counts: DataFrame) -> DataFrame:
        """Add shared wide members to each pair's count, probing from the set that has fewer."""
        wide_df = self._wide.select("a", "member")
        pairs = materialize(
            narrow_counts.groupBy("a", "b").agg(F.max("shared").alias("shared"))
        )
        wide_matches = (
            pairs.join(self._sets.select("a", "wide"), "a")
            .join(self._sets.selectExpr("a AS b", "wide AS b_wide"), "b")
            .filter("least(wide, b_wide) > 0")
            .selectExpr(
                "a",
                "b",
                "if(wide <= b_wide, a, b) AS few",
                "if(wide <= b_wide, b, a) AS many",
            )
            .join(wide_df.toDF("few", "member"), "few")
            .join(wide_df.toDF("many", "member"), ["many", "member"], "left_semi")
            .selectExpr("a", "b", "1L")
        )
        return (
            pairs.union(wide_matches)
            .groupBy("a", "b")
            .agg(F.sum("shared").alias("shared"))
        )

    def _described(self, pairs: DataFrame, *extra_cols: str) -> DataFrame:
        other_sets = self._sets.selectExpr(
            "a AS b", "owner AS other", "size AS other_size"
        )
        joined_df = pairs.join(self._sets, "a").join(other_sets, "b")
        jaccard = "shared / (size + other_size - shared) AS jaccard"
        return joined_df.selectExpr("owner", "other", "shared", jaccard, *extra_cols)
