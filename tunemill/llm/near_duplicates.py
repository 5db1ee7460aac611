"""Near-duplicate detection by the Jaccard similarity of word shingles.

Texts are split on whitespace, with A-Z lower-cased. Each document is represented by its set of
``width``-word shingles. A shorter text is a single shingle, and a null or wordless text has an empty
set and matches nothing. Shingles are compared by 64-bit hashes, which is the only approximation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.batches import apply_text_udf, iter_slices, to_struct_array
from tunemill.llm.bloom import broadcast_bloom_filter
from tunemill.llm.columns import document_key, sanitize_text
from tunemill.llm.prefix_join import (
    candidates,
    join_prefixes,
    build_prefix_postings,
    sort_elements_by_frequency,
    verified,
    apply_positional_filter,
)
from tunemill.llm.words import Words
from tunemill.operators.graphs import connected_components
from tunemill.operators.groups import first_per_key
from tunemill.operators.joins import join_aggregate
from tunemill.operators.parcels import (
    ADDRESS_RECORDS,
    PACKED_SCHEMA,
    bucket_count,
    apply_per_bucket,
    pack_records,
    runs_to_binary,
    run_starts,
    unpack_records,
)
from tunemill.session import shuffles_released
from tunemill.sources.scratch import materialize, materialize_with_metrics, release

# Stop the hub passes once the full join would produce at most this many matches per posting.
MATCHES_PER_POSTING = 200

_SHINGLE_OWNER_DTYPE = np.dtype([("shingle", "u4"), ("owner", "i8")])
_OWNER_DTYPE = np.dtype([("owner", "i8")])


@dataclass(frozen=True)
class _CorpusIndex:
    """Similarity index. ``rows`` has every document; ``nodes`` has the distinct candidate texts."""

    threshold: Fraction
    rows: DataFrame
    nodes: DataFrame
    records: DataFrame
    postings: DataFrame


def _text_digest() -> Column:
    return F.md5(sanitize_text()).alias("digest")


def _owner() -> Column:
    """Hash ``digest`` to a 64-bit text key. Expect a few collisions among billions of texts."""
    return F.xxhash64("digest").alias("owner")


def _sample_shingles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``digest``, ``n_shingles`` and a hash-range ``sample`` of its shingles."""
    max_hash = int(min(1, (1 - threshold) * 7 / 4) * (2**64 - 1)) - 2**63

    def sample_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = Words(texts).shingle_sets(width)
        indices = np.flatnonzero(shingles <= max_hash)
        sample = runs_to_binary(shingles[indices], np.searchsorted(indices, offsets))
        return to_struct_array(n_shingles=np.diff(offsets), sample=sample)

    sampled = apply_text_udf(sample_batch, "n_shingles long, sample binary").alias(
        "found"
    )
    return docs.select("doc_id", _text_digest(), sampled).select(
        "doc_id", "digest", "found.*"
    )


def _count_exclusive_shingles(samples: DataFrame, num_buckets: int) -> DataFrame:
    """For each ``owner``, return a lower bound on the number of shingles unique to that text.

    Most texts have enough exclusive shingles to fill their whole prefix. Counting within part of
    the hash range proves that with a much smaller shuffle. A shingle is shuffled as its bucket id
    plus 32 more bits; a collision on those only lowers the bound.
    """

    def get_min_max_owners(
        shingles: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.argsort(shingles)
        starts, owners = run_starts(shingles[order]), owners[order]
        min_owner, max_owner = (
            ufunc.reduceat(owners, starts) for ufunc in (np.minimum, np.maximum)
        )
        return shingles[order[starts]], min_owner, max_owner

    def pack_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["sample"]).to_numpy() // 8
            for rows in iter_slices(sizes, ADDRESS_RECORDS):
                owners = np.repeat(batch["owner"][rows].to_numpy(), sizes[rows])
                shingles = unpack_records(batch["sample"][rows], np.int64)
                shingles, min_owner, max_owner = get_min_max_owners(shingles, owners)
                shingles = np.concatenate([shingles, shingles[min_owner != max_owner]])
                owners = np.concatenate([min_owner, max_owner[min_owner != max_owner]])
                yield from pack_records(
                    shingles % num_buckets, _SHINGLE_OWNER_DTYPE, shingles >> 20, owners
                ).to_batches()

    def select_exclusive_owners(bucket: pa.Table) -> pa.Table:
        shingle_owners = unpack_records(bucket["parcel"], _SHINGLE_OWNER_DTYPE)
        _, min_owner, max_owner = get_min_max_owners(
            shingle_owners["shingle"], shingle_owners["owner"]
        )
        owners = min_owner[min_owner == max_owner]
        return pack_records(owners % num_buckets, _OWNER_DTYPE, owners)

    def count_by_owner(bucket: pa.Table) -> pa.Table:
        owners, counts = np.unique(
            unpack_records(bucket["parcel"], _OWNER_DTYPE)["owner"], return_counts=True
        )
        return pa.table({"owner": owners, "own": counts})

    packed = samples.select(_owner(), "sample").mapInArrow(
        pack_shingle_owners, PACKED_SCHEMA
    )
    return apply_per_bucket(
        apply_per_bucket(packed, select_exclusive_owners, PACKED_SCHEMA),
        count_by_owner,
        "owner long, own long",
    )


def _select_candidate_texts(
    texts: DataFrame, rows: DataFrame, own: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row, with a ``node`` id, for each distinct text that may have a near duplicate."""
    size = F.col("n_shingles")
    max_shared = size - F.zeroifnull("own")
    owners, metrics = materialize_with_metrics(
        rows.filter(size > 0)
        .groupBy(_owner())
        .agg(
            F.max(size).alias("n_shingles"),
            (F.min("digest") != F.max("digest")).alias("mixed"),
        )
        .join(own, "owner", "left")
        .filter(
            F.col("mixed")
            | (max_shared * threshold.denominator >= size * threshold.numerator)
        )
        .select("owner")
    )
    bloom_filter = broadcast_bloom_filter(owners, metrics["rows"])

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(bloom_filter.value.matches(batch["owner"].to_numpy()))

    candidate_texts = texts.mapInArrow(apply_bloom_filter, texts.schema).join(
        owners, "owner", "left_semi"
    )
    distinct = first_per_key(candidate_texts, ["digest"], ["owner"]).drop("owner")
    return materialize(
        distinct.select(F.monotonically_increasing_id().alias("node"), "*")
    )


def _build_corpus_index(docs: DataFrame, width: int, similarity: float) -> _CorpusIndex:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    samples, metrics = materialize_with_metrics(
        _sample_shingles(docs, width, threshold),
        size=F.zeroifnull(F.sum(F.length("sample"))),
    )
    rows = materialize(samples.drop("sample"))
    texts = docs.select(_text_digest(), sanitize_text().alias("text")).select(
        "*", _owner()
    )
    exclusive_counts = _count_exclusive_shingles(
        samples, bucket_count(metrics["size"] // 8)
    )
    nodes = _select_candidate_texts(texts, rows, exclusive_counts, threshold)
    release(samples)
    elements = apply_text_udf(
        lambda texts: runs_to_binary(*Words(texts).shingle_sets(width)), "binary"
    )
    records = sort_elements_by_frequency(
        nodes.select("node", elements.alias("elements"))
    )
    prefixes = materialize(build_prefix_postings(records, threshold))
    postings = materialize(apply_positional_filter(prefixes, threshold))
    release(prefixes)
    return _CorpusIndex(threshold, rows, nodes, records, postings)


def _find_hub_matches(postings: DataFrame, salt: int) -> DataFrame:
    """Pair each posting with its element's hubs: the lowest-position posting and a random one."""
    salted_hash = F.xxhash64("posting.node", F.lit(salt))
    hubs = postings.groupBy("element").agg(
        F.array_distinct(
            F.array(F.min("posting"), F.min_by("posting", salted_hash))
        ).alias("hubs")
    )
    joined = join_aggregate(postings, hubs, ["element"])
    return joined.select(F.col("posting").alias("x"), F.explode("hubs").alias("y"))


def _add_group_column(
    rows: DataFrame, node: Column, groups: DataFrame, name: str
) -> DataFrame:
    """Add each node's group id as column ``name``. An isolated node uses its own id."""
    joined = rows.join(groups.toDF("member", name), node == F.col("member"), "left")
    return joined.withColumn(name, F.coalesce(name, node)).drop("member")


def _find_cross_group_postings(
    postings: DataFrame, groups: DataFrame
) -> tuple[DataFrame, dict]:
    """Return the postings of elements that span several groups, and their potential ``matches`` count.

    ``inside`` flags the element's dominant group, the one with the most postings of that element.
    """
    projected = postings.select("element", "posting")
    grouped = _add_group_column(projected, F.col("posting.node"), groups, "group")
    group_counts = grouped.groupBy("element", "group").count()
    element_stats = group_counts.groupBy("element").agg(
        F.max(F.struct("count", "group"))["group"].alias("leader"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    flagged = join_aggregate(
        grouped, element_stats.filter("outsiders > 0"), ["element"]
    ).selectExpr("element", "posting", "`group` = leader AS inside", "outsiders")
    return materialize_with_metrics(
        flagged, matches=F.zeroifnull(F.sum(F.col("outsiders") * 1.0))
    )


def _find_remaining_matches(
    cross_group_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all matches except those between two postings in the element's dominant group."""
    indexed = cross_group_postings.select(
        F.xxhash64("element", "inside").alias("key"), "posting"
    )
    sides = F.when(F.col("inside"), F.lit([False])).otherwise(F.lit([False, True]))
    probing = cross_group_postings.withColumn("side", F.explode(sides)).select(
        F.xxhash64("element", "side").alias("key"), "posting"
    )
    return join_prefixes(indexed, probing, threshold)


def _find_connected_groups(corpus: _CorpusIndex) -> DataFrame:
    """Return ``node`` and ``group`` (its connected component) for each node with a near duplicate.

    A near-duplicate cluster is almost a clique, but a few edges per node are enough to connect it.
    Postings are therefore first compared only with their element's hubs, while that keeps cutting
    the work. The full join then runs only across groups, and finds every edge that can merge them.
    """
    spark, threshold = corpus.rows.sparkSession, corpus.threshold
    groups = spark.range(0).selectExpr("id AS node", "id AS component").limit(0)
    checked_pairs = groups.toDF("a", "b").withColumn("linked", F.lit(False))

    def verify_and_merge(matches: DataFrame) -> None:
        nonlocal groups, checked_pairs
        pairs = candidates(matches, threshold).join(
            checked_pairs, ["a", "b"], "left_anti"
        )
        pairs = _add_group_column(
            _add_group_column(pairs, F.col("a"), groups, "x"), F.col("b"), groups, "y"
        )
        scored_pairs, metrics = materialize_with_metrics(
            verified(
                pairs.filter("x != y").select("a", "b"), corpus.records, threshold
            ),
            links=F.count_if("linked"),
        )
        checked_pairs = checked_pairs.union(scored_pairs.drop("jaccard"))
        if metrics["links"]:
            edges = checked_pairs.filter("linked").select("a", "b")
            groups = materialize(
                connected_components(edges).select("node", "component")
            )

    postings, prev_match_count = corpus.postings, float("inf")
    for salt in count():
        verify_and_merge(_find_hub_matches(postings, salt))
        postings, metrics = _find_cross_group_postings(postings, groups)
        if (
            metrics["matches"] <= MATCHES_PER_POSTING * metrics["rows"]
            or 2 * metrics["matches"] > prev_match_count
        ):
            break
        prev_match_count = metrics["matches"]
    if metrics["rows"]:
        verify_and_merge(_find_remaining_matches(postings, threshold))
    return groups.toDF("node", "group")


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``group_id`` and ``group_size`` for each row of ``docs``.

    A group is a connected component of the pairs that reach ``similarity``, and its id is its
    minimum ``doc_id``. Exact duplicates are processed as one text. Rows with null or duplicate ids
    are grouped like any other; a group's id is null only if all its members' ids are null.
    """
    with shuffles_released(docs.sparkSession):
        corpus = _build_corpus_index(docs, width, similarity)
        digest_groups = corpus.nodes.join(
            _find_connected_groups(corpus), "node"
        ).select("digest", "group")
        non_empty = join_aggregate(
            corpus.rows.filter("n_shingles > 0"), digest_groups, ["digest"], "left"
        )
        group_key = F.coalesce(F.col("group").cast("string"), "digest").alias("key")
        members = materialize(non_empty.select("doc_id", "n_shingles", group_key))
        release(corpus.nodes, corpus.records, corpus.postings)
    groups = members.groupBy("key").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")
    )
    empty = corpus.rows.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id", "1L"
    )
    return join_aggregate(members, groups, ["key"]).drop("key").union(empty)


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    The first DataFrame has ``text_a``, ``text_b`` and ``jaccard``; the second has ``doc_id`` and
    ``text_id`` for each row of ``docs``. Texts are identified by MD5 digest. A cluster of n near
    duplicates yields O(n^2) pairs, so prefer ``find_near_duplicate_groups`` if groups are enough.
    """
    with shuffles_released(docs.sparkSession):
        corpus = _build_corpus_index(docs, width, similarity)
    keyed = corpus.postings.withColumnRenamed("element", "key")
    pairs = candidates(join_prefixes(keyed, keyed, corpus.threshold), corpus.threshold)
    digests = corpus.nodes.select("node", "digest")
    similar_pairs = (
        verified(pairs, corpus.records, corpus.threshold)
        .filter("linked")
        .join(digests.toDF("a", "x"), "a")
        .join(digests.toDF("b", "y"), "b")
        .selectExpr("least(x, y) AS text_a", "greatest(x, y) AS text_b", "jaccard")
    )
    return similar_pairs, corpus.rows.selectExpr("doc_id", "digest AS text_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row per group, unchanged: the one with the minimum ``doc_id``. Null ids sort last.

    Rows are joined only against the ids to drop, so they are not shuffled while that list is small.
    """
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    groups = find_near_duplicate_groups(keyed_docs, width, similarity)
    flagged_ids = groups.selectExpr("doc_id AS identity", "doc_id = group_id AS leads")
    duplicate_ids, metrics = materialize_with_metrics(
        flagged_ids.groupBy("identity", "leads")
        .count()
        .filter("NOT leads OR count > 1"),
        repeated_leaders=F.count_if("leads"),
    )
    rows = docs.select(document_key().alias("identity"), F.struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "identity", "left_anti")
    if metrics["repeated_leaders"]:
        tied_rows = rows.join(duplicate_ids.filter("leads"), "identity", "left_semi")
        tiebreakers = [F.xxhash64(F.col("row").cast("string"))]
        deduplicated = deduplicated.union(
            first_per_key(tied_rows, ["identity"], tiebreakers)
        )
    return deduplicated.select("row.*")
