"""Resolve free-text artist credits to the warehouse's artist ids.

Each distinct credit is split once and each distinct name is resolved once, regardless of how many
rows contain it. Only disambiguation between artists with the same name uses row-level data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.catalogue.cleaning import standardize_listings
from tunemill.functions.text import comparable, split_artist_credit, null_if_missing
from tunemill.operators.groups import union_all
from tunemill.operators.joins import join_aggregate
from tunemill.operators.spelling import find_fuzzy_matches
from tunemill.session import run_concurrently
from tunemill.sources.scratch import materialize, materialize_with_metrics

# Name matching methods in priority order, most reliable first.
MATCH_METHODS = (
    "name",
    "former_name",
    "lost_characters",
    "missing_word",
    "own_tracks",
    "extra_word",
    "misspelling",
)

# Allow one edit per this many characters, to avoid false matches on short names.
CHARACTERS_PER_EDIT = 8


def _split_credit(credit: Column) -> Column:
    return F.array_remove(split_artist_credit(credit), "")


def _normalize_name(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"(?U)\s+", " ")


def _truncated_variants(column: str) -> Column:
    """Explode a name into variants without its first or last word, if two or more words remain."""
    variants = F.array(
        F.regexp_replace(column, r"^\S+ ", ""), F.regexp_replace(column, r" \S+$", "")
    )
    return F.explode(F.filter(variants, lambda variant: variant.contains(" ")))


def _method_priority(method: str) -> Column:
    return F.lit(MATCH_METHODS.index(method)).alias("method")


def extract_credits(listings: DataFrame, chart_entries: DataFrame) -> DataFrame:
    """Return catalogue and chart rows that have a credit, with any available title and track id."""
    catalogue = standardize_listings(listings).selectExpr(
        "'catalogue' AS source",
        "line_no",
        "artists AS credit",
        "track_name AS title",
        "track_id",
    )
    chart = chart_entries.select(
        F.lit("chart").alias("source"),
        "line_no",
        null_if_missing(F.col("artist")).alias("credit"),
        null_if_missing(F.col("track")).alias("title"),
    )
    credits = union_all([catalogue, chart]).filter("credit IS NOT NULL")
    return credits.withColumn("title", comparable(F.col("title")))


def _build_aliases(artists: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Build aliases from current and former names, plus lossy Latin-1 and truncated variants."""
    names = artists.select("artist_id", "artist_name", _method_priority("name")).union(
        snapshots.select(
            "artist_id", "artist_name", _method_priority("former_name")
        ).distinct()
    )
    name = F.col("artist_name")
    latin1_name = F.regexp_replace(name, r"[^\x00-\xff]", "?").alias("artist_name")
    variants = F.array(
        F.struct(name, "method"),
        F.struct(latin1_name, _method_priority("lost_characters")),
    )
    full_names = names.select("artist_id", F.inline(variants)).select(
        _normalize_name(F.array_join(_split_credit(name), ", ")).alias("name"),
        "artist_id",
        "method",
    )
    return _select_best_method(
        full_names.union(
            full_names.select(
                _truncated_variants("name"),
                "artist_id",
                _method_priority("missing_word"),
            )
        )
    )


def _select_best_method(matches: DataFrame) -> DataFrame:
    return matches.groupBy("name", "artist_id").agg(F.min("method").alias("method"))


def _generate_spans(credits: DataFrame, max_pieces: int) -> DataFrame:
    """Generate every span of up to ``max_pieces`` consecutive pieces of each credit.

    An artist name may contain commas, so one name can span several pieces.
    """
    first = F.col("first")
    last = F.col("last")
    size = F.size("pieces")
    return (
        credits.select("credit")
        .distinct()
        .withColumn("pieces", _split_credit(F.col("credit")))
        .filter(size > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), size)))
        .withColumn(
            "last", F.explode(F.sequence(first, F.least(first + max_pieces - 1, size)))
        )
        .withColumn(
            "credited_name",
            F.array_join(F.slice("pieces", first, last - first + 1), ", "),
        )
        .withColumn("name", _normalize_name(F.col("credited_name")))
        .drop("pieces")
    )


def _match_unknown_names(
    unmatched: DataFrame, aliases: DataFrame, credits: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Match names with no exact alias, using tracks that credit them first or fuzzy matching."""
    track_matches = (
        credits.join(tracks, ["track_id", "title"])
        .groupBy(
            _normalize_name(F.get(_split_credit(F.col("credit")), 0)).alias("name"),
            "artist_id",
        )
        .count()
        .join(unmatched, "name", "left_semi")
        .groupBy("name")
        .agg(
            F.max_by("artist_id", "count").alias("artist_id"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .filter("share > 0.5")
    )
    full_aliases = aliases.filter(
        F.col("method") < _method_priority("missing_word")
    ).withColumnRenamed("name", "alias")
    # Skip short aliases: they allow no edits, but their keys would produce the most candidates.
    eligible_aliases = full_aliases.filter(F.length("alias") >= CHARACTERS_PER_EDIT)
    eligible_names = unmatched.filter(F.length("name") >= CHARACTERS_PER_EDIT - 1)
    fuzzy_matches = find_fuzzy_matches(
        eligible_names, eligible_aliases, "name", "alias"
    ).filter(F.col("edits") * CHARACTERS_PER_EDIT <= F.length("alias"))
    matches = {
        "own_tracks": track_matches,
        "extra_word": unmatched.withColumn("alias", _truncated_variants("name")).join(
            full_aliases, "alias"
        ),
        "misspelling": fuzzy_matches.join(full_aliases, "alias"),
    }
    return union_all(
        df.select("name", "artist_id", _method_priority(method))
        for method, df in matches.items()
    )


def _segment_credits(spans: DataFrame, names: DataFrame) -> DataFrame:
    """Segment each credit from left to right by greedy longest match against known names."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        is_disjoint = span["first"] > F.element_at(acc, -1)["last"]
        return F.when(is_disjoint, F.array_append(acc, span)).otherwise(acc)

    candidate_spans = spans.join(names, "name", "left").filter(
        "first = last OR candidates > 0"
    )
    detail_cols = candidate_spans.drop("credit", "first").columns
    span = F.struct("first", (-F.col("last")).alias("longest_first"), *detail_cols)
    return (
        candidate_spans.groupBy("credit")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .select(
            "credit",
            F.posexplode(
                F.aggregate("spans", F.slice("spans", 1, 1), append_if_disjoint)
            ),
        )
        .selectExpr("credit", "pos + 1 AS position", "col.*")
    )


def resolve_credits(
    credits: DataFrame, artists: DataFrame, snapshots: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return one row per name in each credit, with its ``artist_id`` or null if unmatched.

    ``credits`` is the output of ``extract_credits``. ``matched_by`` is one of ``MATCH_METHODS``.
    When a name has several ``candidates``, ``chosen_by`` records the tie-breaker: the row's
    ``track`` id, its ``title``, or the fallback ``standing``, which prefers the higher-priority
    method and then the artist with more followers.
    """
    tracks = tracks.select(
        "track_id", "artist_id", comparable(F.col("track_name")).alias("title")
    )
    max_pieces = F.max(F.size(F.split("name", ",")))
    credits, (aliases, metrics) = run_concurrently(
        credits.sparkSession,
        lambda: materialize(credits),
        lambda: materialize_with_metrics(
            _build_aliases(artists, snapshots), most_pieces=max_pieces
        ),
    )
    spans = materialize(_generate_spans(credits, metrics["most_pieces"] or 1))
    single_piece_names = spans.filter("first = last").select("name").distinct()
    unmatched = materialize(single_piece_names.join(aliases, "name", "left_anti"))
    matches = materialize(
        _select_best_method(
            aliases.union(_match_unknown_names(unmatched, aliases, credits, tracks))
        )
    )

    candidate = F.struct("artist_id", "method")
    rank_key = F.struct(-F.col("method"), "followers", "artist_id")
    names = materialize(
        matches.join(artists.select("artist_id", "followers"), "artist_id", "left")
        .groupBy("name")
        .agg(
            F.max_by(candidate, rank_key).alias("by_standing"),
            F.count("*").alias("candidates"),
        )
    )
    mentions = join_aggregate(credits, _segment_credits(spans, names), ["credit"])

    ambiguous_matches = matches.join(
        names.filter("candidates > 1"), "name", "left_semi"
    )
    unique_candidate = F.when(
        F.min("artist_id") == F.max("artist_id"), F.min(candidate)
    )
    for join_key in ("track_id", "title"):
        artist_lookup = ambiguous_matches.join(tracks, "artist_id").groupBy(
            "name", join_key
        )
        artist_lookup = artist_lookup.agg(unique_candidate.alias(f"by_{join_key}"))
        mentions = join_aggregate(mentions, artist_lookup, ["name", join_key], "left")

    best_match = F.coalesce("by_track_id", "by_title", "by_standing")
    chosen_by = (
        F.when(F.col("by_track_id").isNotNull(), "track")
        .when(F.col("by_title").isNotNull(), "title")
        .when(F.col("candidates") > 1, "standing")
    )
    return mentions.select(
        "source",
        "line_no",
        "position",
        "credited_name",
        best_match["artist_id"].alias("artist_id"),
        F.get(F.lit(list(MATCH_METHODS)), best_match["method"]).alias("matched_by"),
        F.zeroifnull("candidates").alias("candidates"),
        chosen_by.alias("chosen_by"),
    )
