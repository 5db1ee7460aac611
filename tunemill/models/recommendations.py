"""Artist recommendations using collaborative filtering."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.models.learning import log_convergence
from tunemill.operators.groups import top_per_key
from tunemill.operators.ordered import (
    assign_surrogate_keys,
    with_running_aggregates,
    total,
)
from tunemill.sources.scratch import materialize, materialize_with_metrics

# Target number of listener-artist pairs per ALS block.
PAIRS_PER_BLOCK = 2_000_000

_USER_ARTIST_KEYS = ["user_id", "artist_id"]


class Recommender:
    """Artist recommender trained on all plays, without pairwise artist or listener comparisons.

    Implicit matrix factorisation gives each listener a latent factor vector, and the vectors are
    clustered into buckets. Each listener is recommended the unplayed artists with the most
    listeners in their bucket.
    """

    def __init__(self, plays: DataFrame):
        self._played, metrics = materialize_with_metrics(
            plays.groupBy(*_USER_ARTIST_KEYS).count()
        )
        self._pair_count = metrics["rows"]
        popularity = self._played.groupBy("artist_id").agg(
            (-F.count("*")).alias("descending")
        )
        self._chart = assign_surrogate_keys(
            popularity, "rank", ["descending", "artist_id"]
        ).drop("descending")
        artists_per_user = self._played.groupBy("user_id").agg(
            F.count("*").alias("artists")
        )
        self._listeners = assign_surrogate_keys(artists_per_user, "number", ["user_id"])

    def recommend(
        self, top_k: int = 10, num_buckets: int = 32, num_factors: int = 16
    ) -> DataFrame:
        """Return each listener's ``top_k`` unplayed artists, with their ``place`` and ``score``.

        The score is the artist's listener count in the bucket, plus a fractional tie-breaker for
        global popularity. Globally popular artists also backfill the list when a bucket has too
        few candidates.
        """
        user_buckets = materialize(self._tastes(num_buckets, num_factors))
        bucket_artists = materialize(
            self._played.join(user_buckets, "user_id")
            .groupBy("bucket", "artist_id")
            .agg(F.count("*").alias("fans"))
            .join(self._chart, "artist_id")
            .selectExpr("bucket", "artist_id", "-fans AS descending", "rank AS overall")
        )
        rankings = with_running_aggregates(
            bucket_artists,
            ["bucket"],
            ["descending", "overall"],
            {"n": total(F.lit(1))},
        )
        rankings = rankings.selectExpr(
            "bucket",
            "n + 1 AS rank",
            "artist_id",
            "1 / (overall + 1) - descending AS score",
        )
        bucket_candidates = self._ranks_needed(user_buckets, top_k).join(
            materialize(rankings), ["bucket", "rank"]
        )
        artists_per_bucket = bucket_artists.groupBy("bucket").agg(
            F.count("*").alias("length")
        )
        # Safe to broadcast: there is only one row per bucket.
        fallback_users = user_buckets.join(
            F.broadcast(artists_per_bucket), "bucket"
        ).filter(f"length < artists + {top_k}")
        candidates = self._popular(fallback_users, top_k).union(
            bucket_candidates.select(*_USER_ARTIST_KEYS, "score")
        )
        return self._best_unplayed(candidates, top_k)

    def most_popular(self, top_k: int = 10) -> DataFrame:
        """Return the popularity baseline: each listener's most popular unplayed artists."""
        return self._best_unplayed(self._popular(self._listeners, top_k), top_k)

    def quality(
        self, recommendations: DataFrame, test_plays: DataFrame, top_k: int = 10
    ) -> dict[str, int]:
        """Count listeners who later play a new artist, and those with a model or baseline hit."""
        new_pairs = (
            test_plays.select(*_USER_ARTIST_KEYS)
            .distinct()
            .join(self._played, _USER_ARTIST_KEYS, "left_anti")
            .join(self._listeners, "user_id", "left_semi")
        )
        predictions = {
            "hits": recommendations,
            "baseline_hits": self.most_popular(top_k),
        }
        for name, df in predictions.items():
            new_pairs = new_pairs.join(
                df.select(*_USER_ARTIST_KEYS, F.lit(True).alias(name)),
                _USER_ARTIST_KEYS,
                "left",
            )
        user_hits = new_pairs.groupBy("user_id").agg(
            *(F.max(name).alias(name) for name in predictions)
        )
        metrics = user_hits.agg(
            F.count("*").alias("users"),
            *(F.count(name).alias(name) for name in predictions),
        )
        return metrics.first().asDict()

    def _tastes(self, num_buckets: int, num_factors: int) -> DataFrame:
        """Assign each listener a ``bucket`` by running k-means on normalised ALS user factors."""
        if not self._pair_count:
            return self._listeners.withColumn("bucket", F.lit(0))
        ratings = self._played.join(self._listeners, "user_id").join(
            self._chart, "artist_id"
        )
        ratings = ratings.selectExpr(
            "number AS user", "rank AS item", "log1p(count) AS rating"
        )
        als = ALS(
            rank=num_factors,
            maxIter=6,
            regParam=0.5,
            implicitPrefs=True,
            alpha=10,
            seed=1,
        )
        als.setNumBlocks(math.ceil(self._pair_count / PAIRS_PER_BLOCK))
        user_factors = als.fit(materialize(ratings)).userFactors.select(
            F.col("id").alias("number"), array_to_vector("features").alias("vector")
        )
        unit_vectors = Normalizer(inputCol="vector", outputCol="features").transform(
            user_factors
        )
        unit_vectors = materialize(unit_vectors.drop("vector"))
        model = KMeans(
            k=num_buckets, seed=1, tol=0.02, solver="row", predictionCol="bucket"
        ).fit(unit_vectors)
        log_convergence("taste buckets", model.summary.numIter, model.getMaxIter())
        return self._listeners.join(
            model.transform(unit_vectors).drop("features"), "number"
        )

    @staticmethod
    def _ranks_needed(listeners: DataFrame, top_k: int) -> DataFrame:
        """Generate ranks 1 to n + ``top_k`` for a listener who has played n artists.

        This leaves at least ``top_k`` ranks after played artists are excluded.
        """
        max_rank = F.col("artists") + top_k
        # Explode in two steps to bound array size for bot accounts that play very many artists.
        chunks = listeners.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(1000)))
        )
        ranks = F.sequence("start", F.least(F.col("start") + 999, max_rank))
        return chunks.withColumn("rank", F.explode(ranks))

    def _popular(self, listeners: DataFrame, top_k: int) -> DataFrame:
        ranked = self._ranks_needed(listeners, top_k).join(self._chart, "rank")
        return ranked.selectExpr(*_USER_ARTIST_KEYS, "1 / (rank + 1) AS score")

    def _best_unplayed(self, candidates: DataFrame, top_k: int) -> DataFrame:
        scores = candidates.groupBy(*_USER_ARTIST_KEYS).agg(
            F.max("score").alias("score")
        )
        unplayed = scores.join(self._played, _USER_ARTIST_KEYS, "left_anti")
        top_artists = top_per_key(
            unplayed, ["user_id"], [F.desc("score"), "artist_id"], top_k
        )
        return top_artists.select("user_id", "place", "artist_id", "score")
