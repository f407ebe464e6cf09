"""Design matrix rows, one per rating: movie text and numeric features, user mean and user-movie similarity.

A design row holds the five numeric features and the ``movie_id``. Token weights are stored once per movie in the
feature store and looked up by that id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from reelrank.functions.ratings import EPSILON, clamped_mean
from reelrank.functions.sparse import VECTOR_COLUMNS
from reelrank.operators.interactions import filter_trainable
from reelrank.operators.joins import lookup_join
from reelrank.operators.movie_features import MOVIE_NUMBERS, FeatureStore
from reelrank.operators.movie_rows import MovieLookup
from reelrank.operators.shards import ShardedTable
from reelrank.operators.text_features import TextFeatures
from reelrank.operators.vectors import Centroids, with_centroid_similarity
from reelrank.runtime import run_concurrently
from reelrank.sources.scratch import stage

# Scale factor applied to the user-movie cosine similarity before it is passed to the model.
SIMILARITY_SCALE = 10.0
# Users with fewer training rows than this get no taste vector.
MIN_TASTE_ROWS = 5


@dataclass(frozen=True)
class Raters:
    """Training ratings (``votes``) and per-user ``stats``. Only ratings above the user's mean get preference weight."""

    votes: DataFrame
    stats: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> Raters:
        """Compute per-user statistics from valid ratings of catalog movies."""
        stats = stage(
            ratings.groupBy("user_id").agg(
                count("*").alias("n_rows"),
                clamped_mean("rating").alias("user_mean_rating"),
            )
        )
        return cls(ratings, stats)

    @property
    def rows(self) -> DataFrame:
        """The ratings with the user's mean rating and a ``preference`` weight."""
        return _with_preference(lookup_join(self.votes, self.stats, "user_id"))

    def liked(self) -> DataFrame:
        """Return ``user_id``, ``movie_id`` and ``preference`` for ratings with a positive preference."""
        return _filter_liked(self.rows)

    def centroids(self, text: TextFeatures) -> Centroids:
        """Return the taste centroid of each user with at least one positive preference."""
        movies = MovieLookup(text.vectors)
        return Centroids(
            self.votes,
            "user_id",
            movies,
            self.stats,
            lambda df: _filter_liked(_with_preference(df)),
        )

    def tastes(self, text: TextFeatures) -> DataFrame:
        """Return the taste centroids as a DataFrame of vectors."""
        return self.centroids(text).table()

    def design(self, store: FeatureStore, *movie_columns: Column) -> DataFrame:
        """Build a design row for each training rating, evaluating ``movie_columns`` once per movie."""
        movies = _movie_inputs(store, movie_columns)
        return _to_design_rows(
            with_centroid_similarity(
                self.votes, "user_id", movies, self.stats, _with_preference
            )
        )


def _with_preference(votes_with_stats: DataFrame) -> DataFrame:
    margin = col("rating") - col("user_mean_rating")
    preference = when(
        (col("n_rows") >= MIN_TASTE_ROWS) & (margin > EPSILON), margin
    ).otherwise(0.0)
    return votes_with_stats.withColumn("preference", preference).drop("n_rows")


def _filter_liked(df: DataFrame) -> DataFrame:
    return df.where(col("preference") > 0).select("user_id", "movie_id", "preference")


@dataclass(frozen=True)
class FrozenFeatures:
    """A precomputed snapshot of movie and user features, applied to ratings that arrive later.

    Taste vectors are stored as their source ``liked`` rows, which are far smaller and cheaper to read than the vectors.
    A small batch of new ratings reads only the shards that contain its users.
    """

    movies: DataFrame
    user_stats: ShardedTable
    liked: ShardedTable

    @classmethod
    def of(
        cls, user_features: Raters, store: FeatureStore, *movie_columns: Column
    ) -> FrozenFeatures:
        """Compute and materialize the features, evaluating ``movie_columns`` once per movie."""
        tables = run_concurrently(
            store.movies.sparkSession,
            lambda: stage(_movie_inputs(store, (col("global_mean"), *movie_columns))),
            lambda: ShardedTable(user_features.stats, "user_id"),
            lambda: ShardedTable(user_features.liked(), "user_id"),
        )
        return cls(*tables)

    def design(self, ratings: DataFrame) -> DataFrame:
        """Build a design row for each valid rating of a catalog movie.

        Unknown users (``is_known`` is false) fall back to the global mean rating and a similarity of 0.
        """
        valid_ratings = filter_trainable(ratings, self.movies)
        n_rows = col("count") + coalesce("n_rows", lit(0))
        users = (
            valid_ratings.groupBy("user_id")
            .count()
            .join(self.user_stats.shards_of(valid_ratings), "user_id", "left")
        )
        users = stage(
            users.select("user_id", "user_mean_rating", n_rows.alias("n_rows"))
        )

        # New ratings get zero preference, so they are compared with the user's taste vector without changing it.
        new_ratings = valid_ratings.withColumn("preference", lit(0.0))
        combined = new_ratings.unionByName(
            self.liked.shards_of(users), allowMissingColumns=True
        )
        similarities = with_centroid_similarity(
            combined, "user_id", self.movies, users, lambda df: df.drop("n_rows")
        )
        design_rows = _to_design_rows(similarities.where("preference = 0"))
        return design_rows.withColumns(
            {
                "is_known": isnotnull("user_mean_rating"),
                "user_mean_rating": coalesce("user_mean_rating", "global_mean"),
            }
        )


def _movie_inputs(store: FeatureStore, movie_columns: tuple[Column, ...]) -> DataFrame:
    return store.text.attach_to(store.movies).select(
        "movie_id", *MOVIE_NUMBERS, *movie_columns, *VECTOR_COLUMNS
    )


def _to_design_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("user_movie_sim", col("similarity") * SIMILARITY_SCALE).drop(
        "similarity", "preference"
    )
