"""Find target audiences for newly delivered movies that have no ratings yet (cold start)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.ratings import is_finite
from reelrank.operators.audiences import find_nearest_users
from reelrank.operators.interactions import latest_ratings
from reelrank.operators.joins import lookup_join
from reelrank.operators.merges import merge_latest_records
from reelrank.operators.tastes import MIN_PROFILE_RATINGS, Profiles, Tastes
from reelrank.operators.text_features import tokenize_tags, tfidf_vectors, token_counts
from reelrank.plans.feature_store import load_store, load_aggregates
from reelrank.plans.ingest import validate_records_by_kind
from reelrank.runtime import run_concurrently
from reelrank.sources.deliveries import MOVIES, RATINGS, TAGS
from reelrank.sources.scratch import stage

AUDIENCE_SIZE = 100

_RATING_KEY = ["user_id", "movie_id"]


def find_audiences(
    spark: SparkSession,
    store_dir: str,
    ratings: DataFrame,
    records: DataFrame,
    top_k: int = AUDIENCE_SIZE,
) -> DataFrame:
    """Return the ``top_k`` users by positive ``similarity`` for each delivered movie not yet in the feature store.

    Movies are vectorized with the store's vocabulary, and taste vectors are built for users with enough ``ratings``.
    Users who already rated a movie, in ``ratings`` or in the deliveries, are excluded from its audience.
    """
    store, aggregates, validated, current_ratings = run_concurrently(
        spark,
        lambda: load_store(spark, store_dir),
        lambda: load_aggregates(spark, store_dir),
        lambda: validate_records_by_kind(records, MOVIES, TAGS, RATINGS),
        lambda: stage(latest_ratings(ratings).select(*_RATING_KEY, "rating")),
    )

    def vectorize_new_movies() -> DataFrame:
        new_movies = merge_latest_records(
            aggregates.catalog.limit(0), MOVIES.table_of(validated)
        ).join(store.movies, "movie_id", "anti")
        tags = aggregates.tag_counts.unionByName(
            tokenize_tags(TAGS.table_of(validated))
        )
        return stage(
            tfidf_vectors(
                token_counts(stage(new_movies), tags, aggregates.stop_words),
                store.text.vocabulary,
            )
        )

    vectors, profiles = run_concurrently(
        spark,
        vectorize_new_movies,
        lambda: Profiles.of(current_ratings, store.movies, "user_id"),
    )
    incoming_pairs = (
        RATINGS.table_of(validated).where(is_finite("rating")).select(_RATING_KEY)
    )
    rated_pairs = stage(
        lookup_join(
            incoming_pairs, vectors.select("movie_id"), "movie_id", "semi"
        ).distinct()
    )
    return find_nearest_users(
        vectors,
        Tastes.of(profiles.with_at_least(MIN_PROFILE_RATINGS), store.text),
        rated_pairs,
        top_k,
    )
