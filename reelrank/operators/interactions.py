"""Build interactions from raw votes (rating events): activity filters, title lookups and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from reelrank.functions.ratings import finite_or_null, is_finite
from reelrank.operators.joins import lookup_join
from reelrank.operators.movie_rows import filter_by_ids
from reelrank.runtime import run_concurrently
from reelrank.sources.scratch import stage

VOTE_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
MIN_ACTIVITY = 5


def clean_votes(ratings: DataFrame) -> DataFrame:
    """Select the vote columns and replace NaN and infinite ratings with null."""
    return ratings.select(*VOTE_COLUMNS).withColumn("rating", finite_or_null("rating"))


def row_counts(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per key as ``n_rows``."""
    return df.groupBy(key).agg(count("*").alias("n_rows"))


def filter_active(
    df: DataFrame, key: str, min_count: int, reused: bool = True
) -> DataFrame:
    """Keep rows whose key occurs at least ``min_count`` times; a value of 1 or less disables the filter.

    ``reused`` is passed through to ``filter_by_ids``.
    """
    if min_count <= 1:
        return df
    counts = stage(row_counts(df, key))
    is_active = col("n_rows") >= min_count
    # Filter on the smaller key set (active or inactive): it is more likely to be broadcast, which avoids a shuffle.
    (most_are_active,) = counts.agg(count_if(is_active) > count_if(~is_active)).first()
    key_filter, how = (~is_active, "anti") if most_are_active else (is_active, "semi")
    keys = stage(counts.where(key_filter).select(key))
    return filter_by_ids(df.where(isnotnull(key)), keys, how, reused=reused)


def _active_keys(df: DataFrame, key: str, min_count: int) -> DataFrame:
    return row_counts(df, key).where(col("n_rows") >= min_count).select(key)


def filter_active_votes(
    ratings: DataFrame,
    min_user_ratings: int = MIN_ACTIVITY,
    min_movie_ratings: int = MIN_ACTIVITY,
    reused: bool = True,
) -> DataFrame:
    """Filter votes by minimum user activity, then by minimum movie activity.

    Each filter runs once, so a user can end up below the minimum. ``filter_k_core`` iterates to convergence instead.
    """
    user_filtered = filter_active(
        clean_votes(ratings),
        "user_id",
        min_user_ratings,
        reused and min_movie_ratings <= 1,
    )
    return filter_active(user_filtered, "movie_id", min_movie_ratings, reused)


def active_votes_with_titles(
    ratings: DataFrame,
    movies: DataFrame,
    min_user_ratings: int = MIN_ACTIVITY,
    min_movie_ratings: int = MIN_ACTIVITY,
) -> DataFrame:
    """Return the ``filter_active_votes`` rows with titles, using one join for the movie filter and title lookup."""
    votes = filter_active(clean_votes(ratings), "user_id", min_user_ratings)
    if min_movie_ratings <= 1:
        return with_titles(votes, movies)
    titles = movies.select("movie_id", "title")
    active_movies = stage(
        _active_keys(votes, "movie_id", min_movie_ratings).join(
            titles, "movie_id", "left"
        )
    )
    return lookup_join(votes, active_movies, "movie_id").select(*votes.columns, "title")


def training_votes(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_ACTIVITY
) -> DataFrame:
    """Combine ``filter_active_votes`` and ``filter_trainable``, applying both movie filters in a single lookup."""
    votes = filter_active(clean_votes(ratings), "user_id", min_count, reused=False)
    active_movie_ids = stage(
        _active_keys(votes, "movie_id", min_count).join(movies, "movie_id", "semi")
    )
    return filter_by_ids(votes.dropna(subset="rating"), active_movie_ids, reused=True)


def filter_k_core(
    ratings: DataFrame,
    min_user_ratings: int = MIN_ACTIVITY,
    min_movie_ratings: int = MIN_ACTIVITY,
) -> DataFrame:
    """Return the k-core: the largest subset of votes in which every user and movie meets its minimum count.

    Only the row counts are rewritten between iterations: votes of users or movies below the threshold are looked up
    and subtracted from the other key's counts until convergence.
    """
    votes = clean_votes(ratings)
    min_counts = {"user_id": min_user_ratings, "movie_id": min_movie_ratings}
    count_jobs = (lambda key=key: stage(row_counts(votes, key)) for key in min_counts)
    counts = dict(zip(min_counts, run_concurrently(ratings.sparkSession, *count_jobs)))
    pending_keys = set(min_counts)
    while pending_keys:
        key = max(pending_keys)
        pending_keys.remove(key)
        (other_key,) = set(min_counts) - {key}
        pruned_ids = stage(
            counts[key].where(col("n_rows") < min_counts[key]).select(key)
        )
        if pruned_ids.isEmpty():
            continue
        decrements = (
            lookup_join(votes.select(key, other_key), pruned_ids, key, "semi")
            .groupBy(other_key)
            .count()
        )
        remaining = col("n_rows") - coalesce("count", lit(0))
        counts[key] = counts[key].where(col("n_rows") >= min_counts[key])
        counts[other_key] = stage(
            counts[other_key]
            .join(decrements, other_key, "left")
            .select(other_key, remaining.alias("n_rows"))
        )
        pending_keys.add(other_key)
    user_filtered = lookup_join(
        votes, counts["user_id"].select("user_id"), "user_id", "semi", reused=True
    )
    return lookup_join(
        user_filtered, counts["movie_id"].select("movie_id"), "movie_id", "semi"
    ).select(*VOTE_COLUMNS)


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the catalog title of each row's movie; null for an unknown movie."""
    return lookup_join(
        df, movies.select("movie_id", "title"), "movie_id", "left"
    ).select(*df.columns, "title")


def sort_interactions(interactions: DataFrame) -> DataFrame:
    """Sort by user, movie and timestamp, then by source partition id so that skewed keys can span partitions."""
    salted = interactions.withColumn("_origin", spark_partition_id())
    return salted.orderBy("user_id", "movie_id", "rated_at", "_origin").drop("_origin")


def filter_trainable(
    votes: DataFrame, movies: DataFrame, reused: bool = True
) -> DataFrame:
    """Keep the votes valid for training and evaluation: finite ratings of catalog movies."""
    return filter_by_ids(
        votes.where(is_finite("rating")), movies.select("movie_id"), reused=reused
    )


def vote_order() -> Column:
    """Return the sort key for deduplicating votes: the latest wins, with ties broken by the highest rating."""
    return struct("rated_at", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest finite rating per user and movie, with its timestamp and the pair's ``first_rated_at``."""
    return (
        ratings.where(is_finite("rating"))
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(vote_order()).alias("vote"), F.min("rated_at").alias("first_rated_at")
        )
        .select("user_id", "movie_id", "vote.rating", "vote.rated_at", "first_rated_at")
    )
