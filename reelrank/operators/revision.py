"""Incremental reranking after a few new ratings, using reserve candidates and score bounds to avoid a full search.

A movie outside the reserve scored at most the reserve's cutoff, and can only gain through the change in the taste
vector. That delta points mostly towards the newly rated movies, so their nearest neighbours are scored too. For every
other movie, the gain is bounded by the lowest similarity in each neighbour list and the norm of the residual delta.
Many profiles rate the same few movies, so the neighbour search is cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, isnull, lit, zeroifnull

from reelrank.functions.sparse import SparseRows
from reelrank.operators.block_ranking import TIE_MARGIN
from reelrank.operators.buckets import positions, schema_of, stacked
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import MovieIndex, Queries, ranking_order
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.recommender import Recommender, candidate_movies
from reelrank.operators.tastes import Tastes
from reelrank.operators.vectors import split_hot_keys, key_chunks, unit_centroids
from reelrank.sources.scratch import stage

_RATING_KEY = ["profile", "movie_id"]


def rerank_within_bounds(
    recommender: Recommender,
    reserves: DataFrame,
    depth: int,
    before: Tastes,
    after: Tastes,
    n: int,
) -> DataFrame:
    """Return the exact top ``n`` for the ``after`` tastes, for profiles whose score bounds rule out all other movies.

    ``reserves`` holds the top ``depth`` movies for the ``before`` tastes, and must include every newly rated movie.
    """
    reserves = reserves.join(after.profiles.stats, "profile", "semi")
    rated = stage(
        reserves.select(_RATING_KEY).join(after.profiles.ratings, _RATING_KEY, "semi")
    )
    neighbours = lookup_join(
        rated, _neighbour_lists(recommender, rated, depth), "movie_id", reused=True
    )
    candidates = (
        reserves.select(_RATING_KEY)
        .union(neighbours.select("profile", explode("neighbours")))
        .distinct()
    )
    unrated = candidates.join(after.profiles.ratings, _RATING_KEY, "anti").join(
        after.profiles.servable(), "profile"
    )
    scored = recommender.with_predictions(
        stage(unrated.select(*_RATING_KEY, "user_mean")), after
    )
    top_n = stage(
        top_k_per_group(
            scored, "profile", ranking_order("pred_rating", recommender.tie_breakers), n
        )
    )

    def get_cutoffs(
        ranked: DataFrame, last_rank: int, tastes: Tastes, output_col: str
    ) -> DataFrame:
        last_rows = (
            ranked.where(col("rank") == last_rank)
            .drop("user_mean")
            .join(tastes.profiles.stats, "profile")
        )
        return last_rows.select(
            "profile",
            (col("pred_rating") - recommender.profile_effect()).alias(output_col),
        )

    bounds = get_cutoffs(reserves, depth, before, "old_end").join(
        _compute_gain_bounds(neighbours, before, after), "profile", "left"
    )
    upper_bound = (
        col("old_end") + recommender.gain * zeroifnull("gain") + 2 * TIE_MARGIN
    )
    cutoffs = bounds.join(get_cutoffs(top_n, n, after, "new_end"), "profile", "left")
    unverified = cutoffs.where(isnull("new_end") | (col("new_end") <= upper_bound))
    return top_n.join(unverified, "profile", "anti").select(
        "profile", "rank", "movie_id", "pred_rating"
    )


def _neighbour_lists(recommender: Recommender, rated: DataFrame, k: int) -> DataFrame:
    """Return each rated movie's ``k`` nearest candidates (``neighbours``) and their minimum similarity (``farthest``)."""
    store, zero = recommender.store, lit(0.0)
    vectors = stage(
        store.text.vectors.join(rated.select("movie_id").distinct(), "movie_id")
    )
    queries = vectors.withColumnRenamed("movie_id", "asked_id").withColumn(
        "offset", zero
    )
    self_pairs = vectors.select(col("movie_id").alias("asked_id"), "movie_id")
    index = MovieIndex(candidate_movies(store, recommender.eligibility, zero))
    grouped = index.best(
        Queries("asked_id", queries, queries.count(), self_pairs, k)
    ).groupBy("asked_id")
    aggregates = collect_list("movie_id").alias("neighbours"), F.min(
        "similarity"
    ).alias("farthest")
    return stage(grouped.agg(*aggregates).withColumnRenamed("asked_id", "movie_id"))


def _compute_gain_bounds(rated: DataFrame, before: Tastes, after: Tastes) -> DataFrame:
    """Compute each profile's upper bound on the cosine ``gain`` of movies that are not neighbours of a rated movie.

    A profile with too many ratings for one task gets an infinite bound, which forces a full search.
    """
    old = before.profiles.liked().select(*_RATING_KEY, col("preference").alias("old"))
    new = after.profiles.liked().select(*_RATING_KEY, col("preference").alias("new"))
    rows = rated.select(*_RATING_KEY, "farthest")
    for liked in (old, new):
        rows = rows.unionByName(liked, allowMissingColumns=True)
    sizes = after.profiles.stats.select("profile", (2 * col("n_saved")).alias("n_rows"))
    split = split_hot_keys(
        rows,
        "profile",
        sizes,
        lambda joined: joined.fillna(0.0, ["old", "new"]).drop("n_rows"),
    )
    gains = split.apply(
        after.movies,
        _bucket_gain_bounds,
        f"{schema_of(rows, ['profile'])}, gain double",
    )
    return (
        gains
        if split.hot is None
        else gains.union(split.hot.select("profile", lit(np.inf)).distinct())
    )


def _bucket_gain_bounds(rows: pa.Table, movies: pa.Table) -> pa.Table:
    vectors = SparseRows.from_arrow(movies)
    movie_idx = positions(rows["movie_id"], movies["movie_id"])
    (old, new, min_sim), gains = (
        rows[name].to_numpy() for name in ("old", "new", "farthest")
    ), []
    for row_idx, profile_idx, first_rows in key_chunks(rows["profile"], vectors.width):
        deltas, _ = unit_centroids(
            vectors, movie_idx[row_idx], new[row_idx], profile_idx
        )
        deltas -= unit_centroids(
            vectors, movie_idx[row_idx], old[row_idx], profile_idx
        )[0]
        is_rated = ~np.isnan(min_sim[row_idx])
        rated = row_idx[is_rated]
        rater_idx = profile_idx[is_rated]
        projections = np.maximum(
            vectors.dot_rows(movie_idx[rated], deltas, rater_idx), 0
        )
        # Movie weights are non-negative, so a term whose weight decreased cannot increase a cosine similarity.
        residuals = np.maximum(
            deltas
            - vectors.sum_by(movie_idx[rated], projections, rater_idx, deltas.shape),
            0,
        )
        gain = np.linalg.norm(residuals, axis=1) + np.bincount(
            rater_idx, projections * min_sim[rated], len(first_rows)
        )
        gains.append(
            pa.table({"profile": rows["profile"].take(first_rows), "gain": gain})
        )
    return stacked(gains)
