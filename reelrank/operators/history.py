"""Point-in-time features that use only the days before each rating, preventing label and future-data leakage.

Counts and means are running totals over daily aggregates, so each window partition has at most one row per day.
Taste vectors cannot be running sums, because a new mean changes which earlier ratings count as liked. Each task
therefore reweights a user's history for every day. To handle skew, a hot user's history is pre-aggregated by day and
rating, then sharded by term.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from reelrank.functions.ratings import EPSILON, utc_date
from reelrank.functions.sparse import SparseRows
from reelrank.operators.buckets import schema_of
from reelrank.operators.design import MIN_TASTE_ROWS, SIMILARITY_SCALE
from reelrank.operators.joins import lookup_join
from reelrank.operators.movie_rows import MovieLookup
from reelrank.operators.text_features import TextFeatures
from reelrank.operators.vectors import (
    split_hot_keys,
    unit_vectors,
    vector_entries,
    with_similarity,
)
from reelrank.runtime import run_concurrently
from reelrank.sources.scratch import stage

# Batch size for both a user's days and ratings in matrix multiplications, which bounds a task's matrix sizes.
_DAYS_PER_BATCH = 512
_TERMS_PER_SHARD = 16


def compute_point_in_time_features(ratings: DataFrame, text: TextFeatures) -> DataFrame:
    """Compute count, mean and similarity features for valid ``ratings``, using only ratings from earlier UTC days.

    Movies and users without history fall back to the global mean of earlier ratings, which is null on the first day.
    """
    day = unix_date(utc_date(col("rated_at"))).alias("day")
    events = ratings.select("user_id", "movie_id", "rated_at", "rating", day)
    by_movie, by_user = run_concurrently(
        ratings.sparkSession,
        lambda: _aggregate_daily(events, "movie_id"),
        lambda: _aggregate_daily(events, "user_id"),
    )
    global_stats = _with_prior_stats(
        by_movie.groupBy("day").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
    )
    global_means = stage(global_stats.selectExpr("day", "mean_before AS global_mean"))
    movie_days = lookup_join(by_movie, global_means, "day").selectExpr(
        "movie_id",
        "day",
        "n_before AS n_ratings",
        "mean_before AS mean_rating",
        "global_mean",
    )
    # Days with too little history get a null mean, and therefore no taste vector.
    taste_mean = when(col("n_before") >= MIN_TASTE_ROWS, col("mean_before")).alias(
        "taste_mean"
    )
    user_days = by_user.select("user_id", "day", "n_before", "mean_before", taste_mean)
    with_movie_stats = lookup_join(events, movie_days, ["movie_id", "day"])
    enriched = lookup_join(
        with_movie_stats, user_days, ["user_id", "day"], reused=True, like=events
    )
    return _with_daily_similarity(
        enriched, text, by_user.groupBy("user_id").agg(F.sum("n").alias("n_rows"))
    ).select(
        *events.columns[:-1],
        "n_ratings",
        coalesce("mean_rating", "global_mean").alias("mean_rating"),
        col("n_before").alias("n_user_ratings"),
        coalesce("mean_before", "global_mean").alias("user_mean_rating"),
        (col("similarity") * SIMILARITY_SCALE).alias("user_movie_sim"),
    )


def _aggregate_daily(ratings: DataFrame, key: str) -> DataFrame:
    daily_totals = ratings.groupBy(key, "day").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    return stage(_with_prior_stats(daily_totals, key))


def _with_prior_stats(daily_totals: DataFrame, *keys: str) -> DataFrame:
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n = F.sum("n").over(prior_days)
    total = F.sum("total").over(prior_days)
    return daily_totals.withColumns(
        {"n_before": coalesce(n, lit(0)), "mean_before": total / n}
    )


def _with_daily_similarity(
    ratings: DataFrame, text: TextFeatures, row_counts: DataFrame
) -> DataFrame:
    parts = split_hot_keys(ratings, "user_id", row_counts)
    schema = f"{schema_of(ratings, ratings.columns)}, similarity double"
    result = parts.apply(MovieLookup(text.vectors), _bucket_similarities, schema)
    if parts.hot is None:
        return result
    user_day = concat_ws(":", "user_id", "day")
    tastes = stage(
        unit_vectors(
            _hot_taste_entries(parts.hot, text).withColumn("user_day", user_day),
            "user_day",
        )
    )
    hot_result = with_similarity(
        parts.hot.withColumn("user_day", user_day), "user_day", tastes, text.vectors
    )
    return result.unionByName(hot_result.drop("user_day"))


def _hot_taste_entries(ratings: DataFrame, text: TextFeatures) -> DataFrame:
    """Compute unnormalized taste vector entries for each hot user and day."""
    group_keys = ["user_id", "day", "rating"]
    rating_counts = stage(ratings.groupBy(*group_keys, "movie_id").count())
    sums = (
        vector_entries(
            lookup_join(rating_counts, text.vectors, "movie_id"), *group_keys, "count"
        )
        .groupBy(*group_keys, "term_id")
        .agg(F.sum(col("count") * col("weight")).alias("weight"))
        .withColumn("shard", (col("term_id") / _TERMS_PER_SHARD).cast("int"))
    )
    shards = explode(sequence(lit(0), lit(text.size // _TERMS_PER_SHARD))).alias(
        "shard"
    )
    days = stage(
        ratings.select("user_id", "day", "taste_mean").dropna().distinct()
    ).select("*", shards)
    cogrouped = sums.groupBy("user_id", "shard").cogroup(
        days.groupBy("user_id", "shard")
    )
    return cogrouped.applyInArrow(
        _shard_entries, "user_id bigint, day int, term_id int, weight double"
    )


def _iter_daily_tastes(
    days: np.ndarray,
    means: np.ndarray,
    rating_days: np.ndarray,
    ratings: np.ndarray,
    vectors: SparseRows,
    vector_idx: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, tastes)`` per batch of ``days``: one unnormalized taste vector per day, from earlier ratings.

    ``days`` and the ratings must be sorted by ascending day. ``vector_idx`` maps each rating to its row in ``vectors``.
    """
    for offset in range(0, len(days), _DAYS_PER_BATCH):
        batch_days = days[offset : offset + _DAYS_PER_BATCH, None]
        batch_means = means[offset : offset + _DAYS_PER_BATCH, None]
        tastes = np.zeros((len(batch_days), vectors.width))
        for start in range(
            0, np.searchsorted(rating_days, batch_days[-1, 0]), _DAYS_PER_BATCH
        ):
            span = slice(start, start + _DAYS_PER_BATCH)
            margins = ratings[span] - batch_means
            mask = (margins > EPSILON) & (rating_days[span] < batch_days)
            liked = mask.any(axis=0)
            tastes += np.where(mask, margins, 0)[:, liked] @ vectors.take(
                vector_idx[span][liked]
            ).dense(vectors.width)
        yield offset, tastes


def _bucket_similarities(rows: pa.Table, movies: pa.Table) -> pa.Table:
    rows, vectors = rows.sort_by(
        [("user_id", "ascending"), ("day", "ascending")]
    ), SparseRows.from_arrow(movies)
    user, day, rating, mean = (
        rows[name].to_numpy() for name in ("user_id", "day", "rating", "taste_mean")
    )
    movie = pc.index_in(rows["movie_id"], value_set=movies["movie_id"]).to_numpy()
    similarity = np.zeros(len(rows))
    for start, end in pairwise([*np.unique(user, return_index=True)[1], len(rows)]):
        user_rows = slice(start, end)
        to_score = start + np.flatnonzero(~np.isnan(mean[start:end]))
        days, day_starts, day_idx = np.unique(
            day[to_score], return_index=True, return_inverse=True
        )
        for offset, tastes in _iter_daily_tastes(
            days,
            mean[to_score[day_starts]],
            day[user_rows],
            rating[user_rows],
            vectors,
            movie[user_rows],
        ):
            in_batch = (day_idx >= offset) & (day_idx < offset + _DAYS_PER_BATCH)
            norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", tastes, tastes)), EPSILON)[
                day_idx[in_batch] - offset
            ]
            similarity[to_score[in_batch]] = (
                vectors.dot_rows(
                    movie[to_score[in_batch]], tastes, day_idx[in_batch] - offset
                )
                / norms
            )
    return rows.append_column("similarity", pa.array(similarity))


def _shard_entries(sums: pa.Table, days: pa.Table) -> pa.Table:
    if not (sums.num_rows and days.num_rows):
        return pa.table({})
    sums, days = sums.sort_by("day"), days.sort_by("day")
    terms, columns = np.unique(sums["term_id"].to_numpy(), return_inverse=True)
    vectors = SparseRows(
        np.ones(len(sums), np.int64), columns, sums["weight"].to_numpy()
    )
    history = (
        sums["day"].to_numpy(),
        sums["rating"].to_numpy(),
        vectors,
        np.arange(len(sums)),
    )
    tastes = np.vstack(
        [
            batch
            for _, batch in _iter_daily_tastes(
                days["day"].to_numpy(), days["taste_mean"].to_numpy(), *history
            )
        ]
    )
    row, column = np.nonzero(tastes)
    entries = (
        days.select(["user_id", "day"])
        .take(row)
        .append_column("term_id", pa.array(terms[column]))
    )
    return entries.append_column("weight", pa.array(tastes[row, column]))
