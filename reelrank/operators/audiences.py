"""Exact nearest-neighbour search for the users whose taste vectors are most similar to each movie.

Taste vectors are large, so they stay in the task that computes them and the movie vectors are sent to that task.
Users are processed in batches of increasing size. Each movie's k-th best match from earlier batches serves as a
threshold, so rows are emitted only for the few users who outrank it.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from reelrank.functions.ratings import RANK_DECIMALS
from reelrank.functions.sparse import SparseRows, top_k_per_row
from reelrank.operators.block_ranking import CHUNK_CELLS, TIE_MARGIN, find_list_matches
from reelrank.operators.buckets import (
    PILE_BYTES,
    bucket_of,
    growing_ranges,
    split_table,
    stacked,
)
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.tastes import Tastes
from reelrank.runtime import BLOCK_MOVIES, BUCKET_KEYS
from reelrank.sources.scratch import stage
from reelrank.sources.shared_blocks import SharedBlocks, share_blocks

_MATCH_SCHEMA = "movie_id bigint, user_id bigint, similarity double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"movie_id": pa.int64(), "user_id": pa.int64(), "similarity": pa.float64()}
)
# Each batch multiplies the total number of users processed by this factor.
_BATCH_GROWTH_FACTOR = 6


def find_nearest_users(
    movies: DataFrame, tastes: Tastes, rated_pairs: DataFrame, size: int
) -> DataFrame:
    """Return the ``size`` users with the highest positive ``similarity`` to each vector in ``movies``, ranked from 1.

    Users who already rated the movie, in their profile or in the distinct ``rated_pairs``, are excluded.
    """
    spark = movies.sparkSession
    profiles = tastes.profiles
    users = tastes.staged().centroids()
    sizes = users.sizes.join(rated_pairs.groupBy("user_id").count(), "user_id", "left")
    users = replace(
        users,
        rows=users.rows.unionByName(rated_pairs, allowMissingColumns=True),
        sizes=stage(sizes.withColumn("n_rows", col("n_rows") + zeroifnull("count"))),
    )
    n_blocks = max(math.ceil(movies.count() / BLOCK_MOVIES.of(spark)), 1)
    n_buckets = max(math.ceil(profiles.count / BUCKET_KEYS.of(spark)), 1)
    order = [desc(F.round("similarity", RANK_DECIMALS)), "user_id"]
    top_users = spark.createDataFrame([], f"{_MATCH_SCHEMA}, rank int").limit(0)
    for bucket_range in growing_ranges(n_buckets, 1, _BATCH_GROWTH_FACTOR):
        movies_with_thresholds = movies.join(
            top_users.where(col("rank") == size), "movie_id", "left"
        )
        blocks = share_blocks(
            movies_with_thresholds.withColumn("block", bucket_of("movie_id", n_blocks)),
            n_blocks,
        )
        user_batch = users.where(
            bucket_of("user_id", n_buckets).between(bucket_range[0], bucket_range[-1])
        )
        candidates = user_batch.apply(
            partial(_top_candidate_users, blocks, size), _MATCH_SCHEMA, movies
        )
        top_users = stage(
            top_k_per_group(
                candidates.unionByName(top_users.drop("rank")), "movie_id", order, size
            )
        )
    return top_users.select("movie_id", "rank", "user_id", "similarity")


def _top_candidate_users(blocks: SharedBlocks, size: int, users: pa.Table) -> pa.Table:
    """Return each movie's top ``size`` users that outrank its current threshold, breaking ties by ``user_id``."""
    candidates = []
    width = SparseRows.from_arrow(users).width
    for user_chunk in split_table(users, PILE_BYTES // (8 * width)):
        user_chunk = user_chunk.sort_by("user_id")
        term_user_matrix = SparseRows.from_arrow(user_chunk).dense(width, "F").T
        user_ids = user_chunk["user_id"].to_numpy()
        for block in blocks.numbers:
            for movies in split_table(
                blocks.read(block), CHUNK_CELLS // len(user_chunk)
            ):
                vectors = SparseRows.from_arrow(movies)
                similarities = vectors.keep(vectors.terms < width).times(
                    term_user_matrix
                )
                similarities.T[find_list_matches(user_chunk["movie_ids"], movies)] = 0
                thresholds = (
                    movies["similarity"].fill_null(0).to_numpy().round(RANK_DECIMALS)
                )
                threshold_user_ids = (
                    movies["user_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
                )
                flat_idx = np.flatnonzero(
                    similarities > np.maximum(thresholds - TIE_MARGIN, 0)[:, None]
                )
                (movie_idx, user_idx), scores = (
                    np.divmod(flat_idx, len(user_chunk)),
                    similarities.ravel()[flat_idx],
                )
                rounded = scores.round(RANK_DECIMALS)
                eligible_idx = np.flatnonzero(
                    (rounded > thresholds[movie_idx])
                    | (rounded == thresholds[movie_idx])
                    & (user_ids[user_idx] < threshold_user_ids[movie_idx])
                )
                top_idx = eligible_idx[
                    top_k_per_row(movie_idx[eligible_idx], rounded[eligible_idx], size)[
                        0
                    ]
                ]
                columns = [
                    movies["movie_id"].take(movie_idx[top_idx]),
                    user_ids[user_idx[top_idx]],
                    scores[top_idx],
                ]
                candidates.append(pa.table(columns, schema=_MATCH_ARROW_SCHEMA))
    return stacked(candidates)
