"""Tests that validate iterative and approximate statistics against their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, when

from reelrank.functions.sparse import SparseRows
from reelrank.operators.segments import segment_users
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ratings(odd):
    return pd.read_parquet(f"{odd.folder}/ratings.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


@pytest.mark.background("odd", "interaction_core")
def test_k_core_matches_iterative_filtering(odd, ratings):
    n_iterations = 0
    while True:
        user_counts, movie_counts = (
            ratings.groupby(key).rated_at.transform("size")
            for key in ("user_id", "movie_id")
        )
        meets_min_counts = (user_counts >= 5) & (movie_counts >= 5)
        if meets_min_counts.all():
            break
        ratings, n_iterations = ratings[meets_min_counts], n_iterations + 1
    assert n_iterations > 4
    assert_same_rows(
        odd.table("interaction_core"),
        pa.Table.from_pandas(ratings, preserve_index=False),
    )


@pytest.mark.parametrize(("n_tastes", "n_segments"), [(0, 0), (3, 3), (8, 8)])
def test_creates_one_segment_per_distinct_preference_vector_up_to_limit(
    spark, n_tastes, n_segments
):
    # The data is skewed: most users share the first preference vector.
    term = when(col("id") < n_tastes, col("id")).otherwise(0).cast("int")
    preferences_df = spark.range(50 * n_tastes).select(
        col("id").alias("user_id"), array(term), lit([1.0])
    )
    segments = segment_users(
        preferences_df.toDF("user_id", "terms", "weights"), 50 * n_tastes, 8
    )
    assert segments.members.where("sq_distance > 1e-9").isEmpty()
    assert segments.centres.count() == n_segments


def test_segments_are_independent_of_partitioning_and_size_limits(spark, cramped_spark):
    vectors = SparseRows.from_dense(
        np.random.default_rng(0).random((1_200, 2))
    ).append_to(pa.table({"user_id": np.arange(1_200)}))
    partitioned_dfs = (
        session.createDataFrame(vectors).repartition(n_partitions)
        for session, n_partitions in ((spark, 2), (cramped_spark, 5))
    )
    assert_same_rows(*(segment_users(df, 1_200, 2).members for df in partitioned_dfs))


def test_approx_activity_quantiles_are_within_rank_bounds(odd, ratings):
    quantiles_pdf = odd.frame("approx_activity_quantiles")
    assert len(quantiles_pdf) == 12
    for row in quantiles_pdf.itertuples():
        counts = ratings[f"{row.subject}_id"].value_counts()
        assert row.n_values == len(counts)
        assert (
            sum(counts < row.row_count)
            <= len(counts) * row.pct / 100
            <= sum(counts <= row.row_count) + 1
        )
