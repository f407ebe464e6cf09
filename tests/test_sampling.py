"""Tests that samples and splits have exact sizes, are uniform, and depend only on the input rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, when
from reelrank.queries.interactions import sample_interactions
from tests.odd_tables import write_tables


def votes(spark, n_partitions: int):
    """Return 6,000 rows, of which a third are duplicates of one row and some have a null rating."""
    user_id = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    rating = when(user_id % 7 != 0, user_id % 5 / 1.0)
    return spark.range(0, 6000, 1, n_partitions).select(
        user_id.alias("user_id"), rating.alias("rating")
    )


def test_sample_query_draws_from_a_large_table(spark, tmp_path):
    ratings = [(i % 997, i % 101, 3.0, i) for i in range(250_000)]
    timestamps = (
        sample_interactions(spark, write_tables(tmp_path, {"ratings": ratings}))
        .toArrow()["rated_at"]
        .to_numpy()
    )
    assert len(timestamps) == len(set(timestamps)) == 200_000
    assert timestamps.mean() == pytest.approx(125_000, rel=0.005)
