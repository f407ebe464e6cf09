"""Tests for cold-start question pools: contents, sampling uniformity and determinism."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import concat, lit

from reelrank.operators.cold_start import QuestionPoolSettings, build_question_pools
from reelrank.operators.eligibility import Eligibility
from tests.support import assert_same_rows

_N_NEW_USERS = 1500


@pytest.fixture(scope="module")
def newcomers(spark):
    return spark.range(_N_NEW_USERS).select(
        concat(lit("newcomer"), "id").alias("profile")
    )


def assert_uniform(counts, probability: float) -> None:
    stddev = math.sqrt(_N_NEW_USERS * probability * (1 - probability))
    assert (abs(counts - _N_NEW_USERS * probability) < 5 * stddev).all()


@pytest.mark.background("odd", "cold_start_pool")
def test_pools_contain_unrated_eligible_movies_with_matching_tokens(odd, odd_data):
    pools_pdf = odd.frame("cold_start_pool")
    popular_pdf = odd.expected("popular_per_token").to_pandas()
    saved_ratings_pdf = odd_data.saved_ratings.toPandas()
    profiles = {
        *saved_ratings_pdf.profile,
        *odd.expected("open_session_profiles")["profile"].to_pylist(),
    }
    assert set(pools_pdf.profile) == profiles - {"seen all"}
    assert not pools_pdf.duplicated(["profile", "movie_id"]).any()
    assert pools_pdf.merge(saved_ratings_pdf).empty
    assert set(pools_pdf.movie_id) <= set(
        odd.expected("eligible_movies")["movie_id"].to_pylist()
    )
    assert len(pools_pdf.merge(popular_pdf)) == pools_pdf.token.count()
    assert pools_pdf.groupby(["profile", "token"]).size().max() == 5
    assert (
        pools_pdf.groupby("profile").pool_position.rank() == pools_pdf.pool_position
    ).all()


@pytest.mark.background("cramped", "cold_start_pool")
def test_pools_are_independent_of_partitioning(odd, cramped):
    assert_same_rows(cramped.table("cold_start_pool"), odd.table("cold_start_pool"))


def test_samples_have_requested_size_and_are_uniform(odd, odd_data, newcomers):
    settings = QuestionPoolSettings(n_tokens=1, list_length=12, per_token=3, n_extra=4)
    pools_pdf = build_question_pools(
        newcomers, odd_data.saved_ratings, odd_data.store, settings
    ).toPandas()
    token_samples_pdf = pools_pdf[pools_pdf.token.notna()]
    extra_samples_pdf = pools_pdf[pools_pdf.token.isna()]
    assert (len(token_samples_pdf), len(extra_samples_pdf)) == (
        3 * _N_NEW_USERS,
        4 * _N_NEW_USERS,
    )
    assert_uniform(token_samples_pdf.movie_id.value_counts(), 3 / 12)
    n_eligible = odd.expected("eligible_movies").num_rows
    extra_only_counts = extra_samples_pdf[
        ~extra_samples_pdf.movie_id.isin(token_samples_pdf.movie_id)
    ].movie_id.value_counts()
    assert len(extra_only_counts) == n_eligible - 12
    assert_uniform(extra_only_counts, 4 / (n_eligible - 3))
    assert_uniform(token_samples_pdf.pool_position.value_counts(), 3 / 7)


def test_pools_are_empty_without_eligible_movies(odd_data, newcomers):
    settings = QuestionPoolSettings(eligibility=Eligibility(min_year=3000))
    assert build_question_pools(
        newcomers, odd_data.saved_ratings, odd_data.store, settings
    ).isEmpty()


@pytest.mark.background("odd", "question_cards")
def test_question_cards_match_first_entries_of_each_session_pool(odd):
    cards_pdf = odd.frame("question_cards")
    pools_pdf = odd.frame("cold_start_pool")
    in_session = pools_pdf.profile.isin(
        odd.expected("open_session_profiles")["profile"].to_pylist()
    )
    expected_pdf = pools_pdf[in_session & (pools_pdf.pool_position <= 20)].merge(
        odd.expected("movie_cards").to_pandas()
    )
    assert (
        len(cards_pdf.drop(columns="overview").merge(expected_pdf))
        == len(expected_pdf)
        == len(cards_pdf)
    )
    assert max(cards_pdf.overview.dropna(), key=len) == "🎬" * 600 + "..."
