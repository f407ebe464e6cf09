"""Exact and approximate matching, held against scoring every pair."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.functions.sparse import SparseRows, top_k_per_row
from reelrank.operators.block_ranking import BlockRanker
from reelrank.operators.matching import MovieIndex, Queries
from reelrank.operators.posting_cells import ProbeSettings
from reelrank.operators.postings import PostingIndex


class MatchingScenario:
    """Random queries and movies with zero vectors, equal vectors, tied scores and queries that exclude all."""

    def __init__(
        self, seed: int, n_queries: int, n_movies: int, n_terms: int, gain: float
    ):
        rng = np.random.default_rng(seed)
        self.gain = gain
        self.queries, self.movies = (
            self._unit_rows(rng, n, n_terms) for n in (n_queries, n_movies)
        )
        self.prior = rng.integers(0, 6, n_movies) / 2
        self.offset = rng.integers(0, 3, n_queries) / 1.0
        self.votes = rng.integers(0, 3, n_movies)
        self.excluded = rng.random((n_queries, n_movies)) < rng.choice(
            [0.0, 0.2, 0.9, 1.0], (n_queries, 1)
        )

    @staticmethod
    def _unit_rows(rng: np.random.Generator, n_rows: int, n_terms: int) -> np.ndarray:
        counts = rng.integers(1, 3, (n_rows, n_terms)) * (
            rng.random((n_rows, n_terms)) < 1 / np.arange(2, n_terms + 2)
        )
        return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)

    def query_table(self) -> pa.Table:
        keys = pa.table({"key": np.arange(len(self.queries)), "offset": self.offset})
        return SparseRows.from_dense(self.queries).append_to(keys)

    def movie_table(self) -> pa.Table:
        votes = pa.array(self.votes, mask=self.votes == 0)
        movies = pa.table(
            {
                "movie_id": np.arange(len(self.movies)),
                "votes": votes,
                "prior": self.prior,
            }
        )
        return SparseRows.from_dense(self.movies).append_to(movies)

    def all_pairs(self) -> pd.DataFrame:
        key, movie = np.nonzero(~self.excluded)
        score = (
            self.offset[key]
            + self.prior[movie]
            + self.gain * (self.queries @ self.movies.T)[key, movie]
        )
        pairs = pd.DataFrame(
            {
                "key": key,
                "movie_id": movie,
                "score": score.round(9),
                "votes": self.votes[movie],
            }
        )
        pairs = pairs.sort_values(
            ["key", "score", "votes", "movie_id"], ascending=[True, False, False, True]
        )
        return pairs.assign(rank=pairs.groupby("key").cumcount() + 1)

    def rank_in_one_task(self, ranker: BlockRanker) -> pd.DataFrame:
        excluded = pa.array(
            [np.flatnonzero(row) for row in self.excluded], pa.list_(pa.int64())
        )
        return ranker(
            self.query_table().append_column("excluded", excluded), self.movie_table()
        ).to_pandas()

    def solve(
        self, spark, k: int, kind=MovieIndex, both_ways: bool = False, **settings
    ) -> pd.DataFrame:
        excluded = spark.createDataFrame(
            pa.table(list(np.nonzero(self.excluded)), ["key", "movie_id"])
        )
        vectors = spark.createDataFrame(self.query_table())
        queries = Queries(
            "key", vectors, len(self.queries), excluded, k, both_ways=both_ways
        )
        index = kind(
            spark.createDataFrame(self.movie_table()), self.gain, ["votes"], **settings
        )
        lists, self.effort = index.best(queries).toPandas(), index.effort.value
        return lists

    def by_similarity(self) -> MatchingScenario:
        self.prior[:], self.votes[:], self.gain = 0, 0, 1.0
        return self


def to_sorted_entries(lists: pd.DataFrame) -> list[tuple]:
    return sorted(
        lists.reindex(columns=["key", "rank", "movie_id"]).itertuples(
            index=False, name=None
        )
    )


def compute_tie_aware_precision(
    lists: pd.DataFrame, exact: pd.DataFrame, key: str, score: str
) -> float:
    return (
        lists[score] >= lists[key].map(exact.groupby(key)[score].min()) - 1e-9
    ).mean()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.floats(-1e6, 1e6) | st.just(1.0))),
    st.integers(0, 4),
)
def test_best_per_row(pairs, k):
    rows = np.array([row for row, _ in pairs], dtype=int)
    scores = np.array([score for _, score in pairs])
    by_score = sorted(range(len(pairs)), key=lambda index: -scores[index])
    expected = [
        index
        for row in range(6)
        for index in [index for index in by_score if rows[index] == row][:k]
    ]
    assert list(top_k_per_row(rows, scores, k)[0]) == expected


def test_a_long_vector_that_is_repeated_very_often_needs_little_memory():
    dense = np.random.default_rng(0).random((3, 2_000)) * [[1], [0], [1]]
    vectors = SparseRows.from_dense(dense)
    positions = np.arange(9_000) % 3
    tracemalloc.start()
    sums = vectors.sum_by(positions, np.ones(9_000), positions, dense.shape)
    dots = vectors.dot_rows(positions, dense, positions)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(sums, 3_000 * dense)
    np.testing.assert_allclose(dots, (dense**2).sum(axis=1)[positions])
    assert peak < 50e6


@settings(deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(1, 60),
    st.integers(1, 90),
    st.sampled_from([1.2, 0, -0.7]),
)
def test_a_task_ranks_its_block_exactly(seed, n_queries, n_movies, n_terms, gain):
    problem = MatchingScenario(seed, n_queries, n_movies, n_terms, gain)
    lists = problem.rank_in_one_task(BlockRanker("key", 5, gain, ("votes",)))
    assert to_sorted_entries(lists) == to_sorted_entries(
        problem.all_pairs().query("rank <= 5")
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 900),
    st.integers(1, 300),
    st.sampled_from([3, 0, -0.7]),
    st.booleans(),
)
def test_stopping_early_in_later_strips_keeps_lists_exact(
    seed, n_movies, n_terms, gain, both_ways
):
    problem = MatchingScenario(seed, 20, n_movies, n_terms, gain)
    lists = problem.rank_in_one_task(
        BlockRanker("key", 2, gain, ("votes",), both_ways, first_strip=1)
    )
    assert to_sorted_entries(lists.dropna(subset="rank")) == to_sorted_entries(
        problem.all_pairs().query("rank <= 2")
    )
    if both_ways:
        closest = lists.assign(rank=lists.similarity_rank).dropna(subset="rank")
        assert to_sorted_entries(closest) == to_sorted_entries(
            problem.by_similarity().all_pairs().query("rank <= 2")
        )


@pytest.mark.parametrize("prior_spread", [0, 0.3])
def test_tastes_of_many_terms_score_few_movies_of_a_block(prior_spread):
    problem = MatchingScenario(0, 30, 12_000, 1_000, 1.2)
    rng = np.random.default_rng(0)
    problem.prior, problem.excluded[:] = rng.normal(0, prior_spread, 12_000), False
    problem.movies *= np.log(np.arange(2, 1_002)) ** 2
    problem.movies /= np.maximum(
        np.linalg.norm(problem.movies, axis=1, keepdims=True), 1e-9
    )
    problem.queries = problem.movies[rng.integers(0, 12_000, (30, 12))].sum(axis=1)
    problem.queries /= np.linalg.norm(problem.queries, axis=1, keepdims=True)
    ranker = BlockRanker("key", 10, 1.2, ("votes",))
    assert to_sorted_entries(problem.rank_in_one_task(ranker)) == to_sorted_entries(
        problem.all_pairs().query("rank <= 10")
    )
    n_postings = (problem.queries > 0).sum(axis=0) @ (problem.movies > 0).sum(axis=0)
    assert (
        ranker.effort["pairs"] < 0.2 * problem.excluded.size
        and ranker.effort["postings"] < 0.2 * n_postings
    )


@pytest.mark.parametrize("gain", [0.8, -0.8])
def test_skipping_blocks_keeps_lists_exact(cramped_spark, gain):
    problem = MatchingScenario(1, 90, 70, 30, gain)
    assert to_sorted_entries(problem.solve(cramped_spark, 6)) == to_sorted_entries(
        problem.all_pairs().query("rank <= 6")
    )


def test_blocks_of_other_terms_are_skipped_even_without_a_prior(cramped_spark):
    problem = MatchingScenario(3, 60, 120, 10, 1.0)
    rng = np.random.default_rng(3)
    problem.prior[:], problem.excluded[:] = 0, False
    for vectors in (problem.queries, problem.movies):
        vectors[:] = np.eye(10)[rng.integers(0, 10, len(vectors))] + 0.05 * rng.random(
            vectors.shape
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    problem.queries[:20] = 0
    assert to_sorted_entries(problem.solve(cramped_spark, 3)) == to_sorted_entries(
        problem.all_pairs().query("rank <= 3")
    )
    # There are ten blocks, and every query has a first.
    assert problem.effort["visits"] < (1 + 3) * len(problem.queries)


def test_one_pass_over_many_blocks_ranks_both_ways(cramped_spark):
    problem = MatchingScenario(4, 50, 70, 30, 0.8)
    lists = problem.solve(cramped_spark, 6, both_ways=True)
    assert to_sorted_entries(lists.dropna(subset="rank")) == to_sorted_entries(
        problem.all_pairs().query("rank <= 6")
    )
    closest = lists.assign(rank=lists.similarity_rank).dropna(subset="rank")
    assert to_sorted_entries(closest) == to_sorted_entries(
        problem.by_similarity().all_pairs().query("rank <= 6")
    )


def test_later_waves_visit_only_the_blocks_whose_priors_can_reach_a_list(cramped_spark):
    problem = MatchingScenario(6, 40, 600, 30, 0.8)
    problem.prior, problem.excluded[4:] = (
        np.random.default_rng(6).normal(0, 0.4, 600),
        False,
    )
    problem.excluded[:4] = problem.prior > np.median(problem.prior)
    assert to_sorted_entries(problem.solve(cramped_spark, 3)) == to_sorted_entries(
        problem.all_pairs().query("rank <= 3")
    )
    assert problem.effort["visits"] < 0.4 * 50 * len(problem.queries)


@pytest.mark.parametrize("prior_scale", [0, 0.2])
def test_the_postings_join_is_exact(cramped_spark, prior_scale):
    problem = MatchingScenario(7, 80, 400, 40, 1.0)
    problem.prior *= prior_scale
    assert to_sorted_entries(
        problem.solve(cramped_spark, 2, PostingIndex)
    ) == to_sorted_entries(problem.all_pairs().query("rank <= 2"))


def test_probed_lists_are_full_truly_scored_mostly_right_and_alike_anywhere(
    spark, cramped_spark
):
    problem = MatchingScenario(2, 80, 500, 25, 1.0)
    lists = problem.solve(spark, 6, PostingIndex, probing=ProbeSettings())
    assert to_sorted_entries(lists) == to_sorted_entries(
        problem.solve(cramped_spark, 6, PostingIndex, probing=ProbeSettings())
    )
    pairs = problem.all_pairs()
    exact = pairs.query("rank <= 6")
    assert [entry[:2] for entry in to_sorted_entries(lists)] == [
        entry[:2] for entry in to_sorted_entries(exact)
    ]
    both = lists.merge(pairs, "left", on=["key", "movie_id"], validate="one_to_one")
    np.testing.assert_allclose(both.score_x, both.score_y, atol=1e-9)
    assert compute_tie_aware_precision(lists, exact, "key", "score") > 0.9


def test_a_late_movie_that_only_mixes_common_terms_is_found(spark):
    problem = MatchingScenario(0, 1, 61, 2, 1.0).by_similarity()
    problem.excluded[:], problem.movies[:] = False, np.eye(2)[np.arange(61) % 2]
    problem.movies[60] = problem.queries[0] = np.sqrt(0.5)
    assert to_sorted_entries(
        problem.solve(spark, 1, PostingIndex, probing=ProbeSettings())
    ) == [(0, 1, 60)]


@pytest.mark.parametrize("prior_spread", [0, 0.3])
def test_probing_finds_the_best_of_200_000_movies_among_few_of_them(
    spark, prior_spread
):
    problem = MatchingScenario(5, 60, 200_000, 150, 1.0).by_similarity()
    problem.prior, problem.excluded[:] = (
        np.random.default_rng(5).normal(0, prior_spread, 200_000),
        False,
    )
    lists = problem.solve(spark, 15, PostingIndex, probing=ProbeSettings())
    scores = (
        problem.offset[:, None] + problem.prior + problem.queries @ problem.movies.T
    )
    is_good = lists.score >= np.partition(scores, -15)[lists.key, -15] - 1e-9
    assert len(lists) == 60 * 15 and is_good.mean() > 0.9
    assert problem.effort["pairs"] < 0.04 * scores.size
