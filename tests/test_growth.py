"""Scaling tests: work is at most linear in the ratings, taste vectors stay task-local, and movies are not copied per task."""

from __future__ import annotations

import time
import tracemalloc
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import lit

from reelrank.functions.sparse import SparseRows
from reelrank.operators import movie_rows, vectors
from reelrank.operators.audiences import find_nearest_users
from reelrank.operators.block_ranking import BlockRanker
from reelrank.operators.design import Raters
from reelrank.operators.interactions import filter_active, filter_trainable
from reelrank.operators.linear_model import (
    NUMBER_FEATURES,
    LinearModel,
    with_predictions,
)
from reelrank.operators.movie_features import FeatureStore
from reelrank.operators.movie_rows import MovieLookup
from reelrank.operators.posting_cells import ProbeSettings
from reelrank.operators.recommender import Recommender
from reelrank.operators.segments import segment_centroids
from reelrank.operators.tastes import Profiles, Tastes, compare_tastes_to_catalog
from reelrank.operators.text_features import TextFeatures
from reelrank.queries.catalogue import all_queries
from reelrank.queries.expected import stated_in_sql
from reelrank.runtime import (
    BLOCK_ENTRIES,
    BLOCK_MOVIES,
    BUCKET_ENTRIES,
    BUCKET_KEYS,
    BUCKET_ROWS,
    HOT_KEY_ROWS,
)
from reelrank.sources import scratch, shared_blocks
from tests.support import assert_same_rows

_N_USERS, _N_MOVIES, _N_TERMS = 120, 40, 60
_MONITORED_CONF_KEY = "reelrank.test.watched"


class SyntheticDataset:
    """Random users and movies in a session configured to force many buckets and blocks. User 0 is a hot key."""

    def __init__(self, spark):
        self.spark = session = create_monitored_session(
            spark, {BUCKET_KEYS: 10, BUCKET_ROWS: 50, HOT_KEY_ROWS: 25}
        )
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
        rng = np.random.default_rng(0)
        self.movies = rng.random((_N_MOVIES, _N_TERMS)) * (
            rng.random((_N_MOVIES, _N_TERMS)) < 0.15
        )
        self.movies[0] = rng.random(_N_TERMS)
        self.movies /= np.linalg.norm(self.movies, axis=1, keepdims=True)
        self.rated = rng.random((_N_USERS, _N_MOVIES)) < 0.2
        self.rated[0] = self.rated[:, :5] = True
        rating_matrix = np.where(
            self.rated, 1 + 4 * rng.random(self.rated.shape), np.nan
        )
        self.preferences = np.nan_to_num(
            rating_matrix - np.nanmean(rating_matrix, axis=1, keepdims=True)
        ).clip(0)
        self.tastes = self.preferences @ self.movies
        self.tastes /= np.linalg.norm(self.tastes, axis=1, keepdims=True)
        self.cosines = np.where(self.rated, -np.inf, self.tastes @ self.movies.T)

        ratings = pa.table(
            [*np.nonzero(self.rated), rating_matrix[self.rated]],
            ["user_id", "movie_id", "rating"],
        )
        self.ratings = session.createDataFrame(ratings)
        ids = pa.table({"movie_id": np.arange(_N_MOVIES)})
        vocabulary = session.range(_N_TERMS).selectExpr(
            "int(id) AS term_id", "string(id) AS token", "99 - id AS df"
        )
        self.text = TextFeatures(
            vocabulary,
            session.createDataFrame(SparseRows.from_dense(self.movies).append_to(ids)),
        )
        defaults = dict(
            title="",
            year=2000,
            n_ratings=100,
            mean_rating=3.0,
            log1p_rating_count=1.0,
            year_norm=0.5,
        )
        catalog = session.createDataFrame(ids).withColumns(
            {name: lit(value) for name, value in defaults.items()}
        )
        self.store = FeatureStore(catalog, self.text)
        self.model = LinearModel(
            np.append(np.zeros(_N_TERMS + len(NUMBER_FEATURES) - 1), 0.1), 0.0
        )
        self.served = Tastes.of(
            Profiles.of(self.ratings, catalog, "user_id"), self.text
        )


def create_monitored_session(spark, limits: dict):
    session = spark.newSession()
    session.conf.set(_MONITORED_CONF_KEY, True)
    for limit, value in ({BLOCK_MOVIES: 12} | limits).items():
        session.conf.set(limit.name, value)
    return session


@pytest.fixture(scope="module")
def world(spark):
    return SyntheticDataset(spark)


@pytest.fixture
def stored(monkeypatch):
    """Record staged tables, then assert that none holds taste vectors and movies are replicated to few buckets."""
    tables = []
    bucket_counts = [0]
    original_write = scratch.write_table
    original_apply = vectors.apply_to_buckets

    def spy_write_table(df, path):
        if df.sparkSession.conf.get(_MONITORED_CONF_KEY, None):
            tables.append(df)
        return original_write(df, path)

    def spy_apply_to_buckets(df, movies, n_buckets, *args):
        if df.sparkSession.conf.get(_MONITORED_CONF_KEY, None):
            bucket_counts.append(n_buckets)
        return original_apply(df, movies, n_buckets, *args)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    monkeypatch.setattr(vectors, "apply_to_buckets", spy_apply_to_buckets)
    yield tables
    for columns in (set(df.columns) for df in tables):
        assert not (columns & {"profile", "user_id"} and columns & {"terms", "term_id"})
    assert max(bucket_counts) <= 8


def get_top_k_entries(scores: np.ndarray, k: int) -> list[tuple]:
    order = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
    return [
        (row, position + 1, column)
        for (row, position), column in np.ndenumerate(order)
        if scores[row, column] > -np.inf
    ]


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_multi_block_recommendations_do_not_stage_taste_vectors(world, stored):
    recommendations = Recommender(world.store, world.model).recommend(world.served, 3)
    assert collect_sorted_tuples(
        recommendations, "user_id", "rank", "movie_id"
    ) == get_top_k_entries(world.cosines, 3)


def test_shared_movies_are_fetched_from_many_blocks_and_from_a_remote_store(
    spark, monkeypatch
):
    monkeypatch.setattr("reelrank.operators.movie_rows.PILE_BYTES", 4_000)
    fetch = (
        MovieLookup(
            spark.range(-500, 500).selectExpr(
                "id * 5000000000 AS movie_id", "id AS value"
            )
        )
        .shared()
        .fetch
    )
    values = [*range(-500, 500, 37), None, None]
    ids = pa.chunked_array(
        [[*(value * 5_000_000_000 for value in values[:-2]), 7, None]] * 2
    )
    assert fetch(ids)["value"].to_pylist() == values
    blocks = shared_blocks.share_blocks(spark.range(3).withColumn("block", lit(0)), 1)
    # Any file system other than LocalFileSystem is treated as remote.
    remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    resolve_path = shared_blocks.in_task_store
    monkeypatch.setattr(
        shared_blocks,
        "in_task_store",
        lambda path: (remote_fs, resolve_path(path)[1].lstrip("/")),
    )
    assert_same_rows(blocks.read(0), pa.table({"id": [0, 1, 2]}))


def test_approximate_recommendations_do_not_stage_taste_vectors(world, stored):
    recommendations = Recommender(
        world.store, world.model, probing=ProbeSettings()
    ).recommend(world.served, 3)
    actual = collect_sorted_tuples(recommendations, "user_id", "movie_id")
    exact = [entry[::2] for entry in get_top_k_entries(world.cosines, 3)]
    assert len(actual) == len(exact) and len(set(actual) & set(exact)) > 0.9 * len(
        exact
    )


def _stub_for_store(store, stub, original):
    return lambda df, actual_store: (stub if actual_store is store else original)(
        df, actual_store
    )


def test_nearest_users_are_exact_across_user_batches(world, stored):
    cosines = np.where(world.cosines > 1e-9, world.cosines, -np.inf).T
    nearest_user_id = int(cosines[5].argmax())
    cosines[5, nearest_user_id] = -np.inf
    rated = world.spark.createDataFrame(
        [(nearest_user_id, 5)], "user_id bigint, movie_id bigint"
    )
    nearest_users = find_nearest_users(world.text.vectors, world.served, rated, 4)
    assert collect_sorted_tuples(
        nearest_users, "movie_id", "rank", "user_id"
    ) == get_top_k_entries(cosines, 4)


@pytest.mark.parametrize("n_start", [3, 30])
def test_segments_initialized_from_a_sample_converge_on_all_users(world, n_start):
    tastes = Raters.of(world.ratings).centroids(world.text)
    segments = segment_centroids(tastes, _N_USERS, _N_TERMS, k=4, n_start=n_start)
    members = segments.members.toPandas().set_index("user_id").sort_index()
    centroids = pd.DataFrame(world.tastes).groupby(members.segment).mean().to_numpy()
    distances = ((world.tastes[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 4
        and (members.sq_distance <= distances.min(axis=1) + 1e-3).all()
    )
    np.testing.assert_allclose(
        members.sq_distance, distances[np.arange(_N_USERS), members.segment], atol=1e-9
    )
    np.testing.assert_allclose(
        [
            row[1]
            for row in collect_sorted_tuples(segments.centres, "segment", "centre")
        ],
        centroids,
        atol=1e-9,
    )


def test_only_top_tokens_of_taste_vectors_are_exploded(world, monkeypatch):
    def explode_with_count_check(explode, df, *columns):
        if df.sparkSession is world.spark:
            assert explode(df).count() <= 4 * _N_USERS
        return explode(df, *columns)

    monkeypatch.setattr(
        "reelrank.operators.tastes.vector_entries",
        partial(explode_with_count_check, vectors.vector_entries),
    )
    expected = {
        (user, str(term))
        for user, rank, top_term in get_top_k_entries(world.tastes, 2)
        for term in (top_term, rank - 1)
    }
    assert collect_sorted_tuples(
        compare_tastes_to_catalog(world.served, world.text.vocabulary, 2),
        "user_id",
        "token",
    ) == sorted(expected)


def test_predictions_do_not_shuffle_design_rows(world, cramped_spark, capsys):
    text = TextFeatures(
        world.text.vocabulary,
        cramped_spark.createDataFrame(world.text.vectors.toArrow()),
    )
    numeric_exprs = (f"0D AS {name}" for name in NUMBER_FEATURES)
    design = cramped_spark.range(_N_MOVIES + 1).selectExpr(
        "id AS movie_id", *numeric_exprs
    )
    scored = with_predictions(
        design, text, {"sum": LinearModel(np.ones_like(world.model.weights), 0.0)}
    )
    np.testing.assert_allclose(
        [row[1] for row in collect_sorted_tuples(scored, "movie_id", "sum")],
        [*world.movies.sum(axis=1), 0],
    )
    scored.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(("minimum", "n_kept"), [(2, 200), (3, 4)])
def test_activity_filter_joins_the_smaller_key_set(world, stored, minimum, n_kept):
    df = world.spark.createDataFrame(
        pa.table({"user_id": [*range(99), *range(100), 0, 0, None, None, None]})
    )
    assert filter_active(df, "user_id", minimum).count() == n_kept
    assert stored[-1].count() <= 2


@pytest.mark.parametrize(
    "name",
    [
        "recommendation_cards",
        "serve_named_profiles",
        "top_movies_for_profile",
        "recommendation_exposure",
        "two_phase_session",
        "refine_recommendations",
    ],
)
def test_queries_with_many_buckets_and_blocks_avoid_moving_vectors(
    spark, odd, stored, name
):
    result = all_queries()[name](
        create_monitored_session(spark, {BUCKET_KEYS: 8}), odd.folder
    ).toArrow()
    assert len(result)
    if name in stated_in_sql():
        assert_same_rows(result, odd.expected(name))


def test_block_entry_limit_splits_blocks_without_changing_rankings(spark):
    dataset = SyntheticDataset(spark)
    dataset.spark.conf.set(BLOCK_ENTRIES.name, 60)
    recommender = Recommender(dataset.store, dataset.model)
    blocks = [
        SparseRows.from_arrow(recommender.index._blocks.read(n))
        for n in range(recommender.index.n_blocks)
    ]
    assert sum(map(len, blocks)) == _N_MOVIES
    assert all(
        len(block) <= 12 and block.lengths.sum() - block.lengths.max() < 60
        for block in blocks
    )
    rankings = scratch.stage(recommender.rank_both_ways(dataset.served, 3))
    for rank_col in ("rank_model", "rank_profile"):
        assert collect_sorted_tuples(
            rankings, "user_id", rank_col, "movie_id"
        ) == get_top_k_entries(dataset.cosines, 3)


def test_bucket_lookups_respect_the_entry_limit(spark):
    session = create_monitored_session(spark, {BUCKET_ENTRIES: 1_000})
    interactions = session.range(200, numPartitions=1).selectExpr(
        "id % 50 AS user_id", "id AS movie_id"
    )
    movies = interactions.selectExpr(
        "movie_id", "sequence(1, 100) AS terms", "array_repeat(0.1D, 100) AS weights"
    )

    def count_rows_and_entries(bucket, fetched_movies):
        counts = bucket.group_by("user_id").aggregate([("movie_id", "count")])
        return counts.append_column(
            "n_entries",
            [[len(SparseRows.from_arrow(fetched_movies).terms)] * len(counts)],
        )

    schema = "user_id bigint, movie_id_count bigint, n_entries bigint"
    rows = (
        vectors.HotKeySplit("user_id", interactions, 9, None)
        .apply(MovieLookup(movies), count_rows_and_entries, schema)
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [(user, 4) for user in range(50)]
    assert max(row.n_entries for row in rows) <= 1_000


def test_pruned_movies_are_not_copied():
    n_movies, n_terms = 4_000, 400
    terms = np.tile(np.arange(n_terms), n_movies)
    weights = np.full(n_movies * n_terms, n_terms**-0.5)
    priors = pa.table(
        {"movie_id": np.arange(n_movies), "prior": -np.arange(n_movies, dtype=float)}
    )
    movies = SparseRows(np.full(n_movies, n_terms), terms, weights).append_to(priors)
    query = pa.table(
        {
            "id": [0],
            "offset": [0.0],
            "excluded": [[1]],
            "terms": [[0]],
            "weights": [[1.0]],
        }
    )
    tracemalloc.start()
    rankings = BlockRanker("id", 3, 1.0, first_strip=10)(query, movies)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rankings.sort_by("rank")["movie_id"].to_pylist() == [0, 2, 3]
    assert peak < 2 * movies.nbytes


@pytest.fixture
def vector_copies(monkeypatch):
    """Record each transfer of movie vectors: 'shared' (one copy for all tasks) or 'sent' (one copy per bucket)."""
    transfers = []

    def install_spy(module, name: str, mode: str, arg_index: int) -> None:
        original = getattr(module, name)

        def spy(*args):
            if (
                args[arg_index].sparkSession.conf.get(_MONITORED_CONF_KEY, None)
                and "terms" in args[arg_index].columns
            ):
                transfers.append(mode)
            return original(*args)

        monkeypatch.setattr(module, name, spy)

    install_spy(movie_rows, "share_blocks", "shared", 0)
    install_spy(vectors, "apply_to_buckets", "sent", 1)
    return transfers


@pytest.fixture
def without_broadcasts(spark):
    session = create_monitored_session(spark, {})
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_filtering_ratings_against_a_large_catalog_does_not_shuffle(
    without_broadcasts, capsys
):
    ratings = without_broadcasts.range(9).selectExpr(
        "4D AS rating", "nullif(id, 3) AS movie_id"
    )
    trainable = filter_trainable(
        ratings, without_broadcasts.range(0, 30, 3).toDF("movie_id"), reused=False
    )
    assert collect_sorted_tuples(trainable, "*") == [(4.0, 0), (4.0, 6)]
    trainable.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_serving_named_profiles_does_not_replicate_large_catalog_vectors(
    without_broadcasts, odd, vector_copies
):
    name = "serve_named_profiles"
    assert_same_rows(
        all_queries()[name](without_broadcasts, odd.folder).toArrow(),
        odd.expected(name),
    )
    assert vector_copies == ["shared"]


def test_block_upper_bounds_are_computed_from_stored_blocks_in_one_stage(world):
    index = Recommender(world.store, world.model).index
    context = world.spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "bounds")
    block_stats = index._shelves
    tracker = context.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", None)
    bounds = block_stats.highest_cosines(
        SparseRows.from_dense(world.tastes).append_to(pa.table({"id": range(_N_USERS)}))
    )
    for block in range(index.n_blocks):
        cosines = (
            world.tastes
            @ world.movies[index._blocks.read(block)["movie_id"].to_numpy()].T
        )
        assert (cosines.max(axis=1) <= bounds[:, block] + 1e-12).all()
    assert (
        sum(
            len(tracker.getJobInfo(job).stageIds)
            for job in tracker.getJobIdsForGroup("bounds")
        )
        <= 1
    )


def test_refinement_searches_and_verification_share_one_copy_of_the_vectors(
    spark, odd, vector_copies
):
    name = "refine_recommendations"
    assert_same_rows(
        all_queries()[name](create_monitored_session(spark, {}), odd.folder).toArrow(),
        odd.expected(name),
    )
    assert vector_copies == ["shared"]
