"""Test features, taste vectors and filters on six synthetic movies with hand-computable expected values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit

from reelrank.functions.ratings import display_rating
from reelrank.functions.text import genre_words, tag_words
from reelrank.operators.design import Raters
from reelrank.operators.eligibility import Eligibility
from reelrank.operators.interactions import filter_active_votes, filter_trainable
from reelrank.operators.search import search_catalog
from reelrank.operators.tastes import Profiles, Tastes
from reelrank.operators.text_features import VocabularySettings, token_weights
from reelrank.plans.feature_store import Tallies, write_store
from reelrank.sources.tables import SourceTables
from tests.odd_tables import write_tables
from tests.support import to_sorted_rows

_RATINGS = {
    1: {1: 5, 2: 3, 3: 4, 4: 1, 5: 2},
    2: dict.fromkeys(range(1, 6), 4),
    3: {1: 2, 99: 5},
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = {
        "movies": [
            (1, "Toy Tale (1995)", "Animation|Comedy"),
            (2, "Space, The (2010) ", "Sci-Fi|Action"),
            (3, "Émilie (2001)", "Comedy|Romance"),
            (4, "Untitled", "(no genres listed)"),
            (5, 'Old "Show" (1985)', "Action"),
            (6, "Series (2007-)", None),
        ],
        "movie_tags": [
            (1, 1, "Puppets!"),
            (1, 1, "puppets"),
            (1, 2, "time-travel"),
            (1, 3, "Café"),
            (1, 4, None),
        ],
        "ratings": [
            (user, movie, rating, 0)
            for user, rated in _RATINGS.items()
            for movie, rating in rated.items()
        ],
    }
    return SourceTables(spark, write_tables(tmp_path_factory.mktemp("six"), rows))


@pytest.fixture(scope="module")
def store(tables, tmp_path_factory):
    return write_store(
        Tallies.of(tables),
        str(tmp_path_factory.mktemp("store")),
        VocabularySettings(min_df=1),
    )


def test_numeric_features_impute_missing_ratings_and_years(store):
    movies = store.movies.orderBy("movie_id").toPandas()
    assert list(movies.n_ratings) == [3, 2, 2, 2, 2, 0]
    assert list(movies.mean_rating) == pytest.approx([11 / 3, 3.5, 4.0, 2.5, 3.0, 3.5])
    assert list(movies.year_norm) == pytest.approx([0.4, 1.0, 0.64, 0.5, 0.0, 0.5])


def test_vectors_use_smoothed_idf_over_all_movies(store):
    tokens = [
        token for _, token in to_sorted_rows(store.text.vocabulary, "term_id", "token")
    ]
    assert (
        tokens
        == "action animation caf comedy fi puppets romance sci time travel".split()
    )
    rare_idf = math.log(7 / 2) + 1
    common_idf = math.log(7 / 3) + 1
    norm = math.hypot(rare_idf, common_idf, 2 * rare_idf)
    movie_weights = token_weights(
        store.text.vectors, "movie_id", store.text.vocabulary
    ).where("movie_id = 1")
    expected = {
        "animation": rare_idf / norm,
        "comedy": common_idf / norm,
        "puppets": 2 * rare_idf / norm,
    }
    assert dict(to_sorted_rows(movie_weights, "token", "weight")) == pytest.approx(
        expected
    )


def test_vocabulary_limit_ranks_by_total_count_then_token(tables, tmp_path):
    store = write_store(
        Tallies.of(tables), str(tmp_path), VocabularySettings(max_features=4, min_df=1)
    )
    assert to_sorted_rows(store.text.vocabulary, "token") == [
        ("action",),
        ("animation",),
        ("comedy",),
        ("puppets",),
    ]


def test_training_taste_vector_requires_five_ratings_and_a_liked_movie(tables, store):
    design = Raters.of(filter_trainable(tables.ratings, tables.movies)).design(store)
    assert design.count() == 11
    similarities = to_sorted_rows(
        design.where("user_movie_sim > 0"), "user_id", "movie_id", "user_movie_sim"
    )
    assert similarities == [
        (1, 1, pytest.approx(9.107797)),
        (1, 3, pytest.approx(5.639848)),
    ]


def test_serving_falls_back_to_raw_ratings_and_separates_user_mean_from_baseline(
    tables, store
):
    tastes = Tastes.of(
        Profiles.of(tables.ratings, tables.movies, "user_id"), store.text
    )
    assert to_sorted_rows(
        tastes.profiles.stats.where("user_id = 3"), "user_mean", "baseline"
    ) == [(3.5, 2.0)]
    taste = tastes.vectors.where("user_id = 3").first()
    movie = store.text.vectors.where("movie_id = 1").first()
    assert (taste.terms, taste.weights) == (movie.terms, pytest.approx(movie.weights))


@pytest.mark.parametrize(("minimum", "n_rows"), [(0, 12), (2, 11), (3, 0)])
def test_movies_are_counted_after_users_are_filtered(tables, minimum, n_rows):
    assert filter_active_votes(tables.ratings, minimum, minimum).count() == n_rows


@pytest.mark.parametrize(
    ("floors", "n_movies"),
    [((1990, 3), 1), ((1990, None), 3), ((None, 1), 5), ((None, None), 6)],
)
def test_eligibility_thresholds_can_be_disabled(store, floors, n_movies):
    assert Eligibility(*floors).select(store.movies).count() == n_movies


def test_genres_strip_accents_and_tags_drop_non_ascii_letters(spark):
    text = lit("Mélodrame|Sci-ﬁ|Ｗａｒ x")
    words = spark.range(1).select(genre_words(text), tag_words(text)).first()
    assert tuple(words) == (["melodrame", "sci", "fi", "war"], ["lodrame", "sci"])


def test_display_rating_clamps_and_keeps_null(spark):
    rating_cols = [
        display_rating(lit(value).cast("double")) for value in (None, -3.0, 3.125, 9.0)
    ]
    assert tuple(spark.range(1).select(rating_cols).first()) == (None, 1.0, 3.13, 5.0)


def test_genre_words_strips_marks_with_nonzero_combining_class_and_splits_on_others(
    spark,
):
    # The virama joins two consonants and has a nonzero Unicode combining class; the vowel sign after them has class 0.
    words = (
        spark.range(1)
        .select(genre_words(lit("M\u00e9lo|\u0915\u094d\u0937\u093f\u0924\u091c")))
        .first()[0]
    )
    assert words == ["melo", "\u0915\u0937", "\u0924\u091c"]


def test_search_handles_very_long_title(spark):
    movies = spark.range(1).selectExpr(
        "id AS movie_id", "repeat('la ', 20000) || '(1999)' AS title"
    )
    searches = spark.range(1).select(
        col("id").alias("search_id"), lit(r"^(\w|\s)+\(1999\)").alias("search_text")
    )
    assert to_sorted_rows(
        search_catalog(searches, movies), "search_id", "movie_id", "year"
    ) == [(0, 0, 1999)]


def test_search_returns_all_results_when_query_count_exceeds_page_size(spark):
    movies = spark.range(1_200).selectExpr("id AS movie_id", "'Part ' || id AS title")
    searches = spark.range(1_200).selectExpr(
        "id AS search_id", "'PART ' || id || '$' AS search_text"
    )
    assert to_sorted_rows(
        search_catalog(searches, movies), "search_id", "movie_id"
    ) == [(n, n) for n in range(1_200)]
