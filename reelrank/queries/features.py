"""Queries on the catalog and its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.cards import with_cards, with_details
from reelrank.operators.cold_start import popular_by_token
from reelrank.operators.eligibility import (
    Eligibility,
    release_year,
    with_popularity_rank,
)
from reelrank.operators.movie_features import (
    rating_totals,
    with_rating_stats,
    with_years,
)
from reelrank.operators.search import search_catalog
from reelrank.operators.text_features import (
    build_vocabulary,
    build_movie_corpus,
    tokenize_tags,
    tfidf_vectors,
    token_counts,
    token_weights,
)
from reelrank.plans.dataset import Dataset
from reelrank.plans.feature_store import build_store, load_store
from reelrank.sources.scratch import make_scratch_path, stage


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the feature store, then return its movie table with summary statistics for each vector."""
    folder = make_scratch_path(spark, "features")
    build_store(spark, data_dir, folder)
    numeric_cols = [
        "n_ratings",
        "mean_rating",
        "log1p_rating_count",
        "year",
        "year_norm",
        "n_terms",
        "weight_sum",
    ]
    return (
        load_store(spark, folder)
        .summary()
        .select("movie_id", "title", "genres", "tmdb_id", *numeric_cols)
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and mean, imputing the global mean for unrated movies."""
    data = Dataset(spark, data_dir)
    return with_rating_stats(
        data.movies.select("movie_id"), stage(rating_totals(data.ratings))
    )


def title_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year parsed from the end of each title, both raw and min-max scaled across the catalog."""
    return with_years(Dataset(spark, data_dir).movies).select(
        "movie_id", "year", "year_norm"
    )


def movie_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cleaned text document per movie from its genres and all its tags."""
    data = Dataset(spark, data_dir)
    return build_movie_corpus(data.movies, data.tags)


def movie_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token occurrences in each movie's genres and tags, excluding stop words."""
    data = Dataset(spark, data_dir)
    return token_counts(data.movies, tokenize_tags(data.tags), data.stop_words)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent tokens that occur in at least 5 movies, with their ids and IDF."""
    return build_vocabulary(
        movie_token_counts(spark, data_dir), Dataset(spark, data_dir).movies
    )


def movie_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token weights of each movie's L2-normalized TF-IDF vector."""
    data = Dataset(spark, data_dir)
    return token_weights(
        tfidf_vectors(data.token_counts, data.vocabulary), "movie_id", data.vocabulary
    )


def eligible_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies from 1990 or later with at least 50 ratings, ranked by popularity."""
    data = Dataset(spark, data_dir)
    eligible = Eligibility().select(
        with_years(data.movies).join(rating_totals(data.ratings), "movie_id")
    )
    return with_popularity_rank(
        eligible.select("movie_id", "title", "year", "n_ratings")
    )


def eligible_by_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eligible movies, using the external release date for the year and external votes as a tiebreaker."""
    data = Dataset(spark, data_dir)
    enriched = with_details(data.movies, data.links, data.details).join(
        rating_totals(data.ratings), "movie_id"
    )
    eligible = (
        Eligibility()
        .select(enriched)
        .withColumn("release_year", release_year(enriched))
    )
    return with_popularity_rank(
        eligible.select(
            "movie_id", "release_year", "n_ratings", "vote_count", "popularity"
        )
    )


def popular_per_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return question candidates: the 200 most-rated eligible movies for each top-8 token by document frequency."""
    return popular_by_token(Dataset(spark, data_dir).store)


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display card for each movie: title, year, short overview, poster URL and page URL."""
    data = Dataset(spark, data_dir)
    cards = with_cards(with_details(data.movies, data.links, data.details))
    return cards.select(
        "movie_id",
        "tmdb_id",
        "display_title",
        "year_text",
        "overview",
        "poster_url",
        "page_url",
    )


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 case-insensitive title matches for each search."""
    data = Dataset(spark, data_dir)
    return search_catalog(data.title_searches, data.movies)
