"""Recommendation queries for profiles and users, item-to-item similarity, and recommendation explanations."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from reelrank.functions.ratings import display_rating
from reelrank.operators.cards import with_cards, with_details
from reelrank.operators.eligibility import Eligibility, release_year
from reelrank.operators.interactions import filter_trainable
from reelrank.operators.joins import lookup_join
from reelrank.operators.list_reports import (
    exposure,
    ranking_agreement,
    score_breakdown,
    strongest_reasons,
)
from reelrank.operators.movie_features import FeatureStore, with_links
from reelrank.operators.neighbours import neighbours, rater_agreement
from reelrank.operators.posting_cells import ProbeSettings
from reelrank.operators.recommender import Recommender, rank_by_taste_similarity
from reelrank.operators.search import search_catalog
from reelrank.operators.tastes import MIN_PROFILE_RATINGS, Profiles, Tastes
from reelrank.plans.dataset import Dataset
from reelrank.plans.ingest import ingest_profile_files
from reelrank.plans.reports import StoreReports
from reelrank.plans.serving import compare_floors, serve_names, write_lists
from reelrank.plans.workflow import Workflow
from reelrank.sources.scratch import stage

_REPORT_COLUMNS = {
    "subject": "string",
    "rank": "int",
    "movie_id": "bigint",
    "label": "string",
    "score": "double",
    "other_rank": "int",
    "other_score": "double",
}


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved profile's top 10 unseen movies by predicted rating, filtered by year and popularity."""
    dataset = Dataset(spark, data_dir)
    store, model, tastes = dataset.together(
        lambda: dataset.store, lambda: dataset.model, lambda: dataset.tastes
    )
    recommender = Recommender(
        replace(store, movies=with_links(store.movies, dataset.links)), model
    )
    recs = write_lists(recommender, tastes, dataset.output()).lists
    return recs.select(
        "profile",
        "rank",
        "movie_id",
        "title",
        "year",
        "n_ratings",
        "tmdb_id",
        "pred_rating",
    )


def recommend_from_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 movies per valid JSON profile file with at least 10 ratings, without importing the files."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output()
    recommender, ratings = dataset.together(
        lambda: dataset.recommender,
        lambda: ingest_profile_files(dataset.profile_files, output_dir),
    )
    profiles = Profiles.of(ratings, dataset.movies).with_at_least(MIN_PROFILE_RATINGS)
    recs = write_lists(recommender, Tastes.of(profiles, dataset.text), output_dir).lists
    return recs.select("profile", "rank", "movie_id", "title", "pred_rating")


def serve_named_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each session's named profile from persisted inputs, or report why it has no recommendations."""
    dataset = Dataset(spark, data_dir)
    input_dirs = dataset.together(
        dataset.written_model, dataset.written_store, dataset.written_profiles
    )
    return serve_names(spark, *input_dirs, dataset.session_answers)


def floor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendations for session profiles with the year and popularity thresholds each on and off."""
    dataset = Dataset(spark, data_dir)
    input_dirs = dataset.together(
        dataset.written_model, dataset.written_store, dataset.written_profiles
    )
    return compare_floors(spark, *input_dirs, dataset.session_answers)


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display-ready recommendations, filtering on external release date and breaking ties on external votes."""
    dataset = Dataset(spark, data_dir)
    cards, model, tastes = dataset.together(
        lambda: stage(
            with_cards(
                Eligibility().select(
                    with_details(dataset.movie_numbers, dataset.links, dataset.details)
                )
            )
        ),
        lambda: dataset.model,
        lambda: dataset.tastes,
    )
    recs = Recommender(
        FeatureStore(cards.drop("overview", "title"), dataset.text), model
    ).recommend(tastes)
    return lookup_join(
        stage(recs.select("profile", "rank", "movie_id", "pred_rating")),
        cards,
        "movie_id",
    ).select(
        "profile",
        "rank",
        "movie_id",
        "pred_rating",
        display_rating(col("pred_rating")).alias("display_rating"),
        release_year(cards).alias("release_year"),
        "display_title",
        "overview",
        "poster_url",
        "page_url",
    )


def recommend_all_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 movies for every user with at least 10 ratings."""
    return _recommend_for_all_users(Dataset(spark, data_dir), None)


def approx_recommend_all_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate top 10 per user by probing the most promising posting cells. Predictions are exact."""
    return _recommend_for_all_users(Dataset(spark, data_dir), ProbeSettings())


def top_movies_for_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved profile's top 20 unseen eligible movies by taste similarity, without using a model."""
    dataset = Dataset(spark, data_dir)
    recs = rank_by_taste_similarity(
        *dataset.together(lambda: dataset.tastes, lambda: dataset.store), detailed=True
    )
    return recs.select(
        "profile", "rank", "movie_id", "title", "year", "n_ratings", "sim_to_profile"
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 15 nearest neighbours by genres and tags, among movies with at least 100 ratings."""
    similar = neighbours(Dataset(spark, data_dir).store)
    return similar.select(
        "movie_id",
        "rank",
        "similar_id",
        "title",
        "year",
        "n_ratings",
        "mean_rating",
        "similarity",
    )


def similar_to_searched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 popular movies most similar to the top hit of each title search."""
    dataset = Dataset(spark, data_dir)
    store, hits = dataset.together(
        lambda: dataset.store,
        lambda: search_catalog(dataset.title_searches, dataset.movies, 1),
    )
    hits = stage(hits.select("search_id", "movie_id"))
    entries = collect_list(struct("rank", "similar_id", "title", "similarity")).alias(
        "entries"
    )
    similar = stage(
        neighbours(store, of=hits.select("movie_id").distinct())
        .groupBy("movie_id")
        .agg(entries)
    )
    return lookup_join(hits, similar, "movie_id").select(
        "search_id", "movie_id", inline("entries")
    )


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours for catalogs too large for all-pairs comparison. Similarities are exact."""
    similar = neighbours(Dataset(spark, data_dir).store, probing=ProbeSettings())
    return similar.select("movie_id", "rank", "similar_id", "similarity")


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether users who like a movie also like each of its 15 nearest neighbours."""
    dataset = Dataset(spark, data_dir)
    similar, ratings = dataset.together(
        lambda: stage(
            neighbours(dataset.store).select(
                "movie_id", "rank", "similar_id", "similarity"
            )
        ),
        lambda: filter_trainable(dataset.current_ratings, dataset.movies),
    )
    return rater_agreement(similar, ratings)


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between each profile's top 200 movies by taste similarity and by predicted rating."""
    return ranking_agreement(*Dataset(spark, data_dir).serving_inputs())


def stored_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all five reports on a persisted feature store and model, for searches, their hits and session profiles."""
    dataset = Dataset(spark, data_dir)
    model_dir, store_dir = dataset.together(
        dataset.written_model,
        lambda: dataset.written_store(Workflow.vocabulary, linked=True),
    )
    reports = StoreReports(spark, store_dir)
    saved_ratings = dataset.saved_ratings
    hits, tastes = dataset.together(
        lambda: stage(reports.search(dataset.title_searches)),
        lambda: reports.tastes_of(saved_ratings, dataset.session_answers),
    )
    report_dfs = dataset.together(
        lambda: _to_report_schema("search", hits, subject="search_id"),
        lambda: _to_report_schema(
            "neighbours",
            reports.neighbours(hits).lists,
            subject="movie_id",
            movie_id="similar_id",
            score="similarity",
        ),
        lambda: _to_report_schema(
            "taste", reports.closest(tastes), score="sim_to_profile"
        ),
        lambda: _to_report_schema(
            "tokens",
            reports.tokens(tastes).withColumnsRenamed(
                {"list_position": "rank", "token": "title"}
            ),
            score="user_profile",
            other_score="global_importance",
        ),
        lambda: _to_report_schema(
            "comparison",
            reports.comparison(model_dir, tastes),
            rank="rank_profile",
            score="sim_to_profile",
            other_rank="rank_model",
            other_score="pred_rating",
        ),
    )
    return reduce(DataFrame.union, report_dfs)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each recommendation's score into text, numeric feature, profile mean and taste contributions."""
    recommender, tastes = Dataset(spark, data_dir).serving_inputs(reused=True)
    return score_breakdown(stage(recommender.recommend(tastes)), tastes, recommender)


def because_you_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liked movie that contributes most to each recommendation."""
    recommender, tastes = Dataset(spark, data_dir).serving_inputs()
    recs = stage(recommender.recommend(tastes).select("profile", "rank", "movie_id"))
    return strongest_reasons(recs, tastes.profiles, recommender.store)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each eligible movie is recommended by the model and by taste alone, including zero counts."""
    dataset = Dataset(spark, data_dir)
    recommender, tastes = dataset.serving_inputs()
    return exposure(
        Eligibility().select(dataset.store.movies), recommender.rank_both_ways(tastes)
    )


def _to_report_schema(name: str, rows: DataFrame, **column_map: str) -> DataFrame:
    """Conform a report to the shared schema. ``column_map`` maps target columns to differently named source columns."""
    column_map = (
        {column: column for column in _REPORT_COLUMNS}
        | {"subject": "profile", "label": "title"}
        | column_map
    )
    exprs = {
        column: col(source) if source in rows.columns else lit(None)
        for column, source in column_map.items()
    }
    typed_columns = (
        exprs[column].cast(sql_type).alias(column)
        for column, sql_type in _REPORT_COLUMNS.items()
    )
    return rows.select(lit(name).alias("report"), *typed_columns)


def _recommend_for_all_users(
    dataset: Dataset, probing: ProbeSettings | None
) -> DataFrame:
    def build_user_tastes() -> Tastes:
        user_profiles = Profiles.of(dataset.current_ratings, dataset.movies, "user_id")
        return Tastes.of(user_profiles.with_at_least(MIN_PROFILE_RATINGS), dataset.text)

    recommender, tastes = dataset.together(
        lambda: Recommender(dataset.store, dataset.model, probing=probing),
        build_user_tastes,
    )
    recs = write_lists(recommender, tastes, dataset.output()).lists
    return recs.select("user_id", "rank", "movie_id", "pred_rating")
