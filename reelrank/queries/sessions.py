"""Rating session queries: onboarding questions, answer parsing and the resulting recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.operators.answers import (
    ONBOARD,
    REFINE,
    accepted_ratings,
    classify_session_answers,
    normalize_profile_name,
    question_response_stats,
    session_profiles,
    upsert_ratings,
)
from reelrank.operators.cards import CardStyle, with_cards, with_details
from reelrank.operators.cold_start import QuestionPoolSettings, build_question_pools
from reelrank.operators.eligibility import Eligibility
from reelrank.operators.joins import lookup_join
from reelrank.operators.recommender import Recommender
from reelrank.operators.refinement import Refinement
from reelrank.plans.dataset import Dataset
from reelrank.plans.replay import replay_sessions
from reelrank.plans.sessions import (
    OnboardingState,
    apply_feedback,
    continue_sessions,
    run_lenient_sessions,
    run_strict_sessions,
)
from reelrank.sources.scratch import stage
from reelrank.sources.versions import save_table


def open_session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entered name to a saved or new profile, with its initial rating count."""
    dataset = Dataset(spark, data_dir)
    return session_profiles(dataset.session_answers, dataset.saved_ratings)


def parse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each answer as a rating, skip, reject or quit, or as ignored if its session had already ended."""
    return Dataset(spark, data_dir).answers


def upsert_saved_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert onboarding answers into the saved ratings, keeping the latest value, then write and return the result."""
    dataset = Dataset(spark, data_dir)
    return save_table(
        upsert_ratings(
            dataset.saved_ratings, accepted_ratings(dataset.answers, ONBOARD)
        ),
        dataset.output(),
    )


def onboarding_question_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate movies as onboarding questions by response rate (rated versus skipped) and rating spread."""
    dataset = Dataset(spark, data_dir)
    return question_response_stats(dataset.answers, dataset.movies)


def cold_start_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a diverse, randomly ordered pool of up to 60 popular unrated movies for each saved or new profile."""
    dataset = Dataset(spark, data_dir)
    profile_names = dataset.saved_ratings.select("profile").union(
        _session_names(dataset)
    )
    return build_question_pools(profile_names, dataset.saved_ratings, dataset.store)


def question_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session profile's first 20 questions as display cards for the rating screen."""
    dataset = Dataset(spark, data_dir)
    eligible_movies = with_details(
        Eligibility().select(dataset.store.movies), dataset.links, dataset.details
    )
    settings = QuestionPoolSettings(max_questions=20)
    pools, cards = dataset.together(
        lambda: stage(
            build_question_pools(
                _session_names(dataset), dataset.saved_ratings, dataset.store, settings
            )
        ),
        lambda: stage(with_cards(eligible_movies, CardStyle(overview_length=600))),
    )
    return lookup_join(pools, cards, "movie_id").select(
        "profile",
        "pool_position",
        "movie_id",
        "display_title",
        "year_text",
        "overview",
        "poster_url",
        "page_url",
    )


def refine_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each saved profile's initial recommendations with its feedback, and save the feedback with its ratings."""
    dataset = Dataset(spark, data_dir)
    return apply_feedback(
        _refine_saved_profiles(dataset), dataset.saved_ratings, dataset.output()
    )


def refinement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how feedback changes each saved profile's mean rating, taste vector and recommendations."""
    return _refine_saved_profiles(Dataset(spark, data_dir)).impact()


def onboard_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sessions end to end: upsert onboarding answers, reject profiles with under 10 ratings, refine and save."""
    dataset = Dataset(spark, data_dir)
    return run_strict_sessions(*_session_inputs(dataset), dataset.output())


def two_phase_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lenient sessions (no minimum rating count): apply feedback on 30 movies, then return a top 10 for display."""
    dataset = Dataset(spark, data_dir)
    return run_lenient_sessions(*_session_inputs(dataset), dataset.output())


def run_folder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lenient sessions on a profile directory; return outcomes, final recommendations and saved rating counts."""
    dataset = Dataset(spark, data_dir)
    input_dirs = dataset.together(
        dataset.written_model, dataset.written_store, dataset.written_profiles
    )
    return continue_sessions(
        spark, *input_dirs, dataset.session_answers, dataset.output()
    )


def replay_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate what each user would see and answer as a new user. Write a per-stage report to a separate table."""
    dataset = Dataset(spark, data_dir)
    replay = replay_sessions(
        spark,
        *dataset.together(dataset.written_model, dataset.written_store),
        dataset.ratings,
    )
    save_table(replay.report(), dataset.output("report"))
    return replay.shown


def _session_inputs(dataset: Dataset) -> tuple[Recommender, OnboardingState]:
    return tuple(
        dataset.together(
            lambda: dataset.recommender,
            lambda: OnboardingState.of(dataset.saved_ratings, dataset.session_answers),
        )
    )


def _session_names(dataset: Dataset) -> DataFrame:
    return dataset.session_answers.select(
        normalize_profile_name("profile").alias("profile")
    )


def _refine_saved_profiles(dataset: Dataset) -> Refinement:
    (recommender, tastes), classified_answers = dataset.together(
        dataset.serving_inputs,
        lambda: classify_session_answers(
            dataset.session_answers.where(col("phase") == REFINE), 0
        ),
    )
    return Refinement.run(recommender, tastes, accepted_ratings(classified_answers))
