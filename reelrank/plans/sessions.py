"""End-to-end batch processing of rating sessions, from raw answers to saved profiles and final recommendations.

Sessions use separate input and output folders, so reruns are idempotent. The output contains every valid profile
and can be used as the next run's profile folder. Only ``sync_profiles`` updates files in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit, when

from reelrank.functions.ratings import display_rating
from reelrank.operators.answers import (
    ONBOARD,
    RATINGS_TO_COLLECT,
    REFINE,
    accepted_ratings,
    classify_session_answers,
    normalize_profile_name,
    requested_profiles,
    upsert_ratings,
)
from reelrank.operators.cold_start import QuestionPoolSettings, build_question_pools
from reelrank.operators.eligibility import Eligibility
from reelrank.operators.joins import lookup_join
from reelrank.operators.recommender import LIST_LENGTH, Recommender
from reelrank.operators.refinement import Refinement
from reelrank.operators.tastes import MIN_PROFILE_RATINGS, Profiles, Tastes
from reelrank.plans.feature_store import load_store
from reelrank.plans.serving import load_recommender
from reelrank.runtime import run_concurrently
from reelrank.sources.files import join_path
from reelrank.sources.profile_files import LoadedProfiles, ProfileFolder, file_name
from reelrank.sources.scratch import stage
from reelrank.sources.text_files import is_valid_file_name
from reelrank.sources.versions import save_table

log = logging.getLogger(__name__)

# Length of a lenient session's feedback list, as a multiple of the final list length.
LENIENT_EXTRA_ITEMS = 3
# Lenient sessions flag profiles with fewer ratings than this.
RECOMMENDED_MIN_RATINGS = 4


@dataclass(frozen=True)
class OnboardingState:
    """Session state after the onboarding phase.

    ``ratings`` holds all profiles' ratings with the onboarding answers upserted. ``sizes`` holds the rating count
    (``n_rated``) of each profile that submitted answers. ``offered`` holds the ratings for the refinement phase.
    ``names`` lists the profiles to save even if they have no ratings.
    """

    ratings: DataFrame
    sizes: DataFrame
    offered: DataFrame
    names: DataFrame

    @classmethod
    def of(
        cls,
        saved: DataFrame,
        answers: DataFrame,
        ratings_to_collect: int = RATINGS_TO_COLLECT,
    ) -> OnboardingState:
        """Classify raw ``answers`` and upsert the accepted ones into ``saved`` ratings. New profiles start empty."""
        classified = stage(classify_session_answers(answers, ratings_to_collect))
        ratings = stage(
            upsert_ratings(saved, accepted_ratings(classified, ONBOARD)).drop("outcome")
        )
        counts = ratings.groupBy("profile").agg(count("*").cast("int").alias("n_rated"))
        sizes = stage(
            classified.select("profile")
            .distinct()
            .join(counts, "profile", "left")
            .fillna(0, "n_rated")
        )
        return cls(
            ratings,
            sizes,
            accepted_ratings(classified, REFINE),
            sizes.select("profile"),
        )

    @classmethod
    def of_files(
        cls,
        files: LoadedProfiles,
        answers: DataFrame,
        ratings_to_collect: int = RATINGS_TO_COLLECT,
    ) -> OnboardingState:
        """Build the state from profile files. Profiles with invalid files are excluded so they aren't saved as new."""
        normalized = answers.withColumn("profile", normalize_profile_name("profile"))
        usable_answers = lookup_join(
            normalized, files.names.where("NOT valid"), "profile", "anti", reused=True
        )
        state = cls.of(files.ratings, usable_answers, ratings_to_collect)
        return replace(
            state, names=state.names.union(files.names.where("valid").select("profile"))
        )

    def refine(
        self, recommender: Recommender, min_ratings: int, n_shown: int, n_final: int
    ) -> Refinement:
        """Run the refinement phase for profiles that submitted answers and have at least ``min_ratings`` ratings."""
        store = recommender.store
        eligible_profiles = self.sizes.where(col("n_rated") >= min_ratings)
        tastes = Tastes.of(
            Profiles.of(self.ratings, store.movies).among(eligible_profiles), store.text
        )
        return Refinement.run(recommender, tastes, self.offered, n_shown, n_final)


def build_onboarding_questions(
    spark: SparkSession,
    store_folder: str,
    profile_folder: str,
    names: DataFrame,
    settings: QuestionPoolSettings = QuestionPoolSettings(),
) -> DataFrame:
    """Build a question pool of unrated movies from a saved store for each requested profile, existing or new."""
    requested = stage(requested_profiles(names))
    saved_ratings = ProfileFolder(spark, profile_folder).load_named(requested).ratings
    return build_question_pools(
        requested, saved_ratings, load_store(spark, store_folder), settings
    )


def sync_profiles(
    spark: SparkSession,
    profile_folder: str,
    answers: DataFrame,
    ratings_to_collect: int = RATINGS_TO_COLLECT,
) -> DataFrame:
    """Upsert onboarding answers into the corresponding profile files, in place. No other files are opened.

    Returns a ``status`` per profile: 'saved' (with ``n_answered`` ratings upserted), 'invalid' (the file is malformed
    and is left unchanged) or 'bad_name' (not a valid file name). The upsert is idempotent.
    """
    folder = ProfileFolder(spark, profile_folder)
    classified = stage(classify_session_answers(answers, ratings_to_collect))
    requested = stage(classified.select("profile").distinct())
    files = folder.load_named(requested)
    status = (
        when(~is_valid_file_name(file_name()), "bad_name")
        .when(~col("valid"), "invalid")
        .otherwise("saved")
    )
    profiles = stage(
        requested.join(files.names, "profile", "left").select(
            "profile", status.alias("status")
        )
    )
    to_save = profiles.where(col("status") == "saved").select("profile")
    updates = stage(
        lookup_join(
            accepted_ratings(classified, ONBOARD),
            to_save,
            "profile",
            "semi",
            like=classified,
        )
    )
    folder.save_files(upsert_ratings(files.ratings, updates), also=to_save)
    log.info(
        "Profiles of %s by status: %s",
        profile_folder,
        dict(profiles.groupBy("status").count().collect()),
    )
    counts = updates.groupBy("profile").agg(count("*").cast("int").alias("n_answered"))
    return profiles.join(counts, "profile", "left").fillna(0, "n_answered")


def onboard(
    spark: SparkSession,
    model_folder: str,
    store_folder: str,
    profile_folder: str,
    answers: DataFrame,
    output_folder: str,
    ratings_to_collect: int = RATINGS_TO_COLLECT,
    list_length: int = LIST_LENGTH,
    min_ratings: int = MIN_PROFILE_RATINGS,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Load saved inputs and call ``run_strict_sessions``. Set ``ratings_to_collect=0`` to start at the feedback step.

    Invalid profile files go to ``quarantine`` in the output folder, and their profiles are neither served nor saved.
    """
    state = OnboardingState.of_files(
        ProfileFolder(spark, profile_folder).load(output_folder),
        answers,
        ratings_to_collect,
    )
    recommender = load_recommender(spark, model_folder, store_folder, eligibility)
    return run_strict_sessions(
        recommender, state, output_folder, list_length, min_ratings
    )


def run_strict_sessions(
    recommender: Recommender,
    state: OnboardingState,
    output_folder: str,
    list_length: int = LIST_LENGTH,
    min_ratings: int = MIN_PROFILE_RATINGS,
) -> DataFrame:
    """Serve profiles that meet ``min_ratings``; write all profiles, the ``lists`` and the next session's ``pools``.

    Each profile gets its recommendations with status 'ok', or one rank-0 row with status 'too_few' or 'no_list'.
    """
    spark = state.ratings.sparkSession
    refinement = state.refine(recommender, min_ratings, list_length, list_length)
    ratings = refinement.applied_to(state.ratings)
    status = (
        when(col("n_rated") < min_ratings, "too_few")
        .when(isnull("rank"), "no_list")
        .otherwise("ok")
    )
    counts = state.sizes.join(refinement.feedback_counts(), "profile", "left")
    results = counts.join(
        refinement.final_lists().drop("n_feedback"), "profile", "left"
    ).select(
        "profile",
        coalesce("rank", lit(0)).alias("rank"),
        status.alias("status"),
        "movie_id",
        "pred_rating",
        (col("n_rated") + coalesce("n_feedback", lit(0))).alias("n_saved"),
    )

    def write_pools() -> None:
        settings = QuestionPoolSettings(eligibility=recommender.eligibility)
        pools = build_question_pools(state.sizes, ratings, recommender.store, settings)
        save_table(pools, join_path(output_folder, "pools"))

    return run_concurrently(
        spark,
        lambda: _save_results(results, ratings, output_folder, state.names),
        write_pools,
    )[0]


def run_lenient_sessions(
    recommender: Recommender,
    state: OnboardingState,
    output_folder: str,
    list_length: int = LIST_LENGTH,
    warn_below: int = RECOMMENDED_MIN_RATINGS,
) -> DataFrame:
    """Serve profiles with at least one rating, using a longer feedback list, and write all profiles.

    ``few_ratings`` is informational only: it flags profiles with fewer than ``warn_below`` ratings before feedback.
    """
    refinement = state.refine(
        recommender, 1, LENIENT_EXTRA_ITEMS * list_length, list_length
    )
    recommendations = (
        refinement.final_lists()
        .join(state.sizes, "profile")
        .select(
            "profile",
            "rank",
            "movie_id",
            "pred_rating",
            display_rating(col("pred_rating")).alias("display_rating"),
            "n_feedback",
            (col("n_rated") < warn_below).alias("few_ratings"),
        )
    )
    return _save_results(
        recommendations,
        refinement.applied_to(state.ratings),
        output_folder,
        state.names,
    )


def continue_sessions(
    spark: SparkSession,
    model_folder: str,
    store_folder: str,
    profile_folder: str,
    answers: DataFrame,
    output_folder: str,
    list_length: int = LIST_LENGTH,
    warn_below: int = RECOMMENDED_MIN_RATINGS,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Load saved inputs, call ``run_lenient_sessions`` and report on every profile that has a file or answers.

    ``outcome`` is 'invalid' (the file is quarantined), 'untouched', 'created' or 'resumed'. Each profile gets its
    recommendations or one rank-0 row, along with its saved rating counts before and after the run.
    """
    files, recommender = run_concurrently(
        spark,
        lambda: ProfileFolder(spark, profile_folder).load(output_folder),
        lambda: load_recommender(spark, model_folder, store_folder, eligibility),
    )
    state = OnboardingState.of_files(files, answers)
    recommendations = run_lenient_sessions(
        recommender, state, output_folder, list_length, warn_below
    )
    stats_before = files.ratings.groupBy("profile").agg(count("*").alias("n_before"))
    saved = ProfileFolder(spark, output_folder).ratings()
    stats_after = saved.groupBy("profile").agg(
        count("*").alias("n_after"), avg("rating").alias("mean_after")
    )

    profiles = files.names.join(state.sizes, "profile", "full")
    for df in (stats_before, stats_after, recommendations):
        profiles = profiles.join(df, "profile", "left")
    is_invalid = col("valid").eqNullSafe(False)
    unchanged_outcome = when(is_invalid, "invalid").when(isnull("n_rated"), "untouched")
    return profiles.fillna(0, ["rank", "n_before", "n_after"]).select(
        "profile",
        "rank",
        unchanged_outcome.when(isnull("valid"), "created")
        .otherwise("resumed")
        .alias("outcome"),
        "movie_id",
        "pred_rating",
        *(
            when(~is_invalid, col(name).cast("int")).alias(name)
            for name in ("n_before", "n_after")
        ),
        when(~is_invalid, col("mean_after")).alias("mean_after"),
    )


def apply_feedback(
    refinement: Refinement, saved_ratings: DataFrame, output_folder: str
) -> DataFrame:
    """Write a refinement's final ``lists``, and save all profiles with their feedback upserted."""
    return _save_results(
        refinement.final_lists(), refinement.applied_to(saved_ratings), output_folder
    )


def _save_results(
    lists: DataFrame,
    ratings: DataFrame,
    output_folder: str,
    names: DataFrame | None = None,
) -> DataFrame:
    spark = lists.sparkSession
    saved_lists, _ = run_concurrently(
        spark,
        lambda: save_table(lists, join_path(output_folder, "lists")),
        lambda: ProfileFolder(spark, output_folder).save(ratings, names),
    )
    return saved_lists
