"""Streaming jobs for session answers.

Answers are ordered by ID rather than arrival time, so a late quit can invalidate accepted ratings. However, a late
answer can only make a session end earlier. Spark's state store therefore keeps each profile's answers up to the
session end and only a count of later ones. Each batch upserts the profiles whose sessions changed.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from reelrank.operators.answers import (
    ONBOARD,
    RATINGS_TO_COLLECT,
    accepted_ratings,
    classify_answers,
    session_progress,
    until_session_end,
    upsert_ratings,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.movie_rows import MovieLookup
from reelrank.operators.recommender import Recommender
from reelrank.operators.tastes import MIN_PROFILE_RATINGS, Profiles, Tastes
from reelrank.sources.scratch import stage
from reelrank.streaming.base import StreamJob
from reelrank.streaming.state import summarize_by_key
from reelrank.streaming.tables import UpsertTable


class _SessionJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved: DataFrame,
        ratings_to_collect: int = RATINGS_TO_COLLECT,
        min_ratings: int = MIN_PROFILE_RATINGS,
    ):
        super().__init__(spark, folder)
        self._saved = saved
        self._ratings_to_collect = ratings_to_collect
        self._min_ratings = min_ratings
        self.profiles = UpsertTable(spark, self.path("profiles"), ["profile"])

    def transform(self, stream: DataFrame) -> DataFrame:
        onboarding = stream.where(col("phase") == ONBOARD).dropDuplicates(["answer_id"])
        classified_answers = classify_answers(onboarding).withColumn(
            "n_answers", lit(1).cast("long")
        )
        return summarize_by_key(
            classified_answers,
            "profile",
            partial(until_session_end, self._ratings_to_collect),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        sessions = stage(batch.drop("before"))
        changed_profiles = sessions.select("profile")
        classified_answers = sessions.select("profile", inline("after"))
        saved = lookup_join(self._saved, changed_profiles, "profile", "semi")
        self.profiles.upsert(
            self._rows_of(changed_profiles, classified_answers, saved), batch_id
        )

    @abstractmethod
    def _rows_of(
        self,
        changed_profiles: DataFrame,
        classified_answers: DataFrame,
        saved: DataFrame,
    ) -> DataFrame:
        """Build the row to upsert for each changed profile from all its classified answers and saved ratings."""


class OnboardingProgressJob(_SessionJob):
    """Maintains one row per profile with its session status (open, quit or complete) and serving eligibility."""

    def _rows_of(
        self,
        changed_profiles: DataFrame,
        classified_answers: DataFrame,
        saved: DataFrame,
    ) -> DataFrame:
        return session_progress(
            classified_answers, saved, self._ratings_to_collect, self._min_ratings
        )

    def result(self) -> DataFrame:
        return self.profiles.read()


class RecommendationRefreshJob(_SessionJob):
    """Refreshes a profile's recommendations as its answers arrive. Each list is one row, so updates are atomic."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved: DataFrame,
        recommender: Recommender,
        **limits: int,
    ):
        super().__init__(spark, folder, saved, **limits)
        self._recommender = recommender
        self._vectors = MovieLookup(recommender.store.text.vectors).shared()

    def _rows_of(
        self,
        changed_profiles: DataFrame,
        classified_answers: DataFrame,
        saved: DataFrame,
    ) -> DataFrame:
        store = self._recommender.store
        new_ratings = stage(accepted_ratings(classified_answers))
        profiles = Profiles.of(stage(upsert_ratings(saved, new_ratings)), store.movies)
        eligible = profiles.with_at_least(self._min_ratings).among(
            new_ratings.select("profile").distinct()
        )
        entries = collect_list(struct("rank", "movie_id", "pred_rating")).alias(
            "entries"
        )
        recommendations = (
            self._recommender.recommend(Tastes(eligible, self._vectors))
            .groupBy("profile")
            .agg(entries)
        )
        # A profile that is no longer eligible gets null entries, which clears its previous recommendations.
        return changed_profiles.join(
            recommendations.join(
                profiles.stats.select("profile", "n_saved"), "profile"
            ),
            "profile",
            "left",
        )

    def result(self) -> DataFrame:
        return self.profiles.read().select("profile", inline("entries"), "n_saved")
