"""Onboarding backtest: simulate a full new-user session for each user, using their historical ratings as answers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from reelrank.functions.draws import DEFAULT_SEED
from reelrank.functions.ratings import clamp_rating
from reelrank.operators.answers import RATINGS_TO_COLLECT
from reelrank.operators.cold_start import QuestionPoolSettings, build_question_pools
from reelrank.operators.eligibility import Eligibility
from reelrank.operators.interactions import latest_ratings, row_counts
from reelrank.operators.recommender import LIST_LENGTH
from reelrank.operators.refinement import Refinement
from reelrank.operators.tastes import MIN_PROFILE_RATINGS
from reelrank.plans.serving import load_recommender
from reelrank.plans.sessions import LENIENT_EXTRA_ITEMS
from reelrank.runtime import run_concurrently
from reelrank.sources.scratch import stage

_PAIR = ["profile", "movie_id"]


@dataclass(frozen=True)
class Replay:
    """Backtest results: each movie ``shown`` per user and ``stage``, with the user's ``answer`` (null if skipped)."""

    shown: DataFrame

    def report(self) -> DataFrame:
        """Return the user count, answer rate and mean answer for each stage that at least one user reached."""
        return self.shown.groupBy("stage").agg(
            count_if(col("rank") == 1).alias("n_users"),
            (count("answer") / count("*")).alias("answered_share"),
            avg("answer").alias("mean_answer"),
        )


def replay_sessions(
    spark: SparkSession,
    model_folder: str,
    store_folder: str,
    ratings: DataFrame,
    n_questions: int = RATINGS_TO_COLLECT,
    list_length: int = LIST_LENGTH,
    seed: int = DEFAULT_SEED,
    eligibility: Eligibility = Eligibility(),
) -> Replay:
    """Simulate the 'question', 'feedback' and 'final' session stages for every user with enough ``ratings``.

    Each answer is the user's latest rating of the movie, clamped to the rating scale; unrated movies are skipped.
    Users who skip every question get no recommendations. These ratings leak into the store, so results are optimistic.
    """
    latest = latest_ratings(ratings).withColumns(
        {"profile": col("user_id"), "rating": clamp_rating(col("rating"))}
    )
    recommender, answers = run_concurrently(
        spark,
        lambda: load_recommender(spark, model_folder, store_folder, eligibility),
        lambda: stage(latest.select(*_PAIR, "rating")),
    )
    eligible_profiles = row_counts(answers, "profile").where(
        col("n_rows") >= MIN_PROFILE_RATINGS
    )
    settings = QuestionPoolSettings(
        max_questions=n_questions, eligibility=eligibility, seed=seed
    )
    pools = build_question_pools(
        eligible_profiles, answers.limit(0), recommender.store, settings
    )
    questions = stage(pools.select(*_PAIR, col("pool_position").alias("rank")))

    tastes = recommender.tastes_of(stage(questions.join(answers, _PAIR)))
    refinement = Refinement.run(
        recommender, tastes, answers, LENIENT_EXTRA_ITEMS * list_length, list_length
    )
    stages = {
        "question": questions.withColumn("pred_rating", lit(None).cast("double")),
        "feedback": refinement.shown,
        "final": refinement.final_lists().drop("n_feedback"),
    }
    shown = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", lit(name)) for name, df in stages.items()),
    )
    results = shown.join(answers, _PAIR, "left").withColumnsRenamed(
        {"profile": "user_id", "rating": "answer"}
    )
    return Replay(
        stage(
            results.select(
                "user_id", "stage", "movie_id", "rank", "answer", "pred_rating"
            )
        )
    )
