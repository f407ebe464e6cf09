"""A single feedback round: recommend, collect ratings of the movies shown, and recommend again with the same model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit

from reelrank.operators.joins import lookup_join
from reelrank.operators.recommender import LIST_LENGTH, Recommender
from reelrank.operators.revision import rerank_within_bounds
from reelrank.operators.tastes import Profiles, Tastes, taste_cosines
from reelrank.sources.scratch import stage

# Number of extra candidates fetched beyond the initial list, so that a small taste change needs no new search.
RESERVE_SIZE = 20

_RATING_KEY = ["profile", "movie_id"]
_LIST_COLUMNS = ["profile", "rank", "movie_id", "pred_rating"]


@dataclass(frozen=True)
class Refinement:
    """Result of a feedback round: the lists ``shown``, their ``feedback``, and its profiles' ``renewed`` lists.

    ``before`` holds the original tastes of all profiles, and ``after`` the updated tastes of those with feedback.
    ``ranked_again`` is the subset of updated profiles that required a second search.
    """

    before: Tastes
    shown: DataFrame
    feedback: DataFrame
    after: Tastes
    ranked_again: Profiles
    renewed: DataFrame
    n_final: int

    @classmethod
    def run(
        cls,
        recommender: Recommender,
        tastes: Tastes,
        new_ratings: DataFrame,
        n_shown: int = LIST_LENGTH,
        n_final: int = LIST_LENGTH,
        reserve: int = RESERVE_SIZE,
    ) -> Refinement:
        """Run a feedback round. Only ``new_ratings`` of movies on a profile's initial list count as feedback.

        For a large catalog, the first search fetches ``reserve`` extra candidates for profiles with new ratings. A second
        search runs only where reranking those is not provably exact. Results do not depend on ``reserve``.
        """
        if n_shown < n_final:
            raise ValueError(
                "The first list must be at least as long as the final one."
            )

        def recommend_for(subset: Tastes, n: int) -> DataFrame:
            return recommender.recommend(subset, n).select(_LIST_COLUMNS)

        if use_reserves := reserve > 0 and recommender.profits_from_reserves:
            tastes = tastes.staged()
            raters = stage(new_ratings.select("profile").distinct())
            reserves = stage(recommend_for(tastes.among(raters), n_shown + reserve))
            non_rater_lists = stage(
                recommend_for(tastes.among(raters, "anti"), n_shown)
            )
            shown = reserves.where(col("rank") <= n_shown).union(non_rater_lists)
        else:
            shown = stage(recommend_for(tastes, n_shown))
        feedback = stage(
            new_ratings.select(*_RATING_KEY, "rating").join(shown, _RATING_KEY)
        )
        changed_profiles = feedback.select("profile").distinct()
        existing_ratings = lookup_join(
            tastes.profiles.ratings, changed_profiles, "profile", "semi", reused=True
        )
        added_ratings = feedback.select(
            *_RATING_KEY, "rating", lit(True).alias("known")
        )
        after = Tastes(
            Profiles.of_marked(existing_ratings.unionByName(added_ratings)),
            tastes.movies,
        )
        if not use_reserves:
            return cls(
                tastes,
                shown,
                feedback,
                after,
                after.profiles,
                recommend_for(after, n_final),
                n_final,
            )
        reranked = stage(
            rerank_within_bounds(
                recommender, reserves, n_shown + reserve, tastes, after, n_final
            )
        )
        pending = after.among(reranked.where("rank = 1"), "anti")
        return cls(
            tastes,
            shown,
            feedback,
            after,
            pending.profiles,
            reranked.union(recommend_for(pending, n_final)),
            n_final,
        )

    def applied_to(self, ratings: DataFrame) -> DataFrame:
        """Append the feedback to the ratings that produced the initial recommendations."""
        return _append_feedback(ratings, self.feedback)

    def feedback_counts(self) -> DataFrame:
        """Return the number of added ratings, ``n_feedback``, for each profile with feedback."""
        return self._feedback_summary().select("profile", "n_feedback")

    def final_lists(self) -> DataFrame:
        """Return each profile's final list with ``n_feedback``. Profiles without feedback keep their initial ranking."""
        counts = self.feedback_counts()
        unchanged = self.shown.where(col("rank") <= self.n_final).join(
            counts, "profile", "anti"
        )
        return unchanged.withColumn("n_feedback", lit(0)).unionByName(
            self.renewed.join(counts, "profile")
        )

    def impact(self) -> DataFrame:
        """Measure the change in mean rating, taste vector and recommendations for each profile with feedback."""
        was_shown = isnotnull("shown_rank")
        turnover = (
            self.renewed.join(
                self.shown.select(*_RATING_KEY, col("rank").alias("shown_rank")),
                _RATING_KEY,
                "left",
            )
            .groupBy("profile")
            .agg(
                count_if(was_shown).cast("int").alias("n_kept"),
                count_if(~was_shown).cast("int").alias("n_new"),
            )
        )
        return (
            self._feedback_summary()
            .join(
                self.before.profiles.stats.select(
                    "profile", col("user_mean").alias("mean_before")
                ),
                "profile",
            )
            .join(
                self.after.profiles.stats.select(
                    "profile", col("user_mean").alias("mean_after")
                ),
                "profile",
            )
            .join(taste_cosines(self.before, self.after), "profile", "left")
            .join(turnover, "profile", "left")
            .fillna(0, ["taste_cosine", "n_kept", "n_new"])
        )

    def _feedback_summary(self) -> DataFrame:
        return self.feedback.groupBy("profile").agg(
            count("*").cast("int").alias("n_feedback"),
            avg(F.abs(col("rating") - col("pred_rating"))).alias("feedback_mae"),
        )


def _append_feedback(ratings: DataFrame, feedback: DataFrame) -> DataFrame:
    """Union ratings with feedback. Only unrated movies are shown, so no deduplication is needed."""
    return ratings.select(*_RATING_KEY, "rating").union(
        feedback.select(*_RATING_KEY, "rating")
    )
