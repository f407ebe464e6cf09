"""Classify user-entered answers, detect the end of onboarding sessions, and upsert the resulting ratings."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    isnull,
    lit,
    lower,
    max_by,
    nullif,
    translate,
    try_divide,
    when,
)

from reelrank.functions.ratings import MAX_STARS, MIN_STARS
from reelrank.functions.text import matches, trim_whitespace
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.tastes import MIN_PROFILE_RATINGS
from reelrank.sources.scratch import stage

# The session phases, the fallback for blank profile names, and the answer that quits onboarding.
ONBOARD, REFINE = "onboard", "refine"
DEFAULT_PROFILE = "default"
QUIT_ANSWER = "q"

RATINGS_TO_COLLECT = 20

_RATING_KEY = ["profile", "movie_id"]
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?"


def normalize_profile_name(raw_name: Column | str) -> Column:
    """Trim a profile name, falling back to ``DEFAULT_PROFILE`` if it is null or blank."""
    return coalesce(nullif(trim_whitespace(raw_name), lit("")), lit(DEFAULT_PROFILE))


def requested_profiles(names: DataFrame) -> DataFrame:
    """Return the distinct normalized names in the ``profile`` column."""
    return names.select(normalize_profile_name("profile").alias("profile")).distinct()


def classify_session_answers(
    answers: DataFrame, ratings_to_collect: int = RATINGS_TO_COLLECT
) -> DataFrame:
    """Return one row per answer with its ``status`` and, if accepted, its ``rating``.

    Answers are classified as 'accepted', 'skipped', 'rejected' or 'quit'. A profile's onboarding answers, ordered
    by ID, form a session that ends on a quit or once ``ratings_to_collect`` distinct movies are rated. Later
    onboarding answers are marked 'ignored'.
    """
    classified = classify_answers(answers)
    deduplicated = classified.distinct()
    is_after_session_end = col("phase") == ONBOARD
    if ratings_to_collect > 0:
        deduplicated = lookup_join(
            deduplicated,
            stage(_find_session_ends(classified, ratings_to_collect)),
            "profile",
            "left",
            like=classified,
        )
        is_after_session_end &= col("answer_id") > col("last_id")
    status = when(is_after_session_end, "ignored").otherwise(col("status"))
    rating = when(status == "accepted", col("rating"))
    return deduplicated.select(
        "answer_id",
        "profile",
        "phase",
        "movie_id",
        status.alias("status"),
        rating.alias("rating"),
    )


def classify_answers(answers: DataFrame) -> DataFrame:
    """Derive each answer's ``profile``, ``status`` and ``rating`` without applying the session cutoff."""
    text = col("text")
    parsed_rating = when(matches(text, _DECIMAL_NUMBER), text.try_cast("double"))
    status = (
        when(isnull(text) | (text == ""), "skipped")
        .when(col("rating").between(MIN_STARS, MAX_STARS), "accepted")
        .when((text == QUIT_ANSWER) & (col("phase") == ONBOARD), "quit")
        .otherwise("rejected")
    )
    return (
        answers.withColumn(
            "text", translate(lower(trim_whitespace("answer")), ",", ".")
        )
        .withColumns(
            {"profile": normalize_profile_name("profile"), "rating": parsed_rating}
        )
        .select(
            "answer_id",
            "profile",
            "phase",
            "movie_id",
            status.alias("status"),
            "rating",
        )
    )


def _find_session_ends(answers: DataFrame, ratings_to_collect: int) -> DataFrame:
    """Return the last answer ID of each finished session. Uses aggregations so skewed profiles stay distributed."""
    onboarding = answers.where(col("phase") == ONBOARD)
    first_ratings = (
        onboarding.where(col("status") == "accepted")
        .groupBy(_RATING_KEY)
        .agg(F.min("answer_id").alias("answer_id"))
    )
    ranked = top_k_per_group(
        first_ratings, "profile", ["answer_id"], ratings_to_collect
    )
    completions = ranked.where(col("rank") == ratings_to_collect).select(
        "profile", "answer_id"
    )
    quits = onboarding.where(col("status") == "quit").select("profile", "answer_id")
    return (
        completions.union(quits)
        .groupBy("profile")
        .agg(F.min("answer_id").alias("last_id"))
    )


def until_session_end(ratings_to_collect: int, answers: list[dict]) -> list[dict]:
    """Truncate a batch of one profile's onboarding answers at the session end, as in ``classify_session_answers``.

    Later answers are collapsed into one 'ignored' row, and ``n_answers`` is the number of answers a row represents.
    The function can be applied incrementally by adding more answers to the result and truncating again.
    """
    session_answers, rated_movie_ids = [], set()
    for answer in sorted(
        (answer for answer in answers if answer["status"] != "ignored"),
        key=itemgetter("answer_id"),
    ):
        if len(rated_movie_ids) >= ratings_to_collect or (
            session_answers and session_answers[-1]["status"] == "quit"
        ):
            break
        session_answers.append(answer)
        if answer["status"] == "accepted":
            rated_movie_ids.add(answer["movie_id"])
    n_ignored = sum(answer["n_answers"] for answer in answers) - len(session_answers)
    return [*session_answers, {"status": "ignored", "n_answers": n_ignored}]


def accepted_ratings(classified: DataFrame, phase: str | None = None) -> DataFrame:
    """Return the latest accepted rating for each profile and movie, optionally restricted to one ``phase``."""
    accepted = classified.where(col("status") == "accepted")
    if phase is not None:
        accepted = accepted.where(col("phase") == phase)
    return accepted.groupBy(_RATING_KEY).agg(
        max_by("rating", "answer_id").alias("rating")
    )


def upsert_ratings(saved: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the ``saved`` ratings and record each row's ``outcome``. Rows are never deleted."""
    before, after = col("before"), col("after")
    outcome = (
        when(isnull(before), "inserted")
        .when(after != before, "updated")
        .otherwise("unchanged")
    )
    return (
        saved.select(*_RATING_KEY, col("rating").alias("before"))
        .join(
            updates.select(*_RATING_KEY, col("rating").alias("after")),
            _RATING_KEY,
            "full",
        )
        .select(
            *_RATING_KEY,
            coalesce(after, before).alias("rating"),
            outcome.alias("outcome"),
        )
    )


def session_profiles(answers: DataFrame, saved: DataFrame) -> DataFrame:
    """Return each normalized profile in ``answers`` with its saved rating count and answer count."""
    n_answers = countDistinct("answer_id").alias("n_answers")
    answer_counts = answers.groupBy(
        normalize_profile_name("profile").alias("profile")
    ).agg(n_answers)
    n_saved = coalesce("count", lit(0)).cast("int")
    return answer_counts.join(
        saved.groupBy("profile").count(), "profile", "left"
    ).select(
        "profile", n_saved.alias("n_saved"), (n_saved == 0).alias("is_new"), "n_answers"
    )


def session_progress(
    classified: DataFrame,
    saved: DataFrame,
    ratings_to_collect: int = RATINGS_TO_COLLECT,
    min_ratings: int = MIN_PROFILE_RATINGS,
) -> DataFrame:
    """Summarize each profile's onboarding progress and whether it has enough ratings for recommendations.

    ``classified`` holds the output of ``until_session_end`` for each profile.
    """
    events = classified.select(*_RATING_KEY, "status", "n_answers").union(
        saved.select(*_RATING_KEY, lit("saved"), lit(0))
    )
    status = col("status")
    per_movie = events.groupBy(_RATING_KEY).agg(
        F.sum("n_answers").alias("n_answers"),
        bool_or(status == "accepted").alias("is_new"),
        bool_or(status.isin("accepted", "saved")).alias("is_rated"),
        F.sum(when(status == "ignored", col("n_answers")).otherwise(0)).alias(
            "n_ignored"
        ),
        *_status_counts("skipped", "rejected", "quit"),
    )
    n_new = count_if("is_new")
    n_total = count_if("is_rated")
    state = (
        when(F.sum("n_quit") > 0, "quit")
        .when(n_new >= ratings_to_collect, "complete")
        .otherwise("open")
    )
    progress = per_movie.groupBy("profile").agg(
        state.alias("session_state"),
        n_new.cast("int").alias("n_new"),
        *(
            F.sum(name).alias(name)
            for name in ("n_skipped", "n_rejected", "n_ignored", "n_answers")
        ),
        n_total.cast("int").alias("n_total"),
        (n_total >= min_ratings).alias("enough"),
    )
    return progress.where(col("n_answers") > 0).drop("n_answers")


def question_response_stats(classified: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute onboarding statistics per movie: status counts, answer rate, and the mean and range of the ratings."""
    onboarding = classified.where(
        (col("phase") == ONBOARD) & (col("status") != "ignored")
    )
    n_accepted_or_skipped = count_if(col("status").isin("accepted", "skipped"))
    stats = onboarding.groupBy("movie_id").agg(
        *_status_counts("accepted", "skipped", "rejected", "quit"),
        try_divide(count("rating"), n_accepted_or_skipped).alias("answer_rate"),
        avg("rating").alias("mean_answer"),
        (F.max("rating") - F.min("rating")).alias("answer_range"),
    )
    stats_with_titles = stats.join(
        movies.select("movie_id", "title"), "movie_id", "left"
    )
    return stats_with_titles.select("movie_id", "title", *stats.columns[1:])


def _status_counts(*statuses: str) -> list[Column]:
    return [
        count_if(col("status") == status).alias(f"n_{status}") for status in statuses
    ]
