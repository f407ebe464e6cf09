"""Cold-start question pools: popular movies for a profile to rate before its preferences are known.

Each profile samples positions in ranked lists and then looks up the movies, so the cost per profile is independent
of catalog size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    inline,
    lit,
    row_number,
    struct,
    transform,
)

from reelrank.functions.draws import DEFAULT_SEED, distinct_positions, draw
from reelrank.operators.buckets import choose_num_buckets
from reelrank.operators.eligibility import (
    Eligibility,
    popularity_columns,
    popularity_order,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.movie_features import FeatureStore
from reelrank.operators.ranking import (
    top_k_overall,
    top_k_per_group,
    with_global_row_number,
)
from reelrank.operators.vectors import vector_entries
from reelrank.runtime import run_concurrently
from reelrank.sources.scratch import stage


@dataclass(frozen=True)
class QuestionPoolSettings:
    """Sampling settings for question pools.

    For each of the ``n_tokens`` tokens with the highest document frequency, ``per_token`` movies are sampled from
    its ``list_length`` most popular. Another ``n_extra`` are sampled from all other eligible movies.
    ``max_questions`` limits the size of the shuffled pool.
    """

    n_tokens: int = 8
    list_length: int = 200
    per_token: int = 5
    n_extra: int = 20
    max_questions: int | None = None
    eligibility: Eligibility = Eligibility()
    seed: int = DEFAULT_SEED


def popular_by_token(
    store: FeatureStore, settings: QuestionPoolSettings = QuestionPoolSettings()
) -> DataFrame:
    """Return the most popular eligible movies for each of the top tokens by document frequency, ranked from 1."""
    tokens = top_k_overall(
        store.text.vocabulary, [desc("df"), "token"], settings.n_tokens, "token_rank"
    )
    eligible = settings.eligibility.select(store.movies)
    popularity = popularity_columns(eligible)
    movie_terms = vector_entries(
        eligible.join(store.text.vectors, "movie_id"), "movie_id", *popularity
    )
    top_movies = top_k_per_group(
        movie_terms.join(broadcast(tokens), "term_id"),
        "token",
        popularity_order(eligible),
        settings.list_length,
    )
    return top_movies.select("token", "rank", "token_rank", "movie_id", *popularity)


def build_question_pools(
    profiles: DataFrame,
    rated: DataFrame,
    store: FeatureStore,
    settings: QuestionPoolSettings = QuestionPoolSettings(),
) -> DataFrame:
    """Build a randomly ordered question pool per profile, with the ``token`` each movie was sampled for.

    Duplicates and movies the profile has already ``rated`` are dropped without resampling.
    """
    # Treat all eligible movies as one extra list, numbered after the per-token lists.
    extra_list_id = settings.n_tokens + 1
    eligible_ids = settings.eligibility.select(store.movies).select("movie_id")
    profile_ids, by_token, eligible = run_concurrently(
        profiles.sparkSession,
        lambda: stage(profiles.select("profile").distinct()),
        lambda: stage(
            popular_by_token(store, settings).select(
                "token_rank", "rank", "movie_id", "token"
            )
        ),
        lambda: with_global_row_number(eligible_ids, ["movie_id"], "rank"),
    )
    lists = by_token.unionByName(
        eligible.withColumn("token_rank", lit(extra_list_id)), allowMissingColumns=True
    )
    lengths = {extra_list_id: 0, **dict(lists.groupBy("token_rank").count().collect())}

    # Oversample the extra list so that enough movies remain after removing those already sampled for a token.
    sample_sizes = dict.fromkeys(lengths, settings.per_token)
    sample_sizes[extra_list_id] = (
        settings.n_extra + settings.n_tokens * settings.per_token
    )
    ranks = concat(
        *(
            _sample_ranks(list_id, sample_sizes[list_id], length, settings.seed)
            for list_id, length in lengths.items()
        )
    )
    # Each profile explodes into about a hundred rows, which AQE cannot anticipate, so fix the partition count.
    profile_ids = profile_ids.repartition(
        choose_num_buckets(profiles.sparkSession, profile_ids.count()), "profile"
    )
    sampled = lookup_join(
        profile_ids.select("profile", inline(ranks)),
        lists.drop("token"),
        ["token_rank", "rank"],
    )

    def random_row_number(salt: str, *group_cols: str) -> Column:
        sort_key = draw(settings.seed, salt, "profile", "movie_id")
        return row_number().over(
            Window.partitionBy("profile", *group_cols).orderBy(sort_key, "movie_id")
        )

    pools = (
        sampled.groupBy("profile", "movie_id")
        .agg(F.min("token_rank").alias("token_rank"))
        .withColumn("turn", random_row_number("extra", "token_rank"))
        .where((col("token_rank") < extra_list_id) | (col("turn") <= settings.n_extra))
        .join(rated, ["profile", "movie_id"], "anti")
        .withColumn("pool_position", random_row_number("order"))
        .join(
            broadcast(by_token.where(col("rank") == 1).select("token_rank", "token")),
            "token_rank",
            "left",
        )
        .select("profile", "movie_id", "token", "pool_position")
    )
    return (
        pools
        if settings.max_questions is None
        else pools.where(col("pool_position") <= settings.max_questions)
    )


def _sample_ranks(
    list_id: int, sample_size: int, list_length: int, seed: int
) -> Column:
    """Sample distinct ranks from one list for each profile, as an array of ``(token_rank, rank)`` structs."""
    ranks = distinct_positions(
        draw(seed, f"list {list_id}", "profile"), sample_size, list_length
    )
    return transform(
        ranks, lambda rank: struct(lit(list_id).alias("token_rank"), rank.alias("rank"))
    )
