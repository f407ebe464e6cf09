"""Tests for streaming jobs that restart after writing a micro-batch but before Spark commits it."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.operators.answers import until_session_end
from reelrank.operators.shards import ShardedTable
from reelrank.operators.text_features import VocabularySettings
from reelrank.streaming.catalog import VocabularyJob
from reelrank.streaming.sessions import RecommendationRefreshJob
from tests.support import to_sorted_rows


def test_late_quit_event_retracts_recommendations(spark, odd_data, tmp_path):
    job = RecommendationRefreshJob(
        spark, str(tmp_path), odd_data.saved_ratings, odd_data.recommender
    )
    schema = odd_data.session_answers.schema
    # The answers are synthetic.
    answers = [
        (10 * movie_id, "Kim", "onboard", movie_id, str(1 + movie_id % 5))
        for movie_id in range(1, 13)
    ]
    assert run_batch_and_get_result(job, answers, schema).count() == 10
    assert run_batch_and_get_result(
        job, [(35, " Kim", "onboard", 4, "q")], schema
    ).isEmpty()


def run_batch(job, rows: list[tuple], schema):
    input_dir = job.path("inbox")
    job.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        input_dir, mode="append"
    )
    query = job.start(
        job.spark.readStream.schema(schema).parquet(input_dir), availableNow=True
    )
    query.awaitTermination()
    return query.lastProgress


def run_batch_and_get_result(job, rows: list[tuple], schema):
    run_batch(job, rows, schema)
    return job.result()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 5), st.sampled_from(["accepted"] * 4 + ["skipped", "quit"])
        )
    ),
    st.randoms(),
)
def test_session_truncation_is_independent_of_batching_and_arrival_order(events, rng):
    answers = [
        {"answer_id": i, "movie_id": movie_id, "status": status, "n_answers": 1}
        for i, (movie_id, status) in enumerate(events)
    ]
    batch_result = until_session_end(3, answers)
    state = []
    shuffled_answers = rng.sample(answers, len(answers))
    for start in range(0, len(shuffled_answers) + 1, 4):
        state = until_session_end(
            3, state + until_session_end(3, shuffled_answers[start : start + 4])
        )
    assert state == batch_result and sum(
        row["n_answers"] for row in batch_result
    ) == len(answers)
    assert batch_result[:-1] == answers[: len(batch_result) - 1]
    assert (
        len({row["movie_id"] for row in batch_result if row["status"] == "accepted"})
        <= 3
    )


def test_token_added_to_vocabulary_includes_counts_from_earlier_batches(
    spark, odd_data, tmp_path
):
    movies_df = spark.createDataFrame(
        [(1, "One", "Drama"), (2, "Two", None)], odd_data.movies.schema
    )
    vocab_settings = VocabularySettings(min_df=1, max_features=2)
    schema = odd_data.tags.schema
    job = VocabularyJob(
        spark, str(tmp_path), movies_df, odd_data.stop_words, vocab_settings
    )
    tags = [
        (1, 1, "drama drama drama", 0),
        (1, 2, "noir noir heist slow funny", 0),
        (1, 3, "heist heist", 0),
    ]
    assert to_sorted_rows(
        run_batch_and_get_result(job, tags, schema), "token", "df", "total_tf"
    ) == [("drama", 1, 4), ("noir", 1, 2)]
    updated_vocab_df = run_batch_and_get_result(
        job, [(1, 1, "heist", 1), (1, 2, "heist", 1)], schema
    )
    assert to_sorted_rows(updated_vocab_df, "token", "df", "total_tf") == [
        ("drama", 1, 4),
        ("heist", 2, 3),
    ]


def test_shard_lookup_returns_all_matching_rows_and_prunes_most_others(spark):
    table = ShardedTable(
        spark.range(400).selectExpr("id % 200 AS id", "id AS value"), "id"
    )
    shard_rows = to_sorted_rows(table.shards_of(spark.range(7, 8)))
    assert {(7, 7), (7, 207)} <= set(shard_rows) and len(shard_rows) < 60
    assert table.shards_of(spark.range(0)).isEmpty()
