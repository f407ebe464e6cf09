"""Cluster scalability tests: hot keys are spread across partitions, and query plans avoid quadratic growth."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from reelrank.operators.interactions import row_counts
from reelrank.operators.joins import fits_broadcast, lookup_join
from reelrank.operators.movie_features import rating_totals
from reelrank.operators.ranking import top_k_per_group, with_global_row_number
from reelrank.operators.vectors import centroids, vector_entries, with_similarity
from reelrank.plans.dataset import Dataset
from reelrank.queries.sessions import onboard_profiles
from reelrank.sources.scratch import make_scratch_path, scratch_scope
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    """Return a session with auto-broadcast and AQE disabled, so shuffle partition sizes can be inspected."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_a_plain_join(shuffling_spark, how):
    facts = shuffling_spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 2, nullif(id % 50, 7)) AS key", "id % 2 AS fact"
    )
    lookup = shuffling_spark.range(0, 60, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "key",
    ["concat('é\"', nullif(n, 1))", "unhex(sha(string(n)))", "timestamp_micros(n)"],
)
def test_hot_keys_of_any_type_are_joined_once(shuffling_spark, key):
    facts = (
        shuffling_spark.range(3_000)
        .selectExpr("id % 3 AS n", "id")
        .selectExpr(f"{key} AS key", "id")
    )
    lookup = shuffling_spark.range(3).toDF("n").selectExpr(f"{key} AS key", "n")
    assert_same_rows(
        lookup_join(facts, lookup, "key").drop("key"),
        facts.join(lookup, "key").drop("key"),
    )


@pytest.mark.parametrize("fact", ["id", "0"], ids=["distinct rows", "exact copies"])
def test_salted_join_spreads_a_hot_key_across_partitions(shuffling_spark, fact):
    facts = shuffling_spark.range(0, 32_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", f"{fact} AS fact"
    )
    joined = lookup_join(
        facts, shuffling_spark.range(32_000).selectExpr("id AS key"), "key"
    )
    assert (
        max(size for _, size in joined.groupBy(spark_partition_id()).count().collect())
        < 32_000 / 6
    )


def test_hot_keys_get_the_same_similarities_and_top_terms(cramped_spark, odd_data):
    inputs = "profile", odd_data.tastes.staged().vectors, odd_data.text.vectors
    skewed_ratings = Dataset(cramped_spark, odd_data.folder).saved_ratings
    assert_same_rows(
        *(
            with_similarity(df, *inputs, explained=True)
            for df in (skewed_ratings, odd_data.saved_ratings)
        )
    )


def test_movie_rated_by_every_user_is_available_in_every_bucket(
    cramped_spark, spark, odd_data
):
    def compute_taste_entries(session):
        interactions = session.range(2_000).selectExpr(
            "id DIV 2 AS user_id", "if(id % 2 = 0, 1, id % 45) AS movie_id"
        )
        counts = row_counts(interactions, "user_id")
        tastes = centroids(
            interactions.withColumn("preference", lit(1.0)),
            "user_id",
            odd_data.text.vectors,
            counts,
        )
        return vector_entries(tastes, "user_id")

    assert_same_rows(compute_taste_entries(cramped_spark), compute_taste_entries(spark))


@pytest.mark.parametrize(("query", "min_share", "limit"), [(onboard_profiles, 0, 20)])
def test_jobs_stage_few_intermediate_tables_when_broadcast_is_disabled(
    spark, odd_data, query, min_share, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with scratch_scope(session):
        query(session, odd_data.folder).count()
        scratch_dir = Path(make_scratch_path(session).removeprefix("file:")).parent
        sizes = [
            dataset(table_path).count_rows()
            for table_path in scratch_dir.glob("*-table")
        ]
    min_rows = min_share * odd_data.ratings.count()
    assert 0 < sum(size >= min_rows for size in sizes) <= limit


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(1_000_000_000))


@pytest.mark.parametrize(
    ("limit", "fits"),
    [
        ("-1", False),
        ("7000", False),
        ("9000b", True),
        ("7k", False),
        ("8KB", True),
        ("1g", True),
    ],
)
def test_broadcast_threshold_is_parsed_in_any_unit(spark, limit, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert fits_broadcast(session.range(1_000)) == fits
    assert not session.catalog.listTables()


def test_broadcast_check_uses_estimated_output_size_not_input_size(spark):
    small = spark.range(100_000)
    joined = (
        small.join(small, "id").join(small, "id").join(small, "id").join(small, "id")
    )
    assert not fits_broadcast(
        joined.withColumn("text", lit("Statistics(sizeInBytes=1.0 B)"))
    )
    assert fits_broadcast(spark.range(1_000_000_000).agg(F.max("id")))


def test_global_row_numbers_are_consecutive_across_partitions(shuffling_spark):
    numbered = with_global_row_number(
        shuffling_spark.range(500), [desc("id")], "position"
    )
    assert to_sorted_rows(numbered) == [(i, 500 - i) for i in range(500)]


def test_top_k_per_group_applies_a_partial_limit_before_the_shuffle(spark, plan_of):
    plan = plan_of(
        top_k_per_group(
            spark.range(99).selectExpr("id", "id % 2 AS key"), "key", ["id"], 20
        )
    )
    assert "row_number(), 20, Partial" in plan


def test_rating_totals_use_column_pruning_and_predicate_pushdown(odd_data, plan_of):
    plan = plan_of(rating_totals(odd_data.ratings))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "LessThan(rating,Infinity)" in plan
