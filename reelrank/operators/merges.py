"""Merge incoming records, imported files and incremental counts into existing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from reelrank.operators.interactions import latest_ratings, vote_order
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import stage


def merge_counts(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Merge two count tables into one row per key, summing every non-key column."""
    sums = [F.sum(name).alias(name) for name in left.columns if name not in keys]
    return left.unionByName(right).groupBy(keys).agg(*sums)


def merge_latest_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by movie, keeping the row with the highest ``record_id``. Rows without one have the lowest precedence."""
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    value_cols = [
        name for name in combined.columns if name not in ("movie_id", "record_id")
    ]
    latest = F.max(struct("record_id", *value_cols)).alias("last")
    return combined.groupBy("movie_id").agg(latest).select("movie_id", "last.*")


def with_catalog_outcome(merged: DataFrame, previous: DataFrame) -> DataFrame:
    """Add an ``outcome`` column marking each movie as inserted, updated or unchanged relative to ``previous``."""
    values = struct(*(name for name in merged.columns if name != "movie_id"))
    joined = merged.join(
        previous.select("movie_id", values.alias("before")), "movie_id", "left"
    )
    return joined.select(*merged.columns, _merge_outcome(col("before"), values))


def merge_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` votes into ``existing`` ratings by user and movie. Older votes never overwrite newer ones."""
    join_keys = ["user_id", "movie_id"]
    existing_votes = existing.select(*join_keys, vote_order().alias("before"))
    incoming_votes = latest_ratings(incoming).select(
        *join_keys, vote_order().alias("offered")
    )
    return (
        existing_votes.join(incoming_votes, join_keys, "full")
        .withColumn("after", greatest("before", "offered"))
        .select(
            *join_keys,
            "after.rating",
            "after.rated_at",
            _merge_outcome(col("before"), col("after")),
        )
    )


def replace_profiles(
    existing: DataFrame, profiles: DataFrame, imported: DataFrame
) -> DataFrame:
    """Replace all existing ratings of the given ``profiles`` with ``imported`` and tag each row with its ``origin``."""
    retained = lookup_join(
        existing, stage(profiles.select("profile")), "profile", "anti"
    )
    return retained.withColumn("origin", lit("saved")).unionByName(
        imported.withColumn("origin", lit("file"))
    )


def _merge_outcome(before: Column, after: Column) -> Column:
    return (
        when(isnull(before), "inserted")
        .when(before == after, "unchanged")
        .otherwise("updated")
        .alias("outcome")
    )
