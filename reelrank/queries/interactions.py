"""Queries on the ratings: interactions, samples, summaries and data quality checks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, countDistinct, lit, nullif

from reelrank.operators.biases import fit_biases
from reelrank.operators.interactions import (
    MIN_ACTIVITY,
    filter_k_core,
    sort_interactions,
    filter_trainable,
    with_titles,
)
from reelrank.operators.sampling import sample_exactly, split_exactly
from reelrank.operators.summaries import (
    activity_quantiles,
    audit,
    histogram,
    raters_per_movie,
    table_sizes,
)
from reelrank.plans.dataset import Dataset
from reelrank.plans.interactions import export_interactions
from reelrank.plans.training import TrainingSettings
from reelrank.sources.interaction_files import read_interactions, write_interactions
from reelrank.sources.scratch import make_scratch_path


def build_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the sorted interactions for users and movies with at least 5 rows."""
    path = make_scratch_path(spark, "interactions.csv")
    return export_interactions(spark, data_dir, path, MIN_ACTIVITY, MIN_ACTIVITY).rows


def reload_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the interactions through CSV and Parquet, and aggregate each by movie to show that they match."""
    data = Dataset(spark, data_dir)
    interactions = sort_interactions(with_titles(data.interactions, data.movies))

    def round_trip_and_aggregate(file_format: str) -> DataFrame:
        path = data.output(f"interactions.{file_format}")
        write_interactions(interactions, path)
        title = nullif("title", lit("")).alias("title")
        return (
            read_interactions(spark, path)
            .groupBy(lit(file_format).alias("file_format"), "movie_id", title)
            .agg(
                count("*").alias("n_rows"),
                countDistinct("user_id").alias("n_users"),
                count("rating").alias("n_rated"),
                avg("rating").alias("mean_rating"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )

    csv_stats, parquet_stats = data.together(
        *(partial(round_trip_and_aggregate, fmt) for fmt in ("csv", "parquet"))
    )
    return csv_stats.union(parquet_stats)


def interaction_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest subset of ratings in which every user and movie has at least 5 rows."""
    return filter_k_core(Dataset(spark, data_dir).ratings)


def sample_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of exactly 200,000 interactions used to speed up training."""
    data = Dataset(spark, data_dir)
    return with_titles(
        sample_exactly(data.interactions, TrainingSettings().max_samples), data.movies
    )


def split_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with exactly 20% randomly assigned to the test set."""
    return split_exactly(Dataset(spark, data_dir).training_rows)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the interaction ratings with ten equal-width bins."""
    return histogram(Dataset(spark, data_dir).interactions)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, users and movies at each pipeline step, from the raw tables to the training rows."""
    data = Dataset(spark, data_dir)
    interactions, vocabulary = data.together(
        lambda: data.interactions, lambda: data.vocabulary
    )
    return table_sizes(
        {
            "movies": data.movies,
            "ratings": data.ratings,
            "movie_tags": data.tags,
            "interactions": interactions,
            "training_rows": filter_trainable(interactions, data.movies),
            "text_weights": data.token_counts.join(
                broadcast(vocabulary), "token", "semi"
            ),
        }
    )


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten data quality checks that count source rows a build would silently drop, impute or double-count."""
    data = Dataset(spark, data_dir)
    return audit(data.movies, data.ratings, data.tags, data.links)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per movie, to detect popularity inflated by duplicate ratings."""
    return raters_per_movie(Dataset(spark, data_dir).ratings)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the row counts per user and per movie, to help set activity and popularity thresholds."""
    return activity_quantiles(Dataset(spark, data_dir).ratings)


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases relative to the global mean rating, each controlling for the other."""
    return fit_biases(Dataset(spark, data_dir).training_rows)
