"""Queries on saved profiles and their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    from_json,
    lit,
    map_values,
    size,
    when,
)

from reelrank.operators.tastes import MIN_PROFILE_RATINGS, compare_tastes_to_catalog
from reelrank.operators.text_features import token_weights
from reelrank.plans.dataset import Dataset
from reelrank.plans.ingest import import_profiles, ingest_profile_files
from reelrank.plans.sessions import sync_profiles
from reelrank.sources.files import join_path
from reelrank.sources.profile_files import (
    ProfileFolder,
    parse_profile_files,
    profile_listing,
)
from reelrank.sources.text_files import write_files
from reelrank.sources.versions import save_table


def read_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings from all JSON profile files. Invalid files are quarantined."""
    data = Dataset(spark, data_dir)
    return ingest_profile_files(data.profile_files, data.output())


def list_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the profile files and their rating counts, sorted by name."""
    return profile_listing(parse_profile_files(Dataset(spark, data_dir).profile_files))


def import_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ratings after overwriting each profile that has a valid file."""
    data = Dataset(spark, data_dir)
    return import_profiles(data.saved_ratings, data.profile_files, data.output())


def write_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each profile as a JSON object, then return the reloaded objects with their rating counts and means."""
    data = Dataset(spark, data_dir)
    folder = ProfileFolder(spark, data.output("profiles"))
    folder.save(data.saved_ratings)
    files = folder.export().withColumn(
        "ratings", map_values(from_json("body", "map<string, double>"))
    )
    total = aggregate("ratings", lit(0.0), lambda acc, rating: acc + rating)
    return files.withColumns(
        {"n_ratings": size("ratings"), "mean_rating": total / size("ratings")}
    ).drop("ratings")


def sync_profile_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the profiles, apply external edits and onboarding answers, then reload and return every profile file."""
    data = Dataset(spark, data_dir)
    folder = ProfileFolder(spark, data.output("profiles"))
    output = data.output()
    folder.save_files(data.saved_ratings)
    write_files(folder.path, data.profile_files)
    sync_results = save_table(
        sync_profiles(spark, folder.path, data.session_answers),
        join_path(output, "sessions"),
    )

    reloaded = folder.load(output)
    n_ratings = count("*").cast("int").alias("n_ratings")
    mean_rating = avg("rating").alias("mean_rating")
    files = (
        reloaded.files.join(
            reloaded.ratings.groupBy("profile").agg(n_ratings, mean_rating),
            "profile",
            "left",
        )
        .join(sync_results, "profile", "left")
        .join(
            data.saved_ratings.select(
                "profile", lit("saved").alias("saved")
            ).distinct(),
            "profile",
            "left",
        )
        .join(
            data.profile_files.select("file_name", lit("edited").alias("edited")),
            "file_name",
            "left",
        )
    )
    return files.fillna(0, ["n_ratings", "n_answered"]).select(
        "profile",
        coalesce("edited", "saved", lit("new")).alias("origin"),
        "valid",
        when(col("valid"), col("n_ratings")).alias("n_ratings"),
        "mean_rating",
        "n_answered",
        "body",
    )


def profile_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved profile's rating counts and means, whether it has enough ratings, and any rejection reason."""
    has_min_ratings = (col("n_saved") >= MIN_PROFILE_RATINGS).alias("enough")
    stats = Dataset(spark, data_dir).profiles.stats
    return stats.select(
        "profile",
        "n_saved",
        "n_known",
        "user_mean",
        "baseline",
        has_min_ratings,
        "reject_reason",
    )


def serving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token weights of each saved profile's taste vector. Profiles without one go to a rejects table."""
    data = Dataset(spark, data_dir)
    tastes, _ = data.together(
        lambda: data.tastes,
        lambda: save_table(data.profiles.rejects(), data.output("rejects")),
    )
    return token_weights(tastes.vectors, "profile", data.vocabulary).drop("term_id")


def profile_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved profile's top 15 tokens by weight with the catalog's top 15 by document frequency."""
    data = Dataset(spark, data_dir)
    return compare_tastes_to_catalog(data.tastes, data.vocabulary)
