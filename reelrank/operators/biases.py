"""User and movie biases, fitted jointly by alternating least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import stage


def fit_biases(
    ratings: DataFrame, penalty: float = 10.0, tolerance: float = 8e-5
) -> DataFrame:
    """Fit the baseline model ``rating = global mean + user bias + movie bias`` and return the biases.

    Minimizes the squared error with L2 regularization of strength ``penalty``. Iteration stops once every bias is
    within ``tolerance`` of its optimum with the other side's biases held fixed.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the biases are not unique.")
    pairs = stage(
        ratings.groupBy("user_id", "movie_id").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
    )
    global_mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

    def solve_biases(key: str, with_other_bias: DataFrame) -> DataFrame:
        bias = F.sum(col("total") - col("n") * (global_mean + col("bias"))) / (
            F.sum("n") + penalty
        )
        return stage(
            with_other_bias.groupBy(key).agg(
                F.sum("n").alias("n_rows"), bias.alias("bias")
            )
        )

    prev_movie_biases = solve_biases("movie_id", pairs.withColumn("bias", lit(0.0)))
    while True:
        user_biases = solve_biases(
            "user_id", lookup_join(pairs, prev_movie_biases.drop("n_rows"), "movie_id")
        )
        movie_biases = solve_biases(
            "movie_id", lookup_join(pairs, user_biases.drop("n_rows"), "user_id")
        )
        fitted = _label_biases(user_biases, "user").unionByName(
            _label_biases(movie_biases, "movie")
        )
        previous = _label_biases(prev_movie_biases, "movie").withColumnRenamed(
            "bias", "before"
        )
        signed_bias = when(col("subject") == "user", col("bias")).otherwise(
            -col("bias")
        )
        comparison = fitted.join(previous, ["subject", "subject_id"], "left")
        max_change, imbalance = comparison.agg(
            F.max(F.abs(col("bias") - col("before"))), avg(signed_bias)
        ).first()
        if not (max_change or 0.0) > tolerance:
            return fitted
        # Shifting a constant from all user biases to all movie biases leaves predictions unchanged, so ALS alone
        # converges slowly to the split with the lowest penalty. Apply the optimal shift directly.
        prev_movie_biases = movie_biases.withColumn("bias", col("bias") + imbalance)


def _label_biases(biases: DataFrame, subject: str) -> DataFrame:
    return biases.select(
        lit(subject).alias("subject"),
        col(f"{subject}_id").alias("subject_id"),
        "n_rows",
        "bias",
    )
