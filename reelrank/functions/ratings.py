"""Column expressions for ratings, predictions and timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

# Rating scale for user input and displayed predictions.
MIN_STARS, MAX_STARS = 1.0, 5.0
# Differences and vector norms below this tolerance are treated as floating-point error.
EPSILON = 1e-12
# Scores are compared at this precision so that summation order cannot change a ranking.
RANK_DECIMALS = 9

_SECONDS_PER_DAY = 86_400


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for infinities and NaN (which Spark sorts highest), and null for null."""
    return (col(col_name) > float("-inf")) & (col(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def clamped_mean(value: Column | str) -> Column:
    """Compute the mean, clamped to [min, max] so that rounding cannot put identical values above their mean."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def clamp_rating(prediction: Column) -> Column:
    """Clamp a prediction to the rating scale, preserving nulls."""
    return (
        when(prediction < MIN_STARS, MIN_STARS)
        .when(prediction > MAX_STARS, MAX_STARS)
        .otherwise(prediction)
    )


def display_rating(prediction: Column) -> Column:
    """Clamp and round a prediction for display. Rankings and error metrics use the raw value."""
    return F.round(clamp_rating(prediction), 2)


def error_metrics(error: Column, *metric_names: str) -> list[Column]:
    """Return the requested error aggregates: any of ``n_rows``, ``bias``, ``mae``, ``mse`` and ``rmse``."""
    mse = avg(error * error)
    metrics = {
        "n_rows": count(error),
        "bias": avg(error),
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": sqrt(mse),
    }
    return [metrics[name].alias(name) for name in metric_names]


def error_sums(error: Column) -> list[Column]:
    """Return partial aggregates of the prediction error that can be summed across groups and batches."""
    return [
        count(error).alias("n_rows"),
        F.sum(error).alias("error_sum"),
        F.sum(F.abs(error)).alias("absolute_sum"),
        F.sum(error * error).alias("squared_sum"),
    ]


def metrics_from_sums() -> list[Column]:
    """Combine partial aggregates from ``error_sums`` into ``n_rows``, ``bias``, ``mae`` and ``rmse``."""
    n_rows = F.sum("n_rows")
    return [
        n_rows.alias("n_rows"),
        (F.sum("error_sum") / n_rows).alias("bias"),
        (F.sum("absolute_sum") / n_rows).alias("mae"),
        sqrt(F.sum("squared_sum") / n_rows).alias("rmse"),
    ]


def utc_date(epoch_seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date, regardless of the session time zone."""
    return date_add(
        lit(date(1970, 1, 1)), floor(epoch_seconds / _SECONDS_PER_DAY).cast("int")
    )
