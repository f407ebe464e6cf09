"""Per-group and global ranking of DataFrame rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelrank.sources.scratch import stage

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    group_by: str | list[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per partition before the shuffle, so hot keys do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= k)


def top_k_overall(
    df: DataFrame, order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of the DataFrame, ranked from 1."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number in the total order ``order_by``, without moving all rows to a single partition.

    Rows are numbered within each sorted range partition; only the partition sizes are combined globally.
    """
    sorted_df = _stage_sorted_partitions(df, order_by)
    sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets = sizes.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last")).alias("_shift"),
    )
    row_number = col("_serial") + col("_shift")
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``value_col`` in a total order, distributed like ``with_global_row_number``."""
    sorted_df = _stage_sorted_partitions(df, order_by)
    sums = sorted_df.groupBy("_range").agg(F.sum(value_col).alias("sum"))
    offsets = sums.select(
        "_range",
        (F.sum("sum").over(Window.orderBy("_range")) - col("sum")).alias("_shift"),
    )
    total = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_serial")
    ) + col("_shift")
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, total.alias(output_col)
    )


def _stage_sorted_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return stage(df.orderBy(*order_by).withColumns(id_cols))
