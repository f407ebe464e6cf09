"""Skew-tolerant running totals per key, in a seeded random order.

Each key's rows are sharded by the random sort key ``lot``. A window computes the cumulative sum within each shard,
and only shard totals are combined. Shards are ranges of ``lot``, so order and results are independent of shard count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from reelrank.runtime import shuffle_partitions
from reelrank.sources.scratch import stage


class RunningTotals:
    """Running totals over ``rows``, which have a nullable ``key``, a ``weight`` and a 64-bit sort key ``lot``."""

    def __init__(self, rows: DataFrame):
        shard_bits = shuffle_partitions(rows.sparkSession).bit_length()
        # Wrap the key in a struct to make joins null-safe.
        self._rows = rows.withColumns(
            {"boxed": struct("key"), "shard": shiftright("lot", 64 - shard_bits)}
        )
        self._shards = stage(
            self._rows.groupBy("boxed", "shard").agg(F.sum("weight").alias("weight"))
        )

    def per_key(self) -> DataFrame:
        """Return the ``total`` weight of each ``key``."""
        return self._shards.groupBy(col("boxed.key").alias("key")).agg(
            F.sum("weight").alias("total")
        )

    def per_row(self, key_attributes: DataFrame | None = None) -> DataFrame:
        """Add ``before``, the exclusive running total per key in ``lot`` order, and join any ``key_attributes``."""
        shard_offsets = self._shards.select(
            "boxed", "shard", _preceding_weight(["boxed"], "shard").alias("before")
        )
        if key_attributes is not None:
            shard_offsets = shard_offsets.join(
                key_attributes.withColumn("boxed", struct("key")).drop("key"), "boxed"
            )
        joined = self._rows.join(shard_offsets.hint("shuffle_hash"), ["boxed", "shard"])
        running_total = col("before") + _preceding_weight(["boxed", "shard"], "lot")
        return joined.withColumn("before", running_total).drop("boxed", "shard")


def _preceding_weight(partition_by: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("weight").over(window) - col("weight")
