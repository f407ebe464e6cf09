"""Hash-partitioned intermediate tables for repeated lookups of a few keys at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators.buckets import bucket_of
from reelrank.sources.scratch import make_scratch_path

_SHARD = "shard"


class ShardedTable:
    """Stores ``rows`` in the shared scratch directory, hash-partitioned by ``key`` into ``n_shards`` shards."""

    def __init__(self, rows: DataFrame, key: str, n_shards: int = 16):
        spark = rows.sparkSession
        self._shard = bucket_of(key, n_shards)
        sharded = rows.withColumn(_SHARD, self._shard)
        path = make_scratch_path(spark)
        sharded.hint("rebalance", _SHARD).write.partitionBy(_SHARD).parquet(path)
        self._stored = spark.read.schema(sharded.schema).parquet(path)

    def shards_of(self, keys: DataFrame) -> DataFrame:
        """Return all rows of the shards that ``keys`` hash to. Partition pruning skips the other shards."""
        shards = [shard for (shard,) in keys.select(self._shard).distinct().collect()]
        return self._stored.where(col(_SHARD).isin(shards)).drop(_SHARD)
