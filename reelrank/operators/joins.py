"""Skew-tolerant joins of a large fact table to a lookup table with one row per key."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reelrank.runtime import shuffle_partitions
from reelrank.sources.scratch import stage

# Fraction of rows sampled to detect skewed keys. It only affects which keys are salted, never the join result.
_SKEW_SAMPLE_FRACTION = 0.01
# The target split size for a skewed key is the average partition size divided by this value.
_SPLITS_PER_PARTITION = 4
# Minimum sampled rows per split, so that sampling noise does not flag keys of a small table as skewed.
_MIN_SAMPLED_SPLIT_ROWS = 2
# Matches the statistics that EXPLAIN COST appends to each plan node. The first match is the root node.
_ESTIMATED_SIZE = re.compile(
    r"Statistics\(sizeInBytes=([^,()]+)[^()]*\)$", re.MULTILINE
)
# First letters of Spark's size units, in increasing powers of 1024.
_SIZE_UNITS = "bkmgtpe"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``. No row is read.

    A table whose plan states no size does not fit.
    """
    spark = df.sparkSession
    threshold = _parse_size_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold < 0:
        return False
    [(plan,)] = spark.sql("EXPLAIN COST SELECT * FROM {table}", table=df).collect()
    size_match = _ESTIMATED_SIZE.search(plan)
    return size_match is not None and _parse_size_bytes(size_match[1]) <= threshold


def _parse_size_bytes(size: str) -> float:
    """Parse a config or query plan size into bytes, e.g. ``-1``, ``64MB``, ``7.8 KiB`` or ``1.2E+30 B``."""
    number, unit = re.match(
        r"\s*(-?[\d.]+(?:e\+\d+)?) ?([a-z]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** _SIZE_UNITS.index(unit or "b")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    reused: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which has one row per key; ``how`` is inner, left, semi or anti.

    A lookup that is known to be small is broadcast to avoid shuffling the facts. Otherwise both sides are
    shuffled, with skewed keys salted across partitions. Set ``reused`` if the result is read more than once,
    so that the shuffle runs only once. If ``facts`` is expensive to compute, pass a cheaper DataFrame with
    the same key skew as ``like`` to sample it instead.
    """
    keys = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    joined = _salted_join(
        facts,
        lookup,
        keys,
        how,
        _find_skewed_keys((facts if like is None else like).select(keys)),
    )
    return stage(joined) if reused else joined


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    if skewed_keys is None:
        return facts.join(lookup, keys, how)
    salt_counts = broadcast(skewed_keys)
    n_salts = coalesce("_n_salts", lit(1))
    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    # Hash the partition id too, so that even exact duplicate rows can get different salts.
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts).cast("int")
    salted = facts.join(salt_counts, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "_n_salts")


def _find_skewed_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return the keys that exceed one split, with their ``_n_salts``, or None if there are none.

    The result has fewer rows than the total number of splits.
    """
    n_splits = _SPLITS_PER_PARTITION * shuffle_partitions(keys_df.sparkSession)
    counts = (
        keys_df.sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy(keys_df.columns).count()
    )
    split_size = greatest(
        counts.agg(F.sum("count")).scalar() / n_splits, lit(_MIN_SAMPLED_SPLIT_ROWS)
    )
    n_salts = ceil(col("count") / split_size).cast("int").alias("_n_salts")
    skewed_keys = counts.select(*keys_df.columns, n_salts).where("_n_salts > 1")
    keys_json = ",".join(
        row_json for (row_json,) in skewed_keys.select(to_json(struct("*"))).collect()
    )
    if not keys_json:
        return None
    # Embed the keys as a plan literal so that they are identical on both sides of the join and across retries.
    rows = inline(from_json(lit(f"[{keys_json}]"), ArrayType(skewed_keys.schema)))
    # Deduplicate keys that serialize to the same JSON, such as close timestamps, to prevent join fan-out.
    literal_df = keys_df.sparkSession.range(1, numPartitions=1).select(rows)
    return literal_df.groupBy(keys_df.columns).agg(F.max("_n_salts").alias("_n_salts"))
