"""Partition DataFrames into buckets and chunks that fit in a task's memory as Arrow tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelrank.runtime import BUCKET_KEYS, BUCKET_ROWS, shuffle_partitions

BUCKET = "_bucket"
# Buffered batches are flushed at this size in bytes, regardless of row count.
PILE_BYTES = 40 << 20

_MIN_KEYS_PER_TASK = 256
_MAX_TASKS_PER_CORE = 32
_COPIES_PER_TASK = 8
_BUCKETS_PER_TASK = 16


def choose_num_buckets(spark: SparkSession, n_keys: int, n_rows: int = 0) -> int:
    """Return a bucket count that respects the session's size limits and uses every core unless the input is small."""
    cores = spark.sparkContext.defaultParallelism
    min_buckets = max(
        math.ceil(n_keys / BUCKET_KEYS.of(spark)),
        math.ceil(n_rows / BUCKET_ROWS.of(spark)),
        1,
    )
    if min_buckets > cores:
        return math.ceil(min_buckets / cores) * cores
    return max(min_buckets, min(cores, math.ceil(n_keys / _MIN_KEYS_PER_TASK)))


def choose_num_tasks(spark: SparkSession, n_buckets: int) -> int:
    """Return the task count for ``n_buckets`` when each task processes several buckets sequentially."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        n_buckets, cores * max(math.ceil(n_buckets / _BUCKETS_PER_TASK / cores), 2)
    )


def bucket_of(key: str, n_buckets: int) -> Column:
    """Hash ``key`` to a bucket id, so that rows with the same key are co-located."""
    return pmod(xxhash64(key), lit(n_buckets)).cast("int")


def schema_of(df: DataFrame, columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given columns of ``df``."""
    types = dict(df.dtypes)
    return ", ".join(f"`{name}` {types[name]}" for name in columns)


def apply_to_buckets(
    left: DataFrame,
    right: DataFrame,
    n_buckets: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by bucket and apply ``function`` to each bucket where neither side is empty."""
    n_tasks = min(
        n_buckets,
        left.sparkSession.sparkContext.defaultParallelism * _MAX_TASKS_PER_CORE,
    )

    def process_bucket(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not (left_rows.num_rows and right_rows.num_rows):
            return pa.table({})
        return function(
            *(
                rows.drop_columns(BUCKET).combine_chunks()
                for rows in (left_rows, right_rows)
            )
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # The two sides often share lineage. Re-aliasing the columns avoids ambiguous references.
        return df.toDF(*df.columns).repartitionById(n_tasks, BUCKET).groupBy(BUCKET)

    return (
        group_by_bucket(left)
        .cogroup(group_by_bucket(right))
        .applyInArrow(process_bucket, schema)
    )


def apply_in_chunks(
    df: DataFrame,
    max_rows: int,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
    key: str | None = None,
) -> DataFrame:
    """Apply ``function`` to chunks of roughly ``max_rows`` rows, without a shuffle.

    If ``key`` is given, ``df`` must already be partitioned by it. All rows of a key then stay in the same chunk, and
    no chunk exceeds the per-bucket key limit.
    """
    output_columns = StructType.fromDDL(schema).names
    max_keys = BUCKET_KEYS.of(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = coalesce_batches(batches, max_rows)
        for table in (
            tables if key is None else _align_chunks_to_keys(tables, key, max_keys)
        ):
            if len(result := function(table)):
                yield from result.select(output_columns).to_batches()

    return (df if key is None else df.sortWithinPartitions(key)).mapInArrow(
        process_partition, schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    max_rows: float = math.inf,
    max_bytes: int = PILE_BYTES,
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing after the batch that reaches the row or byte limit."""
    buffer = []

    def flush() -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table

    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= max_rows
            or sum(part.nbytes for part in buffer) >= max_bytes
        ):
            yield flush()
    if buffer:
        yield flush()


def _align_chunks_to_keys(
    tables: Iterator[pa.Table], key: str, max_keys: int
) -> Iterator[pa.Table]:
    table = next(tables, None)
    while table is not None:
        next_table = next(tables, None)
        starts = _key_start_offsets(table, key)
        # Carry over the last key, since its rows may continue in the next table.
        starts, end = (
            (starts, len(table)) if next_table is None else (starts[:-1], starts[-1])
        )
        groups = (
            np.array_split(starts, math.ceil(len(starts) / max_keys))
            if len(starts)
            else []
        )
        for start, stop in pairwise([*(group[0] for group in groups), end]):
            yield table.slice(start, stop - start)
        table = (
            None
            if next_table is None
            else pa.concat_tables([table.slice(end), next_table]).combine_chunks()
        )


def split_to_fit(
    table: pa.Table, key: str, fits: Callable[[pa.Table], bool]
) -> Iterator[pa.Table]:
    """Split a table sorted by ``key`` at key boundaries until each part satisfies ``fits`` or has a single key."""
    if fits(table) or len(starts := _key_start_offsets(table, key)) < 2:
        yield table
    else:
        middle = starts[len(starts) // 2]
        yield from split_to_fit(table.slice(0, middle), key, fits)
        yield from split_to_fit(table.slice(middle), key, fits)


def _key_start_offsets(table: pa.Table, key: str) -> np.ndarray:
    return np.flatnonzero(
        np.diff(positions(table[key], pc.unique(table[key])), prepend=-1)
    )


def split_table(table: pa.Table, max_rows: int) -> Iterator[pa.Table]:
    """Split ``table`` into evenly sized parts of at most ``max_rows`` rows. A limit below 1 is treated as 1."""
    n_parts = math.ceil(len(table) / max(max_rows, 1))
    for start, stop in pairwise(
        len(table) * part // max(n_parts, 1) for part in range(n_parts + 1)
    ):
        yield table.slice(start, stop - start)


def stacked(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate ``tables``. If there are no rows, the result has no columns either."""
    return pa.concat_tables(
        list(filter(len, tables)) or [pa.table({})]
    ).combine_chunks()


def positions(values: pa.ChunkedArray, value_set: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each value in ``value_set``, which must contain all of them."""
    return pc.index_in(values, value_set=value_set).to_numpy()


def count_rows_per_block(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty ``block``."""
    return dict(df.groupBy("block").count().collect())


def apply_to_blocks(
    probes: DataFrame,
    key: str,
    probe_counts: Mapping[int, int],
    blocks: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each bucket of ``probes`` and all rows of ``blocks`` with the same ``block`` id.

    A block fits in one task but may have any number of probe rows, as estimated by ``probe_counts``. To handle skew,
    its probes are hashed into buckets by ``key`` and the block is replicated to each of those buckets. Blocks without
    probes are not shuffled.
    """
    spark = probes.sparkSession
    total = max(sum(probe_counts.values()), 1)
    per_bucket = math.ceil(total / choose_num_buckets(spark, total))
    replicas = [
        math.ceil(probe_counts.get(block, 0) / per_bucket)
        for block in range(max(probe_counts, default=0) + 1)
    ]
    # One string that is constant-folded into an array is much cheaper to plan than thousands of literals.
    starts = split(lit(",".join(map(str, accumulate(replicas, initial=0)))), ",").cast(
        "array<int>"
    )
    first = get(starts, col("block"))
    end = get(starts, col("block") + 1)
    probes = probes.where(first < end)
    blocks = blocks.where(first < end)
    if max(replicas) > _COPIES_PER_TASK:
        # A block is one small file, but its replicas add up, so spread the replication across several tasks.
        n_tasks = min(
            math.ceil(sum(replicas) / _COPIES_PER_TASK), shuffle_partitions(spark)
        )
        blocks = blocks.repartition(n_tasks, blocks.columns[0])
    return apply_to_buckets(
        probes.withColumn(
            BUCKET, first + pmod(xxhash64(key), end - first).cast("int")
        ).drop("block"),
        blocks.withColumn(BUCKET, explode(sequence(first, end - 1))).drop("block"),
        max(sum(replicas), 1),
        function,
        schema,
    )


def growing_ranges(count: int, initial_size: int, factor: int) -> Iterator[range]:
    """Split ``range(count)`` into consecutive ranges whose ends start at ``initial_size`` and grow by ``factor``."""
    start, end = 0, max(initial_size, 1)
    while start < count:
        yield range(start, min(end, count))
        start, end = end, end * factor
