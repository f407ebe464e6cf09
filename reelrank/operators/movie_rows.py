"""Map-side movie lookups that scale to catalogs of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, lit, pmod, zeroifnull

from reelrank.operators.buckets import PILE_BYTES, apply_in_chunks, positions, schema_of
from reelrank.operators.joins import fits_broadcast, lookup_join
from reelrank.runtime import BUCKET_ROWS
from reelrank.sources.scratch import stage
from reelrank.sources.shared_blocks import SharedBlocks, share_blocks

# Ids are hash-partitioned into blocks, using a hash that gives identical results in Spark and NumPy.
_PRIME, _FACTOR = 2**31 - 1, 742_938_285


@dataclass(frozen=True)
class MovieLookup:
    """A lookup ``table`` with one row per ``movie_id``.

    On the lookup returned by ``shared``, tasks can call ``fetch`` to get one row per distinct id, with nulls for
    unknown ids. ``count_entries`` returns the total length of those rows' first array column (e.g. their terms)
    without fetching them.
    """

    table: DataFrame
    fetch: Callable[[pa.ChunkedArray], pa.Table] | None = None
    count_entries: Callable[[pa.ChunkedArray], int] | None = None

    def shared(self) -> MovieLookup:
        """Return a lookup backed by the shared directory, eagerly writing the table unless it is already there."""
        if self.fetch:
            return self
        table = self.table.dropna(subset="movie_id")
        array_sizes = (
            zeroifnull(array_size(name))
            for name, dtype in table.dtypes
            if dtype.startswith("array")
        )
        (n_values,) = table.agg(
            F.sum(sum(array_sizes, lit(len(table.columns))))
        ).first()
        n_blocks = math.ceil(8 * (n_values or 1) / PILE_BYTES)
        block_id = (
            pmod(col("movie_id").cast("bigint"), lit(_PRIME))
            * _FACTOR
            % _PRIME
            % n_blocks
        ).cast("int")
        blocks = share_blocks(
            table.withColumn("block", block_id),
            n_blocks,
            lambda rows: rows.sort_by("movie_id"),
        )
        fetch = partial(_fetch, blocks, n_blocks, table.limit(0).toArrow())
        return MovieLookup(self.table, fetch, partial(_count_entries, blocks, n_blocks))

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Append the movie columns to ``rows``, preserving partitioning and row order. Unknown movies get nulls."""
        fetch = self.shared().fetch
        lookup_cols = self.table.drop("movie_id").columns

        def enrich_chunk(chunk: pa.Table) -> pa.Table:
            fetched = fetch(chunk["movie_id"])
            values = fetched.select(lookup_cols).take(
                positions(chunk["movie_id"], fetched["movie_id"])
            )
            return pa.table(
                chunk.columns + values.columns, chunk.column_names + lookup_cols
            )

        schema = ", ".join(
            filter(
                None,
                [schema_of(rows, rows.columns), schema_of(self.table, lookup_cols)],
            )
        )
        return apply_in_chunks(
            rows, BUCKET_ROWS.of(rows.sparkSession), enrich_chunk, schema
        )


def with_movie_columns(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ``rows`` to ``movies``, which has one row per ``movie_id``, without shuffling ``rows``."""
    joined = rows.join(broadcast(movies), "movie_id", "left")
    return (
        joined
        if fits_broadcast(movies)
        else MovieLookup(movies).attach_to(rows).select(joined.columns)
    )


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, how: str = "semi", *, reused: bool = False
) -> DataFrame:
    """Semi or anti join ``rows`` to a single column of distinct ``ids``. Integer keys avoid shuffling ``rows``.

    Set ``reused`` if the result is read more than once, so that an id set too large to broadcast is looked up once.
    """
    [(key, dtype)] = ids.dtypes
    if fits_broadcast(ids) or not {dtype, dict(rows.dtypes)[key]} <= {"int", "bigint"}:
        return lookup_join(rows, ids, key, how, reused=reused).select(rows.columns)
    fetch = (
        MovieLookup(ids.select(col(key).alias("movie_id"), lit(True).alias("listed")))
        .shared()
        .fetch
    )

    def filter_chunk(chunk: pa.Table) -> pa.Table:
        fetched = fetch(chunk[key])
        match_flags = fetched["listed"].take(positions(chunk[key], fetched["movie_id"]))
        return chunk.filter(
            match_flags.is_valid() if how == "semi" else match_flags.is_null()
        )

    filtered = apply_in_chunks(
        rows,
        BUCKET_ROWS.of(rows.sparkSession),
        filter_chunk,
        schema_of(rows, rows.columns),
    )
    return stage(filtered) if reused else filtered


def _locate_ids(
    blocks: SharedBlocks, n_blocks: int, distinct_ids: pa.Array
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each block that the ids hash to, with the row indices of the ids found in it."""
    ids = np.sort(distinct_ids.drop_null().to_numpy().astype(np.int64))
    block_ids = ids % _PRIME * _FACTOR % _PRIME % n_blocks
    for block_id in np.intersect1d(block_ids, blocks.numbers):
        rows = blocks.read(block_id)
        probe_ids = ids[block_ids == block_id]
        stored_ids = rows["movie_id"].to_numpy()
        indices = np.searchsorted(stored_ids, probe_ids)
        yield rows, indices[stored_ids.take(indices, mode="clip") == probe_ids]


def _count_entries(
    blocks: SharedBlocks, n_blocks: int, movie_ids: pa.ChunkedArray
) -> int:
    total = 0
    for rows, indices in _locate_ids(blocks, n_blocks, pc.unique(movie_ids)):
        if list_cols := [
            column for column in rows.columns if pa.types.is_list(column.type)
        ]:
            total += pc.sum(
                pc.list_value_length(list_cols[0]).take(indices), min_count=0
            ).as_py()
    return total


def _fetch(
    blocks: SharedBlocks, n_blocks: int, empty: pa.Table, movie_ids: pa.ChunkedArray
) -> pa.Table:
    distinct_ids = pc.unique(movie_ids)
    parts = [
        rows.take(indices)
        for rows, indices in _locate_ids(blocks, n_blocks, distinct_ids)
    ]
    matched = pa.concat_tables(parts or [empty]).combine_chunks()
    parts.clear()
    indices = pc.index_in(distinct_ids, value_set=matched["movie_id"])
    return (
        matched.take(indices)
        .drop_columns("movie_id")
        .add_column(0, "movie_id", distinct_ids)
    )
