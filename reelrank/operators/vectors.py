"""Centroids and dot products of sparse movie vectors, for rows of ``(key, movie_id, ...)``.

Joining every rating to every term of its movie would grow the largest table a hundredfold. Instead, rows with non-hot
keys are shuffled into buckets by key and processed as Arrow arrays, with each task looking up the vectors it needs in a
shared copy of the catalog. Hot keys bypass bucketing to avoid skew: their rows are reduced to one per movie and
combined per term with native Spark aggregations, which distributes a single key across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    coalesce,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from reelrank.functions.ratings import EPSILON, RANK_DECIMALS
from reelrank.functions.sparse import VECTOR_COLUMNS, VECTOR_SCHEMA, SparseRows
from reelrank.operators.buckets import (
    BUCKET,
    apply_to_buckets,
    apply_in_chunks,
    bucket_of,
    choose_num_buckets,
    choose_num_tasks,
    split_to_fit,
    coalesce_batches,
    positions,
    schema_of,
    stacked,
)
from reelrank.operators.joins import fits_broadcast, lookup_join
from reelrank.operators.movie_rows import MovieLookup
from reelrank.runtime import BUCKET_ENTRIES, BUCKET_KEYS, BUCKET_ROWS, HOT_KEY_ROWS
from reelrank.sources.scratch import stage

# Target size, in cells, of the dense matrix that holds the vectors for one chunk of keys.
_DENSE_CELLS = 1_000_000
# Up to this many buckets, copying the required movies to each bucket is cheaper than sharing the whole catalog.
_MAX_COPIES = 8

PostProcessor = Callable[[DataFrame], DataFrame]


def vector_entries(vectors: DataFrame, *columns: str) -> DataFrame:
    """Explode sparse vectors into one row per entry, with ``columns``, ``term_id`` and ``weight``."""
    return vectors.select(
        *columns, inline(arrays_zip(*VECTOR_COLUMNS)).alias("term_id", "weight")
    )


def unit_vectors(entries: DataFrame, *columns: str) -> DataFrame:
    """Group entries by ``columns`` into L2-normalized vectors, leaving near-zero vectors unscaled.

    A group has at most one entry per vocabulary term. Entries with a null or zero weight preserve a zero vector's row.
    """
    weight = F.col("weight")
    norm = sqrt(F.sum(weight * weight))
    grouped = entries.groupBy(*columns).agg(
        sort_array(collect_list(when(weight != 0, struct("term_id", "weight")))).alias(
            "entries"
        ),
        when(norm >= EPSILON, norm).otherwise(1.0).alias("length"),
    )
    weights = transform("entries.weight", lambda value: value / F.col("length"))
    return grouped.select(
        *columns, F.col("entries.term_id").alias("terms"), weights.alias("weights")
    )


def dot_with(coefficients: np.ndarray) -> Column:
    """Return the dot product of a row's vector with per-term coefficients, or 0 if the vector is null."""
    if not len(coefficients):
        return lit(0.0)
    # A single string that is constant-folded into an array is much cheaper to plan than thousands of literals.
    coef_array = F.split(lit(",".join(map(repr, coefficients.tolist()))), ",").cast(
        "array<double>"
    )
    products = zip_with(
        *VECTOR_COLUMNS, lambda term, weight: weight * get(coef_array, term)
    )
    return coalesce(aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(0.0))


@dataclass(frozen=True)
class Centroids:
    """The mean movie vector for each key, weighted by ``preference`` and L2-normalized.

    A key with ten rows can have a centroid with thousands of terms, so it is best consumed in the task that computes
    it. Extra columns must be constant within a key and are passed through. ``sizes`` and ``finish`` are forwarded to
    ``split_hot_keys``.
    """

    rows: DataFrame
    key: str
    movies: MovieLookup
    sizes: DataFrame
    finish: PostProcessor | None = None

    def where(self, condition: Column) -> Centroids:
        """Filter the centroids to the keys that match ``condition``."""
        return replace(
            self, rows=self.rows.where(condition), sizes=self.sizes.where(condition)
        )

    def table(self) -> DataFrame:
        """Return one row per key with its centroid vector."""
        split, passthrough_cols = self._divided()
        schema = f"{schema_of(split.ordinary, passthrough_cols)}, {VECTOR_SCHEMA}"
        combine = partial(
            _map_chunks,
            lambda chunk: chunk.select([*passthrough_cols, *VECTOR_COLUMNS]),
        )
        result = split.apply(
            self.movies,
            partial(_bucket_centroids, self.key, passthrough_cols),
            schema,
            combine,
        )
        return (
            result
            if split.hot is None
            else result.unionByName(
                _hot_centroids(split.hot, passthrough_cols, self.movies.table)
            )
        )

    def apply(
        self,
        function: Callable[[pa.Table], pa.Table],
        schema: str,
        candidates: DataFrame,
    ) -> DataFrame:
        """Apply ``function`` to the rows of ``table`` in chunks, without materializing or shuffling them.

        Each row also has its key's row count as ``n_movies`` and its ``movie_ids`` (at least those in ``candidates``).
        """
        split, passthrough_cols = self._divided()
        combine = partial(_map_chunks, function)
        # Copying movies to a bucket loads all their vectors at once, so memory is only bounded for a small catalog.
        movies = (
            self.movies
            if self.movies.fetch or fits_broadcast(self.movies.table)
            else self.movies.shared()
        )
        result = split.apply(
            movies,
            partial(_bucket_centroids, self.key, passthrough_cols),
            schema,
            combine,
        )
        if split.hot is None:
            return result
        hot_df = _hot_centroids(split.hot, passthrough_cols, self.movies.table).join(
            movie_lists(split.hot, self.key, candidates), self.key
        )
        return result.unionByName(
            apply_in_chunks(
                hot_df, BUCKET_KEYS.of(hot_df.sparkSession), function, schema
            )
        )

    def mixtures(self) -> DataFrame:
        """Return each key's centroid as a linear combination of its ``movie_ids``, with coefficients in ``shares``.

        Hot keys have too many rows for this representation, so they get an explicit vector instead.
        """
        split, _ = self._divided()
        schema = f"{schema_of(split.ordinary, [self.key])}, movie_ids array<bigint>, shares array<double>"
        result = split.apply(
            self.movies, partial(_bucket_mixtures, key=self.key), schema
        )
        if split.hot is None:
            return result.unionByName(
                self.movies.table.select(*VECTOR_COLUMNS).limit(0),
                allowMissingColumns=True,
            )
        return result.unionByName(
            _hot_centroids(split.hot, [self.key], self.movies.table),
            allowMissingColumns=True,
        )

    def _divided(self) -> tuple[HotKeySplit, list[str]]:
        split = split_hot_keys(self.rows, self.key, self.sizes, self.finish)
        return split, split.ordinary.drop("movie_id", "preference").columns


def centroids(
    rows: DataFrame, key: str, movies: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return the ``Centroids`` of ``rows`` as a DataFrame."""
    return Centroids(
        rows, key, MovieLookup(movies.select("movie_id", *VECTOR_COLUMNS)), sizes
    ).table()


def movie_lists(rows: DataFrame, key: str, candidates: DataFrame) -> DataFrame:
    """For each key, count all rows as ``n_movies`` and collect the ``movie_ids`` that appear in ``candidates``."""
    candidate_ids = candidates.select("movie_id", F.col("movie_id").alias("listed_id"))
    joined = lookup_join(
        rows.select(key, "movie_id"), candidate_ids, "movie_id", "left"
    )
    return joined.groupBy(key).agg(
        count("*").alias("n_movies"), collect_list("listed_id").alias("movie_ids")
    )


def with_similarity(
    rows: DataFrame,
    key: str,
    key_vectors: DataFrame,
    movies: DataFrame,
    explained: bool = False,
) -> DataFrame:
    """Add ``similarity``, the dot product of each row's key vector and movie vector, or 0 if either is missing.

    Also adds the other columns of ``movies`` to avoid a separate join. If ``explained`` is set, adds ``top_term``, the
    shared term with the largest contribution.
    """
    sizes = stage(rows.groupBy(key).agg(count("*").alias("n_rows")))
    key_vectors = (
        key_vectors.select(key, *VECTOR_COLUMNS)
        .dropna(subset="terms")
        .join(sizes, key, "semi")
    )
    split = split_hot_keys(
        rows.unionByName(key_vectors, allowMissingColumns=True), key, sizes
    )
    schema = _similarity_schema(rows, movies) + (", top_term int" if explained else "")
    result = split.apply(
        MovieLookup(movies),
        partial(_bucket_similarity, key=key, explained=explained),
        schema,
    )
    if split.hot is None:
        return result
    hot_df = split.hot.where(isnull("terms")).drop(*VECTOR_COLUMNS)
    return result.unionByName(
        _hot_similarity(hot_df, key, key_vectors, movies, explained)
    )


def with_centroid_similarity(
    rows: DataFrame,
    key: str,
    movies: DataFrame | MovieLookup,
    sizes: DataFrame,
    post_process: PostProcessor | None = None,
) -> DataFrame:
    """Add each row's ``similarity`` to its key's centroid, in one shuffle and without materializing the centroids."""
    movies = movies if isinstance(movies, MovieLookup) else MovieLookup(movies)
    split = split_hot_keys(rows, key, sizes, post_process)
    movies_df = movies.table
    function = partial(_bucket_centroid_similarity, key=key)
    result = split.apply(
        movies, function, _similarity_schema(split.ordinary, movies_df)
    )
    if split.hot is None:
        return result
    return result.unionByName(
        _hot_similarity(
            split.hot, key, _hot_centroids(split.hot, [key], movies_df), movies_df
        )
    )


def with_movie_similarity(
    rows: DataFrame, other_id_col: str, movies: MovieLookup
) -> DataFrame:
    """Add the dot product of the movie vectors for ``movie_id`` and ``other_id_col``, without a shuffle."""
    fetch = movies.shared().fetch

    def score_chunk(chunk: pa.Table) -> pa.Table:
        ids = [chunk[name].cast(pa.int64()) for name in ("movie_id", other_id_col)]
        movie_rows = fetch(pa.chunked_array(ids[0].chunks + ids[1].chunks))
        vectors, (movie_idx, other_idx) = SparseRows.from_arrow(movie_rows), (
            positions(col, movie_rows["movie_id"]) for col in ids
        )
        similarity = np.empty(len(chunk))
        for row_idx, key_idx, first_idx in key_chunks(ids[0], vectors.width):
            dense = vectors.take(movie_idx[first_idx]).dense(vectors.width)
            similarity[row_idx] = vectors.dot_rows(other_idx[row_idx], dense, key_idx)
        return chunk.append_column("similarity", pa.array(similarity))

    schema = f"{schema_of(rows, rows.columns)}, similarity double"
    return apply_in_chunks(rows, BUCKET_ROWS.of(rows.sparkSession), score_chunk, schema)


@dataclass(frozen=True)
class HotKeySplit:
    """Rows split into non-hot keys (``ordinary``, spread over ``n_buckets``) and hot keys (``hot``, if any)."""

    key: str
    ordinary: DataFrame
    n_buckets: int
    hot: DataFrame | None

    def apply(
        self,
        movies: MovieLookup,
        function: Callable[[pa.Table, pa.Table], Any],
        schema: str,
        combine: Callable[[Iterable], pa.Table] = stacked,
    ) -> DataFrame:
        """Apply ``function`` to each bucket of non-hot rows and a table of the distinct movies it references.

        A bucket with too many vector entries is split on key boundaries. ``combine`` merges the results into one table.
        """
        has_few_buckets = self.n_buckets <= _MAX_COPIES
        if has_few_buckets and not movies.fetch:
            rows = self.ordinary.withColumn(BUCKET, bucket_of(self.key, self.n_buckets))
            bucket_movies = (
                rows.select(BUCKET, "movie_id")
                .distinct()
                .join(movies.table, "movie_id", "left")
            )
            return apply_to_buckets(
                rows,
                bucket_movies,
                self.n_buckets,
                lambda *tables: combine([function(*tables)]),
                schema,
            )
        spark = self.ordinary.sparkSession
        key = self.key
        lookup = movies.shared()
        fetch = lookup.fetch
        count_entries = lookup.count_entries
        max_entries = BUCKET_ENTRIES.of(spark)

        def process_bucket(bucket: pa.Table) -> pa.Table:
            parts = split_to_fit(
                bucket, key, lambda rows: count_entries(rows["movie_id"]) <= max_entries
            )
            return combine(function(rows, fetch(rows["movie_id"])) for rows in parts)

        partitioned = (
            self.ordinary.repartition(self.n_buckets, key)
            if has_few_buckets
            else self.ordinary
        )
        return apply_in_chunks(
            partitioned, BUCKET_ROWS.of(spark), process_bucket, schema, key
        )


def split_hot_keys(
    rows: DataFrame,
    key: str,
    sizes: DataFrame,
    post_process: PostProcessor | None = None,
) -> HotKeySplit:
    """Split rows into hot and non-hot keys. ``sizes`` gives an upper bound on each key's row count as ``n_rows``.

    If given, ``post_process`` is applied after joining the rows to ``sizes``. The join needs no extra shuffle.
    """
    spark = rows.sparkSession
    is_hot = F.col("n_rows") > HOT_KEY_ROWS.of(spark)
    n_keys, n_hot, n_rows = sizes.agg(
        count("*"), count_if(is_hot), F.sum(when(~is_hot, F.col("n_rows")))
    ).first()
    n_buckets = choose_num_buckets(spark, n_keys, n_rows or 0)
    hot_df = None
    if n_hot:
        hot_keys = stage(sizes.where(is_hot))
        hot_df = lookup_join(
            rows, hot_keys, key, "inner" if post_process else "semi", reused=True
        )
        rows = lookup_join(rows, hot_keys, key, "anti", reused=True)
        hot_df = post_process(hot_df) if post_process else hot_df
    if post_process and fits_broadcast(sizes):
        rows = post_process(rows.join(broadcast(sizes), key))
        post_process = None
    if n_buckets > _MAX_COPIES:
        rows = rows.repartition(choose_num_tasks(spark, n_buckets), key)
    return HotKeySplit(
        key,
        post_process(rows.join(sizes.hint("merge"), key)) if post_process else rows,
        n_buckets,
        hot_df,
    )


def _similarity_schema(rows: DataFrame, movies: DataFrame) -> str:
    extra_cols = [
        name for name in movies.columns if name not in ("movie_id", *VECTOR_COLUMNS)
    ]
    return ", ".join(
        filter(
            None,
            [
                schema_of(rows, rows.columns),
                schema_of(movies, extra_cols),
                "similarity double",
            ],
        )
    )


def _hot_centroids(rows: DataFrame, kept: list[str], movies: DataFrame) -> DataFrame:
    pairs = stage(
        rows.groupBy(*kept, "movie_id").agg(F.sum("preference").alias("preference"))
    )
    nonzero_pairs = pairs.where(F.col("preference") != 0).join(
        movies.select("movie_id", *VECTOR_COLUMNS), "movie_id"
    )
    entries = vector_entries(nonzero_pairs, *kept, "preference")
    sums = entries.groupBy(*kept, "term_id").agg(
        F.sum(F.col("preference") * F.col("weight")).alias("sum")
    )
    totals = pairs.groupBy(*kept).agg(F.sum("preference").alias("total"))
    return unit_vectors(
        totals.join(sums, kept, "left").withColumn(
            "weight", try_divide("sum", "total")
        ),
        *kept,
    )


def _hot_similarity(
    rows: DataFrame,
    key: str,
    key_vectors: DataFrame,
    movies: DataFrame,
    explained: bool = False,
) -> DataFrame:
    join_keys = [key, "movie_id"]
    pairs = stage(rows.select(join_keys).distinct().join(movies, "movie_id", "left"))
    hot_vectors = key_vectors.join(pairs.select(key).distinct(), key)
    key_entries = stage(
        vector_entries(hot_vectors, key).withColumnRenamed("weight", "key_weight")
    )
    product = F.col("weight") * F.col("key_weight")
    agg_exprs = [F.sum(product).alias("similarity")]
    if explained:
        agg_exprs.append(
            F.min(struct(-F.round(product, RANK_DECIMALS), "term_id"))["term_id"].alias(
                "top_term"
            )
        )
    products = (
        lookup_join(vector_entries(pairs, *join_keys), key_entries, [key, "term_id"])
        .groupBy(join_keys)
        .agg(*agg_exprs)
    )
    scored = (
        pairs.drop(*VECTOR_COLUMNS)
        .join(products, join_keys, "left")
        .fillna(0.0, "similarity")
    )
    return lookup_join(rows, stage(scored), join_keys)


def key_chunks(
    keys: pa.ChunkedArray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of keys, yield row indices, each row's chunk-local key index, and each key's first row index."""
    codes = positions(keys, pc.unique(keys)).astype(np.int64)
    order = np.argsort(codes, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    chunk_size = max(_DENSE_CELLS // width, 1)
    for start in range(0, len(offsets) - 1, chunk_size):
        bounds = offsets[start : start + chunk_size + 1]
        row_idx = order[bounds[0] : bounds[-1]]
        yield row_idx, codes[row_idx] - start, order[bounds[:-1]]


def unit_centroids(
    vectors: SparseRows,
    movie_idx: np.ndarray,
    preference: np.ndarray,
    key_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one normalized centroid row per key, and the scale factors applied to the weighted sums."""
    is_nonzero = preference != 0
    totals = np.bincount(key_idx, preference)
    sums = vectors.sum_by(
        movie_idx[is_nonzero],
        preference[is_nonzero],
        key_idx[is_nonzero],
        (len(totals), vectors.width),
    )
    norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))
    divisors = np.where(norms >= EPSILON * totals, norms, totals)
    scales = 1 / np.where(divisors > 0, divisors, 1)
    sums *= scales[:, None]
    return sums, scales


def _group_into_lists(
    key_idx: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(np.bincount(key_idx))), values
    )


def _bucket_centroids(
    key: str, kept: list[str], rows: pa.Table, movies: pa.Table
) -> Iterator[pa.RecordBatch]:
    vectors = SparseRows.from_arrow(movies)
    ids = rows["movie_id"].combine_chunks()
    movie_idx = positions(rows["movie_id"], movies["movie_id"])
    preference = rows["preference"].to_numpy()
    for row_idx, key_idx, first_idx in key_chunks(rows[key], vectors.width):
        dense, _ = unit_centroids(
            vectors, movie_idx[row_idx], preference[row_idx], key_idx
        )
        key_rows = (
            rows.select(kept)
            .take(first_idx)
            .append_column("n_movies", pa.array(np.bincount(key_idx)))
        )
        key_rows = key_rows.append_column(
            "movie_ids", _group_into_lists(key_idx, ids.take(row_idx))
        )
        yield from SparseRows.from_dense(dense).append_to(key_rows).to_batches()


def _map_chunks(
    function: Callable[[pa.Table], pa.Table], parts: Iterable[Iterator[pa.RecordBatch]]
) -> pa.Table:
    return stacked(map(function, coalesce_batches(chain.from_iterable(parts))))


def _bucket_mixtures(rows: pa.Table, movies: pa.Table, key: str) -> pa.Table:
    vectors = SparseRows.from_arrow(movies)
    ids = rows["movie_id"].cast(pa.int64()).combine_chunks()
    movie_idx = positions(rows["movie_id"], movies["movie_id"])
    preference = rows["preference"].to_numpy()
    chunks = []
    for row_idx, key_idx, first_idx in key_chunks(rows[key], vectors.width):
        _, scales = unit_centroids(
            vectors, movie_idx[row_idx], preference[row_idx], key_idx
        )
        list_arrays = _group_into_lists(key_idx, ids.take(row_idx)), _group_into_lists(
            key_idx, preference[row_idx] * scales[key_idx]
        )
        chunks.append(
            pa.table(
                [rows[key].take(first_idx), *list_arrays], [key, "movie_ids", "shares"]
            )
        )
    return stacked(chunks)


def _bucket_centroid_similarity(rows: pa.Table, movies: pa.Table, key: str) -> pa.Table:
    vectors = SparseRows.from_arrow(movies)
    movie_idx = positions(rows["movie_id"], movies["movie_id"])
    preference = rows["preference"].to_numpy()
    width = vectors.width
    similarity = np.empty(len(rows))
    for row_idx, key_idx, _ in key_chunks(rows[key], width):
        dense, _ = unit_centroids(
            vectors, movie_idx[row_idx], preference[row_idx], key_idx
        )
        similarity[row_idx] = vectors.dot_rows(movie_idx[row_idx], dense, key_idx)
    return _append_similarity(rows, movies, movie_idx, similarity)


def _bucket_similarity(
    bucket: pa.Table, movies: pa.Table, key: str, explained: bool
) -> pa.Table:
    is_vector = pc.is_valid(bucket["terms"])
    rows = bucket.drop_columns(list(VECTOR_COLUMNS)).filter(pc.invert(is_vector))
    key_vectors = bucket.filter(is_vector)
    vectors = SparseRows.from_arrow(movies)
    movie_idx = positions(rows["movie_id"], movies["movie_id"])
    # A key without a vector maps to a null row, which is treated as the zero vector.
    vector_idx = pc.index_in(rows[key], value_set=key_vectors[key])
    width = max(vectors.width, SparseRows.from_arrow(key_vectors).width)
    similarity = np.empty(len(rows))
    top_term = np.full(len(rows), -1, np.int32)
    for row_idx, key_idx, first_idx in key_chunks(rows[key], width):
        dense = SparseRows.from_arrow(
            key_vectors.take(vector_idx.take(first_idx))
        ).dense(width)
        similarity[row_idx] = vectors.dot_rows(movie_idx[row_idx], dense, key_idx)
        if explained:
            row_vectors = vectors.take(movie_idx[row_idx])
            products = row_vectors.products(dense, key_idx)
            top_entries = row_vectors.keep(products != 0).strongest(
                1, products[products != 0].round(RANK_DECIMALS)
            )
            top_term[row_idx[top_entries.rows]] = top_entries.terms
    scored = _append_similarity(rows, movies, movie_idx, similarity)
    return (
        scored.append_column("top_term", pa.array(top_term, mask=top_term < 0))
        if explained
        else scored
    )


def _append_similarity(
    rows: pa.Table, movies: pa.Table, movie_idx: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    for name in movies.drop_columns(["movie_id", *VECTOR_COLUMNS]).column_names:
        rows = rows.append_column(name, movies[name].take(movie_idx))
    return rows.append_column("similarity", pa.array(similarity))
