"""K-means segmentation of users by taste vector."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    size,
    unwrap_udt,
    when,
)

from reelrank.functions.draws import DEFAULT_SEED, draw
from reelrank.functions.ratings import EPSILON, RANK_DECIMALS
from reelrank.functions.sparse import VECTOR_COLUMNS, VECTOR_SCHEMA, SparseRows
from reelrank.operators.buckets import (
    apply_in_chunks,
    coalesce_batches,
    positions,
    schema_of,
    split_table,
    stacked,
)
from reelrank.operators.ml_vectors import stage_ml_vectors
from reelrank.operators.vectors import Centroids
from reelrank.sources.scratch import stage

_USERS_PER_PARTITION = 5_000
# Number of users sampled to compute the initial centres.
_INIT_SAMPLE_USERS = 5_000
# Batch sizes within a task: users per movie lookup, and users per dense matrix of taste vectors.
_USERS_PER_PILE, _USERS_PER_MATRIX = 20_000, 200
# Converged when at most this fraction of users is closer to another centre than to their own by more than the gap.
_MISPLACED_SHARE, _MISPLACED_GAP = 0.005, 1e-3
_MAX_ITERATIONS = 200
_SEGMENT_STATS_SCHEMA = (
    "segment int, n_users bigint, n_misplaced bigint, total array<double>"
)


@dataclass(frozen=True)
class Segments:
    """``members`` holds each user's segment and squared distance to its centre.

    ``centres`` holds each segment's ``n_users`` and its ``centre``, the mean weight of every term.
    """

    members: DataFrame
    centres: DataFrame


def segment_users(
    tastes: DataFrame, n_users: int, n_terms: int, k: int = 8, seed: int = DEFAULT_SEED
) -> Segments:
    """Cluster the non-zero tastes of about ``n_users`` users into ``k`` segments, capped by the number of tastes."""
    assigned = _k_means(
        stage_ml_vectors(tastes.where(size("terms") > 0), n_terms), n_users, k, seed
    )
    centre = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    while True:
        centres = stage(
            assigned.groupBy("segment").agg(count("*").alias("n_users"), centre)
        )
        # Safe to collect: the size is bounded by k times the vocabulary size, regardless of the number of users.
        by_segment = {row.segment: row.centre for row in centres.collect()}
        matrix = np.array(
            [by_segment.get(segment, np.zeros(n_terms)) for segment in range(k)]
        )
        members = assigned.select(
            "user_id", "segment", _sq_distance_to(matrix).alias("sq_distance")
        )

        outlier = (
            members.orderBy(desc("sq_distance"), "user_id").first()
            if len(by_segment) < k
            else None
        )
        if outlier is None or outlier.sq_distance < EPSILON:
            return Segments(members, centres)
        # K-means can leave a segment empty. Reseed it with the user farthest from their centre.
        reassignment = when(
            col("user_id") == outlier.user_id, min(set(range(k)) - set(by_segment))
        )
        assigned = assigned.withColumn("segment", coalesce(reassignment, "segment"))


def segment_centroids(
    tastes: Centroids,
    n_users: int,
    n_terms: int,
    k: int = 8,
    seed: int = DEFAULT_SEED,
    n_start: int = _INIT_SAMPLE_USERS,
) -> Segments:
    """Cluster like ``segment_users``, but scale to any number of users by not storing their vectors.

    The initial centres come from clustering a sample of ``n_start`` users. Lloyd's algorithm then runs over all users
    until convergence, representing each taste as a weighted sum of its few movie vectors.
    """
    if n_users <= n_start:
        return segment_users(tastes.table(), n_users, n_terms, k, seed)
    tastes = replace(tastes, movies=tastes.movies.shared())
    mixtures = stage(tastes.mixtures())
    read_batch = partial(_Mixtures, tastes.movies.fetch, n_terms)
    key_schema = schema_of(mixtures, ["user_id"])

    def assign_users(assign_by: np.ndarray, centres: np.ndarray) -> DataFrame:
        schema = f"{key_schema}, segment int, sq_distance double"
        return apply_in_chunks(
            mixtures,
            _USERS_PER_PILE,
            lambda batch: read_batch(batch).members(assign_by, centres),
            schema,
        )

    def build_vectors(users: DataFrame) -> DataFrame:
        def materialize_batch(batch: pa.Table) -> pa.Table:
            return stacked(
                read_batch(chunk).vectors()
                for chunk in split_table(batch, _USERS_PER_MATRIX)
            )

        selected = mixtures.join(broadcast(users.select("user_id")), "user_id")
        return apply_in_chunks(
            selected,
            _USERS_PER_MATRIX,
            materialize_batch,
            f"{key_schema}, {VECTOR_SCHEMA}",
        )

    centres = np.zeros((k, n_terms))
    sample = (
        assign_users(centres[:1], centres[:1])
        .orderBy(draw(seed, "segments", "user_id"), "user_id")
        .limit(n_start)
    )
    initial_segments = segment_users(build_vectors(sample), n_start, n_terms, k, seed)
    for row in initial_segments.centres.collect():
        centres[row.segment] = row.centre
    if not centres.any():
        return initial_segments

    # Each iteration assigns users to the nearest centre, then uses the segment means as the next centres.
    assign_by, (sizes, _, centres) = centres, _run_lloyd_iteration(
        mixtures, read_batch, centres, centres
    )
    for _ in range(_MAX_ITERATIONS):
        next_centres = centres
        if not sizes.all():
            # K-means can leave a segment empty. Reseed it with the user farthest from their centre.
            candidates = assign_users(assign_by, centres).where(
                F.round("sq_distance", RANK_DECIMALS) > 0
            )
            farthest = candidates.orderBy(
                desc(F.round("sq_distance", RANK_DECIMALS)), "user_id"
            ).limit(1)
            if outlier := build_vectors(farthest).first():
                next_centres = centres.copy()
                next_centres[sizes.argmin(), outlier.terms] = outlier.weights
        new_sizes, n_misplaced, means = _run_lloyd_iteration(
            mixtures, read_batch, assign_by, next_centres
        )
        if next_centres is centres and n_misplaced <= _MISPLACED_SHARE * sizes.sum():
            break
        assign_by, sizes, centres = next_centres, new_sizes, means
    non_empty = np.flatnonzero(sizes).astype(np.int32)
    table = pa.table(
        {
            "segment": non_empty,
            "n_users": sizes[non_empty],
            "centre": list(centres[non_empty]),
        }
    )
    return Segments(
        assign_users(assign_by, centres), mixtures.sparkSession.createDataFrame(table)
    )


class _Mixtures:
    """The non-zero tastes in a batch of ``Centroids.mixtures`` rows. An all-zero centre marks an empty segment."""

    def __init__(
        self, fetch: Callable[[pa.ChunkedArray], pa.Table], n_terms: int, rows: pa.Table
    ):
        ids = pc.list_flatten(rows["movie_ids"])
        movies = fetch(ids)
        lengths = pc.list_value_length(rows["shares"]).fill_null(0).to_numpy()
        shares = SparseRows(
            lengths,
            positions(ids, movies["movie_id"]),
            pc.list_flatten(rows["shares"]).to_numpy(),
        )
        self._movies = SparseRows.from_arrow(movies)
        precomputed = SparseRows.from_arrow(rows)
        nonzero = np.flatnonzero(
            np.bincount(shares.rows, self._movies.lengths[shares.terms], len(rows))
            + precomputed.lengths
        )
        self._shares = shares.take(nonzero)
        self._spelled = precomputed.take(nonzero)
        self._n_terms = n_terms
        self._users = rows.select(["user_id"]).take(nonzero)

    def sq_distances(self, *centre_sets: np.ndarray) -> list[np.ndarray]:
        """Return one taste-by-centre matrix of squared distances for each set of centres."""
        centres = np.vstack(centre_sets)
        dot_products = self._shares.times(
            self._movies.times(centres.T)
        ) + self._spelled.times(centres.T)
        sq_norms = np.where(centres.any(axis=1), (centres**2).sum(axis=1), np.inf)
        return np.hsplit(
            np.maximum(1 + sq_norms - 2 * dot_products, 0), len(centre_sets)
        )

    def sums(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the taste vectors by group."""
        shares = self._shares
        shape = (n_groups, self._n_terms)
        user_indices = np.arange(len(groups))
        keys, inverse = np.unique(
            shares.terms * np.int64(n_groups) + shares.per_entry(groups),
            return_inverse=True,
        )
        movie_sums = self._movies.sum_by(
            keys // n_groups,
            np.bincount(inverse, shares.weights),
            keys % n_groups,
            shape,
        )
        return movie_sums + self._spelled.sum_by(
            user_indices, np.ones(len(groups)), groups, shape
        )

    def vectors(self) -> pa.Table:
        """Return each user's taste vector as terms and weights."""
        n_users = len(self._users)
        return SparseRows.from_dense(self.sums(np.arange(n_users), n_users)).append_to(
            self._users
        )

    def members(self, assign_by: np.ndarray, centres: np.ndarray) -> pa.Table:
        """Return each user's nearest segment in ``assign_by`` and the squared distance to its centre in ``centres``."""
        assignment_distances, distances = self.sq_distances(assign_by, centres)
        segment = _nearest_centre(assignment_distances)
        sq_dist = distances[np.arange(len(segment)), segment]
        return pa.table(
            {
                "user_id": self._users["user_id"],
                "segment": segment.astype(np.int32),
                "sq_distance": sq_dist,
            }
        )


def _nearest_centre(sq_distances: np.ndarray) -> np.ndarray:
    return sq_distances.round(RANK_DECIMALS).argmin(axis=1)


def _run_lloyd_iteration(
    mixtures: DataFrame,
    read_batch: Callable[[pa.Table], _Mixtures],
    prev_centres: np.ndarray,
    centres: np.ndarray,
) -> tuple[np.ndarray, int, np.ndarray]:
    """Assign users to ``centres``; return segment sizes, the count misassigned by ``prev_centres``, and the means."""
    k = len(centres)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(k, np.int64)
        misplaced = np.zeros(k, np.int64)
        totals = np.zeros_like(centres)
        for users in map(read_batch, coalesce_batches(batches, _USERS_PER_PILE)):
            prev_distances, distances = users.sq_distances(prev_centres, centres)
            segment = _nearest_centre(distances)
            gaps = distances[
                np.arange(len(segment)), _nearest_centre(prev_distances)
            ] - distances.min(axis=1)
            sizes += np.bincount(segment, minlength=k)
            misplaced += np.bincount(segment[gaps > _MISPLACED_GAP], minlength=k)
            totals += users.sums(segment, k)
        columns = [np.arange(k, dtype=np.int32), sizes, misplaced, list(totals)]
        yield pa.record_batch(
            columns, names=["segment", "n_users", "n_misplaced", "total"]
        )

    total = vector_to_array(Summarizer.sum(array_to_vector(col("total"))))
    stats = (
        mixtures.mapInArrow(aggregate_partition, _SEGMENT_STATS_SCHEMA)
        .groupBy("segment")
        .agg(F.sum("n_users"), F.sum("n_misplaced"), total)
    )
    _, sizes, misplaced, totals = map(np.array, zip(*sorted(stats.collect())))
    return sizes, misplaced.sum(), totals / np.maximum(sizes, 1)[:, None]


def _k_means(points: DataFrame, n_points: int, k: int, seed: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("segment", lit(0))
    # MLlib's initialization depends on the row layout, so derive the partition count from the user count alone.
    partitioned = points.repartition(
        math.ceil(n_points / _USERS_PER_PARTITION), "user_id"
    )
    k_means = KMeans(
        k=k, seed=seed, maxIter=200, tol=1e-3, solver="row", predictionCol="segment"
    )
    return k_means.fit(partitioned.sortWithinPartitions("user_id")).transform(points)


def _sq_distance_to(centres: np.ndarray) -> Column:
    @arrow_udf("double")
    def sq_distance(segment: pa.Array, terms: pa.Array, weights: pa.Array) -> pa.Array:
        tastes = SparseRows.from_arrow(pa.table([terms, weights], VECTOR_COLUMNS))
        labels = segment.to_numpy()
        sq_norms = (
            np.bincount(tastes.rows, tastes.weights**2, len(tastes))
            + (centres**2).sum(axis=1)[labels]
        )
        return pa.array(
            np.maximum(
                sq_norms - 2 * tastes.dot_rows(np.arange(len(labels)), centres, labels),
                0.0,
            )
        )

    vector = unwrap_udt("features")
    return sq_distance("segment", vector["indices"], vector["values"])
