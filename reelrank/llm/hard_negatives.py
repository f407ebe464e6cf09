"""Hard negative mining for contrastive training: find rows with a different label that score nearly as high as a positive.

Rows are hash-partitioned into blocks and anchors into pages, both of bounded size regardless of labels or vectors. A
task scans one tile (a block-page pair) with ``vertical_scan`` and emits only the top-k rows per score window. Blocks are
scanned in waves of increasing size, and each wave's results raise the windows' lower bounds for the next. The result is exact.

The search for positives partitions each label separately, so an anchor is never compared with rows of other labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from reelrank.functions.sparse import concat_ranges
from reelrank.llm.vertical_scan import ColumnBlock
from reelrank.operators.buckets import (
    BUCKET,
    apply_to_buckets,
    bucket_of,
    growing_ranges,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_k_per_group
from reelrank.runtime import Limit
from reelrank.sources.scratch import stage

# Number of vector components per block of rows and per page of anchors.
BLOCK_CELLS = Limit("spark.reelrank.llm.blockCells", 2_000_000)

_MIN_BLOCK_ROWS = 1_000
# Number of blocks in the first wave, and the factor by which each later wave grows the number of blocks scanned.
_WAVE_GROWTH = 16
# Inner products fit in 64 bits as long as each vector's squared norm is below this limit.
_SCORE_LIMIT = 2**62
_WINDOW_KEYS = ["anchor_id", "window_id"]
_CANDIDATE_SCHEMA = "anchor_id long, window_id long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for mining ``n_positives`` per anchor and ``n_negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score; higher-scoring rows are
    likely mislabelled. Each component ``x`` is quantized to ``floor(scale * x)``, so scores and ties are exact.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``; other columns are used only by ``is_anchor``. Rows
    are ranked by descending inner product, with ties broken by smallest id. A positive that scores below zero has an
    empty score window.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its norm is
    so large that a score could overflow 64 bits. Rows are deduplicated by id, keeping the smallest by label and vector.
    Shorter vectors are zero-padded. The result is empty if the input is empty or has no anchors.
    """
    index = _BlockedEmbeddings(
        stage(_quantize_embeddings(embeddings, is_anchor, config.scale))
    )
    unbounded_windows = index.anchors.select("anchor_id").withColumns(
        {
            "window_id": col("anchor_id"),
            "low": lit(-_SCORE_LIMIT),
            "high": lit(_SCORE_LIMIT),
        }
    )
    positives = index.best_of_own_label(unbounded_windows, config.n_positives).select(
        "anchor_id",
        col("vec_id").alias("window_id"),
        col("score").alias("positive_score"),
    )
    one_percent = col("positive_score").cast("decimal(19, 0)") / 100
    bounds = {
        "low": ceil(one_percent * config.low_percent),
        "high": floor(one_percent * config.high_percent),
    }
    windows = positives.select(
        *_WINDOW_KEYS,
        *(_clamp_score(bound).alias(name) for name, bound in bounds.items()),
    )
    negatives = index.best_of_other_labels(
        windows.where("low <= high"), config.n_negatives
    )
    return negatives.join(positives, _WINDOW_KEYS).select(
        "anchor_id",
        col("window_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


class _BlockedEmbeddings:
    """A tiled search index over staged rows of ``vec_id``, ``label``, ``vector`` and ``is_anchor``.

    Both search methods return the top ``k`` rows per anchor and window with a ``score`` between ``low`` and ``high``.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        row_count = col("n_rows")
        anchor_count = col("n_anchors")
        counts = rows.groupBy("label").agg(
            F.count("*"), count_if("is_anchor"), F.max(size("vector"))
        )
        label_stats = stage(counts.toDF("label", "n_rows", "n_anchors", "width"))
        aggs = (
            F.sum(row_count),
            F.sum(anchor_count),
            F.max("width"),
            F.max(row_count),
            F.sum(row_count.cast("double") * anchor_count),
        )
        n_rows, n_anchors, dim, max_label_rows, n_same_label_pairs = (
            value or 1 for value in label_stats.agg(*aggs).first()
        )

        max_rows = max(BLOCK_CELLS.of(spark) // dim, 1)
        min_blocks = min(
            spark.sparkContext.defaultParallelism, n_rows // _MIN_BLOCK_ROWS
        )
        self._n_blocks = max(math.ceil(n_rows / max_rows), min_blocks)
        self._n_pages = math.ceil(n_anchors / max_rows)
        self._rows = rows.drop("is_anchor")
        self.anchors = rows.where("is_anchor").select(
            col("vec_id").alias("anchor_id"), "label", "vector"
        )

        rows_per_block = math.ceil(n_rows / self._n_blocks)
        self._own_tilings = label_stats.where(anchor_count > 0).select(
            "label",
            ceil(row_count / rows_per_block).alias("n_blocks"),
            ceil(anchor_count / max_rows).alias("n_pages"),
        )
        self._most_own_blocks = math.ceil(max_label_rows / rows_per_block)
        # Each row is replicated once per page of its label, and small labels share a bucket.
        self._n_own_buckets = self._n_blocks + int(
            n_same_label_pairs / max_rows / rows_per_block
        )

    def best_of_own_label(self, windows: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows per window that share the anchor's label, excluding the anchor itself."""
        return self._in_waves(windows, k, self._most_own_blocks, self._scan_own_label)

    def best_of_other_labels(self, windows: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows per window whose label differs from the anchor's."""
        return self._in_waves(windows, k, self._n_blocks, self._scan_other_labels)

    def _in_waves(
        self,
        windows: DataFrame,
        k: int,
        n_blocks: int,
        scan: Callable[[DataFrame, range, int], DataFrame],
    ) -> DataFrame:
        top_k = None
        for blocks in growing_ranges(n_blocks, _WAVE_GROWTH, _WAVE_GROWTH):
            if top_k is None:
                candidates = scan(self._asking(windows), blocks, k)
            else:
                kth_scores = top_k.where(col("rank") == k).select(
                    *_WINDOW_KEYS, "score"
                )
                narrowed = windows.join(kth_scores, _WINDOW_KEYS, "left").withColumn(
                    "low", greatest("low", "score")
                )
                candidates = scan(self._asking(narrowed), blocks, k).unionByName(
                    top_k.drop("rank")
                )
            top_k = stage(
                top_k_per_group(candidates, _WINDOW_KEYS, [desc("score"), "vec_id"], k)
            )
        return top_k

    def _asking(self, windows: DataFrame) -> DataFrame:
        anchor_windows = windows.groupBy("anchor_id").agg(
            collect_list(array("window_id", "low", "high")).alias("windows")
        )
        return self.anchors.join(anchor_windows, "anchor_id")

    def _scan_own_label(self, anchors: DataFrame, blocks: range, k: int) -> DataFrame:
        n_blocks, n_pages, block, page = map(
            col, ["n_blocks", "n_pages", "block", "page"]
        )
        tiled_anchors = (
            lookup_join(anchors, self._own_tilings, "label", like=self.anchors)
            .where(n_blocks > blocks[0])
            .withColumn("page", pmod(xxhash64("anchor_id"), n_pages))
            .withColumn(
                "block",
                explode(sequence(lit(blocks[0]), least(lit(blocks[-1]), n_blocks - 1))),
            )
        )
        rows = (
            lookup_join(self._rows, self._own_tilings, "label")
            .withColumn("block", pmod(xxhash64("vec_id"), n_blocks))
            .where(block.between(blocks[0], blocks[-1]))
            .withColumn("page", explode(sequence(lit(0), n_pages - 1)))
        )
        # Tile ids are unique within a label. If ids collide across labels, the scan's bitmap filters out the other label.
        tile_id = F.hash("label") + block * n_pages + page
        tile_cols = {
            "tile": tile_id,
            BUCKET: pmod(tile_id, self._n_own_buckets).cast("int"),
        }
        sides = (
            side.withColumns(tile_cols).drop("n_blocks", "n_pages", "block", "page")
            for side in (tiled_anchors, rows)
        )
        return apply_to_buckets(
            *sides,
            self._n_own_buckets,
            partial(_scan_matching_tiles, k=k),
            _CANDIDATE_SCHEMA,
        )

    def _scan_other_labels(
        self, anchors: DataFrame, blocks: range, k: int
    ) -> DataFrame:
        n_pages = self._n_pages
        n_tiles = self._n_pages * len(blocks)
        page_tiles = sequence(
            bucket_of("anchor_id", n_pages), lit(n_tiles - 1), lit(n_pages)
        )
        first_tile = (bucket_of("vec_id", self._n_blocks) - blocks[0]) * n_pages
        rows = self._rows.where(first_tile.between(0, n_tiles - 1))
        return apply_to_buckets(
            anchors.withColumn(BUCKET, explode(page_tiles)),
            rows.withColumn(
                BUCKET, explode(sequence(first_tile, first_tile + n_pages - 1))
            ),
            n_tiles,
            partial(_scan_tile, k=k, same_label=False),
            _CANDIDATE_SCHEMA,
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        scaled.alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # A null component makes this sum null, and Spark orders NaN above any number, so the filter drops both.
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2
    )
    valid_rows = rows.dropna(subset=["vec_id", "label"]).where(
        squared_norm < _SCORE_LIMIT
    )
    row = struct(
        "label",
        transform("vector", lambda value: floor(value).cast("int")).alias("vector"),
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(
        F.min(row).alias("row"), bool_or("is_anchor").alias("is_anchor")
    )
    return deduplicated.select("vec_id", "row.*", "is_anchor")


def _clamp_score(bound: Column) -> Column:
    return greatest(least(bound, lit(_SCORE_LIMIT)), lit(-_SCORE_LIMIT)).cast("long")


def _scan_matching_tiles(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    pages = _split_by_tile(anchors)
    blocks = _split_by_tile(rows)
    results = [
        _scan_tile(page, blocks[tile_id], k, same_label=True)
        for tile_id, page in pages.items()
        if tile_id in blocks
    ]
    return pa.concat_tables(results).combine_chunks() if results else pa.table({})


def _split_by_tile(rows: pa.Table) -> dict[int, pa.Table]:
    rows = rows.sort_by("tile")
    tile_ids, starts, counts = np.unique(
        rows["tile"].to_numpy(), return_index=True, return_counts=True
    )
    return {
        tile_id: rows.slice(start, count)
        for tile_id, start, count in zip(tile_ids, starts, counts)
    }


def _scan_tile(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    rows = rows.sort_by("vec_id")
    dim = max(
        pc.max(pc.list_value_length(side["vector"])).as_py() for side in (anchors, rows)
    )
    anchor_vectors = _padded(anchors["vector"], dim)
    labels = pc.unique(rows["label"])
    block = ColumnBlock(
        _padded(rows["vector"], dim), np.abs(anchor_vectors).max(axis=0)
    )
    anchor_labels = pc.index_in(anchors["label"], labels).fill_null(-1).to_numpy()
    row_labels = pc.index_in(rows["label"], labels).to_numpy()
    vec_ids, window_keys, hits = rows["vec_id"].to_numpy(), [], []
    for anchor_id, label, vector, windows in zip(
        anchors["anchor_id"].to_numpy(),
        anchor_labels,
        anchor_vectors,
        anchors["windows"].to_pylist(),
    ):
        candidate_mask = (
            (row_labels == label) & (vec_ids != anchor_id)
            if same_label
            else row_labels != label
        )
        window_keys += [(anchor_id, window_id) for window_id, _, _ in windows]
        hits += block.search(vector, candidate_mask, np.array(windows)[:, 1:], k)
    positions, scores = map(np.concatenate, zip(*hits))
    anchor_ids, window_ids = np.repeat(
        window_keys, [len(hit_positions) for hit_positions, _ in hits], axis=0
    ).T
    return pa.table(
        {
            "anchor_id": anchor_ids,
            "window_id": window_ids,
            "vec_id": vec_ids[positions],
            "score": scores,
        }
    )


def _padded(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
