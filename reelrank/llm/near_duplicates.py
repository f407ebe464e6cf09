"""Near-duplicate detection: MinHash LSH candidates, filtered by odd sketches and verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated to one representative, the one with the smallest id.
2. Representatives are bucketed by band key. Before any text is shuffled, a representative is dropped from a bucket
   in which no other sketch is close to its own.
3. Overlapping buckets form clusters, and each cluster is split into blocks of bounded size. A task compares the
   texts of one block with each other and with the cluster's pivot, its most central text. This resolves all
   single-block clusters, and nearly all of a very large group of near duplicates, in linear time.
4. Only texts not connected to their pivot are compared across blocks, and only with blocks that share one of their
   rarest shingles. This prefix filter has no false negatives and skips texts that share only boilerplate.

Tasks return one label per text, never pairs, and no bucket or cluster is capped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelrank.llm.batches import count_per_segment, with_text_fields
from reelrank.llm.columns import unpack_row, pack_row, text_or_empty
from reelrank.llm.components import connected_components
from reelrank.llm.minhash import SUMMARY_FIELDS, MinHash
from reelrank.operators.joins import lookup_join
from reelrank.runtime import Limit
from reelrank.sources.files import write_table
from reelrank.sources.scratch import make_scratch_path, scratch_scope, stage

# Average number of texts and shingles per block. A task holds at most two blocks.
BLOCK_TEXTS = Limit("spark.reelrank.llm.blockTexts", 1_000)
BLOCK_SHINGLES = Limit("spark.reelrank.llm.blockShingles", 500_000)
# Maximum bucket size whose sketches are compared within one row. Larger buckets are compared block by block.
ROW_SKETCHES = Limit("spark.reelrank.llm.rowSketches", 32)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is its own id.
    Null, empty and blank texts have no shingles and match nothing; texts are never truncated. A row with a null
    id also matches nothing, so its component is null and it is kept. Duplicate rows get identical results, and
    other columns are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    output_path = make_scratch_path(spark)
    with scratch_scope(spark):
        summaries = stage(
            with_text_fields(texts, minhash.summarize, SUMMARY_FIELDS).drop("text")
        )
        unique_sets = stage(
            summaries.where("id IS NOT NULL AND n_shingles > 0")
            .groupBy("set_key")
            .agg(
                F.min("id").alias("id"),
                *(
                    first(name).alias(name)
                    for name in ("n_shingles", "bands", "sketch")
                ),
            )
        )
        components = connected_components(
            _find_verified_pairs(texts, unique_sets, minhash)
        )
        groups = unique_sets.join(components, "id", "left").select(
            "set_key", coalesce("component", "id").alias("group")
        )
        rows = lookup_join(
            summaries.select("id", "n_shingles", "set_key"), groups, "set_key", "left"
        )
        component = when(col("id").isNotNull(), coalesce("group", "id"))
        columns = component.alias("component_id"), component.eqNullSafe(
            col("id")
        ).alias("kept")
        return write_table(
            rows.select(col("id").alias("doc_id"), "n_shingles", *columns), output_path
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns, deduplicated by non-null ``doc_id``."""
    kept_ids = (
        near_duplicate_groups(docs, minhash)
        .where("kept")
        .select(col("doc_id").alias("id"))
        .distinct()
    )
    rows = pack_row(docs, id=col("doc_id").cast("long"), lot=xxhash64(text_or_empty()))
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("lot"))
    deduplicated = (
        rows.join(kept_ids, "id").withColumn("copy", row_number).where("copy = 1")
    )
    return unpack_row(deduplicated).union(docs.where(col("doc_id").isNull()))


def _find_verified_pairs(
    texts: DataFrame, unique_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return id pairs with the same connected components as the graph of all verified matches."""
    plan = _plan_blocks(
        _bucket_members(unique_sets, minhash.max_distance()), unique_sets
    )
    candidate_texts = texts.join(plan.hint("shuffle_hash"), "id")
    candidates = stage(
        candidate_texts.groupBy(*plan.columns).agg(F.max("text").alias("text"))
    )

    is_pivot = col("id") == col("pivot")
    target_blocks = when(is_pivot, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array("block")
    )
    tiles = candidates.withColumn("block", explode(target_blocks)).withColumns(
        {"tile": col("block"), "label": col("id"), "may_go_on": col("n_blocks") > 1}
    )
    labels = stage(_label_tiles(tiles, minhash))

    edges = labels.select("id", "label")
    multi_block = candidates.where((col("n_blocks") > 1) & ~is_pivot)
    if multi_block.isEmpty():
        return edges
    return edges.union(
        _label_tiles(_remaining_tiles(multi_block, labels, minhash), minhash).select(
            "id", "label"
        )
    )


def _bucket_members(unique_sets: DataFrame, max_distance: int) -> DataFrame:
    """Return the candidates in each LSH bucket: ``bucket``, ``id``, and the bucket's ``size`` and ``first`` id."""
    entries = unique_sets.select("id", explode("bands").alias("bucket"))
    shared = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("id").alias("first"))
        .where("size > 1")
    )
    members = stage(lookup_join(entries, shared.hint("shuffle_hash"), "bucket"))
    is_small_bucket = col("size") <= ROW_SKETCHES.of(unique_sets.sparkSession)

    def has_similar_sketch(entry: Column) -> Column:
        def is_similar(other: Column) -> Column:
            popcounts = zip_with(
                entry["sketch"],
                other["sketch"],
                lambda a, b: bit_count(a.bitwiseXOR(b)),
            )
            return (entry["id"] != other["id"]) & (
                aggregate(popcounts, lit(0), lambda a, b: a + b) <= max_distance
            )

        return exists("sketches", is_similar)

    filtered = (
        members.where(is_small_bucket)
        .join(unique_sets.select("id", "sketch"), "id")
        .groupBy("bucket")
        .agg(collect_list(struct("id", "sketch")).alias("sketches"))
        .select("bucket", F.filter("sketches", has_similar_sketch)["id"].alias("ids"))
        .selectExpr(
            "bucket",
            "size(ids) AS size",
            "array_min(ids) AS first",
            "explode_outer(ids) AS id",
        )
        .where(col("id").isNotNull())
    )
    return stage(members.where(~is_small_bucket).unionByName(filtered))


def _plan_blocks(members: DataFrame, unique_sets: DataFrame) -> DataFrame:
    """Return each candidate's ``cluster``, ``load`` (fraction of a block), ``block``, ``pivot`` and ``n_blocks``."""
    spark = members.sparkSession
    block_fraction = greatest(
        col("n_shingles") / BLOCK_SHINGLES.of(spark), lit(1 / BLOCK_TEXTS.of(spark))
    )
    # Cap the load so that even the longest texts fit two per block.
    load = least(block_fraction, lit(0.5))
    candidates = stage(
        members.groupBy("id")
        .agg(F.sum("size").alias("centrality"))
        .join(unique_sets.select("id", load.alias("load")), "id")
        .join(connected_components(members.select("id", "first")), "id", "left")
        .select(
            "id", "load", "centrality", coalesce("component", "id").alias("cluster")
        )
    )
    clusters = candidates.groupBy("cluster").agg(
        max_by("id", struct("centrality", "id")).alias("pivot"),
        ceil(F.sum("load")).alias("n_blocks"),
    )
    plan = lookup_join(candidates.drop("centrality"), stage(clusters), "cluster")
    return plan.withColumn("block", pmod(xxhash64("id"), "n_blocks"))


def _remaining_tiles(
    multi_block: DataFrame, labels: DataFrame, minhash: MinHash
) -> DataFrame:
    """Replicate each text of a multi-block cluster to every block pair in which it may have an undiscovered match.

    Texts not connected to their pivot are reassigned to blocks with negative ids. The other texts only need to be
    compared with those blocks.
    """
    labelled = stage(multi_block.drop("text").join(labels, "id"))
    unresolved_counts = (
        labelled.where("NOT settled")
        .groupBy("cluster")
        .agg(ceil(F.sum("load")).alias("n_loose"))
    )
    unresolved_block = -1 - pmod(xxhash64("id"), "n_loose")
    reassigned = lookup_join(labelled, unresolved_counts, "cluster").select(
        *("id", "cluster", "n_of_pivot", "own"),
        when(col("settled"), col("block")).otherwise(unresolved_block).alias("block"),
        when(col("settled"), col("pivot")).otherwise(col("label")).alias("label"),
    )
    prefix_entries = stage(_prefix_filter_buckets(stage(reassigned), minhash.threshold))
    block_entry = struct("block", "is_rarest")
    bucket_blocks = prefix_entries.groupBy("bucket").agg(
        collect_set(block_entry).alias("all"),
        collect_set(when(col("block") < 0, block_entry)).alias("loose"),
    )
    candidate_blocks = when(col("block") < 0, col("all")).otherwise(col("loose"))
    target_blocks = F.filter(
        candidate_blocks, lambda other: other["is_rarest"] | col("is_rarest")
    )["block"]
    comparisons = (
        lookup_join(prefix_entries, bucket_blocks.where(F.size("loose") > 0), "bucket")
        .groupBy("id", "block", "label")
        .agg(array_distinct(flatten(collect_set(target_blocks))).alias("others"))
    )
    tiles = (
        multi_block.select("id", "cluster", "pivot", "text")
        .join(comparisons, "id")
        .withColumn("other", explode("others"))
    )
    return tiles.withColumns(
        {"tile": array_sort(array("block", "other")), "may_go_on": lit(False)}
    )


def _prefix_filter_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Return a ``bucket`` for each shingle that could be the rarest one a text shares with a matching text.

    A shingle qualifies if the text has enough more frequent shingles to reach the threshold. ``is_rarest`` marks
    those that also meet the stricter bound for the smaller text of a pair (the prefix filters of Xiao et al., 2008).
    The pivot's shingles are treated as the most frequent and share a single bucket.
    """
    size = col("n_of_pivot") + F.size("own")
    text_cols = ["id", "block", "label", "n_of_pivot", size.alias("size")]
    buckets = transform("own", lambda shingle: xxhash64("cluster", shingle))
    entries = texts.select(*text_cols, explode(buckets).alias("bucket"))
    shared = stage(entries.groupBy("bucket").count().where("count > 1"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), "bucket")
    )
    ranked = (
        lookup_join(entries, shared, "bucket")
        .withColumn("n_of_own", frequency_rank)
        .drop("count")
    )
    ranked = ranked.unionByName(
        texts.select(
            *text_cols, xxhash64("cluster").alias("bucket"), lit(0).alias("n_of_own")
        )
    )
    # Add 0.5 so that floating-point rounding cannot drop a shingle at the boundary.
    overlap = (col("n_of_pivot") + col("n_of_own") + 0.5) / col("size")
    is_rarest = overlap >= 2 * threshold / (1 + threshold)
    return ranked.where(overlap >= threshold).select(
        "id", "block", "label", "bucket", is_rarest.alias("is_rarest")
    )


def _label_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Merge the labels of matching texts within each tile, which is a single block or a pair of blocks.

    Returns ``id``, ``label`` and ``settled`` (whether the text is now connected to the pivot). If ``may_go_on`` is
    set, ``n_of_pivot`` counts the shingles shared with the pivot and ``own`` lists the rest, for the cross-block pass.
    """
    max_distance = minhash.max_distance()

    def relabel(rows: pa.Table) -> pa.Table:
        ids, blocks, labels = (
            rows[name].to_numpy().copy() for name in ("id", "block", "label")
        )
        sets = minhash.sets(rows["text"].combine_chunks())
        signatures = minhash.samples(sets)
        sizes = np.diff(sets.bounds)
        bitmaps = sets.bitmaps()
        bands = minhash.bands(signatures)
        sketches = minhash.sketches(signatures)
        join_sides = ids if (blocks == blocks[0]).all() else blocks
        for i in range(1, len(ids)):
            candidates = np.flatnonzero(
                (labels[:i] != labels[i]) & (join_sides[:i] != join_sides[i])
            )
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            candidates = candidates[
                _count_bits(sketches[candidates] ^ sketches[i]) <= max_distance
            ]
            intersections = _count_bits(bitmaps[candidates] & bitmaps[i])
            matches = candidates[
                minhash.links(
                    intersections, sizes[candidates] + sizes[i] - intersections
                )
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        is_pivot = ids == rows["pivot"][0].as_py()
        in_pivot = not_in_pivot = np.zeros(len(sets.shingles), bool)
        if rows["may_go_on"][0].as_py():
            in_pivot = np.isin(sets.shingles, sets.shingles[np.repeat(is_pivot, sizes)])
            not_in_pivot = ~in_pivot
        non_pivot_bounds = np.append(
            0, np.cumsum(count_per_segment(not_in_pivot, sets.bounds))
        )
        non_pivot_shingles = pa.ListArray.from_arrays(
            non_pivot_bounds, sets.shingles[not_in_pivot].view(np.int64)
        )
        shingle_cols = {
            "n_of_pivot": count_per_segment(in_pivot, sets.bounds),
            "own": non_pivot_shingles,
        }
        return pa.table(
            {
                "id": ids,
                "label": labels,
                "settled": np.isin(labels, labels[is_pivot]),
                **shingle_cols,
            }
        )

    udf_input = tiles.select(
        "cluster", "tile", "id", "block", "label", "pivot", "may_go_on", "text"
    )
    schema = "id long, label long, settled boolean, n_of_pivot long, own array<long>"
    return udf_input.groupBy("cluster", "tile").applyInArrow(relabel, schema)


def _count_bits(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
