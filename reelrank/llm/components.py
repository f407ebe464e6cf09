"""Connected components by hooking and pointer jumping (Liu and Tarjan, "Simple concurrent labeling algorithms")."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for each node connected to a smaller id.

    ``pairs`` holds undirected edges as two id columns. The edge count never grows, and each iteration halves the
    length of a chain. Every iteration is materialized, so losing an executor costs at most that iteration.
    """
    edges = stage(_orient_edges(pairs, *map(col, pairs.columns)))
    while not _is_star_forest(edges):
        parents = edges.groupBy("id").agg(F.min("to").alias("parent"))
        edges_with_parents = lookup_join(
            edges, parents.toDF("to", "above"), "to", "left"
        ).join(parents, "id")
        # Redirect each node's parent edge to its grandparent. Move all other edges to their endpoints' parents.
        src = when(col("to") == col("parent"), col("id")).otherwise(col("parent"))
        edges = stage(_orient_edges(edges_with_parents, src, coalesce("above", "to")))
    return edges.toDF("id", "component")


def _orient_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("id"), least(src, dst).alias("to")
    return df.where(src != dst).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("id", lit(True).alias("points")).union(
        edges.select("to", lit(False))
    )
    return (
        endpoints.groupBy("id")
        .agg((F.max("points") & (count("*") > 1)).alias("inner"))
        .where("`inner`")
        .isEmpty()
    )
