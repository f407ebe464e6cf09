"""Stage intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized there as Parquet. This truncates their lineage, makes them
resilient to executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import is_local
from reelrank.sources.files import join_path, resolve_hadoop_path, write_table

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    # The fallback directory is deleted when Spark exits.
    fallback_dir = join_path(warehouse_dir, f"reelrank-{uuid.uuid4().hex}")
    sc.setCheckpointDir(fallback_dir)
    filesystem, hadoop_path = resolve_hadoop_path(spark, fallback_dir)
    filesystem.deleteOnExit(hadoop_path)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a unique scratch path ending in ``name``."""
    return join_path(
        _scope.get() or _get_checkpoint_dir(spark),
        f"reelrank-{uuid.uuid4().hex}-{name}",
    )


def stage(table: DataFrame) -> DataFrame:
    """Eagerly materialize ``table`` in the scratch directory and read it back."""
    return write_table(table, make_scratch_path(table.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage intermediate tables in a temporary directory that is deleted when the context exits.

    DataFrames that still read from those tables must not be used afterwards.
    """
    scope_dir = make_scratch_path(spark, "scope")
    filesystem, hadoop_path = resolve_hadoop_path(spark, scope_dir)
    filesystem.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.delete(hadoop_path, True)
