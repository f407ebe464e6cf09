"""SparkSession setup, per-task size limits and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import Accumulator, AccumulatorParam, inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the session config. Limits affect partitioning, not results."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum rating rows and keys (users or profiles) that a task holds in memory at a time.
BUCKET_ROWS = Limit("spark.reelrank.bucketRows", 100_000)
BUCKET_KEYS = Limit("spark.reelrank.bucketKeys", 5_000)
# Maximum movie vector entries that a task looks up for those rows at a time.
BUCKET_ENTRIES = Limit("spark.reelrank.bucketEntries", 6_000_000)
# Skew threshold: a key with more rows than this is a hot key and is spread across multiple tasks.
HOT_KEY_ROWS = Limit("spark.reelrank.hotKeyRows", 25_000)
# Maximum candidate movies that a task ranks at a time.
BLOCK_MOVIES = Limit("spark.reelrank.blockMovies", 20_000)
# Maximum vector entries per candidate block. Heavily tagged movies have thousands, so fewer fit in a block.
BLOCK_ENTRIES = Limit("spark.reelrank.blockEntries", 2_000_000)
# Maximum number of terms (most frequent first) whose normal equations are held as one matrix on the driver.
CLOSED_FORM_TERMS = Limit("spark.reelrank.closedFormTerms", 6_000)
# Multiline CSV files larger than this are split across tasks.
UNSPLIT_FILE_BYTES = Limit("spark.reelrank.unsplitFileBytes", 256 << 20)
# Maximum files per backfill batch.
BATCH_FILES = Limit("spark.reelrank.batchFiles", 1_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _CounterAccumulatorParam(AccumulatorParam):
    def zero(self, value: Counter) -> Counter:
        return Counter()

    def addInPlace(self, value1: Counter, value2: Counter) -> Counter:
        return value1 + value2


def create_counter_accumulator(spark: SparkSession) -> Accumulator:
    """Create a ``Counter`` accumulator. Use it for reporting only, since task retries can double-count."""
    return spark.sparkContext.accumulator(Counter(), _CounterAccumulatorParam())


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
