"""Versioned outputs that a rerun can replace without deleting or overwriting data.

Each run writes a new numbered subfolder, followed by a commit marker. Readers only see committed versions, so a
failed run leaves the previous version readable, and a job can read the output that it is replacing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import join_path, list_names, write_table, write_text

_COMMIT_MARKER_DIR = "_committed"


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as numbered versions in ``folder``."""

    spark: SparkSession
    folder: str

    def committed(self) -> dict[int, str]:
        """Map each committed version number to its path, using the latest attempt if there are several."""
        markers = list_names(self.spark, join_path(self.folder, _COMMIT_MARKER_DIR))
        return {
            int(name.split("-")[0]): join_path(self.folder, name) for name in markers
        }

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved in {self.folder}.")
        return versions[max(versions)]

    @contextmanager
    def create(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for ``version`` (the next one by default) and commit it if the block succeeds."""
        if version is None:
            version = max(self.committed(), default=-1) + 1
        name = f"{version:08d}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        yield join_path(self.folder, name)
        write_text(self.spark, join_path(self.folder, _COMMIT_MARKER_DIR, name), "")


def save_table(table: DataFrame, folder: str, version: int | None = None) -> DataFrame:
    """Commit ``table`` as a version in ``folder`` and read it back."""
    with VersionedOutput(table.sparkSession, folder).create(version) as path:
        return write_table(table, path)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest committed version of the table in ``folder``."""
    return spark.read.parquet(VersionedOutput(spark, folder).latest())
