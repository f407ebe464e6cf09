"""Write table blocks to shared storage once, instead of shuffling them to every task that needs them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from reelrank.sources.files import in_task_store, join_path, qualify_path
from reelrank.sources.scratch import make_scratch_path


class SharedBlocks:
    """One Arrow file per block ID in ``numbers``. Tasks memory-map the files and read only the parts they use."""

    def __init__(self, paths: dict[int, str]):
        self._paths, self.numbers = paths, sorted(paths)

    def read(self, block: int) -> pa.Table:
        """Read a block from within a task. Remote files are downloaded once per executor and cached locally."""
        filesystem, path = in_task_store(self._paths[block])
        if not isinstance(filesystem, fs.LocalFileSystem):
            remote_path = path
            path = SparkFiles.get(os.path.basename(path))
            if not os.path.exists(path):
                fs.copy_files(
                    remote_path,
                    temp_path := f"{path}.{uuid.uuid4().hex}",
                    source_filesystem=filesystem,
                )
                os.replace(temp_path, path)
        with pa.memory_map(path) as source:
            return pa.ipc.open_file(source).read_all()


def share_blocks(
    rows: DataFrame,
    n_blocks: int,
    transform: Callable[[pa.Table], pa.Table] = lambda rows: rows,
) -> SharedBlocks:
    """Apply ``transform`` to each ``block`` in ``range(n_blocks)`` and write it. Only IDs and paths are collected."""
    folder = qualify_path(
        rows.sparkSession, make_scratch_path(rows.sparkSession, "blocks")
    )

    def write_block(block: pa.Table) -> pa.Table:
        # Each task attempt writes a unique file, so a retry cannot corrupt the successful attempt's output.
        (filesystem, root), name = in_task_store(folder), f"{uuid.uuid4().hex}.arrow"
        table = transform(block.drop_columns("block")).combine_chunks()
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            join_path(root, name)
        ) as sink, pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        return pa.table(
            {"block": block["block"][:1], "path": [join_path(folder, name)]}
        )

    grouped = rows.repartitionById(n_blocks, "block").groupBy("block")
    return SharedBlocks(
        dict(grouped.applyInArrow(write_block, "block int, path string").collect())
    )
