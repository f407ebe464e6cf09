"""List, read and overwrite many small text files by name from Spark tasks.

Spark's file sources skip empty files and names that start with '.' or '_', list entire folders on the driver, and
generate their own output file names. Tasks therefore access these files directly through PyArrow.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from reelrank.runtime import shuffle_partitions
from reelrank.sources.files import (
    iter_entry_names,
    exists,
    in_task_store,
    join_path,
    resolve_hadoop_path,
    qualify_path,
    write_text,
)
from reelrank.sources.scratch import make_scratch_path, stage

FILES_SCHEMA = "file_name string, body string"

_MAX_NAME_BYTES = 255
_NAMES_PER_PAGE, _FILES_PER_BATCH = 10_000, 256
# Opening files is I/O-bound, so each task issues several requests concurrently.
_REQUESTS_PER_TASK = 8


def is_valid_file_name(name: Column) -> Column:
    """Check whether a string is a valid file name with no directory component."""
    return (octet_length(name) <= _MAX_NAME_BYTES) & ~name.rlike(r"[/\x00]|\A\.{0,2}\z")


def has_entry_with_suffix(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Check whether any entry name in ``folder`` ends with ``suffix``, stopping at the first match."""
    folder = qualify_path(spark, folder)
    names = (
        _iter_mounted_names(folder)
        if _is_mounted(folder)
        else iter_entry_names(spark, folder)
    )
    return exists(spark, folder) and any(name.endswith(suffix) for name in names)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of every entry in an existing folder, holding at most one page in memory."""
    folder = qualify_path(spark, folder)
    if not _is_mounted(folder):
        return list_folder_paginated(spark, folder)

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"file_name": names})
            for names in _paginate(_iter_mounted_names(folder))
        )

    return spark.range(0, 1, 1, 1).mapInArrow(scan_folder, "file_name string")


def list_folder_paginated(
    spark: SparkSession, folder: str, page_size: int = _NAMES_PER_PAGE
) -> DataFrame:
    """List a folder on any filesystem. PyArrow cannot paginate, so Hadoop's listing is staged page by page."""
    listing_dir = make_scratch_path(spark, "listing")
    write_text(spark, join_path(listing_dir, "0.json"), "")
    for page_number, names in enumerate(
        _paginate(iter_entry_names(spark, folder), page_size), 1
    ):
        lines = "\n".join(json.dumps({"file_name": name}) for name in names)
        write_text(spark, join_path(listing_dir, f"{page_number}.json"), lines)
    return spark.read.schema("file_name string").json(listing_dir)


def read_files(folder: str, file_names: DataFrame) -> DataFrame:
    """Read only the named files as ``file_name`` and ``body`` rows, skipping missing ones. Names must be distinct."""
    spark, folder = file_names.sparkSession, qualify_path(
        file_names.sparkSession, folder
    )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = in_task_store(folder)

        def read_file(name: str) -> str | None:
            if not filesystem.get_file_info(join_path(path, name)).is_file:
                return None
            with filesystem.open_input_file(join_path(path, name)) as file:
                return file.read().decode(errors="replace")

        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for page in _paginate(
                (name for batch in batches for name in batch[0].to_pylist()),
                _FILES_PER_BATCH,
            ):
                bodies = pa.array(pool.map(read_file, page), pa.string())
                yield pa.record_batch({"file_name": page, "body": bodies}).drop_null()

    valid_names = file_names.select("file_name").where(
        is_valid_file_name(col("file_name"))
    )
    return valid_names.repartition(shuffle_partitions(spark), "file_name").mapInArrow(
        read_batches, FILES_SCHEMA
    )


def write_files(folder: str, files: DataFrame) -> None:
    """Create or overwrite a file for each ``file_name`` and ``body`` row, skipping invalid file names.

    Each file is replaced atomically, so readers never see a partial write. The rows are staged first to make task
    retries idempotent, even if the contents were derived from the files being overwritten.
    """
    spark, folder = files.sparkSession, qualify_path(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = in_task_store(folder)

        def write_file(name: str, body: str) -> None:
            temp_path = join_path(path, f".{uuid.uuid4().hex}.draft")
            with filesystem.open_output_stream(temp_path) as file:
                file.write(body.encode())
            filesystem.move(temp_path, join_path(path, name))

        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                results = list(
                    pool.map(
                        write_file,
                        batch["file_name"].to_pylist(),
                        batch["body"].to_pylist(),
                    )
                )
                yield pa.record_batch({"n_files": [len(results)]})

    staged = stage(
        files.select("file_name", "body").where(is_valid_file_name(col("file_name")))
    )
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    write_counts = staged.repartition(
        shuffle_partitions(spark), "file_name"
    ).mapInArrow(write_batches, "n_files long")
    write_counts.write.format("noop").mode("append").save()


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")


def _iter_mounted_names(folder: str) -> Iterator[str]:
    """Yield a mounted folder's entry names lazily. Hadoop would load the entire listing at once."""
    with os.scandir(in_task_store(folder)[1]) as entries:
        yield from (
            os.fsencode(entry.name).decode(errors="replace") for entry in entries
        )


def _paginate(items: Iterable[str], size: int = _NAMES_PER_PAGE) -> Iterator[list[str]]:
    items = iter(items)
    while page := list(islice(items, size)):
        yield page
