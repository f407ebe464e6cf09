"""Read ZIP-packaged web archives, such as WACZ, directly from storage.

``locate_records`` reads only ZIP directories and indexes, and returns a DataFrame of byte ranges. Filter it to select
records. ``read_records`` partitions the ranges evenly across the cluster, so large packages are read in parallel.
"""

from __future__ import annotations

import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_extract, struct

from reelrank.llm.batches import map_rows
from reelrank.llm.zip_directory import DEFLATED, STORED, Member, read_directory
from reelrank.operators.joins import lookup_join
from reelrank.runtime import shuffle_partitions
from reelrank.sources.files import exists, in_task_store, join_path
from reelrank.sources.scratch import stage

MANIFEST = "manifest"

_RANGE_SCHEMA = "package string, member string, offset long, length long, url string"
_RECORD_SCHEMA = "package string, offset long, warc_headers string, http_headers string, payload binary"
_ARCHIVE = re.compile(r"\.warc(\.gz)?$")
_INDEX = re.compile(r"\.cdxj?(\.gz)?$")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP = 16 + zlib.MAX_WBITS
_RAW_DEFLATE = -zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Adjacent records are coalesced into range reads of about this size. Streams are read in smaller chunks.
_FETCH_BYTES, _STEP_BYTES = 4 << 20, 64 << 10


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the folder's manifest, falling back to all ``.wacz`` and ``.zip`` files."""
    if exists(spark, join_path(folder, MANIFEST)):
        return spark.read.schema("package string").parquet(join_path(folder, MANIFEST))
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(col("path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return ``package``, ``member``, ``offset`` within the package, ``length`` and ``url`` for every record.

    CDXJ indexes may be stored, deflated or gzipped. Unindexed WARC members are scanned sequentially and their rows
    have a null ``url``. WARC members must be stored without ZIP compression, which would prevent range reads. A corrupt
    package fails the job with its path in the error. Null paths, duplicate paths and other columns are ignored.
    """
    paths = (
        packages.select("package")
        .dropna()
        .repartition(shuffle_partitions(packages.sparkSession), "package")
    )
    return stage(map_rows(paths.distinct(), _locate_partition_records, _RANGE_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the records at ``ranges``, with ``record_type``, ``record_id``, ``refers_to``, ``url`` and ``payload``.

    ``warc_headers`` and ``http_headers`` are the raw header blocks; the latter is null unless the record contains an
    HTTP message. The payload is the unmodified content after the headers.
    """
    byte_ranges = ranges.select("package", "offset", "length")
    partitioned = byte_ranges.repartitionByRange(
        shuffle_partitions(ranges.sparkSession), "package", "offset"
    )
    records = map_rows(
        partitioned.sortWithinPartitions("package", "offset"),
        _fetch_records,
        _RECORD_SCHEMA,
    )
    fields = {
        "record_type": "Type",
        "record_id": "Record-ID",
        "refers_to": "Refers-To",
        "url": "Target-URI",
    }
    return records.withColumns(
        {name: header(f"WARC-{field}") for name, field in fields.items()}
    )


def header(name: str) -> Column:
    """Extract the value of a WARC header, or null if it is missing or empty."""
    value = regexp_extract(
        "warc_headers", rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def with_originals(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the response that a revisit refers to, or null if not found."""
    records = stage(records)
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = responses.agg(F.min(struct(*columns)).alias("original"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = lookup_join(records.where(is_revisit), originals, "refers_to", "left")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = in_task_store(package)
    try:
        with filesystem.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"{package} cannot be read: {error!r}") from error


def _locate_partition_records(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (package,) in rows:
        with _open_package(package) as file:
            yield from (
                (package, *record_range) for record_range in _iter_record_ranges(file)
            )


def _iter_record_ranges(file: pa.NativeFile) -> Iterator[tuple]:
    members = list(read_directory(file))
    data_offsets = {
        member: member.data_offset(file)
        for member in members
        if _ARCHIVE.search(member.name)
    }
    if any(archive.method != STORED for archive in data_offsets):
        raise ValueError("WARC members must be stored without ZIP compression.")
    by_name = {
        name: archive
        for archive in data_offsets
        for name in (posixpath.basename(archive.name), archive.name)
    }
    unindexed = dict(data_offsets)
    for index in (member for member in members if _INDEX.search(member.name)):
        for entry in _read_index_entries(file, index):
            archive, offset, length = (
                by_name[entry["filename"]],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset < offset + length <= archive.size:
                raise ValueError(f"An index points outside {archive.name}.")
            unindexed.pop(archive, None)
            yield archive.name, data_offsets[archive] + offset, length, entry.get("url")
    for archive, start in unindexed.items():
        for end in _iter_record_ends(file, start, archive.size):
            yield archive.name, start, end - start, None
            start = end


def _read_chunks(file: pa.NativeFile, start: int, size: int) -> Iterator[bytes]:
    return (
        file.read_at(min(_STEP_BYTES, size - offset), start + offset)
        for offset in range(0, size, _STEP_BYTES)
    )


def _inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[tuple[bytes, int | None]]:
    """Decompress concatenated streams in chunks. Each stream's last chunk includes the total input bytes consumed."""
    decompressor = zlib.decompressobj(wbits)
    bytes_read = 0
    for chunk in chunks:
        bytes_read += len(chunk)
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            content = decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            yield content, bytes_read - len(chunk) if decompressor.eof else None
    if bytes_read and not decompressor.eof:
        raise ValueError("Compressed data is cut off.")


def _read_index_entries(file: pa.NativeFile, index: Member) -> Iterator[dict]:
    """Yield the JSON object that follows the sort key and timestamp on each CDXJ index line."""
    chunks = _read_chunks(file, index.data_offset(file), index.size)
    for wbits in [_RAW_DEFLATE] * (index.method == DEFLATED) + [
        _GZIP
    ] * index.name.endswith(".gz"):
        chunks = map(itemgetter(0), _inflate(chunks, wbits))
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        json_blocks = (
            line.split(b" ", 2)[-1] for line in lines if not line.startswith(b"!")
        )
        yield from (
            json.loads(block) for block in json_blocks if block.startswith(b"{")
        )


def _iter_record_ends(file: pa.NativeFile, start: int, size: int) -> Iterator[int]:
    if file.read_at(len(_GZIP_MAGIC), start) == _GZIP_MAGIC:
        yield from (
            start + consumed
            for _, consumed in _inflate(_read_chunks(file, start, size), _GZIP)
            if consumed
        )
        return
    offset = start
    while offset < start + size:
        warc_headers = file.read_at(_STEP_BYTES, offset).partition(_BLANK_LINE)[0]
        offset += (
            len(warc_headers) + _content_length(warc_headers) + 2 * len(_BLANK_LINE)
        )
        yield offset


def _fetch_records(rows: Iterable[tuple]) -> Iterator[tuple]:
    for package, ranges in groupby(rows, itemgetter(0)):
        with _open_package(package) as file:
            for group in _group_adjacent_ranges(ranges):
                base = group[0][0]
                data = file.read_at(group[-1][1] - base, base)
                yield from (
                    (package, start, *_parse_record(data[start - base : end - base]))
                    for start, end in group
                )


def _group_adjacent_ranges(ranges: Iterable[tuple]) -> Iterator[list[tuple[int, int]]]:
    group: list[tuple[int, int]] = []
    for _, offset, length in ranges:
        if group and (offset != group[-1][1] or offset - group[0][0] >= _FETCH_BYTES):
            yield group
            group = []
        group.append((offset, offset + length))
    yield group


def _parse_record(record: bytes) -> tuple[str, str | None, bytes]:
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, _GZIP)
    warc_headers, _, body = record.partition(_BLANK_LINE)
    length = _content_length(warc_headers)
    if len(body) < length or body[length:].strip():
        raise ValueError("A range does not hold exactly one record.")
    if not re.search(rb"(?i)\r\nContent-Type:\s*application/http", warc_headers):
        return warc_headers.decode(errors="replace"), None, body[:length]
    http_headers, _, payload = body[:length].partition(_BLANK_LINE)
    return (
        warc_headers.decode(errors="replace"),
        http_headers.decode("latin-1"),
        payload,
    )


def _content_length(warc_headers: bytes) -> int:
    length_match = re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", warc_headers)
    if not (warc_headers.startswith(b"WARC/") and length_match):
        raise ValueError("A record has no valid WARC head.")
    return int(length_match[1])
