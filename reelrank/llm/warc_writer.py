"""Write pages to ZIP packages in the WACZ layout, each with a ZIP_STORED WARC member and its CDXJ index."""

from __future__ import annotations

import gzip
import json
import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from reelrank.llm.batches import map_rows
from reelrank.llm.columns import let, text_or_empty
from reelrank.llm.warc_reader import MANIFEST
from reelrank.operators.joins import lookup_join
from reelrank.sources.files import in_task_store, join_path, qualify_path, write_table
from reelrank.sources.scratch import scratch_scope, stage

PAGE_ID_HEADER = "Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_COMPRESSION_LEVEL = 3
# The base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's base32 SHA-1 digest, as used in WARC headers. Every 10 hex digits map to 8 base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*groups), _DIGITS, _BASE32)

    return let(sha1(payload), hex_to_base32)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return ``package`` and ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest ID (nulls last) gets a response record and the rest get revisit
    records that refer to it. A null or empty URL becomes ``about:blank``, and spaces, tabs and line breaks in URLs
    are percent-encoded. Duplicate rows are written once, and extra columns are ignored.

    ``folder`` must not already contain a manifest. Only packages from successful tasks are added to the manifest,
    so task retries never duplicate records. Empty input produces no packages.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    captures = _build_captures(pages, min_revisit_bytes)
    first_capture = F.min(
        struct(
            "anonymous", "page_id", "record_id", "uri", "digest", "n_bytes", "payload"
        )
    )
    responses = (
        captures.groupBy("content").agg(first_capture.alias("first")).select("first.*")
    )
    with scratch_scope(spark):
        metadata = stage(captures.withColumn("payload", lit(b"")))
        content_groups = metadata.groupBy("content").agg(
            first_capture["record_id"].alias("refers_to"), count("*").alias("n")
        )
        duplicate_groups = content_groups.where("n > 1").drop("n")
        revisits = (
            lookup_join(metadata, duplicate_groups, "content")
            .where("record_id != refers_to")
            .drop("content")
        )
        rows = responses.unionByName(revisits.distinct(), allowMissingColumns=True)
        records = rows.select(
            "uri",
            "digest",
            col("refers_to").isNotNull(),
            _serialize_record(capture_time),
        )
        write = partial(
            _write_partition,
            qualify_path(spark, folder),
            f"{capture_time:%Y%m%d%H%M%S}",
            package_records,
        )
        return write_table(
            map_rows(records, write, "package string, n_records long"),
            join_path(folder, MANIFEST),
        )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Derive the WARC record fields for each page. Pages with the same ``content`` key share one response record."""
    uri = coalesce(nullif(text_or_empty("url"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    record_hash = md5(to_json(struct("page_id", "uri", "digest")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    dedup_key = when(col("n_bytes") >= min_revisit_bytes, col("digest")).otherwise(
        col("record_id")
    )
    return (
        pages.select(
            col("page_id").cast("long"),
            uri.alias("uri"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumns(
            {"digest": payload_digest(col("payload")), "n_bytes": F.length("payload")}
        )
        .withColumn("record_id", record_id)
        .withColumns({"content": dedup_key, "anonymous": col("page_id").isNull()})
    )


def _serialize_record(capture_time: datetime) -> Column:
    """Serialize a row as a complete WARC record, omitting headers with null values."""
    is_revisit = col("refers_to").isNotNull()
    http_head = concat(lit(_HTTP_HEAD), col("n_bytes").cast("string"), lit("\r\n\r\n"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length("payload"),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_block = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_head)
    return concat(header_block.cast("binary"), "payload", lit(b"\r\n\r\n")).alias(
        "record"
    )


def _write_partition(
    folder: str, time: str, package_records: int, rows: Iterator[tuple]
) -> Iterator[tuple[str, int]]:
    for first_row in rows:
        package = join_path(folder, f"{uuid.uuid4().hex}.zip")
        yield package, _write_package(
            package, time, chain([first_row], islice(rows, package_records - 1))
        )


def _write_package(package: str, time: str, rows: Iterable[tuple]) -> int:
    """Stream records to one package and return their count. Each is a separate gzip member to allow random access."""
    filesystem, path = in_task_store(package)
    filesystem.create_dir(posixpath.dirname(path))
    index, offset = [], 0
    with filesystem.open_output_stream(
        path, buffer_size=1 << 20
    ) as stream, zipfile.ZipFile(stream, "w") as zip_file:
        with zip_file.open(
            f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True
        ) as archive:
            for uri, digest, is_revisit, record in rows:
                length = archive.write(
                    gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
                )
                entry = {
                    "url": uri,
                    "mime": "warc/revisit" if is_revisit else "text/html",
                    "digest": f"sha1:{digest}",
                }
                location = {
                    "status": 200,
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": length,
                }
                index.append(
                    f"{_surt_key(uri)} {time} {json.dumps(entry | location)}\n"
                )
                offset += length
        zip_file.writestr(
            "indexes/index.cdxj", "".join(sorted(index)), zipfile.ZIP_DEFLATED
        )
    return len(index)


def _surt_key(uri: str) -> str:
    """Return the URL's SURT key, which reverses the host so that a site's index entries sort together."""
    host, rest = re.match(
        r"(?:[^/]*://)?(?:www\.)?([^/?#]*)([^#]*)", uri.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}".lstrip("!")
