"""Tests for ZIP-packaged web archives: round trips and reading packages created by the standard library."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from reelrank.llm.queries import archive_round_trip
from reelrank.llm.warc_reader import (
    list_packages,
    locate_records,
    read_records,
    with_originals,
)
from reelrank.llm.warc_writer import write_packages
from reelrank.llm.zip_directory import read_directory
from tests.llm.corpus import PAGES_SCHEMA, table, write_input_tables
from tests.support import to_sorted_rows


def make_warc_record(record_id: int) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n\r\nbody {record_id}\r\n\r\nmore".encode()
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.test/{record_id}\r\n"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def add_archive(package: zipfile.ZipFile, name: str, record_ids: range) -> bytes:
    """Write WARC records to a ZIP member and return their CDXJ index."""
    records = [
        (
            gzip.compress(make_warc_record(record_id))
            if name.endswith(".gz")
            else make_warc_record(record_id)
        )
        for record_id in record_ids
    ]
    package.writestr(f"archive/{name}", b"".join(records))
    entries = (
        {
            "url": f"http://a.test/{record_id}",
            "filename": name,
            "offset": str(end - len(data)),
            "length": len(data),
        }
        for record_id, data, end in zip(
            record_ids, records, accumulate(map(len, records))
        )
    )
    return "\n".join(
        [
            "!meta 0 {}",
            *(f"test,a)/ 20240101000000 {json.dumps(entry)}" for entry in entries),
        ]
    ).encode()


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 150, 0])
def test_directory_locates_members_in_plain_and_zip64_files(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"", "données/b": b"x" * 200, "c": b"PK\x05\x06" * 9}
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as package:
        package.comment = b"PK\x05\x06" + b"a comment that looks like the end record"
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\x06\x06" in stream.getvalue()) == (zip64_from <= 150)
    file = pa.BufferReader(stream.getvalue())
    assert {
        m.name: file.read_at(m.size, m.data_offset(file)) for m in read_directory(file)
    } == contents
    with pytest.raises(ValueError, match="no ZIP directory"):
        list(read_directory(pa.BufferReader(stream.getvalue()[:-3])))


def test_locates_records_with_any_index_format_or_no_index(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "crawl one%.wacz", "w") as package:
        package.writestr("indexes/a.cdx", add_archive(package, "a.warc.gz", range(3)))
        package.writestr(
            "indexes/b.cdx.gz",
            gzip.compress(add_archive(package, "b.warc", range(3, 6))),
        )
        package.writestr(
            "indexes/c.cdxj",
            add_archive(package, "c.warc.gz", range(6, 9)),
            zipfile.ZIP_DEFLATED,
        )
    with zipfile.ZipFile(tmp_path / "bare.zip", "w") as package:
        add_archive(package, "d.warc.gz", range(9, 2_000))
        add_archive(package, "e.warc", range(2_000, 2_003))
        add_archive(package, "f.warc", range(0))
    ranges_df = locate_records(list_packages(spark, str(tmp_path)))
    expected = [
        (f"http://a.test/{n}", "response", f"body {n}\r\n\r\nmore".encode())
        for n in range(2_003)
    ]
    assert to_sorted_rows(
        read_records(ranges_df), "url", "record_type", "payload"
    ) == sorted(expected)


def test_reads_only_selected_records(spark, tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/a.cdxj", add_archive(package, "a.warc", range(3)))
    # The first record is corrupted on purpose.
    path.write_bytes(path.read_bytes().replace(b"WARC/1.0", b"????????", 1))
    ranges_df = locate_records(
        table(spark, [(str(path),), (str(path),), (None,)], "package string", "offset")
    )
    assert to_sorted_rows(
        read_records(ranges_df.where("url LIKE '%2'")), "payload"
    ) == [(b"body 2\r\n\r\nmore",)]
    with pytest.raises(PythonException, match="a.zip cannot be read"):
        read_records(ranges_df).collect()


def test_round_trip_stores_duplicate_payloads_as_revisits(narrow_spark, tmp_path):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        None,
        "",
        warc_like_html,
        "long " * 600_000,
        warc_like_html,
        *["copy"] * 700,
    ]
    pages = [
        (100 - n, [None, "", "http://a.test/x y\r\nPage-ID: 7"][n % 3], html)
        for n, html in enumerate(htmls)
    ]
    pages += [(None, "http://b.test", "copy"), pages[0], pages[-1]]
    expected = set()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.add(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    result = to_sorted_rows(
        archive_round_trip(
            narrow_spark, write_input_tables(tmp_path, pages=(pages, PAGES_SCHEMA))
        )
    )
    assert set(result) == expected and len(result) == len(expected)


def test_writes_valid_packages_and_keeps_small_payloads_as_responses(spark, tmp_path):
    pages = [
        (n, f"http://www.a.test/{n}", html)
        for n, html in enumerate(["x", "x", "large", "large", "large"])
    ]
    pages_df = table(spark, pages, PAGES_SCHEMA, "payload digest record_id")
    manifest = write_packages(
        pages_df, str(tmp_path), min_revisit_bytes=2, package_records=2
    ).collect()
    assert (
        sum(row.n_records for row in manifest) == 5
        and max(row.n_records for row in manifest) == 2
    )
    for row in manifest:
        with zipfile.ZipFile(row.package.removeprefix("file:")) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == row.n_records
            )
            assert package.read("indexes/index.cdxj").startswith(b"test,a)/")
    (tmp_path / "left-by-a-lost-task.zip").write_bytes(b"PK")
    records_df = with_originals(
        read_records(locate_records(list_packages(spark, str(tmp_path)))), ["payload"]
    )
    actual = [
        row[1:] for row in to_sorted_rows(records_df, "url", "payload", "original")
    ]
    assert actual == [
        (b"x", None),
        (b"x", None),
        (b"large", None),
        (b"", (b"large",)),
        (b"", (b"large",)),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert archive_round_trip(
        spark, write_input_tables(tmp_path, pages=([], PAGES_SCHEMA))
    ).isEmpty()
