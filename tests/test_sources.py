"""Tests for readers and writers. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from reelrank.operators.eligibility import Eligibility
from reelrank.operators.text_features import VocabularySettings
from reelrank.plans.feature_store import StoreReport, build_store, load_store
from reelrank.plans.ingest import ingest_profile_files, ingest_records
from reelrank.runtime import UNSPLIT_FILE_BYTES
from reelrank.sources.csv_files import read_csv
from reelrank.sources.csv_records import detect_line_endings
from reelrank.sources.deliveries import LINKS, TAGS
from reelrank.sources.profile_files import (
    ProfileFolder,
    parse_profile_files,
    profile_listing,
)
from reelrank.sources.scratch import scratch_scope, stage
from reelrank.sources.tables import SourceTables
from reelrank.sources.versions import VersionedOutput, load_table, save_table
from tests.support import to_sorted_rows

_CSV_FILES = {
    "movies.csv": 'genres,movieId,title\r\nDrama,1,"A ""B"", C (1999) "\r\nDrama|War,2,NA\r\n',
    "ratings.csv": "userId,movieId,rating,timestamp\n7,1,4.5,10\n7,2,,11\n8,1,NaN,12\n",
    "links.csv": "movieId,imdbId,tmdbId\n1,0001,862.0\n2,0002,\n",
}
_UNFILTERED_VOCAB_SETTINGS = VocabularySettings(min_df=1)
_RATINGS_SCHEMA = "profile string, movie_id long, rating double"


def write_files(folder: Path, files: dict[str, str | None]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        if text is not None:
            (folder / name).write_bytes(text.encode())
    return str(folder)


def test_builds_store_from_csv_files_without_tags(spark, tmp_path):
    report = build_store(
        spark,
        write_files(tmp_path / "in", _CSV_FILES),
        str(tmp_path / "store"),
        _UNFILTERED_VOCAB_SETTINGS,
    )
    assert report == StoreReport(n_movies=2, n_ratings=3, n_tags=0, n_text_features=2)
    movies = to_sorted_rows(
        load_store(spark, str(tmp_path / "store")).movies,
        "movie_id",
        "title",
        "tmdb_id",
        "n_ratings",
    )
    assert movies == [(1, 'A "B", C (1999) ', 862, 1), (2, "NA", None, 0)]


def test_rerun_overwrites_store(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", _CSV_FILES)
    store_dir = str(tmp_path / "store")
    for settings in (_UNFILTERED_VOCAB_SETTINGS, VocabularySettings(min_df=2)):
        build_store(spark, input_dir, store_dir, settings)
    assert to_sorted_rows(load_store(spark, store_dir).text.vocabulary, "token") == [
        ("drama",)
    ]


def test_tags_csv_allows_multiline_values_and_missing_optional_columns(spark, tmp_path):
    tables = SourceTables(
        spark, write_files(tmp_path, {"tags.csv": 'movieId,tag\n1,"two\nlines"\n'})
    )
    assert to_sorted_rows(tables.tags) == [(None, 1, "two\nlines", None)]


def test_csv_release_date_takes_precedence_over_title_year(spark, tmp_path):
    catalog_csv = "movieId,title,genres,release_date\n1,Old (1950),War,2001-01-01\n2,New (2020),War,TBA\n"
    movies_df = SourceTables(
        spark, write_files(tmp_path, {"movies.csv": catalog_csv})
    ).movies
    assert to_sorted_rows(
        Eligibility(min_ratings=None).select(movies_df), "movie_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("changes", "error", "message"),
    [
        ({"links.csv": None}, FileNotFoundError, "links.csv"),
        (
            {"movies.csv": "movieId,title\n1,A\n"},
            ValueError,
            "lacks required columns: genres",
        ),
        (
            {"movies.csv": "movieId,title,genres\n1,A,\n"},
            ValueError,
            "vocabulary is empty",
        ),
        (
            {"ratings.csv": "userId,movieId,rating,timestamp\n,1,4,1\n"},
            PySparkException,
            "without user_id",
        ),
        (
            {"links.csv": "movieId,tmdbId\nx,1\n"},
            PySparkException,
            "movieId must be a bigint, not x",
        ),
    ],
)
def test_invalid_inputs_raise_clear_errors_without_committing_store(
    spark, tmp_path, changes, error, message
):
    with pytest.raises(error, match=message):
        build_store(
            spark,
            write_files(tmp_path / "in", _CSV_FILES | changes),
            str(tmp_path / "store"),
            _UNFILTERED_VOCAB_SETTINGS,
        )
    assert not VersionedOutput(spark, str(tmp_path / "store")).committed()


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    folder = str(tmp_path)
    save_table(spark.range(2), folder)
    with pytest.raises(PySparkException):
        save_table(
            spark.range(0, 4, 1, 4).selectExpr(
                "if(id = 3, raise_error('stop'), id) AS id"
            ),
            folder,
        )
    assert to_sorted_rows(load_table(spark, folder)) == [(0,), (1,)]
    save_table(load_table(spark, folder).selectExpr("id + 5 AS id"), folder)
    assert to_sorted_rows(load_table(spark, folder)) == [(5,), (6,)]


def test_staging_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_tables(
    spark, tmp_path
):
    outer_file = stage(spark.range(0, 1, 1, 1)).inputFiles()[0]
    with scratch_scope(spark):
        inner_file = stage(spark.range(0, 1, 1, 1)).inputFiles()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir, outer_file, inner_file = (
        Path(uri.removeprefix("file:"))
        for uri in (checkpoint_dir, outer_file, inner_file)
    )
    assert outer_file.is_relative_to(checkpoint_dir) and inner_file.is_relative_to(
        checkpoint_dir
    )
    assert outer_file.exists() and not inner_file.exists()


def test_ingest_writes_valid_records_and_quarantines_invalid_records(
    spark, odd_data, tmp_path
):
    ingest_records(odd_data.csv_records, LINKS, str(tmp_path))
    assert to_sorted_rows(load_table(spark, f"{tmp_path}/links"), "movie_id") == [
        (1,),
        (4,),
        (61,),
        (70,),
    ]
    assert to_sorted_rows(load_table(spark, f"{tmp_path}/quarantine"), "raw_text") == [
        ("5,0,x",)
    ]

    ingest_records(odd_data.csv_records.where("delivery_id = 0"), TAGS, str(tmp_path))
    tags_df = load_table(spark, f"{tmp_path}/tags")
    assert tags_df.isEmpty() and tags_df.columns == [
        "record_id",
        "user_id",
        "movie_id",
        "tag",
        "tagged_at",
    ]


def test_standalone_profile_files_are_ingested_and_overridden_by_saves(spark, tmp_path):
    files = {
        "a b+100%.json": '{\n "1": 4,\n "2": 3\n}',
        "Zoë.json": '{"1": 2}',
        "cut.json": '{"1"',
        "c.JSON": "{}",
    }
    folder = ProfileFolder(spark, write_files(tmp_path / "profiles", files))
    ratings_df = ingest_profile_files(folder.files(), str(tmp_path))
    assert to_sorted_rows(ratings_df) == [
        ("Zoë", 1, 2.0),
        ("a b+100%", 1, 4.0),
        ("a b+100%", 2, 3.0),
    ]
    assert to_sorted_rows(load_table(spark, f"{tmp_path}/quarantine")) == [
        ("cut.json", '{"1"')
    ]

    folder.save(
        spark.createDataFrame([("a b+100%", 9, 1.0), ("new", 1, 5.0)], _RATINGS_SCHEMA)
    )
    blank_profile_df = spark.createDataFrame([("blank",)], "profile string")
    folder.save(
        spark.createDataFrame([("new", 2, 4.5)], _RATINGS_SCHEMA), also=blank_profile_df
    )
    assert to_sorted_rows(folder.ratings()) == [
        ("Zoë", 1, 2.0),
        ("a b+100%", 9, 1.0),
        ("new", 2, 4.5),
    ]
    listing = to_sorted_rows(
        profile_listing(parse_profile_files(folder.files())),
        "list_position",
        "profile",
        "n_ratings",
    )
    assert listing == [
        (1, "Zoë", 1),
        (2, "a b+100%", 1),
        (3, "blank", 0),
        (4, "cut", None),
        (5, "new", 1),
    ]


def test_profile_folder_includes_hidden_and_empty_files(spark, tmp_path):
    files = {
        "_kim.json": '{"1": 4}',
        ".kim.json": '{"2": 3}',
        "blank.json": "{}",
        "empty.json": "",
        "cut.json": '{"1"',
    }
    folder = ProfileFolder(spark, write_files(tmp_path / "profiles", files))
    assert to_sorted_rows(folder.files()) == sorted(files.items())
    assert to_sorted_rows(folder.load(str(tmp_path)).ratings) == [
        (".kim", 2, 3.0),
        ("_kim", 1, 4.0),
    ]
    assert to_sorted_rows(load_table(spark, f"{tmp_path}/quarantine")) == [
        ("cut.json", '{"1"'),
        ("empty.json", ""),
    ]


def test_saved_profiles_use_same_format_regardless_of_size(cramped_spark, tmp_path):
    ratings = [("small", 1, 2.0), *(("huge", movie_id, 3.0) for movie_id in range(50))]
    ProfileFolder(cramped_spark, str(tmp_path)).save(
        cramped_spark.createDataFrame(ratings, _RATINGS_SCHEMA)
    )
    records = [
        json.loads(line)
        for path in tmp_path.rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]
    part_metadata = sorted(
        (record["profile"], record["part"], record["n_parts"]) for record in records
    )
    assert part_metadata == [
        ("huge", 0, 3),
        ("huge", 1, 3),
        ("huge", 2, 3),
        ("small", 0, 1),
    ]


def test_large_multiline_csv_is_distributed_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(UNSPLIT_FILE_BYTES.name, 1_000)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    records = "".join(f'1,{movie_id},"two\nlines",5\n' for movie_id in range(200))
    folder = write_files(
        tmp_path, {"tags.csv": f"userId,movieId,tag,timestamp\n{records}"}
    )
    tags_df = SourceTables(session, folder).tags
    assert to_sorted_rows(tags_df) == [
        (1, movie_id, "two\nlines", 5) for movie_id in range(200)
    ]
    assert len(set(tags_df.selectExpr("spark_partition_id()").collect())) == 4


@pytest.fixture(scope="module")
def splitting_spark(spark):
    session = spark.newSession()
    session.conf.set(UNSPLIT_FILE_BYTES.name, 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    return session


@pytest.mark.parametrize(
    "name, line_end", [("a.csv", "\n"), ("a.csv", "\r\n"), ("a.csv.gz", "\r\n")]
)
def test_split_read_matches_unsplit_read(
    spark, splitting_spark, tmp_path, name, line_end
):
    fields = [
        "plain",
        "",
        '""',
        '12" record',
        '"a,""b"""',
        '"two\nlines"',
        '"\n\n"',
        '"x\n7,""y"",z\n,"',
        " é\\",
    ]
    choose = random.Random(0).choice
    records = [
        f"{i},{choose(fields)},{choose(fields)}{choose(['', '', chr(10)])}"
        for i in range(200)
    ]
    multi_split_record = '200,"' + "1,like,a record\n" * 200 + '",last'
    content = "\n".join(
        ["\ufeffid,one,the other", *records[:100], multi_split_record, *records[100:]]
    )
    csv_bytes = content.replace("\n", line_end).encode()
    (tmp_path / name).write_bytes(
        gzip.compress(csv_bytes) if name.endswith(".gz") else csv_bytes
    )

    unsplit_df, split_df = (
        read_csv(session, f"{tmp_path}/{name}", True, line_end == "\n")
        for session in (spark, splitting_spark)
    )
    assert split_df.columns == ["id", "one", "the other"]
    assert (
        to_sorted_rows(split_df) == to_sorted_rows(unsplit_df)
        and unsplit_df.count() == 201
    )


@pytest.mark.parametrize("unsplit_bytes", [1, 1_500, 1 << 20])
def test_reads_folder_with_mixed_line_endings_at_any_split_threshold(
    spark, tmp_path, unsplit_bytes
):
    session = spark.newSession()
    files = {"bare header.csv": "id,tag"}
    expected = []
    session.conf.set(UNSPLIT_FILE_BYTES.name, unsplit_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    # In quoted fields, the file's own line ending is normalized to LF; any other CR is preserved.
    for name, line_end, preserved_value in (
        ("lf", "\n", "a\r\nb\r"),
        ("crlf 100%", "\r\n", "a\rb"),
        ("cr 100%", "\r", "a\nb"),
    ):
        for size in (2, 60):
            records = [
                f'{name} {size}-{i},"two{line_end}lines"' for i in range(size)
            ] + [f'{name} {size},"{preserved_value}"']
            files[f"{name} {size}.csv"] = line_end.join(["id,tag", *records, ""])
            expected += [(f"{name} {size}-{i}", "two\nlines") for i in range(size)]
            expected.append((f"{name} {size}", preserved_value))
    assert to_sorted_rows(
        read_csv(session, write_files(tmp_path, files), free_text=True)
    ) == sorted(expected)


def test_split_read_matches_unsplit_read_when_line_endings_change_mid_file(
    spark, splitting_spark, tmp_path
):
    files = {}
    for name, line_end in {"crlf": "\r\n", "cr": "\r"}.items():
        lf_records = "".join(f'{name} {i},"two\nlines"\n' for i in range(80))
        files[f"{name}.csv"] = (
            f"id,tag{line_end}{name} first,a{line_end}{lf_records}{name} last,z{line_end}"
        )
    folder = write_files(tmp_path, files)
    unsplit_rows, split_rows = (
        to_sorted_rows(read_csv(session, folder, free_text=True))
        for session in (spark, splitting_spark)
    )
    assert len(unsplit_rows) == 164
    assert split_rows == unsplit_rows


def test_detects_line_endings_after_long_headers_and_in_compressed_files(
    spark, tmp_path
):
    # In a.csv, the first chunk a task reads ends between the CR and the LF.
    files = {
        "a.csv": "x" * 65_535 + "\r\n1\n",
        "b.csv": "x" * 200_000 + "\r1\r\n",
        "c.csv": "x",
        "d.txt": "x\n1\r",
    }
    folder = write_files(tmp_path, files)
    (tmp_path / "e.csv.gz").write_bytes(gzip.compress(b"x,y\r\n1,2\n"))
    detected = {
        Path(file).name: line_end
        for file, line_end in detect_line_endings(spark, folder, lit(True)).collect()
    }
    assert detected == {
        "a.csv": "\r\n",
        "b.csv": "\r",
        "d.txt": "\n",
        "e.csv.gz": "\r\n",
    }


def test_detects_line_endings_on_hadoop_only_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.exports.link./csv", tmp_path.as_uri())
    write_files(tmp_path, {"a.csv": "x,y\r\n1,2\r\n", "b.csv": "x,y\r1,2\r"})
    detected = detect_line_endings(
        session, "viewfs://exports/csv/*.csv", lit(True)
    ).collect()
    assert {Path(file).name: line_end for file, line_end in detected} == {
        "a.csv": "\r\n",
        "b.csv": "\r",
    }


def test_missing_profile_folder_returns_no_ratings(spark, tmp_path):
    assert ProfileFolder(spark, f"{tmp_path}/nowhere").ratings().isEmpty()


@pytest.mark.parametrize("tables", ["odd", "cramped"])
def test_saved_ratings_round_trip_through_profile_files(request, odd_data, tables):
    files_pdf = request.getfixturevalue(tables).frame("write_profile_files")
    parsed_profiles = {
        file.profile: json.loads(file.body) for file in files_pdf.itertuples()
    }
    ratings = sorted(
        (name, int(movie_id), rating)
        for name, entries in parsed_profiles.items()
        for movie_id, rating in entries.items()
    )
    assert ratings == to_sorted_rows(odd_data.saved_ratings)
    for file in files_pdf.itertuples():
        rating_values = parsed_profiles[file.profile].values()
        assert (file.file_name, file.n_ratings) == (
            f"{file.profile}.json",
            len(rating_values),
        )
        assert file.mean_rating == pytest.approx(
            sum(rating_values) / len(rating_values)
        )
