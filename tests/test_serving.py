"""Tests for serving from stored inputs against hand-computed results. All names, files and answers are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from reelrank.operators.refinement import Refinement
from reelrank.operators.text_features import VocabularySettings
from reelrank.plans.audiences import find_audiences
from reelrank.plans.dataset import Dataset
from reelrank.plans.sessions import sync_profiles
from reelrank.runtime import BLOCK_MOVIES
from reelrank.sources.files import write_text
from reelrank.sources.profile_files import ProfileFolder
from reelrank.sources.text_files import list_folder, list_folder_paginated
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, to_sorted_rows

# Each movie has one genre, so cosine similarity is 1 or 0. A prediction is the movie's mean rating plus that similarity.
_MOVIES = {
    1: ("Liked (2000)", "Drama", 4.0, 50),
    2: ("Disliked (2000)", "Horror", 1.0, 50),
    3: ("Usual (2000)", "Drama", 3.0, 50),
    4: ("Other (2000)", "Horror", 3.5, 60),
    5: ("Old (1950)", "Drama", 4.0, 50),
    6: ("Rare (2000)", "Drama", 4.5, 1),
    7: ("Undated", "Drama", 5.0, 2),
}
_TABLES = {
    "movies": [
        (movie_id, title, genre) for movie_id, (title, genre, _, _) in _MOVIES.items()
    ],
    "ratings": [
        (user_id, movie_id, mean, 0)
        for movie_id, (_, _, mean, count) in _MOVIES.items()
        for user_id in range(count)
    ],
    "model_weights": [("num:global_mean_rating", 1.0), ("user_movie_sim", 0.1)],
    "saved_ratings": [("kim", 1, 5.0), ("kim", 2, 1.0)],
    "csv_records": [
        (1, 1, "movies.csv", "8,New (2024),Drama"),
        *((2 + i, 1, "ratings.csv", f"{900 + i},4,5,0") for i in range(60)),
        (99, 1, "ratings.csv", "3,8,5,0"),
    ],
}
_UNFILTERED_VOCAB_SETTINGS = VocabularySettings(min_df=1)
_ANSWERS_SCHEMA = (
    "answer_id long, profile string, phase string, movie_id long, answer string"
)
_RATINGS_SCHEMA = "profile string, movie_id long, rating double"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("by_hand"), _TABLES))


@pytest.fixture(scope="module")
def stored(data):
    return data.together(
        data.written_model, lambda: data.written_store(_UNFILTERED_VOCAB_SETTINGS)
    )


@pytest.fixture
def profiles(tmp_path):
    """Create a folder with one valid profile and a self-referencing symlink that fails any task accessing it."""
    (tmp_path / "_kim.json").write_text('{"1": 5, "2": 1}')
    (tmp_path / "other.json").symlink_to("other.json")
    return tmp_path


def make_profiles_df(spark, *names: str):
    return spark.createDataFrame(zip(names), "profile string")


def make_failing_marker_writer(failing_folder: str):
    """Return a stub version marker writer that raises for paths under the given folder."""
    return lambda spark, path, text: (
        1 / 0 if path.startswith(failing_folder) else write_text(spark, path, text)
    )


def test_new_movie_audience_is_genre_fans_who_have_not_rated_it(spark, data, stored):
    liked_by_user = {1: [1], 2: [1, 2], 3: [1], 4: [2]}
    ratings = [
        (user_id, movie_id, 5.0 if movie_id in liked else 1.0, 0)
        for user_id, liked in liked_by_user.items()
        for movie_id in range(-3, 8)
    ]
    audiences_df = find_audiences(
        spark,
        stored[1],
        spark.createDataFrame(ratings, data.ratings.schema),
        data.csv_records,
    )
    assert to_sorted_rows(audiences_df) == [
        (8, 1, 1, pytest.approx(1.0)),
        (8, 2, 2, pytest.approx(0.5**0.5)),
    ]


def test_refinement_with_small_candidate_reserve_matches_full_recompute(spark, sample):
    session = spark.newSession()
    session.conf.set(BLOCK_MOVIES.name, 20)
    data = Dataset(session, sample.folder)
    recommender, preferences = data.serving_inputs(reused=True)
    feedback_df = recommender.recommend(preferences, 2).selectExpr(
        "*", "1.0D + pmod(hash(profile, rank), 5) AS rating"
    )
    refinement = Refinement.run(
        recommender, preferences, feedback_df, n_shown=3, n_final=3, reserve=3
    )
    assert 0 < refinement.ranked_again.count < refinement.after.profiles.count
    assert_same_rows(
        refinement.renewed,
        recommender.recommend(refinement.after, 3).select(refinement.renewed.columns),
    )


def test_sync_rewrites_only_referenced_profiles_and_picks_up_external_edits(
    spark, profiles
):
    (profiles / "cut.json").write_text('{"1"')
    answers = [("_kim", 2, "4"), ("_Kim", 3, "2"), (".quiet", 1, ""), ("cut", 1, "3")]
    answers += [("a/b", 1, "3"), ("é" * 126, 1, "3")]
    rows = [
        (answer_id, name, "onboard", movie_id, answer)
        for answer_id, (name, movie_id, answer) in enumerate(answers)
    ]

    def run_sync() -> list[tuple]:
        return to_sorted_rows(
            sync_profiles(
                spark, str(profiles), spark.createDataFrame(rows, _ANSWERS_SCHEMA)
            )
        )

    expected_saved = [
        (".quiet", "saved", 0),
        ("_Kim", "saved", 1),
        ("_kim", "saved", 1),
    ]
    assert run_sync() == [
        *expected_saved,
        ("a/b", "bad_name", 0),
        ("cut", "invalid", 0),
        ("é" * 126, "bad_name", 0),
    ]
    assert sorted(os.listdir(profiles)) == [
        ".quiet.json",
        "_Kim.json",
        "_kim.json",
        "cut.json",
        "other.json",
    ]
    assert [read_json(profiles, name) for name, _, _ in expected_saved] == [
        {},
        {"3": 2},
        {"1": 5, "2": 4},
    ]
    (profiles / "_kim.json").write_text('{"9": 3}')
    run_sync()
    assert [read_json(profiles, name) for name, _, _ in expected_saved] == [
        {},
        {"3": 2},
        {"2": 4, "9": 3},
    ]
    assert (profiles / "cut.json").read_text() == '{"1"'


def read_json(folder: Path, name: str) -> dict:
    return json.loads((folder / f"{name}.json").read_text())


def test_last_write_wins_between_file_edits_and_saves(spark, tmp_path):
    folder = ProfileFolder(spark, str(tmp_path))
    folder.save(
        spark.createDataFrame([("kim", 1, 1.0), ("alex", 1, 2.0)], _RATINGS_SCHEMA)
    )
    (tmp_path / "kim.json").write_text('{"2": 3}')
    assert to_sorted_rows(
        folder.load_named(make_profiles_df(spark, "kim", "alex")).ratings
    ) == [("alex", 1, 2.0), ("kim", 2, 3.0)]
    folder.save(spark.createDataFrame([("kim", 3, 4.0)], _RATINGS_SCHEMA))
    assert to_sorted_rows(folder.ratings()) == [
        ("alex", 1, 2.0),
        ("kim", 3, 4.0),
    ] and read_json(tmp_path, "kim") == {"3": 4}


def test_paginated_listing_matches_full_listing(spark, tmp_path):
    file_names = [(f'_{i} "100%": a\nb.json',) for i in range(10, 35)]
    for (name,) in file_names:
        (tmp_path / name).touch()
    paginated_df = list_folder_paginated(spark, str(tmp_path), page_size=10)
    assert (
        to_sorted_rows(paginated_df)
        == to_sorted_rows(list_folder(spark, str(tmp_path)))
        == file_names
    )
    assert to_sorted_rows(
        paginated_df.groupBy("_metadata.file_name").count(), "count"
    ) == [(5,), (10,), (10,)]


@pytest.mark.background("odd", "sync_profile_folder")
def test_folder_sync_applies_saves_then_edits_then_answers(odd, odd_data):
    files = to_sorted_rows(odd_data.profile_files)
    edits = {
        name.removesuffix(".json"): body
        for name, body in files
        if name.endswith(".json")
    }
    broken = {
        row["profile"]
        for row in odd.expected("list_profiles").to_pylist()
        if not row["valid"]
    }
    session_profiles = set(odd.expected("open_session_profiles")["profile"].to_pylist())
    saved_ratings = to_sorted_rows(odd_data.saved_ratings)
    answers_pdf = (
        odd.expected("answered_ratings")
        .to_pandas()
        .query("phase == 'onboard' and profile not in @broken")
    )
    origins = (
        dict.fromkeys(session_profiles, "new")
        | {name: "saved" for name, _, _ in saved_ratings}
        | dict.fromkeys(edits, "edited")
    )
    expected = {name: {} for name in origins}
    rows = [row for row in saved_ratings if row[0] not in edits]
    rows += odd.expected("read_profile_files").to_pandas().values.tolist()
    for name, movie_id, rating in (
        rows + answers_pdf.drop(columns="phase").values.tolist()
    ):
        expected[name][str(movie_id)] = rating

    files = odd.table("sync_profile_folder").to_pylist()
    assert sorted((file["profile"], file["origin"]) for file in files) == sorted(
        origins.items()
    )
    for name, _, is_valid, n_ratings, mean_rating, n_answered, body in map(
        dict.values, files
    ):
        rating_values = expected[name].values()
        assert (is_valid, n_answered) == (
            name not in broken,
            (answers_pdf.profile == name).sum(),
        )
        assert n_ratings == (len(rating_values) if is_valid else None)
        assert mean_rating == (
            pytest.approx(sum(rating_values) / len(rating_values))
            if rating_values
            else None
        )
        is_unchanged = name in edits and (
            name in broken or name not in session_profiles
        )
        assert (
            body == edits[name] if is_unchanged else json.loads(body) == expected[name]
        )
