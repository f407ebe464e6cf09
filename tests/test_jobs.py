"""End-to-end job tests on persisted inputs and outputs: reruns, restarts, side outputs and the CLI."""

from __future__ import annotations

import json
import threading

import pytest
from pyspark.sql.functions import json_object_keys, lit, size

from reelrank.cli import main
from reelrank.operators.interactions import latest_ratings
from reelrank.operators.linear_model import with_predictions
from reelrank.plans.feature_store import build_store
from reelrank.plans.ingest import merge_rating_deliveries
from reelrank.plans.sessions import onboard
from reelrank.plans.training import publish_weights
from reelrank.sources.profile_files import ProfileFolder
from reelrank.sources.versions import load_table, save_table
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture(scope="module")
def site(spark, odd_data, tmp_path_factory):
    """Return a directory with populated ``store``, ``model`` and ``profiles`` subdirectories."""
    base_dir = tmp_path_factory.mktemp("site")
    odd_data.together(
        lambda: build_store(spark, odd_data.folder, f"{base_dir}/store"),
        lambda: publish_weights(
            odd_data.model_weights,
            odd_data.vocabulary,
            f"{base_dir}/store",
            f"{base_dir}/model",
        ),
        lambda: ProfileFolder(spark, f"{base_dir}/profiles").save(
            odd_data.saved_ratings
        ),
    )
    return base_dir


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr("reelrank.cli.build_session", lambda: spark)
    return lambda *args, **options: main(
        [*args, *(f"--{name}={value}" for name, value in options.items())]
    )


def test_recommend_command_writes_recommendations_and_rejects(
    spark, odd, site, run_command, tmp_path
):
    run_command(
        "recommend",
        model=site / "model",
        store=site / "store",
        profiles=site / "profiles",
        output=tmp_path,
    )
    expected = odd.expected("recommend_movies")
    assert_same_rows(
        load_table(spark, f"{tmp_path}/lists").select(expected.column_names), expected
    )
    rejects = to_sorted_rows(load_table(spark, f"{tmp_path}/rejects"))
    assert rejects == [("stranger", "no_known_movie"), ("zero", "bad_weights")]


def test_query_command_saves_and_prints_its_result(
    spark, odd, run_command, tmp_path, capsys
):
    run_command("query", "title_years", input=odd.folder, output=tmp_path)
    assert "year_norm" in capsys.readouterr().out
    assert_same_rows(load_table(spark, str(tmp_path)), odd.expected("title_years"))


def test_command_reports_invalid_input_in_one_line(run_command, tmp_path):
    with pytest.raises(
        SystemExit, match="^reelrank: .* has no movies.parquet or movies.csv.$"
    ):
        run_command("build-features", input=tmp_path, store=tmp_path / "store")


def test_onboarding_saves_all_profiles_and_next_question_pools(
    spark, odd, odd_data, site, tmp_path
):
    inputs = (
        f"{site}/model",
        f"{site}/store",
        f"{site}/profiles",
        odd_data.session_answers,
    )
    recommendations = onboard(spark, *inputs, str(tmp_path))
    assert_same_rows(recommendations, odd.expected("onboard_profiles"))

    folder = ProfileFolder(spark, str(tmp_path))
    saved_counts = folder.export().select(
        "profile", size(json_object_keys("body")).alias("n_saved")
    )
    assert (
        set(to_sorted_rows(saved_counts))
        > set(to_sorted_rows(recommendations, "profile", "n_saved"))
        > {("quitter", 0)}
    )
    assert_same_rows(
        *(
            df.join(recommendations, "profile", "anti")
            for df in (folder.ratings(), odd_data.saved_ratings)
        )
    )
    pools = load_table(spark, f"{tmp_path}/pools")
    assert (
        not pools.isEmpty()
        and pools.join(folder.ratings(), ["profile", "movie_id"]).isEmpty()
    )

    # The inputs are unchanged, so a rerun with no ratings to collect is equivalent to a refinement.
    rerun = onboard(
        spark, *inputs, str(tmp_path), ratings_to_collect=0, min_ratings=1
    ).where("status = 'ok'")
    refined = spark.createDataFrame(odd.expected("refine_recommendations")).join(
        recommendations, "profile", "semi"
    )
    assert_same_rows(rerun.drop("status", "n_saved"), refined.drop("n_feedback"))


def test_chained_sessions_keep_valid_profiles_and_quarantine_invalid_ones(
    spark, odd_data, site, tmp_path
):
    # The profile files and answers are synthetic.
    files = {
        "_kim": json.dumps({movie_id: 1 + movie_id % 5 for movie_id in range(1, 13)}),
        "blank": "{}",
        "cut": '{"1"',
    }
    for name, body in files.items():
        (tmp_path / f"{name}.json").write_text(body)
    for movie_id, source, output in (20, tmp_path, tmp_path / "first"), (
        21,
        tmp_path / "first",
        tmp_path / "second",
    ):
        answer_rows = [
            (1, "_kim", "onboard", movie_id, "4"),
            *[(2, "cut", "onboard", 1, "5")] * (source == tmp_path),
        ]
        answers = spark.createDataFrame(answer_rows, odd_data.session_answers.schema)
        onboard(
            spark, f"{site}/model", f"{site}/store", str(source), answers, str(output)
        )
    saved_counts = (
        ProfileFolder(spark, str(output))
        .export()
        .select("profile", size(json_object_keys("body")).alias("n"))
    )
    assert to_sorted_rows(saved_counts) == [("_kim", 14), ("blank", 0)]
    assert to_sorted_rows(load_table(spark, f"{tmp_path}/first/quarantine")) == [
        ("cut.json", '{"1"')
    ]


@pytest.mark.background("odd", "cold_start_pool")
def test_questions_command_builds_pools_for_named_profiles_from_a_store(
    spark, odd, site, run_command, tmp_path
):
    pools = odd.table("cold_start_pool")
    names = set(pools["profile"].to_pylist())
    run_command(
        "questions",
        *names,
        store=site / "store",
        profiles=site / "profiles",
        output=tmp_path,
    )
    assert_same_rows(load_table(spark, str(tmp_path)).select(pools.column_names), pools)


def test_merging_ratings_is_idempotent(odd_data, tmp_path):
    save_table(latest_ratings(odd_data.ratings), f"{tmp_path}/current_ratings")
    first, second = (
        merge_rating_deliveries(odd_data.csv_records, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second, first.withColumn("outcome", lit("unchanged")))
