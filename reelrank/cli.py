"""Command-line interface. Run with ``python -m reelrank COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.answers import RATINGS_TO_COLLECT, requested_profiles
from reelrank.operators.cold_start import QuestionPoolSettings
from reelrank.operators.eligibility import Eligibility
from reelrank.operators.recommender import LIST_LENGTH
from reelrank.operators.ridge import DEFAULT_ALPHA
from reelrank.operators.tastes import MIN_PROFILE_RATINGS
from reelrank.operators.text_features import VocabularySettings
from reelrank.plans.audiences import AUDIENCE_SIZE, find_audiences
from reelrank.plans.feature_store import build_store, index_titles, refresh_store
from reelrank.plans.interactions import export_interactions
from reelrank.plans.promotion import promote_better_model
from reelrank.plans.replay import replay_sessions
from reelrank.plans.reports import StoreReports
from reelrank.plans.serving import (
    compare_floors,
    recommend_for_profiles,
    refresh_lists,
    serve_names,
)
from reelrank.plans.sessions import (
    RECOMMENDED_MIN_RATINGS,
    continue_sessions,
    build_onboarding_questions,
    onboard,
    sync_profiles,
)
from reelrank.plans.training import TrainingSettings, explain_saved_model, train_model
from reelrank.plans.workflow import STAGES, StageError, Workflow
from reelrank.queries.catalogue import all_queries
from reelrank.runtime import build_session
from reelrank.sources.profile_files import ProfileFolder
from reelrank.sources.scratch import scratch_scope
from reelrank.sources.tables import SCHEMAS, SourceTables
from reelrank.sources.versions import save_table

_Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_PREVIEW_ROWS, _PREVIEW_WIDTH = 30, 50
_PATH_HELP = {
    "input": "folder of source tables, as Parquet or CSV",
    "store": "folder of the feature store",
    "interactions": "path of the interactions file",
    "model": "folder of the rating model",
    "profiles": "folder of JSON profiles",
    "answers": "Parquet table of typed answers",
    "records": "Parquet table of delivered CSV records",
    "output": "folder for the results",
}


def _build_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a feature store from movies, ratings, tags and links."""
    build_store(
        spark,
        args.input,
        args.store,
        VocabularySettings(args.max_features, args.min_df),
    )


def _refresh_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a feature store with incoming records."""
    refresh_store(spark, args.store, spark.read.parquet(args.records))


def _index_titles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a title index to speed up 'search'. The index is valid until the feature store changes."""
    index_titles(spark, args.store)


def _build_interactions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export filtered, sorted ratings with movie titles as training data."""
    export_interactions(
        spark,
        args.input,
        args.interactions,
        args.min_user_ratings,
        args.min_movie_ratings,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the rating model. --max-samples -1 uses all interactions."""
    settings = TrainingSettings(
        args.test_share, args.alpha, args.max_samples, args.seed
    )
    return train_model(
        spark, args.interactions, args.store, args.model, settings
    ).report


def _explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the features with the largest positive and negative effects on predictions."""
    return explain_saved_model(spark, args.model, args.store)


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write movie recommendations for every profile."""
    inputs = (
        args.model,
        args.store,
        ProfileFolder(spark, args.profiles).load(args.output).ratings,
    )
    return recommend_for_profiles(
        spark, *inputs, args.output, args.list_length, _build_eligibility(args)
    ).lists


def _refresh_lists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a feature store and the output of 'recommend' with incoming records, and show what changed."""
    inputs = (
        args.model,
        args.store,
        ProfileFolder(spark, args.profiles).load(args.output).ratings,
    )
    return refresh_lists(
        spark,
        *inputs,
        args.output,
        spark.read.parquet(args.records),
        args.list_length,
        _build_eligibility(args),
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Return recommendations for each requested profile, or the reason none are available."""
    inputs = args.model, args.store, args.profiles, _profile_names_df(spark, args)
    return serve_names(
        spark, *inputs, args.list_length, args.min_ratings, _build_eligibility(args)
    )


def _compare_floors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show what the year and popularity thresholds exclude from the requested profiles' recommendations."""
    inputs = args.model, args.store, args.profiles, _profile_names_df(spark, args)
    return compare_floors(
        spark, *inputs, args.list_length, args.min_ratings, _build_eligibility(args)
    )


def _profiles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the profiles in a directory with their rating counts."""
    return ProfileFolder(spark, args.profiles).listing()


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge onboarding answers into the corresponding profile files in place."""
    return sync_profiles(
        spark, args.profiles, spark.read.parquet(args.answers), args.ratings_to_collect
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Simulate a cold-start session for every user with ratings, and report the responses at each stage."""
    inputs = args.model, args.store, SourceTables(spark, args.input).ratings
    return replay_sessions(
        spark,
        *inputs,
        args.questions,
        args.list_length,
        args.seed,
        _build_eligibility(args),
    ).report()


def _questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sample movies for each requested profile, existing or new, to rate during onboarding."""
    settings = QuestionPoolSettings(
        eligibility=_build_eligibility(args), seed=args.seed
    )
    return build_onboarding_questions(
        spark, args.store, args.profiles, _profile_names_df(spark, args), settings
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search a feature store's titles with case-insensitive regular expressions."""
    searches_df = spark.createDataFrame(
        list(enumerate(args.subjects, 1)), SCHEMAS["title_searches"]
    )
    results = StoreReports(spark, args.store).answers(searches_df, args.list_length)
    if args.refused:
        save_table(results.refused, args.refused)
    return results.matches


def _similar(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the most similar movies for each given movie ID."""
    movies_df = spark.createDataFrame(
        [(int(movie_id),) for movie_id in args.subjects], "movie_id bigint"
    )
    return (
        StoreReports(spark, args.store)
        .neighbours(movies_df, args.list_length, args.min_ratings)
        .lists
    )


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the requested profiles' top tokens, most similar movies, or the agreement between those and a model."""
    if args.report == "comparison" and args.model is None:
        raise ValueError("The comparison needs --model.")
    reports = StoreReports(spark, args.store, _build_eligibility(args))
    names_df = requested_profiles(_profile_names_df(spark, args))
    tastes = reports.tastes_of(
        ProfileFolder(spark, args.profiles).load_named(names_df).ratings, names_df
    )
    if args.report == "comparison":
        return reports.comparison(args.model, tastes, n=args.list_length)
    return (reports.tokens if args.report == "tokens" else reports.closest)(
        tastes, args.list_length
    )


def _audiences(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the users whose taste profiles best match each incoming new movie."""
    ratings_df = SourceTables(spark, args.input).ratings
    records_df = spark.read.parquet(args.records)
    return find_audiences(spark, args.store, ratings_df, records_df, args.audience_size)


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a candidate model, compare it with the saved model on incoming ratings, and publish the better one."""
    ratings_df = SourceTables(spark, args.input).ratings
    records_df = spark.read.parquet(args.records)
    return promote_better_model(
        spark, args.model, args.store, ratings_df, records_df, args.output, args.alpha
    )


def _sessions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run rating sessions that recommend to every profile after applying feedback on a longer initial list."""
    inputs = args.model, args.store, args.profiles, spark.read.parquet(args.answers)
    return continue_sessions(
        spark,
        *inputs,
        args.output,
        args.list_length,
        args.warn_below,
        _build_eligibility(args),
    )


def _onboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process user-entered answers, save the profiles, and generate recommendations and follow-up questions."""
    inputs = args.model, args.store, args.profiles, spark.read.parquet(args.answers)
    limits = args.ratings_to_collect, args.list_length, args.min_ratings
    return onboard(spark, *inputs, args.output, *limits, _build_eligibility(args))


def _workflow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all stages from raw tables to recommendations."""
    return Workflow(spark, args.input, args.output, args.profiles).run(args.start_at)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    return all_queries()[args.name](spark, args.input)


def _build_eligibility(args: argparse.Namespace) -> Eligibility:
    """Build the eligibility filter from CLI arguments. A value of 0 disables a threshold."""
    return Eligibility(args.min_year or None, args.min_movie_ratings or None)


def _profile_names_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.createDataFrame([(name,) for name in args.subjects], "profile string")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``args.run``."""
    parser = argparse.ArgumentParser(
        "reelrank", description="Content-based movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: _Command, paths: str, **defaults: float
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, save_as=None)
        for path in paths.split():
            command.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return command

    def add_report(
        name: str, handler: _Command, paths: str, metavar: str, **defaults: float
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler, paths, **defaults)
        command.add_argument(
            "--output", dest="save_as", metavar="OUTPUT", help=_PATH_HELP["output"]
        )
        if metavar:
            command.add_argument("subjects", nargs="+", metavar=metavar)
        return command

    add_command(
        "build-features", _build_features, "input store", **vars(VocabularySettings())
    )
    add_command("refresh-features", _refresh_features, "store records")
    add_command("index-titles", _index_titles, "store")
    add_command(
        "build-interactions",
        _build_interactions,
        "input interactions",
        min_user_ratings=0,
        min_movie_ratings=0,
    )
    add_command("train", _train, "interactions store model", **vars(TrainingSettings()))
    add_command("explain", _explain, "model store")
    thresholds = {
        "min_year": Eligibility.min_year,
        "min_movie_ratings": Eligibility.min_ratings,
    }
    add_command(
        "recommend",
        _recommend,
        "model store profiles output",
        list_length=LIST_LENGTH,
        **thresholds,
    )
    onboard_defaults = {
        "ratings_to_collect": RATINGS_TO_COLLECT,
        "list_length": LIST_LENGTH,
        "min_ratings": MIN_PROFILE_RATINGS,
    }
    add_command(
        "onboard",
        _onboard,
        "model store profiles answers output",
        **onboard_defaults,
        **thresholds,
    )
    session_defaults = {
        "list_length": LIST_LENGTH,
        "warn_below": RECOMMENDED_MIN_RATINGS,
    }
    add_command(
        "sessions",
        _sessions,
        "model store profiles answers output",
        **session_defaults,
        **thresholds,
    )
    add_command(
        "refresh-lists",
        _refresh_lists,
        "model store profiles records output",
        list_length=LIST_LENGTH,
        **thresholds,
    )
    add_command(
        "promote", _promote, "model store input records output", alpha=DEFAULT_ALPHA
    )

    add_report(
        "questions",
        _questions,
        "store profiles",
        "NAME",
        seed=QuestionPoolSettings.seed,
        **thresholds,
    )
    serve_defaults = {"list_length": LIST_LENGTH, "min_ratings": MIN_PROFILE_RATINGS}
    add_report(
        "serve", _serve, "model store profiles", "NAME", **serve_defaults, **thresholds
    )
    add_report(
        "floors",
        _compare_floors,
        "model store profiles",
        "NAME",
        **serve_defaults,
        **thresholds,
    )
    add_report("profiles", _profiles, "profiles", "")
    add_report(
        "sync", _sync, "profiles answers", "", ratings_to_collect=RATINGS_TO_COLLECT
    )
    replay_defaults = {
        "questions": RATINGS_TO_COLLECT,
        "list_length": LIST_LENGTH,
        "seed": QuestionPoolSettings.seed,
    }
    add_report(
        "replay", _replay, "model store input", "", **replay_defaults, **thresholds
    )
    search = add_report("search", _search, "store", "PATTERN", list_length=20)
    search.add_argument(
        "--refused",
        help="folder for the table of patterns that are malformed or too slow",
    )
    add_report(
        "similar", _similar, "store", "MOVIE_ID", list_length=15, min_ratings=100
    )
    add_report(
        "audiences", _audiences, "store input records", "", audience_size=AUDIENCE_SIZE
    )
    inspect = add_report(
        "inspect", _inspect, "store profiles", "NAME", list_length=20, **thresholds
    )
    inspect.add_argument(
        "--report", choices=("taste", "tokens", "comparison"), default="taste"
    )
    inspect.add_argument("--model", help=_PATH_HELP["model"])

    workflow = add_command("workflow", _workflow, "input output")
    workflow.add_argument("--profiles", help=_PATH_HELP["profiles"])
    workflow.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    query = add_report("query", _query, "input", "")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print a preview of its result, and clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        try:
            result_df = args.run(spark, args)
        except (FileNotFoundError, StageError, ValueError) as error:
            raise SystemExit(f"reelrank: {error}") from error
        if args.save_as is not None:
            result_df = save_table(result_df, args.save_as)
        if result_df is not None:
            result_df.orderBy(result_df.columns[:2]).show(_PREVIEW_ROWS, _PREVIEW_WIDTH)
