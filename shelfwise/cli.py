"""Command-line interface: ``shelfwise job|query|stream NAME ...``.

Each command's arguments and help text are generated from its target function's signature and docstring.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import ingest, ratings, recommender, search, words
from shelfwise.operators.factor_model import AlsParams
from shelfwise.queries.catalog import discover_queries
from shelfwise.session import build_session
from shelfwise.sources import readers, writers
from shelfwise.streaming import ratings as rating_streams
from shelfwise.streaming import setups
from shelfwise.streaming import text as text_streams

BATCH_JOBS = {
    "count-spaced-words": words.count_spaced_words,
    "count-words": words.count_words,
    "count-initials": words.count_initials,
    "search-reviews": search.search_reviews,
    "build-index": search.build_index,
    "search-index": search.search_index,
    "update-index": search.update_index,
    "export-postings": search.export_postings,
    "search-phrases": search.search_phrases,
    "ingest-reviews": ingest.ingest_reviews,
    "ingest-ratings": ingest.ingest_ratings,
    "merge-ratings": ratings.merge_ratings,
    "prepare-ratings": ratings.prepare_ratings,
    "split-by-time": ratings.split_by_time,
    "report-activity": ratings.report_activity,
    "measure-conversion": recommender.measure_conversion,
    "save-recommendations": recommender.save_recommendations,
    "evaluate-recommendations": recommender.evaluate_recommendations,
    "release-recommender": recommender.release_recommender,
    "sweep-parameters": recommender.sweep_parameters,
    "run-end-to-end": recommender.run_end_to_end,
}

STREAMING_JOBS = {
    "word-counts": text_streams.WordCounts,
    "vocabulary": setups.vocabulary,
    "search-alerts": setups.search_alerts,
    "encoded-ratings": rating_streams.EncodedRatings,
    "active-user-ratings": rating_streams.ActiveUserRatings,
    "activity-distribution": rating_streams.ActivityDistribution,
    "weekly-item-ratings": rating_streams.WeeklyItemRatings,
    "recent-history": rating_streams.RecentHistory,
    "conversion-tracker": setups.conversion_tracker,
    "rating-predictions": setups.rating_predictions,
    "recommender-refresh": setups.recommender_refresh,
}

MODEL_OPTIONS = ("rank", "iterations", "penalty", "seed")


def build_parser() -> argparse.ArgumentParser:
    queries = {
        name.replace("_", "-"): query for name, query in discover_queries().items()
    }
    command_groups = {
        "job": (BATCH_JOBS, "run a batch job from input files to output files"),
        "query": (queries, "analyse a dataset folder of Parquet tables"),
        "stream": (
            STREAMING_JOBS,
            "keep a stored result current from arriving Parquet files",
        ),
    }
    parser = argparse.ArgumentParser(prog="shelfwise")
    kind_parsers = parser.add_subparsers(dest="kind", required=True)
    for kind, (commands, summary) in command_groups.items():
        subparsers = kind_parsers.add_parser(kind, help=summary).add_subparsers(
            metavar="NAME", required=True
        )
        for name, target in commands.items():
            description = inspect.getdoc(target).replace("``", "")
            command_parser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            command_parser.set_defaults(target=target)
            _add_arguments(command_parser, target, kind)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its result."""
    kwargs = {}
    for parameter in _get_cli_parameters(args.target):
        if isinstance(parameter.default, AlsParams):
            overrides = {name: getattr(args, name) for name in MODEL_OPTIONS}
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **overrides)
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    result = args.target(spark, **kwargs)
    if args.kind == "stream":
        stream_df = readers.stream_table(
            spark, args.input, result.source, args.files_per_batch
        )
        result.start(stream_df, args.every).awaitTermination()
        result = result.read()
    return writers.write_table(result, args.save_to) if args.save_to else result


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    try:
        run(build_session(), args).show(args.show, truncate=60)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        ingest.BadLineError,
    ) as error:
        raise SystemExit(f"shelfwise: {error}") from error


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_arguments(
    parser: argparse.ArgumentParser, target: Callable, kind: str
) -> None:
    for parameter in _get_cli_parameters(target):
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif isinstance(parameter.default, AlsParams):
            for name in MODEL_OPTIONS:
                _add_option(parser, name, getattr(parameter.default, name))
        else:
            _add_option(parser, parameter.name, parameter.default)
    if kind == "stream":
        parser.add_argument(
            "--input", required=True, help="the folder in which Parquet files arrive"
        )
        parser.add_argument(
            "--every",
            help="an interval such as '1 minute'; without it, stop once caught up",
        )
        _add_option(parser, "files_per_batch", readers.FILES_PER_BATCH)
    parser.add_argument("--save-to", help="a new folder for the result as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)r"
        )
