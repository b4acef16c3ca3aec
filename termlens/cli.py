"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termlens import queries
from termlens.plans import reads, serving, tables
from termlens.plans.build import Build
from termlens.plans.catalogue import Catalogue
from termlens.plans.ingest import BadLineError
from termlens.plans.stages import StaleStageError
from termlens.session import create_session
from termlens.settings import DEFAULTS, Settings
from termlens.sources.datasets import SCHEMAS
from termlens.sources.store import (
    ConcurrentWriteError,
    LayoutError,
    MissingTableError,
    Store,
)
from termlens.streaming import artists, corpus, searches
from termlens.streaming.runner import Runner, await_all

Handler = Callable[[SparkSession, argparse.Namespace], None]

USER_ERRORS = (
    AnalysisException,
    BadLineError,
    ConcurrentWriteError,
    LayoutError,
    MissingTableError,
    StaleStageError,
)
SETTINGS_OPTIONS = (
    "--ns",
    "--stop-k",
    "--top-k",
    "--min-total",
    "--factor",
    "--ascii-names",
)
BUILD_OPTIONS = ("--store", "--refresh", "--strict", *SETTINGS_OPTIONS)
STREAM_OPTIONS = ("--store", "--every")
OPTIONS = {
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--lyrics": {"required": True, "help": "location of the lyric files"},
    "--credits": {"required": True, "help": "location of the credit files"},
    "--requests": {"required": True, "help": "location of the search log's files"},
    "--served": {"required": True, "help": "store that holds the profiles"},
    "--updates": {"required": True, "help": "location of the files of changed texts"},
    "--lyric-updates": {
        "help": "Parquet table of added, corrected and withdrawn texts"
    },
    "--credit-updates": {"help": "Parquet table of later credits"},
    "--delivery": {
        "type": int,
        "help": "number to record for the artists that credits touch",
    },
    "--refresh": {
        "action": "store_true",
        "help": "recompute stages that could be reused",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--ns": {
        "type": int,
        "nargs": "+",
        "default": DEFAULTS.ns,
        "help": "phrase lengths",
    },
    "--stop-k": {
        "type": int,
        "default": DEFAULTS.stop_k,
        "help": "stop terms for each length",
    },
    "--top-k": {"type": int, "default": DEFAULTS.top_k, "help": "entries in each list"},
    "--min-total": {
        "type": int,
        "default": DEFAULTS.min_total,
        "help": "least total to score",
    },
    "--factor": {
        "type": float,
        "default": DEFAULTS.factor,
        "help": "score of a full share",
    },
    "--ascii-names": {
        "action": argparse.BooleanOptionalAction,
        "default": DEFAULTS.ascii_names,
        "help": "delete non-ASCII characters from credited names",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each as NAME.parquet",
    },
    "--output": {
        "help": "new folder for the result; without it, the first rows are shown"
    },
    "name": {},
    "keys": {"nargs": "+"},
}
COMMANDS: list[tuple[Handler, tuple[str, ...]]] = []


def command(*options: str) -> Callable[[Handler], Handler]:
    """Register the decorated function as a subcommand of the same name with the given options."""

    def register(handler: Handler) -> Handler:
        COMMANDS.append((handler, options))
        return handler

    return register


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _run_build(
    spark: SparkSession, args: argparse.Namespace, job: Callable, *paths: str
) -> None:
    pipeline = Build(
        Store(spark, args.store),
        _settings_from_args(args),
        refresh=args.refresh,
        strict=args.strict,
    )
    job(pipeline, *paths)
    for stage, reused in pipeline.stages.reused.items():
        print(f"{stage}: {'reused' if reused else 'computed'}")


def _create_runner(spark: SparkSession, args: argparse.Namespace) -> Runner:
    return Runner(Store(spark, args.store), args.every)


@command("--lyrics", "--credits", *BUILD_OPTIONS)
def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all four jobs to build per-artist term rankings from JSON Lines files."""
    _run_build(spark, args, Build.run, args.lyrics, args.credits)


@command("--credits", *BUILD_OPTIONS)
def link_credits(spark: SparkSession, args: argparse.Namespace) -> None:
    """First job: link each lyric to its artists."""
    _run_build(spark, args, Build.link_credits, args.credits)


@command("--lyrics", *BUILD_OPTIONS)
def count_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Second job: count all terms and derive the stop lists."""
    _run_build(spark, args, Build.count_corpus, args.lyrics)


@command("--lyrics", *BUILD_OPTIONS)
def count_artists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Third job: count and rank each artist's terms."""
    _run_build(spark, args, Build.count_artists, args.lyrics)


@command(*BUILD_OPTIONS)
def score_artists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fourth job: score and rank each artist's terms."""
    _run_build(spark, args, Build.score_artists)


@command(
    "--store", "--lyric-updates", "--credit-updates", "--delivery", *SETTINGS_OPTIONS
)
def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply incremental updates to the stored lyrics, links, counts and rankings."""
    changes = {
        name: spark.read.schema(SCHEMAS[name]).parquet(path)
        for name in ("lyric_updates", "credit_updates")
        if (path := getattr(args, name))
    }
    Catalogue(Store(spark, args.store), _settings_from_args(args)).update(
        **changes, delivery=args.delivery
    )


@command("--store", *SETTINGS_OPTIONS)
def fold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact updated tables by merging in their change tables."""
    Catalogue(Store(spark, args.store), _settings_from_args(args)).fold()


@command("--store", "name")
def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one artist's profile as JSON."""
    print(serving.lookup_artist(Store(spark, args.store), args.name))


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


@command("--store", "keys")
def artist_terms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print all term counts and scores for the given artists as JSON Lines."""
    _print_rows(reads.read_artist_terms(Store(spark, args.store), args.keys))


@command("--store", "keys")
def term_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the corpus totals for the given terms as JSON Lines."""
    _print_rows(reads.term_totals(Store(spark, args.store), args.keys))


@command("--store")
def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all profiles as a table and as JSON Lines, then print the export directory."""
    store = Store(spark, args.store)
    rankings = serving.read_current_lists(store)
    serving.publish_profiles(store, rankings)
    serving.export_profiles(store, rankings)
    print(*store.locations()[tables.PROFILE_EXPORT.name])


@command("--store")
def locations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print each stored table's directories and any unused directories."""
    store = Store(spark, args.store)
    print(
        json.dumps(
            {"tables": store.locations(), "unused": store.unused_locations()}, indent=2
        )
    )


@command("--lyrics", *STREAM_OPTIONS, *SETTINGS_OPTIONS)
def stream_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update term totals and stop lists from a stream of JSON Lines files."""
    runner = _create_runner(spark, args)
    await_all(
        corpus.count_arriving_lines(runner, args.lyrics, _settings_from_args(args)),
        corpus.quarantine_arriving_lines(runner, args.lyrics),
    )


@command("--lyrics", *STREAM_OPTIONS)
def stream_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record each word's first occurrence from a stream of Parquet files."""
    await_all(corpus.register_new_words(_create_runner(spark, args), args.lyrics))


@command("--credits", *STREAM_OPTIONS, *SETTINGS_OPTIONS)
def stream_links(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new lyric-artist links from a Parquet stream of credits."""
    await_all(
        artists.link_arriving_credits(
            _create_runner(spark, args), args.credits, _settings_from_args(args)
        )
    )


@command("--lyrics", "--credits", *STREAM_OPTIONS, *SETTINGS_OPTIONS)
def stream_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update per-artist term counts from Parquet streams of lyrics and credits."""
    runner = _create_runner(spark, args)
    await_all(
        artists.count_arriving_lyrics(
            runner, args.lyrics, args.credits, _settings_from_args(args)
        )
    )


@command("--updates", *STREAM_OPTIONS, *SETTINGS_OPTIONS)
def stream_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet stream of lyric updates to an existing store."""
    await_all(
        artists.follow_lyric_updates(
            _create_runner(spark, args), args.updates, _settings_from_args(args)
        )
    )


@command("--requests", "--served", *STREAM_OPTIONS)
def stream_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer search requests from a stream of Parquet files."""
    serving_store = Store(spark, args.served)
    await_all(
        searches.answer_arriving_requests(
            _create_runner(spark, args), args.requests, serving_store
        )
    )


@command("--requests", *STREAM_OPTIONS)
def stream_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count search requests by day and name from a stream of Parquet files."""
    await_all(
        searches.count_arriving_requests(_create_runner(spark, args), args.requests)
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the query modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name != "inputs"
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@command("name", "--data", "--output")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    queries_by_name = discover_queries()
    if args.name not in queries_by_name:
        sys.exit(
            f"termlens: no query {args.name!r}; choose from {', '.join(sorted(queries_by_name))}"
        )
    result_df = queries_by_name[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termlens", description="Favourite words of artists."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a one-line message on input or store errors."""
    args = _build_parser().parse_args(argv)
    try:
        args.handler(create_session(f"termlens {args.handler.__name__}"), args)
    except USER_ERRORS as error:
        sys.exit(f"termlens: {error}")
