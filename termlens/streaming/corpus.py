"""Corpus-level streaming jobs: running totals, stop lists and first occurrences of words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from termlens.functions.text import tokens
from termlens.operators.counts import corpus_counts
from termlens.operators.groups import top_rows
from termlens.operators.ranking import build_stop_list, with_stop_flag
from termlens.plans.tables import BAD_LYRIC_LINES, STOP_TERMS
from termlens.settings import DEFAULTS, Settings
from termlens.sources.deliveries import read_lines
from termlens.sources.jsonl import LYRIC_FEED, get_invalid_lines, get_valid_records
from termlens.sources.store import Store, Table
from termlens.streaming.runner import Runner

QUARANTINE = "quarantine"
# Each batch appends its updated totals and the earliest occurrence of each word in that batch.
RUNNING_TOTALS = Table("running_totals", "n int, term string, total bigint")
FIRST_USES = Table("first_uses", "word string, added_at timestamp_ntz, lyricid string")


def _get_latest_totals(totals_df: DataFrame) -> DataFrame:
    """Return the latest total per term. Totals only increase, so the latest is the maximum."""
    return totals_df.groupBy("n", "term").agg(F.max("total").alias("total"))


def _get_earliest_uses(occurrences_df: DataFrame) -> DataFrame:
    return top_rows(occurrences_df, ["word"], ["added_at", "lyricid"], 1).drop("rnk")


def count_arriving_lines(
    runner: Runner, path: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Incrementally update term totals and stop lists from incoming JSON Lines lyric files.

    Totals are kept in streaming state, and each batch emits only the updated ones. Only those terms
    and existing stop terms are stop list candidates, so no batch scans the full vocabulary.
    """
    store = runner.store

    def process_batch(updated_df: DataFrame) -> None:
        updated_df = store.append(RUNNING_TOTALS, updated_df)
        candidates_df = updated_df.unionByName(
            store.read_or_empty(STOP_TERMS).drop("rnk")
        )
        store.replace(
            STOP_TERMS, build_stop_list(_get_latest_totals(candidates_df), settings)
        )

    def compact() -> None:
        store.replace(RUNNING_TOTALS, _get_latest_totals(store.read(RUNNING_TOTALS)))

    lyrics_df = get_valid_records(
        runner.spread(read_lines(runner.reader(), path)), LYRIC_FEED
    )
    return runner.start(
        "corpus_counts", corpus_counts(lyrics_df, settings.ns), process_batch, compact
    )


def quarantine_arriving_lines(runner: Runner, path: str) -> StreamingQuery:
    """Quarantine invalid lines from incoming lyric files. Can run alongside the counting query."""
    invalid_df = get_invalid_lines(read_lines(runner.reader(), path), LYRIC_FEED)
    return runner.writer(QUARANTINE, invalid_df).start(
        runner.store.folder.locate(QUARANTINE), "parquet"
    )


def read_quarantined_lines(store: Store) -> DataFrame:
    """Read the invalid lines written by the quarantine stream."""
    return store.spark.read.schema(BAD_LYRIC_LINES.schema).parquet(
        store.folder.locate(QUARANTINE)
    )


def running_totals(store: Store) -> DataFrame:
    """Return each term's running ``total`` and ``is_stop`` flag."""
    totals_df = _get_latest_totals(store.read_or_empty(RUNNING_TOTALS))
    return with_stop_flag(totals_df, store.read_or_empty(STOP_TERMS))


def register_new_words(runner: Runner, lyrics_path: str) -> StreamingQuery:
    """Track each word's first occurrence by event time, no matter how late a record arrives."""
    lyrics_df = runner.spread(
        runner.read("lyrics", lyrics_path).dropna(subset=["lyricid", "added_at"])
    )
    words = explode(array_distinct(tokens("lyrics")))
    occurrences_df = lyrics_df.select(words.alias("word"), "added_at", "lyricid")
    return runner.start(
        "new_words",
        occurrences_df,
        lambda batch_df: runner.store.append(FIRST_USES, _get_earliest_uses(batch_df)),
        lambda: runner.store.replace(
            FIRST_USES, _get_earliest_uses(runner.store.read(FIRST_USES))
        ),
    )


def read_word_first_seen(store: Store) -> DataFrame:
    """Return the date and lyric id of each word's first occurrence in the catalogue."""
    return _get_earliest_uses(store.read_or_empty(FIRST_USES)).select(
        "word",
        to_date("added_at").alias("first_day"),
        col("lyricid").alias("first_lyricid"),
    )
