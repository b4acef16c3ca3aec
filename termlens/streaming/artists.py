"""Streaming jobs that incrementally update links, artist counts and served top-k lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from termlens.operators.counts import sum_counts
from termlens.operators.updates import artist_count_changes
from termlens.plans.catalogue import Catalogue
from termlens.plans.changes import append_revision
from termlens.plans.links import add_links
from termlens.plans.tables import LINKS, LYRICS
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize
from termlens.sources.store import Store, Table
from termlens.streaming.runner import Runner

# Per-batch increments to the artist term counts.
COUNT_DELTAS = Table(
    "count_gains", "artist string, n int, term string, cnt bigint, revision int"
)


def link_arriving_credits(
    runner: Runner, credits_path: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append links missing from the link table, whether a stream or a batch build populated it."""

    def process_batch(batch_df: DataFrame) -> None:
        add_links(runner.store, materialize(batch_df, runner.store.spark), settings)

    def compact() -> None:
        runner.store.replace(LINKS, runner.store.read(LINKS))

    return runner.start(
        "links", runner.read("credits", credits_path), process_batch, compact
    )


def count_arriving_lyrics(
    runner: Runner, lyrics_path: str, credits_path: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Incrementally update artist term counts from the lyrics and credits streams.

    A lyric can be credited at any time, so a stream-stream join would keep the whole catalogue in
    state, with each hot id in a single partition. Instead, both sides are stored in tables sorted
    by id, so a small batch reads only the pages containing its ids. A batch does not read existing
    counts; it appends deltas for ``read_running_counts`` to sum.
    """
    store = runner.store

    def process_batch(batch_df: DataFrame) -> None:
        old_lyrics_df = store.read_or_empty(LYRICS)
        credits_df = materialize(batch_df.filter(~col("is_text")), store.spark)
        new_links_df = add_links(store, credits_df, settings)
        new_lyrics_df = store.append(LYRICS, runner.spread(batch_df.filter("is_text")))
        inserts_df = new_lyrics_df.withColumn("sign", lit(1))
        deltas_df = artist_count_changes(
            old_lyrics_df, inserts_df, store.read(LINKS), new_links_df, settings.ns
        )
        append_revision(store, COUNT_DELTAS, deltas_df)

    def compact() -> None:
        for table in (LYRICS, LINKS):
            store.replace(table, store.read(table))
        counts_df = read_running_counts(store)
        store.forget(COUNT_DELTAS)
        append_revision(store, COUNT_DELTAS, counts_df)

    lyrics_df = runner.read("lyrics", lyrics_path).withColumn("is_text", lit(True))
    credits_df = runner.read("credits", credits_path).withColumn("is_text", lit(False))
    combined_df = lyrics_df.unionByName(credits_df, allowMissingColumns=True)
    return runner.start("artist_counts", combined_df, process_batch, compact)


def read_running_counts(store: Store) -> DataFrame:
    """Return the cumulative ``cnt`` per artist and term by summing the stored deltas."""
    return sum_counts(store.read_or_empty(COUNT_DELTAS), ["artist"])


def follow_lyric_updates(
    runner: Runner, updates_path: str, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Apply incoming corrections and withdrawals to the store's catalogue, counts and lists."""
    catalogue = Catalogue(runner.store, settings)
    updates_df = runner.read("lyric_updates", updates_path)
    return runner.start("lyric_updates", updates_df, catalogue.update, catalogue.fold)
