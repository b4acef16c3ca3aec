"""Queries that replay full tables through the streaming jobs across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.profiles import served_entries
from termlens.plans import tables
from termlens.plans.catalogue import Catalogue
from termlens.plans.serving import read_current_lists, publish_profiles
from termlens.queries import sql
from termlens.queries.inputs import analyse
from termlens.sources.datasets import Dataset
from termlens.sources.sizes import estimate_costly_step_partitions
from termlens.sources.store import Store
from termlens.streaming import artists, corpus, searches
from termlens.streaming.replay import Replay
from termlens.streaming.runner import Runner


def _set_up_stream(
    spark: SparkSession, data_dir: str, source_table: str
) -> tuple[Dataset, Replay, Runner]:
    """Create a dataset, a replay and a runner with state partitions sized for ``source_table``."""
    dataset = Dataset(spark, data_dir)
    num_partitions = estimate_costly_step_partitions(dataset.table(source_table))
    return (
        dataset,
        Replay(spark),
        Runner(Store.temporary(spark), state_partitions=num_partitions),
    )


def stream_raw_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain corpus totals and stop lists from a stream of JSON Lines lyric files."""
    dataset, replay, runner = _set_up_stream(spark, data_dir, "raw_lyrics")
    source = replay.inbox(dataset.table("raw_lyrics").select("raw_line"), "text")
    replay.run(
        lambda: corpus.count_arriving_lines(runner, source),
        lambda: corpus.quarantine_arriving_lines(runner, source),
    )
    return corpus.running_totals(runner.store)


RUNNING_TOTALS_SQL = sql.DELIVERY_ANALYSIS + sql.FLAGGED_TOTALS


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each word's first-seen date and lyric, accounting for late-arriving records."""
    dataset, replay, runner = _set_up_stream(spark, data_dir, "lyrics")
    source = replay.inbox(dataset.table("lyrics"))
    replay.run(lambda: corpus.register_new_words(runner, source))
    return corpus.read_word_first_seen(runner.store)


WORD_FIRST_SEEN_SQL = f"""{sql.ANALYSIS}
    SELECT term AS word, min(added_at)::DATE AS first_day,
           first(lyricid ORDER BY added_at, lyricid) AS first_lyricid
    FROM terms WHERE n = 1 AND lyricid IS NOT NULL AND added_at IS NOT NULL GROUP BY term"""


def stream_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, append-only table of lyric-artist links from a stream of credits."""
    dataset, replay, runner = _set_up_stream(spark, data_dir, "credits")
    source = replay.inbox(
        dataset.table("credits").unionByName(dataset.table("credit_updates"))
    )
    replay.run(lambda: artists.link_arriving_credits(runner, source))
    return runner.store.read_or_empty(tables.LINKS)


ALL_LINKS_SQL = sql.select_links(sql.ALL_CREDITS)


def stream_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist term counts from the lyric and credit streams.

    A credit may arrive long before or after its lyric.
    """
    dataset, replay, runner = _set_up_stream(spark, data_dir, "lyrics")
    lyrics = replay.inbox(dataset.table("lyrics"))
    credits = replay.inbox(dataset.table("credits"))
    replay.run(lambda: artists.count_arriving_lyrics(runner, lyrics, credits))
    return artists.read_running_counts(runner.store)


RUNNING_COUNTS_SQL = f"{sql.ANALYSIS} SELECT * FROM counts"


def stream_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the served lists after each micro-batch of lyric updates and deletes."""
    dataset, replay, runner = _set_up_stream(spark, data_dir, "lyric_updates")
    catalogue = Catalogue(runner.store)
    catalogue.load(dataset.texts("lyrics"), dataset.table("credits"))
    catalogue.count()
    catalogue.publish_lists()
    source = replay.inbox(dataset.table("lyric_updates"))
    replay.run(lambda: artists.follow_lyric_updates(runner, source))
    return served_entries(read_current_lists(runner.store))


REFRESHED_ENTRIES_SQL = (
    f"{sql.build_analysis_ctes(sql.UPDATED_LYRICS)} SELECT * FROM served"
)


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one response per streamed lookup request from the stored profiles."""
    dataset, replay, runner = _set_up_stream(spark, data_dir, "lookup_requests")
    profile_store = Store.temporary(spark)
    publish_profiles(profile_store, analyse(spark, data_dir).lists)
    source = replay.inbox(dataset.table("lookup_requests"))
    replay.run(lambda: searches.answer_arriving_requests(runner, source, profile_store))
    return runner.store.read_or_empty(searches.ANSWERS)


RESPONSES_SQL = f"""{sql.ANALYSIS},
    answers AS (
        SELECT request_id, artist, {sql.LISTS_OR_EMPTY},
               CASE WHEN coalesce(artist, '') = '' THEN 'empty'
                    WHEN artist IN (FROM known) THEN 'found' ELSE 'unknown' END AS status
        FROM (SELECT DISTINCT request_id, lower(artist) AS artist FROM lookup_requests)
        LEFT JOIN profiles USING (artist))
    SELECT request_id, artist, status, if(status = 'empty', 0, {sql.PROFILE_SIZE}) AS entries,
           if(status = 'empty', '{{}}', {sql.PROFILE_JSON}) AS response
    FROM answers"""


def stream_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested artist names per day from a stream of lookup requests."""
    dataset, replay, runner = _set_up_stream(spark, data_dir, "lookup_requests")
    source = replay.inbox(dataset.table("lookup_requests"))
    replay.run(lambda: searches.count_arriving_requests(runner, source))
    return searches.get_most_requested(runner.store)


MOST_REQUESTED_SQL = f"""
    SELECT request_day, {sql.rank("request_day", "requests DESC, artist")}, artist, requests
    FROM (SELECT requested_at::DATE AS request_day, lower(artist) AS artist,
                 count(DISTINCT request_id) AS requests
          FROM lookup_requests WHERE artist <> '' GROUP BY ALL)
    QUALIFY rnk <= 10"""
