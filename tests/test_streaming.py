"""Tests for streaming jobs with failures, restarts and late-arriving data."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from termlens.plans import tables
from termlens.plans.analysis import Analysis
from termlens.plans.catalogue import Catalogue
from termlens.plans.stages import read_current_lyrics
from termlens.settings import Settings
from termlens.sources.store import Store
from termlens.streaming import artists, corpus, searches
from termlens.streaming.replay import Replay
from termlens.streaming.runner import Runner, await_all
from tests import samples
from tests.support import (
    Stopped,
    make_credit,
    make_df,
    collect_rows,
    stopping_after_write,
)

NEW_YEAR = datetime(2024, 1, 1, 23, 59)
JULY = datetime(2024, 7, 1)


class Inbox:
    """A streaming source folder to which tests append rows of one input table."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.table = table

    def receive(self, *rows):
        make_df(self.spark, self.table, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )


class StopsAfterPublishing(Store):
    """A store that fails after publishing a batch, before Spark commits it to the checkpoint."""

    def _publish(self):
        super()._publish()
        raise Stopped


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: Inbox(spark, tmp_path / table, table)


def run(store, job, *args):
    """Run a job on the available input, simulating an application restart, and return the store.

    Compaction runs on the second micro-batch, but not on the first or third.
    """
    await_all(job(Runner(store.reopen(), first_fold=2), *args))
    return store.reopen()


def run_and_stop(store, job, *args):
    with pytest.raises(StreamingQueryException, match="Stopped"):
        await_all(job(Runner(store), *args))


def test_links_are_written_exactly_once_across_failures(spark, store, inbox):
    credits = inbox("credits")
    job = artists.link_arriving_credits
    credits.receive(make_credit("1", "Ann", "ANN"), make_credit(None, "No Id"))
    with stopping_after_write(store, tables.LINKS):
        run_and_stop(store, job, credits.path)
    assert collect_rows(run(store, job, credits.path).read(tables.LINKS)) == [
        ("1", "ann")
    ]

    credits.receive(make_credit("1", "Ann", "Bo"))
    run_and_stop(StopsAfterPublishing(spark, store.folder.path), job, credits.path)
    credits.receive(make_credit("1", "bo", "ann"), make_credit("2", "Ann"))
    links = run(store, job, credits.path).read(tables.LINKS)
    assert collect_rows(links) == [("1", "ann"), ("1", "bo"), ("2", "ann")]


def test_stream_does_not_duplicate_batch_loaded_links(spark, store, inbox):
    credits = inbox("credits")
    Catalogue(store).load(credits=make_df(spark, "credits", [make_credit("1", "Ann")]))
    credits.receive(make_credit("1", "ANN", "Bo"))
    links = run(store, artists.link_arriving_credits, credits.path).read(tables.LINKS)
    assert collect_rows(links) == [("1", "ann"), ("1", "bo")]


def test_lyrics_and_credits_join_regardless_of_arrival_order(spark, store, inbox):
    lyrics = inbox("lyrics")
    credits = inbox("credits")
    job = artists.count_arriving_lyrics, lyrics.path, credits.path
    lyrics.receive(*samples.LYRICS[:2])
    credits.receive(*samples.CREDITS[2:])
    run_and_stop(StopsAfterPublishing(spark, store.folder.path), *job)
    lyrics.receive(*samples.LYRICS[1:])
    credits.receive(*samples.CREDITS[:3])
    counts = artists.read_running_counts(run(store, *job))
    batch_analysis = Analysis.of_catalogue(
        *map(spark.read.parquet, (lyrics.path, credits.path))
    )
    assert collect_rows(counts) == collect_rows(batch_analysis.counts)


def test_stream_compacts_when_batch_count_doubles(store, inbox):
    credits, folder_counts = inbox("credits"), []
    for i in range(6):
        credits.receive(make_credit(str(i), "Ann"))
        store = run(store, artists.link_arriving_credits, credits.path)
        folder_counts.append(len(store.locations()[tables.LINKS.name]))
    assert folder_counts == [1, 1, 2, 1, 2, 3]
    assert store.read(tables.LINKS).count() == 6


def test_stop_lists_track_totals_and_malformed_lines_are_quarantined(store, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    stop_words = []
    for i, text in enumerate(["a a a b b c", "c c c", "d"]):
        # The malformed line is synthetic test data.
        lines = [json.dumps({"lyrics": text}), f"broken {i}"]
        (folder / f"{i}.jsonl").write_text("\n".join(lines))
        store = run(
            store, corpus.count_arriving_lines, str(folder), Settings(ns=(1,), stop_k=2)
        )
        stop_words.append(collect_rows(store.read(tables.STOP_TERMS), "term", "total"))
    assert stop_words == [
        [("a", 3), ("b", 2)],
        [("a", 3), ("c", 4)],
        [("a", 3), ("c", 4)],
    ]
    assert dict(collect_rows(corpus.running_totals(store), "term", "total")) == dict(
        a=3, b=2, c=4, d=1
    )
    run(store, corpus.quarantine_arriving_lines, str(folder))
    quarantined = collect_rows(corpus.read_quarantined_lines(store))
    assert quarantined == [(f"{i}.jsonl", f"broken {i}") for i in range(3)]


def test_late_older_record_updates_word_first_seen(store, inbox):
    lyrics = inbox("lyrics")
    lyrics.receive(
        ("b", "rain snow", JULY), (None, "hail", NEW_YEAR), ("c", "fog", None)
    )
    run(store, corpus.register_new_words, lyrics.path)
    lyrics.receive(("z", "Rain!", NEW_YEAR), ("a", "snow", JULY))
    first_seen = corpus.read_word_first_seen(
        run(store, corpus.register_new_words, lyrics.path)
    )
    assert collect_rows(first_seen) == [
        ("rain", date(2024, 1, 1), "z"),
        ("snow", date(2024, 7, 1), "a"),
    ]


def test_stale_out_of_order_update_is_ignored(spark, store, inbox):
    updates = inbox("lyric_updates")
    Catalogue(store).load(make_df(spark, "lyrics", [("1", "first"), ("2", "stays")]))
    updates.receive((1, "1", None, True, JULY))
    run(store, artists.follow_lyric_updates, updates.path)
    updates.receive((2, "1", "straggler", False, NEW_YEAR))
    store = run(store, artists.follow_lyric_updates, updates.path)
    assert collect_rows(read_current_lyrics(store)) == [("2", "stays")]


def test_requests_are_answered_once_using_profiles_at_processing_time(
    spark, store, inbox
):
    requests = inbox("lookup_requests")
    serving_store = Store.temporary(spark)
    serving_store.replace(tables.PROFILES, serving_store.empty(tables.PROFILES))
    requests.receive((1, "Ann", None, JULY), (2, None, None, JULY))
    run(store, searches.answer_arriving_requests, requests.path, serving_store)
    profile = ("ann", [{"text": "la", "value": 1}], [], [], [])
    serving_store.reopen().replace(
        tables.PROFILES, make_df(spark, tables.PROFILES.schema, [profile])
    )
    requests.receive(
        (1, "Ann", None, JULY), (2, None, None, JULY), (3, "ANN", None, JULY)
    )
    store = run(store, searches.answer_arriving_requests, requests.path, serving_store)
    answers = store.read(searches.ANSWERS)
    assert collect_rows(answers, "request_id", "status", "entries") == [
        (1, "unknown", 0),
        (2, "empty", 0),
        (3, "found", 1),
    ]


def test_running_stream_counts_late_requests_by_event_date(store, inbox):
    requests = inbox("lookup_requests")
    runner = Runner(store, "0 seconds", first_fold=1)
    query = searches.count_arriving_requests(runner, requests.path)
    try:
        requests.receive(
            (1, "Ann", None, NEW_YEAR), (2, "ann", None, JULY), (3, "", None, JULY)
        )
        query.processAllAvailable()
        requests.receive((1, "Ann", None, NEW_YEAR), (4, "ANN", None, NEW_YEAR))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(searches.get_most_requested(store.reopen())) == [
        (date(2024, 1, 1), 1, "ann", 2),
        (date(2024, 7, 1), 1, "ann", 1),
    ]


def test_replay_delivers_each_row_in_exactly_one_batch(spark):
    replay = Replay(spark)
    folder = Path(urlparse(replay.inbox(spark.range(30))).path)
    batches = []
    for batch_id in range(replay.waves):
        replay.deliver(batch_id)
        batches.append(
            [
                row.id
                for row in spark.read.parquet(str(folder / str(batch_id))).collect()
            ]
        )
    assert all(batches)
    assert sorted(sum(batches, [])) == list(range(30))
