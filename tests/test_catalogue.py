"""Tests for incremental updates to a stored catalogue."""

from dataclasses import replace
from datetime import datetime

import pytest

from termlens.operators.profiles import profiles
from termlens.plans import serving, stored_counts, tables
from termlens.plans.analysis import Analysis
from termlens.plans.catalogue import Catalogue
from termlens.plans.stages import Stages, StaleStageError, read_current_lyrics
from termlens.sources.store import Store
from tests import samples
from tests.samples import SMALL_LISTS
from tests.support import (
    Stopped,
    copy_store,
    make_credit,
    make_df,
    collect_rows,
    stopping_after_write,
)

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
FRIDAY = datetime(2025, 1, 10)
LYRIC_UPDATES = [
    (1, "L2", "snow snow falls", None, TUESDAY),
    (2, "L2", "older despite its number", False, MONDAY),
    (3, "L3", None, True, TUESDAY),
    (4, "L9", "dee sings of snow", False, TUESDAY),
    (5, None, "has no id", False, TUESDAY),
    (5, None, "has no id", False, TUESDAY),
]
CREDIT_UPDATES = [
    make_credit("L2", "Cy", "ANN"),
    make_credit("L4", "Eve"),
    make_credit("L3", "Eve"),
]


@pytest.fixture(scope="module")
def loaded(spark):
    catalogue = Catalogue(Store.temporary(spark), SMALL_LISTS)
    catalogue.load(
        make_df(spark, "lyrics", samples.LYRICS),
        make_df(spark, "credits", samples.CREDITS),
    )
    catalogue.count()
    serving.publish_profiles(catalogue.store, catalogue.publish_lists())
    return catalogue.store


@pytest.fixture
def catalogue(loaded, tmp_path):
    return Catalogue(copy_store(loaded, tmp_path / "catalogue"), SMALL_LISTS)


@pytest.fixture
def changes(spark):
    return make_df(spark, "lyric_updates", LYRIC_UPDATES), make_df(
        spark, "credits", CREDIT_UPDATES
    )


def assert_matches_rebuild(store, lyrics, credits):
    inputs = make_df(store.spark, "lyrics", lyrics), make_df(
        store.spark, "credits", credits
    )
    rebuilt = Analysis.of_catalogue(*inputs, SMALL_LISTS)
    assert collect_rows(
        stored_counts.read_current(store, tables.CORPUS_COUNTS)
    ) == collect_rows(rebuilt.totals)
    assert collect_rows(store.read(tables.STOP_TERMS)) == collect_rows(
        rebuilt.stop_terms
    )
    assert collect_rows(
        stored_counts.read_current(store, tables.ARTIST_COUNTS)
    ) == collect_rows(rebuilt.counts)
    assert collect_rows(serving.read_current_lists(store)) == collect_rows(
        rebuilt.lists
    )
    assert collect_rows(serving.read_current_profiles(store)) == collect_rows(
        profiles(rebuilt.lists)
    )
    if store.has(tables.ARTIST_SCORES):
        scores_df = stored_counts.read_current(store, tables.ARTIST_SCORES)
        assert collect_rows(scores_df) == collect_rows(rebuilt.scores)


def test_incremental_updates_match_full_rebuild(spark, catalogue, changes):
    store = catalogue.store
    catalogue.update(*changes)
    assert collect_rows(store.read(tables.UNIDENTIFIED_UPDATES), "update_id") == [(5,)]

    published_locations = store.locations()
    catalogue.update(*changes)
    assert store.reopen().locations() == published_locations

    next_batch = [
        (6, "L3", "too late to undo the withdrawal", False, MONDAY),
        (7, "L2", "the rain again", False, FRIDAY),
        (8, "L9", None, True, FRIDAY),
    ]
    catalogue.update(make_df(spark, "lyric_updates", next_batch))
    expected_lyrics = dict(samples.LYRICS) | {"L2": "the rain again"}
    del expected_lyrics["L3"]
    assert collect_rows(read_current_lyrics(store)) == sorted(expected_lyrics.items())
    assert_matches_rebuild(
        store, expected_lyrics.items(), samples.CREDITS + CREDIT_UPDATES
    )


def test_credit_batch_writes_only_affected_artists_and_is_idempotent(
    catalogue, changes
):
    store = catalogue.store
    catalogue.score()
    before = store.locations()
    with pytest.raises(Stopped), stopping_after_write(
        store, tables.ARTIST_SCORE_CHANGES
    ):
        catalogue.update(credit_updates=changes[1], delivery=1)
    assert store.reopen().locations() == before

    catalogue.update(credit_updates=changes[1], delivery=1)
    after = store.locations()
    change_tables = {
        tables.ARTIST_COUNTS: tables.ARTIST_COUNT_CHANGES,
        tables.ARTIST_SCORES: tables.ARTIST_SCORE_CHANGES,
        tables.TOP_TERMS: tables.RENEWED_LISTS,
        tables.PROFILES: tables.RENEWED_PROFILES,
    }
    for table, change_table in change_tables.items():
        assert after[table.name] == before[table.name]
        assert set(collect_rows(store.read(change_table), "artist")) == {
            ("cy",),
            ("eve",),
        }
    catalogue.update(credit_updates=changes[1], delivery=2)
    assert store.reopen().locations() == after


@pytest.mark.parametrize("is_scored", [True, False])
def test_credit_batches_match_full_rebuild_before_and_after_compaction(
    spark, catalogue, is_scored
):
    store = catalogue.store
    batches = [CREDIT_UPDATES, [make_credit("L1", "Eve", "Bób")]]
    if is_scored:
        catalogue.score()
    for batch_id, credits in enumerate(batches, start=1):
        catalogue.update(
            credit_updates=make_df(spark, "credits", credits), delivery=batch_id
        )
    assert store.has(tables.ARTIST_SCORES) == is_scored
    assert_matches_rebuild(store, samples.LYRICS, sum(batches, samples.CREDITS))

    before = store.locations()
    with pytest.raises(Stopped), stopping_after_write(store, tables.TOP_TERMS):
        catalogue.fold()
    assert store.reopen().locations() == before
    catalogue.fold()
    change_tables = (
        *stored_counts.CHANGE_TABLES.values(),
        tables.RENEWED_LISTS,
        tables.RENEWED_PROFILES,
    )
    assert not any(map(store.has, change_tables))
    assert all(len(paths) == 1 for paths in store.locations().values())
    assert Stages(store, SMALL_LISTS).is_current(tables.ARTIST_COUNTS)
    assert Stages(store, SMALL_LISTS).is_current(tables.ARTIST_SCORES) == is_scored
    assert_matches_rebuild(store, samples.LYRICS, sum(batches, samples.CREDITS))


def test_recount_discards_changes_from_earlier_updates(spark, catalogue, changes):
    catalogue.update(*changes)
    catalogue.load(
        make_df(spark, "lyrics", samples.LYRICS),
        make_df(spark, "credits", samples.CREDITS),
    )
    catalogue.count()
    catalogue.publish_lists()
    assert_matches_rebuild(catalogue.store, samples.LYRICS, samples.CREDITS)


def test_interrupted_update_leaves_tables_unchanged(catalogue, changes):
    store = catalogue.store
    before = catalogue.store.locations()
    with pytest.raises(Stopped), stopping_after_write(
        store, tables.CORPUS_COUNT_CHANGES
    ):
        catalogue.update(*changes)
    assert store.locations() == store.reopen().locations() == before
    assert collect_rows(read_current_lyrics(store)) == samples.LYRICS


def test_update_rejects_mismatched_ngram_sizes(catalogue, changes):
    with pytest.raises(StaleStageError):
        Catalogue(catalogue.store, replace(SMALL_LISTS, ns=(1,))).update(*changes)


def test_list_refresh_is_atomic_and_idempotent(catalogue, changes):
    store = catalogue.store
    before = catalogue.store.locations()

    def refresh_lists():
        return serving.refresh_lists_for_new_credits(
            store, read_current_lyrics(store), changes[1], SMALL_LISTS
        )

    with pytest.raises(Stopped), stopping_after_write(store, tables.RENEWED_LISTS):
        refresh_lists()
    assert store.reopen().locations() == before
    new_artists_df = (
        refresh_lists()
        .filter("artist IN ('cy', 'eve')")
        .select("artist", "metric")
        .distinct()
    )
    assert collect_rows(new_artists_df) == [("cy", "count"), ("eve", "count")]
    after = store.locations()
    refresh_lists()
    assert store.reopen().locations() == after
