"""Compare incremental refreshes of top-term lists with a full rebuild."""

import random
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from termlens.operators.profiles import profiles
from termlens.operators.relisting import find_artists_with_stale_lists
from termlens.plans import catalogue as catalogue_module
from termlens.plans import reads, serving, tables
from termlens.plans.analysis import Analysis
from termlens.plans.catalogue import Catalogue
from termlens.plans.stages import Stages
from termlens.settings import Settings
from termlens.sources.store import Store
from tests.support import (
    Stopped,
    copy_store,
    make_credit,
    make_df,
    collect_rows,
    stopping_after_write,
)

SHORT_LISTS = Settings(stop_k=1, top_k=2, min_total=2)
SONGS = {
    "ann": "oh oh oh oh rain rain",
    "bo": "rain falls",
    "cy": "gone for good",
    "dee": "two words",
    **{name: f"{name}x {name}y" for name in ("e", "f", "g", "h", "i", "j")},
}
CREDITS = [make_credit(name, name) for name in SONGS]


def reference_lists(rows, stop_terms, k):
    lists = set()
    for artist, nontrivial in product({row[0] for row in rows}, (False, True)):
        artist_rows = [
            row
            for row in rows
            if row[0] == artist and not (nontrivial and row[2] in stop_terms)
        ]
        for metric, index in (("count", 3), ("tfidf", 4)):
            top_k = enumerate(
                sorted((-float(row[index]), row[2]) for row in artist_rows)[:k], start=1
            )
            lists |= {
                (artist, 1, metric, nontrivial, rnk, term, -v)
                for rnk, (v, term) in top_k
            }
    return lists


@pytest.mark.parametrize(("rescored", "stop"), [("ah", "cd"), ("", "ce"), ("c", "")])
def test_finds_exactly_the_artists_with_stale_lists(spark, rescored, stop):
    rng, k, old_stop = random.Random(1), 3, "cd"
    old_rows = [
        (str(artist), 1, term, rng.randint(1, 3), float(rng.randint(0, 3)))
        for artist in range(300)
        for term in rng.sample("abcdefghij", rng.randint(1, 10))
    ]
    new_rows = [
        (*row[:4], float(rng.randint(0, 3))) if row[2] in rescored else row
        for row in old_rows
    ]
    old_lists = reference_lists(old_rows, old_stop, k)
    changed_terms = {*rescored, *set(stop) ^ set(old_stop)}
    actual = find_artists_with_stale_lists(
        make_df(
            spark,
            tables.ARTIST_SCORES.schema,
            [row for row in new_rows if row[2] in changed_terms],
        ),
        make_df(spark, "n int, term string", [(1, term) for term in stop]),
        make_df(spark, tables.TOP_TERMS.schema, old_lists),
        k,
    )
    expected = {row[:1] for row in old_lists ^ reference_lists(new_rows, stop, k)}
    assert set(collect_rows(actual)) == expected != set()


@pytest.fixture(scope="module")
def loaded(spark):
    catalogue = Catalogue(Store.temporary(spark), SHORT_LISTS)
    catalogue.load(
        make_df(spark, "lyrics", SONGS.items()), make_df(spark, "credits", CREDITS)
    )
    catalogue.count()
    catalogue.score()
    serving.publish_profiles(catalogue.store, catalogue.publish_lists())
    return catalogue.store


@pytest.fixture
def catalogue(loaded, tmp_path, monkeypatch):
    monkeypatch.setattr(catalogue_module, "is_small", lambda df: False)
    return Catalogue(copy_store(loaded, tmp_path / "catalogue"), SHORT_LISTS)


def apply_lyric_updates(catalogue, day, texts):
    rows = [
        (day, key, text, text is None, datetime(2025, 1, day))
        for key, text in texts.items()
    ]
    catalogue.update(make_df(catalogue.store.spark, "lyric_updates", rows))


def assert_serves(catalogue, songs):
    store = catalogue.store.reopen()
    inputs = make_df(store.spark, "lyrics", songs.items()), make_df(
        store.spark, "credits", CREDITS
    )
    rebuilt = Analysis.of_catalogue(*inputs, catalogue.settings)
    assert collect_rows(serving.read_current_lists(store)) == collect_rows(
        rebuilt.lists
    )
    assert collect_rows(serving.read_current_profiles(store)) == collect_rows(
        profiles(rebuilt.lists)
    )
    assert collect_rows(reads.read_artist_terms(store, list(songs))) == collect_rows(
        rebuilt.scores
    )


def test_refresh_writes_only_stale_artists_and_handles_delete_and_reinsert(catalogue):
    store = catalogue.store
    initial_version = catalogue.store.version(tables.TOP_TERMS)
    first_batch = {"ann": "oh oh oh oh rain", "cy": None, "dee": "word"}
    apply_lyric_updates(catalogue, 1, first_batch)
    for table in (tables.RENEWED_LISTS, tables.RENEWED_PROFILES):
        assert {artist for (artist,) in collect_rows(store.read(table), "artist")} == {
            *first_batch,
            "bo",
        }
    assert_serves(catalogue, SONGS | first_batch)

    # This replaces the stop word, so the old one becomes nontrivial for an artist outside the batch.
    second_batch = {"cy": "ex ex ex ex ex"}
    apply_lyric_updates(catalogue, 2, second_batch)
    assert store.version(tables.TOP_TERMS) == initial_version
    catalogue.fold()
    assert Stages(store, SHORT_LISTS).is_current(tables.TOP_TERMS)
    assert_serves(catalogue, SONGS | first_batch | second_batch)


def test_interrupted_refresh_leaves_tables_unchanged(catalogue):
    store = catalogue.store
    initial_locations = catalogue.store.locations()
    with pytest.raises(Stopped), stopping_after_write(store, tables.RENEWED_PROFILES):
        apply_lyric_updates(catalogue, 1, {"cy": None})
    assert store.reopen().locations() == initial_locations


def test_settings_change_rebuilds_all_lists(catalogue):
    reconfigured = Catalogue(catalogue.store, replace(SHORT_LISTS, top_k=1))
    apply_lyric_updates(reconfigured, 1, {"cy": None})
    assert not reconfigured.store.has(tables.RENEWED_LISTS)
    assert_serves(reconfigured, SONGS | {"cy": None})
