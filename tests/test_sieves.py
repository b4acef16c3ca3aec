"""Tests that changes too large to broadcast give exact results with minimal shuffling."""

from datetime import datetime

import pytest

from termlens.operators import changes, sieves
from termlens.plans import stored_counts
from termlens.plans.catalogue import Catalogue
from termlens.plans.serving import read_current_lists
from termlens.plans.tables import CORPUS_COUNTS
from termlens.settings import Settings
from termlens.sources.scratch import materialize
from tests.support import (
    collect_counts,
    make_credit,
    get_executed_plan,
    make_df,
    collect_rows,
)


def make_numbered_rows(spark, step, amount):
    df = spark.range(0, 20_000, step)
    return materialize(df.selectExpr("string(id) AS key", f"{amount} AS amount"))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = sieves.KeyFilter(make_numbered_rows(spark, 10, 1), ["key"])
    df = make_numbered_rows(spark, 1, 1)
    passed_keys = {int(row.key) for row in key_filter.passed(df).collect()}
    assert set(range(0, 20_000, 10)) <= passed_keys
    assert len(passed_keys) == 20_000 - key_filter.refused(df).count() < 2400


@pytest.mark.usefixtures("tiny_broadcasts")
@pytest.mark.parametrize("blocks", [4, sieves.MAX_BLOCKS])
def test_upsert_does_not_shuffle_unchanged_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(sieves, "MAX_BLOCKS", blocks)
    upserted_df = changes.upsert_rows(
        make_numbered_rows(spark, 1, 1), make_numbered_rows(spark, 10, 2), ["key"]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(upserted_df)
    assert collect_counts(upserted_df) == {
        (str(key),): 1 if key % 10 else 2 for key in range(20_000)
    }


@pytest.mark.usefixtures("tiny_broadcasts")
def test_key_filtered_deltas_are_added_to_latest_counts(spark, store):
    def totals(**counts):
        return make_df(
            spark, CORPUS_COUNTS.schema, [(1, *entry) for entry in counts.items()]
        )

    stored_counts.replace(store, CORPUS_COUNTS, totals(a=2, b=1, c=5, d=1))
    for deltas_df in (totals(a=1, b=-1, e=1), totals(a=4, b=2, d=-1)):
        stored_counts.apply_count_deltas(store, CORPUS_COUNTS, deltas_df)
    current_df = stored_counts.read_current(store, CORPUS_COUNTS)
    assert collect_counts(current_df) == collect_counts(totals(a=7, b=2, c=5, e=1))


def test_batches_affecting_most_lists_are_scored_once(spark, store, monkeypatch):
    monkeypatch.setattr("termlens.plans.catalogue.is_small", lambda df: False)
    monkeypatch.delattr(Catalogue, "_unsettled")
    catalogue = Catalogue(store, Settings(ns=(1,), stop_k=1, min_total=2))
    catalogue.load(
        make_df(spark, "lyrics", [(name, "oh oh rain") for name in "abc"]),
        make_df(spark, "credits", [make_credit(name, name) for name in "abc"]),
    )
    catalogue.count()
    catalogue.publish_lists()
    update = (1, "a", "oh oh rain rain", False, datetime(2025, 1, 1))
    catalogue.update(make_df(spark, "lyric_updates", [update]))
    scores_df = read_current_lists(store).filter("nontrivial AND metric = 'tfidf'")
    expected = [("a", "rain", 500_000), ("b", "rain", 250_000), ("c", "rain", 250_000)]
    assert collect_rows(scores_df, "artist", "term", "value") == expected
