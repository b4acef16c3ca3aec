"""Shuffle volume of building and refreshing the stored tables."""

from itertools import product

import pytest

from termlens.operators.sieves import sparse_left_join
from termlens.plans import reads, tables
from termlens.plans.catalogue import Catalogue
from termlens.sources import sizes
from termlens.sources.scratch import materialize
from tests.support import (
    make_credit,
    make_df,
    sort_rows,
    collect_rows,
    measure_shuffle_rows,
)


def test_scores_are_stored_without_shuffling_counts(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    text = " ".join(map("".join, product("abcdefghij", repeat=3)))
    catalogue = Catalogue(store)
    catalogue.load(
        make_df(spark, "lyrics", [(name, text) for name in "abcdefghij"]),
        make_df(spark, "credits", [make_credit(name, name) for name in "abcdefghij"]),
    )
    catalogue.count()
    assert measure_shuffle_rows(spark, tmp_path / "log", catalogue.score) < 100
    assert collect_rows(catalogue.score().groupBy("score").count()) == [
        (100_000.0, 10 * 1999)
    ]


@pytest.mark.usefixtures("tiny_broadcasts")
def test_reading_many_keys_avoids_shuffling_unrequested_rows(spark, store, tmp_path):
    totals = spark.range(100_000).selectExpr(
        "1 AS n", "string(id) AS term", "id + 1 AS total"
    )
    store.replace(tables.CORPUS_COUNTS, totals)
    requested_df = totals.filter("total % 20 = 1")
    actual = []

    def run_read():
        actual.extend(collect_rows(reads.term_totals(store, requested_df)))

    assert measure_shuffle_rows(spark, tmp_path / "log", run_read) < 30_000
    assert actual == collect_rows(requested_df)


@pytest.mark.usefixtures("tiny_broadcasts")
def test_sparse_left_join_shuffles_only_candidate_matches(spark, tmp_path):
    left_df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    actual = []
    right_df = materialize(spark.range(0, 20_000, 50).selectExpr("id", "id + 1 AS rnk"))

    def run_join():
        actual.extend(collect_rows(sparse_left_join(left_df, right_df, ["id"])))

    assert measure_shuffle_rows(spark, tmp_path / "log", run_join) < 2000
    assert actual == sort_rows(
        (n or None, None if n % 50 or not n else n + 1) for n in range(20_000)
    )
