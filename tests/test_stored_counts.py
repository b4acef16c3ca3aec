"""Tests for the shuffle cost of writing artist term counts."""

from itertools import product

from termlens.plans import tables
from termlens.plans.catalogue import Catalogue
from termlens.sources import sizes
from tests.support import make_credit, make_df, measure_shuffle_rows


def test_counts_are_range_partitioned_without_being_shuffled(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    text = " ".join(map("".join, product("abcdefghij", repeat=3)))
    catalogue = Catalogue(store)
    catalogue.load(
        make_df(spark, "lyrics", [(name, text) for name in "abcde"]),
        make_df(spark, "credits", [make_credit(name, name) for name in "abcde"]),
    )
    shuffled_rows = measure_shuffle_rows(
        spark, tmp_path / "log", lambda: catalogue.count([tables.ARTIST_COUNTS])
    )
    assert shuffled_rows < 100
    assert store.read(tables.ARTIST_COUNTS).count() == 5 * 1999
