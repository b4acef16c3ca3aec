"""Shuffle volume of frequent phrase mining."""

from itertools import product

from termlens.operators import phrases
from termlens.sources import sizes
from tests.support import make_df, collect_rows, measure_shuffle_rows


def test_frequent_prefix_does_not_shuffle_all_extensions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    words = map("".join, product("abcdefghij", repeat=3))
    actual = []
    lyrics = make_df(
        spark, "lyrics", [(word, "oh my love" + f" {word}" * 5) for word in words]
    )

    def run_search():
        actual.extend(collect_rows(phrases.find_frequent_phrases(lyrics)))

    assert measure_shuffle_rows(spark, tmp_path / "log", run_search) < 8000
    assert actual == [("oh my love", 3, 1000)]
