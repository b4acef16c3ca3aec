"""Tests for the shuffle cost of fitting the theme model."""

import random
from itertools import product

import pytest

from termlens.models import themes
from termlens.plans.tables import STOP_TERMS
from tests.support import make_df, make_links_df, measure_shuffle_rows


def test_iteration_shuffles_one_vector_per_word_not_per_occurrence(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(themes, "BLOCK_ROWS", 2000)
    rng = random.Random(2)
    topics = ["sea", "road"] * 200
    suffixes = list(map("".join, product("abcdefghij", repeat=2)))
    texts = (
        " ".join(topic + suffix for suffix in rng.sample(suffixes, 80))
        for topic in topics
    )
    lyrics_df = make_df(
        spark, "lyrics", [(str(doc_id), text) for doc_id, text in enumerate(texts)]
    )
    links_df = make_links_df(spark, [[topic] for topic in topics])

    def fit_model():
        themes.fit_themes(store, lyrics_df, links_df, store.empty(STOP_TERMS), k=4)

    assert measure_shuffle_rows(spark, tmp_path / "log", fit_model) < 400 * 80
    mixtures = themes.read_mixtures_with_words(store).collect()
    matching_shares = [
        row.share
        for row in mixtures
        if all(word.startswith(row.artist) for word in row.words)
    ]
    assert sum(matching_shares) == pytest.approx(2, abs=0.1)
