"""Tests for computing exact totals for selected terms without aggregating every term."""

import random

import pytest

from termlens.operators import chosen_totals
from termlens.operators.ranking import build_stop_list
from termlens.settings import Settings
from tests.support import (
    collect_counts,
    make_df,
    reference_counts,
    measure_shuffle_rows,
)

pytestmark = pytest.mark.usefixtures("tiny_broadcasts")

SETTINGS = Settings(ns=(3, 4), stop_k=2)


def random_texts(letters):
    rng = random.Random(5)
    words = [first + second for first in letters for second in letters]
    return [" ".join(rng.choices(words, k=200)) for _ in range(100)]


def reference_stop_totals(texts):
    ranked = sorted(
        reference_counts(texts, SETTINGS.ns).items(),
        key=lambda item: (-item[1], item[0]),
    )
    return dict(
        item
        for n in SETTINGS.ns
        for item in [entry for entry in ranked if entry[0][0] == n][:2]
    )


def collect_stop_totals(lyrics_df):
    stop_terms_df = build_stop_list(
        chosen_totals.compute_stop_candidate_totals(lyrics_df, SETTINGS), SETTINGS
    )
    return collect_counts(stop_terms_df.select("n", "term", "total"))


def test_rare_ngrams_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chosen_totals, "CELLS", 256)
    monkeypatch.setattr(chosen_totals, "CELLS_PER_PLACE", 4)
    texts = [*random_texts("abcdefghij"), "la di da " * 300, "said just once", None]
    results = {}
    lyrics_df = make_df(spark, "lyrics", [(None, text) for text in texts])
    terms_df = make_df(spark, "n int, term string", [(3, "said just once")])

    def compute_totals():
        results["stop"] = collect_stop_totals(lyrics_df)
        results["wanted"] = collect_counts(
            chosen_totals.compute_totals_for_terms(lyrics_df, terms_df, SETTINGS)
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", compute_totals) < 10_000
    assert results == {
        "stop": reference_stop_totals(texts),
        "wanted": {(3, "said just once"): 1},
    }


@pytest.mark.parametrize("texts", [random_texts("abcd"), ["too few words"]])
def test_stop_terms_are_exact_without_heavy_hitters(spark, monkeypatch, texts):
    monkeypatch.setattr(chosen_totals, "CELLS", 256)
    assert collect_stop_totals(
        make_df(spark, "lyrics", [(None, text) for text in texts])
    ) == reference_stop_totals(texts)
