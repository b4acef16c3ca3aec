"""Tests for pruning corpus totals that cannot affect the top-term lists."""

import pytest

from termlens.operators import ranking, scoring
from termlens.plans.analysis import Analysis
from termlens.settings import Settings
from tests.support import make_df, collect_rows


@pytest.mark.usefixtures("tiny_broadcasts")
def test_rare_term_totals_are_not_materialized_for_top_lists(spark, monkeypatch):
    docs = make_df(
        spark,
        "artist string, text string",
        [("a", "la la oh rare"), ("b", "la oh odd")],
    )
    settings = Settings(ns=(1,), stop_k=1, min_total=2)
    compute_scores = scoring.rereadable_scores
    stored_terms = []

    def scores_spy(counts, totals, *args, **kwargs):
        stored_terms.extend(row.term for row in totals.collect())
        return compute_scores(counts, totals, *args, **kwargs)

    monkeypatch.setattr(scoring, "rereadable_scores", scores_spy)
    lists = Analysis.of_groups(docs, "artist", "text", settings).lists
    scored = lists.filter("nontrivial AND metric = 'tfidf' AND artist = 'a'")
    assert set(collect_rows(scored, "rnk", "term", "value")) == {
        (1, "oh", 500_000.0),
        (2, "rare", 0.0),
    }
    assert sorted(stored_terms) == ["la", "oh"]


def test_rare_term_totals_are_retained_to_fill_stop_list(spark):
    rows = [
        (1, "la", 30),
        (1, "oh", 20),
        (2, "la la", 10),
        (2, "la oh", 2),
        (2, "oh la", 1),
    ]
    totals = make_df(spark, "n int, term string, total bigint", rows)
    settings = Settings(stop_k=2)
    relevant_totals = ranking.materialize_relevant_totals(totals, settings)
    stop_terms = {
        row.term for row in ranking.build_stop_list(relevant_totals, settings).collect()
    }
    assert stop_terms == {"la", "oh", "la la", "la oh"}
