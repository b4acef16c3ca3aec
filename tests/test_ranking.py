"""Tests for top-k ranking of large tables without a full sort."""

import pytest

from termlens.operators import ranking
from termlens.sources.scratch import materialize
from tests.support import collect_rows


@pytest.mark.usefixtures("as_if_large")
def test_pruning_reduces_candidates_and_preserves_top_k(spark):
    columns = (
        "if(id < 3, 9, id % 2) AS artist",
        "string(id) AS term",
        "double(id div 6) AS score",
    )
    scores = materialize(spark.range(10_000).selectExpr(*columns))
    candidates = ranking.prune_top_k_candidates(scores, ["artist"], "score", 10)
    assert candidates.count() < 200
    actual, expected = (
        ranking.top_terms(df, ["artist"], "score", 10) for df in (candidates, scores)
    )
    assert collect_rows(actual) == collect_rows(expected)
