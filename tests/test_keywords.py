"""Shuffle volume of word centrality on a bigram graph too large for a single task."""

import pytest

from termlens.operators import keywords
from tests.support import make_df, collect_rows, measure_shuffle_rows


@pytest.mark.usefixtures("as_if_large")
def test_large_graph_edges_are_not_shuffled_every_iteration(spark, tmp_path):
    rows = [("ann", f"a{i}", f"b{j}", 1) for i in range(120) for j in range(125)]
    edges_df = make_df(
        spark, "artist string, word string, other string, cnt bigint", rows
    )
    actual = {}

    def run_centrality():
        actual.update(
            collect_rows(
                keywords.compute_word_centrality(edges_df, 100), "word", "centrality"
            )
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", run_centrality) < 9 * len(rows)
    a, b = (
        0.15 * (1 + 0.85 * ratio) / (1 - 0.85**2) for ratio in (125 / 120, 120 / 125)
    )
    expected = {row[1]: a for row in rows} | {row[2]: b for row in rows}
    assert actual == pytest.approx(expected, rel=keywords.TOLERANCE)
