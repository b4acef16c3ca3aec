"""Top-k lists when there are too many artists to broadcast."""

import pytest

from termlens.functions.scores import COUNT
from termlens.operators.ranking import build_top_lists
from termlens.plans.tables import STOP_TERMS
from termlens.sources.scratch import materialize
from tests.support import sort_rows, collect_rows, measure_shuffle_rows


@pytest.mark.usefixtures("tiny_broadcasts")
def test_ranking_many_artists_avoids_shuffling_all_counts(spark, store, tmp_path):
    columns = (
        "string(id div 200) AS artist",
        "1 AS n",
        "string(id) AS term",
        "id % 200 AS cnt",
    )
    counts = materialize(spark.range(40_000).selectExpr(*columns))
    actual = []

    def run_ranking():
        top_lists = build_top_lists(
            counts, store.empty(STOP_TERMS), 2, metrics=[COUNT], stored=True
        )
        actual.extend(
            collect_rows(top_lists.filter("nontrivial"), "artist", "rnk", "value")
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", run_ranking) < 4000
    assert actual == sort_rows(
        (str(n), rnk, 200.0 - rnk) for n in range(200) for rnk in (1, 2)
    )
