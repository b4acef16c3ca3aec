"""Tests for joining corpus totals to rows read from a store."""

import pytest

from termlens.operators.scoring import with_totals
from termlens.sources.scratch import materialize
from tests.support import collect_counts, measure_shuffle_rows


@pytest.mark.usefixtures("tiny_broadcasts")
def test_totals_join_does_not_shuffle_rows_with_frequent_terms(spark, tmp_path):
    total_expr = "if(id < 50, 1000L, 1L) AS total"
    totals = materialize(
        spark.range(500).selectExpr("1 AS n", "string(id) AS term", total_expr)
    )
    term_expr = "string(if(id < 600, id, id % 50)) AS term"
    counts = materialize(spark.range(20_000).selectExpr("1 AS n", term_expr))
    actual = {}

    def run_join():
        actual.update(
            collect_counts(
                with_totals(counts, totals, stored=True).groupBy("total").count()
            )
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", run_join) < 2000
    assert actual == {(1000,): 19_450, (1,): 450}
