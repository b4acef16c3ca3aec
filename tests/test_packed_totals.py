"""Scoring when the totals table is too large to broadcast without packing."""

import pytest

from termlens.operators import scoring
from termlens.operators.packed_totals import with_packed_totals
from termlens.sources.scratch import materialize
from tests.support import collect_counts, make_df, measure_shuffle_rows

pytestmark = pytest.mark.usefixtures("tiny_broadcasts")


@pytest.mark.parametrize(("middling", "most_shuffled"), [(0, 500), (300, 2000)])
def test_counts_matching_packed_totals_are_not_shuffled(
    spark, tmp_path, middling, most_shuffled
):
    total_expr = f"CASE WHEN id < 200 THEN 1000 WHEN id < 200 + {middling} THEN 20 ELSE 5 END AS total"
    totals = materialize(
        spark.range(1000).selectExpr("1 AS n", "string(id) AS term", total_expr)
    )
    term_expr = "string(if(id < 1000, id, id % 200)) AS term"
    counts = spark.range(20_000).selectExpr(
        "string(id) AS artist", "1 AS n", term_expr, "1L AS cnt"
    )
    actual = {(50_000.0,): 0}

    def run_scoring():
        actual.update(
            collect_counts(scoring.with_scores(counts, totals).groupBy("score").count())
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", run_scoring) < most_shuffled
    assert actual == {(1000.0,): 19_200, (50_000.0,): middling, (0.0,): 800 - middling}


def test_packed_lookup_requires_exact_term_match(spark):
    known = {
        (1, "la"): 12,
        (1, "lala"): 2**40,
        (1, "12"): 7,
        (1, "ν\tσ"): 10,
        (2, "la la"): 30,
    }
    unknown = [
        (1, "l"),
        (1, "ala"),
        (1, "7"),
        (1, "σ"),
        (1, ""),
        (2, "la"),
        (2, "a la"),
        (3, "x"),
    ]
    totals = make_df(
        spark, "n int, term string, total bigint", [(*k, v) for k, v in known.items()]
    )
    lookup_keys = make_df(spark, "n int, term string", [*known, *unknown])
    assert collect_counts(
        with_packed_totals(lookup_keys, totals)
    ) == known | dict.fromkeys(unknown)
