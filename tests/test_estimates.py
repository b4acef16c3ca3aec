"""Check that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, concat_ws, translate

from termlens.operators import sketches
from termlens.queries import estimates, sql
from tests.support import collect_counts


@pytest.fixture(params=["small", "medium"])
def data(request):
    """Return a data directory and a function that runs exact SQL queries on its data."""
    db = request.getfixturevalue(f"{request.param}_db")
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    return data_dir, lambda query: db.sql(sql.ANALYSIS + query).fetchall()


def _get_exact_totals(run_sql, n):
    return Counter(dict(run_sql(f"SELECT term, total FROM totals WHERE n = {n}")))


def test_stop_terms(spark, data):
    data_dir, run_sql = data
    actual = collect_counts(estimates.approx_stop_terms(spark, data_dir))
    for n in (1, 2):
        totals = _get_exact_totals(run_sql, n)
        max_error, cutoff = totals.total() / 50_000, totals.most_common(200)[-1][1]
        stop_terms = {
            term: estimate for (length, term), estimate in actual.items() if length == n
        }
        assert len(stop_terms) == 200
        assert all(
            abs(estimate - totals[term]) <= max_error
            for term, estimate in stop_terms.items()
        )
        assert all(totals[term] >= cutoff - 2 * max_error for term in stop_terms)
        assert all(
            term in stop_terms
            for term, total in totals.items()
            if total > cutoff + 2 * max_error
        )


def test_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    num_docs = 4 * sketches.FREQUENT_ITEMS_TRACKED
    digits = concat_ws(" x", "id", col("id") % 4)
    docs = spark.range(num_docs).select(
        translate(digits, "0123456789", "abcdefghij").alias("lyrics")
    )
    expected = {(1, f"x{letter}"): num_docs / 4 for letter in "abcd"}
    actual = collect_counts(sketches.find_heavy_hitters(docs, [1], 4))
    assert actual == pytest.approx(expected, abs=2 * num_docs / 50_000)
    actual_with_ties = collect_counts(sketches.find_heavy_hitters(docs, [1], 6))
    assert sorted(actual_with_ties.values()) == [1, 1, *expected.values()]


def test_term_totals(spark, data):
    data_dir, run_sql = data
    actual = collect_counts(estimates.approx_term_totals(spark, data_dir))
    assert actual.keys() == set(
        run_sql(f"SELECT n, term FROM ({sql.select_terms('lyric_updates')})")
    )
    for n in (1, 2):
        totals = _get_exact_totals(run_sql, n)
        errors = [
            value - totals[term]
            for (length, term), value in actual.items()
            if length == n
        ]
        max_error = totals.total() / 50_000
        assert min(errors) >= 0
        assert sum(error <= max_error for error in errors) >= 0.99 * len(errors)


def test_artist_vocabulary(spark, data):
    data_dir, run_sql = data
    rows = run_sql("SELECT artist, n, count(*) FROM counts GROUP BY ALL")
    expected = {(artist, n): size for artist, n, size in rows}
    actual = collect_counts(estimates.approx_artist_vocabulary(spark, data_dir))
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_vocabulary_growth(spark, data):
    data_dir, run_sql = data
    months = run_sql("""
        SELECT date_trunc('month', added_at)::DATE, n, count(*), list(DISTINCT term)
        FROM terms WHERE added_at IS NOT NULL GROUP BY ALL ORDER BY 1""")
    actual = {
        row[:2]: row
        for row in estimates.approx_vocabulary_growth(spark, data_dir).collect()
    }
    assert len(actual) == len(months)
    seen = {1: set(), 2: set()}
    for month, n, occurrences, terms in months:
        seen[n].update(terms)
        assert actual[month, n].occurrences == occurrences
        assert actual[month, n][3:] == pytest.approx(
            (len(terms), len(seen[n])), rel=0.05, abs=2
        )


def test_score_quantiles(spark, data):
    data_dir, run_sql = data
    query = (
        "SELECT n, list(score ORDER BY score) FROM scores WHERE score > 0 GROUP BY n"
    )
    scores = dict(run_sql(query))
    actual = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(
        product((1, 2), sketches.PERCENTILES)
    )
    for n, pct, score_count, score in actual:
        min_rank = bisect_left(scores[n], score) + 1
        max_rank = bisect_right(scores[n], score)
        tolerance = 0.001 * score_count + 1
        assert score_count == len(scores[n])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= score_count * pct / 100 <= max_rank + tolerance
