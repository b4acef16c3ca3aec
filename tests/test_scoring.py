"""Tests for scoring with a vocabulary that is too large to broadcast."""

import pytest

from termlens.operators import scoring
from termlens.queries import profiles
from termlens.sources.datasets import Dataset
from termlens.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    collect_counts,
    get_executed_plan,
    measure_shuffle_rows,
)

pytestmark = pytest.mark.usefixtures("tiny_broadcasts")


def test_shuffles_only_rows_with_mid_frequency_terms(spark, tmp_path):
    total_expr = "CASE WHEN id < 50 THEN 1000 WHEN id < 250 THEN 20 ELSE 5 END AS total"
    totals = materialize(
        spark.range(5000).selectExpr("1 AS n", "string(id) AS term", total_expr)
    )
    term_expr = "string(if(id < 5000, id, id % 50)) AS term"
    counts = spark.range(20_000).selectExpr(
        "string(id) AS artist", "1 AS n", term_expr, "1L AS cnt"
    )
    actual = {}

    def run_scoring():
        actual.update(
            collect_counts(scoring.with_scores(counts, totals).groupBy("score").count())
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", run_scoring) < 3000
    assert actual == {(1000.0,): 15_050, (50_000.0,): 200, (0.0,): 4750}


def test_lists_from_prefiltered_scores_match_reference_sql(spark, small_dir, small_db):
    merged = profiles.merge_artist_metrics(spark, small_dir)
    assert_matches_sql(merged, small_db, profiles.MERGED_LISTS_SQL)


def test_texts_with_one_file_per_core_are_not_repartitioned(spark, tmp_path):
    texts = spark.range(100).selectExpr("string(id) AS lyricid", "'la' AS lyrics")
    texts.write.parquet(str(tmp_path / "lyrics.parquet"))
    assert "Exchange" not in get_executed_plan(
        Dataset(spark, str(tmp_path)).texts("lyrics")
    )
