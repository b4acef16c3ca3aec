"""Tests for the concordance query on catalogues too large for the simple broadcast plan."""

from functools import partial

import pytest

from termlens.queries import stored
from termlens.settings import Settings
from tests.support import assert_matches_sql, measure_shuffle_rows

pytestmark = pytest.mark.usefixtures("tiny_broadcasts")


def test_concordance_is_range_partitioned_by_artist_without_shuffling_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        stored, "analyse", partial(stored.analyse, settings=Settings(stop_k=0))
    )
    ids_df = spark.range(200).selectExpr(
        "string(id) AS lyricid", "string(id % 20) AS artistname"
    )
    lyrics_df = ids_df.selectExpr("lyricid", "repeat('zulu ', 200) AS lyrics")
    lyrics_df.write.parquet(str(tmp_path / "lyrics.parquet"))
    credits_df = ids_df.selectExpr("lyricid", "struct(artistname) AS artist")
    credits_df.write.parquet(str(tmp_path / "credits.parquet"))
    results = []

    def build():
        results.append(stored.profile_concordance(spark, str(tmp_path)))

    assert measure_shuffle_rows(spark, tmp_path / "log", build) < 20_000
    assert results[0].count() == 200 * (200 + 199)
    assert (
        results[0].selectExpr("artist", "input_file_name()").distinct().count() < 2 * 20
    )


def test_concordance_matches_sql_when_terms_exceed_broadcast_limit(
    spark, small_dir, small_db
):
    concordance_df = stored.profile_concordance(spark, small_dir)
    assert_matches_sql(concordance_df, small_db, stored.CONCORDANCE_SQL)
