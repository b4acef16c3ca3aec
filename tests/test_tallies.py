"""Tests for counting large corpora in bounded memory without shuffling one row per term."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from termlens.operators import counts, tallies
from termlens.plans import tables
from termlens.queries import profiles
from termlens.sources import sizes
from termlens.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    collect_counts,
    make_df,
    reference_counts,
    measure_shuffle_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}w" for i in range(500)]
    return [(str(i), " ".join(rng.choices(words, k=2000))) for i in range(16)]


def test_corpus_counts_do_not_shuffle_one_row_per_term(spark, texts, tmp_path):
    actual = {}

    def count_terms():
        actual.update(
            collect_counts(
                counts.corpus_counts(make_df(spark, "lyrics", texts), [1, 2])
            )
        )

    assert measure_shuffle_rows(spark, tmp_path / "log", count_terms) < 3000
    assert actual == reference_counts(text for _, text in texts)


def test_skewed_artist_counts_do_not_shuffle_one_row_per_term(spark, texts, tmp_path):
    links = make_df(
        spark, tables.LINKS.schema, [(lyricid, "ann") for lyricid, _ in texts]
    )
    actual = {}

    def count_terms():
        artist_counts = counts.artist_counts(
            make_df(spark, "lyrics", texts), links, [1, 2]
        )
        actual.update(collect_counts(artist_counts.drop("artist")))

    assert measure_shuffle_rows(spark, tmp_path / "log", count_terms) < 3000
    assert actual == reference_counts(text for _, text in texts)


def test_partition_count_scales_with_input_size(spark, texts, monkeypatch):
    lyrics = materialize(make_df(spark, "lyrics", texts))
    links = make_df(
        spark, tables.LINKS.schema, [(lyricid, lyricid) for lyricid, _ in texts]
    )
    monkeypatch.setattr(
        sizes, "COUNTING_TASK_BYTES", sizes.estimate_input_bytes(lyrics) // 10
    )
    partition_ids = counts.corpus_counts(lyrics, [1, 2]).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = collect_counts(partition_ids.groupBy("task").count()).values()
    assert len(partition_sizes) == 10 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )
    artist_counts = counts.artist_counts(lyrics, links, [1])
    assert artist_counts.rdd.getNumPartitions() == 10 * counts.SHUFFLE_WIDTH_FACTOR


@pytest.mark.parametrize("chunk_bytes", [1, 100, 10**6])
def test_counts_are_independent_of_chunk_size(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(tallies, "CHUNK_BYTES", chunk_bytes)
    # These edge cases are synthetic test data.
    edge_cases = [
        None,
        "",
        "123",
        "la",
        "La la\nla",
        "İz ΝΟΣ a\tb a\rb a\0b 𐐀",
        "la oh la oh la oh",
    ]
    signs = {None: [1], "": [1, -1], "ann": [1, 1, 3]}
    rows = [
        (artist, sign, text)
        for artist in signs
        for sign in signs[artist]
        for text in edge_cases
    ]
    expected = Counter()
    for artist, sign, text in rows:
        for term, cnt in reference_counts([text], [1, 2, 5]).items():
            expected[(artist, *term)] += sign * cnt
    docs = make_df(spark, "artist string, sign int, lyrics string", rows)
    partial_counts = tallies.compute_partial_counts(
        docs, [1, 2, 5], ["artist"], lit(3), weight="sign"
    )
    assert collect_counts(
        tallies.merge_partial_counts(partial_counts, ["artist"], 4)
    ) == dict(expected)


def test_lookups_from_partial_counts_match_reference_sql(spark, small_dir, small_db):
    assert_matches_sql(
        profiles.answer_lookups(spark, small_dir), small_db, profiles.REQUEST_LOOKUP_SQL
    )
