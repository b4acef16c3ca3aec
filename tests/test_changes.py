"""Tests for change tables and the cost of keyed reads and updates on a large store."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from termlens.operators import joins
from termlens.operators.changes import get_latest_groups, get_latest_rows, upsert_rows
from termlens.plans import reads, serving, stored_counts, tables
from termlens.plans.catalogue import Catalogue
from termlens.plans.ingest import ingest
from termlens.sources import sizes
from termlens.sources import store as store_module
from termlens.sources.jsonl import LYRIC_FEED
from termlens.sources.store import Store
from tests.support import (
    configured,
    collect_counts,
    make_credit,
    get_executed_plan,
    make_df,
    collect_rows,
    measure_rows_read,
)

TOTALS = tables.CORPUS_COUNTS
# Twelve words that sort far apart among the words of the unrelated lyrics.
SONG = "a bb cc dd ee ff gg hh ii jj kk pp"


def make_word_totals(spark, totals):
    return make_df(spark, TOTALS.schema, [(1, *entry) for entry in totals.items()])


def make_numbered_totals(spark, num_terms):
    return spark.range(num_terms).selectExpr(
        "1 AS n", "string(id) AS term", "id + 1 AS total"
    )


def make_top_terms(spark, **words_by_artist):
    rows = [
        (artist, 1, "count", False, rank, word, 1.0)
        for artist, words in words_by_artist.items()
        for rank, word in enumerate(words, start=1)
    ]
    return make_df(spark, tables.TOP_TERMS.schema, rows)


def test_upsert_replaces_entire_group_with_latest_revision(spark):
    base_df = make_df(
        spark, "key string, amount bigint", [("a", 1), ("a", 2), ("b", 1)]
    )
    change_rows = [("a", 7, 1), ("a", 8, 1), ("a", 9, 3), ("c", 5, 2), ("c", 6, 2)]
    changes_df = make_df(spark, "key string, amount bigint, revision int", change_rows)
    merged_df = upsert_rows(base_df, get_latest_groups(changes_df, ["key"]), ["key"])
    assert collect_rows(merged_df) == [("a", 9), ("b", 1), ("c", 5), ("c", 6)]
    assert (
        collect_rows(get_latest_rows(changes_df.filter("amount % 2 = 1"), ["key"]))
        == change_rows[2:4]
    )


def test_counts_reflect_signed_deltas_across_compactions(spark, store):
    rng, expected = random.Random(1), Counter(a=2, b=1)
    stored_counts.replace(store, TOTALS, make_word_totals(spark, expected))
    for step in range(6):
        deltas = {w: rng.choice([1, -expected[w] or 3]) for w in rng.sample("abcd", 3)}
        stored_counts.apply_count_deltas(store, TOTALS, make_word_totals(spark, deltas))
        expected += deltas
        counts_df = stored_counts.read_with_last_delta(store.reopen(), TOTALS)
        assert collect_rows(counts_df) == [
            (1, w, expected[w], deltas.get(w, 0)) for w in sorted(expected)
        ]
        if step % 3 == 2:
            stored_counts.fold(store)
            assert collect_counts(store.read(TOTALS)) == {
                (1, w): n for w, n in expected.items()
            }


def test_small_deltas_scan_base_table_once_without_rewrite_or_shuffle(spark, store):
    stored_counts.replace(store, TOTALS, make_numbered_totals(spark, 50_000))
    before = store.locations()[TOTALS.name]
    for _ in range(3):
        stored_counts.apply_count_deltas(
            store, TOTALS, make_word_totals(spark, {"new": 1, "2": -1})
        )
    assert store.locations()[TOTALS.name] == before
    assert collect_rows(reads.term_totals(store, ["new", "2", "3"])) == [
        (1, "3", 4),
        (1, "new", 3),
    ]
    plan = get_executed_plan(stored_counts.read_current(store, TOTALS))
    assert plan.count("BroadcastHashJoin") == 1
    assert "SortMergeJoin" not in plan
    assert plan.count("ReadSchema: struct<term:string,total:bigint>") == 1


def test_compaction_preserves_upserted_lists(spark, store):
    expected = {}
    for step, words in enumerate(
        [{"a": "xyz", "b": "x"}, {"a": "pq", "c": "r"}, {"a": "s"}] * 2
    ):
        serving.upsert_lists(store, make_top_terms(spark, **words))
        expected |= words
        if step == 2:
            assert store.read(tables.TOP_TERMS).count() == 4
            serving.compact_lists(store)
            assert not store.has(tables.RENEWED_LISTS)
        current_df = serving.read_current_lists(store.reopen())
        assert collect_rows(current_df) == collect_rows(
            make_top_terms(spark, **expected)
        )
    assert collect_rows(serving.read_current_lists(store, "a"), "term") == [("s",)]


@pytest.mark.parametrize("keys", [0, 30, joins.SCAN_KEYS + 1])
def test_random_key_lookups_read_only_matching_pages(
    spark, store, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(store_module, "PAGE_ROWS", 100)
    stored_counts.replace(store, TOTALS, make_numbered_totals(spark, 300_000))
    lookup_keys = random.Random(1).sample(range(300_000), keys)
    rows = []

    def read():
        rows.extend(reads.term_totals(store, list(map(str, lookup_keys))).collect())

    assert measure_rows_read(spark, tmp_path / "log", read) <= 101 * keys
    assert sorted(row.total - 1 for row in rows) == sorted(lookup_keys)


def test_ingested_lyrics_are_range_partitioned_by_id(spark, store, as_if_large):
    record_expr = "to_json(named_struct('lyricid', md5(string(id)), 'lyrics', 'la'))"
    # The malformed line is synthetic test data.
    line_expr = f"if(id = 0, 'broken', {record_expr}) AS raw_line"
    lines_df = spark.range(0, 2000, 1, 4).selectExpr(
        "'a.jsonl' AS file_name", line_expr
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lyrics_df = ingest(store, lines_df, LYRIC_FEED)
    by_file = lyrics_df.withColumn("file", input_file_name()).groupBy("file")
    ranges = collect_rows(
        by_file.agg(F.min("lyricid"), F.max("lyricid"), count("*")).drop("file")
    )
    assert len(ranges) > 1
    assert all(prev[1] < curr[0] for prev, curr in pairwise(ranges))
    assert sum(row_count for _, _, row_count in ranges) == 1999
    assert collect_rows(store.read(tables.BAD_LYRIC_LINES)) == [("a.jsonl", "broken")]


def build_with_unrelated_lyrics(spark, num_lyrics):
    """Build a full catalogue from ``SONG`` and unrelated lyrics with twenty unique words each."""
    word_expr = "translate(md5(string(20 * id + at)), '0123456789', 'ghijklmnop')"
    text_expr = (
        f"array_join(transform(sequence(1, 20), at -> left({word_expr}, 8)), ' ')"
    )
    artist_expr = "named_struct('artistname', md5(string(id div 2)))"
    lyrics_df = spark.range(num_lyrics).selectExpr("md5(string(id))", text_expr, "null")
    credits_df = spark.range(num_lyrics).selectExpr(
        "md5(string(id))", "null", artist_expr, "null"
    )
    catalogue = Catalogue(Store.temporary(spark))
    catalogue.load(
        make_df(spark, "lyrics", [("7", SONG), ("8", SONG)]).union(lyrics_df),
        make_df(
            spark, "credits", [make_credit("7", "Bo"), make_credit("8", "Ann")]
        ).union(credits_df),
    )
    catalogue.count()
    catalogue.score()
    serving.publish_profiles(catalogue.store, catalogue.publish_lists())
    return catalogue


def test_rows_read_by_point_updates_and_lookups_do_not_scale_with_store_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(store_module, "PAGE_ROWS", 100)
    updates_df = make_df(spark, "credits", [make_credit("7", "Ann")])

    def measure_reads(num_lyrics):
        catalogue = build_with_unrelated_lyrics(spark, num_lyrics)
        actions = {
            "link": lambda: catalogue.update(credit_updates=updates_df, delivery=1),
            "term": lambda: reads.term_totals(catalogue.store, "gg").collect(),
            "artist": lambda: reads.read_artist_terms(catalogue.store, "ann").collect(),
        }
        rows_read = [
            measure_rows_read(spark, tmp_path / f"{name}{num_lyrics}", action)
            for name, action in actions.items()
        ]
        assert {row.cnt for row in actions["artist"]()} == {2}
        return rows_read

    # Sample every row when range partitioning; otherwise page boundaries are nondeterministic.
    with configured(
        spark, {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "250000"}
    ):
        measurements = measure_reads(1_000), measure_reads(10_000)
    for small_reads, large_reads in zip(*measurements, strict=True):
        assert 0 < large_reads <= 1.25 * small_reads < 10_000
