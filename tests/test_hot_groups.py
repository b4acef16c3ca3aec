"""Check that results stay correct and work stays distributed with skewed keys and large groups."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from termlens.operators import counts, groups, joins
from termlens.plans import tables
from termlens.queries import inputs
from termlens.sources.scratch import materialize, materialize_and_measure
from tests.support import (
    configured,
    collect_counts,
    get_executed_plan,
    make_df,
    reference_counts,
    collect_rows,
)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 30,000 skewed rows with sequential IDs: half in group 0, the rest in groups of ten."""
    group_key = when(col("id") % 2 == 0, 0).otherwise(floor(col("id") / 20) + 1)
    return materialize(spark.range(30_000).select(group_key.alias("key"), "id"))


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_use_skew_join(spark, lopsided):
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        totals_df = groups.with_group_totals(lopsided, ["key"], size=count("*"))
        assert "skew=true" in get_executed_plan(totals_df)
    assert collect_counts(totals_df.groupBy("size").count()) == {
        (15_000,): 15_000,
        (10,): 15_000,
    }


@pytest.mark.parametrize("k", [3, 1500])
def test_top_rows_handles_skewed_group(lopsided, k):
    top_df = groups.top_rows(lopsided, ["key"], ["id"], k)
    assert sorted(collect_rows(top_df.filter("key = 0"), "rnk", "id")) == [
        (n + 1, 2 * n) for n in range(k)
    ]
    assert top_df.count() == k + 1500 * min(k, 10)


def test_rows_are_numbered_across_range_partitions(spark, lopsided):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = groups.number_rows(lopsided, ["key"], ["id"]).collect()
    assert len(numbered) == 30_000
    assert all(
        row.place == (row.id % 20 if row.key else row.id) // 2 + 1 for row in numbered
    )


def test_tiling_generates_each_pair_once(spark):
    members = {"large": range(40), "pair": range(2), "alone": range(1)}
    df = make_df(
        spark, "key string, id int", [(k, n) for k, ids in members.items() for n in ids]
    )
    pairs = groups.pair_within_groups(df, "key", "id", tile_rows=7)
    expected = [
        (key, *pair) for key, ids in members.items() for pair in combinations(ids, 2)
    ]
    assert sorted(collect_rows(pairs, "key", "a.id", "b.id")) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("prolific_rows", "hot_id_rows"), [(1, 4), (1, 20), (31, 50), (50, 50)]
)
def test_counts_match_reference_for_skewed_ids_and_artists(
    spark, monkeypatch, prolific_rows, hot_id_rows
):
    monkeypatch.setattr(counts, "PROLIFIC_ROWS", prolific_rows)
    monkeypatch.setattr(counts, "HOT_ID_ROWS", hot_id_rows)
    rng = random.Random(1)
    lyric_ids = (
        ["0"] * 30 + [None] * 10 + ["warm"] * 5 + ["uncredited"] * 5 + ["1", "2"]
    )
    texts = [(lyricid, " ".join(rng.choices("abcd", k=5))) for lyricid in lyric_ids]
    ids_by_artist = {"ann": {"0", "1"}, "bo": {"0", "warm", "2"}, "cy": {"2"}}
    links = [
        (lyricid, artist) for artist, ids in ids_by_artist.items() for lyricid in ids
    ]
    counts_df = counts.artist_counts(
        make_df(spark, "lyrics", texts),
        make_df(spark, tables.LINKS.schema, links),
        [1, 2],
    )
    assert collect_counts(counts_df) == {
        (artist, *term): cnt
        for artist, ids in ids_by_artist.items()
        for term, cnt in reference_counts(
            text for lyricid, text in texts if lyricid in ids
        ).items()
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("copies", [1, 50])
def test_artist_counts_scans_lyrics_once_regardless_of_skew(spark, copies):
    texts = [(str(number), "la la") for number in range(1, 40)] + [("0", "la")] * copies
    links = [(str(number), "prolific") for number in range(40)] + [("1", "ordinary")]
    lyrics = materialize(make_df(spark, "lyricid string, lyrics string", texts))
    counts_df = counts.artist_counts(
        lyrics, make_df(spark, tables.LINKS.schema, links), [1]
    )
    plan = get_executed_plan(counts_df)
    assert len(re.findall(r"FileScan parquet \[lyricid#\d+,lyrics#", plan)) == 1
    assert collect_counts(counts_df) == {
        ("prolific", 1, "la"): 78 + copies,
        ("ordinary", 1, "la"): 2,
    }


def test_metrics_are_collected_by_write_tasks(spark):
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, no_coalesce_conf):
        materialized_df, metrics = materialize_and_measure(
            spark.range(0, 640, 1, 32),
            size=count("*"),
            tasks=F.max(spark_partition_id() + 1),
        )
    assert metrics == {"size": 640, "tasks": len(materialized_df.inputFiles())}


@pytest.mark.parametrize(
    ("broadcast_bytes", "task_bytes", "join"),
    [
        (10**7, 0, "BroadcastHashJoin"),
        (10**6, 10**6, "ShuffledHashJoin"),
        (1, 1, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_lookup_table_size(
    lopsided, monkeypatch, broadcast_bytes, task_bytes, join
):
    monkeypatch.setattr(joins, "_needs_no_help", lambda df: False)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "TASK_TABLE_BYTES", task_bytes)
    assert join in get_executed_plan(
        lopsided.join(joins.prepare_lookup_table(lopsided.select("id")), "id")
    )


@pytest.mark.usefixtures("as_if_large")
def test_terms_of_non_skewed_artists_are_not_shuffled(spark, small_dir, monkeypatch):
    monkeypatch.setattr(counts, "PROLIFIC_ROWS", 1000)
    monkeypatch.setattr(counts, "HOT_ID_ROWS", 1000)
    plan = get_executed_plan(inputs.analyse(spark, small_dir).counts)
    assert "Exchange" not in plan.split("regexp_extract_all")[0]


@pytest.mark.usefixtures("as_if_large")
def test_top_lists_apply_limit_before_shuffle_and_broadcast_only_stop_terms(
    spark, small_dir
):
    plan = get_executed_plan(inputs.analyse(spark, small_dir).lists)
    assert plan.count("BroadcastHashJoin") == 1
    assert "row_number(), 10, Partial" in plan
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )
