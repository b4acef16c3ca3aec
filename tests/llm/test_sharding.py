"""Tests for shard balance, edge cuts and slot assignment."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from termlens.llm import queries, sharding
from tests.llm.corpus import assert_passed_through, documents, with_clashing_columns
from tests.support import configured, collect_counts, make_df, collect_rows

SIZES = "doc_id bigint, size bigint"
LINKS = "a bigint, b bigint"


def check_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shard_sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += max(row.size or 0, 0)
        slots[row.shard].append(row.slot)
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )
    return shard_sizes


def reference_sweep(links, assignments, tiebreakers, capacity):
    """Compute each node's shard after one label propagation sweep, in pure Python."""
    sizes, random_keys, shards = (
        {row[0]: row[i] for row in assignments} for i in (1, 2, 3)
    )
    adjacency = defaultdict(set)
    targets = {}
    moves = defaultdict(list)
    for a, b in links:
        adjacency[a].add(b)
    for node, neighbors in adjacency.items():
        votes = Counter(shards[neighbor] for neighbor in neighbors)
        targets[node] = max(
            votes,
            key=lambda dst: (votes[dst], dst == shards[node], tiebreakers[node, dst]),
        )
    for node, neighbors in adjacency.items():
        expected_votes = Counter(
            (targets if neighbor < node else shards)[neighbor] for neighbor in neighbors
        )
        if (gain := expected_votes[targets[node]] - expected_votes[shards[node]]) > 0:
            rank = -math.floor(2 * math.log2(gain)), random_keys[node]
            moves[shards[node], targets[node]].append((rank, node))
    demand = Counter(
        {pair: sum(sizes[node] for _, node in moves[pair]) for pair in moves}
    )
    surplus = {pair: max(demand[pair] - demand[pair[::-1]], 0) for pair in moves}
    moved = {}
    for pair, candidates in moves.items():
        headroom = max(
            capacity - sum(sizes[node] for node in shards if shards[node] == pair[1]), 0
        )
        inflow = sum(surplus[other] for other in moves if other[1] == pair[1])
        quota = (
            demand[pair]
            - surplus[pair]
            + (surplus[pair] and surplus[pair] / inflow * headroom)
        )
        for _, node in sorted(candidates):
            if (quota := quota - sizes[node]) >= 0:
                moved[node] = pair[1]
    assert 0 < len(moved) < sum(map(len, moves.values()))
    return shards | moved


def test_label_propagation_sweep_matches_reference(spark):
    rng = random.Random(4)
    rows = [(n, rng.randint(1, 9), rng.getrandbits(63), n % 4) for n in range(400)]
    links = {(n, (n + rng.randint(1, 12)) % 400) for n in range(400) for _ in range(3)}
    links |= {link[::-1] for link in links}
    assignments_df = make_df(
        spark, "node bigint, size bigint, draw bigint, shard int", rows
    )
    candidates_df = assignments_df.selectExpr(
        "node", "draw", "explode(sequence(0, 3)) AS to"
    )
    tiebreakers = collect_counts(
        candidates_df.selectExpr("node", "to", "xxhash64(draw, to)")
    )
    capacity = 1.01 * sum(row[1] for row in rows) / 4
    edges_df = make_df(spark, "node bigint, other bigint", links)
    result_df = sharding._propagate_labels(
        edges_df, assignments_df, 4, capacity, sweeps=1
    )
    assert dict(collect_rows(result_df, "node", "shard")) == reference_sweep(
        links, rows, tiebreakers, capacity
    )


def test_colocates_planted_communities_without_unlinked_documents(spark):
    rng = random.Random(2)
    sizes = [(n, rng.randint(5, 15)) for n in range(1200)]
    links = [(n, n - n % 10 + rng.randrange(10)) for n in range(1200) for _ in range(6)]
    links += [(rng.randrange(1200), rng.randrange(1200)) for _ in range(100)]
    docs_df = make_df(spark, SIZES, sizes)
    rows = sharding.assign_shards(
        docs_df, make_df(spark, LINKS, links), 4, sweeps=6
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    shard_sizes = check_and_get_shard_sizes(rows)
    assert max(shard_sizes.values()) <= 1.01 * shard_sizes.total() / 4 + 15
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.15 * len(links)


def test_skewed_group_split_is_independent_of_partitioning(spark):
    kinds = [0] * 500 + [1 + n // 4 for n in range(160)] + list(range(100, 940))
    docs_df = make_df(
        spark, f"{SIZES}, kind int", [(n, 10, kind) for n, kind in enumerate(kinds)]
    )

    def assign(df):
        return sharding.assign_shards(df, sharding.link_by_column(df, "kind"), 8)

    baseline = assign(docs_df).collect()
    shard_sizes = check_and_get_shard_sizes(baseline)
    assert (
        0.97 * 1875
        <= min(shard_sizes.values())
        <= max(shard_sizes.values())
        <= 1.01 * 1875 + 10
    )
    hot_key_shard = Counter(row.shard for row in baseline if row.kind == 0).most_common(
        1
    )[0][0]
    assert sum(row.shard == hot_key_shard and row.kind < 100 for row in baseline) >= 180
    assert (
        len({(row.kind, row.shard) for row in baseline if row.kind})
        == len(set(kinds)) - 1
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert sorted(assign(docs_df.repartition(3)).collect()) == sorted(baseline)


def test_assign_shards_handles_edge_case_rows_and_links(spark):
    sizes = [(1, 5), (1, 5), (2, None), (3, -4), (None, 5), (None, 5), (4, 10**10)]
    docs_df = with_clashing_columns(make_df(spark, SIZES, sizes))
    links_df = make_df(
        spark, LINKS, [(1, 2), (2, 1), (1, 2), (3, 3), (3, None), (3, 99)]
    )
    result_df = sharding.assign_shards(docs_df, links_df, 3)
    assert_passed_through(result_df, docs_df, "shard", "slot")
    rows = result_df.collect()
    assert check_and_get_shard_sizes(rows).keys() <= {0, 1, 2}
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1


def test_assign_shards_handles_empty_input(spark):
    assert not sharding.assign_shards(
        make_df(spark, SIZES, []), make_df(spark, LINKS, []), 4
    ).collect()


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    docs_df = documents(spark, enumerate("abc"))
    assignments_df = make_df(
        spark, "doc_id bigint, shard int, slot int", [(0, 1, 1), (1, 0, 0), (2, 1, 0)]
    )
    sharding.write_shards(docs_df, assignments_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("part-*"))
    texts = [text for file in files for text in pq.read_table(file)["text"].to_pylist()]
    assert texts == ["c", "a"]


@pytest.mark.parametrize(
    ("keys", "placed"),
    [([1, None], [1, None]), ([1, 2, 2], [1, 2, 2]), ([1, 2], [1]), ([], [1])],
)
def test_write_shards_rejects_null_duplicate_and_unmatched_keys(
    spark, tmp_path, keys, placed
):
    assignments_df = make_df(
        spark, "slot int, doc_id bigint", enumerate(placed)
    ).selectExpr("*", "0 shard")
    with pytest.raises(ValueError, match="the key"):
        sharding.write_shards(
            documents(spark, zip(keys)), assignments_df, str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_document_shards_are_balanced_and_colocate_duplicates(
    spark, medium_dir, medium_db
):
    texts = dict(medium_db.sql("SELECT doc_id, text FROM documents").fetchall())
    rows = queries.document_shards(spark, medium_dir).collect()
    expected = [
        (doc_id, len(t.encode()) + 1, zlib.crc32(t.encode()))
        for doc_id, t in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = check_and_get_shard_sizes(rows)
    assert len(shard_sizes) == 16
    assert max(shard_sizes.values()) < 1.04 * min(shard_sizes.values())
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
