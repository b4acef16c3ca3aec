"""Check graph metrics against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from termlens.operators import keywords, network, scenes
from termlens.queries import network as queries
from termlens.queries import sql
from termlens.sources.scratch import materialize
from tests.support import get_executed_plan, make_df, make_links_df, collect_rows


def _generate_artist_groups():
    """Build a random core with a hub, a chain, a duplicated compilation, a duo and a solo artist."""
    rng = random.Random(7)
    core = [f"core {n}" for n in range(25)]
    groups = [rng.sample(core, rng.choice([1, 2, 2, 3])) for _ in range(25)]
    groups += [["hub", name] for name in core[:12]] + [["hub", "chain 0"]]
    groups += [[f"chain {n}", f"chain {n + 1}"] for n in range(5)]
    groups += [[f"guest {n}" for n in range(30)] + core[-2:]] * 2
    return [*groups, ["", "partner"], ["alone"]]


ARTIST_GROUPS = _generate_artist_groups()


def _compute_edge_weights(groups):
    weights = defaultdict(
        Counter, {artist: Counter() for group in groups for artist in group}
    )
    for group in groups:
        for artist, other in permutations(set(group), 2):
            weights[artist][other] += 1
    return weights


def _compute_hop_distances(weights, source):
    hops, frontier = {source: 0}, {source}
    while (
        frontier := {other for artist in frontier for other in weights[artist]}
        - hops.keys()
    ):
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


def _pagerank(weights):
    """Return exact PageRank scores summing to 1. Dangling nodes link to every node."""
    nodes = list(weights)
    transitions = np.array(
        [[weights[b][a] if weights[b] else 1.0 for b in nodes] for a in nodes]
    )
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    ranks = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, ranks, strict=True))


def _read_artist_groups(db):
    groups = db.sql(f"{sql.ANALYSIS} SELECT list(artist) FROM links GROUP BY lyricid")
    return [group for (group,) in groups.fetchall()]


def _assert_artist_centrality(centrality_df, groups):
    weights = _compute_edge_weights(groups)
    rows = centrality_df.collect()
    assert {row.artist: row.neighbours for row in rows} == {
        a: len(n) for a, n in weights.items()
    }
    expected = pytest.approx(_pagerank(weights), rel=1e-3)
    assert {row.artist: row.centrality for row in rows} == expected


def test_centrality(spark):
    _assert_artist_centrality(
        network.centrality(make_links_df(spark, ARTIST_GROUPS)), ARTIST_GROUPS
    )


def test_centrality_on_catalogue_data(spark, small_dir, small_db):
    _assert_artist_centrality(
        queries.collaboration_rank(spark, small_dir), _read_artist_groups(small_db)
    )


def test_connected_components_with_long_chains(spark):
    names = [f"link {n}" for n in random.Random(3).sample(range(200), 200)]
    groups = ARTIST_GROUPS + [
        list(pair) for pair in zip(names, names[1:], strict=False)
    ]
    weights = _compute_edge_weights(groups)
    reachable = {artist: _compute_hop_distances(weights, artist) for artist in weights}
    expected = [
        (artist, min(component), len(component))
        for artist, component in reachable.items()
    ]
    assert sorted(
        collect_rows(network.find_artist_components(make_links_df(spark, groups)))
    ) == sorted(expected)


def test_distances(spark, monkeypatch):
    monkeypatch.setattr(network, "MAX_OPEN_LEVELS", 4)
    weights = _compute_edge_weights(ARTIST_GROUPS)
    hops = _compute_hop_distances(weights, "hub")
    parents = {
        a: min((b for b in weights[a] if hops[b] < hops[a]), default=None) for a in hops
    }
    actual = {
        row.artist: row[1:]
        for row in network.distances(make_links_df(spark, ARTIST_GROUPS)).collect()
    }
    assert actual == {
        artist: (hops.get(artist), parents.get(artist)) for artist in weights
    }


def test_counts_neighbours_in_large_group_without_enumerating_pairs(spark):
    artists = [f"singer {n}" for n in range(60_000)]
    links = materialize(
        make_links_df(spark, [artists, artists, ["singer 0", "singer 1", "outsider"]])
    )
    neighbours = network.count_neighbours(network.build_cast_members(links))
    artists_by_count = dict(neighbours.groupBy("neighbours").count().collect())
    assert artists_by_count == {2: 1, 59_999: 59_998, 60_000: 2}


def test_counts_neighbours_in_large_overlapping_groups_without_enumerating_pairs(spark):
    artists = [f"singer {n}" for n in range(90_000)]
    groups = [artists[:60_000], artists[30_000:], [artists[0], artists[1], artists[-1]]]
    neighbours = network.count_neighbours(
        network.build_cast_members(make_links_df(spark, groups))
    )
    artists_by_count = dict(neighbours.groupBy("neighbours").count().collect())
    assert artists_by_count == {59_999: 59_997, 60_000: 2, 60_001: 1, 89_999: 30_000}


def test_community_detection_preserves_groups_of_any_size(spark):
    groups = [[f"{size} {n:02}" for n in range(size)] for size in (12, 13, 40)]
    cross_edges = [
        [small, large] for small, large in zip(groups[0], groups[1][1:], strict=True)
    ]
    communities = scenes.detect_communities(
        make_links_df(spark, groups * 15 + cross_edges)
    )
    assert collect_rows(communities) == [
        (artist, group[0], len(group)) for group in groups for artist in group
    ]


def test_community_detection_does_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plans(write):
        def capture_and_write(df, **metrics):
            plans.append(get_executed_plan(df))
            return write(df, **metrics)

        return capture_and_write

    for name in ("materialize", "materialize_and_measure"):
        monkeypatch.setattr(scenes, name, capture_plans(getattr(scenes, name)))
    communities = scenes.detect_communities(make_links_df(spark, [["a", "b"]]))
    assert collect_rows(communities) == [("a", "a", 2), ("b", "a", 2)]
    assert plans
    assert not any("Broadcast" in plan for plan in plans)


def test_graph_with_only_isolated_artists(spark):
    links = make_links_df(spark, [["b"], ["a"]])
    assert collect_rows(network.centrality(links)) == [("a", 0, 0.5), ("b", 0, 0.5)]
    assert collect_rows(network.distances(links)) == [("a", 0, None), ("b", None, None)]
    assert collect_rows(network.find_artist_components(links)) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]
    assert collect_rows(scenes.detect_communities(links)) == [
        ("a", "a", 1),
        ("b", "b", 1),
    ]


def test_recovers_communities_despite_cross_edges_and_compilation(spark):
    rng = random.Random(5)
    clusters = [[f"{prefix}{n}" for n in range(8)] for prefix in "abcde"]
    groups = [rng.sample(cluster, 3) for cluster in clusters for _ in range(20)]
    groups += [
        [left[0], right[1]] for left, right in zip(clusters, clusters[1:], strict=False)
    ]
    groups += [sum(clusters, []), ["alone"]]
    expected = [(artist, cluster[0], 8) for cluster in clusters for artist in cluster]
    communities = scenes.detect_communities(make_links_df(spark, groups))
    assert collect_rows(communities) == sorted([*expected, ("alone", "alone", 1)])


def test_catalogue_communities_have_high_modularity(spark, medium_dir, medium_db):
    weights = _compute_edge_weights(_read_artist_groups(medium_db))
    labels = dict(
        collect_rows(queries.collaboration_scenes(spark, medium_dir), "artist", "scene")
    )
    assert labels.keys() == weights.keys()
    volumes, internal_weight = Counter(), 0
    for artist, edges in weights.items():
        volumes[labels[artist]] += edges.total()
        internal_weight += sum(
            weight for other, weight in edges.items() if labels[other] == labels[artist]
        )
    total = volumes.total()
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > 0.7
    )


def _assert_word_centrality(centrality_df, edges):
    graphs = defaultdict(lambda: defaultdict(Counter))
    for artist, word, other, cnt in edges:
        graphs[artist][word][other] += cnt
        graphs[artist][other][word] += cnt
    expected = {
        (artist, word): rank * len(graph)
        for artist, graph in graphs.items()
        for word, rank in _pagerank(graph).items()
    }
    assert {
        row[:2]: row.centrality for row in centrality_df.collect()
    } == pytest.approx(expected, rel=0.01)


def test_single_task_and_distributed_word_centrality_match_reference(spark):
    star = [("large", "sun", f"ray {n}", n + 1) for n in range(12)] + [
        ("large", "ray 1", "sun", 4)
    ]
    edges = [*star, ("small", "a", "b", 1), ("small", "b", "c", 3), ("", "é", "x", 2)]
    edges_df = make_df(
        spark, "artist string, word string, other string, cnt bigint", edges
    )
    _assert_word_centrality(
        keywords.compute_word_centrality(edges_df, max_task_phrases=5), edges
    )


def test_word_centrality_on_catalogue_data(spark, small_dir, small_db):
    edges = small_db.sql(
        f"""{sql.ANALYSIS}
        SELECT artist, split_part(term, ' ', 1) AS word, split_part(term, ' ', 2) AS other, cnt
        FROM counts WHERE n = 2 AND word <> other
        AND word NOT IN (SELECT term FROM stop) AND other NOT IN (SELECT term FROM stop)"""
    )
    _assert_word_centrality(
        queries.artist_central_words(spark, small_dir), edges.fetchall()
    )
