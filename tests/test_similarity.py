"""Compare pruned searches with brute-force reference results."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from termlens.operators import nearest_artists as search
from termlens.operators import phrases, similarity, spelling
from termlens.operators.nearest_artists import find_nearest_artists
from termlens.queries import network as queries
from termlens.sources.scratch import materialize
from tests.support import make_df, reference_counts, collect_rows


def _generate_score_vectors():
    """Generate sparse vectors weighted toward rare words, with duplicates and a common word."""
    rng = random.Random(11)
    vectors = {}
    for i in range(80):
        ranks = {
            int(60 ** rng.random()) + i % 4 * 30 for _ in range(rng.randint(1, 25))
        }
        weights = {f"w{rank}": rank * rng.random() for rank in ranks}
        vectors[f"artist {i}"] = weights | {"all": 1.0}
    return vectors | {
        "": vectors["artist 0"],
        "plain": {"all": 5.0},
        "loner": {"own": 2.0},
    }


VECTORS = _generate_score_vectors()


def _all_cosines():
    def dot(a, b):
        return sum(
            weight * VECTORS[b].get(word, 0) for word, weight in VECTORS[a].items()
        )

    pairs = combinations(sorted(VECTORS), 2)
    return {
        (a, b): dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5
        for a, b in pairs
        if dot(a, b)
    }


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [
        (artist, *entry)
        for artist, vector in VECTORS.items()
        for entry in vector.items()
    ]
    scores = make_df(
        spark, "artist string, term string, score double", [*rows, ("zero", "all", 0.0)]
    )
    return similarity.build_unit_vectors(scores, "score")


@pytest.mark.parametrize("threshold", [0.3, 1.0])
def test_similar_pairs_match_brute_force(vectors, threshold):
    actual = {
        row[:2]: row.cosine
        for row in similarity.find_similar_pairs(vectors, threshold).collect()
    }
    expected = {
        pair: cos for pair, cos in _all_cosines().items() if round(cos, 9) >= threshold
    }
    assert expected
    assert actual == pytest.approx(expected)


def test_dissimilar_artists_sharing_a_head_word_are_not_paired(spark):
    rows = [(str(n), "shared", 0.5) for n in range(3000)] + [("devotee", "shared", 1.0)]
    rows += [(str(n), f"own {n}", 0.75**0.5) for n in range(3000)]
    df = make_df(spark, "artist string, term string, weight double", rows)
    assert (
        similarity.find_shared_word_matches(df, similarity.TAIL_FRACTION * 0.3).count()
        == 3000
    )


def test_skips_exact_cosine_for_pairs_that_cannot_reach_threshold(spark, monkeypatch):
    weights = {"shared": 1.0, "own": 3.0}
    rows = [(f"{n}", f"shared {n // 2}", weights["shared"]) for n in range(40)]
    rows += [
        (f"{n}{suffix}", f"own {n}", weights["own"])
        for n in range(40)
        for suffix in ("", "+")
    ]
    scores = make_df(spark, "artist string, term string, score double", rows)
    compute_cosines = similarity._cosines
    pair_counts = []

    def cosines_spy(pairs, vectors):
        pair_counts.append(pairs.count())
        return compute_cosines(pairs, vectors)

    monkeypatch.setattr(similarity, "_cosines", cosines_spy)
    actual = similarity.find_similar_pairs(
        similarity.build_unit_vectors(scores, "score")
    )
    assert set(collect_rows(actual, "artist_a", "artist_b")) == {
        (f"{n}", f"{n}+") for n in range(40)
    }
    assert pair_counts == [40]


def _measure_recall_with_shared_words(
    spark, num_artists, words_per_artist, vocab_size, sigma
):
    rng = np.random.default_rng(5)
    weights = rng.lognormal(sigma=sigma, size=(num_artists, vocab_size))
    weights *= rng.random(weights.shape).argsort(axis=1) < words_per_artist
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    rows = [
        (str(artist), str(word), weights[artist, word])
        for artist, word in np.argwhere(weights)
    ]
    df = materialize(make_df(spark, "artist string, term string, weight double", rows))
    cosines = weights @ weights.T
    neighbours = find_nearest_artists(df).collect()
    expected = [cosines[int(row.artist), int(row.neighbour)] for row in neighbours]
    assert np.allclose([row.cosine for row in neighbours], expected)
    top_k_cutoffs = np.partition(cosines, -6, axis=1)[:, -6]
    return sum(
        row.cosine >= top_k_cutoffs[int(row.artist)] - 1e-6 for row in neighbours
    ) / (5 * num_artists)


@pytest.mark.parametrize(
    ("artists", "used", "words", "sigma"),
    [
        (2000, 8, 30, 1),
        (4000, 12, 60, 1),
        (2000, 12, 60, 0.25),
        (6000, 12, 60, 0.25),
        (3000, 12, 60, 0),
    ],
)
def test_nearest_artists_recall_when_all_words_are_frequent(
    spark, artists, used, words, sigma
):
    assert _measure_recall_with_shared_words(spark, artists, used, words, sigma) >= 0.9


def test_sampled_buckets_recover_low_initial_recall_without_exhaustive_search(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BUCKET_ARTISTS", 4)
    monkeypatch.setattr(search, "USEFUL_SHARE", 1)
    monkeypatch.setattr(search, "COMPARED_ARTISTS", 64)
    monkeypatch.delattr(search._PackedVectors, "with_all_others")
    assert 0.9 <= _measure_recall_with_shared_words(spark, 5000, 8, 30, 0.25) < 1


def _recall(neighbours, cosines):
    """Validate each neighbour list's length, order and cosines, then return recall@5."""
    expected = defaultdict(dict)
    actual = defaultdict(list)
    for (a, b), cosine in cosines.items():
        expected[a][b] = expected[b][a] = cosine
    for row in neighbours.orderBy("rnk").collect():
        assert row.cosine == pytest.approx(expected[row.artist][row.neighbour])
        actual[row.artist].append(row.cosine)
        assert row.rnk == len(actual[row.artist])
    hits = 0
    for artist, neighbour_cosines in expected.items():
        top_cosines = sorted(neighbour_cosines.values(), reverse=True)[:5]
        assert actual[artist] == sorted(actual[artist], reverse=True)
        assert len(actual[artist]) == len(top_cosines)
        hits += sum(cosine >= top_cosines[-1] - 1e-6 for cosine in actual[artist])
    return hits / sum(map(len, actual.values()))


def test_nearest_artists_recall_when_words_are_split_into_buckets(vectors, monkeypatch):
    monkeypatch.setattr(similarity, "BUCKET_ARTISTS", 16)
    assert _recall(find_nearest_artists(vectors), _all_cosines()) >= 0.9


def test_exact_search_has_full_recall_when_input_exceeds_size_limits(
    vectors, monkeypatch
):
    for name, value in {
        "COMPARED_ARTISTS": 20,
        "COMPARED_WORDS": 7,
        "PACKED_WORDS": 14,
    }.items():
        monkeypatch.setattr(search, name, value)
    assert _recall(find_nearest_artists(vectors, exact=True), _all_cosines()) == 1


@pytest.mark.parametrize("exact", [False, True])
def test_artists_without_a_shared_word_have_no_neighbours(vectors, exact):
    for predicate in ("artist IN ('loner', 'plain')", "false"):
        assert find_nearest_artists(vectors.filter(predicate), exact=exact).isEmpty()


def test_nearest_artists_recall_on_catalogue(spark, medium_dir, medium_db):
    cosines = {
        (a, b): cos
        for a, b, _, cos in medium_db.sql(queries.ALL_COSINES_SQL).fetchall()
    }
    assert _recall(queries.approx_nearest_artists(spark, medium_dir), cosines) >= 0.9


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def test_suggestions_for_short_and_long_names(spark):
    rng = random.Random(2)

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            replacement = rng.choice(["", "a", "é", "😀"])
            name = name[:pos] + replacement + name[pos + rng.randint(0, 1) :]
        return name

    lengths = [
        0,
        1,
        2,
        3,
        5,
        8,
        *range(spelling.SHORT_NAME_LENGTH - 2, spelling.SHORT_NAME_LENGTH + 9),
        90,
    ]
    known = {
        "".join(rng.choices("ab c", k=length)) for length in lengths for _ in range(2)
    }
    known |= {
        f"the orchestra of the city of {place}" for place in ("bree", "brie", "dale")
    }
    requested = {add_typos(name) for name in sorted(known) for _ in range(12)} - known
    expected = []
    for name in requested:
        candidates = (other for other in known if abs(len(other) - len(name)) <= 3)
        distance, nearest = min(
            (_edit_distance(name, other), other) for other in candidates
        )
        if distance <= 2:
            expected.append((name, nearest, distance))
    actual = spelling.suggest_artist_names(
        make_df(spark, "requested string", zip(requested)),
        make_df(spark, "artist string", zip(known)),
    )
    assert sorted(collect_rows(actual)) == sorted(expected)


def test_maximal_frequent_phrases_match_brute_force(spark):
    rng = random.Random(4)
    seed_phrases = ["a b c d e f g h i j", "c d e f x", "la la la la", "p q r"]
    texts = [
        (
            rng.choice([None, *"0123456789"]),
            " ".join(rng.choices([*seed_phrases, "y", "z"], k=3)),
        )
        for _ in range(40)
    ]
    ids_by_term = defaultdict(set)
    for lyricid, text in texts:
        for term in reference_counts([text], range(3, 9)):
            ids_by_term[term] |= {lyricid} - {None}
    frequent = {
        phrase: (n, len(ids))
        for (n, phrase), ids in ids_by_term.items()
        if len(ids) >= 5
    }
    expected = [
        (phrase, *stats)
        for phrase, stats in frequent.items()
        if not any(
            phrase != other and f" {phrase} " in f" {other} " for other in frequent
        )
    ]
    actual = phrases.filter_maximal_phrases(
        phrases.find_frequent_phrases(make_df(spark, "lyrics", texts))
    )
    assert len({n for _, n, _ in expected}) > 1
    assert sorted(collect_rows(actual)) == sorted(expected)
