"""Evaluate models on held-out lyrics and on synthetic lyrics with known structure."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from termlens.models import embeddings, styles, themes
from termlens.operators import neighbours
from termlens.operators.pagerank import ConvergenceError
from termlens.operators.similarity import build_unit_vectors
from termlens.plans.tables import STOP_TERMS
from termlens.queries import sql
from termlens.sources.scratch import materialize
from tests.support import make_df, make_links_df, collect_rows

SUBJECTS = ("sea", "road", "night")
WORDS = {
    subject: [subject + letter for letter in "abcdefghijkl"] for subject in SUBJECTS
}
VOCABULARY = [word for words in WORDS.values() for word in words]
SPRING = datetime(2024, 4, 1)
DECEMBER = datetime(2024, 12, 1)
CUT = date(2024, 11, 1)


def number_to_word(number):
    """Encode a number as a unique word by mapping each digit to a letter."""
    return str(number).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="module")
def planted(spark):
    """Return 90 lyrics on three subjects plus edge cases, and artists named after each subject."""
    rng = random.Random(9)
    subjects = SUBJECTS * 30
    rows = [
        (
            str(n),
            " ".join(rng.choices(WORDS[subject], k=30)),
            SPRING if n < 60 else DECEMBER,
        )
        for n, subject in enumerate(subjects)
    ]
    edge_cases = [
        (None, "seaa seab"),
        ("mute", "!!!"),
        ("stray", "unheard words"),
        ("0", None),
    ]
    return make_df(spark, "lyrics", rows + edge_cases), [
        [subject] for subject in subjects
    ]


def test_clustering_with_fewer_artists_than_clusters(spark, store):
    rows = [
        ("a", "x", 3),
        ("a", "y", 4),
        ("twin", "x", 6),
        ("twin", "y", 8),
        ("", "z", 1),
    ]
    vectors = build_unit_vectors(
        make_df(spark, "artist string, term string, cnt bigint", rows), "cnt"
    )
    actual = {
        row.artist: row[1:] for row in styles.cluster_artists(store, vectors).collect()
    }
    assert actual["a"] == actual["twin"] != actual[""]
    assert [distance for _, distance in actual.values()] == [0, 0, 0]
    centroids = collect_rows(store.read(styles.STYLE_CENTRES), "term", "weight")
    assert dict(centroids) == pytest.approx({"x": 0.6, "y": 0.8, "z": 1.0})


def test_clustering_raises_when_not_converged(spark, store, monkeypatch):
    monkeypatch.setattr(styles, "MAX_STEPS", 1)
    rows = [("a", "x", 1.0), ("b", "y", 1.0)]
    vectors = make_df(spark, "artist string, term string, weight double", rows)
    with pytest.raises(ConvergenceError):
        styles.cluster_artists(store, vectors, 1)


def test_finds_theme_of_rarest_words(spark, store):
    rng = random.Random(6)
    common_words = [number_to_word(n) for n in range(10_500)]
    texts = [" ".join(rng.sample(common_words, len(common_words))) for _ in range(6)]
    texts += [" ".join(rng.sample(WORDS["sea"], 12)) for _ in range(5)]
    lyrics = make_df(spark, "lyrics", [(str(n), text) for n, text in enumerate(texts)])
    links = make_links_df(spark, [["crowd"]] * 6 + [["sailor"]] * 5)
    themes.fit_themes(store, lyrics, links, store.empty(STOP_TERMS), k=3)
    mixture = (
        themes.read_mixtures_with_words(store).filter("artist = 'sailor'").collect()
    )
    dominant_theme = max(mixture, key=lambda row: row.share)
    assert dominant_theme.share > 0.9
    assert set(dominant_theme.words) <= set(WORDS["sea"])


def test_themes_recover_ground_truth_subjects(spark, store, planted):
    lyrics, artist_groups = planted
    themes.fit_themes(
        store, lyrics, make_links_df(spark, artist_groups), store.empty(STOP_TERMS), k=6
    )
    shares = defaultdict(Counter)
    for row in themes.read_mixtures_with_words(store).collect():
        shares[row.artist][set(row.words) <= set(WORDS[row.artist])] += row.share
    assert shares.keys() == set(SUBJECTS)
    assert all(
        mixture.total() == pytest.approx(1) and mixture[True] > 0.9
        for mixture in shares.values()
    )


def test_nearest_words_share_their_subject(spark, planted):
    vectors = embeddings.word_vectors(embeddings.compute_pmi_counts(planted[0]))
    nearest = embeddings.find_nearest_words(
        vectors.filter(vectors.word.isin(VOCABULARY)), k=3
    ).collect()
    assert Counter(row.word for row in nearest) == dict.fromkeys(VOCABULARY, 3)
    assert all(
        row.word[:-1] == row.neighbour[:-1] and row.word != row.neighbour
        for row in nearest
    )


def test_lsh_recall_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET_WORDS", 40)
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(30, embeddings.DIMENSIONS)), 20, axis=0)
    points += 0.5 * rng.normal(size=points.shape)
    rows = [(str(n), point.tolist()) for n, point in enumerate(points)]
    actual = embeddings.find_nearest_words(
        make_df(spark, embeddings.WORD_VECTORS.schema, rows)
    ).collect()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    top5_cutoffs = np.sort(cosines, axis=1)[:, -6]
    expected = [cosines[int(row.word), int(row.neighbour)] for row in actual]
    assert [row.cosine for row in actual] == pytest.approx(expected)
    assert sum(
        row.cosine >= top5_cutoffs[int(row.word)] - 1e-9 for row in actual
    ) > 0.9 * 5 * len(points)


@pytest.mark.parametrize(
    ("words", "axes", "exact"), [(3000, 9, False), (700, 32, False), (300, 32, True)]
)
def test_recall_on_unclustered_vectors_with_many_buckets(
    spark, monkeypatch, words, axes, exact
):
    monkeypatch.setattr(embeddings, "BUCKET_WORDS", 20)
    monkeypatch.delattr(neighbours, "in_runs" if exact else "in_tile_pairs")
    points = np.zeros((words, embeddings.DIMENSIONS))
    points[:, :axes] = np.random.default_rng(4).normal(size=(words, axes))
    rows = [(str(n), point.tolist()) for n, point in enumerate(points)]
    vectors = make_df(spark, embeddings.WORD_VECTORS.schema, rows)
    actual = embeddings.find_nearest_words(vectors, exact=exact).collect()
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    true_neighbours = np.argsort(points @ points.T, axis=1)[:, -6:-1]
    assert (
        len({(row.word, row.neighbour) for row in actual}) == len(actual) == 5 * words
    )
    recall = np.mean(
        [int(row.neighbour) in true_neighbours[int(row.word)] for row in actual]
    )
    assert recall == 1 if exact else recall > 0.93


@pytest.mark.parametrize("words", [0, 1, 3])
def test_nearest_words_handles_fewer_than_k_words_and_zero_vector(spark, words):
    rows = [(str(n), [float(n)] * embeddings.DIMENSIONS) for n in range(words)]
    nearest_df = embeddings.find_nearest_words(
        make_df(spark, embeddings.WORD_VECTORS.schema, rows)
    )
    cosines = {
        (int(row.word), int(row.neighbour)): row.cosine for row in nearest_df.collect()
    }
    expected = {
        (a, b): float(a * b > 0) for a in range(words) for b in range(words) if a != b
    }
    assert cosines == pytest.approx(expected)
