"""Word embeddings and nearest-neighbour search: correctness against NumPy and shuffle volume."""

from itertools import product

import numpy as np

from termlens.models import company, embeddings
from termlens.sources.scratch import materialize
from tests.support import measure_shuffle_bytes, make_df, measure_shuffle_rows

WORDS = ["".join(letters) for letters in product("abcdef", repeat=3)]


def _texts(num_texts):
    return np.random.default_rng(2).integers(len(WORDS), size=(num_texts, 50))


def _make_lyrics_df(spark, texts, *extra_lines):
    lines = [" ".join(WORDS[word_id] for word_id in text) for text in texts]
    return make_df(spark, "lyrics string", [(line,) for line in (*lines, *extra_lines)])


def test_word_pairs_are_not_shuffled_individually(spark, tmp_path):
    lyrics = _make_lyrics_df(spark, _texts(400))

    def run_training():
        assert len(
            embeddings.word_vectors(embeddings.compute_pmi_counts(lyrics)).collect()
        ) == len(WORDS)

    assert (
        measure_shuffle_rows(spark, tmp_path / "log", run_training)
        < len(WORDS) ** 2 / 4
    )


def test_vectors_match_dense_reference_across_chunks_and_shards(spark, monkeypatch):
    for name, value in {
        "CHUNK_TOKENS": 120,
        "PART_MEETINGS": 1000,
        "PIECE_PAIRS": 7,
    }.items():
        monkeypatch.setattr(company, name, value)
    monkeypatch.setattr(embeddings, "SHARD_PAIRS", 2500)
    texts = np.tile(_texts(60), (2, 1))
    lyrics = _make_lyrics_df(spark, texts, None, "", "42", "alone", "echo echo")
    actual = dict(
        embeddings.word_vectors(embeddings.compute_pmi_counts(lyrics)).collect()
    )

    cooc = np.zeros((len(WORDS), len(WORDS)))
    for offset in (1, 2, 3):
        np.add.at(cooc, (texts[:, :-offset], texts[:, offset:]), 1)
    cooc = (cooc + cooc.T) * (1 - np.eye(len(WORDS)))
    pmi = (
        np.log1p(cooc * cooc.sum() / np.outer(cooc.sum(0), cooc.sum(0)))
        * cooc
        / (cooc + 3)
    )
    hashes = (
        make_df(spark, "word string", list(zip(WORDS)))
        .selectExpr("xxhash64(word)")
        .collect()
    )
    projection = pmi @ pmi @ pmi @ ((np.array(hashes) >> np.arange(32) & 1) - 0.5)
    u, singular_values, _ = np.linalg.svd(projection, full_matrices=False)
    expected = u * singular_values ** (1 / 6)
    vectors = np.array([actual[word] for word in WORDS])
    assert sorted(actual) == WORDS
    assert np.allclose(vectors @ vectors.T, expected @ expected.T)


def test_texts_without_cooccurrences_produce_no_vectors(spark):
    assert embeddings.word_vectors(
        embeddings.compute_pmi_counts(_make_lyrics_df(spark, [], "la la"))
    ).isEmpty()


def test_two_hop_search_finds_top_k_and_shuffles_few_vectors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(embeddings, "REGION_WORDS", 300)
    size, k, rng = 600, 5, np.random.default_rng(6)
    points = rng.normal(size=(size, embeddings.DIMENSIONS))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    adjacency = [
        (a + 1 + rng.permutation(size - 1)[: k - a % 2]) % size for a in range(size)
    ]
    edges = [
        (a, int(b), float(cosines[a, b])) for a in range(size) for b in adjacency[a]
    ]
    edges_df = materialize(make_df(spark, embeddings.PAIR_SCHEMA, edges))
    unit_vectors = make_df(
        spark, "word int, vector array<double>", list(enumerate(points.tolist()))
    )
    reachable = [set(ids) for ids in adjacency]
    actual = [set(ids) for ids in adjacency]
    for a, b, _ in edges:
        reachable[a].update(set(adjacency[b]) - {a})
        reachable[b].update(set(adjacency[a]) - {b})

    def run_search():
        for row in embeddings._find_two_hop_neighbours(
            edges_df, unit_vectors, size, k
        ).collect():
            assert np.isclose(row.cosine, cosines[row.word, row.neighbour])
            actual[row.word].add(row.neighbour)

    def select_top_k(candidates):
        return [
            sorted(ids, key=cosines[a].item)[-k:] for a, ids in enumerate(candidates)
        ]

    assert (
        measure_shuffle_bytes(spark, tmp_path / "log", run_search) < 6 * points.nbytes
    )
    assert select_top_k(actual) == select_top_k(reachable)
