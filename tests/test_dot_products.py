"""Cosine similarity of selected artist pairs: correctness against NumPy and shuffle volume."""

from itertools import combinations

import numpy as np
import pytest

from termlens.operators import dot_products, similarity
from termlens.sources.scratch import materialize
from tests.support import make_df, measure_shuffle_rows


def _vectors(spark, matrix):
    rows = [
        (f"{a:03}", str(word), float(matrix[a, word]))
        for a, word in np.argwhere(matrix)
    ]
    return materialize(
        make_df(spark, "artist string, term string, weight double", rows)
    )


def _make_all_pairs(spark, matrix):
    names = (f"{a:03}" for a in range(len(matrix)))
    return make_df(
        spark, "artist_a string, artist_b string", list(combinations(names, 2))
    )


def test_dot_products_are_exact_across_shards_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(dot_products, "SHARD_ENTRIES", 400)
    monkeypatch.setattr(dot_products, "PIECE_ENTRIES", 3)
    rng = np.random.default_rng(8)
    matrix = rng.random((30, 40)) * (rng.random((30, 40)) < 0.2)
    matrix[0] = 1
    actual = similarity._cosines(
        _make_all_pairs(spark, matrix), _vectors(spark, matrix)
    ).collect()
    products = matrix @ matrix.T
    overlap = np.sign(matrix) @ np.sign(matrix).T
    pairs = [(int(row.artist_a), int(row.artist_b)) for row in actual]
    assert sorted(pairs) == [
        pair for pair in combinations(range(30), 2) if overlap[pair]
    ]
    assert [row.shared_words for row in actual] == [overlap[pair] for pair in pairs]
    assert [row.cosine for row in actual] == pytest.approx(
        [products[pair] for pair in pairs]
    )


@pytest.mark.usefixtures("as_if_large")
def test_neighbour_search_avoids_shuffling_one_row_per_pair_and_word(spark, tmp_path):
    matrix = 1 + np.random.default_rng(9).random((100, 200))
    vectors = _vectors(spark, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    def run_search():
        assert similarity.find_candidate_neighbours(vectors, 20).count() == 100 * 99

    assert measure_shuffle_rows(spark, tmp_path / "log", run_search) < 25 * matrix.size
