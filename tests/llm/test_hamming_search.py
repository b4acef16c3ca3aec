"""Tests for multi-index hashing against a brute-force Hamming search."""

import random

import pyarrow.parquet as pq

from termlens.llm import queries
from termlens.llm.hamming_search import find_nearest_codes, sign_code
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, collect_rows


def brute_force(rows, is_query, k):
    codes = {
        (vec_id, sum(1 << i for i, value in enumerate(vector) if (value or 0) > 0))
        for vec_id, vector in rows
        if vec_id is not None and vector
    }
    return sorted(
        (query_id, rank, vec_id, distance)
        for query_id, query_code in codes
        if is_query(query_id)
        for rank, (distance, vec_id) in enumerate(
            sorted(((query_code ^ code).bit_count(), vec_id) for vec_id, code in codes)[
                :k
            ],
            start=1,
        )
    )


def search(spark, rows, bits, k, query_filter):
    df = with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", rows)
    )
    codes = df.withColumn("code", sign_code("embedding", bits))
    return sorted(
        collect_rows(find_nearest_codes(codes, codes.filter(query_filter), bits, k))
    )


def test_two_word_codes_with_clusters_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    centroids = [[rng.gauss(0, 1) for _ in range(70)] for _ in range(40)]
    vectors = [
        [x + rng.gauss(0, 0.4) for x in rng.choice(centroids)] for _ in range(300)
    ]
    vectors += [centroids[0]] * 150 + [None, [], [1.0, None, float("nan")]]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, centroids[1])]
    expected = brute_force(rows, lambda vec_id: vec_id % 7 == 0 or vec_id > 449, 5)
    assert search(spark, rows, 70, 5, "vec_id % 7 = 0 OR vec_id > 449") == expected


def test_handles_fewer_than_k_rows(spark):
    rows = [(0, [1.0] * 3), (1, [-1.0] * 3)]
    assert search(spark, rows, 3, 5, "vec_id = 0") == [(0, 1, 0, 0), (0, 2, 1, 3)]
    assert search(spark, [], 3, 5, "true") == []


def test_nearest_embeddings_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pydict()
    rows = zip(table["vec_id"], table["embedding"], strict=True)
    expected = brute_force(rows, lambda vec_id: vec_id % 100 == 0, 10)
    assert (
        sorted(collect_rows(queries.nearest_embeddings(spark, medium_dir))) == expected
    )
