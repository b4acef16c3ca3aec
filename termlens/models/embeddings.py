"""Word embeddings from co-occurrence counts, and nearest-neighbour search over them.

The vectors factorize the matrix of smoothed pointwise mutual information (PMI; Levy and Goldberg,
2014) by randomized subspace iteration (Halko et al., 2011). Unlike skip-gram training, this
needs only joins and aggregations, and no process ever holds the full vocabulary.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    transform,
    when,
    xxhash64,
)

from termlens.models.company import (
    Cooccurrences,
    count_cooccurrences,
    unpack_pair_blocks,
)
from termlens.operators import neighbours
from termlens.operators.joins import prepare_stored_lookup_table
from termlens.operators.numbering import decode_columns, encode_column
from termlens.sources.scratch import materialize, materialize_and_count, release
from termlens.sources.sizes import (
    estimate_costly_step_partitions,
    round_up_to_core_multiple,
)
from termlens.sources.store import Table

# At most 64, because a word's random initial vector is read from the bits of one hash.
DIMENSIONS = 32
# Rare pairs can have a high PMI by chance. A pair with this count gets half weight.
SHRINKAGE_COUNT = 3
POWER_ITERATIONS = 2
# The matrix is multiplied in shards of about this many pairs. Each receives its word vectors once.
SHARD_PAIRS = 2**22
# The neighbour search sorts the words by their random-hyperplane LSH code in each hash table, and
# compares each word with about this many words on either side.
BUCKET_WORDS = 1024
HASH_TABLES, PLANES = 8, 62
# Number of words per region in the two-hop neighbour search.
REGION_WORDS = 2**16
# Number of words sampled to estimate the recall of the search.
PROBE_WORDS = 2000
SEED = 1

PARTIAL_SUMS_SCHEMA = "id int, own bigint, vector array<double>"
PAIR_SCHEMA = "word int, neighbour int, cosine double"
WORD_VECTORS = Table("word_vectors", "word string, vector array<double>")


def compute_pmi_counts(lyrics: DataFrame) -> Cooccurrences:
    """Return the counts needed to compute the PMI of each co-occurring word pair."""
    return count_cooccurrences(lyrics)


def _weighted_sum(weight: Column) -> Column:
    return array(*(F.sum(weight * get("vector", axis)) for axis in range(DIMENSIONS)))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply each row's ``vector`` by a small matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        )

    return multiply("vector")


def _shard_pairs(cooccurrences: Cooccurrences) -> tuple[GroupedData, DataFrame, int]:
    """Return the pairs grouped by shard, the word ids in each ``shard``, and the partition count.

    Pairs are sharded by their rarer word, so only common words are replicated across many shards
    (Xie et al., 2014).
    """
    num_shards = max(math.ceil(cooccurrences.pairs / SHARD_PAIRS), 1)
    pair_blocks = cooccurrences.pieces.withColumn("home", col("part") % num_shards)
    ids = explode(array_union("rarer", "commoner")).alias("id")
    shard_words = materialize(
        pair_blocks.select(col("home").alias("shard"), ids).distinct()
    )
    num_partitions = round_up_to_core_multiple(pair_blocks, num_shards)
    return (
        pair_blocks.repartition(num_partitions, "home").groupBy("home"),
        shard_words,
        num_partitions,
    )


def _power_iteration(cooccurrences: Cooccurrences) -> DataFrame:
    """Start from a random ``vector`` per word ``id`` and repeatedly multiply by the PMI matrix."""
    (shards, shard_words, num_partitions), total_count = (
        _shard_pairs(cooccurrences),
        cooccurrences.whole,
    )

    def multiply_shard(pair_blocks: pa.Table, words: pa.Table) -> pa.Table:
        *sides, counts = unpack_pair_blocks(pair_blocks)
        a, b = (
            pc.index_in(side, words["id"]).to_numpy().astype(np.intp) for side in sides
        )
        marginals = words["own"].to_numpy().astype(float)
        pmi = np.log1p(counts / (marginals[a] * marginals[b]) * total_count)
        pmi = pmi * counts / (counts + SHRINKAGE_COUNT)
        if "signs" in words.column_names:
            matrix = (
                words["signs"].to_numpy()[:, None] >> np.arange(DIMENSIONS) & 1
            ) - 0.5
        else:
            matrix = _to_numpy_matrix(words["vector"])
        sums = [
            np.bincount(a, pmi * column[b], len(marginals))
            + np.bincount(b, pmi * column[a], len(marginals))
            for column in map(np.ascontiguousarray, matrix.T)
        ]
        return words.select(["id", "own"]).append_column(
            "vector", _to_list_array(np.array(sums).T)
        )

    def run_iteration(words: DataFrame) -> DataFrame:
        shard_vectors = (
            words.join(shard_words, "id")
            .repartition(num_partitions, "shard")
            .groupBy("shard")
        )
        partial_sums = shards.cogroup(shard_vectors).applyInArrow(
            multiply_shard, PARTIAL_SUMS_SCHEMA
        )
        marginal = F.max("own").alias("own")
        vector = _weighted_sum(lit(1)).alias("vector")
        return partial_sums.groupBy("id").agg(marginal, vector)

    # In a single query, the iterations reuse the pair shuffle and join the sums without a reshuffle.
    vectors = run_iteration(
        cooccurrences.words.select("id", "own", xxhash64("word").alias("signs"))
    )
    for _ in range(POWER_ITERATIONS):
        vectors = run_iteration(vectors)
    vectors = materialize(vectors)
    release(shard_words)
    return vectors


def word_vectors(cooccurrences: Cooccurrences) -> DataFrame:
    """Compute an embedding ``vector`` for each word that co-occurs with another."""
    vectors = _power_iteration(cooccurrences)

    # Each iteration scaled every axis by its eigenvalue. Rescale to the eigenvalue's square root.
    entries = vectors.select("vector", posexplode("vector").alias("axis", "value"))
    gram = np.zeros((DIMENSIONS, DIMENSIONS))
    for axis, sums in (
        entries.groupBy("axis").agg(_weighted_sum(col("value"))).collect()
    ):
        gram[axis] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-13
    scales = np.zeros(DIMENSIONS)
    scales[is_nonzero] = eigenvalues[is_nonzero] ** (
        0.25 / (POWER_ITERATIONS + 1) - 0.5
    )
    with_words = vectors.join(
        prepare_stored_lookup_table(cooccurrences.words.select("id", "word")), "id"
    )
    return with_words.select(
        "word", _multiply_by_matrix(eigenvectors * scales).alias("vector")
    )


def _to_numpy_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, DIMENSIONS)


def _dot(left: str, right: str) -> Column:
    return sum(get(left, axis) * get(right, axis) for axis in range(DIMENSIONS))


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale the vectors to unit length. Zero vectors are unchanged."""
    norm = greatest(sqrt(_dot("vector", "vector")), lit(1e-300))
    scaled = transform("vector", lambda value: value / col("length"))
    return (
        vectors.withColumn("length", norm).withColumn("vector", scaled).drop("length")
    )


def _search(bucketed: DataFrame, k: int) -> DataFrame:
    """Find each word's ``k`` nearest neighbours in each of its buckets."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        matrix = _to_numpy_matrix(bucket["vector"])
        return neighbours.top_k_pairs_within(
            bucket.select(["word"]), matrix @ matrix.T.copy(), k
        )

    return bucketed.groupBy("bucket").applyInArrow(search_bucket, PAIR_SCHEMA)


def _compute_lsh_codes(unit_vectors: DataFrame, tables: int, seed: int) -> DataFrame:
    """Compute each word's random-hyperplane LSH ``code`` for each hash ``table``."""
    planes = np.random.default_rng(seed).normal(size=(DIMENSIONS, tables * PLANES))

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        packed = (_to_numpy_matrix(vectors) @ planes > 0).reshape(-1, PLANES) @ (
            1 << np.arange(PLANES)
        )
        return _to_list_array(packed.reshape(-1, tables))

    return unit_vectors.select(
        "word", posexplode(hash_vectors("vector")).alias("table", "code")
    )


def _lsh_search(
    unit_vectors: DataFrame, num_words: int, k: int, seed: int
) -> DataFrame:
    """Search buckets of words with similar LSH codes, once per hash table."""
    lsh_codes = _compute_lsh_codes(unit_vectors, HASH_TABLES, seed)
    return _search(
        neighbours.in_runs(
            unit_vectors, lsh_codes, "word", num_words, 2 * BUCKET_WORDS
        ),
        k,
    )


def _refine_region_neighbours(region: pa.Table, k: int) -> pa.Table:
    """Return the new two-hop pairs, found via the region's own words, that could enter a top k."""
    words = region["word"].combine_chunks()
    neighbour_lists = region["listed"].combine_chunks()
    num_words = len(words)
    row_idx = neighbour_lists.value_parent_indices().to_numpy()
    adjacency = np.full((num_words, k), -1)
    col_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
    adjacency[row_idx, col_idx] = pc.index_in(
        neighbour_lists.flatten(), words
    ).fill_null(-1)
    matrix = _to_numpy_matrix(region["vector"])
    thresholds = region["bar"].to_numpy()
    owned_idx = np.flatnonzero(region["is_own"])
    candidates = []
    for first_hop in adjacency[owned_idx].T:
        source = owned_idx[first_hop >= 0]
        first_hop = first_hop[first_hop >= 0]
        for a, second_hops in (
            (source, adjacency[first_hop]),
            (first_hop, adjacency[source]),
        ):
            for b in second_hops.T:
                is_new = (b >= 0) & (a != b) & (adjacency[a] != b[:, None]).all(axis=1)
                left, right = a[is_new], b[is_new]
                cosines = np.einsum("ij,ij->i", matrix[left], matrix[right])
                pairs = {"word": words.take(left), "neighbour": words.take(right)}
                candidates.append(
                    pa.table(pairs | {"cosine": cosines}).filter(
                        cosines >= thresholds[left]
                    )
                )
    return pa.concat_tables(candidates).combine_chunks()


def _find_two_hop_neighbours(
    nearest: DataFrame, unit_vectors: DataFrame, num_words: int, k: int
) -> DataFrame:
    """Pair each word with the neighbours of its forward and reverse neighbours.

    Similar words are grouped into regions. Each region receives one copy of every vector within
    two hops of its words, and returns only the pairs that could enter a top-k list.
    """
    lsh_codes = _compute_lsh_codes(unit_vectors, 1, SEED)
    assignments = materialize(
        neighbours.assign_buckets(lsh_codes, "word", num_words, REGION_WORDS)
    )
    reachable = assignments
    edges = nearest.select("word", "neighbour")
    for _ in range(2):
        reachable = assignments.union(
            reachable.join(edges, "word").select("neighbour", "bucket")
        ).distinct()
    threshold = when(
        count("*") == k, F.min("cosine") - neighbours.TIE_TOLERANCE
    ).otherwise(-math.inf)
    neighbour_lists = nearest.groupBy("word").agg(collect_list("neighbour"), threshold)
    region_rows = (
        unit_vectors.join(neighbour_lists.toDF("word", "listed", "bar"), "word")
        .join(assignments.toDF("word", "home"), "word")
        .join(reachable, "word")
        .withColumn("is_own", col("home") == col("bucket"))
        .drop("home")
    )
    regions = region_rows.repartition(
        estimate_costly_step_partitions(region_rows), "bucket"
    ).groupBy("bucket")
    return regions.applyInArrow(
        lambda region: _refine_region_neighbours(region, k), PAIR_SCHEMA
    )


def _build_recall_probes(unit_vectors: DataFrame, k: int) -> neighbours.RecallProbes:
    """Sample the words with the smallest hash (``lot``) and find their exact neighbours blockwise."""
    sample = unit_vectors.orderBy("lot", "word").limit(PROBE_WORDS).toArrow()
    probe_words = sample.select(["word"])
    probe_vectors = _to_numpy_matrix(sample["vector"])

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 2 * BUCKET_WORDS):
                block = batch.slice(offset, 2 * BUCKET_WORDS)
                cosines = probe_vectors @ _to_numpy_matrix(block["vector"]).T
                limit = min(k + 1, block.num_rows)
                yield from neighbours.top_k_pairs(
                    probe_words, block["word"], cosines, limit
                ).to_batches()

    pairs = unit_vectors.mapInArrow(search_batches, PAIR_SCHEMA).filter(
        "word != neighbour"
    )
    return neighbours.RecallProbes(
        neighbours.top_k_neighbours(pairs, "word", k), "word"
    )


def find_nearest_words(
    vectors: DataFrame,
    k: int = 5,
    *,
    exact: bool = False,
    recall: float = neighbours.TARGET_RECALL,
) -> DataFrame:
    """Find each word's ``k`` nearest neighbours, with their exact ``cosine`` similarity.

    By default the search is approximate at any input size: LSH and two-hop searches alternate
    until the recall on the probe words reaches ``recall``. Only ``exact`` compares all pairs,
    which is quadratic but split into tasks of bounded size.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall must lie between 0 and 1")
    with_sample_key = vectors.select(
        "word", "vector", xxhash64("word", lit(SEED)).alias("lot")
    )
    encoded, dictionary = encode_column(with_sample_key, "word")
    with_sample_key, num_words = materialize_and_count(_normalize_vectors(encoded))
    unit_vectors = with_sample_key.drop("lot")
    if exact:
        tiled = neighbours.in_tile_pairs(
            unit_vectors, "word", num_words, 2 * BUCKET_WORDS
        )
        return decode_columns(
            neighbours.top_k_neighbours(_search(tiled, k), "word", k),
            dictionary,
            "word",
            "neighbour",
        )
    probes = _build_recall_probes(with_sample_key, k)
    iteration = 0
    nearest = materialize(
        neighbours.top_k_neighbours(
            _lsh_search(unit_vectors, num_words, k, SEED), "word", k
        )
    )
    while probes.recall(nearest) < recall:
        iteration += 1
        if iteration % 2:
            candidates = _lsh_search(unit_vectors, num_words, k, SEED + iteration)
        else:
            candidates = _find_two_hop_neighbours(nearest, unit_vectors, num_words, k)
        nearest = neighbours.merge_neighbours(nearest, candidates, "word", k)
    return decode_columns(nearest, dictionary, "word", "neighbour")
