"""Approximate nearest-neighbour search over artists, guided by measured recall.

When a few rare words dominate each vector, matching on them finds nearly all neighbours. Otherwise,
the probes report low recall and the search expands. It first adds two-hop neighbours while that
improves recall. It then compares full vectors within buckets of artists who share weighted word
samples, using more hash tables each round. If that would cost half as much as an all-pairs
comparison, it falls back to all pairs. The recall target thus holds on any data; only cost varies.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    ln,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from termlens.operators import neighbours, similarity
from termlens.operators.joins import skew_join, prepare_lookup_table
from termlens.sources.scratch import materialize, materialize_and_count
from termlens.sources.sizes import estimate_costly_step_partitions

# With this many probes, measured recall is within about 0.02 of the true recall.
PROBE_ARTISTS = 400
# Two-hop expansion repeats while it recovers more than this fraction of the missing neighbours.
USEFUL_SHARE = 0.25
# Artists per bucket and words per block when comparing full vectors.
COMPARED_ARTISTS, COMPARED_WORDS = 512, 4096
# Maximum words in a vector packed into one row. Cosines for longer vectors are computed by a join.
PACKED_WORDS = 8192
# Number of sampled words in the signature used to bucket artists.
NUM_SAMPLED_WORDS = 6
SEED = 1

PAIR_SCHEMA = "artist string, neighbour string, cosine double"


def _brute_force_cosines(artists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute all positive cosines between a small set of artists and every other artist.

    Vectors are repartitioned by artist first, as shuffling per-pair partial sums would move far
    more rows.
    """
    query_vectors = prepare_lookup_table(vectors.join(artists, "artist", "left_semi"))
    candidates = vectors.withColumnsRenamed(
        {"artist": "neighbour", "weight": "other_weight"}
    )
    candidates = candidates.repartition(
        estimate_costly_step_partitions(vectors), "neighbour"
    )
    joined = candidates.join(query_vectors, "term").filter(
        col("artist") != col("neighbour")
    )
    cosine = F.sum(col("weight") * col("other_weight"))
    return joined.groupBy("artist", "neighbour").agg(cosine.alias("cosine"))


def _find_nearest_in_buckets(bucketed: DataFrame, k: int) -> DataFrame:
    """Find each artist's ``k`` nearest neighbours within each of their buckets."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        entries = bucket["entries"].combine_chunks()
        terms, weights = entries.flatten().flatten()
        row_ids = entries.value_parent_indices().to_numpy()
        term_ids = terms.dictionary_encode().indices
        is_shared = np.bincount(term_ids) > 1
        block_ids, col_ids = np.divmod(
            np.where(is_shared, is_shared.cumsum(), -1)[term_ids], COMPARED_WORDS
        )
        cosines = np.zeros((bucket.num_rows, bucket.num_rows))
        for block_id in range(block_ids.max() + 1):
            indices = np.flatnonzero(block_ids == block_id)
            dense = np.zeros((bucket.num_rows, col_ids[indices].max(initial=0) + 1))
            dense[row_ids[indices], col_ids[indices]] = weights.take(indices)
            cosines += dense @ dense.T
        return neighbours.top_k_pairs_within(bucket.select(["artist"]), cosines, k)

    return (
        bucketed.groupBy("bucket")
        .applyInArrow(search_bucket, PAIR_SCHEMA)
        .filter(col("cosine") > 0)
    )


def _sample_weighted_words(seed: Column) -> Column:
    """Sample words by squared weight, with a shared hash so similar artists get similar samples."""

    def build_sort_key(entry: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, entry["term"]), 12) + 1) / 2**52
        return struct(
            -ln(uniform) * F.pow(entry["weight"], -2), entry["term"].alias("term")
        )

    return F.slice(
        sort_array(transform("entries", build_sort_key)), 1, NUM_SAMPLED_WORDS
    )["term"]


class _PackedVectors:
    """Full-vector comparisons. ``size`` is the number of vectors packed into one row each."""

    def __init__(self, vectors: DataFrame, k: int) -> None:
        lengths = vectors.groupBy("artist").count()
        self._bulky = materialize(
            lengths.filter(col("count") > PACKED_WORDS).select("artist")
        )
        packable = skew_join(vectors, self._bulky, ["artist"], "left_anti")
        entries = collect_list(struct("term", "weight")).alias("entries")
        self._packed, self.size = materialize_and_count(
            packable.groupBy("artist").agg(entries)
        )
        self._vectors, self._k = vectors, k

    def in_drawn_buckets(self, seeds: range) -> DataFrame:
        replicated = self._packed.withColumn("table", explode(lit(list(seeds))))
        signatures = replicated.select(
            "artist", "table", _sample_weighted_words(col("table")).alias("code")
        )
        bucketed = neighbours.in_runs(
            self._packed, signatures, "artist", self.size, COMPARED_ARTISTS
        )
        return _find_nearest_in_buckets(bucketed, self._k)

    def with_all_others(self) -> DataFrame:
        tiled = neighbours.in_tile_pairs(
            self._packed, "artist", self.size, COMPARED_ARTISTS
        )
        oversized_pairs = materialize(_brute_force_cosines(self._bulky, self._vectors))
        reversed_pairs = oversized_pairs.select("neighbour", "artist", "cosine")
        return (
            _find_nearest_in_buckets(tiled, self._k)
            .union(oversized_pairs)
            .union(reversed_pairs)
        )


def _build_recall_probes(vectors: DataFrame, k: int) -> neighbours.RecallProbes:
    artists = vectors.select("artist").distinct()
    sampled = artists.orderBy(xxhash64("artist", lit(SEED)), "artist").limit(
        PROBE_ARTISTS
    )
    ground_truth = neighbours.top_k_neighbours(
        _brute_force_cosines(broadcast(sampled), vectors), "artist", k
    )
    return neighbours.RecallProbes(ground_truth, "artist")


def find_nearest_artists(
    vectors: DataFrame,
    k: int = 5,
    *,
    exact: bool = False,
    recall: float = neighbours.TARGET_RECALL,
) -> DataFrame:
    """Find up to ``k`` neighbours per artist by highest positive ``cosine``, given unit vectors.

    Cosines are always exact, and recall measured on the probes is at least ``recall``. With
    ``exact``, all true neighbours are found, at a quadratic cost spread over tasks of bounded size.
    """
    if exact:
        return neighbours.top_k_neighbours(
            _PackedVectors(vectors, k).with_all_others(), "artist", k
        )
    nearest = materialize(
        neighbours.top_k_neighbours(
            similarity.find_candidate_neighbours(vectors, k), "artist", k
        )
    )
    probes = _build_recall_probes(vectors, k)
    is_improving = True
    current_recall = probes.recall(nearest)
    while current_recall < recall and is_improving:
        two_hop = similarity.find_two_hop_neighbours(nearest, vectors)
        nearest = neighbours.merge_neighbours(nearest, two_hop, "artist", k)
        previous_recall = current_recall
        current_recall = probes.recall(nearest)
        is_improving = current_recall - previous_recall > USEFUL_SHARE * (
            1 - previous_recall
        )
    if current_recall >= recall:
        return nearest
    packed = _PackedVectors(vectors, k)
    seeds = range(1, 2)
    while seeds[-1] * COMPARED_ARTISTS < packed.size:
        nearest = neighbours.merge_neighbours(
            nearest, packed.in_drawn_buckets(seeds), "artist", k
        )
        if probes.recall(nearest) >= recall:
            return nearest
        seeds = range(seeds.stop, 2 * seeds.stop)
    return neighbours.top_k_neighbours(packed.with_all_others(), "artist", k)
