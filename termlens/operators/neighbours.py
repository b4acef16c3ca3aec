"""Shared utilities for nearest neighbour search: bucketing and recall estimation.

Search results have a key column, a ``neighbour`` and the exact ``cosine`` similarity of the pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from termlens.operators.groups import number_rows, top_rows
from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.sizes import (
    estimate_costly_step_partitions,
    get_shuffle_partitions,
)

# A search continues until it reaches this recall on its probe keys.
TARGET_RECALL = 0.95
# Cosine similarities within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-9


class RecallProbes:
    """Ground-truth neighbours for a bounded sample of keys, held out from the search."""

    def __init__(self, ground_truth: DataFrame, key: str) -> None:
        agg_exprs = (F.min("cosine") - TIE_TOLERANCE).alias("bar"), count("*").alias(
            "due"
        )
        thresholds = ground_truth.groupBy(key).agg(*agg_exprs)
        self._bars, metrics = materialize_and_measure(thresholds, due=F.sum("due"))
        self._key, self._due = key, metrics["due"]

    def recall(self, nearest: DataFrame) -> float:
        """Return the fraction of true neighbours found, counting equally close ones as matches."""
        if not self._due:
            return 1.0
        joined = nearest.join(broadcast(self._bars), self._key)
        return joined.filter(col("cosine") >= col("bar")).count() / self._due


def top_k_neighbours(pairs: DataFrame, key: str, k: int) -> DataFrame:
    """Return each key's ``k`` nearest distinct neighbours, ranked from 1 in ``rnk``."""
    distinct = pairs.groupBy(key, "neighbour").agg(F.max("cosine").alias("cosine"))
    nearest = top_rows(distinct, [key], [desc("cosine"), "neighbour"], k)
    return nearest.select(key, "rnk", "neighbour", "cosine")


def merge_neighbours(
    nearest: DataFrame, new_pairs: DataFrame, key: str, k: int
) -> DataFrame:
    """Materialize the top ``k`` of the existing and new neighbours, then release ``nearest``."""
    merged = materialize(
        top_k_neighbours(nearest.select(*new_pairs.columns).union(new_pairs), key, k)
    )
    release(nearest)
    return merged


def assign_buckets(codes: DataFrame, key: str, num_keys: int, size: int) -> DataFrame:
    """Assign each key to one ``bucket`` per ``table``, grouping keys with a similar ``code``.

    Buckets are evenly sized ranges of the sorted codes, so none exceeds ``size`` even under skew.
    """
    buckets_per_table = math.ceil(num_keys / size)
    bucket_index = floor((col("place") - 1) * buckets_per_table / num_keys)
    numbered = number_rows(materialize(codes), ["table"], ["code", key])
    return numbered.select(
        key, (col("table") * buckets_per_table + bucket_index).alias("bucket")
    )


def in_runs(
    vectors: DataFrame, codes: DataFrame, key: str, num_keys: int, size: int
) -> DataFrame:
    """Join vectors to their buckets from ``assign_buckets`` and repartition by ``bucket``."""
    bucketed = assign_buckets(codes, key, num_keys, size).join(vectors, key)
    return bucketed.repartition(estimate_costly_step_partitions(bucketed), "bucket")


def in_tile_pairs(
    vectors: DataFrame, key: str, num_vectors: int, size: int
) -> DataFrame:
    """Hash vectors into tiles and build one ``bucket`` of about ``size`` rows per tile pair.

    Every pair of vectors shares at least one bucket.
    """
    num_tiles = max(math.ceil(2 * num_vectors / size), 1)
    tile = pmod(xxhash64(key), lit(num_tiles))
    replicated = vectors.withColumn(
        "facing", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    bucket = least(tile, "facing") * num_tiles + greatest(tile, "facing")
    bucketed = replicated.select(*vectors.columns, bucket.alias("bucket"))
    return bucketed.repartition(get_shuffle_partitions(bucketed), "bucket")


def top_k_pairs(
    keys: pa.Table, others: pa.ChunkedArray, cosines: np.ndarray, k: int
) -> pa.Table:
    """Return the key-neighbour pairs for the ``k`` largest values in each row of ``cosines``."""
    row_indices = np.repeat(np.arange(len(cosines)), k)
    col_indices = np.argpartition(cosines, -k, axis=1)[:, len(others) - k :].ravel()
    pairs = keys.take(row_indices).append_column("neighbour", others.take(col_indices))
    return pairs.append_column("cosine", pa.array(cosines[row_indices, col_indices]))


def top_k_pairs_within(keys: pa.Table, cosines: np.ndarray, k: int) -> pa.Table:
    """Apply ``top_k_pairs`` to the pairwise similarities of ``keys``, excluding self-pairs."""
    np.fill_diagonal(cosines, -np.inf)
    return top_k_pairs(keys, keys.column(0), cosines, min(k, keys.num_rows - 1))
