"""Exact Hamming k-NN search using incremental multi-index hashing (Norouzi et al., 2012).

Codes are indexed by each of their ``m`` segments. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment. A query therefore probes every
segment at radius 0, 1, 2 and so on, stopping once its k-th verified distance is below that bound.
Each radius takes one equi-join between the pending queries' probes and the index.
"""

import math
from functools import reduce
from itertools import count, pairwise
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    call_function,
    col,
    count_if,
    explode,
    get,
    inline,
    isnan,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from termlens.operators.groups import top_rows
from termlens.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)
from termlens.sources.sizes import estimate_costly_step_partitions

WORD_BITS = 64
# Probes must be shuffled, while verifying a candidate only costs a popcount. Segment widths are
# therefore chosen so each probe matches about this many codes, within the limits below.
CODES_PER_SLOT = 8
NARROWEST_SEGMENT, WIDEST_SEGMENT = 4, 32


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int

    def of(self, code: str) -> Column:
        shifted = shiftrightunsigned(get(code, self.word), self.shift)
        return shifted.bitwiseAND((1 << self.width) - 1)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def sign_code(vector: str, bits: int) -> Column:
    """Binarise a vector into 64-bit words, setting bit i when element i is positive.

    Null, NaN and missing elements map to 0. A null or empty vector returns null.
    """

    def to_sign_bit(value: Column, position: Column) -> Column:
        return when((value > 0) & ~isnan(value), _bit_mask(position)).otherwise(0)

    words = (
        aggregate(
            transform(
                F.slice(vector, offset + 1, min(WORD_BITS, bits - offset)), to_sign_bit
            ),
            lit(0).cast("bigint"),
            lambda acc, bit: acc.bitwiseOR(bit),
        )
        for offset in range(0, bits, WORD_BITS)
    )
    return when(size(vector) > 0, array(*words))


def _plan_segments(bits: int, n_codes: int) -> list[_Segment]:
    n_slots = max(n_codes / CODES_PER_SLOT, 2**NARROWEST_SEGMENT)
    target_width = min(math.log2(n_slots), WIDEST_SEGMENT)
    segments = []
    for word, offset in enumerate(range(0, bits, WORD_BITS)):
        word_width = min(WORD_BITS, bits - offset)
        n_segments = max(
            round(word_width / target_width), math.ceil(word_width / WIDEST_SEGMENT)
        )
        boundaries = [word_width * i // n_segments for i in range(n_segments + 1)]
        segments += [
            _Segment(word, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def _explode_slots(code: str, segments: list[_Segment]) -> Column:
    """Explode a code into one row per ``segment``, with its ``width`` and index ``slot``."""
    entries = (
        struct(
            lit(segment_id).alias("segment"),
            lit(segment.width).alias("width"),
            segment.of(code).bitwiseOR(segment_id << WIDEST_SEGMENT).alias("slot"),
        )
        for segment_id, segment in enumerate(segments)
    )
    return inline(array(*entries))


def _generate_probes(
    queries: DataFrame, segments: list[_Segment], radius: int
) -> DataFrame:
    """Generate probes exactly ``radius`` bits from each query's slots, pruned by its ``bound``.

    ``turn`` is the probe order, and a lower bound on the distance of any code first matched there.
    """
    probes = (
        queries.select("query", "bound", _explode_slots("query", segments))
        .withColumns(
            {"turn": col("segment") + radius * len(segments), "flipped": lit(-1)}
        )
        .filter((col("turn") <= col("bound")) & (col("width") >= radius))
        .repartition(estimate_costly_step_partitions(queries))
    )
    for remaining_flips in range(radius, 0, -1):
        positions = sequence(col("flipped") + 1, col("width") - remaining_flips)
        probes = probes.withColumn("flipped", explode(positions))
        probes = probes.withColumn(
            "slot", col("slot").bitwiseXOR(_bit_mask(col("flipped")))
        )
    return probes.select("query", "bound", "turn", "slot")


def _verify_candidates(
    probes: DataFrame, index: DataFrame, segments: list[_Segment]
) -> DataFrame:
    """Return newly matched candidates whose exact Hamming ``distance`` is within the bound."""
    words = range(segments[-1].word + 1)
    word_distances = (
        bit_count(get("query", w).bitwiseXOR(get("code", w))) for w in words
    )
    match_turns = (
        bit_count(segment.of("query").bitwiseXOR(segment.of("code"))) * len(segments)
        + segment_id
        for segment_id, segment in enumerate(segments)
    )
    # Force a sort-merge join: the planner cannot see the probe fan-out and would broadcast them.
    return (
        probes.join(index.hint("merge"), "slot")
        .withColumn("distance", reduce(add, word_distances))
        .filter(col("distance") <= col("bound"))
        .filter(array_min(array(*match_turns)) == col("turn"))
        .select("query", "id", "distance")
    )


def find_nearest_codes(
    df: DataFrame,
    queries: DataFrame,
    bits: int,
    k: int = 10,
    *,
    key: str = "vec_id",
    code: str = "code",
) -> DataFrame:
    """Return each query's exact ``k`` nearest rows as ``query_id, rnk, neighbour_id, distance``.

    ``code`` holds ``bits`` bits in an array of 64-bit words. Ties are broken by ascending key, and
    a query present in ``df`` matches itself. Both inputs are deduplicated, and rows with a null
    key or code are dropped. If fewer than ``k`` rows remain, fewer neighbours are returned, and
    empty input returns no rows. Other columns are ignored.
    """
    if k < 1 or bits < 1:
        raise ValueError("k and bits must be positive")
    valid_queries = materialize(
        queries.select(key, code).toDF("query_id", "query").dropna().distinct()
    )
    corpus = df.select(key, code).toDF("id", "code").dropna().distinct()
    # Among rows sharing a code, only the k smallest ids can appear in any result.
    corpus, corpus_size = materialize_and_count(
        top_rows(corpus, ["code"], ["id"], k).drop("rnk")
    )
    segments = _plan_segments(bits, corpus_size)
    k = max(min(k, corpus_size), 1)
    index = corpus.select("id", "code", _explode_slots("code", segments))

    # Seed each query with an out-of-range sentinel that sets its bound until k matches evict it.
    sentinel_cols = dict.fromkeys(["distance", "bound"], lit(bits + 1))
    null_id = lit(None).cast(corpus.schema["id"].dataType)
    pending = (
        valid_queries.select("query")
        .distinct()
        .withColumns({"id": null_id, "rnk": lit(1)})
    )
    pending = pending.withColumns(sentinel_cols).filter(lit(corpus_size > 0))
    completed = []
    for radius in count():
        probes = _generate_probes(pending.filter(col("rnk") == 1), segments, radius)
        candidates = pending.select("query", "id", "distance").union(
            _verify_candidates(probes, index, segments)
        )
        top_k = top_rows(candidates, ["query"], ["distance", "id"], k)
        top_k = top_k.withColumn(
            "bound", F.max("distance").over(Window.partitionBy("query"))
        )
        is_complete = col("bound") < len(segments) * (radius + 1)
        top_k, metrics = materialize_and_measure(
            top_k, unsettled=count_if(~is_complete)
        )
        completed.append(top_k.filter(is_complete))
        pending = top_k.filter(~is_complete)
        if not metrics["unsettled"]:
            break
    release(corpus)
    results = valid_queries.join(reduce(DataFrame.union, completed), "query")
    return results.select(
        "query_id", "rnk", col("id").alias("neighbour_id"), "distance"
    )
