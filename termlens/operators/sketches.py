"""Approximate aggregates from fixed-size sketches, for queries that do not need full counts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from termlens.operators.credits import join_lyrics_to_artists
from termlens.operators.ranking import top_terms
from termlens.operators.terms import explode_terms
from termlens.sources.scratch import materialize_and_count

# HyperLogLog with 2**14 registers: the standard error is 0.8%, and negligible for small sets.
DISTINCT_PRECISION = 14
# A frequent-items sketch with 2**18 slots and a load factor of 0.75. Its error is at most
# 3.5 / 2**18 of all occurrences, which is less than one in 50,000.
FREQUENT_ITEMS_TRACKED = 3 * 2**16
# A count-min sketch that overestimates by more than one in 50,000 of all occurrences with a
# probability below (50,000 / 2**18)**3, or 0.7%.
COUNT_MIN_WIDTH = 2**18
COUNT_MIN_DEPTH = 3
# Maximum percentile rank error, as a fraction of the number of values.
PERCENTILE_ERROR = 1e-4
PERCENTILES = (10, 25, 50, 75, 90, 99)
# With few groups, sketches are merged in two stages so that no task receives one from every task.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_BUCKETS))


def _sample_terms_by_hash(occurrences: DataFrame, num_buckets: int) -> DataFrame:
    """Sample one term per ``n`` and non-empty hash bucket, and count its occurrences."""
    hashed = occurrences.withColumn("hash", xxhash64("term"))
    min_hashes = hashed.groupBy("n", pmod("hash", num_buckets)).agg(
        F.min("hash").alias("hash")
    )
    sampled = hashed.join(broadcast(min_hashes), ["n", "hash"], "left_semi")
    return sampled.groupBy("n", "term").agg(count("*").alias("estimate"))


def find_heavy_hitters(docs: DataFrame, ns: Sequence[int], k: int) -> DataFrame:
    """Return the approximate top ``k`` terms per ``n``, with an ``estimate`` of each total.

    The sketch only reports terms whose counts exceed its error bound. If fewer than ``k`` do, as in
    a tiny or uniformly distributed vocabulary, the rest are indistinguishable. The result is then
    padded with arbitrary terms, and only those are counted exactly.
    """
    max_items_tracked = lit(FREQUENT_ITEMS_TRACKED)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    heavy_hitters, row_count = materialize_and_count(
        explode_terms(docs, ns)
        .withColumn("lane", _merge_bucket())
        .groupBy("n", "lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("term"), max_items_tracked
            ).alias("sketch")
        )
        .groupBy("n")
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch")
        )
        .select("n", inline(top_k).alias("term", "estimate"))
    )
    if row_count == k * len(ns):
        return heavy_hitters
    fallback_terms = _sample_terms_by_hash(explode_terms(docs, ns), k).join(
        heavy_hitters, ["n", "term"], "left_anti"
    )
    return top_terms(heavy_hitters.union(fallback_terms), ["n"], "estimate", k).drop(
        "rnk"
    )


def estimate_vocabulary_sizes(
    lyrics: DataFrame, links: DataFrame, ns: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` of each artist's distinct term count. Only sketches are shuffled."""
    estimate = hll_sketch_estimate(hll_sketch_agg("term", DISTINCT_PRECISION))
    terms = explode_terms(join_lyrics_to_artists(lyrics, links), ns, ["artist"])
    return terms.groupBy("artist", "n").agg(estimate.alias("estimate"))


def month_summaries(dated_docs: DataFrame, ns: Sequence[int]) -> DataFrame:
    """Compute exact ``occurrences`` and a distinct-term ``sketch`` per ``month_start`` and ``n``."""
    return (
        explode_terms(
            dated_docs.filter(col("month_start").isNotNull()), ns, ["month_start"]
        )
        .withColumn("lane", _merge_bucket())
        .groupBy("month_start", "n", "lane")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg("term", DISTINCT_PRECISION).alias("sketch"),
        )
        .groupBy("month_start", "n")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_vocabulary_growth(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct term counts."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("n").orderBy("month_start")
    )
    return summaries.select(
        "month_start",
        "n",
        "occurrences",
        hll_sketch_estimate("sketch").alias("month_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("terms_so_far"),
    )


def _cells() -> list[Column]:
    """Return a term's cell index in each row of the count-min sketch."""
    hashes = (xxhash64(lit(row), "term") for row in range(COUNT_MIN_DEPTH))
    slots = (pmod(term_hash, COUNT_MIN_WIDTH) for term_hash in hashes)
    return [
        (row * COUNT_MIN_WIDTH + slot).cast("int") for row, slot in enumerate(slots)
    ]


def build_count_min_sketch(docs: DataFrame, ns: Sequence[int]) -> DataFrame:
    """Build a count-min sketch per ``n``, as ``cell`` and ``hits`` rows for non-zero counters."""
    cells = explode_terms(docs, ns).select("n", explode(array(*_cells())).alias("cell"))
    return cells.groupBy("n", "cell").agg(count("*").alias("hits"))


def estimate_totals(terms: DataFrame, sketch: DataFrame) -> DataFrame:
    """Add an ``estimate`` of the total for each ``n`` and ``term``. It never underestimates.

    The sketch is broadcast: it has at most width times depth rows per ``n``, for any input size.
    """
    counter_cols = [f"hits_{row}" for row in range(COUNT_MIN_DEPTH)]
    joined = terms
    for counter_col, cell in zip(counter_cols, _cells(), strict=True):
        joined = joined.withColumn("cell", cell).join(
            broadcast(sketch), ["n", "cell"], "left"
        )
        joined = joined.withColumn(counter_col, coalesce("hits", lit(0))).drop("hits")
    return joined.select(*terms.columns, least(*counter_cols).alias("estimate"))


def score_percentiles(
    scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles and an exact count of the positive scores per ``n``."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = percentile_approx("score", fractions, math.ceil(1 / PERCENTILE_ERROR))
    return (
        scores.filter(col("score") > 0)
        .groupBy("n")
        .agg(count("*").alias("score_count"), quantiles.alias("score"))
        .withColumn("pct", lit(list(percentiles)))
        .select("n", "score_count", inline(arrays_zip("pct", "score")))
        .select("n", "pct", "score_count", "score")
    )
