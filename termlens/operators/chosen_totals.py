"""Exact corpus totals for selected terms, without shuffling the counts of all other terms.

Nearly every long n-gram occurs once, so a table of all their totals is several times as large as
the texts. Tokenizing the texts again is cheaper than shuffling that table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, pmod, when, xxhash64

from termlens.operators.counts import corpus_counts
from termlens.operators.joins import prepare_stored_lookup_table
from termlens.operators.ranking import build_stop_list
from termlens.operators.scoring import TERM_KEY
from termlens.operators.sieves import KeyFilter
from termlens.operators.terms import explode_terms
from termlens.settings import Settings
from termlens.sources.scratch import materialize
from termlens.sources.sizes import is_small

# Number of hash buckets per n-gram size.
CELLS = 2**18
# The first pass counts the terms in this many of the highest-count buckets per stop list entry.
CELLS_PER_PLACE = 20


def compute_totals_for_terms(
    docs: DataFrame, stored: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the ``total`` of each ``n`` and ``term`` in ``stored``, plus a few false positives."""
    return materialize(
        corpus_counts(docs, settings.ns, among=KeyFilter(stored, TERM_KEY).passed)
    )


def _value_for_ngram_size(values: dict[int, int]) -> Column:
    return coalesce(*(when(col("n") == n, value) for n, value in values.items()))


def compute_stop_candidate_totals(docs: DataFrame, settings: Settings) -> DataFrame:
    """Compute totals for a superset of the stop terms and all terms tied with them.

    A hash bucket's count is an upper bound on the total of each term in it. Once ``stop_k`` terms
    are known to reach some total, buckets with a lower count can be pruned.
    """
    if is_small(docs) or not settings.stop_k:
        return materialize(corpus_counts(docs, settings.ns))
    bucket = pmod(xxhash64("term"), CELLS) + col("n").cast("bigint") * CELLS
    bucket_counts = (
        explode_terms(docs, settings.ns).groupBy(bucket.alias("cell")).count()
    )
    bucket_counts = materialize(
        bucket_counts.withColumn("n", floor(col("cell") / CELLS))
    )

    def count_candidates(thresholds: dict[int, int]) -> DataFrame:
        heavy_buckets = prepare_stored_lookup_table(
            bucket_counts.filter(
                col("count") >= _value_for_ngram_size(thresholds)
            ).select("cell")
        )

        def filter_to_heavy_buckets(occurrences: DataFrame) -> DataFrame:
            return occurrences.join(heavy_buckets, bucket == col("cell"), "left_semi")

        return materialize(
            corpus_counts(docs, settings.ns, among=filter_to_heavy_buckets)
        )

    def estimate_threshold(n: int) -> int:
        sorted_buckets = bucket_counts.filter(col("n") == n).orderBy(desc("count"))
        return (
            sorted_buckets.limit(CELLS_PER_PLACE * settings.stop_k)
            .agg(F.min("count"))
            .first()[0]
            or 1
        )

    initial_thresholds = {n: estimate_threshold(n) for n in settings.ns}
    totals = count_candidates(initial_thresholds)
    kth_totals = (
        build_stop_list(totals, settings)
        .filter(col("rnk") == settings.stop_k)
        .select("n", "total")
    )
    cutoffs = dict.fromkeys(settings.ns, 1) | dict(kth_totals.collect())
    return (
        totals
        if all(cutoffs[n] >= initial_thresholds[n] for n in settings.ns)
        else count_candidates(cutoffs)
    )
