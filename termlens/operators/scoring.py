"""Counts joined with corpus totals, and the share scores that follow."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from termlens.functions.scores import share_score
from termlens.operators.joins import (
    broadcast_subset_filter,
    is_broadcast_enabled,
    prepare_stored_lookup_table,
)
from termlens.operators.packed_totals import estimate_packed_bytes, with_packed_totals
from termlens.operators.sieves import KeyFilter, needs_key_filter
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize

# The term comes first because a sort compares only the first column quickly.
TERM_KEY = ["term", "n"]


def filter_frequent_terms(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """The totals that reach ``settings.min_total``: a small part of any real vocabulary."""
    return totals.filter(col("total") >= settings.min_total)


def with_totals(
    counts: DataFrame, totals: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Add each term's corpus ``total`` from a stored table. Terms without one drop out.

    If the totals are too many to broadcast, counts that are ``stored`` too are read twice, so that
    the uses of the most frequent terms are not shuffled.
    """

    def joined(rows: DataFrame, known: DataFrame) -> DataFrame:
        return rows.join(known, TERM_KEY).select(*counts.columns, "total")

    if not (stored and needs_key_filter(totals)):
        return joined(counts, prepare_stored_lookup_table(totals))
    is_high = broadcast_subset_filter(totals, "total")
    high = broadcast(totals.filter(is_high))
    low = prepare_stored_lookup_table(totals.filter(~is_high))
    return joined(counts, high).union(
        joined(counts.join(high, TERM_KEY, "left_anti"), low)
    )


def with_totals_and_scores(
    counts: DataFrame, totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each term's corpus ``total`` and the ``score`` of the row's share of it."""
    score = share_score(col("cnt"), col("total"), settings)
    return with_totals(counts, totals).withColumn("score", score)


def with_scores(
    counts: DataFrame,
    totals: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    stored: bool = False,
    rearrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add ``score`` alone. Rare terms score 0 anyway, so their totals are not joined.

    If the other totals are too many to broadcast as rows, they are packed. If they are still too
    many, the highest are broadcast, and only the uses of the terms in between are shuffled. For
    that ``counts`` is read twice, so it is materialized unless it is ``stored``. Rows that were
    shuffled go through ``rearrange``; the others keep their order.
    """
    columns = [
        *counts.columns,
        share_score(col("cnt"), col("total"), settings).alias("score"),
    ]

    def scored(rows: DataFrame, known: DataFrame) -> DataFrame:
        return rows.join(known, TERM_KEY, "left").select(*columns)

    frequent = filter_frequent_terms(totals, settings)
    if not needs_key_filter(frequent):
        scores = scored(counts, prepare_stored_lookup_table(frequent))
        return scores if is_broadcast_enabled(frequent) else rearrange(scores)
    frequent = materialize(frequent)
    is_high = broadcast_subset_filter(frequent, "total", estimate_packed_bytes())
    middling = frequent.filter(~is_high)
    if middling.isEmpty():
        return with_packed_totals(counts, frequent).select(*columns)
    counts = counts if stored else materialize(counts)
    sieve = KeyFilter(middling, TERM_KEY)
    # A few terms with high totals pass the sieve by chance, so all totals are joined here.
    shuffled = materialize(
        scored(sieve.passed(counts), prepare_stored_lookup_table(frequent))
    )
    in_place = with_packed_totals(
        sieve.refused(counts), frequent.filter(is_high)
    ).select(*columns)
    return in_place.union(rearrange(shuffled))


def rereadable_scores(
    counts: DataFrame,
    totals: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    stored: bool = False,
) -> DataFrame:
    """Like ``with_scores``, for several passes: none counts or shuffles anything again."""
    if not is_broadcast_enabled(totals):
        return materialize(with_scores(counts, totals, settings))
    return with_scores(
        counts if stored else materialize(counts), totals, settings, stored=True
    )
