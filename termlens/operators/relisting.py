"""Detect artists whose top lists are invalidated by term changes, without re-ranking.

Correcting a text changes the totals of its terms, and therefore their scores for every artist who
uses them. Nearly all of those rows are far below the top-k cutoff both before and after the change.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, when

from termlens.operators.joins import skew_join
from termlens.operators.profiles import pivot_top_lists
from termlens.operators.ranking import with_stop_flag


def _affects_list(entries: Column, field: str, is_eligible: Column, k: int) -> Column:
    """Check whether a row enters a top-``k`` list, leaves it, or changes its value in it."""
    existing = get(
        entries, array_position(entries["term"], col("term")).cast("int") - 1
    )
    last, value = get(entries, k - 1), col(field)
    outranks_last = (value > last[field]) | (
        (value == last[field]) & (col("term") < last["term"])
    )
    enters_list = is_eligible & (last.isNull() | outranks_last)
    return when(existing.isNull(), enters_list).otherwise(
        ~is_eligible | (value != existing[field])
    )


def find_artists_with_stale_lists(
    rescored: DataFrame, stop_terms: DataFrame, lists: DataFrame, k: int
) -> DataFrame:
    """Return exactly the artists whose top ``k`` ``lists`` are stale.

    ``rescored`` has the current ``cnt`` and ``score`` for every use of a term whose total changed,
    or that was added to or removed from ``stop_terms``. The caller must add artists whose own
    counts changed.
    """
    flagged = with_stop_flag(rescored, stop_terms)
    joined = skew_join(flagged, pivot_top_lists(lists), ["artist", "n"])
    stale_conditions = (
        _affects_list(col(f"{prefix}_{suffix}"), field, is_eligible, k)
        for prefix, is_eligible in (("top", lit(True)), ("nontrivial", ~col("is_stop")))
        for suffix, field in (("counts", "cnt"), ("scores", "score"))
    )
    return joined.filter(reduce(or_, stale_conditions)).select("artist").distinct()
