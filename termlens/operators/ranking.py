"""Stop lists and top-k lists. Ties are always broken by term, in ascending code point order.

A stop list has at most ``stop_k`` rows for each ``n``, so it is small enough to broadcast.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from termlens.functions.scores import COUNT, TFIDF
from termlens.operators.groups import top_rows
from termlens.operators.joins import (
    broadcast_subset_filter,
    skew_join,
    prepare_lookup_table,
    is_broadcast_enabled,
)
from termlens.operators.scoring import TERM_KEY, filter_frequent_terms
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.sizes import is_small

METRIC_COLUMNS = {COUNT: "cnt", TFIDF: "score"}


def top_terms(
    df: DataFrame, by: Sequence[str], value: Column | str, k: int
) -> DataFrame:
    """Return the ``k`` terms with the highest value in each group, ranked from 1 in ``rnk``."""
    return top_rows(df, by, [desc(value), "term"], k)


def build_stop_list(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the most frequent terms per n-gram length: ``n``, ``rnk``, ``term`` and ``total``.

    ``totals`` is scanned once per length, using bounded heaps instead of a full sort.
    """
    top_per_n = (
        totals.filter(col("n") == n)
        .orderBy(desc("total"), "term")
        .limit(settings.stop_k)
        for n in settings.ns
    )
    ranked = top_terms(
        reduce(DataFrame.union, top_per_n), ["n"], "total", settings.stop_k
    )
    return ranked.select("n", "rnk", "term", "total")


def materialize_relevant_totals(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize the totals needed for scores and stop lists as a scratch table.

    Most terms are too rare for either and are skipped, unless they are needed to fill a stop list.
    """
    count_exprs = {f"terms_{n}": count_if(col("n") == n) for n in settings.ns}
    frequent, counts = materialize_and_measure(
        filter_frequent_terms(totals, settings), **count_exprs
    )
    if min(counts.values()) >= settings.stop_k:
        return frequent
    release(frequent)
    return materialize(totals)


def remove_stop_terms(df: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Drop rows whose whole term is on the stop list for its n-gram length."""
    return df.join(broadcast(stop_terms), TERM_KEY, "left_anti").select(*df.columns)


def with_stop_flag(df: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Add ``is_stop``: whether the term is on the stop list for its n-gram length."""
    stop_lookup = broadcast(stop_terms.select(*TERM_KEY, lit(True).alias("listed")))
    flagged = df.join(stop_lookup, TERM_KEY, "left")
    return flagged.select(*df.columns, col("listed").isNotNull().alias("is_stop"))


def _bars(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], k: int
) -> DataFrame:
    """Compute each group's row count (``group_rows``) and top-k thresholds (``bar_<column>``).

    Terms are hashed into ``2 k`` buckets, and the threshold is the ``k``-th largest bucket maximum,
    or null if there are fewer than ``k``. At least ``k`` rows meet a threshold, but only about
    ``1.4 k`` excluding ties, and computing it does not require sorting the rows.
    """
    buckets = df.groupBy(*by, pmod(F.hash("term"), 2 * k))
    max_exprs = (F.max(name).alias(name) for name in columns)
    buckets = buckets.agg(count("*").alias("group_rows"), *max_exprs)
    thresholds = (
        get(sort_array(collect_list(name), asc=False), k - 1).alias(f"bar_{name}")
        for name in columns
    )
    return buckets.groupBy(*by).agg(
        F.sum("group_rows").alias("group_rows"), *thresholds
    )


def _with_thresholds(
    stored: DataFrame, thresholds: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add thresholds for the largest groups that fit in a broadcast, and nulls for the rest.

    Tasks prune the remaining small groups by sorting, which is cheaper than shuffling every row.
    """
    if not is_broadcast_enabled(thresholds):
        return skew_join(
            stored, prepare_lookup_table(thresholds.drop("group_rows")), by, "left"
        )
    thresholds = materialize(thresholds)
    largest = thresholds.filter(broadcast_subset_filter(thresholds, "group_rows")).drop(
        "group_rows"
    )
    return stored.join(broadcast(largest), list(by), "left")


def prune_top_k_candidates(
    stored: DataFrame, by: Sequence[str], value: str, k: int
) -> DataFrame:
    """Return a superset of each group's top ``k`` rows.

    Large tables are scanned twice and pruned to a few candidates. Small tables are returned as is.
    """
    if is_small(stored):
        return stored
    joined = _with_thresholds(stored, _bars(stored, by, [value], k), by)
    return joined.filter(col(value) >= coalesce(f"bar_{value}", value)).select(
        *stored.columns
    )


def _explode_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per ``metric``, with that metric's ``value``."""
    values = (
        col(METRIC_COLUMNS[metric]).cast("double").alias("value") for metric in metrics
    )
    entries = map(struct, (lit(metric).alias("metric") for metric in metrics), values)
    return df.select("*", inline(array(*entries)))


def _filter_list_candidates(
    stored: DataFrame,
    stop_terms: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str],
    k: int,
) -> DataFrame:
    """Keep metric rows that meet the top-k threshold of non-stop terms. No others can be listed."""
    columns = {metric: METRIC_COLUMNS[metric] for metric in metrics}
    thresholds = _bars(
        remove_stop_terms(stored, stop_terms), by, list(columns.values()), k
    )
    conditions = {
        m: col(name) >= coalesce(f"bar_{name}", name) for m, name in columns.items()
    }
    joined = _with_thresholds(stored, thresholds, by)
    candidates = joined.filter(reduce(or_, conditions.values()))
    metric_filters = (
        (col("metric") == metric) & cond for metric, cond in conditions.items()
    )
    return _explode_metrics(candidates, metrics).filter(reduce(or_, metric_filters))


def build_top_lists(
    df: DataFrame,
    stop_terms: DataFrame,
    k: int,
    *,
    metrics: Sequence[str] = (COUNT, TFIDF),
    group: str = "artist",
    stored: bool = False,
) -> DataFrame:
    """Build two lists per group, ``n`` and ``metric``: all terms, and non-stop (``nontrivial``).

    ``df`` contains ``cnt``, ``score`` or both. To avoid a full sort, a large table is scanned twice
    to select a few candidate rows. It is materialized first unless it is already ``stored``.
    """
    if is_small(df):
        flagged = _explode_metrics(with_stop_flag(df, stop_terms), metrics)
        candidates = top_terms(flagged, [group, "n", "metric", "is_stop"], "value", k)
    else:
        df = df if stored else materialize(df)
        pruned = _filter_list_candidates(df, stop_terms, [group, "n"], metrics, k)
        candidates = with_stop_flag(pruned, stop_terms)
    list_flags = when(col("is_stop"), lit([False])).otherwise(lit([False, True]))
    key = [group, "n", "metric", "nontrivial"]
    ranked = top_terms(
        candidates.withColumn("nontrivial", explode(list_flags)), key, "value", k
    )
    return ranked.select(*key, "rnk", "term", "value")


def select_metric_lists(lists: DataFrame, metric: str) -> DataFrame:
    """Select one metric's lists, casting and renaming ``value`` to ``cnt`` or ``score``."""
    value = col("value").cast("bigint" if metric == COUNT else "double")
    metric_lists = lists.filter(col("metric") == metric)
    return metric_lists.withColumn(METRIC_COLUMNS[metric], value).drop(
        "metric", "value"
    )
