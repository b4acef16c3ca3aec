"""Helpers for joining a lookup table with one row per key to a much larger table.

By default, Spark plans such a join from size estimates, then shuffles and sorts the large side by
string keys. That sort costs more than all the upstream counting.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    floor,
    lit,
    log1p,
    octet_length,
    zeroifnull,
)

from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.sizes import (
    estimate_input_bytes,
    is_small,
    get_shuffle_partitions,
)

# Maximum hash table size for a broadcast join, and per task for a shuffled hash join.
BROADCAST_BYTES = 64 * 1024**2
TASK_TABLE_BYTES = 64 * 1024**2
# Hash table overhead per row and per field, excluding string contents.
ROW_BYTES, FIELD_BYTES = 32, 8
# Usage counts are bucketed on a log scale, with this many tiers per factor of e.
USAGE_TIERS = 12
# Maximum keys pushed down as scan filters, in total and per scan. Larger key sets are joined.
MAX_PUSHED_KEYS, SCAN_KEYS = 4096, 512
# For IN lists longer than this, Parquet skips pages using only the minimum and maximum key.
MAX_IN_LIST_KEYS = 10

# A single key value, a sequence of values, or a DataFrame containing the key column.
Keys = str | Sequence[str] | DataFrame


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize and measure ``rows``, then hint the cheapest join strategy for their size.

    Uses a broadcast join if the table fits, or a shuffled hash join if its partitions fit.
    Otherwise falls back to a sort-merge join, which can spill and so works at any size. Columns
    must be strings, numbers or numeric arrays.
    """
    if _needs_no_help(rows):
        return rows
    stored, metrics = materialize_and_measure(
        rows, size=_estimate_hash_table_bytes(rows)
    )
    return _with_join_hint(stored, metrics["size"])


def prepare_stored_lookup_table(stored: DataFrame) -> DataFrame:
    """Like ``prepare_lookup_table``, for a materialized table that only needs measuring."""
    if _needs_no_help(stored):
        return stored
    return _with_join_hint(
        stored, stored.agg(_estimate_hash_table_bytes(stored)).first()[0]
    )


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return (
        _needs_no_help(stored)
        or stored.agg(_estimate_hash_table_bytes(stored)).first()[0] <= BROADCAST_BYTES
    )


def broadcast_subset_filter(
    stored: DataFrame, uses: str, row_bytes: Column | None = None
) -> Column:
    """Build a filter for the rows with the highest ``uses``, up to about the broadcast size limit.

    ``row_bytes`` is the size of a row if it is packed before being broadcast.
    """
    tier = floor(log1p(uses) * USAGE_TIERS)
    total_bytes = (
        _estimate_hash_table_bytes(stored)
        if row_bytes is None
        else zeroifnull(F.sum(row_bytes))
    )
    tier_sizes = stored.groupBy(tier).agg(total_bytes).collect()
    remaining_bytes = BROADCAST_BYTES
    for tier_index, size in sorted(tier_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return tier > tier_index
    return lit(True)


def is_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether the session allows broadcasting tables that grow with the input."""
    return rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"


def _needs_no_help(rows: DataFrame) -> bool:
    """Return whether the estimated input size is below Spark's auto-broadcast threshold."""
    return (
        estimate_input_bytes(rows)
        < rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_hash_table_bytes(rows: DataFrame) -> Column:
    string_bytes = (
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    array_cols = (name for name, dtype in rows.dtypes if dtype.startswith("array"))
    num_fields = sum(
        (zeroifnull(array_size(name)) for name in array_cols), lit(len(rows.columns))
    )
    return zeroifnull(F.sum(sum(string_bytes, ROW_BYTES + FIELD_BYTES * num_fields)))


def _with_join_hint(stored: DataFrame, size: int) -> DataFrame:
    if is_broadcast_enabled(stored) and size <= BROADCAST_BYTES:
        return broadcast(stored)
    if size <= TASK_TABLE_BYTES * get_shuffle_partitions(stored):
        return stored.hint("shuffle_hash")
    return stored.hint("merge")


def allow_skew_split(aggregated: DataFrame) -> DataFrame:
    """Enable skew handling for a join on an aggregate's grouping key, without materializing it.

    Adaptive query execution splits a skewed key only when both sides come directly from the join's
    shuffle. An aggregate is already partitioned by its key, so it would skip that shuffle.
    """
    return aggregated.hint("rebalance")


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on possibly skewed keys before a step that groups or joins by the same keys.

    That step would reuse this join's partitioning, which stops Spark from splitting a skewed key.
    Adding the keys' hash to the join keys gives the same rows but prevents that reuse.
    """
    left, right = (
        side.withColumn("key_hash", F.hash(*keys)) for side in (rows, lookup)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def _chunked_isin(key: str, values: Sequence[str]) -> Column:
    if len(values) <= MAX_IN_LIST_KEYS:
        return col(key).isin(values)
    mid = len(values) // 2
    return _chunked_isin(key, values[:mid]) | _chunked_isin(key, values[mid:])


def _filter_by_values(table: DataFrame, values: Sequence[str], key: str) -> DataFrame:
    """Filter by sorted values, using one scan per chunk to stay within codegen size limits."""
    if len(values) <= SCAN_KEYS:
        # The full IN list is a single set lookup that rejects most rows before the chunked lists.
        return table.filter(col(key).isin(values) & _chunked_isin(key, values))
    chunks = (
        values[start : start + SCAN_KEYS] for start in range(0, len(values), SCAN_KEYS)
    )
    scans = (_filter_by_values(table, chunk, key) for chunk in chunks)
    return materialize(reduce(DataFrame.union, scans))


def filter_by_keys(
    table: DataFrame,
    wanted: Keys,
    key: str,
    prefilter: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Return the rows of a large table whose ``key`` is in ``wanted``.

    Small key sets are pushed down as a filter, so a table sorted by the key reads only matching
    pages. Larger sets use a semi join, which scans the table but avoids a shuffle if the keys can
    be broadcast. Before that join, ``prefilter`` may drop rows that cannot match; it receives the
    table, the keys and the key column names.
    """
    if not isinstance(wanted, DataFrame):
        values = [wanted] if isinstance(wanted, str) else sorted(set(wanted) - {None})
        return _filter_by_values(table, values, key)
    keys = wanted.select(key).dropna().distinct()
    if is_small(table):
        return skew_join(table, prepare_lookup_table(keys), [key], "left_semi").select(
            *table.columns
        )
    keys, metrics = materialize_and_measure(keys, size=count("*"))
    if metrics["size"] <= MAX_PUSHED_KEYS:
        values = sorted(value for (value,) in keys.collect())
        release(keys)
        return _filter_by_values(table, values, key)
    rows = prefilter(table, keys, [key]) if prefilter else table
    return skew_join(
        rows, prepare_stored_lookup_table(keys), [key], "left_semi"
    ).select(*table.columns)
