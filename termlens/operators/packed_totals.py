"""Broadcast lookup of corpus totals, packed into short strings of several terms each.

A hash table's per-row overhead far exceeds the size of a term and its total. Packing several
entries per row fits about three times as many totals in a broadcast, so correspondingly fewer
counts need a shuffle join. Lookups match whole terms, so the totals are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    nullif,
    octet_length,
    pmod,
    substring_index,
    xxhash64,
)

from termlens.operators.joins import FIELD_BYTES, ROW_BYTES
from termlens.sources.scratch import materialize

# Each n-gram length gets one pack per this many terms, counted across all lengths. Larger packs
# would save little memory and slow down lookups.
TERMS_PER_PACK = 8


def _entry_prefix() -> Column:
    """Build the prefix before a term's total. No term contains a newline or starts with a space."""
    return concat(lit("\n"), "term", lit("\n "))


def _entry() -> Column:
    return concat(_entry_prefix(), col("total").cast("string"))


def estimate_packed_bytes() -> Column:
    """Estimate the broadcast size in bytes of a ``term`` and its ``total``."""
    return octet_length(_entry()) + (ROW_BYTES + 2 * FIELD_BYTES) // TERMS_PER_PACK


def with_packed_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the ``total`` for each row's ``n`` and ``term``, or null if there is no match.

    ``totals`` must be a stored table that fits in a broadcast once packed.
    """
    num_packs = totals.count() // TERMS_PER_PACK + 1
    pack_id = (
        pmod(xxhash64("term"), num_packs) + col("n").cast("bigint") * num_packs
    ).alias("pack")
    entries = totals.select(pack_id, _entry().alias("entry")).repartition("pack")
    packs = entries.groupBy("pack").agg(
        array_join(collect_list("entry"), "").alias("entries")
    )
    joined = df.select("*", pack_id).join(broadcast(materialize(packs)), "pack", "left")
    # If the prefix is missing, this returns the whole pack, whose empty first line becomes null.
    suffix = call_function("substring_index", col("entries"), _entry_prefix(), lit(-1))
    total = nullif(substring_index(suffix, "\n", 1), lit("")).cast("bigint")
    return joined.select(*df.columns, total.alias("total"))
