"""Bloom filter joins for lookup tables that are too large to broadcast and match few rows.

A Bloom filter of the join keys takes two bytes per key, so it is broadcast instead of the table.
Only rows that pass the filter are shuffled. The join resolves false positives, so results are exact.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from termlens.operators import joins
from termlens.sources.scratch import materialize

# The filter is a table of blocks. Each key sets KEY_BITS bits in one 64-bit word of one block.
KEY_BITS, BLOCK_WORDS, BLOCK_KEYS = 5, 16, 64
# Cap the filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 2**18


class KeyFilter:
    """Bloom filter over a materialized table's keys. Probe keys must have the same data types."""

    def __init__(self, stored: DataFrame, keys: Sequence[str]) -> None:
        self._keys, self._blocks = list(keys), None
        if not joins.is_broadcast_enabled(stored):
            return
        self._size = min(max(math.ceil(stored.count() / BLOCK_KEYS), 1), MAX_BLOCKS)
        block, word, mask = self._place(col("key_hash"))
        hashes = stored.select(xxhash64(*keys).alias("key_hash")).repartition(block)
        key_masks = hashes.select(
            block.alias("sieve_block"), word.alias("word"), mask.alias("mask")
        )
        words = (
            bit_or(when(col("word") == i, col("mask")).otherwise(0))
            for i in range(BLOCK_WORDS)
        )
        blocks = key_masks.groupBy("sieve_block").agg(
            array(*words).alias("sieve_words")
        )
        self._blocks = materialize(blocks)

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        one = lit(1).cast("bigint")
        high_bits = shiftrightunsigned(key_hash, 6 * KEY_BITS)
        bits = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(KEY_BITS)
        )
        masks = (call_function("shiftleft", one, bit) for bit in bits)
        block = call_function("div", high_bits, lit(BLOCK_WORDS)) % self._size
        word = (high_bits % BLOCK_WORDS).cast("int")
        return block, word, reduce(lambda left, right: left.bitwiseOR(right), masks)

    def flag(self, rows: DataFrame, name: str, *keys: Column | str) -> DataFrame:
        """Add a boolean key membership column, with few false positives and no false negatives."""
        if self._blocks is None:
            return rows.withColumn(name, lit(True))
        block, word, mask = self._place(col("sieve_hash"))
        hashed = rows.withColumn("sieve_hash", xxhash64(*(keys or self._keys)))
        with_blocks = hashed.withColumn("sieve_block", block)
        with_blocks = with_blocks.join(broadcast(self._blocks), "sieve_block", "left")
        might_contain = get("sieve_words", word).bitwiseAND(mask).eqNullSafe(mask)
        return with_blocks.select(*rows.columns, might_contain.alias(name))

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the table, plus a few false positives."""
        return (
            self.flag(rows, "sieve_passed").filter("sieve_passed").drop("sieve_passed")
        )

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, whose keys are definitely not in the table."""
        return (
            self.flag(rows, "sieve_passed")
            .filter("NOT sieve_passed")
            .drop("sieve_passed")
        )


def needs_key_filter(stored: DataFrame) -> bool:
    """Return whether broadcast joins are enabled but the table is too large to broadcast."""
    return joins.is_broadcast_enabled(stored) and not joins.fits_broadcast(stored)


def narrowed(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter materialized rows by ``stored``'s keys if a join would shuffle most needlessly."""
    should_filter = needs_key_filter(stored) and 2 * stored.count() < rows.count()
    return KeyFilter(stored, keys).passed(rows) if should_filter else rows


def sparse_left_join(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, shuffling only the rows that may match. ``rows`` may be scanned twice."""
    lookup = joins.prepare_stored_lookup_table(stored)
    if not needs_key_filter(stored):
        return rows.join(lookup, list(keys), "left")
    bloom_filter = KeyFilter(stored, keys)
    joined = bloom_filter.passed(rows).join(lookup, list(keys), "left")
    return joined.unionByName(bloom_filter.refused(rows), allowMissingColumns=True)
