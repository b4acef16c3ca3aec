"""NumPy and Arrow helpers for processing text batches as flat arrays on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time, to keep its arrays small.
SLICE_BYTES = 1024**2
# Per-row overhead added to the text length when sizing a slice.
ROW_BYTES = 256
# An odd number near 2 ** 64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Maximum ratio of input values to hash table slots, assuming most values are duplicates.
VALUES_PER_SLOT = 4
# Log2 of the number of slots in the IdEncoder cache.
CACHE_BITS = 21


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``target_bytes`` by less than one row."""
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES)
    split_points = np.flatnonzero(np.diff(byte_offsets[:-1] // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], text_col: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so each batch's ``text_col`` exceeds ``target_bytes`` by less than one row."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + ROW_BYTES
            )
            num_rows = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, batch.num_rows
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - end_offsets[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the lengths of contiguous groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = binary.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_words = word_lists.flatten()
    is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
    return flat_words.filter(is_nonempty), np.diff(
        offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    )


def lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then split as in ``words``."""
    return words(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which each output bit depends on every input bit."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than hashing here."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _hash_slots(values: np.ndarray, bits: int) -> np.ndarray:
    slots = values * HASH_MULTIPLIER
    slots >>= 64 - bits
    return slots.view(np.intp)


def approx_deduplicate(values: np.ndarray) -> np.ndarray:
    """Remove most uint64 duplicates, keeping each value at least once, in arbitrary order."""
    bits = (len(values) // VALUES_PER_SLOT + 1).bit_length()
    slots = _hash_slots(values, bits)
    table = np.zeros(2**bits, np.uint64)
    table[slots] = values
    collisions = np.flatnonzero(table.take(slots, mode="wrap") != values)
    zero = np.zeros(int(not values.all()), np.uint64)
    return np.concatenate([zero, table[table != 0], values[collisions]])


class IdEncoder:
    """Assigns integer ids to batches of uint64 values that are mostly duplicates.

    Each id maps to one value, and id 0 maps to value 0. A direct-mapped cache holds the latest id
    per slot, so a value evicted by a hash collision gets an additional id when it is seen again.
    """

    def __init__(self, bits: int = CACHE_BITS) -> None:
        self._bits = bits
        self._remembered = np.zeros(2**bits, np.int32)
        self._values = np.zeros(1, np.uint64)
        self._size = 1

    @property
    def values(self) -> np.ndarray:
        """The values encoded so far, indexed by id."""
        return self._values[: self._size]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        slots = _hash_slots(values, self._bits)
        ids = self._remembered.take(slots, mode="wrap")
        cache_misses = np.flatnonzero(self._values.take(ids, mode="wrap") != values)
        codes, new_values = pd.factorize(values[cache_misses])
        ids[cache_misses] = self._remembered[slots[cache_misses]] = self._size + codes
        first_new_id, self._size = self._size, self._size + len(new_values)
        if self._size > len(self._values):
            self._values = np.pad(self._values, (0, self._size))
        self._values[first_new_id : self._size] = new_values
        return ids


def sorted_unique_per_group(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each contiguous group, returning the values and new group lengths."""
    values, bounds = values.copy(), offsets(lengths)
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[bounds[:-1][lengths > 0]] = True
    return values[is_first], np.diff(offsets(is_first)[bounds])


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a ListArray from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a StructArray from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
