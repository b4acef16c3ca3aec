"""Bit-level predictors built from next-byte counts for short contexts.

Texts are normalized by lowercasing ASCII letters, joining words with single spaces and appending a
line feed. Each byte forms an n-gram with the bytes that precede it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from termlens.llm import arrays
from termlens.llm.mixer import NIBBLE_BITS, ODDS_LIMIT, ODDS_SCALE

END_OF_TEXT = "\n"
# Byte translation table that maps whitespace to a space and lowercases ASCII letters.
NORMALIZATION_TABLE = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
# Maximum context length. The context and the next byte pack into a 64-bit n-gram.
HISTORY_BYTES = 7
# Each slot predicts one nibble and holds counts for this many possible values.
NIBBLES = 2**NIBBLE_BITS
# A context packs its bytes into an integer, with its order stored at this bit offset.
ORDER_SHIFT = 8 * HISTORY_BYTES
# Chunk sizes for converting context counts to log odds and for looking up n-grams.
PAGE_CONTEXTS, PAGE_GRAMS = 2**11, 2**14
# A task flushes its counts after this many bytes to bound memory usage.
FLUSH_BYTES = 2**25
# Bytes of text per batch when pre-aggregating n-gram counts.
COUNTING_BYTES = 3 * arrays.SLICE_BYTES
# Pseudocount added to each bit value for additive smoothing.
PRIOR_COUNT = 0.25
# Minimum number of observations for a predictor to trust a context.
MIN_TRUSTED_COUNT = 128


@dataclass(frozen=True)
class SlotTable:
    """Prediction lookup table with one ``entries`` row per key, plus an even-odds fallback row.

    Each row holds a mixer entry per nibble value. ``is_trusted`` flags rows with at least
    ``MIN_TRUSTED_COUNT`` observations.
    """

    keys: pd.Index
    entries: np.ndarray
    is_trusted: np.ndarray


def read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts and return one packed n-gram per byte, along with each text's length.

    The current byte is the most significant byte of its n-gram.
    """
    data, bounds = arrays.to_utf8_buffers(pc.ascii_trim_whitespace(texts))
    data = np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8)
    extra_spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] == ord(" ")))
    bounds = bounds - np.searchsorted(extra_spaces, bounds)
    padded = np.insert(
        np.delete(data, extra_spaces),
        bounds.repeat(HISTORY_BYTES + 1)[1:-HISTORY_BYTES],
        ord(END_OF_TEXT),
    )
    lengths = np.diff(bounds) + 1
    is_valid_start = np.ones(len(padded), bool)
    is_valid_start[
        np.cumsum(lengths + HISTORY_BYTES)[:, None] - 1 - np.arange(HISTORY_BYTES)
    ] = False
    ngrams = np.ndarray(len(padded) - HISTORY_BYTES, "<u8", padded, strides=1)
    return ngrams[is_valid_start[:-HISTORY_BYTES]], lengths


def truncate_to_order(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Mask each n-gram to its last byte and the ``order`` context bytes before it."""
    return ngrams & 2**64 - 2 ** (8 * (HISTORY_BYTES - order))


def last_bytes(ngrams: np.ndarray) -> np.ndarray:
    """Return the last byte of each n-gram, which is the prediction target."""
    return ngrams.view(np.uint8)[HISTORY_BYTES :: HISTORY_BYTES + 1].astype(np.int16)


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return (ngrams << 8 >> 64 - 8 * order).view(np.int64) | order << ORDER_SHIFT


def _base_keys(contexts: np.ndarray) -> np.ndarray:
    return contexts << NIBBLE_BITS + 1


def _split_nibbles(
    contexts: np.ndarray, next_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot keys and values for the high and low nibbles of each byte.

    The context of the low nibble includes the high nibble.
    """
    base_keys = _base_keys(contexts)
    high_nibbles = next_bytes >> NIBBLE_BITS
    return np.stack([base_keys, base_keys | NIBBLES | high_nibbles]), np.stack(
        [high_nibbles, next_bytes & NIBBLES - 1]
    )


def _sum_by_gram(ngrams: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_ngrams = pd.factorize(ngrams)
    return unique_ngrams, np.bincount(codes, uses).astype(np.int64)


def count_followers(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial next-byte counts for each ``context``.

    Each element of ``followers`` is packed as ``256 * count + byte``.
    """
    partial_counts, pending_bytes = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        partial_counts.clear()
        for order in sorted(set(orders), reverse=True):
            ngrams, counts = _sum_by_gram(truncate_to_order(ngrams, order), counts)
            contexts = _contexts(ngrams, order)
            followers = (256 * counts + last_bytes(ngrams))[contexts.argsort()]
            contexts, sizes = np.unique(contexts, return_counts=True)
            followers = arrays.lists(followers, sizes)
            yield pa.record_batch({"context": contexts, "followers": followers})

    for batch in arrays.rebatch_by_size(batches, "text", COUNTING_BYTES):
        ngrams = truncate_to_order(read(batch["text"])[0], max(orders))
        partial_counts.append(np.unique(ngrams, return_counts=True))
        pending_bytes += len(ngrams)
        if pending_bytes >= FLUSH_BYTES:
            yield from flush()
            pending_bytes = 0
    if pending_bytes:
        yield from flush()


def _counts_to_entries(counts: np.ndarray) -> np.ndarray:
    """Convert counts indexed by (nibble value, slot) to one row of packed log odds per slot."""
    entries = np.zeros(counts.shape, np.int32)
    for bit in reversed(range(NIBBLE_BITS)):
        log_counts = ODDS_SCALE * np.log(counts + PRIOR_COUNT)
        log_odds = (
            np.rint(log_counts[::2] - log_counts[1::2])
            .clip(-ODDS_LIMIT, ODDS_LIMIT)
            .astype(np.int32)
        )
        siblings = entries.reshape(len(log_odds), 2, -1, counts.shape[1])
        siblings |= (
            np.stack([log_odds, -log_odds], axis=1)[:, :, None] & 255
        ) << 8 * bit
        counts = counts[::2] + counts[1::2]
    return entries.T.copy()


def build_slot_table(contexts: np.ndarray, followers: pa.ListArray) -> SlotTable:
    """Build a table from distinct contexts: one slot each, plus one per observed high nibble."""
    keys = [np.empty(0, np.int64)]
    entries = []
    slot_totals = []
    for start in range(0, len(contexts), PAGE_CONTEXTS):
        chunk = slice(start, start + PAGE_CONTEXTS)
        packed = followers[chunk].flatten().to_numpy()
        sizes = followers[chunk].value_lengths()
        slot_keys, nibbles = _split_nibbles(
            contexts[chunk].repeat(sizes.to_numpy()), packed & 255
        )
        codes, unique_keys = pd.factorize(slot_keys.ravel())
        flat_indices = nibbles.ravel() * len(unique_keys) + codes
        counts = np.bincount(
            flat_indices, np.tile(packed >> 8, 2), NIBBLES * len(unique_keys)
        )
        keys.append(unique_keys)
        entries.append(_counts_to_entries(counts.reshape(NIBBLES, -1)))
        slot_totals.append(counts.reshape(NIBBLES, -1).sum(axis=0))
    entries.append(np.zeros((1, NIBBLES), np.int32))
    is_trusted = np.concatenate([*slot_totals, [0]]) >= MIN_TRUSTED_COUNT
    return SlotTable(
        pd.Index(np.concatenate(keys)), np.concatenate(entries), is_trusted
    )


def find_missing_contexts(
    ngrams: np.ndarray, orders: Sequence[int], slots: SlotTable
) -> np.ndarray:
    """Return the distinct n-gram contexts that are missing from ``slots``."""
    contexts = np.concatenate(
        [pd.unique(_contexts(ngrams, order)) for order in set(orders)]
    )
    return contexts[slots.keys.get_indexer(_base_keys(contexts)) < 0]


def _predict_for_order(
    ngrams: np.ndarray, order: int, common: SlotTable, rare: SlotTable
) -> tuple[np.ndarray, ...]:
    """Return one predictor's entries indexed by (n-gram, nibble) and a mask of trusted contexts."""
    keys, nibbles = map(
        np.ravel, _split_nibbles(_contexts(ngrams, order), last_bytes(ngrams))
    )
    rows = common.keys.get_indexer(keys)
    entries = common.entries.take(rows * NIBBLES + nibbles)
    is_trusted = common.is_trusted[rows]
    misses = np.flatnonzero(rows < 0)
    rows = rare.keys.get_indexer(keys[misses])
    entries[misses], is_trusted[misses] = (
        rare.entries[rows, nibbles[misses]],
        rare.is_trusted[rows],
    )
    return entries.reshape(2, -1).T, is_trusted[: len(ngrams)]


def predict_grams(
    ngrams: np.ndarray, orders: Sequence[int], common: SlotTable, rare: SlotTable
) -> np.ndarray:
    """Return one row per n-gram: two entries per predictor, a 0, and the trusted context count.

    An extra padding row at the end has even odds.
    """
    predictions = np.zeros((len(ngrams) + 1, 2 * len(orders) + 2), np.int32)
    for start in range(0, len(ngrams), PAGE_GRAMS):
        chunk = slice(start, min(start + PAGE_GRAMS, len(ngrams)))
        for predictor, order in enumerate(orders):
            entries, is_trusted = _predict_for_order(ngrams[chunk], order, common, rare)
            predictions[chunk, 2 * predictor : 2 * predictor + 2] = entries
            predictions[chunk, -1] += is_trusted
    return predictions
