"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher et al., 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel out in the XOR of
their sketches, so its popcount gives the number of differing samples almost exactly. At high
similarities, a 64-byte sketch is therefore about as accurate as the full signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from termlens.llm import arrays
from termlens.llm.linking import Test

# Maximum probability that a pair exactly at the threshold shares no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# The sketch test only rejects pairs estimated over this many standard errors below the threshold.
SKETCH_MARGIN = 5.5
SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Attributes:
        threshold: The minimum Jaccard similarity between the shingle sets of near duplicates.
        shingle_words: The number of words per shingle. A shorter text forms a single shingle.
        samples: The number of MinHash samples. A sketch has two bits per sample.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words must be positive"
            )
        if self.samples < 1 or self.samples % 32:
            raise ValueError("samples must be a positive multiple of 32")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so float rounding cannot reject pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def band_samples(self) -> int:
        """The largest number of samples per band that satisfies ``MAX_FALSE_NEGATIVE_RATE``."""
        false_negative_rates = (
            (size, (1 - self.threshold**size) ** (self.samples // size))
            for size in range(1, self.samples + 1)
        )
        return max(
            (
                size
                for size, rate in false_negative_rates
                if rate <= MAX_FALSE_NEGATIVE_RATE
            ),
            default=1,
        )


def shingle_sets(texts: pa.Array, likeness: SimilarityConfig) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing."""
    words, word_counts = arrays.lowercase_words(texts)
    encoded = words.dictionary_encode()
    width = likeness.shingle_words
    # Zero-pad every text, so that a short text still fills one shingle.
    starts = arrays.offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    word_hashes = arrays.hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = word_hashes
    rolling_hashes = padded
    for offset in range(1, width):
        rolling_hashes = arrays.mix64(rolling_hashes[:-1]) + padded[offset:]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = rolling_hashes[arrays.concat_ranges(starts[:-1], shingle_counts)].view(
        np.int64
    )
    return arrays.lists(*arrays.sorted_unique_per_group(hashes, shingle_counts))


def signatures(texts: pa.Array, likeness: SimilarityConfig) -> pa.StructArray:
    """Compute the size, 128-bit digest, LSH band keys and odd sketch of each text's shingle set."""
    sets = shingle_sets(texts, likeness)
    hashes = sets.values.to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    salts = arrays.mix64(np.arange(1, likeness.samples + 1, dtype=np.uint64))

    # Multiplying by an odd number permutes the hashes.
    hashes32 = arrays.mix64(hashes).astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    minhashes = np.zeros((likeness.samples, len(texts)), np.uint64)
    for minhash_row, multiplier in zip(
        minhashes, salts.astype(np.uint32) | 1, strict=True
    ):
        minhash_row[non_empty] = np.minimum.reduceat(
            hashes32 * multiplier, offsets[non_empty]
        )
    samples = arrays.mix64(minhashes.T + salts)

    num_bands = likeness.samples // likeness.band_samples
    banded = samples[:, : num_bands * likeness.band_samples].reshape(
        len(texts), num_bands, -1
    )
    num_bits = 2 * likeness.samples
    bit_indices = (samples % num_bits).astype(np.int64) + num_bits * np.arange(
        len(texts)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=num_bits * len(texts)) % 2 == 1
    )
    return arrays.records(
        n_shingles=sizes,
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(offsets)
            ]
        ),
        bands=arrays.lists(
            banded.sum(axis=2).ravel().view(np.int64), [num_bands] * len(texts)
        ),
        sketch=arrays.lists(
            np.packbits(parities).view(np.int64), [num_bits // 64] * len(texts)
        ),
    )


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to several others from their uint64 sketches."""
    num_bits = 64 * len(sketch)
    hamming_distances = np.bitwise_count(sketch ^ other_sketches).sum(
        axis=-1, dtype=np.int64
    )
    return np.maximum(
        1 + np.log(np.maximum(1 - 2 * hamming_distances / num_bits, 1 / num_bits)) / 2,
        0,
    )


def sketch_test(sketches: list[np.ndarray], likeness: SimilarityConfig) -> Test:
    """Build a predicate that uses sketches to check whether two sets could reach the threshold."""
    matrix = np.array(sketches).view(np.uint64)
    threshold = likeness.threshold
    std_error = (
        math.sqrt(threshold * (1 - threshold) * likeness.samples + 1) / likeness.samples
    )
    cutoff = threshold - SKETCH_MARGIN * std_error
    return (
        lambda index, candidates: estimate_similarity(matrix[index], matrix[candidates])
        >= cutoff
    )


def exact_test(sets: list[np.ndarray], likeness: SimilarityConfig) -> Test:
    """Build a predicate that checks the Jaccard threshold exactly, using shared-shingle bitmaps."""
    sizes = np.array(list(map(len, sets)))
    ratio = likeness.ratio
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sets), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    bit_masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps, (arrays.parent_indices(sizes)[is_shared], bit_indices // 64), bit_masks
    )

    def meets_threshold(index: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitmaps[index] & bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        return (
            overlap * ratio.denominator
            >= (sizes[index] + sizes[candidates] - overlap) * ratio.numerator
        )

    return meets_threshold
