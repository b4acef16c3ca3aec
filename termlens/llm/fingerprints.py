"""Document fingerprinting with content-defined chunking.

A rolling gear hash selects chunk boundaries, so an insertion only affects nearby chunks. Chunking
is normalised: boundaries are less likely before the target size and more likely after it (Xia et
al., 2016). A fingerprint is the set of a text's chunk digests, each weighted by chunk length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    conv,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    size,
    split,
    transform,
    try_divide,
)

from termlens.llm import arrays
from termlens.llm.frames import make_text_udf
from termlens.operators.groups import number_rows
from termlens.operators.joins import prepare_stored_lookup_table
from termlens.sources.scratch import materialize, materialize_and_count

# Bit width of the gear hash, which is also its rolling window size in bytes.
GEAR_BITS = 16
GEAR_TABLE = arrays.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# Each chunk set entry is a digest with its low bits replaced by the chunk length.
LENGTH_MASK = 0xFFFF
# Number of consecutive keys per window partition when looking up the next document.
BLOCK_KEYS = 64


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in UTF-8 bytes. Only a text's last chunk can be shorter than ``least``."""

    least: int = 16
    usual: int = 64
    most: int = 256

    def __post_init__(self) -> None:
        if not GEAR_BITS <= self.least <= self.usual <= self.most <= LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must ascend between {GEAR_BITS} and {LENGTH_MASK}"
            )


DEFAULT_CHUNKING = ChunkingConfig()


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every byte, doubling the window on each pass."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _chunk_texts(
    texts: pa.Array, sizes: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat arrays of chunk digests and lengths, plus the chunk count per text."""
    data, offsets = arrays.to_utf8_buffers(texts)
    hashes = _gear_hashes(data)
    threshold = 2**GEAR_BITS // sizes.usual
    strict = (hashes < threshold // 2).tobytes()
    loose = (hashes < threshold * 2).tobytes()
    min_offset = sizes.least - 1
    target_offset = sizes.usual - 1
    max_size = sizes.most
    boundaries = [0]
    for pos, stop in pairwise(offsets.tolist()):
        while pos < stop:
            match_pos = strict.find(1, pos + min_offset, pos + target_offset)
            if match_pos < 0:
                match_pos = loose.find(1, pos + target_offset, pos + max_size)
            pos = min(pos + max_size if match_pos < 0 else match_pos + 1, stop)
            boundaries.append(pos)
    raw = data.tobytes()
    digests = [
        xxhash.xxh3_64_intdigest(raw[start:stop])
        for start, stop in pairwise(boundaries)
    ]
    counts = np.diff(np.searchsorted(boundaries, offsets))
    return np.array(digests, np.uint64).view(np.int64), np.diff(boundaries), counts


def _chunk_lists(texts: pa.Array, sizes: ChunkingConfig) -> pa.Array:
    digests, lengths, counts = _chunk_texts(texts, sizes)
    starts = arrays.offsets(lengths)
    starts = starts[:-1] - np.repeat(starts[arrays.offsets(counts)[:-1]], counts)
    return arrays.lists(
        arrays.records(start=starts, length=lengths, digest=digests), counts
    )


def _chunk_sets(texts: pa.Array, sizes: ChunkingConfig) -> pa.Array:
    digests, lengths, counts = _chunk_texts(texts, sizes)
    return arrays.lists(
        *arrays.sorted_unique_per_group(digests & ~LENGTH_MASK | lengths, counts)
    )


def list_chunks(
    docs: DataFrame,
    sizes: ChunkingConfig = DEFAULT_CHUNKING,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk with ``key``, ``start`` and ``length`` in bytes, and ``digest``.

    Null and empty texts produce no chunks. Input rows are not deduplicated, and empty input
    returns no rows.
    """
    result_type = "array<struct<start: bigint, length: bigint, digest: bigint>>"
    chunk_udf = make_text_udf(partial(_chunk_lists, sizes=sizes), result_type)
    return docs.select(key, inline(chunk_udf(text)))


def chunk_set(text: Column | str, sizes: ChunkingConfig = DEFAULT_CHUNKING) -> Column:
    """Return the distinct chunks of the full text, sorted ascending. Null is treated as empty."""
    return make_text_udf(partial(_chunk_sets, sizes=sizes), "array<bigint>")(text)


def encode_fingerprint(chunks: Column | str) -> Column:
    """Encode a chunk set as a fingerprint of space-separated hexadecimal entries."""
    return array_join(transform(chunks, F.hex), " ")


def decoded(fingerprint: Column | str) -> Column:
    """Decode a fingerprint into its chunk set, so it can be compared without the source text."""
    entries = array_remove(split(fingerprint, " "), "")
    return transform(entries, lambda entry: conv(entry, 16, -10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, sizes: ChunkingConfig = DEFAULT_CHUNKING, *, text: str = "text"
) -> DataFrame:
    """Add a ``chunk_set`` column and its string encoding, ``fingerprint``.

    Both depend only on the text, regardless of length, so identical texts and duplicate rows get
    the same values. Null text is treated as empty (an empty set). Empty input returns no rows.
    """
    chunks = chunk_set(text, sizes)
    return docs.withColumns(
        {"chunk_set": chunks, "fingerprint": encode_fingerprint(chunks)}
    )


def _total_bytes(chunks: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunks, zero, lambda acc, entry: acc + entry.bitwiseAND(LENGTH_MASK)
    )


def containment(chunks: Column | str, reference: Column | str) -> Column:
    """Return the fraction of bytes in ``chunks`` that also appear in ``reference``, from 0 to 1.

    An empty set scores 1 against an empty set, and 0 against any other.
    """
    fraction = try_divide(
        _total_bytes(array_intersect(chunks, reference)), _total_bytes(chunks)
    )
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    sizes: ChunkingConfig = DEFAULT_CHUNKING,
    *,
    text: str = "text",
) -> DataFrame:
    """Add each row's text ``fingerprint`` and compare it with the texts in ``other_cols``.

    For each column ``NAME``, add ``NAME_fingerprint`` and ``near_NAME``, the ``containment`` of
    the text in that column. Null texts are treated as empty, and texts are never truncated.
    Duplicate rows get identical results, and empty input returns no rows.
    """
    chunks = chunk_set(text, sizes)
    new_cols = {"fingerprint": encode_fingerprint(chunks)}
    for name in other_cols:
        other = chunk_set(name, sizes)
        new_cols |= {
            f"{name}_fingerprint": encode_fingerprint(other),
            f"near_{name}": containment(chunks, other),
        }
    return df.withColumns(new_cols)


def with_next_text(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next`` text in key order, wrapping around at the end.

    Revisions are adjacent in a crawl-ordered corpus, so these pairs are the first to compare. Keys
    must be integers. Rows with null keys are dropped, and ties are broken by text. Null texts are
    treated as empty, other columns are ignored, and empty input returns no rows.

    The texts are shuffled once. A window finds the next text within each block of keys. To cross
    block boundaries, each block's first key is replicated to the previous block and sorted last.
    """
    docs = docs.select(key, coalesce(text, lit(""))).toDF("doc_id", "text").dropna()
    docs = docs.withColumn("block", col("doc_id") - pmod("doc_id", lit(BLOCK_KEYS)))
    first_keys = docs.groupBy("block").agg(F.min("doc_id").alias("doc_id"))
    first_keys, n_blocks = materialize_and_count(number_rows(first_keys, [], ["block"]))
    next_position = (col("place") % max(n_blocks, 1) + 1).alias("place")
    prev_blocks = first_keys.join(
        first_keys.select(next_position, col("block").alias("host")), "place"
    )
    prev_blocks = materialize(prev_blocks.select("doc_id", "host"))
    block_assignments = posexplode(array_compact(array("block", "host"))).alias(
        "is_guest", "block"
    )
    block_window = Window.partitionBy("block").orderBy("is_guest", "doc_id", "text")
    return (
        docs.join(prepare_stored_lookup_table(prev_blocks), "doc_id", "left")
        .select("doc_id", "text", block_assignments)
        .withColumn("next", lead("text").over(block_window))
        .filter(col("is_guest") == 0)
        .select("doc_id", "text", "next")
    )
