"""An inverted index, partitioned by document into segments.

A term is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Each task indexes its own partition, so building needs no shuffle. Even for a term that occurs in
every document, a row's posting list is bounded by the number of documents in the segment.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from termlens.llm import arrays
from termlens.sources.scratch import materialize_and_measure

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte translation table that lowercases ASCII letters and maps delimiters to spaces.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Sentinel for all of a document's terms combined. Real terms are never empty.
ANY_TERM = ""
SEGMENT_BYTES = 16 * 1024**2
# Segments are assigned to tiers by hash. Each tier is about this many times larger than the next.
TIER_RATIO = 8


@dataclass(frozen=True)
class Index:
    """Corpus ``postings``, with total counts of indexed ``documents``, ``terms`` and ``segments``.

    Each row has a ``segment``, its ``tier``, a ``term``, the sorted segment-local document ordinals
    (``docs``), the document frequency (``holders``) and the term frequencies (``uses``). The
    ``ANY_TERM`` row also has ``ids``, the ascending document keys that the ordinals refer to.
    """

    postings: DataFrame
    documents: int
    terms: int
    segments: int

    @classmethod
    def of_postings(cls, postings: DataFrame) -> "Index":
        """Restore an index from a saved postings table."""
        return cls(postings, *postings.agg(*_corpus_aggregates().values()).first())


def _corpus_aggregates() -> dict[str, Column]:
    term_count = aggregate("uses", lit(0).cast("bigint"), lambda acc, freq: acc + freq)
    is_summary_row = col("term") == ANY_TERM
    metrics = {"documents": col("holders"), "terms": term_count, "segments": lit(1)}
    return {
        name: zeroifnull(F.sum(when(is_summary_row, metric)))
        for name, metric in metrics.items()
    }


def extract_terms(text: Column | str) -> Column:
    """Return a text's terms in order of occurrence, or null if the text is null."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def _encode_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = arrays.to_utf8_buffers(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes().translate(NORMALIZATION_TABLE)
    )
    terms, lengths = arrays.words(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    return terms.cast(pa.string()).dictionary_encode(), lengths


def _segment_tier(segment_id: int) -> int:
    segment_hash = int(arrays.mix64(np.array([segment_id + 1], np.uint64))[0])
    return math.floor(math.log(2**64 / segment_hash, TIER_RATIO))


def _build_segment(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    docs = docs.sort_by("id")
    terms, lengths = _encode_terms(docs["text"])
    ids = docs["id"].filter(lengths > 0)
    lengths = lengths[lengths > 0]
    if not len(ids):
        return
    term_doc_pairs = terms.indices.to_numpy().astype(
        np.int64
    ) << 32 | arrays.parent_indices(lengths)
    term_doc_pairs, term_freqs = np.unique(term_doc_pairs, return_counts=True)
    doc_freqs = np.append(np.bincount(term_doc_pairs >> 32), len(ids))
    yield pa.record_batch(
        {
            "segment": pa.repeat(docs["number"][0], len(doc_freqs)),
            "tier": pa.repeat(_segment_tier(docs["number"][0].as_py()), len(doc_freqs)),
            "term": pa.concat_arrays([terms.dictionary, pa.array([ANY_TERM])]),
            "holders": doc_freqs,
            "docs": arrays.lists(
                np.append(term_doc_pairs, np.arange(len(ids))).astype(np.int32),
                doc_freqs,
            ),
            "uses": arrays.lists(
                np.append(term_freqs, lengths).astype(np.int32), doc_freqs
            ),
            "ids": arrays.lists(ids, np.append(np.zeros_like(doc_freqs[1:]), len(ids))),
        }
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.rebatch_by_size(batches, "text", segment_bytes):
        yield from _build_segment(docs)
        pa.default_memory_pool().release_unused()


def build_index(
    docs: DataFrame,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> Index:
    """Build a full-text index with about ``segment_bytes`` of text per segment.

    Every row is a document, including duplicates and rows with a null key. Texts that are null or
    have no terms are neither counted nor searchable. Other columns are ignored, and empty input
    produces an empty index.
    """
    df = docs.select(key, text, monotonically_increasing_id()).toDF(
        "id", "text", "number"
    )
    schema = (
        "segment bigint, tier bigint, term string, holders bigint, docs array<int>,"
        f" uses array<int>, ids array<{df.dtypes[0][1]}>"
    )
    inverted = df.mapInArrow(
        partial(_build_segments, segment_bytes=segment_bytes), schema
    )
    postings, metrics = materialize_and_measure(inverted, **_corpus_aggregates())
    return Index(postings, **metrics)
