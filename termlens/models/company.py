"""Word co-occurrence counts, stored as a sparse matrix in compact blocks.

There are far more pairs than words, so pairs are never shuffled as individual rows or as strings.
Texts are dictionary-encoded in chunks, each chunk looks up its word ids once, and its pairs are
emitted as arrays of those ids.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, zeroifnull

from termlens.functions.text import has_token, tokens
from termlens.operators.groups import number_rows
from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.sizes import round_up_to_core_multiple

# Two words co-occur if they are at most this many tokens apart.
CONTEXT_WINDOW = 3
# Whole texts are added to a chunk until it has this many tokens.
CHUNK_TOKENS = 2**21
# Target number of co-occurrences aggregated per group, and maximum number of pairs per row.
PART_MEETINGS, PIECE_PAIRS = 2**23, 1024

ENCODED_SCHEMA = "chunk bigint, slots array<int>, slot int, word string, own bigint"
PAIR_BLOCK_SCHEMA = (
    "part int, rarer array<int>, commoner array<int>, meetings array<bigint>"
)


class Cooccurrences(NamedTuple):
    """Co-occurrence counts for pairs of distinct words.

    Attributes:
        words: Each co-occurring ``word``, its marginal count (``own``) and an ``id`` assigned in
            descending order of that count.
        pieces: Blocks that hold each pair once with its count (``meetings``), in the partition
            (``part``) of its ``rarer`` word.
        pairs: The number of distinct pairs.
        whole: The sum of all marginal counts.
    """

    words: DataFrame
    pieces: DataFrame
    pairs: int
    whole: int


def _iter_cooccurring_pairs(
    texts: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each offset in the window, yield the pairs of distinct codes that far apart in a text."""
    codes = texts.flatten().to_numpy()
    text_ids = texts.value_parent_indices().to_numpy()
    for offset in range(1, CONTEXT_WINDOW + 1):
        mask = (text_ids[:-offset] == text_ids[offset:]) & (
            codes[:-offset] != codes[offset:]
        )
        yield codes[:-offset][mask], codes[offset:][mask]


def _dictionary_encode(lyrics: DataFrame, chunk_tokens: int) -> DataFrame:
    """Encode each ``chunk`` as text rows (``slots``) and dictionary rows (``slot``, ``word``)."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
        buffer, remaining = [], chunk_tokens
        for batch in batches:
            texts = batch.column(0)
            while len(texts):
                ends = texts.value_lengths().to_numpy().cumsum()
                num_texts = min(int(ends.searchsorted(remaining)) + 1, len(texts))
                buffer.append(texts[:num_texts])
                texts = texts[num_texts:]
                remaining = remaining - ends[num_texts - 1]
                if remaining <= 0:
                    yield pa.concat_arrays(buffer)
                    buffer, remaining = [], chunk_tokens
        if buffer:
            yield pa.concat_arrays(buffer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, texts in enumerate(
            iter_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            encoded = texts.flatten().dictionary_encode()
            encoded_texts = pa.ListArray.from_arrays(texts.offsets, encoded.indices)
            codes = np.arange(len(encoded.dictionary), dtype=np.int32)
            sides = (
                side for pair in _iter_cooccurring_pairs(encoded_texts) for side in pair
            )
            marginals = sum(np.bincount(side, minlength=len(codes)) for side in sides)
            row_sets = {"slots": encoded_texts}, {
                "slot": codes,
                "word": encoded.dictionary,
                "own": marginals,
            }
            rows = pa.concat_tables(map(pa.table, row_sets), promote_options="default")
            yield from rows.add_column(
                0, "chunk", [np.full(len(rows), chunk_id)]
            ).to_batches()

    return (
        lyrics.filter(has_token("lyrics"))
        .select(tokens("lyrics"))
        .mapInArrow(encode, ENCODED_SCHEMA)
    )


def _pack_pair_blocks(keys: np.ndarray, meetings: np.ndarray, parts: int) -> pa.Table:
    """Partition pairs by their rarer word (the key's upper 32 bits) and pack them into blocks."""
    partition_ids = ((keys >> 32) % parts).astype(np.int32)
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    keys = keys[order]
    starts = np.union1d(
        np.flatnonzero(np.diff(partition_ids)) + 1, np.arange(0, len(keys), PIECE_PAIRS)
    )
    offsets = np.append(starts, len(keys)).astype(np.int32)
    columns = (keys >> 32).astype(np.int32), keys.astype(np.int32), meetings[order]
    list_arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
    return pa.table(
        [partition_ids[starts], *list_arrays], ["part", "rarer", "commoner", "meetings"]
    )


def unpack_pair_blocks(pieces: pa.Table) -> list[np.ndarray]:
    """Flatten pair blocks into arrays of rarer word ids, commoner word ids and pair counts."""
    columns = "rarer", "commoner", "meetings"
    return [pieces[name].combine_chunks().flatten().to_numpy() for name in columns]


def count_cooccurrences(lyrics: DataFrame) -> Cooccurrences:
    """Count how often each pair of distinct words occurs within the context window in a text."""
    encoded, metrics = materialize_and_measure(
        _dictionary_encode(lyrics, CHUNK_TOKENS), whole=zeroifnull(F.sum("own"))
    )
    dictionary_rows = encoded.filter(col("word").isNotNull())
    total_count = metrics["whole"]
    marginals = materialize(
        dictionary_rows.groupBy("word").agg(F.sum("own").alias("own"))
    )
    ranked = number_rows(
        marginals.withColumn("rarity", -col("own")), [], ["rarity", "word"]
    )
    words = materialize(
        ranked.select(col("place").cast("int").alias("id"), "word", "own")
    )
    num_parts = max(math.ceil(total_count / 2 / PART_MEETINGS), 1)

    def count_pairs(texts: pa.Table, id_lookup: pa.Table) -> pa.Table:
        ids = id_lookup.sort_by("slot")["id"].to_numpy().astype(np.int64)
        pairs = (
            (ids[a], ids[b])
            for a, b in _iter_cooccurring_pairs(texts["slots"].combine_chunks())
        )
        keys = np.concatenate(
            [np.maximum(a, b) << 32 | np.minimum(a, b) for a, b in pairs]
        )
        return _pack_pair_blocks(*np.unique(keys, return_counts=True), num_parts)

    def merge_counts(partition: pa.Table) -> pa.Table:
        rarer, commoner, counts = unpack_pair_blocks(partition)
        keys = rarer.astype(np.int64) << 32 | commoner
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return _pack_pair_blocks(
            keys[order[starts]], np.add.reduceat(counts[order], starts), num_parts
        )

    shuffle_partitions = round_up_to_core_multiple(lyrics, num_parts)
    texts = encoded.filter(col("slots").isNotNull()).select("chunk", "slots")
    id_lookup = dictionary_rows.join(words, "word").select(
        col("chunk").alias("of_chunk"), "slot", "id"
    )
    partial_counts = (
        texts.repartition(shuffle_partitions, "chunk")
        .groupBy("chunk")
        .cogroup(
            id_lookup.repartition(shuffle_partitions, "of_chunk").groupBy("of_chunk")
        )
        .applyInArrow(count_pairs, PAIR_BLOCK_SCHEMA)
    )
    pair_blocks, metrics = materialize_and_measure(
        partial_counts.repartition(shuffle_partitions, "part")
        .groupBy("part")
        .applyInArrow(merge_counts, PAIR_BLOCK_SCHEMA),
        pairs=zeroifnull(F.sum(size("rarer"))),
    )
    release(encoded, marginals)
    return Cooccurrences(
        words.filter(col("own") > 0), pair_blocks, metrics["pairs"], total_count
    )
