"""Count terms in arbitrarily partitioned texts with bounded memory and a compact shuffle.

Most phrases are rare, so a plain aggregation keeps a row for nearly every phrase in a file split,
spills those rows, and shuffles each with overhead several times its size. Instead, each task
pre-aggregates one chunk of texts at a time and packs all terms with the same count and destination
into one string. Spark shuffles these partial counts, unpacks them and sums them.
"""

import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, split

from termlens.functions.text import tokens

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate bytes of tokens that a task aggregates at a time.
CHUNK_BYTES = 16 * 1024**2
# Texts are split on newlines, so no term contains one.
TERM_SEPARATOR = "\n"


def compute_partial_counts(
    docs: DataFrame,
    ns: Sequence[int],
    by: Sequence[str],
    slices: Column,
    *,
    text: str = "lyrics",
    weight: str | None = None,
) -> DataFrame:
    """Compute partial counts, packing ``terms`` that share a group, ``n``, ``slice`` and ``cnt``.

    Each group's terms are hashed into ``slices`` slices. That value must be constant within a group.
    """
    cnt = (col(weight) if weight else lit(1)).cast("bigint")
    tokenized = docs.select(
        *by, slices.alias("slices"), cnt.alias("cnt"), tokens(text).alias("tokens")
    )
    group_fields = (f"`{name}` {dtype}" for name, dtype in tokenized.dtypes[: len(by)])

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            yield from _count_chunk_terms(chunk, ns, by)

    schema = ", ".join([*group_fields, "slice int, cnt bigint, n int, terms string"])
    return tokenized.mapInArrow(count_partition, schema)


def merge_partial_counts(
    partial_counts: DataFrame, by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Sum ``cnt`` per group, ``n`` and ``term``, spreading slices over ``num_partitions`` tasks."""
    group_offset = F.hash(*by).cast("bigint") if by else lit(0)
    with_task_ids = partial_counts.withColumn(
        "task", pmod(group_offset + col("slice"), num_partitions).cast("int")
    )
    term = explode(split("terms", TERM_SEPARATOR)).alias("term")
    counts = with_task_ids.repartitionById(num_partitions, "task").select(
        "task", *by, "n", "cnt", term
    )
    return (
        counts.groupBy("task", *by, "n", "term")
        .agg(F.sum("cnt").alias("cnt"))
        .drop("task")
    )


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        step = max(len(batch) * CHUNK_BYTES // (8 * batch.nbytes + 1), 1)
        for offset in range(0, len(batch), step):
            buffer.append(batch.slice(offset, step))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_chunk_terms(
    chunk: pa.Table, ns: Sequence[int], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    token_lists = chunk["tokens"].combine_chunks()
    encoded = token_lists.flatten().dictionary_encode()
    row_ids = pc.list_parent_indices(token_lists).to_numpy()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_hashes = np.fromiter(
        map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64
    )
    groups = {name: chunk[name].combine_chunks().dictionary_encode() for name in by}
    docs = pa.table(
        {**groups, "slices": chunk["slices"], "cnt": chunk["cnt"]}
    ).combine_chunks()
    word_sep, term_sep = (pa.scalar(sep, words.type) for sep in (" ", TERM_SEPARATOR))
    for n in ns:
        end_row_ids = row_ids[n - 1 :]
        starts = np.flatnonzero(row_ids[: len(end_row_ids)] == end_row_ids)
        if not len(starts):
            continue
        occurrences, word_cols = docs.take(row_ids[starts]), [
            f"word_{offset}" for offset in range(n)
        ]
        for offset, word_col in enumerate(word_cols):
            occurrences = occurrences.append_column(
                word_col, pa.array(word_ids[starts + offset])
            )
        term_groups = occurrences.group_by(
            [*by, "slices", *word_cols], use_threads=False
        )
        # Sort by first word, since adjacent terms with a common prefix compress better.
        counts = term_groups.aggregate([("cnt", "sum")]).sort_by(word_cols[0])
        term_hashes = np.zeros(len(counts), np.int64)
        for word_col in word_cols:
            term_hashes = (
                term_hashes * 1_000_003 + word_hashes[counts[word_col].to_numpy()]
            )
        term = pc.binary_join_element_wise(
            *(words.take(counts[name]) for name in word_cols), word_sep
        )
        slice_ids = (term_hashes % counts["slices"].to_numpy()).astype(np.int32)
        counts = counts.append_column("term", term).append_column(
            "slice", pa.array(slice_ids)
        )
        count_groups = counts.group_by([*by, "slice", "cnt_sum"], use_threads=False)
        packed = count_groups.aggregate([("term", "list")])
        columns = {name: packed[name].cast(chunk[name].type) for name in by} | {
            "slice": packed["slice"],
            "cnt": packed["cnt_sum"],
            "n": np.full(len(packed), n, np.int32),
            "terms": pc.binary_join(packed["term_list"], term_sep),
        }
        yield from pa.table(columns).to_batches()
