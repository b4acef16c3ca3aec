"""Split conversations into bounded-size parts so large ones can be processed across many tasks.

The input has one row per turn: a conversation key, a ``turn`` number, a ``role`` and a ``text``.
Rows are sorted by turn, nulls first, with ties broken by role, text prefix and text hash. Null
roles and texts are treated as empty, and rows with a null key form a single conversation.
"""

import hashlib
import io
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    least,
    left,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from termlens.operators.groups import number_rows
from termlens.operators.joins import skew_join, prepare_stored_lookup_table
from termlens.sources.scratch import materialize_and_count

# Maximum bytes of text per part, unless a single turn is larger.
PART_BYTES = 16 * 1024**2
# Length of the text prefix used to sort rows with the same turn and role.
SORT_PREFIX_CHARS = 64


def _sort_key(row: Column) -> Column:
    prefix = left(row["text"], lit(SORT_PREFIX_CHARS))
    digest = xxhash64(row["text"])
    return struct(row["turn"], row["role"], prefix, digest).alias("order")


def _build_single_parts(rows: DataFrame) -> DataFrame:
    keyed = transform(
        collect_list("row"), lambda row: struct(_sort_key(row), row.alias("row"))
    )
    grouped = (
        rows.repartition("id")
        .groupBy("id")
        .agg(sort_array(keyed)["row"].alias("turns"))
    )
    return grouped.select(
        "id",
        lit(True).alias("is_whole"),
        lit(0).cast("bigint").alias("part"),
        lit(1).cast("bigint").alias("parts"),
        lit(0).cast("bigint").alias("start"),
        size("turns").cast("bigint").alias("size"),
        "turns",
        get("turns", 0).alias("opening"),
        lit(None).cast(rows.schema["row"].dataType).alias("previous"),
    )


def _build_split_parts(rows: DataFrame) -> DataFrame:
    """Group rows into parts, given their conversation's ``size`` and ``span`` (turns per part)."""
    keyed = rows.select(
        "*", _sort_key(col("row")), spark_partition_id().alias("came_from")
    )
    numbered = number_rows(keyed, ["id"], ["order", "came_from"])
    row_num, span = col("place"), col("span")
    turns = sort_array(collect_list(struct("place", "row")))["row"].alias("turns")
    last_turns = numbered.filter(row_num % span == 0).select(
        "id", floor(row_num / span), "row"
    )
    return (
        numbered.groupBy(
            "id", floor((row_num - 1) / span).alias("part"), "size", "span"
        )
        .agg(turns)
        .join(last_turns.toDF("id", "part", "previous"), ["id", "part"], "left")
        .join(
            numbered.filter(row_num == 1).select("id", col("row").alias("opening")),
            "id",
        )
        .withColumn("is_whole", lit(False))
        .withColumns({"parts": ceil(col("size") / span), "start": col("part") * span})
        .drop("span")
    )


def split_into_parts(
    turns: DataFrame, part_turns: int, key: str = "conv_id"
) -> DataFrame:
    """Split conversations into parts of at most ``part_turns`` consecutive ``turns``, one per row.

    ``id`` wraps the key in a struct, making it a null-safe join key. ``part`` is the part index,
    ``parts`` the part count, ``start`` the part's turn offset and ``size`` the conversation's turn
    count. ``opening`` is the conversation's first turn and ``previous`` the turn before the part.
    Filtering on ``is_whole`` prunes the other branch of the plan. Other input columns are ignored.
    """
    string_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    row = struct(col("turn").cast("bigint").alias("turn"), *string_cols)
    rows = turns.select(struct(key), row).toDF("id", "row")
    max_turns_by_size = ceil(PART_BYTES / (F.max(octet_length("row.text")) + 1))
    span = least(max_turns_by_size, lit(part_turns)).alias("span")
    sizes = rows.groupBy("id").agg(count("*").alias("size"), span)
    oversized, num_oversized = materialize_and_count(
        sizes.filter(col("size") > col("span"))
    )
    if not num_oversized:
        return _build_single_parts(rows)
    oversized = prepare_stored_lookup_table(oversized)
    single_parts = _build_single_parts(skew_join(rows, oversized, ["id"], "left_anti"))
    return single_parts.unionByName(
        _build_split_parts(skew_join(rows, oversized, ["id"]))
    )


def _merge_parts(
    batches: Iterator[pa.RecordBatch],
    sums: list[str],
    joins: list[str],
    digests: list[str],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_struct_array())
    for key, conversation_parts in groupby(parts, itemgetter("id")):
        totals = dict.fromkeys(sums, 0)
        buffers = {name: io.StringIO() for name in joins}
        hashers = {name: hashlib.sha256() for name in digests}
        for part in conversation_parts:
            for name in sums:
                totals[name] += part[name].as_py()
            for name in joins:
                buffers[name].write(part[name].as_py())
            for name in digests:
                hashers[name].update(part[name].as_buffer())
        totals |= {name: buffer.getvalue() for name, buffer in buffers.items()}
        totals |= {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.record_batch(
            {name: [value] for name, value in {"id": key, **totals}.items()}
        )


def aggregate_by_conversation(
    parts: DataFrame,
    sums: Mapping[str, Column],
    joins: Mapping[str, Column],
    digests: Mapping[str, Column],
) -> DataFrame:
    """Aggregate non-null per-part values into one row per conversation.

    Returns the key, the summed ``sums``, the concatenated ``joins`` and the hex SHA-256 of the
    concatenated ``digests``. Partial hashes cannot be merged, so the parts of a long conversation
    are hashed sequentially.
    """
    exprs = {name: expr.cast("bigint") for name, expr in sums.items()} | {
        **joins,
        **digests,
    }
    aliased_cols = (expr.alias(name) for name, expr in exprs.items())
    parts = parts.select("id", "is_whole", "part", *aliased_cols)
    hash_cols = {name: sha2(name, 256) for name in digests}
    single_parts = (
        parts.filter("is_whole").withColumns(hash_cols).drop("is_whole", "part")
    )
    ordered = (
        parts.filter(~col("is_whole"))
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    merge = partial(
        _merge_parts, sums=list(sums), joins=list(joins), digests=list(digests)
    )
    return single_parts.union(ordered.mapInArrow(merge, single_parts.schema)).select(
        "id.*", *exprs
    )
