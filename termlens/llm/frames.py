"""DataFrame helpers shared by the corpus operators."""

import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, shiftright, struct, zeroifnull
from pyspark.sql.types import StructType

from termlens.llm import arrays
from termlens.sources.sizes import is_small, get_shuffle_partitions

Kernel = Callable[..., pa.Array]

# Prefix sums split each group into roughly this many buckets per shuffle partition.
BUCKETS_PER_PARTITION = 4


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Larger ones already have enough splits."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(parallelism) if is_small(docs) else docs


def make_text_udf(
    kernel: Kernel, result_type: str, slice_bytes: int = arrays.SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF applying ``kernel`` to slices of a text column and any extra columns."""

    @arrow_udf(result_type)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = arrays.slices(columns[0], slice_bytes)
        results = [
            kernel(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return apply_kernel


def with_kernel_columns(
    docs: DataFrame,
    text: str,
    kernel: Kernel,
    schema: str,
    slice_bytes: int = arrays.SLICE_BYTES,
) -> DataFrame:
    """Add the fields that ``kernel`` computes from each text, without a shuffle."""
    result = make_text_udf(kernel, schema, slice_bytes)(text)
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def with_lookup(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns derived from each match (a struct, or null).

    The join is null-safe, on ``key`` and the first lookup column. Other column names cannot clash.
    """
    key_col = f"key_{uuid.uuid4().hex}"
    match_col = f"found_{uuid.uuid4().hex}"
    packed = lookup_df.select(lookup_df.columns[0], struct("*")).toDF(
        key_col, match_col
    )
    joined = df.join(packed, col(key).eqNullSafe(col(key_col)), "left")
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(
        key_col, match_col
    )


def with_prefix_sum(
    df: DataFrame, value: Column, by: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group.

    Rows are sorted by ``order``, which must have low cardinality, then by the 64-bit hash ``draw``.
    Summing within hash-range buckets avoids sending a whole group to one task. Reads ``df`` twice.
    """
    bucket_bits = (BUCKETS_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    bucketed = df.withColumn("lot", shiftright("draw", 64 - bucket_bits))
    keys = [*by, *order, "lot"]
    preceding = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*by).orderBy(*order, "lot").rowsBetween(*preceding)
    )
    row_window = Window.partitionBy(*keys).orderBy("draw").rowsBetween(*preceding)
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(value).alias("lot_sum"))
        .select(*keys, F.sum("lot_sum").over(bucket_window).alias("before"))
    )
    prefix_sum = zeroifnull("before") + zeroifnull(F.sum(value).over(row_window))
    return (
        bucketed.join(bucket_offsets, keys).withColumn("before", prefix_sum).drop("lot")
    )


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))
