"""Per-group operations that stay parallel when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from termlens.operators.joins import prepare_lookup_table, allow_skew_split
from termlens.sources.scratch import materialize
from termlens.sources.sizes import (
    estimate_costly_step_partitions,
    get_shuffle_partitions,
)

# Rows per tile in a self-join, which limits how many rows share a join key on each side.
TILE_ROWS = 512


def top_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rnk``.

    Each task limits every group to ``k`` rows before the shuffle. Spark does this automatically
    for small ``k``; for larger values, groups are first limited within salted buckets.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(*df.columns), get_shuffle_partitions(df))
        df = _top_rows_by_window(df, [*by, salt], order_by, k).drop("rnk")
    return _top_rows_by_window(df, by, order_by, k)


def _top_rows_by_window(
    df: DataFrame, by: Sequence[Column | str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    ranked = df.withColumn(
        "rnk", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col("rnk") <= k).withColumn("rnk", col("rnk").cast("bigint"))


def with_group_totals(df: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Add group aggregates to each row. ``df`` is read twice; rows with null keys are dropped.

    A window would send each group to a single task, whereas this join can split skewed groups.
    """
    aggregates = (total.alias(name) for name, total in totals.items())
    return df.join(allow_skew_split(df.groupBy(*by).agg(*aggregates)), list(by))


def number_rows(df: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. ``order_by`` must have no ties.

    Rows are range-partitioned so that a skewed group spans multiple tasks. A row's number is its
    position within the group in its partition plus the group's row count in earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"range": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    preceding_rows = F.sum("size").over(Window.partitionBy(*by).orderBy("range")) - col(
        "size"
    )
    offsets = (
        partitioned.groupBy(*by, "range")
        .agg(F.min("position").alias("start"), count("*").alias("size"))
        .select(*by, "range", (preceding_rows + 1 - col("start")).alias("offset"))
    )
    return partitioned.join(prepare_lookup_table(offsets), [*by, "range"]).select(
        *df.columns, (col("position") + col("offset")).alias("place")
    )


def pair_within_groups(
    df: DataFrame, key: str, id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Pair rows that share a ``key``, as structs ``a`` and ``b`` with ``a[id_col] < b[id_col]``.

    Use this when the output itself is pairs, after pruning rows that cannot match. Each group is
    split into tiles of about ``tile_rows`` rows, and each pair of tiles gets its own join key, so
    the self-join of a large group runs across multiple tasks.
    """
    payload = struct(*(name for name in df.columns if name != key))
    num_tiles = ceil(col("group_rows") / tile_rows)
    tiled = (
        with_group_totals(df, [key], group_rows=count("*"))
        .filter(col("group_rows") > 1)
        .withColumn("tile", pmod(xxhash64(id_col), num_tiles))
        .withColumn("facing", explode(sequence(lit(0), num_tiles - 1)))
    )
    join_keys = [key, "tile_a", "tile_b"]
    num_partitions = estimate_costly_step_partitions(df)
    left = (
        tiled.select(key, "tile", "facing", payload)
        .toDF(*join_keys, "a")
        .repartition(num_partitions, *join_keys)
    )
    right = (
        tiled.select(key, "facing", "tile", payload)
        .toDF(*join_keys, "b")
        .repartition(num_partitions, *join_keys)
    )
    is_ordered = col("a")[id_col] < col("b")[id_col]
    return left.join(right, join_keys).filter(is_ordered).select(key, "a", "b")


def pair_above_threshold(
    df: DataFrame,
    key: str,
    id_col: str,
    weight_col: str,
    threshold: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``pair_within_groups``, for pairs whose ``weight_col`` product is at least ``threshold``.

    Groups are tiled by descending weight. Two tiles are joined only if the product of their
    maximum weights reaches the threshold.
    """
    ranked = number_rows(
        df.withColumn("weakness", -col(weight_col)), [key], ["weakness", id_col]
    )
    tiled = ranked.withColumn("tile", floor((col("place") - 1) / tile_rows))
    tile_maxima = tiled.filter((col("place") - 1) % tile_rows == 0).select(
        key, "tile", weight_col
    )
    tile_maxima = materialize(tile_maxima)
    join_keys = [key, "tile_a", "tile_b"]
    num_partitions = estimate_costly_step_partitions(df)
    tile_pairs = (
        tile_maxima.toDF(key, "tile_a", "top_a")
        .join(tile_maxima.toDF(key, "tile_b", "top_b"), key)
        .filter(col("top_a") * col("top_b") >= threshold)
        .select(*join_keys)
    )
    payload = struct(*(name for name in df.columns if name != key))
    left, right = (
        tiled.select(key, col("tile").alias(f"tile_{side}"), payload.alias(side))
        .join(tile_pairs, [key, f"tile_{side}"])
        .repartition(num_partitions, *join_keys)
        for side in "ab"
    )
    a, b = col("a"), col("b")
    is_match = (a[id_col] < b[id_col]) & (a[weight_col] * b[weight_col] >= threshold)
    return left.join(right, join_keys).filter(is_match).select(key, "a", "b")
