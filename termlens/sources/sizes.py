"""Estimate a query's input size and partition counts without executing it."""

import math

from pyspark.sql import DataFrame

# Input bytes per task: the default size of both a file split and a Parquet row group.
TASK_BYTES = 128 * 1024**2
# Below this size, profiling the data to choose a better plan costs more than it saves.
SMALL_INPUT_BYTES = 32 * 1024**2
# Input bytes per task for compute-intensive steps.
COSTLY_TASK_BYTES = 1024**2
# Compressed text bytes per task for in-memory term aggregation, and the maximum task count.
COUNTING_TASK_BYTES = 4 * 1024**2
MAX_COUNTING_TASKS = 2**15
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows``. Unknown sizes are treated as huge."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough that the simplest plan is the fastest."""
    return estimate_input_bytes(rows) < SMALL_INPUT_BYTES


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(rows.sparkSession.conf.get(SHUFFLE_SETTING))


def estimate_costly_step_partitions(rows: DataFrame) -> int:
    """Return an explicit partition count for a step whose input size understates its cost."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(rows),
        max(cores, estimate_input_bytes(rows) // COSTLY_TASK_BYTES),
    )


def estimate_term_count_partitions(texts_df: DataFrame) -> int:
    """Return the shuffle partition count, increased if a partition's terms would exceed memory."""
    input_bytes = estimate_input_bytes(texts_df)
    if input_bytes >= texts_df.sparkSession._jconf.defaultSizeInBytes():
        return get_shuffle_partitions(texts_df)
    return max(
        get_shuffle_partitions(texts_df),
        min(input_bytes // COUNTING_TASK_BYTES, MAX_COUNTING_TASKS),
    )


def round_up_to_core_multiple(rows: DataFrame, tasks: float) -> int:
    """Round ``tasks`` up to a positive multiple of the core count to balance load across cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(tasks / cores), 1)


def avoid_small_files(rows: DataFrame) -> DataFrame:
    """Repartition a small table to one file per core if Spark would not coalesce its partitions."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    coalesce_enabled = all(
        spark.conf.get(setting) == "true" for setting in AQE_COALESCE_SETTINGS
    )
    if coalesce_enabled or get_shuffle_partitions(rows) <= cores or not is_small(rows):
        return rows
    return rows.repartition(cores)
