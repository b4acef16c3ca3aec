"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Scratch tables survive executor loss. Each has its own folder, which is deleted on application
exit, or earlier by ``release`` or at the end of a ``scratch_scope``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from termlens.sources.filesystem import Folder
from termlens.sources.sizes import avoid_small_files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Term tables compress much better with this codec than with the default.
COMPRESSION = "zstd"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set unless in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _new_folder(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    root = Folder(spark, get_shared_root(spark))
    name = f"termlens-{uuid.uuid4().hex}"
    cleanup = root.create_temporary(name)
    if scope := _scope.get():
        scope.callback(cleanup)
    return root.locate(name), cleanup


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder and return its path."""
    return _new_folder(spark)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block when it exits. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` or the original session.

    This avoids recomputation and truncates lineage. It also gives the planner the actual table
    size, so a join broadcasts the table only if it is small and can otherwise split skewed keys.
    """
    return _write_and_read_back(avoid_small_files(rows), spark or rows.sparkSession)


def _write_and_read_back(rows: DataFrame, spark: SparkSession) -> DataFrame:
    folder, cleanup = _new_folder(spark)
    rows.write.parquet(f"{folder}/rows", compression=COMPRESSION)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results, which must no longer be in use. Ignore other DataFrames."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass.

    Metrics are observed in the write tasks, which are each counted once. A task upstream of a
    shuffle would be double-counted if it were rerun after executor loss.
    """
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    observed_df = avoid_small_files(rows).observe(observation, *metric_cols)
    return _write_and_read_back(observed_df, rows.sparkSession), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_and_measure(rows, size=count("*"))
    return materialized_df, metrics["size"]
