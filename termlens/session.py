"""SparkSession factory with the recommended configuration for termlens jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Master, memory and shuffle partitions are deployment-specific, so they are left to spark-submit.
RECOMMENDED = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Term counts have far more keys than the first-level aggregation hash map can hold.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Keep Arrow batches small: the JVM and the Python worker each hold several copies of a batch.
    ARROW_BATCH_SETTING: "4m",
    # Streaming state can hold a full vocabulary or all links, so keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterations and micro-batches repeat their plans, so minimize planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(
    app_name: str = "termlens", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**RECOMMENDED, **(conf or {})}).getOrCreate()
