"""Shared streaming utilities: file sources and exactly-once micro-batch writes to a store."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from termlens.sources.datasets import SCHEMAS
from termlens.sources.scratch import scratch_scope
from termlens.sources.sizes import SHUFFLE_SETTING
from termlens.sources.store import Store

POLL_SECONDS = 5
# Number of salt buckets for partial deduplication before the final, global pass.
DEDUP_SALT_BUCKETS = 64


@dataclass(frozen=True)
class Runner:
    """Runs streaming queries that write their output and checkpoints to a store.

    Attributes:
        store: The output store. Only one stream may write to it at a time.
        interval: The trigger interval, such as ``"1 minute"``. If unset, a query processes all
            available files and stops, then resumes from its checkpoint when restarted.
        batch_bytes: The soft limit on input bytes per source in each micro-batch.
        state_partitions: The number of state partitions, which cannot change after the first run.
            Defaults to the session's shuffle partition count.
        first_fold: The number of batches before the first compaction. It runs again whenever the
            batch count doubles, so all compactions together write about twice the ingested data.
    """

    store: Store
    interval: str | None = None
    batch_bytes: int = 256 * 1024**3
    state_partitions: int | None = None
    first_fold: int = 16

    @cached_property
    def _session(self) -> SparkSession:
        """A clone of the store's session, so that setting state partitions affects no other job."""
        shared_conf = self.store.spark.conf
        session = self.store.spark.newSession()
        for setting, value in shared_conf.getAll.items():
            if shared_conf.isModifiable(setting):
                session.conf.set(setting, value)
        if self.state_partitions:
            session.conf.set(SHUFFLE_SETTING, self.state_partitions)
        return session

    def reader(self) -> DataStreamReader:
        """Return a reader configured for streaming file sources."""
        options = {"maxBytesPerTrigger": self.batch_bytes, "recursiveFileLookup": True}
        return self._session.readStream.options(**options)

    def read(self, table_name: str, path: str) -> DataFrame:
        """Stream Parquet files from ``path`` using the input table's declared schema."""
        return self.reader().schema(SCHEMAS[table_name]).parquet(path)

    def spread(self, texts_df: DataFrame) -> DataFrame:
        """Repartition texts across all cores, since a micro-batch may contain only one file."""
        return texts_df.repartition(self.store.spark.sparkContext.defaultParallelism)

    def writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer with this runner's trigger and the checkpoint location for ``name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.store.folder.locate(f"_streams/{name}")
        return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        compact: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Run ``process_batch`` on each batch's new and updated rows, and ``compact`` when due.

        Writes are committed atomically with the batch id. If Spark replays a committed batch after
        a restart, it goes to a no-op sink, which restores streaming state without duplicate writes.
        """
        last_batch_key = f"stream:{name}"

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == self.store.note(last_batch_key):
                batch_df.write.format("noop").mode("append").save()
                return
            periods, remainder = divmod(batch_id + 1, self.first_fold)
            with scratch_scope(), self.store.atomic():
                process_batch(batch_df)
                if compact and not remainder and periods.bit_count() == 1:
                    compact()
                self.store.set_note(last_batch_key, batch_id)

        return (
            self.writer(name, stream_df)
            .outputMode("update")
            .foreachBatch(process_batch_once)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch, no matter how late its duplicates arrive.

    A salted first pass spreads hot rows across tasks, so few duplicates reach the final pass.
    """
    salted_df = stream_df.withColumn("lane", spark_partition_id() % DEDUP_SALT_BUCKETS)
    return salted_df.dropDuplicates().drop("lane").dropDuplicates()
