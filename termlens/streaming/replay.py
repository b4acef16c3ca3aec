"""Backfill streaming jobs by replaying archived tables as incoming files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from termlens.sources.filesystem import Folder
from termlens.sources.scratch import create_scratch_folder
from termlens.streaming.runner import await_all


class Replay:
    """Simulates scheduled runs by delivering rows in batches (waves), running jobs after each."""

    def __init__(self, spark: SparkSession, num_waves: int = 3) -> None:
        self.waves = num_waves
        self._folder = Folder(spark, create_scratch_folder(spark))
        self._inboxes = 0

    def inbox(self, df: DataFrame, file_format: str = "parquet") -> str:
        """Stage ``df`` partitioned by wave, and return the source path for a stream to watch."""
        inbox_id, self._inboxes = self._inboxes, self._inboxes + 1
        staged_df = df.withColumn(
            "wave", pmod(monotonically_increasing_id(), self.waves)
        )
        staged_df.write.partitionBy("wave").save(
            self._folder.locate(f"pending/{inbox_id}"), file_format
        )
        self._folder.create_folder(f"arrived/{inbox_id}")
        return self._folder.locate(f"arrived/{inbox_id}")

    def run(self, *jobs: Callable[[], StreamingQuery]) -> None:
        """Deliver each wave, then start the jobs from their checkpoints and await termination."""
        for wave in range(self.waves):
            self.deliver(wave)
            await_all(*(start_job() for start_job in jobs))

    def deliver(self, wave: int) -> None:
        """Move one wave's staged files into the watched source folders."""
        for inbox_id in range(self._inboxes):
            pending_path = f"pending/{inbox_id}/wave={wave}"
            if self._folder.exists(pending_path):
                self._folder.rename(pending_path, f"arrived/{inbox_id}/{wave}")
