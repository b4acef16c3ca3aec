"""Read and write deliveries: folders of uncompressed and gzipped JSON Lines files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from termlens.sources.sizes import TASK_BYTES

# Approximate gzip compression ratio for text.
GZIP_RATIO = 4


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files at ``path`` as ``file_name`` and ``raw_line`` rows, splitting only on LF."""
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines_df.select("_metadata.file_name", col("value").alias("raw_line"))


@dataclass(frozen=True)
class Delivery:
    """A set of input files, summarized from their paths, sizes and modification times.

    Attributes:
        path: A file, a folder or a glob pattern.
        fingerprint: A hash that changes when a file is added, removed or rewritten.
        text_bytes: The estimated total uncompressed size.
        largest_unsplittable: The estimated uncompressed size of the largest gzip file.
    """

    path: str
    fingerprint: str
    text_bytes: int
    largest_unsplittable: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Delivery":
        """Build a delivery from the file metadata at ``path``, without reading file contents."""
        files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        uncompressed_bytes = when(
            col("path").endswith(".gz"), col("length") * GZIP_RATIO
        )
        fingerprint, text_bytes, largest_unsplittable = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime")),
            F.sum(coalesce(uncompressed_bytes, "length")),
            F.max(uncompressed_bytes),
        ).first()
        return cls(path, str(fingerprint), text_bytes or 0, largest_unsplittable or 0)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all lines, repartitioning if a large unsplittable gzip file would cause skew."""
        lines_df = read_lines(spark.read, self.path)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, self.text_bytes // TASK_BYTES
        )
        is_skewed = self.largest_unsplittable > 2 * self.text_bytes / num_partitions
        return lines_df.repartition(num_partitions) if is_skewed else lines_df


def write_delivery(lines_df: DataFrame, path: str) -> None:
    """Write archived lines to a new folder, gzipping those from about half of the source files.

    Each task writes its own files, so a large source file is never shuffled into a single task.
    """
    use_gzip = xxhash64("file_name") < 0
    for subdir, codec, predicate in (
        ("plain", "none", ~use_gzip),
        ("gzipped", "gzip", use_gzip),
    ):
        lines_df.filter(predicate).select("raw_line").write.text(
            f"{path}/{subdir}", compression=codec
        )
