"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.sizes import TASK_BYTES, estimate_input_bytes

CREDIT_COLUMNS = (
    "artists array<struct<artistname:string>>, artist struct<artistname:string>"
)
LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"
CREDIT_SCHEMA = f"lyricid string, {CREDIT_COLUMNS}, added_at timestamp_ntz"

SCHEMAS = {
    "lyrics": "lyricid string, lyrics string, added_at timestamp_ntz",
    "credits": CREDIT_SCHEMA,
    "raw_lyrics": LINE_SCHEMA,
    "raw_credits": LINE_SCHEMA,
    "lyric_updates": (
        "update_id bigint, lyricid string, lyrics string, withdrawn boolean,"
        " changed_at timestamp_ntz"
    ),
    "credit_updates": CREDIT_SCHEMA,
    "lookup_requests": (
        "request_id bigint, artist string, view_mode string, requested_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
}


@dataclass(frozen=True)
class Dataset:
    """A folder of input tables."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def texts(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for parsing or tokenizing its text.

        Text processing costs far more than the scan, so a table too small to give every core a
        row group or a file is repartitioned across all cores. Larger tables are not repartitioned.
        """
        df = self.table(name)
        cores = self.spark.sparkContext.defaultParallelism
        needs_repartition = (
            estimate_input_bytes(df) < cores * TASK_BYTES
            and len(df.inputFiles()) < cores
        )
        return df.repartition(cores) if needs_repartition else df
