"""Shared input readers for the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from termlens.operators.credits import build_credit_links
from termlens.plans.analysis import Analysis
from termlens.settings import DEFAULTS, Settings
from termlens.sources.datasets import Dataset


def read_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue's lyrics, ready for tokenization."""
    return Dataset(spark, data_dir).texts("lyrics")


def read_lyrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lyrics and add ``month_start``: ``added_at`` as recorded, truncated to the month."""
    month_start = trunc(to_date("added_at"), "month")
    return read_lyrics(spark, data_dir).withColumn("month_start", month_start)


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue's credits as lyric-artist links."""
    return build_credit_links(Dataset(spark, data_dir).table("credits"))


def analyse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Analysis:
    """Return an ``Analysis`` of the catalogue's term statistics."""
    dataset = Dataset(spark, data_dir)
    return Analysis.of_catalogue(
        dataset.texts("lyrics"), dataset.table("credits"), settings
    )
