"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators import sketches
from termlens.operators.terms import explode_terms
from termlens.plans import tables
from termlens.queries.inputs import (
    analyse,
    read_links,
    read_lyrics,
    read_lyrics_by_month,
)
from termlens.settings import DEFAULTS
from termlens.sources.datasets import Dataset
from termlens.sources.store import Store


def approx_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stop lists in bounded memory, without exact counts for the whole vocabulary."""
    return sketches.find_heavy_hitters(
        read_lyrics(spark, data_dir), DEFAULTS.ns, DEFAULTS.stop_k
    )


def approx_artist_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words and phrases per artist."""
    lyrics = read_lyrics(spark, data_dir)
    links = read_links(spark, data_dir)
    return sketches.estimate_vocabulary_sizes(lyrics, links, DEFAULTS.ns)


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly vocabulary growth from one persisted sketch per month."""
    summaries = sketches.month_summaries(
        read_lyrics_by_month(spark, data_dir), DEFAULTS.ns
    )
    stored_summaries = Store.temporary(spark).replace(tables.MONTH_SUMMARIES, summaries)
    return sketches.estimate_vocabulary_growth(stored_summaries)


def approx_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corpus counts for the terms in incoming lyrics from a persisted count-min sketch."""
    sketch = sketches.build_count_min_sketch(read_lyrics(spark, data_dir), DEFAULTS.ns)
    stored_sketch = Store.temporary(spark).replace(tables.TOTALS_SKETCH, sketch)
    incoming_terms = explode_terms(
        Dataset(spark, data_dir).texts("lyric_updates"), DEFAULTS.ns
    )
    return sketches.estimate_totals(incoming_terms.distinct(), stored_sketch)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the positive scores to show what counts as a high score."""
    return sketches.score_percentiles(analyse(spark, data_dir).scores)
