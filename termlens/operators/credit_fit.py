"""Cosine similarity between each credited lyric and the artist's other lyrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, sqrt, when

from termlens.operators.groups import with_group_totals
from termlens.operators.joins import prepare_lookup_table, prepare_stored_lookup_table
from termlens.sources.scratch import materialize, release


def _dot(left: str, right: str) -> Column:
    """Sum products as decimals, so subtracting one lyric from a large total loses no precision."""
    return F.sum(col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)"))


def compute_credit_fit(word_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``other_lyrics`` and the leave-one-out ``fit`` for each link whose lyric has a word.

    ``word_counts`` has the ``cnt`` of each ``lyricid`` and ``term``. ``other_lyrics`` counts the
    artist's other lyrics that have a word. ``fit`` is the cosine similarity between the lyric and
    their sum, or null if there are none. That sum is the artist's total vector minus the lyric, so
    the cosine follows from three dot products and needs no pairwise comparison of lyrics.
    """
    vectors = materialize(word_counts.select("lyricid", "term", "cnt"))
    credited = vectors.join(prepare_lookup_table(links), "lyricid")
    artist_vectors = materialize(
        credited.groupBy("artist", "term").agg(F.sum("cnt").alias("in_work"))
    )
    products = materialize(
        credited.join(prepare_stored_lookup_table(artist_vectors), ["artist", "term"])
        .groupBy("artist", "lyricid")
        .agg(_dot("cnt", "cnt").alias("own"), _dot("cnt", "in_work").alias("mixed"))
    )
    release(vectors)
    artist_sq_norms = prepare_lookup_table(
        artist_vectors.groupBy("artist").agg(_dot("in_work", "in_work").alias("whole"))
    )
    lyric_stats = with_group_totals(products, ["artist"], other_lyrics=count("*") - 1)
    lyric_sq = col("own")
    dot = col("mixed")
    artist_sq = col("whole")
    cosine = (dot - lyric_sq).cast("double") / (
        sqrt(lyric_sq) * sqrt(artist_sq - dot - dot + lyric_sq)
    )
    fit = when(col("other_lyrics") > 0, least(cosine, lit(1.0))).alias("fit")
    return lyric_stats.join(artist_sq_norms, "artist").select(
        "artist", "lyricid", "other_lyrics", fit
    )
