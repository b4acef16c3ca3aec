"""Convert credit records to links, with one row per lyric and credited artist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, size, sort_array

from termlens.functions.names import artist_key, credited_names
from termlens.functions.text import has_token, lowercase
from termlens.operators.groups import with_group_totals
from termlens.operators.joins import allow_skew_split
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize


def mentions(credits: DataFrame) -> DataFrame:
    """Return a ``lyricid`` and ``spelling`` row for each non-null name on a credit record."""
    exploded = credits.select("lyricid", explode(credited_names()).alias("spelling"))
    return exploded.filter(col("spelling").isNotNull())


def extract_credit_mentions(
    credits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``lyricid`` and ``artist`` for each mention with a non-null id, keeping duplicates."""
    artist = artist_key("spelling") if settings.ascii_names else lowercase("spelling")
    valid_mentions = mentions(credits).filter(col("lyricid").isNotNull())
    return valid_mentions.select("lyricid", artist.alias("artist"))


def build_credit_links(credits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return distinct ``lyricid`` and ``artist`` pairs, ignoring the case of credited names."""
    return extract_credit_mentions(credits, settings).distinct()


def with_artist_count(links: DataFrame) -> DataFrame:
    """Add the lyric's ``artist_count`` to each link."""
    return materialize(with_group_totals(links, ["lyricid"], artist_count=count("*")))


def collect_artists_by_lyric(links: DataFrame) -> DataFrame:
    """Collect each lyric's ``artists`` into a sorted array for display. Jobs use links instead."""
    artists_by_lyric = links.groupBy("lyricid").agg(
        sort_array(collect_list("artist")).alias("artists")
    )
    return artists_by_lyric.withColumn("artist_count", size("artists"))


def join_lyrics_to_artists(lyrics: DataFrame, links: DataFrame) -> DataFrame:
    """Join lyrics to links on ``lyricid``, with one row per match. Unmatched rows are dropped."""
    return lyrics.join(links, "lyricid")


def links_with_text(lyrics: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links whose lyric has at least one token."""
    ids_with_tokens = lyrics.filter(has_token("lyrics")).select("lyricid").distinct()
    return links.join(allow_skew_split(ids_with_tokens), "lyricid", "left_semi")


def get_profiled_artists(lyrics: DataFrame, links: DataFrame) -> DataFrame:
    """Return the artists who get a profile, without computing term counts."""
    return links_with_text(lyrics, links).select("artist").distinct()
