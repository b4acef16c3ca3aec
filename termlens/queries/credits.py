"""Queries for artist credits and lyric attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens.operators import audits
from termlens.operators.counts import count_terms_by_lyric
from termlens.operators.credit_fit import compute_credit_fit
from termlens.operators.credits import (
    collect_artists_by_lyric,
    join_lyrics_to_artists,
    mentions,
    with_artist_count,
)
from termlens.operators.ranking import remove_stop_terms
from termlens.plans import tables
from termlens.queries import sql
from termlens.queries.inputs import analyse, read_links, read_lyrics
from termlens.settings import WORDS_ONLY
from termlens.sources.datasets import Dataset
from termlens.sources.store import Store


def explode_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode credit records into one row per raw artist name."""
    return mentions(Dataset(spark, data_dir).table("credits"))


MENTIONS_SQL = sql.select_mentions("credits")


def normalize_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credited spelling with its normalized artist name and mention count."""
    return audits.spellings(Dataset(spark, data_dir).table("credits"))


SPELLINGS_SQL = f"""
    SELECT spelling, {sql.normalize_artist("spelling")} AS artist, count(*) AS mentions
    FROM ({MENTIONS_SQL}) GROUP BY spelling"""


def artist_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that normalize to the same artist name, flagging lossy normalization."""
    return audits.find_name_collisions(Dataset(spark, data_dir).table("credits"))


NAME_COLLISIONS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY artist) AS spellings,
           strlen(spelling) > length(spelling) AS lossy
    FROM ({SPELLINGS_SQL}) QUALIFY spellings > 1"""


def distinct_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lyric-artist pairs."""
    return read_links(spark, data_dir)


def write_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the lyric-artist bridge table and read it back."""
    return Store.temporary(spark).replace(tables.LINKS, read_links(spark, data_dir))


LINKS_SQL = sql.select_links("credits")


def artists_per_lyric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct artists for each lyric across all of its credit records."""
    return collect_artists_by_lyric(read_links(spark, data_dir))


ARTIST_SETS_SQL = f"""
    SELECT lyricid, list(artist ORDER BY artist) AS artists, count(*)::INT AS artist_count
    FROM ({LINKS_SQL}) GROUP BY lyricid"""


def attribute_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lyrics to their credited artists, returning one row per record and artist."""
    return join_lyrics_to_artists(
        Dataset(spark, data_dir).table("lyrics"), read_links(spark, data_dir)
    )


ATTRIBUTED_RECORDS_SQL = f"SELECT * FROM lyrics JOIN ({LINKS_SQL}) USING (lyricid)"


def attributed_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's full lyrics with the number of artists credited on each lyric."""
    links = with_artist_count(read_links(spark, data_dir))
    artist_lyrics = join_lyrics_to_artists(
        Dataset(spark, data_dir).table("lyrics"), links
    )
    return artist_lyrics.select(
        "artist", "lyricid", "lyrics", col("artist_count").cast("int")
    )


ATTRIBUTED_TEXTS_SQL = f"""
    SELECT unnest(artists) AS artist, lyricid, lyrics, artist_count
    FROM lyrics JOIN ({ARTIST_SETS_SQL}) USING (lyricid)"""


def credit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lyric ID is missing a lyric record, a credit or a valid artist name."""
    dataset = Dataset(spark, data_dir)
    return audits.coverage(dataset.table("lyrics"), dataset.table("credits"))


CREDIT_COVERAGE_SQL = f"""
    SELECT lyricid, coalesce(texts, 0) AS lyric_rows, coalesce(records, 0) AS credit_rows,
           coalesce(sets.artist_count, 0)::BIGINT AS artist_count,
           CASE WHEN texts IS NULL THEN 'no_lyric' WHEN records IS NULL THEN 'no_credit'
                WHEN artists IS NULL THEN 'no_name' ELSE 'linked' END AS status
    FROM (SELECT lyricid, count(*) AS texts FROM lyrics GROUP BY ALL)
    FULL JOIN (SELECT lyricid, count(*) AS records FROM credits GROUP BY ALL) USING (lyricid)
    LEFT JOIN ({ARTIST_SETS_SQL}) AS sets USING (lyricid)
    WHERE lyricid IS NOT NULL"""


def credit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each credited lyric to its artist's other lyrics.

    Stop words are excluded. A low fit suggests an incorrect credit that distorts the artist's
    profile, while a high fit indicates a typical lyric.
    """
    counts = count_terms_by_lyric(read_lyrics(spark, data_dir), WORDS_ONLY.ns)
    filtered_counts = remove_stop_terms(
        counts, analyse(spark, data_dir, WORDS_ONLY).stop_terms
    )
    return compute_credit_fit(filtered_counts, read_links(spark, data_dir))


CREDIT_FITS_SQL = f"""{sql.ANALYSIS},
    vectors AS (
        SELECT artist, lyricid, term, count(*) AS cnt
        FROM terms ANTI JOIN stop USING (n, term) JOIN links USING (lyricid)
        WHERE n = 1 GROUP BY ALL),
    lengths AS (SELECT artist, lyricid, sqrt(sum(cnt * cnt)) AS length FROM vectors GROUP BY ALL),
    others AS (
        SELECT artist, own.lyricid, term, sum(cnt) AS elsewhere
        FROM lengths AS own JOIN vectors USING (artist)
        WHERE own.lyricid <> vectors.lyricid GROUP BY ALL),
    projections AS (
        SELECT artist, lyricid,
               coalesce(sum(cnt * elsewhere), 0) / sqrt(sum(elsewhere * elsewhere)) AS projection
        FROM others LEFT JOIN vectors USING (artist, lyricid, term) GROUP BY ALL)
    SELECT artist, lyricid, count(*) OVER (PARTITION BY artist) - 1 AS other_lyrics,
           projection / length AS fit
    FROM lengths LEFT JOIN projections USING (artist, lyricid)"""
