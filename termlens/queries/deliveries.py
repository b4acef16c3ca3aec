"""Queries that ingest JSON Lines deliveries and build tables and top-term lists from them."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.profiles import served_entries
from termlens.plans.build import Build
from termlens.plans.ingest import audit_delivery, ingest
from termlens.queries import sql
from termlens.sources.datasets import Dataset
from termlens.sources.deliveries import Delivery, write_delivery
from termlens.sources.jsonl import CREDIT_FEED, LYRIC_FEED, get_valid_records
from termlens.sources.scratch import create_scratch_folder
from termlens.sources.store import Store


def write_delivery_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table of archived raw lines as delivery files and return their directory."""
    delivery_dir = create_scratch_folder(spark)
    write_delivery(Dataset(spark, data_dir).texts(table_name), delivery_dir)
    return delivery_dir


def _read_delivered_lines(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return Delivery.at(spark, write_delivery_files(spark, data_dir, table_name)).lines(
        spark
    )


def scan_lyrics_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the lyric files without persisting them."""
    return get_valid_records(
        _read_delivered_lines(spark, data_dir, "raw_lyrics"), LYRIC_FEED
    )


def ingest_lyric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lyric files into a typed table, quarantining malformed lines."""
    lines = _read_delivered_lines(spark, data_dir, "raw_lyrics")
    return ingest(Store.temporary(spark), lines, LYRIC_FEED)


DELIVERED_LYRICS_SQL = f"SELECT * FROM {sql.DELIVERED_LYRICS}"


def scan_credits_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the credit files without persisting them."""
    return get_valid_records(
        _read_delivered_lines(spark, data_dir, "raw_credits"), CREDIT_FEED
    )


def ingest_credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the credit files into a typed table, quarantining malformed lines."""
    lines = _read_delivered_lines(spark, data_dir, "raw_credits")
    return ingest(Store.temporary(spark), lines, CREDIT_FEED)


DELIVERED_CREDITS_SQL = f"SELECT * FROM {sql.DELIVERED_CREDITS}"


def validate_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file that would fail a strict build or add no data."""
    dataset = Dataset(spark, data_dir)
    lines = {
        LYRIC_FEED: dataset.texts("raw_lyrics"),
        CREDIT_FEED: dataset.texts("raw_credits"),
    }
    return audit_delivery(Store.temporary(spark), lines)


DELIVERY_REPORT_SQL = f"""
    SELECT feed, file_name, count(*) AS line_count,
           count(*) FILTER (verdict = 'good') AS good,
           count(*) FILTER (verdict = 'blank') AS blank,
           count(*) FILTER (verdict = 'bad') AS bad,
           count(*) FILTER (verdict = 'good' AND lyricid IS NULL) AS no_id,
           count(*) FILTER (verdict = 'good' AND is_empty) AS no_content,
           min(line_id) FILTER (verdict = 'bad') AS first_bad,
           bool_and(verdict <> 'bad') AS accepted
    FROM (SELECT 'lyrics' AS feed, file_name, line_id, verdict, lyricid, lyrics IS NULL AS is_empty
          FROM {sql.CLASSIFIED_LYRIC_LINES}
          UNION ALL
          SELECT 'credits', file_name, line_id, verdict, lyricid,
                 list_count([entry.artistname FOR entry IN coalesce(artists, [artist])]) = 0
          FROM {sql.CLASSIFIED_CREDIT_LINES})
    GROUP BY feed, file_name"""


def link_credits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the lyric-artist links from the credit files."""
    credits_dir = write_delivery_files(spark, data_dir, "raw_credits")
    return Build(Store.temporary(spark)).link_credits(credits_dir)


DELIVERED_LINKS_SQL = sql.select_links(sql.DELIVERED_CREDITS)


def corpus_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the corpus counts for the lyric files and return them with a stop-term flag."""
    lyrics_dir = write_delivery_files(spark, data_dir, "raw_lyrics")
    return Build(Store.temporary(spark)).count_corpus(lyrics_dir)


DELIVERED_TOTALS_SQL = sql.DELIVERY_ANALYSIS + sql.FLAGGED_TOTALS


def _build_count_lists(build: Build, data_dir: str) -> DataFrame:
    spark = build.store.spark
    lyrics_dir = write_delivery_files(spark, data_dir, "raw_lyrics")
    build.link_credits(write_delivery_files(spark, data_dir, "raw_credits"))
    build.count_corpus(lyrics_dir)
    return build.count_artists(lyrics_dir)


def artist_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist each artist's top terms by count, with and without stop terms."""
    return _build_count_lists(Build(Store.temporary(spark)), data_dir)


DELIVERED_COUNT_LISTS_SQL = f"""{sql.DELIVERY_ANALYSIS}
    SELECT artist, n, nontrivial, rnk, term, value::BIGINT AS cnt
    FROM lists WHERE metric = 'count'"""


def artist_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist each artist's top terms by TF-IDF score, with and without stop terms."""
    build = Build(Store.temporary(spark))
    _build_count_lists(build, data_dir)
    return build.score_artists()


DELIVERED_SCORE_LISTS_SQL = f"""{sql.DELIVERY_ANALYSIS}
    SELECT artist, n, nontrivial, rnk, term, value AS score FROM lists WHERE metric = 'tfidf'"""


def build_all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the files and return the entries of each artist's four served lists."""
    lyrics_dir = write_delivery_files(spark, data_dir, "raw_lyrics")
    credits_dir = write_delivery_files(spark, data_dir, "raw_credits")
    return served_entries(Build(Store.temporary(spark)).run(lyrics_dir, credits_dir))


DELIVERED_ENTRIES_SQL = f"{sql.DELIVERY_ANALYSIS} SELECT * FROM served"
