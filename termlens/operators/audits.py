"""Data quality checks for input problems that would fail a build or silently distort its results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    unhex,
    when,
)

from termlens.functions.names import NON_ASCII, artist_key
from termlens.functions.text import tokens
from termlens.operators.credits import build_credit_links, mentions
from termlens.operators.groups import with_group_totals
from termlens.sources.jsonl import BAD, BLANK, GOOD, Feed, classify_lines


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Classify numbered lines and flag good ones with no id or content. Only bad lines keep text."""
    is_good = col("verdict") == GOOD
    return classify_lines(lines, feed).select(
        lit(feed.name).alias("feed"),
        "file_name",
        "line_id",
        "verdict",
        (is_good & col("lyricid").isNull()).alias("no_id"),
        (is_good & ~feed.has_content()).alias("no_content"),
        when(col("verdict") == BAD, col("raw_line")).alias("raw_line"),
    )


def build_file_report(validated_lines: DataFrame) -> DataFrame:
    """Count validation results per feed and file. A file is ``accepted`` if it has no bad lines."""
    verdict = col("verdict")
    report = validated_lines.groupBy("feed", "file_name").agg(
        count("*").alias("line_count"),
        *(count_if(verdict == label).alias(label) for label in (GOOD, BLANK, BAD)),
        count_if("no_id").alias("no_id"),
        count_if("no_content").alias("no_content"),
        F.min(when(verdict == BAD, col("line_id"))).alias("first_bad"),
    )
    return report.withColumn("accepted", col(BAD) == 0)


def coverage(lyrics: DataFrame, credits: DataFrame) -> DataFrame:
    """Count lyric rows, credit rows and artists per id, with a ``status`` for any missing data."""
    sources = {
        "lyric_rows": lyrics,
        "credit_rows": credits,
        "artist_count": build_credit_links(credits),
    }
    lyric_ids, credit_ids, link_ids = (
        df.select("lyricid", lit(source).alias("side"))
        for source, df in sources.items()
    )
    status = (
        when(col("lyric_rows") == 0, "no_lyric")
        .when(col("credit_rows") == 0, "no_credit")
        .when(col("artist_count") == 0, "no_name")
        .otherwise("linked")
    )
    return (
        lyric_ids.union(credit_ids)
        .union(link_ids)
        .filter(col("lyricid").isNotNull())
        .groupBy("lyricid")
        .agg(*(count_if(col("side") == source).alias(source) for source in sources))
        .withColumn("status", status)
    )


def find_duplicate_ids(lyrics: DataFrame) -> DataFrame:
    """Find ids with multiple rows, counting their distinct texts and the tokens duplicates add.

    Texts are compared by their SHA-256 digests to avoid shuffling the full text.
    """
    token_count = coalesce(array_size(tokens("lyrics")), lit(0))
    versions = (
        lyrics.filter(col("lyricid").isNotNull())
        .groupBy("lyricid", unhex(sha2("lyrics", 256)).alias("digest"))
        .agg(count("*").alias("copies"), F.max(token_count).alias("length"))
    )
    copies = col("copies")
    return (
        versions.groupBy("lyricid")
        .agg(
            F.sum(copies).alias("row_count"),
            count("digest").alias("text_count"),
            F.sum(copies * col("length")).alias("tokens"),
            F.sum((copies - 1) * col("length")).alias("surplus_tokens"),
        )
        .filter(col("row_count") > 1)
    )


def spellings(credits: DataFrame) -> DataFrame:
    """Return each credited ``spelling`` with its ``artist`` key and number of ``mentions``."""
    mention_counts = (
        mentions(credits).groupBy("spelling").agg(count("*").alias("mentions"))
    )
    return mention_counts.select(
        "spelling", artist_key("spelling").alias("artist"), "mentions"
    )


def find_name_collisions(credits: DataFrame) -> DataFrame:
    """Find spellings that share an artist key. ``lossy`` ones lose non-ASCII characters in it."""
    is_lossy = col("spelling").rlike(NON_ASCII)
    return (
        with_group_totals(spellings(credits), ["artist"], spellings=count("*"))
        .filter(col("spellings") > 1)
        .select("spelling", "artist", "mentions", "spellings", is_lossy.alias("lossy"))
    )
