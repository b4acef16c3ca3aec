"""Keyword-in-context concordance: every occurrence of an artist's top terms, with its context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    least,
    lit,
    posexplode,
    size,
    spark_partition_id,
    split,
    struct,
    when,
)

from termlens.functions.text import extract_raw_tokens, tokens
from termlens.operators.counts import SHUFFLE_WIDTH_FACTOR
from termlens.operators.joins import broadcast_subset_filter, is_broadcast_enabled
from termlens.sources.scratch import materialize
from termlens.sources.sizes import is_small, get_shuffle_partitions

CONTEXT_WORDS = 5


def _range_partition_by_artist(texts: DataFrame) -> DataFrame:
    """Range-partition large inputs by artist. Artists with many texts span several partitions."""
    if is_small(texts):
        return texts
    with_partition_id = texts.withColumn("came_from", spark_partition_id())
    num_partitions = SHUFFLE_WIDTH_FACTOR * get_shuffle_partitions(texts)
    return with_partition_id.repartitionByRange(
        num_partitions, "artist", "lyricid", "came_from"
    ).drop("came_from")


def with_artist_top_terms(
    lyrics: DataFrame,
    links: DataFrame,
    top_terms: DataFrame,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Return one row per text and credited artist, with that artist's top ``terms``.

    A term list is about as large as a text, so the lists of the most credited artists are broadcast
    up to the size limit. Only the rest are shuffled with their texts, as newline-delimited strings.
    """
    delimited_terms = array_join(
        collect_set(when(~col("term").contains("\n"), col("term"))), "\n"
    )
    links = materialize(links)
    terms = top_terms.groupBy("artist").agg(delimited_terms.alias("terms"))
    terms = materialize(terms.join(links.groupBy("artist").count(), "artist"))
    is_broadcast = (
        broadcast_subset_filter(terms, "count")
        if is_broadcast_enabled(terms)
        else lit(False)
    )
    shuffled_terms = terms.select(
        "artist", when(~is_broadcast, col("terms")).alias("carried")
    )
    texts = lyrics.join(materialize(links.join(shuffled_terms, "artist")), "lyricid")
    return (
        (_range_partition_by_artist(texts) if in_ranges else texts)
        .join(broadcast(terms.filter(is_broadcast).drop("count")), "artist", "left")
        .withColumn("terms", split(coalesce("terms", "carried"), "\n"))
        .drop("carried")
    )


def _extract_snippet(start: Column, length: Column | int) -> Column:
    return array_join(F.slice("pieces", start, length), " ")


def concordance(
    lyrics: DataFrame,
    links: DataFrame,
    top_terms: DataFrame,
    ngram_sizes: Sequence[int],
    context: int = CONTEXT_WORDS,
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Return one row per occurrence of an artist's ``top_terms`` in their lyrics.

    ``pos`` is the 1-based position of the term's first token. Its ``spelling`` and up to
    ``context`` tokens on either side keep their original form. Matches are filtered in the task
    that tokenizes the text. With ``in_ranges``, a large result is range-partitioned by artist,
    ready to write. This shuffles the texts, which are several times smaller than their snippets.
    """
    tokenized = with_artist_top_terms(
        lyrics, links, top_terms, in_ranges=in_ranges
    ).withColumns({"pieces": extract_raw_tokens("lyrics"), "tokens": tokens("lyrics")})
    shifted = (
        F.slice("tokens", i + 1, size("pieces")).alias(str(i))
        for i in range(max(ngram_sizes))
    )
    words = [col("words")[str(i)] for i in range(max(ngram_sizes))]
    terms = (
        struct(lit(n).alias("n"), concat_ws(" ", *words[:n]).alias("term"))
        for n in ngram_sizes
    )
    pos = col("skipped") + 1
    n = col("n")
    left_length = least("skipped", lit(context))
    return (
        tokenized.select(
            "*", posexplode(arrays_zip(*shifted)).alias("skipped", "words")
        )
        .select("*", inline(array(*terms)))
        .filter(col("skipped") + n <= size("pieces"))
        .filter(array_contains("terms", col("term")))
        .select(
            "artist",
            "n",
            "term",
            "lyricid",
            pos.alias("pos"),
            _extract_snippet(pos - left_length, left_length).alias("left_context"),
            _extract_snippet(pos, n).alias("spelling"),
            _extract_snippet(pos + n, context).alias("right_context"),
        )
    )
