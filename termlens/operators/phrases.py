"""Phrase statistics: collocations, next-word probabilities and frequent phrases."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    log2,
    size,
    transform,
    when,
)

from termlens.functions.text import first_words, last_words, tokens
from termlens.operators.counts import with_corpus_size
from termlens.operators.groups import top_rows
from termlens.operators.joins import skew_join, prepare_lookup_table
from termlens.operators.scoring import filter_frequent_terms
from termlens.operators.sieves import KeyFilter
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize, release
from termlens.sources.sizes import is_small


def find_collocations(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the pointwise mutual information, in bits, of every frequent bigram.

    A word is at least as frequent as any bigram containing it, so rare words need not be joined.
    """
    frequent = with_corpus_size(filter_frequent_terms(totals, settings), totals).select(
        "n", "term", "total", (col("total") / col("corpus_size")).alias("share")
    )
    unigrams = frequent.filter(col("n") == 1).drop("n")
    first = unigrams.toDF("first", "first_total", "first_share")
    second = unigrams.toDF("second", "second_total", "second_share")
    pmi = log2(col("share") / (col("first_share") * col("second_share")))
    return (
        frequent.filter(col("n") == 2)
        .withColumns({"first": first_words("term"), "second": last_words("term")})
        .join(first, "first")
        .join(second, "second")
        .select("term", "total", "first_total", "second_total", pmi.alias("pmi"))
    )


def top_next_words(bigram_totals: DataFrame, k: int) -> DataFrame:
    """Return each word's ``k`` most frequent next words with their conditional probabilities."""
    bigrams = bigram_totals.select(
        first_words("term").alias("word"),
        last_words("term").alias("next_word"),
        "total",
    )
    prefix_totals = bigrams.groupBy("word").agg(F.sum("total").alias("starts"))
    probability = col("total") / col("starts")
    return (
        top_rows(bigrams, ["word"], [desc("total"), "next_word"], k)
        .join(prefix_totals, "word")
        .select("word", "rnk", "next_word", "total", probability.alias("probability"))
    )


def _extract_distinct_phrases(texts: DataFrame, n: int) -> DataFrame:
    """Explode each row's stored ``tokens`` into one row per distinct ``n``-word ``phrase``."""
    start_tokens = F.slice("tokens", 1, greatest(size("tokens") - (n - 1), lit(0)))
    ngrams = transform(
        start_tokens,
        lambda _, i: concat_ws(" ", *(get("tokens", i + j) for j in range(n))),
    )
    return texts.withColumn("phrase", explode(array_distinct(ngrams))).drop("tokens")


def find_frequent_phrases(
    lyrics: DataFrame, min_n: int = 3, max_n: int = 8, min_lyrics: int = 5
) -> DataFrame:
    """Find each ``phrase`` of ``min_n`` to ``max_n`` words in ``min_lyrics`` or more distinct lyrics.

    A phrase can be frequent only if its prefix and suffix are (the Apriori property). Phrases are
    therefore counted in order of length, and most infrequent candidates are pruned before the
    shuffle. Only ids with multiple rows could be double-counted, so only those ids are shuffled
    with their phrases for deduplication.
    """
    with_ids = lyrics.filter(col("lyricid").isNotNull())
    duplicates = prepare_lookup_table(
        with_ids.groupBy("lyricid").count().filter(col("count") > 1)
    )
    texts = skew_join(with_ids, duplicates, ["lyricid"], "left")
    duplicate_id = when(col("count") > 1, col("lyricid")).alias("repeated")
    texts = materialize(texts.select(duplicate_id, tokens("lyrics").alias("tokens")))
    levels = []
    for n in range(min_n, max_n + 1):
        ngrams = _extract_distinct_phrases(texts, n)
        if levels and not is_small(lyrics):
            key_filter = KeyFilter(levels[-1], ["phrase"])
            for subphrase in (
                first_words("phrase", n - 1),
                last_words("phrase", n - 1),
            ):
                ngrams = (
                    key_filter.flag(ngrams, "possible", subphrase)
                    .filter("possible")
                    .drop("possible")
                )
        has_unique_id = col("repeated").isNull()
        deduplicated = ngrams.filter(has_unique_id).union(
            ngrams.filter(~has_unique_id).distinct()
        )
        counts = deduplicated.groupBy("phrase").agg(count("*").alias("lyric_count"))
        frequent = counts.filter(col("lyric_count") >= min_lyrics)
        levels.append(
            materialize(frequent.select("phrase", lit(n).alias("n"), "lyric_count"))
        )
    release(texts)
    return reduce(DataFrame.union, levels)


def filter_maximal_phrases(common: DataFrame) -> DataFrame:
    """Keep the frequent phrases that are not contained in a longer frequent phrase.

    Every subphrase of a frequent phrase is frequent, so checking phrases one word longer is enough.
    """
    length = col("n") - 1
    subphrases = explode(
        array(first_words("phrase", length), last_words("phrase", length))
    )
    non_maximal = prepare_lookup_table(
        common.select(subphrases.alias("phrase")).distinct()
    )
    return common.join(non_maximal, "phrase", "left_anti")
