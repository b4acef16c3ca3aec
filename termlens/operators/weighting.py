"""Alternatives to the share score for measuring how strongly a term is associated with an artist.

``counts`` and ``totals`` are read more than once here, so pass stored or materialized tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from termlens.operators.concordance import with_artist_top_terms
from termlens.operators.counts import artist_counts, with_corpus_size
from termlens.operators.credits import with_artist_count
from termlens.operators.groups import top_rows
from termlens.operators.joins import (
    skew_join,
    prepare_lookup_table,
    prepare_stored_lookup_table,
)
from termlens.operators.ranking import top_terms, remove_stop_terms
from termlens.operators.scoring import TERM_KEY, filter_frequent_terms, with_totals
from termlens.operators.terms import explode_terms
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize

# Round weights before ranking so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 6
# Critical value of the log-likelihood ratio at p = 0.0001.
SIGNIFICANT_KEYNESS = 15.13
MIN_TOTALS = (1, 2, 5, 10, 20, 50, 100)


def _top_weights(df: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    return top_terms(df, group_cols, F.round("weight", RANKING_DECIMALS), k)


def classic_tfidf(counts: DataFrame, k: int) -> DataFrame:
    """Return each artist's top terms by standard TF-IDF, treating their lyrics as one document."""
    num_docs_by_n = counts.groupBy("n").agg(count_distinct("artist").alias("artists"))
    doc_freqs = prepare_lookup_table(
        counts.groupBy(*TERM_KEY).agg(count("*").alias("artist_count"))
    )
    weighted = (
        counts.join(doc_freqs, TERM_KEY)
        .join(broadcast(num_docs_by_n), "n")
        .withColumn("weight", col("cnt") * log(col("artists") / col("artist_count")))
    )
    ranked = _top_weights(weighted, ["artist", "n"], k)
    return ranked.select("artist", "n", "rnk", "term", "cnt", "artist_count", "weight")


def _likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
        0.0
    )


def key_terms(
    counts: DataFrame,
    totals: DataFrame,
    settings: Settings = DEFAULTS,
    min_keyness: float = SIGNIFICANT_KEYNESS,
) -> DataFrame:
    """Return terms an artist uses significantly more than expected given their total term count.

    ``keyness`` is the log-likelihood ratio of Rayson and Garside (2000).
    """
    cnt = col("cnt")
    total = col("total")
    expected = col("expected")
    sizes = prepare_lookup_table(
        counts.groupBy("artist", "n").agg(F.sum("cnt").alias("artist_size"))
    )
    artist_ll = _likelihood_term(cnt, expected)
    rest_ll = _likelihood_term(total - cnt, total - expected)
    keyness = 2 * (artist_ll + rest_ll)
    return (
        with_corpus_size(
            with_totals(counts, filter_frequent_terms(totals, settings)), totals
        )
        .join(sizes, ["artist", "n"])
        .withColumn(
            "expected", total.cast("double") * col("artist_size") / col("corpus_size")
        )
        .select("artist", "n", "term", "cnt", "expected", keyness.alias("keyness"))
        .filter((cnt > expected) & (col("keyness") >= min_keyness))
    )


def top_words_by_fractional_credit(
    lyrics: DataFrame, links: DataFrame, stop_terms: DataFrame, k: int
) -> DataFrame:
    """Return each artist's top words, splitting each lyric's counts evenly among its artists."""
    counts = artist_counts(
        lyrics, with_artist_count(links), [1], ["artist", "artist_count"]
    )
    weights = (
        remove_stop_terms(counts, stop_terms)
        .groupBy("artist", "term")
        .agg(F.sum(col("cnt") / col("artist_count")).alias("weight"))
    )
    top_words = _top_weights(weights, ["artist"], k)
    return top_words.select("artist", "rnk", col("term").alias("word"), "weight")


def exclusive_terms(
    lyrics: DataFrame,
    counts: DataFrame,
    totals: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return frequent terms that occur only in one artist's lyrics, with their lyric counts."""
    frequent = with_totals(counts, filter_frequent_terms(totals, settings))
    exclusive = materialize(frequent.filter(col("cnt") == col("total")))
    terms = prepare_lookup_table(exclusive.select(*TERM_KEY).distinct())
    occurrences = skew_join(
        explode_terms(lyrics, settings.ns, ["lyricid"]), terms, TERM_KEY, "left_semi"
    )
    lyric_counts = occurrences.groupBy(*TERM_KEY).agg(
        count_distinct("lyricid").alias("lyric_count")
    )
    return exclusive.join(lyric_counts, TERM_KEY).select(
        "artist", "n", "term", "total", "lyric_count"
    )


def top_artists_by_term(
    counts: DataFrame, totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each frequent term's top artists by count and the number of artists who use it."""
    frequent = materialize(
        with_totals(counts, filter_frequent_terms(totals, settings)).drop("total")
    )
    doc_freqs = frequent.groupBy(*TERM_KEY).agg(count("*").alias("artist_count"))
    ranked = top_rows(frequent, TERM_KEY, [desc("cnt"), "artist"], settings.top_k)
    return ranked.join(doc_freqs, TERM_KEY).select(
        "n", "term", "rnk", "artist", "cnt", "artist_count"
    )


def word_evidence(
    lyrics: DataFrame, links: DataFrame, top_words: DataFrame
) -> DataFrame:
    """For each artist and top word, count the lyrics containing it and find which uses it most."""
    top_words = materialize(top_words.select("artist", "rnk", "term"))
    artist_lyrics = with_artist_top_terms(lyrics, links, top_words)
    count_desc_key = struct((-col("cnt")).alias("fewer"), "lyricid")
    return (
        explode_terms(artist_lyrics, [1], ["artist", "lyricid", "terms"])
        .filter(array_contains("terms", col("term")))
        .groupBy("artist", "term", "lyricid")
        .agg(count("*").alias("cnt"))
        .join(prepare_stored_lookup_table(top_words), ["artist", "term"])
        .groupBy("artist", "rnk", col("term").alias("word"))
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("lyric_count"),
            F.min(count_desc_key)["lyricid"].alias("top_lyricid"),
            F.max("cnt").alias("top_cnt"),
        )
    )


def threshold_sweep(
    counts: DataFrame, totals: DataFrame, min_totals: Sequence[int] = MIN_TOTALS
) -> DataFrame:
    """Count the rows and artists that each candidate ``min_total`` would leave unscored.

    Rows are pre-aggregated by the highest threshold their total reaches, so only a few rows per
    artist are exploded across the candidates.
    """
    total, size = col("total"), col("size")
    band_cases = (
        when(total >= cutoff, cutoff) for cutoff in sorted(min_totals, reverse=True)
    )
    band_counts = (
        with_totals(counts, totals)
        .withColumns(
            {"band": coalesce(*band_cases, lit(0)), "sole": col("cnt") == total}
        )
        .groupBy("artist", "n", "band", "sole")
        .agg(count("*").alias("size"))
    )
    is_rare = col("band") < col("min_total")
    conditions = {
        "too_rare": is_rare,
        "sole_user": ~is_rare & col("sole"),
        "scored": ~is_rare & ~col("sole"),
    }
    return (
        band_counts.withColumn("min_total", explode(lit(list(min_totals))))
        .groupBy("min_total", "n", "artist")
        .agg(
            *(
                F.sum(when(cond, size).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
        .groupBy("min_total", "n")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            count_if(col("scored") == 0).alias("unscored_artists"),
        )
    )
