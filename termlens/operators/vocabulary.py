"""Vocabulary size and distribution statistics for the corpus and for each artist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log,
    log2,
    regr_intercept,
    regr_slope,
    when,
)

from termlens.operators.counts import count_terms, sum_counts
from termlens.operators.groups import number_rows
from termlens.operators.joins import prepare_lookup_table
from termlens.operators.ranking import top_terms, with_stop_flag
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize


def coverage_curve(totals: DataFrame) -> DataFrame:
    """Return each term's rank and the cumulative occurrences (``covered``) up to that rank.

    Running sums are computed over frequency classes (terms with the same total), not individual
    terms. N occurrences yield fewer than sqrt(2 N) distinct totals, so the window stays small.
    """
    total = col("total")
    num_terms = col("terms")
    rank_in_class = col("place")
    ngram_window = Window.partitionBy("n")
    running_window = ngram_window.orderBy(desc("total"))
    freq_classes = totals.groupBy("n", "total").agg(count("*").alias("terms"))
    freq_classes = freq_classes.select(
        "n",
        "total",
        (F.sum(num_terms).over(running_window) - num_terms).alias("terms_before"),
        (F.sum(num_terms * total).over(running_window) - num_terms * total).alias(
            "covered_before"
        ),
        F.sum(num_terms * total).over(ngram_window).alias("corpus_size"),
    )
    covered = col("covered_before") + rank_in_class * total
    return (
        number_rows(totals, ["n", "total"], ["term"])
        .join(prepare_lookup_table(freq_classes), ["n", "total"])
        .select(
            "n",
            "term",
            "total",
            (col("terms_before") + rank_in_class).alias("rnk"),
            covered.alias("covered"),
            (covered / col("corpus_size")).alias("covered_share"),
        )
    )


def vocabulary_stats(
    word_counts: DataFrame, stop_terms: DataFrame, links_with_words: DataFrame
) -> DataFrame:
    """Compute each artist's lyric, token and word counts, stop word share and entropy in bits."""
    cnt, num_tokens = col("cnt"), col("tokens")
    word_stats = (
        with_stop_flag(word_counts, stop_terms)
        .groupBy("artist")
        .agg(
            F.sum(cnt).alias("tokens"),
            count("*").alias("words"),
            count_if(cnt == 1).alias("once_words"),
            F.sum(when(col("is_stop"), cnt).otherwise(0)).alias("stop_tokens"),
            F.sum(cnt * log2(cnt)).alias("concentration"),
        )
    )
    lyric_counts = links_with_words.groupBy("artist").agg(
        count("*").alias("lyric_count")
    )
    return lyric_counts.join(word_stats, "artist").select(
        "artist",
        "lyric_count",
        "tokens",
        "words",
        "once_words",
        (col("stop_tokens") / num_tokens).alias("stop_share"),
        ((num_tokens * log2(num_tokens) - col("concentration")) / num_tokens).alias(
            "entropy"
        ),
    )


def fit_heaps_law(word_counts: DataFrame) -> DataFrame:
    """Fit Heaps' law across artists and compare each vocabulary size with its predicted value.

    The fit is null if all artists have the same token count.
    """
    sizes = materialize(
        word_counts.groupBy("artist").agg(
            F.sum("cnt").alias("tokens"), count("*").alias("words")
        )
    )
    x = log("tokens")
    y = log("words")
    x_varies = F.min("tokens") < F.max("tokens")
    fit = sizes.agg(
        when(x_varies, regr_slope(y, x)), when(x_varies, regr_intercept(y, x))
    )
    slope, intercept = (lit(value).cast("double") for value in fit.first())
    expected = exp(intercept + slope * x)
    return sizes.withColumns(
        {"slope": slope, "expected": expected, "richness": col("words") / expected}
    )


def top_words_by_language(
    docs: DataFrame, language: str, group: str, text: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each group's top words per language, excluding that language's stop words.

    Documents with a null language are dropped. Those with a null group contribute only to the
    stop lists.
    """
    labelled_docs = docs.filter(col(language).isNotNull())
    counts = materialize(count_terms(labelled_docs, [1], [language, group], text=text))
    stop_words = top_terms(
        sum_counts(counts, [language]), [language], "cnt", settings.stop_k
    )
    group_counts = counts.filter(col(group).isNotNull())
    candidates = group_counts.join(
        prepare_lookup_table(stop_words), [language, "term"], "left_anti"
    )
    top_words = top_terms(candidates, [language, group], "cnt", settings.top_k)
    return top_words.select(language, group, "rnk", col("term").alias("word"), "cnt")
