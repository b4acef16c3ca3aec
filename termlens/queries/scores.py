"""Queries for per-artist term counts, scores and alternative weighting schemes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termlens.functions.scores import TFIDF, display_value
from termlens.operators import vectors, vocabulary, weighting
from termlens.operators.credits import links_with_text
from termlens.operators.ranking import top_terms
from termlens.operators.scoring import with_totals, with_totals_and_scores
from termlens.plans import tables
from termlens.plans.serving import publish_vectors
from termlens.queries import sql
from termlens.queries.inputs import analyse, read_links, read_lyrics
from termlens.settings import DEFAULTS, WORDS_ONLY
from termlens.sources.scratch import materialize
from termlens.sources.store import Store


def artist_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per artist."""
    return analyse(spark, data_dir).counts


COUNTS_SQL = f"{sql.ANALYSIS} SELECT * FROM counts"


def drop_trivial_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist term counts, excluding stop terms."""
    return analyse(spark, data_dir).nontrivial_counts


NONTRIVIAL_COUNTS_SQL = (
    f"{sql.ANALYSIS} SELECT * FROM counts ANTI JOIN stop USING (n, term)"
)


def join_corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the artist term counts with each term's corpus total."""
    analysis = analyse(spark, data_dir)
    return with_totals(analysis.counts, analysis.totals)


COUNTS_AND_TOTALS_SQL = f"{sql.ANALYSIS} SELECT * EXCLUDE (score) FROM scores"


def distinctiveness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist term counts with their distinctiveness scores."""
    return analyse(spark, data_dir).scores


def unnest_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each artist's counts and scores into sparse vectors and unpack them into rows."""
    return vectors.unpack(vectors.pack(analyse(spark, data_dir).rereadable_scores))


COUNTS_AND_SCORES_SQL = f"{sql.ANALYSIS} SELECT * EXCLUDE (total) FROM scores"


def artist_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, corpus total and score for each artist and term."""
    analysis = analyse(spark, data_dir)
    return with_totals_and_scores(analysis.counts, analysis.totals)


SCORES_SQL = f"{sql.ANALYSIS} SELECT * FROM scores"


def display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts with scores converted to integer per-mille display values."""
    per_mille = display_value(lit(TFIDF), col("score"))
    return (
        analyse(spark, data_dir).scores.withColumn("per_mille", per_mille).drop("score")
    )


DISPLAY_VALUES_SQL = f"""{sql.ANALYSIS}
    SELECT artist, n, term, cnt, floor(score / 1000)::BIGINT AS per_mille FROM scores"""


def artist_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each artist's counts and scores as sparse vectors and read them back."""
    return publish_vectors(
        Store.temporary(spark), analyse(spark, data_dir).rereadable_scores
    )


TERM_VECTORS_SQL = f"""{sql.ANALYSIS}
    SELECT artist, n, ((rnk - 1) // 10000)::INT AS block, list(term ORDER BY term) AS terms,
           list(cnt ORDER BY term) AS counts, list(score ORDER BY term) AS scores
    FROM (SELECT *, {sql.rank("artist, n", "term")} FROM scores) GROUP BY ALL"""


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report score coverage of terms and artists at each minimum corpus count threshold."""
    analysis = analyse(spark, data_dir)
    return weighting.threshold_sweep(analysis.counts, analysis.totals)


THRESHOLD_SWEEP_SQL = f"""{sql.ANALYSIS}
    SELECT min_total, n, count(*) FILTER (total < min_total) AS too_rare,
           count(*) FILTER (total >= min_total AND cnt = total) AS sole_user,
           count(*) FILTER (total >= min_total AND cnt < total) AS scored,
           count(DISTINCT artist) - count(DISTINCT artist)
               FILTER (total >= min_total AND cnt < total) AS unscored_artists
    FROM scores, (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS min_total) GROUP BY min_total, n"""


def term_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an inverted index from each frequent term to its top artists and read it back."""
    analysis = analyse(spark, data_dir)
    inverted_index = weighting.top_artists_by_term(analysis.counts, analysis.totals)
    return Store.temporary(spark).replace(tables.TERM_INDEX, inverted_index)


TOP_ARTISTS_PER_TERM_SQL = f"""{sql.ANALYSIS}
    SELECT n, term, {sql.rank("n, term", "cnt DESC, artist")}, artist, cnt,
           count(*) OVER (PARTITION BY n, term) AS artist_count
    FROM scores WHERE total >= 10 QUALIFY rnk <= 10"""


def artist_exclusive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent terms that occur only in one artist's lyrics and therefore score zero."""
    analysis = analyse(spark, data_dir)
    return weighting.exclusive_terms(
        read_lyrics(spark, data_dir), analysis.counts, analysis.totals
    )


EXCLUSIVE_TERMS_SQL = f"""{sql.ANALYSIS}
    SELECT artist, n, term, total, count(DISTINCT lyricid) AS lyric_count
    FROM scores JOIN terms USING (n, term) WHERE total >= 10 AND cnt = total GROUP BY ALL"""


def shared_credit_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top words by fractional count, excluding stop words.

    Each lyric's weight is split evenly among its artists to downweight guest appearances.
    """
    stop_words = analyse(spark, data_dir, WORDS_ONLY).stop_terms
    lyrics = read_lyrics(spark, data_dir)
    links = read_links(spark, data_dir)
    return weighting.top_words_by_fractional_credit(
        lyrics, links, stop_words, DEFAULTS.top_k
    )


SHARED_CREDIT_WORDS_SQL = f"""{sql.ANALYSIS},
    parts AS (SELECT *, 1 / count(*) OVER (PARTITION BY lyricid) AS part FROM links)
    SELECT artist, {sql.rank("artist", "round(weight, 6) DESC, word")}, word, weight
    FROM (SELECT artist, term AS word, fsum(part) AS weight
          FROM terms JOIN parts USING (lyricid) ANTI JOIN stop USING (n, term)
          WHERE n = 1 GROUP BY ALL)
    QUALIFY rnk <= 10"""


def artist_classic_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top terms by standard TF-IDF, to compare with the share-based score."""
    return weighting.classic_tfidf(
        materialize(analyse(spark, data_dir).counts), DEFAULTS.top_k
    )


CLASSIC_TFIDF_SQL = f"""{sql.ANALYSIS}
    SELECT artist, n, {sql.rank("artist, n", "round(weight, 6) DESC, term")}, term, cnt,
           artist_count, weight
    FROM (SELECT *, count(*) OVER (PARTITION BY n, term) AS artist_count,
                 cnt * ln(count(DISTINCT artist) OVER (PARTITION BY n) / artist_count) AS weight
          FROM counts)
    QUALIFY rnk <= 10"""


def artist_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms each artist uses significantly more often than the rest of the corpus."""
    analysis = analyse(spark, data_dir)
    return weighting.key_terms(materialize(analysis.counts), analysis.totals)


KEY_TERMS_SQL = f"""{sql.ANALYSIS},
    expectations AS (
        SELECT *, total - cnt AS rest,
               total * sum(cnt) OVER (PARTITION BY artist, n) / corpus_size AS expected
        FROM scores JOIN (SELECT n, sum(total) AS corpus_size FROM totals GROUP BY n) USING (n))
    SELECT artist, n, term, cnt, expected,
           2 * (cnt * ln(cnt / expected) + if(rest = 0, 0, rest * ln(rest / (total - expected))))
               AS keyness
    FROM expectations WHERE total >= 10 AND cnt > expected AND keyness >= 15.13"""


def favourite_word_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist's top words, return how many lyrics use the word and which uses it most."""
    counts = analyse(spark, data_dir, WORDS_ONLY).nontrivial_counts
    top_words = top_terms(counts, ["artist"], "cnt", DEFAULTS.top_k)
    lyrics = read_lyrics(spark, data_dir)
    links = read_links(spark, data_dir)
    return weighting.word_evidence(lyrics, links, top_words)


WORD_EVIDENCE_SQL = f"""{sql.ANALYSIS},
    uses AS (SELECT lyricid, term AS text, count(*) AS times FROM terms WHERE n = 1 GROUP BY ALL)
    SELECT artist, rnk, text AS word, value AS cnt, count(*) AS lyric_count,
           first(lyricid ORDER BY times DESC, lyricid) AS top_lyricid, max(times) AS top_cnt
    FROM served JOIN links USING (artist) JOIN uses USING (lyricid, text)
    WHERE list_name = 'top_single_word' GROUP BY ALL"""


def artist_vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's vocabulary size, lexical diversity and stop word share."""
    word_analysis = analyse(spark, data_dir, WORDS_ONLY)
    links = links_with_text(read_lyrics(spark, data_dir), read_links(spark, data_dir))
    return vocabulary.vocabulary_stats(
        word_analysis.counts, word_analysis.stop_terms, links
    )


VOCABULARY_STATS_SQL = f"""{sql.ANALYSIS},
    output AS (
        SELECT artist, count(DISTINCT lyricid) AS lyric_count, count(*) AS tokens
        FROM terms JOIN links USING (lyricid) WHERE n = 1 GROUP BY artist)
    SELECT artist, lyric_count, tokens, count(*) AS words, count(*) FILTER (cnt = 1) AS once_words,
           sum(if(rnk IS NULL, 0, cnt)) / tokens AS stop_share,
           fsum(cnt / tokens * log2(tokens / cnt)) AS entropy
    FROM counts JOIN output USING (artist) LEFT JOIN stop USING (n, term)
    WHERE n = 1 GROUP BY artist, lyric_count, tokens"""


def vocabulary_richness_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each artist's vocabulary size with the Heaps' law estimate for their token count."""
    return vocabulary.fit_heaps_law(analyse(spark, data_dir, WORDS_ONLY).counts)


RICHNESS_FIT_SQL = f"""{sql.ANALYSIS},
    sizes AS (
        SELECT artist, sum(cnt)::BIGINT AS tokens, count(*) AS words
        FROM counts WHERE n = 1 GROUP BY artist),
    fit AS (
        SELECT regr_slope(ln(words), ln(tokens)) AS slope,
               regr_intercept(ln(words), ln(tokens)) AS intercept
        FROM sizes HAVING count(DISTINCT tokens) > 1)
    SELECT artist, tokens, words, slope, exp(intercept + slope * ln(tokens)) AS expected,
           words / expected AS richness
    FROM sizes LEFT JOIN fit ON true"""
