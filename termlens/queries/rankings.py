"""Queries for the top-k terms by artist, month, source and language."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators.chosen_totals import (
    compute_stop_candidate_totals,
    compute_totals_for_terms,
)
from termlens.operators.ranking import (
    build_stop_list,
    top_terms,
    remove_stop_terms,
    prune_top_k_candidates,
)
from termlens.operators.scoring import with_totals
from termlens.operators.vocabulary import top_words_by_language
from termlens.plans.analysis import Analysis
from termlens.queries import sql
from termlens.queries.inputs import analyse, read_lyrics, read_lyrics_by_month
from termlens.settings import DEFAULTS, Settings
from termlens.sources.datasets import Dataset
from termlens.sources.scratch import materialize


def _rank_top_terms(
    df: DataFrame, value_col: str, group_col: str = "artist"
) -> DataFrame:
    ranked = top_terms(df, [group_col, "n"], value_col, DEFAULTS.top_k)
    return ranked.select(group_col, "n", "rnk", *df.drop(group_col, "n").columns)


def _rank_top_scores(scores: DataFrame) -> DataFrame:
    return _rank_top_terms(
        prune_top_k_candidates(scores, ["artist", "n"], "score", DEFAULTS.top_k),
        "score",
    )


def _build_top_terms_sql(columns: str, value_col: str, source: str) -> str:
    return f"""{sql.ANALYSIS}
    SELECT artist, n, {sql.rank("artist, n", f"{value_col} DESC, term")}, {columns}
    FROM {source} QUALIFY rnk <= 10"""


def top_terms_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most frequent terms, including stop terms."""
    return _rank_top_terms(analyse(spark, data_dir).counts, "cnt")


TOP_COUNTS_SQL = _build_top_terms_sql("term, cnt", "cnt", "counts")


def top_terms_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's highest-scoring terms, including stop terms."""
    return _rank_top_scores(analyse(spark, data_dir).rereadable_scores)


TOP_SCORES_SQL = _build_top_terms_sql("term, cnt, score", "score", "scores")


def top_nontrivial_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most frequent terms, excluding stop terms."""
    return _rank_top_terms(analyse(spark, data_dir).nontrivial_counts, "cnt")


NONTRIVIAL_TOP_COUNTS_SQL = _build_top_terms_sql(
    "term, cnt", "cnt", "counts ANTI JOIN stop USING (n, term)"
)


def top_nontrivial_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's highest-scoring terms, excluding stop terms."""
    analysis = analyse(spark, data_dir)
    return _rank_top_scores(
        remove_stop_terms(analysis.rereadable_scores, analysis.stop_terms)
    )


NONTRIVIAL_TOP_SCORES_SQL = _build_top_terms_sql(
    "term, cnt, score", "score", "scores ANTI JOIN stop USING (n, term)"
)


def long_phrase_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most frequent 3-grams and 4-grams, excluding stop terms."""
    settings = Settings(ns=(3, 4))
    lyrics = read_lyrics(spark, data_dir)
    stop_terms = materialize(
        build_stop_list(compute_stop_candidate_totals(lyrics, settings), settings)
    )
    counts = remove_stop_terms(analyse(spark, data_dir, settings).counts, stop_terms)
    top_phrases = materialize(_rank_top_terms(counts, "cnt"))
    return with_totals(
        top_phrases, compute_totals_for_terms(lyrics, top_phrases, settings)
    )


LONG_PHRASES_SQL = f"""{sql.build_analysis_ctes(ns="3, 4")}
    SELECT artist, n, {sql.rank("artist, n", "cnt DESC, term")}, term, cnt, total
    FROM scores ANTI JOIN stop USING (n, term) QUALIFY rnk <= 10"""


def monthly_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring terms in the lyrics added each month, excluding stop terms."""
    analysis = Analysis.of_groups(
        read_lyrics_by_month(spark, data_dir), "month_start", "lyrics"
    )
    return _rank_top_terms(
        remove_stop_terms(analysis.scores, analysis.stop_terms), "score", "month_start"
    )


MONTHLY_TERMS_SQL = f"""{sql.ANALYSIS},
    months AS (
        SELECT date_trunc('month', added_at)::DATE AS month_start, n, term, count(*) AS cnt
        FROM terms WHERE added_at IS NOT NULL GROUP BY ALL)
    SELECT month_start, n, {sql.rank("month_start, n", "score DESC, term")}, term, cnt, score
    FROM (SELECT *, {sql.SCORE} AS score FROM months JOIN totals USING (n, term))
    ANTI JOIN stop USING (n, term) QUALIFY rnk <= 10"""


def source_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document source's top terms by count and by score, excluding stop terms."""
    analysis = Analysis.of_groups(
        Dataset(spark, data_dir).texts("documents"), "source", "text"
    )
    return analysis.lists.filter("nontrivial").drop("nontrivial")


SOURCE_TERMS_SQL = f"""
    WITH counts AS (
        SELECT source, n, term, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY n, term) AS total
        FROM ({sql.select_terms("documents", "text")}) GROUP BY source, n, term),
    nontrivial AS (
        FROM counts QUALIFY dense_rank() OVER (PARTITION BY n ORDER BY total DESC, term) > 200)
    SELECT source, n, metric, {sql.rank("source, n, metric", "value DESC, term")}, term, value
    FROM (SELECT *, 'count' AS metric, cnt::DOUBLE AS value FROM nontrivial
          UNION ALL SELECT *, 'tfidf', {sql.SCORE} FROM nontrivial)
    WHERE source IS NOT NULL QUALIFY rnk <= 10"""


def language_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words by language and source, using per-language stop lists."""
    documents = Dataset(spark, data_dir).texts("documents")
    return top_words_by_language(documents, "lang", "source", "text")


LANGUAGE_WORDS_SQL = f"""
    WITH counts AS (
        SELECT lang, source, term AS word, count(*) AS cnt,
               sum(count(*)) OVER (PARTITION BY lang, term) AS total
        FROM ({sql.select_terms("documents", "text", "1")})
        WHERE lang IS NOT NULL GROUP BY lang, source, term),
    nontrivial AS (
        FROM counts QUALIFY dense_rank() OVER (PARTITION BY lang ORDER BY total DESC, word) > 200)
    SELECT lang, source, {sql.rank("lang, source", "cnt DESC, word")}, word, cnt
    FROM nontrivial WHERE source IS NOT NULL QUALIFY rnk <= 10"""
