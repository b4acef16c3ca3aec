"""Corpus-level queries for tokens, terms and phrases."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators import phrases, terms
from termlens.operators.audits import find_duplicate_ids
from termlens.operators.counts import corpus_counts, count_terms_by_lyric
from termlens.operators.ranking import build_stop_list, with_stop_flag
from termlens.operators.vocabulary import coverage_curve
from termlens.plans import tables
from termlens.plans.stages import Stages
from termlens.queries import sql
from termlens.queries.inputs import read_lyrics
from termlens.settings import DEFAULTS
from termlens.sources.scratch import materialize
from termlens.sources.store import Store

_PIECES = r"regexp_split_to_array(lyrics, '[ \n]')"


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each lyric on spaces and line feeds, returning the raw pieces and their positions."""
    return terms.explode_pieces(read_lyrics(spark, data_dir), ["lyricid"])


PIECES_SQL = f"""
    SELECT lyricid, generate_subscripts(pieces, 1)::INT AS pos, unnest(pieces) AS piece
    FROM (SELECT lyricid, {_PIECES} AS pieces FROM lyrics)"""


def lyric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each lyric, returning every token with its position and original spelling."""
    return terms.explode_tokens(read_lyrics(spark, data_dir), ["lyricid"])


TOKENS_SQL = rf"""
    SELECT lyricid, generate_subscripts(tokens, 1)::INT AS pos,
           unnest(list_filter(pieces, lambda piece: regexp_matches(piece, '\pL'))) AS piece,
           unnest(tokens) AS token
    FROM (SELECT lyricid, {_PIECES} AS pieces, {sql.tokenize("lyrics")} AS tokens FROM lyrics)"""


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling in the catalogue with its normalized token and occurrence count."""
    return terms.count_token_spellings(read_lyrics(spark, data_dir))


TOKEN_SPELLINGS_SQL = (
    f"SELECT piece, token, count(*) AS total FROM ({TOKENS_SQL}) GROUP BY ALL"
)


def document_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unigram or bigram occurrence."""
    return terms.explode_terms(read_lyrics(spark, data_dir), DEFAULTS.ns, ["lyricid"])


OCCURRENCES_SQL = f"{sql.ANALYSIS} SELECT lyricid, n, term FROM terms"


def lyric_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per lyric, producing a sparse document-term matrix."""
    return count_terms_by_lyric(read_lyrics(spark, data_dir), DEFAULTS.ns)


LYRIC_COUNTS_SQL = f"""{sql.ANALYSIS}
    SELECT lyricid, n, term, count(*) AS cnt FROM terms WHERE lyricid IS NOT NULL GROUP BY ALL"""


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term across all lyrics, including uncredited ones."""
    return corpus_counts(read_lyrics(spark, data_dir), DEFAULTS.ns)


def materialize_or_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the corpus counts as a stage, then reuse that stage as a downstream job would."""
    store = Store.temporary(spark)
    totals = corpus_term_counts(spark, data_dir)
    Stages(store, DEFAULTS).reuse_or_save(tables.CORPUS_COUNTS, lambda: totals)
    return Stages(store.reopen(), DEFAULTS).reuse_or_save(
        tables.CORPUS_COUNTS, lambda: totals
    )


TOTALS_SQL = f"{sql.ANALYSIS} SELECT * FROM totals"


def write_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the corpus counts and stop lists, then read the counts back with a stop-term flag."""
    store = Store.temporary(spark)
    totals = store.replace(tables.CORPUS_COUNTS, corpus_term_counts(spark, data_dir))
    stop_list = store.replace(tables.STOP_TERMS, build_stop_list(totals))
    return with_stop_flag(totals, stop_list)


FLAGGED_TOTALS_SQL = sql.ANALYSIS + sql.FLAGGED_TOTALS


def corpus_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top unigrams and bigrams, ranked by frequency."""
    return build_stop_list(materialize(corpus_term_counts(spark, data_dir)))


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the most frequent terms as the stop lists and read them back."""
    return Store.temporary(spark).replace(
        tables.STOP_TERMS, corpus_top_terms(spark, data_dir)
    )


STOP_TERMS_SQL = f"{sql.ANALYSIS} SELECT * FROM stop"


def scan_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns of the persisted stop lists, the only columns ranking jobs read."""
    return stop_terms(spark, data_dir).select("n", "term")


STOP_KEYS_SQL = f"{sql.ANALYSIS} SELECT n, term FROM stop"


def repeated_lyric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lyric IDs, their distinct text counts and the tokens duplicates add."""
    return find_duplicate_ids(read_lyrics(spark, data_dir))


DUPLICATE_IDS_SQL = f"""
    SELECT lyricid, count(*) AS row_count, count(DISTINCT lyrics) AS text_count,
           sum(size)::BIGINT AS tokens, sum(if(rnk > 1, size, 0))::BIGINT AS surplus_tokens
    FROM (SELECT *, coalesce(len({sql.tokenize("lyrics")}), 0) AS size,
                 {sql.rank("lyricid, lyrics", "added_at")}
          FROM lyrics WHERE lyricid IS NOT NULL)
    GROUP BY lyricid HAVING count(*) > 1"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms and compute the share of occurrences that each stop-list size removes."""
    return coverage_curve(materialize(corpus_term_counts(spark, data_dir)))


COVERAGE_CURVE_SQL = f"""{sql.ANALYSIS}
    SELECT n, term, total, {sql.rank("n", "total DESC, term")},
           (sum(total) OVER (PARTITION BY n ORDER BY total DESC, term))::BIGINT AS covered,
           covered / sum(total) OVER (PARTITION BY n) AS covered_share
    FROM totals"""


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pointwise mutual information (PMI) of each frequent bigram."""
    return phrases.find_collocations(materialize(corpus_term_counts(spark, data_dir)))


COLLOCATIONS_SQL = f"""{sql.ANALYSIS},
    shares AS (SELECT *, total / sum(total) OVER (PARTITION BY n) AS p FROM totals)
    SELECT pair.term, pair.total, a.total AS first_total, b.total AS second_total,
           log2(pair.p / (a.p * b.p)) AS pmi
    FROM shares AS pair
    JOIN shares AS a ON a.term = split_part(pair.term, ' ', 1)
    JOIN shares AS b ON b.term = split_part(pair.term, ' ', 2)
    WHERE pair.n = 2 AND pair.total >= 10"""


def next_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely next words for each word."""
    return phrases.top_next_words(
        corpus_counts(read_lyrics(spark, data_dir), [2]), DEFAULTS.top_k
    )


NEXT_WORDS_SQL = f"""{sql.ANALYSIS}
    SELECT word, {sql.rank("word", "total DESC, next_word")}, next_word, total,
           total / sum(total) OVER (PARTITION BY word) AS probability
    FROM (SELECT split_part(term, ' ', 1) AS word, split_part(term, ' ', 2) AS next_word, total
          FROM totals WHERE n = 2)
    QUALIFY rnk <= 10"""


def stock_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal phrases of three to eight words that occur in at least five lyrics."""
    return phrases.filter_maximal_phrases(
        phrases.find_frequent_phrases(read_lyrics(spark, data_dir))
    )


COMMON_PHRASES_SQL = f"""
    WITH common AS (
        SELECT term AS phrase, n, count(DISTINCT lyricid) AS lyric_count
        FROM ({sql.select_terms("lyrics", ns="3, 4, 5, 6, 7, 8")})
        GROUP BY ALL HAVING lyric_count >= 5),
    parts AS ({sql.select_terms("(SELECT phrase, n AS whole FROM common)", "phrase", "3, 4, 5, 6, 7")})
    SELECT * FROM common WHERE phrase NOT IN (SELECT term FROM parts WHERE n < whole)"""
