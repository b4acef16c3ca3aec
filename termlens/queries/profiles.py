"""Queries for artist profiles and profile lookups."""

from pyspark.sql import DataFrame, SparkSession

from termlens.functions.scores import COUNT, TFIDF
from termlens.operators import lookups, profiles
from termlens.operators.credits import get_profiled_artists
from termlens.operators.ranking import build_top_lists
from termlens.operators.spelling import suggest_artist_names
from termlens.plans import serving, tables
from termlens.queries import sql
from termlens.queries.inputs import analyse, read_links
from termlens.settings import DEFAULTS
from termlens.sources.datasets import Dataset
from termlens.sources.scratch import materialize
from termlens.sources.store import Store

_NAMED_REQUESTS = """(
    SELECT DISTINCT request_id, lower(artist) AS artist, view_mode
    FROM lookup_requests WHERE artist <> '')"""


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("lookup_requests")


def upsert_artist_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the count lists, then the score lists, and return the resulting list table."""
    store = Store.temporary(spark)
    analysis = analyse(spark, data_dir)
    scores = store.replace(tables.ARTIST_SCORES, analysis.scores)
    stop_terms = store.replace(tables.STOP_TERMS, analysis.stop_terms)
    for metric in (COUNT, TFIDF):
        top_lists = build_top_lists(
            scores, stop_terms, DEFAULTS.top_k, metrics=[metric], stored=True
        )
        serving.upsert_lists(store, top_lists)
    return serving.read_current_lists(store)


LISTS_SQL = f"{sql.ANALYSIS} SELECT * FROM lists"


def merge_artist_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the count and score lists into one row per artist and n-gram size."""
    return profiles.pivot_top_lists(analyse(spark, data_dir).lists)


_COUNT_LIST_AGG = "list({'term': term, 'cnt': value::BIGINT} ORDER BY rnk) FILTER (metric = 'count' AND"
_SCORE_LIST_AGG = (
    "list({'term': term, 'score': value} ORDER BY rnk) FILTER (metric = 'tfidf' AND"
)
_TOP_LIST_COLUMNS = f"""
    coalesce({_COUNT_LIST_AGG} NOT nontrivial), []) AS top_counts,
    coalesce({_COUNT_LIST_AGG} nontrivial), []) AS nontrivial_counts,
    coalesce({_SCORE_LIST_AGG} NOT nontrivial), []) AS top_scores,
    coalesce({_SCORE_LIST_AGG} nontrivial), []) AS nontrivial_scores"""
MERGED_LISTS_SQL = f"{sql.ANALYSIS} SELECT artist, n, {_TOP_LIST_COLUMNS} FROM lists GROUP BY artist, n"


def artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term count and all four top lists for each artist and n-gram size."""
    analysis = analyse(spark, data_dir)
    scores = analysis.rereadable_scores
    top_lists = build_top_lists(
        scores, analysis.stop_terms, DEFAULTS.top_k, stored=True
    )
    return profiles.records(top_lists, scores)


RECORDS_SQL = f"""{sql.ANALYSIS}
    SELECT artist, n, term_count, {_TOP_LIST_COLUMNS}
    FROM lists JOIN (SELECT artist, n, count(*) AS term_count FROM counts GROUP BY ALL)
    USING (artist, n) GROUP BY artist, n, term_count"""


def artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per artist containing the four served lists."""
    return profiles.profiles(analyse(spark, data_dir).lists)


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist profiles to the store and read them back."""
    return serving.publish_profiles(
        Store.temporary(spark), analyse(spark, data_dir).lists
    )


PROFILES_SQL = f"{sql.ANALYSIS} SELECT * FROM profiles"


def order_profile_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each non-empty served list into an array ordered by rank."""
    return profiles.build_ordered_lists(analyse(spark, data_dir).served_entries)


ORDERED_LISTS_SQL = f"""{sql.ANALYSIS}
    SELECT artist, list_name, list({{'text': text, 'value': value}} ORDER BY rnk) AS entries
    FROM served GROUP BY ALL"""


def select_profile_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the default profile list for all artists from one partition of the list table."""
    stored_lists = serving.replace_lists(
        Store.temporary(spark), analyse(spark, data_dir).lists
    )
    return profiles.get_list_entries(stored_lists, profiles.DEFAULT_LIST)


DEFAULT_LIST_SQL = (
    f"{sql.ANALYSIS} SELECT * FROM served WHERE list_name = 'top_single_word'"
)


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the font size of each served entry in its artist's word cloud."""
    return profiles.with_font_sizes(analyse(spark, data_dir).served_entries)


FONT_SIZES_SQL = f"""{sql.ANALYSIS},
    scales AS (
        SELECT unnest({list(sql.LIST_NAMES)}) AS list_name, unnest([80, 70, 60, 40]) AS scale)
    SELECT artist, list_name, rnk, text, value,
           value * (scale / nullif(max(value) OVER (PARTITION BY artist, list_name), 0))
               AS font_size
    FROM served JOIN scales USING (list_name)"""


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each artist profile to a JSON document."""
    return profiles.documents(artist_profile(spark, data_dir))


def export_profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON line per artist and read the export back."""
    return serving.export_profiles(
        Store.temporary(spark), analyse(spark, data_dir).lists
    )


PROFILE_DOCUMENTS_SQL = f"""{sql.ANALYSIS}
    SELECT artist, {sql.PROFILE_JSON} AS profile_json, {sql.PROFILE_SIZE} AS entries
    FROM profiles"""


def lookup_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cacheable lookup result per distinct requested artist name."""
    return lookups.lookup_profiles_by_artist(
        _read_requests(spark, data_dir), artist_profile(spark, data_dir)
    )


ARTIST_LOOKUP_SQL = f"""{sql.ANALYSIS}
    SELECT artist, {sql.LISTS_OR_EMPTY}
    FROM (SELECT DISTINCT artist FROM {_NAMED_REQUESTS}) LEFT JOIN profiles USING (artist)"""


def answer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored profile for each logged request."""
    return lookups.lookup_profiles(
        _read_requests(spark, data_dir), artist_profiles(spark, data_dir)
    )


REQUEST_LOOKUP_SQL = f"""{sql.ANALYSIS}
    SELECT request_id, artist, {sql.LISTS_OR_EMPTY}
    FROM {_NAMED_REQUESTS} LEFT JOIN profiles USING (artist)"""


def lookup_selected_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries selected by each logged request's view mode."""
    entries = materialize(analyse(spark, data_dir).served_entries)
    return lookups.select_view_entries(_read_requests(spark, data_dir), entries)


SELECTED_LISTS_SQL = f"""{sql.ANALYSIS}
    SELECT request_id, rnk, text, value FROM {_NAMED_REQUESTS} JOIN served USING (artist)
    WHERE list_name = CASE coalesce(view_mode, 'single_word_count_mode')
        WHEN 'single_word_count_mode' THEN 'top_single_word'
        WHEN 'single_word_tfidf_mode' THEN 'top_single_word_tfidf'
        WHEN 'two_gram_count_mode' THEN 'top_two_gram_word'
        WHEN 'two_gram_tfidf_mode' THEN 'top_two_gram_word_tfidf' END"""


def _read_known_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    lyrics = Dataset(spark, data_dir).table("lyrics")
    return materialize(get_profiled_artists(lyrics, read_links(spark, data_dir)))


_MISSES = f"""misses AS (
    SELECT artist AS requested, count(*) AS requests
    FROM {_NAMED_REQUESTS} ANTI JOIN known USING (artist) GROUP BY artist)"""


def missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested names that match no artist and whether normalization resolves them."""
    return lookups.explain_misses(
        _read_requests(spark, data_dir), _read_known_artists(spark, data_dir)
    )


MISSES_SQL = f"""{sql.ANALYSIS}, {_MISSES}
    SELECT requested, requests,
           CASE WHEN folded.artist IS NOT NULL THEN 'non_ascii'
                WHEN trimmed.artist IS NOT NULL THEN 'padding' ELSE 'unknown' END AS cause,
           coalesce(folded.artist, trimmed.artist) AS resolved
    FROM misses
    LEFT JOIN known AS folded ON folded.artist = {sql.normalize_artist("requested")}
    LEFT JOIN known AS trimmed ON trimmed.artist = trim({sql.normalize_artist("requested")}, ' ')"""


def lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known artist by edit distance for each unmatched name."""
    artists = _read_known_artists(spark, data_dir)
    return suggest_artist_names(
        materialize(lookups.misses(_read_requests(spark, data_dir), artists)), artists
    )


# DuckDB's levenshtein compares bytes. Artist names are lowercase ASCII, so an uppercase letter
# is a safe single-byte placeholder for any non-ASCII character.
SUGGESTIONS_SQL = rf"""{sql.ANALYSIS}, {_MISSES}
    SELECT requested, artist AS suggestion,
           levenshtein(regexp_replace(requested, '[^\x00-\x7F]', 'X', 'g'), artist)::INT AS distance
    FROM misses, known WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY requested ORDER BY distance, artist) = 1"""
