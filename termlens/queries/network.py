"""Queries for the artist collaboration graph and vocabulary similarity."""

from pyspark.sql import DataFrame, SparkSession

from termlens.operators import keywords, network, similarity
from termlens.operators.counts import artist_counts
from termlens.operators.nearest_artists import find_nearest_artists
from termlens.operators.ranking import remove_stop_terms
from termlens.operators.scenes import detect_communities
from termlens.queries import sql
from termlens.queries.inputs import analyse, read_links, read_lyrics
from termlens.settings import WORDS_ONLY
from termlens.sources.scratch import materialize

_GRAPH = f"""
    WITH RECURSIVE links AS ({sql.select_links("credits")}),
    artists AS (SELECT artist, count(*) AS lyric_count FROM links GROUP BY artist),
    edges AS (
        SELECT a.artist, b.artist AS other, count(*) AS shared
        FROM links AS a JOIN links AS b ON a.lyricid = b.lyricid AND a.artist <> b.artist
        GROUP BY ALL)"""


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-credited artist pairs with their shared lyric count and Jaccard similarity."""
    return network.find_collaborations(materialize(read_links(spark, data_dir)))


COLLABORATIONS_SQL = f"""{_GRAPH}
    SELECT a.artist AS artist_a, b.artist AS artist_b, shared, a.lyric_count AS count_a,
           b.lyric_count AS count_b, shared / (count_a + count_b - shared) AS overlap
    FROM edges JOIN artists AS a USING (artist) JOIN artists AS b ON b.artist = other
    WHERE a.artist < b.artist"""


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    return network.find_artist_components(materialize(read_links(spark, data_dir)))


COMPONENTS_SQL = f"""{_GRAPH},
    reached AS (
        SELECT artist, artist AS origin FROM artists
        UNION SELECT other, origin FROM reached JOIN edges USING (artist) WHERE origin < other)
    SELECT *, count(*) OVER (PARTITION BY component) AS members
    FROM (SELECT artist, min(origin) AS component FROM reached GROUP BY artist)"""


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance, in hops, from the most credited artist."""
    return network.distances(materialize(read_links(spark, data_dir)))


DISTANCES_SQL = f"""{_GRAPH},
    found(artist, hops, via) USING KEY (artist) AS (
        (SELECT artist, 0, NULL::VARCHAR FROM artists ORDER BY lyric_count DESC, artist LIMIT 1)
        UNION ALL
        SELECT other, min(hops) + 1, min(artist) FROM found JOIN edges USING (artist)
        WHERE other NOT IN (SELECT artist FROM recurring.found) GROUP BY other)
    SELECT artist, hops, via FROM artists LEFT JOIN found USING (artist)"""


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's centrality in the collaboration graph."""
    return network.centrality(materialize(read_links(spark, data_dir)))


def collaboration_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists in the collaboration graph."""
    return detect_communities(materialize(read_links(spark, data_dir)))


def artist_central_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's centrality in its artist's bigram graph."""
    bigram_counts = artist_counts(
        read_lyrics(spark, data_dir), read_links(spark, data_dir), [2]
    )
    stop_words = analyse(spark, data_dir, WORDS_ONLY).stop_terms
    return keywords.compute_word_centrality(
        keywords.build_word_edges(bigram_counts, stop_words)
    )


def _build_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = analyse(spark, data_dir, WORDS_ONLY)
    return similarity.build_unit_vectors(
        remove_stop_terms(stats.scores, stats.stop_terms), "score"
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all artist pairs whose word score vectors have a cosine similarity of at least 0.3."""
    return similarity.find_similar_pairs(_build_score_vectors(spark, data_dir))


ALL_COSINES_SQL = f"""{sql.ANALYSIS},
    vectors AS (
        SELECT artist, term, score / sqrt(sum(score * score) OVER (PARTITION BY artist)) AS weight
        FROM scores ANTI JOIN stop USING (n, term) WHERE n = 1 AND score > 0)
    SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared_words,
           sum(a.weight * b.weight) AS cosine
    FROM vectors AS a JOIN vectors AS b ON a.term = b.term AND a.artist < b.artist GROUP BY ALL"""
SIMILAR_PAIRS_SQL = f"SELECT * FROM ({ALL_COSINES_SQL}) WHERE round(cosine, 9) >= 0.3"


def approx_nearest_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per artist by word scores, with measured recall."""
    return find_nearest_artists(_build_score_vectors(spark, data_dir))
