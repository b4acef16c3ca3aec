"""Queries that read the term-level detail for artist profiles from stored tables."""

from pyspark.sql import DataFrame, SparkSession

from termlens.functions.text import lowercase
from termlens.operators.concordance import concordance
from termlens.operators.lookups import has_artist_name
from termlens.operators.scoring import with_totals
from termlens.plans import reads, tables
from termlens.plans.catalogue import Catalogue
from termlens.queries import sql
from termlens.queries.inputs import analyse, read_links, read_lyrics
from termlens.settings import DEFAULTS
from termlens.sources.datasets import Dataset
from termlens.sources.scratch import materialize
from termlens.sources.store import Store


def read_stored_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored tables and read each requested artist's full vocabulary by key."""
    dataset = Dataset(spark, data_dir)
    catalogue = Catalogue(Store.temporary(spark))
    catalogue.load(dataset.texts("lyrics"), dataset.table("credits"))
    catalogue.count()
    catalogue.score()
    requests = dataset.table("lookup_requests").filter(has_artist_name())
    terms = reads.read_artist_terms(
        catalogue.store, requests.withColumn("artist", lowercase("artist"))
    )
    return with_totals(
        terms, materialize(reads.term_totals(catalogue.store, terms)), stored=True
    )


SEARCHED_VOCABULARIES_SQL = f"""{sql.ANALYSIS}
    SELECT artist, n, term, cnt, score, total FROM scores
    WHERE artist IN (SELECT lower(artist) FROM lookup_requests WHERE artist <> '')"""


def profile_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a keyword-in-context concordance of each artist's served terms and read it back."""
    served_terms = analyse(spark, data_dir).lists.filter("nontrivial")
    lyrics = read_lyrics(spark, data_dir)
    links = read_links(spark, data_dir)
    occurrences = concordance(lyrics, links, served_terms, DEFAULTS.ns, in_ranges=True)
    return Store.temporary(spark).replace(
        tables.CONCORDANCE, occurrences, in_ranges=True
    )


CONCORDANCE_SQL = rf"""{sql.ANALYSIS},
    places AS (
        SELECT *, unnest(range(1, len(tokens) - n + 2))::INT AS pos
        FROM (SELECT lyricid, {sql.tokenize("lyrics")} AS tokens,
                     list_filter(regexp_split_to_array(lyrics, '[ \n]'),
                                 lambda piece: regexp_matches(piece, '\pL')) AS pieces
              FROM lyrics),
             (SELECT unnest([1, 2]) AS n)),
    quotes AS (
        SELECT n, array_to_string(tokens[pos:pos + n - 1], ' ') AS term, lyricid, pos,
               coalesce(array_to_string(pieces[greatest(pos - 5, 1):pos - 1], ' '), '')
                   AS left_context,
               array_to_string(pieces[pos:pos + n - 1], ' ') AS spelling,
               coalesce(array_to_string(pieces[pos + n:pos + n + 4], ' '), '') AS right_context
        FROM places)
    SELECT artist, quotes.* FROM quotes JOIN links USING (lyricid)
    SEMI JOIN (FROM lists WHERE nontrivial) USING (artist, n, term)"""
