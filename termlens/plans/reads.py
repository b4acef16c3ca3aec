"""Key lookups against a stored build.

The underlying files hold sorted key ranges, so each lookup reads about one page of rows per key.
"""

from pyspark.sql import DataFrame

from termlens.operators.joins import Keys
from termlens.plans import stored_counts
from termlens.plans.tables import CORPUS_COUNTS
from termlens.sources.store import Store


def read_artist_terms(store: Store, artists: Keys) -> DataFrame:
    """Return the ``cnt`` and ``score`` of every term for the given artists.

    ``artists`` is one name, several names or a DataFrame with an ``artist`` column. Names must
    match exactly; unknown names return no rows. After a lyric change, scores are recomputed from
    these artists' counts and the corpus totals of their terms.
    """
    return stored_counts.get_artist_scores(store, artists)


def term_totals(store: Store, terms: Keys) -> DataFrame:
    """Return the corpus ``total`` of each given term that occurs in the corpus.

    ``terms`` is one term, several terms or a DataFrame with a ``term`` column.
    """
    return stored_counts.read_current(store, CORPUS_COUNTS, terms)
