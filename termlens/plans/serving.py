"""Jobs that write and read the serving tables for the search page.

Incremental jobs write only the affected artists' lists and profiles, to change tables. Readers
merge each artist's latest revision over the base tables. A change row whose non-key columns are
all null is a tombstone that marks those lists, or that profile, as deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from termlens.functions.scores import COUNT
from termlens.functions.text import lowercase
from termlens.operators import lookups, profiles, vectors
from termlens.operators.changes import get_latest_groups, get_latest_rows, upsert_rows
from termlens.operators.counts import artist_counts
from termlens.operators.joins import Keys
from termlens.operators.ranking import build_top_lists
from termlens.plans import tables
from termlens.plans.changes import read_by_key, append_revision
from termlens.plans.links import add_links
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize, scratch_scope
from termlens.sources.store import Store

# Upsert key. Both lists in a group (with and without stop terms) are replaced together.
LIST_GROUP = ("artist", "n", "metric")


class RoundTripError(RuntimeError):
    """Raised when stored vectors do not unpack to their source rows."""


def read_current_lists(store: Store, artists: Keys | None = None) -> DataFrame:
    """Read the lists with all upserts applied, optionally filtered to ``artists``."""
    base_lists = read_by_key(store, tables.TOP_TERMS, artists)
    if not store.has(tables.RENEWED_LISTS):
        return base_lists
    changes = read_by_key(store, tables.RENEWED_LISTS, artists)
    return upsert_rows(
        base_lists, get_latest_groups(changes, LIST_GROUP), LIST_GROUP
    ).dropna(subset="term")


def read_current_profiles(store: Store) -> DataFrame:
    """Read every artist's profile with all upserts applied."""
    base_profiles = store.read(tables.PROFILES)
    if not store.has(tables.RENEWED_PROFILES):
        return base_profiles
    changes = get_latest_rows(store.read(tables.RENEWED_PROFILES), ["artist"])
    return upsert_rows(base_profiles, changes, ["artist"]).dropna(
        subset=profiles.DEFAULT_LIST.name
    )


def replace_lists(store: Store, lists: DataFrame) -> DataFrame:
    """Overwrite the list table, rebuild any stored profiles and return the stored lists."""
    with store.atomic():
        stored_lists = store.replace(tables.TOP_TERMS, lists)
        store.forget(tables.RENEWED_LISTS)
        if store.has(tables.PROFILES):
            publish_profiles(store, stored_lists)
    return stored_lists


def upsert_lists(store: Store, lists: DataFrame) -> None:
    """Upsert ``lists`` by artist, ``n`` and metric, leaving other groups unchanged.

    Writes only these lists and, if profiles are stored, their artists' profiles. Creates the list
    table if it does not exist.
    """
    if not store.has(tables.TOP_TERMS):
        replace_lists(store, lists)
        return
    with scratch_scope(), store.atomic():
        upserted_lists = append_revision(store, tables.RENEWED_LISTS, lists)
        if store.has(tables.PROFILES):
            new_profiles = profiles.profiles(read_current_lists(store, upserted_lists))
            artists = upserted_lists.select("artist").distinct()
            append_revision(
                store,
                tables.RENEWED_PROFILES,
                artists.join(new_profiles, "artist", "left"),
            )


def replace_artist_lists(store: Store, artists: Keys, lists: DataFrame) -> None:
    """Replace all lists for ``artists``. Any of them absent from ``lists`` is no longer served."""
    existing_groups = read_current_lists(store, artists).select(*LIST_GROUP).distinct()
    upsert_lists(store, lists.join(existing_groups, list(LIST_GROUP), "full"))


def rewrite_lists(store: Store, lists: DataFrame, by: Sequence[str]) -> DataFrame:
    """Upsert ``lists`` on the ``by`` columns and return the full list table.

    This rewrites the entire table, so it suits jobs that update most artists.
    """
    with scratch_scope():
        if store.has(tables.TOP_TERMS):
            lists = upsert_rows(read_current_lists(store), materialize(lists), by)
        return replace_lists(store, lists)


def compact_lists(store: Store) -> None:
    """Merge all upserts into the base list and profile tables so that reads need no join."""
    if store.has(tables.RENEWED_LISTS):
        replace_lists(store, read_current_lists(store))


def refresh_lists_for_new_credits(
    store: Store,
    lyrics: DataFrame,
    credit_updates: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store new credits and refresh the count lists of artists with newly linked lyrics.

    Credits do not affect totals or stop terms, so only those artists' lyrics are recounted.
    Returns the full list table.
    """
    with store.atomic():
        added_links = add_links(store, credit_updates, settings)
        affected_artists = materialize(added_links.select("artist").distinct())
        if not affected_artists.isEmpty():
            links = store.read(tables.LINKS).join(
                affected_artists, "artist", "left_semi"
            )
            counts = artist_counts(lyrics, links, settings.ns)
            stop_terms = store.read(tables.STOP_TERMS)
            upsert_lists(
                store,
                build_top_lists(counts, stop_terms, settings.top_k, metrics=[COUNT]),
            )
    return read_current_lists(store)


def publish_profiles(store: Store, lists: DataFrame) -> DataFrame:
    """Write one profile per artist and return the stored profiles."""
    with store.atomic():
        store.forget(tables.RENEWED_PROFILES)
        return store.replace(tables.PROFILES, profiles.profiles(lists))


def export_profiles(store: Store, lists: DataFrame) -> DataFrame:
    """Overwrite the JSON Lines export (one line per artist) and return the stored documents."""
    return profiles.documents(
        store.replace(tables.PROFILE_EXPORT, profiles.profiles(lists))
    )


def lookup_artist(store: Store, name: str) -> str:
    """Return the JSON response for an artist search, pushing the name filter down to the scan."""
    request = store.spark.range(1).withColumns(
        {"request_id": col("id"), "artist": lit(name)}
    )
    lists = read_current_lists(store, request.select(lowercase("artist")).first())
    return lookups.build_responses(request, profiles.profiles(lists)).first().response


def publish_vectors(store: Store, scores: DataFrame) -> DataFrame:
    """Write the scores as sparse vectors, committing only if the round-trip checksum matches."""
    with store.atomic():
        stored_vectors = store.replace(
            tables.TERM_VECTORS, vectors.pack(scores), in_ranges=True
        )
        if _checksum(vectors.unpack(stored_vectors)) != _checksum(scores):
            raise RoundTripError(
                "the stored vectors do not unpack to their source rows"
            )
    return stored_vectors


def _checksum(scores: DataFrame) -> Row:
    row_hash = xxhash64("artist", "n", "term", "cnt", "score")
    return scores.agg(count("*"), bit_xor(row_hash)).first()
