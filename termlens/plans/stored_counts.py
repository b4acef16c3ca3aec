"""Merge-on-read storage for corpus counts, artist counts and artist scores.

An update reads the affected rows by key and appends their new values to a change table. A count
of zero in the change table is a tombstone that marks the row as deleted.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from termlens.operators.changes import get_latest_rows, upsert_rows
from termlens.operators.joins import MAX_PUSHED_KEYS, Keys, is_broadcast_enabled
from termlens.operators.scoring import with_scores
from termlens.operators.sieves import KeyFilter
from termlens.plans import tables
from termlens.plans.changes import get_latest_revision, read_by_key, append_revision
from termlens.settings import Settings
from termlens.sources.scratch import materialize, release
from termlens.sources.sizes import is_small
from termlens.sources.store import Store, Table

CHANGE_TABLES = {
    tables.CORPUS_COUNTS: tables.CORPUS_COUNT_CHANGES,
    tables.ARTIST_COUNTS: tables.ARTIST_COUNT_CHANGES,
    tables.ARTIST_SCORES: tables.ARTIST_SCORE_CHANGES,
}
SCORING_METADATA_KEY = "scoring"


def _key_and_count_columns(table: Table) -> tuple[list[str], str]:
    if "artist" in table.columns:
        return ["artist", "term", "n"], "cnt"
    return ["term", "n"], "total"


def _apply_changes(table: Table, rows: DataFrame, changes: DataFrame) -> DataFrame:
    key_cols, count_col = _key_and_count_columns(table)
    return upsert_rows(rows, get_latest_rows(changes, key_cols), key_cols).filter(
        col(count_col) != 0
    )


def read_current(store: Store, table: Table, keys: Keys | None = None) -> DataFrame:
    """Read a table with its changes applied, optionally filtered by term or artist ``keys``."""
    rows = read_by_key(store, table, keys)
    if not store.has(CHANGE_TABLES[table]):
        return rows
    return _apply_changes(table, rows, read_by_key(store, CHANGE_TABLES[table], keys))


def _needs_full_scan(store: Store, table: Table, keys: DataFrame) -> bool:
    """Return whether the table is large and the materialized keys exceed the pushdown limit."""
    distinct_keys = keys.select(table.sort_by[0]).distinct()
    return not is_small(store.read(table)) and distinct_keys.count() > MAX_PUSHED_KEYS


def read_current_for_reuse(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Read the current rows for materialized ``keys``, for use in multiple passes.

    The result is materialized unless broadcasting is enabled and the keys require a full scan.
    """
    rows = read_current(store, table, keys)
    return (
        rows
        if is_broadcast_enabled(rows) and _needs_full_scan(store, table, keys)
        else materialize(rows)
    )


def scored(store: Store, counts: DataFrame, settings: Settings) -> DataFrame:
    """Score a small set of materialized counts, reading corpus totals only for their terms."""
    return with_scores(
        counts, materialize(read_current(store, tables.CORPUS_COUNTS, counts)), settings
    )


def invalidate_scores(store: Store, settings: Settings) -> None:
    """Drop the stale score tables and save the settings readers need to recompute scores."""
    with store.atomic():
        store.forget(tables.ARTIST_SCORES, tables.ARTIST_SCORE_CHANGES)
        scoring_settings = {"min_total": settings.min_total, "factor": settings.factor}
        store.set_note(SCORING_METADATA_KEY, json.dumps(scoring_settings))


def get_artist_scores(store: Store, artists: Keys) -> DataFrame:
    """Read the stored scores for ``artists``, or recompute them if they were invalidated."""
    if store.has(tables.ARTIST_SCORES) or not store.note(SCORING_METADATA_KEY):
        return read_current(store, tables.ARTIST_SCORES, artists)
    counts = materialize(read_current(store, tables.ARTIST_COUNTS, artists))
    return scored(
        store, counts, Settings(**json.loads(store.note(SCORING_METADATA_KEY)))
    )


def read_with_last_delta(store: Store, table: Table) -> DataFrame:
    """Read the current counts with each row's ``delta`` from the latest uncompacted revision."""
    is_latest = col("revision") == get_latest_revision(store, CHANGE_TABLES[table])
    delta = when(is_latest, col("delta")).otherwise(0)
    changes = store.read_or_empty(CHANGE_TABLES[table]).withColumn("delta", delta)
    return _apply_changes(table, store.read(table).withColumn("delta", lit(0)), changes)


def _read_affected_rows(store: Store, table: Table, deltas: DataFrame) -> DataFrame:
    """Read the current rows affected by materialized ``deltas``, possibly with a few extra rows.

    When there are too many keys for predicate pushdown, prefilter on the full key to avoid
    shuffling an artist's unaffected terms.
    """
    rows, (key_cols, _) = store.read(table), _key_and_count_columns(table)
    if not _needs_full_scan(store, table, deltas):
        return read_current(store, table, deltas)
    key_filter = KeyFilter(deltas, key_cols)
    base_rows = key_filter.passed(rows).withColumn("revision", lit(0))
    changes = key_filter.passed(store.read_or_empty(CHANGE_TABLES[table])).select(
        *base_rows.columns
    )
    return get_latest_rows(base_rows.union(changes), key_cols)


def apply_count_deltas(
    store: Store, table: Table, signed_counts: DataFrame
) -> DataFrame:
    """Add signed deltas to the stored counts and return the changed rows with their new values."""
    key_cols, count_col = _key_and_count_columns(table)
    deltas = materialize(signed_counts.withColumnRenamed(count_col, "delta"))
    joined = deltas.join(_read_affected_rows(store, table, deltas), key_cols, "left")
    updated = joined.withColumn(count_col, zeroifnull(count_col) + col("delta"))
    changed_rows = append_revision(store, CHANGE_TABLES[table], updated)
    release(deltas)
    return changed_rows.select(*table.columns)


def replace(
    store: Store, table: Table, rows: DataFrame, *, in_ranges: bool = False
) -> DataFrame:
    """Overwrite a table with ``rows``, drop its change table and read the result back."""
    with store.atomic():
        store.forget(CHANGE_TABLES[table])
        return store.replace(table, rows, in_ranges=in_ranges)


def fold(store: Store) -> None:
    """Compact each change table into its base table so that reads no longer need a join."""
    for table, change_table in CHANGE_TABLES.items():
        if store.has(change_table):
            replace(store, table, read_current(store, table))
