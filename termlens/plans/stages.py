"""Persisted stages: tables that are reused until their inputs or settings change."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from termlens.operators import counts
from termlens.operators.joins import Keys
from termlens.operators.ranking import build_stop_list
from termlens.operators.scoring import with_scores
from termlens.operators.updates import apply_revisions, winning_updates
from termlens.plans import stored_counts, tables
from termlens.plans.changes import read_by_key
from termlens.settings import Settings
from termlens.sources.scratch import scratch_scope
from termlens.sources.sizes import is_small
from termlens.sources.store import Store, Table, arranged

# The stored tables and the settings that each derived table depends on.
DEPENDENCIES = {
    tables.LINKS: ((tables.CREDITS,), ("ascii_names",)),
    tables.CORPUS_COUNTS: ((tables.LYRICS, tables.REVISIONS), ("ns",)),
    tables.STOP_TERMS: ((tables.CORPUS_COUNTS,), ("stop_k",)),
    tables.ARTIST_COUNTS: ((tables.LYRICS, tables.REVISIONS, tables.LINKS), ("ns",)),
    tables.ARTIST_SCORES: (
        (tables.CORPUS_COUNTS, tables.ARTIST_COUNTS),
        ("min_total", "factor"),
    ),
    tables.TOP_TERMS: (
        (
            tables.CORPUS_COUNTS,
            tables.ARTIST_COUNTS,
            tables.STOP_TERMS,
            tables.RENEWED_LISTS,
        ),
        ("stop_k", "top_k", "min_total", "factor"),
    ),
}


class StaleStageError(RuntimeError):
    """Raised when a stage's inputs or settings have changed since it was built."""


def read_active_revisions(store: Store, ids: Keys | None = None) -> DataFrame:
    """Read the update in effect for each revised lyric, optionally filtered by ``ids``."""
    if not store.has(tables.REVISIONS):
        return store.empty(tables.REVISIONS)
    return winning_updates(read_by_key(store, tables.REVISIONS, ids))


def read_current_lyrics(store: Store, ids: Keys | None = None) -> DataFrame:
    """Read the ingested lyrics with all revisions applied, optionally filtered by ``ids``."""
    lyrics = read_by_key(store, tables.LYRICS, ids)
    if not store.has(tables.REVISIONS):
        return lyrics
    return apply_revisions(lyrics, read_active_revisions(store, ids))


class Stages:
    """Builds, validates and reuses the stages in a store for the given settings.

    Attributes:
        reused: Maps each stage requested so far to whether its persisted output was reused.
    """

    def __init__(
        self, store: Store, settings: Settings, *, refresh: bool = False
    ) -> None:
        self.store = store
        self.settings = settings
        self.refresh = refresh
        self.reused: dict[str, bool] = {}

    def is_current(self, table: Table, source: str = "") -> bool:
        """Return whether a stage exists and matches its inputs, settings and external source."""
        saved_fingerprint = self.store.note(f"stage:{table.name}")
        return self.store.has(table) and saved_fingerprint == self._fingerprint(
            table, source
        )

    def mark_current(self, table: Table, source: str = "") -> None:
        """Mark a stage as up to date by saving its current fingerprint."""
        self.store.set_note(f"stage:{table.name}", self._fingerprint(table, source))

    def read(self, table: Table) -> DataFrame:
        """Read a stage with any incremental changes applied."""
        if table in stored_counts.CHANGE_TABLES:
            return stored_counts.read_current(self.store, table)
        return self.store.read(table)

    def require(self, *required_tables: Table) -> None:
        """Raise an error if any of the given upstream stages is missing or stale."""
        for table in required_tables:
            self.store.require(table)
            if not self.is_current(table):
                raise StaleStageError(
                    f"{table.name} was built from other inputs or settings"
                )

    def ensure(
        self, table: Table, write: Callable[[], object], source: str = ""
    ) -> DataFrame:
        """Read a stage, first calling ``write`` unless its persisted output can be reused."""
        force_refresh = self.refresh and table.name not in self.reused
        reusable = not force_refresh and self.is_current(table, source)
        if not reusable:
            with scratch_scope(), self.store.atomic():
                write()
                self.mark_current(table, source)
        self.reused[table.name] = reusable and self.reused.get(table.name, True)
        return self.read(table)

    def reuse_or_save(
        self, table: Table, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read a stage, first computing and saving it unless its persisted output can be reused."""
        if table in stored_counts.CHANGE_TABLES:
            return self.ensure(
                table, lambda: stored_counts.replace(self.store, table, compute())
            )
        return self.ensure(table, lambda: self.store.replace(table, compute()))

    def corpus_counts(self) -> DataFrame:
        """Build or reuse the corpus term counts for the current lyrics."""
        return self.reuse_or_save(
            tables.CORPUS_COUNTS,
            lambda: counts.corpus_counts(
                read_current_lyrics(self.store), self.settings.ns
            ),
        )

    def stop_terms(self) -> DataFrame:
        """Build or reuse the stop lists derived from the persisted corpus counts."""
        self.require(tables.CORPUS_COUNTS)
        return self.reuse_or_save(
            tables.STOP_TERMS,
            lambda: build_stop_list(self.read(tables.CORPUS_COUNTS), self.settings),
        )

    def artist_counts(self) -> DataFrame:
        """Build or reuse the per-artist term counts for the current lyrics and links."""
        links = self.store.read(tables.LINKS)

        def write_counts() -> None:
            lyrics = read_current_lyrics(self.store)
            term_counts = counts.artist_counts(
                lyrics, links, self.settings.ns, in_ranges=True
            )
            stored_counts.replace(
                self.store,
                tables.ARTIST_COUNTS,
                term_counts,
                in_ranges=not is_small(lyrics),
            )

        return self.ensure(tables.ARTIST_COUNTS, write_counts)

    def _counts_and_totals(self) -> tuple[DataFrame, DataFrame]:
        self.require(tables.CORPUS_COUNTS, tables.ARTIST_COUNTS)
        return self.read(tables.ARTIST_COUNTS), self.read(tables.CORPUS_COUNTS)

    def scored_counts(self) -> DataFrame:
        """Compute scores from the artist and corpus count stages without saving the result."""
        return with_scores(*self._counts_and_totals(), self.settings, stored=True)

    def artist_scores(self) -> DataFrame:
        """Build or reuse the artist scores. Both count stages must be up to date, even for reuse.

        Persisted counts are range-partitioned by artist, so rows scored in place need no shuffle.
        """
        self.require(tables.CORPUS_COUNTS, tables.ARTIST_COUNTS)

        def write_scores() -> None:
            term_counts, totals = self._counts_and_totals()
            repartition = partial(arranged, tables.ARTIST_SCORES)
            scores = with_scores(
                term_counts, totals, self.settings, stored=True, rearrange=repartition
            )
            stored_counts.replace(
                self.store, tables.ARTIST_SCORES, scores, in_ranges=True
            )

        if self.store.has(tables.ARTIST_COUNT_CHANGES):
            return self.reuse_or_save(tables.ARTIST_SCORES, self.scored_counts)
        return self.ensure(tables.ARTIST_SCORES, write_scores)

    def _fingerprint(self, table: Table, source: str) -> str:
        input_tables, setting_names = DEPENDENCIES.get(table, ((), ()))
        tracked = [table, *input_tables]
        tracked += [
            changes
            for base, changes in stored_counts.CHANGE_TABLES.items()
            if base in tracked
        ]
        versions = list(map(self.store.version, tracked))
        setting_values = [getattr(self.settings, name) for name in setting_names]
        return hashlib.sha256(
            repr((versions, setting_values, source)).encode()
        ).hexdigest()
