"""Incremental maintenance of a stored catalogue as lyrics and credits change.

An update counts only the affected lyrics and writes only the changed rows, to change tables.
Loaded lyrics are never rewritten; their revisions also go to a change table.

Credit-only updates do not affect totals or stop terms, so they refresh only the artists who gain a
lyric and read all their inputs by key. A lyric change can affect any artist's lists, so all counts
are scanned for its terms, but only artists whose lists change are re-ranked and rewritten.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, when

from termlens.functions.scores import COUNT, TFIDF
from termlens.operators import updates
from termlens.operators.counts import artist_counts
from termlens.operators.joins import prepare_stored_lookup_table
from termlens.operators.ranking import build_top_lists
from termlens.operators.relisting import find_artists_with_stale_lists
from termlens.operators.scoring import with_totals_and_scores
from termlens.operators.sieves import sparse_left_join
from termlens.plans import stored_counts, tables
from termlens.plans.changes import append_revision
from termlens.plans.links import add_links, replace_links
from termlens.plans.serving import (
    read_current_lists,
    compact_lists,
    replace_lists,
    replace_artist_lists,
    upsert_lists,
)
from termlens.plans.stages import (
    DEPENDENCIES,
    Stages,
    read_current_lyrics,
    read_active_revisions,
)
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize, materialize_and_count, scratch_scope
from termlens.sources.sizes import is_small
from termlens.sources.store import Store, Table

COUNT_TABLES = (tables.CORPUS_COUNTS, tables.ARTIST_COUNTS)
# Above this fraction of affected artists, a full re-rank is cheaper than using a change table.
REWRITE_THRESHOLD = 0.5


def _latest_artist_revisions(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("artist").agg(F.max("revision").alias("revision"))


class Catalogue:
    """The lyrics and links in a store, along with any counts and lists derived from them."""

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self.store = store
        self.settings = settings
        self._stages = Stages(store, settings)

    def load(
        self, lyrics: DataFrame | None = None, credits: DataFrame | None = None
    ) -> None:
        """Overwrite the stored lyrics, links or both from the given DataFrames."""
        with self.store.atomic():
            if lyrics is not None:
                self.store.replace(tables.LYRICS, lyrics)
                self.store.forget(tables.REVISIONS)
            if credits is not None:
                replace_links(self.store, credits, self.settings)

    def count(self, wanted: Collection[Table] = COUNT_TABLES) -> None:
        """Build the ``wanted`` count tables from the full catalogue, unless they are up to date."""
        if tables.CORPUS_COUNTS in wanted:
            self._stages.corpus_counts()
            self._stages.stop_terms()
        if tables.ARTIST_COUNTS in wanted:
            self._stages.artist_counts()

    def score(self) -> DataFrame:
        """Return scores for all artist counts, computing and storing them if missing or stale."""
        return self._stages.artist_scores()

    def publish_lists(self) -> DataFrame:
        """Rebuild every artist's lists and return the stored result."""
        with scratch_scope(), self.store.atomic():
            stored_lists = replace_lists(
                self.store, self._lists(self._stages.scored_counts())
            )
            self._stages.mark_current(tables.TOP_TERMS)
        return stored_lists

    def update(
        self,
        lyric_updates: DataFrame | None = None,
        credit_updates: DataFrame | None = None,
        delivery: int | None = None,
    ) -> None:
        """Apply lyric and credit updates, and propagate them to any stored counts and lists.

        New credits update the stored scores, but lyric changes invalidate them until ``score`` is
        called. The ``delivery`` number should increase monotonically and is recorded as the
        revision of each artist who gains a lyric. The update is atomic across all tables and
        idempotent.
        """
        store = self.store
        count_tables = [table for table in COUNT_TABLES if store.has(table)]
        self._stages.require(*count_tables)
        revisions_version, links_version = map(
            store.version, (tables.REVISIONS, tables.LINKS)
        )
        had_current_lists = self._stages.is_current(tables.TOP_TERMS)
        with scratch_scope(), store.atomic():
            old_lyrics = (
                read_current_lyrics(store)
                if count_tables and lyric_updates is not None
                else None
            )
            revisions = self._add_revisions(lyric_updates)
            added_links = self._add_links(credit_updates, delivery)
            if count_tables and store.version(tables.REVISIONS) != revisions_version:
                changes = self._adjust_counts(
                    count_tables, old_lyrics, revisions, added_links
                )
                if had_current_lists and not is_small(store.read(tables.ARTIST_COUNTS)):
                    self._renew_lists(changes)
                elif store.has(tables.TOP_TERMS):
                    self.publish_lists()
            elif (
                tables.ARTIST_COUNTS in count_tables
                and store.version(tables.LINKS) != links_version
            ):
                self._renew_artists(added_links)
            if had_current_lists:
                self._stages.mark_current(tables.TOP_TERMS)

    def fold(self) -> None:
        """Compact each updated table into a single directory with no change table.

        The data is unchanged and up-to-date stages stay up to date. The cost scales with table
        size, so run this when accumulated updates have slowed reads, not after every update.
        """
        store = self.store
        self._stages.require(*filter(store.has, COUNT_TABLES))
        current_tables = list(filter(self._stages.is_current, DEPENDENCIES))
        resolvers = {
            tables.LINKS: lambda links: links,
            tables.REVISIONS: updates.winning_updates,
            tables.ARTIST_REVISIONS: _latest_artist_revisions,
        }
        with scratch_scope(), store.atomic():
            for table, resolve in resolvers.items():
                if len(store.locations().get(table.name, ())) > 1:
                    store.replace(table, resolve(store.read(table)))
            stored_counts.fold(store)
            compact_lists(store)
            for table in current_tables:
                self._stages.mark_current(table)

    def ranked_scores(self) -> DataFrame:
        """Return stored scores with their served list ranks and each artist's ``revision``."""
        join_keys = ["artist", "n", "term"]
        rank_cols = (
            F.max(when(col("metric") == metric, col("rnk"))).alias(name)
            for metric, name in ((COUNT, "count_rnk"), (TFIDF, "score_rnk"))
        )
        ranks = (
            read_current_lists(self.store)
            .filter("nontrivial")
            .groupBy(*join_keys)
            .agg(*rank_cols)
        )
        scores = stored_counts.read_current(self.store, tables.ARTIST_SCORES)
        ranked = sparse_left_join(scores, materialize(ranks), join_keys)
        revisions = _latest_artist_revisions(
            self.store.read_or_empty(tables.ARTIST_REVISIONS)
        )
        return ranked.join(
            prepare_stored_lookup_table(revisions), "artist", "left"
        ).fillna({"revision": 0})

    def lyrics_with_origin(self) -> DataFrame:
        """Return the current lyrics, each labelled kept, replaced or inserted since the load."""
        base_lyrics = self.store.read(tables.LYRICS)
        return updates.apply_revisions_with_origin(
            base_lyrics, read_active_revisions(self.store)
        )

    def _add_revisions(self, lyric_updates: DataFrame | None) -> DataFrame:
        if lyric_updates is None:
            return self.store.empty(tables.REVISIONS)
        quarantined = self.store.read_or_empty(tables.UNIDENTIFIED_UPDATES)
        null_id_updates = lyric_updates.filter(col("lyricid").isNull()).distinct()
        self.store.append(
            tables.UNIDENTIFIED_UPDATES,
            null_id_updates.join(quarantined, "update_id", "left_anti"),
        )
        active_revisions = read_active_revisions(self.store, lyric_updates)
        return self.store.append(
            tables.REVISIONS,
            updates.filter_newer_revisions(lyric_updates, active_revisions),
        )

    def _add_links(
        self, credits: DataFrame | None, delivery: int | None
    ) -> DataFrame | None:
        if credits is None:
            return None
        added_links = add_links(self.store, credits, self.settings)
        if delivery is not None:
            revisions = added_links.select(
                "artist", lit(delivery).alias("revision")
            ).distinct()
            self.store.append(tables.ARTIST_REVISIONS, revisions)
        return added_links

    def _lists(self, scores: DataFrame) -> DataFrame:
        return build_top_lists(
            scores, self._stages.stop_terms(), self.settings.top_k, stored=True
        )

    def _scored(self, counts: DataFrame) -> DataFrame:
        return stored_counts.scored(self.store, counts, self.settings)

    def _renew_artists(self, added_links: DataFrame) -> None:
        """Count newly linked lyrics, rescore their terms and re-rank the affected artists."""
        store = self.store
        had_current_scores = self._stages.is_current(tables.ARTIST_SCORES)
        lyrics = materialize(read_current_lyrics(store, added_links))
        deltas = artist_counts(lyrics, added_links, self.settings.ns)
        changed_counts = stored_counts.apply_count_deltas(
            store, tables.ARTIST_COUNTS, deltas
        )
        self._stages.mark_current(tables.ARTIST_COUNTS)
        if had_current_scores:
            append_revision(
                store, tables.ARTIST_SCORE_CHANGES, self._scored(changed_counts)
            )
            self._stages.mark_current(tables.ARTIST_SCORES)
        else:
            stored_counts.invalidate_scores(store, self.settings)
        if store.has(tables.TOP_TERMS):
            source_table = (
                tables.ARTIST_SCORES if had_current_scores else tables.ARTIST_COUNTS
            )
            rows = stored_counts.read_current_for_reuse(
                store, source_table, changed_counts
            )
            upsert_lists(
                store, self._lists(rows if had_current_scores else self._scored(rows))
            )

    def _adjust_counts(
        self,
        count_tables: Collection[Table],
        old_lyrics: DataFrame,
        revisions: DataFrame,
        added_links: DataFrame | None,
    ) -> dict[Table, DataFrame]:
        """Compute and apply count deltas, and return the changed rows for each table."""
        store = self.store
        ns = self.settings.ns
        changes = {}
        text_deltas = materialize(updates.compute_text_deltas(old_lyrics, revisions))
        for table in count_tables:
            if table is tables.CORPUS_COUNTS:
                deltas = updates.corpus_count_changes(text_deltas, ns)
            else:
                links = store.read(tables.LINKS)
                deltas = updates.artist_count_changes(
                    old_lyrics, text_deltas, links, added_links, ns
                )
            changes[table] = stored_counts.apply_count_deltas(store, table, deltas)
            self._stages.mark_current(table)
        if tables.CORPUS_COUNTS in count_tables:
            old_stop_terms = store.read_or_empty(tables.STOP_TERMS)
            stop_list_diff = updates.diff_stop_lists(
                old_stop_terms, self._stages.stop_terms()
            )
            changes[tables.STOP_TERMS] = stop_list_diff.filter(
                col("status") != "stayed"
            )
        stored_counts.invalidate_scores(store, self.settings)
        return changes

    def _unsettled(self, changes: Mapping[Table, DataFrame]) -> DataFrame:
        """Find artists with changed counts or stale lists, scanning all counts and lists once."""
        store, k = self.store, self.settings.top_k
        changed_totals = changes[tables.CORPUS_COUNTS]
        changed_stop_terms = changes[tables.STOP_TERMS]
        terms = changed_totals.select("term").union(changed_stop_terms.select("term"))
        totals = materialize(
            stored_counts.read_current(store, tables.CORPUS_COUNTS, terms)
        )
        counts = self._stages.read(tables.ARTIST_COUNTS)
        rescored = with_totals_and_scores(counts, totals, self.settings)
        stale_artists = find_artists_with_stale_lists(
            rescored, self._stages.stop_terms(), read_current_lists(store), k
        )
        return (
            changes[tables.ARTIST_COUNTS]
            .select("artist")
            .union(stale_artists)
            .distinct()
        )

    def _surely_unsettled(self, changed_totals: DataFrame) -> int:
        """Count artists whose lists include a positively scored word whose total has changed."""
        is_scored = (col("metric") == TFIDF) & col("nontrivial") & (col("value") > 0)
        is_min_n = col("n") == min(self.settings.ns)
        entries = read_current_lists(self.store).filter(is_scored & is_min_n)
        terms = prepare_stored_lookup_table(
            changed_totals.filter(is_min_n).select("term")
        )
        return (
            entries.join(terms, "term", "left_semi").select("artist").distinct().count()
        )

    def _renew_lists(self, changes: Mapping[Table, DataFrame]) -> None:
        """Re-rank the artists affected by lyric changes, or all artists if most are affected.

        A large change can be detected from the lists alone, which avoids scoring all counts twice.
        """
        store = self.store
        num_artists = (
            store.read(tables.TOP_TERMS).agg(approx_count_distinct("artist")).first()[0]
        )
        if (
            self._surely_unsettled(changes[tables.CORPUS_COUNTS])
            <= REWRITE_THRESHOLD * num_artists
        ):
            artists, num_affected = materialize_and_count(self._unsettled(changes))
            if num_affected <= REWRITE_THRESHOLD * num_artists:
                counts = materialize(
                    stored_counts.read_current(store, tables.ARTIST_COUNTS, artists)
                )
                replace_artist_lists(store, artists, self._lists(self._scored(counts)))
                return
        self.publish_lists()
