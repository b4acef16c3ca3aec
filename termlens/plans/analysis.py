"""Term statistics for a document collection, computed without a store."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termlens.operators import profiles, ranking, scoring
from termlens.operators.counts import (
    artist_counts,
    corpus_counts,
    count_terms,
    sum_counts,
)
from termlens.operators.credits import build_credit_links
from termlens.settings import DEFAULTS, Settings
from termlens.sources.scratch import materialize
from termlens.sources.sizes import is_small


class Analysis:
    """Lazily computed counts, scores and top lists for each group in a document collection.

    Create an instance with ``of_catalogue`` or ``of_groups``.
    """

    def __init__(
        self,
        count_groups: Callable[[], DataFrame],
        count_corpus: Callable[[], DataFrame],
        group: str,
        settings: Settings,
        *,
        counts_are_stored: bool = False,
    ) -> None:
        self.group = group
        self.settings = settings
        self._count_groups = count_groups
        self._count_corpus = count_corpus
        self._counts_are_stored = counts_are_stored

    @classmethod
    def of_catalogue(
        cls, lyrics: DataFrame, credits: DataFrame, settings: Settings = DEFAULTS
    ) -> "Analysis":
        """Analyse lyrics by ``artist``. A shared lyric counts in full for each credited artist."""
        return cls(
            lambda: artist_counts(
                lyrics, build_credit_links(credits, settings), settings.ns
            ),
            lambda: corpus_counts(lyrics, settings.ns),
            "artist",
            settings,
        )

    @classmethod
    def of_groups(
        cls, docs: DataFrame, group: str, text: str, settings: Settings = DEFAULTS
    ) -> "Analysis":
        """Analyse documents by the ``group`` column. Null groups contribute only to the totals.

        Each document belongs to one group, so totals are derived from the group counts without a
        second pass.
        """
        group_counts = materialize(count_terms(docs, settings.ns, [group], text=text))
        return cls(
            lambda: group_counts.filter(col(group).isNotNull()),
            lambda: sum_counts(group_counts).withColumnRenamed("cnt", "total"),
            group,
            settings,
            counts_are_stored=True,
        )

    @cached_property
    def counts(self) -> DataFrame:
        """Term counts (``cnt``) by group, ``n`` and ``term``."""
        return self._count_groups()

    @cached_property
    def totals(self) -> DataFrame:
        """Corpus-wide counts (``total``) by ``n`` and ``term``."""
        return materialize(self._count_corpus())

    @cached_property
    def stop_terms(self) -> DataFrame:
        """The most frequent terms for each n-gram length."""
        return materialize(ranking.build_stop_list(self.totals, self.settings))

    @property
    def nontrivial_counts(self) -> DataFrame:
        """Term counts excluding stop terms."""
        return ranking.remove_stop_terms(self.counts, self.stop_terms)

    @cached_property
    def scores(self) -> DataFrame:
        """Term counts with a ``score`` column."""
        is_stored = self._counts_are_stored
        return scoring.with_scores(
            self.counts, self.totals, self.settings, stored=is_stored
        )

    @cached_property
    def rereadable_scores(self) -> DataFrame:
        """The same rows as ``scores``, for steps that scan them multiple times."""
        is_stored = self._counts_are_stored
        return scoring.rereadable_scores(
            self.counts, self.totals, self.settings, stored=is_stored
        )

    @cached_property
    def lists(self) -> DataFrame:
        """Top lists for each group, by count and by score, with and without stop terms."""
        settings = self.settings
        group = self.group
        k = self.settings.top_k
        if is_small(self.counts):
            return ranking.build_top_lists(self.scores, self.stop_terms, k, group=group)
        if "totals" in vars(self):
            scores = self.rereadable_scores
            stop_terms = self.stop_terms
        else:
            totals = ranking.materialize_relevant_totals(self._count_corpus(), settings)
            stop_terms = materialize(ranking.build_stop_list(totals, settings))
            is_stored = self._counts_are_stored
            scores = scoring.rereadable_scores(
                self.counts, totals, settings, stored=is_stored
            )
        # Ranking scans its input twice when the table is large.
        return ranking.build_top_lists(scores, stop_terms, k, group=group, stored=True)

    @property
    def served_entries(self) -> DataFrame:
        """Entries of the four lists displayed for each artist."""
        return profiles.served_entries(self.lists)
