"""The four-job pipeline that builds each artist's top lists from delivered files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from termlens.functions.scores import COUNT, TFIDF
from termlens.operators.ranking import (
    select_metric_lists,
    build_top_lists,
    with_stop_flag,
)
from termlens.plans import tables
from termlens.plans.ingest import DESTINATIONS, ingest, require_clean
from termlens.plans.links import add_links, replace_links
from termlens.plans.serving import replace_lists, rewrite_lists
from termlens.plans.stages import Stages
from termlens.settings import DEFAULTS, Settings
from termlens.sources.deliveries import Delivery
from termlens.sources.jsonl import CREDIT_FEED, GOOD, LYRIC_FEED, Feed
from termlens.sources.store import Store

# One control total per stage, used to reconcile two builds.
CONTROL_TOTALS = {
    tables.LINKS: "count(DISTINCT artist)",
    tables.CORPUS_COUNTS: "sum(total)",
    tables.ARTIST_COUNTS: "sum(cnt)",
    tables.ARTIST_SCORES: "count_if(score > 0)",
}


class Build:
    """A single run of the build pipeline against a store.

    Each stage is persisted, and later runs reuse it if it is complete and its files, inputs and
    settings are unchanged. To resume an interrupted build, run it again.

    Args:
        store: Storage for stages and results.
        settings: Configuration for counting, scoring and ranking terms.
        refresh: Recompute every stage and drop links from earlier deliveries.
        strict: Fail on a malformed line instead of quarantining it.
    """

    def __init__(
        self,
        store: Store,
        settings: Settings = DEFAULTS,
        *,
        refresh: bool = False,
        strict: bool = False,
    ) -> None:
        self.store = store
        self.settings = settings
        self.strict = strict
        self.stages = Stages(store, settings, refresh=refresh)

    def link_credits(self, credits_path: str) -> DataFrame:
        """Job 1: add links from a credits delivery to the link table and return the table."""
        self._load(credits_path, CREDIT_FEED, self.stages)
        return self.stages.ensure(tables.LINKS, self._write_links)

    def count_corpus(self, lyrics_path: str) -> DataFrame:
        """Job 2: write corpus totals and stop lists; return the totals with a stop term flag."""
        self._load(lyrics_path, LYRIC_FEED, self.stages)
        return with_stop_flag(self.stages.corpus_counts(), self.stages.stop_terms())

    def count_artists(self, lyrics_path: str) -> DataFrame:
        """Job 3: write each artist's counts and count lists; return all stored count lists."""
        stop_terms = self.store.read(tables.STOP_TERMS)
        # Lyric ingestion belongs to job 2, so refreshing this job does not force a reload.
        self._load(lyrics_path, LYRIC_FEED, Stages(self.store, self.settings))
        return self._renew_lists(self.stages.artist_counts(), stop_terms, COUNT)

    def score_artists(self) -> DataFrame:
        """Job 4: write each artist's scores and score lists; return all stored score lists."""
        scores = self.stages.artist_scores()
        return self._renew_lists(scores, self.store.read(tables.STOP_TERMS), TFIDF)

    def save_stages(self, lyrics_path: str, credits_path: str) -> DataFrame:
        """Bring the stages of all four jobs up to date and return the artist scores."""
        self.link_credits(credits_path)
        self.count_corpus(lyrics_path)
        self.stages.artist_counts()
        return self.stages.artist_scores()

    def run(self, lyrics_path: str, credits_path: str) -> DataFrame:
        """Run all four jobs and return the stored lists.

        Both metrics are ranked in one pass and the list table is overwritten atomically, so readers
        never see new count lists alongside stale score lists, or artists that have been removed.
        """
        scores = self.save_stages(lyrics_path, credits_path)
        lists = build_top_lists(
            scores, self.stages.stop_terms(), self.settings.top_k, stored=True
        )
        with self.store.atomic():
            stored_lists = replace_lists(self.store, lists)
            self.stages.mark_current(tables.TOP_TERMS)
        return stored_lists

    def report(self) -> DataFrame:
        """Return the ``reused`` flag, row count and control total for each stage of this run."""
        summaries = (
            self.stages.read(table).select(
                lit(table.name).alias("stage"),
                lit(self.stages.reused[table.name]).alias("reused"),
                count("*").alias("row_count"),
                coalesce(expr(control_expr), lit(0)).alias("control"),
            )
            for table, control_expr in CONTROL_TOTALS.items()
            if table.name in self.stages.reused
        )
        return reduce(DataFrame.union, summaries)

    def _load(self, path: str, feed: Feed, stages: Stages) -> None:
        """Ingest a delivery into its typed table, unless the same files are already loaded."""
        delivery = Delivery.at(self.store.spark, path)

        def ingest_delivery() -> None:
            ingest(
                self.store, delivery.lines(self.store.spark), feed, strict=self.strict
            )

        stages.ensure(DESTINATIONS[feed][GOOD], ingest_delivery, delivery.fingerprint)
        if self.strict:
            require_clean(self.store, feed)

    def _write_links(self) -> None:
        write = replace_links if self.stages.refresh else add_links
        write(self.store, self.store.read(tables.CREDITS), self.settings)

    def _renew_lists(
        self, df: DataFrame, stop_terms: DataFrame, metric: str
    ) -> DataFrame:
        lists = build_top_lists(
            df, stop_terms, self.settings.top_k, metrics=[metric], stored=True
        )
        return select_metric_lists(
            rewrite_lists(self.store, lists, by=["artist", "metric"]), metric
        )
