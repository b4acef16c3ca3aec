"""Queries that apply incremental lyric and credit updates to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from termlens.operators import updates
from termlens.operators.profiles import diff_entries
from termlens.operators.ranking import build_stop_list
from termlens.plans import serving, stored_counts, tables
from termlens.plans.analysis import Analysis
from termlens.plans.catalogue import Catalogue
from termlens.plans.links import add_links, read_links_with_new_flag, replace_links
from termlens.queries import sql
from termlens.queries.inputs import analyse
from termlens.settings import DEFAULTS
from termlens.sources.datasets import Dataset
from termlens.sources.scratch import materialize
from termlens.sources.store import Store

# Start dates of the second and third deliveries of credit updates.
DELIVERY_STARTS = (date(2025, 1, 2), date(2025, 1, 9))


def _build_before_after_ctes(cte_name: str) -> str:
    """Build a WITH clause that evaluates one analysis CTE before and after all updates."""
    updated_ctes = sql.build_analysis_ctes(sql.UPDATED_LYRICS, sql.ALL_CREDITS)
    return f"WITH was AS ({sql.ANALYSIS} FROM {cte_name}), now AS ({updated_ctes} FROM {cte_name})"


def merge_lyric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lyric inserts, updates and deletes into the stored catalogue and return the result."""
    dataset = Dataset(spark, data_dir)
    catalogue = Catalogue(Store.temporary(spark))
    catalogue.load(lyrics=dataset.table("lyrics"))
    catalogue.update(lyric_updates=dataset.table("lyric_updates"))
    return catalogue.lyrics_with_origin()


MERGED_CATALOGUE_SQL = f"SELECT * FROM {sql.UPDATED_LYRICS}"


def upsert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert links from the credit updates and return all stored links, flagging the new ones."""
    dataset = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    replace_links(store, dataset.table("credits"))
    return read_links_with_new_flag(
        store, add_links(store, dataset.table("credit_updates"))
    )


UPSERTED_LINKS_SQL = f"""{sql.ANALYSIS}
    SELECT *, false AS is_new FROM links
    UNION ALL
    SELECT *, true FROM ({sql.select_links("credit_updates")})
    ANTI JOIN links USING (lyricid, artist)"""


def incremental_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored corpus totals using only the changed lyrics."""
    dataset = Dataset(spark, data_dir)
    catalogue = Catalogue(Store.temporary(spark))
    catalogue.load(lyrics=dataset.texts("lyrics"))
    catalogue.count([tables.CORPUS_COUNTS])
    catalogue.update(lyric_updates=dataset.table("lyric_updates"))
    return stored_counts.read_with_last_delta(catalogue.store, tables.CORPUS_COUNTS)


UPDATED_TOTALS_SQL = f"""{_build_before_after_ctes("totals")}
    SELECT n, term, now.total, now.total - coalesce(was.total, 0) AS delta
    FROM now LEFT JOIN was USING (n, term)"""


def incremental_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored artist counts from lyrics whose text or credits changed."""
    dataset = Dataset(spark, data_dir)
    catalogue = Catalogue(Store.temporary(spark))
    catalogue.load(dataset.texts("lyrics"), dataset.table("credits"))
    catalogue.count([tables.ARTIST_COUNTS])
    catalogue.update(dataset.table("lyric_updates"), dataset.table("credit_updates"))
    return stored_counts.read_with_last_delta(catalogue.store, tables.ARTIST_COUNTS)


UPDATED_COUNTS_SQL = f"""{_build_before_after_ctes("counts")}
    SELECT artist, n, term, now.cnt, now.cnt - coalesce(was.cnt, 0) AS delta
    FROM now LEFT JOIN was USING (artist, n, term)"""


def upsert_artist_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the count lists of artists with new credits and return the resulting list table."""
    dataset = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    baseline = analyse(spark, data_dir)
    replace_links(store, dataset.table("credits"))
    store.replace(tables.STOP_TERMS, baseline.stop_terms)
    serving.upsert_lists(store, baseline.lists)
    return serving.refresh_lists_for_new_credits(
        store, dataset.texts("lyrics"), dataset.table("credit_updates")
    )


UPSERTED_LISTS_SQL = f"""
    WITH gainers AS (
        SELECT artist
        FROM (({sql.select_links("credit_updates")}) EXCEPT ({sql.select_links("credits")})))
    SELECT * FROM ({sql.ANALYSIS} FROM lists) WHERE metric = 'tfidf' OR artist NOT IN (FROM gainers)
    UNION ALL
    SELECT * FROM ({sql.build_analysis_ctes(credits=sql.ALL_CREDITS)} FROM lists)
    WHERE metric = 'count' AND artist IN (FROM gainers)"""


def apply_credit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three credit deliveries to a full build and return the ranked scores.

    Each delivery recomputes only the affected artists.
    """
    dataset = Dataset(spark, data_dir)
    catalogue = Catalogue(Store.temporary(spark))
    catalogue.load(dataset.texts("lyrics"), dataset.table("credits"))
    catalogue.count()
    catalogue.score()
    catalogue.publish_lists()
    started_flags = (
        when(to_date("added_at") < start, 0).otherwise(1) for start in DELIVERY_STARTS
    )
    credits = dataset.table("credit_updates").withColumn(
        "delivery", sum(started_flags, lit(1))
    )
    for delivery_id in range(1, len(DELIVERY_STARTS) + 2):
        catalogue.update(
            credit_updates=credits.filter(col("delivery") == delivery_id),
            delivery=delivery_id,
        )
    return catalogue.ranked_scores()


REVISED_SCORES_SQL = f"""{sql.build_analysis_ctes(credits=sql.ALL_CREDITS)},
    deliveries AS (
        SELECT *, 1 AS number
        FROM ({sql.select_links("(FROM credit_updates WHERE added_at < '2025-01-02')")})
        UNION ALL
        SELECT *, 2 FROM ({sql.select_links("(FROM credit_updates WHERE added_at < '2025-01-09')")})
        UNION ALL
        SELECT *, 3 FROM ({sql.select_links("credit_updates")})),
    gains AS (
        SELECT lyricid, artist, min(number) AS number
        FROM deliveries ANTI JOIN ({sql.select_links("credits")}) USING (lyricid, artist) GROUP BY ALL),
    places AS (
        SELECT artist, n, term, max(rnk) FILTER (metric = 'count') AS count_rnk,
               max(rnk) FILTER (metric = 'tfidf') AS score_rnk
        FROM lists WHERE nontrivial GROUP BY ALL)
    SELECT artist, n, term, cnt, score, count_rnk, score_rnk, coalesce(number, 0) AS revision
    FROM scores LEFT JOIN places USING (artist, n, term)
    LEFT JOIN (SELECT artist, max(number) AS number FROM gains GROUP BY artist) USING (artist)"""


def stop_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stop list membership and ranks before and after the lyric updates."""
    dataset = Dataset(spark, data_dir)
    baseline = analyse(spark, data_dir)
    latest_updates = materialize(
        updates.winning_updates(dataset.table("lyric_updates"))
    )
    text_deltas = updates.compute_text_deltas(dataset.texts("lyrics"), latest_updates)
    count_deltas = updates.corpus_count_changes(text_deltas, DEFAULTS.ns)
    new_totals = updates.net(baseline.totals.unionByName(count_deltas), "total")
    return updates.diff_stop_lists(baseline.stop_terms, build_stop_list(new_totals))


STOP_LIST_CHANGES_SQL = f"""{_build_before_after_ctes("stop")}
    SELECT n, term, was.rnk AS old_rnk, now.rnk AS new_rnk,
           CASE WHEN was.rnk IS NULL THEN 'entered' WHEN now.rnk IS NULL THEN 'left'
                ELSE 'stayed' END AS status
    FROM was FULL JOIN now USING (n, term)"""


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the diff of served entries before and after all updates and read it back."""
    dataset = Dataset(spark, data_dir)
    latest_updates = materialize(
        updates.winning_updates(dataset.table("lyric_updates"))
    )
    credits = dataset.table("credits").unionByName(dataset.table("credit_updates"))
    updated = Analysis.of_catalogue(
        updates.apply_revisions(dataset.texts("lyrics"), latest_updates), credits
    )
    changes = diff_entries(
        analyse(spark, data_dir).served_entries, updated.served_entries
    )
    return Store.temporary(spark).replace(tables.PROFILE_CHANGES, changes)


CHANGED_ENTRIES_SQL = f"""{_build_before_after_ctes("served")}
    SELECT artist, list_name, text, was.rnk AS old_rnk, now.rnk AS new_rnk,
           was.value AS old_value, now.value AS new_value
    FROM was FULL JOIN now USING (artist, list_name, text)
    WHERE was.rnk IS DISTINCT FROM now.rnk OR was.value IS DISTINCT FROM now.value"""
