"""Apply incremental updates to texts and credits, and compute the resulting count deltas.

A revision is the latest update for a lyric id. It supersedes all loaded rows with that id,
replacing them with a single row, or deleting them if it withdraws the lyric.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from termlens.operators.counts import artist_counts, corpus_counts
from termlens.operators.groups import top_rows
from termlens.operators.joins import skew_join, prepare_lookup_table, filter_by_keys

LINK_KEY = ["lyricid", "artist"]


def filter_changed_ids(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter a large table to the rows whose ``lyricid`` occurs in ``changes``."""
    return filter_by_keys(table, changes, "lyricid")


def _exclude_changed_ids(table: DataFrame, changes: DataFrame) -> DataFrame:
    ids = prepare_lookup_table(changes.select("lyricid").distinct())
    return skew_join(table, ids, ["lyricid"], "left_anti")


def find_new_links(links: DataFrame, existing_links: DataFrame) -> DataFrame:
    """Return the links that are not already in the large ``existing_links`` table."""
    return links.join(filter_changed_ids(existing_links, links), LINK_KEY, "left_anti")


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per non-null id, breaking ties by the highest ``update_id``."""
    valid_updates = updates.filter(col("lyricid").isNotNull())
    latest = top_rows(
        valid_updates, ["lyricid"], [desc("changed_at"), desc("update_id")], 1
    )
    return latest.drop("rnk").fillna({"withdrawn": False})


def filter_newer_revisions(updates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Keep each id's latest update if newer than its revision, dropping duplicate and stale ones."""
    version = struct("changed_at", "update_id")
    current_versions = revisions.select("lyricid", version.alias("in_force"))
    joined = winning_updates(updates).join(current_versions, "lyricid", "left")
    return joined.filter(col("in_force").isNull() | (version > col("in_force"))).drop(
        "in_force"
    )


def _active_texts(revisions: DataFrame) -> DataFrame:
    return revisions.filter(~col("withdrawn")).select("lyricid", "lyrics")


def apply_revisions(lyrics: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions as upserts and deletes, returning ``lyricid`` and ``lyrics``."""
    unchanged = _exclude_changed_ids(lyrics, revisions).select("lyricid", "lyrics")
    return unchanged.unionByName(_active_texts(revisions))


def apply_revisions_with_origin(lyrics: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions and label each row's ``origin`` as kept, replaced or inserted."""
    texts = _active_texts(revisions)
    replaced_ids = filter_changed_ids(lyrics, texts).select(
        "lyricid", lit("replaced").alias("origin")
    )
    upserts = texts.join(replaced_ids.distinct(), "lyricid", "left").fillna(
        {"origin": "inserted"}
    )
    unchanged = _exclude_changed_ids(lyrics, revisions).withColumn(
        "origin", lit("kept")
    )
    return unchanged.select(*upserts.columns).unionByName(upserts)


def compute_text_deltas(catalogue: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the texts that new revisions remove (``sign`` -1) and add (``sign`` 1)."""
    removed = filter_changed_ids(catalogue, revisions).select("lyricid", "lyrics")
    added = _active_texts(revisions)
    return removed.withColumn("sign", lit(-1)).unionByName(
        added.withColumn("sign", lit(1))
    )


def net(df: DataFrame, value_col: str) -> DataFrame:
    """Sum signed values grouped by all other columns, dropping groups that sum to zero."""
    key_cols = [name for name in df.columns if name != value_col]
    return (
        df.groupBy(*key_cols)
        .agg(F.sum(value_col).alias(value_col))
        .filter(col(value_col) != 0)
    )


def corpus_count_changes(text_deltas: DataFrame, ns: Sequence[int]) -> DataFrame:
    """Compute the non-zero delta of each corpus ``total`` from signed text deltas."""
    return corpus_counts(text_deltas, ns, weight="sign").filter(col("total") != 0)


def artist_count_changes(
    old_texts: DataFrame,
    text_deltas: DataFrame,
    links: DataFrame,
    added_links: DataFrame | None,
    ns: Sequence[int],
) -> DataFrame:
    """Compute ``cnt`` deltas when texts change and links are added in the same batch.

    ``links`` must include ``added_links``. Added links are first backfilled with counts from the
    old texts, then ``text_deltas`` is applied to all links, which avoids double counting.
    """
    deltas = artist_counts(
        text_deltas, filter_changed_ids(links, text_deltas), ns, weight="sign"
    )
    if added_links is not None:
        backfill_counts = artist_counts(
            filter_changed_ids(old_texts, added_links), added_links, ns
        )
        deltas = deltas.unionByName(backfill_counts)
    return net(deltas, "cnt")


def diff_stop_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each term of two stop lists with both ranks and a ``status``: entered, left or stayed."""
    before = old.select("n", "term", col("rnk").alias("old_rnk"))
    after = new.select("n", "term", col("rnk").alias("new_rnk"))
    status = when(col("old_rnk").isNull(), "entered").when(
        col("new_rnk").isNull(), "left"
    )
    joined = before.join(after, ["n", "term"], "full")
    return joined.withColumn("status", status.otherwise("stayed"))
