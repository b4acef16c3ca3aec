"""User-facing artist profiles: four lists per artist, as rows, a single record or JSON.

These operators work on top lists, so no group has more than a few dozen rows.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from termlens.functions.scores import COUNT, TFIDF, display_value


class ServedList(NamedTuple):
    """Definition of one list in an artist profile."""

    name: str
    n: int
    metric: str
    view_mode: str
    largest_font: int


# The served lists, each with its UI view mode and the font size of its top entry.
SERVED_LISTS = (
    ServedList("top_single_word", 1, COUNT, "single_word_count_mode", 80),
    ServedList("top_single_word_tfidf", 1, TFIDF, "single_word_tfidf_mode", 70),
    ServedList("top_two_gram_word", 2, COUNT, "two_gram_count_mode", 60),
    ServedList("top_two_gram_word_tfidf", 2, TFIDF, "two_gram_tfidf_mode", 40),
)
DEFAULT_LIST = SERVED_LISTS[0]
LIST_NAMES = tuple(served.name for served in SERVED_LISTS)
LIST_TYPE = "array<struct<text:string,value:bigint>>"


def _first_match(cases: Iterable[tuple[Column, str | int]]) -> Column:
    return coalesce(*(when(condition, value) for condition, value in cases))


def _list_name() -> Column:
    """Return the served list name for a top-list row, or null if the row is not served."""
    nontrivial = col("nontrivial")
    n = col("n")
    metric = col("metric")
    return _first_match(
        (nontrivial & (n == served.n) & (metric == served.metric), served.name)
        for served in SERVED_LISTS
    )


def list_name_for_mode(view_mode: Column) -> Column:
    """Map a view mode to its list name. Null maps to the default list and unknown modes to null."""
    mode = coalesce(view_mode, lit(DEFAULT_LIST.view_mode))
    return _first_match(
        (mode == served.view_mode, served.name) for served in SERVED_LISTS
    )


def _to_served_entries(lists: DataFrame) -> DataFrame:
    return lists.select(
        "artist",
        _list_name().alias("list_name"),
        "rnk",
        col("term").alias("text"),
        display_value(col("metric"), col("value")).alias("value"),
    )


def served_entries(lists: DataFrame) -> DataFrame:
    """Return one row per served entry: ``artist``, ``list_name``, ``rnk``, ``text``, ``value``."""
    return _to_served_entries(lists.filter("nontrivial")).filter(
        col("list_name").isNotNull()
    )


def get_list_entries(lists: DataFrame, served: ServedList) -> DataFrame:
    """Return the entries of one served list. On the stored list table, this reads one partition."""
    partition_filter = (col("n") == served.n) & (col("metric") == served.metric)
    return served_entries(lists.filter(partition_filter))


def collect_in_rank_order(entry: Column, condition: Column | None = None) -> Column:
    """Collect a group's entries in ``rnk`` order, optionally filtered by ``condition``."""
    ranked = struct("rnk", entry.alias("entry"))
    if condition is not None:
        ranked = when(condition, ranked)
    return sort_array(collect_list(ranked))["entry"]


def build_ordered_lists(entries: DataFrame) -> DataFrame:
    """Return one row per artist and non-empty served list, with its ``entries`` in rank order."""
    ordered = collect_in_rank_order(struct("text", "value"))
    return entries.groupBy("artist", "list_name").agg(ordered.alias("entries"))


def profiles(lists: DataFrame) -> DataFrame:
    """Return one row per artist with the four served lists, empty if all terms are stop terms."""
    entry = struct("text", "value")
    columns = (
        collect_in_rank_order(entry, col("list_name") == name).alias(name)
        for name in LIST_NAMES
    )
    return _to_served_entries(lists).groupBy("artist").agg(*columns)


def pivot_top_lists(lists: DataFrame) -> DataFrame:
    """Pivot the four top lists to one row per artist and ``n``. Absent metrics give empty lists."""
    count_entry = struct("term", col("value").cast("bigint").alias("cnt"))
    score_entry = struct("term", col("value").alias("score"))
    is_count = col("metric") == COUNT
    nontrivial = col("nontrivial")
    return lists.groupBy("artist", "n").agg(
        collect_in_rank_order(count_entry, is_count & ~nontrivial).alias("top_counts"),
        collect_in_rank_order(count_entry, is_count & nontrivial).alias(
            "nontrivial_counts"
        ),
        collect_in_rank_order(score_entry, ~is_count & ~nontrivial).alias("top_scores"),
        collect_in_rank_order(score_entry, ~is_count & nontrivial).alias(
            "nontrivial_scores"
        ),
    )


def records(lists: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the ``term_count`` and pivoted top lists for each artist and ``n``."""
    term_counts = counts.groupBy("artist", "n").agg(count("*").alias("term_count"))
    return term_counts.join(pivot_top_lists(lists), ["artist", "n"])


def profile_to_json() -> Column:
    """Serialize the four lists of a profile row as single-line JSON."""
    return to_json(struct(*LIST_NAMES))


def entry_count() -> Column:
    """Count the entries across the four lists of a profile row."""
    return sum(size(name) for name in LIST_NAMES).cast("bigint")


def documents(profile_rows: DataFrame) -> DataFrame:
    """Serialize each profile to ``profile_json``, with its number of ``entries``."""
    columns = profile_to_json().alias("profile_json"), entry_count().alias("entries")
    return profile_rows.select("artist", *columns)


def with_font_sizes(entries: DataFrame) -> DataFrame:
    """Add each served entry's word cloud ``font_size``, or null if its list is all zeros."""
    max_font_size = _first_match(
        (col("list_name") == served.name, served.largest_font)
        for served in SERVED_LISTS
    )
    max_value = F.max("value").over(Window.partitionBy("artist", "list_name"))
    return entries.withColumn(
        "font_size", col("value") * try_divide(max_font_size, max_value)
    )


def diff_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed served entries with their old and new rank and value."""
    join_keys = ["artist", "list_name", "text"]
    before = old.withColumnsRenamed({"rnk": "old_rnk", "value": "old_value"})
    after = new.withColumnsRenamed({"rnk": "new_rnk", "value": "new_value"})
    is_unchanged = equal_null("old_rnk", "new_rnk") & equal_null(
        "old_value", "new_value"
    )
    changed = before.join(after, join_keys, "full").filter(~is_unchanged)
    return changed.select(*join_keys, "old_rnk", "new_rnk", "old_value", "new_value")
