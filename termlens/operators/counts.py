"""Term counts for the corpus, for groups of documents and for each artist's lyrics."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, ceil, col, count, lit, log2

from termlens.operators.groups import with_group_totals
from termlens.operators.joins import skew_join, prepare_lookup_table, allow_skew_split
from termlens.operators.tallies import merge_partial_counts, compute_partial_counts
from termlens.operators.terms import explode_terms
from termlens.sources.scratch import materialize_and_measure
from termlens.sources.sizes import estimate_term_count_partitions, is_small

# An artist with more lyrics rows than this is counted across multiple tasks.
PROLIFIC_ROWS = 1_000
# An id with more rows than this, such as a supplier's placeholder, is aggregated before the join.
HOT_ID_ROWS = 10 * PROLIFIC_ROWS
# Partition count multiplier for shuffled text, which grows when it is exploded into terms.
SHUFFLE_WIDTH_FACTOR = 4


def count_terms(
    docs: DataFrame,
    ns: Sequence[int],
    by: Sequence[str] = (),
    *,
    text: str = "lyrics",
    weight: str | None = None,
) -> DataFrame:
    """Return the ``cnt`` of each ``n`` and ``term``, grouped by the ``by`` columns.

    ``weight`` names a column of row multipliers; -1 retracts a document.
    """
    return sum_counts(_explode_occurrences(docs, ns, by, text, weight), by)


def _explode_occurrences(
    docs: DataFrame, ns: Sequence[int], by: Sequence[str], text: str, weight: str | None
) -> DataFrame:
    weighted = docs.withColumn(
        "cnt", (col(weight) if weight else lit(1)).cast("bigint")
    )
    return explode_terms(weighted, ns, [*by, "cnt"], text)


def sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``cnt`` for each ``n`` and ``term``, grouped by the ``by`` columns."""
    return counts.groupBy(*by, "n", "term").agg(F.sum("cnt").alias("cnt"))


def corpus_counts(
    docs: DataFrame,
    ns: Sequence[int],
    *,
    text: str = "lyrics",
    weight: str | None = None,
    among: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the ``total`` of each ``n`` and ``term`` over all rows, credited or not.

    ``among`` optionally filters the occurrences by ``n`` and ``term`` before the shuffle.
    """
    if among:
        counts = sum_counts(among(_explode_occurrences(docs, ns, (), text, weight)))
    elif docs.isStreaming or is_small(docs):
        counts = count_terms(docs, ns, text=text, weight=weight)
    else:
        num_partitions = estimate_term_count_partitions(docs)
        counts = merge_partial_counts(
            compute_partial_counts(
                docs, ns, (), lit(num_partitions), text=text, weight=weight
            ),
            (),
            num_partitions,
        )
    return counts.withColumnRenamed("cnt", "total")


def count_terms_by_lyric(lyrics: DataFrame, ns: Sequence[int]) -> DataFrame:
    """Return the ``cnt`` of each term across all rows of each non-null ``lyricid``."""
    return count_terms(lyrics.filter(col("lyricid").isNotNull()), ns, ["lyricid"])


def artist_counts(
    lyrics: DataFrame,
    links: DataFrame,
    ns: Sequence[int],
    by: Sequence[str] = ("artist",),
    *,
    weight: str | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Return the ``cnt`` of each term per artist, or per group of other ``by`` columns of ``links``.

    With ``in_ranges``, a large result is range-partitioned by group, ready to be written.
    """
    if is_small(lyrics):
        return count_terms(lyrics.join(links, "lyricid"), ns, by, weight=weight)
    return _count_terms_skew_aware(lyrics, links, ns, by, weight, in_ranges)


def _count_terms_skew_aware(
    lyrics: DataFrame,
    links: DataFrame,
    ns: Sequence[int],
    by: Sequence[str],
    weight: str | None,
    in_ranges: bool,
) -> DataFrame:
    """Measure skew from the id columns, then count each artist's terms with the least shuffling.

    Text is several times smaller than its exploded terms, so a regular artist's text is shuffled
    to one task and counted there. Only prolific artists have their terms shuffled, as partial
    counts, in slices that are each the size of a regular artist's workload. Rows with a hot id are
    pre-aggregated map-side, once for all of that id's artists.
    """
    rows_per_id = allow_skew_split(
        lyrics.groupBy("lyricid").agg(count("*").alias("id_rows"))
    )
    link_stats = with_group_totals(
        links.join(rows_per_id, "lyricid"), by, work=F.sum("id_rows")
    )
    is_prolific = col("work") > PROLIFIC_ROWS
    is_hot = col("id_rows") > HOT_ID_ROWS
    # Use powers of two so that a hot id's slices, the finest, map onto any artist's by modulo.
    num_slices = F.pow(2, ceil(log2(col("work") / PROLIFIC_ROWS))).cast("int")
    link_stats, metrics = materialize_and_measure(
        link_stats,
        prolific=bool_or(is_prolific),
        hot=bool_or(is_hot),
        slices=F.max(num_slices),
    )
    num_partitions = estimate_term_count_partitions(lyrics)

    def filter_links(condition: Column) -> DataFrame:
        return link_stats.filter(condition).select(
            "lyricid", *by, num_slices.alias("slices")
        )

    partial_counts = []
    if metrics["hot"]:
        hot_ids = prepare_lookup_table(
            link_stats.filter(is_hot).select("lyricid").distinct()
        )
        hot_rows = skew_join(lyrics, hot_ids, ["lyricid"], "left_semi")
        counts_by_id = compute_partial_counts(
            hot_rows, ns, ["lyricid"], lit(metrics["slices"]), weight=weight
        )
        credited = counts_by_id.join(filter_links(is_hot), "lyricid")
        resliced = credited.withColumn("slice", col("slice") % col("slices"))
        partial_counts.append(resliced.drop("lyricid", "slices"))
        lyrics = skew_join(lyrics, hot_ids, ["lyricid"], "left_anti")
    if metrics["prolific"]:
        docs = lyrics.join(filter_links(is_prolific & ~is_hot), "lyricid")
        partial_counts.append(
            compute_partial_counts(docs, ns, by, col("slices"), weight=weight)
        )
    docs = lyrics.join(filter_links(~is_prolific), "lyricid")
    repartition = docs.repartitionByRange if in_ranges else docs.repartition
    partitioned = repartition(SHUFFLE_WIDTH_FACTOR * num_partitions, *by)
    counts = count_terms(partitioned.sortWithinPartitions(*by), ns, by, weight=weight)
    if partial_counts:
        merged = merge_partial_counts(
            reduce(DataFrame.unionByName, partial_counts), by, num_partitions
        )
        counts = counts.union(
            merged.repartitionByRange(*by, "term") if in_ranges else merged
        )
    return counts


def with_corpus_size(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``corpus_size``, the total number of term occurrences for the row's ``n``."""
    corpus_sizes = totals.groupBy("n").agg(F.sum("total").alias("corpus_size"))
    return rows.join(broadcast(corpus_sizes), "n")
