"""Graph operators for the network of artists who share lyrics.

A cast is the set of artists credited on a lyric. Compilations and placeholder ids can have huge
casts, so values are aggregated per cast and joined back to artists. Pairs are enumerated only when
they are the output. ``links`` is read more than once, so pass a stored or materialized table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    xxhash64,
)

from termlens.operators import pagerank
from termlens.operators.graphs import connected_components
from termlens.operators.groups import pair_within_groups, with_group_totals
from termlens.operators.joins import allow_skew_split
from termlens.sources.scratch import materialize, materialize_and_count

RANK_TOLERANCE = 0.0009
# Breadth-first search compacts its levels into one table whenever this many have accumulated.
MAX_OPEN_LEVELS = 32
# Neighbours in casts above this size are counted rather than enumerated. The result is the same.
MAX_SMALL_CAST_SIZE = 16


def _set_fingerprint(column: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit fingerprint."""
    return struct(*(bit_xor(xxhash64(lit(seed), column)) for seed in range(2)))


def build_cast_members(links: DataFrame) -> DataFrame:
    """Return one row per ``artist`` in each distinct multi-artist ``cast``.

    ``size`` is the number of artists in the cast and ``lyrics`` is the number of lyric ids with
    exactly this cast. Casts are deduplicated by a 128-bit fingerprint of their artist names.
    """
    casts = (
        links.groupBy("lyricid")
        .agg(count("*").alias("size"), _set_fingerprint("artist").alias("signature"))
        .filter(col("size") > 1)
        .groupBy("signature", "size")
        .agg(F.min("lyricid").alias("lyricid"), count("*").alias("lyrics"))
        .drop("signature")
    )
    members = links.join(allow_skew_split(casts), "lyricid")
    return materialize(members.withColumnRenamed("lyricid", "cast"))


def _count_lyrics_by_artist(links: DataFrame) -> DataFrame:
    return links.groupBy("artist").agg(count("*").alias("lyric_count"))


def _distinct_artists(links: DataFrame) -> DataFrame:
    return links.select("artist").distinct()


def find_collaborations(links: DataFrame) -> DataFrame:
    """Return artist pairs that share lyrics, with the ``shared`` count and Jaccard ``overlap``."""
    pairs = (
        pair_within_groups(build_cast_members(links).drop("size"), "cast", "artist")
        .groupBy(col("a.artist").alias("artist_a"), col("b.artist").alias("artist_b"))
        .agg(F.sum("a.lyrics").alias("shared"))
    )
    counts = materialize(_count_lyrics_by_artist(links))
    overlap = col("shared") / (col("count_a") + col("count_b") - col("shared"))
    return (
        pairs.join(counts.toDF("artist_a", "count_a"), "artist_a")
        .join(counts.toDF("artist_b", "count_b"), "artist_b")
        .select(
            "artist_a",
            "artist_b",
            "shared",
            "count_a",
            "count_b",
            overlap.alias("overlap"),
        )
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Return the exact number of ``neighbours`` of every artist in a cast.

    Artists with the same set of large casts form a group (``circle``), and groups that share a cast
    add each other's sizes to their counts. Artist pairs are enumerated only for small casts, to
    find neighbours not already counted through a large cast.
    """
    is_large = col("size") > MAX_SMALL_CAST_SIZE
    large, small = (
        members.filter(cond).select("cast", "artist") for cond in (is_large, ~is_large)
    )
    groups = materialize(
        large.groupBy("artist").agg(_set_fingerprint("cast").alias("circle"))
    )
    group_sizes = materialize(
        large.join(groups, "artist").groupBy("cast", "circle").count()
    )
    pairs = pair_within_groups(group_sizes, "cast", "circle")
    group_edges = materialize(
        group_sizes.select("circle", col("circle").alias("other"), "count")
        .union(pairs.select("a.circle", "b.circle", "b.count"))
        .union(pairs.select("b.circle", "a.circle", "a.count"))
        .distinct()
    )
    group_degrees = group_edges.groupBy("circle").agg(
        (F.sum("count") - 1).alias("found")
    )
    uncounted_pairs = (
        small.join(small.toDF("cast", "partner"), "cast")
        .filter(col("artist") != col("partner"))
        .select("artist", "partner")
        .distinct()
        .join(groups, "artist", "left")
        .join(groups.toDF("partner", "other"), "partner", "left")
        .join(group_edges, ["circle", "other"], "left_anti")
    )
    counts = groups.join(allow_skew_split(group_degrees), "circle").select(
        "artist", "found"
    )
    counts = counts.union(uncounted_pairs.select("artist", lit(1)))
    return counts.groupBy("artist").agg(F.sum("found").alias("neighbours"))


def centrality(links: DataFrame) -> DataFrame:
    """Compute each artist's number of ``neighbours`` and PageRank weighted by shared lyrics."""
    members = build_cast_members(links)

    def propagate(shares: DataFrame) -> DataFrame:
        """Compute each member's inflow from the cast's total share, excluding their own."""
        contributions = members.join(shares, "artist")
        with_totals = with_group_totals(contributions, ["cast"], pool=F.sum("share"))
        return with_totals.withColumn(
            "inflow", col("lyrics") * (col("pool") - col("share"))
        )

    strength = F.sum(col("lyrics") * (col("size") - 1)).alias("strength")
    nodes = members.groupBy("artist").agg(strength)
    scores = pagerank.solve_pagerank(nodes, ["artist"], propagate, RANK_TOLERANCE)
    # Isolated artists (dangling nodes) distribute rank uniformly, which only rescales the solution.
    ranked = materialize(
        _distinct_artists(links)
        .join(count_neighbours(members), "artist", "left")
        .join(scores, "artist", "left")
        .fillna({"neighbours": 0, "centrality": 1 - pagerank.DAMPING})
    )
    total = ranked.agg(F.sum("centrality")).first()[0]
    return ranked.withColumn("centrality", col("centrality") / lit(total))


def find_artist_components(links: DataFrame) -> DataFrame:
    """Return each artist's connected ``component`` and its number of ``members``.

    Each component is labelled with its minimum artist.
    """
    edges = with_group_totals(links, ["lyricid"], hub=F.min("artist")).select(
        "hub", "artist"
    )
    components = connected_components(edges).toDF("artist", "component")
    all_artists = _distinct_artists(links).join(components, "artist", "left")
    labelled = materialize(
        all_artists.withColumn("component", coalesce("component", "artist"))
    )
    with_sizes = with_group_totals(labelled, ["component"], members=count("*"))
    return with_sizes.select("artist", "component", "members")


def distances(links: DataFrame) -> DataFrame:
    """Compute each artist's ``hops`` from the most credited artist by breadth-first search.

    ``via`` is the predecessor on the path. Both columns are null for unreachable artists.

    A node's neighbours can only be in the previous, current or next level, so the search checks
    the last two levels instead of the full visited set.
    """
    members = build_cast_members(links).select("cast", "artist")
    source = (
        _count_lyrics_by_artist(links).orderBy(desc("lyric_count"), "artist").limit(1)
    )
    start = source.select(
        "artist", lit(0).alias("hops"), lit(None).cast("string").alias("via")
    )
    frontier, frontier_size = materialize_and_count(start)
    previous_frontier, levels = frontier, [frontier]
    while frontier_size:
        active_casts = members.join(frontier, "artist").groupBy("cast")
        active_casts = active_casts.agg(
            F.min("hops").alias("hops"), F.min("artist").alias("via")
        )
        next_frontier = (
            members.join(allow_skew_split(active_casts), "cast")
            .groupBy("artist")
            .agg((F.min("hops") + 1).alias("hops"), F.min("via").alias("via"))
            .join(frontier.union(previous_frontier), "artist", "left_anti")
        )
        previous_frontier = frontier
        frontier, frontier_size = materialize_and_count(next_frontier)
        levels.append(frontier)
        if len(levels) >= MAX_OPEN_LEVELS:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return _distinct_artists(links).join(
        reduce(DataFrame.union, levels), "artist", "left"
    )
