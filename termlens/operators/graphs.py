"""Connected components of an edge table, computed by iterative graph contraction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from termlens.operators.groups import with_group_totals
from termlens.sources.scratch import materialize, materialize_and_count, release

# Interval, in steps, at which nodes are ranked by hash instead of by name.
HASHED_STEP_PERIOD = 3


def _find_local_roots(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the first-ranked node among itself and its neighbours."""
    use_hash = step % HASHED_STEP_PERIOD == 0
    ranks = (
        struct(
            xxhash64(lit(step), side) if use_hash else lit(0), col(side).alias("name")
        )
        for side in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranks).alias("to")
    )
    return materialize(endpoints.groupBy("node").agg(F.min("to")["name"].alias("root")))


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered = edges.select(least(*edges.columns), greatest(*edges.columns)).toDF(
        "a", "b"
    )
    return materialize_and_count(ordered.filter(col("a") != col("b")).distinct())


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their roots."""
    joined = edges.join(roots.toDF("a", "root_a"), "a").join(
        roots.toDF("b", "root_b"), "b"
    )
    return joined.select("root_a", "root_b")


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings, applying ``earlier`` and then ``later``."""
    joined = earlier.join(later.toDF("root", "final"), "root", "left")
    return joined.select("node", coalesce("final", "root").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the smallest node in its ``component``.

    Each step merges every node into its local root. Ranking by name collapses stars and cliques
    immediately. Ranking by hash shrinks any graph by a constant factor in expectation, regardless
    of path length (Bögeholz et al., 2020). Self-loops and edges with a null endpoint are ignored.
    """
    edges, num_edges = _canonicalize_edges(edges.toDF("a", "b"))
    merges = []
    while num_edges:
        merges.append(_find_local_roots(edges, step=len(merges) + 1))
        previous_edges = edges
        edges, num_edges = _canonicalize_edges(
            _contract_edges(previous_edges, merges[-1])
        )
        release(previous_edges)
    if not merges:
        return edges.toDF("node", "component")
    roots = reduce(_compose_merges, reversed(merges))
    if len(merges) < HASHED_STEP_PERIOD:
        return roots.toDF("node", "component")
    labelled = with_group_totals(materialize(roots), ["root"], component=F.min("node"))
    release(*merges)
    return labelled.select("node", "component")
