"""Style clustering: k-means over artists' unit word vectors.

The centroids have one dimension per word, so they are kept in a table with one row per word, and
each iteration takes two joins. The algorithm is deterministic: a rerun gives the same clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from termlens.operators.groups import top_rows, with_group_totals
from termlens.operators.pagerank import ConvergenceError
from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.store import Store, Table

NUM_STYLES = 12
MAX_STEPS = 100
# Clustering has converged once at most this fraction of artists is closer to another centroid.
CONVERGENCE_THRESHOLD = 0.02
DISTANCE_DECIMALS = 12

STYLE_CENTRES = Table("style_centres", "cluster int, term string, weight double")


def _init_clusters(vectors: DataFrame, k: int) -> DataFrame:
    """Seed the clusters from the ``k`` terms that are most often an artist's top-scoring term.

    The score combines a term's weight for the artist with its total weight across all artists.
    """
    with_totals = with_group_totals(vectors, ["term"], mass=F.sum("weight"))
    score = F.round(F.pow("weight", 2) * sqrt("mass"), DISTANCE_DECIMALS)
    top_terms = materialize(top_rows(with_totals, ["artist"], [desc(score), "term"], 1))
    seed_terms = (
        top_terms.groupBy("term").count().orderBy(desc("count"), "term").limit(k)
    )
    indexed_terms = posexplode(sort_array(collect_list("term"))).alias(
        "cluster", "term"
    )
    return top_terms.join(broadcast(seed_terms.select(indexed_terms)), "term").select(
        "artist", "cluster"
    )


def _cluster_sizes(column: str, k: int) -> Column:
    return array(*(count_if(col(column) == cluster) for cluster in range(k)))


def _compute_centroids(
    vectors: DataFrame, members: DataFrame, sizes: Sequence[int]
) -> tuple[DataFrame, list[float]]:
    """Return each term's per-cluster ``means``, and the squared norm of each centroid."""
    clusters = range(len(sizes))
    sums = (
        F.sum(when(col("cluster") == c, col("weight")).otherwise(0.0)) for c in clusters
    )
    means = zip_with(array(*sums), lit(list(sizes)), try_divide)
    centroids = (
        vectors.join(members, "artist").groupBy("term").agg(means.alias("means"))
    )
    squared_norms = array(*(F.sum(F.pow(get("means", c), 2)) for c in clusters))
    centroids, metrics = materialize_and_measure(centroids, squares=squared_norms)
    return centroids, metrics["squares"]


def _compute_squared_distances(
    vectors: DataFrame, centroids: DataFrame, squares: Sequence[float]
) -> DataFrame:
    """Compute each artist's squared ``distances`` to all centroids, null for empty clusters."""
    dot_products = (F.sum(col("weight") * get("means", c)) for c in range(len(squares)))

    def squared_distance(dot: Column, squared_norm: Column) -> Column:
        return F.abs(
            F.round(1 - 2 * coalesce(dot, lit(0.0)) + squared_norm, DISTANCE_DECIMALS)
        )

    distances = zip_with(array(*dot_products), lit(list(squares)), squared_distance)
    return (
        vectors.join(centroids, "term", "left")
        .groupBy("artist")
        .agg(distances.alias("distances"))
    )


def _assign_clusters(distances: DataFrame, members: DataFrame) -> DataFrame:
    """Return each artist's current ``cluster`` and ``distance``, and the ``nearest`` cluster.

    Ties are resolved in favour of the current cluster.
    """
    current_distance = get("distances", col("cluster"))
    min_distance = array_min("distances")
    first_nearest = (array_position("distances", min_distance) - 1).cast("int")
    nearest = when(current_distance == min_distance, col("cluster")).otherwise(
        first_nearest
    )
    joined = distances.join(members, "artist", "left")
    return joined.select(
        "artist",
        "cluster",
        current_distance.alias("distance"),
        nearest.alias("nearest"),
    )


def cluster_artists(store: Store, vectors: DataFrame, k: int = NUM_STYLES) -> DataFrame:
    """Save the centroids and return each artist's ``cluster`` and squared ``distance`` to it."""
    members, metrics = materialize_and_measure(
        _init_clusters(vectors, k), sizes=_cluster_sizes("cluster", k)
    )
    sizes, previous = metrics["sizes"], members
    metric_exprs = {
        "sizes": _cluster_sizes("nearest", k),
        "unplaced": count_if(col("cluster").isNull()),
        "moving": count_if(col("nearest") != col("cluster")),
    }
    for _ in range(MAX_STEPS):
        centroids, squared_norms = _compute_centroids(vectors, members, sizes)
        assignments = _assign_clusters(
            _compute_squared_distances(vectors, centroids, squared_norms), members
        )
        assignments, metrics = materialize_and_measure(assignments, **metric_exprs)
        sizes = metrics["sizes"]
        if not metrics["unplaced"] and metrics["moving"] <= CONVERGENCE_THRESHOLD * sum(
            sizes
        ):
            break
        release(previous, centroids)
        members = assignments.select("artist", col("nearest").alias("cluster"))
        previous = assignments
    else:
        raise ConvergenceError(f"the styles did not settle in {MAX_STEPS} steps")
    weights = centroids.select("term", posexplode("means").alias("cluster", "weight"))
    store.replace(STYLE_CENTRES, weights.filter(col("weight") > 0))
    return assignments.drop("nearest")
