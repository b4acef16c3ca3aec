"""TextRank keywords from each artist's word co-occurrence graph (Mihalcea and Tarau, 2004)."""

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    struct,
)

from termlens.functions.text import first_words, last_words
from termlens.operators import pagerank
from termlens.operators.joins import (
    skew_join,
    prepare_lookup_table,
    prepare_stored_lookup_table,
)
from termlens.sources.scratch import materialize, materialize_and_measure
from termlens.sources.sizes import round_up_to_core_multiple

TOLERANCE = 0.005
# Maximum graph size, in phrases, that one task solves in memory. Larger graphs use iterative joins.
MAX_TASK_PHRASES = 500_000
# Approximate maximum number of edges streamed per task in those joins.
TASK_EDGES = 16_000_000


def build_word_edges(bigram_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each artist's pairs of distinct non-stop words as ``word``, ``other`` and ``cnt``."""
    edges = bigram_counts.select(
        "artist",
        first_words("term").alias("word"),
        last_words("term").alias("other"),
        "cnt",
    ).filter(col("word") != col("other"))
    for side in ("word", "other"):
        edges = edges.join(broadcast(stop_words), col(side) == col("term"), "left_anti")
    return edges


def compute_word_centrality(
    edges: DataFrame, max_task_phrases: int = MAX_TASK_PHRASES
) -> DataFrame:
    """Compute the ``centrality`` of each word in each artist's graph. It averages 1 per artist.

    Artists' graphs are disjoint, so all but the largest are solved with a single shuffle instead
    of one per iteration.
    """
    edges = materialize(edges)
    edge_counts = edges.groupBy("artist").count()
    large_artists = prepare_lookup_table(
        edge_counts.filter(col("count") > max_task_phrases).select("artist")
    )
    scores = _solve_in_tasks(skew_join(edges, large_artists, ["artist"], "left_anti"))
    if large_artists.isEmpty():
        return scores
    return scores.unionByName(
        _solve_by_joins(edges.join(large_artists, "artist", "left_semi"))
    )


def _solve_in_tasks(edges: DataFrame) -> DataFrame:
    damping = pagerank.DAMPING
    max_residual = TOLERANCE * (1 - pagerank.DAMPING)

    def run_pagerank(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            graph["word"].chunks + graph["other"].chunks
        ).dictionary_encode()
        sources = endpoints.indices.to_numpy()
        targets = np.roll(sources, graph.num_rows)
        weights = np.tile(graph["cnt"].to_numpy(), 2)
        transition_probs = weights / np.bincount(sources, weights)[sources]
        scores = np.ones(len(endpoints.dictionary))
        residual = math.inf
        while residual > max_residual:
            updated = (
                1
                - damping
                + damping * np.bincount(targets, scores[sources] * transition_probs)
            )
            scores, residual = updated, np.abs(updated - scores).max()
        artist = pa.repeat(graph["artist"][0], len(scores))
        return pa.table(
            {"artist": artist, "word": endpoints.dictionary, "centrality": scores}
        )

    schema = "artist string, word string, centrality double"
    return edges.groupBy("artist").applyInArrow(run_pagerank, schema)


def _solve_by_joins(edges: DataFrame) -> DataFrame:
    """Run PageRank with edges encoded and partitioned once, so iterations shuffle only scores."""
    endpoints = edges.select(
        "artist", explode(array("word", "other")).alias("word"), "cnt"
    )
    aggregates = F.sum("cnt").alias("strength"), count("*").alias("degree")
    nodes = endpoints.groupBy("artist", "word").agg(*aggregates)
    nodes = nodes.withColumn("node", monotonically_increasing_id())
    nodes, metrics = materialize_and_measure(nodes, edges=F.sum("degree"))
    node_ids = nodes.select("artist", "word", "node")
    id_lookup = prepare_stored_lookup_table(node_ids)
    num_partitions = round_up_to_core_multiple(edges, metrics["edges"] / TASK_EDGES)
    encoded = edges.join(id_lookup, ["artist", "word"])
    encoded = encoded.join(
        id_lookup.toDF("artist", "other", "target"), ["artist", "other"]
    )
    reverse_edge = struct(col("target").alias("node"), col("node").alias("target"))
    directed_edges = encoded.select(
        inline(array(struct("node", "target"), reverse_edge)), "cnt"
    )
    directed_edges = directed_edges.repartition(num_partitions, "node").persist(
        StorageLevel.DISK_ONLY
    )

    def compute_contributions(shares: DataFrame) -> DataFrame:
        joined = directed_edges.join(
            shares.repartition(num_partitions, "node").hint("shuffle_hash"), "node"
        )
        return joined.select("target", col("share") * col("cnt")).toDF("node", "inflow")

    try:
        # Populate the cache first; only then does the planner know its partitioning.
        directed_edges.count()
        scores = pagerank.solve_pagerank(
            nodes, ["node"], compute_contributions, TOLERANCE
        )
    finally:
        directed_edges.unpersist()
    return node_ids.join(scores, "node").drop("node")
